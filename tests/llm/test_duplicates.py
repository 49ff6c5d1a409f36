"""Near duplicates, similar vectors and repeated passages against brute force."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from clicktrail.llm.batches import read_documents, stored
from clicktrail.llm.components import connected_components
from clicktrail.llm.near_duplicates import linked_sets, near_duplicates
from clicktrail.llm import near_duplicates as groups_of_sets, text_repeats
from clicktrail.llm.vector_duplicates import vector_duplicates


def smallest_reachable(ids: list[int], links: list[tuple[int, int]]) -> dict[int, int]:
    found = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(found[a], found[b])
            changed |= found[a] != low or found[b] != low
            found[a] = found[b] = low
    return found


def test_components_of_a_path_a_star_and_a_ring(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 140)] + [(200 + i, 200 + (i + 1) % 9) for i in range(9)] + [(300, 300)]
    random.Random(1).shuffle(links)
    found = connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect()
    expected = smallest_reachable(sorted({x for link in links for x in link}), links)
    assert {r.id: r.component_id for r in found} == {i: c for i, c in expected.items() if i != c}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates(spark, size):
    """A chain of edits, hundreds of edited copies of one text, equal texts and odd rows; all made up."""
    rng = random.Random(size)
    words = [f"w{i}" for i in range(4000)]
    base = rng.choices(words, k=150)
    texts = [None, "", " \n", "one", "One", "one two", "ONE\ttwo", "x " * 9, "x " * 12]
    texts += [" ".join(rng.choices(words, k=60)) for _ in range(40)]
    for _ in range(350):
        copy = list(base)
        for place in rng.sample(range(150), rng.choice((0, 1, 2))):
            copy[place] = rng.choice(words)
        texts.append(" ".join(copy))
    chain = rng.choices(words, k=100)
    for i in range(12):
        chain[8 * i] = "changed"
        texts.append(" ".join(chain))
    sets = []
    for text in texts:
        parts = (text or "").lower().split()
        sets.append({tuple(parts[i : i + size]) for i in range(max(1, len(parts) - size + 1))} if parts else set())
    links = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 10 * len(a & b) >= 8 * len(a | b)
    ]
    docs = spark.createDataFrame([(i, t, 0, 0) for i, t in enumerate(texts)], "doc_id long, text string, size int, node int")
    found = near_duplicates(docs.repartition(4), size, 0.8).orderBy("doc_id").collect()
    expected = smallest_reachable(list(range(len(texts))), links)
    assert [(r.n_shingles, r.component_id, r.kept) for r in found] == [
        (len(s), expected[i], expected[i] == i) for i, s in enumerate(sets)
    ]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_in_large_groups(spark):
    """Thousands of edited copies of one text, and two large groups that a single text connects; all made up."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(50_000)]
    base, left = rng.sample(words, 300), rng.sample(words, 200)
    right = left[:160] + rng.sample(words, 40)  # shares 159 of 239 word pairs with the left
    between = left[:160] + left[160:180] + right[180:]

    def copies(text: list[str], count: int, edits: int) -> list[str]:
        found = []
        for _ in range(count):
            copy = list(text)
            for place in rng.sample(range(len(copy)), edits):
                copy[place] = rng.choice(words)
            found.append(" ".join(copy))
        return found

    texts = copies(base, 5000, 3) + copies(left, 600, 1) + copies(right, 600, 1) + copies(rng.sample(words, 200), 300, 1)
    for extra, components in (([], 4), ([" ".join(between)], 3)):
        docs = spark.createDataFrame(list(enumerate(texts + extra)), "doc_id long, text string")
        found = near_duplicates(docs.repartition(8), 2, 0.8)
        assert found.where("kept").count() == components


def test_a_document_stored_twice_keeps_two_rows(spark):
    rows = [(i, f"text {i} of its own words {i * i}") for i in (1, 1, 2, 3)]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), 2).collect()
    assert sorted((r.doc_id, r.component_id) for r in found) == [(1, 1), (1, 1), (2, 2), (3, 3)]


def test_trees_report_only_what_lies_outside_a_group(spark):
    """However many trees find one text near a large group, the group's own members are not repeated."""
    tokens = bytearray(np.arange(groups_of_sets.TOKENS, dtype=np.uint64).tobytes())
    sets = spark.createDataFrame([(i, tokens) for i in range(50)], "doc_id long, tokens binary")
    parts = spark.createDataFrame([(i, 49 if i == 49 else 0) for i in range(50)], "doc_id long, part long")
    nodes = spark.createDataFrame([(tree, i) for tree in range(6) for i in range(50)], "node long, doc_id long")
    found = groups_of_sets._likely(nodes, sets, parts, 0.8, True).collect()
    assert [tuple(r) for r in found] == [(0, 49, 49)] * 6


def test_texts_that_are_not_compared_are_not_shuffled(spark, tmp_path, monkeypatch):
    """Texts without any likeness, made up for the test."""
    rng = random.Random(4)
    rows = [(i, " ".join(f"{rng.getrandbits(40):x}" for _ in range(150))) for i in range(2000)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    docs = read_documents(spark, str(tmp_path))
    plans = []

    def planned(df, purpose):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return stored(df, purpose)

    monkeypatch.setattr(groups_of_sets, "stored", planned)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        groups = spark.createDataFrame([(1, 5, 5), (1, 6, 6)], "node long, doc_id long, part long")
        assert groups_of_sets._confirmed(groups, docs, 5, 0.8).count() == 0
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "might_contain" in plans[-1]


@pytest.mark.parametrize("likeness", [0.5, 0.8])
def test_linked_sets_connect_what_is_alike(likeness):
    rng = np.random.default_rng(9)
    base = rng.choice(10_000, 60, replace=False)
    sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(20, 60), replace=False), rng.integers(0, 10_000, 6)])) for _ in range(70)]
    alike = [
        (i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i])
        if len(np.intersect1d(a, b)) >= likeness * len(np.union1d(a, b))
    ]
    parts = np.arange(len(sets))
    links = linked_sets([s.astype(np.uint64) for s in sets], parts, likeness)
    assert {(max(link), min(link)) for link in links} <= set(alike)
    assert smallest_reachable(parts.tolist(), links) == smallest_reachable(parts.tolist(), alike)


@pytest.mark.parametrize("block_rows", [90, 5000])
def test_similar_vectors(spark, block_rows):
    """Scattered vectors, a dense ball, a looser cloud, equal directions and vectors without a direction."""
    rng = np.random.default_rng(3)
    ball, cloud = rng.normal(size=(2, 12))
    vectors = [*rng.normal(size=(200, 12)), *(ball + 0.01 * rng.normal(size=(300, 12))), *(cloud + 0.25 * rng.normal(size=(200, 12)))]
    vectors = [v.astype(np.float32).tolist() for v in vectors]
    vectors += [vectors[5], [2 * x for x in vectors[5]], None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [float("inf")] * 12, [1.0, 0.0]]
    table = spark.createDataFrame([(i, v, i % 3) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>, copies int")
    unit = np.zeros((len(vectors), 12))
    for i, v in enumerate(vectors):
        if v and len(v) == 12 and None not in v and np.isfinite(v).all() and any(v):
            unit[i] = np.array(v, float) / np.linalg.norm(np.array(v, float))
    near = unit @ unit.T >= 0.95
    np.fill_diagonal(near, False)
    expected = smallest_reachable(list(range(len(vectors))), list(zip(*(x.tolist() for x in np.nonzero(near)))))
    found = vector_duplicates(table, 0.95, block_rows).orderBy("vec_id").collect()
    assert [(r.n_links, r.component_id) for r in found] == [(int(near[i].sum()), expected[i]) for i in range(len(vectors))]
    assert vector_duplicates(table.limit(0)).count() == 0


@pytest.mark.parametrize("together", [500, 2])
def test_repeated_passages(spark, monkeypatch, together):
    """Passages shared whole and in part, overlapping repeats in one text, copies and odd rows; all made up."""
    monkeypatch.setattr(text_repeats, "SORTED_TOGETHER", together)
    rng, length = random.Random(5), 60

    def made_up(size: int) -> str:
        return "".join(rng.choices("abcdeé ", k=size))

    shared, texts = made_up(300), [None, "", "short", "ab" * 100, "é" * 29, "é" * 30, "é" * 40, made_up(500)]
    texts += [texts[-1]] * 2
    for _ in range(60):
        begin, end = sorted(rng.sample(range(300), 2))
        texts.append(made_up(rng.randrange(90)) + shared[begin:end] + made_up(rng.randrange(90)))
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = []
    for d in data:
        gone = np.zeros(len(d), bool)
        for i in range(len(d) - length + 1):
            gone[i : i + length] |= counts[d[i : i + length]] > 1
        expected.append((len(d), bytes(b for b, g in zip(d, gone) if not g), int(gone.sum())))
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, anchor int")
    found = text_repeats.remove_repeats(docs.repartition(3), length).orderBy("doc_id").collect()
    assert [(r.n_bytes, bytes(r.kept), sum(s.end - s.start for s in r.spans)) for r in found] == expected
    assert all(a.end < b.start for r in found for a, b in zip(r.spans, r.spans[1:]))
    assert text_repeats.remove_repeats(docs.limit(0), length).count() == 0


def test_repeats_in_rows_without_an_id_or_stored_twice(spark):
    """Made-up texts: one without an id, one stored twice, one alone."""
    rng = random.Random(6)
    unnamed, twice, alone = ("".join(rng.choices("abcde ", k=200)) for _ in range(3))
    docs = spark.createDataFrame([(None, unnamed), (1, twice), (1, twice), (2, alone)], "doc_id long, text string")
    found = text_repeats.remove_repeats(docs, 60).collect()
    left = sorted((r.doc_id or 0, bytes(r.kept).decode()) for r in found)
    assert left == [(0, unnamed), (1, ""), (1, ""), (2, alone)]
