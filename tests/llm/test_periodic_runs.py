"""Repetitions found by suffix trees, against every period tried in turn."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from clicktrail.llm.periodic_runs import collapse, periodic_runs, runs_of_words
from clicktrail.llm.suffix_trees import SuffixTree, runs


def plain_runs(items, shortest: int = 2) -> list[tuple[int, int, int]]:
    """Each stretch in which items one period apart are equal, by its smallest period."""
    found = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        for i in range(len(items) - period + 1):
            if i + period == len(items) or items[i] != items[i + period]:
                length = i - start + period
                if length >= max(shortest, 2 * period):
                    found.setdefault((start, length), period)
                start = i + 1
    return sorted((start, length, period) for (start, length), period in found.items())


phrases = st.lists(st.integers(0, 2), min_size=1, max_size=7)
repetitive = st.lists(st.tuples(phrases, st.integers(1, 6)), max_size=5).map(lambda parts: [x for p, n in parts for x in p * n])


@settings(max_examples=300, deadline=None)
@given(repetitive)
def test_runs_equal_those_of_every_period(items):
    assert list(map(tuple, runs(items).tolist())) == plain_runs(items)
    words = [b"%d" % i for i in items]
    assert list(map(tuple, runs_of_words(words).tolist())) == plain_runs(items, 12)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(0, 1), min_size=1, max_size=40))
def test_common_extensions(items):
    tree = SuffixTree(items)
    assert tree.order.tolist() == sorted(range(len(items)), key=lambda i: items[i:])
    a, b = map(np.ravel, np.indices((len(items) + 1, len(items) + 1)))
    apart = a != b
    for i, j, length in zip(a[apart], b[apart], tree.common(a[apart], b[apart])):
        both = zip(items[i:], items[j:])
        assert length == next((k for k, (x, y) in enumerate(both) if x != y), len(items) - max(i, j))


def test_texts_with_repeated_phrases(spark):
    """Texts made up for the test, odd ones included."""
    long = "once " + "over and over again " * 30_000
    texts = [None, "", " \n\t", "one two three", "ha " * 11, "ha " * 12, "x " + "so it\ngoes on " * 5 + "so it stops", "é ü " * 13, long]
    rows = [(i, t, 1, 2) for i, t in enumerate(texts)] + [(5, texts[5], 1, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int, period int")
    found = {r.doc_id: r for r in periodic_runs(docs).collect()}
    shown = {i: [tuple(run) for run in r.runs] for i, r in found.items()}
    assert shown == {**{i: [] for i in range(5)}, 5: [(0, 12, 1)], 6: [(1, 22, 4)], 7: [(0, 13, 1)], 8: [(1, 120_000, 4)]}
    assert [found[i].collapsed for i in range(9)] == [
        "", "", "", "one two three", " ".join(["ha"] * 11), "ha", "x so it goes on stops", "é ü", "once over and over again",
    ]
    assert periodic_runs(docs).count() == len(rows) and periodic_runs(docs.limit(0)).count() == 0


def test_overlapping_runs_keep_each_first_period():
    words = list(b"aabaabaabaabaabaaaaaaaaaaaaaa")
    words = [bytes([w]) for w in words]
    found = runs_of_words(words)
    dropped = {i for start, length, period in found.tolist() for i in range(start + period, start + length)}
    assert len(found) == 2 and collapse(words, found) == [w for i, w in enumerate(words) if i not in dropped]
