"""The tree of conversation beginnings and subtree totals, against plain walks over the same rows."""

from __future__ import annotations

import collections
import hashlib
import random

import pytest

from clicktrail.llm.conversation_tree import conversation_tree, id_digests, said
from clicktrail.llm.tree_totals import subtree_totals
from clicktrail.llm.turns import in_order


def plain_tree(turns, conv_ids) -> set[tuple]:
    conversations = {c: [] for c in conv_ids}
    for conv_id, turn, role, text in turns:
        if conv_id is not None:
            conversations[conv_id].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = collections.defaultdict(list), collections.defaultdict(list)
    for conv_id, said_there in sorted(conversations.items()):
        path = tuple(t[2:] for t in sorted(said_there))
        ends[path].append(conv_id)
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv_id)
    rows = set()
    for path, own in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) > len(p) for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, ends.get(path, []))).encode()).hexdigest()
        rows.add((own[0], len(path), members[path[:-1]][0] if path else None, len(own), len(children), len(leaves), saved, digest))
    return rows


def test_tree_of_odd_conversations(spark):
    """Turns made up for the test: shared beginnings, nulls, repeated rows and conversations without turns."""
    draw = random.Random(3)
    turns = [(c, t, draw.choice(["user", None]), draw.choice(["hello there", "a b  c", "", None])) for c in range(40) for t in range(c % 5)]
    turns += [(7, None, "system", "be kind"), (7, None, "system", "be kind"), (None, 0, "user", "nobody"), turns[9]]
    turns += [(10**12, t, "user", "word " * (t % 3)) for t in range(70)] + [(-5, t, "user", "word " * (t % 3)) for t in range(50)]
    table = spark.createDataFrame([(*t, "x") for t in turns], "conv_id long, turn long, role string, text string, node string")
    ids = sorted({t[0] for t in turns if t[0] is not None} | set(range(40)))
    conversations = spark.createDataFrame([(i,) for i in [*ids, None, ids[0]]], "conv_id long")
    found = conversation_tree(table, conversations).collect()
    assert {tuple(r) for r in found} == plain_tree(turns, ids) and len(found) == len(plain_tree(turns, ids))
    assert conversation_tree(table.limit(0), conversations.limit(0)).count() == 0


def test_one_conversation_over_many_tasks(spark):
    """A conversation of 3000 turns is numbered and named alike however its rows are dealt out."""
    rows = [(c, t, "user", f"{t % 7}") for c in (1, 2, 3) for t in range(3000 if c == 2 else 40)]
    random.Random(1).shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").repartition(6)
    names = []
    for tasks in ("1", "8"):
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        before = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", tasks)
        found = in_order(table, said()).collect()
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
        assert all(r.place == r.turn + 1 and r.last == (r.place == (3000 if r.conv_id == 2 else 40)) for r in found)
        by_place = {(r.conv_id, r.place): bytes(r.prefix) for r in found}
        assert all(bytes(r.before) == by_place.get((r.conv_id, r.place - 1), bytes(16)) for r in found)
        assert by_place[1, 40] == by_place[2, 40] == by_place[3, 40] and len(set(by_place.values())) == 3000
        names.append(by_place)
    assert names[0] == names[1]


@pytest.mark.parametrize("shape", ["chain", "star", "comb", "random"])
def test_subtree_totals(spark, shape):
    draw, count = random.Random(shape), 90
    above = {"chain": lambda i: i - 1, "star": lambda i: 0, "comb": lambda i: i - 1 if i % 2 else max(i - 2, 0), "random": lambda i: draw.randrange(i)}
    parents = [None, *(above[shape](i) for i in range(1, count)), None]
    values = [(draw.randrange(9), draw.randrange(9)) for _ in parents]
    rows = [(i, p, *v) for i, (p, v) in enumerate(zip(parents, values))]
    totals = [list(v) for v in values]
    for i in range(count - 1, 0, -1):
        for k in (0, 1):
            totals[parents[i]][k] += totals[i][k]
    found = subtree_totals(spark.createDataFrame(rows, "node long, parent long, a long, b long"), ["a", "b"]).collect()
    assert sorted(map(tuple, found)) == [(i, *t) for i, t in enumerate(totals)]


def test_digests_of_many_ids(spark):
    rows = [(b"many", i) for i in range(-50, 3000)] + [(b"one", 7)]
    found = {bytes(r.node): r.digest for r in id_digests(spark.createDataFrame(rows, "node binary, conv_id long").repartition(5)).collect()}
    expected = {n: ",".join(str(i) for m, i in rows if m == n) for n in (b"many", b"one")}
    assert found == {n: hashlib.sha256(ids.encode()).hexdigest() for n, ids in expected.items()}
