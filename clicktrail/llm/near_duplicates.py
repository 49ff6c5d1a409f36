"""Find near-duplicate documents by the likeness of their sets of word runs.

Chosen-path similarity join: every distinct set is described by 64 minwise tokens.  In
each of several independent trees, documents branch by one chosen token after another;
two sets stay together at each branching with a chance equal to their likeness.  A node
small enough for one task is compared exhaustively, first by its minwise tokens and then,
where those leave a chance, on the full sets.

A few trees come first and connect most near copies.  From then on only pairs of different
groups matter, and what the other trees find near a group is compared with it once, however
many trees find it.  Where too much lies near a group for that, the documents branch deeper.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import map_batches, read_documents, stored, text_column, whole_groups
from clicktrail.llm.components import connected_components
from clicktrail.llm.memory import kept
from clicktrail.llm.words import WordHashes, mixed, shingle_set

TOKENS = 64
DEPTHS = (3, 6, 8)
FIRST_TREES = 4
MISSED = 2e-5
NODE_ROWS = 1000
SHARED_MEMBERS = 8
_FACTORS = mixed(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)


def shingles(text: str, size: int) -> np.ndarray:
    """Hashes of the distinct runs of ``size`` words; A-Z count as a-z, ASCII white space parts words."""
    return shingle_set(kept("word hashes", WordHashes).of(text.encode().lower().split()), size)


def minwise_tokens(found: np.ndarray) -> np.ndarray:
    """The smallest value of a set under each of 64 hash functions."""
    best = np.full(TOKENS, np.iinfo(np.uint64).max)
    for i in range(0, len(found), 512):
        np.minimum(best, (found[i : i + 512, None] * _FACTORS).min(axis=0), out=best)
    return mixed(best)


def _described(docs: DataFrame, size: int) -> DataFrame:
    def describe(batch):
        sets = [shingles(text, size) for text in batch.column("text").to_pylist()]
        return {
            "doc_id": batch.column("doc_id"),
            "n_shingles": [len(s) for s in sets],
            "set_hash": [xxhash.xxh3_64_intdigest(s.tobytes()) - 2**63 for s in sets],
            "tokens": [minwise_tokens(s).tobytes() if len(s) else None for s in sets],
        }

    return map_batches(docs.select("doc_id", text_column()), describe, "doc_id long, n_shingles long, set_hash long, tokens binary")


def trees_needed(depth: int, likeness: float) -> int:
    """So many trees that two sets of this likeness share a node at ``depth`` in one of them, but for a chance of 0.00002."""
    shared = np.arange(TOKENS + 1)
    chances = np.array([math.comb(TOKENS, n) for n in shared]) * likeness**shared * (1 - likeness) ** (TOKENS - shared)
    apart = 1 - np.array([math.comb(n, depth) for n in shared]) / math.comb(TOKENS, depth)
    trees = 1
    while np.dot(chances, apart**trees) >= MISSED:
        trees += 1
    return trees


def _nodes(sets: DataFrame, depth: int, trees: range) -> DataFrame:
    """``node, doc_id``: the node that each set reaches at ``depth`` in every tree."""
    orders = [np.random.default_rng((depth, tree)).permutation(TOKENS)[:depth] for tree in trees]
    seeds = np.array(trees, np.uint64)[:, None] + np.uint64(depth << 32)

    def place(batch):
        tokens = np.frombuffer(b"".join(batch.column("tokens").to_pylist()), np.uint64).reshape(-1, TOKENS)
        paths = np.repeat(seeds, len(tokens), axis=1)
        for path, order in zip(paths, orders):
            for chosen in order:
                path[:] = mixed(path + tokens[:, chosen])
        return {"node": paths.reshape(-1).view(np.int64), "doc_id": np.tile(batch.column("doc_id").to_numpy(), len(orders))}

    return map_batches(sets.select("doc_id", "tokens"), place, "node long, doc_id long")


def _once(nodes: DataFrame) -> DataFrame:
    """``node, size``: nodes of two documents and more; of those that gather the same documents, one."""
    sizes = nodes.groupBy("node").agg(
        F.count("*").alias("size"), F.min("doc_id").alias("least"), F.sum(F.xxhash64("doc_id") % 2**40).alias("members")
    )
    return sizes.where("size > 1").groupBy("size", "least", "members").agg(F.min("node").alias("node")).select("node", "size")


def _dealt(large: DataFrame) -> DataFrame:
    """``node, doc_id``: large nodes dealt into small ones, which share about eight members that connect them."""
    blocks = F.ceil(F.col("size") / (NODE_ROWS - 4 * SHARED_MEMBERS))
    shared = F.pmod(F.xxhash64("doc_id", "node"), F.col("size")) < SHARED_MEMBERS
    block = F.when(shared, F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(
        F.array(F.pmod(F.xxhash64("node", "doc_id"), blocks))
    )
    return large.select("node", "doc_id", F.explode(block).alias("block")).select(F.xxhash64("node", "block").alias("node"), "doc_id")


def _by_largest_part(large: DataFrame, parts: DataFrame) -> DataFrame:
    """``node, doc_id, part``: what lies outside the largest part of large nodes, under the name of that part."""
    named = large.select("node", "doc_id").join(parts, "doc_id")
    counted = named.groupBy("node", "part").agg(F.count("*").alias("count"))
    most = counted.groupBy("node").agg(F.max(F.struct("count", "part")).alias("most"), F.count("*").alias("parts"))
    most = most.where("parts > 1").select("node", F.col("most.part").alias("main"))
    return named.join(most, "node").where("part != main").select(F.col("main").alias("node"), "doc_id", "part")


def _cells(groups: DataFrame) -> DataFrame:
    """``node, doc_id, part``: groups in cells of bounded size, in which all members of different parts meet.

    The group's own part is connected already, so only the others, the outsiders, must meet
    everyone.
    """
    half = NODE_ROWS // 2
    inside = F.col("part") == F.col("node")
    dealt = groups.withColumns({"ins": F.ceil(F.col("insiders") / half), "outs": F.ceil(F.col("outsiders") / half), "inside": inside})
    dealt = dealt.withColumn("own", F.pmod(F.xxhash64("node", "doc_id"), F.when(inside, F.col("ins")).otherwise(F.col("outs"))))
    cells = F.expr(
        """CASE WHEN inside THEN transform(sequence(0L, outs - 1), o -> struct(o AS a, own AS b))
        ELSE concat(transform(sequence(0L, ins - 1), i -> struct(own AS a, i AS b)),
            transform(filter(sequence(0L, outs - 1), o -> o != own), o -> struct(least(o, own) AS a, ins + greatest(o, own) AS b))) END"""
    )
    return dealt.select("node", "doc_id", "part", F.explode(cells).alias("cell")).select(
        F.xxhash64("node", "cell").alias("node"), "doc_id", "part"
    )


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """``doc_id, part`` after links between parts; a part is named by its smallest document."""
    if links.isEmpty():
        return parts
    components = connected_components(links, "part", "other").withColumnRenamed("id", "part")
    merged = parts.join(components, "part", "left").select("doc_id", F.coalesce("component_id", "part").alias("part"))
    return stored(merged, "near-duplicate-parts")


def _parts(sets: DataFrame, docs: DataFrame, size: int, likeness: float) -> DataFrame:
    """``doc_id, part``: the smallest document that confirmed links reach from each set."""
    parts = sets.select("doc_id").distinct().select("doc_id", F.col("doc_id").alias("part"))
    nodes = stored(_nodes(sets, DEPTHS[0], range(FIRST_TREES)), "near-duplicate-nodes")
    nodes = nodes.join(stored(_once(nodes), "near-duplicate-nodes"), "node")
    small = nodes.where(F.col("size") <= NODE_ROWS).select("node", "doc_id")
    near = _likely(small.union(_dealt(nodes.where(F.col("size") > NODE_ROWS))), sets, parts, likeness, False)
    near = stored(near, "near-duplicate-groups")
    parts = _merged(parts, _confirmed(near.join(_once(near).select("node"), "node"), docs, size, likeness))
    waiting = sets
    for depth in DEPTHS:
        trees = range(FIRST_TREES if depth == DEPTHS[0] else 0, trees_needed(depth, likeness))
        nodes = stored(_nodes(waiting, depth, trees), "near-duplicate-nodes")
        nodes = nodes.join(stored(_once(nodes), "near-duplicate-nodes"), "node")
        near = _likely(nodes.where(F.col("size") <= NODE_ROWS).select("node", "doc_id"), sets, parts, likeness, True)
        near = near.union(_by_largest_part(nodes.where(F.col("size") > NODE_ROWS), parts))
        near = stored(near.distinct(), "near-duplicate-groups")
        # many trees find the same outsiders, so the part itself joins them once, after that
        insiders = parts.groupBy(F.col("part").alias("node")).agg(F.count("*").alias("insiders"))
        counts = stored(near.groupBy("node").agg(F.count("*").alias("outsiders")).join(insiders, "node"), "near-duplicate-groups")
        groups = near.union(parts.select(F.col("part").alias("node"), "doc_id", "part")).join(counts, "node")
        few = F.lit(depth == DEPTHS[-1]) | (F.col("outsiders") <= NODE_ROWS)
        links = _confirmed(_cells(groups.where(few)), docs, size, likeness)
        many = groups.where(~few)
        if many.isEmpty():
            return _merged(parts, links)
        waiting = sets.join(many.select("doc_id").distinct(), "doc_id")
        parts = _merged(parts, links)
    return parts


def connecting_links(parts: np.ndarray, alike: Callable[[int], np.ndarray]) -> tuple[list[tuple[int, int]], np.ndarray]:
    """Links that connect all that is alike, and the group of each member after that.

    ``alike(i)`` tells which members are like member i.  Members of one part are connected from
    the start.  Of two members that are alike, one at least is looked at, or both lie in the largest group.
    """
    group = np.unique(parts, return_inverse=True)[1]
    waiting, links = np.ones(len(parts), bool), []
    while True:
        outside = waiting & (group != np.bincount(group).argmax())
        i = int(outside.argmax())
        if not outside[i]:
            return links, group
        waiting[i] = False
        found = np.flatnonzero(alike(i) & (group != group[i]))
        if len(found):
            reached, firsts = np.unique(group[found], return_index=True)
            links += [(i, int(j)) for j in found[firsts]]
            group[np.isin(group, reached)] = group[i]


def _likely(nodes: DataFrame, sets: DataFrame, parts: DataFrame, likeness: float, by_part: bool) -> DataFrame:
    """``node, doc_id, part``: within nodes, the groups of sets that their minwise tokens do not rule out.

    Groups of a single part are left out.  If ``by_part``, a group is named by its largest part, so
    that what several trees find near a part comes together, and that part's own members are left
    out; else each group has a name of its own and all its members.
    """
    # four and a half standard deviations below the number of tokens that such sets share on average
    least = likeness * TOKENS - 4.5 * (TOKENS * likeness * (1 - likeness)) ** 0.5
    schema = "node long, doc_id long, part long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, limits in whole_groups(batches, "node"):
            ids, names, parts = (table.column(c).to_numpy() for c in ("doc_id", "node", "part"))
            marks = np.frombuffer(b"".join(table.column("marks").to_pylist()), np.uint8).reshape(-1, TOKENS)
            found = [np.empty((3, 0), np.int64)]
            for a, b in zip(limits, limits[1:]):
                own, part = marks[a:b], parts[a:b]
                if (part == part[0]).all():
                    continue
                links, group = connecting_links(part, lambda i: (own == own[i]).sum(axis=1) >= least)
                for g in {int(group[i]) for i, _ in links}:
                    members = np.flatnonzero(group == g)
                    values, counts = np.unique(part[members], return_counts=True)
                    name = values[counts.argmax()] if by_part else names[a] ^ members[0]
                    if by_part:
                        members = members[part[members] != name]
                    found.append(np.stack([np.full(len(members), name), ids[a + members], part[members]]))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], schema=arrow)

    marks = map_batches(
        sets.select("doc_id", "tokens").join(parts, "doc_id"),
        lambda batch: {
            "doc_id": batch.column("doc_id"),
            "part": batch.column("part"),
            "marks": [np.frombuffer(t, np.uint8)[::8].tobytes() for t in batch.column("tokens").to_pylist()],
        },
        "doc_id long, part long, marks binary",
    )
    members = nodes.join(marks, "doc_id").select("node", "doc_id", "part", "marks")
    return members.repartition("node").sortWithinPartitions("node").mapInArrow(run, schema)


def linked_sets(sets: list[np.ndarray], parts: np.ndarray, likeness: float) -> list[tuple[int, int]]:
    """Links between sets of different parts with this Jaccard likeness, enough of them to connect what is linked."""
    sizes = np.array([len(s) for s in sets])
    values, place = np.unique(np.concatenate(sets), return_inverse=True)
    owners = np.repeat(np.arange(len(sets)), sizes)[np.argsort(place, kind="stable")]
    ends = np.cumsum(np.bincount(place, minlength=len(values)))
    limits, own = np.concatenate([[0], ends]), np.cumsum(sizes)
    share, whole = round(likeness * 10_000), 10_000

    def alike(i: int) -> np.ndarray:
        held = place[own[i] - sizes[i] : own[i]]
        first, count = limits[held], limits[held + 1] - limits[held]
        at = np.arange(count.sum()) + np.repeat(first - np.cumsum(count) + count, count)
        shared = np.bincount(owners[at], minlength=len(sets))
        return whole * shared >= share * (sizes + sizes[i] - shared)

    return connecting_links(parts, alike)[0]


def _confirmed(groups: DataFrame, docs: DataFrame, size: int, likeness: float) -> DataFrame:
    """``part, other``: parts linked within groups, checked on the full sets; enough links to connect what is linked."""
    schema = "part long, other long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("node", "part", "text"))))
        for _, members in groupby(rows, lambda row: row[0].as_py()):
            # only the sets are held, not the texts
            parts, sets = zip(*((part.as_py(), shingles(text.as_py(), size)) for _, part, text in members))
            links = linked_sets(list(sets), np.array(parts), likeness)
            if links:
                columns = zip(*((parts[i], parts[j]) for i, j in links))
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=arrow)

    # only the members' texts are shuffled: Spark drops the others first if the members' side has a comparison
    members = stored(groups.withColumn("needed", F.lit(1)), "near-duplicate-groups").where("needed > 0")
    members = members.join(docs, "doc_id").select("node", "part", "text")
    return stored(members.repartition("node").sortWithinPartitions("node").mapInArrow(run, schema), "near-duplicate-links")


def near_duplicates(docs: DataFrame, size: int = 5, likeness: float = 0.8) -> DataFrame:
    """Group documents whose sets of ``size``-word runs have at least this Jaccard likeness.

    Returns ``doc_id, n_shingles, component_id, kept`` for each document: the size of its set,
    the smallest id that links reach from it, and whether that is its own.  Documents with
    equal sets are compared as one.  A text with fewer words is one run of them all; a null
    text or one without words has an empty set and links with nothing.  Ids must be distinct
    and not null; other columns are ignored.  Every link is confirmed on full sets.  A pair of
    this likeness is compared, or connected by others, with a chance above 0.9999, however many
    documents are alike.
    """
    docs = docs.select("doc_id", text_column())
    sets = stored(_described(docs, size), "near-duplicate-sets")
    full = sets.where("n_shingles > 0")
    first = stored(full.groupBy("n_shingles", "set_hash").agg(F.min("doc_id").alias("first")), "near-duplicate-sets")
    distinct = full.join(first.select(F.col("first").alias("doc_id")), "doc_id").select("doc_id", "tokens")
    distinct = stored(distinct, "near-duplicate-sets")
    parts = _parts(distinct, docs, size, likeness).withColumnRenamed("doc_id", "first")
    owner = sets.join(first, ["n_shingles", "set_hash"], "left").join(parts, "first", "left")
    return owner.select(
        "doc_id", "n_shingles", F.coalesce("part", "doc_id").alias("component_id")
    ).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def near_duplicates_job(spark: SparkSession, folder: str, size: int = 2, likeness: float = 0.8) -> DataFrame:
    """Near-duplicate groups of the stored documents by their two-word runs."""
    return near_duplicates(read_documents(spark, folder), size, likeness)
