"""Find all pairs of nearly parallel embeddings with cover trees.

A cover tree nests groups of vectors whose radii halve from level to level.  Two trees are
walked together: a pair of groups is dropped when their centres are further apart than both
radii and the threshold allow, counted whole when every pair in it must be close enough,
and compared vector by vector at the leaves.  The result is exact.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import map_batches, start, stored
from clicktrail.llm.components import Joined, connected_components

BLOCK_ROWS = 6000
LEAF = 256
_SLACK = 1e-9


@dataclass
class Group:
    """Vectors within ``radius`` of ``centre``, by their row numbers."""

    rows: np.ndarray
    centre: np.ndarray
    radius: float
    parts: list["Group"] = field(default_factory=list)


def cover_tree(vectors: np.ndarray, rows: np.ndarray) -> Group:
    """Nest ``rows`` in groups of halving radii, as far as that gathers vectors at all."""
    centre = vectors[rows[0]]
    away = np.sqrt(np.maximum(((vectors[rows] - centre) ** 2).sum(axis=1), 0))
    group = Group(rows, centre, float(away.max()))
    if len(rows) <= LEAF or group.radius < 1e-6:
        return group
    left, parts, alone = rows, [], []
    while len(left):
        near = ((vectors[left] - vectors[left[0]]) ** 2).sum(axis=1) <= (group.radius / 2) ** 2
        near[0] = True
        (parts if near.sum() > LEAF // 8 else alone).append(left[near])
        left = left[~near]
        if len(parts) + len(alone) >= 64 and len(left):  # far apart from each other: no smaller groups to find
            alone.append(left)
            break
    if not parts:
        return group
    group.parts = [cover_tree(vectors, p) for p in parts]
    if alone:
        rest = np.concatenate(alone)
        group.parts.append(Group(rest, centre, group.radius))
    return group


class Links:
    """Counts links of weighted vectors and joins what is linked."""

    def __init__(self, vectors: np.ndarray, copies: np.ndarray, cosine: float):
        self.vectors, self.copies, self.cosine = vectors, copies, cosine
        self.reach = float(np.sqrt(2 - 2 * cosine))
        self.counts, self.joined = np.zeros(len(vectors), np.int64), Joined(len(vectors))

    def between(self, a: Group, b: Group) -> None:
        """Find the links from ``a`` to ``b``; given the same group twice, those inside it."""
        apart = float(np.sqrt(((a.centre - b.centre) ** 2).sum()))
        if apart - a.radius - b.radius > self.reach + _SLACK:
            return
        if a is b and 2 * a.radius < self.reach - _SLACK or a is not b and apart + a.radius + b.radius < self.reach - _SLACK:
            self._count_all(a, b)
        elif a is b and a.parts:
            for i, part in enumerate(a.parts):
                for other in a.parts[i:]:
                    self.between(part, other)
        elif a.parts and (a.radius >= b.radius or not b.parts):
            for part in a.parts:
                self.between(part, b)
        elif b.parts:
            for part in b.parts:
                self.between(a, part)
        else:
            self._compare(a, b)

    def _count_all(self, a: Group, b: Group) -> None:
        first = int(a.rows[0])
        if a is b:
            self.counts[a.rows] += self.copies[a.rows].sum() - self.copies[a.rows]
        else:
            self.counts[a.rows] += self.copies[b.rows].sum()
            self.counts[b.rows] += self.copies[a.rows].sum()
        for row in {*a.rows.tolist(), *b.rows.tolist()}:
            self.joined.join(first, row)

    def _compare(self, a: Group, b: Group) -> None:
        for i in range(0, len(a.rows), 1024):
            rows = a.rows[i : i + 1024]
            near = self.vectors[rows] @ self.vectors[b.rows].T >= self.cosine
            if a is b:
                near[np.arange(len(rows)), np.arange(i, i + len(rows))] = False
            else:
                self.counts[b.rows] += self.copies[rows] @ near
            self.counts[rows] += near @ self.copies[b.rows]
            for x, y in zip(*np.nonzero(near)):
                self.joined.join(int(rows[x]), int(b.rows[y]))


def _directions(vectors: DataFrame) -> DataFrame:
    """``vec_id, direction, direction_hash``: unit vectors in double precision; null for those without one."""

    def scale(batch):
        found = []
        for values in batch.column("embedding").to_pylist():
            vector = np.array([np.nan if v is None else v for v in values or [np.nan]], float)
            largest = np.abs(vector).max() if len(vector) else 0.0
            if np.isfinite(largest) and largest > 0:
                vector = vector / largest
                found.append((vector / np.sqrt(vector @ vector)).tobytes())
            else:
                found.append(None)
        hashes = [None if v is None else xxhash.xxh3_64_intdigest(v) - 2**63 for v in found]
        return {"vec_id": batch.column("vec_id"), "direction": found, "direction_hash": hashes}

    return map_batches(vectors.select("vec_id", "embedding"), scale, "vec_id long, direction binary, direction_hash long")


def _blocks(distinct: DataFrame, rows: int) -> DataFrame:
    """``vec_id, direction, copies, block``: vectors dealt to blocks of about ``rows``."""
    count = max(1, -(-distinct.count() // rows))
    return distinct.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")), count


def vector_duplicates(vectors: DataFrame, cosine: float = 0.95, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Link all vectors whose cosine is at least ``cosine`` and group what is linked.

    Returns ``vec_id, n_links, component_id, kept`` for each vector: how many others it is linked
    with, the smallest id that links reach, and whether that is its own.  A vector that is
    null, empty or zero, or has a null or non-finite component, links with nothing.  Vectors of
    different lengths never link.  Ids must be distinct and not null; other columns are ignored.

    Vectors of equal direction are compared once.  The others are dealt to blocks, and each
    pair of blocks is one task that walks two cover trees, so memory is bounded by the block
    and work grows with the square of the number of vectors where they lie too far apart to
    gather in groups.
    """
    if not 0 < cosine <= 1:
        raise ValueError("cosine must lie between 0 and 1")
    every = stored(_directions(vectors), "vectors")
    known = every.where("direction is not null")
    equal = stored(known.groupBy("direction_hash").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")), "vectors")
    distinct = known.join(equal.select(F.col("first").alias("vec_id"), "copies"), "vec_id").select("vec_id", "direction", "copies")
    placed, count = _blocks(distinct, block_rows)
    own = F.col("block")
    others = F.sequence(F.lit(0), F.lit(count - 1))
    pairs = placed.select("vec_id", "direction", "copies", "block", F.explode(others).alias("other")).select(
        "vec_id", "direction", "copies", "block",
        (F.least(own, "other").cast("long") * count + F.greatest(own, F.col("other"))).alias("pair"),
    )
    schema = "vec_id long, n_links long, root long"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(key: tuple, table: pa.Table) -> pa.Table:
        table, parts = table.sort_by("vec_id"), []
        ids, copies, blocks = (table.column(c).to_numpy() for c in ("vec_id", "copies", "block"))
        directions = table.column("direction").to_pylist()
        lengths = np.array([len(d) for d in directions])
        for length in np.unique(lengths):
            rows = np.flatnonzero(lengths == length)
            unit = np.frombuffer(b"".join(directions[i] for i in rows), float).reshape(len(rows), -1)
            links = Links(unit, copies[rows], cosine)
            sides = [np.flatnonzero(blocks[rows] == b) for b in np.unique(blocks[rows])]
            if key[0].as_py() // count == key[0].as_py() % count:
                tree = cover_tree(unit, sides[0])
                links.between(tree, tree)
            elif len(sides) == 2:
                links.between(*(cover_tree(unit, side) for side in sides))
            found = np.flatnonzero(links.counts)
            roots = [int(ids[rows[links.joined.root(int(i))]]) for i in found]
            columns = (ids[rows[found]], links.counts[found], roots)
            parts.append(pa.Table.from_arrays([pa.array(c, pa.int64()) for c in columns], schema=arrow))
        return pa.concat_tables(parts)

    links = stored(pairs.groupBy("pair").applyInArrow(run, schema), "vectors")
    counts = links.groupBy(F.col("vec_id").alias("first")).agg(F.sum("n_links").alias("links"))
    components = connected_components(links, "vec_id", "root").withColumnRenamed("id", "first")
    found = every.select("vec_id", "direction_hash").join(equal, "direction_hash", "left")
    found = found.join(counts, "first", "left").join(components, "first", "left")
    return found.select(
        "vec_id",
        (F.coalesce("links", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("n_links"),
        F.coalesce("component_id", "first", "vec_id").alias("component_id"),
    ).withColumn("kept", F.col("vec_id") == F.col("component_id"))


def vector_duplicates_job(spark: SparkSession, folder: str, cosine: float = 0.95) -> DataFrame:
    """Near-duplicate groups of the stored embeddings, whatever their labels."""
    return vector_duplicates(start(spark).read.parquet(f"{folder}/embeddings.parquet"), cosine)
