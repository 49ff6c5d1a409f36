"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.batches import stored


class Joined:
    """Sets of small integers that are joined while links are found within one task."""

    def __init__(self, count: int):
        self._above = list(range(count))

    def root(self, i: int) -> int:
        above = self._above
        while above[i] != i:
            above[i] = above[above[i]]
            i = above[i]
        return i

    def join(self, i: int, j: int) -> None:
        """Join two sets; the smaller root stays."""
        i, j = self.root(i), self.root(j)
        self._above[max(i, j)] = min(i, j)


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``id, component_id``: the smallest id that links reach, for every linked id but the smallest itself.

    Alternates two steps until nothing changes: each id hands its larger neighbours, then
    its smaller ones, to the smallest neighbour.  The number of rounds grows with the
    logarithm of the longest path, and no id's neighbours are ever gathered in one row.
    """
    edges = stored(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        "components",
    )
    before = None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("component_id"))
        before = state
        both = edges.select(F.col("high").alias("id"), F.col("low").alias("other")).union(edges.select("low", "high"))
        least = both.groupBy("id").agg(F.min("other").alias("least"))
        least = least.select("id", F.least("id", "least").alias("least"))
        large = both.where(F.col("other") > F.col("id")).join(least, "id")
        # dealt by one column, so that the next three steps need no shuffle of their own
        large = large.select(F.col("other").alias("high"), F.col("least").alias("low")).repartition("high").distinct()
        lowest = large.groupBy("high").agg(F.min("low").alias("lowest"))
        rest = large.join(lowest, "high").where(F.col("low") > F.col("lowest")).select("low", "lowest")
        edges = stored(rest.union(lowest).toDF("high", "low").distinct(), "components")
