"""Totals over every subtree of a very large tree, by parallel tree contraction."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.batches import stored


def subtree_totals(tree: DataFrame, values: list[str]) -> DataFrame:
    """``node`` and, for each of ``values``, the sum over the node and all below it.

    ``tree`` has one row per ``node`` with its ``parent`` (null for a root).  Two steps alternate
    until no node is left.  Rake: leaves are done; they hand their totals to their parents and go.
    Compress: nodes with one child left go too, and only the bottom of such a chain stays, under
    the parent of its top.  As every inner node then has two children or more, each turn at least
    halves the leaves, however deep the tree is.  At last the chains are expanded again, the
    latest first: a node's total is that of its chain below it plus that of the bottom.
    """
    # what a node hands to its parent besides its own total: the values of chains cut out between them
    between = [F.lit(0).cast("long").alias(f"{v}_between") for v in values]
    live = stored(tree.select("node", "parent", *values, *between), "tree")
    done, chains = [], []
    while not live.isEmpty():
        inner = live.where("parent IS NOT NULL").select(F.col("parent").alias("node"), F.lit(True).alias("inner")).distinct()
        marked = stored(live.join(inner, "node", "left"), "tree-marked")
        leaves = marked.where("inner IS NULL")
        done.append(leaves.select("node", *values))
        given = leaves.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
        given = given.agg(*[F.sum(F.col(v) + F.col(f"{v}_between")).alias(f"{v}_given") for v in values])
        raked = {v: F.col(v) + F.coalesce(f"{v}_given", F.lit(0)) for v in values}
        rest = marked.where("inner").join(given, "node", "left").withColumns(raked)
        live, chain = _without_chains(stored(rest.select(live.columns), "tree-raked"), values)
        if chain is not None:
            chains.append(chain)
    known = reduce(DataFrame.union, done, tree.select("node", *values).limit(0))
    for chain in reversed(chains):
        below = known.select(F.col("node").alias("bottom"), *[F.col(v).alias(f"{v}_below") for v in values])
        totals = [(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values]
        known = known.union(stored(chain.join(below, "bottom").select("node", *totals), "tree-expanded"))
    return known


def _without_chains(tree: DataFrame, values: list[str]) -> tuple[DataFrame, DataFrame | None]:
    """The tree without its nodes of one child; and those nodes, each with the bottom of its chain.

    The values of a chain's node are summed from it to just above the bottom.  Each pass doubles
    how far a node sees down its chain.
    """
    children = tree.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node"))
    only = children.agg(
        F.count("*").alias("children"), F.min("node").alias("bottom"), *[F.min(f"{v}_between").alias(f"{v}_below") for v in values]
    )
    chain = tree.join(only.where("children = 1"), "node").withColumns({v: F.col(v) + F.col(f"{v}_below") for v in values})
    chain = stored(chain.select(*tree.columns, "bottom"), "chains")
    if chain.isEmpty():
        return tree, None
    going_on = True
    while going_on:
        ahead = chain.select(F.col("node").alias("bottom"), F.col("bottom").alias("further"), *[F.col(v).alias(f"{v}_ahead") for v in values])
        seen = chain.join(ahead, "bottom", "left")
        seen = seen.withColumns({v: F.col(v) + F.coalesce(f"{v}_ahead", F.lit(0)) for v in values})
        seen = seen.withColumn("bottom", F.coalesce("further", "bottom"))
        seen = stored(seen.select(*chain.columns, F.col("further").isNotNull().alias("moved")), "chains")
        chain, going_on = seen.drop("moved"), not seen.where("moved").isEmpty()
    tops = chain.join(chain.select(F.col("node").alias("parent")), "parent", "left_anti")
    between = [(F.col(v) + F.col(f"{v}_between")).alias(f"{v}_more") for v in values]
    tops = tops.select(F.col("bottom").alias("node"), F.col("parent").alias("above"), *between, F.lit(True).alias("moved"))
    kept = tree.join(chain.select("node"), "node", "left_anti").join(tops, "node", "left")
    kept = kept.withColumn("parent", F.when(F.col("moved"), F.col("above")).otherwise(F.col("parent")))
    kept = kept.withColumns({f"{v}_between": F.coalesce(f"{v}_more", f"{v}_between") for v in values})
    return stored(kept.select(tree.columns), "tree-compressed"), chain.select("node", "bottom", *values)
