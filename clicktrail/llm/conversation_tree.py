"""The tree of all conversation beginnings, and what sharing each of them saves.

Conversations that begin with the same turns share a path from the root.  A model that reads them
needs to work out a shared beginning only once.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.llm.batches import stored
from clicktrail.llm.tree_totals import subtree_totals
from clicktrail.llm.turns import NO_TURNS, in_order

_WORD = r"[^\x20\x09-\x0D]+"
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def said() -> Column:
    """A hash of who speaks and what; null counts as empty."""
    role = F.coalesce("role", F.lit(""))
    return F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, F.coalesce("text", F.lit(""))), 256))


def conversation_tree(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each distinct beginning of the conversations, the empty one included.

    ``turns`` has ``conv_id, turn, role, text``; ``conversations`` has every ``conv_id``, also of
    conversations without a turn.  A beginning is named by the smallest ``conv_id`` that has it and
    its ``depth`` in turns; ``parent_conv_id`` names that without its last turn.  ``n_convs`` have
    it, ``n_children`` go on from it in different ways, and ``n_leaves`` ways in all lead to an end
    that nobody goes on from.  ``saved_tokens`` are the words that needn't be read again if each
    turn of the beginnings from here on is read once.  ``ends_sha256`` digests the ids of the
    conversations that end here, in order.

    Repeated rows are turns of their own; null roles and texts are empty; rows without a
    ``conv_id`` go; other columns are left out; without any conversation there is no row.
    """
    words = F.regexp_count(F.coalesce("text", F.lit("")), F.lit(_WORD)).cast("long").alias("words")
    turns = in_order(turns.select("conv_id", "turn", said().alias("told"), words), F.col("told"))
    turns = stored(turns.select("conv_id", "place", "before", "prefix", "last", "words"), "conversation-turns")
    members = [F.count("*").alias("n_convs"), F.min("conv_id").alias("conv_id")]
    nodes = turns.groupBy(F.col("prefix").alias("node")).agg(
        *members, F.first("before").alias("parent"), F.first("place").alias("depth"), F.first("words").alias("words")
    )
    everyone = conversations.where("conv_id IS NOT NULL").select("conv_id").distinct()
    root = everyone.agg(*members).where("n_convs > 0").select(
        F.lit(NO_TURNS).alias("node"), "n_convs", "conv_id",
        F.lit(None).cast("binary").alias("parent"), F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("words"),
    )
    nodes = stored(nodes.unionByName(root), "conversation-tree")
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    nodes = nodes.join(parents, "parent", "left").join(children, "node", "left").fillna(0, ["n_children"])
    nodes = nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"), "saved_tokens": (F.col("n_convs") - 1) * F.col("words")})
    nodes = stored(nodes, "conversation-tree")
    totals = subtree_totals(nodes, ["n_leaves", "saved_tokens"])
    ends = turns.where("last").select(F.col("prefix").alias("node"), "conv_id")
    silent = everyone.join(turns.where("place = 1"), "conv_id", "left_anti").select(F.lit(NO_TURNS).alias("node"), "conv_id")
    digests = id_digests(ends.union(silent)).withColumnRenamed("digest", "ends_sha256")
    found = nodes.drop("n_leaves", "saved_tokens").join(totals, "node").join(digests, "node", "left")
    return found.fillna(hashlib.sha256().hexdigest(), ["ends_sha256"]).select(COLUMNS)


def id_digests(members: DataFrame) -> DataFrame:
    """``node, digest``: the SHA-256 of each node's ids, ascending and joined by commas.

    A digest must be fed in order, but writing out the ids is most of the work.  So tasks that hold
    neighbouring ids first join theirs for each node; one task then feeds the pieces of a node
    to its digest as they come, and never holds them all.
    """
    dealt = members.repartitionByRange("conv_id").withColumn("piece", F.spark_partition_id())
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    pieces = dealt.groupBy("node", "piece").agg(F.array_join(ids, ",").alias("ids"))
    schema = "node binary, digest string"
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            found = []
            for own, text in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if own == node:
                    digest.update(b",")
                else:
                    if node is not None:
                        found.append({"node": node, "digest": digest.hexdigest()})
                    node, digest = own, hashlib.sha256()
                digest.update(text.encode())
            yield pa.RecordBatch.from_pylist(found, schema=arrow)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"node": node, "digest": digest.hexdigest()}], schema=arrow)

    return pieces.repartition("node").sortWithinPartitions("node", "piece").select("node", "ids").mapInArrow(run, schema)
