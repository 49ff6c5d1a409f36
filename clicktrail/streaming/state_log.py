"""Current values by key, kept as a log of changes under one folder.

A micro-batch appends the keys that it changed and nothing else.  Readers take each key's newest
value from the last merged table and the changes since.  ``merge_changes`` writes that table; it
runs as a job of its own, as often as reading should stay fast.  Nothing is overwritten: a batch
that is repeated after a restart appends the same values once more.  Older files are left for a
retention policy to remove.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail.sources.sinks import read_if_exists

_VERSION = ["batch", "attempt"]


def append_changes(changed: DataFrame, folder: str, batch_id: int) -> None:
    """Add the full current values of the keys that a batch changed."""
    rows = changed.withColumns({"batch": F.lit(batch_id).cast("long"), "attempt": F.lit(time.time_ns())})
    rows.write.mode("append").partitionBy("batch").parquet(f"{folder}/changes")


def _versions(spark: SparkSession, folder: str) -> DataFrame | None:
    """All rows that may still hold a key's newest value, with their batch and attempt."""
    changes, merged = (read_if_exists(spark, f"{folder}/{part}", None) for part in ("changes", "merged"))
    if merged is None or changes is None:
        return changes
    upto, written = merged.agg(F.max(F.struct("upto", "written")).alias("v")).select("v.*").first()
    newest = merged.where((F.col("upto") == upto) & (F.col("written") == written)).drop("upto", "written")
    return newest.unionByName(changes.where(F.col("batch") > upto))


def _newest(versions: DataFrame, keys: list[str]) -> DataFrame:
    values = [c for c in versions.columns if c not in keys]
    newest = F.max_by(F.struct(*values), F.struct(*_VERSION)).alias("newest")
    return versions.groupBy(*keys).agg(newest).select(*keys, "newest.*")


def current(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame | None:
    """One row per key with its newest values; None before the first batch.  Keys may be NULL."""
    versions = _versions(spark, folder)
    return None if versions is None else _newest(versions, keys).drop(*_VERSION)


def merge_changes(spark: SparkSession, folder: str, keys: list[str]) -> None:
    """Write every key's newest values as one table, so that earlier changes needn't be read again."""
    versions = _versions(spark, folder)
    if versions is None:
        return
    upto = versions.agg(F.max("batch")).first()[0]
    if upto is not None:
        rows = _newest(versions, keys).withColumns({"upto": F.lit(upto), "written": F.lit(time.time_ns())})
        rows.write.mode("append").partitionBy("upto", "written").parquet(f"{folder}/merged")
