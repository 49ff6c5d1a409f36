"""Session settings every job relies on, and the shared work folder.

Jobs receive the caller's ``SparkSession``.  They pin the session time zone to UTC,
because day bounds and the time formats of exports are defined in UTC, and keep
adaptive execution on so that Spark can coalesce small shuffle partitions, split
skewed join partitions and turn joins against small runtime results into broadcast
joins after measuring them.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import SparkSession

_SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs depend on to ``spark`` and return it."""
    for key, value in _SESSION_SETTINGS.items():
        if spark.conf.get(key, None) != value:
            spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir`` or the SparkContext's checkpoint folder.
    Jobs never fall back to a machine-local folder: on a cluster only a shared folder
    survives the loss of an executor, so a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "set spark.checkpoint.dir (or SparkContext.setCheckpointDir) to a shared folder"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh folder below the checkpoint root for one run of one job."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{checkpoint_root(spark)}/{purpose}/{stamp}-{uuid.uuid4().hex[:8]}"


ROCKSDB_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_disk_backed_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session's configuration names a provider.

    The live summaries remember every event id they have seen, so their state grows
    with the data; RocksDB keeps it on the executors' local disks (checkpointed with
    the stream) instead of in executor memory.
    """
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.sparkContext.getConf().contains(key) and spark.conf.get(key, None) in (None, "", _MEMORY_STATE_STORE):
        spark.conf.set(key, ROCKSDB_STATE_STORE)


_MEMORY_STATE_STORE = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
