"""Readers for the stored tables, always with their fixed schema.

A table named ``name`` lives at ``<base_dir>/<name>.parquet`` (a file or a folder of
part files).  Readers select only what Spark needs later; column pruning and filter
pushdown reach the Parquet scan because nothing here materialises data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktrail import schemas
from clicktrail.sources.sinks import read_if_exists


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one stored table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(base_dir, name))


def read_tables(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, name) for name in names]


def read_whole(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Every column that a stored table's files hold, for jobs that rewrite the table.

    Loggers store more than the declared columns, such as the request behind an event, by
    which a repeated request is known.  The ``day`` of the folders is left out.
    """
    return spark.read.option("mergeSchema", "true").parquet(table_path(base_dir, name)).drop("day")


def read_with_added(spark: SparkSession, base_dir: str, store_dir: str, name: str) -> DataFrame:
    """A stored table together with the rows that jobs have appended to it under ``store_dir``.

    The files are listed now: rows that are appended later don't appear in the result.
    """
    table = read_table(spark, base_dir, name)
    if base_dir.rstrip("/") == store_dir.rstrip("/"):
        return table
    added = read_if_exists(spark, table_path(store_dir, name), schemas.TABLES[name])
    return table if added is None else table.unionByName(added.select(*table.columns))


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return bool(fs.getFileStatus(jvm_path).isDirectory())


def stream_table(spark: SparkSession, base_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a file stream, in file order, with its declared schema.

    Each micro-batch takes all files that are waiting, or at most ``max_files_per_trigger``.

    A table stored as a folder streams that folder; a table stored as one file
    streams its parent folder filtered to that file name.  New files appended to the
    folder are picked up by later micro-batches.
    """
    path = table_path(base_dir, name)
    reader = spark.readStream.schema(schemas.TABLES[name])
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir.rstrip("/"))
