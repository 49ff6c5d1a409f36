"""A listing of a campaign media store, read with Spark's ``binaryFile`` source.

Only file metadata is selected, so Spark lists the files and never reads their
bytes; the listing has the same columns as the stored ``media_files`` table and
feeds :func:`clicktrail.plans.campaigns.audit_media_files` directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_media(spark: SparkSession, folder: str, *, recursive: bool = True) -> DataFrame:
    """(path, length, modification_time) of every file below ``folder``."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", str(recursive).lower())
    return reader.load(folder).select(
        F.col("path"), F.col("length"), F.col("modificationTime").alias("modification_time")
    )
