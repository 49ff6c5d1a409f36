"""Shared ways of running Python over text columns in bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from clicktrail.session import checkpoint_root, prepare, run_folder

BATCH_BYTES = 1 << 20
_JOIN_FILTER = {
    "applicationSideScanSizeThreshold": "1MB",
    "creationSideThreshold": "1GB",
    "expectedNumItems": "4000000",
    "numBits": str(1 << 25),
}


def start(spark: SparkSession) -> SparkSession:
    """Bound the Arrow batches by bytes, so that very long texts never pile up in one batch."""
    prepare(spark)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(BATCH_BYTES))
    # joins that need few of the texts drop the others before the shuffle, also in small corpora
    # and also where those needed are millions, in a filter of 4 MB
    for name, value in _JOIN_FILTER.items():
        spark.conf.set(f"spark.sql.optimizer.runtime.bloomFilter.{name}", value)
    checkpoint_root(spark)
    return spark


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return start(spark).read.parquet(f"{folder}/documents.parquet")


def text_column(name: str = "text") -> Column:
    """A text column with null read as the empty text."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], dict], schema: str) -> DataFrame:
    """Apply ``function`` to each Arrow batch; it returns the columns of ``schema`` by name."""
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                columns = function(batch)
                yield pa.RecordBatch.from_arrays([pa.array(columns[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, schema)


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` to a fresh folder that all executors share and read it back.

    Cuts the lineage, so that a lost executor never repeats the work before this point.
    """
    spark = df.sparkSession
    path = run_folder(spark, purpose)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, list[int]]]:
    """Tables of whole groups from batches sorted by ``key``, with the limits of the groups.

    Only the rows of a group that may go on in the next batch are held back.
    """
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        last = int(np.searchsorted(keys, keys[-1]))
        if last or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            ready = [*held, batch.slice(0, last)] if last else held
            held = []
            yield _with_limits(pa.Table.from_batches(ready), key)
        held.append(batch.slice(last))
    if held:
        yield _with_limits(pa.Table.from_batches(held), key)


def _with_limits(table: pa.Table, key: str) -> tuple[pa.Table, list[int]]:
    keys = table.column(key).to_numpy()
    return table, [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
