"""Writers: appends to stored tables and CSV exports.

Jobs that both store rows and return them first checkpoint the rows to the shared
checkpoint folder.  The returned DataFrame then reads those files instead of
re-running a plan that anti-joins against the very table just appended to.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from clicktrail import session

# CSV options that quote a value holding a comma, quote, CR or LF, double inner
# quotes, write nothing for NULL or empty, never trim, and end lines with LF.
CSV_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "lineSep": "\n",
    "encoding": "UTF-8",
}


def materialize(df: DataFrame) -> DataFrame:
    """Cut ``df``'s lineage by checkpointing it to the shared checkpoint folder."""
    session.checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def store(df: DataFrame, purpose: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    Unlike :func:`materialize`, later steps read only the columns they need.
    """
    folder = session.run_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def read_if_exists(spark: SparkSession, folder: str | None, schema) -> DataFrame | None:
    """A previously written table folder, or ``None`` when nothing was written there yet."""
    if not folder:
        return None
    try:
        reader = spark.read if schema is None else spark.read.schema(schema)
        return reader.parquet(folder)
    except AnalysisException:
        return None


def not_stored(requests: DataFrame, *folders: str) -> DataFrame:
    """Requests whose ``request_id`` is in none of the folders written so far."""
    for folder in folders:
        stored = read_if_exists(requests.sparkSession, folder, "request_id string")
        if stored is not None:
            requests = requests.join(stored.select("request_id"), "request_id", "left_anti")
    return requests


def append_by_day(
    df: DataFrame, folder: str, time_column: str, sort_by: str | None = None, mode: str = "append"
) -> None:
    """Append rows partitioned by the UTC day of ``time_column``.

    A ``rebalance`` on the day lets adaptive execution size the write tasks: each
    day's rows go to few files, and a day holding a large share of rows is split
    across several tasks instead of landing on one.  With ``sort_by``, rows are sorted
    by that key inside each file, so Parquet's row-group statistics let a lookup of
    one key skip most of the table.
    """
    with_day = df.withColumn("day", F.to_date(F.col(time_column))).hint("rebalance", "day")
    if sort_by is not None:
        with_day = with_day.sortWithinPartitions("day", sort_by)
    with_day.write.mode(mode).partitionBy("day").parquet(folder)


def append(df: DataFrame, folder: str) -> None:
    df.write.mode("append").parquet(folder)


def write_csv(df: DataFrame, folder: str, headers: list[str]) -> None:
    """Write ``df`` as CSV part files under ``folder``, with ``headers`` as the header row.

    Each part file carries the header; parts keep the DataFrame's partition order, so
    a sorted DataFrame yields parts that concatenate in order.
    """
    renamed = df.toDF(*headers)
    writer = renamed.write.mode("errorifexists")
    for key, value in CSV_OPTIONS.items():
        writer = writer.option(key, value)
    writer.csv(folder)


def write_csv_by(df: DataFrame, folder: str, keys: list[str], *, header: bool = True) -> None:
    """Add ``df`` as CSV to ``folder``, split into a subfolder for each value of ``keys``.

    ``keys`` are the first columns of ``df`` and aren't repeated in the files.
    """
    writer = df.write.mode("append").partitionBy(*keys)
    for key, value in (CSV_OPTIONS | {"header": str(header).lower()}).items():
        writer = writer.option(key, value)
    writer.csv(folder)


def write_page_json(page: DataFrame, folder: str) -> None:
    """Write a page (rows carrying their page figures) as JSON lines, in page order.

    A page is bounded by its page size, so it is written as a single part file.
    """
    position = "serial" if "serial" in page.columns else "row_number"
    page.orderBy(position).coalesce(1).write.mode("errorifexists").json(folder)
