"""Always-on loggers: redirect hits become clicks, tap requests become taps.

Each micro-batch runs the batch ingest job on its rows.  The stored output is the
state: a request id already stored is skipped, so a request delivered twice (even
in different batches) and a batch replayed after a restart both add nothing.  The
anti-join reads only the day partitions the batch touches, because a repeated
request carries the same arrival time and so lands in the same day.  Reference
tables (links, campaigns) are read as they stand when each batch runs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from clicktrail import schemas, session
from clicktrail.plans import ingest
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_table, stream_table, table_path


def _batch_days(batch: DataFrame, time_column: str) -> list:
    """The UTC days a micro-batch touches: a few values, whatever the batch size."""
    return [r[0] for r in batch.select(F.to_date(time_column).alias("day")).distinct().collect()]


def _not_stored(rows: DataFrame, stored_folder: str, days: list) -> DataFrame:
    """Rows whose request id is not yet stored in the touched day partitions of the folder."""
    stored = sinks.read_if_exists(rows.sparkSession, stored_folder, None)
    if stored is None or not days:
        return rows
    seen = stored.where(F.col("day").isin(days)).select("request_id")
    return rows.join(seen, "request_id", "left_anti")


def _run(query_stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = query_stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def start_click_logger(
    hits: DataFrame,
    load_links: Callable[[], DataFrame],
    store_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Log a stream of redirect hits as clicks under ``store_dir``.

    Clicks go to ``link_clicks.parquet`` (partitioned by UTC day), unknown-code hits to
    ``redirect_hits_rejected`` (partitioned by day of arrival, replayable).  The
    stream's checkpoint lives in ``store_dir``/_checkpoints/clicks.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = _batch_days(batch, "received_at")
        classified = ingest.classify_hits(batch, load_links()).persist()
        clicks, unknown = ingest.split_hits(classified)
        sinks.append_by_day(_not_stored(clicks, table_path(store_dir, "link_clicks"), days), table_path(store_dir, "link_clicks"), "clicked_at", sort_by="link_id")
        sinks.append_by_day(
            _not_stored(unknown, f"{store_dir}/redirect_hits_rejected", days),
            f"{store_dir}/redirect_hits_rejected",
            "received_at",
        )
        classified.unpersist()
        batch.unpersist()

    return _run(hits, handle, f"{store_dir}/_checkpoints/clicks", available_now)


def start_tap_logger(
    requests: DataFrame,
    load_campaigns: Callable[[], DataFrame],
    store_dir: str,
    *,
    available_now: bool = True,
) -> StreamingQuery:
    """Log a stream of tap requests as taps under ``store_dir``.

    Taps go to ``button_clicks.parquet`` (partitioned by UTC day); rejected requests, with
    their reason and arrival time, to ``tap_requests_rejected``.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = _batch_days(batch, "received_at")
        classified = ingest.classify_taps(batch, load_campaigns()).persist()
        taps, rejected = ingest.split_taps(classified)
        sinks.append_by_day(_not_stored(taps, table_path(store_dir, "button_clicks"), days), table_path(store_dir, "button_clicks"), "clicked_at", sort_by="button_name")
        sinks.append_by_day(
            _not_stored(rejected, f"{store_dir}/tap_requests_rejected", days),
            f"{store_dir}/tap_requests_rejected",
            "received_at",
        )
        classified.unpersist()
        batch.unpersist()

    return _run(requests, handle, f"{store_dir}/_checkpoints/taps", available_now)


def _logged(spark: SparkSession, store_dir: str, name: str) -> DataFrame:
    """What a logger has stored so far, which may be nothing."""
    schema = StructType([StructField("request_id", StringType()), *schemas.TABLES[name].fields])
    return spark.read.schema(schema).parquet(table_path(store_dir, name))


def stream_link_clicks_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the stored redirect hits through the click logger until caught up; return the clicks."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "stream_link_clicks")
    query = start_click_logger(
        stream_table(spark, base_dir, "redirect_hits"), lambda: read_table(spark, base_dir, "links"), store
    )
    query.awaitTermination()
    return _logged(spark, store, "link_clicks").select(*ingest.LOGGED_CLICK_COLUMNS)


def stream_button_taps_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the stored tap requests through the tap logger until caught up; return the taps."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "stream_button_taps")
    query = start_tap_logger(
        stream_table(spark, base_dir, "tap_requests"), lambda: read_table(spark, base_dir, "campaigns"), store
    )
    query.awaitTermination()
    return _logged(spark, store, "button_clicks").select(*ingest.LOGGED_TAP_COLUMNS)


def replay_rejected_hits(spark: SparkSession, store_dir: str, links: DataFrame) -> DataFrame:
    """Log the stored unknown-code hits whose code is now a stored link.

    A hit can arrive before its link is stored; the click logger keeps it among the
    rejected hits.  Replaying resolves those hits against the links as they stand
    now, appends the clicks that are not stored yet, and returns them.  Hits that
    still match no link stay where they are, ready for a later replay.
    """
    rejected = spark.read.parquet(f"{store_dir}/redirect_hits_rejected").select(
        "request_id", "received_at", "code", "headers"
    )
    classified = ingest.classify_hits(rejected, links)
    stored = sinks.read_if_exists(spark, table_path(store_dir, "link_clicks"), None)
    if stored is not None:
        classified = classified.join(stored.select("request_id"), "request_id", "left_anti")
    clicks, _ = ingest.split_hits(sinks.materialize(classified))
    sinks.append_by_day(clicks, table_path(store_dir, "link_clicks"), "clicked_at", sort_by="link_id")
    return clicks
