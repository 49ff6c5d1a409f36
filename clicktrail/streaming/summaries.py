"""Live summaries kept current as events stream in.

A click or tap of any age can change a summary (a late click can even convert an old
tap), so no watermark could keep these exact.  Instead each stream keeps exact,
compact state in Spark's state store: ``dropDuplicates`` on the event id (so a
repeated row counts once, even across batches and restarts) feeding a per-key
aggregate in update mode.  Each micro-batch appends the keys it changed to a log
(see ``state_log``) and rebuilds the stored summary, a row per button, from the
current values.  ``merge_changes`` shortens the log as a job of its own.  Summaries
are versions named by batch id; a batch re-run after a restart appends a newer attempt
of its version, and readers take the newest attempt.  Nothing is overwritten or
deleted; older versions are left for a retention policy to remove.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail import session
from clicktrail.plans.clicks import summary_from_link_totals
from clicktrail.plans.funnel import FUNNEL_COLUMNS, funnel_from_activity
from clicktrail.sources.tables import read_table, stream_table
from clicktrail.streaming import state_log

STATE_KEYS = {"link_totals": ["link_id"], "activity": ["kind", "link_id", "button_name", "mobile_number"]}


def _write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    """Append ``df`` as version ``batch_id``, in its own attempt partition.

    Nothing is overwritten: a batch replayed after a restart writes a newer attempt
    of the same version, and readers take the newest attempt.
    """
    attempt = time.time_ns()
    (
        df.withColumn("batch", F.lit(batch_id))
        .withColumn("attempt", F.lit(attempt))
        .write.mode("append")
        .partitionBy("batch", "attempt")
        .parquet(folder)
    )


def _newest_attempt(versions: DataFrame, batch_id: int) -> DataFrame:
    rows = versions.where(F.col("batch") == batch_id)
    newest = rows.agg(F.max("attempt")).first()[0]
    return rows.where(F.col("attempt") == newest).drop("batch", "attempt")


def latest_version(spark: SparkSession, folder: str) -> DataFrame:
    """The newest version written under ``folder``."""
    versions = spark.read.parquet(folder)
    newest = versions.agg(F.max("batch")).first()[0]
    return _newest_attempt(versions, newest)


def merge_changes(spark: SparkSession, store_dir: str) -> None:
    """Shorten the logs of the live summaries under ``store_dir``; run it as often as reading should stay fast."""
    for name, keys in STATE_KEYS.items():
        state_log.merge_changes(spark, f"{store_dir}/{name}", keys)


def start_click_summary(
    clicks: DataFrame, load_links, store_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep ``store_dir``/summary equal to the all-time button click summary."""
    session.use_disk_backed_state(clicks.sparkSession)
    per_link = clicks.dropDuplicates(["id"]).groupBy("link_id").agg(
        F.count(F.lit(1)).alias("n"), F.max("clicked_at").alias("last")
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        state_log.append_changes(changed, f"{store_dir}/link_totals", batch_id)
        current = state_log.current(changed.sparkSession, f"{store_dir}/link_totals", STATE_KEYS["link_totals"])
        _write_version(summary_from_link_totals(load_links(), current), f"{store_dir}/summary", batch_id)

    writer = (
        per_link.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{store_dir}/_checkpoints/summary")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _activity_from_totals(links: DataFrame, totals: DataFrame) -> DataFrame:
    """Per (button, mobile): taps and clicks with their latest times."""
    named = links.where(F.col("campaign_button_name").isNotNull()).select(
        F.col("id").alias("link_id"), F.col("campaign_button_name").alias("button_name"), "mobile_number"
    )
    clicked = totals.where("kind = 'click'").select("kind", "link_id", "n", "last").join(named, "link_id")
    is_tap = F.col("kind") == "tap"
    return (
        totals.where("kind = 'tap'").drop("link_id").unionByName(clicked.drop("link_id"))
        .groupBy("button_name", "mobile_number")
        .agg(
            F.sum(F.when(is_tap, F.col("n")).otherwise(0)).alias("taps"),
            F.max(F.when(is_tap, F.col("last"))).alias("last_tap"),
            F.sum(F.when(is_tap, 0).otherwise(F.col("n"))).alias("clicks"),
            F.max(F.when(~is_tap, F.col("last"))).alias("last_click"),
        )
    )


def start_button_funnel(
    taps: DataFrame, clicks: DataFrame, load_links, store_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep ``store_dir``/funnel equal to the all-time tap-to-click funnel.

    The state counts clicks per link, and taps per button and mobile.  Clicks meet the
    links only when the funnel is written, with the links as they then stand, so a click
    that arrives before its link counts as soon as the link is stored.
    """
    session.use_disk_backed_state(taps.sparkSession)
    none = F.lit(None).cast("string")
    tap_events = taps.select("id", none.alias("link_id"), "button_name", "mobile_number", "clicked_at")
    click_events = clicks.select("id", "link_id", none.alias("button_name"), none.alias("mobile_number"), "clicked_at")
    events = tap_events.withColumn("kind", F.lit("tap")).unionByName(click_events.withColumn("kind", F.lit("click")))
    keys = STATE_KEYS["activity"]
    state = events.dropDuplicates(["kind", "id"]).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.max("clicked_at").alias("last")
    )

    def handle(changed: DataFrame, batch_id: int) -> None:
        state_log.append_changes(changed, f"{store_dir}/activity", batch_id)
        current = state_log.current(changed.sparkSession, f"{store_dir}/activity", keys)
        act = _activity_from_totals(load_links(), current)
        _write_version(funnel_from_activity(act).select(*FUNNEL_COLUMNS), f"{store_dir}/funnel", batch_id)

    writer = (
        state.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{store_dir}/_checkpoints/funnel")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_click_summary_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the stored clicks through the live summary until caught up; return the summary."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "stream_click_summary")
    query = start_click_summary(
        stream_table(spark, base_dir, "link_clicks"), lambda: read_table(spark, base_dir, "links"), store
    )
    query.awaitTermination()
    return latest_version(spark, f"{store}/summary")


def stream_button_funnel_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the stored taps and clicks through the live funnel until caught up; return it."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "stream_button_funnel")
    query = start_button_funnel(
        stream_table(spark, base_dir, "button_clicks"),
        stream_table(spark, base_dir, "link_clicks"),
        lambda: read_table(spark, base_dir, "links"),
        store,
    )
    query.awaitTermination()
    return latest_version(spark, f"{store}/funnel")
