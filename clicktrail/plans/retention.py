"""Keep the stored tables small: rewrite event logs by day, and delete people who have gone quiet.

Both jobs write whole tables to a new folder and leave their input as it is, so they can be
started again at any time.  The reports read the new folder like any other.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import session
from clicktrail.functions.text import digits
from clicktrail.operators.events import hash_side, one_per_id
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_whole, table_path

#: Within a day's files, rows are sorted by what they are looked up by.
EVENT_TABLES = {"link_clicks": "link_id", "button_clicks": "button_name"}
RETENTION_DAYS = 180


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def compact_event_tables_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Rewrite clicks and taps under ``target_dir``, one row per event and few files per UTC day.

    Returns, per table and day, the events kept and the copies removed.  Late rows go to the day
    of their event.  Counts come from the day folders, not from another pass over the events.
    """
    session.prepare(spark)
    target = target_dir or session.run_folder(spark, "compact_event_tables")
    reports = []
    for name, lookup in EVENT_TABLES.items():
        events = read_whole(spark, base_dir, name)
        before = events.groupBy(F.to_date("clicked_at").alias("day")).agg(F.count(F.lit(1)).alias("n"))
        sinks.append_by_day(one_per_id(events), table_path(target, name), "clicked_at", sort_by=lookup, mode="errorifexists")
        kept = sinks.read_if_exists(spark, table_path(target, name), "day date")
        days = before.withColumn("events", F.lit(0))
        if kept is not None:
            written = kept.groupBy("day").agg(F.count(F.lit(1)).alias("events")).withColumn("n", F.lit(0))
            days = days.unionByName(written)
        days = days.groupBy("day").agg(F.sum("events").cast("bigint").alias("events"), F.sum("n").cast("bigint").alias("n"))
        reports.append(days.select(F.lit(name).alias("table_name"), "day", "events", (F.col("n") - F.col("events")).alias("copies_removed")))
    return _union(reports)


def inactive_recipients(links: DataFrame, clicks: DataFrame, taps: DataFrame, days: int, as_of: dt.datetime | None = None) -> DataFrame:
    """``recipient`` of everyone whose latest activity lies more than ``days`` times 24 hours before ``as_of``.

    A recipient is the digits of a mobile number.  Links sent to them, clicks on those links and
    their taps are activity.  ``as_of`` defaults to the latest instant in the three tables.
    """
    micros = lambda column: F.unix_micros(column)
    last_clicks = clicks.groupBy(F.col("link_id").alias("id")).agg(F.max("clicked_at").alias("last_click"))
    sent = links.select("id", "mobile_number", "created_at").join(last_clicks, "id", "left")
    active = sent.select(digits("mobile_number").alias("recipient"), F.greatest("created_at", "last_click").alias("at"))
    active = active.union(taps.select(digits("mobile_number"), "clicked_at"))
    last = sinks.materialize(active.groupBy("recipient").agg(F.max("at").alias("last")))
    if as_of is None:  # clicks on links that are gone are nobody's activity, but they tell the time
        end = _union([last.select("last"), clicks.select(F.col("clicked_at").alias("last"))]).agg(F.max(micros("last"))).scalar()
    else:
        end = micros(F.lit(as_of))
    limit = end - F.lit(days * 86_400_000_000)
    return last.where(F.col("recipient").isNotNull() & (micros("last") < limit)).select("recipient")


def purge_inactive_recipients_job(
    spark: SparkSession, base_dir: str, target_dir: str | None = None, days: int = RETENTION_DAYS, as_of: dt.datetime | None = None
) -> DataFrame:
    """Write links, clicks and taps under ``target_dir`` without those of inactive recipients.

    Returns the table and id of every record left out.  Clicks go with their link, whoever made
    them.  Rows whose number is missing or has no digit belong to nobody and stay.
    """
    session.prepare(spark)
    target = target_dir or session.run_folder(spark, "purge_inactive_recipients")
    links, clicks, taps = [read_whole(spark, base_dir, name) for name in ("links", "link_clicks", "button_clicks")]
    gone = sinks.store(inactive_recipients(links, clicks, taps, days, as_of), "inactive_recipients")

    def split(table: DataFrame, key, removed: DataFrame) -> tuple[DataFrame, DataFrame]:
        keyed = table.withColumn("_key", key)
        removed = hash_side(removed.toDF("_key"))
        return keyed.join(removed, "_key", "left_anti").drop("_key"), keyed.join(removed, "_key", "left_semi").select("id").distinct()

    kept_links, gone_links = split(links, digits("mobile_number"), gone)
    gone_links = sinks.store(gone_links, "inactive_recipients")
    kept_clicks, gone_clicks = split(clicks, F.col("link_id"), gone_links)
    kept_taps, gone_taps = split(taps, digits("mobile_number"), gone)
    kept_links.write.mode("errorifexists").parquet(table_path(target, "links"))
    for name, kept in (("link_clicks", kept_clicks), ("button_clicks", kept_taps)):
        sinks.append_by_day(kept, table_path(target, name), "clicked_at", sort_by=EVENT_TABLES[name], mode="errorifexists")
    removed = {"links": gone_links, "link_clicks": gone_clicks, "button_clicks": gone_taps}
    return _union([ids.select(F.lit(name).alias("table_name"), "id") for name, ids in removed.items()])
