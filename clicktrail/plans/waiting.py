"""Jobs over requests that wait to be stored: all four kinds in one run, and taps that came too early.

Both jobs append to the tables under a store folder and skip what is stored there, request by
request.  So a run that broke off between two writes is simply started again: it adds what is
missing and nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas, session
from clicktrail.operators.events import one_per_id
from clicktrail.plans import campaigns, funnel, ingest
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_with_added, table_path

RESULT_COLUMNS = [
    "button_name",
    "total_links",
    "total_button_clicks",
    "total_url_clicks",
    "clicked_button_not_url",
    "last_button_click",
    "last_url_click",
]


def button_results(campaigns: DataFrame, links: DataFrame, taps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per button that a campaign, link or tap names: its links, taps, clicks and tappers without a click.

    Each input is first reduced to a row per button, so the parts are added up without a join.
    A button without links, taps or clicks has zero counts and NULL times.
    """
    links = one_per_id(links.select("id", "campaign_button_name", "mobile_number"))
    active = funnel.funnel_from_activity(funnel.activity(taps, links, clicks))
    named = campaigns.select("button_name").distinct().withColumn("total_links", F.lit(0).cast("bigint"))
    sent = links.groupBy(F.col("campaign_button_name").alias("button_name")).agg(F.count(F.lit(1)).alias("total_links"))
    parts = named.unionByName(sent).unionByName(active, allowMissingColumns=True).where(F.col("button_name").isNotNull())
    counts = [F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in RESULT_COLUMNS[1:5]]
    return parts.groupBy("button_name").agg(*counts, *[F.max(c).alias(c) for c in RESULT_COLUMNS[5:]])


def process_waiting_requests_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Store all waiting requests, then report each button's results over old and new rows.

    Campaigns come first, so that taps may name new ones, then links, clicks and taps.  Redirect
    hits resolve against the links that were stored before the run.  Rejected requests of each
    kind are written beside the tables.  A second run over the same requests adds no row and
    returns the same report.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "process_waiting_requests")
    known_links = read_with_added(spark, base_dir, store, "links")
    campaigns.create_campaigns_job(spark, base_dir, store)
    ingest.create_links_job(spark, base_dir, store)
    ingest.log_link_clicks_job(spark, base_dir, store, links=known_links)
    ingest.log_button_taps_job(spark, base_dir, store)
    return button_results(*[read_with_added(spark, base_dir, store, n) for n in ("campaigns", "links", "button_clicks", "link_clicks")])


def replay_rejected_taps(spark: SparkSession, store_dir: str, campaigns: DataFrame) -> DataFrame:
    """Log the rejected taps of ``store_dir`` whose button is now that of a stored campaign.

    Returns the taps that this run has added to ``button_clicks``.  They keep the time at which
    they were made.  Requests whose button is still unknown stay among the rejected ones, for a
    later replay; those that are stored already are skipped.
    """
    target, refused = table_path(store_dir, "button_clicks"), f"{store_dir}/tap_requests_rejected"
    kept_whole = f"{schemas.TAP_REQUESTS.toDDL()}, reason string"
    rejected = sinks.read_if_exists(spark, refused, kept_whole)
    if rejected is None:
        rejected = spark.createDataFrame([], kept_whole)
    early = rejected.where(F.col("reason") == ingest.UNKNOWN_BUTTON)
    classified = ingest.classify_taps(sinks.not_stored(early, target), campaigns)
    taps = sinks.materialize(ingest.split_taps(classified)[0])
    sinks.append_by_day(taps, target, "clicked_at", sort_by="button_name")
    return taps


def replay_rejected_taps_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Log waiting taps as campaigns stood when each arrived, then replay those that came too early."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "replay_rejected_taps")
    ingest.log_button_taps_job(spark, base_dir, store, at_arrival=True)
    return replay_rejected_taps(spark, store, read_with_added(spark, base_dir, store, "campaigns"))
