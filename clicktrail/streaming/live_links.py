"""Every link's click figures, kept current while raw redirect hits arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clicktrail import session
from clicktrail.functions.web import client_ip
from clicktrail.operators.events import clicks_in_range
from clicktrail.sources.tables import read_tables, stream_table
from clicktrail.streaming import state_log

_ADDRESS_KEYS = ["source", "link_id", "ip"]
_BEFORE_ALL = -1


def _figures(addresses: DataFrame) -> DataFrame:
    """Per link: clicks, distinct addresses and latest click, from its clicks per address."""
    return addresses.groupBy("link_id").agg(
        F.sum("n").alias("total_clicks"), F.count_distinct("ip").alias("unique_clicks"), F.max("last").alias("last_clicked_at")
    )


def start_live_link_report(
    hits: DataFrame, links: DataFrame, clicks: DataFrame, store_dir: str, *, available_now: bool = True
) -> StreamingQuery:
    """Keep the figures of links under ``store_dir`` over stored clicks and a stream of hits.

    The stream counts hits per code and address, each request once.  A batch appends those counts,
    and the figures of the links it touched.  Figures of stored clicks are written before the first
    batch; after a restart they are there already.
    """
    spark = hits.sparkSession
    session.use_disk_backed_state(spark)
    addresses, report = f"{store_dir}/addresses", f"{store_dir}/report"
    counts = [F.count(F.lit(1)).alias("n"), F.max("at").alias("last")]
    if state_log.current(spark, report, ["link_id"]) is None:
        stored = clicks_in_range(clicks, columns=["link_id", "ip", "clicked_at"]).withColumnRenamed("clicked_at", "at")
        stored = stored.groupBy(F.lit("stored").alias("source"), "link_id", "ip").agg(*counts)
        state_log.append_changes(stored, addresses, _BEFORE_ALL)
        state_log.append_changes(_figures(state_log.current(spark, addresses, _ADDRESS_KEYS)), report, _BEFORE_ALL)
    targets = links.where(F.col("code").isNotNull()).groupBy("code").agg(F.min("id").alias("link_id"))
    seen = hits.select("request_id", "code", client_ip(F.col("headers")).alias("ip"), F.col("received_at").alias("at"))
    per_address = seen.dropDuplicates(["request_id"]).groupBy("code", "ip").agg(*counts)

    def handle(changed: DataFrame, batch_id: int) -> None:
        found = changed.join(targets, "code").select(F.lit("hit").alias("source"), "link_id", "ip", "n", "last")
        state_log.append_changes(found, addresses, batch_id)
        known = state_log.current(spark, addresses, _ADDRESS_KEYS)
        touched = spark.read.parquet(f"{addresses}/changes").where(F.col("batch") == batch_id).select("link_id").distinct()
        state_log.append_changes(_figures(known.join(touched, "link_id", "left_semi")), report, batch_id)

    writer = per_address.writeStream.outputMode("update").foreachBatch(handle).option("checkpointLocation", f"{store_dir}/_checkpoints/links")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def live_link_report(spark: SparkSession, store_dir: str, links: DataFrame) -> DataFrame:
    """The report as it stands: one row per link, with zero counts where nobody has clicked."""
    figures = state_log.current(spark, f"{store_dir}/report", ["link_id"]).withColumnRenamed("link_id", "id")
    joined = links.select("id", "code").join(figures, "id", "left")
    return joined.fillna(0, ["total_clicks", "unique_clicks"]).select("id", "code", "total_clicks", "unique_clicks", "last_clicked_at")


def live_link_report_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Stream the stored hits into the live report until caught up, merge its changes and return it."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "live_link_report")
    links, clicks = read_tables(spark, base_dir, "links", "link_clicks")
    start_live_link_report(stream_table(spark, base_dir, "redirect_hits"), links, clicks, store).awaitTermination()
    for name, keys in (("addresses", _ADDRESS_KEYS), ("report", ["link_id"])):
        state_log.merge_changes(spark, f"{store}/{name}", keys)
    return live_link_report(spark, store, links)
