"""Storing jobs run twice, reports over what they store, and values that must not fall back to a default."""

from __future__ import annotations

import shutil

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.json import is_json, parsed_columns
from clicktrail.functions.web import is_absolute_url
from clicktrail.plans import campaigns, clicks, funnel, ingest
from clicktrail.sources.tables import read_table
from clicktrail.streaming import summaries

JOBS = {
    campaigns.create_campaigns_job: ("campaigns.parquet", "campaign_requests_rejected"),
    ingest.create_links_job: ("links.parquet", "link_requests_rejected"),
    ingest.log_link_clicks_job: ("link_clicks.parquet", "redirect_hits_rejected"),
    ingest.log_button_taps_job: ("button_clicks.parquet", "tap_requests_rejected"),
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_a_second_run_stores_nothing(spark, small_dir, tmp_path, job):
    counts = []
    for _ in range(2):
        job(spark, small_dir, store_dir=str(tmp_path)).count()
        counts.append([spark.read.parquet(str(tmp_path / name)).count() for name in JOBS[job]])
    assert counts[0] == counts[1] and min(counts[0]) > 0


def test_reports_read_what_was_logged(spark, small_dir, tmp_path):
    ingest.log_link_clicks_job(spark, small_dir, store_dir=str(tmp_path))
    ingest.log_button_taps_job(spark, small_dir, store_dir=str(tmp_path))
    shutil.copy(f"{small_dir}/links.parquet", tmp_path / "links.parquet")
    totals = funnel.button_funnel_summary_job(spark, str(tmp_path)).agg(F.sum("total_button_clicks"), F.sum("total_url_clicks")).first()
    assert totals[0] == read_table(spark, str(tmp_path), "button_clicks").count()
    assert totals[1] > 0


def test_an_empty_owner_or_button_has_no_rows_of_others(spark, small_dir):
    assert clicks.links_report_for_tenant_job(spark, small_dir, account_id="").count() == 0
    assert funnel.button_funnel_for_tenant_job(spark, small_dir, account_id="").count() == 0
    assert clicks.campaign_click_detail_job(spark, small_dir, button="").count() == 0
    assert funnel.button_recipient_detail_job(spark, small_dir, button="").count() == 0
    assert funnel.button_not_url_detail_job(spark, small_dir, button="").count() == 0


def test_clicks_that_come_before_their_link_count_later(spark, small_dir, tmp_path):
    taps, links, events = (read_table(spark, small_dir, n) for n in ("button_clicks", "links", "link_clicks"))
    early = links.where(F.crc32("id") % 3 > 0)
    taps.write.parquet(str(tmp_path / "taps"))
    events.where(F.crc32("id") % 2 == 0).write.parquet(str(tmp_path / "clicks"))

    def run(known):
        streams = [spark.readStream.schema(t.schema).parquet(str(tmp_path / n)) for t, n in ((taps, "taps"), (events, "clicks"))]
        summaries.start_button_funnel(*streams, lambda: known, str(tmp_path / "store")).awaitTermination()

    run(early)
    events.where(F.crc32("id") % 2 == 1).write.mode("append").parquet(str(tmp_path / "clicks"))
    run(links)
    live = summaries.latest_version(spark, str(tmp_path / "store" / "funnel")).select(*funnel.FUNNEL_COLUMNS)
    batch = funnel.button_funnel_summary(taps, links, events)
    assert sorted(map(str, live.collect())) == sorted(map(str, batch.collect()))


def test_bodies_that_are_not_one_json_value(spark):
    bodies = {'"a""b"': False, "true,1": False, "null]": False, '{"a":1} x': False, "": False, '{"a":1}}': False, ' {"a": "]"} ': True, "7": True, "[]": True}
    rows = spark.createDataFrame([(b,) for b in bodies], "body string").select("body", *parsed_columns("body"))
    assert {r.body: r.ok for r in rows.select("body", is_json(F.col("_json"), F.col("_single")).alias("ok")).collect()} == bodies


def test_urls_need_a_host(spark):
    urls = {"http://:80/x": False, "https://user@/x": False, "https://user:key@host:8/x": True, "http://[::1]/": True, "https://h?q=a@b": True, "https://": False, "mailto:a@b": True}
    rows = spark.createDataFrame([(u,) for u in urls], "url string")
    assert {r.url: r.ok for r in rows.select("url", is_absolute_url("url").alias("ok")).collect()} == urls
