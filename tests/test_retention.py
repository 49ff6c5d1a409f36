"""Compacted logs and purged recipients: what goes, what stays, and that a second run changes nothing."""

from __future__ import annotations

import datetime as dt
import shutil
from pathlib import Path

from clicktrail import schemas
from clicktrail.plans import clicks as C
from clicktrail.plans import funnel, ingest, retention


def rows(df):
    return sorted(map(str, df.collect()))


def test_reports_are_the_same_over_compacted_logs(spark, small_dir, tmp_path):
    first, second = str(tmp_path / "first"), str(tmp_path / "second")
    removed = retention.compact_event_tables_job(spark, small_dir, first).collect()
    assert sum(r.copies_removed for r in removed) > 0
    again = retention.compact_event_tables_job(spark, first, second).collect()
    kept = sorted((r.table_name, r.day, r.events) for r in removed)
    assert sorted((r.table_name, r.day, r.events) for r in again) == kept and all(r.copies_removed == 0 for r in again)
    shutil.copy(f"{small_dir}/links.parquet", f"{first}/links.parquet")
    for report in (C.links_report_job, funnel.button_funnel_summary_job):
        assert rows(report(spark, first)) == rows(report(spark, small_dir))
    days = list(Path(first, "link_clicks.parquet").glob("day=*"))
    assert days and all(len(list(day.glob("*.parquet"))) <= 2 for day in days)


def test_compacting_a_log_keeps_the_request_behind_each_event(spark, small_dir, tmp_path):
    store, target = str(tmp_path / "store"), str(tmp_path / "target")
    ingest.log_button_taps_job(spark, small_dir, store)
    ingest.log_link_clicks_job(spark, small_dir, store)
    retention.compact_event_tables_job(spark, store, target)
    for name in ("link_clicks", "button_clicks"):
        before, after = (spark.read.parquet(f"{folder}/{name}.parquet") for folder in (store, target))
        assert rows(after.select(before.columns)) == rows(before) and "request_id" in after.columns


def test_recipients_at_the_limit_stay(spark, tmp_path):
    """Tables made up for the test; activity ends on day 0, and people may be quiet for 10 days."""
    end = dt.datetime(2024, 6, 30)
    ago = lambda days, micros=0: end - dt.timedelta(days=days, microseconds=micros)
    links = [
        ("l1", "c1", "u", "+1 1", None, "A", ago(11), None), ("l2", "c2", "u", "11", None, "A", ago(99), None),  # gone, in two spellings
        ("l3", "c3", "u", "2", None, "A", ago(99), None),  # clicked exactly at the limit
        ("l4", "c4", "u", "3", None, "A", ago(99), None),  # tapped lately
        ("l5", "c5", "u", "x", None, "A", ago(99), None), ("l6", "c6", "u", None, None, "A", ago(99), None),  # nobody's
    ]
    clicks = [("k1", "l1", ago(10, 1)), ("k1", "l1", ago(10, 1)), ("k2", "l3", ago(10)), ("k3", "l5", ago(50)), ("k4", "missing", end)]
    taps = [("b1", "A", "1-1", ago(20), None), ("b2", "A", "3", ago(1), None), ("b3", "A", None, ago(70), None), ("b4", "A", "4", ago(70), None)]
    source, target = str(tmp_path / "source"), str(tmp_path / "target")
    for name, data in (("links", links), ("link_clicks", [(*c, *[None] * 6) for c in clicks]), ("button_clicks", taps)):
        spark.createDataFrame(data, schemas.TABLES[name]).write.parquet(f"{source}/{name}.parquet")
    removed = retention.purge_inactive_recipients_job(spark, source, target, days=10)
    assert sorted(map(tuple, removed.collect())) == [("button_clicks", "b1"), ("button_clicks", "b4"), ("link_clicks", "k1"), ("links", "l1"), ("links", "l2")]
    left = {name: sorted(r.id for r in spark.read.parquet(f"{target}/{name}.parquet").collect()) for name in ("links", "link_clicks", "button_clicks")}
    assert left == {"links": ["l3", "l4", "l5", "l6"], "link_clicks": ["k2", "k3", "k4"], "button_clicks": ["b2", "b3"]}
    assert retention.purge_inactive_recipients_job(spark, target, str(tmp_path / "again"), days=10).count() == 0
    assert retention.purge_inactive_recipients_job(spark, source, str(tmp_path / "later"), days=10, as_of=ago(0, 0) + dt.timedelta(days=1)).count() > 5
