"""The log behind live reports, and the live link report over hits that arrive in any order."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from clicktrail import schemas
from clicktrail.sources.tables import read_table
from clicktrail.streaming import live_links, state_log, summaries
from tests.oracle import duckdb_rows, spark_rows


def test_newest_values_with_and_without_merging(spark, tmp_path):
    folder, schema = str(tmp_path / "log"), "k string, v int"
    put = lambda rows, batch: state_log.append_changes(spark.createDataFrame(rows, schema), folder, batch)
    now = lambda: {r.k: r.v for r in state_log.current(spark, folder, ["k"]).collect()}
    assert state_log.current(spark, folder, ["k"]) is None and state_log.merge_changes(spark, folder, ["k"]) is None
    put([("a", 1), ("b", 1), (None, 1)], 0)
    put([("a", 2), (None, None)], 1)
    assert now() == {"a": 2, "b": 1, None: None}
    for _ in range(2):
        state_log.merge_changes(spark, folder, ["k"])
        assert now() == {"a": 2, "b": 1, None: None}
    put([("b", 5)], 2)
    put([("b", 5)], 2)  # repeated after a restart
    put([("c", 7)], 3)
    assert now() == {"a": 2, "b": 5, "c": 7, None: None}
    written = {r.batch: r.n for r in spark.read.parquet(f"{folder}/changes").groupBy("batch").agg(F.count("*").alias("n")).collect()}
    assert written == {0: 3, 1: 2, 2: 2, 3: 1}


@pytest.mark.parametrize("restarts", [1, 3])
def test_live_report_equals_one_over_all_hits(spark, small_dir, tmp_path, restarts):
    """Hits come in several files and runs, with repeated rows in later ones."""
    hits, links, clicks = (read_table(spark, small_dir, n) for n in ("redirect_hits", "links", "link_clicks"))
    source, store = str(tmp_path / "hits"), str(tmp_path / "store")
    for i in range(restarts):
        part = hits.where((F.crc32("request_id") % restarts == i) | (F.crc32("request_id") % 11 == 0))
        part.repartition(2).write.mode("append").parquet(source)
        stream = spark.readStream.schema(schemas.REDIRECT_HITS).option("maxFilesPerTrigger", 1).parquet(source)
        live_links.start_live_link_report(stream, links, clicks, store).awaitTermination()
        if i == 1:
            state_log.merge_changes(spark, f"{store}/report", ["link_id"])
    statement = Path(live_links.__file__).with_name("live_link_report.sql").read_text()
    assert sorted(map(str, spark_rows(live_links.live_link_report(spark, store, links)))) == sorted(map(str, duckdb_rows(statement, small_dir)))
    later = spark.read.parquet(f"{store}/report/changes").where("batch >= 0")
    assert 0 < later.select("link_id").distinct().count() < links.count() / 2


def test_live_report_of_odd_hits(spark, tmp_path):
    """Hits and links made up for the test: a shared code, an unknown one, and one request in two batches."""
    t = lambda day: dt.datetime(2024, 1, day)
    links = spark.createDataFrame([("l2", "c", *[None] * 6), ("l1", "c", *[None] * 6), ("l3", "C", *[None] * 6)], schemas.LINKS)
    clicks = spark.createDataFrame([("k", "l1", t(9), "1.1.1.1", *[None] * 5)] * 2, schemas.LINK_CLICKS)
    header = lambda ip: [("X-Forwarded-For", ip)]
    for rows in ([("r1", t(1), "c", header("1.1.1.1")), ("r2", t(2), "c", [])], [("r1", t(1), "c", header("1.1.1.1")), ("r3", t(3), "c ", [])]):
        spark.createDataFrame(rows, schemas.REDIRECT_HITS).write.mode("append").parquet(str(tmp_path / "hits"))
    stream = spark.readStream.schema(schemas.REDIRECT_HITS).parquet(str(tmp_path / "hits"))
    live_links.start_live_link_report(stream, links, clicks, str(tmp_path / "store")).awaitTermination()
    found = sorted(map(tuple, live_links.live_link_report(spark, str(tmp_path / "store"), links).collect()))
    assert found == [("l1", "c", 3, 1, t(9)), ("l2", "c", 0, 0, None), ("l3", "C", 0, 0, None)]


def test_live_summary_after_its_log_was_merged(spark, small_dir, tmp_path):
    links, clicks = (read_table(spark, small_dir, n) for n in ("links", "link_clicks"))
    for i in (0, 1):
        clicks.where(F.crc32("id") % 2 == i).write.mode("append").parquet(str(tmp_path / "clicks"))
        stream = spark.readStream.schema(clicks.schema).parquet(str(tmp_path / "clicks"))
        summaries.start_click_summary(stream, lambda: links, str(tmp_path / "store")).awaitTermination()
        summaries.merge_changes(spark, str(tmp_path / "store"))
    total = summaries.latest_version(spark, str(tmp_path / "store" / "summary")).agg(F.sum("total_clicks")).first()[0]
    assert total == clicks.select("id").distinct().count()
