"""Shape of the physical plans: built-in expressions only, no unbounded single-task window."""

import pytest

from clicktrail.plans import clicks as C
from clicktrail.plans import funnel as U
from clicktrail.plans import ingest as I
from clicktrail.plans import campaigns as P
from clicktrail.sources.tables import read_tables

JOBS = {
    "click_summary": C.click_summary_job,
    "click_summary_page": C.click_summary_page_job,
    "links_report_page": C.links_report_page_job,
    "campaign_click_detail_page": C.campaign_click_detail_page_job,
    "button_funnel_summary": U.button_funnel_summary_job,
    "button_recipient_page": U.button_recipient_page_job,
    "all_buttons_not_url_detail": U.all_buttons_not_url_detail_job,
    "campaign_list_page": P.campaign_list_page_job,
    "validate_link_requests": I.validate_link_requests_job,
    "parse_tap_requests": I.parse_tap_requests_job,
    "extract_click_context": I.extract_click_context_job,
}


def executed_plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(JOBS))
def test_no_python_in_plans(spark, small_dir, name):
    plan = executed_plan(JOBS[name](spark, small_dir))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas", "MapInPandas"):
        assert marker not in plan


@pytest.mark.parametrize("name", sorted(JOBS))
def test_unpartitioned_windows_sit_above_a_limit(spark, small_dir, name):
    lines = executed_plan(JOBS[name](spark, small_dir)).split("\n")
    for i, line in enumerate(lines):
        if "Window [" in line and "], [], [" in line:
            below = "\n".join(lines[i + 1 :])
            assert "TakeOrderedAndProject" in below or "Limit" in below, line


def test_filters_reach_the_scan(spark, small_dir):
    plan = executed_plan(C.click_summary_job(spark, small_dir, start="2025-03-01", end="2025-03-31", mobile="99"))
    assert "PushedFilters: [IsNotNull(clicked_at), GreaterThanOrEqual(clicked_at" in plan
    assert "ReadSchema: struct<id:string,link_id:string,clicked_at:timestamp>" in plan


def test_day_partitions_are_pruned(spark, small_dir):
    import tempfile

    from pyspark.sql import functions as F

    from clicktrail.sources.tables import read_table

    folder = tempfile.mkdtemp(prefix="by-day-")
    clicks = read_table(spark, small_dir, "link_clicks")
    clicks.withColumn("day", F.to_date("clicked_at")).write.partitionBy("day").parquet(f"{folder}/link_clicks.parquet")
    stored = spark.read.parquet(f"{folder}/link_clicks.parquet")
    links = read_table(spark, small_dir, "links")
    report = C.click_summary(links, stored, start="2025-03-01", end="2025-03-02")
    plan = executed_plan(report)
    assert "PartitionFilters: [isnotnull(day" in plan and "(day#" in plan
    expected = C.click_summary(links, clicks, start="2025-03-01", end="2025-03-02")
    assert sorted(map(tuple, report.collect())) == sorted(map(tuple, expected.collect()))


def test_click_log_reaches_the_scan_as_a_literal_filter(spark, small_dir):
    from clicktrail.sources.tables import read_tables

    links, clicks = read_tables(spark, small_dir, "links", "link_clicks")
    code = C.most_clicked_code(links, clicks)
    plan = executed_plan(C.link_click_log(links, clicks, code))
    assert "PushedFilters: [In(link_id" in plan or "PushedFilters: [IsNotNull(link_id), EqualTo(link_id" in plan
    assert C.link_click_log(links, clicks, "no-such-code").count() == 0


def test_a_page_of_links_reads_only_their_clicks(spark, small_dir):
    plan = executed_plan(C.links_report_page_job(spark, small_dir, page_size=3))
    assert "PushedFilters: [In(link_id" in plan or "link_id IN" in plan or "In(link_id" in plan


def click_detail_with_key(spark, folder):
    links, clicks = read_tables(spark, folder, "links", "link_clicks")
    return C.campaign_click_detail_with_key(links, clicks, button=C.busiest_button(links))
