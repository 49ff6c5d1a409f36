"""Properties that tie reports and ingest jobs together, over the stored tables."""

import pytest
from pyspark.sql import functions as F

from clicktrail.plans import campaigns as P
from clicktrail.plans import clicks as C
from clicktrail.plans import funnel as U
from clicktrail.plans import ingest as I
from clicktrail.sources.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    return data_dir(request.param)


def test_never_clicked_equals_not_clicked_without_dates(spark, folder):
    taps, links, clicks = (read_table(spark, folder, n) for n in ["button_clicks", "links", "link_clicks"])
    never = U.all_buttons_not_url_detail(taps, links, clicks).select("button_name", "mobile_number")
    not_clicked = U.all_buttons_recipient_detail(taps, links, clicks, only_not_clicked=True).select(
        "button_name", "mobile_number"
    )
    assert never.exceptAll(not_clicked).count() == 0 and not_clicked.exceptAll(never).count() == 0
    gaps = {r.button_name: r.clicked_button_not_url for r in U.button_funnel_summary(taps, links, clicks).collect()}
    per_button = {r[0]: r[1] for r in not_clicked.groupBy("button_name").count().collect()}
    assert {b: g for b, g in gaps.items() if g} == per_button


def test_detail_rows_follow_link_statistics(spark, folder):
    links, clicks = read_table(spark, folder, "links"), read_table(spark, folder, "link_clicks")
    detail = C.all_buttons_click_detail(links, clicks)
    report = C.links_report(links.where(F.col("campaign_button_name").isNotNull()), clicks)
    expected = report.select(F.sum(F.greatest(F.col("total_clicks"), F.lit(1)))).first()[0]
    assert detail.count() == expected
    summary = C.click_summary(links, clicks).select(F.sum("total_clicks")).first()[0]
    assert summary == C.links_report(links, clicks).select(F.sum("total_clicks")).first()[0]


def test_each_request_accepted_or_rejected_once(spark, folder):
    link_requests, links = read_table(spark, folder, "link_requests"), read_table(spark, folder, "links")
    accepted, rejected = I.create_links(link_requests, links)
    ids = [r.request_id for r in accepted.select("request_id").union(rejected.select("request_id")).collect()]
    assert len(ids) == len(set(ids)) == link_requests.select("request_id").distinct().count()
    codes = accepted.select("code").union(links.select("code"))
    assert codes.count() == codes.distinct().count()

    campaign_requests, campaigns = read_table(spark, folder, "campaign_requests"), read_table(spark, folder, "campaigns")
    accepted, rejected = P.create_campaigns(campaign_requests, campaigns)
    ids = [r.request_id for r in accepted.select("request_id").union(rejected.select("request_id")).collect()]
    assert len(ids) == len(set(ids)) == campaign_requests.select("request_id").distinct().count()
    names = accepted.select("button_name").union(campaigns.select("button_name"))
    assert names.count() == names.distinct().count()

    tap_requests = read_table(spark, folder, "tap_requests")
    accepted, rejected = I.log_button_taps(tap_requests, campaigns)
    ids = [r.request_id for r in accepted.select("request_id").union(rejected.select("request_id")).collect()]
    assert len(ids) == len(set(ids)) == tap_requests.select("request_id").distinct().count()
