"""A hand-sized case whose expected rows were worked out by hand, order included.

The links, clicks and taps below are made up for the test.  Times are January 2024,
UTC.  Link l8 and click k7 belong to tenant t2, everything else to t1.
"""

import datetime as dt

import pytest

from clicktrail.plans import clicks as C
from clicktrail.plans import funnel as U


def t(day, hour=0, minute=0, second=0, micro=0):
    return dt.datetime(2024, 1, day, hour, minute, second, micro)


@pytest.fixture(scope="module")
def tables(spark):
    links = spark.createDataFrame(
        [
            ("l1", "c1", "https://e.x/1", "111", None, "A", t(5, 1), "t1"),
            ("l2", "c2", "https://e.x/2", "111", None, "A", t(5, 2), "t1"),
            ("l3", "c3", "https://e.x/3", "222", None, "A", t(5, 3), "t1"),
            ("l4", "c4", "https://e.x/4", "333", None, "A", t(5, 4), "t1"),
            ("l5", "c5", "https://e.x/5", None, None, "A", t(5, 5), "t1"),
            ("l6", "c6", "https://e.x/6", "222", None, "B", t(5, 6), "t1"),
            ("l7", "c7", "https://e.x/7", "444", None, None, t(5, 7), "t1"),
            ("l8", "c8", "https://e.x/8", "555", None, "D", t(5, 8), "t2"),
        ],
        "id string, code string, long_url string, mobile_number string, label string, "
        "campaign_button_name string, created_at timestamp, account_id string",
    )
    clicks = spark.createDataFrame(
        [
            ("k1", "l1", t(10, 10), "ip1", "t1"),
            ("k2", "l1", t(10, 11), "ip1", "t1"),
            ("k3", "l1", t(10, 23, 59, 59, 999500), None, "t1"),
            ("k4", "l3", t(8, 9), "ip2", "t1"),
            ("k5", "l5", t(10, 12), "ip3", "t1"),
            ("k6", "l7", t(9, 8), "ip4", "t1"),
            ("k7", "l8", t(11, 0), "ip5", "t2"),
            ("k2", "l1", t(10, 11), "ip1", "t1"),
        ],
        "id string, link_id string, clicked_at timestamp, ip string, account_id string",
    )
    for column in ["user_agent", "referrer", "country", "city"]:
        clicks = clicks.withColumn(column, clicks["ip"].substr(0, 0))
    taps = spark.createDataFrame(
        [
            ("b1", "A", "111", t(10, 9), "t1"),
            ("b2", "A", "111", t(10, 13), "t1"),
            ("b3", "A", "222", t(10, 14), "t1"),
            ("b4", "A", "333", t(10, 0), "t1"),
            ("b5", "A", None, t(10, 15), "t1"),
            ("b6", "C", "111", t(12, 10), "t1"),
            ("b1", "A", "111", t(10, 9), "t1"),
        ],
        "id string, button_name string, mobile_number string, clicked_at timestamp, account_id string",
    )
    return links, clicks, taps


DAY10 = {"start": "2024-01-10", "end": "2024-01-10"}


def ordered(df, *cols):
    return [tuple(r[c] for c in cols) for r in df.orderBy("row_number").collect()]


def test_click_summary_order_and_counts(tables):
    links, clicks, _ = tables
    page = C.click_summary_page(links, clicks, page_size=100)
    assert ordered(page, "campaign_button_name", "total_links", "total_clicks", "unique_mobiles") == [
        ("D", 1, 1, 1),
        ("A", 5, 5, 3),
        ("(no campaign button)", 1, 1, 1),
        ("B", 1, 0, 1),
    ]


def test_click_summary_day_range_filters_clicks_only(tables):
    links, clicks, _ = tables
    page = C.click_summary_page(links, clicks, page_size=100, **DAY10)
    rows = ordered(page, "campaign_button_name", "total_links", "total_clicks", "unique_mobiles", "last_click")
    assert rows == [
        ("A", 5, 3, 3, t(10, 12)),
        ("(no campaign button)", 1, 0, 1, None),
        ("B", 1, 0, 1, None),
        ("D", 1, 0, 1, None),
    ]


def test_click_summary_for_tenant(tables):
    links, clicks, _ = tables
    only = C.click_summary(C.for_tenant(links, "t2"), C.for_tenant(clicks, "t2"))
    assert [tuple(r) for r in only.select("campaign_button_name", "total_links", "total_clicks", "unique_mobiles").collect()] == [
        ("D", 1, 1, 1)
    ]


def test_links_report_no_clicks_first(tables):
    links, clicks, _ = tables
    page = C.links_report_page(links, clicks, button="A", exact=True, sort="no_clicks_first", page_size=100)
    assert ordered(page, "id", "total_clicks", "unique_clicks") == [
        ("l4", 0, 0),
        ("l2", 0, 0),
        ("l5", 1, 1),
        ("l3", 1, 1),
        ("l1", 3, 1),
    ]


def test_link_click_log_newest_first(tables):
    links, clicks, _ = tables
    page = C.link_click_log_page(links, clicks, code="c1", page_size=100)
    assert ordered(page, "id") == [("k3",), ("k2",), ("k1",)]
    assert C.link_click_log(links, clicks, "C1").count() == 0


def test_click_detail_unclicked_links_once(tables):
    links, clicks, _ = tables
    page = C.campaign_click_detail_page(links, clicks, button="A")
    got = [(r.code, r.clicked_at) for r in page.orderBy("row_number").collect()]
    assert got == [
        ("c5", t(10, 12)),
        ("c4", None),
        ("c3", t(8, 9)),
        ("c2", None),
        ("c1", t(10, 23, 59, 59, 999500)),
        ("c1", t(10, 11)),
        ("c1", t(10, 10)),
    ]
    total = sum(max(1, r.total_clicks) for r in C.links_report(links, clicks, button="A", exact=True).collect())
    assert page.first().total_count == total == 7


def test_funnel_keeps_both_outer_sides(tables):
    links, clicks, taps = tables
    page = U.button_funnel_page(taps, links, clicks, page_size=100)
    cols = ["button_name", "total_button_clicks", "unique_button_clickers", "total_url_clicks", "unique_url_clickers", "clicked_button_not_url"]
    assert ordered(page, *cols) == [("C", 1, 1, 0, 0, 1), ("D", 0, 0, 1, 1, 0), ("A", 5, 3, 5, 2, 1)]


def test_funnel_day_range(tables):
    links, clicks, taps = tables
    rows = U.button_funnel_summary(taps, links, clicks, **DAY10).collect()
    assert [(r.button_name, r.total_button_clicks, r.unique_button_clickers, r.total_url_clicks, r.unique_url_clickers, r.clicked_button_not_url) for r in rows] == [
        ("A", 5, 3, 3, 1, 2)
    ]


def test_recipient_detail_click_before_tap_counts(tables):
    links, clicks, taps = tables
    page = U.button_recipient_page(taps, links, clicks, button="A", page_size=100)
    assert ordered(page, "mobile_number", "button_click", "url_click") == [
        ("222", t(10, 14), t(8, 9)),
        ("111", t(10, 13), t(10, 23, 59, 59, 999500)),
        ("333", t(10, 0), None),
    ]


def test_not_clicked_in_range_versus_never(tables):
    links, clicks, taps = tables
    in_range = U.button_recipient_detail(taps, links, clicks, button="A", only_not_clicked=True, **DAY10)
    assert sorted(r.mobile_number for r in in_range.collect()) == ["222", "333"]
    never = U.button_not_url_detail(taps, links, clicks, button="A", **DAY10).collect()
    assert [(r.mobile_number, r.button_taps) for r in never] == [("333", 1)]


def test_gap_equals_not_clicked_recipients(tables):
    links, clicks, taps = tables
    for dates in ({}, DAY10):
        funnel = {r.button_name: r.clicked_button_not_url for r in U.button_funnel_summary(taps, links, clicks, **dates).collect()}
        detail = U.button_recipient_detail(taps, links, clicks, button="A", only_not_clicked=True, **dates).count()
        assert funnel["A"] == detail


def test_click_summary_equals_links_report_totals(tables):
    links, clicks, _ = tables
    summary = sum(r.total_clicks for r in C.click_summary(links, clicks).collect())
    report = sum(r.total_clicks for r in C.links_report(links, clicks).collect())
    assert summary == report == 7


def test_search_term_wildcards(tables):
    links, clicks, _ = tables
    assert C.links_report(links, clicks, mobile="1_1").count() == 2
    assert C.links_report(links, clicks, mobile="%5").count() == 1
    assert C.links_report(links, clicks, button="a").count() == 5
