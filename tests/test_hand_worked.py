"""Campaign lookups and copies, tenants, hits and exports: small tables made up for the test, rows worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from clicktrail import schemas
from clicktrail.plans import campaigns as P
from clicktrail.plans import clicks as C
from clicktrail.plans import ingest, maintenance as M


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 5, day, hour)


def campaign(id, name, button, day, owner=None, flow="CTA", **more):
    row = {"id": id, "campaign_name": name, "button_name": button, "flow_type": flow, "created_at": at(day), "account_id": owner}
    row |= {"l1_media_url": "m", "l1_message_body": "b", "l1_cta_url": "https://e.x", "l1_cta_name": "go"} | more
    return tuple(row.get(c) for c in schemas.CAMPAIGN_COLUMNS)


@pytest.fixture(scope="module")
def campaigns(spark):
    rows = [
        campaign("c1", "Spring", "A", 1), campaign("c3", "Spring", "B", 3, "t1"), campaign("c2", "Spring", "C", 3), campaign("c4", "spring ", "D", 2, l1_cta_name=None),
        campaign("c6", "Sum%mer", "F", 9), campaign("c5", "Summer", "E", 9),
    ]
    return spark.createDataFrame(rows, schemas.CAMPAIGNS)


def test_campaign_list_and_lookups(campaigns):
    assert {r.button_name for r in P.campaign_list(campaigns, name="SPRING").collect()} == {"A", "B", "C", "D"}
    assert {r.button_name for r in P.campaign_list(campaigns, from_date="2024-05-02", to_date="2024-05-03").collect()} == {"B", "C", "D"}
    look = lambda **wanted: [r.id for r in P.campaign_lookup(campaigns, **wanted).collect()]
    assert look(button_name="B", campaign_name="Summer") == ["c3"] and look(campaign_name="Spring") == ["c2"]
    assert look() == look(button_name="", campaign_name="") == ["c5"] and look(button_name="b") == look(campaign_name="spring") == []
    assert sorted((r.campaign_name, r.id) for r in P.latest_campaign_per_name(campaigns).collect()) == [
        ("Spring", "c2"), ("Sum%mer", "c6"), ("Summer", "c5"), ("spring ", "c4"),
    ]


def test_many_lookups_at_once(spark, campaigns):
    lookups = [("1", "B", "Summer"), ("2", None, "Spring"), ("3", "", ""), ("4", "b", "Spring"), ("5", None, "nothing"), ("6", None, None)]
    found = P.campaign_lookup_batch(spark.createDataFrame(lookups, "lookup_id string, button_name string, campaign_name string"), campaigns)
    assert {r.lookup_id: r.id for r in found.collect()} == {"1": "c3", "2": "c2", "3": "c5", "6": "c5"}


def test_copies_of_campaigns(spark, campaigns):
    requests = [("r1", "B", at(20)), ("r1", "B", at(20)), ("r2", "D", at(21)), ("r3", "none", at(22)), ("r4", "A", at(20))]
    accepted, rejected = P.clone_campaigns(spark.createDataFrame(requests, "request_id string, button_name string, received_at timestamp"), campaigns)
    copy = accepted.collect()
    assert [(r.request_id, r.campaign_name, r.button_name, r.l1_cta_url, r.account_id, r.created_at) for r in copy] == [
        ("r1", "Spring_copy", "L1_campaign_CTA_20240520_000000", "https://e.x", "t1", at(20))
    ]
    assert {r.request_id: r.reason for r in rejected.collect()} == {"r2": "missing_fields", "r3": "unknown_source", "r4": "button_name_taken"}


LINKS = [
    ("l1", "abc", "https://e.x/1", "1", None, "A", at(1), "t1"), ("l2", "ABC", "https://e.x/2", "2", None, "A", at(2), None),
    ("l3", "xyz", 'https://e.x/"3,', None, None, None, at(3), "t2"),
]
CLICKS = [
    ("k1", "l1", at(5, 1), "i1", None, "https://News.Example/x", "de", "Bonn", "t1"), ("k1", "l1", at(5, 1), "i1", None, "https://News.Example/x", "de", "Bonn", "t1"),
    ("k2", "l1", at(5, 2), "i1", "ua", None, "DE", "", None), ("k3", "l2", at(6), None, None, "", "", None, None), ("k4", "l3", at(6), "i2", None, None, None, None, None),
]
TAPS = [("b1", "A", "1", at(4), None), ("b2", "A", "9", at(7), "t1"), ("b3", "A", None, at(8), "t2")]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    base = str(tmp_path_factory.mktemp("tables"))
    accounts = [("t0", "default", at(1)), ("t1", "One", at(1)), ("t2", "Two", at(1))]
    hits = [("h1", at(9), "abc", []), ("h1", at(9), "abc", []), ("h2", at(9), "aBc", []), ("h3", at(9), "abc ", []), ("h4", at(9), "ABC", [])]
    data = {"links": LINKS, "link_clicks": CLICKS, "button_clicks": TAPS, "accounts": accounts, "redirect_hits": hits, "campaigns": [campaign("c1", "n", "A", 1), campaign("c2", "n", "B", 1, "t1")]}
    for name, rows in data.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{base}/{name}.parquet")
    return base


def test_redirect_hits_find_their_link(spark, folder):
    found = {r.request_id: (r.link_id, r.long_url) for r in ingest.resolve_redirect_hits_job(spark, folder).collect()}
    assert found == {"h1": ("l1", "https://e.x/1"), "h2": (None, None), "h3": (None, None), "h4": ("l2", "https://e.x/2")}


def test_tenants_are_filled_in(spark, folder):
    filled = {(r.table_name, r.id): r.account_id for r in M.backfill_tenant_job(spark, folder).collect()}
    assert filled == {
        ("campaigns", "c1"): "t0", ("campaigns", "c2"): "t1", ("links", "l1"): "t1", ("links", "l2"): "t0", ("links", "l3"): "t2",
        ("button_clicks", "b1"): "t0", ("button_clicks", "b2"): "t1", ("button_clicks", "b3"): "t2",
    }
    assert {r.id: r.account_id for r in M.inherit_click_tenant_job(spark, folder).collect()} == {"k1": "t1", "k2": "t1", "k3": None, "k4": "t2"}
    usage = {r.account_id: tuple(r)[1:] for r in M.tenant_usage_job(spark, folder).collect()}
    assert usage == {"t0": ("default", 0, 0, 0, 0), "t1": ("One", 1, 1, 1, 1), "t2": ("Two", 0, 1, 1, 0), None: (None, 1, 1, 1, 3)}


def test_new_accounts_need_a_new_name(spark, folder):
    requests = spark.createDataFrame(
        [("r1", "One", at(1)), ("r2", "one", at(2)), ("r3", "one", at(1)), ("r4", None, at(1)), ("r5", "", at(1))], "request_id string, account_name string, received_at timestamp"
    )
    accepted, rejected = M.register_accounts(requests, spark.read.parquet(f"{folder}/accounts.parquet"))
    assert sorted((r.request_id, r.account_name, r.created_at) for r in accepted.collect()) == [("r3", "one", at(1)), ("r5", "", at(1))]
    assert {r.request_id: r.reason for r in rejected.collect()} == {"r1": "name_taken", "r2": "name_repeated_in_batch", "r4": "name_required"}


def test_where_and_when_clicks_come_from(spark, folder):
    none = C.NO_BUTTON_LABEL
    assert {tuple(r) for r in C.click_trend_by_day_job(spark, folder).collect()} == {("A", at(5).date(), 2, 1, 1), ("A", at(6).date(), 1, 1, 0), (none, at(6).date(), 1, 1, 1)}
    assert {tuple(r) for r in C.click_sources_by_button_job(spark, folder).collect()} == {
        ("A", "news.example", "DE", 1), ("A", "(direct)", "DE", 1), ("A", "(direct)", "(unknown)", 1), (none, "(direct)", "(unknown)", 1),
    }
