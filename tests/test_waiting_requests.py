"""Storing waiting requests of all kinds in one run, and replaying taps that came before their campaign."""

from __future__ import annotations

import datetime as dt
import shutil
import tempfile

import pytest

from clicktrail import schemas
from clicktrail.plans import campaigns, ingest, waiting
from clicktrail.sources.tables import read_table, read_with_added

REJECTED = ["campaign_requests_rejected", "link_requests_rejected", "redirect_hits_rejected", "tap_requests_rejected"]
STORED = ["campaigns.parquet", "links.parquet", "link_clicks.parquet", "button_clicks.parquet"]


def at(day: int, hour: int = 0) -> dt.datetime:
    return dt.datetime(2024, 1, day, hour)


@pytest.fixture()
def requests(spark, tmp_path):
    """A table folder made up for the test: one stored campaign A with two links, and waiting requests.

    One campaign request is complete and makes the button L1_campaign_CTA_20240110_000000.
    """
    new = "L1_campaign_CTA_20240110_000000"
    body = '{"campaign_name": "n", "flow_type": "CTA", "l1_media_url": "m", "l1_message_body": "b", "l1_cta_url": "https://e.x", "l1_cta_name": "go"}'
    campaign = ["c1", "first", "A", "CTA", "m", "b", "https://e.x", "go", *[None] * 5, at(5), "t1"]
    tap = lambda i, t, button: (f"t{i}", t, "GET", f"button_name={button}&mobile_number={i}", None)
    tables = {
        "campaigns": [campaign],
        "links": [("l1", "codeAAA", "https://e.x/1", "1", None, "A", at(6), "t1"), ("l2", "codeBBB", "https://e.x/2", "2", None, "A", at(6), "t1")],
        "link_clicks": [("k1", "l1", at(7), "ip", None, None, None, None, "t1")],
        "button_clicks": [("b1", "A", "1", at(7), "t1"), ("b2", "A", "9", at(7), "t1"), ("b3", None, "9", at(7), "t1")],
        "campaign_requests": [("r1", at(10), "t1", body), ("r2", at(10), "t1", "{}"), ("r1", at(10), "t1", body)],
        "link_requests": [
            ("q1", at(11), "t1", f'{{"long_url": "https://e.x/3", "mobile_number": "3", "campaign_button_name": "{new}"}}'),
            ("q2", at(11), "t1", '{"long_url": "nowhere", "mobile_number": "3"}'),
        ],
        "redirect_hits": [("h1", at(12), "codeBBB", []), ("h1", at(12), "codeBBB", []), ("h2", at(12), "unknown", [])],
        "tap_requests": [
            tap(1, at(4), "A"), tap(2, at(8), "A"), tap(3, at(9), new), tap(4, at(12), new), tap(5, at(12), "nobody"), tap(6, at(12), ""),
            ("t7", at(12), "POST", None, "not json"),
        ],
    }
    for name, rows in tables.items():
        spark.createDataFrame([tuple(r) for r in rows], schemas.TABLES[name]).write.parquet(str(tmp_path / f"{name}.parquet"))
    return str(tmp_path), new


def stored_counts(spark, store: str) -> dict[str, int]:
    return {name: spark.read.parquet(f"{store}/{name}").count() for name in [*STORED, *REJECTED]}


def test_old_and_new_rows_in_one_report(spark, requests):
    folder, new = requests
    store = tempfile.mkdtemp(prefix="store-")
    report = sorted(waiting.process_waiting_requests_job(spark, folder, store).collect())
    assert list(map(tuple, report)) == [
        ("A", 2, 4, 2, 1, at(8), at(12)),  # taps of 1, 9, 1 and 2, of whom 9 never clicked
        (new, 1, 2, 0, 2, at(12), None),
    ]
    counts = stored_counts(spark, store)
    assert [counts[name] for name in STORED] == [1, 1, 1, 4] and [counts[name] for name in REJECTED] == [1, 1, 1, 3]
    assert sorted(waiting.process_waiting_requests_job(spark, folder, store).collect()) == report
    assert stored_counts(spark, store) == counts


def test_a_run_that_broke_off_is_completed(spark, requests, small_dir):
    """Each stage may have been the last to end; of the next, only the first of its two writes was done."""
    for folder in (requests[0], small_dir):
        whole = tempfile.mkdtemp(prefix="store-")
        report = sorted(map(str, waiting.process_waiting_requests_job(spark, folder, whole).collect()))
        for done in (1, 3):
            store = tempfile.mkdtemp(prefix="store-")
            for name in [*STORED[:done], *REJECTED[: done - 1]]:
                shutil.copytree(f"{whole}/{name}", f"{store}/{name}")
            again = sorted(map(str, waiting.process_waiting_requests_job(spark, folder, store).collect()))
            assert again == report and stored_counts(spark, store) == stored_counts(spark, whole)


def test_early_taps_are_logged_once_their_campaign_is_stored(spark, requests):
    folder, new = requests
    store = tempfile.mkdtemp(prefix="store-")
    replayed = waiting.replay_rejected_taps_job(spark, folder, store).collect()
    assert [(r.request_id, r.button_name, r.mobile_number, r.clicked_at, r.account_id) for r in replayed] == [("t1", "A", "1", at(4), "t1")]
    campaigns.create_campaigns_job(spark, folder, store)
    known = read_with_added(spark, folder, store, "campaigns")
    later = waiting.replay_rejected_taps(spark, store, known).collect()
    assert sorted((r.request_id, r.button_name) for r in later) == [("t3", new), ("t4", new)]
    assert waiting.replay_rejected_taps(spark, store, known).count() == 0
    assert spark.read.parquet(f"{store}/button_clicks.parquet").count() == 4
    assert waiting.replay_rejected_taps(spark, tempfile.mkdtemp(prefix="store-"), known).count() == 0


def test_taps_accepted_at_first_and_on_replay_are_all_taps(spark, small_dir):
    store = tempfile.mkdtemp(prefix="store-")
    replayed = {r.request_id for r in waiting.replay_rejected_taps_job(spark, small_dir, store).collect()}
    stored = [r.request_id for r in spark.read.parquet(f"{store}/button_clicks.parquet").select("request_id").collect()]
    logged, _ = ingest.log_button_taps(*[read_table(spark, small_dir, name) for name in ("tap_requests", "campaigns")])
    assert sorted(stored) == sorted(r.request_id for r in logged.collect()) and replayed and replayed < set(stored)
