"""Reports over time: tables made up for the test with rows worked out by hand, and stored tables against SQL."""

from __future__ import annotations

import datetime as dt
import random
import statistics

import pytest

from clicktrail import schemas
from clicktrail.plans import retention, timing
from clicktrail.sources.tables import read_table
from tests.oracle import assert_same_rows, sql_of

JOBS = {
    "button_funnel_by_day": timing.button_funnel_by_day_job,
    "campaign_response_times": timing.campaign_response_times_job,
    "recipient_history": timing.recipient_history_job,
    "message_pressure": timing.message_pressure_job,
    "compact_event_tables": retention.compact_event_tables_job,
    "purge_inactive_recipients": retention.purge_inactive_recipients_job,
}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_stored_tables_match_sql(spark, request, name, folder):
    base_dir = request.getfixturevalue(folder)
    assert_same_rows(JOBS[name](spark, base_dir), sql_of(name), base_dir)


def at(day: int, hour: int = 0, micros: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, 0, 0, micros)


def tables(spark, links=(), clicks=(), taps=()):
    """Links (id, mobile, button, created), clicks (id, link, time) and taps (id, button, mobile, time)."""
    return (
        spark.createDataFrame([(i, i, "u", m, None, b, t, None) for i, m, b, t in links], schemas.LINKS),
        spark.createDataFrame([(i, link, t, *[None] * 6) for i, link, t in clicks], schemas.LINK_CLICKS),
        spark.createDataFrame([(i, b, m, t, None) for i, b, m, t in taps], schemas.BUTTON_CLICKS),
    )


def test_conversions_fall_on_the_later_of_two_first_events(spark):
    links, clicks, taps = tables(
        spark,
        [("l1", "1", "A", at(1)), ("l2", "2", "A", at(1)), ("l3", None, "A", at(1)), ("l4", "1", None, at(1))],
        [("k1", "l1", at(5)), ("k2", "l1", at(9)), ("k3", "l2", at(4)), ("k4", "l3", at(4)), ("k5", "l4", at(4)), ("k1", "l1", at(5))],
        [("b1", "A", "1", at(3)), ("b2", "A", "1", at(7)), ("b3", "A", "2", at(6, 23)), ("b4", "A", None, at(4)), ("b5", "B", "1", at(4))],
    )
    found = {(r.button_name, r.day.day): (r.taps, r.clicks, r.new_converted) for r in timing.button_funnel_by_day(taps, links, clicks).collect()}
    assert found == {
        ("A", 3): (1, 0, 0), ("A", 4): (1, 2, 0), ("A", 5): (0, 1, 1), ("A", 6): (1, 0, 1), ("A", 7): (1, 0, 0), ("A", 9): (0, 1, 0), ("B", 4): (1, 0, 0),
    }


def test_days_add_up_to_the_funnel(spark, mid_dir):
    from clicktrail.plans import funnel

    taps, links, clicks = (read_table(spark, mid_dir, n) for n in ("button_clicks", "links", "link_clicks"))
    sums = {}
    for r in timing.button_funnel_by_day(taps, links, clicks).collect():
        sums[r.button_name] = [a + b for a, b in zip(sums.get(r.button_name, [0, 0, 0]), r[2:])]
    whole = funnel.button_funnel_summary(taps, links, clicks).collect()
    assert sums == {r.button_name: [r.total_button_clicks, r.total_url_clicks, r.unique_button_clickers - r.clicked_button_not_url] for r in whole}


def test_response_times_of_a_button_with_most_links(spark):
    """One button has 900 of 903 links; its median equals that of a plain sort, and limits are inclusive."""
    draw = random.Random(2)
    delays = [draw.randrange(10**12) for _ in range(900)]
    start = at(1)
    links = [(f"l{i}", "1", "big", start) for i in range(900)] + [("m1", "1", "small", start), ("m2", "1", "small", start), ("m3", "1", "none", start)]
    clicks = [(f"k{i}", f"l{i}", start + dt.timedelta(microseconds=d)) for i, d in enumerate(delays)]
    clicks += [(f"later{i}", f"l{i}", start + dt.timedelta(days=90)) for i in range(900)]
    clicks += [("a", "m1", at(1, 1)), ("b", "m2", at(8, 0, 1)), ("c", "m3", start - dt.timedelta(seconds=1))]
    links, clicks, _ = tables(spark, links, clicks)
    found = {r.button_name: r for r in timing.campaign_response_times(links, clicks).collect()}
    assert found["big"].median_seconds == pytest.approx(statistics.median(delays) / 1e6, abs=1e-6)
    assert found["big"].links_opened == 900 and found["big"].opened_1d == sum(d <= 86_400_000_000 for d in delays)
    assert tuple(found["small"])[1:] == (2, 2, 1, 1, 1, (3_600 + 604_800.000001) / 2)
    assert tuple(found["none"])[1:] == (1, 0, 0, 0, 0, None)


def test_history_of_a_person_with_several_spellings(spark):
    links, clicks, taps = tables(
        spark,
        [("l1", "+1 23", "A", at(1)), ("l2", "123", "A", at(2)), ("l3", "12-3", None, at(3)), ("l4", "no", "A", at(4)), ("l5", None, "A", at(4))],
        [("k1", "l1", at(5)), ("k2", "l3", at(6)), ("k2", "l3", at(6)), ("k3", "l4", at(7))],
        [("b1", "A", "(123)", at(8)), ("b2", "A", "9", at(2)), ("b3", "A", "", at(3))],
    )
    found = sorted(map(tuple, timing.recipient_history(links, clicks, taps).collect()))
    assert found == [("123", 3, 1, 1, 2, at(3), at(8), at(6)), ("9", 0, 0, 1, 0, None, at(2), None)]


def test_earlier_messages_within_the_limit(spark):
    """The fifth link comes exactly 7 days after the second; links of one instant don't count each other."""
    times = [at(1), at(2), at(2), at(8), at(9), at(9, 0, 1)]
    links, clicks, _ = tables(
        spark, [(f"l{i}", "5 5" if i % 2 else "55", "A", t) for i, t in enumerate(times)] + [("x", "", "A", at(2))], [("k", "l0", at(1)), ("k2", "l4", at(9)), ("k2", "l4", at(9))]
    )
    found = sorted(map(tuple, timing.message_pressure(links, clicks).collect()))
    # before each link: none, 1, 1, 3 (since day 1), 3 (days 2, 2 and 8), 2 (days 8 and 9)
    assert found == [(0, 1, 1, 1.0), (1, 2, 0, 0.0), (2, 1, 0, 0.0), (3, 2, 1, 0.5)]
