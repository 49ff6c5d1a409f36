"""Column functions on small made-up values."""

import datetime as dt
import re

from pyspark.sql import functions as F

from clicktrail.functions.keys import code_candidate, uuid_from
from clicktrail.functions.text import js_trim, percent_decode
from clicktrail.functions.times import day_bounds, file_stamp, iso_millis
from clicktrail.functions.web import is_absolute_url, query_param


def one_column(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_absolute_urls(spark):
    urls = [
        "https://e.x/p", "HTTPS://E.X", "mailto:a@b.c", "tel:+1", "x-app+v1.2:thing", "ftp://h/f",
        "example.com/x", "https:/e.x", "https://", "https:///p", "1http://e.x", "", None, "https://e.x/a b/é",
    ]
    got = one_column(spark, urls, is_absolute_url)
    assert got == [True, True, True, True, True, True, False, False, False, False, False, False, False, True]


def test_query_parameters(spark):
    queries = ["a=1&button_name=x%20y+z&button_name=2", "button_name", "button_name=&k=v", "%62utton_name=enc", None, "button_name=50%"]
    got = one_column(spark, queries, lambda c: query_param(c, "button_name"))
    assert got == ["x y z", "", "", "enc", None, "50%"]


def test_percent_decoding_keeps_plus_in_paths(spark):
    got = one_column(spark, ["a+b%20c", "100%", "%zz%41"], lambda c: percent_decode(c, plus_is_space=False))
    assert got == ["a+b c", "100%", "%zzA"]


def test_trim_strips_tabs_and_breaks(spark):
    assert one_column(spark, ["\t a b \n", " x ", "  "], js_trim) == ["a b", "x", ""]


def test_keys_and_codes_are_stable(spark):
    df = spark.createDataFrame([("r1",), ("r2",)], "k string")
    rows = df.select(uuid_from(F.lit("link"), F.col("k")).alias("u"), code_candidate("s", F.col("k"), 1).alias("c")).collect()
    again = df.select(uuid_from(F.lit("link"), F.col("k")).alias("u"), code_candidate("s", F.col("k"), 1).alias("c")).collect()
    assert rows == again
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", r.u) for r in rows)
    assert rows[0].u != rows[1].u and rows[0].c != rows[1].c


def test_day_bounds_and_formats(spark):
    lo, hi = day_bounds("2025-03-01", "2025-03-02")
    assert lo == dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)
    assert hi == dt.datetime(2025, 3, 2, 23, 59, 59, 999000, tzinfo=dt.timezone.utc)
    assert day_bounds(None, "") == (None, None)
    ts = spark.createDataFrame([(dt.datetime(2025, 1, 2, 3, 4, 5, 678999),), (None,)], "t timestamp")
    assert [r[0] for r in ts.select(iso_millis("t")).collect()] == ["2025-01-02T03:04:05.678Z", None]
    assert file_stamp(dt.datetime(2025, 1, 2, 3, 4, 5, 678999, tzinfo=dt.timezone.utc)) == "2025-01-02T03-04-05-678Z"


def test_search_terms_against_a_plain_reading(spark):
    import os

    from clicktrail.functions.text import contains_term
    from clicktrail.sources.tables import read_table

    links = read_table(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "links").select("id", "mobile_number", "campaign_button_name")
    rows = links.collect()

    def plain(term, value):
        if value is None:
            return False
        pattern = "".join(".*" if ch == "%" else "." if ch == "_" else re.escape(ch) for ch in term.lower())
        return re.search(pattern, value.lower(), flags=re.S) is not None

    for column, term in [("mobile_number", "99"), ("mobile_number", "9_0"), ("mobile_number", "%78"), ("mobile_number", "+990 6"),
                         ("campaign_button_name", "qr_2025"), ("campaign_button_name", "L1%CTA"), ("campaign_button_name", "news")]:
        got = {r.id for r in links.where(contains_term(column, term)).collect()}
        want = {r.id for r in rows if plain(term, r[column])}
        assert got == want, (column, term)
