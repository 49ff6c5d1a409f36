"""Reports on tables where one link holds a third of all clicks and one button a third of all taps."""

import tempfile

import pytest
from pyspark.sql import functions as F

from clicktrail.functions.text import like_pattern
from clicktrail.operators import events
from clicktrail.plans import clicks as C
from clicktrail.plans import funnel as U
from clicktrail.sources.tables import read_table
from tests.oracle import assert_same_rows, plain_click_summary, sql_of


@pytest.fixture(scope="module")
def skewed_dir(spark, small_dir):
    """sf0.001 with the busiest link's clicks and the busiest button's taps copied until each is a third."""
    folder = tempfile.mkdtemp(prefix="skewed-")
    for name in ["links", "campaigns", "accounts"]:
        read_table(spark, small_dir, name).write.parquet(f"{folder}/{name}.parquet")
    for name, key in [("link_clicks", "link_id"), ("button_clicks", "button_name")]:
        table = read_table(spark, small_dir, name)
        hot = table.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key)).first()[0]
        total = table.count()
        copies = max(1, total // (2 * table.where(F.col(key) == hot).count()))
        extra = (
            table.where(F.col(key) == hot)
            .withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(copies))))
            .withColumn("id", F.concat_ws("~", "id", F.col("copy").cast("string")))
            .drop("copy")
        )
        table.unionByName(extra).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize(
    "name, job",
    [
        ("links_report", C.links_report_job),
        ("link_click_log", C.link_click_log_job),
        ("all_buttons_click_detail", C.all_buttons_click_detail_job),
        ("button_mobile_activity", U.button_mobile_activity_job),
        ("all_buttons_not_url_detail", U.all_buttons_not_url_detail_job),
    ],
)
def test_reports_under_skew(spark, skewed_dir, name, job):
    clicks = read_table(spark, skewed_dir, "link_clicks")
    top = clicks.groupBy("link_id").count().agg(F.max("count")).first()[0]
    assert top * 3 >= clicks.count()
    assert_same_rows(job(spark, skewed_dir), sql_of(name), skewed_dir)


def test_click_summary_under_skew_equals_a_plain_count(spark, skewed_dir):
    assert {tuple(r) for r in C.click_summary_job(spark, skewed_dir).collect()} == plain_click_summary(spark, skewed_dir)


def test_search_term_escapes():
    assert like_pattern("a_c") == "%a_c%"
    assert like_pattern("50\\%") == "%50\\%%"
    assert like_pattern("a\\b") == "%ab%"
    assert like_pattern("end\\") == "%end%"
    assert like_pattern("x\\\\y") == "%x\\\\y%"


def test_funnel_under_skew_equals_a_plain_count(spark, skewed_dir):
    taps, links, clicks = (
        read_table(spark, skewed_dir, name).toPandas() for name in ("button_clicks", "links", "link_clicks")
    )
    taps, clicks = taps.drop_duplicates("id"), clicks.drop_duplicates("id")
    clicks = clicks.merge(links[links.campaign_button_name.notna()], left_on="link_id", right_on="id")
    expected = {}
    for button in {*taps.button_name, *clicks.campaign_button_name}:
        own_taps, own_clicks = taps[taps.button_name == button], clicks[clicks.campaign_button_name == button]
        tappers, clickers = set(own_taps.mobile_number.dropna()), set(own_clicks.mobile_number.dropna())
        expected[button] = (len(own_taps), len(tappers), len(own_clicks), len(clickers), len(tappers - clickers))
    found = U.button_funnel_summary_job(spark, skewed_dir).collect()
    assert {r.button_name: tuple(r)[1:6] for r in found} == expected
