
from clicktrail.plans import clicks as C
from tests.oracle import plain_click_summary


def test_click_summary_matches_a_plain_count(spark, mid_dir):
    assert {tuple(r) for r in C.click_summary_job(spark, mid_dir).collect()} == plain_click_summary(spark, mid_dir)


def test_click_summary_on_odd_rows(spark, odd_dir):
    assert {tuple(r) for r in C.click_summary_job(spark, odd_dir).collect()} == plain_click_summary(spark, odd_dir)
