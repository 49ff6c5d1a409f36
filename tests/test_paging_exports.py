"""Pages, capped sheets and CSV files."""

import glob
import os
import tempfile

import pytest
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_tables


def test_csv_quoting_and_empty_values(spark):
    # Values made up to exercise quoting.
    df = spark.createDataFrame(
        [("a,b", 'say "hi"', None, ""), ("  lead", "line\nbreak", "x", "cr\ronly")],
        "a string, b string, c string, d string",
    )
    folder = os.path.join(tempfile.mkdtemp(prefix="csv-"), "out")
    sinks.write_csv(df.coalesce(1), folder, ["Plain", "Has, Comma", 'Has "Quote"', "D"])
    text = open(glob.glob(f"{folder}/part-*.csv")[0], encoding="utf-8", newline="").read()
    assert text == (
        'Plain,"Has, Comma","Has ""Quote""",D\n'
        '"a,b","say ""hi""",,\n'
        '  lead,"line\nbreak",x,"cr\ronly"\n'
    )


def test_page_json_and_not_clicked_page(spark, mid_dir):
    from clicktrail.plans import funnel as U

    taps, links, clicks = read_tables(spark, mid_dir, "button_clicks", "links", "link_clicks")
    button = U.busiest_tap_button(taps)
    page = U.button_not_url_page(taps, links, clicks, button=button, page_size=-1)
    whole = U.button_not_url_detail(taps, links, clicks, button=button).count()
    rows = page.collect()
    assert len(rows) == min(whole, 1000) and {r.page_size for r in rows} == {1000}
    folder = os.path.join(tempfile.mkdtemp(prefix="json-"), "page")
    sinks.write_page_json(page, folder)
    back = spark.read.json(folder)
    assert back.count() == len(rows)
    assert [r.row_number for r in back.collect()] == list(range(1, len(rows) + 1))
