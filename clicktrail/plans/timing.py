"""How campaigns and people respond over time.

``button_funnel_by_day`` follows a campaign's funnel from day to day, ``campaign_response_times``
tells how soon its links are opened, ``recipient_history`` gathers what each person got and did,
and ``message_pressure`` shows whether people who get many messages still open them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail import session
from clicktrail.functions.text import digits
from clicktrail.operators.events import clicks_in_range, link_click_times, taps_in_range
from clicktrail.operators.ranking import number_rows
from clicktrail.plans.funnel import activity
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_tables

_SECOND = 1_000_000
_DAY = 86_400 * _SECOND


def button_funnel_by_day(taps: DataFrame, links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per button and UTC day with a tap or click: taps, link clicks and newly converted tappers.

    A mobile converts for a button once, on the day of the later of its first tap and its first
    click there.  Clicks are counted per link and day before they meet their link, so one that is
    forwarded widely arrives as a row per day.
    """
    zero = F.lit(0).cast("bigint")
    day = F.to_date("clicked_at").alias("day")
    count = F.count(F.lit(1))
    tapped = taps_in_range(taps, columns=["button_name", "clicked_at"]).groupBy("button_name", day).agg(count.alias("taps"))
    per_link = clicks_in_range(clicks, columns=["link_id", "clicked_at"]).groupBy("link_id", day).agg(count.alias("clicks"))
    named = links.where(F.col("campaign_button_name").isNotNull())
    clicked = per_link.join(named.select(F.col("id").alias("link_id"), F.col("campaign_button_name").alias("button_name")), "link_id")
    both = activity(taps, links, clicks, identified_only=True).where((F.col("taps") > 0) & (F.col("clicks") > 0))
    converted = both.groupBy("button_name", F.to_date(F.greatest("first_tap", "first_click")).alias("day")).agg(count.alias("new_converted"))
    parts = tapped.unionByName(clicked.drop("link_id"), allowMissingColumns=True).unionByName(converted, allowMissingColumns=True)
    return parts.groupBy("button_name", "day").agg(*[F.coalesce(F.sum(c), zero).alias(c) for c in ("taps", "clicks", "new_converted")])


def campaign_response_times(links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per button: links sent, opened, opened within an hour, a day and a week, and the median delay.

    A link's delay runs from its creation to its first click from then on.  For the median, all
    delays are sorted and numbered across tasks, and the middle ones of each button are picked by
    their number, so a button with a large share of all links is never gathered in one task.
    """
    sent = links.where(F.col("campaign_button_name").isNotNull()).select(
        F.col("id").alias("link_id"), F.col("campaign_button_name").alias("button_name"), F.unix_micros("created_at").alias("created")
    )
    later = clicks.select("link_id", F.unix_micros("clicked_at").alias("clicked")).join(sent, "link_id").where("clicked >= created")
    delays = later.groupBy("link_id", "button_name").agg(F.min(F.col("clicked") - F.col("created")).alias("delay"))
    ranked = sinks.materialize(number_rows(delays, [F.col(c).asc() for c in ("button_name", "delay", "link_id")], "position", "bigint"))
    within = {"opened_1h": 3_600, "opened_1d": 86_400, "opened_7d": 604_800}
    opened = ranked.groupBy("button_name").agg(
        F.count(F.lit(1)).alias("links_opened"),
        *[F.count_if(F.col("delay") <= seconds * _SECOND).alias(name) for name, seconds in within.items()],
        F.min("position").alias("first"),
    )
    middle = [F.col("first") + F.floor((F.col("links_opened") - shift) / 2).cast("bigint") for shift in (1, 0)]
    wanted = opened.select(F.explode(F.array_distinct(F.array(*middle))).alias("position"))
    medians = ranked.join(wanted, "position").groupBy("button_name").agg((F.avg("delay") / _SECOND).alias("median_seconds"))
    counts = ["links_opened", *within]
    report = sent.groupBy("button_name").agg(F.count(F.lit(1)).alias("links_sent")).join(opened, "button_name", "left")
    return report.fillna(0, counts).join(medians, "button_name", "left").select("button_name", "links_sent", *counts, "median_seconds")


def recipient_history(links: DataFrame, clicks: DataFrame, taps: DataFrame) -> DataFrame:
    """Per person: links and buttons sent, taps, clicks, and the latest of each.

    A person is the digits of their number, so every spelling of it counts.  Links and taps are
    reduced to a row per person in each task before they are shuffled.
    """
    per_link = link_click_times(clicks_in_range(clicks, columns=["link_id", "clicked_at"])).withColumnRenamed("link_id", "id")
    sent = links.select("id", "mobile_number", "campaign_button_name", "created_at").join(per_link, "id", "left")
    sent = sent.select(
        digits("mobile_number").alias("recipient"), F.lit(1).alias("links_sent"), F.col("campaign_button_name").alias("button"),
        "clicks", F.col("created_at").alias("last_sent"), F.col("last_click"),
    )
    tapped = taps_in_range(taps, columns=["mobile_number", "clicked_at"]).select(
        digits("mobile_number").alias("recipient"), F.lit(1).alias("taps"), F.col("clicked_at").alias("last_tap")
    )
    total = lambda name: F.coalesce(F.sum(name), F.lit(0)).cast("bigint").alias(name)
    rows = sent.unionByName(tapped, allowMissingColumns=True).where(F.col("recipient").isNotNull())
    return rows.groupBy("recipient").agg(
        total("links_sent"), F.count_distinct("button").alias("buttons_sent"), total("taps"), total("clicks"),
        *[F.max(c).alias(c) for c in ("last_sent", "last_tap", "last_click")],
    )


def message_pressure(links: DataFrame, clicks: DataFrame, days: int = 7) -> DataFrame:
    """Per number of links that a person had got in the ``days`` before one: links sent and opened.

    Links of one person and instant are added up first.  Time is cut into blocks of ``days``, and
    each row goes to its own block and the next, which holds all that later rows look back on.  So
    a person with a large share of all links is spread over as many groups as there are blocks.
    """
    span = days * _DAY
    opened = clicks.select(F.col("link_id").alias("id"), F.lit(1).alias("opened")).distinct()
    sent = links.select("id", digits("mobile_number").alias("recipient"), F.unix_micros("created_at").alias("at"))
    instants = sent.where(F.col("recipient").isNotNull()).join(opened, "id", "left").groupBy("recipient", "at").agg(
        F.count(F.lit(1)).alias("sent"), F.count("opened").alias("opened")
    )
    own = F.expr(f"at div {span}L")
    dealt = instants.withColumn("own", own).withColumn("block", F.explode(F.array(F.col("own"), F.col("own") + 1)))
    before = Window.partitionBy("recipient", "block").orderBy("at").rangeBetween(-span, -1)
    seen = dealt.withColumn("earlier_links", F.coalesce(F.sum("sent").over(before), F.lit(0))).where("block = own")
    report = seen.groupBy("earlier_links").agg(F.sum("sent").alias("links_sent"), F.sum("opened").alias("links_opened"))
    return report.withColumn("open_rate", F.col("links_opened") / F.col("links_sent"))


# --------------------------------------------------------------------------- jobs


def _load(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    session.prepare(spark)
    return read_tables(spark, base_dir, *names)


def button_funnel_by_day_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return button_funnel_by_day(*_load(spark, base_dir, "button_clicks", "links", "link_clicks"))


def campaign_response_times_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return campaign_response_times(*_load(spark, base_dir, "links", "link_clicks"))


def recipient_history_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return recipient_history(*_load(spark, base_dir, "links", "link_clicks", "button_clicks"))


def message_pressure_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return message_pressure(*_load(spark, base_dir, "links", "link_clicks"), **params)
