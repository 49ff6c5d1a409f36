"""What to do after a campaign: remind people who showed interest, and report results by account."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas, session
from clicktrail.functions.keys import uuid_from
from clicktrail.functions.web import is_absolute_url
from clicktrail.operators.events import clicks_in_range, link_click_times, one_per_id
from clicktrail.plans import funnel, ingest
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_tables, read_with_added, table_path

REMINDER = "reminder"
REMINDER_COLUMNS = ["button_name", "mobile_number", "code", "short_url", "long_url", "label", "created_at", "account_id"]
LEVELS = {"button": 3, "campaign": 2, "account": 1, "total": 0}
_GROUP = ["account_id", "campaign_name", "button_name"]


def _one_per_button(campaigns: DataFrame) -> DataFrame:
    """The campaign with the smallest id of each button."""
    chosen = F.min_by(F.struct(*[F.col(c) for c in schemas.CAMPAIGN_COLUMNS]), "id").alias("c")
    return campaigns.where(F.col("button_name").isNotNull()).groupBy("button_name").agg(chosen).select("c.*")


def people_to_remind(campaigns: DataFrame, taps: DataFrame, links: DataFrame, clicks: DataFrame) -> DataFrame:
    """Button, mobile, destination and tenant of everyone who tapped, never clicked, and wasn't reminded."""
    destination = F.when(F.col("flow_type") == "CTA", F.col("l1_cta_url")).otherwise(F.col("l2_cta_url"))
    targets = _one_per_button(campaigns).select("button_name", destination.alias("long_url"), "account_id")
    targets = targets.where(F.coalesce(is_absolute_url(F.col("long_url")), F.lit(False)) & (F.col("button_name") != ""))
    reminded = links.where(F.col("label") == REMINDER).select(F.col("campaign_button_name").alias("button_name"), "mobile_number")
    silent = funnel.all_buttons_not_url_detail(taps, links, clicks).select("button_name", "mobile_number").where(F.col("mobile_number") != "")
    return silent.join(reminded, ["button_name", "mobile_number"], "left_anti").join(targets, "button_name")


def send_reminders_job(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, base_url: str = ingest.DEFAULT_BASE_URL, as_of: dt.datetime | None = None
) -> DataFrame:
    """Create a new personal link for everyone to be reminded, and append it to the links of ``store_dir``.

    The links are dated ``as_of``, by default the latest tap.  Once they are stored, nobody is
    reminded again, so a second run adds none.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "send_reminders")
    campaigns, taps, links, clicks = [read_with_added(spark, base_dir, store, n) for n in ("campaigns", "button_clicks", "links", "link_clicks")]
    people = people_to_remind(campaigns, taps, links, clicks)
    people = sinks.materialize(people.withColumn("request_id", uuid_from(F.lit(REMINDER), "button_name", "mobile_number")))
    codes = ingest.allocate_codes(people.select("request_id"), links).where(F.col("code").isNotNull())
    if as_of is None:
        latest = taps.agg(F.max("clicked_at").alias("created_at"))
    else:
        latest = spark.range(1).select(F.lit(as_of).cast("timestamp").alias("created_at"))
    created = people.join(codes, "request_id").withColumns({
        "id": uuid_from(F.lit("link"), "request_id"), "label": F.lit(REMINDER), "campaign_button_name": F.col("button_name"),
        "short_url": F.concat(F.lit(f"{base_url}/"), "code"), "created_at": F.lit(latest.scalar()),
    })
    created = sinks.materialize(created)
    sinks.append(created.select("request_id", *schemas.LINKS.fieldNames()), table_path(store, "links"))
    return created.select(*REMINDER_COLUMNS)


def results_by_account(accounts: DataFrame, campaigns: DataFrame, links: DataFrame, taps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Links, recipients, taps, clicks and clickers per button, campaign name, account, and in all.

    People are counted once within each group, so a subtotal can be below the sum of its parts.
    Everything is first added up per button and person; each level then goes by person before it
    goes by group, so the total is never counted in one task.
    """
    named = _one_per_button(campaigns).select("account_id", "campaign_name", "button_name")
    per_link = link_click_times(clicks_in_range(clicks, columns=["link_id", "clicked_at"])).select(F.col("link_id").alias("id"), "clicks")
    sent = one_per_id(links.select("id", F.col("campaign_button_name").alias("button_name"), F.col("mobile_number").alias("person")))
    sent = sent.join(per_link, "id", "left").select(
        "button_name", "person", F.lit(1).alias("links_sent"), "clicks", F.lit(1).alias("got"), (F.col("clicks") > 0).cast("int").alias("clicked")
    )
    tapped = one_per_id(taps.select("id", "button_name")).select("button_name", F.lit(1).alias("taps"))
    sums, flags = ["links_sent", "taps", "clicks"], ["got", "clicked"]
    totals = [*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in sums], *[F.max(c).alias(c) for c in flags]]
    rows = sent.unionByName(tapped, allowMissingColumns=True).groupBy("button_name", "person").agg(*totals)
    rows = rows.join(named, "button_name", "left").unionByName(named, allowMissingColumns=True)
    level = F.explode(F.array(*[F.struct(F.lit(n).alias("level"), F.lit(d).alias("depth")) for n, d in LEVELS.items()])).alias("l")
    dealt = rows.select("*", level).select("l.*", *[F.when(F.col("l.depth") > i, F.col(c)).alias(c) for i, c in enumerate(_GROUP)], "person", *sums, *flags)
    nothing = rows.sparkSession.range(1).select(F.lit("total").alias("level"))  # there is a total, also of nothing
    dealt = dealt.unionByName(nothing, allowMissingColumns=True)
    people = dealt.groupBy("level", *_GROUP, "person").agg(*totals)
    once = [F.count_if(F.col("person").isNotNull() & (F.col(f) == 1)).alias(n) for f, n in zip(flags, ("recipients", "clickers"))]
    groups = people.groupBy("level", *_GROUP).agg(*[F.sum(c).alias(c) for c in sums], *once)
    names = accounts.select(F.col("id").alias("account_id"), "account_name")
    return groups.join(names, "account_id", "left").select(
        "level", "account_id", "account_name", "campaign_name", "button_name", "links_sent", "recipients", "taps", "clicks", "clickers"
    )


def results_by_account_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return results_by_account(*read_tables(spark, base_dir, "accounts", "campaigns", "links", "button_clicks", "link_clicks"))
