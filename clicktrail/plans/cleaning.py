"""Jobs that mend the click log, and copies of the tables for outside analysts.

Machines open links, too: previews in chats, crawlers and scanners.  And some people's openings are
lost because a short code reached the redirect damaged.  One job takes the former out, the other
brings the latter back.
"""

from __future__ import annotations

import hashlib
import hmac
import secrets

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import session
from clicktrail.functions.text import percent_decode
from clicktrail.operators.events import one_per_id
from clicktrail.plans import ingest
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_table, read_whole, read_with_added, table_path

#: Parts of the user agents by which machines name themselves, in any case.
MACHINE_NAMES = "(?i)bot|crawl|spider|preview"


# --------------------------------------------------------------------------- machines


def declares_machine() -> Column:
    """Whether a click's user agent says that a machine made it."""
    return F.coalesce(F.col("user_agent").rlike(MACHINE_NAMES), F.lit(False))


def machine_addresses(clicks: DataFrame) -> DataFrame:
    """``ip`` of the addresses from which more than half of the clicks declare themselves machines."""
    distinct = one_per_id(clicks.where(F.col("ip").isNotNull()).select("id", "ip", "user_agent"))
    shares = distinct.groupBy("ip").agg(F.count(F.lit(1)).alias("n"), F.count_if(declares_machine()).alias("declared"))
    return shares.where(F.col("declared") * 2 > F.col("n")).select("ip")


def remove_automated_clicks_job(spark: SparkSession, base_dir: str, target_dir: str | None = None) -> DataFrame:
    """Write the click log under ``target_dir`` without openings by machines; return what was left out.

    A click goes because of its user agent or, failing that, its address.  Addresses of machines
    are few, so they are found first and the log isn't shuffled to drop their clicks.
    """
    session.prepare(spark)
    target = target_dir or session.run_folder(spark, "remove_automated_clicks")
    clicks = read_whole(spark, base_dir, "link_clicks")
    machines = sinks.materialize(machine_addresses(clicks))
    silent = clicks.where(~declares_machine())
    kept = silent.join(machines, "ip", "left_anti").select(clicks.columns)
    sinks.append_by_day(kept, table_path(target, "link_clicks"), "clicked_at", sort_by="link_id", mode="errorifexists")
    declared = clicks.where(declares_machine()).select("id", "link_id", F.lit("user_agent").alias("reason"))
    by_address = silent.join(machines, "ip", "left_semi").select("id", "link_id", F.lit("address").alias("reason"))
    return declared.union(by_address).distinct()


# --------------------------------------------------------------------------- damaged codes


def _without_case(code: Column) -> Column:
    return F.translate(code, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def match_damaged_codes(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Each distinct hit on an unknown code with ``status``, and the link it was meant for.

    Escapes are decoded and outer blanks dropped.  Then a link is looked for by its exact code, by
    its code in any case, and by its code without the last character; the first way that finds any
    link decides.  Several links make a hit ``ambiguous``.  ``link_code`` is the code as it should
    have been.
    """
    lost = one_per_id(hits.select("request_id", "code"), "request_id").join(links.select("code"), "code", "left_anti")
    lost = lost.withColumn("read", F.regexp_replace(percent_decode("code", plus_is_space=False), r"^[ \t\r\n]+|[ \t\r\n]+$", ""))
    read, code = F.col("read"), F.col("code")
    ways = lambda *keys: F.explode(F.array(*[F.struct(F.lit(i).alias("way"), key.alias("key")) for i, key in enumerate(keys)])).alias("by")
    wanted = lost.select("read").distinct().select("read", ways(read, _without_case(read), read)).select("read", "by.*")
    offered = links.select("id", "code", ways(code, _without_case(code), F.substring(code, F.lit(1), F.length(code) - 1))).select("id", "code", "by.*")
    found = offered.join(wanted, ["way", "key"]).groupBy("read", "way").agg(
        F.count(F.lit(1)).alias("links"), F.min("id").alias("link_id"), F.min("code").alias("link_code")
    )
    first = found.groupBy("read").agg(F.min_by(F.struct("links", "link_id", "link_code"), "way").alias("best")).select("read", "best.*")
    matched = lost.join(first, "read", "left")
    status = F.when(F.col("links") == 1, "recovered").when(F.col("links") > 1, "ambiguous").otherwise("unknown")
    only = lambda name: F.when(F.col("links") == 1, F.col(name)).alias(name)
    return matched.select("request_id", "code", status.alias("status"), only("link_id"), only("link_code"))


def recover_lost_clicks_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Log the hits whose damaged code means exactly one link, as clicks under ``store_dir``.

    Returns every hit on an unknown code with what became of it.  Clicks that are stored already
    are skipped, so a second run appends nothing.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "recover_lost_clicks")
    hits, links = read_table(spark, base_dir, "redirect_hits"), read_with_added(spark, base_dir, store, "links")
    matched = sinks.materialize(match_damaged_codes(hits, links))
    target = table_path(store, "link_clicks")
    mended = matched.where("status = 'recovered'").select("request_id", F.col("link_code").alias("code"))
    mended = hits.drop("code").join(sinks.not_stored(mended, target), "request_id")
    clicks, _ = ingest.split_hits(sinks.materialize(ingest.classify_hits(mended, links)))
    sinks.append_by_day(clicks, target, "clicked_at", sort_by="link_id")
    return matched.drop("link_code")


# --------------------------------------------------------------------------- pseudonyms


def stand_ins(secret: str):
    """A column function that replaces values by keyed hashes; NULL stays NULL.

    The key stays inside the function.  As an expression it would be written to query plans and
    event logs, and whoever reads those could try out all phone numbers.
    """
    key = hashlib.sha256(secret.encode()).digest()

    @F.pandas_udf("string")
    def replace(values: pd.Series) -> pd.Series:
        return values.map(lambda v: None if v is None else "p" + hmac.digest(key, v.encode(), "sha256").hex()[:32])

    return replace


def pseudonymise_tables_job(spark: SparkSession, base_dir: str, target_dir: str | None = None, secret: str | None = None) -> DataFrame:
    """Write links, clicks and taps without numbers, addresses and working links; return the stand-ins.

    Equal values have equal stand-ins in all tables, and in all runs with the same ``secret``, so
    reports count as many people and addresses as before.  Without a secret a new one is drawn,
    and the copies can't be matched with those of any other run.
    """
    session.prepare(spark)
    if secret == "":
        raise ValueError("the secret must not be empty")
    target = target_dir or session.run_folder(spark, "pseudonymise_tables")
    replace = stand_ins(secret or secrets.token_hex(32))
    listed = []
    for name, column in (("links", "mobile_number"), ("link_clicks", "ip"), ("button_clicks", "mobile_number")):
        table = read_table(spark, base_dir, name).drop("code", "long_url")
        table.withColumn(column, replace(column)).write.mode("errorifexists").parquet(table_path(target, name))
        written = spark.read.parquet(table_path(target, name))
        mobile, ip = (F.col(column) if column == own else F.lit(None).cast("string") for own in ("mobile_number", "ip"))
        listed.append(written.select(F.lit(name).alias("table_name"), "id", mobile.alias("mobile"), ip.alias("ip")).distinct())
    return listed[0].union(listed[1]).union(listed[2])
