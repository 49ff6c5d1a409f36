"""Table maintenance: tenants, layout changes, constraint checks, deletes, new accounts.

Jobs never change a table in place.  They return new DataFrames and, where a
maintenance step rewrites tables, write the results to new locations.

The default tenant is the account named exactly ``default``.  Older rows written
before tenancy carry a NULL ``account_id``: campaigns, links and taps take the
default tenant, and a click takes its link's tenant.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas, session
from clicktrail.functions.keys import uuid_from
from clicktrail.operators.claims import first_claims
from clicktrail.operators.events import one_per_id
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_table, table_path

DEFAULT_ACCOUNT = "default"
TENANT_TABLES = ["campaigns", "links", "button_clicks"]


# --------------------------------------------------------------------------- accounts


def default_account_id(accounts: DataFrame) -> str | None:
    """The default account's id (smallest, should several exist), or ``None``.

    A single scalar: it is fetched once and used as a literal, so backfilling a table
    is a plain projection with no join.
    """
    row = accounts.where(F.col("account_name") == F.lit(DEFAULT_ACCOUNT)).agg(F.min("id")).first()
    return row[0] if row else None


def seed_default_account(accounts: DataFrame, run_time: dt.datetime) -> DataFrame:
    """All accounts, plus a ``default`` account created at ``run_time`` when none exists."""
    spark = accounts.sparkSession
    candidate = spark.createDataFrame(
        [(DEFAULT_ACCOUNT, run_time)], "account_name string, created_at timestamp"
    ).select(uuid_from(F.lit("account"), F.lit(DEFAULT_ACCOUNT)).alias("id"), "account_name", "created_at")
    missing = candidate.join(accounts.select("account_name"), "account_name", "left_anti")
    return accounts.select(*schemas.ACCOUNTS.fieldNames()).unionByName(missing.select(*schemas.ACCOUNTS.fieldNames()))


def register_accounts(requests: DataFrame, accounts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """New tenants from (request_id, account_name, received_at) requests.

    A request is rejected when its name is NULL, already stored (byte for byte), or
    wanted by an earlier request of the batch (smaller received_at, then request_id).
    Accepted rows get an id derived from the request id.
    """
    reqs = one_per_id(requests, "request_id")
    stored = accounts.select(F.col("account_name").alias("stored_name")).distinct()
    named = reqs.where(F.col("account_name").isNotNull())
    firsts = first_claims(named, "account_name").select("request_id", F.lit(1).alias("_rank"))
    ranked = (
        named.join(firsts, "request_id", "left")
        .withColumn("_rank", F.coalesce("_rank", F.lit(2)))
        .join(stored, F.col("account_name") == F.col("stored_name"), "left")
    )
    accepted = ranked.where(F.col("stored_name").isNull() & (F.col("_rank") == 1)).select(
        "request_id",
        uuid_from(F.lit("account"), F.col("request_id")).alias("id"),
        "account_name",
        F.col("received_at").alias("created_at"),
    )
    rejected = (
        reqs.where(F.col("account_name").isNull())
        .select("request_id", F.lit("name_required").alias("reason"))
        .unionByName(ranked.where(F.col("stored_name").isNotNull()).select("request_id", F.lit("name_taken").alias("reason")))
        .unionByName(
            ranked.where(F.col("stored_name").isNull() & (F.col("_rank") > 1)).select(
                "request_id", F.lit("name_repeated_in_batch").alias("reason")
            )
        )
    )
    return accepted, rejected


# --------------------------------------------------------------------------- tenants


def backfill(table: DataFrame, default_id: str | None) -> DataFrame:
    """``table`` with a NULL ``account_id`` replaced by the default tenant's id."""
    return table.withColumn("account_id", F.coalesce(F.col("account_id"), F.lit(default_id).cast("string")))


def backfill_tenant(accounts: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """(table_name, id, account_id) for every distinct row of the given tables after backfill."""
    default_id = default_account_id(accounts)
    parts = [
        backfill(one_per_id(df.select("id", "account_id"), "id"), default_id).select(
            F.lit(name).alias("table_name"), "id", "account_id"
        )
        for name, df in tables.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def with_inherited_tenant(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """``clicks`` (all columns) with a NULL tenant replaced by the tenant of the click's link.

    Clicks that already have a tenant pass through untouched.  The others are joined
    with links reduced to the distinct link ids they need, so the join's build side
    stays small and a heavily clicked link is a single row on it.
    """
    orphans = clicks.where(F.col("account_id").isNull())
    parents = (
        orphans.select("link_id")
        .distinct()
        .join(links.select(F.col("id").alias("link_id"), F.col("account_id").alias("_parent")), "link_id")
    )
    adopted = (
        orphans.join(parents, "link_id", "left")
        .withColumn("account_id", F.col("_parent"))
        .select(*clicks.columns)
    )
    return clicks.where(F.col("account_id").isNotNull()).unionByName(adopted)


def inherit_click_tenant(clicks: DataFrame, links: DataFrame) -> DataFrame:
    """Per distinct click: its own tenant, else its link's, else NULL."""
    distinct_clicks = one_per_id(clicks.select("id", "link_id", "account_id"), "id")
    return with_inherited_tenant(distinct_clicks, links).select("id", "link_id", "account_id")


def migrate_tenants(
    accounts: DataFrame,
    campaigns: DataFrame,
    links: DataFrame,
    taps: DataFrame,
    clicks: DataFrame,
    run_time: dt.datetime,
) -> dict[str, DataFrame]:
    """Seed the default account, backfill tenants, and let clicks inherit their link's.

    Returns the migrated tables (every column kept) under their names, plus
    ``changes``: one row per distinct (table_name, id) whose account_id was set.
    """
    seeded = seed_default_account(accounts, run_time)
    default_id = default_account_id(seeded)
    migrated_campaigns = backfill(campaigns, default_id)
    migrated_links = backfill(links, default_id)
    migrated_taps = backfill(taps, default_id)
    migrated_clicks = with_inherited_tenant(clicks, migrated_links)

    def backfilled(name: str, before: DataFrame) -> DataFrame:
        return (
            before.where(F.col("account_id").isNull())
            .select("id")
            .distinct()
            .where(F.lit(default_id).isNotNull())
            .select(F.lit(name).alias("table_name"), "id", F.lit(default_id).cast("string").alias("account_id"))
        )

    inherited = (
        with_inherited_tenant(clicks.where(F.col("account_id").isNull()).select("id", "link_id", "account_id"), migrated_links)
        .where(F.col("account_id").isNotNull())
        .select("id", "account_id")
        .distinct()
        .select(F.lit("link_clicks").alias("table_name"), "id", "account_id")
    )
    changes = (
        backfilled("campaigns", campaigns)
        .unionByName(backfilled("links", links))
        .unionByName(backfilled("button_clicks", taps))
        .unionByName(inherited)
    )
    return {
        "accounts": seeded,
        "campaigns": migrated_campaigns,
        "links": migrated_links,
        "button_clicks": migrated_taps,
        "link_clicks": migrated_clicks,
        "changes": changes,
    }


# --------------------------------------------------------------------------- layouts


def conform_campaigns(*frames: DataFrame) -> DataFrame:
    """Campaign rows of any layout generation, in the current column set.

    Columns are matched by name; a column a layout lacks is NULL.  Applying it to its
    own output changes nothing.
    """
    out = None
    for frame in frames:
        present = set(frame.columns)
        aligned = frame.select(
            *[
                (F.col(f.name) if f.name in present else F.lit(None)).cast(f.dataType).alias(f.name)
                for f in schemas.CAMPAIGNS.fields
            ]
        )
        out = aligned if out is None else out.unionByName(aligned)
    return out


# --------------------------------------------------------------------------- constraints


def _violations(table: str, rule: str, keys: DataFrame) -> DataFrame:
    return keys.select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("key").cast("string"))


NOT_NULL = {
    "links": ["id", "code", "long_url", "created_at", "account_id"],
    "link_clicks": ["id", "link_id", "clicked_at", "account_id"],
    "campaigns": [
        "id",
        "campaign_name",
        "button_name",
        "flow_type",
        "l1_media_url",
        "l1_message_body",
        "created_at",
        "account_id",
    ],
    "button_clicks": ["id", "button_name", "clicked_at", "account_id"],
    "accounts": ["id", "account_name", "created_at"],
}
UNIQUE = {"links": "code", "campaigns": "button_name", "accounts": "account_name"}
FLOW_TYPES = ["CTA", "QR"]
OWNED_TABLES = ["links", "link_clicks", "campaigns", "button_clicks"]


def _row_rules(name: str, df: DataFrame, accounts: DataFrame | None) -> DataFrame:
    """Not-null, check and tenant violations of one table in a single scan.

    There are few accounts, so they are broadcast once Spark has measured them.

    Each row yields the names of the rules it breaks; rows breaking none yield
    nothing, so the output is as small as the violations.
    """
    rules = [F.when(F.col(c).isNull(), F.lit(f"not_null:{c}")) for c in NOT_NULL[name]]
    if name == "campaigns":
        rules.append(
            F.when(F.col("flow_type").isNotNull() & ~F.col("flow_type").isin(*FLOW_TYPES), F.lit("check:flow_type"))
        )
    if accounts is not None and name in OWNED_TABLES:
        known = accounts.select(F.col("id").alias("account_id"), F.lit(True).alias("_known")).distinct()
        df = df.join(known, "account_id", "left")
        rules.append(F.when(F.col("account_id").isNotNull() & F.col("_known").isNull(), F.lit("foreign_key:account_id")))
    broken = F.array_compact(F.array(*rules))
    return (
        df.select(F.col("id").alias("key"), broken.alias("_broken"))
        .where(F.size("_broken") > 0)
        .select(F.lit(name).alias("table_name"), F.explode("_broken").alias("rule"), F.col("key").cast("string"))
    )


def _orphans(rows: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Ids (as ``key``) of rows whose non-NULL ``column`` names no parent.

    The referencing values are reduced to distinct values first (map-side, so a value
    held by a large share of rows becomes one row per task), the missing ones are
    found against the parents, and only those few are joined back to the rows.  The
    table itself is never shuffled on the referencing column.
    """
    used = rows.where(F.col(column).isNotNull()).select(column).distinct()
    missing = used.join(parents, column, "left_anti")
    return rows.join(missing, column, "left_semi").select(F.col("id").alias("key"))


def check_constraints(tables: dict[str, DataFrame]) -> DataFrame:
    """Every (table_name, rule, key) that breaks a key, unique, not-null, check or reference rule.

    Row-level rules (not-null, check, tenant) take one scan per table.  Key and uniqueness
    checks are aggregates with map-side partial counts; reference checks find the
    missing keys among the distinct referencing values before touching rows.  The
    result is distinct.
    """
    parts: list[DataFrame] = []
    for name, df in tables.items():
        parts.append(_row_rules(name, df, tables.get("accounts")))
        parts.append(
            _violations(
                name,
                "primary_key",
                df.groupBy("id").agg(F.count(F.lit(1)).alias("n")).where((F.col("n") > 1) | F.col("id").isNull()).select(
                    F.col("id").alias("key")
                ),
            )
        )
        if name in UNIQUE:
            column = UNIQUE[name]
            parts.append(
                _violations(
                    name,
                    f"unique:{column}",
                    df.where(F.col(column).isNotNull())
                    .groupBy(column)
                    .agg(F.count_distinct("id").alias("ids"))
                    .where(F.col("ids") > 1)
                    .select(F.col(column).alias("key")),
                )
            )
    if "link_clicks" in tables and "links" in tables:
        link_ids = tables["links"].select(F.col("id").alias("link_id"))
        parts.append(
            _violations("link_clicks", "foreign_key:link_id", _orphans(tables["link_clicks"], "link_id", link_ids))
        )
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()


# --------------------------------------------------------------------------- deletes


def delete_links(ids: DataFrame, links: DataFrame, clicks: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Remove the links whose id is in ``ids`` (column ``id``) and all their clicks.

    Returns the remaining links, the remaining clicks and the removed records as
    (table_name, id).  Button taps are not touched.
    """
    doomed = ids.select("id").where(F.col("id").isNotNull()).distinct()
    kept_links = links.join(doomed, "id", "left_anti")
    removed_links = links.join(doomed, "id", "left_semi").select(F.lit("links").alias("table_name"), "id")
    doomed_link_ids = doomed.select(F.col("id").alias("link_id"))
    kept_clicks = clicks.join(doomed_link_ids, "link_id", "left_anti")
    removed_clicks = (
        clicks.join(doomed_link_ids, "link_id", "left_semi")
        .select(F.lit("link_clicks").alias("table_name"), "id")
        .distinct()
    )
    return kept_links, kept_clicks, removed_links.unionByName(removed_clicks).distinct()


# --------------------------------------------------------------------------- jobs


def _run_time() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def seed_default_account_job(spark: SparkSession, base_dir: str, run_time: dt.datetime | None = None) -> DataFrame:
    session.prepare(spark)
    return seed_default_account(read_table(spark, base_dir, "accounts"), run_time or _run_time())


def backfill_tenant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return backfill_tenant(
        read_table(spark, base_dir, "accounts"), {name: read_table(spark, base_dir, name) for name in TENANT_TABLES}
    )


def inherit_click_tenant_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return inherit_click_tenant(read_table(spark, base_dir, "link_clicks"), read_table(spark, base_dir, "links"))


def _write_table(rows: DataFrame, store: str, name: str) -> None:
    """Write a new table; events keep their day folders, so that reports still skip days."""
    path, sort_by = table_path(store, name), {"link_clicks": "link_id", "button_clicks": "button_name"}.get(name)
    if sort_by:
        sinks.append_by_day(rows, path, "clicked_at", sort_by, mode="errorifexists")
    else:
        rows.write.mode("errorifexists").parquet(path)


def migrate_tenants_job(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, run_time: dt.datetime | None = None
) -> DataFrame:
    """Migrate all tables to the multi-tenant layout, written to new locations.

    ``store_dir`` receives accounts, campaigns, links, button_clicks and link_clicks
    in the new layout; the returned rows list what the migration set.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "migrate_tenants")
    tables = {name: read_table(spark, base_dir, name) for name in ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]}
    out = migrate_tenants(
        tables["accounts"],
        tables["campaigns"],
        tables["links"],
        tables["button_clicks"],
        tables["link_clicks"],
        run_time or _run_time(),
    )
    for name in ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]:
        _write_table(out[name], store, name)
    return out["changes"]


def check_constraints_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return check_constraints(
        {name: read_table(spark, base_dir, name) for name in ["accounts", "campaigns", "links", "link_clicks", "button_clicks"]}
    )


def delete_links_job(spark: SparkSession, base_dir: str, ids: DataFrame, store_dir: str | None = None) -> DataFrame:
    """Delete the given link ids with their clicks; write the remaining tables to ``store_dir``."""
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "delete_links")
    links, clicks = read_table(spark, base_dir, "links"), read_table(spark, base_dir, "link_clicks")
    kept_links, kept_clicks, removed = delete_links(ids, links, clicks)
    _write_table(kept_links, store, "links")
    _write_table(kept_clicks, store, "link_clicks")
    return removed


def register_accounts_job(spark: SparkSession, base_dir: str, requests: DataFrame) -> DataFrame:
    session.prepare(spark)
    accepted, _ = register_accounts(requests, read_table(spark, base_dir, "accounts"))
    return accepted


# --------------------------------------------------------------------------- usage


def tenant_usage(accounts: DataFrame, campaigns: DataFrame, links: DataFrame, taps: DataFrame, clicks: DataFrame) -> DataFrame:
    """Per account: campaigns, links, distinct taps and distinct clicks it owns.

    Every account appears, with zeros when it owns nothing; rows without a tenant
    are counted under a NULL account.  All tables are unioned as one-hot rows and
    counted in a single grouped sum, which combines map-side to one row per tenant
    and task before its shuffle.
    """
    measures = ["campaigns", "links", "taps", "clicks"]

    def one_hot(df: DataFrame, measure: str | None) -> DataFrame:
        return df.select(
            "account_id", *[F.lit(1 if m == measure else 0).cast("bigint").alias(m) for m in measures]
        )

    rows = (
        one_hot(accounts.select(F.col("id").alias("account_id")), None)
        .unionByName(one_hot(campaigns, "campaigns"))
        .unionByName(one_hot(links, "links"))
        .unionByName(one_hot(one_per_id(taps.select("id", "account_id")), "taps"))
        .unionByName(one_hot(one_per_id(clicks.select("id", "account_id")), "clicks"))
    )
    usage = rows.groupBy("account_id").agg(*[F.sum(m).alias(m) for m in measures])
    names = accounts.select(F.col("id").alias("account_id"), "account_name")
    return usage.join(names, "account_id", "left").select("account_id", "account_name", *measures)


def tenant_usage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    names = ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]
    return tenant_usage(*[read_table(spark, base_dir, n) for n in names])
