"""Click reports over ``links`` and ``link_clicks``.

Every report here shares one shape: distinct clicks in the date range are reduced to
per-link statistics first, and only then joined to the (filtered) links.  Dates
filter clicks only; a link is listed and counted whatever its creation date, and a
link without clicks in range shows zero counts.

Three meanings of "unique" live side by side on purpose: the button summary counts
distinct mobiles a link was *sent* to, the link report counts distinct click IPs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import session
from clicktrail.functions.text import contains_term, is_blank_term
from clicktrail.operators import paging
from clicktrail.operators.filters import where_all
from clicktrail.operators.events import clicks_in_range, join_links, link_click_stats, one_per_id
from clicktrail.operators.ranking import number_rows
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_tables

NO_BUTTON_LABEL = "(no campaign button)"

LINK_COLUMNS = ["id", "code", "long_url", "mobile_number", "campaign_button_name", "label", "created_at"]
DETAIL_CLICK_COLUMNS = ["clicked_at", "ip", "city", "country", "user_agent"]
DETAIL_COLUMNS = [
    "mobile_number",
    "code",
    "long_url",
    "total_clicks",
    "unique_clicks",
    "last_clicked_at",
    "created_at",
    "clicked_at",
    "ip",
    "city",
    "country",
    "user_agent",
]


def select_links(links: DataFrame, mobile: str | None = None, button: str | None = None, exact: bool = False) -> DataFrame:
    """Links matching the optional mobile term and button (term, or exact name)."""
    if exact and not is_blank_term(button):
        button_cond = F.col("campaign_button_name") == F.lit(button)
    else:
        button_cond = contains_term("campaign_button_name", button)
    return where_all(links, contains_term("mobile_number", mobile), button_cond)


def for_tenant(df: DataFrame, account_id: str) -> DataFrame:
    """Rows of one tenant; rows without a tenant belong to none."""
    return df.where(F.col("account_id") == F.lit(account_id))


def of_tenant(account_id: str | None, tables: list[DataFrame]) -> list[DataFrame]:
    """The tables with one tenant's rows only, or unchanged without a tenant."""
    return tables if account_id is None else [for_tenant(table, account_id) for table in tables]


# --------------------------------------------------------------------------- summary


def click_summary(
    links: DataFrame,
    clicks: DataFrame,
    *,
    start=None,
    end=None,
    mobile: str | None = None,
    button: str | None = None,
) -> DataFrame:
    """Per campaign button of the kept links: links, in-range clicks, mobiles sent, last click.

    Columns: campaign_button_name, total_links, total_clicks, unique_mobiles, last_click.
    Links without a button form the group ``(no campaign button)``.
    """
    per_link = (
        clicks_in_range(clicks, start, end, ["link_id", "clicked_at"])
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("clicked_at").alias("last"))
    )
    return summary_from_link_totals(select_links(links, mobile, button), per_link)


def summary_from_link_totals(links: DataFrame, per_link: DataFrame) -> DataFrame:
    """The button summary from links and per-link click totals (link_id, n, last).

    Both inputs hold at most one row per link, so the join has no hot key; the
    per-button aggregate combines map-side before its shuffle.
    """
    kept = links.select("id", "mobile_number", "campaign_button_name")
    joined = kept.join(per_link, kept["id"] == per_link["link_id"], "left")
    return joined.groupBy(
        F.coalesce(F.col("campaign_button_name"), F.lit(NO_BUTTON_LABEL)).alias("campaign_button_name")
    ).agg(
        F.count(F.lit(1)).alias("total_links"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.count_distinct("mobile_number").alias("unique_mobiles"),
        F.max("last").alias("last_click"),
    )


def click_summary_order() -> list[Column]:
    return [
        F.col("last_click").desc_nulls_last(),
        F.col("total_clicks").desc(),
        F.col("campaign_button_name").asc(),
    ]


def click_summary_page(links, clicks, *, page=1, page_size=25, **filters) -> DataFrame:
    """One page of :func:`click_summary` in its fixed order, with totals."""
    report = click_summary(links, clicks, **filters)
    return paging.paginate(
        report,
        click_summary_order(),
        paging.clamp_page(page),
        paging.clamp_page_size(page_size, 25, 100),
    )


def click_summary_most_clicked(links: DataFrame, clicks: DataFrame, *, mobile=None, button=None) -> DataFrame:
    """The all-time button summary ranked by total clicks, then button name.

    ``rank`` is a position over the whole summary, numbered without gathering the
    summary into one task.
    """
    report = click_summary(links, clicks, mobile=mobile, button=button)
    order = [F.col("total_clicks").desc(), F.col("campaign_button_name").asc()]
    return number_rows(report, order, "rank")


def approx_click_summary(
    links: DataFrame, clicks: DataFrame, *, start=None, end=None, mobile=None, button=None, rsd: float = 0.01
) -> DataFrame:
    """:func:`click_summary` with the distinct-mobile count estimated by HyperLogLog++.

    The sketch merges map-side and needs no second shuffle per (button, mobile), which
    matters when a few buttons hold most of a very large links table.
    """
    kept = select_links(links, mobile, button).select("id", "mobile_number", "campaign_button_name")
    per_link = (
        clicks_in_range(clicks, start, end, ["link_id", "clicked_at"])
        .groupBy("link_id")
        .agg(F.count(F.lit(1)).alias("n"), F.max("clicked_at").alias("last"))
    )
    joined = kept.join(per_link, kept["id"] == per_link["link_id"], "left")
    return joined.groupBy(
        F.coalesce(F.col("campaign_button_name"), F.lit(NO_BUTTON_LABEL)).alias("campaign_button_name")
    ).agg(
        F.count(F.lit(1)).alias("total_links"),
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("total_clicks"),
        F.approx_count_distinct("mobile_number", rsd).alias("unique_mobiles_est"),
        F.max("last").alias("last_click"),
    )


# --------------------------------------------------------------------------- links report


def links_report(
    links: DataFrame,
    clicks: DataFrame,
    *,
    start=None,
    end=None,
    mobile: str | None = None,
    button: str | None = None,
    exact: bool = False,
) -> DataFrame:
    """Per kept link: stored fields plus in-range clicks, distinct IPs and last click."""
    kept = select_links(links, mobile, button, exact).select(*LINK_COLUMNS)
    stats = link_click_stats(clicks_in_range(clicks, start, end, ["link_id", "clicked_at", "ip"]))
    joined = kept.join(stats, kept["id"] == stats["link_id"], "left")
    return joined.select(
        *LINK_COLUMNS,
        F.coalesce("total_clicks", F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce("unique_clicks", F.lit(0)).cast("bigint").alias("unique_clicks"),
        F.col("last_clicked_at"),
    )


def links_report_order(sort: str | None) -> list[Column]:
    """``no_clicks_first`` puts unclicked links ahead; anything else means ``recent``."""
    order = [F.col("created_at").desc(), F.col("id").asc()]
    if sort == "no_clicks_first":
        order.insert(0, (F.col("total_clicks") == 0).desc())
    return order


def links_report_page(
    links, clicks, *, sort="recent", page=1, page_size=25, start=None, end=None, mobile=None, button=None, exact=False
) -> DataFrame:
    """One page of :func:`links_report` with totals.

    The recent order depends on the links alone, so the page's links are chosen first, and only
    their clicks are read: a page has 100 links at most, whose ids reach the scan as a filter.
    """
    order, page, page_size = links_report_order(sort), paging.clamp_page(page), paging.clamp_page_size(page_size, 25, 100)
    if sort == "no_clicks_first":
        report = links_report(links, clicks, start=start, end=end, mobile=mobile, button=button, exact=exact)
        return paging.paginate(report, order, page, page_size)
    kept = select_links(links, mobile, button, exact).select(*LINK_COLUMNS)
    chosen = sinks.materialize(paging.paginate(kept, order, page, page_size, stored=False))
    ids = [row.id for row in chosen.select("id").collect()]
    figures = links_report(chosen, clicks.where(F.col("link_id").isin(ids)), start=start, end=end)
    counts = ["total_clicks", "unique_clicks", "last_clicked_at"]
    placed = chosen.join(figures.select("id", *counts), "id")
    rest = [c for c in chosen.columns if c not in LINK_COLUMNS and c != "row_number"]
    return placed.select("row_number", *LINK_COLUMNS, *counts, *rest)


# --------------------------------------------------------------------------- click log


def link_click_log(links: DataFrame, clicks: DataFrame, code: str) -> DataFrame:
    """Distinct clicks of the link with exactly this code, all time.

    Codes are unique, so the link's id is a scalar that reaches the click scan as a
    filter: Parquet skips every row group whose ``link_id`` range cannot hold it.
    """
    link_id = links.where(F.col("code") == F.lit(code)).agg(F.min("id")).scalar()
    columns = ["id", "clicked_at", "ip", "city", "country", "referrer", "user_agent"]
    return one_per_id(clicks.where(F.col("link_id") == link_id).select(*columns))


def link_click_log_page(links, clicks, *, code: str, page=1, page_size=50) -> DataFrame:
    report = link_click_log(links, clicks, code)
    return paging.paginate(
        report,
        [F.col("clicked_at").desc(), F.col("id").asc()],
        paging.clamp_page(page),
        paging.clamp_page_size(page_size, 50, 200),
    )


# --------------------------------------------------------------------------- click detail


def _click_detail(kept: DataFrame, clicks: DataFrame, start, end, keep_button: bool) -> DataFrame:
    """A row per in-range click of each kept link, or one empty-click row per unclicked link.

    Clicked rows come from an inner join with the stored per-link statistics, in which no task
    gathers the clicks of a busy link; unclicked links come from the statistics alone, which have
    exactly one row per link.  The two parts are disjoint.
    The distinct in-range clicks feed both the statistics and the rows, so they are
    stored once instead of being deduplicated twice.  One button's links have few of all
    clicks, so the others are dropped before that; when all buttons are wanted, nearly every
    click counts, and the join with the links drops the rest.
    """
    link_cols = ["id", "mobile_number", "code", "long_url", "created_at"] + (
        ["campaign_button_name"] if keep_button else []
    )
    kept = kept.select(*link_cols)
    if not keep_button:
        clicks = join_links(clicks, kept.select(F.col("id").alias("link_id")), "left_semi")
    in_range_clicks = sinks.store(clicks_in_range(clicks, start, end, ["link_id", *DETAIL_CLICK_COLUMNS]), "click_detail")
    stats = link_click_stats(in_range_clicks)
    with_stats = kept.join(stats, kept["id"] == stats["link_id"], "left").select(
        *[kept[c] for c in link_cols],
        F.coalesce("total_clicks", F.lit(0)).cast("bigint").alias("total_clicks"),
        F.coalesce("unique_clicks", F.lit(0)).cast("bigint").alias("unique_clicks"),
        F.col("last_clicked_at"),
    )
    with_stats = sinks.store(with_stats.withColumnRenamed("id", "link_id"), "click_detail")
    clicked = join_links(in_range_clicks.withColumnRenamed("id", "click_id"), with_stats)
    unclicked = with_stats.where(F.col("total_clicks") == 0)
    for c in ["click_id", *DETAIL_CLICK_COLUMNS]:
        dtype = "timestamp" if c == "clicked_at" else "string"
        unclicked = unclicked.withColumn(c, F.lit(None).cast(dtype))
    cols = (["campaign_button_name"] if keep_button else []) + DETAIL_COLUMNS + ["click_id"]
    return clicked.select(*cols).unionByName(unclicked.select(*cols))


def campaign_click_detail_with_key(links, clicks, *, button: str, start=None, end=None, mobile=None) -> DataFrame:
    """:func:`campaign_click_detail` plus the internal ``click_id`` used to order pages."""
    kept = where_all(
        links.where(F.col("campaign_button_name") == F.lit(button)), contains_term("mobile_number", mobile)
    )
    return _click_detail(kept, clicks, start, end, keep_button=False)


def campaign_click_detail(links, clicks, *, button: str, start=None, end=None, mobile=None) -> DataFrame:
    """For one exact button: a row per in-range click with its link's statistics repeated."""
    return campaign_click_detail_with_key(
        links, clicks, button=button, start=start, end=end, mobile=mobile
    ).select(*DETAIL_COLUMNS)


def click_detail_order() -> list[Column]:
    return [
        F.col("created_at").desc(),
        F.col("clicked_at").desc_nulls_last(),
        F.col("code").asc(),
        F.col("click_id").asc(),
    ]


def campaign_click_detail_page(links, clicks, *, button: str, page=1, page_size=1000, **filters) -> DataFrame:
    """One page of the click detail; default size 1,000 and no maximum."""
    report = campaign_click_detail_with_key(links, clicks, button=button, **filters)
    out = paging.paginate(
        report,
        click_detail_order(),
        paging.clamp_page(page),
        paging.clamp_page_size(page_size, 1000, None),
        with_total_pages=False,
    )
    return out.select("row_number", *DETAIL_COLUMNS, "total_count")


def all_buttons_click_detail(links, clicks, *, start=None, end=None) -> DataFrame:
    """Click detail of every link that names a button, all buttons in one pass."""
    kept = links.where(F.col("campaign_button_name").isNotNull())
    return _click_detail(kept, clicks, start, end, keep_button=True).drop("click_id")


# --------------------------------------------------------------------------- jobs


def busiest_button(links: DataFrame) -> str | None:
    """The button named on the most links (ties: smallest name); a default for one-button reports."""
    row = (
        links.where(F.col("campaign_button_name").isNotNull())
        .groupBy("campaign_button_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("campaign_button_name").asc())
        .select("campaign_button_name")
        .first()
    )
    return row[0] if row else None


def most_clicked_code(links: DataFrame, clicks: DataFrame) -> str | None:
    """Code of the link with the most distinct clicks (ties: smallest code)."""
    per_link = one_per_id(clicks.select("id", "link_id"), "id").groupBy("link_id").count()
    row = (
        per_link.join(links.select(F.col("id").alias("link_id"), "code"), "link_id")
        .orderBy(F.col("count").desc(), F.col("code").asc())
        .select("code")
        .first()
    )
    return row[0] if row else None


def busiest_tenant(links: DataFrame) -> str | None:
    """The tenant owning the most links (ties: smallest id)."""
    row = (
        links.where(F.col("account_id").isNotNull())
        .groupBy("account_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("account_id").asc())
        .select("account_id")
        .first()
    )
    return row[0] if row else None


def _load(spark: SparkSession, base_dir: str, account_id: str | None = None):
    session.prepare(spark)
    return of_tenant(account_id, read_tables(spark, base_dir, "links", "link_clicks"))


def click_summary_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    """Button click summary over the tables in ``base_dir``."""
    links, clicks = _load(spark, base_dir)
    return click_summary(links, clicks, **filters)


def click_summary_page_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return click_summary_page(links, clicks, **params)


def click_summary_most_clicked_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return click_summary_most_clicked(links, clicks, **filters)


def approx_click_summary_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return approx_click_summary(links, clicks, **filters)


def click_summary_for_tenant_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **filters) -> DataFrame:
    """Button click summary of one tenant (default: the tenant with the most links)."""
    links, clicks = _load(spark, base_dir)
    tenant = busiest_tenant(links) if account_id is None else account_id
    return click_summary(for_tenant(links, tenant), for_tenant(clicks, tenant), **filters)


def links_report_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return links_report(links, clicks, **filters)


def links_report_page_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return links_report_page(links, clicks, **params)


def links_report_for_tenant_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    tenant = busiest_tenant(links) if account_id is None else account_id
    return links_report(for_tenant(links, tenant), for_tenant(clicks, tenant), **filters)


def link_click_log_job(spark: SparkSession, base_dir: str, code: str | None = None, account_id: str | None = None) -> DataFrame:
    """Click log of one link (default: the most clicked link)."""
    links, clicks = _load(spark, base_dir, account_id)
    return link_click_log(links, clicks, code if code is not None else most_clicked_code(links, clicks))


def link_click_log_page_job(spark: SparkSession, base_dir: str, code: str | None = None, account_id: str | None = None, **params) -> DataFrame:
    links, clicks = _load(spark, base_dir, account_id)
    code = code if code is not None else most_clicked_code(links, clicks)
    return link_click_log_page(links, clicks, code=code, **params)


def campaign_click_detail_job(spark: SparkSession, base_dir: str, button: str | None = None, account_id: str | None = None, **filters) -> DataFrame:
    """Click detail of one button (default: the button on the most links)."""
    links, clicks = _load(spark, base_dir, account_id)
    return campaign_click_detail(links, clicks, button=busiest_button(links) if button is None else button, **filters)


def campaign_click_detail_page_job(spark: SparkSession, base_dir: str, button: str | None = None, account_id: str | None = None, **params) -> DataFrame:
    links, clicks = _load(spark, base_dir, account_id)
    return campaign_click_detail_page(links, clicks, button=busiest_button(links) if button is None else button, **params)


def all_buttons_click_detail_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir, account_id)
    return all_buttons_click_detail(links, clicks, **filters)


# --------------------------------------------------------------------------- trends


def click_trend_by_day(links: DataFrame, clicks: DataFrame, *, start=None, end=None, button: str | None = None) -> DataFrame:
    """Per button and UTC day: distinct clicks, distinct clicked links and distinct IPs.

    Links without a button fall under ``(no campaign button)``.  Clicks are reduced to
    per-(link, day, ip) counts before the join with links, so the heavily clicked
    link contributes one row per day and address rather than one per click.
    """
    per_link_day = (
        clicks_in_range(clicks, start, end, ["link_id", "clicked_at", "ip"])
        .groupBy("link_id", F.to_date("clicked_at").alias("day"), "ip")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = select_links(links, None, button).select(
        F.col("id").alias("link_id"),
        F.coalesce(F.col("campaign_button_name"), F.lit(NO_BUTTON_LABEL)).alias("campaign_button_name"),
    )
    return (
        per_link_day.join(kept, "link_id")
        .groupBy("campaign_button_name", "day")
        .agg(
            F.sum("n").cast("bigint").alias("clicks"),
            F.count_distinct("link_id").alias("clicked_links"),
            F.count_distinct("ip").alias("unique_ips"),
        )
    )


def click_trend_by_day_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return click_trend_by_day(links, clicks, **filters)


# --------------------------------------------------------------------------- sources

# The host of an absolute referrer URL: after the scheme and any user info, up to the port or path.
REFERRER_HOST = r"^[A-Za-z][A-Za-z0-9+.\-]*://(?:[^/?#@]*@)?([^/?#:]*)"
DIRECT = "(direct)"
UNKNOWN_COUNTRY = "(unknown)"


def click_sources_by_button(links: DataFrame, clicks: DataFrame, *, start=None, end=None, button: str | None = None) -> DataFrame:
    """Per button, referrer host and country: distinct in-range clicks.

    Hosts are lower-cased; a click without a referrer host counts as ``(direct)``.
    Countries are upper-cased; an empty or missing one counts as ``(unknown)``.
    Clicks are counted per (link, host, country) before the join with links, so the
    heavily clicked link arrives as a few pre-aggregated rows.
    """
    host = F.lower(F.regexp_extract(F.coalesce(F.col("referrer"), F.lit("")), REFERRER_HOST, 1))
    country = F.upper(F.col("country"))
    per_link = (
        clicks_in_range(clicks, start, end, ["link_id", "referrer", "country"])
        .select(
            "link_id",
            F.coalesce(F.nullif(host, F.lit("")), F.lit(DIRECT)).alias("referrer_host"),
            F.coalesce(F.nullif(country, F.lit("")), F.lit(UNKNOWN_COUNTRY)).alias("country"),
        )
        .groupBy("link_id", "referrer_host", "country")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    kept = select_links(links, None, button).select(
        F.col("id").alias("link_id"),
        F.coalesce(F.col("campaign_button_name"), F.lit(NO_BUTTON_LABEL)).alias("campaign_button_name"),
    )
    return (
        per_link.join(kept, "link_id")
        .groupBy("campaign_button_name", "referrer_host", "country")
        .agg(F.sum("n").cast("bigint").alias("clicks"))
    )


def click_sources_by_button_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    links, clicks = _load(spark, base_dir)
    return click_sources_by_button(links, clicks, **filters)
