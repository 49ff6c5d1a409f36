"""Tap-to-click funnel reports over ``button_clicks``, ``links`` and ``link_clicks``.

Taps and clicks share no event key.  They meet on the pair (button, mobile): a tap
names both directly, a click inherits them from its link.  Every funnel report is
derived from one per-(button, mobile) activity table:

* taps are deduplicated on their id;
* clicks are first reduced to per-link counts and times, then joined to links (one
  row per link on both sides, so a heavily clicked link causes no skew);
* both sides are unioned and aggregated on (button, mobile), combining map-side
  before the shuffle, so a button or an anonymous (NULL mobile) group holding a
  large share of events arrives as one partial row per task.

Order never matters: a click before the tap still converts it.  Mobiles are compared
byte for byte, without any normalisation of number formats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import session
from clicktrail.functions.text import contains_term
from clicktrail.operators import paging
from clicktrail.operators.filters import where_all
from clicktrail.operators.events import clicks_in_range, link_click_times, one_per_id, taps_in_range
from clicktrail.plans.clicks import for_tenant, of_tenant
from clicktrail.sources.tables import read_tables

ACTIVITY_COLUMNS = ["button_name", "mobile_number", "taps", "first_tap", "last_tap", "clicks", "first_click", "last_click"]
FUNNEL_COLUMNS = [
    "button_name",
    "total_button_clicks",
    "unique_button_clickers",
    "total_url_clicks",
    "unique_url_clickers",
    "clicked_button_not_url",
    "last_button_click",
    "last_url_click",
]


def activity(
    taps: DataFrame,
    links: DataFrame,
    clicks: DataFrame,
    *,
    start=None,
    end=None,
    button_term: str | None = None,
    mobile_term: str | None = None,
    exact_button: str | None = None,
    identified_only: bool = False,
    by: tuple[str, ...] = (),
) -> DataFrame:
    """Per (button, mobile): taps, first and last tap, clicks, first and last click.

    Taps are in-range taps; clicks are in-range clicks on links that name a button,
    attributed to the link's button and mobile.  ``exact_button`` restricts both sides
    to one button (pushed down to both scans); ``identified_only`` drops events
    without a mobile.  Groups with a NULL mobile are kept otherwise, because the
    funnel totals count anonymous events.  ``by`` names further columns of taps and links,
    such as the tenant, whose values are kept apart.
    """
    tap_conds = [contains_term("button_name", button_term), contains_term("mobile_number", mobile_term)]
    link_conds = [
        F.col("campaign_button_name").isNotNull(),
        contains_term("campaign_button_name", button_term),
        contains_term("mobile_number", mobile_term),
    ]
    if exact_button is not None:
        tap_conds.append(F.col("button_name") == F.lit(exact_button))
        link_conds.append(F.col("campaign_button_name") == F.lit(exact_button))
    if identified_only:
        tap_conds.append(F.col("mobile_number").isNotNull())
        link_conds.append(F.col("mobile_number").isNotNull())

    tap_rows = where_all(
        taps_in_range(taps, start, end, [*by, "button_name", "mobile_number", "clicked_at"]), *tap_conds
    ).select(
        *by,
        "button_name",
        "mobile_number",
        F.lit(1).cast("bigint").alias("taps"),
        F.col("clicked_at").alias("first_tap"),
        F.col("clicked_at").alias("last_tap"),
        F.lit(0).cast("bigint").alias("clicks"),
        F.lit(None).cast("timestamp").alias("first_click"),
        F.lit(None).cast("timestamp").alias("last_click"),
    )

    kept_links = where_all(links, *link_conds).select(
        *by, F.col("id").alias("link_id"), F.col("campaign_button_name").alias("button_name"), "mobile_number"
    )
    if exact_button is not None:
        # One button's links are a small share of all links: keep only their clicks
        # before the id shuffle rather than deduplicating every click.
        clicks = clicks.join(kept_links.select("link_id"), "link_id", "left_semi")
    per_link = link_click_times(clicks_in_range(clicks, start, end, ["link_id", "clicked_at"]))
    click_rows = per_link.join(kept_links, "link_id").select(
        *by,
        "button_name",
        "mobile_number",
        F.lit(0).cast("bigint").alias("taps"),
        F.lit(None).cast("timestamp").alias("first_tap"),
        F.lit(None).cast("timestamp").alias("last_tap"),
        F.col("clicks").cast("bigint").alias("clicks"),
        "first_click",
        "last_click",
    )

    return (
        tap_rows.unionByName(click_rows)
        .groupBy(*by, "button_name", "mobile_number")
        .agg(
            F.sum("taps").alias("taps"),
            F.min("first_tap").alias("first_tap"),
            F.max("last_tap").alias("last_tap"),
            F.sum("clicks").alias("clicks"),
            F.min("first_click").alias("first_click"),
            F.max("last_click").alias("last_click"),
        )
    )


def button_mobile_activity(taps, links, clicks, *, start=None, end=None) -> DataFrame:
    """Identified activity per (button, mobile), the shared base of the funnel reports."""
    return activity(taps, links, clicks, start=start, end=end, identified_only=True).select(*ACTIVITY_COLUMNS)


def funnel_from_activity(act: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    identified = F.col("mobile_number").isNotNull()
    tapped = identified & (F.col("taps") > 0)
    clicked = identified & (F.col("clicks") > 0)
    return act.groupBy(*by, "button_name").agg(
        F.sum("taps").cast("bigint").alias("total_button_clicks"),
        F.count_if(tapped).alias("unique_button_clickers"),
        F.sum("clicks").cast("bigint").alias("total_url_clicks"),
        F.count_if(clicked).alias("unique_url_clickers"),
        F.count_if(tapped & (F.col("clicks") == 0)).alias("clicked_button_not_url"),
        F.max("last_tap").alias("last_button_click"),
        F.max("last_click").alias("last_url_click"),
    )


def button_funnel_summary(taps, links, clicks, *, button=None, mobile=None, start=None, end=None) -> DataFrame:
    """Per button: taps, tappers, clicks, clickers and tappers without a click, in range.

    Anonymous taps and clicks on links without a mobile count in the totals but in
    neither distinct count nor the gap.
    """
    act = activity(taps, links, clicks, start=start, end=end, button_term=button, mobile_term=mobile)
    return funnel_from_activity(act).select(*FUNNEL_COLUMNS)


def approx_button_funnel_summary(taps, links, clicks, **filters) -> DataFrame:
    """The funnel with its distinct counts under the names that dashboards know for estimates.

    The gap must be exact, which takes a row per button and person.  Counting those rows costs
    nothing more, so the estimates are exact, too.
    """
    counts = {f"unique_{kind}_clickers": f"unique_{kind}_clickers_est" for kind in ("button", "url")}
    return button_funnel_summary(taps, links, clicks, **filters).withColumnsRenamed(counts)


def funnel_order() -> list[Column]:
    return [F.greatest("last_button_click", "last_url_click").desc_nulls_last(), F.col("button_name").asc()]


def button_funnel_page(taps, links, clicks, *, page=1, page_size=25, **filters) -> DataFrame:
    report = button_funnel_summary(taps, links, clicks, **filters)
    return paging.paginate(
        report, funnel_order(), paging.clamp_page(page), paging.clamp_page_size(page_size, 25, 100)
    )


def _recipients(act: DataFrame, only_not_clicked: bool, search_mobile: str | None) -> DataFrame:
    rows = act.where(F.col("taps") > 0).select(
        "button_name",
        "mobile_number",
        F.col("last_tap").alias("button_click"),
        F.col("last_click").alias("url_click"),
    )
    return where_all(
        rows,
        F.col("url_click").isNull() if only_not_clicked else None,
        contains_term("mobile_number", search_mobile),
    )


def button_recipient_detail(
    taps, links, clicks, *, button: str, start=None, end=None, only_not_clicked=False, search_mobile=None
) -> DataFrame:
    """Per identified tapper of one exact button: latest tap and latest matching click."""
    act = activity(
        taps,
        links,
        clicks,
        start=start,
        end=end,
        exact_button=button,
        mobile_term=search_mobile,
        identified_only=True,
    )
    return _recipients(act, only_not_clicked, None).select("mobile_number", "button_click", "url_click")


def all_buttons_recipient_detail(taps, links, clicks, *, start=None, end=None, only_not_clicked=False) -> DataFrame:
    """Tapper detail of every button at once."""
    act = activity(taps, links, clicks, start=start, end=end, identified_only=True)
    return _recipients(act, only_not_clicked, None)


def recipient_order(sort: str | None) -> list[Column]:
    """``not_clicked_first`` puts tappers without a click ahead; anything else means ``recent``."""
    order = [F.col("button_click").desc(), F.col("mobile_number").asc()]
    if sort == "not_clicked_first":
        order.insert(0, F.col("url_click").isNull().desc())
    return order


def button_recipient_page(taps, links, clicks, *, button: str, sort="recent", page=1, page_size=25, **filters) -> DataFrame:
    report = button_recipient_detail(taps, links, clicks, button=button, **filters)
    return paging.paginate(
        report, recipient_order(sort), paging.clamp_page(page), paging.clamp_page_size(page_size, 25, 200)
    )


def _ever_clicked_pairs(links: DataFrame, clicks: DataFrame, exact_button: str | None) -> DataFrame:
    """(button, mobile) of links with at least one click at any time.

    Clicks shrink to distinct link ids map-side before the join, so a heavily
    clicked link arrives as a handful of rows.
    """
    kept = links.where(F.col("campaign_button_name").isNotNull() & F.col("mobile_number").isNotNull())
    if exact_button is not None:
        kept = kept.where(F.col("campaign_button_name") == F.lit(exact_button))
    clicked_links = clicks.select("link_id").distinct()
    return (
        kept.select(F.col("id").alias("link_id"), F.col("campaign_button_name").alias("button_name"), "mobile_number")
        .join(clicked_links, "link_id", "left_semi")
        .select("button_name", "mobile_number")
    )


def _not_url(taps, links, clicks, start, end, exact_button: str | None) -> DataFrame:
    kept_taps = taps_in_range(taps, start, end, ["button_name", "mobile_number", "clicked_at"]).where(
        F.col("mobile_number").isNotNull()
    )
    if exact_button is not None:
        kept_taps = kept_taps.where(F.col("button_name") == F.lit(exact_button))
    per_tapper = kept_taps.groupBy("button_name", "mobile_number").agg(
        F.count(F.lit(1)).alias("button_taps"),
        F.min("clicked_at").alias("first_button_click"),
        F.max("clicked_at").alias("last_button_click"),
    )
    return per_tapper.join(
        _ever_clicked_pairs(links, clicks, exact_button), ["button_name", "mobile_number"], "left_anti"
    )


def button_not_url_detail(taps, links, clicks, *, button: str, start=None, end=None) -> DataFrame:
    """Identified in-range tappers of one button who never clicked a link of that button."""
    return _not_url(taps, links, clicks, start, end, button).select(
        "mobile_number", "button_taps", "first_button_click", "last_button_click"
    )


def button_not_url_page(taps, links, clicks, *, button: str, page=1, page_size=1000, **filters) -> DataFrame:
    """One page of the never-clicked tappers, latest tap first; default size 1,000, no maximum."""
    report = button_not_url_detail(taps, links, clicks, button=button, **filters)
    return paging.paginate(
        report,
        [F.col("last_button_click").desc(), F.col("mobile_number").asc()],
        paging.clamp_page(page),
        paging.clamp_page_size(page_size, 1000, None),
    )


def all_buttons_not_url_detail(taps, links, clicks, *, start=None, end=None) -> DataFrame:
    """For every button, in-range tappers who never clicked one of its links."""
    return _not_url(taps, links, clicks, start, end, None)


# --------------------------------------------------------------------------- jobs


def busiest_tap_button(taps: DataFrame) -> str | None:
    """The button with the most distinct taps (ties: smallest name); default for one-button reports."""
    row = (
        one_per_id(taps.select("id", "button_name"))
        .groupBy("button_name")
        .count()
        .orderBy(F.col("count").desc(), F.col("button_name").asc())
        .select("button_name")
        .first()
    )
    return row[0] if row else None


def busiest_tap_tenant(taps: DataFrame) -> str | None:
    """The tenant with the most distinct taps (ties: smallest id)."""
    row = (
        one_per_id(taps.where(F.col("account_id").isNotNull()).select("id", "account_id"))
        .groupBy("account_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("account_id").asc())
        .select("account_id")
        .first()
    )
    return row[0] if row else None


def _load(spark: SparkSession, base_dir: str, account_id: str | None = None):
    session.prepare(spark)
    return of_tenant(account_id, read_tables(spark, base_dir, "button_clicks", "links", "link_clicks"))


def button_mobile_activity_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return button_mobile_activity(*_load(spark, base_dir), **params)


def button_funnel_summary_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return button_funnel_summary(*_load(spark, base_dir), **filters)


def approx_button_funnel_summary_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return approx_button_funnel_summary(*_load(spark, base_dir), **filters)


def button_funnel_page_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return button_funnel_page(*_load(spark, base_dir), **params)


def button_funnel_for_tenant_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **filters) -> DataFrame:
    """The funnel of one tenant (default: the tenant with the most taps)."""
    taps, links, clicks = _load(spark, base_dir)
    tenant = busiest_tap_tenant(taps) if account_id is None else account_id
    return button_funnel_summary(
        for_tenant(taps, tenant), for_tenant(links, tenant), for_tenant(clicks, tenant), **filters
    )


def button_recipient_detail_job(spark: SparkSession, base_dir: str, button: str | None = None, **params) -> DataFrame:
    """Tapper detail of one button (default: the button with the most taps)."""
    taps, links, clicks = _load(spark, base_dir)
    return button_recipient_detail(taps, links, clicks, button=busiest_tap_button(taps) if button is None else button, **params)


def button_recipient_detail_for_tenant_job(
    spark: SparkSession, base_dir: str, account_id: str | None = None, button: str | None = None, **params
) -> DataFrame:
    taps, links, clicks = _load(spark, base_dir)
    tenant = busiest_tap_tenant(taps) if account_id is None else account_id
    tenant_taps = for_tenant(taps, tenant)
    return button_recipient_detail(
        tenant_taps,
        for_tenant(links, tenant),
        for_tenant(clicks, tenant),
        button=busiest_tap_button(tenant_taps) if button is None else button,
        **params,
    )


def button_recipient_page_job(spark: SparkSession, base_dir: str, button: str | None = None, **params) -> DataFrame:
    taps, links, clicks = _load(spark, base_dir)
    return button_recipient_page(taps, links, clicks, button=busiest_tap_button(taps) if button is None else button, **params)


def button_not_url_detail_job(
    spark: SparkSession, base_dir: str, button: str | None = None, account_id: str | None = None, **params
) -> DataFrame:
    taps, links, clicks = _load(spark, base_dir, account_id)
    return button_not_url_detail(taps, links, clicks, button=busiest_tap_button(taps) if button is None else button, **params)


def button_not_url_page_job(
    spark: SparkSession, base_dir: str, button: str | None = None, account_id: str | None = None, **params
) -> DataFrame:
    """A page of one button's tappers who never clicked (default: the button with the most taps)."""
    taps, links, clicks = _load(spark, base_dir, account_id)
    page = button_not_url_page(taps, links, clicks, button=busiest_tap_button(taps) if button is None else button, **params)
    return page.drop("page", "page_size", "total_pages")


def all_buttons_recipient_detail_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **params) -> DataFrame:
    return all_buttons_recipient_detail(*_load(spark, base_dir, account_id), **params)


def all_buttons_not_url_detail_job(spark: SparkSession, base_dir: str, account_id: str | None = None, **params) -> DataFrame:
    return all_buttons_not_url_detail(*_load(spark, base_dir, account_id), **params)
