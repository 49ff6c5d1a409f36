"""Ingest jobs: raw request logs in, stored links, clicks and taps out.

Each job treats a table of raw requests as one batch.  Requests repeated with the
same ``request_id`` are one request.  New keys are derived from the request id, and
rows whose key is already stored are skipped, so a replayed batch adds nothing.
Every rejected request keeps its id and a reason, so it can be inspected or replayed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clicktrail import schemas, session
from clicktrail.functions import json as J
from clicktrail.functions.keys import CODE_LENGTH, code_candidate, uuid_from
from clicktrail.functions.text import empty_to_null
from clicktrail.functions.web import client_ip, header, is_absolute_url, query_param
from clicktrail.operators.events import one_per_id
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_table, read_with_added, table_path

CODE_ATTEMPTS = 5
DEFAULT_BASE_URL = "https://go.example.net"
DEFAULT_SEED = "clicktrail"
COUNTRY_HEADER = "x-vercel-ip-country"
CITY_HEADER = "x-vercel-ip-city"

CREATED_LINK_COLUMNS = [
    "request_id",
    "short_url",
    "code",
    "long_url",
    "mobile_number",
    "label",
    "campaign_button_name",
    "created_at",
    "account_id",
]
CLICK_CONTEXT_COLUMNS = ["ip", "user_agent", "referrer", "country", "city"]
LOGGED_CLICK_COLUMNS = ["request_id", "id", "link_id", "clicked_at", *CLICK_CONTEXT_COLUMNS, "account_id"]
LOGGED_TAP_COLUMNS = ["request_id", "id", "button_name", "mobile_number", "clicked_at", "account_id"]
RAW_TAP_COLUMNS = ["received_at", "method", "query", "body"]
UNKNOWN_BUTTON = "unknown_button"


# --------------------------------------------------------------------------- links


def _link_request_fields(requests: DataFrame) -> DataFrame:
    """Distinct link requests with their fields read out and the first failing rule.

    Fields are projected as columns before the rules look at them, so each is read
    from the parsed body once rather than once per rule that mentions it.
    """
    reqs = one_per_id(requests, "request_id")
    obj = F.col("obj")
    fields = J.with_object(reqs.select("request_id", "received_at", "account_id", "body"), "body").select(
        "request_id",
        "received_at",
        "account_id",
        obj.isNotNull().alias("_is_object"),
        J.string_field(obj, "long_url").alias("long_url"),
        J.string_field(obj, "mobile_number").alias("mobile_number"),
        empty_to_null(J.string_field(obj, "label")).alias("label"),
        empty_to_null(J.string_field(obj, "campaign_button_name")).alias("campaign_button_name"),
    )
    long_url, mobile = F.col("long_url"), F.col("mobile_number")
    reason = (
        F.when(~F.col("_is_object"), F.lit("invalid_json"))
        .when(F.coalesce(long_url, F.lit("")) == "", F.lit("long_url_missing"))
        .when(~is_absolute_url(long_url), F.lit("long_url_invalid"))
        .when(F.coalesce(mobile, F.lit("")) == "", F.lit("mobile_missing"))
    )
    return fields.select(
        "request_id",
        "received_at",
        "account_id",
        "long_url",
        "mobile_number",
        "label",
        "campaign_button_name",
        reason.alias("reason"),
    )


def validate_link_requests(requests: DataFrame) -> DataFrame:
    """Per distinct request: the first reason it fails, or NULL.

    In order: ``invalid_json`` (not exactly one JSON object, repeated keys included),
    ``long_url_missing``, ``long_url_invalid`` (not an absolute URL),
    ``mobile_missing``.  A field that is not a JSON string counts as missing.
    """
    return _link_request_fields(requests).select("request_id", "reason")


def allocate_codes(
    requests: DataFrame,
    links: DataFrame,
    *,
    seed: str = DEFAULT_SEED,
    length: int = CODE_LENGTH,
    attempts: int = CODE_ATTEMPTS,
) -> DataFrame:
    """Give each request (one row per ``request_id``) a code unused by links and by the batch.

    All candidates of all rounds are generated up front and checked against stored
    codes with a single anti-join, so the large ``links`` table is shuffled once.
    Round ``k`` then settles, among requests still without a code, candidate ``k``:
    it loses when already handed out in an earlier round or wanted by another request
    in this round.  Between rounds the assignments are checkpointed, which keeps the
    plan short and the rounds stable if an executor is lost; once every request that
    has a free candidate holds a code, the remaining rounds are skipped.  Requests
    whose candidates all lose get a NULL code.
    """
    ids = requests.select("request_id")
    cands = ids.select("request_id", F.explode(F.sequence(F.lit(1), F.lit(attempts))).alias("attempt")).withColumn(
        "code", code_candidate(seed, F.col("request_id"), F.col("attempt"), length)
    )
    stored = links.select(F.col("code").alias("code")).where(F.col("code").isNotNull())
    free = cands.join(stored, "code", "left_anti")

    free = sinks.materialize(free)
    requested = free.select("request_id").distinct().count()
    assigned = None
    for attempt in range(1, attempts + 1):
        round_ = free.where(F.col("attempt") == attempt)
        if assigned is not None:
            round_ = round_.join(assigned.select("request_id"), "request_id", "left_anti").join(
                assigned.select("code"), "code", "left_anti"
            )
        wanted = F.count(F.lit(1)).over(Window.partitionBy("code"))
        won = round_.withColumn("_wanted", wanted).where(F.col("_wanted") == 1).select("request_id", "code")
        assigned = won if assigned is None else assigned.unionByName(won)
        assigned = sinks.materialize(assigned)
        if assigned.count() == requested:
            break
    return ids.join(assigned, "request_id", "left")


def create_links(
    requests: DataFrame,
    links: DataFrame,
    *,
    base_url: str = DEFAULT_BASE_URL,
    seed: str = DEFAULT_SEED,
    length: int = CODE_LENGTH,
) -> tuple[DataFrame, DataFrame]:
    """Accepted links (with ``id`` and ``short_url``) and rejected requests with a reason.

    The URL and mobile are stored exactly as given; an empty label or button is
    stored as NULL; ``created_at`` is the request's arrival time.  The parsed
    requests are checkpointed before filtering, so the JSON parse runs once per
    request instead of being copied into every pushed-down condition.
    """
    fields = sinks.materialize(_link_request_fields(requests))
    valid = fields.where(F.col("reason").isNull())
    codes = allocate_codes(valid.select("request_id"), links, seed=seed, length=length)
    with_codes = valid.join(codes, "request_id")
    accepted = with_codes.where(F.col("code").isNotNull()).select(
        "request_id",
        uuid_from(F.lit("link"), F.col("request_id")).alias("id"),
        F.concat(F.lit(base_url), F.lit("/"), F.col("code")).alias("short_url"),
        "code",
        "long_url",
        "mobile_number",
        "label",
        "campaign_button_name",
        F.col("received_at").alias("created_at"),
        "account_id",
    )
    rejected = fields.where(F.col("reason").isNotNull()).select("request_id", "reason").unionByName(
        with_codes.where(F.col("code").isNull()).select("request_id", F.lit("code_exhausted").alias("reason"))
    )
    return accepted, rejected


# --------------------------------------------------------------------------- redirect hits


def resolve_redirect_hits(hits: DataFrame, links: DataFrame) -> DataFrame:
    """Each distinct hit with the id and destination of the link whose code it names.

    Codes compare byte for byte: no trimming, decoding or case folding.  Unknown codes
    keep NULLs.  Links are first reduced to the codes that were hit.  A code hit very often
    is a skewed key on the hit side of the join; adaptive execution splits that partition.
    """
    distinct_hits = one_per_id(hits.select("request_id", "code"), "request_id")
    links = links.join(distinct_hits.select("code").distinct(), "code", "left_semi")
    targets = links.select("code", F.col("id").alias("link_id"), "long_url")
    return distinct_hits.join(targets, "code", "left").select("request_id", "code", "link_id", "long_url")


def click_context(headers: Column, country_header: str = COUNTRY_HEADER, city_header: str = CITY_HEADER) -> list[Column]:
    """Client IP, user agent, referrer, country and city from a hit's headers."""
    return [
        client_ip(headers).alias("ip"),
        empty_to_null(header(headers, "user-agent")).alias("user_agent"),
        empty_to_null(header(headers, "referer")).alias("referrer"),
        empty_to_null(header(headers, country_header)).alias("country"),
        empty_to_null(header(headers, city_header)).alias("city"),
    ]


def extract_click_context(hits: DataFrame, *, country_header: str = COUNTRY_HEADER, city_header: str = CITY_HEADER) -> DataFrame:
    """Per distinct hit: the click context read from its headers (names ignore case)."""
    distinct_hits = one_per_id(hits, "request_id")
    return distinct_hits.select("request_id", *click_context(F.col("headers"), country_header, city_header))


def classify_hits(
    hits: DataFrame, links: DataFrame, *, country_header: str = COUNTRY_HEADER, city_header: str = CITY_HEADER
) -> DataFrame:
    """Every distinct hit with its click columns, or NULL ``link_id`` for an unknown code.

    One row per hit carries both what a click needs and what a rejected hit keeps, so
    a job can store it once and split it without resolving the codes twice.
    """
    distinct_hits = one_per_id(hits, "request_id")
    links = links.join(distinct_hits.select("code").distinct(), "code", "left_semi")
    targets = links.select("code", F.col("id").alias("link_id"), F.col("account_id").alias("link_account_id"))
    return distinct_hits.join(targets, "code", "left").select(
        "request_id",
        uuid_from(F.lit("click"), F.col("request_id")).alias("id"),
        "link_id",
        F.col("received_at").alias("clicked_at"),
        *click_context(F.col("headers"), country_header, city_header),
        F.col("link_account_id").alias("account_id"),
        "received_at",
        "code",
        "headers",
    )


def split_hits(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clicks of known codes, and unknown-code hits with their reason."""
    clicks = classified.where(F.col("link_id").isNotNull()).select(*LOGGED_CLICK_COLUMNS)
    unknown = classified.where(F.col("link_id").isNull()).select(
        "request_id", "received_at", "code", "headers", F.lit("unknown_code").alias("reason")
    )
    return clicks, unknown


def log_link_clicks(
    hits: DataFrame, links: DataFrame, *, country_header: str = COUNTRY_HEADER, city_header: str = CITY_HEADER
) -> tuple[DataFrame, DataFrame]:
    """Clicks for hits on known codes, and the unknown-code hits.

    A click takes its link's id and tenant, the hit's arrival time, and the context
    from headers; its id is derived from the hit's request id.
    """
    return split_hits(classify_hits(hits, links, country_header=country_header, city_header=city_header))


# --------------------------------------------------------------------------- taps


def parse_tap_requests(requests: DataFrame) -> DataFrame:
    """Button and mobile of each distinct tap request, from its query string or JSON body.

    ``GET`` reads the query string (first occurrence wins, ``+`` as space, then
    percent-decoding); ``POST`` reads a JSON body, whose fields count only when they
    are JSON strings.  Reasons: ``invalid_json`` for an unreadable body,
    ``button_required`` for a missing or empty button.  An empty mobile is NULL.
    """
    return _parsed_taps(requests).drop("query", "body")


def _parsed_taps(requests: DataFrame) -> DataFrame:
    """:func:`parse_tap_requests` with the raw request kept beside what was read from it."""
    reqs = one_per_id(requests, "request_id")
    staged = reqs.select(
        "request_id",
        "method",
        "received_at",
        "query",
        "body",
        F.upper(F.col("method")).alias("_method"),
        *J.parsed_columns("body"),
    ).select(
        "request_id",
        "method",
        "received_at",
        "query",
        "body",
        "_method",
        J.object_of(F.col("_json"), F.col("_single")).alias("_obj"),
        J.is_json(F.col("_json"), F.col("_single")).alias("_body_ok"),
    )
    is_get = F.col("_method") == F.lit("GET")
    is_post = F.col("_method") == F.lit("POST")
    obj, body_ok = F.col("_obj"), F.col("_body_ok")
    button = F.when(is_get, query_param("query", "button_name")).when(
        is_post & body_ok, J.string_field(obj, "button_name")
    )
    mobile = F.when(is_get, query_param("query", "mobile_number")).when(
        is_post & body_ok, J.string_field(obj, "mobile_number")
    )
    parsed = staged.select(
        "request_id", *RAW_TAP_COLUMNS, button.alias("button_name"), empty_to_null(mobile).alias("mobile_number"),
        (is_post & ~body_ok).alias("_bad_json"),
    )
    reason = F.when(F.col("_bad_json"), F.lit("invalid_json")).when(
        F.coalesce(F.col("button_name"), F.lit("")) == "", F.lit("button_required")
    )
    return parsed.select(
        "request_id",
        "method",
        F.when(~F.col("_bad_json"), F.col("button_name")).alias("button_name"),
        F.when(~F.col("_bad_json"), F.col("mobile_number")).alias("mobile_number"),
        reason.alias("reason"),
        "received_at",
        "query",
        "body",
    )


def known_buttons(campaigns: DataFrame) -> DataFrame:
    """One row per stored button name with its campaign's tenant (newest campaign on a clash)."""
    order = F.struct((-F.unix_micros("created_at")).alias("age"), F.col("id"))
    return campaigns.groupBy("button_name").agg(
        F.min_by("account_id", order).alias("campaign_account_id"), F.min("created_at").alias("known_since")
    )


def classify_taps(requests: DataFrame, campaigns: DataFrame, *, at_arrival: bool = False) -> DataFrame:
    """Every distinct tap request with its tap columns and a reason, NULL when accepted.

    The button must equal a stored campaign button byte for byte; the tap takes that
    campaign's tenant.  With ``at_arrival`` the campaign must also have been created by
    the time the request arrived.  The button list joins like any table: adaptive
    execution broadcasts it once it has measured it small, and shuffles otherwise.
    """
    parsed = _parsed_taps(requests)
    matched = parsed.join(known_buttons(campaigns).withColumn("_known", F.lit(True)), "button_name", "left")
    known = F.col("_known").isNotNull()
    if at_arrival:
        known = F.coalesce(F.col("known_since") <= F.col("received_at"), F.lit(False))
    reason = F.coalesce(F.col("reason"), F.when(~known, F.lit(UNKNOWN_BUTTON)))
    return matched.select(
        "request_id",
        uuid_from(F.lit("tap"), F.col("request_id")).alias("id"),
        "button_name",
        "mobile_number",
        F.col("received_at").alias("clicked_at"),
        F.col("campaign_account_id").alias("account_id"),
        reason.alias("reason"),
        *RAW_TAP_COLUMNS,
    )


def split_taps(classified: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted taps, and rejected requests kept whole, with their reason."""
    accepted = classified.where(F.col("reason").isNull()).select(*LOGGED_TAP_COLUMNS)
    rejected = classified.where(F.col("reason").isNotNull()).select("request_id", "reason", *RAW_TAP_COLUMNS)
    return accepted, rejected


def log_button_taps(requests: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted taps of known buttons, and the rejected requests, whole and with a reason."""
    return split_taps(classify_taps(requests, campaigns))


# --------------------------------------------------------------------------- jobs


def validate_link_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return validate_link_requests(read_table(spark, base_dir, "link_requests"))


def allocate_link_codes_job(
    spark: SparkSession, base_dir: str, seed: str = DEFAULT_SEED, length: int = CODE_LENGTH
) -> DataFrame:
    """Codes for the valid stored link requests."""
    session.prepare(spark)
    fields = sinks.materialize(_link_request_fields(read_table(spark, base_dir, "link_requests")))
    valid = fields.where(F.col("reason").isNull()).select("request_id")
    return allocate_codes(valid, read_table(spark, base_dir, "links"), seed=seed, length=length)


def create_links_job(
    spark: SparkSession,
    base_dir: str,
    store_dir: str | None = None,
    base_url: str = DEFAULT_BASE_URL,
    seed: str = DEFAULT_SEED,
) -> DataFrame:
    """Create links from the stored requests; append them to ``store_dir``/links.parquet.

    Rejected requests go to ``store_dir``/link_requests_rejected.  Links stored
    there earlier count as existing, both for free codes and for skipping requests
    already turned into links.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "create_links")
    target, refused = table_path(store, "links"), f"{store}/link_requests_rejected"
    links = read_with_added(spark, base_dir, store, "links")
    requests = sinks.not_stored(read_table(spark, base_dir, "link_requests"), target, refused)
    accepted, rejected = create_links(requests, links, base_url=base_url, seed=seed)
    fresh = sinks.materialize(accepted.join(links.select("id"), "id", "left_anti"))
    sinks.append(fresh.select("request_id", *schemas.LINKS.fieldNames()), target)
    sinks.append(rejected, refused)
    return fresh.select(*CREATED_LINK_COLUMNS)


def resolve_redirect_hits_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return resolve_redirect_hits(read_table(spark, base_dir, "redirect_hits"), read_table(spark, base_dir, "links"))


def extract_click_context_job(spark: SparkSession, base_dir: str, **headers) -> DataFrame:
    session.prepare(spark)
    return extract_click_context(read_table(spark, base_dir, "redirect_hits"), **headers)


def log_link_clicks_job(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, links: DataFrame | None = None, **headers
) -> DataFrame:
    """Log clicks from the stored redirect hits into ``store_dir``.

    Hits resolve against ``links``; by default all stored ones, those in ``store_dir`` included.
    Clicks are appended to ``store_dir``/link_clicks.parquet partitioned by UTC day; hits on
    unknown codes go to ``store_dir``/redirect_hits_rejected.  Hits whose click is
    already stored are skipped, so reruns add nothing.  The classified hits are
    checkpointed once and both outputs are split from them.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "log_link_clicks")
    target, refused = table_path(store, "link_clicks"), f"{store}/redirect_hits_rejected"
    links = read_with_added(spark, base_dir, store, "links") if links is None else links
    hits = sinks.not_stored(read_table(spark, base_dir, "redirect_hits"), target, refused)
    classified = classify_hits(hits, links, **headers)
    clicks, unknown = split_hits(sinks.materialize(classified))
    sinks.append_by_day(clicks, target, "clicked_at", sort_by="link_id")
    sinks.append(unknown, refused)
    return clicks


def parse_tap_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return parse_tap_requests(read_table(spark, base_dir, "tap_requests")).drop("received_at")


def log_button_taps_job(
    spark: SparkSession, base_dir: str, store_dir: str | None = None, at_arrival: bool = False
) -> DataFrame:
    """Log taps from the stored tap requests into ``store_dir``.

    Taps are appended to ``store_dir``/button_clicks.parquet partitioned by UTC day; rejected
    requests go whole to ``store_dir``/tap_requests_rejected.  Requests already stored are
    skipped, so reruns add nothing.  Campaigns stored in ``store_dir`` count; ``at_arrival``
    is that of :func:`classify_taps`.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "log_button_taps")
    target, refused = table_path(store, "button_clicks"), f"{store}/tap_requests_rejected"
    requests = sinks.not_stored(read_table(spark, base_dir, "tap_requests"), target, refused)
    classified = classify_taps(requests, read_with_added(spark, base_dir, store, "campaigns"), at_arrival=at_arrival)
    taps, rejected = split_taps(sinks.materialize(classified))
    sinks.append_by_day(taps, target, "clicked_at", sort_by="button_name")
    sinks.append(rejected, refused)
    return taps
