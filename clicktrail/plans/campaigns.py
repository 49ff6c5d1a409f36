"""Campaign catalogue, lookups, campaign creation and cloning, and the media audit.

A new campaign's button is named from its flow and creation second
(``L1_campaign_CTA_yyyyMMdd_HHmmss`` or ``L2_campaign_QR_…``).  Two requests of one
flow in the same second want the same name; the earliest (received_at, request_id)
gets it and the other is rejected, as is any request whose name is already stored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clicktrail import schemas, session
from clicktrail.functions import json as J
from clicktrail.functions.keys import uuid_from
from clicktrail.functions.text import contains_term, is_blank_term, js_trim, percent_decode
from clicktrail.functions.web import is_absolute_url
from clicktrail.functions.times import BUTTON_STAMP, in_range
from clicktrail.operators import paging
from clicktrail.operators.claims import first_claims
from clicktrail.operators.events import one_per_id
from clicktrail.sources import sinks
from clicktrail.sources.tables import read_table, table_path

CAMPAIGN_FIELDS = [
    "campaign_name",
    "flow_type",
    "l1_media_url",
    "l1_message_body",
    "l1_cta_url",
    "l1_cta_name",
    "l2_media_url",
    "l2_message_body",
    "l2_cta_url",
    "l2_cta_name",
    "l12_button_bridge_name",
]
# Fields every campaign needs, then those its flow adds, in reporting order.
ALWAYS_REQUIRED = ["campaign_name", "flow_type", "l1_media_url", "l1_message_body"]
CTA_REQUIRED = ["l1_cta_url", "l1_cta_name"]
QR_REQUIRED = ["l2_media_url", "l2_message_body", "l2_cta_url", "l2_cta_name", "l12_button_bridge_name"]
CTA_ONLY = ["l1_cta_url", "l1_cta_name"]
QR_ONLY = ["l2_media_url", "l2_message_body", "l2_cta_url", "l2_cta_name", "l12_button_bridge_name"]

# Media uploads: allowed extensions (any case) and the size limit in bytes.
MEDIA_EXTENSIONS = ["jpg", "jpeg", "png", "pdf", "mp4", "mov", "webm"]
MEDIA_MAX_BYTES = 5 * 1024 * 1024

LIST_COLUMNS = ["campaign_name", "button_name", "flow_type", "created_at"]


def _newest_first() -> list[Column]:
    return [F.col("created_at").desc(), F.col("id").asc()]


# --------------------------------------------------------------------------- catalogue


def campaign_list(campaigns: DataFrame, *, name: str | None = None, from_date=None, to_date=None) -> DataFrame:
    """Campaigns whose name contains the term (ignoring case) and created in the day range."""
    out = campaigns
    for cond in (contains_term("campaign_name", name), in_range("created_at", from_date, to_date)):
        if cond is not None:
            out = out.where(cond)
    return out.select(*LIST_COLUMNS)


def campaign_list_page(campaigns: DataFrame, *, page=1, page_size=10, **filters) -> DataFrame:
    """One page of the catalogue, newest first; serial numbers run on across pages."""
    report = campaign_list(campaigns, **filters)
    return paging.paginate(
        report,
        [F.col("created_at").desc(), F.col("button_name").asc()],
        paging.clamp_page(page),
        paging.choose_page_size(page_size, (10, 25, 50), 10),
        position="serial",
        with_total_pages=False,
    )


def campaign_lookup(campaigns: DataFrame, *, button_name: str | None = None, campaign_name: str | None = None) -> DataFrame:
    """One whole campaign: by exact button, else newest of an exact name, else newest of all.

    A miss returns no row and never falls back to the next mode.  Each mode is a
    filter plus a top-1, which Spark plans as a bounded per-task heap.
    """
    if not is_blank_term(button_name):
        chosen = campaigns.where(F.col("button_name") == F.lit(button_name))
    elif not is_blank_term(campaign_name):
        chosen = campaigns.where(F.col("campaign_name") == F.lit(campaign_name))
    else:
        chosen = campaigns
    return chosen.orderBy(*_newest_first()).limit(1).select(*schemas.CAMPAIGN_COLUMNS)


def _newest_per(campaigns: DataFrame, key: str) -> DataFrame:
    """The newest campaign (ties: smallest id) for each value of ``key``.

    An aggregate with ``min_by`` rather than a window: partial aggregation keeps one
    candidate per key and task before the shuffle, so a name shared by a large share
    of campaigns costs no more than any other.
    """
    order = F.struct((-F.unix_micros("created_at")).alias("age"), F.col("id"))
    best = F.min_by(F.struct(*[F.col(c) for c in schemas.CAMPAIGN_COLUMNS]), order)
    return campaigns.where(F.col(key).isNotNull()).groupBy(key).agg(best.alias("c")).select("c.*")


def latest_campaign_per_name(campaigns: DataFrame) -> DataFrame:
    """For each byte-exact campaign name, its newest campaign."""
    return _newest_per(campaigns, "campaign_name").select("campaign_name", "id", "button_name", "flow_type", "created_at")


def campaign_lookup_batch(lookups: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Answer a table of lookups (lookup_id, button_name, campaign_name) in one pass.

    Lookups are split by mode and each part is joined with a keyed one-row-per-key
    view of campaigns; the "newest of all" mode takes the single newest campaign,
    fetched once as a top-1.
    """
    button = F.nullif(F.col("button_name"), F.lit(""))
    name = F.nullif(F.col("campaign_name"), F.lit(""))
    modes = lookups.select("lookup_id", button.alias("want_button"), name.alias("want_name"))
    cols = ["id", "campaign_name", "button_name", "flow_type", "created_at"]

    by_button = modes.where(F.col("want_button").isNotNull()).join(
        _newest_per(campaigns, "button_name").select(*cols), F.col("want_button") == F.col("button_name")
    )
    by_name = modes.where(F.col("want_button").isNull() & F.col("want_name").isNotNull()).join(
        _newest_per(campaigns, "campaign_name").select(*cols), F.col("want_name") == F.col("campaign_name")
    )
    schema = {f.name: f.dataType for f in campaigns.schema.fields}
    newest = campaigns.orderBy(*_newest_first()).limit(1).select(*cols).first()
    overall = modes.where(F.col("want_button").isNull() & F.col("want_name").isNull() & F.lit(newest is not None))
    overall = overall.select(
        "lookup_id", *[F.lit(newest[c] if newest else None).cast(schema[c]).alias(c) for c in cols]
    )
    parts = [part.select("lookup_id", *cols) for part in (by_button, by_name, overall)]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


# --------------------------------------------------------------------------- creation


def _missing_list(present: dict[str, Column], flow: Column) -> Column:
    """Missing field names in reporting order; a flow other than CTA or QR is itself missing."""
    cta = F.coalesce(flow == F.lit("CTA"), F.lit(False))
    qr = F.coalesce(flow == F.lit("QR"), F.lit(False))
    items = []
    for field in ALWAYS_REQUIRED:
        missing = ~(cta | qr) if field == "flow_type" else ~present[field]
        items.append(F.when(missing, F.lit(field)))
    items += [F.when(cta & ~present[f], F.lit(f)) for f in CTA_REQUIRED]
    items += [F.when(qr & ~present[f], F.lit(f)) for f in QR_REQUIRED]
    return F.array_compact(F.array(*items))


# Button labels the campaign form limits to 20 characters, and the URLs it checks.
FORM_LABELS = ["l1_cta_name", "l12_button_bridge_name", "l2_cta_name"]
FORM_LABEL_MAX = 20
FORM_URLS = ["l1_cta_url", "l2_cta_url"]
# Text fields the campaign form trims before sending (media URLs are sent as picked).
FORM_TRIMMED = [f for f in CAMPAIGN_FIELDS if f not in ("flow_type", "l1_media_url", "l2_media_url")]


def validate_campaign_requests(requests: DataFrame, *, strict: bool = False) -> DataFrame:
    """Per distinct request: whether it is valid and which required fields it lacks.

    A body that is not one JSON object is invalid with a NULL list.  Absent, null,
    empty, ``false`` and ``0`` values are missing; a blank string is present.

    With ``strict`` the request is also held to the campaign form's rules: text fields
    are trimmed first (so a blank one is missing), and ``invalid_fields`` lists button
    labels over 20 characters and CTA URLs that are not absolute URLs; a request is
    valid only when both lists are empty.
    """
    reqs = one_per_id(requests, "request_id")
    obj = F.col("obj")
    parsed = J.with_object(reqs.select("request_id", "body"), "body")
    if not strict:
        staged = parsed.select("request_id", obj.isNotNull().alias("_is_object"), *J.field_columns(obj, CAMPAIGN_FIELDS))
        present = {f: ~J.falsy_from(f) for f in CAMPAIGN_FIELDS}
        missing = F.when(F.col("_is_object"), _missing_list(present, J.string_from("flow_type")))
        return staged.select(
            "request_id", F.coalesce(F.size(missing) == 0, F.lit(False)).alias("valid"), missing.alias("missing_fields")
        )
    flow = J.string_field(obj, "flow_type")
    text = {f: (js_trim(J.field_as_text(obj, f)) if f in FORM_TRIMMED else J.field_as_text(obj, f)) for f in CAMPAIGN_FIELDS}
    present = {f: ~J.is_falsy(obj, f) & F.coalesce(text[f] != F.lit(""), F.lit(True)) for f in CAMPAIGN_FIELDS}
    missing = F.when(obj.isNotNull(), _missing_list(present, flow))
    in_flow = {"l1_cta_name": flow == "CTA", "l1_cta_url": flow == "CTA", "l12_button_bridge_name": flow == "QR",
               "l2_cta_name": flow == "QR", "l2_cta_url": flow == "QR"}
    invalid = F.array_compact(
        F.array(
            *[F.when(in_flow[f] & present[f] & (F.char_length(text[f]) > FORM_LABEL_MAX), F.lit(f)) for f in FORM_LABELS],
            *[F.when(in_flow[f] & present[f] & ~is_absolute_url(text[f]), F.lit(f)) for f in FORM_URLS],
        )
    )
    invalid = F.when(obj.isNotNull(), invalid)
    return parsed.select(
        "request_id",
        F.coalesce((F.size(missing) == 0) & (F.size(invalid) == 0), F.lit(False)).alias("valid"),
        missing.alias("missing_fields"),
        invalid.alias("invalid_fields"),
    )


def button_name_for(flow: Column, received_at: Column) -> Column:
    prefix = F.when(flow == F.lit("CTA"), F.lit("L1_campaign_CTA_")).when(flow == F.lit("QR"), F.lit("L2_campaign_QR_"))
    return F.concat(prefix, F.date_format(received_at, BUTTON_STAMP))


def _flow_fields(flow: Column, values: dict[str, Column]) -> list[Column]:
    """The campaign fields, with those of the other flow set to NULL."""
    out = []
    for field in CAMPAIGN_FIELDS:
        value = values[field]
        if field in CTA_ONLY:
            value = F.when(flow == F.lit("CTA"), value)
        elif field in QR_ONLY:
            value = F.when(flow == F.lit("QR"), value)
        out.append(value.cast("string").alias(field))
    return out


def _claim_names(candidates: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split named candidates into winners and losers of their button name.

    A name already stored is lost; among candidates wanting one name, the earliest
    (received_at, request_id) wins.
    """
    taken = campaigns.select(F.col("button_name").alias("taken_name")).distinct()
    firsts = first_claims(candidates, "button_name").withColumn("_first", F.lit(True))
    marked = candidates.join(firsts, "request_id", "left").join(
        taken, F.col("button_name") == F.col("taken_name"), "left"
    )
    won_cond = F.col("taken_name").isNull() & F.col("_first").isNotNull()
    won = marked.where(won_cond).drop("_first", "taken_name")
    lost = marked.where(~won_cond).drop("_first", "taken_name")
    return won, lost


def classify_campaign_requests(requests: DataFrame) -> DataFrame:
    """Every distinct campaign request as plain columns: fields, button name and verdict.

    ``reason`` and ``message`` are NULL for a complete request, which also gets its
    flow's fields (the other flow's set to NULL) and its button name.  The parsed
    body is only referenced inside this one projection.
    """
    reqs = one_per_id(requests, "request_id")
    obj = F.col("obj")
    parsed = J.with_object(reqs.select("request_id", "received_at", "account_id", "body"), "body")
    staged = parsed.select(
        "request_id", "received_at", "account_id", obj.isNotNull().alias("_is_object"), *J.field_columns(obj, CAMPAIGN_FIELDS)
    )
    present = {f: ~J.falsy_from(f) for f in CAMPAIGN_FIELDS}
    flow = J.string_from("flow_type")
    missing = staged.select(
        "*", F.when(F.col("_is_object"), _missing_list(present, flow)).alias("_missing")
    )
    is_object, listed = F.col("_is_object"), F.col("_missing")
    complete = is_object & (F.size(listed) == 0)
    reason = F.when(~is_object, F.lit("invalid_json")).when(~complete, F.lit("missing_fields"))
    message = F.when(~is_object, F.lit("The body is not one JSON object")).when(
        ~complete, F.concat(F.lit("Fields to fill in: "), F.array_join(listed, ", "))
    )
    fields = _flow_fields(flow, {f: F.when(complete, F.col(f"_v_{f}")) for f in CAMPAIGN_FIELDS})
    return missing.select(
        "request_id",
        "received_at",
        "account_id",
        *fields,
        F.when(complete, button_name_for(flow, F.col("received_at"))).alias("button_name"),
        reason.alias("reason"),
        message.alias("message"),
    )


def create_campaigns(requests: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Accepted new campaigns and rejected requests (request_id, reason, message).

    The classified requests are checkpointed before they are split: filters on
    values computed from the parsed body would otherwise be pushed below the
    projection with the whole parse copied into every condition.
    """
    classified = sinks.materialize(classify_campaign_requests(requests))
    won, lost = _claim_names(classified.where(F.col("reason").isNull()), campaigns)
    accepted = won.select(
        "request_id",
        uuid_from(F.lit("campaign"), F.col("request_id")).alias("id"),
        "campaign_name",
        "button_name",
        *CAMPAIGN_FIELDS[1:],
        F.col("received_at").alias("created_at"),
        "account_id",
    ).select("request_id", *schemas.CAMPAIGN_COLUMNS)
    taken = lost.select(
        "request_id",
        F.lit("button_name_taken").alias("reason"),
        F.concat(F.lit("Button name already exists: "), F.col("button_name")).alias("message"),
    )
    invalid = classified.where(F.col("reason").isNotNull()).select("request_id", "reason", "message")
    return accepted, invalid.unionByName(taken)


def clone_campaigns(requests: DataFrame, campaigns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Copy campaigns named by button into ``<name>_copy`` through normal validation.

    ``requests`` holds (request_id, button_name, received_at).  The copy keeps the
    source's flow, media, bodies, CTA fields and bridge name and its tenant; a NULL or
    empty field counts as missing.  Sources are not changed.
    """
    reqs = one_per_id(requests, "request_id")
    sources = _newest_per(campaigns, "button_name").select(
        F.col("button_name").alias("source_button"), *[F.col(f).alias(f"src_{f}") for f in CAMPAIGN_FIELDS],
        F.col("account_id").alias("src_account_id"),
    )
    joined = reqs.join(sources, F.col("button_name") == F.col("source_button"), "left")
    unknown = joined.where(F.col("source_button").isNull()).select(
        "request_id",
        F.lit("unknown_source").alias("reason"),
        F.concat(F.lit("No stored campaign has the button "), F.coalesce(F.col("button_name"), F.lit(""))).alias("message"),
    )
    found = joined.where(F.col("source_button").isNotNull())
    values = {f: F.col(f"src_{f}") for f in CAMPAIGN_FIELDS}
    values["campaign_name"] = F.concat(F.col("src_campaign_name"), F.lit("_copy"))
    present = {f: F.coalesce(v.isNotNull() & (v != F.lit("")), F.lit(False)) for f, v in values.items()}
    checked = found.select(
        "request_id",
        "received_at",
        F.col("src_account_id").alias("account_id"),
        *[v.alias(f) for f, v in values.items()],
        _missing_list(present, values["flow_type"]).alias("missing"),
    )
    incomplete = checked.where(F.size("missing") > 0).select(
        "request_id",
        F.lit("missing_fields").alias("reason"),
        F.concat(F.lit("Fields to fill in: "), F.array_join("missing", ", ")).alias("message"),
    )
    complete = checked.where(F.size("missing") == 0)
    candidates = complete.select(
        "request_id",
        "received_at",
        "account_id",
        *_flow_fields(F.col("flow_type"), {f: F.col(f) for f in CAMPAIGN_FIELDS}),
    ).withColumn("button_name", button_name_for(F.col("flow_type"), F.col("received_at")))
    won, lost = _claim_names(candidates, campaigns)
    accepted = won.select(
        "request_id",
        "campaign_name",
        "button_name",
        *CAMPAIGN_FIELDS[1:],
        F.col("received_at").alias("created_at"),
        "account_id",
    )
    taken = lost.select(
        "request_id",
        F.lit("button_name_taken").alias("reason"),
        F.concat(F.lit("Button name already exists: "), F.col("button_name")).alias("message"),
    )
    return accepted, unknown.unionByName(incomplete).unionByName(taken)


# --------------------------------------------------------------------------- media


def audit_media_files(media: DataFrame) -> DataFrame:
    """Check each stored media file's extension and size.

    The name is the percent-decoded text after the last ``/`` of the path; the
    extension is the lower-cased text after its last ``.`` (the whole name when there
    is none).  The size limit is inclusive.
    """
    name = percent_decode(F.substring_index(F.col("path"), "/", -1), plus_is_space=False)
    ext = F.lower(F.substring_index(name, ".", -1))
    with_ext = media.select("path", "length", ext.alias("extension"))
    reason = (
        F.when(~F.coalesce(F.col("extension").isin(*MEDIA_EXTENSIONS), F.lit(False)), F.lit("bad_extension"))
        .when(F.col("length") > F.lit(MEDIA_MAX_BYTES), F.lit("too_large"))
    )
    return with_ext.select(
        "path",
        "extension",
        F.round(F.col("length") / F.lit(1048576.0), 2).alias("size_mb"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
    )


# --------------------------------------------------------------------------- jobs


def _campaigns(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return read_table(spark, base_dir, "campaigns")


def campaign_list_job(spark: SparkSession, base_dir: str, **filters) -> DataFrame:
    return campaign_list(_campaigns(spark, base_dir), **filters)


def campaign_list_page_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    return campaign_list_page(_campaigns(spark, base_dir), **params)


def campaign_lookup_job(spark: SparkSession, base_dir: str, **params) -> DataFrame:
    """Campaign lookup; with no arguments, the newest campaign of all."""
    return campaign_lookup(_campaigns(spark, base_dir), **params)


def latest_campaign_per_name_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return latest_campaign_per_name(_campaigns(spark, base_dir))


def validate_campaign_requests_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return validate_campaign_requests(read_table(spark, base_dir, "campaign_requests"))


def create_campaigns_job(spark: SparkSession, base_dir: str, store_dir: str | None = None) -> DataFrame:
    """Create campaigns from the stored requests and append them to ``store_dir``.

    ``store_dir`` holds ``campaigns.parquet`` (accepted rows, appended) and
    ``campaign_requests_rejected``.  Campaigns already stored there or in
    ``base_dir`` are taken names, and requests whose campaign id already exists are
    skipped, so a rerun over the same requests adds nothing.
    """
    session.prepare(spark)
    store = store_dir or session.run_folder(spark, "create_campaigns")
    existing = read_table(spark, base_dir, "campaigns")
    target, refused = table_path(store, "campaigns"), f"{store}/campaign_requests_rejected"
    stored = sinks.read_if_exists(spark, target, schemas.CAMPAIGNS)
    if stored is not None:
        existing = existing.unionByName(stored.select(*schemas.CAMPAIGN_COLUMNS))
    requests = sinks.not_stored(read_table(spark, base_dir, "campaign_requests"), target, refused)
    accepted, rejected = create_campaigns(requests, existing)
    fresh = sinks.materialize(accepted.join(existing.select("id"), "id", "left_anti"))
    sinks.append(fresh, target)
    sinks.append(rejected, refused)
    return fresh.select("request_id", *schemas.CAMPAIGN_COLUMNS)


def audit_media_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    session.prepare(spark)
    return audit_media_files(read_table(spark, base_dir, "media_files"))

