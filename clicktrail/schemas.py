"""Fixed schemas of the stored tables and the raw request logs.

Every reader in the library applies these schemas instead of inferring them, so a
file written by an older producer or a stream directory that is still empty gives
the same columns and types.  Times are UTC instants (``TimestampType``).
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
TS = T.TimestampType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ACCOUNTS = _struct(("id", S), ("account_name", S), ("created_at", TS))

CAMPAIGN_COLUMNS = [
    "id",
    "campaign_name",
    "button_name",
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
    "created_at",
    "account_id",
]
CAMPAIGNS = _struct(*[(c, TS if c == "created_at" else S) for c in CAMPAIGN_COLUMNS])

LINKS = _struct(
    ("id", S),
    ("code", S),
    ("long_url", S),
    ("mobile_number", S),
    ("label", S),
    ("campaign_button_name", S),
    ("created_at", TS),
    ("account_id", S),
)

LINK_CLICKS = _struct(
    ("id", S),
    ("link_id", S),
    ("clicked_at", TS),
    ("ip", S),
    ("user_agent", S),
    ("referrer", S),
    ("country", S),
    ("city", S),
    ("account_id", S),
)

BUTTON_CLICKS = _struct(
    ("id", S), ("button_name", S), ("mobile_number", S), ("clicked_at", TS), ("account_id", S)
)

HEADER = _struct(("name", S), ("value", S))
REDIRECT_HITS = _struct(
    ("request_id", S), ("received_at", TS), ("code", S), ("headers", T.ArrayType(HEADER, True))
)

LINK_REQUESTS = _struct(("request_id", S), ("received_at", TS), ("account_id", S), ("body", S))
CAMPAIGN_REQUESTS = _struct(("request_id", S), ("received_at", TS), ("account_id", S), ("body", S))
TAP_REQUESTS = _struct(
    ("request_id", S), ("received_at", TS), ("method", S), ("query", S), ("body", S)
)

MEDIA_FILES = _struct(("path", S), ("length", T.LongType()), ("modification_time", TS))

TABLES: dict[str, T.StructType] = {
    "accounts": ACCOUNTS,
    "campaigns": CAMPAIGNS,
    "links": LINKS,
    "link_clicks": LINK_CLICKS,
    "button_clicks": BUTTON_CLICKS,
    "redirect_hits": REDIRECT_HITS,
    "link_requests": LINK_REQUESTS,
    "campaign_requests": CAMPAIGN_REQUESTS,
    "tap_requests": TAP_REQUESTS,
    "media_files": MEDIA_FILES,
}
