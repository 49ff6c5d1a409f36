"""Ingest jobs over the stored request logs against plain-Python readings of the same rules."""

import json
import re
import urllib.parse

import pytest

from clicktrail.plans import campaigns as P
from clicktrail.plans import ingest as I
from clicktrail.sources.tables import read_table

WEB_SCHEMES = {"http", "https", "ftp", "ws", "wss"}


class Duplicate(Exception):
    pass


def strict_object(body):
    """The body as a dict when it is exactly one JSON object without repeated keys."""

    def pairs(items):
        keys = [k for k, _ in items]
        if len(keys) != len(set(keys)):
            raise Duplicate
        return dict(items)

    def no_constants(name):
        raise ValueError(name)

    if body is None:
        return None
    try:
        value = json.loads(body, object_pairs_hook=pairs, parse_constant=no_constants)
    except (ValueError, Duplicate):
        return None
    return value if isinstance(value, dict) else None


def parses(body):
    try:
        json.loads(body, parse_constant=lambda n: (_ for _ in ()).throw(ValueError(n)))
        return True
    except (ValueError, TypeError):
        return False


def absolute_url(url):
    m = re.match(r"^([A-Za-z][A-Za-z0-9+.\-]*):", url)
    if not m:
        return False
    if m.group(1).lower() in WEB_SCHEMES:
        return re.match(r"^[A-Za-z][A-Za-z0-9+.\-]*://[^/?#]+", url) is not None
    return True


def link_reason(body):
    obj = strict_object(body)
    if obj is None:
        return "invalid_json"
    url = obj.get("long_url")
    if not isinstance(url, str) or url == "":
        return "long_url_missing"
    if not absolute_url(url):
        return "long_url_invalid"
    mobile = obj.get("mobile_number")
    if not isinstance(mobile, str) or mobile == "":
        return "mobile_missing"
    return None


def falsy(value):
    return value is None or value is False or value == "" or (isinstance(value, (int, float)) and not isinstance(value, bool) and value == 0)


def missing_fields(obj):
    flow = obj.get("flow_type")
    flow = flow if isinstance(flow, str) and flow in ("CTA", "QR") else None
    out = []
    for f in ["campaign_name", "flow_type", "l1_media_url", "l1_message_body"]:
        if (f == "flow_type" and flow is None) or (f != "flow_type" and falsy(obj.get(f))):
            out.append(f)
    extra = {"CTA": ["l1_cta_url", "l1_cta_name"], "QR": ["l2_media_url", "l2_message_body", "l2_cta_url", "l2_cta_name", "l12_button_bridge_name"]}
    out += [f for f in extra.get(flow, []) if falsy(obj.get(f))]
    return out


def query_value(query, name):
    for pair in (query or "").split("&"):
        key, sep, value = pair.partition("=")
        if urllib.parse.unquote_plus(key) == name:
            return urllib.parse.unquote_plus(value) if sep else ""
    return None


def tap_fields(method, query, body):
    method = (method or "").upper()
    if method == "GET":
        button, mobile, reason = query_value(query, "button_name"), query_value(query, "mobile_number"), None
    elif method == "POST":
        if body is None or not parses(body):
            return None, None, "invalid_json"
        obj = strict_object(body) or {}
        button = obj.get("button_name") if isinstance(obj.get("button_name"), str) else None
        mobile = obj.get("mobile_number") if isinstance(obj.get("mobile_number"), str) else None
        reason = None
    else:
        button = mobile = reason = None
    if reason is None and not button:
        reason = "button_required"
    return button, (mobile or None), reason


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request):
    from tests.conftest import data_dir

    return data_dir(request.param)


def test_link_request_reasons(spark, folder):
    requests = read_table(spark, folder, "link_requests")
    want = {r.request_id: link_reason(r.body) for r in requests.collect()}
    got = {r.request_id: r.reason for r in I.validate_link_requests(requests).collect()}
    assert got == want


def test_campaign_missing_fields(spark, folder):
    requests = read_table(spark, folder, "campaign_requests")
    want = {}
    for r in requests.collect():
        obj = strict_object(r.body)
        want[r.request_id] = (False, None) if obj is None else (not missing_fields(obj), missing_fields(obj))
    got = {r.request_id: (r.valid, r.missing_fields) for r in P.validate_campaign_requests(requests).collect()}
    assert got == want


def test_tap_request_parsing(spark, folder):
    requests = read_table(spark, folder, "tap_requests")
    want = {r.request_id: tap_fields(r.method, r.query, r.body) for r in requests.collect()}
    got = {r.request_id: (r.button_name, r.mobile_number, r.reason) for r in I.parse_tap_requests(requests).collect()}
    assert got == want


def test_tap_logging(spark, folder):
    requests, campaigns = read_table(spark, folder, "tap_requests"), read_table(spark, folder, "campaigns")
    tenant = {}
    for c in sorted(campaigns.collect(), key=lambda c: (-c.created_at.timestamp(), c.id), reverse=True):
        tenant[c.button_name] = c.account_id
    want = {}
    for r in requests.collect():
        button, mobile, reason = tap_fields(r.method, r.query, r.body)
        if reason is None and button in tenant:
            want[r.request_id] = (button, mobile, r.received_at, tenant[button])
    accepted, _ = I.log_button_taps(requests, campaigns)
    got = {r.request_id: (r.button_name, r.mobile_number, r.clicked_at, r.account_id) for r in accepted.collect()}
    assert got == want
