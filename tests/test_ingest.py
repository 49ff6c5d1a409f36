"""Edge cases of the ingest jobs.  Every request below is made up for the test."""

import datetime as dt

from pyspark.sql import functions as F

from clicktrail.plans import campaigns as P
from clicktrail.plans import ingest as I

T0 = dt.datetime(2024, 3, 5, 7, 8, 9)


def link_requests(spark, bodies):
    rows = [(f"r{i}", T0 + dt.timedelta(seconds=i), "t1", b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, account_id string, body string")


def reasons(df):
    return {r.request_id: r.reason for r in df.collect()}


def test_link_request_reasons(spark):
    bodies = [
        "{}",
        '{"long_url": "example.com/x", "mobile_number": "1"}',
        '{"long_url": "mailto:a@example.com", "mobile_number": "1"}',
        '{"long_url": "https://e.x/a b/é", "mobile_number": 5}',
        '{"long_url": "https://e.x/", "mobile_number": " "}',
        '{"long_url": "https://e.x/", "mobile_number": "1", "long_url": "https://e.x/2"}',
        '{"long_url": "https://e.x/", "mobile_number": "1"} trailing',
        '[{"long_url": "https://e.x/"}]',
        "null",
        "",
        '{"long_url": "https:///nohost", "mobile_number": "1"}',
        '{"long_url": 7, "mobile_number": "1"}',
        '{"long_url": "https://e.x/\\u00e9", "mobile_number": "1", "extra": {"a": [1, 2]}}',
        '{"long_url": "HTTPS://E.X", "mobile_number": "1"',
    ]
    got = reasons(I.validate_link_requests(link_requests(spark, bodies)))
    assert got == {
        "r0": "long_url_missing",
        "r1": "long_url_invalid",
        "r2": None,
        "r3": "mobile_missing",
        "r4": None,
        "r5": "invalid_json",
        "r6": "invalid_json",
        "r7": "invalid_json",
        "r8": "invalid_json",
        "r9": "invalid_json",
        "r10": "long_url_invalid",
        "r11": "long_url_missing",
        "r12": None,
        "r13": "invalid_json",
    }


def test_repeated_requests_count_once(spark):
    df = link_requests(spark, ['{"long_url": "https://e.x/", "mobile_number": "1"}'])
    assert I.validate_link_requests(df.unionByName(df)).count() == 1


def test_codes_unique_and_free_under_forced_clashes(spark):
    ids = spark.range(200).select(F.concat(F.lit("q"), F.col("id").cast("string")).alias("request_id"))
    alphabet = "23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ"
    taken = spark.createDataFrame([(c,) for c in alphabet[:20]], "code string")
    got = I.allocate_codes(ids, taken, seed="s", length=1).collect()
    codes = [r.code for r in got if r.code is not None]
    assert len(got) == 200
    assert len(codes) == len(set(codes))
    assert not set(codes) & set(alphabet[:20])
    assert len(codes) <= 36 and len(codes) > 0
    again = {r.request_id: r.code for r in I.allocate_codes(ids, taken, seed="s", length=1).collect()}
    assert again == {r.request_id: r.code for r in got}


def test_code_shape(spark):
    ids = spark.range(50).select(F.col("id").cast("string").alias("request_id"))
    empty = spark.createDataFrame([], "code string")
    codes = [r.code for r in I.allocate_codes(ids, empty).collect()]
    assert all(len(c) == 7 and all(ch in "23456789abcdefghijkmnpqrstuvwxyzABCDEFGHJKLMNPQRSTUVWXYZ" for ch in c) for c in codes)
    assert len(set(codes)) == 50


def test_create_links_stores_empty_label_as_null(spark):
    df = link_requests(spark, ['{"long_url": "https://e.x/", "mobile_number": "1", "label": "", "campaign_button_name": ""}'])
    links = spark.createDataFrame([], "id string, code string")
    accepted, rejected = I.create_links(df, links, base_url="https://s.x")
    row = accepted.first()
    assert row.label is None and row.campaign_button_name is None
    assert row.short_url == "https://s.x/" + row.code
    assert row.created_at == T0
    assert rejected.count() == 0


def campaign_requests(spark, items):
    return spark.createDataFrame(
        [(rid, at, "t1", body) for rid, at, body in items],
        "request_id string, received_at timestamp, account_id string, body string",
    )


def test_campaign_missing_fields(spark):
    reqs = campaign_requests(
        spark,
        [
            ("a", T0, "{}"),
            ("b", T0, '{"campaign_name": "  ", "flow_type": "cta", "l1_media_url": "m", "l1_message_body": "b"}'),
            ("c", T0, '{"campaign_name": "n", "flow_type": "QR", "l1_media_url": 0, "l1_message_body": false}'),
            ("d", T0, "not json"),
        ],
    )
    got = {r.request_id: (r.valid, r.missing_fields) for r in P.validate_campaign_requests(reqs).collect()}
    assert got["a"] == (False, ["campaign_name", "flow_type", "l1_media_url", "l1_message_body"])
    assert got["b"] == (False, ["flow_type"])
    assert got["c"] == (
        False,
        ["l1_media_url", "l1_message_body", "l2_media_url", "l2_message_body", "l2_cta_url", "l2_cta_name", "l12_button_bridge_name"],
    )
    assert got["d"] == (False, None)


def test_campaign_naming_and_same_second_clash(spark):
    qr = '{"campaign_name": "n", "flow_type": "QR", "l1_media_url": "m", "l1_message_body": "b", "l1_cta_url": "x", "l2_media_url": "m2", "l2_message_body": "b2", "l2_cta_url": "u", "l2_cta_name": "go", "l12_button_bridge_name": "more"}'
    cta = '{"campaign_name": "n", "flow_type": "CTA", "l1_media_url": "m", "l1_message_body": "b", "l1_cta_url": "u", "l1_cta_name": "go", "button_name": "ignored"}'
    reqs = campaign_requests(spark, [("q1", T0, qr), ("c1", T0, cta), ("c2", T0.replace(microsecond=5), cta)])
    existing = spark.createDataFrame([], "button_name string")
    accepted, rejected = P.create_campaigns(reqs, existing)
    got = {r.request_id: r for r in accepted.collect()}
    assert got["q1"].button_name == "L2_campaign_QR_20240305_070809" and got["q1"].l1_cta_url is None
    assert got["c1"].button_name == "L1_campaign_CTA_20240305_070809" and got["c1"].l2_media_url is None
    assert "c2" not in got
    assert reasons(rejected) == {"c2": "button_name_taken"}


def hits(spark, header_lists):
    rows = [(f"h{i}", T0, "abc", [{"name": n, "value": v} for n, v in hs]) for i, hs in enumerate(header_lists)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, code string, headers array<struct<name:string,value:string>>")


def test_client_address_and_context(spark):
    df = hits(
        spark,
        [
            [("X-Forwarded-For", " 192.0.2.1 , 192.0.2.2"), ("User-Agent", "  UA  ")],
            [("x-forwarded-for", ",192.0.2.2"), ("X-REAL-IP", "192.0.2.9"), ("user-agent", "")],
            [("x-real-ip", ""), ("X-Vercel-IP-City", "S%C3%A3o Paulo"), ("x-vercel-ip-country", "br")],
            [("Referer", "https://r.x/")],
        ],
    )
    got = {r.request_id: r for r in I.extract_click_context(df).collect()}
    assert got["h0"].ip == "192.0.2.1" and got["h0"].user_agent == "  UA  "
    assert got["h1"].ip == "192.0.2.9" and got["h1"].user_agent is None
    assert got["h2"].ip is None and got["h2"].city == "S%C3%A3o Paulo" and got["h2"].country == "br"
    assert got["h3"].referrer == "https://r.x/"


def taps(spark, items):
    rows = [(f"t{i}", T0, m, q, b) for i, (m, q, b) in enumerate(items)]
    return spark.createDataFrame(rows, "request_id string, received_at timestamp, method string, query string, body string")


def test_tap_request_parsing(spark):
    df = taps(
        spark,
        [
            ("GET", "mobile_number=%2B1+555&button_name=A&button_name=B", None),
            ("GET", "button_name=A%zz&mobile_number=", None),
            ("GET", "utm=1", None),
            ("POST", None, '{"button_name": "A", "mobile_number": 5}'),
            ("POST", None, "[1]"),
            ("POST", None, "{bad"),
            ("POST", None, '{"button_name": 7}'),
        ],
    )
    got = {r.request_id: (r.button_name, r.mobile_number, r.reason) for r in I.parse_tap_requests(df).collect()}
    assert got == {
        "t0": ("A", "+1 555", None),
        "t1": ("A%zz", None, None),
        "t2": (None, None, "button_required"),
        "t3": ("A", None, None),
        "t4": (None, None, "button_required"),
        "t5": (None, None, "invalid_json"),
        "t6": (None, None, "button_required"),
    }


def test_tap_logging_needs_known_button(spark):
    df = taps(spark, [("GET", "button_name=A", None), ("GET", "button_name=a&mobile_number=1", None)])
    campaigns = spark.createDataFrame(
        [("c1", "A", dt.datetime(2024, 1, 1), "t9")], "id string, button_name string, created_at timestamp, account_id string"
    )
    accepted, rejected = I.log_button_taps(df, campaigns)
    rows = accepted.collect()
    assert [(r.request_id, r.mobile_number, r.account_id) for r in rows] == [("t0", None, "t9")]
    assert reasons(rejected) == {"t1": "unknown_button"}


def test_media_audit_limits(spark):
    files = spark.createDataFrame(
        [
            ("file:/m/a.PNG", 5242880),
            ("file:/m/b.png", 5242881),
            ("file:/m/c.gif", 10),
            ("file:/m/noext", 10),
            ("file:/m/d%20e.tar.MP4", 0),
            ("file:/m/f%2Ejpg", 1048576),
        ],
        "path string, length bigint",
    )
    got = {r.path.rsplit("/", 1)[1]: (r.extension, r.size_mb, r.accepted, r.reason) for r in P.audit_media_files(files).collect()}
    assert got["a.PNG"] == ("png", 5.0, True, None)
    assert got["b.png"] == ("png", 5.0, False, "too_large")
    assert got["c.gif"] == ("gif", 0.0, False, "bad_extension")
    assert got["noext"] == ("noext", 0.0, False, "bad_extension")
    assert got["d%20e.tar.MP4"] == ("mp4", 0.0, True, None)
    assert got["f%2Ejpg"] == ("jpg", 1.0, True, None)


def test_strict_campaign_rules(spark):
    qr = '{"campaign_name": " n ", "flow_type": "QR", "l1_media_url": "m", "l1_message_body": "   ", "l2_media_url": "m2", "l2_message_body": "b2", "l2_cta_url": "shop.example.com", "l2_cta_name": "a label longer than twenty", "l12_button_bridge_name": "More"}'
    reqs = campaign_requests(spark, [("s", T0, qr)])
    loose = P.validate_campaign_requests(reqs).first()
    assert loose.valid and loose.missing_fields == []
    strict = P.validate_campaign_requests(reqs, strict=True).first()
    assert not strict.valid
    assert strict.missing_fields == ["l1_message_body"]
    assert strict.invalid_fields == ["l2_cta_name", "l2_cta_url"]
