"""Machines, damaged codes, pseudonyms, reminders and results: tables made up for the test, rows worked out by hand."""

from __future__ import annotations

import datetime as dt

from clicktrail import schemas
from clicktrail.plans import cleaning, followup, funnel
from clicktrail.plans import clicks as C
from clicktrail.sources.tables import read_table

T = dt.datetime(2024, 2, 1)


def write(spark, base, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(f"{base}/{name}.parquet")
    return str(base)


def link(id, code, mobile=None, label=None, button=None):
    return id, code, "https://e.x", mobile, label, button, T, None


def test_openings_by_machines(spark, tmp_path):
    people, machine = "Mozilla", "SuperBOT/1"
    clicks = [("a1", "x", machine), ("a2", "x", machine), ("a3", "x", people), ("b1", "y", machine), ("b2", "y", people), ("c", None, "a Spider"), ("d", None, None), ("a1", "x", machine), ("b2", "y", people), ("e", "z", "böt")]
    base = write(spark, tmp_path / "in", link_clicks=[(i, "l", T, ip, agent, None, None, None, None) for i, ip, agent in clicks])
    removed = cleaning.remove_automated_clicks_job(spark, base, str(tmp_path / "out"))
    assert {(r.id, r.reason) for r in removed.collect()} == {("a1", "user_agent"), ("a2", "user_agent"), ("a3", "address"), ("b1", "user_agent"), ("c", "user_agent")}
    assert removed.count() == 5 and {r.id for r in read_table(spark, str(tmp_path / "out"), "link_clicks").collect()} == {"b2", "d", "e"}
    assert cleaning.remove_automated_clicks_job(spark, str(tmp_path / "out"), str(tmp_path / "again")).count() == 0


def test_damaged_codes(spark, tmp_path):
    links = [link("l1", "abcDEF2"), link("l2", "ABCdef2"), link("l3", "xyzXYZ3"), link("l4", "cutcutA"), link("l5", "cutcutB"), link("l6", "gone%2x")]
    codes = ["abcDEF2", "abcDEF2%20", "ABCDEF2", "XYZxyz3", "xyzXYZ", " xyzXYZ3\n", "cutcut", "nothing", "%zz", "", "gone%2x ", "xyzxyz"]
    base = write(spark, tmp_path / "in", links=links, redirect_hits=[(f"h{i}", T, c, []) for i, c in enumerate(codes)] + [("h1", T, codes[1], [])])
    for _ in range(2):
        found = cleaning.recover_lost_clicks_job(spark, base, str(tmp_path / "store")).collect()
        assert {int(r.request_id[1:]): (r.status, r.link_id) for r in found} == {
            1: ("recovered", "l1"), 2: ("ambiguous", None), 3: ("recovered", "l3"), 4: ("recovered", "l3"), 5: ("recovered", "l3"), 6: ("ambiguous", None),
            7: ("unknown", None), 8: ("unknown", None), 9: ("unknown", None), 10: ("recovered", "l6"), 11: ("unknown", None),
        }
        assert len(found) == 11
        assert sorted(r.link_id for r in read_table(spark, str(tmp_path / "store"), "link_clicks").collect()) == ["l1", "l3", "l3", "l3", "l6"]


def test_copies_for_analysts_count_alike(spark, small_dir, tmp_path):
    runs = [{(r.table_name, r.id): (r.mobile, r.ip) for r in cleaning.pseudonymise_tables_job(spark, small_dir, str(tmp_path / f"{i}"), s).collect()} for i, s in enumerate(["one", "one", "two"])]
    assert runs[0] == runs[1] and not {v for v in runs[0].values() if any(v)} & set(runs[2].values())
    links, clicks, taps = (read_table(spark, small_dir, n).collect() for n in ("links", "link_clicks", "button_clicks"))
    pairs = {(r.mobile_number, runs[0][name, r.id][0]) for name, rows in (("links", links), ("button_clicks", taps)) for r in rows}
    assert len(pairs) == len({a for a, _ in pairs}) == len({b for _, b in pairs}) and (None, None) in pairs
    assert len({r.ip for r in clicks}) == len({v[1] for k, v in runs[0].items() if k[0] == "link_clicks"})
    copy = str(tmp_path / "0")
    assert not {"code", "long_url"} & set(spark.read.parquet(f"{copy}/links.parquet").columns)
    for report in (C.click_summary_job, funnel.button_funnel_summary_job):
        assert sorted(map(str, report(spark, copy).collect())) == sorted(map(str, report(spark, small_dir).collect()))


def campaign(id, button, owner, flow="CTA", url="https://e.x/a", name="n"):
    row = {"id": id, "campaign_name": name, "button_name": button, "flow_type": flow, "created_at": T, "account_id": owner, "l1_cta_url" if flow == "CTA" else "l2_cta_url": url}
    return tuple(row.get(c) for c in schemas.CAMPAIGN_COLUMNS)


def test_reminders(spark, tmp_path):
    campaigns = [campaign("c1", "A", "t1"), campaign("c2", "A", "t2"), campaign("c3", "B", "t2", "QR", "https://e.x/b"), campaign("c4", "C", "t1", url="nowhere"), campaign("c5", "D", None, url=None)]
    taps = [("1", "A", "1"), ("2", "A", "1"), ("3", "A", "2"), ("4", "A", "3"), ("5", "A", ""), ("6", "A", None), ("7", "B", "2"), ("8", "C", "1"), ("9", "D", "1"), ("10", "Z", "1")]
    links = [link("l1", "c1", "2", None, "A"), link("l2", "c2", "3", "reminder", "A"), link("l3", "c3", "1", None, "A")]
    late = T + dt.timedelta(days=3, microseconds=7)
    base = write(
        spark, tmp_path / "in", campaigns=campaigns, links=links, link_clicks=[("k", "l1", T, *[None] * 6)],
        button_clicks=[(i, b, m, late if i == "7" else T, None) for i, b, m in taps],
    )
    found = sorted(followup.send_reminders_job(spark, base, str(tmp_path / "store")).collect())
    assert [(r.button_name, r.mobile_number, r.long_url, r.label, r.created_at, r.account_id) for r in found] == [
        ("A", "1", "https://e.x/a", "reminder", late, "t1"), ("B", "2", "https://e.x/b", "reminder", late, "t2"),
    ]
    assert all(r.short_url == f"https://go.example.net/{r.code}" and len(r.code) == 7 for r in found) and found[0].code != found[1].code
    assert followup.send_reminders_job(spark, base, str(tmp_path / "store")).count() == 0
    assert read_table(spark, str(tmp_path / "store"), "links").count() == 2


def test_results_with_subtotals(spark):
    frame = lambda name, rows: spark.createDataFrame(rows, schemas.TABLES[name])
    campaigns = [campaign("c1", "A", "t1"), campaign("c2", "B", "t1"), campaign("c3", "C", "t1", name="m"), campaign("c4", "D", None, name=None), campaign("c9", "A", "t2")]
    links = [link("l1", "1", "1", None, "A"), link("l2", "2", "1", None, "B"), link("l3", "3", "2", None, "B"), link("l4", "4", None, None, "B"), link("l5", "5", "1", None, None)]
    clicks = [(i, l, T, *[None] * 6) for i, l in (("k1", "l1"), ("k1", "l1"), ("k2", "l1"), ("k3", "l2"), ("k4", "l4"))]
    taps = [("b1", "A", "7", T, None), ("b1", "A", "7", T, None), ("b2", "Z", "7", T, None)]
    tables = [frame("accounts", [("t1", "One", T)]), frame("campaigns", campaigns), frame("links", links), frame("button_clicks", taps), frame("link_clicks", clicks)]
    found = {tuple(r)[:5]: tuple(r)[5:] for r in followup.results_by_account(*tables).collect()}
    assert found == {
        ("button", "t1", "One", "n", "A"): (1, 1, 1, 2, 1), ("button", "t1", "One", "n", "B"): (3, 2, 0, 2, 1), ("button", "t1", "One", "m", "C"): (0, 0, 0, 0, 0),
        ("button", None, None, None, "D"): (0, 0, 0, 0, 0), ("button", None, None, None, "Z"): (0, 0, 1, 0, 0), ("button", None, None, None, None): (1, 1, 0, 0, 0),
        ("campaign", "t1", "One", "n", None): (4, 2, 1, 4, 1), ("campaign", "t1", "One", "m", None): (0, 0, 0, 0, 0), ("campaign", None, None, None, None): (1, 1, 1, 0, 0),
        ("account", "t1", "One", None, None): (4, 2, 1, 4, 1), ("account", None, None, None, None): (1, 1, 1, 0, 0), ("total", None, None, None, None): (5, 2, 2, 4, 1),
    }
    empty = [t.limit(0) for t in tables]
    assert [tuple(r) for r in followup.results_by_account(*empty).collect()] == [("total", None, None, None, None, 0, 0, 0, 0, 0)]
