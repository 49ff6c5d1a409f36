"""Run a statement in DuckDB over the stored tables and compare rows with Spark's."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
from pathlib import Path

import duckdb

from clicktrail.plans.clicks import NO_BUTTON_LABEL
from clicktrail.sources.tables import read_table

TABLES = [
    "accounts",
    "campaigns",
    "links",
    "link_clicks",
    "button_clicks",
    "redirect_hits",
    "link_requests",
    "campaign_requests",
    "tap_requests",
    "media_files",
]

PLANS = Path(__file__).resolve().parent.parent / "clicktrail" / "plans"


def sql_of(name: str) -> str:
    return (PLANS / f"{name}.sql").read_text()


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, decimal.Decimal):
        return float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def duckdb_rows(sql: str, base_dir: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = Path(base_dir) / f"{t}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rows = con.sql(sql).fetchall()
    return [tuple(_norm(v) for v in r) for r in rows]


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    got = collections.Counter(spark_rows(spark_df))
    want = collections.Counter(duckdb_rows(sql, base_dir))
    missing = want - got
    extra = got - want
    assert not missing and not extra, f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"


def plain_click_summary(spark, base_dir: str, account_id: str | None = None) -> set[tuple]:
    """The button click summary by reading the stored rows one after another, for one tenant or all."""
    owned = lambda r: account_id is None or r["account_id"] == account_id
    links, clicks = (list(filter(owned, read_table(spark, base_dir, n).collect())) for n in ("links", "link_clicks"))
    times, buttons = {link["id"]: [] for link in links}, collections.defaultdict(list)
    for click in {c["id"]: c for c in clicks}.values():
        times.get(click["link_id"], []).append(click["clicked_at"])
    for link in links:
        name = link["campaign_button_name"]
        buttons[NO_BUTTON_LABEL if name is None else name].append(link)
    rows = set()
    for name, own in buttons.items():
        moments = [t for link in own for t in times[link["id"]]]
        mobiles = {link["mobile_number"] for link in own} - {None}
        rows.add((name, len(own), len(moments), len(mobiles), max(moments, default=None)))
    return rows
