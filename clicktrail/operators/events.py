"""Event-table building blocks shared by the click and tap reports.

Event logs may hold exact copies of a row (same ``id``), so every count starts from
one row per id.  Deduplication hashes on ``id``, a key with no hot values, so it
spreads evenly however skewed links or buttons are.  Per-link statistics are then
aggregated *before* any join with ``links``: a link that draws a large share of all
clicks becomes one pre-aggregated row instead of a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.functions.times import day_bounds, in_range

#: A link with more clicks than this is busy.
BUSY_CLICKS = 100_000


def one_per_id(events: DataFrame, key: str = "id") -> DataFrame:
    """One row per ``key``; rows sharing it are exact copies.

    Rows are first hash-partitioned on ``key``, which has no hot values, and then
    deduplicated inside each partition.  Deduplicating on mostly unique keys gains
    nothing from a map-side partial aggregate, so this skips it; and ``distinct``
    over whole rows is a hash aggregate, whereas ``dropDuplicates`` on a key with
    string columns falls back to a sort-based aggregate.  Callers project to the
    columns they need (including ``key``) first.
    """
    return events.repartition(key).distinct()


def hash_side(keys: DataFrame) -> DataFrame:
    """``keys``, with about one row per key, as the side of a join with events that is held in memory.

    All clicks of a busy link meet in one task.  A sort-merge join would sort them there, which takes
    memory for every one of them; a hash join lets them pass one by one.
    """
    return keys.hint("shuffle_hash")


def join_links(clicks: DataFrame, links: DataFrame, how: str = "inner") -> DataFrame:
    """Join clicks with ``links`` on ``link_id``, without gathering the clicks of a busy link in one task.

    A later shuffle would hold all that such a task has in memory.  Busy links are few, at most one for
    every ``BUSY_CLICKS`` clicks, so they are sent to their clicks; the others meet in a hash join.
    """
    busy = clicks.groupBy("link_id").count().where(F.col("count") > BUSY_CLICKS).select("link_id")
    busy = F.broadcast(busy)
    of_busy = clicks.join(F.broadcast(links.join(busy, "link_id", "left_semi")), "link_id", how)
    return of_busy.unionByName(clicks.join(busy, "link_id", "left_anti").join(hash_side(links), "link_id", how))


def restrict_to_range(events: DataFrame, time_column: str, start=None, end=None) -> DataFrame:
    """Events whose ``time_column`` lies in the closed day range.

    When the table is stored partitioned by UTC ``day``, the same bounds are also
    applied to that column, which Spark cannot infer from the timestamp predicate,
    so that whole day folders outside the range are never listed or read.
    """
    cond = in_range(time_column, start, end)
    if cond is None:
        return events
    events = events.where(cond)
    if "day" in events.columns:
        lo, hi = day_bounds(start, end)
        if lo is not None:
            events = events.where(F.col("day") >= F.lit(lo.date()))
        if hi is not None:
            events = events.where(F.col("day") <= F.lit(hi.date()))
    return events


def clicks_in_range(clicks: DataFrame, start=None, end=None, columns: list[str] | None = None) -> DataFrame:
    """Distinct clicks, restricted to a closed day range and to ``columns``.

    The range filter is applied before deduplication so that it reaches the Parquet
    scan as a pushed filter.
    """
    clicks = restrict_to_range(clicks, "clicked_at", start, end)
    if columns is not None:
        clicks = clicks.select(*dict.fromkeys(["id", *columns]))
    return one_per_id(clicks)


def taps_in_range(taps: DataFrame, start=None, end=None, columns: list[str] | None = None) -> DataFrame:
    """Distinct button taps in a closed day range."""
    taps = restrict_to_range(taps, "clicked_at", start, end)
    if columns is not None:
        taps = taps.select(*dict.fromkeys(["id", *columns]))
    return one_per_id(taps)


def link_click_stats(clicks: DataFrame, with_first: bool = False) -> DataFrame:
    """Per ``link_id``: clicks, distinct non-null IPs and the latest click.

    Input must already be one row per click.  ``count(distinct ip)`` is the only
    distinct aggregate, so Spark plans it without an ``Expand``; its first phase
    groups by (link_id, ip) map-side, which collapses a hot link's repeated bot IPs
    before the shuffle.
    """
    aggs = [
        F.count(F.lit(1)).alias("total_clicks"),
        F.count_distinct("ip").alias("unique_clicks"),
        F.max("clicked_at").alias("last_clicked_at"),
    ]
    if with_first:
        aggs.append(F.min("clicked_at").alias("first_clicked_at"))
    return clicks.groupBy("link_id").agg(*aggs)


def link_click_times(clicks: DataFrame) -> DataFrame:
    """Per ``link_id``: click count, first and latest click (no distinct aggregate)."""
    return clicks.groupBy("link_id").agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min("clicked_at").alias("first_click"),
        F.max("clicked_at").alias("last_click"),
    )
