"""Streams against their batch jobs, approximate counts, and maintenance properties."""

import collections
import datetime as dt
import tempfile

from pyspark.sql import functions as F

from clicktrail import schemas
from clicktrail.plans import clicks as C
from clicktrail.plans import funnel as U
from clicktrail.plans import ingest as I
from clicktrail.plans import maintenance as M
from clicktrail.sources.tables import read_table, read_tables, stream_table
from clicktrail.streaming import loggers, summaries


def rows(df, *cols):
    return collections.Counter(tuple(r[c] for c in cols) for r in df.collect())


def split_with_repeats(spark, base_dir, name, key):
    """A table folder of two files: the first half, then the second half plus 50 rows of the first."""
    table = read_table(spark, base_dir, name)
    first = table.where(F.xxhash64(key) % 2 == 0)
    second = table.where(F.xxhash64(key) % 2 != 0).unionByName(first.orderBy(key).limit(50))
    folder = tempfile.mkdtemp(prefix="stream-src-")
    first.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")
    second.coalesce(1).write.mode("append").parquet(f"{folder}/{name}.parquet")
    return folder


def test_click_logger_equals_batch_and_survives_restart(spark, small_dir):
    source = split_with_repeats(spark, small_dir, "redirect_hits", "request_id")
    store = tempfile.mkdtemp(prefix="store-")
    links = read_table(spark, small_dir, "links")
    for _ in range(2):
        loggers.start_click_logger(stream_table(spark, source, "redirect_hits"), lambda: links, store).awaitTermination()
    streamed = spark.read.parquet(f"{store}/link_clicks.parquet")
    batch, _ = I.log_link_clicks(read_table(spark, small_dir, "redirect_hits"), links)
    cols = ["request_id", "id", "link_id", "clicked_at", "ip", "user_agent", "country", "city", "account_id"]
    assert rows(streamed, *cols) == rows(batch, *cols)
    assert streamed.count() == streamed.select("request_id").distinct().count()


def test_live_click_summary_equals_batch(spark, small_dir):
    source = split_with_repeats(spark, small_dir, "link_clicks", "id")
    store = tempfile.mkdtemp(prefix="store-")
    links = read_table(spark, small_dir, "links")
    summaries.start_click_summary(stream_table(spark, source, "link_clicks"), lambda: links, store).awaitTermination()
    live = summaries.latest_version(spark, f"{store}/summary")
    batch = C.click_summary(links, read_table(spark, small_dir, "link_clicks"))
    cols = ["campaign_button_name", "total_links", "total_clicks", "unique_mobiles", "last_click"]
    assert rows(live, *cols) == rows(batch, *cols)


def test_live_funnel_equals_batch(spark, small_dir):
    taps_src = split_with_repeats(spark, small_dir, "button_clicks", "id")
    clicks_src = split_with_repeats(spark, small_dir, "link_clicks", "id")
    store = tempfile.mkdtemp(prefix="store-")
    links = read_table(spark, small_dir, "links")
    summaries.start_button_funnel(
        stream_table(spark, taps_src, "button_clicks"), stream_table(spark, clicks_src, "link_clicks"), lambda: links, store
    ).awaitTermination()
    live = summaries.latest_version(spark, f"{store}/funnel")
    taps, clicks = read_tables(spark, small_dir, "button_clicks", "link_clicks")
    batch = U.button_funnel_summary(taps, links, clicks)
    assert rows(live, *U.FUNNEL_COLUMNS) == rows(batch, *U.FUNNEL_COLUMNS)


def within(estimate, exact):
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approximate_counts_within_bounds(spark, mid_dir):
    links, clicks, taps = read_table(spark, mid_dir, "links"), read_table(spark, mid_dir, "link_clicks"), read_table(
        spark, mid_dir, "button_clicks"
    )
    exact = {r.campaign_button_name: r for r in C.click_summary(links, clicks).collect()}
    approx = {r.campaign_button_name: r for r in C.approx_click_summary(links, clicks).collect()}
    assert exact.keys() == approx.keys()
    for key, row in exact.items():
        assert within(approx[key].unique_mobiles_est, row.unique_mobiles)
        assert approx[key].total_clicks == row.total_clicks
    exact_f = {r.button_name: r for r in U.button_funnel_summary(taps, links, clicks).collect()}
    approx_f = {r.button_name: r for r in U.approx_button_funnel_summary(taps, links, clicks).collect()}
    assert exact_f.keys() == approx_f.keys()
    for key, row in exact_f.items():
        assert within(approx_f[key].unique_button_clickers_est, row.unique_button_clickers)
        assert within(approx_f[key].unique_url_clickers_est, row.unique_url_clickers)
        assert approx_f[key].clicked_button_not_url == row.clicked_button_not_url


def test_migration_then_nothing_left(spark, odd_dir):
    tables = {n: read_table(spark, odd_dir, n) for n in ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]}
    when = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)
    first = M.migrate_tenants(*[tables[n] for n in ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]], when)
    assert first["changes"].count() > 0
    for name in ["campaigns", "links", "button_clicks"]:
        assert first[name].where(F.col("account_id").isNull()).count() == 0
        assert first[name].count() == tables[name].count()
    second = M.migrate_tenants(*[first[n] for n in ["accounts", "campaigns", "links", "button_clicks", "link_clicks"]], when)
    assert second["changes"].count() == 0


def test_seed_default_account_only_when_absent(spark):
    when = dt.datetime(2026, 1, 1)
    accounts = spark.createDataFrame([("a1", "Default", when)], schemas.ACCOUNTS)
    seeded = M.seed_default_account(accounts, when)
    assert sorted(r.account_name for r in seeded.collect()) == ["Default", "default"]
    assert M.seed_default_account(seeded, when).count() == 2


def test_conform_is_idempotent_and_matches_by_name(spark, small_dir):
    campaigns = read_table(spark, small_dir, "campaigns")
    old = campaigns.drop("l1_cta_name", "account_id")
    old = old.select(*reversed(old.columns))
    once = M.conform_campaigns(old, campaigns)
    twice = M.conform_campaigns(once)
    assert once.columns == schemas.CAMPAIGN_COLUMNS
    assert rows(once, *schemas.CAMPAIGN_COLUMNS) == rows(twice, *schemas.CAMPAIGN_COLUMNS)
    assert once.where(F.col("l1_cta_name").isNull()).count() >= campaigns.count()


def test_delete_cascades_to_clicks_only(spark, small_dir):
    links, clicks = read_tables(spark, small_dir, "links", "link_clicks")
    doomed = links.where(F.col("label") == "batch-a").select("id").unionByName(spark.createDataFrame([("nope",)], "id string"))
    kept_links, kept_clicks, removed = M.delete_links(doomed, links, clicks)
    removed_links = removed.where(F.col("table_name") == "links").count()
    assert kept_links.count() == links.count() - removed_links
    assert kept_clicks.join(doomed.withColumnRenamed("id", "link_id"), "link_id", "left_semi").count() == 0
    assert removed.where(F.col("id") == "nope").count() == 0


def test_constraint_report_finds_repeated_ids_and_orphans(spark, small_dir):
    tables = {n: read_table(spark, small_dir, n) for n in ["accounts", "campaigns", "links", "link_clicks", "button_clicks"]}
    report = M.check_constraints(tables)
    repeated = tables["link_clicks"].groupBy("id").count().where("count > 1").count()
    assert report.where((F.col("table_name") == "link_clicks") & (F.col("rule") == "primary_key")).count() == repeated
    assert report.count() == report.distinct().count()


def test_hits_before_their_link_are_replayed(spark, small_dir):
    hits = read_table(spark, small_dir, "redirect_hits")
    links = read_table(spark, small_dir, "links")
    early = links.where(F.xxhash64("id") % 3 != 0)
    store = tempfile.mkdtemp(prefix="store-")
    loggers.start_click_logger(stream_table(spark, small_dir, "redirect_hits"), lambda: early, store).awaitTermination()
    first = spark.read.parquet(f"{store}/link_clicks.parquet").count()
    replayed = loggers.replay_rejected_hits(spark, store, links).count()
    again = loggers.replay_rejected_hits(spark, store, links).count()
    batch, _ = I.log_link_clicks(hits, links)
    assert replayed > 0 and again == 0
    assert first + replayed == batch.count() == spark.read.parquet(f"{store}/link_clicks.parquet").count()


def test_live_summaries_resume_after_restart(spark, small_dir):
    clicks = read_table(spark, small_dir, "link_clicks")
    taps = read_table(spark, small_dir, "button_clicks")
    links = read_table(spark, small_dir, "links")
    source = tempfile.mkdtemp(prefix="stream-src-")
    store = tempfile.mkdtemp(prefix="store-")
    first_clicks = clicks.where(F.xxhash64("id") % 2 == 0)
    first_taps = taps.where(F.xxhash64("id") % 2 == 0)
    first_clicks.coalesce(1).write.parquet(f"{source}/link_clicks.parquet")
    first_taps.coalesce(1).write.parquet(f"{source}/button_clicks.parquet")

    def run():
        summaries.start_click_summary(stream_table(spark, source, "link_clicks"), lambda: links, f"{store}/s").awaitTermination()
        summaries.start_button_funnel(
            stream_table(spark, source, "button_clicks"), stream_table(spark, source, "link_clicks"), lambda: links, f"{store}/f"
        ).awaitTermination()

    run()
    # The rest arrives after a restart, together with repeats of rows already counted.
    clicks.where(F.xxhash64("id") % 2 != 0).unionByName(first_clicks.limit(40)).coalesce(1).write.mode("append").parquet(
        f"{source}/link_clicks.parquet"
    )
    taps.where(F.xxhash64("id") % 2 != 0).unionByName(first_taps.limit(40)).coalesce(1).write.mode("append").parquet(
        f"{source}/button_clicks.parquet"
    )
    run()
    summary_cols = ["campaign_button_name", "total_links", "total_clicks", "unique_mobiles", "last_click"]
    assert rows(summaries.latest_version(spark, f"{store}/s/summary"), *summary_cols) == rows(
        C.click_summary(links, clicks), *summary_cols
    )
    assert rows(summaries.latest_version(spark, f"{store}/f/funnel"), *U.FUNNEL_COLUMNS) == rows(
        U.button_funnel_summary(taps, links, clicks), *U.FUNNEL_COLUMNS
    )


def test_tap_logger_equals_batch_and_survives_restart(spark, small_dir):
    source = split_with_repeats(spark, small_dir, "tap_requests", "request_id")
    store = tempfile.mkdtemp(prefix="store-")
    campaigns = read_table(spark, small_dir, "campaigns")
    for _ in range(2):
        loggers.start_tap_logger(stream_table(spark, source, "tap_requests"), lambda: campaigns, store).awaitTermination()
    streamed = spark.read.parquet(f"{store}/button_clicks.parquet")
    batch, rejected = I.log_button_taps(read_table(spark, small_dir, "tap_requests"), campaigns)
    cols = ["request_id", "id", "button_name", "mobile_number", "clicked_at", "account_id"]
    assert rows(streamed, *cols) == rows(batch, *cols)
    stored_rejects = spark.read.parquet(f"{store}/tap_requests_rejected")
    assert rows(stored_rejects, "request_id", "reason") == rows(rejected, "request_id", "reason")
