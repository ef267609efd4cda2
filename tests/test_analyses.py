"""History, changed figures, outliers and mart order, against plain versions of themselves."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import factors, figures, history, marts, updates
from crowdlens.plans.staging import stage_campaigns
from tests import compare as C

UTC = dt.timezone.utc


def test_history_ends_with_the_merged_table_whatever_the_order_of_feeds(spark, sf001):
    raw, feed = jobs.raw_rows(spark, sf001), jobs.updates(spark, sf001)
    first = history.first_history(raw)
    at_once = history.apply_feed(first, feed).checkpoint()
    late = feed.filter(F.col("row_position") % 3 == 0)
    in_turn = history.apply_feed(history.apply_feed(first, feed.filter(F.col("row_position") % 3 > 0)).checkpoint(), late).checkpoint()
    want = C.spark_rows(at_once, at_once.columns)
    assert C.spark_rows(in_turn, at_once.columns) == want
    again = history.apply_feed(in_turn, late)
    assert C.spark_rows(again, at_once.columns) == want
    columns = ["id", *history.VALUES]
    merged = updates.update_merge(raw, feed).filter("id is not null")
    assert C.spark_rows(at_once.filter("valid_to is null"), columns) == C.spark_rows(merged, columns)
    assert C.spark_rows(history.as_of(at_once, updates.SHARD_SNAPSHOT_TIME), columns) == C.spark_rows(raw.filter("id is not null"), columns)


def test_a_late_scrape_splits_a_version(spark):
    values = ", ".join(f"cast(null as string) {c}" for c in history.VALUES if c not in ("state", "launched_at"))
    times = [dt.datetime(2023, 8, day, tzinfo=UTC) for day in (1, 3, 5)]
    seen = lambda at, state: spark.range(1).select("id", F.lit(at).cast("timestamp").alias("scraped_at"), F.lit(state).cast("long").alias("state"), F.lit(0).cast("long").alias("launched_at"), F.expr(f"inline(array(struct({values})))"))
    table = history.first_history(seen(times[0], 2), times[0])
    for at, state in ((times[2], 2), (times[1], 4)):
        table = history.apply_feed(table, seen(at, state))
    rows = [(r["state"], r["valid_from"].astimezone(UTC), r["valid_to"] and r["valid_to"].astimezone(UTC)) for r in table.orderBy("valid_from").collect()]
    assert rows == [(2, times[0], times[1]), (4, times[1], times[2]), (2, times[2], None)]


def by_key(built):
    """Every figure of some marts, by mart, key and column."""
    out = {}
    for name, mart in built.items():
        for r in mart.collect():
            key = tuple(None if r[k] is None else str(r[k]) for k in figures.MART_KEYS[name])
            for column in set(mart.columns) - set(figures.MART_KEYS[name]) - figures.DESCRIPTIONS:
                out[name, key[0], key[1] if len(key) > 1 else None, column] = r[column]
    return out


def test_the_change_report_lists_every_changed_figure(spark, sf001):
    raw = jobs.raw_rows(spark, sf001)
    merged = updates.update_merge(raw, jobs.updates(spark, sf001))
    old, new = (by_key(marts.build_marts_one_pass(stage_campaigns(rows))) for rows in (raw, merged))
    want = {k: (old.get(k), new.get(k)) for k in {*old, *new} if old.get(k) != new.get(k)}
    got = {}
    for r in jobs.refresh_change_report(spark, sf001).collect():
        text = r["column_name"] == "top_category"
        got[tuple(r[:4])] = (r["old_text"], r["new_text"]) if text else (r["old_value"], r["new_value"])
    assert want and got == want
    assert figures.refresh_change_report(raw, updates.update_merge(raw, jobs.updates(spark, sf001).limit(0)), stage_campaigns).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_outlier_shifts_equal_means_computed_anew(spark, data_root, folder):
    staged = jobs.staged(spark, os.path.join(data_root, folder))
    flagged = F.coalesce((F.col("goal_local") == 0) | (F.col("goal_local") >= 1e8) | (F.col("fx_rate") == 0), F.lit(False))
    published = by_key(marts.build_marts(staged))
    build = {**marts.MART_BUILDERS, "mart_campaign_summary": lambda rows: marts.mart_campaign_summary(rows, 1)}
    without, outliers = (by_key({name: mart(rows) for name, mart in build.items()}) for rows in (staged.filter(~flagged), staged.filter(flagged)))
    want = {}
    for key, value in published.items():
        if "avg_" in key[3] and key[3].endswith("_usd"):
            cohort = next((c for c in ("staff_pick", "non_pick") if key[3].startswith(c)), None)
            n = outliers.get((*key[:3], f"{cohort}_campaigns" if cohort else "total_campaigns")) or 0
            want[key] = (n, value, without.get(key))
    got = {tuple(r[:4]): tuple(r[4:7]) for r in jobs.goal_outlier_audit(spark, os.path.join(data_root, folder)).collect()}
    assert got == want and any(n for n, _, _ in want.values())


def test_progress_boundaries_belong_to_the_later_quarter(spark):
    at = lambda seconds: dt.datetime.fromtimestamp(seconds, UTC)
    live = [(1, 2, 100.0, 24.99, 0), (2, 2, 100.0, 25.0, 100), (3, 2, 100.0, 100.0, 399), (4, 2, 100.0, 10.0, 400), (5, 2, 0.0, 1.0, 5), (6, 2, float("nan"), 1.0, 5), (7, 2, 100.0, 75.0, 300)]
    rows = [(i, state, goal, pledged, 0, 400, at(t)) for i, state, goal, pledged, t in live] + [(i, i % 2, 1.0, 1.0, 0, 400, at(900)) for i in range(1, 7)]
    feed = spark.createDataFrame(rows, "id long, state long, goal double, pledged double, launched_at long, deadline long, scraped_at timestamp")
    got = factors.success_by_progress(feed.limit(0), feed)
    assert sorted(map(tuple, got.collect())) == [(1, 1, 1, 1, 100.0), (2, 2, 1, 0, 0.0), (4, 5, 1, 1, 100.0)]


def test_marts_come_in_their_order(spark, sf001):
    last = lambda v: (v is None, v or "")
    down = lambda v: (v is None, -(v or 0))
    order = {
        "mart_success_by_category": lambda r: (-r["total_campaigns"], last(r["main_category"]), last(r["sub_category"])),
        "mart_duration_analysis": lambda r: r["duration_bucket"],
        "mart_goal_size_analysis": lambda r: r["goal_bucket"],
        "mart_monthly_trends": lambda r: (r["launch_year"], r["launch_month"]),
        "mart_staff_pick_impact": lambda r: (down(r["success_rate_lift_pct"]), last(r["main_category"])),
    }
    for name, key in order.items():
        rows = getattr(jobs, name)(spark, sf001).collect()
        assert len(rows) > 1 and rows == sorted(rows, key=key), name
