"""Peers of live campaigns against a plain search, and rebuilt marts against those of the tables they stand for."""

import datetime as dt
import os
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import figures, history, marts, peers, updates
from crowdlens.plans.staging import stage_campaigns, staged_columns
from tests import compare as C


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def half_up(value, unit):
    return float(int(value * unit + Fraction(1, 2))) / unit


def plain_peers(live, finished, k):
    near = [f for f in finished if live["goal_usd"] is not None and f["main_category"] == live["main_category"] is not None and f["goal_usd"] is not None]
    cents = lambda r: round(r["goal_usd"] * 100)
    near = sorted(near, key=lambda f: (abs(cents(f) - cents(live)), f["campaign_id"]))[:k]
    won, goals = sum(f["is_successful"] for f in near), [f["goal_usd"] for f in near]
    pledged = [round(f["pledged_usd"] * 100) for f in near if f["pledged_usd"] is not None]
    return (
        live["campaign_id"], live["goal_usd"], len(near), won, half_up(Fraction(100 * won, len(near)), 100) if near else None,
        half_up(Fraction(sum(pledged), len(pledged)), 1) / 100 if pledged else None, min(goals, default=None), max(goals, default=None),
    )


@pytest.mark.parametrize("k", [1, 3, 100])
def test_peers_equal_a_plain_search(spark, folder, k):
    raw = jobs.raw_rows(spark, folder)
    live = raw.filter("id is not null and state = 2").select(*staged_columns()).collect()
    finished = stage_campaigns(raw).collect()
    got = {tuple(r) for r in peers.live_peer_benchmark(raw, stage_campaigns(raw), k).collect()}
    assert live and got == {plain_peers(r, finished, k) for r in live}


def test_peers_among_many_equal_and_near_goals(spark, folder):
    """Goals made up for the test: two categories, many goals alike, more campaigns than one block holds."""
    raw = jobs.raw_rows(spark, folder).filter("id is not null").limit(1)
    n = F.col("n")
    made = {
        "id": (n * 7919) % 6007, "state": F.when(n % 10 == 0, 2).otherwise(n % 2), "fx_rate": F.lit(1.0), "usd_pledged": n * 1.25,
        "goal": F.when(n % 3 == 0, 5000.0).otherwise(F.floor(F.pow(F.lit(1.002), n)) + (n % 4) / 4),
        "category": F.when(n % 5 == 0, "art/x").otherwise("games/y"),
    }
    kinds = {f.name: f.dataType for f in raw.schema.fields}
    rows = raw.crossJoin(spark.range(6000).withColumnRenamed("id", "n")).withColumns({c: v.cast(kinds[c]) for c, v in made.items()}).drop("n")
    finished = stage_campaigns(rows).collect()
    live = rows.filter("state = 2").select(*staged_columns()).collect()
    got = {tuple(r) for r in peers.live_peer_benchmark(rows, stage_campaigns(rows), 4).collect()}
    assert len(live) == 600 and got == {plain_peers(r, finished, 4) for r in live}


def test_rebuilt_marts_equal_those_of_the_tables(spark, folder):
    raw, feed = jobs.raw_rows(spark, folder), jobs.updates(spark, folder)
    first, middle, end = dt.date(2023, 7, 1), dt.date(2023, 9, 1), dt.date(2030, 1, 1)
    versions = history.apply_feed(history.first_history(raw), feed)
    got = figures.mart_backfill(versions, [first, middle, end])
    columns = ["mart_name", "group_1", "group_2", "column_name", "value", "text_value"]
    until = F.col("scraped_at") <= F.lit(dt.datetime(2023, 9, 1, tzinfo=dt.timezone.utc))
    tables = {first: raw, middle: updates.update_merge(raw, feed.filter(until)), end: updates.update_merge(raw, feed)}
    rows = C.spark_rows(got, ["as_of", *columns])
    for day, table in tables.items():
        plain = figures.figures(marts.build_marts_one_pass(stage_campaigns(table))).toDF(*columns)
        want = C.spark_rows(plain.withColumn("as_of", F.lit(day)), ["as_of", *columns])
        assert want and {r: n for r, n in rows.items() if r[0] == day} == want
