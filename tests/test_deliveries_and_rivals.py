"""Shards delivered anew, column names that differ in case, rivals at launch and words of pitches, against plain versions."""

import datetime as dt
import os
from collections import Counter, defaultdict

import pytest
import regex
from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import factors, ingest, refresh, updates
from crowdlens.sources.shards import shard_union
from tests import compare as C


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return os.path.join(data_root, request.param)


def test_a_delivery_keeps_only_later_scrapes(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    shards, feed, lay = jobs.shard_paths(small), jobs.updates(spark, small), refresh.Layout(scratch)
    at = jobs.REDELIVERED_AT
    refresh.deliver_shards(spark, shards[:1], updates.SHARD_SNAPSHOT_TIME, feed, lay)
    got = refresh.deliver_shards(spark, shards, at, feed, lay)
    raw = ingest.conform_raw(ingest.ingest_shards(spark, shards, f"{scratch}/plain").lake)
    want = C.spark_rows(updates.update_merge(raw, feed.filter(F.col("scraped_at") > F.lit(at))), got.columns)
    assert C.spark_rows(got, got.columns) == want
    again = refresh.deliver_shards(spark, shards, at + dt.timedelta(days=90), feed, lay)
    assert C.spark_rows(again, got.columns) == want


def test_names_that_differ_in_case_are_two_columns(spark, scratch):
    spark.range(2).coalesce(1).select("id", F.lit(1.5).alias("ratio")).write.parquet(f"{scratch}/a")
    spark.range(1).select("id", F.lit("x").alias("Ratio")).write.parquet(f"{scratch}/b")
    paths = [f"{scratch}/a", f"{scratch}/b"]
    rows = shard_union(spark, paths).drop("source_file")
    assert rows.columns == ["id", "ratio", "Ratio", "shard_ordinal", "row_position"]
    assert set(map(tuple, rows.collect())) == {(0, 1.5, None, 0, 0), (0, None, "x", 1, 0), (1, 1.5, None, 0, 1)}
    assert ingest.ingest_shards(spark, paths, f"{scratch}/lake").lake.filter("ratio = 1.5").count() == 2


def test_rivals_equal_a_plain_count(spark, folder):
    raw = jobs.raw_rows(spark, folder)
    rows = [r for r in raw.filter("id is not null").withColumn("main", factors.main_category(F.col("category"))).collect() if r["main"] is not None]
    runs = lambda r: None not in (r["launched_at"], r["deadline"]) and r["deadline"] > r["launched_at"]
    rivals = defaultdict(list)
    for r in rows:
        if r["state"] in (0, 1) and r["launched_at"] is not None:
            n = sum(o is not r and o["main"] == r["main"] and runs(o) and o["launched_at"] <= r["launched_at"] < o["deadline"] for o in rows)
            rivals[r["main"]].append((n, r["state"]))
    want = defaultdict(list)
    for main, found in rivals.items():
        for n, won in found:
            want[main, 1 + 4 * sum(m < n for m, _ in found) // len(found)].append((n, won))
    want = {k: (min(v)[0], max(v)[0], len(v), sum(w for _, w in v)) for k, v in want.items()}
    got = {(r[0], r[1]): tuple(r)[2:6] for r in factors.competition_at_launch(raw).collect()}
    assert got == want


def test_pitch_words_equal_a_plain_count(spark, folder):
    staged = jobs.staged(spark, folder)
    rows = staged.collect()
    total, won = Counter(r["main_category"] for r in rows), Counter(r["main_category"] for r in rows if r["is_successful"])
    want = defaultdict(lambda: [0, 0, 0.0])
    for r in rows:
        text = f"{r['campaign_name'] or ''}\n{r['campaign_blurb'] or ''}"
        for word in {w.lower() for w in regex.findall(r"[\p{L}\p{M}\p{Nd}]+", text) if regex.search(r"[\p{L}\p{Nd}]", w)}:
            entry = want[word]
            entry[0] += 1
            entry[1] += r["is_successful"]
            entry[2] += won[r["main_category"]] / total[r["main_category"]]
    got = {r["word"]: (r["campaigns"], r["successful_campaigns"], r["expected_successes"]) for r in factors.pitch_word_success(staged, 2).collect()}
    assert got == {w: (n, k, pytest.approx(e)) for w, (n, k, e) in want.items() if n >= 2}
