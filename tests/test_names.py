"""Tables read by name: whole versions, months that keep their files, and reloads when shard files change."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import marts, refresh, updates
from crowdlens.sources import names as N
from tests import compare as C


def test_a_new_session_reads_all_eight_names(spark, sf001, scratch):
    lay = refresh.Layout(scratch)
    report = refresh.published_refresh(spark, jobs.shard_paths(sf001), lay).collect()
    assert len(report) == 8 and sum(r["checks_run"] for r in report) == 16
    later = N.Names(spark.newSession(), lay.names)
    raw = later.read("raw", "raw_campaigns")
    staged = later.read("analytics", "staging_campaigns")
    want = jobs.staged(spark, sf001)
    assert C.spark_rows(staged, want.columns) == C.spark_rows(want, want.columns)
    counts = {r["table_name"]: r["row_count"] for r in report}
    assert (raw.count(), staged.count()) == (counts["raw_campaigns"], counts["staging_campaigns"])
    for name, build in marts.MART_BUILDERS.items():
        mart, want_mart = later.read("analytics", name), build(want)
        assert C.spark_rows(mart, want_mart.columns) == C.spark_rows(want_mart, want_mart.columns)
        assert mart.count() == counts[name]
    assert refresh.published_refresh(spark, jobs.shard_paths(sf001), lay).collect() == report


def test_a_stopped_run_leaves_the_last_version(spark, scratch, monkeypatch):
    names = N.Names(spark, scratch)
    with pytest.raises(LookupError):
        names.read("a", "t")
    assert names.publish_table("a", "t", spark.range(3)).count() == 3

    def stop(*args):
        raise KeyboardInterrupt

    monkeypatch.setattr(N, "write_text", stop)
    with pytest.raises(KeyboardInterrupt):
        names.publish_table("a", "t", spark.range(9))
    assert names.read("a", "t").count() == 3
    monkeypatch.undo()
    assert len(names.superseded("a", "t")) == 1
    assert names.publish_table("a", "t", spark.range(5)).count() == 5


def test_untouched_months_keep_their_files(spark, sf001, scratch):
    lay = refresh.Layout(scratch)
    refresh.load_shards(spark, jobs.shard_paths(sf001), lay)
    feed = jobs.updates(spark, sf001)
    few = feed.filter(F.col("row_position") < 2)
    refresh.merged_campaigns(spark, feed.limit(0), lay)
    names = N.Names(spark, lay.names)
    before = set(names.entry(*refresh.MERGED)["folders"])
    merged = refresh.merged_campaigns(spark, few, lay)
    after = set(names.entry(*refresh.MERGED)["folders"])
    assert 0 < len(after - before) <= 4 and len(before & after) >= len(before) - 4
    want = updates.update_merge(refresh.read_raw_table(spark, lay.raw), few)
    assert C.spark_rows(merged, want.columns) == C.spark_rows(want, want.columns)
    refresh.merged_campaigns(spark, few, lay)
    assert set(names.entry(*refresh.MERGED)["folders"]) == after


def test_a_shard_replaced_by_an_older_file_is_loaded(spark, sf001, scratch):
    for path in jobs.shard_paths(sf001):
        shutil.copyfile(path, f"{scratch}/{os.path.basename(path)}")  # without a source's write protection
    rows = jobs.raw_rows(spark, scratch).count()
    fewer = spark.read.parquet(jobs.shard_paths(sf001)[0]).limit(100)
    fewer.coalesce(1).write.parquet(f"{scratch}/new")
    part = next(f for f in os.listdir(f"{scratch}/new") if f.endswith(".parquet"))
    shutil.copy(f"{scratch}/new/{part}", jobs.shard_paths(scratch)[0])
    os.utime(jobs.shard_paths(scratch)[0], (1, 1))
    assert jobs.raw_rows(spark, scratch).count() < rows
