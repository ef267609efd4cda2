"""Refreshes over several days, unfinished tables and many shards."""

import os
import shutil

from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.plans import audits, ingest, refresh, updates
from crowdlens.sources import tables
from crowdlens.sources.names import Names
from tests import compare as C


def _layout(spark, sf001, scratch):
    lay = refresh.Layout(f"{scratch}/campaigns")
    ingest.ingest_shards(spark, jobs.shard_paths(sf001), lay.lake)
    ingest.load_raw_table(spark, lay.lake, lay.raw)
    return lay


def _current(spark, lay):
    return Names(spark, lay.names).read(*refresh.MERGED)


def test_two_feeds_in_turn_equal_both_at_once(spark, sf001, scratch):
    lay = _layout(spark, sf001, scratch)
    feed = jobs.updates(spark, sf001)
    middle = feed.count() // 2
    refresh.incremental_refresh(spark, feed.filter(F.col("row_position") < middle), lay)
    refresh.incremental_refresh(spark, feed.filter(F.col("row_position") >= middle), lay)
    at_once = updates.update_merge(tables.read_raw_table(spark, lay.raw), feed)
    cols = at_once.columns
    want = C.spark_rows(at_once, cols)
    assert C.spark_rows(_current(spark, lay), cols) == want
    refresh.incremental_refresh(spark, feed, lay)
    assert C.spark_rows(_current(spark, lay), cols) == want


def test_earlier_feeds_stay_merged_when_the_raw_table_is_loaded_anew(spark, sf001, scratch):
    for path in jobs.shard_paths(sf001):
        shutil.copy(path, scratch)
    lay = jobs.layout(spark, scratch)
    feed = jobs.updates(spark, sf001)
    first = F.col("row_position") < feed.count() // 2
    feed.filter(first).drop("row_position").write.parquet(jobs.updates_path(scratch))
    jobs.incremental_refresh(spark, scratch)
    feed.filter(~first).drop("row_position").write.mode("overwrite").parquet(jobs.updates_path(scratch))
    jobs.update_merge(spark, scratch)
    jobs.incremental_refresh(spark, scratch)
    at_once = updates.update_merge(tables.read_raw_table(spark, lay.raw), feed)
    assert C.spark_rows(_current(spark, lay), at_once.columns) == C.spark_rows(at_once, at_once.columns)


def test_report_mode_builds_the_marts_though_checks_fail(spark, sf001, scratch):
    report = refresh.validated_refresh(spark, jobs.shard_paths(sf001), refresh.Layout(scratch), mode="report")
    assert report.count() == 16
    assert sorted(os.listdir(f"{scratch}/marts")) == sorted(refresh.MART_BUILDERS)


def test_an_unfinished_table_is_not_a_table(spark, scratch):
    os.makedirs(f"{scratch}/raw/_temporary")
    assert refresh.completed_at(spark, f"{scratch}/raw") == 0
    spark.range(3).write.parquet(f"{scratch}/done")
    assert refresh.completed_at(spark, f"{scratch}/done") > 0


def test_audit_counts_more_than_64_shards(spark):
    rows = spark.range(65).select(
        F.lit(7).cast("long").alias("id"), F.lit(1).cast("long").alias("state"), F.col("id").cast("int").alias("shard_ordinal"),
        F.lit("f").alias("source_file"), F.lit(0).cast("long").alias("row_position"),
    )
    got = audits.duplicate_id_audit(rows).first()
    assert (got["copies"], got["shards"], got["distinct_versions"]) == (65, 65, 1)


def test_one_large_country_is_written_by_several_tasks(spark, scratch):
    month = F.lit("2020-01-01").cast("date")
    rows = spark.range(100_000).select("id", F.lit("games").alias("category"), F.lit("US").alias("country"), month.alias("launched_month"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # else so few rows end in one task
    try:
        tables.write_clustered_by_month(rows, f"{scratch}/t")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len([f for f in os.listdir(f"{scratch}/t/launched_month=2020-01-01") if f.endswith(".parquet")]) > 1


def test_positions_count_through_the_files_of_a_feed(spark, scratch):
    feed = spark.range(40).select("id", F.current_timestamp().alias("scraped_at"))
    feed.repartition(4).write.parquet(f"{scratch}/feed")
    got = [r[0] for r in updates.read_updates(spark, f"{scratch}/feed").select("row_position").collect()]
    assert sorted(got) == list(range(40))


def test_shards_streamed_in_the_other_order_keep_all_columns(spark, sf001, scratch):
    from crowdlens.streaming import shard_ingest as SI

    first, second = reversed(jobs.shard_paths(sf001))
    SI.process_files(spark, [first], 0, f"{scratch}/lake")
    SI.process_files(spark, [second], 1, f"{scratch}/lake")
    batch = ingest.ingest_shards(spark, [first, second], f"{scratch}/batch").lake
    cols = batch.columns
    assert "ratio" in cols
    assert C.spark_rows(SI.ingested_table(spark, f"{scratch}/lake"), cols) == C.spark_rows(batch, cols)
