"""Laws the jobs must keep on the sample tables: totals add up, reruns change nothing."""

import os

import pytest
from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.operators.dedup import keep_first
from crowdlens.sources.shards import ORDER_COLUMNS
from tests import compare as C


def total(df, col="total_campaigns"):
    return df.agg(F.sum(col)).first()[0]


def test_marts_add_up_to_staging(spark, sf001):
    staged = jobs.staged(spark, sf001)
    n = staged.count()
    assert total(jobs.mart_success_by_category(spark, sf001)) == n
    with_launch = staged.filter(F.col("launch_year").isNotNull()).count()
    assert total(jobs.mart_monthly_trends(spark, sf001)) == with_launch
    in_range = staged.filter(F.col("campaign_duration_days").between(1, 120)).count()
    assert total(jobs.mart_duration_analysis(spark, sf001)) == in_range
    assert total(jobs.mart_goal_size_analysis(spark, sf001)) == staged.filter(F.col("goal_usd").isNotNull()).count()
    m = jobs.mart_success_by_category(spark, sf001)
    assert m.filter(F.col("successful_campaigns") + F.col("failed_campaigns") != F.col("total_campaigns")).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_rollup_levels_each_sum_to_staging(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    n = jobs.staged(spark, data).count()
    r = jobs.category_country_rollup(spark, data)
    sums = {row["level"]: row["s"] for row in r.groupBy("level").agg(F.sum("total_campaigns").alias("s")).collect()}
    assert sums == {"category_country": n, "category": n, "country": n, "total": n}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_exclusion_report_explains_the_gap(spark, data_root, folder):
    data = os.path.join(data_root, folder)
    rep = {r.reason: r.row_count for r in jobs.staging_exclusion_report(spark, data).collect()}
    assert sum(rep.values()) == jobs.raw_rows(spark, data).count()
    assert rep["kept"] == jobs.staged(spark, data).count()


def test_partition_profile_sums_to_raw(spark, sf001):
    assert total(jobs.raw_partition_profile(spark, sf001), "row_count") == jobs.raw_rows(spark, sf001).count()


def test_dedup_is_idempotent_and_counts_distinct_ids(spark, sf001):
    once = jobs.dedup_keep_first(spark, sf001)
    tagged = jobs.tagged_shard_rows(spark, sf001)
    assert once.count() == tagged.select("id").distinct().count()
    again = keep_first(tagged.join(once.select("shard_ordinal", "row_position"), ["shard_ordinal", "row_position"]),
                       ["id"], ORDER_COLUMNS)
    assert again.count() == once.count()


def test_ingestion_audit_laws(spark, sf001):
    audit = {r.stage: r.row_count for r in jobs.refresh_ingestion_layer(spark, sf001).collect()}
    assert audit["combined"] == audit["shard_0"] + audit["shard_1"]
    assert audit["loaded"] == audit["deduplicated"]
    assert audit["deduplicated"] == jobs.tagged_shard_rows(spark, sf001).select("id").distinct().count()


def test_results_do_not_depend_on_partitioning(spark, sf001):
    df = jobs.mart_campaign_summary(spark, sf001)
    before = C.spark_rows(df, df.columns)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = C.spark_rows(jobs.mart_campaign_summary(spark, sf001), df.columns)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_top_category_agrees_with_summary(spark, sf001):
    tops = {r.country_code: r.top_category for r in jobs.top_category_per_country(spark, sf001).collect()}
    for r in jobs.mart_campaign_summary(spark, sf001).collect():
        if r.country_code is not None:
            assert tops[r.country_code] == r.top_category


def test_validated_refresh_blocks_on_duration_checks(spark, sf001):
    report = jobs.validated_refresh(spark, sf001).collect()
    assert len(report) == 7
    failed = {(r.column_name, r.check_name) for r in report if not r.passed}
    assert ("campaign_duration_days", "min") in failed and ("campaign_duration_days", "max") in failed


def test_quarantine_law(spark, sf001, scratch):
    from crowdlens.plans import checks as C

    staged = jobs.staged(spark, sf001)
    reasons = C.quarantine_invalid_campaigns(spark, staged, f"{scratch}/clean", f"{scratch}/quarantine")
    clean_table = spark.read.parquet(f"{scratch}/clean")
    assert clean_table.columns == staged.columns
    clean = clean_table.count()
    failing = spark.read.parquet(f"{scratch}/quarantine").count()
    assert clean + failing == staged.count()
    assert reasons.select("campaign_id", "reason").distinct().count() == reasons.count()


def test_update_merge_is_idempotent(spark, sf001):
    from crowdlens.plans import updates as UP

    merged = jobs.update_merge(spark, sf001)
    again = UP.update_merge(merged.drop("last_scraped_at"), jobs.updates(spark, sf001))
    assert merged.count() == again.count() == merged.select("id").distinct().count() + 0
    assert C.spark_rows(merged, merged.columns) == C.spark_rows(again, merged.columns)


def test_launch_range_read_prunes_months(spark, sf001):
    df = jobs.launch_range_read(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "launched_month" in plan
    lo, hi = jobs.LAUNCH_RANGE
    raw = jobs.raw_rows(spark, sf001)
    assert df.count() == raw.filter(F.col("launched_date").between(lo, hi)).count()
