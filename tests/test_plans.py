"""Physical plans keep the properties the jobs rely on at scale."""

import re

from crowdlens import jobs
from crowdlens.plans import marts as M


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_key_before_the_shuffle(spark, sf001):
    plan = plan_of(jobs.dedup_keep_first(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan and "Final" in plan
    partial_at = plan.index("Partial")
    exchange_at = plan.rindex("Exchange")
    assert exchange_at < partial_at


def test_staging_scans_are_pruned_and_filtered(spark, sf001):
    plan = jobs.staged(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    scanned = re.findall(r"FileScan parquet \[([^\]]*)\]", plan)
    assert len(scanned) == 1
    assert "creator_json" not in scanned[0] and "source_url" not in scanned[0] and "ratio" not in scanned[0]
    assert plan.count("DataFilters: [isnotnull(id") == 1 and plan.count("PushedFilters: [IsNotNu") == 1


def test_mart_plans_have_no_python_and_scan_the_raw_table_once(spark, sf001):
    staged = jobs.staged(spark, sf001)
    for name, build in M.MART_BUILDERS.items():
        plan = plan_of(build(staged))
        assert "Python" not in plan, name
        assert len(re.findall(r"FileScan parquet", plan)) == 1, name


def test_one_pass_marts_read_the_rows_once(spark, sf001):
    partials = M.mart_partials_one_pass(jobs.staged(spark, sf001))
    plan = plan_of(partials)
    assert len(re.findall(r"FileScan parquet", plan)) == 1
    assert "Expand" in plan


def test_duplicate_audit_avoids_expanding_rows(spark, sf001):
    plan = plan_of(jobs.duplicate_id_audit(spark, sf001))
    assert "Expand" not in plan
