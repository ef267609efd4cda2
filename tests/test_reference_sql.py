"""Each job with a DuckDB statement returns exactly the statement's rows."""

import os

import pytest

from crowdlens import jobs
from crowdlens.plans import reference_sql
from tests import compare as C

# job name -> reference statement name
CASES = {
    "shard_union_by_name": "shard_union_by_name",
    "dedup_keep_first": "dedup_keep_first",
    "ingest_shards": "ingested_campaigns",
    "load_raw_table": "raw_campaigns",
    "staging_campaigns": "staged_campaigns",
    "mart_success_by_category": "mart_success_by_category",
    "mart_campaign_summary": "mart_campaign_summary",
    "mart_duration_analysis": "mart_duration_analysis",
    "mart_goal_size_analysis": "mart_goal_size_analysis",
    "mart_monthly_trends": "mart_monthly_trends",
    "mart_staff_pick_impact": "mart_staff_pick_impact",
}
CASES.update({n: n for n in reference_sql.available() if n not in CASES.values() and hasattr(jobs, n)})


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job", sorted(CASES))
def test_job_matches_reference(spark, data_root, folder, job):
    data_dir = os.path.join(data_root, folder)
    df = getattr(jobs, job)(spark, data_dir)
    cols = df.columns
    got = C.spark_rows(df, cols)
    want = C.duck_rows(C.duck(data_dir), reference_sql.statement(CASES[job]), cols)
    assert got == want, C.diff(got, want)
