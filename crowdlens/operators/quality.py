"""Declared column checks run as one aggregate per table.

A check is (column, kind[, bound]) with kind ``unique`` (surplus non-NULL
rows), ``not_null`` (NULL rows), ``min`` or ``max`` (rows outside an
inclusive bound; NULL passes).  A table's checks are computed in a single
``agg`` and reported as rows of
(table_name, column_name, check_name, violations, passed).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

REPORT_COLUMNS = ["table_name", "column_name", "check_name", "violations", "passed"]


@dataclass(frozen=True)
class Check:
    column: str
    kind: str
    bound: float | None = None

    def violations(self) -> Column:
        c = F.col(self.column)
        if self.kind == "unique":
            return F.count(c) - F.count_distinct(c)
        if self.kind == "not_null":
            return F.count_if(c.isNull())
        if self.kind == "min":
            return F.count_if(c < F.lit(self.bound))
        if self.kind == "max":
            return F.count_if(c > F.lit(self.bound))
        raise ValueError(f"unknown check kind {self.kind!r}")

    def failing(self) -> Column:
        """Row-level predicate for checks that a single row can fail."""
        c = F.col(self.column)
        if self.kind == "not_null":
            return c.isNull()
        if self.kind == "min":
            return F.coalesce(c < F.lit(self.bound), F.lit(False))
        if self.kind == "max":
            return F.coalesce(c > F.lit(self.bound), F.lit(False))
        raise ValueError(f"check {self.kind!r} is not row-level")


STAGING_CHECKS: list[Check] = [
    Check("campaign_id", "unique"),
    Check("campaign_id", "not_null"),
    Check("is_successful", "not_null"),
    Check("main_category", "not_null"),
    Check("country_code", "not_null"),
    Check("campaign_duration_days", "min", 1),
    Check("campaign_duration_days", "max", 120),
]

MART_CHECKS: dict[str, list[Check]] = {
    "mart_campaign_summary": [
        Check("country_code", "unique"),
        Check("country_code", "not_null"),
        Check("total_campaigns", "not_null"),
    ],
    "mart_success_by_category": [Check("main_category", "not_null"), Check("total_campaigns", "not_null")],
    "mart_goal_size_analysis": [Check("goal_bucket", "not_null"), Check("total_campaigns", "not_null")],
    "mart_monthly_trends": [Check("launch_year", "not_null"), Check("launch_month", "not_null")],
}


def check_report(df: DataFrame, table_name: str, checks: Sequence[Check]) -> DataFrame:
    """All checks of one table in one aggregate, as one report row per check."""
    agg = df.agg(*[chk.violations().cast("bigint").alias(f"v{i}") for i, chk in enumerate(checks)])
    entries = F.array(
        *[
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(chk.column).alias("column_name"),
                F.lit(chk.kind).alias("check_name"),
                F.col(f"v{i}").alias("violations"),
            )
            for i, chk in enumerate(checks)
        ]
    )
    rows = agg.select(F.inline(entries))
    return rows.withColumn("passed", F.col("violations") == 0).select(*REPORT_COLUMNS)


def union_reports(reports: Sequence[DataFrame]) -> DataFrame:
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out
