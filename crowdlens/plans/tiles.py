"""The tables behind the dashboard tiles.

Rates shown at a coarser grain than a mart are recomputed from counts (or from
staged rows), never summed or averaged from finer rates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.plans.marts import (
    in_duration_range,
    mart_campaign_summary,
    mart_goal_size_analysis,
    mart_monthly_trends,
    with_duration_band,
)
from crowdlens.operators.measures import measure_by

COUNTS = ["total_campaigns", "successful_campaigns", "success_rate_pct"]


def tile_category_leaderboard(staged: DataFrame) -> DataFrame:
    """Success rate per main_category from summed counts, highest first."""
    return measure_by(staged, ["main_category"], COUNTS).orderBy(
        F.col("success_rate_pct").desc_nulls_last(), F.col("main_category").asc_nulls_last()
    )


def tile_country_funding(staged: DataFrame) -> DataFrame:
    """Average pledged against average goal per country summary row, and the side of the line."""
    summary = mart_campaign_summary(staged)
    meets = F.col("avg_pledged_usd") >= F.col("avg_goal_usd")
    return summary.select(
        "country_code", "country_name", "total_campaigns", "avg_goal_usd", "avg_pledged_usd",
        "success_rate_pct", "avg_funding_ratio", meets.alias("meets_goal"),
    )


def tile_duration_by_day(staged: DataFrame) -> DataFrame:
    """Success rate for each campaign length from 1 to 120 days."""
    return measure_by(in_duration_range(staged), ["campaign_duration_days"], COUNTS).orderBy("campaign_duration_days")


def _duration_split(staged: DataFrame, segment: str) -> DataFrame:
    banded = with_duration_band(in_duration_range(staged))
    return measure_by(banded, [segment, "duration_bucket", "duration_bucket_label"], COUNTS)


def tile_duration_by_category(staged: DataFrame) -> DataFrame:
    return _duration_split(staged, "main_category")


def tile_duration_by_country(staged: DataFrame) -> DataFrame:
    return _duration_split(staged, "country_code")


def tile_goal_band_success(staged: DataFrame) -> DataFrame:
    return mart_goal_size_analysis(staged).select(
        "goal_bucket", "goal_bucket_label", "total_campaigns", "success_rate_pct"
    ).orderBy("goal_bucket")


def tile_monthly_series(staged: DataFrame) -> DataFrame:
    return mart_monthly_trends(staged).select(
        "month_start", "total_campaigns", "success_rate_pct", "avg_pledged_usd"
    ).orderBy("month_start")


def tile_month_of_year(staged: DataFrame) -> DataFrame:
    """Volume, success rate and exact mean pledge per calendar month, pooled over years."""
    dated = staged.filter(F.col("launch_month").isNotNull())
    return measure_by(dated, ["launch_month"], COUNTS + ["avg_pledged_usd"]).orderBy("launch_month")
