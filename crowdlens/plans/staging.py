"""Staging: the raw table cleaned into the typed 34-column model of finished campaigns.

Keeps rows with an id and a final state (0 failed, 1 successful), one row each,
in one filter and one projection, so every formula reads raw, unrounded inputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.numeric import rnd
from crowdlens.functions.reuse import per_context
from crowdlens.functions.text import category_slug, country_code, main_category, sub_category
from crowdlens.functions.timeparts import utc_date, utc_timestamp
from crowdlens.schema import FINAL_STATES


@per_context
def _finished_predicate():
    return F.col("id").isNotNull() & F.col("state").isin(*FINAL_STATES)


def finished(raw: DataFrame) -> DataFrame:
    """Rows with a non-NULL id and state 0 or 1; a NULL state is dropped."""
    return raw.filter(_finished_predicate())


@per_context
def staged_columns(divide_goal_by_rate: bool = True) -> list:
    """The 34 staging expressions over raw columns.

    ``goal_usd`` divides the local goal by ``fx_rate`` by default; pass
    ``divide_goal_by_rate=False`` to multiply instead when the rate is USD per
    local unit (see the exchange-rate audit).
    """
    c = F.col
    category = c("category")
    fx = c("fx_rate")
    goal = c("goal")
    pledged = c("pledged")
    backers = c("backers_count").cast("bigint")
    launched_date = utc_date(c("launched_at"))
    deadline_date = utc_date(c("deadline"))
    converted = goal / fx if divide_goal_by_rate else goal * fx
    return [
        c("id").cast("bigint").alias("campaign_id"),
        c("slug").alias("campaign_slug"),
        c("name").alias("campaign_name"),
        c("blurb").alias("campaign_blurb"),
        category_slug(category).alias("category_slug"),
        main_category(category).alias("main_category"),
        sub_category(category).alias("sub_category"),
        country_code(c("country")).alias("country_code"),
        c("country_displayable_name").alias("country_name"),
        c("language").alias("content_language"),
        c("state").cast("bigint").alias("state_raw"),
        c("state").eqNullSafe(1).alias("is_successful"),
        c("currency").alias("currency_code"),
        rnd(goal.cast("double"), 2).alias("goal_local"),
        rnd(pledged.cast("double"), 2).alias("pledged_local"),
        rnd(c("usd_pledged").cast("double"), 2).alias("pledged_usd"),
        rnd(c("converted_pledged_amount").cast("double"), 2).alias("pledged_usd_converted"),
        F.when(fx > 0, rnd(converted, 2)).alias("goal_usd"),
        F.when(goal > 0, rnd(pledged / goal, 4)).alias("funding_ratio"),
        F.coalesce((goal > 0) & (pledged >= goal), F.lit(False)).alias("is_overfunded"),
        backers.alias("backers_count"),
        F.when(backers > 0, rnd(c("usd_pledged").cast("double") / backers, 2)).alias("avg_pledge_usd_per_backer"),
        rnd(fx.cast("double"), 6).alias("fx_rate"),
        rnd(c("static_usd_rate").cast("double"), 6).alias("static_usd_rate"),
        utc_timestamp(c("launched_at")).alias("launched_at_ts"),
        launched_date.alias("launched_date"),
        F.year(launched_date).cast("bigint").alias("launch_year"),
        F.month(launched_date).cast("bigint").alias("launch_month"),
        utc_timestamp(c("deadline")).alias("deadline_ts"),
        deadline_date.alias("deadline_date"),
        F.datediff(deadline_date, launched_date).cast("bigint").alias("campaign_duration_days"),
        utc_timestamp(c("created_at")).alias("created_at_ts"),
        c("staff_pick").cast("boolean").alias("is_staff_pick"),
        c("spotlight").cast("boolean").alias("is_spotlight"),
    ]


def stage_campaigns(raw: DataFrame, divide_goal_by_rate: bool = True) -> DataFrame:
    """The staging model of finished campaigns from raw rows."""
    return finished(raw).select(*staged_columns(divide_goal_by_rate))
