"""Analyses of staged campaigns beyond the six marts.

Drill-down roll-ups, yearly trends per category, band grids, goal quantiles,
the exchange-rate direction audit and consistency reports.  Every one is a
grouped aggregate over staged rows; none collects rows to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.numeric import pct
from crowdlens.operators.cohorts import cohort_measures, lift
from crowdlens.operators.measures import (
    CATEGORY_MEASURES,
    Measure,
    finalize,
    mean_of,
    mean_of_expr,
    measure_by,
    partial_aggregate,
)
from crowdlens.operators.quantiles import approx_quantiles
from crowdlens.plans.marts import (
    in_duration_range,
    known_goal,
    not_picked,
    picked,
    top_category_by_country,
    with_duration_band,
    with_goal_band,
)

SUCCESS_COUNTS = ["total_campaigns", "successful_campaigns", "success_rate_pct"]


KEYED_MEASURES = [m for m in CATEGORY_MEASURES if m != "staff_pick_rate_pct"]


def success_measures_by_keys(
    staged: DataFrame, keys: Sequence[str] = ("currency_code", "content_language")
) -> DataFrame:
    """The standard success measures grouped by any staged columns."""
    return measure_by(staged, list(keys), KEYED_MEASURES)


# Grouping levels of the category and country roll-up, by grouping_id().
ROLLUP_LEVELS = {0: "category_country", 1: "category", 2: "country", 3: "total"}


def category_country_rollup(staged: DataFrame) -> DataFrame:
    """Success counts per (category, country), per category, per country and overall.

    The staged rows are aggregated once at (category, country); the cube then
    runs over that small result, so the rows are not expanded four times.
    """
    keys = ["main_category", "country_code"]
    partials = partial_aggregate(staged, keys, SUCCESS_COUNTS)
    cubed = partials.cube(*keys).agg(
        F.sum("n").alias("n"), F.sum("n_success").alias("n_success"), F.grouping_id().alias("_gid")
    )
    level = F.create_map(*[x for k, v in ROLLUP_LEVELS.items() for x in (F.lit(k), F.lit(v))])[F.col("_gid")]
    out = finalize(cubed.withColumn("level", level), ["level", *keys], SUCCESS_COUNTS)
    return out


def category_yearly_trends(staged: DataFrame) -> DataFrame:
    """Success measures per (main_category, launch_year)."""
    measures = ["total_campaigns", "successful_campaigns", "success_rate_pct", "avg_goal_usd",
                "avg_pledged_usd", "total_pledged_usd", "staff_pick_count"]
    dated = staged.filter(F.col("launch_year").isNotNull())
    return measure_by(dated, ["main_category", "launch_year"], measures)


def staff_pick_lift_by_goal_band(staged: DataFrame) -> DataFrame:
    """Staff-pick success lift within each USD goal band."""
    measures = (
        ["total_campaigns"]
        + cohort_measures("staff_pick", picked, "pick", with_means=False)
        + cohort_measures("non_pick", not_picked, "nonpick", with_means=False)
    )
    banded = with_goal_band(known_goal(staged))
    out = measure_by(banded, ["goal_bucket", "goal_bucket_label"], measures)
    return out.withColumn(
        "success_rate_lift_pct", lift("staff_pick_success_rate_pct", "non_pick_success_rate_pct", 2)
    ).orderBy("goal_bucket")


def duration_goal_grid(staged: DataFrame) -> DataFrame:
    """Success per (duration band, goal band) of campaigns with both a valid length and a USD goal."""
    banded = with_goal_band(with_duration_band(known_goal(in_duration_range(staged))))
    return measure_by(banded, ["duration_bucket", "goal_bucket"], SUCCESS_COUNTS)


def duration_band_mean_days(staged: DataFrame) -> DataFrame:
    """Mean, minimum and maximum length per duration band, overall and for successful campaigns."""
    extremes = Measure(
        "min_duration_days",
        {"min_days": lambda: F.min("campaign_duration_days"), "max_days": lambda: F.max("campaign_duration_days")},
        lambda p: p("min_days").cast("bigint"),
    )
    measures = [
        "total_campaigns",
        mean_of("avg_duration_days", "campaign_duration_days", 0, 1),
        extremes,
        Measure("max_duration_days", {}, lambda p: p("max_days").cast("bigint")),
        mean_of_expr(
            "avg_duration_successful_days", "days_successful",
            lambda: F.when(F.col("is_successful"), F.col("campaign_duration_days")), 0, 1,
        ),
    ]
    banded = with_duration_band(in_duration_range(staged))
    return measure_by(banded, ["duration_bucket"], measures).orderBy("duration_bucket")


def top_category_per_country(staged: DataFrame) -> DataFrame:
    """Most common main_category per country_code over all names, with no minimum size."""
    counts = partial_aggregate(staged, ["country_code", "main_category"], ["total_campaigns"])
    return top_category_by_country(counts)


QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.9)
QUANTILE_COLUMNS = ["goal_p25", "goal_p50", "goal_p75", "goal_p90"]


def goal_quantiles(staged: DataFrame, keys: Sequence[str], accuracy: int = 10_000) -> DataFrame:
    """Exact row counts and approximate goal quartiles and 90th percentile per group."""
    return approx_quantiles(
        known_goal(staged), list(keys), "goal_usd", QUANTILE_LEVELS, QUANTILE_COLUMNS, accuracy
    )


def goal_quantiles_by_band(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return goal_quantiles(with_goal_band(staged), ["goal_bucket"], accuracy).orderBy("goal_bucket")


def goal_quantiles_by_category(staged: DataFrame, accuracy: int = 10_000) -> DataFrame:
    return goal_quantiles(staged, ["main_category"], accuracy)


def fx_direction_audit(staged: DataFrame) -> DataFrame:
    """Per currency, the observed USD per local unit against both exchange-rate columns.

    ``fx_is_usd_per_unit`` is true when ``fx_rate`` is closer to the observed
    USD per unit than its reciprocal is: then dividing the goal by the rate
    inverts the conversion.
    """
    rows = staged.filter(
        (F.col("pledged_local") > 0) & F.col("pledged_usd").isNotNull() & (F.col("fx_rate") > 0)
    )

    def units(c: str, places: int):
        return F.sum(F.round(F.col(c) * F.lit(float(10 ** places)), 0).cast("decimal(28,0)"))

    agg = rows.groupBy("currency_code").agg(
        F.count(F.lit(1)).alias("campaigns"),
        units("pledged_usd", 2).alias("s_usd"),
        units("pledged_local", 2).alias("s_local"),
        units("fx_rate", 6).alias("s_fx"),
        F.count("fx_rate").alias("c_fx"),
        units("static_usd_rate", 6).alias("s_static"),
        F.count("static_usd_rate").alias("c_static"),
    )
    usd_per_unit = F.col("s_usd").cast("double") / F.col("s_local").cast("double")
    avg_fx = F.col("s_fx").cast("double") / F.col("c_fx") / F.lit(1e6)
    avg_static = F.try_divide(F.col("s_static").cast("double"), F.col("c_static").cast("double")) / F.lit(1e6)
    out = agg.select(
        "currency_code",
        F.col("campaigns").cast("bigint").alias("campaigns"),
        usd_per_unit.alias("usd_per_unit"),
        avg_fx.alias("avg_fx_rate"),
        avg_static.alias("avg_static_usd_rate"),
    )
    return out.withColumn(
        "fx_is_usd_per_unit",
        F.abs(F.col("avg_fx_rate") - F.col("usd_per_unit"))
        <= F.abs(F.lit(1.0) / F.col("avg_fx_rate") - F.col("usd_per_unit")),
    )


def country_name_conflicts(staged: DataFrame) -> DataFrame:
    """Country codes shown under two or more distinct non-NULL names.

    Names are reduced to distinct (code, name) pairs before they are gathered
    per code, so each code's list holds its distinct names only.
    """
    coded = staged.filter(F.col("country_code").isNotNull())
    per_name = coded.groupBy("country_code", "country_name").agg(F.count(F.lit(1)).alias("n"))
    out = per_name.groupBy("country_code").agg(
        F.array_sort(F.collect_list("country_name")).alias("names"),
        F.count("country_name").cast("bigint").alias("name_count"),
        F.sum("n").cast("bigint").alias("total_campaigns"),
    )
    return out.filter(F.col("name_count") >= 2)


def outcome_amount_conflicts(staged: DataFrame) -> DataFrame:
    """Finished campaigns whose outcome disagrees with whether the goal was met."""
    rows = staged.filter(
        F.col("funding_ratio").isNotNull() & (F.col("is_successful") != F.col("is_overfunded"))
    )
    kind = F.when(~F.col("is_successful"), F.lit("failed_but_funded")).otherwise(F.lit("successful_but_short"))
    return rows.select("campaign_id", kind.alias("kind"), "main_category", "country_code", "funding_ratio")


def currency_country_mismatches(staged: DataFrame) -> DataFrame:
    """Finished campaigns whose currency is not the usual one of their country.

    A country's usual currency is the one most of its staged campaigns use
    (ties to the smallest code, NULL last).  One row per (country_code,
    currency_code) pair that is not the usual one: its campaigns, their share
    of the country's campaigns in percent, and the usual currency.  Such rows
    convert goals and pledges at another country's rate, so they show where
    the USD measures mix conversions.  One aggregate over the staged rows,
    then windows over the small (country, currency) result.
    """
    pairs = staged.groupBy("country_code", "currency_code").agg(F.count(F.lit(1)).alias("n"))
    by_country = Window.partitionBy("country_code")
    ranked = by_country.orderBy(F.col("n").desc(), F.col("currency_code").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    out = (
        pairs.withColumn("usual_currency", F.first("currency_code").over(ranked))
        .withColumn("country_campaigns", F.sum("n").over(by_country))
        .filter(~F.col("currency_code").eqNullSafe(F.col("usual_currency")))
    )
    return out.select(
        "country_code",
        "currency_code",
        F.col("n").cast("bigint").alias("campaigns"),
        pct(F.col("n"), F.col("country_campaigns")).alias("share_pct"),
        "usual_currency",
    )


# Lead time longer than this many days counts as a slow launch.
QUICK_LAUNCH_DAYS = 30


def launch_lead_time_by_category(staged: DataFrame, quick_days: int = QUICK_LAUNCH_DAYS) -> DataFrame:
    """Days from creation to launch per main_category, and success of quick against slow launches.

    ``lead_days`` is the number of UTC midnights between the creation and the
    launch; it is negative for the few campaigns created after their launch,
    which are counted.  Campaigns with a lead of at most ``quick_days`` form
    the quick cohort, the others the slow one; a campaign with no lead (a
    missing time) is in neither.
    """
    created = F.date_from_unix_date(F.floor(F.unix_seconds("created_at_ts") / F.lit(86400)).cast("int"))
    rows = staged.withColumn("lead_days", F.datediff("launched_date", created).cast("bigint"))
    lead = F.col("lead_days")
    measures = [
        "total_campaigns",
        "success_rate_pct",
        mean_of("avg_lead_days", "lead_days", 0, 1),
        Measure(
            "created_after_launch",
            {"n_created_after": lambda: F.count_if(lead < 0)},
            lambda p: p("n_created_after").cast("bigint"),
        ),
        *cohort_measures("quick_launch", lambda: lead <= quick_days, "quick", with_means=False),
        *cohort_measures("slow_launch", lambda: lead > quick_days, "slow", with_means=False),
    ]
    return measure_by(rows, ["main_category"], measures)
