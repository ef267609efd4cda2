"""The six marts over staged campaigns, and their publication as tables.

Every mart is built in two steps: partial aggregates of the staged rows at
the mart's grain (``*_partials``), then final measures from those partials
(``*_from_partials``).  ``mart_*(staged)`` chains the two for one mart.
``build_marts_one_pass`` computes the partials of all six marts in a single
aggregate with grouping sets, so a refresh reads the staged rows once instead
of six times; ``publish_marts`` uses it and replaces each table whole.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.functions.bands import (
    DURATION_RANGE,
    duration_bucket,
    duration_bucket_label,
    goal_bucket,
    goal_bucket_label,
)
from crowdlens.operators.cohorts import cohort_measures, lift
from crowdlens.operators.measures import (
    CATEGORY_MEASURES,
    Measure,
    finalize,
    merge_partials,
    partial_aggregate,
    partial_columns,
    resolve,
)
from crowdlens.operators.ranking import top_value_per_group
from crowdlens.sources.tables import publish_table


def picked():
    return F.col("is_staff_pick")


def not_picked():
    return ~F.col("is_staff_pick")


# Minimum rows for a (country code, country name) pair to appear in the country summary.
MIN_COUNTRY_CAMPAIGNS = 10

CATEGORY_KEYS = ["main_category", "sub_category"]
CATEGORY_MART_MEASURES = CATEGORY_MEASURES + ["staff_pick_success_rate_pct", "non_staff_pick_success_rate_pct"]

SUMMARY_KEYS = ["country_code", "country_name", "main_category"]
SUMMARY_MEASURES = [
    "total_campaigns", "successful_campaigns", "success_rate_pct", "avg_goal_usd", "avg_pledged_usd",
    "total_pledged_usd", "avg_pledged_minus_goal_usd", "avg_funding_ratio", "avg_backers",
    "total_backers", "staff_pick_count",
]

DURATION_KEYS = ["duration_bucket", "duration_bucket_label"]
DURATION_MEASURES = ["total_campaigns", "successful_campaigns", "success_rate_pct", "avg_goal_usd",
                     "avg_pledged_usd", "avg_backers", "avg_funding_ratio"]

GOAL_KEYS = ["goal_bucket", "goal_bucket_label"]
GOAL_MEASURES = ["total_campaigns", "successful_campaigns", "success_rate_pct", "avg_goal_usd",
                 "avg_pledged_usd", "avg_backers", "avg_duration_days", "staff_pick_count"]

MONTH_KEYS = ["launch_year", "launch_month"]
MONTH_MEASURES = ["total_campaigns", "successful_campaigns", "success_rate_pct", "total_pledged_usd",
                  "avg_pledged_usd", "avg_goal_usd", "avg_backers", "staff_picks"]

PICK_KEYS = ["main_category"]
STAFF_PICK_COLUMNS = [
    "main_category", "staff_pick_campaigns", "staff_pick_success_rate_pct", "staff_pick_avg_funding_ratio",
    "staff_pick_avg_backers", "staff_pick_avg_pledged_usd", "non_pick_campaigns", "non_pick_success_rate_pct",
    "non_pick_avg_funding_ratio", "non_pick_avg_backers", "non_pick_avg_pledged_usd",
    "success_rate_lift_pct", "backer_lift",
]


def pick_measures() -> list[Measure]:
    return cohort_measures("staff_pick", picked, "pick") + cohort_measures("non_pick", not_picked, "nonpick")


# Row filters and derived keys --------------------------------------------------------------


def in_duration_range(staged: DataFrame, lo: int = DURATION_RANGE[0], hi: int = DURATION_RANGE[1]) -> DataFrame:
    return staged.filter(F.col("campaign_duration_days").between(lo, hi))


def with_duration_band(df: DataFrame) -> DataFrame:
    d = F.col("campaign_duration_days")
    return df.withColumn("duration_bucket", duration_bucket(d)).withColumn("duration_bucket_label", duration_bucket_label(d))


def with_goal_band(df: DataFrame) -> DataFrame:
    g = F.col("goal_usd")
    return df.withColumn("goal_bucket", goal_bucket(g)).withColumn("goal_bucket_label", goal_bucket_label(g))


def known_goal(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("goal_usd").isNotNull())


def dated(staged: DataFrame) -> DataFrame:
    return staged.filter(F.col("launch_year").isNotNull() & F.col("launch_month").isNotNull())


# Marts from partials -------------------------------------------------------------------------


def success_by_category_from_partials(partials: DataFrame) -> DataFrame:
    return finalize(partials, CATEGORY_KEYS, CATEGORY_MART_MEASURES).orderBy(
        F.col("total_campaigns").desc(), F.col("main_category").asc_nulls_last(), F.col("sub_category").asc_nulls_last()
    )


def with_top_category(partials: DataFrame) -> DataFrame:
    """Add ``top_category`` and ``category_campaigns`` to per-(code, ..., category) partial rows.

    Windows over the small partial aggregate: the rows of each (code, category)
    are counted, then the category with the most rows wins per code (ties to
    the smallest by code point, NULL last).  Keeping this on the same branch as
    the summary means the staged rows are read once.
    """
    per_cat = F.sum("n").over(Window.partitionBy("country_code", "main_category"))
    ranked = Window.partitionBy("country_code").orderBy(F.col("_cat_n").desc(), F.col("main_category").asc_nulls_last())
    whole = ranked.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        partials.withColumn("_cat_n", per_cat)
        .withColumn("top_category", F.first("main_category").over(whole))
        .withColumn("category_campaigns", F.first("_cat_n").over(whole).cast("bigint"))
        .drop("_cat_n")
    )


def campaign_summary_from_partials(partials: DataFrame, min_campaigns: int = MIN_COUNTRY_CAMPAIGNS) -> DataFrame:
    """Country summary from partials at (code, name, category).

    ``top_category`` counts all names of a code and is NULL for a NULL code;
    pairs with fewer than ``min_campaigns`` rows are left out.
    """
    keys = ["country_code", "country_name"]
    ranked = with_top_category(partials)
    top = F.when(F.col("country_code").isNotNull(), F.col("top_category"))
    merged = merge_partials(ranked.withColumn("top_category", top), [*keys, "top_category"], SUMMARY_MEASURES)
    summary = finalize(merged, [*keys, "top_category"], SUMMARY_MEASURES).filter(
        F.col("total_campaigns") >= min_campaigns
    )
    return summary.select(*keys, *SUMMARY_MEASURES, "top_category")


def top_category_by_country(partials: DataFrame) -> DataFrame:
    """country_code, top_category, category_campaigns, total_campaigns from (code, category) counts ``n``."""
    per_cat = partials.groupBy("country_code", "main_category").agg(F.sum("n").alias("n"))
    per_cat = per_cat.withColumn("total_campaigns", F.sum("n").over(Window.partitionBy("country_code")))
    top = top_value_per_group(per_cat, ["country_code"], "main_category", "n")
    return top.select(
        "country_code",
        F.col("main_category").alias("top_category"),
        F.col("n").cast("bigint").alias("category_campaigns"),
        F.col("total_campaigns").cast("bigint").alias("total_campaigns"),
    )


def duration_analysis_from_partials(partials: DataFrame) -> DataFrame:
    return finalize(partials, DURATION_KEYS, DURATION_MEASURES).orderBy("duration_bucket")


def goal_size_analysis_from_partials(partials: DataFrame) -> DataFrame:
    return finalize(partials, GOAL_KEYS, GOAL_MEASURES).orderBy("goal_bucket")


def monthly_trends_from_partials(partials: DataFrame) -> DataFrame:
    out = finalize(partials, MONTH_KEYS, MONTH_MEASURES)
    month_start = F.make_date(F.col("launch_year").cast("int"), F.col("launch_month").cast("int"), F.lit(1))
    return out.select(*MONTH_KEYS, month_start.alias("month_start"), *MONTH_MEASURES).orderBy(*MONTH_KEYS)


def staff_pick_impact_from_partials(partials: DataFrame) -> DataFrame:
    out = finalize(partials, PICK_KEYS, pick_measures())
    out = out.withColumn(
        "success_rate_lift_pct", lift("staff_pick_success_rate_pct", "non_pick_success_rate_pct", 2)
    ).withColumn("backer_lift", lift("staff_pick_avg_backers", "non_pick_avg_backers", 1))
    return out.select(*STAFF_PICK_COLUMNS).orderBy(
        F.col("success_rate_lift_pct").desc_nulls_last(), F.col("main_category").asc_nulls_last()
    )


# One mart from staged rows ----------------------------------------------------------------------


def country_category_partials(staged: DataFrame) -> DataFrame:
    """Summary partials per (country_code, country_name, main_category): one pass over the rows."""
    return partial_aggregate(staged, SUMMARY_KEYS, SUMMARY_MEASURES)


def mart_success_by_category(staged: DataFrame) -> DataFrame:
    """Success, funding and staff-pick measures per (main_category, sub_category), largest first."""
    return success_by_category_from_partials(partial_aggregate(staged, CATEGORY_KEYS, CATEGORY_MART_MEASURES))


def mart_campaign_summary(staged: DataFrame, min_campaigns: int = MIN_COUNTRY_CAMPAIGNS) -> DataFrame:
    """Country summary per (country_code, country_name) with at least ``min_campaigns`` rows.

    The staged rows are aggregated once, at (code, name, category); the top
    category per code and the summary are both derived from that small result.
    """
    return campaign_summary_from_partials(country_category_partials(staged), min_campaigns)


def mart_duration_analysis(staged: DataFrame) -> DataFrame:
    """Success and funding per campaign-length band, 1 to 120 days, in band order."""
    banded = with_duration_band(in_duration_range(staged))
    return duration_analysis_from_partials(partial_aggregate(banded, DURATION_KEYS, DURATION_MEASURES))


def mart_goal_size_analysis(staged: DataFrame) -> DataFrame:
    """Success and funding per USD goal band (staged 2-place goal), in band order."""
    banded = with_goal_band(known_goal(staged))
    return goal_size_analysis_from_partials(partial_aggregate(banded, GOAL_KEYS, GOAL_MEASURES))


def mart_monthly_trends(staged: DataFrame) -> DataFrame:
    """Monthly series by UTC launch year and month; months without campaigns are absent."""
    return monthly_trends_from_partials(partial_aggregate(dated(staged), MONTH_KEYS, MONTH_MEASURES))


def mart_staff_pick_impact(staged: DataFrame) -> DataFrame:
    """Staff-picked against other campaigns per main_category, with the lift, highest lift first.

    Rows with a NULL pick flag join neither cohort; an empty cohort gives NULLs.
    """
    return staff_pick_impact_from_partials(partial_aggregate(staged, PICK_KEYS, pick_measures()))


MART_BUILDERS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "mart_campaign_summary": mart_campaign_summary,
    "mart_success_by_category": mart_success_by_category,
    "mart_duration_analysis": mart_duration_analysis,
    "mart_goal_size_analysis": mart_goal_size_analysis,
    "mart_monthly_trends": mart_monthly_trends,
    "mart_staff_pick_impact": mart_staff_pick_impact,
}


# All six marts from one pass ----------------------------------------------------------------------

# Per mart: the grouping set (a flag column first where the mart filters rows) and its finisher.
_ONE_PASS = [
    ("mart_campaign_summary", SUMMARY_KEYS, campaign_summary_from_partials),
    ("mart_success_by_category", CATEGORY_KEYS, success_by_category_from_partials),
    ("mart_duration_analysis", ["_in_range", *DURATION_KEYS], duration_analysis_from_partials),
    ("mart_goal_size_analysis", ["_known_goal", *GOAL_KEYS], goal_size_analysis_from_partials),
    ("mart_monthly_trends", ["_dated", *MONTH_KEYS], monthly_trends_from_partials),
    ("mart_staff_pick_impact", PICK_KEYS, staff_pick_impact_from_partials),
]
_FLAGS = {"_in_range", "_known_goal", "_dated"}


def _all_measures() -> list:
    names = list(dict.fromkeys(SUMMARY_MEASURES + CATEGORY_MART_MEASURES + DURATION_MEASURES + GOAL_MEASURES + MONTH_MEASURES))
    return names + pick_measures()


def mart_partials_one_pass(staged: DataFrame, apart: str | None = None) -> DataFrame:
    """Partials of all six marts in one aggregate over grouping sets, tagged by ``_gid``.

    Rows a mart leaves out (length outside 1 to 120 days, unknown USD goal, no
    launch date) carry a false flag in that mart's grouping set and are dropped
    after the aggregate.  The rows are read and shuffled once; every set is
    combined map-side before the shuffle.  ``apart`` names a further column by whose
    values every set is split.
    """
    lo, hi = DURATION_RANGE
    d = F.col("campaign_duration_days")
    rows = with_goal_band(with_duration_band(staged)).select(
        "*",
        F.coalesce(d.between(lo, hi), F.lit(False)).alias("_in_range"),
        F.col("goal_usd").isNotNull().alias("_known_goal"),
        (F.col("launch_year").isNotNull() & F.col("launch_month").isNotNull()).alias("_dated"),
    )
    columns = list(dict.fromkeys(c for _, keys, _ in _ONE_PASS for c in keys))
    extra = [apart] if apart else []
    sets = [[F.col(c) for c in [*keys, *extra]] for _, keys, _ in _ONE_PASS]
    parts = partial_columns(resolve(_all_measures()))
    return rows.groupingSets(sets, *[F.col(c) for c in [*columns, *extra]]).agg(
        F.shiftright(F.grouping_id(), len(extra)).alias("_gid"), *[f().alias(k) for k, f in parts.items()]
    )


def merge_one_pass(partials: DataFrame, apart: str) -> DataFrame:
    """Put together the partials that ``mart_partials_one_pass`` split by the values of ``apart``."""
    sums = list(partial_columns(resolve(_all_measures())))
    keys = [c for c in partials.columns if c not in sums and c != apart]
    return partials.groupBy(*keys).agg(*[F.sum(c).alias(c) for c in sums])


def _gid(columns: list[str], keys: list[str]) -> int:
    n = len(columns)
    return sum(1 << (n - 1 - i) for i, c in enumerate(columns) if c not in keys)


def marts_from_one_pass(partials: DataFrame, min_campaigns: int = MIN_COUNTRY_CAMPAIGNS) -> dict[str, DataFrame]:
    """All six marts from their partials; the country summary leaves out smaller countries."""
    columns = list(dict.fromkeys(c for _, keys, _ in _ONE_PASS for c in keys))
    out = {}
    for name, keys, finish in _ONE_PASS:
        subset = partials.filter(F.col("_gid") == _gid(columns, keys))
        for flag in _FLAGS.intersection(keys):
            subset = subset.filter(F.col(flag))
        out[name] = finish(subset, min_campaigns) if finish is campaign_summary_from_partials else finish(subset)
    return out


def build_marts_one_pass(staged: DataFrame, checkpoint: bool = True) -> dict[str, DataFrame]:
    """All six marts from one aggregate of the staged rows.

    The small aggregate is checkpointed to the shared checkpoint folder, so
    the six marts read it instead of re-running the scan and the shuffle.
    """
    partials = mart_partials_one_pass(staged)
    if checkpoint:
        partials = partials.checkpoint()
    return marts_from_one_pass(partials)


def mart_order(name: str) -> list:
    """Row order of each published mart, re-applied when a mart is read back."""
    if name == "mart_success_by_category":
        return [F.col("total_campaigns").desc(), F.col("main_category").asc_nulls_last(),
                F.col("sub_category").asc_nulls_last()]
    if name == "mart_staff_pick_impact":
        return [F.col("success_rate_lift_pct").desc_nulls_last(), F.col("main_category").asc_nulls_last()]
    return {
        "mart_duration_analysis": ["duration_bucket"],
        "mart_goal_size_analysis": ["goal_bucket"],
        "mart_monthly_trends": ["launch_year", "launch_month"],
    }.get(name, [])


def ordered(name: str, df: DataFrame) -> DataFrame:
    order = mart_order(name)
    return df.orderBy(*order) if order else df


def build_marts(staged: DataFrame) -> dict[str, DataFrame]:
    return {name: build(staged) for name, build in MART_BUILDERS.items()}


def publish_mart(spark: SparkSession, staged: DataFrame, name: str, root: str) -> DataFrame:
    """Build mart ``name`` and replace its table under ``root``; return the table in mart order."""
    table = publish_table(spark, MART_BUILDERS[name](staged), name, f"{root}/{name}")
    return ordered(name, table)


def publish_marts(spark: SparkSession, staged: DataFrame, root: str) -> dict[str, DataFrame]:
    """Build all six marts from one pass over ``staged`` and replace each table under ``root``."""
    built = build_marts_one_pass(staged)
    return {name: ordered(name, publish_table(spark, df, name, f"{root}/{name}")) for name, df in built.items()}
