"""Published mart figures side by side: what a refresh changed, and what outliers do to the means."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.numeric import rnd
from crowdlens.plans.marts import DURATION_KEYS, GOAL_KEYS, build_marts_one_pass, mart_partials_one_pass, marts_from_one_pass, merge_one_pass
from crowdlens.plans.staging import finished, staged_columns

#: The columns that name a row of each mart.
MART_KEYS = {
    "mart_campaign_summary": ["country_code", "country_name"],
    "mart_success_by_category": ["main_category", "sub_category"],
    "mart_duration_analysis": DURATION_KEYS[:1],
    "mart_goal_size_analysis": GOAL_KEYS[:1],
    "mart_monthly_trends": ["launch_year", "launch_month"],
    "mart_staff_pick_impact": ["main_category"],
}
#: Columns that follow from the keys.
DESCRIPTIONS = {DURATION_KEYS[1], GOAL_KEYS[1], "month_start"}
GROUP = ["mart_name", "group_1", "group_2"]


def figures(marts: dict[str, DataFrame]) -> DataFrame:
    """All marts as one row per figure: ``mart_name``, ``group_1``, ``group_2``, ``column_name``, ``number`` or ``label``."""
    out = None
    for name, mart in marts.items():
        keys = [F.col(k).cast("string") for k in MART_KEYS[name]] + [F.lit(None).cast("string")]
        values = []
        for field in mart.schema.fields:
            if field.name not in MART_KEYS[name] and field.name not in DESCRIPTIONS:
                text = field.dataType.simpleString() == "string"
                number = F.lit(None).cast("double") if text else F.col(field.name).cast("double")
                label = F.col(field.name) if text else F.lit(None).cast("string")
                values.append(F.struct(F.lit(field.name).alias("column_name"), number.alias("number"), label.alias("label")))
        rows = mart.select(F.lit(name).alias("mart_name"), keys[0].alias("group_1"), keys[1].alias("group_2"), F.inline(F.array(*values)))
        out = rows if out is None else out.unionAll(rows)
    return out


def change_report(old: dict[str, DataFrame], new: dict[str, DataFrame]) -> DataFrame:
    """One row per mart figure that differs between two sets of marts; a row that one of them lacks counts as NULL.

    Both sides are grouped by the figure's name, which matches NULL keys too and needs no join.
    """
    both = figures(old).withColumn("_new", F.lit(False)).unionAll(figures(new).withColumn("_new", F.lit(True)))
    pick = lambda column, side: F.max(F.when(F.col("_new") == side, F.col(column)))
    matched = both.groupBy(*GROUP, "column_name").agg(
        pick("number", False).alias("old_value"), pick("number", True).alias("new_value"),
        pick("label", False).alias("old_text"), pick("label", True).alias("new_text"),
    )
    same = F.col("old_value").eqNullSafe(F.col("new_value")) & F.col("old_text").eqNullSafe(F.col("new_text"))
    return matched.filter(~same)


def refresh_change_report(raw: DataFrame, merged: DataFrame, stage) -> DataFrame:
    """The mart figures that differ between the loaded raw table and the one with the feed merged in."""
    return change_report(build_marts_one_pass(stage(raw)), build_marts_one_pass(stage(merged)))


def mart_backfill(history: DataFrame, days: Sequence[dt.date]) -> DataFrame:
    """Every figure of the six marts as it would have read at the start of each day (UTC).

    A campaign counts with the version that held at that moment.  The history is read and
    aggregated once for all days; only the small partial sums are taken apart by day.
    """
    moments = [F.struct(F.lit(d).alias("day"), F.lit(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc)).alias("at")) for d in sorted(set(days))]
    held = lambda m: (F.col("valid_from") <= m["at"]) & (F.col("valid_to").isNull() | (F.col("valid_to") > m["at"]))
    known = finished(history).withColumn("as_of", F.explode(F.filter(F.array(*moments), held)["day"]))
    parts = mart_partials_one_pass(known.select("as_of", *staged_columns()), apart="as_of").checkpoint()
    out = None
    for day in sorted(set(days)):
        marts = marts_from_one_pass(parts.filter(F.col("as_of") == F.lit(day)).drop("as_of"))
        rows = figures(marts).select(F.lit(day).alias("as_of"), *GROUP, "column_name", F.col("number").alias("value"), F.col("label").alias("text_value"))
        out = rows if out is None else out.unionAll(rows)
    return out


HUGE_GOAL = 100_000_000


def goal_outlier_kinds() -> Column:
    """The kinds of extreme or degenerate goal and exchange rate of a staged campaign; an empty array for most."""
    kinds = {"zero_goal": F.col("goal_local") == 0, "huge_goal": F.col("goal_local") >= HUGE_GOAL, "near_zero_rate": F.col("fx_rate") == 0}
    return F.filter(F.array(*[F.when(test, F.lit(kind)) for kind, test in kinds.items()]), lambda kind: kind.isNotNull())


def goal_outliers(staged: DataFrame) -> DataFrame:
    """The flagged campaigns with their kinds."""
    return staged.select("campaign_id", "goal_local", "fx_rate", "goal_usd", goal_outlier_kinds().alias("kinds")).filter(F.size("kinds") > 0)


def _counted_by(measure: Column) -> Column:
    """The count that belongs to a mean: of its cohort, or of the whole group."""
    return F.when(measure.startswith("staff_pick_"), "staff_pick_campaigns").when(measure.startswith("non_pick_"), "non_pick_campaigns").otherwise("total_campaigns")


def goal_outlier_audit(staged: DataFrame) -> DataFrame:
    """How far flagged campaigns move every USD mean of the six marts.

    The staged rows are aggregated once, flagged and other rows apart.  Sums are exact, so the
    published figures come from both parts together and the others from the unflagged part alone.
    """
    flagged = F.size(goal_outlier_kinds()) > 0
    parts = mart_partials_one_pass(staged.withColumn("_flagged", flagged), apart="_flagged").checkpoint()
    published = figures(marts_from_one_pass(merge_one_pass(parts, "_flagged")))
    others, outliers = (figures(marts_from_one_pass(parts.filter(F.col("_flagged") == side), min_campaigns=1)) for side in (False, True))
    mean = F.col("column_name").contains("avg_") & F.col("column_name").endswith("_usd")

    rows = published.filter(mean).select(*GROUP, F.col("column_name").alias("measure"), F.lit(0).alias("_side"), "number")
    rows = rows.unionAll(others.filter(mean).select(*GROUP, "column_name", F.lit(1), "number"))
    matched = rows.groupBy(*GROUP, "measure").agg(
        F.max(F.when(F.col("_side") == 0, F.col("number"))).alias("published"),
        F.max(F.when(F.col("_side") == 1, F.col("number"))).alias("without_flagged"),
        F.min("_side").alias("_side"),
    ).filter("_side = 0")
    counts = outliers.filter(F.col("column_name").isin("total_campaigns", "staff_pick_campaigns", "non_pick_campaigns"))
    counts = counts.select(*[F.col(c).alias(f"_{c}") for c in GROUP], F.col("column_name").alias("_count"), F.col("number").cast("long").alias("_n"))
    same = _counted_by(F.col("measure")) == F.col("_count")
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return matched.join(counts, same, "left").select(
        *GROUP, "measure", F.coalesce("_n", F.lit(0)).alias("flagged_campaigns"), "published", "without_flagged",
        rnd(F.col("published") - F.col("without_flagged"), 2).alias("shift"),
    )
