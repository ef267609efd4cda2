"""Side-by-side measures of two cohorts of rows within each group, and their lift."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdlens.functions.numeric import rnd
from crowdlens.operators.measures import Measure, mean_of_expr, rate_pct


def cohort_count(name: str, member: Callable[[], Column], key: str) -> Measure:
    """Rows in the cohort; NULL, not 0, when the cohort is empty."""
    return Measure(
        name,
        {key: lambda: F.count_if(member())},
        lambda p: F.when(p(key) > 0, p(key).cast("bigint")),
    )


def cohort_measures(prefix: str, member: Callable[[], Column], key: str, with_means: bool = True) -> list[Measure]:
    """campaigns, success rate and (optionally) mean ratio, backers and pledge of one cohort.

    Rows where ``member`` is NULL belong to no cohort.
    """
    c = F.col

    def inside(col: str) -> Callable[[], Column]:
        return lambda: F.when(member(), c(col))

    ms = [
        cohort_count(f"{prefix}_campaigns", member, f"n_{key}"),
        rate_pct(
            f"{prefix}_success_rate_pct",
            (f"n_{key}_success", lambda: F.count_if(member() & c("is_successful"))),
            (f"n_{key}", lambda: F.count_if(member())),
        ),
    ]
    if with_means:
        ms += [
            mean_of_expr(f"{prefix}_avg_funding_ratio", f"{key}_ratio", inside("funding_ratio"), 4, 4),
            mean_of_expr(f"{prefix}_avg_backers", f"{key}_backers", inside("backers_count"), 0, 1),
            mean_of_expr(f"{prefix}_avg_pledged_usd", f"{key}_pledged", inside("pledged_usd"), 2, 2),
        ]
    return ms


def lift(a: str, b: str, places: int) -> Column:
    """Difference of two already rounded values, rounded again; NULL if either is NULL."""
    return rnd(F.col(a) - F.col(b), places)
