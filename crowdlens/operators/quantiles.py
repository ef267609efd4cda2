"""Approximate quantiles per group with a bounded rank error."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    levels: Sequence[float],
    names: Sequence[str],
    accuracy: int = 10_000,
) -> DataFrame:
    """Exact row count and approximate quantiles of ``value`` per group.

    ``percentile_approx`` keeps a mergeable quantile summary per group, built
    map-side and merged after the shuffle, so memory per group is bounded by
    ``accuracy`` whatever the group's size.  Its rank error is at most
    1 / ``accuracy`` of the group's rows, and every result is a value of the
    group, so the levels come out in non-decreasing order.
    """
    q = F.percentile_approx(F.col(value), list(levels), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("bigint").alias("total_campaigns"), q.alias("_q"))
    return out.select(*keys, "total_campaigns", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
