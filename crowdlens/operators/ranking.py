"""Most frequent value per group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_value_per_group(
    counts: DataFrame, group: Sequence[str], value: str, count: str = "n"
) -> DataFrame:
    """Keep, per ``group``, the ``value`` with the largest ``count``.

    ``counts`` holds one row per (group, value) with its count, so the window
    sees aggregated rows only.  A NULL value can win; ties go to the smallest
    value by code point, NULL last.  NULL groups are a group of their own.
    """
    w = Window.partitionBy(*group).orderBy(F.col(count).desc(), F.col(value).asc_nulls_last())
    return counts.withColumn("_top_rank", F.row_number().over(w)).filter("_top_rank = 1").drop("_top_rank")
