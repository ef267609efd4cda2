"""Banding of campaign length and USD goal into ordered buckets.

A band list is a sequence of ``(upper_bound, key, label)``; the last entry has no
bound and takes everything else.  Keys sort in band order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

Band = tuple[float | None, str, str]

# Campaign length in days; each bound is inclusive.  Labels use an en dash (U+2013).
DURATION_BANDS: list[Band] = [
    (7, "1_1_to_7_days", "1–7 days"),
    (14, "2_8_to_14_days", "8–14 days"),
    (21, "3_15_to_21_days", "15–21 days"),
    (30, "4_22_to_30_days", "22–30 days"),
    (45, "5_31_to_45_days", "31–45 days"),
    (60, "6_46_to_60_days", "46–60 days"),
    (None, "7_over_60_days", "Over 60 days"),
]

# USD goal; each bound is exclusive.  Labels use a spaced en dash (U+2013).
GOAL_BANDS: list[Band] = [
    (1000, "1_under_1k", "Under $1k"),
    (5000, "2_1k_to_5k", "$1k – $5k"),
    (10000, "3_5k_to_10k", "$5k – $10k"),
    (25000, "4_10k_to_25k", "$10k – $25k"),
    (50000, "5_25k_to_50k", "$25k – $50k"),
    (100000, "6_50k_to_100k", "$50k – $100k"),
    (None, "7_over_100k", "Over $100k"),
]

DURATION_RANGE = (1, 120)


def _band_expr(value: Column, bands: Sequence[Band], inclusive: bool, part: int) -> Column:
    expr = None
    for bound, key, label in bands:
        out = F.lit(key if part == 1 else label)
        if bound is None:
            return out if expr is None else expr.otherwise(out)
        test = value <= F.lit(bound) if inclusive else value < F.lit(bound)
        expr = F.when(test, out) if expr is None else expr.when(test, out)
    return expr


def band_key(value: Column, bands: Sequence[Band], inclusive: bool) -> Column:
    return _band_expr(value, bands, inclusive, 1)


def band_label(value: Column, bands: Sequence[Band], inclusive: bool) -> Column:
    return _band_expr(value, bands, inclusive, 2)


def duration_bucket(days: Column) -> Column:
    return band_key(days, DURATION_BANDS, inclusive=True)


def duration_bucket_label(days: Column) -> Column:
    return band_label(days, DURATION_BANDS, inclusive=True)


def goal_bucket(goal_usd: Column) -> Column:
    return band_key(goal_usd, GOAL_BANDS, inclusive=False)


def goal_bucket_label(goal_usd: Column) -> Column:
    return band_label(goal_usd, GOAL_BANDS, inclusive=False)
