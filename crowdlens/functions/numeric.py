"""Rounding, exact sums and exact means.

Doubles are rounded by scaling to whole units first, so ``rnd(1.005, 2)`` is 1.0,
the value the binary number actually holds, and halves round away from zero.
Sums and means over staged values are exact: every staged value lies on a grid
(cents, or 0.0001 for ratios), so it is summed as a whole number of grid units in
a decimal accumulator, which cannot overflow and does not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole grid units fit in 28 digits; their sum is DECIMAL(38, 0).
_UNITS = "decimal(28,0)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rnd(c: Column | str, places: int) -> Column:
    """Round a double half away from zero to ``places`` decimals; -0.0 becomes 0.0."""
    scale = float(10 ** places)
    return F.round(_col(c) * F.lit(scale), 0) / F.lit(scale) + F.lit(0.0)


def grid_units(c: Column | str, places: int) -> Column:
    """The value as a whole number of units of 10^-places, as an exact decimal."""
    return F.round(_col(c) * F.lit(float(10 ** places)), 0).cast(_UNITS)


def exact_sum(c: Column | str, places: int) -> Column:
    """Sum of values on a grid of ``places`` decimals, as a double; NULL if all are NULL."""
    return (F.sum(grid_units(c, places)) / F.lit(10 ** places)).cast("double")


def exact_mean(c: Column | str, grid_places: int, out_places: int) -> Column:
    """Mean of values on a ``grid_places`` grid, rounded half away from zero to ``out_places``.

    Skips NULLs and is NULL when every value is NULL.  The quotient is computed
    in decimal arithmetic and rounded once.
    """
    units = grid_units(c, grid_places)
    total = F.sum(units)
    n = F.count(units).cast("decimal(20,0)")
    shift = out_places - grid_places
    if shift >= 0:
        scaled = total * F.lit(10 ** shift).cast("decimal(20,0)")
        q = F.try_divide(scaled, n)
    else:
        q = F.try_divide(total, n * F.lit(10 ** (-shift)).cast("decimal(20,0)"))
    return (F.round(q, 0) / F.lit(10 ** out_places)).cast("double")


_DEC = "decimal(38,0)"


def rounded_quotient(num: Column, den: Column, out_places: int) -> Column:
    """Exact ``num / den / 10^out_places`` rounded half away from zero, for whole ``num`` and ``den > 0``.

    Integer division only: (2|num| + den) div (2 den), with the sign of ``num``.
    NULL when ``den`` is 0 or NULL.
    """
    num = num.cast(_DEC)
    den = den.cast(_DEC)
    two = F.lit(2).cast(_DEC)
    q = F.call_function("div", two * F.abs(num) + den, two * den)
    signed = F.when(num < 0, -q).otherwise(q)
    return F.when(den > 0, signed.cast("double") / F.lit(float(10 ** out_places)))


def pct(numerator: Column, denominator: Column, places: int = 2) -> Column:
    """100 * numerator / denominator for counts, rounded half away from zero; NULL on a zero denominator."""
    return rounded_quotient(numerator.cast(_DEC) * F.lit(10 ** (2 + places)).cast(_DEC), denominator, places)


def nan_to_null(c: Column | str) -> Column:
    c = _col(c)
    return F.when(~F.isnan(c), c)
