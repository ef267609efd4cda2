"""Success measures of staged campaigns as mergeable partial aggregates.

Each measure is a set of partial aggregates (row counts, conditional counts,
sums of whole grid units, counts of non-NULL values) and a final expression
over them.  Partials merge by summing, so a mart can aggregate once at a fine
grain and roll up to coarser grains without another pass over the rows, and
every mean and sum is exact whatever the partitioning.

Definitions shared by every mart: counts are bigint; rates are
100 * part / whole rounded half away from zero to 2 places; means skip NULLs,
are NULL when every value is NULL, and are rounded half away from zero once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdlens.functions.numeric import grid_units, pct, rounded_quotient
from crowdlens.functions.reuse import per_context

_DEC = "decimal(38,0)"


def _c(name: str) -> Column:
    return F.col(name)


@dataclass(frozen=True)
class Measure:
    """A named output column: partial aggregates it needs and its final expression."""

    name: str
    partials: dict[str, Callable[[], Column]]
    final: Callable[[Callable[[str], Column]], Column]


def count_rows(name: str) -> Measure:
    return Measure(name, {"n": lambda: F.count(F.lit(1))}, lambda p: p("n").cast("bigint"))


def count_where(name: str, partial: tuple[str, Callable[[], Column]]) -> Measure:
    """A conditional count given as (partial key, aggregate)."""
    key, agg = partial
    return Measure(name, {key: agg}, lambda p: p(key).cast("bigint"))


def rate_pct(name: str, part: tuple[str, Callable[[], Column]], whole: tuple[str, Callable[[], Column]]) -> Measure:
    """100 * count(part) / count(whole), 2 places; NULL when ``whole`` is empty."""
    pk, pf = part
    wk, wf = whole
    return Measure(name, {pk: pf, wk: wf}, lambda p: pct(p(pk), p(wk)))


def mean_of(name: str, column: str, grid_places: int, out_places: int) -> Measure:
    """Exact mean of a staged column on a ``grid_places`` grid, to ``out_places``."""
    s, n = f"sum_{column}", f"cnt_{column}"
    shift = out_places - grid_places

    def final(p: Callable[[str], Column]) -> Column:
        num, den = p(s).cast(_DEC), p(n).cast(_DEC)
        if shift >= 0:
            num = num * F.lit(10 ** shift).cast(_DEC)
        else:
            den = den * F.lit(10 ** (-shift)).cast(_DEC)
        return rounded_quotient(num, den, out_places)

    return Measure(
        name,
        {s: lambda: F.sum(grid_units(_c(column), grid_places)), n: lambda: F.count(_c(column))},
        final,
    )


def mean_of_expr(name: str, key: str, expr: Callable[[], Column], grid_places: int, out_places: int) -> Measure:
    """Exact mean of an expression over rows where it is non-NULL."""
    s, n = f"sum_{key}", f"cnt_{key}"

    def final(p: Callable[[str], Column]) -> Column:
        num = p(s).cast(_DEC) * F.lit(10 ** (out_places - grid_places)).cast(_DEC)
        return rounded_quotient(num, p(n), out_places)

    return Measure(name, {s: lambda: F.sum(grid_units(expr(), grid_places)), n: lambda: F.count(expr())}, final)


def sum_of(name: str, column: str, grid_places: int) -> Measure:
    """Exact sum on a grid, as a double; NULL when every value is NULL."""
    s = f"sum_{column}"
    return Measure(
        name,
        {s: lambda: F.sum(grid_units(_c(column), grid_places))},
        lambda p: (p(s).cast(_DEC) / F.lit(10 ** grid_places)).cast("double"),
    )


def sum_long(name: str, column: str) -> Measure:
    s = f"lsum_{column}"
    return Measure(name, {s: lambda: F.sum(_c(column).cast("bigint"))}, lambda p: p(s).cast("bigint"))


# Partial keys shared by several measures.
ROWS = ("n", lambda: F.count(F.lit(1)))
SUCCESSES = ("n_success", lambda: F.count_if(_c("is_successful")))
PICKS = ("n_pick", lambda: F.count_if(_c("is_staff_pick")))
NON_PICKS = ("n_nonpick", lambda: F.count_if(~_c("is_staff_pick")))
PICK_SUCCESSES = ("n_pick_success", lambda: F.count_if(_c("is_staff_pick") & _c("is_successful")))
NON_PICK_SUCCESSES = ("n_nonpick_success", lambda: F.count_if(~_c("is_staff_pick") & _c("is_successful")))


def _standard() -> dict[str, Measure]:
    ms = [
        count_rows("total_campaigns"),
        count_where("successful_campaigns", SUCCESSES),
        count_where("failed_campaigns", ("n_failed", lambda: F.count_if(~_c("is_successful")))),
        rate_pct("success_rate_pct", SUCCESSES, ROWS),
        mean_of("avg_pledged_usd", "pledged_usd", 2, 2),
        mean_of("avg_goal_usd", "goal_usd", 2, 2),
        mean_of("avg_funding_ratio", "funding_ratio", 4, 4),
        sum_of("total_pledged_usd", "pledged_usd", 2),
        count_where("staff_pick_count", PICKS),
        count_where("staff_picks", PICKS),
        rate_pct("staff_pick_rate_pct", PICKS, ROWS),
        mean_of("avg_backers", "backers_count", 0, 1),
        sum_long("total_backers", "backers_count"),
        mean_of("avg_duration_days", "campaign_duration_days", 0, 1),
        rate_pct("staff_pick_success_rate_pct", PICK_SUCCESSES, PICKS),
        rate_pct("non_staff_pick_success_rate_pct", NON_PICK_SUCCESSES, NON_PICKS),
        mean_of_expr(
            "avg_pledged_minus_goal_usd", "pledged_minus_goal", lambda: _c("pledged_usd") - _c("goal_usd"), 2, 2
        ),
    ]
    return {m.name: m for m in ms}


MEASURES: dict[str, Measure] = _standard()

# The measure set of the category mart and of grouping by arbitrary keys.
CATEGORY_MEASURES = [
    "total_campaigns", "successful_campaigns", "failed_campaigns", "success_rate_pct",
    "avg_pledged_usd", "avg_goal_usd", "avg_funding_ratio", "total_pledged_usd",
    "staff_pick_count", "staff_pick_rate_pct", "avg_backers", "total_backers", "avg_duration_days",
]


def resolve(measures: Sequence[str | Measure]) -> list[Measure]:
    return [MEASURES[m] if isinstance(m, str) else m for m in measures]


def partial_columns(measures: Sequence[Measure]) -> dict[str, Callable[[], Column]]:
    out: dict[str, Callable[[], Column]] = {}
    for m in measures:
        out.update(m.partials)
    return out


def _key(measures: Sequence[str | Measure]):
    """A hashable key for a measure list when every item is named, else None."""
    return tuple(measures) if all(isinstance(m, str) for m in measures) else None


@per_context
def _partial_exprs(names: tuple) -> list:
    return [f().alias(k) for k, f in partial_columns(resolve(names)).items()]


@per_context
def _final_exprs(names: tuple) -> list:
    return [m.final(F.col).alias(m.name) for m in resolve(names)]


def partial_aggregate(df: DataFrame, keys: Sequence[str | Column], measures: Sequence[str | Measure]) -> DataFrame:
    """Group rows by ``keys`` into partial aggregates of ``measures``."""
    key = _key(measures)
    if key is not None:
        return df.groupBy(*keys).agg(*_partial_exprs(key))
    parts = partial_columns(resolve(measures))
    return df.groupBy(*keys).agg(*[f().alias(k) for k, f in parts.items()])


def merge_partials(partials: DataFrame, keys: Sequence[str | Column], measures: Sequence[str | Measure]) -> DataFrame:
    """Roll partial aggregates up to coarser ``keys``; every partial merges by summing."""
    parts = partial_columns(resolve(measures))
    return partials.groupBy(*keys).agg(*[F.sum(k).alias(k) for k in parts])


def finalize(partials: DataFrame, keys: Sequence[str], measures: Sequence[str | Measure]) -> DataFrame:
    """Final measure columns after the keys."""
    key = _key(measures)
    if key is not None:
        return partials.select(*keys, *_final_exprs(key))
    ms = resolve(measures)
    return partials.select(*keys, *[m.final(F.col).alias(m.name) for m in ms])


def measure_by(df: DataFrame, keys: Sequence[str], measures: Sequence[str | Measure]) -> DataFrame:
    """One row per distinct ``keys`` (NULL a value of its own) with the named measures."""
    return finalize(partial_aggregate(df, keys, measures), keys, measures)
