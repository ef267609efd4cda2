"""Text normalisation for category and country codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space (tabs, newlines, no-break spaces included).
_EDGE_WHITESPACE = r"(?U)^\s+|\s+$"


def trim_ws(c: Column) -> Column:
    """Strip Unicode white space from both ends; Spark's ``trim`` strips only spaces."""
    return F.regexp_replace(c, _EDGE_WHITESPACE, "")


def category_slug(category: Column) -> Column:
    return F.lower(trim_ws(category))


def main_category(category: Column) -> Column:
    """First ``/`` segment, lower-cased but not trimmed; the whole trimmed slug without a slash."""
    return F.when(category.contains("/"), F.lower(F.get(F.split(category, "/"), 0))).otherwise(
        category_slug(category)
    )


def sub_category(category: Column) -> Column:
    """Second ``/`` segment, lower-cased but not trimmed; NULL without a slash."""
    return F.when(category.contains("/"), F.lower(F.get(F.split(category, "/"), 1)))


def country_code(country: Column) -> Column:
    return F.upper(trim_ws(country))
