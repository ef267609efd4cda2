"""UTC calendar parts from epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400
# Epoch seconds of 0001-01-01 and 9999-12-31 23:59:59 UTC, the range of a date.
_MIN_EPOCH = -62135596800
_MAX_EPOCH = 253402300799


def utc_date(seconds: Column) -> Column:
    """UTC calendar date of epoch seconds; NULL when NULL or outside the date range."""
    in_range = seconds.between(_MIN_EPOCH, _MAX_EPOCH)
    days = F.floor(seconds / F.lit(_SECONDS_PER_DAY)).cast("int")
    return F.when(in_range, F.date_from_unix_date(days))


def utc_timestamp(seconds: Column) -> Column:
    """The instant of epoch seconds; NULL outside the date range."""
    return F.when(seconds.between(_MIN_EPOCH, _MAX_EPOCH), F.timestamp_seconds(seconds))


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")
