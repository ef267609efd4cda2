"""Declared schemas of the campaign tables.

The raw campaign table has 24 nullable columns: the 23 source columns a scraper
delivers plus ``launched_date``, which ingest derives.  The loaded table adds the
partition column ``launched_month``.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 23 source columns kept at ingest, in this order, with their declared types.
SOURCE_COLUMNS: list[tuple[str, T.DataType]] = [
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("blurb", T.StringType()),
    ("category", T.StringType()),
    ("country", T.StringType()),
    ("country_displayable_name", T.StringType()),
    ("state", T.LongType()),
    ("goal", T.DoubleType()),
    ("pledged", T.DoubleType()),
    ("usd_pledged", T.DoubleType()),
    ("converted_pledged_amount", T.LongType()),
    ("currency", T.StringType()),
    ("backers_count", T.LongType()),
    ("launched_at", T.LongType()),
    ("deadline", T.LongType()),
    ("created_at", T.LongType()),
    ("staff_pick", T.BooleanType()),
    ("spotlight", T.BooleanType()),
    ("fx_rate", T.DoubleType()),
    ("static_usd_rate", T.DoubleType()),
    ("ratio", T.DoubleType()),
    ("language", T.StringType()),
    ("slug", T.StringType()),
]

SOURCE_COLUMN_NAMES: list[str] = [name for name, _ in SOURCE_COLUMNS]
DECLARED_TYPES: dict[str, T.DataType] = dict(SOURCE_COLUMNS)

RAW_COLUMNS: list[tuple[str, T.DataType]] = SOURCE_COLUMNS + [("launched_date", T.DateType())]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_COLUMNS])

PARTITION_COLUMN = "launched_month"
CLUSTER_COLUMNS = ("category", "country")
LOADED_COLUMNS: list[str] = [n for n, _ in RAW_COLUMNS] + [PARTITION_COLUMN]

# Columns that every loaded raw table must carry; the load fails without them.
REQUIRED_RAW_COLUMNS = ("id", "launched_at")

# Order columns captured at the scan: which shard, and the row's position in its file.
SHARD_ORDINAL = "shard_ordinal"
ROW_POSITION = "row_position"

STAGING_COLUMNS: list[str] = [
    "campaign_id", "campaign_slug", "campaign_name", "campaign_blurb", "category_slug",
    "main_category", "sub_category", "country_code", "country_name", "content_language",
    "state_raw", "is_successful", "currency_code", "goal_local", "pledged_local",
    "pledged_usd", "pledged_usd_converted", "goal_usd", "funding_ratio", "is_overfunded",
    "backers_count", "avg_pledge_usd_per_backer", "fx_rate", "static_usd_rate",
    "launched_at_ts", "launched_date", "launch_year", "launch_month", "deadline_ts",
    "deadline_date", "campaign_duration_days", "created_at_ts", "is_staff_pick", "is_spotlight",
]

# Final states: 0 failed, 1 successful.  2 live, 3 canceled and 4 suspended are not final.
FINAL_STATES = (0, 1)
