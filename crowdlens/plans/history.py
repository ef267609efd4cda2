"""Every version of each campaign, with the time it held.

A version is a run of observations with equal values.  The table keeps the times of all its
observations, so that a scrape which arrives late can still split a version, and feeds can be
applied in any order and more than once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.plans.updates import LAST_SCRAPED, SHARD_SNAPSHOT_TIME, conform_feed
from crowdlens.schema import SOURCE_COLUMN_NAMES

SEEN = "seen_at"
VALUES = [c for c in SOURCE_COLUMN_NAMES if c != "id"]
HISTORY_COLUMNS = ["id", "valid_from", "valid_to", *VALUES]


def first_history(raw: DataFrame, snapshot_time: dt.datetime = SHARD_SNAPSHOT_TIME) -> DataFrame:
    """The history of the loaded raw rows, all observed at ``snapshot_time``; rows without an id have none."""
    at = F.lit(snapshot_time).cast("timestamp")
    return versions(raw.filter("id is not null").select("id", *VALUES, at.alias("_at"), F.lit(0).alias("_src")))


def apply_feed(history: DataFrame, updates: DataFrame) -> DataFrame:
    """The history with the feed's scrapes added, each at its time; scrapes it holds already change nothing."""
    known = history.select("id", *VALUES, F.explode(SEEN).alias("_at"), F.lit(0).alias("_src"))
    new = conform_feed(updates).select("id", *VALUES, F.col(LAST_SCRAPED).alias("_at"), F.lit(1).alias("_src"))
    return versions(known.unionByName(new))


def versions(observed: DataFrame) -> DataFrame:
    """Merge each campaign's observations into versions: one shuffle, on the id."""
    in_time = Window.partitionBy("id").orderBy("_at", "_src")
    value = F.struct(*VALUES)
    starts = F.lag(F.lit(1)).over(in_time).isNull() | ~value.eqNullSafe(F.lag(value).over(in_time))
    numbered = observed.withColumn("_starts", starts).withColumn("_version", F.count_if("_starts").over(in_time))
    seen = F.array_sort(F.collect_set("_at").over(Window.partitionBy("id", "_version")))
    first = numbered.withColumn(SEEN, seen).filter("_starts")
    later = F.lead("_at").over(Window.partitionBy("id").orderBy("_version"))
    return first.withColumn("valid_to", later).withColumnRenamed("_at", "valid_from").select(*HISTORY_COLUMNS, SEEN)


def as_of(history: DataFrame, moment: dt.datetime) -> DataFrame:
    """The campaigns as known at a moment."""
    at = F.lit(moment).cast("timestamp")
    return history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
