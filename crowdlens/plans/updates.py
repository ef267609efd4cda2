"""The re-scrape feed: merge into the raw table, state transitions, late arrivals.

``campaign_updates`` holds full source rows of later scrapes with ``scraped_at``;
rows equal in (id, scraped_at) are copies of one scrape, and rows arrive in
file order, not scrape order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.plans.ingest import clean_values, conform_raw, select_wanted, with_launched_date
from crowdlens.schema import LOADED_COLUMNS, PARTITION_COLUMN, ROW_POSITION, SOURCE_COLUMN_NAMES
from crowdlens.sources.names import Names
from crowdlens.sources.tables import LOADED_SCHEMA, write_clustered_by_month

LAST_SCRAPED = "last_scraped_at"
MERGED_COLUMNS = [*LOADED_COLUMNS, LAST_SCRAPED]
# The moment the source shards were scraped.
SHARD_SNAPSHOT_TIME = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)


def read_updates(spark: SparkSession, path: str) -> DataFrame:
    """The feed with each row's 0-based arrival position, counted through its files in name order."""
    feed = spark.read.parquet(path)
    position = F.col("_metadata.row_index")
    if len(feed.inputFiles()) < 2:
        return feed.select("*", position.alias(ROW_POSITION))
    rows = feed.select("*", position.alias("_row"), F.col("_metadata.file_path").alias("_file"))
    earlier = Window.orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    files = rows.groupBy(F.col("_file").alias("_of")).agg(F.count(F.lit(1)).alias("_rows"))
    starts = files.select("_of", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_start"))
    placed = rows.join(starts, F.col("_file") == F.col("_of"))
    return placed.select(*feed.columns, (F.col("_start") + F.col("_row")).alias(ROW_POSITION))


def merge_updates(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``current``; per id the newest scrape wins.

    ``current`` has the merged columns (``last_scraped_at`` NULL for rows no
    update has touched) and may hold several scrapes of an id.  Current rows and conformed updates are unioned and
    one row per id is kept: greatest ``last_scraped_at`` first, a current row
    before an update of the same time, so exact repeats and late, older scrapes
    change nothing.  One shuffle on id; NULL-id rows, never in the feed, stay.
    """
    feed = conform_feed(updates).withColumn("_src", F.lit(1))
    base = current.select(*MERGED_COLUMNS).withColumn("_src", F.lit(0))
    both = base.unionByName(feed)
    order = [F.col(LAST_SCRAPED).desc_nulls_last(), F.col("_src").asc()]
    w = Window.partitionBy("id").orderBy(*order)
    kept = both.withColumn("_rank", F.row_number().over(w)).filter("_rank = 1")
    return kept.select(*MERGED_COLUMNS)


def conform_feed(updates: DataFrame) -> DataFrame:
    """Feed rows conformed to the raw schema as at ingest and load, with ``last_scraped_at``."""
    rows = with_launched_date(clean_values(select_wanted(updates, [*SOURCE_COLUMN_NAMES, "scraped_at"])))
    conformed = conform_raw(rows, keep=["scraped_at"])
    return conformed.select(*LOADED_COLUMNS, F.col("scraped_at").cast("timestamp").alias(LAST_SCRAPED))


def update_merge(raw: DataFrame, updates: DataFrame) -> DataFrame:
    """The raw table with the feed merged in, as ``merge_updates`` over untouched raw rows."""
    return merge_updates(untouched(raw), updates)


def merge_into_months(names: Names, namespace: str, name: str, updates: DataFrame) -> DataFrame:
    """Merge the feed into a published merged table, rewriting only the months that it changes.

    The feed's ids are looked up first, reading nothing but ids and times of the table.  Updates
    that are newer than their row, or new, name the months to rewrite: where the row was and where
    it belongs now.  All other months keep their files.  Returns the table.
    """
    current = names.read(namespace, name)
    newest = Window.partitionBy("id").orderBy(F.col(LAST_SCRAPED).desc())
    winners = conform_feed(updates).withColumn("_rank", F.row_number().over(newest)).filter("_rank = 1").drop("_rank")
    held = current.select("id", F.col(LAST_SCRAPED).alias("_held"), F.col(PARTITION_COLUMN).alias("_month"), F.lit(True).alias("_known"))
    changes = winners.join(held, "id", "left").filter(F.col("_held").isNull() | (F.col(LAST_SCRAPED) > F.col("_held"))).checkpoint()
    months = changes.select(F.explode(F.array(F.struct(F.col(PARTITION_COLUMN).alias("m")), F.when(F.col("_known"), F.struct(F.col("_month").alias("m"))))).alias("s"))
    touched = [row["m"] for row in months.filter("s is not null").select("s.m").distinct().collect()]
    if not touched:
        return current
    in_touched = F.col(PARTITION_COLUMN).isin([m for m in touched if m is not None])
    if None in touched:
        in_touched = in_touched | F.col(PARTITION_COLUMN).isNull()
    stay = current.filter(in_touched).join(changes.select("id"), "id", "left_anti")
    merged = stay.select(*MERGED_COLUMNS).unionByName(changes.select(*MERGED_COLUMNS))
    return names.replace_months(namespace, name, merged, touched, names.entry(namespace, name).get("note"))


def untouched(raw: DataFrame) -> DataFrame:
    """Raw rows with the merged columns, as rows that no update has touched."""
    return raw.select(*LOADED_COLUMNS, F.lit(None).cast("timestamp").alias(LAST_SCRAPED))


MERGED_SCHEMA = T.StructType([*LOADED_SCHEMA.fields, T.StructField(LAST_SCRAPED, T.TimestampType(), True)])


def read_merged_table(spark: SparkSession, path: str) -> DataFrame:
    """The merged table at ``path``: the raw columns and ``last_scraped_at``."""
    return spark.read.schema(MERGED_SCHEMA).parquet(path).select(*MERGED_COLUMNS)


def write_merged_table(spark: SparkSession, merged: DataFrame, path: str) -> DataFrame:
    """Replace the month-partitioned merged table at ``path``; return it."""
    write_clustered_by_month(merged, path)
    return read_merged_table(spark, path)


def state_transitions(lake: DataFrame, updates: DataFrame, snapshot_time: dt.datetime = SHARD_SNAPSHOT_TIME) -> DataFrame:
    """Each change of a campaign's state, from its shard row through its re-scrapes.

    The shard row is observed at ``snapshot_time`` and comes first at equal
    times; copies of one scrape count once; NULL compares as a value.  One
    shuffle on id: copies are dropped and changes found by windows over the
    same partitioning and order.
    """
    shard_obs = lake.filter(F.col("id").isNotNull()).select(
        "id", "state", F.lit(snapshot_time).cast("timestamp").alias("observed_at"), F.lit(0).alias("_src")
    )
    scrapes = updates.select("id", "state", F.col("scraped_at").cast("timestamp").alias("observed_at"), F.lit(1).alias("_src"))
    w = Window.partitionBy("id").orderBy("observed_at", "_src")
    obs = shard_obs.unionByName(scrapes)
    is_copy = (F.lag("observed_at").over(w) == F.col("observed_at")) & (F.lag("_src").over(w) == F.col("_src"))
    distinct_obs = obs.withColumn("_copy", F.coalesce(is_copy, F.lit(False))).filter(~F.col("_copy"))
    with_prev = distinct_obs.withColumn("_prev", F.lag("state").over(w)).withColumn("_pos", F.row_number().over(w))
    changes = with_prev.filter((F.col("_pos") > 1) & ~F.col("state").eqNullSafe(F.col("_prev")))
    return changes.select(
        "id",
        F.row_number().over(w).cast("int").alias("seq"),
        F.col("_prev").cast("bigint").alias("from_state"),
        F.col("state").cast("bigint").alias("to_state"),
        F.col("observed_at").alias("changed_at"),
    )


def late_update_audit(updates: DataFrame) -> DataFrame:
    """Feed rows that arrived after a strictly newer scrape of the same id, and by how much."""
    w = Window.partitionBy("id").orderBy(ROW_POSITION).rowsBetween(Window.unboundedPreceding, -1)
    rows = updates.select(ROW_POSITION, "id", "scraped_at").withColumn("newest_before", F.max("scraped_at").over(w))
    late = rows.filter(F.col("newest_before") > F.col("scraped_at"))
    behind = F.floor((F.unix_micros("newest_before") - F.unix_micros("scraped_at")) / F.lit(1_000_000)).cast("bigint")
    return late.select(
        F.col(ROW_POSITION).alias("arrival_position"), "id", "scraped_at", "newest_before", behind.alias("behind_seconds")
    )

