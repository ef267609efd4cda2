"""Apply the re-scrape feed to the raw table as a stream, newest scrape winning.

Merge-on-read: each micro-batch keeps the newest scrape per id among its rows
and writes them to its own changelog folder ``batch=<batch id>``; a replayed
batch overwrites its folder, so every update is applied exactly once, and a
batch costs work in proportion to its own rows, not to the table.  The
upserted table is the loaded raw table merged with the whole changelog: per
id the row with the latest scrape wins and the loaded row stands when no
scrape touched it, so late, older scrapes and exact repeats change nothing.
``compact`` materialises that merge as a month-partitioned table, which a
daily job runs so readers need not merge a long changelog.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdlens.operators.dedup import keep_first
from crowdlens.plans.updates import LAST_SCRAPED, update_merge, write_merged_table
from crowdlens.schema import LOADED_COLUMNS, SOURCE_COLUMN_NAMES
from crowdlens.sources.tables import read_raw_table
from crowdlens.sources.fs import arrivals, numbered

BATCH = "batch"


def newest_per_id(updates: DataFrame) -> DataFrame:
    """The newest scrape of each id among ``updates``, in feed columns."""
    present = set(updates.columns)
    rows = updates.select(*[c for c in SOURCE_COLUMN_NAMES if c in present], "scraped_at")
    return keep_first(rows.withColumn("_age", -F.unix_micros("scraped_at")), ["id"], ["_age"]).drop("_age")


def changelog(spark: SparkSession, changelog_path: str) -> DataFrame | None:
    batches = numbered(spark, changelog_path, BATCH)
    if not batches:
        return None
    paths = [f"{changelog_path}/{BATCH}={b}" for b in batches]
    return spark.read.option("basePath", changelog_path).parquet(*paths).drop(BATCH)


def start_update_upsert(
    spark: SparkSession,
    updates_dir: str,
    changelog_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the feed in ``updates_dir``, appending to the changelog.

    What matches ``glob`` there may be a Parquet file or a folder of them.
    """
    arriving = arrivals(updates_dir, glob)
    reader = spark.readStream.schema(spark.read.parquet(arriving).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    feed = reader.parquet(arriving)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        newest_per_id(batch).write.mode("overwrite").parquet(f"{changelog_path}/{BATCH}={batch_id}")

    writer = feed.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def upserted_table(spark: SparkSession, raw_path: str, changelog_path: str) -> DataFrame:
    """The raw table with every update applied so far (the merge of raw and changelog)."""
    raw = read_raw_table(spark, raw_path)
    log = changelog(spark, changelog_path)
    if log is None:
        return raw.select(*LOADED_COLUMNS, F.lit(None).cast("timestamp").alias(LAST_SCRAPED))
    return update_merge(raw, log)


def compact(spark: SparkSession, raw_path: str, changelog_path: str, output_path: str) -> DataFrame:
    """Write the upserted table, month-partitioned, to ``output_path`` and return it."""
    return write_merged_table(spark, upserted_table(spark, raw_path, changelog_path), output_path)
