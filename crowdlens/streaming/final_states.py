"""Count, per UTC day, the campaigns first seen in a final state, from the feed as a stream.

Each micro-batch writes the earliest scrape in state 0 or 1 of each of its ids
to its own folder of a changelog, overwritten on replay.  The daily counts take
the earliest one per id over the changelog, so late rows count on their own day
and no state is kept between batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdlens.operators.dedup import keep_first
from crowdlens.schema import FINAL_STATES
from crowdlens.sources.fs import arrivals, numbered

CHANGE = "changelog_batch"


def start_daily_final_states(
    spark: SparkSession,
    updates_dir: str,
    changelog_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    available_now: bool = True,
) -> StreamingQuery:
    """Start the stream over the feed in ``updates_dir``, appending to the changelog.

    What matches ``glob`` there may be a Parquet file or a folder of them.
    """
    arriving = arrivals(updates_dir, glob)
    feed = spark.readStream.schema(spark.read.parquet(arriving).schema).parquet(arriving)
    finals = feed.filter(F.col("state").isin(*FINAL_STATES)).select("id", F.unix_micros("scraped_at").alias("scraped_us"), "state")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("id").agg(F.min(F.struct("scraped_us", "state")).alias("first"))
        first.select("id", "first.*").write.mode("overwrite").parquet(f"{changelog_path}/{CHANGE}={batch_id}")

    writer = finals.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def daily_final_states(spark: SparkSession, changelog_path: str) -> DataFrame:
    """Campaigns first seen finished per UTC scrape day and state, from the changelog."""
    batches = numbered(spark, changelog_path, CHANGE)
    if not batches:
        raise FileNotFoundError(f"no batch has been written to {changelog_path}")
    rows = spark.read.option("basePath", changelog_path).parquet(
        *[f"{changelog_path}/{CHANGE}={b}" for b in batches]
    )
    first = keep_first(rows.drop(CHANGE), ["id"], ["scraped_us"])
    day = F.date_from_unix_date(F.floor(F.col("scraped_us") / F.lit(86_400_000_000)).cast("int"))
    return first.groupBy(day.alias("scrape_date"), F.col("state").cast("bigint").alias("state")).agg(
        F.count(F.lit(1)).cast("bigint").alias("finished_campaigns")
    )
