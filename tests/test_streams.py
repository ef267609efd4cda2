"""Streams end where the batch jobs end."""

from pyspark.sql import functions as F

from crowdlens import jobs
from crowdlens.operators.dedup import keep_first
from tests import compare as C


def test_streamed_shards_equal_batch_ingest(spark, sf001):
    streamed = jobs.streaming_shard_ingest(spark, sf001)
    batch = jobs.ingest_shards(spark, sf001)
    cols = batch.columns
    assert C.spark_rows(streamed.select(*cols), cols) == C.spark_rows(batch, cols)


def test_streamed_upsert_equals_merge(spark, sf001):
    streamed = jobs.streaming_update_upsert(spark, sf001)
    cols = streamed.columns
    got = C.spark_rows(streamed, cols)
    merged = jobs.update_merge(spark, sf001)
    assert got == C.spark_rows(merged.select(*cols), cols)


def test_daily_final_states_equal_batch_definition(spark, sf001):
    streamed = jobs.streaming_daily_final_states(spark, sf001)
    feed = jobs.updates(spark, sf001).filter(F.col("state").isin(0, 1))
    first = keep_first(feed.withColumn("us", F.unix_micros("scraped_at")), ["id"], ["us"])
    day = F.date_from_unix_date(F.floor(F.col("us") / 86_400_000_000).cast("int"))
    batch = first.groupBy(day.alias("scrape_date"), "state").agg(F.count(F.lit(1)).alias("finished_campaigns"))
    cols = ["scrape_date", "state", "finished_campaigns"]
    assert C.spark_rows(streamed, cols) == C.spark_rows(batch, cols)


def _split_feed(spark, sf001, folder, parts):
    """Copy the feed into ``parts`` files by arrival position, written one after another."""
    import time

    feed = jobs.updates(spark, sf001)
    n = feed.count()
    bounds = [n * i // parts for i in range(parts + 1)]
    paths = []
    for i in range(parts):
        part = feed.filter((F.col("row_position") >= bounds[i]) & (F.col("row_position") < bounds[i + 1]))
        path = f"{folder}/feed_{i}"
        part.drop("row_position").coalesce(1).write.parquet(path)
        paths.append(path)
        time.sleep(1.1)
    return paths


def test_upsert_stream_restarts_without_losing_or_repeating(spark, sf001, scratch):
    import glob
    import os
    import shutil

    from crowdlens.streaming import update_upsert as SU

    staging = f"{scratch}/staging"
    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    paths = _split_feed(spark, sf001, staging, 3)
    lay = jobs.layout(spark, sf001)
    jobs.load_raw_table(spark, sf001)
    log, ckpt = f"{scratch}/changelog", f"{scratch}/ckpt"

    def arrive(i):
        for f in sorted(glob.glob(f"{paths[i]}/*.parquet")):
            shutil.copy(f, f"{incoming}/feed_{i}_{os.path.basename(f)}")

    arrive(0)
    arrive(1)
    SU.start_update_upsert(spark, incoming, log, ckpt, max_files_per_trigger=1).awaitTermination()
    arrive(2)
    SU.start_update_upsert(spark, incoming, log, ckpt, max_files_per_trigger=1).awaitTermination()
    streamed = SU.upserted_table(spark, lay.raw, log)
    cols = streamed.columns
    got = C.spark_rows(streamed, cols)
    merged = jobs.update_merge(spark, sf001)
    assert got == C.spark_rows(merged.select(*cols), cols)


def test_shard_stream_across_two_arrivals(spark, sf001, scratch):
    import os
    import shutil

    from crowdlens.streaming import shard_ingest as SI

    incoming = f"{scratch}/incoming"
    os.makedirs(incoming)
    out, ckpt = f"{scratch}/lake", f"{scratch}/ckpt"
    shutil.copy(f"{sf001}/campaign_shard_0.parquet", f"{incoming}/campaign_shard_0.parquet")
    SI.start_shard_ingest(spark, incoming, out, ckpt).awaitTermination()
    shutil.copy(f"{sf001}/campaign_shard_1.parquet", f"{incoming}/campaign_shard_1.parquet")
    os.utime(f"{incoming}/campaign_shard_1.parquet")
    SI.start_shard_ingest(spark, incoming, out, ckpt).awaitTermination()
    streamed = SI.ingested_table(spark, out)
    batch = jobs.ingest_shards(spark, sf001)
    cols = batch.columns
    assert C.spark_rows(streamed.select(*cols), cols) == C.spark_rows(batch, cols)


def _as_folders(spark, sf001, folder):
    """The tables as folders of two files each, the first shard written last."""
    for name in ("campaign_updates", "campaign_shard_1", "campaign_shard_0"):
        spark.read.parquet(f"{sf001}/{name}.parquet").repartition(2, "id").write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_daily_final_states_of_a_feed_in_several_files(spark, sf001, scratch):
    days = jobs.streaming_daily_final_states(spark, _as_folders(spark, sf001, scratch))
    expected = jobs.streaming_daily_final_states(spark, sf001)
    assert C.spark_rows(days, days.columns) == C.spark_rows(expected, days.columns)


def test_shards_in_several_files_are_taken_in_order_whatever_their_times(spark, sf001, scratch):
    data = _as_folders(spark, sf001, scratch)
    streamed, batch = jobs.streaming_shard_ingest(spark, data), jobs.ingest_shards(spark, data)
    assert C.spark_rows(streamed, batch.columns) == C.spark_rows(batch, batch.columns)


def test_upsert_of_a_feed_in_several_files_equals_merge(spark, sf001, scratch):
    data = _as_folders(spark, sf001, scratch)
    streamed, merged = jobs.streaming_update_upsert(spark, data), jobs.update_merge(spark, data)
    assert C.spark_rows(streamed, merged.columns) == C.spark_rows(merged, merged.columns)
