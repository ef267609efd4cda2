"""Ingest campaign shard files as they arrive in a folder.

The stream watches the folder for new Parquet files (paths only; the file
source's checkpoint records which files were processed, so each file is
handled once, also across restarts).  A shard is one file, or a folder of
files that share a schema.  Each micro-batch reads its new shards
with their own schemas, in arrival order (modification time, then name),
ingests them exactly as the batch ingest does, drops ids already kept by an
earlier batch (NULL ids count as one id), and writes its rows to its own
folder ``arrival_batch=<batch id>`` of the output table.  A replayed batch
overwrites its own folder, so the output is exactly-once.
"""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crowdlens.plans.ingest import ingest_frame
from crowdlens.schema import RAW_COLUMNS, SOURCE_COLUMN_NAMES
from crowdlens.sources.shards import read_shards, stored_bytes, tagged, union_by_name
from crowdlens.sources.fs import arrivals, matching_folders, numbered

BATCH_COLUMN = "arrival_batch"
# Schema of the binary file source; only path and modification time are selected, so file
# contents are never read by the stream itself.
FILE_LISTING_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"

# Every batch is written with the same columns and types, whichever file comes first: the declared
# ones, but for the converted pledge, which some shards hold as a fraction.
STREAM_TYPES = {n: t.simpleString() for n, t in RAW_COLUMNS} | {"converted_pledged_amount": "double"}
STREAM_SCHEMA = ", ".join(f"{n} {t}" for n, t in STREAM_TYPES.items())


def _conform(df: DataFrame) -> DataFrame:
    return df.select(*[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in STREAM_TYPES.items()])


def kept_rows(spark: SparkSession, output_path: str, before_batch: int | None = None) -> DataFrame | None:
    """Rows written by batches earlier than ``before_batch`` (all batches when None)."""
    batches = [b for b in numbered(spark, output_path, BATCH_COLUMN) if before_batch is None or b < before_batch]
    if not batches:
        return None
    paths = [f"{output_path}/{BATCH_COLUMN}={b}" for b in batches]
    return spark.read.schema(f"{STREAM_SCHEMA}, {BATCH_COLUMN} int").option("basePath", output_path).parquet(*paths)


def arrived_shards(arrived: Sequence[tuple], folders: Collection[str] = (), first: Sequence[str] = ()) -> list[str | list[str]]:
    """The shards that (path, modification time) pairs of files make up, in the order in which they are ingested.

    Files under one of ``folders`` make up one shard, any other file is a shard of its own.  Shards
    come by the time of their first file, then by name; those named in ``first`` come before all
    others, in that order.
    """
    shards: dict[str, list[tuple]] = {}
    for path, time in arrived:
        folder = path.rpartition("/")[0]
        shards.setdefault(folder if folder in folders else path, []).append((time, path))

    def place(shard: str) -> tuple:
        name = shard.rpartition("/")[2]
        return first.index(name) if name in first else len(first), min(shards[shard])[0], shard

    return [sorted(path for _, path in shards[s]) if s in folders else s for s in sorted(shards, key=place)]


def process_files(spark: SparkSession, paths: Sequence[str | Sequence[str]], batch_id: int, output_path: str) -> None:
    """Ingest one batch of arrived shards, each a path or a list of files, and write its new ids to the batch's folder."""
    shards = read_shards(spark, paths)
    arrived = union_by_name([tagged(s) for s in shards], leading=SOURCE_COLUMN_NAMES)
    rows = _conform(ingest_frame(arrived, stored_bytes(spark, shards)))
    earlier = kept_rows(spark, output_path, before_batch=batch_id)
    if earlier is not None:
        seen = earlier.select(F.col("id").alias("_seen_id"))
        rows = rows.join(seen, rows["id"].eqNullSafe(seen["_seen_id"]), "left_anti")
    rows.write.mode("overwrite").parquet(f"{output_path}/{BATCH_COLUMN}={batch_id}")


def start_shard_ingest(
    spark: SparkSession,
    incoming_dir: str,
    output_path: str,
    checkpoint_path: str,
    glob: str = "*.parquet",
    available_now: bool = True,
    first: Sequence[str] = (),
) -> StreamingQuery:
    """Start the stream over ``incoming_dir``; files and folders matching ``glob`` are ingested as they arrive.

    Of the shards that arrive together, those named in ``first`` go first, in that order, whatever their times.
    """
    arriving = arrivals(incoming_dir, glob)
    files = spark.readStream.format("binaryFile").schema(FILE_LISTING_SCHEMA).load(arriving).select("path", "modificationTime")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        arrived = [tuple(r) for r in batch.collect()]
        if arrived:
            shards = arrived_shards(arrived, set(matching_folders(spark, arriving)), first)
            process_files(batch.sparkSession, shards, batch_id, output_path)

    writer = files.writeStream.foreachBatch(on_batch).option("checkpointLocation", checkpoint_path)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def ingested_table(spark: SparkSession, output_path: str) -> DataFrame:
    """The streamed lake rows: one row per id across all arrivals."""
    rows = kept_rows(spark, output_path)
    if rows is None:
        raise FileNotFoundError(f"no batch has been written to {output_path}")
    return rows.drop(BATCH_COLUMN)
