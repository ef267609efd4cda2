"""Path-based tables: the lake file, the raw table and published marts.

A table is a Parquet folder replaced whole on every write, so a rerun after a
stop leaves the same table.  Publishing also registers the folder under a name
in the session catalog as a temporary view.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.schema import CLUSTER_COLUMNS, PARTITION_COLUMN, RAW_SCHEMA

# Upper bound on rows per written file, so one large month never becomes one huge file.
MAX_RECORDS_PER_FILE = 5_000_000
# Bytes of Parquet input that one task sorts in memory.
SORTED_BYTES = 16_000_000


def shared_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (), mode: str = "overwrite") -> None:
    writer = df.write.mode(mode).option("maxRecordsPerFile", MAX_RECORDS_PER_FILE)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def publish_table(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, register it as ``name`` and return it."""
    write_table(df, path)
    table = spark.read.parquet(path)
    table.createOrReplaceTempView(name)
    return table


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Publish a query as a view, recomputed on every read."""
    df.createOrReplaceTempView(name)
    return df


def write_clustered_by_month(
    df: DataFrame, path: str, observation: Observation | None = None, then_by: Sequence[str] = (), mode: str = "overwrite",
    size: int = 0,
) -> None:
    """Write ``df`` partitioned by launch month and ordered by category, then country.

    Range partitioning on (month, category, country, id) spreads one large month, or
    one large country within it, over several tasks while keeping each task's rows a contiguous, sorted slice, so
    files in a month partition are clustered and no single task writes a month.
    ``observation``, when given, counts the written rows after the shuffle,
    where each row passes once (the range sampling pass reads the input again).
    ``then_by`` names further partition columns within the month.
    ``size``, when given, is the input's size in bytes: a large input is dealt to as many tasks as
    it takes for each to sort its rows without spilling.
    """
    keys = [PARTITION_COLUMN, *CLUSTER_COLUMNS]
    tasks = size // SORTED_BYTES
    dealt = [tasks] if tasks > df.sparkSession.sparkContext.defaultParallelism else []
    laid_out = df.repartitionByRange(*dealt, *[F.col(k).asc_nulls_first() for k in [*keys, "id"]]).sortWithinPartitions(*keys)
    if observation is not None:
        laid_out = laid_out.observe(observation, F.count(F.lit(1)).alias("rows"))
    write_table(laid_out, path, [PARTITION_COLUMN, *then_by], mode)


LOADED_SCHEMA = T.StructType([*RAW_SCHEMA.fields, T.StructField(PARTITION_COLUMN, T.DateType(), True)])


def read_raw_table(spark: SparkSession, path: str) -> DataFrame:
    """The month-partitioned raw table, with its declared schema."""
    return spark.read.schema(LOADED_SCHEMA).parquet(path)
