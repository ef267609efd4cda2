"""Loading shuffles whole rows only where it must."""

import re

from pyspark.sql import functions as F

from crowdlens.operators.dedup import COUNTED_BYTES, keep_first, keep_first_wide
from crowdlens.plans.ingest import ingest_frame
from crowdlens.schema import PARTITION_COLUMN
from crowdlens.sources.shards import ORDER_COLUMNS
from crowdlens.sources.tables import SORTED_BYTES, write_clustered_by_month
from tests import compare as C


def _rows(spark, key):
    """1000 shard rows in 4 partitions; ``state`` holds each row's partition."""
    n = F.col("n")
    return spark.range(0, 1000, 1, 4).withColumnRenamed("id", "n").select(
        F.expr(key).alias("id"), F.floor(n / 250).alias("state"), F.lit(0).alias("shard_ordinal"),
        F.lit("f").alias("source_file"), (1000 - n).alias("row_position"),
    )


def test_rows_alone_with_their_id_are_not_shuffled(spark):
    lake = ingest_frame(_rows(spark, "n"))
    assert lake.count() == 1000
    assert lake.filter(F.spark_partition_id() != F.col("state")).count() == 0


def test_repeated_and_null_ids_keep_their_first_row(spark):
    for key in ("if(n % 10 = 0, n div 100, n)", "if(n % 3 = 0, NULL, -n)", "n div 7", "CAST(NULL AS bigint)"):
        rows = _rows(spark, key)
        expected = keep_first(rows, ["id"], ORDER_COLUMNS)
        assert C.spark_rows(keep_first_wide(rows, "id", ORDER_COLUMNS), rows.columns) == C.spark_rows(expected, rows.columns)


def test_ids_of_a_large_input_are_counted_in_more_tasks(spark):
    for key in ("if(n % 10 = 0, n div 100, n)", "if(n % 3 = 0, NULL, -n)"):
        rows = _rows(spark, key)
        lake = ingest_frame(rows, size=20 * COUNTED_BYTES)
        plan = lake._jdf.queryExecution().executedPlan().toString()
        assert re.search(r"hashpartitioning\(id#\d+L, 20\)", plan)
        expected = keep_first(rows, ["id"], ORDER_COLUMNS)
        assert C.spark_rows(lake, ["id", "state"]) == C.spark_rows(expected, ["id", "state"])


def test_a_large_input_is_sorted_in_more_tasks(spark, scratch):
    rows = spark.range(0, 1000, 1, 4).select(
        "id", F.lit("games").alias("category"), F.lit("US").alias("country"), F.lit("2020-01-01").cast("date").alias(PARTITION_COLUMN)
    )
    write_clustered_by_month(rows, f"{scratch}/small", size=SORTED_BYTES)
    write_clustered_by_month(rows, f"{scratch}/large", size=20 * SORTED_BYTES)
    files = [len(spark.read.parquet(f"{scratch}/{name}").inputFiles()) for name in ("small", "large")]
    assert files == [1, 20]
