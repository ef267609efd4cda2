"""Tables kept for the length of a session, in the folder that all executors share."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and go on from the written rows, so later steps don't repeat its work.

    The table lies under ``spark.checkpoint.dir`` and survives lost executors; it is deleted when
    the session ends.
    """
    spark = df.sparkSession
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    path = f"{root.rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    return spark.read.schema(df.schema).parquet(path)


#: Up to so many ids (8 bytes each) are sent to every executor; more are joined by shuffle.
MAX_SENT_IDS = 1_000_000


def sendable(ids: DataFrame) -> DataFrame:
    """Mark a table of ids for broadcast if it is known to be small; else leave the join to the planner."""
    return F.broadcast(ids) if ids.count() <= MAX_SENT_IDS else ids


#: Keys that more rows than this share are joined apart; at most ``MOST_HOT`` keys are.
HOT_ROWS, MOST_HOT = 1000, 100_000


def hot_above(total: int) -> int:
    """Of ``total`` rows, how many a key may have before it is treated apart."""
    return max(HOT_ROWS, total // MOST_HOT)


def join_hot(rows: DataFrame, table: DataFrame, on: list[str], total: int) -> DataFrame:
    """Inner join of ``rows`` with a table of one row per key and its number of rows, ``n``.

    Keys that many of the ``total`` rows share would gather them in one task.  So these keys are
    sent to all tasks, and only rows of other keys are shuffled.  No more than ``MOST_HOT`` keys
    can be that frequent.  Both inputs are read twice, so they should be written tables.
    """
    often = F.col("n") > hot_above(total)
    hot = F.broadcast(table.filter(often))
    apart = rows.join(hot, on)
    return apart.unionByName(rows.join(hot.select(*on), on, "left_anti").join(table.filter(~often), on))
