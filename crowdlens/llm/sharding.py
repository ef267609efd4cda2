"""Placing records into weighted shards by rendezvous hashing, with DataFrame functions only."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts into which each shard's rows are cut by hash while they are numbered.
PARTS = 4096


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard, from 0, that wins the draw for ``key``.

    Every shard draws an exponential waiting time for every key, at a rate equal to its weight,
    and the shortest wins.  A draw depends on the key and the shard alone, so a new shard takes
    its share from all others and moves nothing between them.  Null keys count as one key.
    """
    draws = []
    for shard, weight in enumerate(weights):
        if not weight > 0:
            raise ValueError("every shard needs a weight above 0")
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((-F.log(uniform) / F.lit(float(weight))).alias("wait"), F.lit(shard).alias("shard")))
    return draws[0]["shard"] if len(draws) == 1 else F.least(*draws)["shard"]


def number_slots(df: DataFrame, shard: str, key: str, into: str = "slot") -> DataFrame:
    """Number the rows of each shard from 0 without a gap, in an order that mixes the keys.

    A shard is never sorted as a whole: its rows are cut into parts by a hash of the key, each
    part is numbered alone, and the counts of the parts before it are added.
    """
    part = F.pmod(F.xxhash64(F.lit("slot"), F.col(key)), F.lit(PARTS)).cast("int")
    counts = df.groupBy(F.col(shard).alias("__shard"), part.alias("__part")).agg(F.count("*").alias("__n"))
    before = Window.partitionBy("__shard").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("__shard", "__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__before"))
    own = Window.partitionBy("__row_shard", "__row_part").orderBy(F.xxhash64(F.col(key)), key)
    rows = df.withColumns({"__row_shard": F.col(shard), "__row_part": part})
    rows = rows.withColumn("__own", F.row_number().over(own) - 1)
    joined = rows.join(counts, (F.col("__row_shard") == F.col("__shard")) & (F.col("__row_part") == F.col("__part")))
    return joined.select(*[df[f"`{c}`"] for c in df.columns if c.lower() != into.lower()], (F.col("__before") + F.col("__own")).cast("long").alias(into))
