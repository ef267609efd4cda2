"""Keep-first deduplication by key over ordered rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.functions.reuse import per_context


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per key: the row with the smallest ``order`` tuple, all columns unchanged.

    NULL keys form one group of their own, so at most one NULL-key row survives.
    ``row_number() = 1`` is planned as a window group limit, which trims every
    key to one row per map partition before the shuffle, so a hot key (all NULL
    ids, say) costs one row per input partition rather than all of its rows.
    The survivor is fixed by ``order``, never by partitioning.
    """
    rank, first = _rank_columns(tuple(keys), tuple(order))
    return df.withColumn("_keep_rank", rank).filter(first).drop("_keep_rank")


@per_context
def _rank_columns(keys: tuple, order: tuple):
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).asc() for c in order])
    return F.row_number().over(w), F.col("_keep_rank") == 1


#: Repeated keys are marked in so many cells, one bit each: a table of 8 MB at most, however many rows there are.
CELLS = 2**26
# Bytes of Parquet input whose keys one task counts in memory.
COUNTED_BYTES = 64_000_000


def keep_first_wide(df: DataFrame, key: str, order: Sequence[str], size: int = 0) -> DataFrame:
    """``keep_first`` for wide rows of which few share a key: only those are shuffled and sorted whole.

    A first pass over the key alone marks the cells of repeated keys.  Rows in unmarked cells are
    alone with their key and stay where they are.  The others, among them the few that share a cell
    with another key by chance, go through ``keep_first``; so the result is the same.  NULL keys go
    there uncounted.
    ``size``, when given, is the input's size in bytes: the keys of a large input are dealt to as many
    tasks as it takes for each to count its own without spilling.
    """
    keys = df.select(key).filter(F.col(key).isNotNull())
    tasks = size // COUNTED_BYTES
    if tasks > df.sparkSession.sparkContext.defaultParallelism:
        keys = keys.repartition(tasks, key)
    cell = F.pmod(F.xxhash64(key), F.lit(CELLS))
    repeated = keys.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).filter("_n > 1").select(cell.alias("_cell"))
    block, bit = F.bitmap_bucket_number("_cell"), F.bitmap_bit_position("_cell")
    marks = repeated.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_marks"))
    byte = F.conv(F.hex(F.expr("substring(_marks, cast(bitmap_bit_position(_cell) div 8 as int) + 1, 1)")), 16, 10).cast("int")
    marked = F.col(key).isNull() | F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    rows = df.withColumn("_cell", cell).join(F.broadcast(marks), block == F.col("_block"), "left")
    alone, shared = rows.filter(~marked).select(*df.columns), rows.filter(marked).select(*df.columns)
    return alone.unionAll(keep_first(shared, [key], order))
