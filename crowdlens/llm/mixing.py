"""Mixing sources to target weights by weighted fair queueing, with DataFrame functions only.

Each source is a queue of its documents in shuffled order, repeated up to a limit.  A document's
virtual finish time is the number of its source's words up to its end, divided by the source's
target.  Serving all queues in the order of finish times keeps every stretch of the mix near the
target weights, and the budget is spent exactly at time 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.columns import without
from crowdlens.llm.shared import stored

#: Parts into which each source's documents are cut by hash while their words are summed.
PARTS = 4096

SPACE = r"\x20\x09-\x0D"


def word_count(text: Column) -> Column:
    """Words of a text, parted by ASCII white space; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(f"[^{SPACE}]+")), F.lit(0)).cast("long")


def cyclic_weights(sources: DataFrame, cycle: int = 3) -> DataFrame:
    """Weights 1, 2, ... ``cycle``, 1, 2, ... for the sources in code-point order, null last."""
    rank = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))
    return sources.withColumn("weight", (F.pmod(rank - 1, F.lit(cycle)) + 1).cast("double"))


def source_targets(sources: DataFrame, max_repeats: int = 3) -> DataFrame:
    """Share the sum of all ``source_size`` out by ``weight``: adds ``target``, one row per source.

    No target exceeds ``max_repeats`` times the source's size; what that leaves over goes to the
    other sources by weight.  Taken in the order of size over weight, the sources that reach
    their limit come first, and the share per weight is what remains when they have theirs.
    """
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing).partitionBy()
    ceiling = F.col("source_size") * F.lit(float(max_repeats))
    full_at = ceiling / F.col("weight")
    before = Window.orderBy(full_at, F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(ceiling).over(before), F.lit(0.0))
    weights = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    shares = sources.withColumns({"__full_at": full_at, "__share": left / weights})
    share = F.min(F.when(F.col("__full_at") >= F.col("__share"), F.struct("__full_at", "source", "__share"))).over(everything)["__share"]
    return shares.withColumn("target", F.least(ceiling, F.col("weight") * share)).drop("__full_at", "__share")


def schedule(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=cyclic_weights, max_repeats: int = 3, seed: int = 0) -> DataFrame:
    """Say for each document how many words the mix takes from it.

    Returns ``key``, ``source``, ``size`` (words), ``source_size``, ``target``, ``finish`` (the
    virtual finish time of its first serving) and ``taken``, one row per row of ``df``.  A null
    source is a source of its own; a null or empty text has no words.  The last document that a
    source's target reaches is taken up to the word that meets it, so each source gets its target
    to the word.  The order is drawn from the key, the size and ``seed``, so reruns agree.
    """
    drawn = F.xxhash64(F.lit(seed), F.col(key), F.col("size"))
    docs = df.select(F.col(f"`{key}`").alias(key), F.col(f"`{source}`").alias("source"), word_count(F.col(f"`{text}`")).alias("size"))
    docs = stored(docs.withColumn("__draw", drawn), "document-sizes").withColumn("__part", F.pmod("__draw", F.lit(PARTS)).cast("int"))

    parts = stored(docs.groupBy("source", "__part").agg(F.sum("size").alias("__words")), "source-parts")
    targets = source_targets(weights(parts.groupBy("source").agg(F.sum("__words").alias("source_size"))), max_repeats)
    earlier = Window.partitionBy("source").orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("__before", F.coalesce(F.sum("__words").over(earlier), F.lit(0)))
    parts = parts.join(targets.withColumnRenamed("source", "__s"), F.col("source").eqNullSafe(F.col("__s")))
    parts = parts.select(F.col("source").alias("__s"), F.col("__part").alias("__p"), "__before", "source_size", "target")

    own = Window.partitionBy("source", "__part").orderBy("__draw", key).rowsBetween(Window.unboundedPreceding, -1)
    rows = docs.withColumn("__own", F.coalesce(F.sum("size").over(own), F.lit(0)))
    rows = rows.join(parts, (F.col("__part") == F.col("__p")) & F.col("source").eqNullSafe(F.col("__s")))
    start = F.col("__before") + F.col("__own")
    taken = F.lit(0)
    for turn in range(max_repeats):
        left = F.round("target").cast("long") - start - F.col("source_size") * turn
        taken = taken + F.greatest(F.lit(0), F.least(F.col("size"), left))
    finish = F.try_divide((start + F.col("size")).cast("double"), F.col("target"))
    return rows.select(key, "source", "size", "source_size", "target", finish.alias("finish"), taken.cast("long").alias("taken"))


def mix(df: DataFrame, key: str = "doc_id", text: str = "text", source: str = "source", weights=cyclic_weights, max_repeats: int = 3, seed: int = 0, whole: bool = False) -> DataFrame:
    """The mix itself: rows of ``df`` in the order of their virtual finish times, up to the budget.

    A row comes as often as its source's queue reaches it.  The one document per source at which
    the target is met is cut after its last word taken; with ``whole`` it is served to its end, and
    the source exceeds its target by less than that document.  ``key`` must name a row; rows without
    a word, or with a null key, are not part of a mix.
    """
    plan = schedule(df, key, text, source, weights, max_repeats, seed).filter("taken > 0")
    plan = plan.select(F.col(key).alias("__key"), "size", "taken", "finish", "source_size", "target")
    turns = F.explode(F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")).cast("int") - 1)).alias("__turn")
    plan = plan.select("__key", "size", "taken", "finish", "source_size", "target", turns)
    served = F.least(F.col("size"), F.col("taken") - F.col("size") * F.col("__turn"))
    time = F.col("finish") + F.col("__turn") * F.col("source_size") / F.col("target")
    cut = F.lit(False) if whole else served < F.col("size")
    plan = plan.select("__key", served.alias("__served"), cut.alias("__cut"), time.alias("__time"))
    words = F.split(F.col(f"`{text}`"), f"(?<=[^{SPACE}])(?=[{SPACE}])", F.col("__served").cast("int") + 1)
    shortened = F.when(F.col("__cut"), F.array_join(F.slice(words, F.lit(1), F.col("__served").cast("int")), "")).otherwise(F.col(f"`{text}`"))
    mixed = df.join(plan, F.col(f"`{key}`") == F.col("__key")).withColumn(text, shortened)
    return without(mixed.orderBy("__time", "__key"), ["__key", "__served", "__cut", "__time"])
