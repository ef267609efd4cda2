"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.shared import stored


def components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a``, ``b``) the smallest node it can reach.

    Each step gives a node the smallest label among its neighbours, then that label's own label,
    so the steps grow with the logarithm of the longest path.  Labels are written between steps.
    Returns ``node`` and ``component``.
    """
    both = stored(links.select("a", "b").unionAll(links.select("b", "a")).filter("a <> b").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.b == labels.node).groupBy(F.col("a").alias("node")).agg(F.min("component").alias("near"))
        lower = labels.join(near, "node").select("node", "component", F.least("component", "near").alias("lower"))
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("above"))
        step = lower.join(heads, lower.lower == heads["head"], "left").select("node", "component", F.least("lower", "above").alias("next"))
        step = stored(step, "labels")
        labels = step.select("node", F.col("next").alias("component"))
        if step.filter("next <> component").isEmpty():
            return labels
