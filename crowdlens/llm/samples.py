"""Bounded samples of documents, for fitting models on the driver."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.shared import stored

#: Texts up to this size are drawn alike; a class short of them is filled up from its shortest longer texts on.
USUAL_BYTES = 1 << 15
#: Texts of one class that reach the driver, about; one text always may.
CLASS_BYTES = 1 << 25


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, columns: list[str]) -> pa.Table:
    """Up to ``per_class`` labelled rows of each class, drawn by a hash of the id, with their texts.

    Labels other than 0 and 1, null ids and null texts are left out.  Columns of ``docs`` other
    than ``doc_id`` and ``columns`` don't matter.  The sample is the only data that reaches the
    driver.  Adds ``weight``: labelled rows of the class for each one drawn.
    """
    docs = docs.select(F.col("doc_id").alias("__id"), *columns)
    known = labels.select(F.col("doc_id").alias("__labelled"), F.col(label).cast("int").alias("label")).filter("label in (0, 1)")
    sizes = docs.filter("text is not null").select("__id", F.octet_length("text").alias("__size"))
    sizes = stored(sizes.join(known, F.col("__id") == F.col("__labelled")).select("__id", "label", "__size"), "labelled-sizes")
    total = {r["label"]: r["n"] for r in sizes.groupBy("label").agg(F.count("*").alias("n")).collect()}
    order = [F.greatest("__size", F.lit(USUAL_BYTES)), F.xxhash64(F.lit("sample"), "__id"), "__id"]
    before = F.coalesce(F.sum("__size").over(Window.partitionBy("label").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    drawn = [sizes.filter(F.col("label") == y).orderBy(*order).limit(per_class) for y in (0, 1)]
    picked = drawn[0].unionAll(drawn[1]).withColumn("__before", before).filter(F.col("__before") < CLASS_BYTES)
    rows = docs.join(F.broadcast(picked.select("__id", "label").distinct()), "__id").filter("text is not null")
    table = rows.select(F.col("__id").alias("doc_id"), "label", *columns).toArrow().combine_chunks().sort_by("doc_id")
    drawn_of = {y: table.column("label").to_pylist().count(y) for y in total}
    weight = [max(1.0, total[y] / drawn_of[y]) for y in table.column("label").to_pylist()]
    return table.append_column("weight", pa.array(weight, pa.float64()))
