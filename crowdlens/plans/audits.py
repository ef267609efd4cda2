"""Audits of the shards and the raw table: what dedup and staging leave out, and why."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.functions.numeric import pct
from crowdlens.functions.text import main_category, sub_category, trim_ws
from crowdlens.schema import DECLARED_TYPES, FINAL_STATES, SOURCE_COLUMN_NAMES
from crowdlens.sources.shards import ORDER_COLUMNS, read_shards



def is_final():
    return F.col("state").isin(*FINAL_STATES)


def staging_exclusion_report(raw: DataFrame) -> DataFrame:
    """Raw rows per reason staging keeps or drops them; the first reason that applies wins."""
    reason = (
        F.when(F.col("id").isNull(), F.lit("null_id"))
        .when(F.col("state").isNull(), F.lit("null_state"))
        .when(~is_final(), F.concat(F.lit("state_"), F.col("state").cast("string")))
        .otherwise(F.lit("kept"))
    )
    return raw.groupBy(reason.alias("reason")).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))


def raw_partition_profile(raw: DataFrame) -> DataFrame:
    """Rows, distinct categories and countries, and share of rows per launch-month partition."""
    per_month = raw.groupBy("launched_month").agg(
        F.count(F.lit(1)).cast("bigint").alias("row_count"),
        F.count_distinct("category").cast("bigint").alias("categories"),
        F.count_distinct("country").cast("bigint").alias("countries"),
    )
    total = F.sum("row_count").over(Window.partitionBy())
    return per_month.withColumn("share_pct", pct(F.col("row_count"), total)).orderBy(
        F.col("launched_month").asc_nulls_first()
    )


def _order_key():
    return F.struct(*[F.col(c) for c in ORDER_COLUMNS])


def keep_first_losses(tagged_rows: DataFrame) -> DataFrame:
    """Ids whose first row is unfinished although a later row of the id is finished.

    One aggregate per id with map-side partial aggregation; ``min_by`` picks
    the first row's state and the first finished row's state by scan order.
    """
    rows = tagged_rows.filter(F.col("id").isNotNull())
    final_order = F.when(is_final(), _order_key())
    per_id = rows.groupBy("id").agg(
        F.min_by("state", _order_key()).alias("kept_state"),
        F.min_by(F.when(is_final(), F.col("state")), final_order).alias("final_state"),
        F.count_if(is_final()).cast("bigint").alias("final_copies"),
    )
    lost = per_id.filter(
        ~F.coalesce(F.col("kept_state").isin(*FINAL_STATES), F.lit(False)) & (F.col("final_copies") > 0)
    )
    return lost.select("id", F.col("kept_state").cast("bigint"), F.col("final_state").cast("bigint"), "final_copies")


def duplicate_id_audit(tagged_rows: DataFrame) -> DataFrame:
    """Ids (NULL as one id) with two or more rows: copies, shards, distinct versions, kept state.

    Versions compare the 22 declared source columns both shards carry; grouping
    treats NULL as equal to NULL and NaN as equal to NaN, and the union has
    already widened numbers to a common type.  Ids are counted first, so only
    rows of repeated ids are compared column by column.
    """
    version_cols = [c for c in SOURCE_COLUMN_NAMES if c not in ("id", "ratio") and c in tagged_rows.columns]
    counts = tagged_rows.groupBy(F.col("id").alias("_id")).agg(
        F.count(F.lit(1)).alias("copies"), F.count_distinct("shard_ordinal").cast("int").alias("shards")
    )
    repeated = counts.filter(F.col("copies") >= 2)
    rows = tagged_rows.join(repeated, tagged_rows["id"].eqNullSafe(repeated["_id"]))
    per_version = rows.groupBy("id", "copies", "shards", *version_cols).agg(F.min(_order_key()).alias("first_at"))
    return per_version.groupBy("id", "copies", "shards").agg(
        F.count(F.lit(1)).cast("bigint").alias("distinct_versions"),
        F.min_by("state", F.col("first_at")).cast("bigint").alias("kept_state"),
    )


def shard_schema_drift(spark: SparkSession, shard_paths: Sequence[str]) -> DataFrame:
    """Per shard and column: type found, type declared, and missing / extra / drift / ok.

    Reads only the shards' Parquet footers.
    """
    declared = {n: DECLARED_TYPES[n] for n in SOURCE_COLUMN_NAMES}
    rows = []
    for shard in read_shards(spark, shard_paths):
        found = {f.name: f.dataType for f in shard.frame.schema.fields}
        names = list(found) + [n for n in declared if n not in found]
        for name in names:
            f_t = found[name].simpleString() if name in found else None
            d_t = declared[name].simpleString() if name in declared else None
            if f_t is None:
                status = "missing"
            elif d_t is None:
                status = "extra"
            elif f_t != d_t:
                status = "drift"
            else:
                status = "ok"
            rows.append((shard.ordinal, name, f_t, d_t, status))
    schema = T.StructType(
        [
            T.StructField("shard_ordinal", T.IntegerType()),
            T.StructField("column_name", T.StringType()),
            T.StructField("found_type", T.StringType()),
            T.StructField("declared_type", T.StringType()),
            T.StructField("status", T.StringType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def launch_range_read(raw: DataFrame, first: str, last: str) -> DataFrame:
    """Raw rows launched from ``first`` to ``last`` (inclusive UTC dates).

    The filter on ``launched_month`` prunes month partitions wholly outside the
    range; the filter on ``launched_date`` keeps exactly the rows in it.
    """
    lo, hi = F.to_date(F.lit(first)), F.to_date(F.lit(last))
    months = F.col("launched_month").between(F.trunc(lo, "month"), F.trunc(hi, "month"))
    return raw.filter(months & F.col("launched_date").between(lo, hi))


def category_spelling_report(raw: DataFrame) -> DataFrame:
    """Category values that mean the same main and sub category but are spelled in several ways.

    Values are counted first; families of equal meaning are then found among the distinct values.
    ``needs_trim`` marks those that the marts count apart from the clean spelling.
    """
    category = F.col("category")
    main, sub = F.get(F.split(category, "/"), 0), F.get(F.split(category, "/"), 1)
    counts = raw.filter(category.isNotNull()).groupBy("category").agg(F.count("*").alias("row_count"))
    values = counts.select(
        "category", F.lower(trim_ws(main)).alias("clean_main"), F.lower(trim_ws(sub)).alias("clean_sub"),
        main_category(category).alias("main_category"), sub_category(category).alias("sub_category"), "row_count",
        F.concat_ws("/", main, sub).alias("_spelling"),
    )
    family = Window.partitionBy("clean_main", "clean_sub")
    several = values.withColumn("_several", F.min("_spelling").over(family) != F.max("_spelling").over(family)).filter("_several")
    clean = F.col("main_category").eqNullSafe(F.col("clean_main")) & F.col("sub_category").eqNullSafe(F.col("clean_sub"))
    return several.withColumn("needs_trim", ~clean).drop("_spelling", "_several")
