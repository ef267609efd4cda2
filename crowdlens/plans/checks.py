"""Staging and mart checks, and the split of staged rows into clean and quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdlens.operators.quality import MART_CHECKS, STAGING_CHECKS, check_report, union_reports
from crowdlens.sources.tables import write_table


def staging_checks(staged: DataFrame) -> DataFrame:
    return check_report(staged, "staging_campaigns", STAGING_CHECKS)


def mart_checks(marts: dict[str, DataFrame]) -> DataFrame:
    return union_reports([check_report(marts[name], name, checks) for name, checks in MART_CHECKS.items()])


# Row-level reasons a staged row fails the staging checks, in report order.
def quarantine_reasons() -> list:
    return [
        ("null_campaign_id", F.col("campaign_id").isNull()),
        ("duplicate_id", F.col("campaign_id").isNotNull() & (F.col("_id_copies") > 1)),
        ("null_is_successful", F.col("is_successful").isNull()),
        ("null_main_category", F.col("main_category").isNull()),
        ("null_country_code", F.col("country_code").isNull()),
        ("duration_below_min", F.coalesce(F.col("campaign_duration_days") < 1, F.lit(False))),
        ("duration_above_max", F.coalesce(F.col("campaign_duration_days") > 120, F.lit(False))),
    ]


def with_failure_reasons(staged: DataFrame) -> DataFrame:
    """Staged rows with ``reasons``: the checks each row fails, empty when it passes all."""
    copies = F.count(F.lit(1)).over(Window.partitionBy("campaign_id"))
    flagged = staged.withColumn("_id_copies", copies)
    reasons = F.filter(
        F.array(*[F.when(pred, F.lit(name)) for name, pred in quarantine_reasons()]), lambda r: r.isNotNull()
    )
    return flagged.withColumn("reasons", reasons).drop("_id_copies")


def quarantine_invalid_campaigns(spark: SparkSession, staged: DataFrame, clean_path: str, quarantine_path: str) -> DataFrame:
    """Write passing rows, unchanged, to ``clean_path`` and failing rows with reasons to ``quarantine_path``.

    The flagged rows are checkpointed to the shared checkpoint folder first, so
    the staged rows (and whatever produces them) are computed once for both
    writes.  Returns one row per failing staged row and reason, read from the
    quarantine table.
    """
    flagged = with_failure_reasons(staged).checkpoint()
    write_table(flagged.filter(F.size("reasons") == 0).drop("reasons"), clean_path)
    write_table(flagged.filter(F.size("reasons") > 0), quarantine_path)
    failing = spark.read.parquet(quarantine_path)
    return failing.select(
        "campaign_id", F.explode("reasons").alias("reason"), "main_category", "country_code", "campaign_duration_days"
    )
