"""Refresh runs: the ingestion layer, the mart layer, and validated full or incremental refreshes.

A refresh lays its tables out under one root folder:

``lake/``                 the lake Parquet folder written by ingest
``raw/``                  the month-partitioned raw table
``names/``                tables that later sessions read by name, the merged one among them
``marts/<mart name>/``    each published mart

Every table is replaced whole, so running again, or again after a stop at any
point, leaves the same tables.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.operators.quality import REPORT_COLUMNS
from crowdlens.plans.checks import mart_checks, staging_checks
from crowdlens.plans.ingest import conform_raw, ingest_shards, load_raw_table
from crowdlens.plans.marts import MART_BUILDERS, build_marts_one_pass, publish_marts
from crowdlens.plans.staging import stage_campaigns
from crowdlens.plans.updates import LAST_SCRAPED, merge_into_months, merge_updates, untouched
from crowdlens.sources.fs import completed_at, read_text, source_files, write_text
from crowdlens.sources.names import Names
from crowdlens.sources.tables import publish_view, read_raw_table, write_table

STAGING_VIEW = "staging_campaigns"
MODES = ("block", "report")


@dataclass(frozen=True)
class Layout:
    root: str

    @property
    def lake(self) -> str:
        return f"{self.root}/lake"

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def names(self) -> str:
        return f"{self.root}/names"

    @property
    def marts(self) -> str:
        return f"{self.root}/marts"


AUDIT_SCHEMA = T.StructType([T.StructField("stage", T.StringType()), T.StructField("row_count", T.LongType())])


def remember_sources(spark: SparkSession, raw_path: str, files: list) -> None:
    """Note beside the raw table's data which files it was loaded from."""
    write_text(spark, f"{raw_path}/_sources.json", json.dumps(files))


def is_current(spark: SparkSession, shard_paths: Sequence[str], layout: Layout) -> bool:
    """Whether the raw table was loaded whole from the shard files as they are now, whatever their times say."""
    known = read_text(spark, f"{layout.raw}/_sources.json") if completed_at(spark, layout.raw) else None
    return known is not None and json.loads(known) == source_files(spark, shard_paths)


def load_shards(spark: SparkSession, shard_paths: Sequence[str], layout: Layout) -> DataFrame:
    """Ingest the shards and replace the raw table; return the table."""
    files = source_files(spark, shard_paths)
    ingest_shards(spark, shard_paths, layout.lake)
    raw = load_raw_table(spark, layout.lake, layout.raw)
    remember_sources(spark, layout.raw, files)
    return raw


def refresh_ingestion_layer(spark: SparkSession, shard_paths: Sequence[str], layout: Layout) -> DataFrame:
    """Ingest then load; one audit row per stage: each shard, combined, deduplicated, loaded."""
    files = source_files(spark, shard_paths)
    result = ingest_shards(spark, shard_paths, layout.lake)
    loaded = Observation("refresh_load")
    load_raw_table(spark, layout.lake, layout.raw, loaded)
    remember_sources(spark, layout.raw, files)
    audit = dict(result.audit)
    audit["loaded"] = int(loaded.get["rows"])
    return spark.createDataFrame(list(audit.items()), AUDIT_SCHEMA)


MART_COUNT_SCHEMA = T.StructType([T.StructField("mart_name", T.StringType()), T.StructField("row_count", T.LongType())])


def refresh_mart_layer(spark: SparkSession, raw: DataFrame, layout: Layout) -> DataFrame:
    """Stage the raw table and replace all six marts; one row per mart with its row count."""
    staged = publish_view(stage_campaigns(raw), STAGING_VIEW)
    marts = publish_marts(spark, staged, layout.marts)
    counts = [(name, marts[name].count()) for name in MART_BUILDERS]
    return spark.createDataFrame(counts, MART_COUNT_SCHEMA)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("column_name", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("violations", T.LongType()),
        T.StructField("passed", T.BooleanType()),
    ]
)


def checked_marts(spark: SparkSession, raw: DataFrame, layout: Layout, mode: str = "block") -> DataFrame:
    """Stage and check ``raw``; unless a check fails in block mode, publish and check the marts.

    The staging report is computed first; in block mode a failed staging check
    returns it before any mart is written, so published marts stay as they were.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    staged = publish_view(stage_campaigns(raw), STAGING_VIEW)
    staging_report = staging_checks(staged).collect()
    if mode == "block" and not all(r["passed"] for r in staging_report):
        return spark.createDataFrame(staging_report, REPORT_SCHEMA)
    marts = publish_marts(spark, staged, layout.marts)
    mart_report = mart_checks(marts).collect()
    return spark.createDataFrame([*staging_report, *mart_report], REPORT_SCHEMA).select(*REPORT_COLUMNS)


def validated_refresh(
    spark: SparkSession, shard_paths: Sequence[str], layout: Layout, mode: str = "block"
) -> DataFrame:
    """Daily full refresh: ingest, load, stage, check, then marts and their checks."""
    raw = load_shards(spark, shard_paths, layout)
    return checked_marts(spark, raw, layout, mode)


#: Where the merged table is published.
MERGED = ("raw", "merged_campaigns")


def merged_campaigns(spark: SparkSession, updates: DataFrame, layout: Layout) -> DataFrame:
    """The loaded raw table with this feed and all earlier ones merged in.

    Each run builds on the last merged table and rewrites only the months that the feed changes.
    When the raw table was loaded anew since, the table is built afresh from it and the scrapes that
    the last one holds.  Readers see the last version until the new one is whole, and merging the
    same feed again leaves the same rows.
    """
    names, loaded = Names(spark, layout.names), str(completed_at(spark, layout.raw))
    last = names.entry(*MERGED)
    if last and last["note"] == loaded:
        return merge_into_months(names, *MERGED, updates)
    current = untouched(read_raw_table(spark, layout.raw))
    if last:
        current = current.unionByName(names.read(*MERGED).filter(F.col(LAST_SCRAPED).isNotNull()))
    return names.publish_months(*MERGED, merge_updates(current, updates), note=loaded)


#: Where the table of the last delivery is published.
DELIVERED = ("raw", "delivered_campaigns")


def deliver_shards(spark: SparkSession, shard_paths: Sequence[str], taken_at: dt.datetime, updates: DataFrame, layout: Layout) -> DataFrame:
    """Load shards that were taken at a moment, then merge the scrapes taken after it.

    Changed files, whatever their dates, replace the whole table: earlier scrapes are older than the
    shards and leave no trace.  Files that are loaded already keep their moment, and only scrapes
    that the table lacks change it.  Readers see the last version until the new one is whole.
    """
    names, files = Names(spark, layout.names), source_files(spark, shard_paths)
    last = names.entry(*DELIVERED)
    known = json.loads(last["note"]) if last else {}
    if known.get("files") == files:
        since = dt.datetime.fromisoformat(known["taken_at"])
        return merge_into_months(names, *DELIVERED, updates.filter(F.col("scraped_at") > F.lit(since)))
    loaded = conform_raw(ingest_shards(spark, shard_paths, layout.lake).lake)
    merged = merge_updates(untouched(loaded), updates.filter(F.col("scraped_at") > F.lit(taken_at)))
    return names.publish_months(*DELIVERED, merged, note=json.dumps({"files": files, "taken_at": taken_at.isoformat()}))


def incremental_refresh(
    spark: SparkSession, updates: DataFrame, layout: Layout, mode: str = "block"
) -> DataFrame:
    """Merge the feed into the loaded raw table, then restage, check and rebuild the marts."""
    return checked_marts(spark, merged_campaigns(spark, updates, layout).drop(LAST_SCRAPED), layout, mode)


PUBLISHED_SCHEMA = T.StructType(
    [T.StructField("table_name", T.StringType()), *[T.StructField(n, T.LongType()) for n in ("row_count", "checks_run", "checks_failed")]]
)


def published_refresh(
    spark: SparkSession, shard_paths: Sequence[str], layout: Layout, raw_namespace: str = "raw", analytics_namespace: str = "analytics"
) -> DataFrame:
    """Daily full refresh that publishes every table under a name that later sessions can read.

    Publishes ``raw_campaigns``, the view ``staging_campaigns`` over it and the six marts, and checks
    them without stopping at a failed check; the report goes to ``check_report`` under the layout's
    root.  Each name switches to its new version at once.  Returns one row per name with its rows as
    read back, and how many checks ran and failed.
    """
    names = Names(spark, layout.names)
    ingest_shards(spark, shard_paths, layout.lake)
    names.publish_months(raw_namespace, "raw_campaigns", conform_raw(spark.read.parquet(layout.lake)))
    staged = names.publish_view(analytics_namespace, STAGING_VIEW, "stage_campaigns", (raw_namespace, "raw_campaigns"))
    report = staging_checks(staged).collect()
    marts = {name: names.publish_table(analytics_namespace, name, mart) for name, mart in build_marts_one_pass(staged).items()}
    report += mart_checks(marts).collect()
    write_table(spark.createDataFrame(report, REPORT_SCHEMA), f"{layout.root}/check_report")

    counts = None
    for namespace, name in [(raw_namespace, "raw_campaigns"), *[(analytics_namespace, n) for n in (STAGING_VIEW, *marts)]]:
        count = names.read(namespace, name).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
        counts = count if counts is None else counts.unionAll(count)
    failed = lambda name: [not r["passed"] for r in report if r["table_name"] == name]
    rows = [(r["table_name"], r["row_count"], len(failed(r["table_name"])), sum(failed(r["table_name"]))) for r in counts.collect()]
    return spark.createDataFrame(rows, PUBLISHED_SCHEMA)
