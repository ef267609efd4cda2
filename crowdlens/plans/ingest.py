"""Ingest: campaign shards to the lake file, then the lake file to the raw table.

Ingest reads the shards in order, unions them by column name, keeps the wanted
source columns, keeps the first row per id (shard order, then file, then row
position; all NULL ids are one id), turns NaN into NULL, adds the UTC launch
date and writes the lake Parquet folder.  Load conforms the lake file to the
declared raw schema and replaces the month-partitioned raw table.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crowdlens.functions.numeric import nan_to_null
from crowdlens.functions.reuse import per_context, schema_key
from crowdlens.functions.timeparts import month_start, utc_date
from crowdlens.operators.dedup import keep_first_wide
from crowdlens.schema import (
    PARTITION_COLUMN,
    RAW_COLUMNS,
    REQUIRED_RAW_COLUMNS,
    SHARD_ORDINAL,
    SOURCE_COLUMN_NAMES,
)
from crowdlens.sources.fs import source_files
from crowdlens.sources.shards import ORDER_COLUMNS, read_shards, stored_bytes, tagged, union_by_name
from crowdlens.sources.tables import read_raw_table, write_clustered_by_month, write_table

log = logging.getLogger("crowdlens.ingest")


def select_wanted(df: DataFrame, wanted: Sequence[str] = SOURCE_COLUMN_NAMES, keep: Sequence[str] = ()) -> DataFrame:
    """Those wanted columns that exist, in list order, plus ``keep``; extras are dropped."""
    present = set(df.columns)
    return df.select(*[c for c in wanted if c in present], *[c for c in keep if c in present])


@per_context
def _clean_columns(schema: tuple) -> list:
    out = []
    for name, t in schema:
        if t in ("double", "float"):
            out.append(nan_to_null(F.col(name)).alias(name))
        elif t in ("tinyint", "smallint", "int"):
            out.append(F.col(name).cast("bigint").alias(name))
        else:
            out.append(name)
    return out


def clean_values(df: DataFrame) -> DataFrame:
    """NaN becomes NULL in floating columns and int columns widen to bigint; nothing else changes."""
    return df.select(*_clean_columns(schema_key(df.schema.fields)))


def with_launched_date(df: DataFrame) -> DataFrame:
    """Add the UTC calendar date of ``launched_at``; NULL when unconvertible or out of range."""
    if "launched_at" not in df.columns:
        return df
    return df.withColumn("launched_date", _launched_date())


@per_context
def _launched_date():
    return utc_date(F.col("launched_at").try_cast("bigint"))


def ingest_frame(tagged_rows: DataFrame, size: int = 0) -> DataFrame:
    """The lake rows from tagged, unioned shard rows (order columns still attached) of ``size`` bytes."""
    projected = select_wanted(tagged_rows, keep=ORDER_COLUMNS)
    deduped = keep_first_wide(clean_values(projected), "id", ORDER_COLUMNS, size)
    return with_launched_date(deduped).drop(*ORDER_COLUMNS)


@dataclass
class IngestResult:
    lake: DataFrame
    audit: dict[str, int] = field(default_factory=dict)


def ingest_shards(spark: SparkSession, shard_paths: Sequence[str], lake_path: str) -> IngestResult:
    """Ingest the shards into the lake folder at ``lake_path``, replacing it.

    The audit counts the rows per shard, combined and after dedup: the first two from
    the files' own row counts, the last during the write.
    """
    shards = read_shards(spark, shard_paths)
    unioned = union_by_name([select_wanted(tagged(s), keep=ORDER_COLUMNS) for s in shards], leading=SOURCE_COLUMN_NAMES)
    after = Observation("ingest_dedup")
    lake = ingest_frame(unioned, stored_bytes(spark, shards)).observe(after, F.count(F.lit(1)).alias("deduplicated"))
    write_table(lake, lake_path)
    counts = {r[SHARD_ORDINAL]: r["count"] for r in unioned.groupBy(SHARD_ORDINAL).count().collect()}
    audit = {f"shard_{s.ordinal}": counts.get(s.ordinal, 0) for s in shards}
    audit["combined"] = sum(counts.values())
    audit["deduplicated"] = int(after.get["deduplicated"])
    log.info("ingested %s into %s: %s", list(shard_paths), lake_path, audit)
    return IngestResult(spark.read.parquet(lake_path), audit)


def conform_raw(lake: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Conform lake rows to the declared 24-column raw schema and add ``launched_month``.

    A floating value going to bigint is rounded half away from zero first.  A
    missing declared column becomes a typed NULL, but a missing ``id`` or
    ``launched_at`` fails.  Columns named in ``keep`` are carried through unchanged.
    """
    present = {f.name for f in lake.schema.fields}
    missing = [c for c in REQUIRED_RAW_COLUMNS if c not in present]
    if missing:
        raise ValueError(f"the lake file lacks required columns {missing}")
    return lake.select(*_conform_columns(schema_key(lake.schema.fields)), *keep)


@per_context
def _conform_columns(schema: tuple) -> list:
    present = dict(schema)
    out = []
    for name, dtype in RAW_COLUMNS:
        want = dtype.simpleString()
        if name not in present:
            out.append(F.lit(None).cast(dtype).alias(name))
        elif present[name] == want:
            out.append(name)
        elif want == "bigint" and present[name] in ("double", "float"):
            out.append(F.round(F.col(name), 0).try_cast("bigint").alias(name))
        elif name == "launched_date":
            out.append(F.col(name).try_cast("date").alias(name))
        else:
            out.append(F.col(name).cast(dtype).alias(name))
    out.append(month_start(F.col("launched_date")).alias(PARTITION_COLUMN))
    return out


def load_raw_table(
    spark: SparkSession, lake_path: str, raw_path: str, loaded: Observation | None = None
) -> DataFrame:
    """Replace the raw table at ``raw_path`` with the conformed lake file; return the table.

    The loaded row count is observed during the write (as ``rows`` of
    ``loaded`` when given) and logged.
    """
    loaded = loaded or Observation("load_raw")
    size = sum(length for _, length, _ in source_files(spark, [lake_path]))
    write_clustered_by_month(conform_raw(spark.read.parquet(lake_path)), raw_path, loaded, size=size)
    log.info("loaded %s rows into %s", loaded.get["rows"], raw_path)
    return read_raw_table(spark, raw_path)
