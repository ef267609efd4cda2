"""Scan an ordered list of campaign shards and combine them by column name.

Each shard is a Parquet file (or folder) read with its own schema, because the
shards disagree on types (``backers_count`` is int in one and bigint in the
other, ``converted_pledged_amount`` bigint against double).  Every row is tagged
with its shard's 0-based position in the list and its 0-based row position in
its file, captured at the scan, so that "first row" has a meaning later on.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crowdlens.functions.reuse import per_context, schema_key
from crowdlens.schema import ROW_POSITION, SHARD_ORDINAL
from crowdlens.sources.fs import source_files

SOURCE_FILE = "source_file"
# Ordering that defines "first": shard, then file, then row within the file.
ORDER_COLUMNS = (SHARD_ORDINAL, SOURCE_FILE, ROW_POSITION)


@dataclass(frozen=True)
class Shard:
    ordinal: int
    path: str | Sequence[str]
    frame: DataFrame  # the shard as read, with its own schema and no tags


def _is_missing_path(err: AnalysisException) -> bool:
    condition = err.getCondition() if hasattr(err, "getCondition") else err.getErrorClass()
    return condition == "PATH_NOT_FOUND"


def read_shards(spark: SparkSession, paths: Sequence[str | Sequence[str]]) -> list[Shard]:
    """Open each shard in order; an absent path is skipped, any other error is raised.

    A shard may also be given as a list of its files, none of which may be missing.
    The ordinal is the position in ``paths``, so a skipped shard leaves a gap.
    Raises ``FileNotFoundError`` when no shard is present.
    """
    shards: list[Shard] = []
    for ordinal, path in enumerate(paths):
        try:
            frame = spark.read.parquet(*([path] if isinstance(path, str) else path))
        except AnalysisException as err:
            if isinstance(path, str) and _is_missing_path(err):
                continue
            raise
        shards.append(Shard(ordinal, path, frame))
    if not shards:
        raise FileNotFoundError(f"none of the campaign shards exists: {list(paths)}")
    return shards


def stored_bytes(spark: SparkSession, shards: Sequence[Shard]) -> int:
    """Size of all files of the shards."""
    paths = [p for s in shards for p in ([s.path] if isinstance(s.path, str) else s.path)]
    return sum(length for _, length, _ in source_files(spark, paths))


@per_context
def _tags(ordinal: int) -> list:
    return [
        "*",
        F.lit(ordinal).cast("int").alias(SHARD_ORDINAL),
        F.col("_metadata.file_path").alias(SOURCE_FILE),
        F.col("_metadata.row_index").alias(ROW_POSITION),
    ]


def tagged(shard: Shard) -> DataFrame:
    """The shard's rows with ``shard_ordinal``, ``source_file`` and ``row_position``."""
    return shard.frame.select(*_tags(shard.ordinal))


_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def _widen(a: T.DataType, b: T.DataType, column: str) -> T.DataType:
    """Common type of one column in two shards: int with bigint gives bigint,
    an integer type with double gives double; any other disagreement fails."""
    if a == b:
        return a
    if isinstance(a, _INTEGRAL) and isinstance(b, _INTEGRAL):
        return T.LongType()
    numeric = (*_INTEGRAL, T.DoubleType, T.FloatType)
    if isinstance(a, numeric) and isinstance(b, numeric):
        return T.DoubleType()
    raise TypeError(f"column {column!r} has irreconcilable types {a.simpleString()} and {b.simpleString()}")


def union_schema(frames: Sequence[DataFrame], leading: Sequence[str] = (), trailing: Sequence[str] = ()) -> list[tuple[str, T.DataType]]:
    """Union of all column names with their common types.

    Names are compared exactly.  Those in ``leading`` that occur come first and those in
    ``trailing`` last, in that order; the other names stand between in order of first appearance.
    """
    types: dict[str, T.DataType] = {}
    seen: list[str] = []
    for frame in frames:
        for field in frame.schema.fields:
            if field.name in types:
                types[field.name] = _widen(types[field.name], field.dataType, field.name)
            else:
                types[field.name] = field.dataType
                seen.append(field.name)
    between = [n for n in seen if n not in leading and n not in trailing]
    order = [n for n in [*leading, *between, *trailing] if n in types]
    return [(n, types[n]) for n in order]


@per_context
def _aligned(frame_schema: tuple, target: tuple) -> list:
    present = dict(frame_schema)
    out = []
    for n, t in target:
        if n not in present:
            out.append(F.lit(None).cast(t).alias(n))
        elif present[n] != t:
            out.append(F.col(n).cast(t).alias(n))
        else:
            out.append(n)
    return out


def union_by_name(frames: Sequence[DataFrame], leading: Sequence[str] = (), trailing: Sequence[str] = ()) -> DataFrame:
    """Union all rows by column name; a column a frame lacks is a typed NULL there.

    The frames are brought to one column order first and then united by position, since Spark
    would take names that differ only in case for one.
    """
    target = tuple((n, t.simpleString()) for n, t in union_schema(frames, leading, trailing))
    aligned = [frame.select(*_aligned(schema_key(frame.schema.fields), target)) for frame in frames]
    out = aligned[0]
    for frame in aligned[1:]:
        out = out.union(frame)
    return out


def shard_union(spark: SparkSession, paths: Sequence[str], leading: Sequence[str] = ()) -> DataFrame:
    """Every row of every present shard, tagged with its shard ordinal, file and row position."""
    shards = read_shards(spark, paths)
    return union_by_name([tagged(s) for s in shards], leading, ORDER_COLUMNS)
