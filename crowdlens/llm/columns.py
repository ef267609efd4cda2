"""Adding computed columns to a DataFrame in Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bytes of a batch computed on at once, about, so that a worker's memory stays small.
SLICE_BYTES = 1 << 22


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows of about ``SLICE_BYTES``."""
    rows = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def give_back() -> None:
    """Return memory that a Python worker has freed to the system, which it would else keep for its later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # not every C library has it
    if trim:
        trim(0)


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """Drop columns whose names equal one of ``names`` in any case, so that new ones can take their place."""
    taken = {n.lower() for n in names}
    return df.select(*[f"`{c}`" for c in df.columns if c.lower() not in taken])


def add_columns(df: DataFrame, source: str | Sequence[str], ddl: str, compute: Callable[..., list[pa.Array]], done: Callable[[], None] = lambda: None) -> DataFrame:
    """Append the columns of ``ddl``, which ``compute`` makes from the source columns, batch by batch.

    A source column that ``df`` lacks is null.  A column of ``df`` that already has one of the
    new names is replaced.  Python workers outlive their tasks, so ``done`` is called at the end
    of each partition to let go of what ``compute`` has gathered.
    """
    sources = [source] if isinstance(source, str) else source
    rest = without(df, [f.name for f in T._parse_datatype_string(ddl)])
    width = len(rest.columns)
    present = {c.lower() for c in df.columns}
    kept = {c.lower(): i for i, c in enumerate(rest.columns)}
    sent = [c for c in sources if c.lower() not in kept]  # the others go to Python with the rest, not twice
    read = [(df[f"`{c}`"] if c.lower() in present else F.lit(None).cast("string")).alias(f"__{i}") for i, c in enumerate(sent)]
    places = [kept[c.lower()] if c.lower() in kept else width + sent.index(c) for c in sources]
    schema = T.StructType([*rest.schema.fields, *T._parse_datatype_string(ddl)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        try:
            for batch in batches:
                for part in slices(batch):
                    made = compute(*[part.column(i) for i in places])
                    yield pa.RecordBatch.from_arrays([*part.columns[:width], *made], names=schema.names)
        finally:
            done()
            give_back()

    return df.select(*[df[f"`{c}`"] for c in rest.columns], *read).mapInArrow(run, schema)
