"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur.  Each of the fingerprint's samples
draws, for every word, two gamma variates and a uniform one that depend on the word alone, and
from them and the weight a waiting time; the word with the shortest time, at a quantised weight,
is the sample.  Two texts share a sample with the chance of their generalised Jaccard
similarity: the sum of the smaller weights over the sum of the larger ones.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.shared import stored
from crowdlens.llm.words import blocks, distinct, mix

SAMPLES = 64
#: Bytes kept of each sample: samples that differ look alike once in 65,536 times.
SAMPLE_BYTES = 2


def _uniform(h: np.ndarray, salt: int) -> np.ndarray:
    return ((mix(h + np.uint64(salt * 0x9E3779B97F4A7C15 % (1 << 64))) >> np.uint64(40)).astype(np.float32) + np.float32(0.5)) / np.float32(1 << 24)


def fingerprints(texts: pa.Array, samples: int = SAMPLES) -> np.ndarray:
    """The fingerprint of each text, one row of bytes each; texts without a word have zeros."""
    out = np.zeros((len(texts), samples), np.uint16)
    for b in blocks(texts):
        h, count, start = distinct(b.hashes(), b.row, b.rows)
        full = np.flatnonzero(np.diff(start))
        if not len(full):
            continue
        word, at = np.unique(h, return_inverse=True)
        log_count = np.log(count).astype(np.float32)
        often = np.flatnonzero(count > 1)
        for k in range(samples):
            rate = -np.log(_uniform(word, 5 * k + 1) * _uniform(word, 5 * k + 2))
            level = -np.log(_uniform(word, 5 * k + 3) * _uniform(word, 5 * k + 4))
            shift = _uniform(word, 5 * k + 5)
            log_level = np.log(level)
            time = (log_level - rate * (1 - shift))[at]  # a word that occurs once stands at step 0
            r, s = rate[at[often]], shift[at[often]]
            time[often] = log_level[at[often]] - r * (np.floor(log_count[often] / r + s) - s + 1)
            least = np.minimum.reduceat(time, start[full])
            out[b.first + full, k] = (mix(least.view(np.uint32).astype(np.uint64)) >> np.uint64(48)).astype(np.uint16)
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal samples: an estimate of the generalised Jaccard similarity of two texts."""
    return (a == b).mean(axis=-1)


def _hex(prints: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in prints.astype(">u2")]


FIELDS = "n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def compare_with_next(key: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Each text against its edited form, whose second half is the start of the next text, and against the next text."""
    edited = [t[: len(t) - len(t) // 2] + n[: len(t) // 2] for t, n in zip(texts, following)]
    own, changed, after = (fingerprints(pa.array(x, pa.large_string())) for x in (texts, edited, following[-1:]))
    after = np.concatenate([own[1:], after]) if texts[1:] == following[:-1] else fingerprints(pa.array(following, pa.large_string()))
    columns = [key, [len(t) for t in texts], [hashlib.sha256(t.encode()).hexdigest() for t in edited], _hex(own), _hex(changed), likeness(own, changed), likeness(own, after)]
    return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), *map(pa.array, columns[1:])], names=["doc_id", *(f.split()[0] for f in FIELDS.split(", "))])


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every document and a copy of it that is edited with the text of the next one.

    "Next" follows ``doc_id`` (nulls first, equal ids by text); after the last document comes the
    first.  The rows are sorted by range, so each task knows the next text of all its rows but
    the last; those few are matched across tasks afterwards.  A null text counts as empty.
    """
    sorted_docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    sorted_docs = sorted_docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    schema = f"doc_id long, {FIELDS}, part int, edge string, text string"
    width = len(FIELDS.split(", ")) + 1

    def edge(part: int, side: str, key, text: str) -> pa.RecordBatch:
        return pa.Table.from_pylist([{"doc_id": key, "part": part, "edge": side, "text": text}], arrow_schema).to_batches()[0]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, held = TaskContext.get().partitionId(), None
        for batch in batches:
            keys, texts = (c.to_pylist() for c in batch.columns)
            if not texts:
                continue
            if held is None:
                yield edge(part, "first", keys[0], texts[0])
            else:
                keys, texts = [held[0], *keys], [held[1], *texts]
            held = keys[-1], texts[-1]
            at = 0
            while at < len(texts) - 1:  # a few MB at a time
                stop, size = at, 0
                while stop < len(texts) - 1 and (stop == at or size < 1 << 22):
                    size += len(texts[stop])
                    stop += 1
                done = compare_with_next(keys[at:stop], texts[at:stop], texts[at + 1 : stop + 1])
                yield pa.RecordBatch.from_arrays([*done.columns, *(pa.nulls(stop - at, f.type) for f in list(arrow_schema)[width:])], schema=arrow_schema)
                at = stop
        if held is not None:
            yield edge(part, "last", *held)

    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow_schema = to_arrow_schema(_parse_datatype_string(schema))
    made = stored(sorted_docs.mapInArrow(run, schema), "fingerprints")

    # The last text of each task is followed by the first one of the next task that has rows.
    firsts = made.filter("edge = 'first'").select(F.col("part").alias("next_part"), F.col("text").alias("following"))
    ring = Window.orderBy("part")
    parts = made.filter("edge = 'first'").select("part")
    parts = parts.withColumn("next_part", F.coalesce(F.lead("part").over(ring), F.first("part").over(ring)))
    lasts = made.filter("edge = 'last'").select("doc_id", "text", "part").join(parts, "part").join(firsts, "next_part")

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, text, following in zip(*(c.to_pylist() for c in batch.columns)):
                yield compare_with_next([key], [text], [following])

    rest = lasts.select("doc_id", "text", "following").mapInArrow(finish, f"doc_id long, {FIELDS}")
    return made.filter("edge is null").select(rest.columns).unionAll(rest)
