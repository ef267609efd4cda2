"""Removing passages that repeat earlier documents, word for word.

A passage is a window of 50 consecutive words.  Any two documents that share one also share a
25-word block that starts at a multiple of 25 in the first of them.  So the blocks that lie side
by side in each document are the anchors, and every rolling run of 25 words is a probe.  Probes
that hit an anchor of another document mark where windows can repeat.  Only the windows around
hits are then compared as wholes, which extends each hit to the longest exact repeat.

The anchors that were hit are kept as bits of a table of fixed size.  In a very large corpus more
windows than needed pass it, which costs time but never changes the result.
"""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.columns import slices
from crowdlens.llm.shared import join_hot, sendable, stored
from crowdlens.llm.words import Block, blocks, inside_rows, windows

WINDOW, ANCHOR = 50, 25
#: Bits of the table of hit anchors, as a power of two: 16 MB.
TABLE_BITS = 27
#: Bytes of text whose probes one task compares, about.
PART_BYTES = 1 << 25
#: Texts of fewer bytes can't hold a window.
MIN_BYTES = 2 * WINDOW - 1
#: What tells a row from others: ids can be shared by different texts.
ROW = ["doc_id", "text_hash"]


def probes(texts: pa.Array, part_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct probes of a batch of texts: their part, and 30 more bits of hash with two flags.

    The flags say whether the run is an anchor, and whether more than one of the texts has it.
    """
    found, offset = [], 0
    for b in blocks(texts):
        h, inside = windows(b.hashes(), ANCHOR), inside_rows(b, ANCHOR)
        at = np.flatnonzero(inside)
        anchor = (at - b.word_offsets[b.row[at]]) % ANCHOR == 0
        found.append((h[at] >> np.uint64(34 - part_bits), b.row[at] + b.first, anchor))
    h, row, anchor = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(h, kind="stable")
    h, row, anchor = h[order], row[order], anchor[order]
    first = np.flatnonzero(np.concatenate([[True], h[1:] != h[:-1]])) if len(h) else np.zeros(0, np.int64)
    if not len(first):
        return np.zeros(0, np.int64), np.zeros(0, np.uint32)
    several = np.maximum.reduceat(row, first) != row[first]  # rows ascend within equal hashes
    flags = np.logical_or.reduceat(anchor, first) * 2 + several
    h = h[first]
    return (h >> np.uint64(30)).astype(np.int64), ((h & np.uint64((1 << 30) - 1)) << np.uint64(2)).astype(np.uint32) | flags.astype(np.uint32)


def hit_anchors(docs: DataFrame, part_bits: int) -> np.ndarray:
    """A bit for each anchor that a run of words in another text hits."""

    def send(batches):
        for batch in chain.from_iterable(map(slices, batches)):
            part, probe = probes(batch.column(0), part_bits)
            edge = np.concatenate([[0], np.flatnonzero(np.diff(part)) + 1, [len(part)]]) if len(part) else np.zeros(1, np.int64)
            packed = [probe[i:j].tobytes() for i, j in zip(edge, edge[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(part[edge[:-1]], pa.int64()), pa.array(packed, pa.binary())], names=["part", "probes"])

    def meet(batches):
        for batch in batches:
            bits = []
            for sent in batch.column(1):
                probe = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in sent.values]))
                first = np.flatnonzero(np.concatenate([[True], probe[1:] >> 2 != probe[:-1] >> 2]))
                several = (np.diff(np.append(first, len(probe))) > 1) | (np.bitwise_or.reduceat(probe, first) & 1 > 0)
                hit = probe[first][several & (np.bitwise_or.reduceat(probe, first) & 2 > 0)] >> 2
                table = np.zeros(1 << (TABLE_BITS - part_bits), bool)
                table[hit >> (30 - TABLE_BITS + part_bits)] = True
                bits.append(np.packbits(table).tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary())], names=["part", "bits"])

    sent = docs.select("text").mapInArrow(send, "part long, probes binary")
    parts = sent.groupBy("part").agg(F.collect_list("probes").alias("probes")).mapInArrow(meet, "part long, bits binary")
    table = np.zeros((1 << part_bits, 1 << (TABLE_BITS - part_bits - 3)), np.uint8)
    for row in parts.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
    return table.ravel()


def windows_at_hits(b: Block, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The windows of a block that hold a hit anchor: where each starts, and its hash."""
    words = b.hashes()
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    place = (windows(words, ANCHOR) >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    hit = (table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1
    hits = np.concatenate([[0], np.cumsum(hit)])
    n = len(words) - WINDOW + 1
    near = hits[WINDOW - ANCHOR + 1 :][:n] > hits[:n]
    at = np.flatnonzero(near & inside_rows(b, WINDOW))
    return at, windows(words, WINDOW)[at]


def repeated_windows(docs: DataFrame, table: np.ndarray) -> DataFrame:
    """The windows (``doc_id``, ``text_hash``, first word ``at``) that an earlier document holds too."""
    shared = docs.sparkSession.sparkContext.broadcast(table)

    def find(batches):
        for batch in chain.from_iterable(map(slices, batches)):
            ids, texts = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for b in blocks(batch.column(2)):
                at, h = windows_at_hits(b, shared.value)
                row = b.row[at]
                yield pa.RecordBatch.from_arrays([pa.array(ids[b.first + row]), pa.array(texts[b.first + row]), pa.array(at - b.word_offsets[row], pa.int32()), pa.array(h.view(np.int64))], names=["doc_id", "text_hash", "at", "window"])

    found = docs.select("doc_id", "text_hash", "text").mapInArrow(find, "doc_id long, text_hash long, at int, window long")
    found = stored(found, "windows")
    first = found.groupBy("window").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("first < last")
    return join_hot(found, stored(first, "repeated-windows"), ["window"], found.count()).filter("doc_id > first").select(*ROW, "at")


def cut(b: Block, removed: np.ndarray) -> list[bytes]:
    """What is left of each text of a block: the words not removed, joined by one space."""
    kept = np.flatnonzero(~removed)
    edge = np.zeros(len(b.data) + 1, np.int8)
    edge[b.start[kept]] = 1
    np.subtract.at(edge, b.end[kept], 1)
    chosen = np.cumsum(edge, dtype=np.int8).astype(bool)
    follows = kept[:-1][b.row[kept[1:]] == b.row[kept[:-1]]]  # another word is kept after these
    data = np.append(b.data, np.uint8(32))
    data[b.end[follows]] = 32
    chosen[b.end[follows]] = True
    left = data[chosen].tobytes()
    at = np.concatenate([[0], np.cumsum(chosen)])[b.offsets]
    return [left[i:j] for i, j in zip(at, at[1:])]


def _remaining(docs: DataFrame) -> DataFrame:
    """Count and cut each text by ``repeats``: the starts of repeated windows; null for a text that is repeated whole."""

    def run(batches):
        for batch in chain.from_iterable(map(slices, batches)):
            ids, texts, repeats = batch.columns
            offsets = repeats.offsets.to_numpy()
            at, whole = repeats.values.to_numpy(), repeats.is_null().to_numpy(zero_copy_only=False)
            for b in blocks(texts):
                rows = np.arange(b.first, b.first + b.rows)
                start = at[offsets[b.first] : offsets[b.first + b.rows]] + np.repeat(b.word_offsets[:-1], np.diff(offsets[b.first : b.first + b.rows + 1]))
                edge = np.zeros(len(b.start) + 1, np.int64)
                np.add.at(edge, start, 1)
                np.subtract.at(edge, start + WINDOW, 1)
                removed = (np.cumsum(edge[:-1]) > 0) | (whole[rows] & (b.n_words >= WINDOW))[b.row]
                yield pa.RecordBatch.from_arrays([ids.slice(b.first, b.rows), pa.array(b.n_words), pa.array(b.per_row(removed)), pa.array(cut(b, removed), pa.binary()).cast(pa.string())], names=["doc_id", "n_words", "n_removed", "kept_text"])

    return docs.select("doc_id", "text", "repeats").mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string")


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every word that lies in a window also found in a document with a smaller id.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_words``, ``n_removed`` and
    ``kept_text`` (the words left, joined by one space), one row per row.  Windows are judged on
    the texts as they came.  A null text has no words; a row with a null id stays whole and
    removes nothing, and rows that share an id do not remove from each other.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    long_enough = docs.filter((F.octet_length("text") >= MIN_BYTES) & F.col("doc_id").isNotNull())
    keys = stored(long_enough.select(*ROW, F.octet_length("text").alias("size"), F.xxhash64(F.lit(1), "text").alias("b")), "text-keys")
    part_bits = min(20, max(3, int(keys.agg(F.sum("size")).first()[0] or 0) // PART_BYTES).bit_length())

    # Exact copies are known by their text's hash; only the first of them takes part in the search.
    first = keys.groupBy("text_hash", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("first < last")
    copies = stored(join_hot(keys, stored(first, "copied"), ["text_hash", "b"], keys.count()).filter("doc_id > first").select(*ROW).distinct(), "copies")
    copies_ = sendable(copies)
    distinct = long_enough.join(copies_, ROW, "left_anti")
    found = repeated_windows(distinct, hit_anchors(distinct, part_bits))
    repeats = stored(found.groupBy(*ROW).agg(F.collect_list("at").alias("repeats")), "repeats")

    touched = sendable(stored(repeats.select(*ROW), "repeat-ids"))
    none = F.array().cast("array<int>")
    parts = [
        docs.join(copies_, ROW).withColumn("repeats", F.lit(None).cast("array<int>")),
        docs.join(touched, ROW).join(repeats, ROW),
        docs.join(copies_, ROW, "left_anti").join(touched, ROW, "left_anti").withColumn("repeats", none),
    ]
    return _remaining(parts[0].unionByName(parts[1]).unionByName(parts[2]))
