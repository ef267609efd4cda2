"""Removing strings that repeat earlier text byte for byte, by longest-previous-factor arrays.

A window is a string of 100 bytes.  A window's anchor is the smallest hash among its runs of 48
bytes, so equal windows have equal anchors wherever they stand.  Neighbouring windows mostly share
their anchor, and are sent on as one segment.  Segments with the same anchor meet in one task,
which sorts their suffixes: in suffix order, the nearest smaller positions before and after a
suffix hold its longest match with anything earlier.  Where that reaches 100 bytes, the window
is a repeat, and the first of all equal windows is never one.

Three things keep this small.  Anchors that occur once in all texts are told by a table of bits and
never sent.  In a very large corpus the table fills up, and up to five bytes are sent for each byte
of text, whatever its size.  Of equal segments only the first is sorted, since the others are repeats
in any case; most of those are told before anything is sent.  And anchors that stand in very many places, such as those in a
common line with ever new text around it, are replaced by a hash of each whole window.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.columns import SLICE_BYTES, slices
from crowdlens.llm.shared import join_hot, sendable, stored
from crowdlens.llm.words import mix

WINDOW, RUN = 100, 48
RUNS = WINDOW - RUN + 1  #: runs in a window
#: Windows hashed at once.
STRETCH = 1 << 18
#: Windows in one segment at most; periodic text can have one anchor throughout.
SEGMENT = 2048
#: Bytes of text whose anchors one task counts, about.
PART_BYTES = 1 << 28
#: Bits of the table of repeated anchors, as powers of two: one per 8 bytes of text between these limits.
FEWEST_BITS, MOST_BITS = 20, 28
#: An anchor is common if it is sent more often than this; at most so many anchors are taken as common.
COMMON, MOST_COMMON = 512, 100_000
#: A slice sends an anchor once more for so many places.
PLACES = 64
#: Bytes of segments that a task remembers, to tell repeats before sending them.
HELD_BYTES = 1 << 25
#: What tells a document from others: ids can be shared by different texts.
ROW = ["doc_id", "text_hash"]

_BYTE = np.random.default_rng(41).integers(1, 1 << 63, 256, dtype=np.int64).astype(np.uint64)
_ODD = [np.uint64(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB, 0x8EBC6AF09C88C6E3)]


def hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every string of ``size`` bytes, joined from those of half the length."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    h, n = _BYTE[data], 1
    for odd in _ODD:
        step = min(n, size - n)
        if not step:
            break
        h, n = h[: len(h) - step] * odd + h[step:], n + step
    return mix(h)


def extreme(x: np.ndarray, n: int, pick: np.ufunc) -> np.ndarray:
    """The smallest or largest of every ``n`` neighbouring values."""
    width = 1
    while width < n:
        step = min(width, n - width)
        x, width = pick(x[: len(x) - step], x[step:]), width + step
    return x


def stretches(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, int]]:
    """All windows of a column of texts, some at a time.

    Gives the bytes, which of their windows lie within one text, the first byte of each text, and
    where the bytes begin.  Neighbours overlap by what a window needs.
    """
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if data is not None else np.zeros(0, np.uint8)
    starts = offsets - offsets[0]
    for at in range(0, max(0, len(data) - WINDOW + 1), STRETCH):
        part = data[at : at + STRETCH + WINDOW - 1]
        inside = np.ones(len(part) - WINDOW + 1, bool)
        for edge in starts[np.searchsorted(starts, at, "right") : np.searchsorted(starts, at + len(part))] - at:
            inside[max(0, edge - WINDOW + 1) : edge] = False
        yield part, inside, starts, at


def anchors(part: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of bytes, and the anchor of every window; 0 for a window across two texts."""
    runs = hashes(part, RUN)
    return runs, np.where(inside, extreme(runs, RUNS, np.minimum), np.uint64(0))


def spread(anchor: np.ndarray) -> np.ndarray:
    """Anchors are the smallest of many hashes; this spreads them evenly again."""
    return anchor * np.uint64(0x9E3779B97F4A7C15)


def is_chosen(runs: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which runs are the anchor of some window."""
    edge = np.zeros(RUNS - 1, np.uint64)
    return runs == extreme(np.concatenate([edge, anchor, edge]), RUNS, np.maximum)


def repeated_anchors(docs: DataFrame, part_bits: int, table_bits: int, common: int) -> tuple[np.ndarray, np.ndarray]:
    """A bit for each anchor that stands in several places, and the common anchors (their first 32 bits).

    Each slice of the documents sends its anchors with a flag if it holds them twice, and once more per ``PLACES``.
    """
    low = 32 - part_bits

    def send(batches):
        for batch in chain.from_iterable(map(slices, batches)):
            found = [np.zeros(0, np.uint64), *(runs[is_chosen(runs, anchor)] for runs, anchor in (anchors(part, inside) for part, inside, _, _ in stretches(batch.column(0))))]
            value, n = np.unique(spread(np.concatenate(found)) >> np.uint64(32), return_counts=True)
            value, n = np.repeat(value, 1 + n // PLACES), np.repeat(n, 1 + n // PLACES)
            part = (value >> np.uint64(low)).astype(np.int64)
            packed = ((value & np.uint64((1 << low) - 1)) << np.uint64(1)).astype(np.uint32) | (n > 1).astype(np.uint32)
            edge = np.searchsorted(part, np.arange((1 << part_bits) + 1))
            used = np.flatnonzero(np.diff(edge))
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array([packed[edge[i] : edge[i + 1]].tobytes() for i in used], pa.binary())], names=["part", "anchors"])

    def meet(batches):
        for batch in batches:
            bits, often = [], []
            for part, sent in zip(batch.column(0).to_pylist(), batch.column(1)):
                value = np.sort(np.concatenate([np.frombuffer(x.as_buffer(), np.uint32) for x in sent.values]))
                first = np.flatnonzero(np.concatenate([[True], value[1:] >> 1 != value[:-1] >> 1]))
                n = np.diff(np.append(first, len(value)))
                own = value[first] >> 1
                table = np.zeros(1 << (table_bits - part_bits), bool)
                table[own[(n > 1) | (np.bitwise_or.reduceat(value, first) & 1 > 0)] >> (32 - table_bits)] = True
                bits.append(np.packbits(table).tobytes())
                often.append((own[n > common].astype(np.int64) + (part << low)).tolist())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits, pa.binary()), pa.array(often, pa.list_(pa.int64()))], names=["part", "bits", "common"])

    sent = docs.select("text").mapInArrow(send, "part long, anchors binary")
    parts = sent.groupBy("part").agg(F.collect_list("anchors").alias("anchors")).mapInArrow(meet, "part long, bits binary, common array<long>")
    table, often = np.zeros((1 << part_bits, 1 << (table_bits - part_bits - 3)), np.uint8), []
    for row in parts.toLocalIterator():
        table[row["part"]] = np.frombuffer(row["bits"], np.uint8)
        often += row["common"]
    return table.ravel(), np.array(sorted(often), np.uint64)


def segments(texts: pa.Array, table: np.ndarray, common: np.ndarray) -> Iterator[tuple[int, int, int, int, bool, bytes]]:
    """The windows of each text whose anchors stand in several places.

    Gives the text, the first window and how many there are, the anchor, whether it may stand
    twice in the segment, and the bytes.
    """
    shift = np.uint64(64 - (len(table) * 8).bit_length() + 1)
    for part, inside, starts, at in stretches(texts):
        runs, anchor = anchors(part, inside)
        key = spread(anchor)
        place = (key >> shift).astype(np.int64)
        wanted = inside & ((table[place >> 3] >> (7 - (place & 7)).astype(np.uint8)) & 1).astype(bool)
        smallest = anchor.copy() if len(common) else anchor
        if len(common) and wanted.any():
            short = key >> np.uint64(32)
            often = wanted & (common[np.minimum(np.searchsorted(common, short), len(common) - 1)] == short)
            anchor[often] = hashes(part, WINDOW)[often]
        chosen = np.flatnonzero(is_chosen(runs, smallest))
        again = np.zeros(len(runs) + 1, np.int64)
        again[chosen[1:][runs[chosen[1:]] == runs[chosen[:-1]]] + 1] = 1
        again = np.cumsum(again)
        first = np.flatnonzero(wanted & np.concatenate([[True], (anchor[1:] != anchor[:-1]) | ~wanted[:-1]]))
        last = np.flatnonzero(wanted & np.concatenate([(anchor[1:] != anchor[:-1]) | ~wanted[1:], [True]])) + 1
        row = np.searchsorted(starts, first + at, "right") - 1
        data = part.tobytes()
        twice = again[last + RUNS - 1] > again[first + 1]
        for r, i, end, a, two, start in zip(row.tolist(), first.tolist(), last.tolist(), anchor[first].view(np.int64).tolist(), twice.tolist(), (first + at - starts[row]).tolist()):
            for j in range(i, end, SEGMENT):
                n = min(SEGMENT, end - j)
                yield r, start + j - i, n, a, two, data[j : j + n + WINDOW - 1]


def suffix_ranks(data: np.ndarray, size: int) -> np.ndarray:
    """The rank of the first ``size`` bytes at every position among all strings of that length; equal ones share a rank."""
    rank, n = data.astype(np.uint64), 1
    while n < 8:  # up to 8 bytes are a number themselves
        rank, n = rank[:-n] << np.uint64(8 * n) | rank[n:], 2 * n
    while True:
        rank = np.unique(rank, return_inverse=True)[1].astype(np.uint64)
        if n == size:
            return rank
        step = min(n, size - n)
        rank, n = rank[: len(rank) - step] << np.uint64(32) | rank[step:], n + step


def smaller_before(positions: np.ndarray) -> np.ndarray:
    """For each place in a list of positions, the nearest place before it that holds a smaller one; -1 if none does."""
    near = np.arange(-1, len(positions) - 1)
    open_ = np.arange(len(positions))
    while len(open_):
        open_ = open_[near[open_] >= 0]
        open_ = open_[positions[near[open_]] > positions[open_]]
        near[open_] = near[near[open_]]  # all that lies between is larger still
    return near


def has_previous_factor(data: np.ndarray, starts: np.ndarray, size: int = WINDOW) -> np.ndarray:
    """Which of the strings of ``size`` bytes at ``starts`` (ascending) have an equal one at an earlier start.

    The longest match with an earlier suffix is with the nearest smaller position before or after
    it in suffix order.
    """
    rank = suffix_ranks(data, size)[starts]
    order = np.argsort(rank, kind="stable")
    by_rank = rank[order]
    before, after = smaller_before(order), len(order) - 1 - smaller_before(order[::-1])[::-1]
    matched = (before >= 0) & (by_rank[before] == by_rank)
    matched |= (after < len(order)) & (by_rank[np.minimum(after, len(order) - 1)] == by_rank)
    out = np.zeros(len(starts), bool)
    out[order] = matched
    return out


_FOUND = "doc_id long, text_hash long, at int, n int"


def repeated_windows(docs: DataFrame, table: np.ndarray, common: np.ndarray) -> DataFrame:
    """The windows that stand earlier too, as rows of ``n`` neighbours from byte ``at`` of a document on."""
    shared = docs.sparkSession.sparkContext.broadcast((table, common))
    sent = pa.schema([("doc_id", pa.int64()), ("text_hash", pa.int64()), ("at", pa.int32()), ("n", pa.int32()), ("anchor", pa.int64()), ("twice", pa.bool_()), ("data", pa.binary())])

    def cut(batches):
        firsts: dict[bytes, tuple[int, int, int]] = {}  # the first place of each segment seen by this task
        held = 0
        for batch in chain.from_iterable(map(slices, batches)):
            ids, versions = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            rows: list[list] = []
            for r, at, n, anchor, twice, data in segments(batch.column(2), *shared.value):
                place = ids[r], versions[r], at
                first = firsts.get(data)
                if first is None or place < first:
                    firsts[data] = place
                    held += len(data)
                    rows.append([*place, n, anchor, twice, data])
                elif first != place:  # else it is the same row again
                    if rows and rows[-1][6] is None and rows[-1][:2] == [*place[:2]] and rows[-1][2] + rows[-1][3] == at:
                        rows[-1][3] += n
                    else:
                        rows.append([*place, n, place[1], False, None])  # nothing to compare: it may go to any task
            if held > HELD_BYTES:
                firsts, held = {}, 0
            columns = zip(*rows) if rows else [[]] * len(sent)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, sent)], schema=sent)

    def compare(batches):
        for group in whole_groups(batches):
            known = group.column("data").is_null()
            yield group.filter(known).select(sent.names[:4])
            group = group.filter(pc.invert(known)).sort_by([("doc_id", "ascending"), ("text_hash", "ascending"), ("at", "ascending")])
            if not group.num_rows:
                continue
            # A segment that came before is a repeat as a whole; one that is alone with its anchor holds none.
            anchor, twice = group.column("anchor").to_numpy(), group.column("twice").to_numpy(zero_copy_only=False)
            content = group.column("data").dictionary_encode()
            first = np.unique(content.indices.to_numpy(), return_index=True)[1]
            later = np.ones(group.num_rows, bool)
            later[first] = False
            yield group.filter(pa.array(later & ~same_row(group, content.indices.to_numpy(), first))).select(sent.names[:4])
            _, which, several = np.unique(anchor[first], return_inverse=True, return_counts=True)
            group = group.take(pa.array(np.sort(first[(several[which] > 1) | twice[first]])))
            if not group.num_rows:
                continue
            n = group.column("n").to_numpy().astype(np.int64)
            data = np.frombuffer(b"".join(group.column("data").to_pylist()), np.uint8)
            segment = np.repeat(np.arange(len(n)), n)
            window = np.arange(len(segment)) - np.repeat(np.cumsum(n) - n, n)
            repeat = has_previous_factor(data, window + segment * (WINDOW - 1) + np.repeat(np.cumsum(n) - n, n))
            edge = np.flatnonzero(repeat & np.concatenate([[True], ~repeat[:-1] | (window[1:] == 0)]))
            stop = np.flatnonzero(repeat & np.concatenate([~repeat[1:] | (window[1:] == 0), [True]])) + 1
            row = segment[edge]
            columns = [group.column("doc_id").to_numpy()[row], group.column("text_hash").to_numpy()[row], (group.column("at").to_numpy()[row] + window[edge]).astype(np.int32), (stop - edge).astype(np.int32)]
            yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["doc_id", "text_hash", "at", "n"])

    found = docs.select(*ROW, "text").mapInArrow(cut, f"{_FOUND}, anchor long, twice boolean, data binary")
    return found.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(compare, _FOUND)


def same_row(group: pa.RecordBatch, content: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which segments stand at the very place of the first one with their content: their row came twice."""
    place = np.column_stack([group.column(c).to_numpy() for c in ("doc_id", "text_hash", "at")])
    return (place == place[first[content]]).all(1)


def whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, gathered up to about ``SLICE_BYTES``, with all rows of an anchor together."""
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        held.append(batch)
        size += batch.nbytes
        if size >= SLICE_BYTES:
            rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
            anchor = rows.column("anchor").to_numpy()
            stop = int(np.searchsorted(anchor, anchor[-1]))
            if stop:
                yield rows.slice(0, stop)
            held = [rows.slice(stop)]
            size = held[0].nbytes
    if held:
        yield from pa.Table.from_batches(held).combine_chunks().to_batches()


def _remaining(docs: DataFrame) -> DataFrame:
    """Cut each text by ``repeats``: first byte and number of repeated windows; null for a text that is repeated whole."""

    def run(batches):
        for batch in chain.from_iterable(map(slices, batches)):
            out = []
            for text, repeats in zip(batch.column(1).cast(pa.large_binary()).to_pylist(), batch.column(2)):
                text = text or b""
                if not repeats.is_valid:
                    spans = [(0, len(text))] if len(text) >= WINDOW else []
                else:
                    spans = []
                    for start, n in sorted((r["at"], r["n"]) for r in repeats.as_py()):
                        end = start + n + WINDOW - 1
                        if spans and start <= spans[-1][1]:
                            spans[-1] = (spans[-1][0], max(end, spans[-1][1]))
                        else:
                            spans.append((start, end))
                edges = [0, *chain.from_iterable(spans), len(text)]
                out.append((len(text), sum(j - i for i, j in spans), len(spans), b"".join(text[i:j] for i, j in zip(edges[::2], edges[1::2]))))
            n, removed, spans, kept = zip(*out)
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(x, pa.int64()) for x in (n, removed, spans)), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.select("doc_id", "text", "repeats").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeats(docs: DataFrame, common: int = COMMON) -> DataFrame:
    """Remove every byte in a 100-byte string that also starts earlier, in a document with a smaller id or the same one.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans``
    (removed stretches) and ``kept`` (the bytes left), one row per row.  Strings are judged on the
    texts as they came, within documents.  A null text has no bytes.  Different texts that share an
    id come in the order of their hashes, and equal rows count as one document.  A row with a null id
    stays whole and removes nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("text_hash"), "text")
    long_enough = docs.filter((F.octet_length("text") >= WINDOW) & F.col("doc_id").isNotNull())
    keys = stored(long_enough.select(*ROW, F.octet_length("text").alias("size"), F.xxhash64(F.lit(1), "text").alias("b")), "text-keys")
    size = int(keys.agg(F.sum("size")).first()[0] or 0)
    part_bits = min(12, (size // PART_BYTES).bit_length() + 2)
    table_bits = min(MOST_BITS, max(FEWEST_BITS, (size // 8).bit_length()))

    # Copies of a whole text are known by its hash; only the first of them takes part in the search.
    first = keys.groupBy("text_hash", "b").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), F.count("*").alias("n")).filter("first < last")
    copies = sendable(stored(join_hot(keys, stored(first, "copied"), ["text_hash", "b"], keys.count()).filter("doc_id > first").select(*ROW).distinct(), "copies"))
    single = long_enough.join(copies, ROW, "left_anti")
    often = max(common, size // RUN // MOST_COMMON)
    found = repeated_windows(single, *repeated_anchors(single, part_bits, table_bits, often))
    repeats = stored(found.groupBy(*ROW).agg(F.collect_list(F.struct("at", "n")).alias("repeats")), "repeats")

    touched = sendable(stored(repeats.select(*ROW), "repeat-ids"))
    kind = repeats.schema["repeats"].dataType
    parts = [
        docs.join(copies, ROW).withColumn("repeats", F.lit(None).cast(kind)),
        docs.join(touched, ROW).join(repeats, ROW),
        docs.join(copies, ROW, "left_anti").join(touched, ROW, "left_anti").withColumn("repeats", F.array().cast(kind)),
    ]
    return _remaining(parts[0].unionByName(parts[1]).unionByName(parts[2]))
