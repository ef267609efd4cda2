"""Words of many texts at once, as NumPy arrays over the UTF-8 bytes of an Arrow column.

A word is a run of bytes other than the six ASCII white-space characters (space, tab to
carriage return), so words never split a UTF-8 character.  Each word gets a 64-bit hash; a
run of words gets one by combining theirs.  No Python code runs per word or per character.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text worked on at once; a longer text makes a larger block of its own.
BLOCK_BYTES = 1 << 19

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: One odd 64-bit value per byte, and the odd base of the polynomial that joins them.
_BYTE = np.random.default_rng(20240607).integers(0, 1 << 63, 256, dtype=np.int64).astype(np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15 | 5
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value (a bijection)."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(32)
    h *= np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, np.uint64(base))
    out[:1] = 1
    return np.multiply.accumulate(out)


class _Powers:
    """Powers of the base and of its inverse, grown to the longest block seen that is not one long text."""

    up = _powers(_BASE, 1)
    down = _powers(_INVERSE, 1)

    @classmethod
    def of(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            if n > BLOCK_BYTES + 1:  # a very long text: don't keep its tables
                return _powers(_BASE, n), _powers(_INVERSE, n)
            cls.up, cls.down = _powers(_BASE, n), _powers(_INVERSE, n)
        return cls.up, cls.down


@dataclass
class Block:
    """Consecutive texts of one column: their bytes, and their words in order."""

    first: int  #: row of the first text
    data: np.ndarray  #: bytes of all texts, one after another
    offsets: np.ndarray  #: where each text starts in data; one more than there are texts
    start: np.ndarray  #: where each word starts in data
    end: np.ndarray  #: where each word ends
    row: np.ndarray  #: text of each word, from 0
    word_offsets: np.ndarray  #: first word of each text; one more than there are texts

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1

    @property
    def n_words(self) -> np.ndarray:
        return np.diff(self.word_offsets)

    def per_row(self, values: np.ndarray) -> np.ndarray:
        """Sum of one value per word over each text."""
        total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
        return total[self.word_offsets[1:]] - total[self.word_offsets[:-1]]

    def hashes(self, lower: bool = False) -> np.ndarray:
        """A 64-bit hash per word; ``lower`` takes A-Z as a-z."""
        return self.span_hashes(self.start, self.end, lower)

    def span_hashes(self, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
        """A 64-bit hash of the bytes from each start to its end."""
        up, down = _Powers.of(len(self.data) + 1)
        values = _BYTE[_LOWER[self.data] if lower else self.data]
        values *= up[: len(values)]
        total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values)])
        return mix((total[end] - total[start]) * down[start] + (end - start).astype(np.uint64))


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null text has no bytes."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8) if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        yield block(data[offsets[at] : offsets[stop]], offsets[at : stop + 1] - offsets[at], at)
        at = stop


def block(data: np.ndarray, offsets: np.ndarray, first: int = 0) -> Block:
    """Find the words of texts that lie one after another in ``data``."""
    inside = ~_SPACE[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < len(data))]
    starts[edges] = inside[edges]  # a word never runs on into the next text
    ends[edges - 1] = inside[edges - 1]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    word_offsets = np.searchsorted(start, offsets)
    return Block(first, data, offsets, start, end, np.repeat(np.arange(len(offsets) - 1), np.diff(word_offsets)), word_offsets)


def windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every run of ``n`` consecutive words, by its first word, over the whole block.

    Runs that cross from one text into the next are included; ``window_rows`` tells them apart.
    """
    if len(hashes) < n:
        return np.zeros(0, np.uint64)
    up, down = _Powers.of(len(hashes) + 1)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * up[: len(hashes)])])
    return mix((total[n:] - total[:-n]) * down[: len(hashes) - n + 1])


def inside_rows(b: Block, n: int) -> np.ndarray:
    """Which of the runs of ``n`` words lie within one text."""
    return b.row[n - 1 :] == b.row[: len(b.row) - n + 1] if len(b.row) >= n else np.zeros(0, bool)


def distinct(values: np.ndarray, row: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct values of each row in ascending order, their counts, and where each row starts (and the last ends)."""
    order = np.lexsort((values, row))
    v, r = values[order], row[order]
    first = np.flatnonzero(np.concatenate([[True], (v[1:] != v[:-1]) | (r[1:] != r[:-1])])) if len(v) else np.zeros(0, np.int64)
    return v[first], np.diff(np.append(first, len(v))), np.searchsorted(r[first], np.arange(rows + 1))
