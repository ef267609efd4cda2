"""Hashed word and character n-grams of texts, whole columns at a time."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from crowdlens.llm.logistic import Sparse
from crowdlens.llm.words import Block, blocks, windows

BITS = 16
BUCKETS = 1 << BITS
FAMILIES = 3  #: byte trigrams, words, word pairs
#: Frequencies are small; this brings weights into the range of a few units.
SCALE = 20.0


def grams(b: Block) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each family: the bucket of every n-gram of the block, and where each text's n-grams begin and end.

    A word that repeats the one before it makes the same pair whatever the word is.
    """
    data = b.data.astype(np.uint32)
    chars = np.zeros(len(data), np.uint32)
    if len(data) > 2:
        chars[:-2] = data[:-2] * np.uint32(0x9E3779B1) + data[1:-1] * np.uint32(0x85EBCA77) + data[2:] * np.uint32(0xC2B2AE3D)
    yield (chars ^ (chars >> np.uint32(15))) & np.uint32(BUCKETS - 1), b.offsets[:-1], np.maximum(b.offsets[:-1], b.offsets[1:] - 2)
    h = b.hashes()
    yield (h >> np.uint64(64 - BITS)).astype(np.int64), b.word_offsets[:-1], b.word_offsets[1:]
    pairs = np.zeros(len(h), np.int64)
    if len(h) > 1:
        pairs[:-1] = np.where(h[1:] == h[:-1], 0, windows(h, 2) >> np.uint64(64 - BITS))
    yield pairs, b.word_offsets[:-1], np.maximum(b.word_offsets[:-1], b.word_offsets[1:] - 1)


def margins(b: Block, weights: np.ndarray, intercept: float) -> np.ndarray:
    """The linear score of each text: its n-grams' mean weight, summed over the families."""
    out = np.full(b.rows, intercept)
    for family, (bucket, start, end) in enumerate(grams(b)):
        total = np.concatenate([[0.0], np.cumsum(weights[family * BUCKETS : (family + 1) * BUCKETS][bucket])])
        out += SCALE * (total[end] - total[start]) / np.maximum(end - start, 1)
    return out


def matrix(texts: pa.Array) -> Sparse:
    """The n-gram frequencies of a bounded sample of texts, one row each."""
    keys, values = [], []
    for b in blocks(texts):
        for family, (bucket, start, end) in enumerate(grams(b)):
            n = end - start
            row = np.repeat(np.arange(b.rows), n)
            at = np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) + np.repeat(start, n)
            key, count = np.unique((row + b.first) * (FAMILIES * BUCKETS) + family * BUCKETS + bucket[at].astype(np.int64), return_counts=True)
            keys.append(key)
            values.append(SCALE * count / np.maximum(n, 1)[key // (FAMILIES * BUCKETS) - b.first])
    key = np.concatenate(keys) if keys else np.zeros(0, np.int64)
    value = np.concatenate(values) if values else np.zeros(0)
    return Sparse(key // (FAMILIES * BUCKETS), key % (FAMILIES * BUCKETS), value, len(texts), FAMILIES * BUCKETS)
