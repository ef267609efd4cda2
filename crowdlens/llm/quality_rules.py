"""Quality rules: counts that any text must pass, then a calibrated n-gram classifier."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from crowdlens.llm import logistic, text_features
from crowdlens.llm.columns import add_columns
from crowdlens.llm.samples import labelled_sample
from crowdlens.llm.words import Block, blocks, mix, windows

#: Marks whose frequency tells markup and debris from prose.
SYMBOLS = "#*$%&|<>"
#: A text needs so many words, and at most this share of them in repeated five-word windows.
MIN_WORDS, MAX_REPEATED = 10, 0.2
REPEAT_WINDOW = 5
#: Texts below this chance of being good are not kept.
MIN_QUALITY = 0.5

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(SYMBOLS.encode())] = True


@dataclass
class QualityModel:
    """Weights of hashed n-grams, and the line that turns scores into log odds."""

    weights: np.ndarray
    intercept: float
    line: np.ndarray

    def chance(self, b: Block) -> np.ndarray:
        return logistic.sigmoid(self.line[0] * text_features.margins(b, self.weights, self.intercept) + self.line[1])


def fit_quality(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1500) -> QualityModel:
    """Fit on at most ``per_class`` labelled documents of each class; every fourth one calibrates.

    With a class missing, every text gets the same chance: that of the class there is, or 1.
    """
    sample = labelled_sample(docs, labels, label, per_class, ["text"])
    y, weight = sample.column("label").to_numpy().astype(float), sample.column("weight").to_numpy()
    held = np.arange(len(y)) % 4 == 3
    if min((y[~held] == 0).sum(), (y[~held] == 1).sum(), (y[held] == 0).sum(), (y[held] == 1).sum()) == 0:
        sure = -20.0 if len(y) and not y.any() else 20.0
        return QualityModel(np.zeros(text_features.FAMILIES * text_features.BUCKETS, np.float32), 0.0, np.array([0.0, sure]))
    x = text_features.matrix(sample.column("text").combine_chunks())
    w, b = logistic.fit(x.take(np.flatnonzero(~held)), y[~held])
    line = logistic.calibrate(x.take(np.flatnonzero(held)).times(w)[:, None] + b, y[held], weight[held])
    return QualityModel(w.astype(np.float32), b, line)


def repeated_lines(b: Block) -> np.ndarray:
    """Per text, the lines with a word that equal an earlier line."""
    breaks = np.flatnonzero(b.data == 10)
    start = np.sort(np.concatenate([b.offsets[:-1][np.diff(b.offsets) > 0], breaks + 1]), kind="stable")
    end = np.sort(np.concatenate([b.offsets[1:][np.diff(b.offsets) > 0], breaks]), kind="stable")
    words = np.searchsorted(b.start, end) > np.searchsorted(b.start, start)
    start, end = start[words], end[words]
    row = np.searchsorted(b.offsets, start, "right") - 1
    key = mix(b.span_hashes(start, end) + row.astype(np.uint64))
    order = np.argsort(key, kind="stable")
    again = np.zeros(len(key), np.int64)
    again[order[1:]] = key[order[1:]] == key[order[:-1]]
    return np.bincount(row, again, b.rows).astype(np.int64)


def repeated_words(b: Block, n: int = REPEAT_WINDOW) -> np.ndarray:
    """Per text, the words inside windows of ``n`` words that occur in it more than once."""
    h = windows(b.hashes(), n)
    inside = np.flatnonzero(b.row[n - 1 :] == b.row[: len(h)]) if len(h) else np.zeros(0, np.int64)
    key = mix(h[inside] + b.row[inside].astype(np.uint64))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(key), bool)
    twice[order[1:][same]] = True
    twice[order[:-1][same]] = True
    edge = np.zeros(len(b.start) + 1, np.int64)
    edge[inside[twice]] += 1
    np.subtract.at(edge, inside[twice] + n, 1)
    return b.per_row(np.cumsum(edge[:-1]) > 0)


def apply_quality_rules(df: DataFrame, model: QualityModel, text: str = "text", min_quality: float = MIN_QUALITY) -> DataFrame:
    """Add the counts of each whole text, its chance of being good, and whether to keep it.

    Adds ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``, ``n_repeat_words``,
    ``base_failed``, ``quality`` and ``kept``.  A null or empty text has no words and fails.
    """
    model_ = df.sparkSession.sparkContext.broadcast(model)

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for b in blocks(texts):
            n = b.n_words
            letters = np.concatenate([[0], np.cumsum((b.data & 0xC0) != 0x80)])
            symbols = np.concatenate([[0], np.cumsum(_SYMBOL[b.data])])
            repeated = repeated_words(b)
            failed = (n < MIN_WORDS) | (100 * repeated > 100 * MAX_REPEATED * n)
            chance = model_.value.chance(b)
            parts.append([n, b.per_row(letters[b.end] - letters[b.start]), symbols[b.offsets[1:]] - symbols[b.offsets[:-1]], repeated_lines(b), repeated, failed, chance, ~failed & (chance >= min_quality)])
        return [pa.array(np.concatenate(column)) for column in zip(*parts)]

    counts = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return add_columns(df, text, f"{counts}, base_failed boolean, quality double, kept boolean", compute)
