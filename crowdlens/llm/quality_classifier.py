"""A quality classifier by co-training: one view reads the text, the other the page's metadata.

Both start from the same labelled documents.  In every round each view scores all unlabelled
documents and labels those it is surest of, and the other view learns from them.  In the end both are calibrated
together on held-out labelled documents, and every document gets one chance of being good.
"""

from __future__ import annotations

import zlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm import logistic, text_features
from crowdlens.llm.columns import add_columns
from crowdlens.llm.logistic import Sparse
from crowdlens.llm.samples import USUAL_BYTES, labelled_sample
from crowdlens.llm.shared import stored
from crowdlens.llm.words import Block, blocks

#: Metadata columns taken as categories; a missing column or null is a category of its own.
CATEGORIES = ("lang", "source")
CATEGORY_BUCKETS = 256
#: Steps into which each measure of a page's shape is cut.
STEPS = 24

MIN_QUALITY = 0.5


def page_measures(b: Block) -> np.ndarray:
    """Measures of each page's shape, 0 to 1: size, lines, word length, shares of kinds of characters."""
    size = np.diff(b.offsets)

    def share(kind: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(kind)])
        return (total[b.offsets[1:]] - total[b.offsets[:-1]]) / np.maximum(size, 1)

    upper = share((b.data >= 65) & (b.data <= 90))
    digits = share((b.data >= 48) & (b.data <= 57))
    marks = share((b.data > 32) & (b.data < 48) | (b.data > 57) & (b.data < 65) | (b.data > 90) & (b.data < 97) | (b.data > 122) & (b.data < 127))
    lines = share(b.data == 10) * 20
    words = b.n_words
    h = b.hashes()
    again = np.zeros(len(h))
    again[1:] = (h[1:] == h[:-1]) & (b.row[1:] == b.row[:-1])
    return np.column_stack([np.log1p(size) / 14, np.sqrt(upper), np.sqrt(digits), np.sqrt(marks), lines, words / np.maximum(size, 1), b.per_row(again) / np.maximum(words, 1)])


def metadata_matrix(texts: pa.Array, categories: Sequence[pa.Array]) -> Sparse:
    """One entry per category and per measure, cut into steps, for each document."""
    measures = np.concatenate([page_measures(b) for b in blocks(texts)] or [np.zeros((0, 7))])
    step = np.minimum((np.clip(measures, 0, 1) * STEPS).astype(np.int64), STEPS - 1) + np.arange(measures.shape[1]) * STEPS
    hashed = [np.array([zlib.crc32(f"{i}:{v}".encode()) % CATEGORY_BUCKETS for v in c.to_pylist()], np.int64).reshape(-1, 1) + measures.shape[1] * STEPS for i, c in enumerate(categories)]
    col = np.column_stack([step, *hashed])
    return Sparse(np.repeat(np.arange(len(col)), col.shape[1]), col.ravel(), np.ones(col.size), len(col), measures.shape[1] * STEPS + CATEGORY_BUCKETS)


@dataclass
class Views:
    """Both fitted classifiers, and the scales that join their scores into log odds."""

    text: tuple[np.ndarray, float]
    page: tuple[np.ndarray, float]
    joint: np.ndarray

    def chance(self, texts: pa.Array, categories: Sequence[pa.Array]) -> np.ndarray:
        by_text = np.concatenate([text_features.margins(b, *self.text) for b in blocks(texts)])
        by_page = metadata_matrix(texts, categories).times(self.page[0]) + self.page[1]
        return logistic.sigmoid(np.column_stack([by_text, by_page, np.ones(len(by_text))]) @ self.joint)


def stack(a: Sparse, b: Sparse) -> Sparse:
    return Sparse(np.concatenate([a.row, b.row + a.rows]), np.concatenate([a.col, b.col]), np.concatenate([a.value, b.value]), a.rows + b.rows, a.cols)


def surest(docs: DataFrame, labels: DataFrame, fitted: list[tuple[np.ndarray, float]], seen: list[int], most: dict[int, int], least: float) -> list[tuple[pa.Table, np.ndarray]]:
    """For each view the unlabelled documents it is surest of, with the labels it gives them.

    All documents are scored.  At most ``most[label]`` per view and label are fetched, none in
    ``seen``, with a chance under ``least`` or of more than ``USUAL_BYTES``.
    """
    shared = docs.sparkSession.sparkContext.broadcast(fitted)

    def score(texts: pa.Array, *categories: pa.Array) -> list[pa.Array]:
        text, page = shared.value
        by_text = np.concatenate([text_features.margins(b, *text) for b in blocks(texts)])
        return [pa.array(logistic.sigmoid(x)) for x in (by_text, metadata_matrix(texts, categories).times(page[0]) + page[1])]

    usual = docs.filter(F.col("doc_id").isNotNull() & (F.octet_length("text") <= USUAL_BYTES))
    chances = add_columns(usual, ["text", *CATEGORIES], "chance_0 double, chance_1 double", score).select("doc_id", "chance_0", "chance_1")
    likely = F.greatest("chance_0", "chance_1", 1 - F.col("chance_0"), 1 - F.col("chance_1")) >= least
    chances = stored(chances.filter(likely).join(labels.select("doc_id"), "doc_id", "left_anti").filter(~F.col("doc_id").isin(seen)), "chances")
    picked = None
    for view in (0, 1):
        for label in (0, 1):
            sure = F.col(f"chance_{view}") if label else 1 - F.col(f"chance_{view}")
            best = chances.filter(sure >= least).orderBy(sure.desc(), F.xxhash64("doc_id"), "doc_id").limit(most[label])
            best = best.select("doc_id", F.lit(view).alias("__view"), F.lit(label).alias("__label"))
            picked = best if picked is None else picked.unionAll(best)
    rows = usual.join(F.broadcast(picked), "doc_id").toArrow().combine_chunks().sort_by([("doc_id", "ascending"), ("__view", "ascending")])
    views = rows.column("__view").to_numpy()
    return [(part, part.column("__label").to_numpy().astype(float)) for part in (rows.filter(pa.array(views == v)) for v in (0, 1))]


def features(table: pa.Table) -> list[Sparse]:
    """Both views of a bounded sample of documents."""
    texts = table.column("text").combine_chunks()
    return [text_features.matrix(texts), metadata_matrix(texts, categories_of(table))]


def co_train(seeds: list[Sparse], y: np.ndarray, docs: DataFrame, labels: DataFrame, rounds: int, per_round: int, least: float = 0.95) -> list[tuple[np.ndarray, float]]:
    """Fit one classifier per view, each taught by the other's surest labels.

    A round adds at most ``per_round`` documents per view, good and bad in the labelled ratio, and
    only those whose label has a chance of at least ``least``.
    """
    known, answers, seen = list(seeds), [y, y], []
    most = {1: round(per_round * y.mean()), 0: round(per_round * (1 - y.mean()))}
    for turn in range(rounds + 1):
        fitted = [logistic.fit(x, answer) for x, answer in zip(known, answers)]
        if turn == rounds:
            return fitted
        for view, (found, label) in enumerate(surest(docs, labels, fitted, seen, most, least)):
            if len(label):
                other = 1 - view
                known[other], answers[other] = stack(known[other], features(found)[other]), np.concatenate([answers[other], label])
                seen += found.column("doc_id").to_pylist()


def categories_of(table: pa.Table) -> list[pa.Array]:
    return [table.column(c).combine_chunks() if c in table.schema.names else pa.nulls(len(table)) for c in CATEGORIES]


def fit_views(docs: DataFrame, labels: DataFrame, label: str = "quality", per_class: int = 1000, rounds: int = 3, per_round: int = 200) -> Views:
    """Fit on at most ``per_class`` labelled documents of each class, and on those that the views teach each other.

    In each of the ``rounds`` all documents without a label are scored, and each view hands on the
    ``per_round`` it is surest of.  Every fourth labelled document only calibrates.  With a class missing, every document gets
    the same chance: that of the class there is, or 1.
    """
    columns = ["text", *(c for c in CATEGORIES if c in docs.columns)]
    sample = labelled_sample(docs, labels, label, per_class, columns)
    y, weight = sample.column("label").to_numpy().astype(float), sample.column("weight").to_numpy()
    text, page = features(sample)
    held = np.arange(len(y)) % 4 == 3
    if min((y[~held] == 0).sum(), (y[~held] == 1).sum(), (y[held] == 0).sum(), (y[held] == 1).sum()) == 0:
        sure = -20.0 if len(y) and not y.any() else 20.0
        return Views((np.zeros(text.cols), 0.0), (np.zeros(page.cols), 0.0), np.array([0.0, 0.0, sure]))
    train, test = np.flatnonzero(~held), np.flatnonzero(held)
    docs = docs.select("doc_id", *columns)
    fitted = co_train([text.take(train), page.take(train)], y[~held], docs, labels, rounds, per_round)
    scores = np.column_stack([x.take(test).times(w) + b for x, (w, b) in zip((text, page), fitted)])
    joint = logistic.calibrate(scores, y[held], weight[held])
    return Views((fitted[0][0].astype(np.float32), fitted[0][1]), fitted[1], joint)


def score_quality(df: DataFrame, views: Views, into: str = "quality", text: str = "text") -> DataFrame:
    """Add each document's chance of being good, from its whole text and its metadata columns.

    A null text is scored as an empty one.
    """
    shared = df.sparkSession.sparkContext.broadcast(views)
    return add_columns(df, [text, *CATEGORIES], f"`{into}` double", lambda *columns: [pa.array(shared.value.chance(columns[0], columns[1:]))])
