"""Hard negatives for training embeddings: rows of another label that score just below a positive.

Components are rounded down to whole numbers, so scores are exact and every run gives the same
ranks.  The anchors are sent to the tasks in chunks of bounded size, and each task multiplies its
rows with them, block by block, by residues modulo small primes.  It keeps the best few rows per
anchor and hands on these alone.  The first pass finds the positives, the second the best rows in
the window that each positive's score opens.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.residues import length, primes_for, residues, scores
from crowdlens.llm.shared import stored

#: Bytes of anchor vectors sent to the tasks at once, about.
CHUNK_BYTES = 1 << 25
#: Anchors and rows multiplied at once, so that their scores stay in a core's cache.
BLOCK = 256
#: Stands for "no row yet".
NONE = np.iinfo(np.int64).min


def vectors(column: pa.Array, scale: float, width: int) -> np.ndarray:
    """Whole-number components of each vector, as float64; vectors shorter than ``width`` end in zeros."""
    values = np.floor(scale * column.flatten().to_numpy().astype(float))
    n = np.diff(column.offsets.to_numpy())
    if len(n) and (n == width).all():
        return values.reshape(len(n), width)
    out = np.zeros((len(n), width))
    out[np.arange(width) < n[:, None]] = values
    return out


class Best:
    """The highest scores of each query so far, ties to the smaller id, given rows in the order of their ids."""

    def __init__(self, queries: int, most: int, above: np.ndarray):
        self.score, self.id = np.full((queries, most), NONE), np.full((queries, most), NONE)
        self.above = above.copy()  #: what a score must exceed to get in

    def add(self, query: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows to queries; all must exceed ``above``."""
        touched, query = np.unique(query, return_inverse=True)
        most = self.score.shape[1]
        query = np.concatenate([np.repeat(np.arange(len(touched)), most), query])
        score, ids = np.concatenate([self.score[touched].ravel(), score]), np.concatenate([self.id[touched].ravel(), ids])
        order = np.lexsort((ids, -np.maximum(score, NONE + 1), query))
        first = np.searchsorted(query[order], np.arange(len(touched)))
        keep = order[first[:, None] + np.arange(most)]
        self.score[touched], self.id[touched] = score[keep], ids[keep]
        self.above[touched] = np.maximum(self.above[touched], self.score[touched, -1])


class Anchors:
    """A chunk of anchors with their vectors, ordered by label."""

    def __init__(self, table: pa.Table, scale: float, width: int):
        self.table = table = table.sort_by([("label", "ascending"), ("id", "ascending"), ("version", "ascending")]).combine_chunks()
        self.id, self.label, self.version = (table.column(c).to_numpy() for c in ("id", "label", "version"))
        self.vectors = vectors(table.column("vector").combine_chunks(), scale, width)
        self.length = length(self.vectors)
        self.residues: dict[int, np.ndarray] = {}

    def products(self, rows: np.ndarray) -> Iterator[tuple[slice, slice, np.ndarray]]:
        """The scores of all anchors with all rows, block by block."""
        return self.products_of(rows, slice(0, len(self.id)))

    def products_of(self, rows: np.ndarray, anchors: slice) -> Iterator[tuple[slice, slice, np.ndarray]]:
        primes = primes_for(self.length * length(rows))
        if len(primes) not in self.residues:
            self.residues[len(primes)] = residues(self.vectors, primes)
        left, right = self.residues[len(primes)], residues(rows, primes)
        for j in range(0, len(rows), BLOCK):
            for i in range(anchors.start, anchors.stop, BLOCK):
                a, b = slice(i, min(i + BLOCK, anchors.stop)), slice(j, min(j + BLOCK, len(rows)))
                yield a, b, scores(left[:, a], right[:, b], primes)


def best_positives(anchors: Anchors, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], most: int) -> Best:
    """The best rows of each anchor's own label, other than those with its id."""
    best = Best(len(anchors.id), most, np.full(len(anchors.id), NONE))
    for ids, labels, rows in batches:
        for label in np.unique(labels):
            own = np.flatnonzero(labels == label)
            for a, b, score in anchors.products_of(rows[own], slice(*np.searchsorted(anchors.label, [label, label + 1]))):
                i, j = np.nonzero(score > best.above[a].astype(score.dtype)[:, None])
                row, i = own[b][j], i + a.start
                other = anchors.id[i] != ids[row]
                best.add(i[other], score[i - a.start, j][other].astype(np.int64), ids[row][other])
    return best


def best_in_windows(anchors: Anchors, batches: Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]], low: np.ndarray, high: np.ndarray, most: int) -> Best:
    """The best rows of other labels whose scores lie in each of an anchor's windows (one column each)."""
    windows = low.shape[1]
    best = Best(low.size, most, (low - 1).ravel())
    for ids, labels, rows in batches:
        for a, b, score in anchors.products(rows):
            above = best.above.reshape(low.shape)[a]
            for w in range(windows):
                i, j = np.nonzero((score <= high[a, w].astype(score.dtype)[:, None]) & (score > above[:, w].astype(score.dtype)[:, None]))
                other = anchors.label[i + a.start] != labels[b][j]
                i, j = i[other], j[other]
                if len(i):
                    best.add((i + a.start) * windows + w, score[i, j].astype(np.int64), ids[b][j])
    return best


def share_of(score: np.ndarray, percent: int, up: bool) -> np.ndarray:
    """So many hundredths of whole numbers, rounded up or down, without exceeding 64 bits on the way."""
    whole, rest = np.divmod(score, 100)
    return whole * percent + (-(-rest * percent // 100) if up else rest * percent // 100)


def mine(df: DataFrame, is_anchor: Column, key: str = "vec_id", label: str = "label", vector: str = "embedding", scale: float = 256, positives: int = 5, negatives: int = 3, window: tuple[int, int] = (50, 95)) -> DataFrame:
    """Find for each anchor its best positives, and for each of these the best negatives in its window.

    A score is the inner product of two vectors whose components are ``floor(scale * x)``; it must
    fit 64 bits.  Positives are the best rows of the anchor's label with another id.  A negative has
    another label and ``window`` hundredths, from and to, of the positive's score.  Ties go to the
    smaller id.  Returns ``anchor_id``, ``positive_id``, ``rank``, ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive with no row in its window has none.

    Rows with a null id, label or vector, or a null or non-finite component, take no part.  A
    shorter vector counts as followed by zeros.  A repeated row counts as often as it comes among
    positives and negatives, and once as an anchor.
    """
    sound = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = df.select(F.col(f"`{key}`").cast("long").alias("id"), F.col(f"`{label}`").cast("long").alias("label"), F.col(f"`{vector}`").alias("vector"), is_anchor.alias("anchor"))
    rows = stored(rows.dropna(subset=["id", "label", "vector"]).filter(F.forall("vector", sound)), "vectors")
    anchors = rows.filter("anchor").select("id", "label", "vector").distinct().withColumn("version", F.xxhash64("label", "vector"))
    n, width = rows.agg(F.count_if("anchor"), F.max(F.size("vector"))).first()
    chunks = max(1, -(-n * max(width or 0, 1) * 4 // CHUNK_BYTES))

    def against(anchors: DataFrame, ddl: str, search) -> DataFrame:
        """What ``search`` finds for each chunk of anchors in each task's rows."""
        found, names = None, [column.split()[0] for column in ddl.split(", ")]
        for chunk in range(chunks):
            table = anchors.filter(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).toArrow()
            part = rows.select("id", "label", "vector").sortWithinPartitions("id").mapInArrow(_task(df.sparkSession.sparkContext.broadcast(table), scale, width or 0, search, names), ddl)
            found = part if found is None else found.unionAll(part)
        return found

    def positive(anchors: Anchors, batches) -> list[np.ndarray]:
        best = best_positives(anchors, batches, positives)
        i, place = np.nonzero(best.id != NONE)
        return [anchors.id[i], anchors.version[i], best.id[i, place], best.score[i, place]]

    def negative(anchors: Anchors, batches) -> list[np.ndarray]:
        chosen = anchors.table.column("positives").combine_chunks()
        n = np.diff(chosen.offsets.to_numpy())
        given = np.arange(positives) < n[:, None]
        ids, score = np.zeros(given.shape, np.int64), np.zeros(given.shape, np.int64)
        score[given], ids[given] = (x.to_numpy() for x in chosen.flatten().flatten())
        low, high = share_of(score, window[0], up=True), share_of(score, window[1], up=False)
        best = best_in_windows(anchors, batches, np.where(given, low, 1), np.where(given, high, 0), negatives)
        q, place = np.nonzero(best.id != NONE)
        i, w = np.divmod(q, positives)
        return [anchors.id[i], anchors.version[i], w, ids[i, w], score[i, w], best.id[q, place], best.score[q, place]]

    first = against(anchors, "anchor_id long, version long, id long, score long", positive)
    order = Window.partitionBy("anchor_id", "version").orderBy(F.desc("score"), "id")
    first = first.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= positives)
    chosen = first.groupBy("anchor_id", "version").agg(F.sort_array(F.collect_list(F.struct("score", "id")), asc=False).alias("positives"))
    chosen = stored(anchors.join(chosen.withColumnRenamed("anchor_id", "id"), ["id", "version"]), "anchors")

    found = against(chosen, "anchor_id long, version long, place long, positive_id long, positive_score long, negative_id long, negative_score long", negative)
    order = Window.partitionBy("anchor_id", "version", "place").orderBy(F.desc("negative_score"), "negative_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= negatives)
    return ranked.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), "negative_id", "positive_score", "negative_score")


def _task(shared, scale: float, width: int, search, names: list[str]):
    """A task that searches its own rows for a broadcast table of anchors."""

    def run(batches):
        table = shared.value
        read = ((b.column(0).to_numpy(), b.column(1).to_numpy(), vectors(b.column(2), scale, width)) for b in batches if b.num_rows)
        found = search(Anchors(table, scale, width), read) if table.num_rows else [[]] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(np.asarray(x, np.int64)) for x in found], names=names)

    return run
