"""Drawing the documents that look most like a target collection, by hashed n-gram frequencies.

Every text is a bag of its runs of one to ``longest`` words, hashed into buckets.  A bucket is
worth the logarithm of its frequency in the target over that in the documents, and a document is
worth the sum over its runs.  With Gumbel noise added, the highest scores are a sample without
replacement in proportion to the likelihood ratio.

A 256-byte table lower-cases A-Z and blanks ASCII separators in UTF-8, so one ``translate`` and
one ``split`` give the words.  A run's checksum goes on from that of the run one word shorter.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdlens.llm.columns import add_columns, slices
from crowdlens.llm.shared import stored

#: ASCII letters in lower case, digits, and all bytes of other characters; the rest parts words.
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def checksums(text: bytes, longest: int = 1) -> list[int]:
    """The checksum of every run of one to ``longest`` consecutive words, joined by one space."""
    words = text.translate(_WORD_BYTES).split()
    runs = list(map(zlib.crc32, words))
    found = runs
    for more in range(1, longest):
        runs = [zlib.crc32(b" " + word, run) for word, run in zip(words[more:], runs)]
        found = found + runs
    return found


def _encoded(texts: pa.Array) -> Iterator[bytes]:
    return (t or b"" for t in texts.cast(pa.large_binary()).to_pylist())


def bucket_counts(df: DataFrame, buckets: int, longest: int = 1, text: str = "text") -> np.ndarray:
    """How many runs of words of all texts fall into each bucket; each task sends one number per bucket."""

    def count(batches):
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for part in slices(batch):
                seen: Counter[int] = Counter()
                for t in _encoded(part.column(0)):
                    seen.update(checksums(t, longest))
                np.add.at(total, np.fromiter(seen.keys(), np.int64, len(seen)) % buckets, np.fromiter(seen.values(), np.int64, len(seen)))
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(total[used])], names=["bucket", "n"])

    sent = df.select(F.col(f"`{text}`").cast("string").alias("text")).mapInArrow(count, "bucket int, n long")
    out = np.zeros(buckets, np.int64)
    for row in sent.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


@dataclass(frozen=True)
class Gains:
    """What one run of words in each bucket adds to a document's weight, in thousandths."""

    of_bucket: np.ndarray
    longest: int


def fit_gains(docs: DataFrame, target: DataFrame, buckets: int = 10_000, longest: int = 1, text: str = "text") -> Gains:
    """Compare the buckets of all ``docs`` with those of all ``target`` texts; each bucket counts one more than it holds."""
    s, t = (bucket_counts(df, buckets, longest, text).astype(float) for df in (docs, target))
    return Gains(np.floor(1000 * np.log((t + 1) * (s.sum() + buckets) / ((s + 1) * (t.sum() + buckets)))).astype(np.int64), longest)


def weigh(df: DataFrame, gains: Gains, text: str = "text") -> DataFrame:
    """Add ``n_features`` (runs of words), ``n_words`` and ``weight``; a null text has no words and weighs 0."""
    shared = df.sparkSession.sparkContext.broadcast(gains)

    def compute(texts: pa.Array) -> list[pa.Array]:
        of, longest = shared.value.of_bucket, shared.value.longest
        runs = [checksums(t, longest) for t in _encoded(texts)]
        n = np.fromiter(map(len, runs), np.int64, len(runs))
        total = np.concatenate([[0], np.cumsum(of[np.fromiter((c for r in runs for c in r), np.int64, n.sum()) % len(of)])])
        end = np.cumsum(n)
        # Of w words there are w runs of one word, w - 1 of two, and so on.
        words = n if longest == 1 else np.array([_words_of(k, longest) for k in n.tolist()], np.int64)
        return [pa.array(n), pa.array(words), pa.array(total[end] - total[end - n])]

    return add_columns(df, text, "n_features long, n_words long, weight long", compute)


def _words_of(runs: int, longest: int) -> int:
    """The number of words that have so many runs of one to ``longest`` words."""
    words = 0
    while runs > 0:
        words += 1
        runs -= min(words, longest) if words < longest else longest
    return words


def gumbel(key, seed: int):
    """Gumbel noise in thousandths, from a hash of the key, so that reruns draw the same rows."""
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), key.cast("string")), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((h + 0.5) / F.lit(4294967296.0)))).cast("long")


def draw(docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, buckets: int = 10_000, longest: int = 1, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` hundredths of the documents that have ``min_words`` words, by importance.

    Takes ``doc_id`` and ``text`` of ``docs`` and ``text`` of ``target``; returns ``doc_id``,
    ``n_features``, ``weight``, ``score`` and ``rank``, one row per row.  Ranks go from 1 by score,
    ties to the smaller id; rows that are not drawn have none.  Rows with a null id have neither
    score nor rank and don't count, but their texts do.  With an empty target every document is
    weighed against even buckets.
    """
    docs = docs.select("doc_id", "text")
    weighed = weigh(docs, fit_gains(docs, target, buckets, longest)).drop("text")
    scored = stored(weighed.withColumn("score", F.col("weight") + gumbel(F.col("doc_id"), seed)), "importance-scores")
    fit = (F.col("n_words") >= min_words) & F.col("doc_id").isNotNull()
    rows = scored.filter(fit).count() * percent // 100

    # Ranges of scores are numbered each on its own, after the count of the ranges above.
    best = [F.col("score").desc(), F.col("doc_id")]
    ranges = stored(scored.filter(fit).repartitionByRange(*best).withColumn("range", F.spark_partition_id()), "score-ranges")
    above = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").agg(F.count("*").alias("n")).select("range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    ranked = ranges.withColumn("own", F.row_number().over(Window.partitionBy("range").orderBy(*best))).join(sizes, "range")
    rank = (F.col("above") + F.col("own")).cast("long")
    unfit = scored.filter(~fit).withColumn("rank", F.lit(None).cast("long"))
    columns = ["doc_id", "n_features", "weight", "score", "rank"]
    return ranked.withColumn("rank", F.when(rank <= rows, rank)).select(*columns).unionAll(unfit.select(*columns))
