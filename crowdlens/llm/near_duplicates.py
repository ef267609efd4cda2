"""Near-duplicate documents by min-max hashing, confirmed on full shingle sets.

A document's set holds the hashes of its two-word runs.  Under each of 80 permutations the
signature keeps both the smallest and the largest element, so one pass of hashing gives 160
samples.  Documents that agree on all five samples of one of 32 bands are candidates: a pair at
the similarity limit is missed about three times in a million.

Groups of candidates can be large, so pairs are not listed.  Documents with equal sets are
taken as one from the start.  Then every member of a group is compared with one pivot, which
joins nearly all that belong together.  Only members that are still apart from the main part of
their group are compared with all the rest of it, in blocks of bounded size, so no link between
candidates is lost.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdlens.llm.columns import add_columns
from crowdlens.llm.components import components
from crowdlens.llm.shared import hot_above, join_hot, sendable, stored
from crowdlens.llm.words import Block, blocks, distinct, inside_rows, mix, windows

PERMUTATIONS = 80
BANDS, BAND_SAMPLES = 32, 5
#: Linked from 80 shared elements per 100 in the union.
MIN_PERCENT = 80
#: Members compared with each other in one piece of work.
BLOCK = 256

_FACTORS = np.random.default_rng(7).integers(0, 1 << 31, PERMUTATIONS).astype(np.uint32) * np.uint32(2) + np.uint32(1)


def shingles(b: Block, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct hashed runs of ``size`` words of each text, and where each text's begin; A-Z counts as a-z.

    A text with fewer words has one element, all its words; one without words has none.
    """
    words = b.hashes(lower=True)
    inside = inside_rows(b, size)
    runs, row = windows(words, size)[inside], b.row[: len(inside)][inside]
    short = np.flatnonzero((b.n_words > 0) & (b.n_words < size))
    whole = [windows(words[b.word_offsets[r] : b.word_offsets[r + 1]], int(b.n_words[r]))[0] ^ np.uint64(b.n_words[r]) for r in short]
    elements, _, start = distinct(np.concatenate([runs, np.array(whole, np.uint64)]), np.concatenate([row, short]), b.rows)
    return elements, start


def signatures(df: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Add ``n_shingles``, a 128-bit key of the set (``set_a``, ``set_b``) and the min-max ``signature``."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        parts = []
        for b in blocks(texts):
            elements, start = shingles(b, size)
            full = np.flatnonzero(np.diff(start))
            keys, signature = np.zeros((2, b.rows), np.uint64), np.zeros((b.rows, 2 * PERMUTATIONS), np.uint16)
            if len(full):
                at = start[full]
                keys[0, full], keys[1, full] = np.add.reduceat(mix(elements), at), np.add.reduceat(mix(elements ^ np.uint64(0x5BD1E995)), at)
                short = (elements >> np.uint64(32)).astype(np.uint32)
                for k, factor in enumerate(_FACTORS):
                    order = short * factor
                    signature[full, k] = np.minimum.reduceat(order, at)
                    signature[full, PERMUTATIONS + k] = np.maximum.reduceat(order, at)
            parts.append([np.diff(start), *keys.view(np.int64), signature])
        n, a, b_, signature = (np.concatenate(x) for x in zip(*parts))
        width = signature.shape[1] * 2
        packed = pa.Array.from_buffers(pa.binary(), len(n), [None, pa.py_buffer(np.arange(0, (len(n) + 1) * width, width, dtype=np.int32)), pa.py_buffer(signature.tobytes())])
        return [pa.array(n), pa.array(a), pa.array(b_), packed]

    return add_columns(df, text, "n_shingles long, set_a long, set_b long, signature binary", compute)


def full_sets(df: DataFrame, size: int, text: str = "text") -> DataFrame:
    """Add the whole set of each text as sorted 64-bit hashes."""

    def compute(texts: pa.Array) -> list[pa.Array]:
        out = []
        for b in blocks(texts):
            elements, start = shingles(b, size)
            out += [elements[i:j].tobytes() for i, j in zip(start, start[1:])]
        return [pa.array(out, pa.binary())]

    return add_columns(df, text, "shingles binary", compute)


def linked(a: bytes, b: bytes, percent: int = MIN_PERCENT) -> bool:
    """Whether two sets share at least ``percent`` hundredths of their union."""
    x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
    small, large = (x, y) if len(x) <= len(y) else (y, x)
    if not len(small) or 100 * len(small) < percent * len(large):
        return False
    at = np.searchsorted(large, small)
    both = int((large[np.minimum(at, len(large) - 1)] == small).sum())
    return 100 * both >= percent * (len(x) + len(y) - both)


def confirm(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Keep the pairs (``a``, ``b``) whose full sets are linked.

    Very many pairs can share one ``b``.  Its set then goes to several tasks, which deal these pairs
    among themselves.  ``pairs`` is read more than once, so it should be a written table.
    """
    left, right = (sets.select(F.col("id").alias(side), F.col("shingles").alias(f"set_{side}")) for side in ("a", "b"))
    most = hot_above(pairs.count())
    hot = pairs.groupBy("b").agg(F.ceil(F.count("*") / most).cast("int").alias("parts")).filter("parts > 1")
    hot = F.broadcast(stored(hot, "hot-pivots"))
    parts = F.coalesce("parts", F.lit(1))
    pairs = pairs.join(hot, "b", "left").select("a", "b", F.pmod(F.xxhash64("a"), parts).cast("int").alias("part"))
    right = right.join(hot, "b", "left").select("b", "set_b", F.explode(F.sequence(F.lit(0), parts - 1)).alias("part"))

    def check(batches):
        for batch in batches:
            a, b, set_a, set_b = batch.columns
            keep = pa.array([linked(x.as_buffer(), y.as_buffer()) for x, y in zip(set_a, set_b)], pa.bool_())
            yield pa.RecordBatch.from_arrays([a, b], names=["a", "b"]).filter(keep)

    return pairs.join(left, "a").join(right, ["b", "part"]).select("a", "b", "set_a", "set_b").mapInArrow(check, "a long, b long")


def links_across(members: DataFrame, sets: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between members of one group that ``labels`` still holds apart.

    In each group the members outside its largest component ("strays") meet all members, block
    by block.  Groups with the same members are looked at once,
    and groups of two are left out, since one of two members is always the pivot.
    """
    known = members.join(labels.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = known.groupBy("key", "component").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("print"))
    groups = sizes.groupBy("key").agg(F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("main"), F.sum("print").alias("print")).filter("n > 2 and main.n < n")
    groups = groups.groupBy("n", "print").agg(F.min(F.struct("key", "main")).alias("g"))
    groups = groups.select("g.key", "n", F.col("g.main.component").alias("main"), (F.col("n") - F.col("g.main.n")).alias("strays"))

    rows = known.join(groups, "key").withColumn("stray", F.col("component") != F.col("main"))
    count = lambda n: F.ceil(F.col(n) / BLOCK).cast("int")
    own = lambda n, salt: F.pmod(F.xxhash64(F.lit(salt), "id"), count(n)).cast("int")
    at_home = rows.select("key", own("n", "home").alias("i"), F.explode(F.sequence(F.lit(0), count("strays") - 1)).alias("j"), "id", "component", F.lit(False).alias("visits"))
    visits = rows.filter("stray").select("key", F.explode(F.sequence(F.lit(0), count("n") - 1)).alias("i"), own("strays", "stray").alias("j"), "id", "component", F.lit(True).alias("visits"))
    member = F.struct("id", "component", "visits", "shingles")
    work = at_home.unionAll(visits).join(sets, "id").groupBy("key", "i", "j").agg(F.collect_list(member).alias("members"))

    def compare(batches):
        for batch in batches:
            found = []
            for work in batch.column(0):
                who, component, visits, shingles = work.values.flatten()
                who, component, visits = who.to_numpy(), component.to_numpy(), visits.to_numpy(zero_copy_only=False)
                shingles = [x.as_buffer() for x in shingles]
                size = np.array([x.size for x in shingles])
                joined: set[tuple[int, int]] = set()
                for s in np.flatnonzero(visits):
                    near = ~visits & (component != component[s]) & (100 * np.minimum(size, size[s]) >= MIN_PERCENT * np.maximum(size, size[s]))
                    for t in np.flatnonzero(near):
                        pair = (int(component[s]), int(component[t]))
                        if pair not in joined and linked(shingles[s], shingles[t]):
                            joined.add(pair)
                            found.append((int(who[s]), int(who[t])))
            yield pa.RecordBatch.from_arrays([pa.array([p[i] for p in found], pa.int64()) for i in (0, 1)], names=["a", "b"])

    return work.select("members").mapInArrow(compare, "a long, b long")


def near_duplicates(docs: DataFrame, size: int = 2) -> DataFrame:
    """Group the documents whose sets of ``size``-word runs are at least 80% alike, directly or by a chain.

    Takes ``doc_id`` and ``text``; returns ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id of the group) and ``kept`` (whether the document is that one), one row per row.
    A null or empty text is alike to nothing.  Rows with a null id form no group, and rows that
    share an id count as one document.
    """
    docs = docs.select("doc_id", "text")
    signed = stored(signatures(docs, size).select("doc_id", "n_shingles", "set_a", "set_b", "signature"), "signatures")
    in_group = (F.col("n_shingles") > 0) & F.col("doc_id").isNotNull()
    classes = signed.filter(in_group).groupBy("set_a", "set_b")
    classes = classes.agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature"), F.count("*").alias("n"))

    width = 2 * BAND_SAMPLES
    bands = F.array(*[F.xxhash64(F.lit(band), F.substring("signature", band * width + 1, width)) for band in range(BANDS)])
    banded = classes.select("id", F.explode(bands).alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n"), F.min("id").alias("pivot")).filter("n > 1")
    members = stored(banded.join(shared.select("key", "pivot"), "key"), "candidates")

    ids = stored(members.select("id").distinct(), "candidate-ids")
    wanted = docs.join(sendable(ids), docs.doc_id == ids.id).select("id", "text")
    sets = stored(full_sets(wanted, size).select("id", "shingles"), "shingle-sets")

    pairs = stored(members.filter("id <> pivot").select(F.col("id").alias("a"), F.col("pivot").alias("b")).distinct(), "pivot-pairs")
    links = stored(confirm(pairs, sets), "pivot-links")
    more = stored(links_across(members.select("key", "id"), sets, components(links)), "other-links")
    groups = components(links.unionAll(more))

    first = classes.select("set_a", "set_b", "id", "n").join(groups.withColumnRenamed("node", "id"), "id", "left")
    first = stored(first.select("set_a", "set_b", F.coalesce("component", "id").alias("component_id"), "n"), "set-groups")
    rows = signed.select("doc_id", "n_shingles", "set_a", "set_b")
    grouped = join_hot(rows.filter(in_group), first, ["set_a", "set_b"], rows.count()).select("doc_id", "n_shingles", "component_id")
    alone = rows.filter(~in_group).select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return grouped.unionByName(alone).withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
