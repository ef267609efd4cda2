"""Hard negatives, importance sampling, byte deduplication and the whole pipeline, on small rows with odd values.

All texts are made up for the tests.
"""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdlens.llm import hard_negatives, importance, jobs, personal_data, quality_classifier, repeated_bytes, residues


@pytest.mark.parametrize("scale, width", [(30, 64), (150, 300), (2**28, 700), (1, 1)])
def test_products_by_residues_are_exact(scale, width):
    draw = np.random.default_rng(1)
    a, b = (np.floor(draw.normal(size=(n, width)) * scale) for n in (20, 30))
    primes = residues.primes_for(residues.length(a) * residues.length(b))
    got = residues.scores(residues.residues(a, primes), residues.residues(b, primes), primes)
    assert got.astype(object).tolist() == [[sum(int(x) * int(y) for x, y in zip(u, v)) for v in b] for u in a]


def test_hard_negatives_equal_a_plain_search(spark):
    draw = random.Random(2)
    rows = [(i, draw.randint(0, 2), [draw.choice([-0.5, 0.25, 0.5, 0.9]) for _ in range(4)]) for i in range(300)]
    odd = [(None, 1, [1.0]), (900, None, [1.0]), (901, 1, None), (902, 1, [None, 1.0]), (903, 1, [float("nan"), 1.0]), (904, 1, [float("inf")]), (905, 1, []), (906, 2, [0.5])]
    df = spark.createDataFrame(rows + odd, "vec_id long, label int, embedding array<double>").withColumn("anchor", F.lit("clashes"))
    got = hard_negatives.mine(df.repartition(5), F.col("vec_id") % 10 == 0)
    assert hard_negatives.mine(df.limit(0), F.lit(True)).count() == 0
    sound = {i: (label, [math.floor(256 * x) for x in v]) for i, label, v in rows + odd[6:]}
    score = lambda a, b: sum(x * y for x, y in zip(sound[a][1], sound[b][1]))
    want = []
    for a in (i for i in sound if i % 10 == 0):
        ranked = sorted(sound, key=lambda i: (-score(a, i), i))
        for p in [i for i in ranked if i != a and sound[i][0] == sound[a][0]][:5]:
            near = [i for i in ranked if sound[i][0] != sound[a][0] and 50 * score(a, p) <= 100 * score(a, i) <= 95 * score(a, p)]
            want += [(a, p, k, n, score(a, p), score(a, n)) for k, n in enumerate(near[:3], 1)]
    assert sorted(map(tuple, got.collect())) == sorted(want)


@pytest.mark.parametrize("longest", [1, 3])
def test_importance_equals_a_plain_computation(spark, longest):
    draw = random.Random(4)
    words = ["a", "B", "é", "x9", "日本", "the", "The"]
    text = lambda n: "".join(draw.choice(words) + draw.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    rows = [(i, text(draw.randint(0, 60))) for i in range(200)] + [(500, None), (501, "")]
    target = [text(30) for _ in range(5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("weight", F.lit("clashes"))
    got = {r["doc_id"]: tuple(r) for r in importance.draw(docs, spark.createDataFrame([(t,) for t in target], "text string"), longest=longest).collect()}

    def buckets(t):
        found = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        return [zlib.crc32(b" ".join(found[i : i + n])) % 10_000 for n in range(1, longest + 1) for i in range(len(found) - n + 1)], len(found)

    s, t = Counter(), Counter()
    for _, x in rows:
        s.update(buckets(x)[0])
    for x in target:
        t.update(buckets(x)[0])
    gain = lambda k: math.floor(1000 * math.log((t[k] + 1) * (s.total() + 10_000) / ((s[k] + 1) * (t.total() + 10_000))))
    want, fit = {}, []
    for i, x in rows:
        found, n = buckets(x)
        weight, h = sum(map(gain, found)), int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        want[i] = (i, len(found), weight, score, None)
        fit += [(-score, i)] if n >= 20 else []
    for rank, (_, i) in enumerate(sorted(fit)[: len(fit) // 10], 1):
        want[i] = (*want[i][:4], rank)
    assert got == want
    assert importance.draw(docs.limit(0), docs.limit(0)).count() == 0


@pytest.mark.parametrize("common", [512, 0])
def test_repeated_bytes_equal_a_plain_search(spark, common):
    draw = random.Random(1)
    text = lambda n: "".join(draw.choices("abcdefgh é", k=n))
    line, passage = text(85), text(300)
    rows = [(1, "a" * 3000), (2, "ab" * 200 + "x"), (3, None), (4, ""), (5, passage), (6, "z" + passage[50:220] + "q"), (7, passage), (8, passage[:60])]
    rows += [(20 + i, text(60 + i) + line + text(40)) for i in range(60)]
    rows += [(100 + i, line[:50] * draw.randint(1, 4) + passage[draw.randint(0, 99) : draw.randint(150, 300)]) for i in range(60)]
    got = repeated_bytes.remove_repeats(spark.createDataFrame(rows + [(5, passage)], "doc_id long, text string").repartition(5), common).collect()
    seen, want = set(), []
    for i, t in rows:
        data = (t or "").encode()
        gone = bytearray(len(data))
        for at in range(len(data) - 99):
            if data[at : at + 100] in seen:
                gone[at : at + 100] = b"x" * 100
            seen.add(data[at : at + 100])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want += [(i, len(data), len(data) - len(kept), len(re.findall(b"x+", gone)), kept)] * (1 + (i == 5))
    assert sorted((*r[:4], bytes(r[4])) for r in got) == sorted(want)


def test_jobs_return_their_columns_for_every_document(spark, sf001):
    n = spark.read.parquet(f"{sf001}/documents.parquet").count()
    for job, columns in ((jobs.target_like_documents, "doc_id n_features weight score rank"), (jobs.repeated_bytes_removal, "doc_id n_bytes n_removed n_spans kept_sha256")):
        found = job(spark, sf001)
        assert (found.columns, found.count()) == (columns.split(), n)


def test_no_context_hides_an_account_number_that_passes_its_check():
    # An example number from the public description of the format.
    assert personal_data.find("Invoice 12: pay order to GB82 WEST 1234 5698 7654 32") == [(25, "iban", 52)]


@pytest.fixture(scope="module")
def pages(spark):
    draw = random.Random(6)
    good, bad = [f"good{i}" for i in range(300)], [f"spam{i}" for i in range(30)]
    rows = [(i, " ".join(draw.choices(good, k=60)) if i % 3 else " ".join(draw.choices(bad, k=7000)), i % 5) for i in range(240)]
    return spark.createDataFrame(rows, "doc_id long, text string, n int").select("*", F.lit("en").alias("lang"), F.concat(F.lit("s"), "n").alias("source"), F.lit("clashes").alias("label"))


def test_long_bad_pages_are_rejected(spark, pages):
    assert pages.filter("doc_id % 3 = 0 and octet_length(text) < 32768").isEmpty()
    labels = pages.filter("doc_id < 120").select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality"))
    scored = quality_classifier.score_quality(pages, quality_classifier.fit_views(pages, labels)).collect()
    assert all((r["quality"] >= 0.5) == (r["doc_id"] % 3 > 0) for r in scored)


def test_the_pipeline_takes_odd_rows(spark, pages, scratch):
    odd = spark.createDataFrame([(500, None), (501, ""), (None, "good1 good2"), (1, None)], "doc_id long, text string").select("*", F.lit(1).alias("n"), *[F.lit(None).cast("string").alias(c) for c in ("lang", "source", "label")])
    docs = pages.unionByName(pages.filter("doc_id in (4, 5)")).unionByName(odd).withColumn("component_id", F.lit("clashes"))
    docs.write.parquet(f"{scratch}/documents.parquet")
    pages.select("doc_id", F.when(F.col("doc_id") % 3 == 0, 0).otherwise(1).alias("quality")).filter("doc_id < 120").write.parquet(f"{scratch}/labels.parquet")
    once = corpus_pipeline.drop_near_duplicates(spark, docs, scratch)
    assert once.filter("doc_id in (4, 5)").count() == 2 and once.columns == docs.columns
    tokens = corpus_pipeline.run(spark, scratch).collect()
    assert tokens and all(r["intact"] and r["n_tokens"] == len(r["token_ids"]) > 0 for r in tokens)
    assert all(r["doc_id"] % 3 for r in tokens)
