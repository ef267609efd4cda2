"""Each operation against a plain version of itself, on small rows that hold nulls, empty texts, copies and ties.

All texts are made up for the tests.
"""

import collections
import hashlib
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from crowdlens.llm import byte_bpe, fingerprints, jobs, logistic, mixing, near_duplicates, personal_data, quality_rules, repeated_passages, sharding, token_counts
from crowdlens.llm.words import blocks

WORD = re.compile(r"[^\x20\x09-\x0D]+")
PARTS = ["a", "b", " ", "  ", "\n", "'", "s", "re", "é", "日本", "1", "😀", "!", "\t", "\xa0", "ing", "th", "\x1c", "aaaa"]


def texts(n, seed=1):
    r = random.Random(seed)
    return ["", " ", *("".join(r.choices(PARTS, k=r.randint(0, 14))) for _ in range(n))]


@pytest.fixture(scope="module")
def docs(spark):
    r = random.Random(3)
    base = [f"w{i}" for i in range(400)]
    long = " ".join(r.choices(base, k=300))
    changed = long.split(" ")
    changed[150] = "other"
    passage = " ".join(long.split(" ")[100:160])
    rows = [(1, long), (2, long), (3, " ".join(changed)), (4, f"x y {passage} z"), (5, None), (6, ""), (7, "one"), (8, "ONE"), (9, long.upper()), (10, " ".join(r.choices(base, k=80)))]
    return spark.createDataFrame([(i, t, "s" if i % 3 else None, 0) for i, t in rows], "doc_id long, text string, source string, n_words int")


def test_encoding_equals_the_library_and_decodes_to_the_text():
    import tiktoken

    path = jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")
    own = byte_bpe.encoder(path)
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    for text in [*texts(3000), "a" * 20_000, "ab" * 9_000, " " * 9_000]:
        ids = memoryview(own.encode(text)).cast("i").tolist()
        assert ids == library.encode_ordinary(text)
        assert byte_bpe.decoder(path).decode(ids) == text.encode()


def test_token_pairs_are_compatible_if_merging_leaves_them_apart():
    pairs = byte_bpe.encoder(jobs.tokenizer_file("byte_bpe_multi_50k.tiktoken")).pairs
    draw = random.Random(3)
    tokens = list(pairs.ranks)
    cases = [(draw.choice(tokens), draw.choice(tokens)) for _ in range(20_000)] + [(t, t) for t in tokens[:5_000]]
    cut = [(t[:n], t[n:]) for t in draw.sample(tokens, 5_000) for n in range(1, len(t))]
    cases += [(a, b) for a, b in cut if a in pairs.ranks and b in pairs.ranks]
    assert [pairs.compatible[c] for c in cases] == [pairs.merged(a + b) == [a, b] for a, b in cases]


def test_prefix_counts_equal_encoding_each_prefix():
    from tokenizers import Tokenizer

    path = jobs.tokenizer_file("byte_bpe_50k.json")
    own, library = token_counts.counter(path), Tokenizer.from_file(path)
    count = lambda text: len(library.encode(text, add_special_tokens=False).ids)
    for text in texts(600):
        assert list(own.prefixes(text)) == [count(text[:i]) for i in range(1, len(text) + 1)]
        special = f"{text}<|endoftext|>{text[:3]}"
        n, fits = own.count(special, 4)
        assert n == count(special) and count(special[:fits]) <= 4


@pytest.mark.parametrize("spread", [0.1, 3.0, 12.0, 60.0])
def test_calibration_keeps_the_order_of_clearly_split_scores(spread):
    r = np.random.default_rng(5)
    y = (np.arange(500) % 8 > 0).astype(float)
    margins = np.column_stack([(2 * y - 1) * spread + r.normal(0, spread / 5, 500) for _ in range(2)])
    scales = logistic.calibrate(margins, y, np.where(y > 0, 8.0, 1.0))
    chance = logistic.sigmoid(np.column_stack([margins, np.ones(500)]) @ scales)
    assert np.abs(scales).max() < 1000
    assert ((chance >= 0.5) == (y > 0)).all()


def test_quality_counts_equal_a_plain_count():
    rows = [*texts(300), "a a a a a a", "x\n\n x\nx\nx\n", "b c d e f b c d e f"]
    got = [n for b in blocks(pa.array(rows)) for n in zip(b.n_words, quality_rules.repeated_lines(b), quality_rules.repeated_words(b))]
    for text, found in zip(rows, got):
        words, lines = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)]
        runs = collections.Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))
        covered = {i + k for i in range(len(words) - 4) if runs[tuple(words[i : i + 5])] > 1 for k in range(5)}
        assert tuple(map(int, found)) == (len(words), len(lines) - len(set(lines)), len(covered))


def test_near_duplicates_group_copies_and_edits(docs):
    got = {r["doc_id"]: (r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {1: (1, True), 2: (1, False), 3: (1, False), 4: (4, True), 5: (5, True), 6: (6, True), 7: (7, True), 8: (7, False), 9: (1, False), 10: (10, True)}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_repeated_passages_equal_a_plain_search(docs):
    rows = sorted((r["doc_id"], WORD.findall(r["text"] or "")) for r in docs.collect())
    seen: dict = {}
    for key, words in rows:
        for i in range(len(words) - 49):
            seen.setdefault(tuple(words[i : i + 50]), key)
    for r in repeated_passages.remove_repeats(docs).collect():
        words = dict(rows)[r["doc_id"]]
        gone = {i + k for i in range(len(words) - 49) if seen[tuple(words[i : i + 50])] < r["doc_id"] for k in range(50)}
        assert (r["n_words"], r["n_removed"]) == (len(words), len(gone))
        assert r["kept_text"] == " ".join(w for i, w in enumerate(words) if i not in gone)


def test_rows_that_share_an_id_lose_only_their_own_repeats(spark):
    run = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    rows = [(1, run("a", 80)), (2, run("a", 80)), (2, run("b", 70)), (3, run("c", 60) + " " + run("b", 60)), (3, run("d", 90))]
    left = repeated_passages.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["n_words"], r["n_removed"]) for r in left) == [(1, 80, 0), (2, 70, 0), (2, 80, 80), (3, 90, 0), (3, 120, 60)]


def test_a_new_shard_takes_rows_only_into_itself(spark):
    rows = spark.range(3000).select("id", sharding.rendezvous_shard("id", [1, 1, 2]).alias("old"), sharding.rendezvous_shard("id", [1, 1, 2, 1]).alias("new"))
    found = sharding.number_slots(rows, "old", "id").collect()
    assert all(r["new"] in (r["old"], 3) for r in found)
    for shard in range(3):
        slots = sorted(r["slot"] for r in found if r["old"] == shard)
        assert slots == list(range(len(slots)))
        assert abs(len(slots) - (1500 if shard == 2 else 750)) < 150


def test_the_mix_meets_its_targets_to_the_word(docs):
    plan = mixing.schedule(docs).collect()
    taken, target = collections.Counter(), {}
    for r in plan:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
        assert 0 <= r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sum(len(WORD.findall(r["text"])) for r in mixing.mix(docs).collect()) == sum(taken.values())


def test_a_mix_of_whole_documents_misses_its_targets_by_less_than_one(spark, docs):
    given = {r["doc_id"]: r["text"] for r in docs.collect()}
    plan = {r["doc_id"]: r for r in mixing.schedule(docs).collect()}
    target = {r["source"]: r["target"] for r in plan.values()}
    mixed = corpus_pipeline.mix_sources(spark, docs, "").collect()
    assert all(r["text"] == given[r["doc_id"]] for r in mixed)
    for source in target:
        sizes = [plan[r["doc_id"]]["size"] for r in mixed if r["source"] == source]
        assert -1 <= sum(sizes) - target[source] < max(sizes)


def test_personal_data_is_found_and_masked():
    text = "mail a.b@c.example or +1 (555) 010-9999, card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256; iban GB82 WEST 1234 5698 7654 32"
    kinds = [kind for _, kind, _ in personal_data.find(text)]
    assert kinds == ["email", "phone", "card", "ip", "iban"]
    assert personal_data.mask(text, personal_data.find(text)).startswith("mail <email> or <phone>, card <card>, host <ip> not 10.0.0.256")
    assert personal_data.find("a" * 200_000 + "1" * 200_000) == []


@pytest.mark.parametrize("after", ["", " BIC", " BANK", " SWIFT", " 1234", " 12", " GB82 WEST 1234 5698 7654 32", ", BIC"])
@pytest.mark.parametrize("account", ["AT61 1904 3002 3457 3201", "AT611904300234573201", "BE68 5390 0754 7034", "SE45 5000 0000 0583 9825 7466", "NO93 8601 1117 947"])
def test_accounts_end_at_their_own_length(account, after):
    # Example numbers from the public description of the format, not real accounts.
    found = personal_data.find(f"to {account}{after} now")
    assert (3, "iban", 3 + len(account)) in found
    assert sum(kind == "iban" for _, kind, _ in found) == 1 + after.startswith(" GB82")


def test_fingerprints_estimate_weighted_likeness_and_follow_the_order(docs):
    r = random.Random(5)
    for trial in range(5):
        words = [f"t{trial}-{i}" for i in range(200)]
        a, b = r.choices(words, k=400), r.choices(words, k=200)
        b += a[:200]
        x, y = collections.Counter(a), collections.Counter(b)
        true = sum((x & y).values()) / sum((x | y).values())
        prints = fingerprints.fingerprints(pa.array([" ".join(a), " ".join(b)]), 512)
        assert abs(fingerprints.likeness(*prints) - true) < 0.1
    got = {r["doc_id"]: r for r in fingerprints.fingerprint_edits(docs).collect()}
    rows = sorted((r["doc_id"], r["text"] or "") for r in docs.collect())
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        edited = text[: len(text) - len(text) // 2] + following[: len(text) // 2]
        assert got[key]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
    assert got[1]["fingerprint"] == got[2]["fingerprint"] and got[1]["near_next"] == 1


def test_classifiers_tell_good_documents_from_bad(spark, sf001):
    labels = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", F.col("quality").alias("label"))
    for job in (jobs.quality_scores, jobs.quality_rule_verdicts):
        scored = job(spark, sf001).join(labels, "doc_id").select("label", "kept").collect()
        good = [r["kept"] for r in scored if r["label"] == 1]
        bad = [r["kept"] for r in scored if r["label"] == 0]
        assert sum(bad) <= 0.1 * len(bad)
        assert job is jobs.quality_rule_verdicts or sum(good) >= 0.97 * len(good)
