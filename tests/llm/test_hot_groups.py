"""Large groups of copies are dealt over several tasks; the results must not change.  All texts are made up."""

import random

import pytest

from crowdlens.llm import near_duplicates, repeated_passages, shared

PASSAGE = 50


@pytest.fixture(scope="module")
def texts():
    r = random.Random(5)
    words = [f"w{i}" for i in range(300)]
    base = r.choices(words, k=120)
    out = [" ".join(base)] * 12 + [None, "", "one", "ONE", "one"]
    for share in (1, 3, 6, 9, 12, 20):  # edits on both sides of the limit
        for _ in range(4):
            edited = list(base)
            for at in r.sample(range(120), share):
                edited[at] = r.choice(words)
            out.append(" ".join(edited))
    out += [" ".join(r.choices(words, k=20) + base[30:85] + r.choices(words, k=r.randint(0, 20))) for _ in range(8)]
    r.shuffle(out)
    return out


@pytest.fixture(params=[2, 1000])
def hot_rows(request, monkeypatch):
    monkeypatch.setattr(shared, "HOT_ROWS", request.param)


def test_near_duplicates_equal_comparing_all_pairs(spark, texts, hot_rows):
    def elements(text):
        words = (text or "").lower().split()
        return set(zip(words, words[1:])) or {tuple(words)} - {()}

    sets = [elements(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), g, g == i) for i, g in enumerate(group)}


def test_repeated_passages_equal_comparing_all_windows(spark, texts, hot_rows):
    seen, want = set(), {}
    for i, text in enumerate(texts):
        words = (text or "").split()
        own = [tuple(words[at : at + PASSAGE]) for at in range(len(words) - PASSAGE + 1)]
        gone = {at + k for at, window in enumerate(own) if window in seen for k in range(PASSAGE)}
        want[i] = (len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
        seen.update(own)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r["doc_id"]: (r["n_removed"], r["kept_text"]) for r in repeated_passages.remove_repeats(docs).collect()} == want
