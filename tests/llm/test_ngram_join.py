import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import ngram_join


def shingles(text, length):
    words = (text or "").encode().lower().split()
    if not words:
        return frozenset()
    return frozenset(tuple(words[k:k + length]) for k in range(max(1, len(words) - length + 1)))


def brute_force(rows, length=3, percent=90):
    sets = [(i, shingles(t, length)) for i, t in rows]
    root = list(range(len(sets)))

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, (i, s) in enumerate(sets):
        for b, (j, t) in enumerate(sets[:a]):
            if s and t and None not in (i, j) and 100 * len(s & t) >= percent * len(s | t):
                root[find(a)] = find(b)
    least = {}
    for k, (i, _) in enumerate(sets):
        if i is not None:
            least[find(k)] = min(i, least.get(find(k), i))
    return sorted((str(i), len(s), str(least.get(find(k)) if i is not None else None)) for k, (i, s) in enumerate(sets))


def result(docs, **options):
    return sorted((str(r["doc_id"]), r["n_shingles"], str(r["component_id"]))
                  for r in ngram_join.near_duplicate_groups(docs, **options).collect())


@pytest.mark.parametrize("length, percent", [(3, 90), (5, 80)])
def test_documents(documents, length, percent):
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    want = brute_force(rows, length, percent)
    assert result(documents, ngram_words=length, percent=percent) == want
    assert any(i != c for i, _, c in want)


def family(rng, first_id, copies, words=60, edits=2):
    """Near copies in chains: each varies an earlier one a little."""
    texts = [[f"w{rng.randrange(500)}" for _ in range(words)]]
    for _ in range(copies - 1):
        text = list(rng.choice(texts))
        for _ in range(rng.randint(0, edits)):
            text[rng.randrange(len(text))] = f"w{rng.randrange(500)}"
        texts.append(text[:rng.randint(len(text) - 1, len(text))])
    return [(first_id + k, " ".join(t)) for k, t in enumerate(texts)]


@pytest.mark.parametrize("block, paired", [(ngram_join.BLOCK_DOCUMENTS, 1_000), (20, 10)])
def test_chains_of_near_copies(make_docs, monkeypatch, block, paired):
    monkeypatch.setattr(ngram_join, "PAIRED_HOLDERS", paired)
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", block)
    rng = random.Random(block)
    rows = family(rng, 0, 150) + family(rng, 1_000, 40, 200, 6) + family(rng, 2_000, 60, 12, 1)
    rng.shuffle(rows)
    want = brute_force(rows)
    assert result(make_docs(rows)) == want
    assert 20 < len({c for _, _, c in want}) < len(rows) - 20


def test_odd_rows(odd_docs, make_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    got = dict.fromkeys((i, c) for i, _, c in result(odd_docs))
    assert [(i, n) for i, n, _ in result(odd_docs)] == [(i, n) for i, n, _ in brute_force(rows)]
    assert {("4", "4"), ("5", "4"), ("1", "1"), ("2", "2"), ("None", "None")} <= set(got)
    kept = ngram_join.drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "2", "3", "4", "6", "7", "7", "8", "None", "None"]
    assert ngram_join.near_duplicate_groups(make_docs([])).count() == 0


def test_texts_under_one_id_are_told_apart(make_docs):
    rng = random.Random(2)
    texts = [" ".join(f"w{rng.randrange(900)}" for _ in range(80)) for _ in range(2)]
    docs = make_docs([(3, texts[0]), (7, texts[0] + " end"), (7, texts[1]), (9, texts[1] + " end")])
    assert sorted((r["doc_id"], r["text"]) for r in ngram_join.drop_near_duplicates(docs).collect()) == [
        (3, texts[0]), (7, texts[1])]


def test_long_near_copies_make_small_tiles(make_docs, monkeypatch):
    monkeypatch.setattr(ngram_join, "BLOCK_NGRAMS", 9_000)
    monkeypatch.setattr(ngram_join, "NGRAMS_AT_ONCE", 2_000)
    rng = random.Random(4)
    rows = family(rng, 0, 12, 3_000, 30) + family(rng, 50, 4, 2_500, 200)
    assert result(make_docs(rows)) == brute_force(rows)
    sets = [np.unique(np.array([rng.getrandbits(64) for _ in range(3_000)] + list(range(k)), dtype=np.uint64)) for k in range(5)]
    for cut in (2, 5):
        shared = ngram_join.overlaps(sets, cut)
        for i, row in enumerate(shared):
            for j, n in enumerate(row, cut if cut < len(sets) else 0):
                assert i == j or n == len(np.intersect1d(sets[i], sets[j]))


def test_range_counts_bound_the_overlap(spark):
    rng = np.random.default_rng(8)
    shared = rng.integers(0, 1 << 64, 3_000, dtype=np.uint64)
    sets = [np.unique(np.concatenate([shared[:k], rng.integers(0, 1 << 64, n, dtype=np.uint64)]))
            for k, n in [(0, 1), (1, 0), (3, 2), (900, 100), (1_000, 30), (3_000, 2_000), (2_000, 3_000), (0, 5_000)]]
    rows = spark.createDataFrame([(k, ngram_join.range_counts(s).tolist()) for k, s in enumerate(sets)], "k int, a array<int>")
    pairs = rows.crossJoin(rows.toDF("k2", "b")).select("k", "k2", ngram_join.most_shared(F.col("a"), F.col("b")).alias("most")).collect()
    for r in pairs:
        assert len(np.intersect1d(sets[r["k"]], sets[r["k2"]])) <= r["most"] <= min(len(sets[r["k"]]), len(sets[r["k2"]]))
    assert {(r["k"], r["k2"]): r["most"] for r in pairs}[5, 7] < 0.8 * 5_000
