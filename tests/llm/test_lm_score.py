import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from ratewise.llm import lm_score

def learned():
    return F.col("doc_id") % 3 != 0


def segmentations(text):
    if not text:
        yield []
    for k in range(1, len(text) + 1):
        for rest in segmentations(text[k:]):
            yield [text[:k], *rest]


def test_lattice_sums_all_segmentations():
    scores = lm_score.piece_scores({"▁": 1, "▁a": 2, "▁ab": 1, "a": 1, "b": 3, "ab": 2, "ba": 1, lm_score.STOP: 1})
    lattice = lm_score.Lattice(scores)
    for word in ("a", "ab", "abab", "baab"):
        total = sum(math.exp(sum(scores[p] for p in pieces)) for pieces in segmentations("▁" + word)
                    if all(p in scores for p in pieces))
        assert lattice.log_probability(word) == pytest.approx(math.log(total) + scores[lm_score.STOP])


def test_expected_counts_add_up_to_the_word():
    scores = lm_score.piece_scores({"▁": 1, "▁a": 2, "a": 1, "b": 3, "ab": 2, lm_score.STOP: 1})
    counts = dict.fromkeys(scores, 0.0)
    lm_score.Lattice(scores).add_counts("abab", 2.0, counts)
    assert sum(n * len(piece) for piece, n in counts.items()) == pytest.approx(2 * len("▁abab"))


def brute_force(rows, learns):
    def words(text):
        return bytes((text or ""), "utf-8").lower().split() + [None]
    counts = Counter(w for i, t in rows if learns(i) for w in words(t))
    n, v = sum(counts.values()), len(counts)
    return {i: (len(words(t)), sum(counts[w] > 0 for w in words(t)), n,
                pytest.approx(sum(math.log10((counts[w] + 0.1) / (n + 0.1 * (v + 1))) for w in words(t))))
            for i, t in rows}


@pytest.mark.parametrize("frequent", [lm_score.FREQUENT_WORDS, 50])
def test_counts_and_word_model(documents, tokenizer_dir, monkeypatch, frequent):
    monkeypatch.setattr(lm_score, "FREQUENT_WORDS", frequent)
    got = lm_score.score_texts(documents, f"{tokenizer_dir}/piece_bpe_32k.model", learned(), kind_col="lang").collect()
    rows = [(r["doc_id"], r["text"]) for r in documents.collect()]
    assert {r["doc_id"]: (r["n_tokens"], r["n_known"], r["train_tokens"], r["base_score"])
            for r in got} == brute_force(rows, lambda i: i % 3 != 0)
    unseen = [r for r in got if r["held_out"]]
    assert len(unseen) == sum(i % 3 == 0 for i, _ in rows)


def test_odd_rows(odd_docs, make_docs, tokenizer_dir):
    path = f"{tokenizer_dir}/piece_bpe_32k.model"
    got = lm_score.score_texts(odd_docs, path, learned()).collect()
    assert len(got) == odd_docs.count()
    assert all(math.isfinite(r["score"]) and r["score"] < 0 for r in got)
    assert {r["n_tokens"] for r in got if r["doc_id"] in (1, 2, 3)} == {1}
    assert next(r["n_tokens"] for r in got if r["doc_id"] == 6) == 60_001
    assert lm_score.score_texts(make_docs([]), path, learned()).count() == 0
    alone = lm_score.score_texts(make_docs([(3, "nothing to learn from")]), path, learned()).first()
    assert alone["held_out"] and alone["train_tokens"] == 0 and math.isfinite(alone["score"])


def test_probabilities_of_all_words_add_up(make_docs, tokenizer_dir):
    """Words of one kind, seen and unseen, share out less than one, and seen ones take most of it."""
    docs = make_docs([(1, "a b a b a b c"), (2, "a b d"), (3, "a"), (6, "b"), (9, "c"), (12, "zebra"), (15, "d"), (18, "")])
    scores = {r["doc_id"]: 10 ** r["score"] for r in lm_score.score_texts(
        docs, f"{tokenizer_dir}/piece_bpe_32k.model", learned()).collect() if r["held_out"]}
    assert sum(scores.values()) < 1 and scores[3] > scores[9] > scores[12] > 0


def test_larger_corpus_beats_the_word_model(spark, data_dir):
    """Held-out texts are more likely than under plain counts, though every word is possible."""
    rows = [r for r in lm_score.lm_score_report(spark, f"{data_dir}/sf0.1").collect() if r["held_out"]]
    assert sum(r["score"] for r in rows) > sum(r["base_score"] for r in rows)
