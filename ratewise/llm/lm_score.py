"""Scoring texts with a subword lattice model.

A word's probability is summed over all its segmentations into pieces of an existing public
vocabulary, by a forward recursion in log space. The vocabulary's own ranks give the first
piece scores; expected piece counts over the words of the corpus sharpen them. Words seen in
the corpus also span the lattice as pieces of their own, discounted by what the corpus has
not shown yet, so frequent words cost what their counts say and new ones what their parts say.

Texts of different kinds (languages, say) use different words. Words are therefore also counted
by kind, and a text's probability is the sum over all kinds: which one it is stays open.

Counts cover all training documents. Most tokens belong to the FREQUENT_WORDS most frequent
words, which every task gets as a table of fixed size; the rest meet their counts in a join.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, text_bytes
from ratewise.llm.tables import stored

FREQUENT_WORDS = 200_000
TRAINING_ROUNDS = 1  # passes over the distinct words that sharpen the piece scores
KINDS = 8  # kinds of texts told apart; the largest ones, all others count as one
BASE_COUNT = 0.1  # added to every count of the plain word model
START = "▁"  # marks the first piece of a word in the vocabulary
STOP = ""  # scored after the last piece of a word
_FLUSH_WORDS = 400_000


def vocabulary(path: str) -> dict[str, float]:
    """Pieces of a public SentencePiece model with weights that fall with their rank."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    plain = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i))]
    return {model.id_to_piece(i): 1 / (20 - model.get_score(i)) for i in plain} | {STOP: 1.0}


def piece_scores(weights: dict[str, float]) -> dict[str, float]:
    """Log probabilities, for first pieces and for later ones (with the stop) apart."""
    first = sum(w for piece, w in weights.items() if piece.startswith(START))
    later = sum(weights.values()) - first
    return {piece: math.log(w / (first if piece.startswith(START) else later)) for piece, w in weights.items()}


class Lattice:
    def __init__(self, scores: dict[str, float]):
        self.scores = scores
        # Beginnings of pieces are in the table too, so a search ends where no piece can follow.
        self.table = {piece[:k]: None for piece in scores for k in range(1, len(piece))} | scores

    def edges(self, text: str) -> list[list[tuple[int, float, str]]]:
        """(start, log score, piece) of the pieces that end after each character."""
        table, n = self.table, len(text)
        ends: list[list[tuple[int, float, str]]] = [[] for _ in range(n + 1)]
        for i in range(n):
            if text[i] not in self.scores:  # a character outside the vocabulary is spelled in bytes
                ends[i + 1].append((i, sum(self.scores.get(b, -20.0) for b in _byte_pieces(text[i])), text[i]))
            for j in range(i + 1, n + 1):
                piece = text[i:j]
                if piece not in table:
                    break
                score = table[piece]
                if score is not None:
                    ends[j].append((i, score, piece))
        return ends

    def forward(self, ends: list[list[tuple[int, float, str]]]) -> list[float]:
        alpha = [0.0]
        for incoming in ends[1:]:
            terms = [alpha[i] + score for i, score, _ in incoming]
            top = max(terms)
            alpha.append(top + math.log(sum([math.exp(t - top) for t in terms])) if len(terms) > 1 else top)
        return alpha

    def log_probability(self, word: str) -> float:
        """Natural log of the word's probability over all segmentations."""
        return self.forward(self.edges(START + word))[-1] + self.scores[STOP]

    def add_counts(self, word: str, times: float, counts: dict[str, float]) -> None:
        """Add how often each piece is expected in ``times`` occurrences of the word."""
        ends = self.edges(START + word)
        alpha = self.forward(ends)
        beta = [0.0] * len(ends)  # share of the probability that passes through each position
        beta[-1] = times
        for j in range(len(ends) - 1, 0, -1):
            if beta[j] > 0:
                for i, score, piece in ends[j]:
                    share = beta[j] * math.exp(alpha[i] + score - alpha[j])
                    beta[i] += share
                    if piece in self.scores:
                        counts[piece] += share
                    else:
                        for b in _byte_pieces(piece):
                            counts[b] += share
        counts[STOP] += times


def _byte_pieces(char: str) -> list[str]:
    return [f"<0x{b:02X}>" for b in char.encode()]


@dataclass(frozen=True)
class Totals:
    """Training words (all, distinct, seen once and twice) and texts, of one kind or of all."""

    words: int
    distinct: int
    once: int
    twice: int
    texts: int

    def share(self, count: np.ndarray, otherwise: np.ndarray) -> np.ndarray:
        """Log probability of words by their count, discounted in favour of another log probability."""
        if not self.words:
            return otherwise
        discount = (self.once + 0.5) / (self.once + 2 * self.twice + 1)
        with np.errstate(divide="ignore"):  # the other probability may be too small for a plain sum
            return np.logaddexp(np.log(np.maximum(count - discount, 0) / self.words),
                                np.log(discount * self.distinct / self.words) + otherwise)


@dataclass(frozen=True)
class WordModel:
    """Totals of the training words and the piece scores; the word counts stay a table."""

    scores: dict[str, float]
    total: Totals
    kinds: tuple[Totals, ...]

    def base(self, count: np.ndarray) -> np.ndarray:
        tokens, distinct = self.total.words + self.total.texts, self.total.distinct + (self.total.texts > 0)
        return np.log10((count + BASE_COUNT) / (tokens + BASE_COUNT * (distinct + 1)))

    def score(self, counts: np.ndarray, lattice: np.ndarray) -> np.ndarray:
        """log10 of each word's probability in each kind, from its counts and its log probability by pieces."""
        general = self.total.share(counts.sum(axis=1), lattice)
        by_kind = [kind.share(counts[:, k], general) for k, kind in enumerate(self.kinds)]
        return np.column_stack(by_kind) / np.log(10) + np.log10(1 - self.end_share())

    def end_share(self) -> float:
        return (self.total.texts + 0.5) / (self.total.words + self.total.texts + 1)

    def kind_shares(self) -> list[float]:
        return [(kind.texts + 1) / (self.total.texts + len(self.kinds)) for kind in self.kinds]


def text_kinds(learned: DataFrame, kind_col: str) -> Column:
    """The number of a row's kind: 1 and up for the largest kinds of the rows to learn from, else 0."""
    top = learned.filter(F.col(kind_col).isNotNull()).groupBy(F.col(kind_col).alias("kind")).count().orderBy(
        F.desc("count"), "kind").limit(KINDS - 1).collect()
    return sum((F.when(F.col(kind_col) == r["kind"], k).otherwise(0) for k, r in enumerate(top, 1)), F.lit(0))


def word_counts(rows: DataFrame) -> DataFrame:
    """word, its count in training rows (0 for words that only other rows have), and its counts by kind."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: list[Counter] = [Counter() for _ in range(KINDS)]

        def counted() -> pd.DataFrame:
            return pd.concat([pd.DataFrame({"word": list(c), "kind": k, "count": list(c.values())})
                              for k, c in enumerate(counts)])

        for batch in batches:
            for learn, kind, text in zip(batch["learn"], batch["kind"], batch["text"]):
                words = text.lower().split()
                if learn:
                    counts[kind].update(words)
                else:
                    counts[kind].update(dict.fromkeys(words, 0))
                if sum(map(len, counts)) > _FLUSH_WORDS:
                    yield counted()
                    counts = [Counter() for _ in range(KINDS)]
        yield counted()

    by_kind = [F.sum(F.when(F.col("kind") == k, F.col("count")).otherwise(0)) for k in range(KINDS)]
    return rows.select("learn", "kind", "text").mapInPandas(count, "word binary, kind int, count long").groupBy("word").agg(
        F.sum("count").alias("count"), F.array(*by_kind).alias("counts"))


def _totals(counts: DataFrame, rows: DataFrame) -> list[Totals]:
    """Totals of all kinds together, then of each kind."""
    columns = [F.col("count")] + [F.get("counts", F.lit(k)) for k in range(KINDS)]
    sums = counts.agg(*[f for c in columns for f in (
        F.coalesce(F.sum(c), F.lit(0)), F.count_if(c > 0), F.count_if(c == 1), F.count_if(c == 2))]).first()
    texts = {r["kind"]: r["count"] for r in rows.filter("learn").groupBy("kind").count().collect()}
    texts = [sum(texts.values())] + [texts.get(k, 0) for k in range(KINDS)]
    return [Totals(*sums[4 * k:4 * k + 4], texts[k]) for k in range(KINDS + 1)]


def _trained_scores(counts: DataFrame, weights: dict[str, float], rounds: int) -> dict[str, float]:
    """Piece scores after rounds of expected counts over all distinct training words.

    Each word counts once: the pieces serve new words, which resemble rare words more than
    the frequent ones.
    """
    scores = piece_scores(weights)
    for _ in range(rounds):
        lattice = Lattice(scores)

        def expect(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            totals = dict.fromkeys(lattice.scores, 0.0)
            for batch in batches:
                for word in batch["word"]:
                    lattice.add_counts(word.decode(), 1.0, totals)
            yield pd.DataFrame({"piece": list(totals), "n": list(totals.values())})

        sums = counts.filter("count > 0").select("word").mapInPandas(expect, "piece string, n double").groupBy(
            "piece").agg(F.sum("n").alias("n")).toArrow()
        found = dict(zip(sums["piece"].to_pylist(), sums["n"].to_pylist()))
        scores = piece_scores({piece: found.get(piece, 0.0) + 0.01 * w for piece, w in weights.items()})
    return scores


def _with_lattice(counts: DataFrame, model: WordModel) -> DataFrame:
    """word, count, base and scores (by kind) of every word."""
    def scored(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice = Lattice(model.scores)
        for batch in batches:
            logs = np.array([lattice.log_probability(w.decode()) for w in batch["word"]], dtype=float)
            by_kind = np.array(batch.pop("counts").tolist(), dtype=float).reshape(-1, KINDS)
            yield batch.assign(base=model.base(batch["count"].to_numpy(dtype=float)),
                               scores=list(model.score(by_kind, logs)))

    return counts.mapInPandas(scored, "word binary, count long, base double, scores array<double>")


def score_texts(docs: DataFrame, vocabulary_path: str, learn: Column, id_col: str = "doc_id",
                text_col: str = "text", kind_col: str | None = None, rounds: int = TRAINING_ROUNDS) -> DataFrame:
    """Score every whole text after learning from the rows for which ``learn`` holds.

    Words are lower-cased (A-Z) and split at ASCII white space; one end follows the last.
    ``kind_col`` names a column that tells kinds of texts apart while learning; a text's own
    value plays no part in its score. Returns the id, held_out, n_tokens (with the end), n_known
    (seen in training), train_tokens, base_score (a plain word model) and score, both log10
    probabilities. Null and empty texts are just an end. Repeated rows are scored one by one.
    Without training rows, pieces alone give the score. Other columns of the input are left out.
    """
    learn = F.coalesce(learn, F.lit(False))
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(id_col).alias("id"), learn.alias("learn"),
                       (text_kinds(docs.filter(learn), kind_col) if kind_col else F.lit(0)).alias("kind"),
                       text_bytes(F.col(text_col)).alias("text"))
    counts = stored(word_counts(rows))
    total, *kinds = _totals(counts, rows)
    model = WordModel(_trained_scores(counts, vocabulary(vocabulary_path), rounds), total, tuple(kinds))
    frequent = _with_lattice(counts.orderBy(F.desc("count"), "word").limit(FREQUENT_WORDS), model).toArrow()
    words = frequent["word"].to_pylist()
    places = dict(zip(words, range(len(words))))
    n_seen = frequent["count"].to_numpy()
    base_scores = frequent["base"].to_numpy()
    kind_scores = np.array(frequent["scores"].to_pylist(), dtype=float).reshape(-1, KINDS)
    last = max(zip((-n_seen).tolist(), words), default=(0, b""))
    others = counts.filter((F.col("count") < -last[0]) | (F.col("count") == -last[0]) & (F.col("word") > F.lit(last[1])))
    id_type = rows.schema["id"].dataType.simpleString()
    end_score, end_base = math.log10(model.end_share()), float(model.base(np.array([total.texts]))[0])

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """For each text a row with the sums over frequent words, and a row for each other word."""
        for batch in batches:
            out = []
            for row, key, learned, text in zip(batch["row"], batch["id"], batch["learn"], batch["text"]):
                tokens = Counter(text.lower().split())
                at = np.array([places.get(word, -1) for word in tokens], dtype=np.int64)
                times = np.fromiter(tokens.values(), dtype=np.int64, count=len(tokens))
                out += [(row, None, None, word, n, None, None, None, None)
                        for (word, n), k in zip(tokens.items(), at) if k < 0]
                at, n = at[at >= 0], times[at >= 0]
                # No word holds a space, so this key meets no word in the join, and is spread evenly.
                out.append((row, key, not learned, b" %d" % row, 0, int(times.sum()) + 1,
                            int(total.texts > 0) + int(n[n_seen[at] > 0].sum()), end_base + float(n @ base_scores[at]),
                            end_score + n @ kind_scores[at]))
            yield pd.DataFrame(out, columns=["row", "id", "held_out", "word", "n", "n_tokens", "known", "base", "scores"])

    parts = rows.select("row", "id", "learn", "text").mapInPandas(
        sums, f"row long, id {id_type}, held_out boolean, word binary, n long, n_tokens long, known long, base double, "
              "scores array<double>")
    rest = _with_lattice(others, model).toDF("word", "_count", "_base", "_scores")

    def added(own: Column, other: Column) -> Column:
        return F.sum(F.coalesce(own, F.col("n") * other, F.lit(0)))

    by_kind = [added(F.get("scores", F.lit(k)), F.get("_scores", F.lit(k))) for k in range(KINDS)]
    texts = parts.join(rest, "word", "left").groupBy("row").agg(
        F.max("id").alias(id_col), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
        added(F.col("known"), (F.col("_count") > 0).cast("long")).alias("n_known"),
        F.lit(total.words + total.texts).cast("long").alias("train_tokens"),
        added(F.col("base"), F.col("_base")).alias("base_score"), F.array(*by_kind).alias("by_kind"))
    best = F.array_max("by_kind")
    shares = F.array(*map(F.lit, model.kind_shares()))
    likeness = F.aggregate(F.zip_with("by_kind", shares, lambda s, share: share * F.pow(F.lit(10.0), s - best)),
                           F.lit(0.0), lambda a, x: a + x)
    return texts.withColumn("score", best + F.log10(likeness)).drop("row", "by_kind")


def lm_score_report(spark: SparkSession, tables_dir: str, vocabulary_path: str | None = None) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents, by id, is held out.

    ``vocabulary_path`` defaults to piece_bpe_32k.model in the folder TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    learn = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0
    return score_texts(documents(spark, tables_dir), path, learn, kind_col="lang")
