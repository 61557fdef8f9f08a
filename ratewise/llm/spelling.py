"""Spelling variants: words of a corpus one edit apart, and the common form that each stands for.

All pairs of words at distance one are the composition V o E o V of the minimal acceptor V of the
vocabulary with a transducer E that makes one edit. It is enumerated in partitions by initial
state. Two words a single edit apart agree in the first or in the second half of the shorter
one, so the words of a partition share such a half: V starts behind it, and the second halves
are read from the end. A word is in four partitions, each pair comes out of one of them, and
none needs the rest of the vocabulary.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.columns import whole_text
from ratewise.llm.tables import in_slices, stored

WORD = re.compile("[A-Za-zÀ-ÿ]+")
MIN_LENGTH = 6  # code points
MIN_COUNT = 5
DOMINANCE = 5  # a form occurs at least this many times as often as its variant
COUNTED_TOGETHER = 100_000  # distinct words that a task holds before it passes their counts on
PARTITIONS_AT_ONCE = 500


def lower_ascii(text: str) -> str:
    """The text with A-Z lower-cased and every other character as it is."""
    return text.encode().lower().decode()


def word_counts(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT) -> DataFrame:
    """word and n: the runs of letters, A-Z lower-cased, and how often they occur in the whole table."""
    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: Counter = Counter()
        for batch in in_slices(batches):
            for text in batch["text"]:
                counts.update(WORD.findall(lower_ascii(text)))
                if len(counts) > COUNTED_TOGETHER:
                    yield pd.DataFrame({"word": counts.keys(), "n": counts.values()})
                    counts = Counter()
        yield pd.DataFrame({"word": list(counts.keys()), "n": list(counts.values())}).astype({"word": str, "n": "int64"})

    words = docs.select(whole_text(F.col(text_col)).alias("text")).mapInPandas(counted, "word string, n long")
    return words.filter(F.char_length("word") >= min_length).groupBy("word").agg(F.sum("n").alias("n")).filter(
        F.col("n") >= min_count)


def minimal_acceptor(words: list[str]) -> tuple[list[dict[str, int]], set[int]]:
    """Arcs by state, and the final states, of the smallest acyclic acceptor of sorted distinct words.

    State 0 is the initial one. Words are added in order; the states that the next word can no
    longer reach are merged with equal ones.
    """
    arcs: list[dict[str, int]] = [{}]
    final: set[int] = set()
    known: dict[tuple, int] = {}
    path: list[tuple[int, str]] = []  # the arcs of the last word that may still change

    def settle(depth: int) -> None:
        while len(path) > depth:
            parent, letter = path.pop()
            state = arcs[parent][letter]
            arcs[parent][letter] = known.setdefault((state in final, *arcs[state].items()), state)

    last = ""
    for word in words:
        shared = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        settle(shared)
        state = arcs[path[-1][0]][path[-1][1]] if path else 0
        for letter in word[shared:]:
            arcs.append({})
            arcs[state][letter] = len(arcs) - 1
            path.append((state, letter))
            state = len(arcs) - 1
        final.add(state)
        last = word
    settle(0)
    return arcs, final


def one_edit_pairs(words: list[str]) -> Iterator[tuple[str, str]]:
    """All pairs of the distinct words that one replaced or inserted character tells apart, each once.

    Walks the states of the composed machine: while both tapes agree they are in one state of the
    acceptor; the edit takes them apart, and from there on they read the same letters. An
    inserted letter is the last of its run, which leaves one way to insert it.
    """
    arcs, final = minimal_acceptor(sorted(words))
    shared_ends: dict[tuple[int, int], bool] = {}

    def meet(a: int, b: int) -> bool:
        """Whether some word leads to a final state from both."""
        open_states = [(a, b)]
        while open_states:
            a, b = pair = open_states[-1]
            if pair not in shared_ends:
                if a == b or a in final and b in final:
                    shared_ends[pair] = True
                else:
                    after = [(arcs[a][x], arcs[b][x]) for x in arcs[a].keys() & arcs[b].keys()]
                    waiting = [p for p in after if p not in shared_ends]
                    if waiting:
                        open_states += waiting
                        continue
                    shared_ends[pair] = any(shared_ends[p] for p in after)
            open_states.pop()
        return shared_ends[pair]

    def endings(a: int, b: int, banned: str = "") -> Iterator[str]:
        """What both states accept, not starting with the banned letter."""
        if a in final and b in final:
            yield ""
        ways = [("", a, b)]
        while ways:
            read, a, b = ways.pop()
            for x in arcs[a].keys() & arcs[b].keys():
                c, d = arcs[a][x], arcs[b][x]
                if (read or x != banned) and meet(c, d):
                    if c in final and d in final:
                        yield read + x
                    ways.append((read + x, c, d))

    agreed = [("", 0)]
    while agreed:
        read, state = agreed.pop()
        ways = sorted(arcs[state].items())
        agreed += [(read + x, to) for x, to in ways]
        for k, (x, a) in enumerate(ways):
            for end in endings(state, a, x) if meet(state, a) else ():
                yield read + end, read + x + end
            for y, b in ways[k + 1:]:
                for end in endings(a, b) if meet(a, b) else ():
                    yield read + x + end, read + y + end


def _partitions(vocabulary: DataFrame) -> DataFrame:
    """length (of the shorter word of a pair), from_end, half and words (with n) of every partition of two or more."""
    sizes = F.explode(F.array(F.char_length("word"), F.char_length("word") - 1)).alias("length")
    placed = vocabulary.select("word", "n", sizes)
    first = F.floor(F.col("length") / 2).cast("int")
    halves = F.explode(F.array(
        F.struct(F.lit(False).alias("from_end"), F.substring("word", F.lit(1), first).alias("half")),
        F.struct(F.lit(True).alias("from_end"), F.substring("word", first - F.col("length"), F.col("length") - first).alias("half"))))
    return placed.select("word", "n", "length", halves.alias("key")).groupBy("length", "key").agg(
        F.collect_list(F.struct("word", "n")).alias("words")).filter(F.size("words") > 1).select("length", "key.*", "words")


def near_words(vocabulary: DataFrame) -> DataFrame:
    """word, n_near (how many words are one edit away) and form (the most frequent of them, with its n).

    Words without near ones are left out.
    """
    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part_of in (batch.slice(k, PARTITIONS_AT_ONCE) for batch in batches for k in range(0, len(batch), PARTITIONS_AT_ONCE)):
            out = []
            for part in part_of.to_pylist():
                length, back = part["length"], -1 if part["from_end"] else 1
                cut, first = len(part["half"]), length // 2
                counts = {w["word"]: w["n"] for w in part["words"]}
                near: dict[str, list] = {}
                for pair in one_edit_pairs([w[::back][cut:] for w in counts]):
                    a, b = (part["half"] + rest if back > 0 else rest[::-1] + part["half"] for rest in pair)
                    # Longer pairs have a partition of their own, and so have those that share the first half too.
                    if min(len(a), len(b)) == length and (back > 0 or a[:first] != b[:first]):
                        for word, other in ((a, b), (b, a)):
                            near.setdefault(word, []).append((-counts[other], other))
                out += [(word, len(others), *min(others)) for word, others in near.items()]
            yield pa.RecordBatch.from_pydict(dict(zip(("word", "n_near", "less", "near"), zip(*out))), schema) if out else (
                pa.RecordBatch.from_pylist([], schema))

    schema = pa.schema([("word", pa.string()), ("n_near", pa.int64()), ("less", pa.int64()), ("near", pa.string())])
    best = F.min(F.struct("less", "near"))
    return _partitions(vocabulary).mapInArrow(found, "word string, n_near long, less long, near string").groupBy("word").agg(
        F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", F.struct(F.col("best.near").alias("word"), (-F.col("best.less")).alias("n")).alias("form"))


def _with_roots(words: DataFrame, dominance: int) -> DataFrame:
    """Add root: where the forms of a word lead. Each round doubles the steps taken.

    Every step multiplies the count, so the largest count bounds the steps.
    """
    most = words.agg(F.max("n")).first()[0] or 1
    steps = max(1, math.ceil(math.log(most, dominance)))
    ways = words.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("further"))
        ways = stored(ways.join(further, "root", "left").select("word", F.coalesce("further", "root").alias("root")), "roots")
    return words.join(ways, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, text_col: str = "text", min_length: int = MIN_LENGTH, min_count: int = MIN_COUNT,
                      dominance: int = DOMINANCE) -> DataFrame:
    """Every frequent word with the form that it is probably a misspelling of.

    Words are maximal runs of A-Z, a-z and U+00C0 to U+00FF, with A-Z lower-cased, of at least
    ``min_length`` code points (6 or more) and ``min_count`` occurrences. Two words are near when one
    inserted, deleted or replaced code point tells them apart. Returns word, form (the near word
    with the largest count, ties to the smaller in code-point order, where it occurs
    ``dominance`` times as often; else null), root (the last word that forms lead to; the word
    itself without a form), n, n_near and form_n. A null text counts as empty; texts and words may
    be of any length; repeated rows count each time; other columns are ignored. An empty table
    gives an empty result.
    """
    vocabulary = stored(word_counts(docs, text_col, min_length, min_count), "vocabulary")
    found = vocabulary.join(near_words(vocabulary), "word", "left")
    form = F.when(F.col("form.n") >= dominance * F.col("n"), F.col("form"))
    words = stored(found.select("word", form["word"].alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                                form["n"].alias("form_n")), "near-words")
    return _with_roots(words, dominance).select("word", "form", "root", "n", "n_near", "form_n")
