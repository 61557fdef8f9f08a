"""Removing passages that several documents share, word for word.

Every window of WINDOW_WORDS consecutive words gets a Rabin-Karp hash. Windows that also
start in a document of smaller id are repeated; they merge into maximal intervals, and the
words of these intervals go.

Most windows are unique, and shuffling all their hashes would cost more than the text
itself. Each window therefore has an anchor, the smallest hash of its runs of ANCHOR_WORDS
words. Equal windows have equal anchors, neighbouring windows mostly share one, and a window
whose anchor occurs in one document only cannot repeat elsewhere. So anchors are counted
first, and then the windows on repeated anchors. Repeated anchors reach the tasks as a
bitmap of fixed size: bits that others share let more windows through to be counted, but
never lose one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, text_bytes

WINDOW_WORDS = 50
ANCHOR_WORDS = 10
BITMAP_BITS = 26  # 8 MB in every task, whatever the input
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64


class WindowHasher:
    """Polynomial hashes modulo 2**64 of all runs of n words of a text."""

    def __init__(self) -> None:
        self._grow(1 << 15)

    def _grow(self, n: int) -> None:
        steps = np.full(n, _BASE, dtype=np.uint64)
        back = np.full(n, pow(_BASE, -1, 1 << 64), dtype=np.uint64)
        steps[0] = back[0] = 1
        self.powers, self.inverses = np.cumprod(steps), np.cumprod(back)

    def sums(self, words: list[bytes]) -> np.ndarray:
        """Running sums of word hash times power, from which ``runs`` takes any window."""
        from xxhash import xxh3_64_intdigest

        n = len(words)
        if n >= len(self.powers):
            self._grow(2 * n)
        hashes = np.fromiter(map(xxh3_64_intdigest, words), dtype=np.uint64, count=n)
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes * self.powers[:n])])

    def runs(self, sums: np.ndarray, length: int) -> np.ndarray:
        """Hash of every run of ``length`` words, well mixed in all bits."""
        n = max(len(sums) - length, 0)
        h = (sums[length:] - sums[:n]) * self.inverses[:n]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        return h ^ (h >> np.uint64(32))


def _anchors(hasher: WindowHasher, sums: np.ndarray, window: int) -> np.ndarray:
    """The anchor of every window: a sliding minimum, by doubling its width."""
    low = hasher.runs(sums, min(ANCHOR_WORDS, window))
    width, done = window - min(ANCHOR_WORDS, window) + 1, 1
    while done < width:
        step = min(done, width - done)
        low = np.minimum(low[:-step], low[step:])
        done += step
    return low


def _ids_and_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    return docs.select(F.col(id_col).alias("id"), text_bytes(F.col(text_col)).alias("text"))


def _repeated_anchors(rows: DataFrame, kind: str, window: int) -> np.ndarray:
    """Bitmap of the anchors that documents of different ids share."""
    def anchors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher()
        for batch in batches:
            found = []
            for text in batch["text"]:
                words = text.split()
                low = _anchors(hasher, hasher.sums(words), window) if len(words) >= window else np.empty(0, np.uint64)
                found.append(low[np.flatnonzero(np.diff(low, prepend=~low[:1]))])
            yield pd.DataFrame({"anchor": np.concatenate(found).view(np.int64),
                                "id": batch["id"].repeat([len(x) for x in found]).to_numpy()})

    shared = (rows.mapInPandas(anchors, f"anchor long, id {kind}").groupBy("anchor")
              .agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last"))
    slot = F.col("anchor").bitwiseAND(F.lit((1 << BITMAP_BITS) - 1))
    bits = shared.groupBy(F.shiftright(slot, 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(anchor & 63 as int))")).alias("bits")).toArrow()
    bitmap = np.zeros(1 << (BITMAP_BITS - 6), dtype=np.int64)
    bitmap[bits["word"].to_numpy()] = bits["bits"].to_numpy()
    return bitmap.view(np.uint64)


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     window: int = WINDOW_WORDS) -> DataFrame:
    """id and start (in words) of every window whose words also start in a row of smaller id.

    Rows with a null id neither match nor are matched; rows that share an id do not match
    each other.
    """
    rows = _ids_and_texts(docs, id_col, text_col).filter("id is not null")
    kind = rows.schema["id"].dataType.simpleString()
    bitmap = _repeated_anchors(rows, kind, window)

    def windows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hasher = WindowHasher()
        mask, six, one = np.uint64((1 << BITMAP_BITS) - 1), np.uint64(6), np.uint64(1)
        for batch in batches:
            for start in range(0, len(batch), 500):
                ids, hashes, starts = [], [], []
                part = batch.iloc[start:start + 500]
                for key, text in zip(part["id"], part["text"]):
                    words = text.split()
                    if len(words) < window:
                        continue
                    sums = hasher.sums(words)
                    low = _anchors(hasher, sums, window)
                    at = np.flatnonzero(bitmap[(low & mask) >> six] >> (low & np.uint64(63)) & one)
                    ids += [key] * bool(len(at))
                    if len(at):
                        hashes.append(hasher.runs(sums, window)[at].view(np.int64))
                        starts.append(at.astype(np.int32))
                if ids:
                    yield pd.DataFrame({"hash": np.concatenate(hashes), "start": np.concatenate(starts),
                                        "id": pd.Series(ids).repeat([len(x) for x in starts]).to_numpy()})

    found = rows.mapInPandas(windows, f"hash long, start int, id {kind}")
    shared = found.groupBy("hash").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter(
        "first < last").select("hash", "first")
    return found.join(shared, "hash").filter("id > first").select("id", "start")


def _merged(starts: np.ndarray, window: int) -> list[dict[str, int]]:
    """Maximal intervals of words (end exclusive) that windows at these starts cover."""
    starts = np.unique(starts)
    new = np.flatnonzero(np.diff(starts, prepend=starts[:1] - window - 1) > window)
    ends = np.append(starts[new[1:] - 1], starts[-1:]) + window
    return [{"start": int(a), "end": int(b)} for a, b in zip(starts[new], ends)]


def removal_intervals(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                      window: int = WINDOW_WORDS) -> DataFrame:
    """id and intervals (start, end in words) to remove; ids without any are left out."""
    @F.pandas_udf("array<struct<start:int,end:int>>")
    def merge(starts: pd.Series) -> pd.Series:
        return starts.map(lambda s: _merged(s, window))

    # A list holds at most the words of one document.
    starts = repeated_windows(docs, id_col, text_col, window).groupBy("id").agg(
        F.collect_list("start").alias("starts"))
    return starts.select(F.col("id").alias(id_col), merge("starts").alias("intervals"))


def remove_repeated(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    window: int = WINDOW_WORDS) -> DataFrame:
    """id, n_words, n_removed and the kept text (words joined by one space) of every row.

    Null, empty and short texts (fewer than ``window`` words) lose nothing. Other columns of
    the input are left out. An empty table gives an empty result.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text, intervals in zip(batch["text"], batch["intervals"]):
                words = text.split()
                kept, at = [], 0
                for x in intervals if intervals is not None else ():
                    kept += words[at:x["start"]]
                    at = x["end"]
                kept += words[at:]
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pd.DataFrame(out, columns=["n_words", "n_removed", "text"]).assign(id=batch["id"].to_numpy())

    rows = _ids_and_texts(docs, id_col, text_col)
    kind = rows.schema["id"].dataType.simpleString()
    gone = removal_intervals(docs, id_col, text_col, window).withColumnRenamed(id_col, "id")
    return rows.join(gone, "id", "left").mapInPandas(
        cut, f"id {kind}, n_words long, n_removed long, text string").withColumnsRenamed(
        {"id": id_col, "text": text_col})


def repeated_passages_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of every document repeat earlier documents, and a digest of the rest."""
    return remove_repeated(documents(spark, tables_dir)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
