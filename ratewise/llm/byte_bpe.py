"""Byte-level BPE encoding and decoding with a public rank file.

A text is split by the vocabulary's pattern, and each piece is merged on its own: the
adjacent pair of lowest rank first, the leftmost on ties. A segment tree over the piece's
byte positions stores the leftmost minimum pair rank; a merge updates the leaves of the
live neighbours and their ancestors, so it takes logarithmic time however long the piece
is. Short pieces of one size run through the same tree side by side, as numpy columns.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import batched, chain

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, whole_text
from ratewise.llm.tables import in_slices

#: How the vocabulary splits a text. ``\\p{White_Space}`` is what its library takes as ``\\s``.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
                 r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+")
SIDE_BY_SIDE_BYTES = 64  # longer pieces are merged one at a time
CACHED_PIECES = 150_000  # per task; the cache starts anew when full
MERGED_BYTES = 200_000  # of padded pieces that are merged side by side
CHUNK_CHARS = 1_000_000  # texts whose new pieces are merged together
_SHIFT = 20  # ids and byte positions of short pieces take fewer bits than this
_NONE = np.iinfo(np.int64).max


class BytePairEncoder:
    """Encodes pieces by the ranks of a vocabulary and decodes ids back to bytes."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = {i: t for t, i in ranks.items()}
        self.byte_ids = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << _SHIFT | right] = rank
        self.pairs = pairs
        self.pair_keys = np.array(sorted(pairs) + [_NONE], dtype=np.int64)
        self.pair_ranks = np.array([pairs[k] for k in sorted(pairs)] + [0], dtype=np.int64)

    @classmethod
    def from_file(cls, path: str) -> BytePairEncoder:
        with open(path, "rb") as lines:
            return cls({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    def encode_piece(self, piece: bytes) -> tuple[int, ...]:
        """Merge one piece of any length."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        n, pairs, none = len(piece), self.pairs, (_NONE, 0)
        size = 1 << max(n - 1, 1).bit_length()
        ids = [int(self.byte_ids[b]) for b in piece]
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))

        def pair(i: int) -> tuple[int, int]:
            j = after[i]
            rank = pairs.get(ids[i] << _SHIFT | ids[j]) if j < n else None
            return none if rank is None else (rank, i)

        tree = [none] * size + [pair(i) for i in range(n)] + [none] * (size - n)
        for k in range(size - 1, 0, -1):
            tree[k] = min(tree[2 * k], tree[2 * k + 1])

        def put(i: int, value: tuple[int, int]) -> None:
            k = i + size
            tree[k] = value
            while k > 1:
                k >>= 1
                tree[k] = min(tree[2 * k], tree[2 * k + 1])

        while tree[1] is not none and tree[1][0] != _NONE:
            rank, i = tree[1]
            gone = after[i]
            ids[i], after[i] = rank, after[gone]
            if after[i] < n:
                before[after[i]] = i
            put(gone, none)
            put(i, pair(i))
            if before[i] >= 0:
                put(before[i], pair(before[i]))
        out, i = [], 0
        while i < n:
            out.append(ids[i])
            i = after[i]
        return tuple(out)

    def encode_pieces(self, pieces: list[bytes]) -> list[tuple[int, ...]]:
        """Merge many pieces: the short ones side by side, by size, the others one by one."""
        out: list[tuple[int, ...] | None] = [None] * len(pieces)
        sized: dict[int, list[int]] = {}
        for k, piece in enumerate(pieces):
            rank = self.ranks.get(piece)
            if rank is not None:
                out[k] = (rank,)
            elif len(piece) > SIDE_BY_SIDE_BYTES:
                out[k] = self.encode_piece(piece)
            else:
                sized.setdefault(1 << (len(piece) - 1).bit_length(), []).append(k)
        for size, group in sized.items():
            for part in batched(group, MERGED_BYTES // size):
                for k, ids in zip(part, self._merge([pieces[k] for k in part], size)):
                    out[k] = ids
        return out

    def _pair(self, left: np.ndarray, right: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Tree entries of pairs: rank, then position; none where the vocabulary lacks the pair."""
        key = left << _SHIFT | right
        k = np.searchsorted(self.pair_keys, key)
        known = (right >= 0) & (self.pair_keys[k] == key)
        return np.where(known, self.pair_ranks[k] << _SHIFT | at, _NONE)

    def _merge(self, pieces: list[bytes], size: int) -> list[tuple[int, ...]]:
        n = len(pieces)
        lengths = np.array([len(p) for p in pieces])
        codes = np.frombuffer(b"".join(p.ljust(size, b"\0") for p in pieces), dtype=np.uint8)
        live = np.arange(size) < lengths[:, None]
        # One spare column on each side stands for what lies before and after the piece.
        ids = np.full((n, size + 2), -1, dtype=np.int64)
        ids[:, 1:-1] = np.where(live, self.byte_ids[codes.reshape(n, size)], -1)
        after = np.tile(np.arange(1, size + 3), (n, 1))
        before = np.tile(np.arange(-1, size + 1), (n, 1))
        tree = np.full((n, 2 * size), _NONE, dtype=np.int64)
        at = np.arange(1, size + 1)
        tree[:, size:] = np.where(live, self._pair(ids[:, 1:-1], ids[:, 2:], at), _NONE)
        for k in range(size - 1, 0, -1):
            tree[:, k] = np.minimum(tree[:, 2 * k], tree[:, 2 * k + 1])
        rows = np.flatnonzero(tree[:, 1] != _NONE)
        while len(rows):
            top = tree[rows, 1]
            i = top & ((1 << _SHIFT) - 1)
            gone = after[rows, i]
            nxt = after[rows, gone]
            ids[rows, i] = top >> _SHIFT
            ids[rows, gone] = -1
            after[rows, i] = nxt
            before[rows, np.minimum(nxt, size + 1)] = i
            prev = before[rows, i]
            merged, right, left = ids[rows, i], ids[rows, np.minimum(nxt, size + 1)], ids[rows, prev]
            self._put(tree, rows, gone, np.full(len(rows), _NONE), size)
            self._put(tree, rows, i, self._pair(merged, right, i), size)
            some = left >= 0
            self._put(tree, rows[some], prev[some], self._pair(left[some], merged[some], prev[some]), size)
            rows = rows[tree[rows, 1] != _NONE]
        return [tuple(row[row >= 0].tolist()) for row in ids]

    @staticmethod
    def _put(tree: np.ndarray, rows: np.ndarray, at: np.ndarray, values: np.ndarray, size: int) -> None:
        k = at - 1 + size
        tree[rows, k] = values
        while size > 1:
            k, size = k >> 1, size >> 1
            tree[rows, k] = np.minimum(tree[rows, 2 * k], tree[rows, 2 * k + 1])

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def encode_texts(texts: Iterator[str], encoder: BytePairEncoder,
                 known: dict[str, tuple[int, ...]] | None = None) -> Iterator[list[int]]:
    """Token ids of each text. Pieces repeat, so each is merged once and then looked up in ``known``."""
    import regex

    split = regex.compile(SPLIT_PATTERN).findall
    known = {} if known is None else known

    def encoded(texts: list[str]) -> Iterator[list[int]]:
        parts = [split(text) for text in texts]
        if len(known) > CACHED_PIECES:
            known.clear()
        new = list({p for part in parts for p in part if p not in known})
        known.update(zip(new, encoder.encode_pieces([p.encode() for p in new])))
        for part in parts:
            yield list(chain.from_iterable(map(known.__getitem__, part)))

    chunk, size = [], 0
    for text in texts:
        chunk.append(text)
        size += len(text)
        if size > CHUNK_CHARS:
            yield from encoded(chunk)
            chunk, size = [], 0
    yield from encoded(chunk)


def encode(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text",
           ids_col: str = "token_ids") -> DataFrame:
    """The id and whole text of every row, with the token ids of the text.

    Null reads as empty and has no tokens. Rows are taken one by one, so repeated rows,
    null ids and empty tables need no care; other columns of the input are left out.
    """
    encoder = BytePairEncoder.from_file(ranks_path)

    def tokens(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known: dict[str, tuple[int, ...]] = {}
        for batch in in_slices(batches):
            yield pd.DataFrame({"id": batch["id"], "text": batch["text"],
                                "ids": list(encode_texts(batch["text"], encoder, known))})

    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(tokens, f"id {kind}, text string, ids array<int>").toDF(
        id_col, text_col, ids_col)


def round_trip(docs: DataFrame, ranks_path: str, id_col: str = "doc_id",
               text_col: str = "text") -> DataFrame:
    """Encode every text, decode the ids again, and digest both.

    Returns the id, n_tokens, ids_sha256 (decimal ids joined by commas) and decoded_sha256
    (the decoded bytes, equal to the text's own digest). Null reads as empty.
    """
    encoder = BytePairEncoder.from_file(ranks_path)

    def digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = {i: str(i) for i in encoder.tokens}.__getitem__
        known: dict[str, tuple[int, ...]] = {}
        for batch in in_slices(batches):
            rows = [(len(ids), hashlib.sha256(",".join(map(names, ids)).encode()).hexdigest(),
                     hashlib.sha256(encoder.decode(ids)).hexdigest())
                    for ids in encode_texts(batch["text"], encoder, known)]
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "id", batch["id"].to_numpy())
            yield out

    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(digests, f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string"
                            ).withColumnRenamed("id", id_col)


def byte_bpe_report(spark: SparkSession, tables_dir: str, ranks_path: str | None = None) -> DataFrame:
    """Token counts and digests of every document under a multilingual byte-level vocabulary.

    ``ranks_path`` defaults to byte_bpe_multi_50k.tiktoken in the folder TOKENIZER_DIR.
    """
    path = ranks_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(documents(spark, tables_dir), path)
