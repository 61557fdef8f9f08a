import base64
import hashlib
import random

import pytest
import tiktoken

from ratewise.llm import byte_bpe

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def ranks_path(tokenizer_dir):
    return f"{tokenizer_dir}/byte_bpe_multi_50k.tiktoken"


@pytest.fixture(scope="module")
def reference(ranks_path):
    with open(ranks_path, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_documents(documents, ranks_path, reference):
    texts = {r["doc_id"]: r["text"] or "" for r in documents.collect()}
    for r in byte_bpe.encode(documents, ranks_path).collect():
        assert r["token_ids"] == reference.encode_ordinary(texts[r["doc_id"]])
    for r in byte_bpe.round_trip(documents, ranks_path).collect():
        text = texts[r["doc_id"]]
        ids = reference.encode_ordinary(text)
        assert r["n_tokens"] == len(ids)
        assert r["ids_sha256"] == hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest()
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


def test_odd_texts(make_docs, odd_docs, ranks_path, reference):
    rng = random.Random(3)
    texts = ["", None, " ", "\x1c\x1d a\x1f", "   　x", "don't we'll I'M", "a" * 5_000, "ab" * 3_000, "\0\0",
             "".join(map(chr, rng.choices([*range(0xD800), *range(0xE000, 0x110000)], k=3_000))), "日本語" * 900,
             "".join(rng.choices("ab cé'\n\t1🙂", k=5_000)), "<|endoftext|>"]
    for r in byte_bpe.encode(make_docs(list(enumerate(texts))), ranks_path).collect():
        assert r["token_ids"] == reference.encode_ordinary(texts[r["doc_id"]] or "")
    assert byte_bpe.encode(odd_docs, ranks_path).count() == odd_docs.count()
    assert byte_bpe.round_trip(make_docs([]), ranks_path).count() == 0
