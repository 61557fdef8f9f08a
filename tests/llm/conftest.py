import os

import pytest

ODD_SCHEMA = ("doc_id long, text string, lang string, source string, n_chars long, id string, row int, size int, "
              "label int, hash string, n int, _id long, _dropped long, _digest binary, _copies int, _copy int, _s string")


@pytest.fixture(scope="session")
def documents(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (doc_id, text, source) rows, with further columns whose names operators may use themselves."""
    def make(rows):
        full = [(*row, *[None] * (3 - len(row))) for row in rows]
        return spark.createDataFrame([(i, t, "en", s, None, "x", 1, 2, 3, "h", 4, 5, 6, b"", 7, 8, "s")
                                      for i, t, s in full], ODD_SCHEMA)
    return make


@pytest.fixture(scope="session")
def odd_docs(make_docs):
    """Nulls in every column, empty and blank texts, repeated rows and ids, and one very long text."""
    return make_docs([
        (1, None, "a"), (2, "", "a"), (3, " \t\n ", None), (4, "Same words here", "b"), (5, "same WORDS here", "b"),
        (5, "same WORDS here", "b"), (6, "word " * 60_000, "a"), (7, "é漢字    ß\x1f x", None),
        (7, "another text with the same id", "c"), (None, "no id", "a"), (None, None, None), (8, "x" * 50_000, "c")])


@pytest.fixture(scope="session")
def tokenizer_dir():
    return os.environ["TOKENIZER_DIR"]
