"""From raw documents to token ids: clean, deduplicate, mix and encode a training corpus.

``STAGES`` names the steps in order. Each takes (spark, docs, tables_dir) and works on all
that the step before it kept; ``run`` writes every step's result and reads it again, so a
lost executor never costs more than one step. All steps but the last return the columns of
the documents table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm import byte_bpe, exact_dedup, mixing, ngram_join, quality
from ratewise.llm.columns import documents
from ratewise.llm.tables import stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects.

    Each row is judged by its whole text alone, null as empty, so repeated rows share their fate
    and an empty table stays empty.
    """
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    model = quality.fit_quality(docs, labels.filter(~quality.held_out(F.col("doc_id"))))
    return quality.keep_good(docs, model)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each text, the one with the largest id; null and empty texts are one text."""
    return exact_dedup.drop_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group that shares four fifths of its five-word runs, the one with the smallest id.

    A text of fewer words is one run. Texts without words and rows without an id all stay.
    """
    return ngram_join.drop_near_duplicates(docs, ngram_words=5, percent=80)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take each document as often as the target weights of the sources ask for.

    Rows that share an id are taken alike; a null source is a source of its own.
    """
    return mixing.take_copies(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents' ids, texts and token ids; a null text reads as empty and has none."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode(docs, path)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate join", drop_near_copies),
    ("source mixing", mix_sources),
    ("byte-level BPE", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run all stages over the documents table and return the encoded corpus."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
