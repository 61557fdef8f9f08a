"""A quality classifier that compares how well good and bad text compress a document.

One zstandard dictionary is built from well-rated text and one from badly rated text. A
document that resembles a dictionary's text becomes smaller with it, so the normalised
difference of the two compressed sizes tells the classes apart. A logistic curve, fitted on
other labelled documents, turns it and the compression ratio into a probability.

Learning takes at most SAMPLE_ROWS labelled documents of each class, chosen by the hash of
their ids; half of them build the dictionaries and half fit the curve. Every document is
scored on its whole text.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, text_bytes

SAMPLE_ROWS = 4_000  # labelled documents of each class that a model learns from
DICTIONARY_BYTES = 65_536
PIECE_BYTES = 2_048  # texts are learned from and compressed in pieces of this size
DICTIONARY_PIECES = 3_000
LEVEL = 3
GOOD_FROM = 0.7  # scores from here on count as good


@dataclass(frozen=True)
class QualityModel:
    good: bytes  # dictionaries; empty where no text of the class was labelled
    bad: bytes
    weights: tuple[float, ...]


def _pieces(texts: list[bytes]) -> list[bytes]:
    """Pieces of all texts, evenly thinned to DICTIONARY_PIECES.

    Lines that several texts share, such as licences, tell nothing about quality and are left out.
    """
    lines = [dict.fromkeys(text.split(b"\n")) for text in texts]
    seen = Counter(chain.from_iterable(lines))
    own = [b"\n".join(line for line in some if seen[line] == 1) for some in lines]
    pieces = [t[i:i + PIECE_BYTES] for t in own for i in range(0, len(t), PIECE_BYTES)]
    step = max(1, -(-len(pieces) // DICTIONARY_PIECES))
    return pieces[::step]


def _dictionary(texts: list[bytes]) -> bytes:
    import zstandard

    pieces = _pieces(texts)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, pieces, level=LEVEL).as_bytes()
    except zstandard.ZstdError:  # too little text to select from: all of it is the dictionary
        return b"".join(pieces)[-DICTIONARY_BYTES:]


def compressed_sizes(texts: Iterator[bytes], good: bytes, bad: bytes) -> np.ndarray:
    """Columns: size with the good dictionary, with the bad one, and uncompressed."""
    import zstandard

    def compressor(content: bytes):
        known = zstandard.ZstdCompressionDict(content) if content else None
        if known:
            known.precompute_compress(level=LEVEL)
        return zstandard.ZstdCompressor(level=LEVEL, dict_data=known, write_content_size=False,
                                        write_dict_id=False).compress

    with_good, with_bad = compressor(good), compressor(bad)
    sizes = []
    for text in texts:
        # Piece by piece, as else a long text would soon outweigh what the dictionary knows.
        pieces = [text[i:i + PIECE_BYTES] for i in range(0, len(text), PIECE_BYTES)]
        sizes.append((sum(map(len, map(with_good, pieces))), sum(map(len, map(with_bad, pieces))), len(text)))
    return np.array(sizes, dtype=float).reshape(-1, 3)


def _features(sizes: np.ndarray) -> np.ndarray:
    good, bad, plain = sizes.T
    difference = (bad - good) / (bad + good + 20)
    ratio = np.log((np.minimum(good, bad) + 20) / (plain + 20))
    return np.column_stack([np.ones(len(sizes)), difference, ratio, difference * ratio, ratio ** 2,
                            difference ** 2])


def _probability(features: np.ndarray, weights: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(features @ np.array(weights), -30, 30)))


def _fit_curve(features: np.ndarray, labels: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps, with a small ridge for separable samples."""
    weights = np.zeros(features.shape[1])
    ridge = np.eye(len(weights)) * 0.01
    for _ in range(50):
        p = _probability(features, tuple(weights))
        slope = features.T @ (labels - p) - ridge @ weights
        step = np.linalg.solve(features.T @ (features * (p * (1 - p))[:, None]) + ridge, slope)
        weights += step
        if np.abs(step).max() < 1e-6:
            break
    return tuple(weights.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                label_col: str = "quality") -> QualityModel:
    """Learn from the labelled documents; rows with a null id or label teach nothing.

    Without any labelled document of a class every score is the same.
    """
    rated = labels.filter(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).groupBy(
        F.col(id_col).alias("_id")).agg(F.min(label_col).cast("int").alias("label"))
    order = F.xxhash64(F.col("_id").cast("string"), F.lit("quality"))
    chosen = None
    for label in (0, 1):
        some = rated.filter(F.col("label") == label).orderBy(order, "_id").limit(SAMPLE_ROWS)
        chosen = some if chosen is None else chosen.unionByName(some)
    # At most 2 * SAMPLE_ROWS ids: a bounded broadcast, which spares shuffling the texts.
    sample = docs.join(F.broadcast(chosen), docs[id_col] == chosen["_id"]).select(
        chosen["label"], text_bytes(docs[text_col]).alias("text"),
        (F.xxhash64(chosen["_id"].cast("string"), F.lit("half")) % 2 == 0).alias("builds"))

    def build(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"label": [key[0]], "content": [_dictionary(sorted(rows["text"]))]})

    built = sample.filter("builds").groupBy("label").applyInPandas(build, "label int, content binary")
    contents = {r["label"]: bytes(r["content"]) for r in built.collect()}
    good, bad = contents.get(1, b""), contents.get(0, b"")

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = compressed_sizes(batch["text"], good, bad)
            yield pd.DataFrame(sizes, columns=["good", "bad", "plain"]).assign(label=batch["label"].to_numpy())

    measured = sample.filter("not builds").select("text", "label").mapInPandas(
        measure, "good double, bad double, plain double, label int").toPandas()
    measured = measured.sort_values(measured.columns.tolist())
    features = _features(measured[["good", "bad", "plain"]].to_numpy(dtype=float))
    if not (good and bad) or measured["label"].nunique() < 2:
        return QualityModel(good, bad, (0.0,) * features.shape[1])
    weights = _fit_curve(features, measured["label"].to_numpy(dtype=float))
    # The sample holds the classes in equal parts at most; the intercept brings back their true shares.
    total = {r["label"]: r["count"] for r in rated.groupBy("label").count().collect()}
    seen = measured["label"].value_counts()
    shift = np.log(total[1] / total[0]) - np.log(seen[1] / seen[0])
    return QualityModel(good, bad, (weights[0] + float(shift), *weights[1:]))


def score_quality(docs: DataFrame, model: QualityModel, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """The id and score (0 to 1) of every row. Null texts read as empty; both get a score."""
    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sizes = compressed_sizes(batch["text"], model.good, model.bad)
            yield pd.DataFrame({"id": batch["id"], "score": _probability(_features(sizes), model.weights)})

    rows = docs.select(F.col(id_col).alias("id"), text_bytes(F.col(text_col)).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return rows.mapInPandas(score, f"id {kind}, score double").withColumnRenamed("id", id_col)


def keep_good(docs: DataFrame, model: QualityModel, text_col: str = "text",
              least: float = GOOD_FROM) -> DataFrame:
    """The rows whose text scores at least ``least``; all columns stay as they are."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(_probability(_features(compressed_sizes(texts, model.good, model.bad)), model.weights))

    return docs.filter(score(text_bytes(F.col(text_col))) >= least)


def held_out(id_column: Column) -> Column:
    """A quarter of all ids, whose labels serve for testing only."""
    return F.crc32(id_column.cast("string").cast("binary")) % 4 == 2


def learned_model(spark: SparkSession, tables_dir: str) -> QualityModel:
    labels = spark.read.parquet(f"{tables_dir.rstrip('/')}/labels.parquet")
    return fit_quality(documents(spark, tables_dir), labels.filter(~held_out(F.col("doc_id"))))


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, and whether its label was kept from learning."""
    scored = score_quality(documents(spark, tables_dir), learned_model(spark, tables_dir))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))
