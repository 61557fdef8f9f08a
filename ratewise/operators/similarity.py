"""Cosine similarity of saved factor vectors: exact all-pairs, top-k and LSH candidates.

Exact jobs pair vectors within a run through ``block_pairs``, so a large run
spreads over many tasks; the top-k jobs keep only the best of each block and,
in large runs, skip groups that are too far away. Norms are computed once per vector, before pairing.
Approximate jobs use random-hyperplane (SimHash) signatures cut into bands:
two vectors become candidates when some band's bits match, and every
candidate is verified with its exact cosine, so no false pair is returned.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.vectors import cosine, max_length
from ratewise.operators.factors import vectors
from ratewise.operators.nearest import nearest
from ratewise.operators.pairs import BLOCK_ROWS, CHUNK, block_best, block_pairs, matrix

RUN_ROWS = 4096  # vectors of a run that one task searches for similar pairs
OPEN_FILES = "spark.sql.maxConcurrentOutputFileWriters"
PAIR_COLUMNS = ["run_id", "left_key", "right_key", "cosine"]


def _cosines(pairs: DataFrame) -> DataFrame:
    return pairs.select(
        "run_id", "left_key", "right_key",
        cosine(F.col("dot"), F.col("left_norm"), F.col("right_norm")).alias("cosine"),
    )


def user_similarity(factors: DataFrame, block_rows: int = 512) -> DataFrame:
    """Cosine for every pair of a run's users, ``left_key < right_key``; null for zero vectors."""
    size = max_length(factors)
    users = vectors(factors, "user", size)
    return _cosines(block_pairs(users, users, "run_id", block_rows, triangle=True, size=size, hashed=True))


def item_similarity(factors: DataFrame, block_rows: int = 512) -> DataFrame:
    """Cosine for all ordered pairs of a run's items, self-pairs included."""
    size = max_length(factors)
    items = vectors(factors, "item", size)
    return _cosines(block_pairs(items, items, "run_id", block_rows, size=size, hashed=True))


def factor_similarity(factors: DataFrame, block_rows: int = 512) -> DataFrame:
    """User pairs (side 'user') and item pairs (side 'item') of every run."""
    users = user_similarity(factors, block_rows).withColumn("side", F.lit("user"))
    items = item_similarity(factors, block_rows).withColumn("side", F.lit("item"))
    return users.unionByName(items).select("side", *PAIR_COLUMNS)


def write_similarity(pairs: DataFrame, out_root: str) -> DataFrame:
    """Write user and item pair tables partitioned by run; return the rows read back.

    ``pairs`` has ``side, run_id, left_key, right_key, cosine``; a missing
    ``run_id`` column writes unpartitioned tables.
    """
    spark = pairs.sparkSession
    by_run = "run_id" in pairs.columns
    # A task then writes its few runs side by side instead of sorting all its pairs by run first.
    before = spark.conf.get(OPEN_FILES)
    spark.conf.set(OPEN_FILES, str(max(64, int(before))))
    try:
        for side in ("user", "item"):
            out = pairs.filter(F.col("side") == side).drop("side")
            # Nearly every cosine is different, so a dictionary of them would only cost time.
            writer = out.write.mode("overwrite").option("parquet.enable.dictionary#cosine", "false")
            if by_run:
                writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy("run_id")
            writer.parquet(f"{out_root.rstrip('/')}/{side}_pairs")
    finally:
        spark.conf.set(OPEN_FILES, before)
    parts = [
        spark.read.parquet(f"{out_root.rstrip('/')}/{side}_pairs").withColumn("side", F.lit(side))
        for side in ("user", "item")
    ]
    cols = ["side"] + (["run_id"] if by_run else []) + ["left_key", "right_key", "cosine"]
    return parts[0].unionByName(parts[1]).select(*cols)


def factor_similarity_job(factors: DataFrame, out_root: str, block_rows: int = 512) -> DataFrame:
    """Compute and write both similarity tables of every run; return their rows."""
    return write_similarity(factor_similarity(factors, block_rows), out_root)


def _top_neighbours(factors: DataFrame, side: str, k: int, block_rows: int) -> DataFrame:
    size = max_length(factors)
    closest = nearest(vectors(factors, side, size).filter(F.col("norm") > 0), k, size, block_rows)
    return closest.select(
        "run_id", F.col("left_key").alias(f"{side}_key"), F.col("right_key").alias("neighbour_key"),
        "cosine", F.col("position").cast("int"),
    )


def similar_items_top_k(factors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each item's ``k`` most similar other items of its run, ties to the smaller key."""
    return _top_neighbours(factors, "item", k, block_rows)


def similar_users_top_k(factors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each user's ``k`` most similar other users of its run, ties to the smaller key."""
    return _top_neighbours(factors, "user", k, block_rows)


def similar_pairs_above(factors: DataFrame, min_cosine: float = 0.3,
                        block_rows: int = 512) -> DataFrame:
    """Rows of the similarity job with an exact cosine of at least ``min_cosine``."""
    size, sides = max_length(factors), []
    for side in ("user", "item"):
        vecs = vectors(factors, side, size).filter(F.col("norm") > 0)
        pairs = block_best(vecs.withColumn("floor", F.lit(float(min_cosine))), vecs, "run_id", sys.maxsize, size,
                           angles=True, block_rows=block_rows)
        if side == "user":
            pairs = pairs.filter(F.col("left_key") < F.col("right_key"))
        sides.append(pairs.filter(F.col("score") >= min_cosine).select(
            F.lit(side).alias("side"), "run_id", "left_key", "right_key", F.col("score").alias("cosine")))
    return sides[0].unionByName(sides[1])


def signature_bits(vecs: DataFrame) -> int:
    """Bits of a band: log2 of the largest run's vectors, at least 8.

    A bucket then holds few unrelated vectors however large a run grows, so the
    candidates grow far slower than the square of its size.
    """
    largest = vecs.groupBy("run_id").count().agg(F.max("count")).first()[0] or 1
    return max(8, math.ceil(math.log2(largest)))


def lsh_bands(min_cosine: float, recall: float, bits: int) -> int:
    """Bands needed so a pair at exactly ``min_cosine`` is a candidate with probability ``recall``.

    One hyperplane separates two vectors at angle θ with probability θ/π, so a
    band of ``bits`` planes matches with ``p = (1 − θ/π)^bits`` and at least
    one of ``b`` bands with ``1 − (1 − p)^b``.
    """
    p = 1.0 - math.acos(max(-1.0, min(1.0, min_cosine))) / math.pi
    hit = p ** bits
    return max(1, math.ceil(math.log(1.0 - recall) / math.log(1.0 - hit)))


def _band_signatures(bands: int, bits: int, seed: int):
    """Pandas UDF: each vector's band buckets under seeded Gaussian hyperplanes.

    The hyperplanes depend only on the seed and the vector length, so every
    executor draws the same ones. A band's bucket packs its ``bits`` sign bits
    into one integer.
    """
    weights = (1 << np.arange(bits, dtype=np.int64))

    @F.pandas_udf("array<bigint>")
    def signatures(features: pd.Series) -> pd.Series:
        out = [None] * len(features)
        by_len: dict = {}
        for i, f in enumerate(features):
            by_len.setdefault(len(f), []).append(i)
        for dims, idx in by_len.items():
            planes = np.random.default_rng([seed, dims]).standard_normal((bands * bits, dims))
            mat = np.vstack([np.asarray(features.iloc[i], dtype=np.float64) for i in idx])
            signs = (mat @ planes.T >= 0).astype(np.int64).reshape(len(idx), bands, bits)
            buckets = signs @ weights
            for row, i in enumerate(idx):
                out[i] = buckets[row].tolist()
        return pd.Series(out)

    return signatures


def signed(vecs: DataFrame, min_cosine: float, recall: float, seed: int) -> DataFrame:
    """Add ``_buckets``, each vector's bucket in every band."""
    bits = signature_bits(vecs)
    return vecs.withColumn(
        "_buckets", _band_signatures(lsh_bands(min_cosine, recall, bits), bits, seed)(F.col("features")))


def banded(vecs: DataFrame, min_cosine: float, recall: float, seed: int) -> DataFrame:
    """One row per vector and band; rows of equal ``_g`` (run, band and bucket) are candidates."""
    return _by_band(signed(vecs, min_cosine, recall, seed))


def _by_band(vecs: DataFrame) -> DataFrame:
    return vecs.select(
        "run_id", "key", "features", "norm", F.posexplode("_buckets").alias("_band", "_bucket"),
    ).withColumn("_g", F.concat_ws("|", "run_id", F.col("_band").cast("string"), F.col("_bucket").cast("string"))
                 ).drop("_band", "_bucket")


def _bucket_mates(buckets: np.ndarray):
    """Pairs of rows with equal values, as two arrays of positions, some at a time."""
    order = np.argsort(buckets, kind="stable")
    ends = np.searchsorted(buckets[order], buckets[order], side="right")
    mates = ends - np.arange(len(order)) - 1
    # A piece ends with the row that fills it, so it holds at most one row's mates more.
    piece = np.cumsum(mates) // CHUNK
    for start, stop in zip(*[np.searchsorted(piece, np.unique(piece), side=side) for side in ("left", "right")]):
        counts = mates[start:stop]
        first = np.repeat(np.arange(start, stop), counts)
        second = first + 1 + np.arange(len(first)) - np.repeat(np.cumsum(counts) - counts, counts)
        yield order[first], order[second]


def _similar_in_run(min_cosine: float, size: int):
    """Arrow function: the similar pairs among one run's vectors that share a bucket in some band."""

    def similar(run: pa.Table) -> pa.Table:
        run = run.take(pc.sort_indices(run, sort_keys=[("key", "ascending")]))
        vecs, norms = matrix(run["features"], size), run["norm"].to_numpy()
        names = pc.index_in(run["key"], value_set=run["key"].unique()).to_numpy()  # in key order
        bands = np.stack(run["_buckets"].to_numpy()) if len(run) else np.zeros((0, 0), int)
        found = np.zeros(0, int)
        for band in bands.T:
            for a, b in _bucket_mates(band):
                a, b = np.minimum(a, b), np.maximum(a, b)
                near = np.einsum("ij,ij->i", vecs[a], vecs[b]) / (norms[a] * norms[b])
                near = ~(near < min_cosine - 1e-9) & (names[a] < names[b])
                found = np.union1d(found, a[near] * len(run) + b[near])
        a, b = np.divmod(found, max(1, len(run)))
        score = np.zeros(len(found))
        for d in range(size):
            score += vecs[a, d] * vecs[b, d]
        score = np.fmax(-1.0, np.fmin(1.0, score / (norms[a] * norms[b])))
        a, b, score = (part[score >= min_cosine] for part in (a, b, score))
        _, once = np.unique(names[a] * len(run) + names[b], return_index=True)  # a key may have several vectors
        a, b, score = a[once], b[once], score[once]
        return pa.table({"run_id": run["run_id"].take(a), "left_key": run["key"].take(a),
                         "right_key": run["key"].take(b), "cosine": score})

    return similar


def approx_similar(
    factors: DataFrame,
    side: str,
    min_cosine: float = 0.8,
    recall: float = 0.97,
    seed: int = 590,
    block_rows: int = 512,
    run_rows: int = RUN_ROWS,
) -> DataFrame:
    """Pairs of one side with exact cosine >= ``min_cosine``, found through LSH bands.

    Candidates share a bucket in some band. A run of up to ``run_rows`` vectors is searched by
    one task, to which each vector goes once. Vectors of larger runs go to their bucket of every
    band, where a pair colliding in several bands is scored in each; repeats go once only the
    similar pairs are left. Vectors of one bucket are paired through
    ``block_pairs`` there, so a crowded bucket (copies of one vector all land
    together) still spreads over tasks. Zero vectors take part in no pair.
    """
    size = max_length(factors)
    vecs = vectors(factors, side, size).filter(F.col("norm") > 0)
    runs = vecs.groupBy(F.col("run_id").alias("_run")).agg((F.count(F.lit(1)) <= run_rows).alias("_whole"))
    vecs = signed(vecs, min_cosine, recall, seed).join(F.broadcast(runs), F.col("run_id").eqNullSafe(F.col("_run"))).drop("_run")
    # The count is explicit, as the few bytes of vectors stand for much work.
    parts = int(factors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    whole = vecs.filter("_whole").select("run_id", "key", "features", "norm", "_buckets").repartition(parts, "run_id")
    found = whole.filter(F.col("key").isNotNull()).groupBy("run_id").applyInArrow(
        _similar_in_run(min_cosine, size), "run_id string, left_key string, right_key string, cosine double")
    if runs.filter(~F.col("_whole")).isEmpty():
        return found
    rows = _by_band(vecs.filter(~F.col("_whole")))
    pairs = block_pairs(rows, rows, "_g", block_rows, triangle=True, carry=("run_id",), size=size)
    similar = pairs.select(
        F.col("left_run_id").alias("run_id"), "left_key", "right_key",
        cosine(F.col("dot"), F.col("left_norm"), F.col("right_norm")).alias("cosine")).filter(F.col("cosine") >= min_cosine)
    return found.unionByName(similar.dropDuplicates(["run_id", "left_key", "right_key"]))
