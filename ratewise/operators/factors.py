"""Latent factors: ALS fitting, dot-product prediction, recommendations, long form.

``fit_factors`` wraps ``pyspark.ml.recommendation.ALS`` (explicit feedback,
regularization scaled by each entity's rating count, no intercept, no sign
constraint). String keys are mapped to dense ids first and back afterwards.
A fixed seed and fixed block counts make fits repeatable.
"""

from __future__ import annotations

import math

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.vectors import as_double, dot, max_length
from ratewise.operators.best_items import best_items
from ratewise.operators.encoding import dense_ids
from ratewise.operators.pairs import BLOCK_ROWS

FACTOR_COLUMNS = ["side", "entity_key", "features"]


def als_blocks(ratings: int) -> int:
    """Blocks of users and of items for a fit on so many ratings.

    A fit repeats exactly when its blocks are equal, so they depend on the data and not on the
    cluster. In every iteration a vector goes to each block that needs it, so there are only 8 blocks
    until one would hold over 2.5 million ratings. Every task of a fit keeps a buffer for each pair
    of a user and an item block, hence the square root for very many ratings.
    """
    return max(8, math.ceil(min(ratings / 2_500_000, math.sqrt(ratings / 25_000))))


def fit_encoded(
    encoded: DataFrame,
    rating_col: str = "rating",
    rank: int = 5,
    max_iter: int = 20,
    reg_param: float = 0.1,
    seed: int = 590,
    blocks: int = None,
):
    """Fit ALS on ``user_id, item_id, <rating_col>``; return (user factors, item factors).

    Each factor table is ``id int, features array<float>``. ``blocks`` cuts users and items for
    the fit; by default it follows the number of ratings (see ``als_blocks``).
    """
    blocks = blocks or als_blocks(encoded.count())
    als = ALS(
        rank=rank, maxIter=max_iter, regParam=reg_param, seed=seed,
        userCol="user_id", itemCol="item_id", ratingCol=rating_col,
        implicitPrefs=False, nonnegative=False, coldStartStrategy="drop",
        numUserBlocks=blocks, numItemBlocks=blocks, checkpointInterval=10,
    )
    model = als.fit(encoded.select("user_id", "item_id", rating_col))
    return model.userFactors, model.itemFactors


def decode_factors(user_factors: DataFrame, item_factors: DataFrame, users: DataFrame,
                   items: DataFrame) -> DataFrame:
    """``side, entity_key, features`` from id-keyed factor tables and ``key, id`` maps."""
    u = user_factors.join(users, "id").select(
        F.lit("user").alias("side"), F.col("key").alias("entity_key"), "features")
    i = item_factors.join(items, "id").select(
        F.lit("item").alias("side"), F.col("key").alias("entity_key"), "features")
    return u.unionByName(i)


def fit_factors(
    history: DataFrame,
    rank: int = 5,
    max_iter: int = 20,
    reg_param: float = 0.1,
    seed: int = 590,
    rating_col: str = "rating",
    blocks: int = None,
) -> DataFrame:
    """Fit factors to ``user_key, item_key, <rating_col>``; one row per entity and side."""
    users = dense_ids(history.select("user_key"), "user_key")
    items = dense_ids(history.select("item_key"), "item_key")
    encoded = (
        history.join(users.withColumnRenamed("key", "user_key").withColumnRenamed("id", "user_id"), "user_key")
        .join(items.withColumnRenamed("key", "item_key").withColumnRenamed("id", "item_id"), "item_key")
    )
    uf, itf = fit_encoded(encoded, rating_col, rank, max_iter, reg_param, seed, blocks)
    return decode_factors(uf, itf, users, items)


def _side(factors: DataFrame, side: str, key: str, name: str) -> DataFrame:
    return factors.filter(F.col("side") == side).select(
        *(["run_id"] if "run_id" in factors.columns else []),
        F.col("entity_key").alias(key), F.col("features").alias(name),
    )


def score_pairs(pairs: DataFrame, factors: DataFrame, by=()) -> DataFrame:
    """Add ``prediction = p_u · q_i`` (double); pairs lacking either vector give no row."""
    keys = list(by)
    users = _side(factors, "user", "user_key", "_p")
    items = _side(factors, "item", "item_key", "_q")
    if not keys:
        users, items = users.drop("run_id"), items.drop("run_id")
    scored = pairs.join(users, keys + ["user_key"]).join(items, keys + ["item_key"])
    return scored.withColumn("prediction", dot(F.col("_p"), F.col("_q"))).drop("_p", "_q")


def predict_factors(factors: DataFrame, scored: DataFrame) -> DataFrame:
    """Per distinct (run, user, item) of the scored pairs: the dot product of the run's vectors."""
    pairs = scored.select("run_id", "user_key", "item_key").distinct()
    return score_pairs(pairs, factors, by=("run_id",)).select(
        "run_id", "user_key", "item_key", "prediction"
    )


def factor_rmse(factors: DataFrame, scored: DataFrame) -> DataFrame:
    """Per (run, split): RMSE of saved-factor predictions on distinct truth pairs, and misses."""
    truth = scored.select("run_id", "user_key", "item_key", "split", "rating").distinct()
    preds = predict_factors(factors, scored)
    joined = truth.join(preds, ["run_id", "user_key", "item_key"], "left")
    hit = F.col("prediction").isNotNull()
    out = joined.groupBy("run_id", "split").agg(
        F.sqrt(F.avg(F.when(hit, F.pow(F.col("rating") - F.col("prediction"), 2)))).alias("rmse"),
        F.count(F.when(hit, 1)).alias("n"),
        F.count(F.when(~hit, 1)).alias("missing"),
    )
    return out.filter(F.col("n") > 0)


def transpose_factors(factors: DataFrame) -> DataFrame:
    """One row per vector element: ``run_id, side, entity_key, dim, value``."""
    return factors.select(
        "run_id", "side", "entity_key", F.posexplode(as_double(F.col("features")))
    ).select("run_id", "side", "entity_key", F.col("pos").cast("int").alias("dim"),
             F.col("col").alias("value"))


def vectors(factors: DataFrame, side: str, size: int = None) -> DataFrame:
    """``run_id, key, features, norm`` for one side; each norm is computed once here."""
    return factors.filter(F.col("side") == side).select(
        "run_id", F.col("entity_key").alias("key"), "features",
        F.sqrt(dot(F.col("features"), F.col("features"), size)).alias("norm"),
    )


def recommend_unseen(
    factors: DataFrame, seen: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Each user's ``k`` highest-scoring items of a run that the user has not rated.

    ``seen`` holds ``user_key, item_key`` (a user's rating history); any of its
    pairs is left out before ranking, so a user who rated the best items still
    gets ``k`` new ones when the run has that many.
    """
    size = max_length(factors)
    return best_items(vectors(factors, "user", size), vectors(factors, "item", size), k, seen, size, block_rows)


def recommend_for_users(factors: DataFrame, k: int = 10, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """Each user's ``k`` highest-scoring items of the same run, ties to the smaller item key."""
    size = max_length(factors)
    return best_items(vectors(factors, "user", size), vectors(factors, "item", size), k, None, size, block_rows)
