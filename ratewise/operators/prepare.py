"""Sampling, support filters, k-core pruning, splits and cold-start filtering.

The input is R (one rating per user and item). Filters count with keyed
aggregations, which combine map-side, and drop rows with semi joins; AQE
picks broadcast or shuffle joins by measured size and splits a skewed
partition (one item may hold a tenth of all ratings) on its own.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.keys import key_hash32
from ratewise.operators.encoding import positions
from ratewise.session import materialize

RATING_COLUMNS = ["user_key", "item_key", "rating"]
SPLIT_COLUMNS = RATING_COLUMNS + ["split"]


def sample_ratings(ratings: DataFrame, fraction: float = 0.5, seed: int = 55) -> DataFrame:
    """Reproducible Bernoulli sample: keep a row when its key hash is below fraction·2³²."""
    h = key_hash32(seed, F.col("user_key"), F.col("item_key"))
    return ratings.filter(h < F.lit(float(fraction) * 2**32)).select(*RATING_COLUMNS)


def _supported(ratings: DataFrame, key: str, min_count: int) -> DataFrame:
    counts = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    return counts.filter(F.col("_n") >= min_count).select(key)


def filter_item_support(ratings: DataFrame, min_count: int = 25, keep=()) -> DataFrame:
    """Drop every rating of an item with fewer than ``min_count`` ratings.

    Columns named in ``keep`` are carried along, here and in the filters below.
    """
    if min_count <= 0:
        return ratings.select(*RATING_COLUMNS, *keep)
    kept = _supported(ratings, "item_key", min_count)
    return ratings.join(kept, "item_key", "left_semi").select(*RATING_COLUMNS, *keep)


def filter_user_support(ratings: DataFrame, min_count: int = 10, keep=()) -> DataFrame:
    """Drop every rating of a user with fewer than ``min_count`` ratings in the input.

    Run after ``filter_item_support``; users are counted after the item filter.
    ``min_count=0`` returns the input unchanged.
    """
    if min_count <= 0:
        return ratings.select(*RATING_COLUMNS, *keep)
    kept = _supported(ratings, "user_key", min_count)
    return ratings.join(kept, "user_key", "left_semi").select(*RATING_COLUMNS, *keep)


def support_filters(ratings: DataFrame, item_min: int = 25, user_min: int = 10, keep=()) -> DataFrame:
    """P: the item filter, then the user filter, each applied once."""
    return filter_user_support(filter_item_support(ratings, item_min, keep), user_min, keep)


def k_core_rounds(
    ratings: DataFrame, item_min: int = 25, user_min: int = 10, distinct_counts: bool = True,
):
    """Yield ``(round, rows, stats)`` from the input (round 0) to the k-core.

    Each round counts both sides on the current rows and drops every row that
    violates either bound; such a row cannot be in the core, so dropping them
    together converges to the same unique fixpoint as alternating filters. Each
    round's rows are checkpointed, so the lineage stays one round long.
    ``stats`` holds the round's ratings, and with ``distinct_counts`` its users
    and items, counted in one pass; the rounds stop once a round removes nothing.
    """
    current = materialize(ratings.select(*RATING_COLUMNS))
    for round_no in itertools.count():
        counts = [F.count(F.lit(1)).alias("ratings")]
        if distinct_counts:
            counts += [F.count_distinct("user_key").alias("users"),
                       F.count_distinct("item_key").alias("items")]
        stats = current.agg(*counts).first().asDict()
        yield round_no, current, stats
        if round_no and stats["ratings"] == size:
            return
        size = stats["ratings"]
        items = _supported(current, "item_key", item_min)
        users = _supported(current, "user_key", user_min)
        pruned = current.join(items, "item_key", "left_semi").join(users, "user_key", "left_semi")
        current = materialize(pruned.select(*RATING_COLUMNS))


def k_core_prune(
    ratings: DataFrame, item_min: int = 25, user_min: int = 10
) -> DataFrame:
    """The largest subset where every item has ``item_min`` and every user ``user_min`` rows."""
    for _, rows, _ in k_core_rounds(ratings, item_min, user_min, distinct_counts=False):
        core = rows
    return core


def k_core_counts(
    ratings: DataFrame, item_min: int = 25, user_min: int = 10
) -> DataFrame:
    """``round, ratings, users, items, removed``: what is left after each pruning round.

    Round 0 is the input; the last round is the k-core and removes nothing.
    Shows how many rounds the core takes and how fast it shrinks, next to
    the single pass of ``support_filters``.
    """
    rows = []
    previous = None
    for round_no, _, stats in k_core_rounds(ratings, item_min, user_min):
        removed = 0 if previous is None else previous - stats["ratings"]
        rows.append((round_no, stats["ratings"], stats["users"], stats["items"], removed))
        previous = stats["ratings"]
    return ratings.sparkSession.createDataFrame(
        rows, "round int, ratings bigint, users bigint, items bigint, removed bigint"
    )


def _split_name(bucket: Column, weights, names) -> Column:
    """The split whose range of buckets, as wide as its weight, holds the bucket."""
    tag = None
    upper = 0
    for name, weight in zip(names, weights):
        upper += weight
        cond = bucket < upper
        tag = F.when(cond, F.lit(name)) if tag is None else tag.when(cond, F.lit(name))
    return tag


def split_ratings(
    ratings: DataFrame, weights=(7, 1, 2), seed: int = 590, names=("train", "dev", "test")
) -> DataFrame:
    """S: tag each row 'train', 'dev' or 'test' from the hash of its keys.

    ``h mod sum(weights)`` falls into consecutive ranges of the given widths
    (0–6 train, 7 dev, 8–9 test for 7:1:2). The split depends only on the
    keys, so it is the same under any row order or partitioning.
    """
    bucket = key_hash32(seed, F.col("user_key"), F.col("item_key")) % sum(weights)
    return ratings.withColumn("split", _split_name(bucket, weights, names)).select(*RATING_COLUMNS, "split", *[
        c for c in ratings.columns if c not in RATING_COLUMNS and c != "split"
    ])


def split_by_time(ratings: DataFrame, weights=(7, 1, 2), seed: int = 590, names=("train", "dev", "test")) -> DataFrame:
    """Split each user's ratings by review time, next to the split by key hash.

    ``ratings`` has ``review_time`` besides the rating columns. A user's oldest ratings are
    'train', the latest 'test'; unknown times come first and ties go by item key. Adds
    ``time_split`` and ``key_split``.
    """
    placed = positions(ratings, "user_key", ["review_time", "item_key"])
    bucket = F.floor(F.col("position") * sum(weights) / F.col("size"))
    timed = placed.withColumn("time_split", _split_name(bucket, weights, names))
    return split_ratings(timed, weights, seed, names).select(
        *RATING_COLUMNS, "review_time", "time_split", F.col("split").alias("key_split"))


def train_dev(splits: DataFrame) -> DataFrame:
    """The history set: training rows plus the unfiltered dev rows."""
    return splits.filter(F.col("split").isin("train", "dev"))


def _history_keys(splits: DataFrame, key: str, history_of: dict) -> DataFrame:
    """Distinct ``(split, key)``: the keys each held-out split may rely on."""
    parts = []
    for held_out, history in history_of.items():
        keys = splits.filter(F.col("split").isin(*history)).select(key).distinct()
        parts.append(keys.withColumn("split", F.lit(held_out)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn(f"_has_{key}", F.lit(True))


DEFAULT_HISTORY = {"dev": ("train",), "test": ("train", "dev")}


def cold_start_flags(splits: DataFrame, history_of: dict = None) -> DataFrame:
    """Held-out rows with ``has_user`` and ``has_item``: whether each key is in its history."""
    history_of = history_of or DEFAULT_HISTORY
    held = splits.filter(F.col("split").isin(*history_of.keys()))
    users = _history_keys(splits, "user_key", history_of)
    items = _history_keys(splits, "item_key", history_of)
    flagged = held.join(users, ["split", "user_key"], "left").join(
        items, ["split", "item_key"], "left"
    )
    return flagged.withColumn("has_user", F.coalesce("_has_user_key", F.lit(False))).withColumn(
        "has_item", F.coalesce("_has_item_key", F.lit(False))
    ).drop("_has_user_key", "_has_item_key")


def drop_cold_start(splits: DataFrame, history_of: dict = None) -> DataFrame:
    """Held-out rows whose user and item each occur in the history available to them.

    Dev rows are checked against train rows, test rows against train and dev.
    Train rows are not returned.
    """
    history_of = history_of or DEFAULT_HISTORY
    held = splits.filter(F.col("split").isin(*history_of.keys()))
    users = _history_keys(splits, "user_key", history_of).drop("_has_user_key")
    items = _history_keys(splits, "item_key", history_of).drop("_has_item_key")
    kept = held.join(users, ["split", "user_key"], "left_semi").join(
        items, ["split", "item_key"], "left_semi"
    )
    return kept.select(*SPLIT_COLUMNS)


def cold_start_counts(splits: DataFrame, history_of: dict = None) -> DataFrame:
    """Per held-out split: rows before and after the cold-start filter, and why rows went.

    Always one row per held-out split, zero counts included.
    """
    history_of = history_of or DEFAULT_HISTORY
    spark = splits.sparkSession
    flags = cold_start_flags(splits, history_of)
    counts = flags.groupBy("split").agg(
        F.count(F.lit(1)).alias("held_out"),
        F.count(F.when(F.col("has_user") & F.col("has_item"), 1)).alias("kept"),
        F.count(F.when(~F.col("has_user"), 1)).alias("no_user"),
        F.count(F.when(~F.col("has_item"), 1)).alias("no_item"),
    )
    names = spark.createDataFrame([(s,) for s in history_of], "split string")
    return names.join(counts, "split", "left").select(
        "split",
        *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
          for c in ("held_out", "kept", "no_user", "no_item")],
    )


def split_counts(splits: DataFrame) -> DataFrame:
    """Ratings, distinct users and distinct items per split."""
    return splits.groupBy("split").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_key").alias("users"),
        F.count_distinct("item_key").alias("items"),
    )


def support_histogram(ratings: DataFrame) -> DataFrame:
    """Per side and rating count n: how many keys have exactly n ratings."""
    parts = []
    for side, key in (("user", "user_key"), ("item", "item_key")):
        per_key = ratings.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
        hist = per_key.groupBy("n").agg(F.count(F.lit(1)).alias("keys"))
        parts.append(hist.select(F.lit(side).alias("side"), "n", "keys"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("ratings", F.col("n") * F.col("keys"))
