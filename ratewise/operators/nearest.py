"""Exact nearest neighbours by cosine, without comparing all pairs of a large run.

Runs that fit into one block are compared whole. Of larger ones, some vectors are pivots, and every vector belongs to the group of its closest pivot.
A vector first meets its own group, where its k-th neighbour limits how far away a better one
can be. Angles obey the triangle inequality: members of a group that reaches out to angle ``r``
around its pivot are at least ``angle to the pivot - r`` away. Groups beyond the limit are skipped.
"""

from __future__ import annotations

import math
import sys

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratewise.functions.vectors import cosine, max_length
from ratewise.operators.pairs import BLOCK_ROWS, block_best, block_pairs
from ratewise.session import materialize

ROUNDING = 1e-6  # angles this close to a limit count as within it


def _cosine() -> Column:
    return cosine(F.col("dot"), F.col("left_norm"), F.col("right_norm"))


def grouped(vecs: DataFrame, size: int = None, block_rows: int = 512) -> DataFrame:
    """Add each vector's group (``run_id, pivot``) and its angle to the pivot.

    A run of n vectors has about 2·√n pivots, so finding the closest one takes far fewer
    comparisons than n².
    """
    runs = vecs.groupBy("run_id").agg(F.ceil(F.sqrt(F.count(F.lit(1))) / 2).alias("_step"), F.min("key").alias("_first"))
    chosen = (F.pmod(F.xxhash64(F.lit("pivot"), "key"), "_step") == 0) | (F.col("key") == F.col("_first"))
    pivots = vecs.join(runs, "run_id").filter(chosen).select("run_id", "key", "features", "norm")
    closest = block_pairs(vecs, pivots, "run_id", block_rows, size=size).groupBy("run_id", F.col("left_key").alias("key")).agg(
        F.max(F.struct(_cosine().alias("cosine"), F.col("right_key").alias("pivot"))).alias("_home"))
    return vecs.join(closest, ["run_id", "key"]).select(
        F.struct("run_id", "_home.pivot").alias("group"), "run_id", "key", "features", "norm",
        F.acos("_home.cosine").alias("angle"))


def _closest(pairs: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("run_id", "left_key").orderBy(F.col("cosine").desc(), F.col("right_key").asc())
    return pairs.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)


def _within(left: DataFrame, right: DataFrame, size: int, block_rows: int, k: int = sys.maxsize, group: str = "group") -> DataFrame:
    """Cosines of other vectors of the same group, at least the ``k`` best of each left vector."""
    pairs = block_best(left.withColumn("skip", F.array("key")), right, group, k, size, angles=True, block_rows=block_rows)
    return pairs.select("run_id" if group == "run_id" else "group.run_id", "left_key", "right_key", F.col("score").alias("cosine"))


def visits(vecs: DataFrame, found: DataFrame, k: int, size: int = None, block_rows: int = 512) -> DataFrame:
    """Vectors with every other ``group`` that may hold one of their ``k`` nearest.

    ``vecs`` comes from ``grouped``; ``found`` has the neighbours within each vector's own group.
    """
    limits = found.groupBy("run_id", F.col("left_key").alias("key")).agg(
        F.when(F.count(F.lit(1)) >= k, F.acos(F.min("cosine"))).alias("reach"))
    searching = vecs.join(limits, ["run_id", "key"], "left").select(
        "run_id", "key", "features", "norm", F.col("group.pivot").alias("pivot"), F.coalesce("reach", F.lit(math.pi)).alias("reach"))
    radii = vecs.groupBy("run_id", F.col("group.pivot").alias("key")).agg(F.max("angle").alias("reach"))
    pivots = vecs.select("run_id", "key", "features", "norm").join(radii, ["run_id", "key"]).withColumn("pivot", F.col("key"))
    met = block_pairs(searching, pivots, "run_id", block_rows, carry=("pivot", "reach", "features"), size=size)
    near = F.acos(_cosine()) <= F.col("left_reach") + F.col("right_reach") + ROUNDING
    return met.filter((F.col("left_pivot") != F.col("right_pivot")) & near).select(
        F.struct("run_id", F.col("right_pivot").alias("pivot")).alias("group"), F.col("left_key").alias("key"),
        F.col("left_features").alias("features"), F.col("left_norm").alias("norm"), F.cos("left_reach").alias("floor"))


def nearest(vecs: DataFrame, k: int, size: int = None, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """run_id, left_key, right_key, cosine and position (from 1) of each vector's ``k`` nearest others.

    ``vecs`` has one row per run_id and key, with features and a norm above zero. Ties go to the
    smaller key; vectors of small runs list all others.
    """
    size = size or max_length(vecs)
    runs = vecs.groupBy("run_id").agg((F.count(F.lit(1)) <= block_rows).alias("_whole"))
    vecs = vecs.join(runs, "run_id")
    small = vecs.filter("_whole")
    found = _within(small, small, size, block_rows, k, "run_id")
    large = vecs.filter(~F.col("_whole")).drop("_whole")
    if not large.isEmpty():
        large = materialize(grouped(large, size, block_rows))
        near = materialize(_closest(_within(large, large, size, block_rows, k), k).drop("position"))
        more = _within(visits(large, near, k, size, block_rows), large, size, block_rows, k)
        found = found.unionByName(near).unionByName(more)
    return _closest(found, k)
