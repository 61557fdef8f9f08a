"""Estimates within their stated bounds: hot items, distinct counts, LSH recall."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import counts, ingest, prepare, similarity, sketches
from ratewise.sources import tables as T


@pytest.fixture(scope="module")
def ratings(spark, data_dir):
    return ingest.dedupe_ratings(T.review_lines(spark, f"{data_dir}/sf0.01")).cache()


@pytest.mark.parametrize("share", [0.001, 0.01, 0.05])
def test_hot_items_bounds(spark, ratings, share):
    exact = {r["item_key"]: r["n"] for r in ratings.groupBy("item_key").agg(F.count("*").alias("n")).collect()}
    n = sum(exact.values())
    got = {r["item_key"]: r["est_ratings"] for r in sketches.approx_hot_items(ratings.repartition(5), share).collect()}
    for item, c in exact.items():
        if c >= share * n:
            assert item in got
    for item, est in got.items():
        assert exact[item] >= share * n / 2
        assert abs(est - exact[item]) <= 0.01 * exact[item]


def test_distinct_estimates_within_five_percent(spark, ratings, data_dir):
    lines = T.review_lines(spark, f"{data_dir}/sf0.01")
    pruned = prepare.support_filters(ratings)
    row = counts.approx_dataset_counts(lines, ratings, pruned).first()
    for col, df, key in (("users_all", ratings, "user_key"), ("items_all", ratings, "item_key"),
                         ("users_kept", pruned, "user_key"), ("items_kept", pruned, "item_key")):
        exact = df.select(key).distinct().count()
        assert abs(row[col] - exact) <= 0.05 * exact
    assert row["raw_lines"] == lines.count()
    assert row["ratings"] == ratings.count()


@pytest.mark.parametrize("side", ["user", "item"])
def test_lsh_recall_and_no_false_pairs(spark, data_dir, side):
    vecs = T.factor_vectors(spark, f"{data_dir}/sf0.1")
    exact = similarity.user_similarity(vecs) if side == "user" else similarity.item_similarity(vecs)
    truth = {(r["run_id"], r["left_key"], r["right_key"]): r["cosine"] for r in
             exact.filter((F.col("cosine") >= 0.8) & (F.col("left_key") < F.col("right_key"))).collect()}
    got = similarity.approx_similar(vecs, side, 0.8).collect()
    keys = [(r["run_id"], r["left_key"], r["right_key"]) for r in got]
    assert len(keys) == len(set(keys))
    for r in got:
        assert (r["run_id"], r["left_key"], r["right_key"]) in truth
        assert r["cosine"] == pytest.approx(truth[(r["run_id"], r["left_key"], r["right_key"])])
    per_run = {}
    for run, _, _ in truth:
        per_run[run] = per_run.get(run, 0) + 1
    found = {}
    for run, _, _ in keys:
        found[run] = found.get(run, 0) + 1
    for run, n in per_run.items():
        if n >= 10:
            assert found.get(run, 0) >= 0.9 * n


def test_lsh_candidates_grow_slower_than_all_pairs(spark):
    def candidates(n):
        vecs = spark.createDataFrame(
            [("r", str(i), v.tolist(), float(np.linalg.norm(v)))
             for i, v in enumerate(np.random.default_rng(1).standard_normal((n, 15)))],
            "run_id string, key string, features array<double>, norm double")
        sizes = similarity.banded(vecs, 0.8, 0.97, 590).groupBy("_g").count()
        return sizes.agg(F.sum(F.col("count") * (F.col("count") - 1) / 2)).first()[0]

    # Ten times the vectors have a hundred times the pairs; the candidates grow less than half as much.
    assert candidates(4_000) < 50 * candidates(400)


def test_similar_pairs_are_the_same_whether_a_run_is_searched_whole_or_by_band(spark, data_dir):
    vecs = T.factor_vectors(spark, f"{data_dir}/sf0.01")
    whole, by_band = similarity.approx_similar(vecs, "user", 0.6), similarity.approx_similar(vecs, "user", 0.6, run_rows=10)
    assert "_band" not in whole._jdf.queryExecution().analyzed().toString()  # no vector goes out once per band
    found = sorted(map(tuple, whole.collect()))
    assert len(found) > 10
    assert found == sorted(map(tuple, by_band.collect()))
