"""Saved-factor math on fixed vectors, and ALS laws on fitted factors."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import factors as FX
from ratewise.operators import ingest, prepare, similarity
from ratewise.sources import tables as T

SCHEMA = "run_id string, side string, entity_key string, features array<float>"
F4 = {"1": [1, 0], "2": [0, 2], "3": [3, 4], "4": [-1, 0], "5": [0, 0]}


def _f4(spark, side):
    return spark.createDataFrame([("r", side, k, [float(x) for x in v]) for k, v in F4.items()], SCHEMA)


def test_cosines_on_fixed_vectors(spark):
    users = {(r["left_key"], r["right_key"]): r["cosine"]
             for r in similarity.user_similarity(_f4(spark, "user"), block_rows=2).collect()}
    assert len(users) == 10
    assert users[("1", "2")] == pytest.approx(0.0)
    assert users[("1", "3")] == pytest.approx(0.6)
    assert users[("1", "4")] == pytest.approx(-1.0)
    assert users[("2", "3")] == pytest.approx(0.8)
    assert users[("3", "4")] == pytest.approx(-0.6)
    assert all(users[(a, "5")] is None for a in "1234")
    items = {(r["left_key"], r["right_key"]): r["cosine"]
             for r in similarity.item_similarity(_f4(spark, "item"), block_rows=2).collect()}
    assert len(items) == 25
    assert items[("3", "3")] == 1.0 and items[("5", "5")] is None
    assert all(items[(a, b)] == items[(b, a)] for a, b in items)
    long = FX.transpose_factors(_f4(spark, "user"))
    assert long.count() == 10


def test_blocking_does_not_change_pairs(spark, data_dir):
    vecs = T.factor_vectors(spark, f"{data_dir}/sf0.01")
    one = sorted(map(tuple, similarity.user_similarity(vecs, block_rows=1_000_000).collect()))
    many = sorted(map(tuple, similarity.user_similarity(vecs, block_rows=7).collect()))
    assert one == many
    items_one = sorted(map(tuple, similarity.item_similarity(vecs, block_rows=1_000_000).collect()))
    items_many = sorted(map(tuple, similarity.item_similarity(vecs, block_rows=5).collect()))
    assert items_one == items_many


def test_predict_factors_dot(spark):
    factors = _f4(spark, "user").unionByName(_f4(spark, "item"))
    pairs = spark.createDataFrame([("r", "2", "3")], "run_id string, user_key string, item_key string")
    got = FX.score_pairs(pairs, factors, by=("run_id",)).first()["prediction"]
    assert got == pytest.approx(8.0)


@pytest.fixture(scope="module")
def history(spark, data_dir):
    lines = T.review_lines(spark, f"{data_dir}/sf0.01")
    s = prepare.split_ratings(prepare.support_filters(ingest.dedupe_ratings(lines)))
    return prepare.train_dev(s).cache()


def test_als_users_solve_their_least_squares(spark, history):
    reg = 0.1
    fx = FX.fit_factors(history, rank=5, max_iter=20, reg_param=reg, seed=590)
    rows = fx.collect()
    users = {r["entity_key"]: np.array(r["features"], dtype=float) for r in rows if r["side"] == "user"}
    items = {r["entity_key"]: np.array(r["features"], dtype=float) for r in rows if r["side"] == "item"}
    assert all(len(v) == 5 and np.isfinite(v).all() for v in list(users.values()) + list(items.values()))
    by_user = {}
    for r in history.collect():
        by_user.setdefault(r["user_key"], []).append((r["item_key"], r["rating"]))
    worst = 0.0
    for u, pairs in by_user.items():
        q = np.array([items[i] for i, _ in pairs])
        y = np.array([x for _, x in pairs])
        solved = np.linalg.solve(q.T @ q + reg * len(pairs) * np.eye(5), q.T @ y)
        worst = max(worst, float(np.abs(solved - users[u]).max()))
    assert worst < 1e-5
    again = {(r["side"], r["entity_key"]): list(r["features"]) for r in
             FX.fit_factors(history, rank=5, max_iter=20, reg_param=reg, seed=590).collect()}
    assert again == {(r["side"], r["entity_key"]): list(r["features"]) for r in rows}


def test_recommendations_rank_all_items(spark, data_dir):
    vecs = T.factor_vectors(spark, f"{data_dir}/sf0.001")
    recs = FX.recommend_for_users(vecs, k=3, block_rows=4)
    per_user = recs.groupBy("run_id", "user_key").agg(F.count("*").alias("n"), F.max("position").alias("m"))
    assert per_user.filter("n <> m").count() == 0
    top = {(r["run_id"], r["user_key"]): r["score"] for r in recs.filter("position = 1").collect()}
    rows = vecs.collect()
    for (run, user), score in list(top.items())[:20]:
        u = next(np.array(r["features"], float) for r in rows if r["run_id"] == run and r["side"] == "user" and r["entity_key"] == user)
        best = max(float(u @ np.array(r["features"], float)) for r in rows if r["run_id"] == run and r["side"] == "item")
        assert score == pytest.approx(best)


def test_recommendations_skip_seen_items(spark):
    vecs = spark.createDataFrame([
        ("r", "user", "u", [1.0, 0.0]), ("r", "user", "v", [0.0, 1.0]),
        ("r", "item", "a", [3.0, 0.0]), ("r", "item", "b", [2.0, 1.0]),
        ("r", "item", "c", [1.0, 2.0]), ("r", "item", "d", [1.0, 2.0]),
        ("s", "user", "u", [1.0, 1.0]), ("s", "item", "a", [1.0, 1.0]),
    ], "run_id string, side string, entity_key string, features array<float>")
    # u has rated its two best items (twice over for a); w is not in any run.
    seen = spark.createDataFrame(
        [("u", "a"), ("u", "a"), ("u", "b"), ("w", "c")], "user_key string, item_key string")
    got = sorted((r["run_id"], r["user_key"], r["item_key"], r["score"], r["position"])
                 for r in FX.recommend_unseen(vecs, seen, k=2, block_rows=1).collect())
    assert got == [
        ("r", "u", "c", 1.0, 1), ("r", "u", "d", 1.0, 2),
        ("r", "v", "c", 2.0, 1), ("r", "v", "d", 2.0, 2),
    ]


def test_all_pairs_of_large_runs_come_from_a_hash_join(spark):
    rows = [("r", side, f"k{k}", [float(k), 1.0]) for side in ("user", "item") for k in range(20)]
    saved = spark.createDataFrame(rows, "run_id string, side string, entity_key string, features array<float>")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as when the vectors are too many to broadcast
    try:
        for pairs, n in ((similarity.user_similarity(saved, 8), 190), (similarity.item_similarity(saved, 8), 400)):
            assert pairs.count() == n
            plan = pairs._jdf.queryExecution().executedPlan().toString()
            assert "ShuffledHashJoin [run_id" in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_pairs_above_a_minimum_are_cut_where_they_are_scored(spark):
    rows = [("r", side, f"k{k}", [float(k % 5) - 2, 1.0 - k % 3]) for side in ("user", "item") for k in range(20)]
    saved = spark.createDataFrame(rows, SCHEMA)
    found = similarity.similar_pairs_above(saved, 0.3, 8)
    assert "CoGroupsInArrow" in found._jdf.queryExecution().executedPlan().toString()
    want = similarity.factor_similarity(saved, 8).filter(F.col("cosine") >= 0.3)
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, want.collect()))


def test_blocks_of_a_fit_stay_few_until_they_are_large():
    """More blocks would send every vector to more places in each iteration."""
    assert [FX.als_blocks(n) for n in (0, 600_000, 4_000_000, 20_000_000)] == [8, 8, 8, 8]
    assert FX.als_blocks(50_000_000) == 20
    assert FX.als_blocks(10**9) == 200
