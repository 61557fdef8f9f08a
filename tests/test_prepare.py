"""Filters, k-core, splits, cold start and baselines on hand-computed fixtures."""

import pytest
from pyspark.sql import functions as F

from ratewise.operators import baselines as B
from ratewise.operators import encoding, ingest, prepare
from ratewise.sources import tables as T

RATINGS = "user_key string, item_key string, rating double"
SPLITS = RATINGS + ", split string"


def _keys(df, cols=("user_key", "item_key")):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_support_filters_run_once_items_first(spark):
    pairs = [("a", "x"), ("a", "y"), ("b", "x"), ("b", "z"), ("c", "y"), ("c", "w"), ("d", "w"), ("d", "y")]
    r = spark.createDataFrame([(u, i, 3.0) for u, i in pairs], RATINGS)
    items = prepare.filter_item_support(r, 2)
    assert len(_keys(items)) == 7
    users = prepare.filter_user_support(items, 2)
    assert _keys(users) == sorted([("a", "x"), ("a", "y"), ("c", "y"), ("c", "w"), ("d", "w"), ("d", "y")])
    assert len(_keys(prepare.filter_user_support(items, 0))) == 7


def _brute_core(rows, item_min, user_min):
    rows = set(rows)
    while True:
        ic, uc = {}, {}
        for u, i in rows:
            ic[i] = ic.get(i, 0) + 1
            uc[u] = uc.get(u, 0) + 1
        kept = {(u, i) for u, i in rows if ic[i] >= item_min and uc[u] >= user_min}
        if kept == rows:
            return rows
        rows = kept


@pytest.mark.parametrize("item_min,user_min", [(3, 2), (5, 3), (25, 10)])
def test_k_core_matches_brute_force(spark, data_dir, item_min, user_min):
    lines = T.review_lines(spark, f"{data_dir}/sf0.01")
    r = ingest.dedupe_ratings(lines).cache()
    expected = _brute_core(_keys(r), item_min, user_min)
    got = prepare.k_core_prune(r, item_min, user_min)
    assert set(_keys(got)) == expected
    pruned = set(_keys(prepare.support_filters(r, item_min, user_min)))
    assert expected <= pruned


def _brute_round_counts(rows, item_min, user_min):
    states = [set(rows)]
    while True:
        rows = states[-1]
        ic, uc = {}, {}
        for u, i in rows:
            ic[i] = ic.get(i, 0) + 1
            uc[u] = uc.get(u, 0) + 1
        states.append({(u, i) for u, i in rows if ic[i] >= item_min and uc[u] >= user_min})
        if states[-1] == rows:
            break
    out = []
    for n, st in enumerate(states):
        removed = 0 if n == 0 else len(states[n - 1]) - len(st)
        out.append((n, len(st), len({u for u, _ in st}), len({i for _, i in st}), removed))
    return out


@pytest.mark.parametrize("item_min,user_min", [(3, 2), (25, 10)])
def test_k_core_counts_match_brute_force(spark, data_dir, item_min, user_min):
    r = ingest.dedupe_ratings(T.review_lines(spark, f"{data_dir}/sf0.01")).cache()
    expected = _brute_round_counts(_keys(r), item_min, user_min)
    got = prepare.k_core_counts(r, item_min, user_min).orderBy("round").collect()
    assert [tuple(row) for row in got] == expected
    assert got[-1]["removed"] == 0


def test_k_core_counts_of_a_core_and_of_nothing(spark):
    r = spark.createDataFrame([("a", "x", 1.0), ("a", "y", 2.0), ("b", "x", 3.0), ("b", "y", 4.0)], RATINGS)
    assert [tuple(row) for row in prepare.k_core_counts(r, 2, 2).collect()] == [
        (0, 4, 2, 2, 0), (1, 4, 2, 2, 0)]
    assert [tuple(row) for row in prepare.k_core_counts(r, 3, 1).collect()] == [
        (0, 4, 2, 2, 0), (1, 0, 0, 0, 4), (2, 0, 0, 0, 0)]


def test_split_is_disjoint_complete_and_layout_free(spark, data_dir):
    r = ingest.dedupe_ratings(T.review_lines(spark, f"{data_dir}/sf0.01"))
    s1 = prepare.split_ratings(r)
    s2 = prepare.split_ratings(r.repartition(3, "rating").sortWithinPartitions("item_key"))
    a = _keys(s1, ("user_key", "item_key", "split"))
    assert a == _keys(s2, ("user_key", "item_key", "split"))
    assert len(a) == r.count() == len({(u, i) for u, i, _ in a})
    shares = {row["split"]: row["n"] for row in s1.groupBy("split").agg(F.count("*").alias("n")).collect()}
    total = sum(shares.values())
    assert abs(shares["train"] / total - 0.7) < 0.05
    assert abs(shares["test"] / total - 0.2) < 0.05


F3 = [("a", "x", 5.0, "train"), ("b", "x", 4.0, "train"), ("c", "y", 1.0, "train"),
      ("a", "y", 3.0, "dev"), ("b", "z", 2.0, "dev"),
      ("a", "z", 4.0, "test"), ("b", "y", 2.0, "test"), ("c", "x", 2.0, "test"),
      ("c", "z", 2.0, "test"), ("d", "x", 5.0, "test"), ("a", "w", 1.0, "test")]


def test_biases_cold_start_and_metrics(spark):
    s = spark.createDataFrame(F3, SPLITS)
    history = prepare.train_dev(s)
    assert B.global_mean(history).first()["mu"] == pytest.approx(3.0)
    ub = {r["user_key"]: r["user_bias"] for r in B.user_bias(history).collect()}
    assert ub == pytest.approx({"a": 1.0, "b": 0.0, "c": -2.0})
    ib = {r["item_key"]: r["item_bias"] for r in B.item_bias(history).collect()}
    assert ib == pytest.approx({"x": 1.0, "y": -0.5, "z": -1.0})
    kept = prepare.drop_cold_start(s)
    assert _keys(kept.filter("split = 'dev'")) == [("a", "y")]
    test = kept.filter("split = 'test'")
    assert _keys(test) == sorted([("a", "z"), ("b", "y"), ("c", "x"), ("c", "z")])
    preds = B.predict_baseline(test, B.Biases.fit(history))
    strong = {(r["user_key"], r["item_key"]): r["prediction"] for r in preds.filter("model = 'strong'").collect()}
    assert strong == pytest.approx({("a", "z"): 3.0, ("b", "y"): 2.5, ("c", "x"): 2.0, ("c", "z"): 0.0})
    from ratewise.operators.metrics import metric_rows, top_k_ratings
    top = top_k_ratings(test, 1)
    assert _keys(top) == sorted([("a", "z"), ("b", "y"), ("c", "z")])
    scores = {(r["model"], r["metric"]): r["value"] for r in metric_rows(preds, top).collect()}
    assert scores[("weak", "rmse")] == pytest.approx(1.0)
    assert scores[("strong", "rmse")] == pytest.approx(1.145644, abs=1e-6)
    assert scores[("weak", "top_k_rmse")] == pytest.approx(1.0)
    assert scores[("strong", "top_k_rmse")] == pytest.approx(1.322876, abs=1e-6)
    # With nothing held out, the report still has its four lines, each over no rows.
    empty = metric_rows(preds.limit(0), top.limit(0), models=("weak", "strong")).collect()
    assert sorted((r["model"], r["metric"], r["value"], r["n"]) for r in empty) == [
        ("strong", "rmse", None, 0), ("strong", "top_k_rmse", None, 0),
        ("weak", "rmse", None, 0), ("weak", "top_k_rmse", None, 0),
    ]
    counts = {r["split"]: r for r in prepare.cold_start_counts(s).collect()}
    assert (counts["dev"]["held_out"], counts["dev"]["kept"]) == (2, 1)
    assert (counts["test"]["held_out"], counts["test"]["kept"], counts["test"]["no_user"]) == (6, 4, 1)


def test_residualize_round_trips(spark):
    s = spark.createDataFrame(F3, SPLITS)
    history = prepare.train_dev(s)
    biases = B.Biases.fit(history)
    back = biases.attach(B.residualize(history, biases)).select(
        (F.col("residual") + biases.offset() - F.col("rating")).alias("gap"))
    assert max(abs(r["gap"]) for r in back.collect()) < 1e-12


def test_dense_ids_follow_key_order(spark, data_dir):
    r = ingest.dedupe_ratings(T.review_lines(spark, f"{data_dir}/sf0.01"))
    d = encoding.key_dictionary(r)
    for entity, col in (("user", "user_key"), ("item", "item_key")):
        got = [(row["key"], row["id"]) for row in d.filter(F.col("entity") == entity).orderBy("id").collect()]
        keys = sorted({row[col] for row in r.select(col).collect()}, key=lambda k: k.encode("utf-8"))
        assert got == [(k, i) for i, k in enumerate(keys)]
    s = prepare.split_ratings(r)
    enc = encoding.encode_ratings(s, d)
    dec = encoding.decode_ids(enc.select("user_id", "item_id", "rating", "split"), d)
    assert _keys(dec, ("user_key", "item_key", "rating", "split")) == _keys(s, ("user_key", "item_key", "rating", "split"))
