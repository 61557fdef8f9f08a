import math
import random

import pytest
from ratewise.plans.experiment import Config, Experiment, Grid


def cosine(a, b):
    lengths = math.hypot(*a) * math.hypot(*b)
    return sum(x * y for x, y in zip(a, b)) / lengths if lengths else 0.0


def brute_force(pair, history, vectors, by):
    """The weighted mean residual, over every pair of neighbours."""
    own, shared = (0, 1) if by == "user" else (1, 0)
    rows = [row for row in history if row[shared] == pair[shared]]
    weights = [1 + cosine(vectors.get((by, pair[own]), []), vectors.get((by, row[own]), [])) for row in rows]
    total = sum(weights)
    return sum(w * row[2] for w, row in zip(weights, rows)) / total if total > 1e-9 else 0.0


def test_equal_weights_score_as_the_strong_baseline_on_users(spark):
    """An item's residuals have a mean of zero, so users all alike correct nothing."""
    rng = random.Random(2)
    rows = [(f"u{u}", f"i{i}", float(rng.randint(1, 5)), rng.choice(["train", "train", "train", "dev", "test"]))
            for u in range(20) for i in range(10)]
    splits = spark.createDataFrame(rows, "user_key string, item_key string, rating double, split string")
    exp = Experiment(splits, Config(grid=Grid((2,), (2,), (0.1,))))
    factors = spark.createDataFrame([("user", f"u{u}", [1.0]) for u in range(20)], "side string, entity_key string, features array<double>")
    scores = {(r["model"], r["metric"]): (r["value"], r["n"]) for r in exp.neighbour_scores(factors).collect()}
    strong = {r["metric"]: (r["value"], r["n"]) for r in exp.baseline_scores().collect() if r["model"] == "strong"}
    assert len(scores) == 4
    for metric, (value, n) in strong.items():
        assert scores["user_neighbours", metric] == (pytest.approx(value), n)
