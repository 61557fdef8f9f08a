import math
import random

import numpy as np
from ratewise.operators.model_comparison import MODELS, blend_predictors

SCORED = "score_id long, run_id string, split string, user_key string, item_key string, model string, rating double, prediction double"


def test_blend_equals_the_normal_equations(spark):
    rng = random.Random(2)
    rows, pairs = [], {"dev": [], "test": []}
    for k in range(300):
        split, rating = rng.choice(["dev", "dev", "test"]), float(rng.randint(1, 5))
        said = [rating + rng.gauss(0, 1 + m / 2) for m in range(4)]
        pairs[split].append((rating, said))
        for m, name in enumerate(MODELS):
            rows.append((8 * k + m, "r", split, f"u{k % 20}", f"i{k}", name, 9.0, 9.0))  # replaced by the next row
            rows.append((8 * k + m + 4, "r", split, f"u{k % 20}", f"i{k}", name, rating, said[m]))
    rows += [(9_000, "r", "test", "u1", "x", "weak", 3.0, 3.0), (9_001, "only dev", "dev", "u1", "x", "weak", 3.0, 3.0)]
    rows += [(9_100 + m, "r", "dev", "u2", "y", name, 3.0, math.nan) for m, name in enumerate(MODELS)]
    x, y = np.array([p for _, p in pairs["dev"]]), np.array([r for r, _ in pairs["dev"]])
    weights = np.linalg.solve(x.T @ x + 0.1 * np.eye(4), x.T @ y)
    x, y = np.array([p for _, p in pairs["test"]]), np.array([r for r, _ in pairs["test"]])
    want = {name: (weights[m], np.sqrt(np.mean((x[:, m] - y) ** 2))) for m, name in enumerate(MODELS)}
    want["blend"] = (None, np.sqrt(np.mean((x @ weights - y) ** 2)))
    got = blend_predictors(spark.createDataFrame(rows, SCORED)).collect()
    assert {(r["run_id"], r["n"]) for r in got} == {("r", len(y))} and len(got) == 5
    for r in got:
        weight, rmse = want[r["model"]]
        assert abs(r["rmse"] - rmse) < 1e-9
        assert r["weight"] is None if weight is None else abs(r["weight"] - weight) < 1e-9
