import math
import random
import re

import pytest

from ratewise.operators import similarity as S

SCHEMA = "factor_id long, run_id string, side string, entity_key string, features array<float>"


@pytest.fixture(scope="module")
def factors(spark):
    rng = random.Random(8)
    rows = [(run, side, f"{side}{k}", [float(rng.randint(-4, 4)) for _ in range(3)])
            for run, n in (("a", 40), ("b", 3), ("c", 1)) for side in ("user", "item") for k in range(n)]
    rows += [("a", "user", "zero", [0.0] * 3), ("a", "item", "zero", [0.0] * 3), ("a", "user", "é", [1.0, 2.0, 3.0])]
    return spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], SCHEMA)


def expected(factors, side):
    rows = [(r["run_id"], r["entity_key"], r["features"]) for r in factors.collect() if r["side"] == side]
    out = {}
    for run, a, v in rows:
        for other, b, w in rows:
            if run == other and (side == "item" or a < b):
                size = math.hypot(*v) * math.hypot(*w)
                out[side, run, a, b] = pytest.approx(sum(x * y for x, y in zip(v, w)) / size, abs=1e-12) if size else None
    return out


@pytest.mark.parametrize("block_rows", [5, 512])
def test_written_pairs_equal_brute_force(factors, tmp_path, block_rows):
    rows = S.factor_similarity_job(factors, str(tmp_path), block_rows).collect()
    got = {tuple(r)[:4]: r["cosine"] for r in rows}
    assert len(rows) == len(got)
    assert got == expected(factors, "user") | expected(factors, "item")


def test_code_of_a_pair_is_short_enough_to_be_compiled(spark):
    saved = spark.createDataFrame(
        [(k, "r", side, f"k{k}", [float(k + i) for i in range(25)]) for side in ("user", "item") for k in range(3)], SCHEMA)
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")  # so that the plan shows its code before it runs
    try:
        for pairs in (S.user_similarity(saved), S.item_similarity(saved)):
            code = spark._jvm.PythonSQLUtils.explainString(pairs._jdf.queryExecution(), "codegen")
            joins = [part for part in code.split("== Subtree") if "HashJoin" in part.split("Generated code:")[0]]
            assert joins and all(int(re.search(r"maxMethodCodeSize:(\d+)", part)[1]) < 8000 for part in joins)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
