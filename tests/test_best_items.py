import math
import random
from ratewise.operators.encoding import positions
from ratewise.plans.experiment import Config, Experiment, Grid

SCHEMA = "run_id string, key string, features array<double>, norm double"


def vectors(spark, rows):
    return spark.createDataFrame([(run, key, v, math.hypot(*v)) for run, key, v in rows], SCHEMA)


def test_positions_of_a_key_that_spreads_over_partitions(spark):
    rng = random.Random(1)
    rows = [("hot", rng.choice([None, *range(50)]), f"{k:04}") for k in range(2_000)] + [("cold", None, "a"), ("one", 3, "b")]
    rng.shuffle(rows)
    got = positions(spark.createDataFrame(rows, "key string, at int, tie string"), "key", ["at", "tie"], 16).collect()
    want = {}
    for key in ("hot", "cold", "one"):
        mine = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0, r[2]))
        want |= {(key, tie): (k, len(mine)) for k, (_, _, tie) in enumerate(mine)}
    assert {(r["key"], r["tie"]): (r["position"], r["size"]) for r in got} == want
