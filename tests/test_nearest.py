import math
import random

from pyspark.sql import functions as F

from ratewise.operators import nearest as N

SCHEMA = "run_id string, key string, features array<double>, norm double"


def test_pruned_neighbours_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [("r", f"k{k:03}", [rng.gauss(0, 1) for _ in range(3)]) for k in range(400)]
    rows += [("r", f"same{k:02}", [0.5, 0.5, 1.0]) for k in range(30)]
    rows += [("r", "against", [-0.5, -0.5, -1.0]), ("two", "a", [1.0, 0.0]), ("two", "b", [-1.0, 0.0]), ("one", "a", [1.0, 2.0])]
    vecs = spark.createDataFrame([(run, key, v, math.hypot(*v)) for run, key, v in rows], SCHEMA)

    def cosine(a, b):
        return max(-1.0, min(1.0, sum(x * y for x, y in zip(a, b)) / (math.hypot(*a) * math.hypot(*b))))

    want = {}
    for run, key, v in rows:
        near = sorted((-round(cosine(v, w), 12), other) for r, other, w in rows if r == run and other != key)[:7]
        if near:
            want[run, key] = near
    got = {}
    for r in N.nearest(vecs, 7, 3, block_rows=50).orderBy("position").collect():
        got.setdefault((r["run_id"], r["left_key"]), []).append((-round(r["cosine"], 12), r["right_key"]))
    assert got == want


def test_most_pairs_are_skipped(spark):
    rng = random.Random(5)
    rows = [("r", f"k{k:04}", [rng.gauss(0, 1) for _ in range(3)]) for k in range(2_000)]
    vecs = N.grouped(spark.createDataFrame([(run, key, v, math.hypot(*v)) for run, key, v in rows], SCHEMA), 3).persist()
    found = N._closest(N._within(vecs, vecs, 3, 512), 5)
    sizes = vecs.groupBy("group").agg(F.count("*").alias("n"))
    compared = N.visits(vecs, found, 5, 3).join(sizes, "group").agg(F.sum("n")).first()[0]
    assert compared < 0.2 * len(rows) ** 2
    vecs.unpersist()


def test_a_run_of_one_block_keeps_only_the_nearest(spark):
    rng = random.Random(8)
    rows = [("r", f"k{k:03}", [rng.gauss(0, 1) for _ in range(3)]) for k in range(120)]
    vecs = spark.createDataFrame([(run, key, v, math.hypot(*v)) for run, key, v in rows], SCHEMA)
    near = N._within(vecs, vecs, 3, 500, 4, "run_id")
    assert near.count() == 120 * 4
    assert near.filter(F.col("left_key") == F.col("right_key")).isEmpty()
