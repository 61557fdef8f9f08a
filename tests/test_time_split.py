import math
import random
import threading

import pytest

from ratewise.operators.metrics import ranking_quality
from ratewise.plans.experiment import Config, Experiment, Grid, temporal_leakage


def test_ranking_quality_of_ties_missing_predictions_and_repeated_pairs(spark):
    nan = float("nan")
    rows = [  # score_id, item, rating, prediction
        (1, "a", 5.0, 1.0), (2, "b", 3.0, 4.0), (3, "c", 4.0, 4.0), (4, "d", 1.0, nan), (5, "e", 2.0, None),
        (6, "a", 5.0, 9.0), (7, "f", nan, 9.9)]
    table = [(i, "r", "m", "test", "u", *row) for i, *row in rows]
    table += [(8, "r", "m", "test", "worthless", "a", 0.0, 1.0), (9, "r", "m", "dev", "v", "a", 5.0, 1.0)]
    scored = spark.createDataFrame(table, "score_id long, run_id string, model string, split string, user_key string, "
                                          "item_key string, rating double, prediction double")
    # Predicted order a c b, then e d (no prediction, larger key first); best order a c b e d.
    def gain(ratings):
        return sum(r / math.log2(p + 2) for p, r in enumerate(ratings))

    assert [tuple(r) for r in ranking_quality(scored, 5).collect()] == [("r", "m", pytest.approx(1.0), 1)]
    row = ranking_quality(scored.replace(9.0, 0.5, "prediction"), 3).first()
    assert row["ndcg"] == pytest.approx(gain([4, 3, 5]) / gain([5, 4, 3]))


def test_leakage_compares_two_whole_experiments(spark):
    rng = random.Random(8)
    names = ["train"] * 7 + ["dev", "test", "test"]
    rows = [(f"u{u}", f"i{i}", float(rng.randint(1, 5)), rng.choice(names), rng.choice(names)) for u in range(15) for i in range(12)]
    timed = spark.createDataFrame(rows, "user_key string, item_key string, rating double, key_split string, time_split string")
    config = Config(grid=Grid((2,), (2,), (0.1,)))
    got = {(r["model"], r["metric"]): r for r in temporal_leakage(timed, config).collect()}
    assert len(got) == 8
    for side in ("key", "time"):
        alone = Experiment(timed.withColumnRenamed(f"{side}_split", "split"), config).baseline_scores().collect()
        for r in alone:
            row = got[r["model"], r["metric"]]
            assert (row[f"{side}_value"], row[f"{side}_n"]) == (pytest.approx(r["value"]), r["n"])
            assert row["leakage"] == row["time_value"] - row["key_value"]


def test_both_experiments_are_tuned_at_the_same_time(spark, monkeypatch):
    both = threading.Barrier(2, timeout=120)
    tune = Experiment.grid_search

    def tune_together(experiment):
        both.wait()
        return tune(experiment)

    monkeypatch.setattr(Experiment, "grid_search", tune_together)
    names = ["train"] * 7 + ["dev", "test", "test"]
    rows = [(f"u{u}", f"i{i}", float((u * i) % 5 + 1), names[(u + i) % 10], names[(u + 3 * i) % 10])
            for u in range(10) for i in range(10)]
    timed = spark.createDataFrame(rows, "user_key string, item_key string, rating double, key_split string, time_split string")
    assert temporal_leakage(timed, Config(grid=Grid((2,), (1,), (0.1,)))).count() == 8
