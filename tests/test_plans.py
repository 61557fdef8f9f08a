"""Experiment plans: resumable tuning, the full report and plan shapes."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import baselines, ingest
from ratewise.plans import experiment as X
from ratewise.plans import jobs
from ratewise.plans.resume import grid_search_resume, read_trial_log
from ratewise.sources import tables as T

SMALL = X.Config(grid=X.Grid(ranks=(2, 3), max_iters=(5,), reg_params=(0.1, 10.0)))


@pytest.fixture(scope="module")
def exp(spark, data_dir):
    return X.Experiment(X.prepare_splits(T.review_lines(spark, f"{data_dir}/sf0.01"), SMALL), SMALL)


def _rounded(df):
    """Log rows with rmse rounded: Spark sums floats in no fixed order, so the last bits vary."""
    return sorted((*r[:5], round(r[5], 9)) for r in map(tuple, df.collect()))


def _stop_after(trials):
    """A callback that stops the run once so many trials are logged."""
    left = iter(range(trials - 1))

    def on_trial(row):
        if next(left, None) is None:
            raise InterruptedError
    return on_trial


def test_resume_after_stops_equals_one_run(spark, exp, tmp_path):
    full = _rounded(exp.log_frame(exp.grid_search()))
    log = str(tmp_path / "log")
    for trials, logged in ((3, 3), (2, 5)):
        with pytest.raises(InterruptedError):
            grid_search_resume(exp, log, on_trial=_stop_after(trials))
        assert read_trial_log(spark, log).count() == logged
    assert _rounded(grid_search_resume(exp, log)) == full
    before = spark.read.parquet(log).count()
    assert _rounded(grid_search_resume(exp, log)) == full
    assert spark.read.parquet(log).count() == before
    assert read_trial_log(spark, str(tmp_path / "none")).count() == 0


def test_report_has_nineteen_rows(spark, data_dir, tmp_path):
    lines = T.review_lines(spark, f"{data_dir}/sf0.01")
    report = X.compare_models(lines, SMALL, out_root=str(tmp_path))
    rows = {(r["model"], r["metric"]): r["value"] for r in report.collect()}
    assert len(rows) == 19
    assert rows[("all", "raw_lines")] == lines.count()
    assert spark.read.parquet(str(tmp_path / "tuning_log_raw")).count() == 4


def test_residual_at_heavy_regularisation_matches_strong_baseline(spark, exp):
    biases = exp.biases
    train, dev = exp.tuning_inputs("residual", biases)
    rmse = exp.run_trial("residual", train, dev, 2, 5, 1e6)
    from ratewise.operators.metrics import rmse as rmse_of
    strong = baselines.predict_baseline(exp.kept("dev"), biases).filter("model = 'strong'")
    assert rmse == pytest.approx(rmse_of(strong).first()["rmse"], abs=1e-4)


@pytest.fixture()
def small_jobs(exp, monkeypatch):
    """The jobs, run on the small experiment of this module."""
    monkeypatch.setattr(jobs, "_experiment", lambda spark, tables_dir: exp)
    return jobs


def _factors(rows, side):
    return {r["entity_key"]: np.array(r["features"], float) for r in rows if r["side"] == side}


def test_refit_takes_the_winners_and_scores_the_test_rows(spark, exp, small_jobs):
    refitted = small_jobs.refit_best_job(spark, "").collect()
    log = exp.grid_search()
    offsets = {(r["user_key"], r["item_key"]): r["offset"] for r in
               exp.biases.attach(exp.kept("test")).withColumn("offset", exp.biases.offset()).collect()}
    scores = {(r["model"], r["metric"]): r for r in small_jobs.als_test_scores_job(spark, "").collect()}
    test = exp.kept("test").collect()
    for model in ("raw", "residual"):
        rows = [r for r in refitted if r["model"] == model]
        best = min((t for t in log if t["model"] == model), key=lambda t: t["rmse"])
        assert {(r["rank"], r["max_iter"], r["reg_param"]) for r in rows} == {
            (best["rank"], best["max_iter"], best["reg_param"])}
        users, items = _factors(rows, "user"), _factors(rows, "item")
        errors = [r["rating"] - users[r["user_key"]] @ items[r["item_key"]]
                  - (offsets[r["user_key"], r["item_key"]] if model == "residual" else 0) for r in test]
        score = scores[f"{model}_als", "rmse"]
        assert score["n"] == len(test)
        assert score["value"] == pytest.approx(np.sqrt(np.mean(np.square(errors))), abs=1e-5)


def test_review_similarity_covers_all_pairs_of_the_refitted_raw_model(spark, small_jobs):
    rows = [r for r in small_jobs.refit_best_job(spark, "").collect() if r["model"] == "raw"]
    pairs = small_jobs.review_similarity_job(spark, "").collect()
    for side in ("user", "item"):
        vectors = _factors(rows, side)
        got = {(r["left_key"], r["right_key"]): r["cosine"] for r in pairs if r["side"] == side}
        n = len(vectors)
        assert len(got) == (n * (n - 1) // 2 if side == "user" else n * n)
        for (a, b), cosine in list(got.items())[:200]:
            u, v = vectors[a], vectors[b]
            assert cosine == pytest.approx(u @ v / np.linalg.norm(u) / np.linalg.norm(v), abs=1e-5)


def test_train_biases_leave_dev_ratings_out(spark, exp, small_jobs):
    got = small_jobs.residual_grid_train_biases_job(spark, "").collect()
    biases = baselines.Biases.fit(exp.splits.filter("split = 'train'"))
    expected = [r["rmse"] for r in exp.grid_search(models=("residual",), biases=biases)]
    leaky = [r["rmse"] for r in exp.grid_search(models=("residual",))]
    assert [r["trial"] for r in got] == [0, 1, 2, 3]
    assert [r["rmse"] for r in got] == pytest.approx(expected, abs=1e-6)
    assert [r["rmse"] for r in got] != pytest.approx(leaky, abs=1e-4)


def test_no_python_in_core_plans(spark, data_dir):
    lines = T.review_lines(spark, f"{data_dir}/sf0.01")
    plan = ingest.dedupe_ratings(lines)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    as_of = ingest.ratings_as_of(spark.read.parquet(f"{data_dir}/sf0.01/review_lines.parquet"),
                                 "2005-01-01 00:00:00")
    assert "PushedFilters: [IsNotNull(ingest_ts), LessThanOrEqual(ingest_ts" in \
        as_of._jdf.queryExecution().executedPlan().toString()
