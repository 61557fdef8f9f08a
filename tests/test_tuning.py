"""Trial-log consolidation and winner selection on a fixed log."""

import datetime as dt
from pathlib import Path

from pyspark.sql import functions as F

from ratewise.operators import tuning

SCHEMA = ("trial_row bigint, run_id string, model string, trial int, rank int, max_iter int, "
          "reg_param double, rmse double, logged_at timestamp")
T0 = dt.datetime(2020, 1, 1)


def _log(spark, rows):
    return spark.createDataFrame(
        [(i, "r", m, t, k, 20, l, e, T0 + dt.timedelta(minutes=i)) for i, (m, t, k, l, e) in enumerate(rows)],
        SCHEMA)


def test_best_setting_skips_unusable_and_takes_earliest_tie(spark):
    log = _log(spark, [("raw", 0, 5, 0.1, float("nan")), ("raw", 1, 5, 1.0, 0.9), ("raw", 2, 5, 10.0, 3.0),
                       ("raw", 3, 15, 0.1, 0.9), ("raw", 4, 15, 1.0, None)])
    best = tuning.best_setting(tuning.tuning_log(log)).collect()
    assert [(r["model"], r["trial"], r["rmse"]) for r in best] == [("raw", 1, 0.9)]


def test_relogged_trials_keep_latest_and_report_restarts(spark):
    log = _log(spark, [("raw", 0, 5, 0.1, 1.0), ("raw", 1, 5, 1.0, 0.8), ("raw", 0, 5, 0.1, 0.7),
                       ("raw", 1, 5, 1.0, None), ("residual", 0, 5, 0.1, None)])
    latest = {(r["model"], r["trial"]): r["rmse"] for r in tuning.tuning_log(log).collect()}
    assert latest == {("raw", 0): 0.7, ("raw", 1): None, ("residual", 0): None}
    best = tuning.best_setting(tuning.tuning_log(log)).collect()
    assert [(r["model"], r["trial"]) for r in best] == [("raw", 0)]
    restarts = tuning.tuning_restarts(log).collect()
    assert len(restarts) == 1
    r = restarts[0]
    assert (r["relogged"], r["extra_rows"], r["changed_best"]) == (2, 2, True)
    assert abs(r["max_shift"] - 0.3) < 1e-12
    summary = {(r["model"], r["rank"], r["reg_param"]): (r["tried"], r["usable"], r["wins"])
               for r in tuning.tuning_summary(tuning.tuning_log(log), tuning.best_setting(tuning.tuning_log(log))).collect()}
    assert summary[("raw", 5, 0.1)] == (1, 1, 1)
    assert summary[("raw", 5, 1.0)] == (1, 0, 0)


def test_write_run_without_any_winner(spark, scratch):
    log = _log(spark, [("raw", 0, 5, 0.1, None), ("raw", 1, 5, 1.0, float("nan"))])
    out = tuning.write_run(log, scratch, "trials", "20200101T000000").collect()
    assert {(r["run_id"], r["table_name"]): r["rows"] for r in out} == {("r", "tuning_log"): 2, ("r", "best_setting"): 0}


def test_write_run_spreads_the_runs_over_tasks(spark, scratch):
    log = _log(spark, [("raw", 0, 5, 0.1, 1.0)]).drop("run_id").crossJoin(
        spark.range(40).select(F.concat(F.lit("r"), "id").alias("run_id")))
    assert tuning.write_run(log, scratch, "trials", "20200101T000000").count() == 80
    for table in ("tuning_log", "best_setting"):
        files = [f.name for f in Path(scratch).glob(f"trials-*/{table}/run_id=*/*.parquet")]
        assert len(files) == 40
        assert len({name.split("-")[1] for name in files}) > 1


def test_write_run_reads_back(spark, scratch):
    log = _log(spark, [("raw", 0, 5, 0.1, 1.0), ("raw", 1, 5, 1.0, 0.8), ("residual", 0, 5, 0.1, None)])
    out = tuning.write_run(log, scratch, "trials", "20200101T000000")
    rows = {(r["run_id"], r["table_name"]): r["rows"] for r in out.collect()}
    assert rows == {("r", "tuning_log"): 3, ("r", "best_setting"): 1}
    back = tuning.read_run(spark, scratch, "trials", "20200101T000000", "best_setting").collect()
    assert [(r["model"], r["trial"]) for r in back] == [("raw", 1)]
