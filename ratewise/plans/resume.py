"""Resumable grid search: a trial log that survives stops.

The trial log is a Parquet table appended to as soon as each trial
finishes. A resumed run reads it first, keeps every logged trial's score
(the latest logged one when a trial was logged twice) and fits only the
missing trials, so stopping and resuming any number of times ends with the
same log as one uninterrupted run.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.plans.experiment import LOG_SCHEMA, Experiment

STORED_SCHEMA = LOG_SCHEMA + ", logged_at timestamp"


def read_trial_log(spark, log_path: str) -> DataFrame:
    """The stored log consolidated to one row per (model, trial): the latest logged."""
    try:
        stored = spark.read.schema(STORED_SCHEMA).parquet(log_path)
        stored.limit(1).count()
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        stored = spark.createDataFrame([], STORED_SCHEMA)
    value = F.struct("rank", "max_iter", "reg_param", "rmse")
    latest = stored.groupBy("model", "trial").agg(F.max_by(value, "logged_at").alias("_v"))
    return latest.select("model", "trial", "_v.rank", "_v.max_iter", "_v.reg_param", "_v.rmse")


def grid_search_resume(exp: Experiment, log_path: str, models=("raw", "residual"),
                       on_trial=None) -> DataFrame:
    """Fit the trials missing from the log at ``log_path``; return the consolidated log.

    ``on_trial`` is called with each new row after it is logged.
    """
    spark = exp.splits.sparkSession
    done = {(r["model"], r["trial"]): r["rmse"]
            for r in read_trial_log(spark, log_path).collect()}

    def append(row):
        stamped = (row["model"], row["trial"], row["rank"], row["max_iter"], row["reg_param"],
                   row["rmse"], datetime.now(timezone.utc))
        spark.createDataFrame([stamped], STORED_SCHEMA).write.mode("append").parquet(log_path)
        if on_trial is not None:
            on_trial(row)

    exp.grid_search(models=models, done=done, on_trial=append)
    return read_trial_log(spark, log_path).select(
        "model", F.col("trial").cast("int"), F.col("rank").cast("int"),
        F.col("max_iter").cast("int"), "reg_param", "rmse")
