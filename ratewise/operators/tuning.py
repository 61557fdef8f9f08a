"""Trial logs of factorization tuning runs: consolidation, winners, summaries, restarts.

A stopped and restarted run logs early trials again. ``tuning_log`` keeps
each ``(run_id, model, trial)``'s latest row (ties to the larger
``trial_row``); ``best_setting`` picks each run and model's lowest usable
score, ties to the earliest trial. Both are keyed ``max_by``/``min_by``
aggregations, which combine map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TRIAL_KEY = ["run_id", "model", "trial"]
SETTING = ["rank", "max_iter", "reg_param"]
LOG_COLUMNS = TRIAL_KEY + SETTING + ["rmse", "logged_at"]


def usable_score(rmse: Column) -> Column:
    return rmse.isNotNull() & ~F.isnan(rmse)


def _pick(rows: DataFrame, keys, order: Column, cols, latest: bool = True) -> DataFrame:
    value = F.struct(*[F.col(c) for c in cols])
    agg = F.max_by(value, order) if latest else F.min_by(value, order)
    return rows.groupBy(*keys).agg(agg.alias("_v")).select(
        *keys, *[F.col(f"_v.{c}").alias(c) for c in cols]
    )


def tuning_log(trials: DataFrame) -> DataFrame:
    """One row per (run_id, model, trial): the latest logged, ties to the larger trial_row."""
    cols = SETTING + ["rmse", "logged_at"]
    return _pick(trials, TRIAL_KEY, F.struct("logged_at", "trial_row"), cols).select(*LOG_COLUMNS)


def earliest_log(trials: DataFrame) -> DataFrame:
    """One row per trial: the earliest logged, ties to the smaller trial_row."""
    cols = SETTING + ["rmse", "logged_at"]
    return _pick(
        trials, TRIAL_KEY, F.struct("logged_at", "trial_row"), cols, latest=False
    ).select(*LOG_COLUMNS)


def best_setting(log: DataFrame, keys=("run_id", "model")) -> DataFrame:
    """Per run and model: the trial with the lowest usable rmse, ties to the smallest trial."""
    ok = log.filter(usable_score(F.col("rmse")))
    cols = ["trial"] + SETTING + ["rmse"]
    return _pick(ok, list(keys), F.struct("rmse", "trial"), cols, latest=False)


def tuning_summary(log: DataFrame, best: DataFrame) -> DataFrame:
    """Per (model, setting): trials, usable trials, mean and min usable rmse, and wins."""
    ok = usable_score(F.col("rmse"))
    keys = ["model"] + SETTING
    tried = log.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("tried"),
        F.count(F.when(ok, 1)).alias("usable"),
        F.avg(F.when(ok, F.col("rmse"))).alias("mean_rmse"),
        F.min(F.when(ok, F.col("rmse"))).alias("min_rmse"),
    )
    wins = best.groupBy(*keys).agg(F.count(F.lit(1)).alias("wins"))
    return tried.join(wins, keys, "left").select(
        *keys, "tried", "usable", "mean_rmse", "min_rmse",
        F.coalesce(F.col("wins"), F.lit(0)).cast("bigint").alias("wins"),
    )


def tuning_restarts(trials: DataFrame) -> DataFrame:
    """Per (run, model) with a re-logged trial: how many, extra rows, score shift, winner change."""
    ok = usable_score(F.col("rmse"))
    per_trial = trials.groupBy(*TRIAL_KEY).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(ok, 1)).alias("_usable"),
        (F.max(F.when(ok, F.col("rmse"))) - F.min(F.when(ok, F.col("rmse")))).alias("_shift"),
    )
    per_model = per_trial.groupBy("run_id", "model").agg(
        F.count(F.when(F.col("_rows") >= 2, 1)).alias("relogged"),
        F.sum(F.col("_rows") - 1).alias("extra_rows"),
        F.max(F.when(F.col("_usable") >= 2, F.col("_shift"))).alias("_max_shift"),
    ).filter(F.col("relogged") > 0)
    first = best_setting(earliest_log(trials)).select(
        "run_id", "model", F.col("trial").alias("_first")
    )
    last = best_setting(tuning_log(trials)).select(
        "run_id", "model", F.col("trial").alias("_last")
    )
    joined = per_model.join(first, ["run_id", "model"], "left").join(
        last, ["run_id", "model"], "left"
    )
    changed = F.coalesce(F.col("_first") != F.col("_last"), F.lit(False))
    return joined.select(
        "run_id", "model", "relogged", F.col("extra_rows").cast("bigint"),
        F.coalesce(F.col("_max_shift"), F.lit(0.0)).alias("max_shift"),
        changed.alias("changed_best"),
    )


def write_run(trials: DataFrame, out_root: str, input_name: str, started_at: str) -> DataFrame:
    """Write each run's consolidated log and winners as tables partitioned by ``run_id``.

    Output goes to ``{out_root}/{input_name}-{started_at}/{tuning_log,best_setting}``.
    Writes use dynamic partition overwrite, so re-running a run replaces only
    its own partition. Returns ``run_id, table_name, rows`` read back from the
    written tables; a run without winners reports ``best_setting`` with 0 rows.
    """
    spark = trials.sparkSession
    base = f"{out_root.rstrip('/')}/{input_name}-{started_at}"
    log = tuning_log(trials)
    best = best_setting(log)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for name, table in (("tuning_log", log), ("best_setting", best)):
        # One task per run and table, so that a run is one file. The count is explicit, as
        # creating the files is the work: by their few bytes, all runs would go to a single task.
        (table.repartition(parts, "run_id").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("run_id").parquet(f"{base}/{name}"))
    written_log = spark.read.schema(log.schema).parquet(f"{base}/tuning_log")
    written_best = spark.read.schema(best.schema).parquet(f"{base}/best_setting")
    log_rows = written_log.groupBy("run_id").agg(F.count(F.lit(1)).alias("rows"))
    best_rows = written_best.groupBy("run_id").agg(F.count(F.lit(1)).alias("_b"))
    runs = log_rows.join(best_rows, "run_id", "left")
    out_log = runs.select("run_id", F.lit("tuning_log").alias("table_name"), "rows")
    out_best = runs.select(
        "run_id", F.lit("best_setting").alias("table_name"),
        F.coalesce(F.col("_b"), F.lit(0)).cast("bigint").alias("rows"),
    )
    return out_log.unionByName(out_best)


def read_run(spark, out_root: str, input_name: str, started_at: str, name: str) -> DataFrame:
    """Read back one written table (``tuning_log`` or ``best_setting``) of a run output."""
    return spark.read.parquet(f"{out_root.rstrip('/')}/{input_name}-{started_at}/{name}")
