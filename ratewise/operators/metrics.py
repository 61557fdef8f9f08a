"""Error metrics: RMSE, per-user top-k rows and top-k RMSE, and per-run score reports.

A prediction is usable when it is neither null nor NaN. RMSE groups combine
map-side (sum of squared errors and counts), so a hot group costs one partial
row per task. Top-k picks use ``row_number`` with a limit, which Spark turns
into a partial per-task group limit before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def usable(prediction: Column) -> Column:
    return prediction.isNotNull() & ~F.isnan(prediction)


def _sq_err() -> Column:
    return F.pow(F.col("rating") - F.col("prediction"), 2)


def rmse(scored: DataFrame, by=()) -> DataFrame:
    """``rmse`` and ``n`` over usable predictions, per group of ``by`` columns."""
    ok = scored.filter(usable(F.col("prediction")))
    return ok.groupBy(*by).agg(
        F.sqrt(F.avg(_sq_err())).alias("rmse"), F.count(F.lit(1)).alias("n")
    )


def top_k_ratings(rows: DataFrame, k: int = 5, by=()) -> DataFrame:
    """Each user's ``k`` highest ratings, ties to the larger ``item_key``, with ``position``."""
    order = Window.partitionBy(*by, "user_key").orderBy(
        F.col("rating").desc(), F.col("item_key").desc()
    )
    ranked = rows.withColumn("position", F.row_number().over(order))
    return ranked.filter(F.col("position") <= k).select(
        *by, "user_key", "item_key", "rating", F.col("position").cast("int")
    )


def top_k_pairs(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per run, the top set: each user's ``k`` best-rated distinct test pairs (any model)."""
    pairs = (
        scored.filter(F.col("split") == "test")
        .groupBy("run_id", "user_key", "item_key")
        .agg(F.max("rating").alias("rating"))
    )
    return top_k_ratings(pairs, k, by=("run_id",)).select("run_id", "user_key", "item_key")


def top_k_rmse(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per (run, model): RMSE over test rows whose pair is in the run's top set."""
    top = top_k_pairs(scored, k)
    rows = scored.filter(F.col("split") == "test").join(
        top, ["run_id", "user_key", "item_key"], "left_semi"
    )
    return rmse(rows, by=("run_id", "model"))


def ranking_quality(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per (run, model): how well predictions rank each user's test items, as the mean ndcg over users.

    A user's gain sums ``rating / log2(position + 1)`` over the ``k`` items predicted highest;
    ``ndcg`` is its share of the gain of the best order. Each item counts once, by its latest row.
    Unusable predictions rank last, ties go to the larger item key. Users whose best gain is not
    positive are left out.
    """
    user = ["run_id", "model", "user_key"]
    finite = usable(F.col("rating")) & (F.abs("rating") != float("inf"))
    latest = scored.filter((F.col("split") == "test") & finite).groupBy(*user, "item_key").agg(
        F.max_by(F.struct("rating", "prediction"), "score_id").alias("_row")).select(
        *user, "item_key", "_row.rating", F.when(usable(F.col("_row.prediction")), F.col("_row.prediction")).alias("prediction"))

    def gain(by: str) -> DataFrame:
        order = Window.partitionBy(*user).orderBy(F.col(by).desc_nulls_last(), F.col("item_key").desc())
        top = latest.withColumn("position", F.row_number().over(order)).filter(F.col("position") <= k)
        return top.groupBy(*user).agg(F.sum(F.col("rating") / F.log2(F.col("position") + 1)).alias(f"by_{by}"))

    gains = gain("prediction").join(gain("rating"), user).filter(F.col("by_rating") > 0)
    return gains.groupBy("run_id", "model").agg(
        F.avg(F.col("by_prediction") / F.col("by_rating")).alias("ndcg"), F.count(F.lit(1)).alias("users"))


def scored_rmse(scored: DataFrame) -> DataFrame:
    """Per (run, model, split): RMSE of every stored row with a usable prediction."""
    return rmse(scored, by=("run_id", "model", "split"))


def score_report(scored: DataFrame, k: int = 5) -> DataFrame:
    """Per (run, model): dev, test and top-k test RMSE, usable test rows and rank.

    Dev and test scores come from one conditional aggregation pass. ``rank``
    orders a run's models by test RMSE, ties to the smaller model name, nulls last.
    """
    ok = usable(F.col("prediction"))
    err = F.when(ok, _sq_err())

    def split_agg(split):
        in_split = F.col("split") == split
        return (
            F.sqrt(F.avg(F.when(in_split, err))).alias(f"{split}_rmse"),
            F.count(F.when(in_split & ok, 1)).alias(f"{split}_n"),
        )

    dev_rmse, _ = split_agg("dev")
    test_rmse, test_n = split_agg("test")
    base = scored.groupBy("run_id", "model").agg(dev_rmse, test_rmse, test_n)
    top = top_k_rmse(scored, k).select("run_id", "model", F.col("rmse").alias("top_k_rmse"))
    report = base.join(top, ["run_id", "model"], "left")
    order = Window.partitionBy("run_id").orderBy(
        F.col("test_rmse").asc_nulls_last(), F.col("model").asc()
    )
    return report.select(
        "run_id", "model", "dev_rmse", "test_rmse", "top_k_rmse", "test_n",
        F.row_number().over(order).cast("int").alias("rank"),
    )


def metric_rows(scored: DataFrame, top: DataFrame, models=None) -> DataFrame:
    """``model, metric, value, n``: 'rmse' over all rows and 'top_k_rmse' over ``top`` pairs.

    With ``models`` named, every (model, metric) pair gets a row even when no
    scored row reaches it: ``n`` is then 0 and ``value`` null, so an empty
    held-out set reads as empty rather than as a missing report line.
    """
    overall = rmse(scored, by=("model",)).withColumn("metric", F.lit("rmse"))
    on_top = scored.join(top.select("user_key", "item_key"), ["user_key", "item_key"], "left_semi")
    top_rows = rmse(on_top, by=("model",)).withColumn("metric", F.lit("top_k_rmse"))
    out = overall.unionByName(top_rows)
    if models is not None:
        grid = scored.sparkSession.createDataFrame(
            [(m, metric) for m in models for metric in ("rmse", "top_k_rmse")],
            "model string, metric string",
        )
        out = grid.join(out, ["model", "metric"], "left").withColumn(
            "n", F.coalesce(F.col("n"), F.lit(0).cast("bigint"))
        )
    return out.select("model", "metric", F.col("rmse").alias("value"), "n")
