"""Comparing predictors on the same held-out pairs: which one is really better, and what a blend gains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.functions.least_squares import sums, weights

MODELS = ("weak", "strong", "raw_als", "residual_als")
CONFIDENT = 1.96  # standard errors; a difference beyond them is chance in one case of twenty


def finite(value: Column) -> Column:
    return F.coalesce(~F.isnan(value) & (F.abs(value) != float("inf")), F.lit(False))


def predictor_significance(scored: DataFrame) -> DataFrame:
    """Per run and two of its models: the mean difference of their squared test errors, and the better model.

    Errors of one user's pairs depend on each other, so the standard error treats a user as one
    observation. ``mean_diff`` is the left model's error minus the right one's; ``better`` is null
    where the difference may be chance. A pair counts once per model, by its latest row.
    """
    pair = ["run_id", "user_key", "item_key"]
    latest = scored.filter(F.col("split") == "test").groupBy(*pair, "model").agg(
        F.max_by(F.struct("rating", "prediction"), "score_id").alias("_row"))
    errors = latest.filter(finite(F.col("_row.rating")) & finite(F.col("_row.prediction"))).groupBy(*pair).agg(
        F.collect_list(F.struct("model", F.pow(F.col("_row.rating") - F.col("_row.prediction"), 2).alias("error"))).alias("models"))
    # A pair's list holds one entry per model.
    both = errors.withColumn("a", F.explode("models")).withColumn("b", F.explode("models")).filter("a.model < b.model")
    compared = ["run_id", "left_model", "right_model"]
    by_user = both.groupBy("run_id", F.col("a.model").alias("left_model"), F.col("b.model").alias("right_model"), "user_key").agg(
        F.sum(F.col("a.error") - F.col("b.error")).alias("diff"), F.count(F.lit(1)).alias("pairs"))
    means = by_user.groupBy(*compared).agg(
        F.sum("pairs").alias("n"), F.count(F.lit(1)).alias("users"), (F.sum("diff") / F.sum("pairs")).alias("mean_diff"))
    spread = by_user.join(means, compared).groupBy(*compared, "n", "users", "mean_diff").agg(
        F.sum(F.pow(F.col("diff") - F.col("pairs") * F.col("mean_diff"), 2)).alias("squares"))
    error = F.sqrt(F.try_divide(F.col("users"), F.col("users") - 1) * F.col("squares")) / F.col("n")
    return spread.withColumn("std_error", error).select(
        *compared, "n", "users", "mean_diff", "std_error",
        F.when(F.abs("mean_diff") > CONFIDENT * F.col("std_error"),
               F.when(F.col("mean_diff") < 0, F.col("left_model")).otherwise(F.col("right_model"))).alias("better"))


def blend_predictors(scored: DataFrame, penalty: float = 0.1) -> DataFrame:
    """Per run: test RMSE of each model and of their blend, whose weights are fitted on dev pairs.

    Weights minimise the squared error plus ``penalty`` times their squares. Only pairs that all
    models predict count, each by its latest rows, so all RMSEs of a run cover the same pairs.
    """
    latest = [F.max_by("prediction", F.when(F.col("model") == m, F.col("score_id"))).alias(m) for m in MODELS]
    pairs = scored.groupBy("run_id", "split", "user_key", "item_key").agg(F.max_by("rating", "score_id").alias("rating"), *latest)
    for column in ("rating", *MODELS):
        pairs = pairs.filter(finite(F.col(column)))
    predictions = F.array(*MODELS)
    fitted = pairs.filter(F.col("split") == "dev").groupBy("run_id").agg(
        sums(predictions, F.col("rating"), len(MODELS)).alias("sums")).select(
        "run_id", weights(F.col("sums"), F.lit(penalty)).alias("weights"))
    blend = sum(F.col(m) * F.get("weights", F.lit(k)) for k, m in enumerate(MODELS))
    test = pairs.filter(F.col("split") == "test").join(fitted, "run_id").withColumn("blend", blend)
    errors = test.groupBy("run_id", "weights").agg(F.count(F.lit(1)).alias("n"), *[
        F.sqrt(F.avg(F.pow(F.col(m) - F.col("rating"), 2))).alias(m) for m in (*MODELS, "blend")])
    rows = F.array(*[F.struct(F.lit(m).alias("model"), F.get("weights", F.lit(k)).alias("weight"), F.col(m).alias("rmse"))
                     for k, m in enumerate((*MODELS, "blend"))])
    return errors.select("run_id", F.explode(rows).alias("row"), "n").select("run_id", "row.*", "n")
