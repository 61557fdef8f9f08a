"""Streaming jobs over the review feed, scored pairs and trial logs.

Each job is a function of a stream (a DataFrame from ``readStream``), a
checkpoint folder and an output folder, and has a matching reader that turns
the output into the job's current result table. Jobs survive stops: progress
and operator state live in the checkpoint, and sinks are idempotent per batch.

* ``quarantine_stream`` appends invalid lines to a Parquet quarantine (file
  sink, exactly once).
* ``ingest_stream`` upserts each micro-batch into a ratings table kept by
  ``RatingsTable`` and quarantines its invalid lines.
* ``earliest_copy_stream`` keeps, per distinct valid line text, its earliest copy.
* ``daily_ratings_stream`` counts distinct valid line texts per review day.
* ``item_support_stream`` counts each item's distinct raters.
* ``user_bias_stream`` keeps each pair's latest rating, from which user biases are computed.
* ``scored_sums_stream`` keeps per-group squared-error sums of scored pairs.
* ``tuning_best_stream`` keeps each trial's latest row, from which winners are picked.

Most jobs reduce a micro-batch to one row per key and add it to a change log; readers resolve
each key over the log. A late or repeated line then counts as it would in one batch, however
late it is, and nothing but progress has to stay in the streaming state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ingest, tuning
from ratewise.operators.baselines import global_mean, user_totals
from ratewise.plans.change_log import FOLD_AFTER, ChangeLog
from ratewise.plans.upsert import RatingsTable
from ratewise.streaming.runtime import run_available, run_into

# -- quarantine and ratings --------------------------------------------------

def quarantine_stream(lines: DataFrame, checkpoint: str, out: str) -> None:
    invalid = ingest.invalid_review_lines(lines)
    run_available(invalid.writeStream.format("parquet").outputMode("append"), checkpoint, out)


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select("line_id", "source_file", "value", "reason")


def ingest_stream(lines: DataFrame, checkpoint: str, table_path: str) -> None:
    """Upsert every micro-batch into the ratings table and quarantine its invalid lines."""
    spark = lines.sparkSession
    table = RatingsTable(spark, table_path)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id=f"stream-{batch_id}")

    run_available(lines.writeStream.foreachBatch(merge), checkpoint)
    table.fold(FOLD_AFTER)


# -- earliest copy of each line ------------------------------------------------

def _valid_with_hash(lines: DataFrame) -> DataFrame:
    return ingest.parsed_lines(lines).filter(F.col("reason").isNull()).withColumn(
        "h", F.unhex(F.sha2(F.col("value"), 256)))


_COPY = ["line_id", "source_file", "ingest_ts", "value"]


def _earliest(copies: DataFrame) -> DataFrame:
    first = F.min_by(F.struct(*_COPY), F.struct("ingest_ts", "line_id"))
    return copies.groupBy("h").agg(first.alias("_b")).select("h", "_b.*")


def _copies(spark: SparkSession, out: str) -> ChangeLog:
    return ChangeLog(
        spark, out, "h binary, line_id bigint, source_file string, ingest_ts timestamp, value string", _earliest)


def earliest_copy_stream(lines: DataFrame, checkpoint: str, out: str) -> None:
    """Keep each valid line text's earliest copy (ties to the smaller line_id)."""
    run_into(_copies(lines.sparkSession, out), lines, _valid_with_hash, checkpoint)


def read_earliest_copies(spark: SparkSession, out: str) -> DataFrame:
    """One row per distinct valid line text: its earliest copy."""
    return _copies(spark, out).read().drop("h")


# -- ratings per day and item ----------------------------------------------------

def _dated_texts(spark: SparkSession, out: str) -> ChangeLog:
    return ChangeLog(spark, out, "h binary, review_day date, rating double", lambda rows: rows.dropDuplicates(["h"]))


def daily_ratings_stream(lines: DataFrame, checkpoint: str, out: str) -> None:
    """Keep one dated rating per valid line text, known by its hash."""
    def dated(batch: DataFrame) -> DataFrame:
        return _valid_with_hash(batch).filter(F.col("review_time").isNotNull()).select(
            "h", F.to_date(F.timestamp_seconds("review_time")).alias("review_day"), "rating")

    run_into(_dated_texts(lines.sparkSession, out), lines, dated, checkpoint)


def read_daily_ratings(spark: SparkSession, out: str) -> DataFrame:
    """Ratings and their mean per review day; copies of a line count once, however late they came."""
    return _dated_texts(spark, out).read().groupBy("review_day").agg(
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("mean_rating"))


def _rated_pairs(spark: SparkSession, out: str) -> ChangeLog:
    return ChangeLog(spark, out, "user_key string, item_key string", lambda rows: rows.distinct())


def item_support_stream(lines: DataFrame, checkpoint: str, out: str) -> None:
    """Keep the distinct (user, item) pairs, from which each item's raters are counted."""
    run_into(_rated_pairs(lines.sparkSession, out), lines,
             lambda batch: ingest.parse_ratings(batch).select("user_key", "item_key"), checkpoint)


def read_item_support(spark: SparkSession, out: str, min_count: int = 25) -> DataFrame:
    """Distinct raters per item: a replaced rating keeps its pair, a repeat adds nothing."""
    counts = _rated_pairs(spark, out).read().groupBy("item_key").agg(F.count(F.lit(1)).alias("ratings"))
    return counts.select("item_key", "ratings", (F.col("ratings") >= min_count).alias("supported"))


# -- user biases ----------------------------------------------------------------

def _latest_ratings(spark: SparkSession, out: str) -> ChangeLog:
    return ChangeLog(spark, out, "user_key string, item_key string, rating double, line_id bigint, ingest_ts timestamp",
                     ingest.latest_per_pair)


def user_bias_stream(lines: DataFrame, checkpoint: str, out: str) -> None:
    """Keep each pair's latest rating."""
    run_into(_latest_ratings(lines.sparkSession, out), lines,
             lambda batch: ingest.parse_ratings(batch, keep=("ingest_ts",)), checkpoint)


def read_user_bias(spark: SparkSession, out: str) -> DataFrame:
    """Per user: ratings, mean and bias over current ratings; a replaced rating no longer counts."""
    rated = _latest_ratings(spark, out).read()
    mu, mean = global_mean(rated).scalar(), F.col("total") / F.col("n")
    return user_totals(rated).select(
        "user_key", "n", mean.alias("mean_rating"), (mean - mu).alias("user_bias"), mu.alias("mu"))


# -- scored pairs ---------------------------------------------------------------

def _sums(spark: SparkSession, out: str) -> ChangeLog:
    return ChangeLog(
        spark, out, "run_id string, model string, split string, sse double, n bigint",
        lambda rows: rows.groupBy("run_id", "model", "split").agg(F.sum("sse").alias("sse"), F.sum("n").alias("n")))


def scored_sums_stream(scored: DataFrame, checkpoint: str, out: str) -> None:
    """Keep the squared-error sum and count of every group."""
    def errors(batch: DataFrame) -> DataFrame:
        return batch.filter(F.col("prediction").isNotNull() & ~F.isnan("prediction")).select(
            "run_id", "model", "split", F.pow(F.col("rating") - F.col("prediction"), 2).alias("sse"),
            F.lit(1).cast("bigint").alias("n"))

    run_into(_sums(scored.sparkSession, out), scored, errors, checkpoint)


def read_scored_rmse(spark: SparkSession, out: str) -> DataFrame:
    return _sums(spark, out).read().select(
        "run_id", "model", "split", F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), "n")


# -- tuning winners ---------------------------------------------------------------

_TRIAL = ["rank", "max_iter", "reg_param", "rmse", "logged_at", "trial_row"]


def _trials(spark: SparkSession, out: str) -> ChangeLog:
    def latest(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*tuning.TRIAL_KEY).agg(
            F.max_by(F.struct(*_TRIAL), F.struct("logged_at", "trial_row")).alias("_r")).select(*tuning.TRIAL_KEY, "_r.*")

    return ChangeLog(spark, out, "run_id string, model string, trial int, rank int, max_iter int, reg_param double, "
                                 "rmse double, logged_at timestamp, trial_row bigint", latest)


def tuning_best_stream(trials: DataFrame, checkpoint: str, out: str) -> None:
    """Keep each trial's latest row."""
    run_into(_trials(trials.sparkSession, out), trials,
             lambda batch: batch.select(*tuning.TRIAL_KEY, *_TRIAL), checkpoint)


def read_tuning_best(spark: SparkSession, out: str) -> DataFrame:
    """Each run and model's current winner; a trial that was logged again counts as last logged."""
    return tuning.best_setting(tuning.tuning_log(_trials(spark, out).read()))
