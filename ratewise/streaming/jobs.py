"""Streaming jobs over a folder of rating tables, run to completion.

Each job streams its table, keeps checkpoint and output in ``state_dir`` and returns its
result table. Calling it again with the same folder resumes it with what has landed since.
Without one, it starts anew in a fresh folder under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans.upsert import RatingsTable
from ratewise.session import scratch_path
from ratewise.streaming import feed
from ratewise.streaming.runtime import stream_table


FILES_PER_BATCH = 64  # bounds a micro-batch when a long backlog has landed


def _folders(spark, name, state_dir):
    base = state_dir.rstrip("/") if state_dir else scratch_path(spark, name)
    return f"{base}/checkpoint", f"{base}/out"


def stream_invalid_lines_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_invalid_lines", state_dir)
    feed.quarantine_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return feed.read_quarantine(spark, out)


def review_ingest_stream_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "review_ingest_stream", state_dir)
    feed.ingest_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return RatingsTable(spark, out).read()


def stream_dedupe_lines_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_dedupe_lines", state_dir)
    feed.earliest_copy_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return feed.read_earliest_copies(spark, out)


def stream_daily_ratings_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_daily_ratings", state_dir)
    feed.daily_ratings_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return feed.read_daily_ratings(spark, out)


def stream_item_support_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_item_support", state_dir)
    feed.item_support_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return feed.read_item_support(spark, out)


def stream_user_bias_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_user_bias", state_dir)
    feed.user_bias_stream(stream_table(spark, tables_dir, "review_lines", FILES_PER_BATCH), ck, out)
    return feed.read_user_bias(spark, out)


def stream_scored_rmse_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_scored_rmse", state_dir)
    feed.scored_sums_stream(stream_table(spark, tables_dir, "scored_pairs", FILES_PER_BATCH), ck, out)
    return feed.read_scored_rmse(spark, out)


def stream_tuning_best_job(spark: SparkSession, tables_dir: str, state_dir: str = None) -> DataFrame:
    ck, out = _folders(spark, "stream_tuning_best", state_dir)
    feed.tuning_best_stream(stream_table(spark, tables_dir, "tuning_trials", FILES_PER_BATCH), ck, out)
    return feed.read_tuning_best(spark, out)
