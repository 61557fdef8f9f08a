"""Dataset counts, exact and estimated, quarantine summaries and item review-time ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dataset_counts(lines: DataFrame, pruned: DataFrame) -> DataFrame:
    """One row: raw line count; ratings, distinct users and items of the pruned set."""
    raw = lines.agg(F.count(F.lit(1))).scalar()
    return pruned.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count_distinct("user_key").alias("users"),
        F.count_distinct("item_key").alias("items"),
    ).select(raw.alias("raw_lines"), "ratings", "users", "items")


def approx_dataset_counts(
    lines: DataFrame, deduped: DataFrame, pruned: DataFrame, rsd: float = 0.01
) -> DataFrame:
    """Exact line and rating counts; HyperLogLog++ estimates of distinct users and items.

    ``rsd`` is the relative standard deviation of each estimate; 1% keeps them
    well inside 5% of the exact count.
    """
    raw = lines.agg(F.count(F.lit(1))).scalar()
    kept = pruned.agg(
        F.approx_count_distinct("user_key", rsd).alias("users_kept"),
        F.approx_count_distinct("item_key", rsd).alias("items_kept"),
    )
    users_kept = kept.select("users_kept").scalar()
    items_kept = kept.select("items_kept").scalar()
    return deduped.agg(
        F.count(F.lit(1)).alias("ratings"),
        F.approx_count_distinct("user_key", rsd).alias("users_all"),
        F.approx_count_distinct("item_key", rsd).alias("items_all"),
    ).select(
        raw.alias("raw_lines"), "ratings", "users_all", "items_all",
        users_kept.cast("bigint").alias("users_kept"),
        items_kept.cast("bigint").alias("items_kept"),
    )


def invalid_line_summary(lines: DataFrame, invalid: DataFrame) -> DataFrame:
    """Per (source_file, reason) of the quarantine: its lines, next to the file's total lines."""
    per_reason = invalid.groupBy("source_file", "reason").agg(
        F.count(F.lit(1)).alias("invalid")
    )
    per_file = lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("file_lines"))
    return per_reason.join(per_file, "source_file").select(
        "source_file", "reason", "invalid", "file_lines"
    )


# Days since 1970-01-01 of the first and last dates Spark can represent
# (0001-01-01 and 9999-12-31); review times outside them get no date.
_FIRST_DAY = -719162
_LAST_DAY = 2932896


def _day(seconds: F.Column) -> F.Column:
    days = F.floor(seconds / 86400)
    return F.when(days.between(_FIRST_DAY, _LAST_DAY),
                  F.date_from_unix_date(days.cast("int")))


def review_time_range(ratings: DataFrame) -> DataFrame:
    """Per item: when its kept ratings were written, from ``review_time`` (Unix seconds).

    ``item_key, ratings, dated, first_review_time, last_review_time, first_day,
    last_day, span_days``: ``ratings`` counts the item's rows, ``dated`` those
    with a review time; days are UTC calendar days. An item whose reviews all
    lie far in the past is stale, and a hash split spreads its old ratings into
    every split. The per-item min, max and counts combine map-side, so a hot item
    costs one partial row per task.
    """
    per_item = ratings.groupBy("item_key").agg(
        F.count(F.lit(1)).alias("ratings"),
        F.count("review_time").alias("dated"),
        F.min("review_time").alias("first_review_time"),
        F.max("review_time").alias("last_review_time"),
    )
    first_day = _day(F.col("first_review_time"))
    last_day = _day(F.col("last_review_time"))
    return per_item.select(
        "item_key", "ratings", "dated", "first_review_time", "last_review_time",
        first_day.alias("first_day"), last_day.alias("last_day"),
        F.datediff(last_day, first_day).alias("span_days"),
    )
