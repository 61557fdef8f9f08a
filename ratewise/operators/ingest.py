"""From raw review lines to one rating per user and item.

* ``parse_ratings`` projects ``(line_id, user_key, item_key, rating)`` from
  every valid line;
* ``invalid_review_lines`` is the quarantine: every other line with the first
  reason it fails;
* ``dedupe_ratings`` keeps, per ``(user_key, item_key)``, the rating of the
  latest arriving line (ties to the larger ``line_id``); this table is R;
* ``ratings_as_of`` rebuilds R as it stood at an arrival time;
* ``review_ingest`` writes the ratings table and the quarantine.

Keys are kept verbatim: case, leading zeros and a trailing ``X`` matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.functions.review_json import with_parsed_review
from ratewise.session import materialize

RATING_COLUMNS = ["user_key", "item_key", "rating"]


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Review lines with their parse: ``user_key, item_key, rating, reason, review_time``."""
    return with_parsed_review(lines, "value")


def fail_on_invalid(parsed: DataFrame) -> DataFrame:
    """Parsed lines whose first invalid one fails the job when it is read."""
    message = F.concat(
        F.lit("invalid review line "), F.col("line_id").cast("string"),
        F.lit(": "), F.col("reason"),
    )
    return parsed.withColumn(
        "reason", F.when(F.col("reason").isNotNull(), F.raise_error(message))
    )


def parse_ratings(lines: DataFrame, on_error: str = "drop", keep=()) -> DataFrame:
    """One row ``line_id, user_key, item_key, rating`` per valid review line.

    ``on_error='drop'`` leaves invalid lines out (they form the quarantine);
    ``on_error='fail'`` aborts the job on the first invalid line. Columns named
    in ``keep`` (for example ``ingest_ts``) are carried along.
    """
    if on_error not in ("drop", "fail"):
        raise ValueError("on_error must be 'drop' or 'fail'")
    parsed = parsed_lines(lines)
    if on_error == "fail":
        parsed = fail_on_invalid(parsed)
    return parsed.filter(F.col("reason").isNull()).select(
        "line_id", *RATING_COLUMNS, *keep
    )


def invalid_review_lines(lines: DataFrame) -> DataFrame:
    """The quarantine: ``line_id, source_file, value, reason`` of every invalid line."""
    return parsed_lines(lines).filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "value", "reason"
    )


def latest_per_pair(ratings: DataFrame, extra=()) -> DataFrame:
    """Keep the row with the latest ``ingest_ts`` per pair, ties to the larger ``line_id``.

    A keyed ``max_by`` aggregation: it combines map-side, so a pair repeated
    on many lines costs one row per task in the shuffle. Columns named in
    ``extra`` come from the same winning line.
    """
    order = F.struct("ingest_ts", "line_id")
    best = F.max_by(F.struct("rating", "line_id", "ingest_ts", *extra), order)
    return ratings.groupBy("user_key", "item_key").agg(best.alias("_b")).select(
        "user_key", "item_key",
        F.col("_b.rating").alias("rating"),
        F.col("_b.line_id").alias("line_id"),
        F.col("_b.ingest_ts").alias("ingest_ts"),
        *[F.col(f"_b.{c}").alias(c) for c in extra],
    )


def dedupe_ratings(lines: DataFrame, with_ingest_ts: bool = False, extra=()) -> DataFrame:
    """R: one rating per ``(user_key, item_key)``, from the latest arriving line.

    ``extra`` names parsed fields to carry from the winning line (``review_time``).
    """
    latest = latest_per_pair(parse_ratings(lines, keep=("ingest_ts", *extra)), extra)
    cols = ["user_key", "item_key", "rating", "line_id"]
    return latest.select(*cols, *(["ingest_ts"] if with_ingest_ts else []), *extra)


def ratings_as_of(lines: DataFrame, as_of) -> DataFrame:
    """R as it stood at arrival time ``as_of``: lines arriving later are ignored.

    The filter on ``ingest_ts`` reaches the Parquet scan as a pushed filter.
    """
    bound = F.lit(as_of).cast("timestamp")
    return latest_per_pair(
        parse_ratings(lines.filter(F.col("ingest_ts") <= bound), keep=("ingest_ts",))
    )


def review_ingest(
    lines: DataFrame, ratings_path: str, quarantine_path: str, strict: bool = False
) -> DataFrame:
    """Write the clean ratings table and the quarantine; return the ratings table.

    The ratings table holds one row per distinct pair among valid lines:
    ``user_key, item_key, rating, line_id, ingest_ts``. With ``strict`` the job
    fails on the first invalid line instead of quarantining it. Both writes
    overwrite, so a rerun on the same input gives the same tables.
    """
    spark = lines.sparkSession
    if strict:
        valid = parse_ratings(lines, on_error="fail", keep=("ingest_ts",))
    else:
        # Parsed once for both tables; the text stays only where the quarantine needs it.
        bad = F.col("reason").isNotNull()
        parsed = materialize(parsed_lines(lines).select(
            "line_id", *RATING_COLUMNS, "ingest_ts", "reason",
            F.when(bad, F.col("source_file")).alias("source_file"), F.when(bad, F.col("value")).alias("value")))
        parsed.filter(bad).select("line_id", "source_file", "value", "reason").write.mode(
            "overwrite").parquet(quarantine_path)
        valid = parsed.filter(~bad)
    latest_per_pair(valid).write.mode("overwrite").parquet(ratings_path)
    return spark.read.parquet(ratings_path)
