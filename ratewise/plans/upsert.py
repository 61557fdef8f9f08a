"""A ratings table kept current by merging landed review files, many at a time.

Each merge parses its lines once and adds a batch to a change log: the latest
line per ``(user_key, item_key)`` and every invalid line with its reason.
Merging a batch again changes nothing. Reading the table resolves every pair to
the row with the latest ``ingest_ts`` (ties to the larger ``line_id``): a new
pair is an insert, a later arrival an update, and an earlier one never wins,
whatever order the batches came in and however files are grouped into batches.
``fold`` turns the batches so far into a snapshot, so that reading stays cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.operators import ingest
from ratewise.plans.change_log import ChangeLog

CHANGES = ("user_key string, item_key string, rating double, line_id bigint, ingest_ts timestamp, "
           "source_file string, value string, reason string")


def latest_changes(rows: DataFrame) -> DataFrame:
    """Each pair's latest valid line, and every invalid line once."""
    row = F.struct("rating", "line_id", "ingest_ts", "source_file", "value", "reason")
    # An invalid line is a group of its own; valid lines meet by pair.
    own = F.when(F.col("reason").isNotNull(), F.col("line_id")).alias("_own")
    return rows.groupBy("user_key", "item_key", own).agg(
        F.max_by(row, F.struct("ingest_ts", "line_id")).alias("row")).select("user_key", "item_key", "row.*")


class RatingsTable:
    """Ratings table and quarantine, read from one change log."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = ChangeLog(spark, f"{path.rstrip('/')}/changes", CHANGES, latest_changes)

    def merge(self, lines: DataFrame, batch_id: str) -> None:
        bad = F.col("reason").isNotNull()
        self.log.write(ingest.parsed_lines(lines).select(
            F.when(~bad, F.col("user_key")).alias("user_key"), F.when(~bad, F.col("item_key")).alias("item_key"),
            "rating", "line_id", "ingest_ts", "source_file", F.when(bad, F.col("value")).alias("value"), "reason"),
            batch_id)

    def fold(self, at_least: int = 1) -> bool:
        """Fold merged batches into a snapshot; see ``ChangeLog.fold``."""
        return self.log.fold(at_least)

    def read(self) -> DataFrame:
        return self.log.read().filter("reason is null").select(
            "user_key", "item_key", "rating", "line_id", "ingest_ts")

    def quarantine(self) -> DataFrame:
        """Invalid lines of all batches; a line that came in several batches is there once."""
        return self.log.read().filter("reason is not null").select("line_id", "source_file", "value", "reason")

    def files_in_use(self, lines: DataFrame) -> DataFrame:
        """Per landed file of ``lines``, all merged here: its lines, valid lines and current ratings.

        A file without current ratings can go: the table would be the same without it. Every line
        must have a ``line_id`` of its own. Only file names are read from ``lines``; the rest
        comes from the table.
        """
        kept = self.log.read().groupBy("source_file").agg(
            F.count("reason").alias("invalid"), F.count_if(F.col("reason").isNull()).alias("current"))
        return lines.groupBy("source_file").agg(F.count(F.lit(1)).alias("lines")).join(kept, "source_file", "left").select(
            "source_file", "lines", (F.col("lines") - F.coalesce("invalid", F.lit(0))).alias("valid"),
            F.coalesce("current", F.lit(0)).alias("current"))
