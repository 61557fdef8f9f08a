"""Streaming plumbing: table sources, run-to-completion triggers and idempotent batch sinks.

Every job reads a table as a file stream, runs with ``availableNow`` (process
what has landed, then stop) and keeps its progress in a checkpoint folder, so
a stopped job resumes where it left off. Reduced micro-batches go to a change log
under their batch id, so a batch replayed after a failure replaces its own output
instead of adding to it, and a long log is folded once the stream has stopped.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ratewise.plans.change_log import FOLD_AFTER, ChangeLog


def _is_directory(spark: SparkSession, path: str) -> bool:
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(jvm_path) and fs.getFileStatus(jvm_path).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 max_files_per_trigger: int = None) -> DataFrame:
    """Stream the Parquet table ``name`` of ``tables_dir``: a folder of files or one file."""
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)


def run_available(writer, checkpoint: str, path: str = None) -> None:
    """Start a stream writer over everything available now and wait for it to finish."""
    writer = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    query = writer.start(path) if path else writer.start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def run_into(log: ChangeLog, stream: DataFrame, rows: Callable[[DataFrame], DataFrame], checkpoint: str) -> None:
    """Add ``rows(batch)`` of every micro-batch to the log."""
    def write(batch: DataFrame, batch_id: int) -> None:
        log.write(rows(batch), batch_id)

    run_available(stream.writeStream.foreachBatch(write), checkpoint)
    log.fold(FOLD_AFTER)
