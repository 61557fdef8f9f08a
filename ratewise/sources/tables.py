"""Parquet tables of a rating system, read by name from a folder.

The folder holds one Parquet file or directory per table: ``review_lines``
(the raw feed), ``tuning_trials`` (trial logs), ``factor_vectors`` (saved
factors) and ``scored_pairs`` (held-out predictions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "review_lines")


def tuning_trials(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tuning_trials")


def factor_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "factor_vectors")


def scored_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "scored_pairs")
