"""Column expressions and readers that the text operators share."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def whole_text(text: Column) -> Column:
    """The text, with null read as empty."""
    return F.coalesce(text, F.lit(""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A-Z only; every other character stays as it is."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def words(text: Column) -> Column:
    """The maximal runs of characters other than space, tab, line feed, VT, FF and CR."""
    return F.filter(F.split(whole_text(text), WORD_GAP), lambda w: w != "")


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes, which tasks split into words and lower-case (A-Z) without decoding."""
    return whole_text(text).cast("binary")
