"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Texts are equal when identical after lower-casing A-Z; null counts as empty. A text
can only have a copy where another one shares its length and the hash of its first
characters, so only such groups get their full content hashed.

The surviving (length, prefix hash) groups reach the second scan as a bitmap of fixed
size. A bit that two groups share lets a few extra texts through to the full hash,
which decides alone; the bitmap never drops a copy. No text is ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, lower_ascii, whole_text
from ratewise.llm.tables import only_slots

PREFIX_CHARS = 64
#: The bitmap has 2**22 bits: at most 65,536 rows of 64 bits are broadcast, whatever the input.
BITMAP_BITS = 22


def _digest():
    return F.unhex(F.sha2(F.col("_norm"), 256))


def _prefixed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    norm = docs.select(F.col(id_col).alias("_id"),
                       lower_ascii(whole_text(F.col(text_col))).alias("_norm"))
    return norm.select("_id", "_norm", F.length("_norm").alias("_len"),
                        F.xxhash64(F.substring("_norm", 1, PREFIX_CHARS)).alias("_prefix"))


def repeated_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per text that occurs more than once: digest (SHA-256), keep_id, group_size.

    keep_id is the largest id of the group; null if all its ids are null.
    """
    prefixed = _prefixed(docs, id_col, text_col)
    shared = prefixed.groupBy("_len", "_prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    slot = F.pmod(F.xxhash64("_len", "_prefix"), F.lit(1 << BITMAP_BITS))
    return (only_slots(prefixed, slot, shared, slot).select("_id", _digest().alias("digest")).groupBy("digest")
            .agg(F.max("_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .filter("group_size > 1"))


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every row's id, keep_id, group_size, kept and text_sha256.

    Of equal texts the row with the largest id stays. Null and empty texts equal each
    other. Rows that repeat an id and its text count as copies and share one verdict.
    Null ids sort below all others. An empty table gives an empty result; other columns
    of the input play no part.
    """
    rows = docs.select(F.col(id_col).alias("_id"),
                       lower_ascii(whole_text(F.col(text_col))).alias("_norm")).select(
        "_id", _digest().alias("digest"))
    joined = rows.join(repeated_texts(docs, id_col, text_col), "digest", "left")
    size = F.coalesce("group_size", F.lit(1).cast("long"))
    keep = F.when(F.col("group_size").isNull(), F.col("_id")).otherwise(F.col("keep_id"))
    return joined.select(F.col("_id").alias(id_col), keep.alias("keep_id"), size.alias("group_size"),
                         keep.eqNullSafe(F.col("_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The input without the rows whose text another row with a larger id repeats."""
    dropped = mark_duplicates(docs, id_col, text_col).filter("not kept").select(
        F.col(id_col).alias("_dropped"), F.unhex("text_sha256").alias("_digest"))
    # The digest tells a dropped row from one that merely shares its id.
    own = F.unhex(F.sha2(lower_ascii(whole_text(docs[text_col])), 256))
    same = docs[id_col].eqNullSafe(dropped["_dropped"]) & (own == dropped["_digest"])
    return docs.join(dropped, same, "left_anti")


def exact_duplicates_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are exact copies, and which copy of each stays."""
    return mark_duplicates(documents(spark, tables_dir))
