"""Document fingerprints: threshold-scaled sketches of word shingles.

A fingerprint keeps every shingle hash below a fixed fraction of the hash range. All
documents share the threshold, so the sketch of a union is the union of the sketches, and
the share of one sketch found in another estimates containment even between a short text
and a very long one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratewise.llm.columns import documents, whole_text, words

SHINGLE_WORDS = 5
KEPT_FRACTION = 0.25
BUCKETS_PER_PARTITION = 4  # id ranges in which documents meet their successors


def shingle_hashes(hashes: Column) -> Column:
    """32-bit hashes of all runs of SHINGLE_WORDS words; a shorter text is one run."""
    last = F.size(hashes) - SHINGLE_WORDS + 1
    runs = F.transform(F.sequence(F.lit(1), last), lambda i: F.shiftrightunsigned(
        F.xxhash64(*[F.element_at(hashes, (i + k).cast("int")) for k in range(SHINGLE_WORDS)]), 32))
    whole = F.array(F.shiftrightunsigned(F.xxhash64(F.concat_ws(" ", hashes.cast("array<string>"))), 32))
    return F.when(F.size(hashes) == 0, F.array().cast("array<bigint>")).when(last < 1, whole).otherwise(runs)


def with_sketch(df: DataFrame, text_col: str, sketch_col: str) -> DataFrame:
    """Add the sketch of a text: its kept hashes, distinct and ascending.

    A text none of whose hashes falls below the threshold keeps its smallest one, so that
    short texts can be compared; only texts without any word have an empty sketch.
    """
    limit = int(KEPT_FRACTION * (1 << 32))
    hashed = df.withColumn("_hashes", F.transform(words(F.col(text_col)), lambda w: F.xxhash64(w)))
    shingled = hashed.withColumn("_shingles", shingle_hashes(F.col("_hashes"))).drop("_hashes")
    low = shingled.withColumn("_low", F.filter("_shingles", lambda h: h < limit))
    kept = F.when(F.size("_low") > 0, F.array_sort(F.array_distinct("_low"))).otherwise(
        F.array_compact(F.array(F.array_min("_shingles"))))
    return low.withColumn(sketch_col, kept).drop("_shingles", "_low")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one holds, 0 to 1."""
    smaller = F.least(F.size(a), F.size(b))
    return F.when(smaller > 0, F.size(F.array_intersect(a, b)) / smaller).otherwise(
        F.when(F.size(a) == F.size(b), 1.0).otherwise(0.0))


def written(sketch: Column) -> Column:
    """The sketch as text: eight hexadecimal digits for each hash."""
    return F.array_join(F.transform(sketch, lambda h: F.lpad(F.lower(F.hex(h)), 8, "0")), "")


def with_next(docs: DataFrame, id_col: str, carried: list[str]) -> DataFrame:
    """Add ``next_<column>`` of the row with the next larger id; the last row gets the first one's.

    Rows meet in ranges of ids, and the first row of each range also visits the range before
    it. Ids must be numbers; rows with a null id have no successor.
    """
    n = BUCKETS_PER_PARTITION * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = docs.agg(F.percentile_approx(id_col, [k / n for k in range(1, n)], 10_000)).first()[0] or []
    cuts = F.array(*[F.lit(c) for c in sorted(set(cuts))]).cast("array<bigint>")
    ranged = docs.withColumn("_range", F.size(F.filter(cuts, lambda c: c < F.col(id_col))))
    # One row per range, so this stays small however many documents there are.
    firsts = sorted((r["first"], r["_range"]) for r in ranged.filter(F.col(id_col).isNotNull())
                    .groupBy("_range").agg(F.min(id_col).alias("first")).collect())
    visited = F.map_from_arrays(
        F.array(*[F.lit(first) for first, _ in firsts]).cast("array<bigint>"),
        F.array(*[F.lit(firsts[k - 1][1]) for k in range(len(firsts))]).cast("array<int>"))
    rows = ranged.withColumn("_visited", visited[F.col(id_col).cast("long")])
    own = F.struct(F.col("_range").alias("at"), F.lit(False).alias("guest"))
    guest = F.struct(F.col("_visited").alias("at"), F.lit(True).alias("guest"))
    placed = rows.withColumn("_place", F.explode(
        F.when(F.col("_visited").isNull(), F.array(own)).otherwise(F.array(own, guest))))
    # Rows without an id are spread out, as they need not meet.
    spread = F.when(F.col(id_col).isNull(), F.xxhash64(*carried)).otherwise(F.lit(0))
    order = Window.partitionBy(F.col("_place.at"), spread).orderBy("_place.guest", id_col, *carried[:1])
    following = {f"next_{c}": F.when(F.col(id_col).isNotNull(), F.lead(c).over(order)) for c in carried}
    return placed.withColumns(following).filter("not _place.guest").drop(
        "_range", "_visited", "_place")


def fingerprint_neighbours(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare both with each other.

    The edit replaces the last quarter of the characters by the beginning of the next row's
    text, in order of ids. Returns id, n_chars, edited_sha256, fingerprint,
    edited_fingerprint, near_edited and near_next (containment of the smaller sketch).
    Null texts read as empty, with an empty fingerprint; two empty texts are alike. Rows that
    repeat an id follow each other in order of their texts; a row without an id is followed
    by an empty text. Other columns of the input are left out.
    """
    rows = docs.select(F.col(id_col).alias("id"), whole_text(F.col(text_col)).alias("text"))
    paired = with_next(with_sketch(rows, "text", "sketch"), "id", ["text", "sketch"])
    quarter = F.floor(F.length("text") / 4).cast("int")
    edited = paired.withColumn("edited", F.concat(
        F.substring("text", F.lit(1), F.length("text") - quarter),
        F.substring(whole_text(F.col("next_text")), F.lit(1), quarter)))
    both = with_sketch(edited, "edited", "edited_sketch")
    next_sketch = F.coalesce("next_sketch", F.array().cast("array<bigint>"))
    return both.select(
        F.col("id").alias(id_col), F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"), written(F.col("sketch")).alias("fingerprint"),
        written(F.col("edited_sketch")).alias("edited_fingerprint"),
        containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        containment(F.col("sketch"), next_sketch).alias("near_next"))


def fingerprints_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of all documents, and how well they tell an edited copy from another text."""
    return fingerprint_neighbours(documents(spark, tables_dir))
