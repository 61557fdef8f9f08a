"""Dense integer ids for users and items, and the joins that apply them.

ALS needs 32-bit integer ids. ``key_dictionary`` numbers the distinct keys of
each entity ``0..n-1`` in code-point order of the key without sending keys to
the driver or through one task: the distinct keys are range-partitioned and
sorted, the layout is checkpointed so sampled range bounds cannot move, and
each key's id is its partition's offset (a running sum over the small
per-partition count table) plus its position inside the partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def dense_ids(keys: DataFrame, key: str = "key", partitions: int = None) -> DataFrame:
    """``key, id``: each distinct key's 0-based rank in ascending binary (code-point) order."""
    spark = keys.sparkSession
    distinct = keys.select(F.col(key).alias("key")).distinct()
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    laid_out = (
        distinct.repartitionByRange(n, "key")
        .sortWithinPartitions("key")
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    laid_out = materialize(laid_out)
    mask = (1 << _POSITION_BITS) - 1
    local = F.col("_pos").bitwiseAND(F.lit(mask))
    sizes = laid_out.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    # One row per partition: a bounded table, so the running sum over it is cheap.
    offsets = sizes.select(
        "_part",
        (F.sum("_size").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset"),
    ).fillna(0, ["_offset"])
    return laid_out.join(F.broadcast(offsets), "_part").select(
        "key", (F.col("_offset") + local).cast("int").alias("id")
    )


def positions(rows: DataFrame, key: str, order: list, partitions: int = None) -> DataFrame:
    """Add ``position`` (from 0, in the given order) and ``size`` of each row within its key.

    Rows are range-partitioned by key and order, so a key with many rows spreads over tasks. Only
    the row counts per key and partition are summed up per key.
    """
    n = partitions or int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    laid_out = materialize(
        rows.repartitionByRange(n, key, *order).sortWithinPartitions(key, *order)
        .withColumn("_part", F.spark_partition_id()).withColumn("_pos", F.monotonically_increasing_id()))
    parts = laid_out.groupBy(key, "_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    of_key = Window.partitionBy(key)
    before = F.sum("_n").over(of_key.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.select(key, "_part", (F.coalesce(before, F.lit(0)) - F.col("_first")).alias("_start"),
                          F.sum("_n").over(of_key).alias("size"))
    return laid_out.join(starts, [key, "_part"]).withColumn("position", F.col("_start") + F.col("_pos")).drop(
        "_part", "_pos", "_start")


def key_dictionary(pruned: DataFrame) -> DataFrame:
    """``entity, key, id`` for distinct users ('user') and items ('item') of P."""
    users = dense_ids(pruned.select("user_key"), "user_key").withColumn("entity", F.lit("user"))
    items = dense_ids(pruned.select("item_key"), "item_key").withColumn("entity", F.lit("item"))
    return users.unionByName(items).select("entity", "key", "id")


def _side(dictionary: DataFrame, entity: str, key_col: str, id_col: str) -> DataFrame:
    return dictionary.filter(F.col("entity") == entity).select(
        F.col("key").alias(key_col), F.col("id").alias(id_col)
    )


def encode_ratings(splits: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Attach ``user_id`` and ``item_id`` to every row; keys, rating and split are kept."""
    users = _side(dictionary, "user", "user_key", "user_id")
    items = _side(dictionary, "item", "item_key", "item_id")
    encoded = splits.join(users, "user_key").join(items, "item_key")
    rest = [c for c in splits.columns if c not in ("user_key", "item_key")]
    return encoded.select("user_id", "item_id", "user_key", "item_key", *rest)


def decode_ids(encoded: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Map ``user_id`` and ``item_id`` back to keys; an unknown id gives no row."""
    users = _side(dictionary, "user", "user_key", "user_id")
    items = _side(dictionary, "item", "item_key", "item_id")
    decoded = encoded.join(users, "user_id").join(items, "item_id")
    rest = [c for c in encoded.columns if c not in ("user_id", "item_id", "user_key", "item_key")]
    return decoded.select("user_key", "item_key", *rest)
