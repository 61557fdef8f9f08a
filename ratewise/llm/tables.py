"""Intermediate tables: written once to shared storage, or reduced to a bitmap of fixed size."""

from __future__ import annotations

from collections.abc import Iterator
from weakref import WeakKeyDictionary

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratewise.session import scratch_path


SLICE_BYTES = 4 << 20
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def in_slices(batches: Iterator[pd.DataFrame], text: str = "text") -> Iterator[pd.DataFrame]:
    """The rows of the batches in frames of about SLICE_BYTES of text each.

    What a task derives from a frame then stays small, however long the texts of a batch are.
    """
    for batch in batches:
        part = np.cumsum([len(t) for t in batch[text]]) // SLICE_BYTES
        ends = np.flatnonzero(np.diff(part, append=-1)) + 1
        for first, end in zip([0, *ends], ends):
            yield batch.iloc[first:end]


def stored(df: DataFrame, name: str = "step") -> DataFrame:
    """Write a table under ``spark.checkpoint.dir`` and return it as read from there.

    Later steps then start from files that outlive any executor, and nothing is computed twice.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that ``stored`` wrote in this session, once nothing reads it any more."""
    spark = table.sparkSession
    path = spark._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
    path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def only_slots(df: DataFrame, slot: Column, wanted: DataFrame, wanted_slot: Column) -> DataFrame:
    """Rows of ``df`` whose slot number also occurs in ``wanted``, without shuffling ``df``.

    The wanted slots are broadcast as a bitmap, one row for 64 slots, so the broadcast is
    bounded by the range of slot numbers. Keys that share a slot let extra rows through.
    """
    bits = wanted.select(wanted_slot.alias("_slot")).groupBy(F.shiftright("_slot", 6).alias("_word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(_slot & 63 as int))")).alias("_bits"))
    return df.withColumn("_slot", slot).join(F.broadcast(bits), F.shiftright("_slot", 6) == F.col("_word")).filter(
        F.expr("shiftright(_bits, cast(_slot & 63 as int)) & 1") == 1).drop("_slot", "_word", "_bits")
