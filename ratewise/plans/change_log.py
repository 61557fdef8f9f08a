"""A log of reduced batches that folds into snapshots.

A table that grows batch by batch keeps, for every batch, only what the batch adds: its latest
rating per pair, its sums per group. Reading reduces all batches together. So that this stays
cheap, ``fold`` writes the reduced rows of everything so far as a snapshot, along with the names
of the batches in it. A read then takes the newest snapshot and the batches that came after it.

A batch counts once: writing it again replaces it, and has no effect once it is in a snapshot.
A write or fold that stops halfway leaves no finished folder and is ignored. One writer at a time
may use a log. Folded batches and older snapshots stay on disk, as a running query may still read
them; a retention rule of the storage can remove them.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

FOLD_AFTER = 32  # batches behind the snapshot that a read may still have to reduce


class ChangeLog:
    """``reduce`` maps rows of ``schema`` to rows of ``schema``; reducing in parts must change nothing."""

    def __init__(self, spark: SparkSession, path: str, schema: str, reduce: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.reduce = spark, path.rstrip("/"), schema, reduce

    def write(self, rows: DataFrame, batch_id: str | int) -> None:
        """Add one batch, given as rows of the schema."""
        name = hashlib.md5(str(batch_id).encode("utf-8")).hexdigest()
        self.reduce(rows).write.mode("overwrite").parquet(f"{self.path}/batches/{name}")

    def _finished(self, pattern: str) -> list[str]:
        """Folders under the log that hold a complete write, in order of their names."""
        marks = self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.path}/{pattern}/_SUCCESS")
        found = marks.getFileSystem(self.spark._jsc.hadoopConfiguration()).globStatus(marks)
        return sorted(str(f.getPath().getParent().toString()) for f in found or [])

    def _parts(self) -> tuple[str | None, list[str], list[str]]:
        """The newest snapshot, the names of the batches in it, and the folders of all later ones."""
        batches = self._finished("batches/*")
        snapshots = self._finished("snapshots/*/names")  # written last
        if not snapshots:
            return None, [], batches
        names = [r["value"] for r in self.spark.read.text(snapshots[-1]).collect()]
        folded = set(names)
        later = [b for b in batches if b.rsplit("/", 1)[1] not in folded]
        return snapshots[-1].rsplit("/", 1)[0] + "/rows", names, later

    def _read(self, snapshot: str | None, later: list[str]) -> DataFrame:
        folders = ([snapshot] if snapshot else []) + later
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(*folders)
        return self.reduce(rows) if len(folders) > 1 else rows

    def read(self) -> DataFrame:
        """The reduced rows of all batches."""
        snapshot, _, later = self._parts()
        return self._read(snapshot, later)

    def fold(self, at_least: int = 1) -> bool:
        """Write a new snapshot if ``at_least`` batches came after the last one; tells whether it did."""
        snapshot, names, later = self._parts()
        if len(later) < at_least:
            return False
        number = int(snapshot.split("/")[-2].split("-")[0]) + 1 if snapshot else 0
        version = f"{self.path}/snapshots/{number:010d}-{uuid.uuid4().hex}"
        self._read(snapshot, later).write.parquet(f"{version}/rows")
        names = names + [b.rsplit("/", 1)[1] for b in later]
        self.spark.createDataFrame([(n,) for n in names], "value string").coalesce(1).write.text(
            f"{version}/names")
        return True
