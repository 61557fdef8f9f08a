"""Session helpers: the shared checkpoint folder and scratch output paths."""

from __future__ import annotations

import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder.

    The folder comes from the session: either one already set on the
    SparkContext or the ``spark.checkpoint.dir`` setting, which is then
    installed on the context. On a cluster a job that needs to cut lineage
    cannot run without one, so its absence is an error there; a local
    session gets a fresh private folder instead.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
            )
        # A single-machine session has no shared storage to name; a fresh
        # private folder serves every task of the one JVM.
        configured = tempfile.mkdtemp(prefix="ratewise-checkpoints-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared checkpoint folder for one job run."""
    base = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)
    return f"{base.rstrip('/')}/ratewise/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut a DataFrame's lineage with a reliable checkpoint.

    Used where a result must not change if recomputed (ids that depend on
    partition layout) and where long iterative lineages would grow.
    """
    checkpoint_dir(df.sparkSession)
    # Persist first: the checkpoint job then reads the cached rows instead of
    # recomputing the whole lineage a second time.
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
