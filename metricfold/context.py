"""Session helpers shared by the jobs: where to read tables and where to write."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))


def work_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs write their state tables, outcomes and stream checkpoints below it, so
    that lost executors never take results with them.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running metricfold jobs")
        # A single-machine session has no other executors, so a fresh local folder is shared enough.
        path = tempfile.mkdtemp(prefix="metricfold-")
        spark.conf.set("spark.checkpoint.dir", path)
    if path.startswith("file:"):
        path = path[len("file:"):]
    return path


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder below :func:`work_dir` for one run of one job."""
    return os.path.join(work_dir(spark), "metricfold", f"{label}-{uuid.uuid4().hex[:12]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``SparkContext.setCheckpointDir`` at the configured shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(work_dir(spark), "rdd-checkpoints"))


def cut_lineage_sized(df: DataFrame, size: Column) -> tuple[DataFrame, int]:
    """Reliable checkpoint of ``df`` in the shared folder, and the sum of ``size`` over its rows.

    The checkpoint is taken lazily: the sum computes ``df`` into the cache and the checkpoint files are
    then written from the cache.  The result reads from those files, so it survives lost executors.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        cut = df.checkpoint(eager=False)
        total = cut.agg(F.sum(size)).first()[0] or 0
    finally:
        df.unpersist()
    return cut, total


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and read it back (a lineage cut that survives executor loss)."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)
