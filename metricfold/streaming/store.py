"""Versioned tables written by ``foreachBatch``: micro-batch N reads version N-1 and overwrites version N.

``foreachBatch`` may run a micro-batch twice (after a failure, or on restart before the
checkpoint commits it), and counter addition is not idempotent.  So each micro-batch
writes a complete new version named by its batch id, derived only from the newest
committed version below it; a rerun rewrites the same version from the same input.
Readers take the newest version that has a ``_SUCCESS`` marker.  State is kept in buckets, so that a version is
only as large as what changed (:class:`BucketedState`).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.sources.files import child_names, delete_dir, exists
from metricfold.sources.state_store import STATE_SCHEMA, read_state


class VersionedTable:
    """Parquet versions ``<root>/v=<n>`` of one table, ``n`` being the micro-batch id."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def path(self, version: int) -> str:
        return os.path.join(self.root, f"v={version}")

    def committed(self) -> list[int]:
        """Versions whose write completed, in ascending order."""
        names = [n for n in child_names(self.spark, self.root) if n.startswith("v=")]
        return sorted(int(n[2:]) for n in names if exists(self.spark, f"{self.root}/{n}/_SUCCESS"))

    def read(self, version: int) -> DataFrame:
        return self.spark.read.parquet(self.path(version))

    def write(self, df: DataFrame, version: int) -> DataFrame:
        df.write.mode("overwrite").parquet(self.path(version))
        return self.read(version)


class CommitLog:
    """Which folders hold the committed output of each micro-batch.

    A micro-batch writes everything (state, outcomes, audit) into a fresh run folder, then
    commits that folder here, with the folder of every bucket of the state as it is from then on.  A rerun of
    the same micro-batch writes a new run folder and commits again; uncommitted folders are never read.  The
    commits are read from storage once per query run and then kept up to date in memory.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.versions = VersionedTable(spark, os.path.join(root, "commits"))
        self._commits: dict[int, tuple[str, dict[int, str]]] | None = None

    def _all(self) -> dict[int, tuple[str, dict[int, str]]]:
        if self._commits is None:
            versions = self.versions.committed()
            self._commits = {}
            if versions:
                rows = self.spark.read.parquet(*[self.versions.path(v) for v in versions]).collect()
                self._commits = {int(r["version"]): (r["run_dir"], dict(r["buckets"])) for r in rows}
        return self._commits

    def commit(self, version: int, run_dir: str, buckets: dict[int, str]) -> None:
        row = self.spark.createDataFrame([(version, run_dir, buckets)],
                                         "version bigint, run_dir string, buckets map<int,string>")
        row.coalesce(1).write.mode("overwrite").parquet(self.versions.path(version))
        self._all()[version] = run_dir, buckets

    def run_dirs_below(self, version: int) -> list[str]:
        """Run folders of every committed micro-batch below ``version``, oldest first."""
        commits = self._all()
        return [commits[v][0] for v in sorted(commits) if 0 <= v < version]

    def buckets_below(self, version: int | None = None) -> dict[int, str]:
        """Folder of each bucket of the state after the last micro-batch (below ``version``)."""
        commits = self._all()
        older = [v for v in commits if version is None or v < version]
        return commits[max(older)][1] if older else {}


class BucketedState:
    """Current state in hash buckets of ids, of which a micro-batch rewrites only those that it touches.

    Buckets that later micro-batches have replaced are deleted if this object wrote them; the last two
    versions stay, because a micro-batch that runs again reads the version before it.
    """

    #: Before any micro-batch: the state that a stream starts from.
    START = -1

    def __init__(self, log: CommitLog, root: str, buckets: int = 64):
        self.spark, self.log, self.root, self.buckets = log.spark, log, root, buckets
        self._written: set[str] = set()

    def start_from(self, state: DataFrame) -> None:
        """Store ``state`` as the first version, unless the stream has one already."""
        if not self.log._all():
            self.commit(self.START, state, os.path.join(self.root, "start"))

    def _bucket(self):
        return F.pmod(F.xxhash64("id"), F.lit(self.buckets)).cast("int")

    def read(self, version: int | None = None, ids: DataFrame | None = None) -> DataFrame:
        """State before micro-batch ``version`` (or the newest): all of it, or the buckets with any of ``ids``."""
        folders = self.log.buckets_below(version)
        if ids is not None:
            touched = {r[0] for r in ids.select(self._bucket().alias("bucket")).distinct().collect()}
            folders = {bucket: folder for bucket, folder in folders.items() if bucket in touched}
        if not folders:
            return self.spark.createDataFrame([], STATE_SCHEMA)
        return read_state(self.spark, *folders.values())

    def commit(self, version: int, rows: DataFrame, run_dir: str) -> None:
        """Store the buckets in ``rows``, each complete, and commit micro-batch ``version`` with them."""
        folder = os.path.join(run_dir, "buckets")
        placed = rows.withColumn("bucket", self._bucket()).repartition("bucket").sortWithinPartitions("bucket", "id")
        placed.write.mode("overwrite").partitionBy("bucket").parquet(folder)
        new = {int(n.split("=")[1]): os.path.join(folder, n) for n in child_names(self.spark, folder)}
        self._written |= set(new.values())
        earlier = self.log.buckets_below(version)
        self.log.commit(version, run_dir, {**earlier, **new})
        needed = set(earlier.values()) | set(new.values())
        for old in self._written - needed:
            delete_dir(self.spark, old)
        self._written &= needed
