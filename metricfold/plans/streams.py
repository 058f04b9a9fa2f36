"""Streaming jobs, each taking ``(spark, base_dir)`` and returning its final result read back.

Tables are read as file streams; each job runs until the input is consumed
(``availableNow``), keeping its checkpoint and outputs in the folder ``root``.  A later call with the same
``root`` goes on where the last one ended.  Without ``root`` a job starts afresh in a new folder below
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import functools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import new_run_dir, read_table
from metricfold.operators.state import state_frame
from metricfold.plans import ingest as I
from metricfold.sources.delivery import Post, echo, echoed
from metricfold.sources.sinks import read_audit_log
from metricfold.sources.snapshots import read_saved_snapshot
from metricfold.streaming import queries as S
from metricfold.streaming import reports as T

# Default snapshot interval of the server, in seconds.
SNAPSHOT_EVERY = 300.0


def _state(spark, base):
    return state_frame(read_table(spark, base, "metric_state"))


def stream_state(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Current values kept up to date as single updates stream in (no watermark, no expiry)."""
    root = root or new_run_dir(spark, "stream-state")
    return S.run_current_values(S.table_stream(spark, base, "metric_updates"), root)


def stream_upserts(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Atomic batches applied from a stream, state persisted after every micro-batch."""
    root = root or new_run_dir(spark, "stream-upserts")
    return S.run_batch_upserts(_state(spark, base), S.table_stream(spark, base, "metric_updates"), root)


def stream_snapshots(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Snapshots of the streaming state on a timer and at shutdown; returns the last one read back."""
    root = root or new_run_dir(spark, "stream-snapshots")
    path = os.path.join(root, "snapshot")
    S.run_batch_upserts(_state(spark, base), S.table_stream(spark, base, "metric_updates"), root,
                        snapshot_path=path, snapshot_every=SNAPSHOT_EVERY)
    return read_saved_snapshot(spark, path)


def stream_server_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The server's whole write path over the request log read as a stream."""
    root = root or new_run_dir(spark, "stream-server-ingest")
    ingest = functools.partial(I.serve_requests, cidr=I.DEFAULT_CIDR, key=I.DEFAULT_KEY)
    return S.run_request_ingest(_state(spark, base), S.table_stream(spark, base, "requests"), root, ingest)


def stream_audit(spark: SparkSession, base: str, root: str | None = None, post: Post = echo) -> DataFrame:
    """Every audit event copied from a stream to a JSON-lines file log and to a remote receiver, both at once.

    Returns the events that have arrived at each sink, as each sink has them.  Events that the receiver did not
    accept wait in its outbox for the next call with the same ``root``.  ``post`` must answer with what it got, as
    the trial receiver does that stands in for it by default.
    """
    root = root or new_run_dir(spark, "stream-audit")
    sinks = S.run_audit_copy(S.table_stream(spark, base, "audit_events"), root, {"file": None, "remote": post})
    logged = read_audit_log(spark, sinks["file"]).select(F.lit("file").alias("sink"), *S.AUDIT_COLUMNS)
    sent = sinks["remote"].report()
    if sent is None:
        return logged
    _, body = echoed(F.col("answer"))
    event = F.from_json(body.cast("string"), S.AUDIT_SCHEMA).alias("event")
    arrived = sent.where("delivered").select(F.lit("remote").alias("sink"), event)
    return logged.unionByName(arrived.select("sink", *[f"event.{c}" for c in S.AUDIT_COLUMNS]))


def stream_reports(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Each report interval, the latest sample and running poll count of every agent run."""
    root = root or new_run_dir(spark, "stream-reports")
    return T.run_reports(S.table_stream(spark, base, "runtime_samples"), S.table_stream(spark, base, "host_samples"),
                         root)
