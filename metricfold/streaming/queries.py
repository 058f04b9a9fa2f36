"""Structured Streaming versions of the server's work.

- :func:`run_current_values`: a streaming aggregation by id (no watermark; state never
  expires) whose changed rows are merged into a versioned state table.
- :func:`run_batch_upserts`: ``foreachBatch`` replaying each micro-batch's batches all or
  nothing against the state committed by the previous micro-batch, with optional timed
  snapshots and a last snapshot at shutdown.
- :func:`run_request_ingest`: the same over raw requests (admission, decoding, replay).
- :func:`run_audit_copy`: one streaming query and checkpoint per audit sink.

Every query keeps a checkpoint under its root folder, so a restart resumes where the last
committed micro-batch ended; outputs are versioned by batch id (see
:mod:`metricfold.streaming.store`) so a repeated micro-batch changes nothing.
"""

from __future__ import annotations

import functools
import os
import time
import uuid
from typing import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricfold.functions.columns import wrap_int64
from metricfold.operators.replay import replay_batches
from metricfold.operators.updates import clean_log, normalize, with_status
from metricfold.sources.delivery import RETRY_WAITS, Outbox, Post, json_requests
from metricfold.sources.state_store import STATE_SCHEMA
from metricfold.streaming.store import BucketedState, CommitLog

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start(writer, trigger_once: bool):
    return (writer.trigger(availableNow=True) if trigger_once else writer).start()


def _await(queries: list, timeout: float | None = None) -> None:
    """Wait until all ``queries`` have ended or ``timeout`` seconds are over, then stop them.

    One that fails doesn't stop the others; its error is raised at the end.
    """
    until = None if timeout is None else time.monotonic() + timeout
    failed = None
    for query in queries:
        try:
            if until is None:
                query.awaitTermination()
            else:
                query.awaitTermination(max(0.001, until - time.monotonic()))
        except StreamingQueryException as error:
            failed = failed or error
    for query in queries:
        if query.isActive:
            query.stop()
        failed = failed or query.exception()
    if failed is not None:
        raise failed


# ---------------------------------------------------------------- current values (single updates)

def current_values_aggregate(updates: DataFrame) -> DataFrame:
    """Streaming aggregate of per-row single updates, one row per id.

    Both types are aggregated side by side and the id's first valid row picks which one
    counts, so rows of the other type (rejected as single updates) never leak in.  Counter
    sums are exact decimals in the state store, wrapped to int64 on output.  A repeated
    ``(seq, pos)`` counts once, however late it comes: the state store remembers every key, and
    neither keys nor ids expire.
    """
    rows = updates.dropDuplicates(["seq", "pos"])
    rows = with_status(normalize(rows)).where(F.col("status") == "ok")
    order = F.struct("seq", "pos")
    is_counter = F.col("mtype") == "counter"
    is_gauge = F.col("mtype") == "gauge"
    per_id = rows.groupBy("id").agg(
        F.min_by(F.struct("mtype", "delta", "value", "hash"), order).alias("first"),
        F.sum(F.when(is_counter, F.col("delta").cast("decimal(38,0)"))).alias("counter_sum"),
        F.max_by(F.when(is_gauge, F.col("value")), F.when(is_gauge, order)).alias("gauge_last"),
    )
    counter = F.col("first.mtype") == "counter"
    return per_id.select(
        "id", F.col("first.mtype").alias("mtype"),
        F.when(counter, wrap_int64(F.col("counter_sum"))).otherwise(F.col("first.delta")).alias("delta"),
        F.when(counter, F.col("first.value")).otherwise(F.col("gauge_last")).alias("value"),
        F.col("first.hash").alias("hash"),
    )


def run_current_values(updates: DataFrame, root: str, trigger_once: bool = True,
                       timeout: float | None = None) -> DataFrame:
    """Run the single-update aggregate in update mode; returns the final state read back.

    Keys and sums are kept by RocksDB on the executors' disks, with changes saved to the checkpoint, so they are
    not bounded by memory.  Each micro-batch merges its changed ids into their buckets of the state.
    """
    spark = updates.sparkSession
    state = BucketedState(CommitLog(spark, root), root)

    def merge(changed: DataFrame, batch_id: int) -> None:
        changed = changed.persist()
        before = state.read(batch_id, changed).join(changed.select("id"), "id", "left_anti")
        state.commit(batch_id, before.unionByName(changed), _run_dir(root, batch_id))
        changed.unpersist()

    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider)
    spark.conf.set(provider, ROCKSDB)
    try:
        query = _start(current_values_aggregate(updates).writeStream.outputMode("update")
                       .option("checkpointLocation", os.path.join(root, "checkpoint")).foreachBatch(merge), trigger_once)
    finally:
        # A query keeps the settings it was started with.
        spark.conf.set(provider, before)
    _await([query], timeout)
    return state.read()


def _run_dir(root: str, batch_id: int) -> str:
    return os.path.join(root, "runs", f"b{batch_id}-{uuid.uuid4().hex[:8]}")


# ---------------------------------------------------------------- atomic batches

def _unseen(spark: SparkSession, log: CommitLog, batch_id: int, batch: DataFrame,
            outcomes: str = "outcomes") -> DataFrame:
    """Rows of ``batch`` whose ``seq`` no earlier micro-batch decided.

    Earlier outcomes are read with a filter on the micro-batch's ``seq`` range, which
    Parquet statistics push down, so older outcome files outside it are skipped.
    """
    dirs = log.run_dirs_below(batch_id)
    if not dirs:
        return batch
    bounds = batch.agg(F.min("seq").alias("lo"), F.max("seq").alias("hi")).collect()[0]
    if bounds["lo"] is None:
        return batch
    seen = (spark.read.parquet(*[os.path.join(d, outcomes) for d in dirs]).select("seq")
            .where(F.col("seq").between(bounds["lo"], bounds["hi"])))
    return batch.join(seen, "seq", "left_anti")


def run_request_ingest(initial_state: DataFrame, requests: DataFrame, root: str, ingest: Callable,
                       trigger_once: bool = True, timeout: float | None = None,
                       outcomes: str = "request_outcomes") -> DataFrame:
    """Run ``ingest(state, requests, run_dir)`` per micro-batch of raw requests; returns the final state.

    ``ingest`` is :func:`metricfold.plans.ingest.serve_requests` (or ``ingest_requests``)
    with its parameters bound; it writes state, quarantine, audit and one outcome per
    request (the ``outcomes`` folder) into ``run_dir``.  A request ``seq`` seen in an
    earlier micro-batch counts once.
    """
    spark = requests.sparkSession
    log = CommitLog(spark, root)
    state = BucketedState(log, root)
    state.start_from(initial_state)

    def apply(batch: DataFrame, batch_id: int) -> None:
        run_dir = _run_dir(root, batch_id)
        reqs = _unseen(spark, log, batch_id, batch, outcomes)
        reqs.write.parquet(os.path.join(run_dir, "input"))
        stored = functools.partial(state.read, batch_id)
        ing = ingest(stored, spark.read.parquet(os.path.join(run_dir, "input")), run_dir)
        state.commit(batch_id, (ing[0] if isinstance(ing, tuple) else ing).state, run_dir)

    query = _start(requests.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
                   .foreachBatch(apply), trigger_once)
    _await([query], timeout)
    return state.read()


# ---------------------------------------------------------------- audit fan-out

AUDIT_COLUMNS = ["ts", "metric_ids", "ip_address"]
AUDIT_SCHEMA = T.StructType([T.StructField("ts", T.LongType()),
                             T.StructField("metric_ids", T.ArrayType(T.StringType())),
                             T.StructField("ip_address", T.StringType())])


def run_audit_copy(events: DataFrame, root: str, sinks: dict[str, Post | None], trigger_once: bool = True,
                   timeout: float | None = None, waits=RETRY_WAITS) -> dict[str, str | Outbox]:
    """Copy an audit event stream to all sinks at the same time, each with its own query and checkpoint.

    ``sinks`` maps a sink name to ``None`` for the JSON-lines file log (the exactly-once
    file sink, appending under ``<root>/<name>/data``) or to a receiver, see :mod:`metricfold.sources.delivery`.
    Events for a receiver go through an outbox: what it does not accept stays there and is sent again with
    the next micro-batch, or at the start of the next call.  Returns the data folder of each file log and
    the outbox of each receiver.
    """
    out, queries = {}, []
    for name, post in sorted(sinks.items(), key=lambda sink: sink[1] is not None):
        base = os.path.join(root, name)
        writer = events.select(*AUDIT_COLUMNS).writeStream.option("checkpointLocation",
                                                                   os.path.join(base, "checkpoint"))
        if post is None:
            out[name] = os.path.join(base, "data")
            writer = writer.format("json").outputMode("append").option("path", out[name])
        else:
            out[name] = outbox = Outbox(events.sparkSession, os.path.join(base, "outbox"))
            outbox.send(post, waits=waits)
            writer = writer.foreachBatch(functools.partial(_forward, outbox, post, waits))
        queries.append(_start(writer, trigger_once))
    _await(queries, timeout)
    return out


def _forward(outbox: Outbox, post: Post, waits, events: DataFrame, batch_id: int) -> None:
    outbox.put(json_requests(events), f"b{batch_id}")
    outbox.send(post, waits=waits)
