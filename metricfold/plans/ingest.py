"""The server's write and read paths over a raw request log.

``requests -> admit -> decode -> validate -> replay against state -> state, outcomes, audit``.

Partitioning: admission and decoding are narrow (per request); the replay shuffles once by
``seq`` and folds by ``id`` with map-side partial aggregation; the merge with state is one
join by ``id`` between two tables of one row per id.  The admitted, decoded rows are
written once to the run folder so the Python decoders never run twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import materialize
from metricfold.operators.replay import replay_batches, rows_at_reads
from metricfold.operators.state import answer_text, judge_lookups, lookup_values
from metricfold.operators.updates import clean_log, normalize, single_updates
from metricfold.sources.requests import (
    LOOKUP_PATH,
    admit,
    decode_json_batches,
    decode_json_updates,
    decode_proto_batches,
    distinct_requests,
    in_subnet,
    lookups_from_requests,
    request_kind,
    typed_path_rows,
)
from metricfold.sources.sinks import read_audit_log, write_audit_log
from metricfold.sources.state_store import write_state

# The server's defaults for the trusted subnet and the digest key.
DEFAULT_CIDR = "10.0.0.0/8"
DEFAULT_KEY = "k9-synthetic-digest-key"

#: Reads the stored rows that share a part of the store with any of ``ids``, or all rows without them.
StoredState = Callable[..., DataFrame]

ALL_WRITES = ("json_batch", "json_update", "path", "grpc")


@dataclass
class Ingest:
    """Outputs of one ingest run; the frames are read back from what was written under ``run_dir``."""

    state: DataFrame
    outcomes: DataFrame
    audit: DataFrame
    quarantine: DataFrame
    run_dir: str


def decode_writes(admitted: DataFrame, kinds=ALL_WRITES) -> DataFrame:
    """Update rows of all admitted write requests, with request ``status`` ok or malformed."""
    parts = []
    if "json_batch" in kinds:
        parts.append(decode_json_batches(admitted))
    if "json_update" in kinds:
        parts.append(decode_json_updates(admitted))
    if "path" in kinds:
        parts.append(typed_path_rows(admitted.where(F.col("status") == "ok")))
    if "grpc" in kinds:
        parts.append(decode_proto_batches(admitted))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _write_kind(kinds) -> F.Column:
    path = F.col("path")
    cond = F.lit(False)
    if "json_batch" in kinds:
        cond = cond | ((F.col("transport") == "http") & (path == "/updates/"))
    if "json_update" in kinds:
        cond = cond | ((F.col("transport") == "http") & (path == "/update/"))
    if "path" in kinds:
        cond = cond | ((F.col("transport") == "http") & path.rlike(r"^/update/([^/]*)/([^/]*)/([^/]*)/?$"))
    if "grpc" in kinds:
        cond = cond | (F.col("transport") == "grpc")
    return cond


def ingest_requests(state: DataFrame | StoredState, requests: DataFrame, run_dir: str, cidr: str | None = DEFAULT_CIDR,
                    key: str | None = DEFAULT_KEY, unwrap=None, kinds=ALL_WRITES,
                    atomic_batches: bool = True, http_checks: bool = True) -> Ingest:
    """Run the write path over a request log and write state, outcomes, quarantine and audit under ``run_dir``.

    ``kinds`` picks the write routes (JSON batches, JSON single updates, path updates,
    gRPC).  With ``atomic_batches`` each request is an all-or-nothing batch replayed in
    ``seq`` order; otherwise rows are applied one by one.  Without ``http_checks`` only the
    subnet check runs (the gRPC path).
    """
    if http_checks:
        adm = admit(requests, cidr, key, unwrap)
    else:
        adm = distinct_requests(requests).withColumn(
            "status", F.when(in_subnet(F.col("real_ip"), cidr), "ok").otherwise("forbidden"))
    adm = materialize(adm.where(_write_kind(kinds)), os.path.join(run_dir, "admitted"))
    return ingest_admitted(state, adm, run_dir, kinds, atomic_batches)


def _decode_admitted(adm: DataFrame, run_dir: str, kinds) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Update rows of the admitted writes, the malformed requests, and those that hold no row."""
    admitted = adm.where(F.col("status") == "ok")
    decoded = materialize(decode_writes(admitted, kinds), os.path.join(run_dir, "decoded"))
    return (decoded.where(F.col("status") == "ok").drop("status"),
            decoded.where(F.col("status") == "malformed").select("seq", "status"),
            admitted.select("seq").join(decoded.select("seq"), "seq", "left_anti"))


def ingest_admitted(state: DataFrame | StoredState, adm: DataFrame, run_dir: str, kinds=ALL_WRITES,
                    atomic_batches: bool = True) -> Ingest:
    """The write path after admission: ``adm`` holds write requests with plain bodies and a ``status``.

    ``state`` may be a function that reads the part of the state that holds given ids; the new state then
    covers that part.
    """
    rows, malformed, empty = _decode_admitted(adm, run_dir, kinds)
    clean = clean_log(rows)
    if callable(state):
        state = state(ids=normalize(rows))
    if atomic_batches:
        rp = replay_batches(state, clean, empty_batches=empty)
        new_state, write_status, audit = rp.state, rp.outcomes, rp.audit
    else:
        new_state = single_updates(clean, state)
        from metricfold.operators.updates import row_outcomes

        write_status = row_outcomes(state, clean).select("seq", "status").unionByName(
            empty.select("seq", F.lit("ok").alias("status")))
        from metricfold.operators.replay import audit_events

        accepted = clean.join(write_status.where(F.col("status") == "ok"), "seq", "left_semi")
        audit = audit_events(clean, accepted.select("seq", "id", F.col("pos").alias("first_pos")))
    outcomes = (adm.where(F.col("status") != "ok").select("seq", "status")
                .unionByName(malformed).unionByName(write_status))
    outcomes = materialize(outcomes, os.path.join(run_dir, "outcomes"))
    quarantine = adm.join(outcomes.where(F.col("status") != "ok"), "seq", "left_semi").drop("status") \
        .join(outcomes, "seq")
    quarantine = materialize(quarantine, os.path.join(run_dir, "quarantine"))
    write_audit_log(audit, os.path.join(run_dir, "audit"))
    final = write_state(new_state, os.path.join(run_dir, "state"))
    if atomic_batches:
        rp.release()
    audit_back = read_audit_log(final.sparkSession, os.path.join(run_dir, "audit"))
    return Ingest(final, outcomes, audit_back, quarantine, run_dir)


def answer_lookups(state: DataFrame, requests: DataFrame, cidr: str | None = DEFAULT_CIDR,
                   key: str | None = DEFAULT_KEY, unwrap=None) -> DataFrame:
    """``(seq, status, text)`` for every admitted read request, answered against ``state``."""
    return answer_admitted_lookups(state, admit(requests, cidr, key, unwrap))


def answer_admitted_lookups(state: DataFrame, adm: DataFrame) -> DataFrame:
    """``(seq, status, text)`` for the admitted read requests among ``adm`` (requests with a ``status``)."""
    admitted = adm.where((F.col("status") == "ok") & (request_kind(F.col("path"), F.col("transport")) == "lookup"))
    lookups = lookups_from_requests(admitted.drop("status"))
    malformed = lookups.where(F.col("status") != "ok").select("seq", "status", F.lit(None).cast("string").alias("text"))
    answered = lookup_values(state, lookups.where(F.col("status") == "ok").select("seq", "mtype", "id"))
    return answered.unionByName(malformed)


def serve_requests(state: DataFrame | StoredState, requests: DataFrame, run_dir: str, cidr: str | None = DEFAULT_CIDR,
                   key: str | None = DEFAULT_KEY, unwrap=None) -> tuple[Ingest, DataFrame]:
    """The server over a whole request log: every write applied, one outcome written per request.

    Requests are admitted once.  Writes go through :func:`ingest_admitted` (state, write
    outcomes, quarantine and audit under ``run_dir``); reads are answered against ``state``
    as given and change nothing.  Returns the ingest and the per-request outcomes, also
    written to ``<run_dir>/request_outcomes``: writes take their batch status, lookups the
    status of their answer, listings ok, and other routes not_found.
    """
    adm = materialize(admit(requests, cidr, key, unwrap), os.path.join(run_dir, "admitted-all"))
    ing = ingest_admitted(state, adm.where(_write_kind(ALL_WRITES)), run_dir)
    reqs = adm.select("seq", "status", "path", "transport")
    kind = request_kind(F.col("path"), F.col("transport"))
    writes = ing.outcomes
    lookups = answer_admitted_lookups(state() if callable(state) else state, adm).select("seq", F.col("status").alias("lookup_status"))
    merged = (reqs.join(writes.select("seq", F.col("status").alias("write_status")), "seq", "left")
              .join(lookups, "seq", "left"))
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(kind == "write", F.col("write_status"))
              .when(kind == "lookup", F.col("lookup_status"))
              .when(kind == "listing", F.lit("ok"))
              .otherwise(F.lit("not_found")))
    outcomes = materialize(merged.select("seq", status.alias("status")), os.path.join(run_dir, "request_outcomes"))
    return ing, outcomes


def request_outcomes(state: DataFrame, requests: DataFrame, run_dir: str, cidr: str | None = DEFAULT_CIDR,
                     key: str | None = DEFAULT_KEY, unwrap=None) -> DataFrame:
    """One status per distinct request through admission, decoding, validation and replay."""
    return serve_requests(state, requests, run_dir, cidr, key, unwrap)[1]


def replay_answers(state: DataFrame, requests: DataFrame, run_dir: str, cidr: str | None = DEFAULT_CIDR,
                   key: str | None = DEFAULT_KEY, unwrap=None) -> DataFrame:
    """The answer to every distinct request, had the server taken the log in ``seq`` order.

    A read sees ``state`` and the accepted writes before it, none after it.  ``code`` is the HTTP status, or the
    gRPC code of gRPC requests.  ``text``, ``delta``, ``value`` and ``hash`` are those of the row that a read
    with status ok found, else NULL.
    """
    adm = materialize(admit(requests, cidr, key, unwrap), os.path.join(run_dir, "admitted"))
    kind = request_kind(F.col("path"), F.col("transport"))
    rows, malformed, empty = _decode_admitted(adm.where(_write_kind(ALL_WRITES)), run_dir, ALL_WRITES)
    replay = replay_batches(state, clean_log(rows), empty_batches=empty)

    reads = lookups_from_requests(adm.where((F.col("status") == "ok") & (kind == "lookup")).drop("status"))
    asked = reads.where("status = 'ok'").select("seq", "id", F.col("mtype").alias("asked"))
    found = judge_lookups(rows_at_reads(state, replay.accepted, asked))
    results = found.select("seq", "status", answer_text().alias("text"), "delta", "value", "hash")
    for unread in (replay.outcomes, malformed, reads.where("status <> 'ok'").select("seq", "status")):
        results = results.unionByName(unread, allowMissingColumns=True)

    status = (F.when(F.col("status") != "ok", F.col("status")).when(kind == "listing", "ok")
              .otherwise(F.coalesce("result", F.lit("not_found"))))
    by_path = (kind == "lookup") & (F.col("path") != LOOKUP_PATH)
    answers = adm.select("seq", "status", "path", "transport").join(results.withColumnRenamed("status", "result"), "seq", "left")
    answers = answers.withColumn("by_path", by_path).withColumn("status", status)
    answers = answers.select("seq", "status", _answer_code().alias("code"), "text", "delta", "value", "hash")
    answers = materialize(answers, os.path.join(run_dir, "answers"))
    replay.release()
    return answers


def _answer_code() -> Column:
    """HTTP status or gRPC code for a request's ``status``."""
    status = F.col("status")
    http = (F.when(status == "ok", 200).when(status == "forbidden", 403)
            .when(status.isin("missing_id", "not_found"), 404)
            .when((status == "type_conflict") | ((status == "bad_value") & F.col("by_path")), 500).otherwise(400))
    grpc = (F.when(status == "ok", 0).when(status == "forbidden", 7)
            .when(status.isin("type_conflict", "malformed"), 13).otherwise(3))
    return F.when(F.col("transport") == "grpc", grpc).otherwise(http)


def sender_report(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """One row per sender and status: number and share of the sender's requests, first and last time.

    Senders are taken as logged; an empty address is a sender of its own.
    """
    seen = distinct_requests(requests).select("seq", "client_ip", "ts").join(outcomes, "seq")
    per_status = seen.groupBy("client_ip", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
    share = F.col("requests") / F.sum("requests").over(Window.partitionBy("client_ip"))
    return per_status.select("client_ip", "status", "requests", share.alias("share"), "first_ts", "last_ts")
