"""Jobs over a folder of input tables, one function per job, each taking ``(spark, base_dir)``.

``base_dir`` holds ``<table>.parquet`` for the tables a job reads (``metric_updates``,
``metric_state``, ``metric_lookups``, ``requests``, ``snapshots``, ``runtime_samples``,
``host_samples``, ``report_ticks``, ``audit_events``).  Jobs that write (state tables,
outcomes, audit logs, snapshots) do so in a fresh folder below ``spark.checkpoint.dir``
and return what they wrote, read back.
"""

from __future__ import annotations

import logging
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir, read_table
from metricfold.operators import replay as R
from metricfold.operators import state as S
from metricfold.operators import updates as U
from metricfold.plans import ingest as I
from metricfold.sources import bodies as B
from metricfold.sources import requests as Q
from metricfold.sources import snapshots as N
from metricfold.sources import jdbc as J
from metricfold.sources.delivery import Outbox, Post, echo, json_requests
from metricfold.sources.sinks import write_audit_log
from metricfold.sources.state_store import read_state as read_state_files
from metricfold.sources.state_store import write_state

LOG = logging.getLogger("metricfold")


def _updates(spark, base):
    return read_table(spark, base, "metric_updates")


def _state(spark, base):
    return S.state_frame(read_table(spark, base, "metric_state"))


def _requests(spark, base):
    return read_table(spark, base, "requests")


# ------------------------------------------------------------------ update log

def normalize(spark: SparkSession, base: str) -> DataFrame:
    """Update rows cleaned: type trimmed and lower-cased, id and hash trimmed, empty hash NULL."""
    return U.normalize(_updates(spark, base)).select("seq", "pos", "id", "mtype", "delta", "value", "hash")


def validate(spark: SparkSession, base: str) -> DataFrame:
    """Validity status of each distinct update row."""
    return U.validate(_updates(spark, base))


def check_widths(spark: SparkSession, base: str) -> DataFrame:
    """too_long where an id or hash would not fit the relational store's columns."""
    return U.check_widths(_updates(spark, base))


def counter_totals(spark: SparkSession, base: str) -> DataFrame:
    """Sum of counter deltas per id over the whole log."""
    return U.counter_totals(_updates(spark, base))


def latest_gauges(spark: SparkSession, base: str) -> DataFrame:
    """Last gauge value per id over the whole log."""
    return U.latest_gauges(_updates(spark, base))


def fold_updates(spark: SparkSession, base: str) -> DataFrame:
    """Each batch's valid rows merged into one row per id."""
    return U.fold_updates(_updates(spark, base))


def type_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Ids a batch sends under both types."""
    return U.type_conflicts(_updates(spark, base))


def batch_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Status of each batch from its own rows."""
    return U.batch_outcomes(_updates(spark, base))


def distinct_ids(spark: SparkSession, base: str) -> DataFrame:
    """Distinct ids of each batch in first-seen order."""
    return U.distinct_ids(_updates(spark, base))


def first_seen_order(spark: SparkSession, base: str) -> DataFrame:
    """Folded batch rows numbered by first appearance."""
    return U.first_seen_order(U.fold_updates(_updates(spark, base)))


def current_values(spark: SparkSession, base: str) -> DataFrame:
    """Current value of every metric from the log alone, row by row."""
    return U.current_values(_updates(spark, base))


def upsert_each(spark: SparkSession, base: str) -> DataFrame:
    """State after applying every row as an independent single update; writes outcomes and state."""
    run = new_run_dir(spark, "upsert-each")
    state = _state(spark, base)
    clean = materialize(U.clean_log(_updates(spark, base)), os.path.join(run, "rows"))
    materialize(U.row_outcomes(state, clean), os.path.join(run, "outcomes"))
    return write_state(U.single_updates(clean, state), os.path.join(run, "state"))


def _replay(spark, base, state=None, run=None):
    run = run or new_run_dir(spark, "upsert-batches")
    state = _state(spark, base) if state is None else state
    rp = R.replay_batches(state, U.clean_log(_updates(spark, base)))
    return rp, run


def upsert_batches(spark: SparkSession, base: str) -> DataFrame:
    """State after replaying the logged batches all or nothing; writes state, outcomes and audit."""
    rp, run = _replay(spark, base)
    materialize(rp.outcomes, os.path.join(run, "outcomes"))
    write_audit_log(rp.audit, os.path.join(run, "audit"))
    state = write_state(rp.state, os.path.join(run, "state"))
    rp.release()
    return state


def batch_log_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One status per logged batch after replay against the state."""
    rp, run = _replay(spark, base)
    outcomes = materialize(rp.outcomes, os.path.join(run, "outcomes"))
    rp.release()
    return outcomes


def running_state(spark: SparkSession, base: str) -> DataFrame:
    """The row a read would see for each touched id right after each accepted batch."""
    rp, run = _replay(spark, base)
    accepted = materialize(rp.accepted, os.path.join(run, "accepted"))
    rp.release()
    return R.running_state(_state(spark, base), accepted)


def plan_changes(spark: SparkSession, base: str) -> DataFrame:
    """Each folded batch row classified as create, update or type_conflict against state as given."""
    return S.plan_changes(_state(spark, base), U.fold_updates(_updates(spark, base)))


def _valid_rows(spark, base):
    return U.clean_log(_updates(spark, base)).where(F.col("status") == "ok")


def insert_new(spark: SparkSession, base: str) -> DataFrame:
    """Strict insert of the valid update rows: already_exists for stored or repeated ids."""
    run = new_run_dir(spark, "insert-new")
    statuses, new_state = S.insert_new(_state(spark, base), _valid_rows(spark, base))
    statuses = materialize(statuses, os.path.join(run, "statuses"))
    write_state(new_state, os.path.join(run, "state"))
    return statuses


def replace_existing(spark: SparkSession, base: str) -> DataFrame:
    """Strict whole-row overwrite by the last valid row per id: not_found for unknown ids."""
    run = new_run_dir(spark, "replace-existing")
    statuses, new_state = S.replace_existing(_state(spark, base), _valid_rows(spark, base))
    statuses = materialize(statuses, os.path.join(run, "statuses"))
    write_state(new_state, os.path.join(run, "state"))
    return statuses


# ------------------------------------------------------------------ state reads

def read_state(spark: SparkSession, base: str) -> DataFrame:
    """Full scan of the stored state."""
    return read_state_files(spark, os.path.join(base, "metric_state.parquet"))


def select_ids(spark: SparkSession, base: str) -> DataFrame:
    """Stored rows for the ids named in the lookup log."""
    return S.select_ids(_state(spark, base), read_table(spark, base, "metric_lookups"))


def lookup_values(spark: SparkSession, base: str) -> DataFrame:
    """Display text answer for each logged lookup."""
    lookups = S.normalize_lookups(read_table(spark, base, "metric_lookups"))
    return S.lookup_values(_state(spark, base), lookups)


def lookup_rows(spark: SparkSession, base: str) -> DataFrame:
    """Full stored row answer for each logged lookup."""
    lookups = S.normalize_lookups(read_table(spark, base, "metric_lookups"))
    return S.lookup_rows(_state(spark, base), lookups)


def metric_json(spark: SparkSession, base: str) -> DataFrame:
    """Each stored metric as a JSON object."""
    return S.metric_json_rows(_state(spark, base))


def list_values(spark: SparkSession, base: str) -> DataFrame:
    """Every stored id with its display text, sorted in byte order."""
    return S.list_values(_state(spark, base))


# ------------------------------------------------------------------ snapshots

def snapshot_job(spark: SparkSession, base: str, path: str | None = None) -> DataFrame:
    """Save the whole state as one snapshot and return it read back.

    It replaces any earlier snapshot at ``path``, by default a new folder.
    """
    path = path or os.path.join(new_run_dir(spark, "snapshot"), "snapshot")
    written = N.write_snapshot(_state(spark, base), path)
    LOG.info("snapshot at %s: %d rows written", path, written)
    return N.read_saved_snapshot(spark, path)


def read_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """Each stored snapshot body as state rows, without validation."""
    return N.read_snapshot_bodies(read_table(spark, base, "snapshots"))


def restore_state(spark: SparkSession, base: str) -> DataFrame:
    """The newest readable snapshot strictly inserted into empty state (no rows if an id repeats)."""
    rows, dups = N.restore_rows(read_table(spark, base, "snapshots"))
    if not dups.isEmpty():
        return rows.limit(0)
    return rows


def restore_then_upsert(spark: SparkSession, base: str) -> DataFrame:
    """Restart: restore the newest readable snapshot, then replay the update log onto it."""
    run = new_run_dir(spark, "restore-then-upsert")
    rows, dups = N.restore_rows(read_table(spark, base, "snapshots"))
    if not dups.isEmpty():
        raise ValueError("the chosen snapshot repeats an id; refusing to restore it")
    restored = materialize(rows, os.path.join(run, "restored"))
    rp, _ = _replay(spark, base, state=restored, run=run)
    materialize(rp.outcomes, os.path.join(run, "outcomes"))
    write_audit_log(rp.audit, os.path.join(run, "audit"))
    state = write_state(rp.state, os.path.join(run, "state"))
    rp.release()
    return state


# ------------------------------------------------------------------ requests

def filter_subnet(spark: SparkSession, base: str) -> DataFrame:
    """Seqs of requests whose real address lies in the trusted subnet."""
    return Q.filter_subnet(_requests(spark, base), I.DEFAULT_CIDR).select("seq")


def inflate_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Request bodies gunzipped where sent as gzip."""
    return Q.inflate_bodies(_requests(spark, base))


def open_envelopes(spark: SparkSession, base: str) -> DataFrame:
    """Encrypted bodies opened with the configured key unwrapper (none here, so none opens)."""
    return Q.open_envelopes(_requests(spark, base), None)


def verify_digests(spark: SparkSession, base: str) -> DataFrame:
    """Digest check of each opened http body."""
    return Q.verify_digests(_requests(spark, base), I.DEFAULT_KEY)


def body_digest(spark: SparkSession, base: str) -> DataFrame:
    """Digest of each opened http body with the shared key."""
    return Q.body_digests(_requests(spark, base), I.DEFAULT_KEY)


def admission_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Admission status of every request; rejected requests are quarantined with their status."""
    run = new_run_dir(spark, "admission")
    adm = materialize(Q.admit(_requests(spark, base), I.DEFAULT_CIDR, I.DEFAULT_KEY), os.path.join(run, "admitted"))
    materialize(adm.where(F.col("status") != "ok"), os.path.join(run, "quarantine"))
    return adm.select("seq", "status")


def _plain_not_encrypted(spark, base):
    return Q.plain_http(_requests(spark, base)).where(~F.col("encrypted"))


def read_json_batches(spark: SparkSession, base: str) -> DataFrame:
    """JSON array bodies decoded into ordered update rows."""
    rows = Q.decode_json_batches(_plain_not_encrypted(spark, base))
    return rows.select("seq", "pos", "id", "mtype", "delta", "value", "hash", "status")


def read_json_updates(spark: SparkSession, base: str) -> DataFrame:
    """Single-update JSON bodies decoded into one row each."""
    rows = Q.decode_json_updates(_plain_not_encrypted(spark, base))
    return rows.select("seq", "id", "mtype", "delta", "value", "hash", "status")


def read_path_updates(spark: SparkSession, base: str) -> DataFrame:
    """Path updates parsed into text updates."""
    return Q.read_path_updates(_requests(spark, base))


def type_text_values(spark: SparkSession, base: str) -> DataFrame:
    """Path update text typed into a delta or value, with a status."""
    typed = Q.type_text_values(Q.path_updates(Q.distinct_requests(_requests(spark, base))))
    return typed.select("seq", "id", "mtype", "delta", "value", "status")


def read_proto_batches(spark: SparkSession, base: str) -> DataFrame:
    """Protobuf batch bodies decoded into ordered update rows."""
    rows = Q.decode_proto_batches(Q.distinct_requests(_requests(spark, base)))
    return rows.select("seq", "pos", "id", "mtype", "delta", "value", "hash", "status")


def read_lookups(spark: SparkSession, base: str) -> DataFrame:
    """Read requests turned into (type, id) lookups; sealed or undecodable bodies are malformed."""
    return Q.lookups_from_requests(Q.plain_http(_requests(spark, base)))


def upsert_text(spark: SparkSession, base: str) -> DataFrame:
    """Path updates with text values applied as independent single updates."""
    run = new_run_dir(spark, "upsert-text")
    typed = Q.typed_path_rows(Q.distinct_requests(_requests(spark, base))).drop("status")
    clean = U.clean_log(typed)
    return write_state(U.single_updates(clean, _state(spark, base)), os.path.join(run, "state"))


def server_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The whole write path over the request log; writes state, one outcome per request, quarantine and audit."""
    run = new_run_dir(spark, "server-ingest")
    return I.serve_requests(_state(spark, base), _requests(spark, base), run)[0].state


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """One status per request through admission, decoding, validation and replay."""
    run = new_run_dir(spark, "request-outcomes")
    return I.request_outcomes(_state(spark, base), _requests(spark, base), run)


def replay_answers(spark: SparkSession, base: str) -> DataFrame:
    """The answer to every request of the log, each read seeing exactly the writes before it."""
    return I.replay_answers(_state(spark, base), _requests(spark, base), new_run_dir(spark, "replay-answers"))


def json_batch_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The JSON batch write path alone."""
    run = new_run_dir(spark, "json-batch-ingest")
    return I.ingest_requests(_state(spark, base), _requests(spark, base), run, kinds=("json_batch",)).state


def json_update_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The single-update JSON write path alone, each request applied on its own."""
    run = new_run_dir(spark, "json-update-ingest")
    return I.ingest_requests(_state(spark, base), _requests(spark, base), run, kinds=("json_update",),
                             atomic_batches=False).state


def grpc_ingest(spark: SparkSession, base: str) -> DataFrame:
    """The protobuf write path alone (subnet check only)."""
    run = new_run_dir(spark, "grpc-ingest")
    return I.ingest_requests(_state(spark, base), _requests(spark, base), run, kinds=("grpc",),
                             http_checks=False).state


def lookup_job(spark: SparkSession, base: str) -> DataFrame:
    """Every admitted read request answered with the stored value's text."""
    return I.answer_lookups(_state(spark, base), _requests(spark, base))


# ------------------------------------------------------------------ outbound bodies

def pack_json_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each logged batch as one JSON array body, as an agent sends it."""
    return B.pack_json_batches(_updates(spark, base))


def pack_proto_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each logged batch as one protobuf body."""
    return B.pack_proto_batches(_updates(spark, base))


def protect_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Each packed JSON batch body digested with the shared key and gzipped."""
    return B.protect(B.pack_json_batches(_updates(spark, base)), I.DEFAULT_KEY)


# ------------------------------------------------------------------ relational store and delivery

def touched_rows(replay: R.Replay) -> DataFrame:
    """Final rows of the ids that accepted batches changed: what a relational store must upsert."""
    return replay.state.join(replay.accepted.select("id").distinct(), "id", "left_semi")


def upsert_log_to_jdbc(spark: SparkSession, base: str, url: str, table: str, properties: dict | None = None,
                       value_as_text: bool = False, column_types: str | None = None, readers: int = 16) -> DataFrame:
    """Replay the update log against the table's current rows and upsert the changed ids in one transaction.

    ``value_as_text`` and ``column_types`` must match how the table stores its columns (see
    :func:`metricfold.sources.jdbc.write_table`).  ``readers`` tasks read the table side by side.
    """
    ranges = J.id_ranges(_updates(spark, base), readers)
    current = S.state_frame(J.read_state_table(spark, url, table, properties, ranges))
    run = new_run_dir(spark, "jdbc-upsert")
    current = materialize(current, os.path.join(run, "before"))
    rp = R.replay_batches(current, U.clean_log(_updates(spark, base)))
    J.upsert_state(materialize(touched_rows(rp), os.path.join(run, "changes")), url, table, properties,
                   value_as_text=value_as_text, column_types=column_types)
    rp.release()
    return J.read_state_table(spark, url, table, properties, ranges)


def deliver(spark: SparkSession, base: str, post: Post = echo, root: str | None = None) -> DataFrame:
    """Every audit event sent to a receiver with retries; one row per event with its status, attempts and delivery.

    ``post`` is the receiver, for example :func:`metricfold.sources.delivery.http_post`; without one the events
    go to a trial receiver that accepts them all.  Called again with the same ``root``, the job sends what has not
    arrived yet.
    """
    outbox = Outbox(spark, os.path.join(root or new_run_dir(spark, "deliver"), "outbox"))
    outbox.put(json_requests(read_table(spark, base, "audit_events")), "events")
    if not outbox.send(post):
        LOG.warning("some events have not arrived; they stay in %s", outbox.path)
    return outbox.report().drop("headers", "body", "answer")


def audit_trail(spark: SparkSession, base: str) -> DataFrame:
    """Who changed which ids, and when: the audit log that the server's write path leaves for the request log."""
    run = new_run_dir(spark, "audit-trail")
    return I.ingest_requests(_state(spark, base), _requests(spark, base), run).audit
