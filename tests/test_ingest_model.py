"""The server's write path over a request log against a sequential Python walk of the same log."""

from __future__ import annotations

import gzip
import hashlib
import ipaddress
import os
import re
import urllib.parse
import zlib

import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from metricfold.functions import codecs
from metricfold.plans import jobs

KEY = b"k9-synthetic-digest-key"
NET = ipaddress.ip_network("10.0.0.0/8")
PATH_UPDATE = re.compile(r"^/update/([^/]*)/([^/]*)/([^/]*)/?$")


def admitted(r):
    ip = model.trim(r["real_ip"]) if r["real_ip"] is not None else None
    try:
        addr = ipaddress.ip_address(ip)
        ok = addr.version == 4 and addr in NET and "0" not in [p[:1] for p in ip.split(".") if len(p) > 1]
    except (ValueError, TypeError):
        ok = False
    if not ok:
        return "forbidden", None
    body = r["body"]
    if r["transport"] == "grpc":
        return "ok", body
    if r["content_encoding"] == "gzip":
        try:
            body = gzip.decompress(body)
        except (OSError, EOFError, zlib.error):
            return "bad_encoding", None
    if r["encrypted"]:
        return "bad_envelope", None
    if len(body) and r["digest"] != hashlib.sha256(body + KEY).hexdigest():
        return "bad_digest", None
    return "ok", body


def decode_segment(s):
    try:
        return urllib.parse.unquote(s, errors="strict")
    except UnicodeDecodeError:
        return s


def write_rows(r, body):
    """Update rows of one admitted write request, or None when its body is malformed, or [] for no write."""
    path, transport = r["path"], r["transport"]
    if transport == "grpc":
        ms = codecs.decode_proto_batch(body)
        if ms is None:
            return None
        return [{"id": model.trim(i), "mtype": "counter" if t == 1 else "gauge", "delta": d if t == 1 else None,
                 "value": None if t == 1 else v, "hash": None} for i, t, d, v in ms]
    if path == "/updates/":
        fs = codecs.decode_json_batch(body)
        return None if fs is None else [dict(f, mtype=f["type"]) for f in fs]
    if path == "/update/":
        f = codecs.decode_json_object(body)
        return None if f is None else [dict(f, mtype=f["type"])]
    m = PATH_UPDATE.match(path)
    if m:
        mtype, id_, text = (decode_segment(x) for x in m.groups())
        return [{"id": id_, "mtype": mtype, "text": text}]
    return "skip"


@pytest.mark.parametrize("scale", ["sf0.01"])
def test_server_ingest_matches_sequential_walk(spark, scale):
    base = data_dir(scale)
    reqs = {}
    for r in pq.read_table(os.path.join(base, "requests.parquet")).to_pylist():
        reqs.setdefault(r["seq"], r)
    updates, statuses, skipped = [], {}, set()
    path_seqs = []
    for seq in sorted(reqs):
        r = reqs[seq]
        status, body = admitted(r)
        if status != "ok":
            statuses[seq] = status
            continue
        rows = write_rows(r, body)
        if rows is None:
            statuses[seq] = "malformed"
        elif rows == "skip" or (rows and "text" in rows[0]):
            skipped.add(seq)
            if rows != "skip":
                path_seqs.append(seq)
        else:
            for pos, f in enumerate(rows):
                updates.append({"seq": seq, "pos": pos, "id": f["id"], "mtype": f["mtype"], "delta": f["delta"],
                                "value": f["value"], "hash": f["hash"]})
    # Path updates are typed by the Spark parser, which has its own exact tests.
    typed = {r["seq"]: r for r in jobs.type_text_values(spark, base).collect()}
    for seq in path_seqs:
        t = typed[seq]
        updates.append({"seq": seq, "pos": 0, "id": t["id"], "mtype": t["mtype"], "delta": t["delta"],
                        "value": t["value"], "hash": None})
    state_rows = pq.read_table(os.path.join(base, "metric_state.parquet")).to_pylist()
    for s in state_rows:
        s["hash"] = s["hash"] or None
    want_state, want_outcomes = model.replay_batches(state_rows, updates)
    got_state = {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")}
                 for r in jobs.server_ingest(spark, base).collect()}
    assert model.diff_states(got_state, want_state) == []
    got = {r["seq"]: r["status"] for r in jobs.request_outcomes(spark, base).collect()}
    for seq, status in statuses.items():
        assert got[seq] == status, seq
    for seq, status in want_outcomes.items():
        assert got[seq] == status, seq
    written = {u["seq"] for u in updates}
    for seq in reqs:
        r = reqs[seq]
        if seq not in statuses and seq not in written and r["path"] == "/updates/":
            assert got[seq] == "ok", seq


def walk(base, kinds, spark=None):
    """Update rows per admitted write request of the given kinds, in seq order (the Python walk)."""
    reqs = {}
    for r in pq.read_table(os.path.join(base, "requests.parquet")).to_pylist():
        reqs.setdefault(r["seq"], r)
    updates = []
    for seq in sorted(reqs):
        r = reqs[seq]
        kind = ("grpc" if r["transport"] == "grpc" else "json_update" if r["path"] == "/update/"
                else "json_batch" if r["path"] == "/updates/" else "other")
        if kind not in kinds:
            continue
        if kind == "grpc":
            status, body = admitted(dict(r, transport="grpc"))
        else:
            status, body = admitted(r)
        if status != "ok":
            continue
        rows = write_rows(r, body)
        if rows is None or rows == "skip":
            continue
        for pos, f in enumerate(rows):
            updates.append({"seq": seq, "pos": pos, "id": f["id"], "mtype": f["mtype"], "delta": f["delta"],
                            "value": f["value"], "hash": f["hash"]})
    return updates


def state_rows_of(base):
    rows = pq.read_table(os.path.join(base, "metric_state.parquet")).to_pylist()
    for s in rows:
        s["hash"] = s["hash"] or None
    return rows


def as_state(df):
    return {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in df.collect()}


def test_json_update_ingest_applies_rows_alone(spark):
    base = data_dir("sf0.01")
    want = model.single_updates(state_rows_of(base), walk(base, {"json_update"}))
    assert model.diff_states(as_state(jobs.json_update_ingest(spark, base)), want) == []


def test_grpc_ingest_replays_batches(spark):
    base = data_dir("sf0.01")
    want, _ = model.replay_batches(state_rows_of(base), walk(base, {"grpc"}))
    assert model.diff_states(as_state(jobs.grpc_ingest(spark, base)), want) == []


def test_json_batch_ingest_replays_batches(spark):
    base = data_dir("odd")
    want, _ = model.replay_batches(state_rows_of(base), walk(base, {"json_batch"}))
    assert model.diff_states(as_state(jobs.json_batch_ingest(spark, base)), want) == []


def test_restore_then_upsert(spark):
    import json

    base = data_dir("sf0.001")
    snaps = pq.read_table(os.path.join(base, "snapshots.parquet")).to_pylist()
    readable = []
    for s in snaps:
        text = s["body"].strip()
        try:
            rows = json.loads(text) if text else []
        except ValueError:
            continue
        readable.append((s["taken_at"], s["snap_id"], rows))
    _, _, chosen = max(readable, key=lambda t: (t[0], t[1]))
    restored = [{"id": r.get("id"), "mtype": r.get("type"), "delta": r.get("delta"),
                 "value": None if r.get("value") is None else float(r["value"]), "hash": r.get("hash")} for r in chosen]
    want, _ = model.replay_batches(restored, pq.read_table(os.path.join(base, "metric_updates.parquet")).to_pylist())
    assert model.diff_states(as_state(jobs.restore_then_upsert(spark, base)), want) == []
    assert model.diff_states(as_state(jobs.restore_state(spark, base)),
                             {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in restored}) == []
