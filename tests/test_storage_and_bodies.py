"""Display text, JSON rows, snapshots and outbound bodies, checked by exact values and round trips."""

from __future__ import annotations

import pytest

import gzip
import hashlib
import json
import math
import os

import model
from conftest import data_dir
from metricfold.functions import codecs
from metricfold.operators import state as S
from metricfold.plans import agent, jobs
from metricfold.sources import bodies as B

STATE_SCHEMA = "id string, mtype string, delta bigint, value double, hash string"
ODD_STATE = [("g1", "gauge", None, 42.0, None), ("g2", "gauge", 3, 1e-7, "h"), ("g3", "gauge", None, 2e23, ""),
             ("g4", "gauge", None, -0.0, None), ("g5", "gauge", None, float("inf"), None),
             ("g6", "gauge", None, float("-inf"), None), ("g7", "gauge", None, float("nan"), None),
             ("c1", "counter", -9223372036854775808, 0.0, None), ("c2", "counter", 0, None, "x"),
             ("bad", "counter", None, 1.0, None), ("Z", "gauge", None, 1.5, None), ("a", "gauge", None, 0.1, None)]


def test_display_text(spark):
    state = spark.createDataFrame(ODD_STATE, STATE_SCHEMA)
    lookups = spark.createDataFrame([(i, m, k) for i, (k, m, *_) in enumerate(ODD_STATE)] +
                                    [(100, "counter", "g1"), (101, "summary", "g1"), (102, "gauge", "nope")],
                                    "seq bigint, mtype string, id string")
    got = {r["seq"]: (r["status"], r["text"]) for r in S.lookup_values(state, lookups).collect()}
    texts = [got[i][1] for i in range(len(ODD_STATE))]
    assert texts == ["42", "0.0000001", "200000000000000000000000", "-0", "+Inf", "-Inf", "NaN",
                     "-9223372036854775808", "0", None, "1.5", "0.1"]
    assert got[9][0] == "bad_value"
    assert got[100] == ("not_found", None) and got[101] == ("bad_type", None) and got[102] == ("not_found", None)


def test_listing_is_in_byte_order(spark):
    state = spark.createDataFrame([("CPUutilization2", "gauge", None, 1.0, None),
                                   ("CPUutilization10", "gauge", None, 1.0, None),
                                   ("a", "gauge", None, 1.0, None), ("Z", "gauge", None, 1.0, None),
                                   ("é", "gauge", None, 1.0, None)], STATE_SCHEMA)
    rows = sorted(S.list_values(state).collect(), key=lambda r: r["n"])
    assert [r["id"] for r in rows] == ["CPUutilization10", "CPUutilization2", "Z", "a", "é"]


def test_metric_json(spark):
    state = spark.createDataFrame(ODD_STATE, STATE_SCHEMA)
    got = {r["id"]: json.loads(r["json"]) for r in S.metric_json_rows(state).collect()}
    assert got["g1"] == {"id": "g1", "type": "gauge", "value": 42.0}
    assert got["g2"] == {"id": "g2", "type": "gauge", "delta": 3, "value": 1e-7, "hash": "h"}
    assert got["g3"] == {"id": "g3", "type": "gauge", "value": 2e23}
    assert got["g5"]["value"] == "+Inf" and got["g7"]["value"] == "NaN"
    assert got["c1"] == {"id": "c1", "type": "counter", "delta": -9223372036854775808, "value": 0.0}


def _as_dict(rows):
    return {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in rows}


def test_snapshot_job_equals_state(spark):
    base = data_dir("sf0.01")
    back = _as_dict(jobs.snapshot_job(spark, base).collect())
    assert model.diff_states(back, _as_dict(jobs.read_state(spark, base).collect())) == []


def test_pack_json_batches(spark):
    updates = spark.createDataFrame([(1, 1, "b", "counter", 2, None, "h"), (1, 0, "a", "gauge", None, 1.5, None),
                                     (1, 0, "a", "gauge", None, 1.5, None), (2, 0, "n", "gauge", None, float("nan"), None)],
                                    "seq bigint, pos int, id string, mtype string, delta bigint, value double, hash string")
    got = {r["seq"]: r["body"] for r in B.pack_json_batches(updates).collect()}
    assert json.loads(got[1]) == [{"id": "a", "type": "gauge", "value": 1.5}, {"id": "b", "type": "counter", "delta": 2}]
    assert got[2] is None


def test_pack_proto_round_trip(spark):
    base = data_dir("odd")
    packed = jobs.pack_proto_batches(spark, base).collect()
    rows = spark.read.parquet(os.path.join(base, "metric_updates.parquet")).dropDuplicates(["seq", "pos"]).collect()
    want = {}
    for r in sorted(rows, key=lambda r: (r["seq"], r["pos"])):
        mtype = (model.trim(r["mtype"]) or "").lower()
        kind = 1 if mtype == "counter" else 0
        want.setdefault(r["seq"], []).append((r["id"] or "", kind, r["delta"] or 0,
                                              0.0 if r["value"] is None else r["value"]))
    for p in packed:
        got = codecs.decode_proto_batch(p["body"])
        assert len(got) == len(want[p["seq"]])
        for g, w in zip(got, want[p["seq"]]):
            assert g[:3] == w[:3] and model.same_float(g[3], w[3])


def test_protect_bodies_round_trip(spark):
    base = data_dir("sf0.01")
    plain = {r["seq"]: r["body"] for r in jobs.pack_json_batches(spark, base).collect() if r["body"] is not None}
    out = jobs.protect_bodies(spark, base).collect()
    assert len(out) == len(plain)
    for r in out:
        body = gzip.decompress(r["body"])
        assert body == plain[r["seq"]].encode("utf-8")
        assert r["digest"] == hashlib.sha256(body + b"k9-synthetic-digest-key").hexdigest()
        assert r["content_encoding"] == "gzip"


def test_agent_send_bodies_parse_to_report_rows(spark):
    base = data_dir("sf0.01")
    rows = {}
    for r in agent.agent_report_job(spark, base).collect():
        entry = {"id": r["id"], "type": r["mtype"]}
        entry.update({"delta": r["delta"]} if r["mtype"] == "counter" else {"value": r["value"]})
        rows.setdefault((r["source"], r["tick_ts"]), []).append(json.dumps(entry, sort_keys=True))
    sent = agent.agent_send_bodies(spark, base).collect()
    assert len(sent) == len(rows)
    for s in sent:
        items = json.loads(gzip.decompress(s["body"]))
        assert items[-1]["id"] == "PollCount"
        assert sorted(json.dumps(i, sort_keys=True) for i in items) == sorted(rows[(s["source"], s["tick_ts"])])
