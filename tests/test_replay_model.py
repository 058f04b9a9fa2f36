"""Batch replay and single updates against a one-row-at-a-time Python model of the server."""

from __future__ import annotations

import math
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from metricfold.operators import replay as R
from metricfold.operators import updates as U
from metricfold.plans import jobs

UPDATE_SCHEMA = "seq bigint, pos int, id string, mtype string, delta bigint, value double, hash string"
STATE_SCHEMA = "id string, mtype string, delta bigint, value double, hash string"


def table_rows(base, name):
    return pq.read_table(os.path.join(base, f"{name}.parquet")).to_pylist()


def state_dict(df):
    return {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in df.collect()}


def model_state_rows(base):
    rows = table_rows(base, "metric_state")
    for r in rows:
        r["hash"] = None if r["hash"] == "" else r["hash"]
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_batches_matches_model(spark, scale):
    base = data_dir(scale)
    want_state, want_outcomes = model.replay_batches(model_state_rows(base), table_rows(base, "metric_updates"))
    got = state_dict(jobs.upsert_batches(spark, base))
    assert model.diff_states(got, want_state) == []
    outcomes = {r["seq"]: r["status"] for r in jobs.batch_log_outcomes(spark, base).collect()}
    assert outcomes == want_outcomes


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_upsert_each_matches_model(spark, scale):
    base = data_dir(scale)
    want = model.single_updates(model_state_rows(base), table_rows(base, "metric_updates"))
    assert model.diff_states(state_dict(jobs.upsert_each(spark, base)), want) == []


def test_running_state_ends_at_final_state(spark):
    base = data_dir("sf0.01")
    final = state_dict(jobs.upsert_batches(spark, base))
    running = jobs.running_state(spark, base)
    last = running.groupBy("id").agg(F.max_by(F.struct("mtype", "delta", "value"), "seq").alias("r")).collect()
    for row in last:
        want = final[row["id"]]
        assert (row["r"]["mtype"], row["r"]["delta"]) == (want["mtype"], want["delta"])
        assert model.same_float(row["r"]["value"], want["value"])


def test_running_state_matches_model_after_each_batch(spark):
    base = data_dir("sf0.01")
    state = {s["id"]: dict(s) for s in model_state_rows(base)}
    batches = {}
    for r in model.dedupe_sorted(table_rows(base, "metric_updates")):
        batches.setdefault(r["seq"], []).append(r)
    _, outcomes = model.replay_batches(model_state_rows(base), table_rows(base, "metric_updates"))
    want = {}
    for seq in sorted(batches):
        if outcomes[seq] != "ok":
            continue
        single = {}
        for r in batches[seq]:
            if r["id"] not in single:
                single[r["id"]] = dict(r)
            elif r["mtype"] == "counter":
                single[r["id"]]["delta"] = model.wrap(single[r["id"]]["delta"] + r["delta"])
            else:
                single[r["id"]]["value"] = r["value"]
        for f in single.values():
            model.apply(state, f)
            cur = state[f["id"]]
            want[(seq, f["id"])] = (cur["mtype"], cur["delta"], cur["value"])
    got = {(r["seq"], r["id"]): (r["mtype"], r["delta"], r["value"]) for r in jobs.running_state(spark, base).collect()}
    assert set(got) == set(want)
    for k, (m, d, v) in want.items():
        assert got[k][:2] == (m, d), k
        assert model.same_float(got[k][2], v), k


def _replay(spark, state, updates):
    s = spark.createDataFrame(state, STATE_SCHEMA)
    u = spark.createDataFrame(updates, UPDATE_SCHEMA)
    rp = R.replay_batches(s, U.clean_log(u))
    return state_dict(rp.state), {r["seq"]: r["status"] for r in rp.outcomes.collect()}


def test_rejected_batch_fixes_no_type(spark):
    # Batch 2 fails on a, so it never fixes b as a counter and batch 3 is accepted.
    updates = [(1, 0, "a", "gauge", None, 1.0, None),
               (2, 0, "a", "counter", 1, None, None), (2, 1, "b", "counter", 1, None, None),
               (3, 0, "b", "gauge", None, 2.0, None)]
    state, outcomes = _replay(spark, [], updates)
    assert outcomes == {1: "ok", 2: "type_conflict", 3: "ok"}
    assert state == {"a": {"mtype": "gauge", "delta": None, "value": 1.0, "hash": None},
                     "b": {"mtype": "gauge", "delta": None, "value": 2.0, "hash": None}}


def test_conflict_chain_takes_one_round_per_link(spark):
    # Each batch contests the id of the next, so batches alternate between accepted and rejected.
    updates = []
    for i in range(6):
        kind = "gauge" if i % 2 == 0 else "counter"
        updates.append((i, 0, f"x{i}", kind, 1 if kind == "counter" else None, 1.0 if kind == "gauge" else None, None))
        other = "counter" if kind == "gauge" else "gauge"
        updates.append((i, 1, f"x{i + 1}", other, 1 if other == "counter" else None,
                        1.0 if other == "gauge" else None, None))
    state, outcomes = _replay(spark, [], updates)
    want_state, want_outcomes = model.replay_batches([], [dict(zip(
        ["seq", "pos", "id", "mtype", "delta", "value", "hash"], u)) for u in updates])
    assert outcomes == want_outcomes
    assert model.diff_states(state, want_state) == []


def test_examples_of_batch_rules(spark):
    # Later gauge wins; counters add with 64-bit wrap; an empty-id row rejects its whole batch.
    updates = [(1, 0, "a", "gauge", None, 1.0, "h1"), (2, 0, "a", "gauge", None, 5.0, "h2"),
               (3, 0, "c", "counter", 9223372036854775807, None, None), (4, 0, "c", "counter", 1, None, None),
               (5, 0, " ", "gauge", None, 1.0, None), (5, 1, "d", "gauge", None, 1.0, None),
               (6, 0, "e", " Counter\t", 3, None, None), (6, 1, "e", "counter", 4, None, None)]
    state, outcomes = _replay(spark, [("z", "gauge", None, 0.5, None)], updates)
    assert outcomes == {1: "ok", 2: "ok", 3: "ok", 4: "ok", 5: "missing_id", 6: "ok"}
    assert state["a"] == {"mtype": "gauge", "delta": None, "value": 5.0, "hash": "h1"}
    assert state["c"]["delta"] == -9223372036854775808
    assert state["e"]["delta"] == 7
    assert "d" not in state and state["z"]["value"] == 0.5


def test_state_type_wins_over_batch(spark):
    updates = [(1, 0, "g", "counter", 1, None, None), (2, 0, "g", "gauge", None, 3.0, None)]
    state, outcomes = _replay(spark, [("g", "gauge", None, 1.0, None)], updates)
    assert outcomes == {1: "type_conflict", 2: "ok"}
    assert state["g"]["value"] == 3.0


def test_upsert_text_matches_model(spark):
    base = data_dir("sf0.01")
    typed = sorted((r.asDict() for r in jobs.type_text_values(spark, base).collect() if r["status"] == "ok"),
                   key=lambda r: r["seq"])
    rows = [dict(r, pos=0, hash=None) for r in typed]
    want = model.single_updates(model_state_rows(base), rows)
    assert model.diff_states(state_dict(jobs.upsert_text(spark, base)), want) == []


def _text(mtype, delta, value):
    import numpy as np

    if mtype == "counter":
        return str(delta)
    if math.isnan(value):
        return "NaN"
    if math.isinf(value):
        return "+Inf" if value > 0 else "-Inf"
    return np.format_float_positional(value, unique=True, trim="-")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_lookup_values_match_python(spark, scale):
    base = data_dir(scale)
    state = {s["id"]: s for s in model_state_rows(base)}
    want = {}
    for r in table_rows(base, "metric_lookups"):
        if r["seq"] in want:
            continue
        mtype = None if r["mtype"] is None else model.trim(r["mtype"]).lower()
        id_ = model.trim(r["id"])
        s = state.get(id_)
        if mtype not in ("gauge", "counter"):
            want[r["seq"]] = ("bad_type", None)
        elif s is None or s["mtype"] != mtype:
            want[r["seq"]] = ("not_found", None)
        elif (mtype == "counter" and s["delta"] is None) or (mtype == "gauge" and s["value"] is None):
            want[r["seq"]] = ("bad_value", None)
        else:
            want[r["seq"]] = ("ok", _text(mtype, s["delta"], s["value"]))
    got = {r["seq"]: (r["status"], r["text"]) for r in jobs.lookup_values(spark, base).collect()}
    assert got == want
