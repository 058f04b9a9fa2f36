"""The operators' reports against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt
import json
import math
from collections import defaultdict

import pytest

import model
from compare import diff
from metricfold.operators import history as H
from metricfold.operators import replay as R
from test_replay_model import model_state_rows, table_rows

SCALES = pytest.mark.parametrize("scale", ["sf0.01", "odd"])
UTC = dt.timezone.utc


def accepted_of(base):
    """Normalized rows of accepted batches, in log order, by the one-row-at-a-time model."""
    updates = table_rows(base, "metric_updates")
    outcomes = model.replay_batches(model_state_rows(base), updates)[1]
    return [r for r in model.dedupe_sorted(updates) if outcomes[r["seq"]] == "ok"]


def utc(ts):
    return ts.replace(tzinfo=UTC) if ts.tzinfo is None else ts.astimezone(UTC)


def middle(values):
    return sorted(values)[(len(values) + 1) // 2 - 1]


def resent_of(updates):
    """Numbers of the batches that repeat a lower one within 15 s."""
    batches = defaultdict(dict)
    for r in updates:
        batches[r["seq"]].setdefault(r["pos"], r)
    seen, resent = defaultdict(list), set()
    for seq in sorted(batches):
        rows = batches[seq]
        value = {p: "nan" if r["value"] is not None and math.isnan(r["value"]) else r["value"] for p, r in rows.items()}
        key = frozenset((p, r["client_ip"], r["id"], r["mtype"], r["delta"], value[p], r["hash"]) for p, r in rows.items())
        at = min(r["ts"] for r in rows.values())
        if any(abs(at - other) <= dt.timedelta(seconds=15) for other in seen[key]):
            resent.add(seq)
        seen[key].append(at)
    return resent


def test_resent_batches_at_the_edges(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=UTC)
    rows = [(seq, 0, start + dt.timedelta(seconds=s), "10.0.0.1", i, "counter", delta, value, None) for seq, s, i, delta, value in [
        (1, 0, "a", 1, None), (2, 15, "a", 1, None),                # exactly 15 s later
        (3, 100, "b", 1, 0.0), (4, 90, "b", 1, -0.0),               # the higher number was sent first
        (5, 200, "c", 1, None), (6, 215.000001, "c", 1, None),      # too late
        (7, 300, None, 1, None), (8, 300, "", 1, None),             # NULL is no empty text
        (9, 400, "d", 1, float("nan")), (10, 401, "d", 1, float("nan")), (10, 401, "d", 1, float("nan"))]]
    updates = spark.createDataFrame(rows, "seq long, pos int, ts timestamp, client_ip string, id string, mtype string, "
                                          "delta long, value double, hash string")
    assert sorted(r["seq"] for r in H.resent_batches(updates).collect()) == [2, 4, 10]


def test_a_chain_of_conflicts_takes_no_rounds(spark):
    # Every batch sends its own id as a gauge and the next one's as a counter.
    rows = [(seq, f"m{seq + k}", t) for seq in range(100) for k, t in ((0, "gauge"), (1, "counter"))]
    candidates = spark.createDataFrame(rows, "seq long, id string, mtype string")
    state = spark.createDataFrame([], "id string, mtype string")
    decided, rounds = R.decide_batches(state, candidates)
    assert rounds == 0
    assert {r["seq"]: r["accepted"] for r in decided.collect()} == {seq: seq % 2 == 0 for seq in range(100)}


def test_rounds_and_one_task_decide_alike(spark):
    rows = [(seq, f"m{(seq * k) % 7}", "gauge" if (seq * seq + k) % 3 else "counter") for seq in range(1, 40) for k in (1, 2)]
    rows = list({(seq, i): (seq, i, t) for seq, i, t in rows}.values())
    candidates = spark.createDataFrame(rows, "seq long, id string, mtype string").cache()
    state = spark.createDataFrame([], "id string, mtype string")
    results = []
    for limit in (0, 800, 1 << 20):
        decided, rounds = R.decide_batches(state, candidates, one_task_bytes=limit)
        results.append({r["seq"]: r["accepted"] for r in decided.collect()})
        assert (rounds == 0) == (limit == 1 << 20)
    assert results[0] == results[1] == results[2] and len(results[0]) == 39
