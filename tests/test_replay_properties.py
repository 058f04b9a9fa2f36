"""Batch replay on random logs full of type conflicts, against the model and split in two."""

from __future__ import annotations

import random

import pytest

import model
from metricfold.operators import replay as R
from metricfold.operators import updates as U

UPDATE_SCHEMA = "seq bigint, pos int, id string, mtype string, delta bigint, value double, hash string"
STATE_SCHEMA = "id string, mtype string, delta bigint, value double, hash string"


def random_log(rng: random.Random, batches: int, ids: int):
    rows = []
    for seq in range(batches):
        for pos in range(rng.randint(0, 4)):
            id_ = f"m{rng.randrange(ids)}"
            kind = rng.choice(["gauge", "counter", "counter", " Gauge ", "bogus"])
            delta = rng.choice([1, -2, 2**63 - 1, None]) if "counter" in kind else rng.choice([None, 5])
            value = rng.choice([0.5, -0.0, float("inf"), None]) if "auge" in kind else None
            rows.append((seq, pos, id_, kind, delta, value, rng.choice([None, "h", ""])))
    return rows


def replay(spark, state_rows, rows):
    s = spark.createDataFrame(state_rows, STATE_SCHEMA)
    u = spark.createDataFrame(rows, UPDATE_SCHEMA)
    rp = R.replay_batches(s, U.clean_log(u))
    state = {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in rp.state.collect()}
    outcomes = {r["seq"]: r["status"] for r in rp.outcomes.collect()}
    rp.release()
    return state, outcomes


def as_dicts(rows):
    keys = ["seq", "pos", "id", "mtype", "delta", "value", "hash"]
    return [dict(zip(keys, r)) for r in rows]


@pytest.mark.parametrize("seed", [1, 2, 3, 4])
def test_random_logs_match_model(spark, seed):
    rng = random.Random(seed)
    rows = random_log(rng, batches=60, ids=4)
    state_rows = [("m0", "counter", 1, None, "s"), ("m3", "gauge", None, 2.0, None)]
    got_state, got_outcomes = replay(spark, state_rows, rows)
    want_state, want_outcomes = model.replay_batches(
        [dict(zip(["id", "mtype", "delta", "value", "hash"], s)) for s in state_rows], as_dicts(rows))
    assert got_outcomes == {k: v for k, v in want_outcomes.items()}
    assert model.diff_states(got_state, want_state) == []


@pytest.mark.parametrize("seed", [5, 6])
def test_replaying_in_two_parts_equals_whole(spark, seed):
    rng = random.Random(seed)
    rows = random_log(rng, batches=50, ids=3)
    whole, _ = replay(spark, [], rows)
    cut = 25
    first, _ = replay(spark, [], [r for r in rows if r[0] < cut])
    middle = [(k, v["mtype"], v["delta"], v["value"], v["hash"]) for k, v in first.items()]
    second, _ = replay(spark, middle, [r for r in rows if r[0] >= cut])
    assert model.diff_states(second, whole) == []


def test_partitioning_does_not_change_the_result(spark):
    rng = random.Random(7)
    rows = random_log(rng, batches=40, ids=3)
    base, _ = replay(spark, [], rows)
    shuffled = spark.createDataFrame(rows, UPDATE_SCHEMA).repartition(7).orderBy("id")
    rp = R.replay_batches(spark.createDataFrame([], STATE_SCHEMA), U.clean_log(shuffled))
    got = {r["id"]: {k: r[k] for k in ("mtype", "delta", "value", "hash")} for r in rp.state.collect()}
    assert model.diff_states(got, base) == []
