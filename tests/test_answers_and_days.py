"""Answers to a replayed request log, and logs taken in day by day, against a walk of the log in Python."""

from __future__ import annotations

import datetime as dt
import os
import re

import pyarrow.parquet as pq
import pytest

import model
from conftest import data_dir
from metricfold.functions import codecs
from metricfold.plans import daily, ingest, jobs
from test_ingest_model import admitted, decode_segment, state_rows_of, write_rows

PATH_LOOKUP = re.compile(r"^/value/([^/]*)/([^/]*)/?$")


def apply_write(state, rows):
    """Status of one batch, applied to ``state`` in place."""
    rows = [dict(r, seq=0, pos=i) for i, r in enumerate(rows)]
    ids = {model.trim(r["id"]) for r in rows}
    part = [dict(state[i], id=i) for i in ids if i in state]
    after, outcomes = model.replay_batches(part, rows)
    state.update(after)
    return outcomes.get(0, "ok")


def answer_read(state, mtype, id_):
    mtype = (model.trim(mtype) or "").lower()
    row = state.get(model.trim(id_))
    if mtype not in ("gauge", "counter"):
        return "bad_type", None
    if row is None or row["mtype"] != mtype:
        return "not_found", None
    return ("bad_value", None) if row["delta" if mtype == "counter" else "value"] is None else ("ok", dict(row))


def walk(spark, base, requests, state):
    """``seq -> (status, row found, ids written)``, each request answered in turn."""
    typed = {r["seq"]: r for r in jobs.type_text_values(spark, base).collect()}
    answers = {}
    for seq, r in sorted(requests.items()):
        status, body = admitted(r)
        row, written = None, set()
        if status == "ok":
            rows = write_rows(r, body)
            if rows is None:
                status = "malformed"
            elif rows == "skip":
                by_path = PATH_LOOKUP.match(r["path"])
                if by_path:
                    status, row = answer_read(state, *map(decode_segment, by_path.groups()))
                elif r["path"] == "/value/":
                    asked = codecs.decode_json_object(body)
                    status, row = answer_read(state, asked["type"], asked["id"]) if asked else ("malformed", None)
                elif r["path"] != "/":
                    status = "not_found"
            else:
                if rows and "text" in rows[0]:
                    t = typed[seq]
                    rows = [{"id": t["id"], "mtype": t["mtype"], "delta": t["delta"], "value": t["value"], "hash": None}]
                rows = [{k: f[k] for k in ("id", "mtype", "delta", "value", "hash")} for f in rows]
                status = apply_write(state, rows)
                written = {model.trim(f["id"]) for f in rows} if status == "ok" else set()
        answers[seq] = status, row, written
    return answers


def distinct_requests(base):
    found = {}
    for r in pq.read_table(os.path.join(base, "requests.parquet")).to_pylist():
        found.setdefault(r["seq"], r)
    return found


def state_of(base):
    return {s["id"]: {k: s[k] for k in ("mtype", "delta", "value", "hash")} for s in state_rows_of(base)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_reads_see_the_writes_before_them(spark, scale):
    base = data_dir(scale)
    want = walk(spark, base, distinct_requests(base), state_of(base))
    got = {r["seq"]: r for r in jobs.replay_answers(spark, base).collect()}
    assert got.keys() == want.keys()
    for seq, (status, row, _) in want.items():
        answer = got[seq]
        assert answer["status"] == status, seq
        row = row or {"delta": None, "value": None, "hash": None}
        assert (answer["delta"], answer["hash"]) == (row["delta"], row["hash"]), seq
        assert model.same_float(answer["value"], row["value"]), seq
        assert (answer["text"] is None) == (status != "ok" or "mtype" not in row), seq


# Requests made up for the tests: (seq, day of March, path); none has a body.
LOG = [(1, 1, "/value/counter/a/"), (2, 1, "/update/counter/a/5/"), (3, 1, "/value/counter/a/"),
       (4, 2, "/update/gauge/a/1/"), (6, 2, "/update/counter/a/2/"), (5, 1, "/value/gauge/a/"),
       (7, 2, "/value/counter/a/"), (8, 1, "/update/gauge/g/1.5/"), (9, 2, "/value/gauge/g/"), (10, 2, "/"),
       (11, 2, "/update/counter//5/"), (12, 2, "/value/gauge/empty/"), (13, 2, "/update/counter/b/x/"),
       (13, 2, "/update/counter/b/x/")]


def small_log(spark, entries):
    rows = [(seq, dt.datetime(2026, 3, day, 12, tzinfo=dt.timezone.utc), "http", path, b"", None, False, None, "10.0.0.1", "10.0.0.1")
            for seq, day, path in entries]
    return spark.createDataFrame(rows, "seq bigint, ts timestamp, transport string, path string, body binary, "
                                       "content_encoding string, encrypted boolean, digest string, real_ip string, client_ip string")


def stored(spark):
    return spark.createDataFrame([("empty", "gauge", None, None, None)],
                                 "id string, mtype string, delta bigint, value double, hash string")


def test_codes_and_texts(spark, tmp_path):
    answers = ingest.replay_answers(stored(spark), small_log(spark, LOG), str(tmp_path))
    got = {r["seq"]: (r["status"], r["code"], r["text"]) for r in answers.collect()}
    assert got == {
        1: ("not_found", 404, None), 2: ("ok", 200, None), 3: ("ok", 200, "5"), 4: ("type_conflict", 500, None),
        5: ("not_found", 404, None), 6: ("ok", 200, None), 7: ("ok", 200, "7"), 8: ("ok", 200, None),
        9: ("ok", 200, "1.5"), 10: ("ok", 200, None), 11: ("missing_id", 404, None), 12: ("bad_value", 500, None),
        13: ("bad_value", 400, None)}


def test_one_id_read_and_written_across_many_partitions(spark, tmp_path):
    log = [(n, 1, f"/update/counter/hot/{n}/" if n % 2 else "/value/counter/hot/") for n in range(1, 401)]
    answers = ingest.replay_answers(stored(spark), small_log(spark, log), str(tmp_path)).where("text IS NOT NULL").collect()
    assert {r["seq"]: r["delta"] for r in answers} == {n: (n // 2) ** 2 for n in range(2, 401, 2)}


def test_days_match_a_walk_day_by_day(spark):
    base = data_dir("sf0.001")
    state, want = state_of(base), {}
    days: dict = {}
    for seq, r in distinct_requests(base).items():
        days.setdefault(r["ts"].date(), {})[seq] = r
    for day in sorted(days):
        before = set(state)
        for _, _, written in walk(spark, base, days[day], state).values():
            want.update({(day, i): None for i in written})
        want.update({(d, i): dict(state[i], is_new=i not in before) for d, i in want if d == day})
    got = {(r["day"], r["id"]): r for r in daily.daily_ingest(spark, base).collect()}
    assert got.keys() == want.keys()
    for key, row in want.items():
        assert all(got[key][c] == row[c] for c in ("mtype", "delta", "hash", "is_new")), key
        assert model.same_float(got[key]["value"], row["value"]), key


def test_a_delivery_counts_once_and_a_failed_one_not_at_all(spark, tmp_path, monkeypatch):
    root = str(tmp_path)
    first, second = (small_log(spark, [e for e in LOG if e[1] == day]) for day in (1, 2))

    def closing(log, name):
        rows = daily.ingest_delivery(stored(spark), log, root, name).collect()
        return {r["id"]: (r["delta"], r["value"], r["is_new"]) for r in rows}

    assert closing(first, "one") == {"a": (5, None, True), "g": (None, 1.5, True)}
    with monkeypatch.context() as patched:
        def fail(*_):
            raise OSError("storage is full")
        patched.setattr(daily.CommitLog, "commit", fail)
        with pytest.raises(OSError):
            closing(second, "two")
    assert closing(second, "two") == {"a": (7, None, False)}
    assert closing(second, "two") == {"a": (7, None, False)}
    assert closing(first, "one") == {"a": (5, None, True), "g": (None, 1.5, True)}
    assert closing(small_log(spark, [(20, 3, "/update/counter/a/1/")]), "three") == {"a": (8, None, False)}
    assert closing(small_log(spark, []), "nothing") == {}
