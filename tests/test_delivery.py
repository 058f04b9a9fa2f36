"""Delivery to made-up receivers: retries, exact bytes and headers, and requests that arrive later."""

from __future__ import annotations

import gzip
import json
import os
from hashlib import sha256

from pyspark.sql import functions as F

from conftest import data_dir
from metricfold.plans import agent, jobs, streams
from metricfold.sources.bodies import protect
from metricfold.sources.delivery import Outbox, _attempts, body_requests, echo, echoed, json_requests
from metricfold.sources.requests import gunzipped


def flaky_receiver():
    # Defined here so that Spark ships it to its Python workers by value.
    tries = {}

    def post(headers, body):
        """Made up for the test: answers by the request's ``kind`` and how often it has been tried."""
        record = json.loads(body)
        tries[record["n"]] = tries.get(record["n"], 0) + 1
        first = tries[record["n"]] == 1
        if record["kind"] == "network_once" and first:
            raise ConnectionError("made-up network error")
        answers = {"created": 201, "busy_once": 429 if first else 200, "odd_error_once": 507 if first else 200, "down": 503, "bad": 400}
        return answers.get(record["kind"], 200), b"seen"

    return post


def test_retries_and_statuses(spark, tmp_path):
    kinds = ["ok", "created", "busy_once", "odd_error_once", "down", "network_once", "bad"]
    outbox = Outbox(spark, str(tmp_path))
    outbox.put(json_requests(spark.createDataFrame(list(enumerate(kinds)), "n int, kind string").coalesce(1)), "a")
    assert not outbox.send(flaky_receiver(), waits=(0.0, 0.0, 0.0), sleep=lambda s: None)
    got = {r.kind: (r.status, r.attempts, r.delivered) for r in outbox.report().collect()}
    assert got == {"ok": (200, 1, True), "created": (201, 1, True), "busy_once": (200, 2, True), "odd_error_once": (200, 2, True),
                   "down": (503, 4, False), "network_once": (200, 2, True), "bad": (400, 1, False)}
    # Only what is open goes out again, and requests stored twice under one name are sent once.
    outbox.put(json_requests(spark.createDataFrame([(9, "ok")], "n int, kind string")), "a")
    assert sorted(r.kind for r in outbox.open().collect()) == ["bad", "down"]
    assert outbox.send(echo) and outbox.open() is None
    assert all(r.delivered for r in outbox.report().collect()) and outbox.report().count() == len(kinds)


def test_an_outage_ends_early_and_loses_nothing(spark, tmp_path):
    outbox = Outbox(spark, str(tmp_path))
    outbox.put(json_requests(spark.range(1000).repartition(2)), "all")

    def down(headers, body):
        raise TimeoutError("made-up outage")

    assert not outbox.send(down, waits=(0.0,), sleep=lambda s: None)
    assert outbox.report().agg(F.sum("attempts")).first()[0] <= 2 * 2 * 3
    assert outbox.send(echo, senders=2)
    assert sorted(json.loads(r.body)["id"] for r in outbox.report().where("delivered").collect()) == list(range(1000))


def test_workers_hold_few_bodies_at_a_time(spark):
    posted = []

    def post(headers, body):
        posted.append(body)
        return 200, body

    receipts = _attempts(post, (), None)(iter([("a-0", {}, b"first"), ("a-1", {}, None)]))
    assert next(receipts) == ("a-0", 200, 1, True, b"first") and posted == [b"first"]
    assert list(receipts) == [("a-1", 200, 1, True, b"")]
    # Packing, sealing and unpacking take bodies row by row, not thousands in one Arrow batch.
    bodies = spark.createDataFrame([(1, "[]")], "seq long, body string")
    sealed = protect(bodies, "key", wrap=lambda key: key).withColumn("inner", gunzipped(F.col("body")))
    plan = sealed._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" in plan and "ArrowEvalPython" not in plan


def test_receiver_gets_the_exact_bytes_and_headers(spark, tmp_path):
    bodies = spark.createDataFrame([(1, '[{"id":"é"}]'), (2, "[]"), (3, None)], "seq long, body string")
    sent = protect(bodies, "key").persist()
    outbox = Outbox(spark, str(tmp_path))
    outbox.put(body_requests(sent), "bodies")
    assert outbox.send(echo)
    headers, body = echoed(F.col("answer"))
    got = {r.seq: (r.headers_got, bytes(r.body_got)) for r in
           outbox.report().select("seq", headers.alias("headers_got"), body.alias("body_got")).collect()}
    assert got == {r.seq: ({"Content-Type": "application/json", "Content-Encoding": "gzip", "Accept-Encoding": "gzip",
                            "HashSHA256": r.digest}, bytes(r.body)) for r in sent.collect()}
    assert gzip.decompress(got[1][1]).decode() == '[{"id":"é"}]'
    assert got[1][0]["HashSHA256"] == sha256('[{"id":"é"}]key'.encode()).hexdigest()


def test_reports_arrive_unsealed_without_a_key(spark):
    base = data_dir("sf0.01")
    got = agent.deliver_reports(spark, base).collect()
    plain = {(r.source, r.tick_ts): gzip.decompress(r.body).decode() for r in agent.agent_send_bodies(spark, base).collect()}
    assert len(got) > 0 and all(plain[r.source, r.tick_ts] == r.plain == gzip.decompress(r.body).decode() for r in got)
    assert {(r.content_type, r.encrypted) for r in got} == {("application/json", None)}
    assert all("NaN" in p or "Infinity" in p for key, p in plain.items() if key not in {(r.source, r.tick_ts) for r in got})


def test_stream_to_a_receiver_that_was_down(spark, tmp_path):
    base = data_dir("sf0.01")

    def down(headers, body):
        return 503, b""

    def arrived(got, sink):
        return sorted((r.ts, tuple(r.metric_ids), r.ip_address) for r in got.where(F.col("sink") == sink).collect())

    events = spark.read.parquet(os.path.join(base, "audit_events.parquet")).collect()
    want = sorted((r.ts, tuple(r.metric_ids), r.ip_address) for r in events)
    first = streams.stream_audit(spark, base, str(tmp_path), down)
    assert arrived(first, "file") == want and arrived(first, "remote") == []
    # The second call finds no new events, and sends those that have not arrived.
    second = streams.stream_audit(spark, base, str(tmp_path))
    assert arrived(second, "file") == want and arrived(second, "remote") == want


def test_audit_trail_names_every_accepted_write(spark):
    base = data_dir("sf0.01")
    trail = jobs.audit_trail(spark, base).collect()
    requests = {r.seq: r for r in spark.read.parquet(os.path.join(base, "requests.parquet")).collect()}
    outcomes = {r.seq: r.status for r in jobs.request_outcomes(spark, base).collect()}
    assert len({r.seq for r in trail}) == len(trail) > 0
    for r in trail:
        request = requests[r.seq]
        assert outcomes[r.seq] == "ok" and r.metric_ids and len(set(r.metric_ids)) == len(r.metric_ids)
        assert r.ip_address == (request.real_ip if request.transport == "grpc" else request.client_ip)
        assert r.ts == int(request.ts.timestamp())
    named = {i for r in trail for i in r.metric_ids}
    stored = {r.id for r in jobs.read_state(spark, base).collect()}
    assert {r.id for r in jobs.server_ingest(spark, base).collect()} - stored <= named
