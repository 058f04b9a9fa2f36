"""Streams equal their batch jobs across several micro-batches, repeated rows and a restart."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import model
from conftest import data_dir
from metricfold.operators.state import state_frame
from metricfold.plans import ingest as I
from metricfold.plans import jobs, streams
from metricfold.streaming import queries as S

COLS = ["id", "mtype", "delta", "value", "hash"]


def as_dict(df):
    return {r["id"]: {k: r[k] for k in COLS[1:]} for r in df.collect()}


def split_by_seq(spark, base, table, out, parts, repeat_rows: bool = False):
    """Write ``table`` as ``parts`` files of whole seq ranges; optionally copy some rows into the next file."""
    df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
    bounds = df.approxQuantile("seq", [i / parts for i in range(1, parts)], 0.0)
    edges = [None, *bounds, None]
    paths = []
    for i in range(parts):
        part = df
        if edges[i] is not None:
            part = part.where(F.col("seq") > edges[i])
        if edges[i + 1] is not None:
            part = part.where(F.col("seq") <= edges[i + 1])
        if repeat_rows and i > 0:
            prev = df.where(F.col("seq") <= edges[i]).orderBy(F.desc("seq")).limit(25)
            part = part.unionByName(prev)
        path = os.path.join(out, f"part-{i}")
        part.coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def stage(spark, paths, folder):
    """Move the i-th file of each staged part into the stream's input folder (a new file arrives)."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(paths):
        for name in os.listdir(p):
            if name.endswith(".parquet"):
                os.link(os.path.join(p, name), os.path.join(folder, f"{i:03d}-{name}"))


def test_stream_state_equals_current_values(spark, tmp_path):
    base = data_dir("sf0.01")
    parts = split_by_seq(spark, base, "metric_updates", str(tmp_path / "parts"), 4, repeat_rows=True)
    inbox = str(tmp_path / "in" / "metric_updates.parquet")
    schema = spark.read.parquet(os.path.join(base, "metric_updates.parquet")).schema
    root = str(tmp_path / "run")
    stage(spark, parts[:2], inbox)
    S.run_current_values(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), root)
    stage(spark, parts[2:], inbox)
    got = S.run_current_values(spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox), root)
    want = as_dict(jobs.current_values(spark, base))
    assert model.diff_states(as_dict(got), want) == []


def test_stream_server_ingest_equals_batch(spark, tmp_path):
    base = data_dir("sf0.01")
    parts = split_by_seq(spark, base, "requests", str(tmp_path / "parts"), 3, repeat_rows=True)
    inbox = str(tmp_path / "in" / "requests.parquet")
    stage(spark, parts, inbox)
    schema = spark.read.parquet(os.path.join(base, "requests.parquet")).schema
    state = state_frame(spark.read.parquet(os.path.join(base, "metric_state.parquet")))
    got = S.run_request_ingest(state, spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(inbox),
                               str(tmp_path / "run"), I.serve_requests)
    want = as_dict(jobs.server_ingest(spark, base))
    assert model.diff_states(as_dict(got), want) == []


def test_stream_audit_copies_every_event_to_each_sink(spark):
    base = data_dir("sf0.01")
    got = streams.stream_audit(spark, base)
    events = spark.read.parquet(os.path.join(base, "audit_events.parquet"))
    want = sorted((r["ts"], tuple(r["metric_ids"]), r["ip_address"]) for r in events.collect())
    for sink in ("file", "remote"):
        rows = got.where(F.col("sink") == sink).collect()
        assert sorted((r["ts"], tuple(r["metric_ids"]), r["ip_address"]) for r in rows) == want


def test_every_run_is_reported_from_its_first_to_its_last_sample(spark):
    base = data_dir("sf0.01")
    seen = {}
    for table in ("runtime_samples", "host_samples"):
        for r in spark.read.parquet(os.path.join(base, f"{table}.parquet")).select("source", F.unix_micros("ts")).collect():
            seen.setdefault(r[0], []).append(r[1])
    step = 10_000_000
    want = sorted((source, tick * step) for source, times in seen.items()
                  for tick in range(-(-min(times) // step), max(times) // step + 1))
    reports = streams.stream_reports(spark, base)
    assert sorted(map(tuple, reports.select("source", F.unix_micros("tick_ts")).collect())) == want


def test_a_pause_keeps_the_count_and_a_late_sample_corrects_it(spark, tmp_path):
    from metricfold.streaming.reports import run_reports

    base = data_dir("sf0.01")
    tables = {t: spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("runtime_samples", "host_samples")}
    polls = tables["runtime_samples"].limit(1).drop("ts", "source").withColumn("source", F.lit("run"))
    # Seconds of the polls in each delivery: the second comes a day later and brings a late one.
    for name, seconds in (("a", [0, 10, 20]), ("b", [15, 86_400])):
        times = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("ts"))
        polls.crossJoin(times).select(*tables["runtime_samples"].columns).coalesce(1).write.parquet(
            str(tmp_path / "runtime" / name))
        host = spark.readStream.schema(tables["host_samples"].schema).parquet(str(tmp_path / "runtime" / "none*"))
        stream = spark.readStream.schema(tables["runtime_samples"].schema).parquet(str(tmp_path / "runtime" / "*"))
        reports = run_reports(stream, host, str(tmp_path / "run"))
    counts = dict(reports.select(F.unix_seconds("tick_ts"), "poll_count").collect())
    assert len(counts) == 8641
    assert [counts[s] for s in (0, 10, 20, 30, 86_390, 86_400)] == [1, 2, 4, 4, 4, 5]


def test_times_between_two_deliveries_are_reported(spark, tmp_path, monkeypatch):
    from metricfold.streaming import reports as stream_reports
    from metricfold.streaming.reports import run_reports

    def fail(*_):
        raise AssertionError("stored samples are read again although none came late")

    monkeypatch.setattr(stream_reports, "_stored_samples", fail)
    base = data_dir("sf0.01")
    tables = {t: spark.read.parquet(os.path.join(base, f"{t}.parquet")) for t in ("runtime_samples", "host_samples")}
    polls = tables["runtime_samples"].limit(1).drop("ts", "source").withColumn("source", F.lit("run"))
    for name, seconds in (("a", [0, 109]), ("b", [111, 205])):
        times = spark.createDataFrame([(s,) for s in seconds], "s long").select(F.timestamp_seconds("s").alias("ts"))
        polls.crossJoin(times).select(*tables["runtime_samples"].columns).coalesce(1).write.parquet(
            str(tmp_path / "runtime" / name))
        host = spark.readStream.schema(tables["host_samples"].schema).parquet(str(tmp_path / "runtime" / "none*"))
        stream = spark.readStream.schema(tables["runtime_samples"].schema).parquet(str(tmp_path / "runtime" / "*"))
        reports = run_reports(stream, host, str(tmp_path / "run"))
    counts = dict(reports.select(F.unix_seconds("tick_ts"), "poll_count").collect())
    assert counts == {s: 1 if s < 109 else 2 if s < 111 else 3 for s in range(0, 201, 10)}


def test_stream_reports_equal_asof_records_at_their_ticks(spark):
    from metricfold.operators.samples import samples_asof

    base = data_dir("sf0.01")
    reports = streams.stream_reports(spark, base)
    ticks = reports.select("source", F.col("tick_ts").alias("ts"))
    runtime = spark.read.parquet(os.path.join(base, "runtime_samples.parquet"))
    host = spark.read.parquet(os.path.join(base, "host_samples.parquet"))
    want = samples_asof(runtime, host, ticks)
    cols = want.columns
    got_rows = sorted(tuple(r[c] if c != "CPUutilization" else tuple(r[c]) for c in cols)
                      for r in reports.select(*cols).collect())
    want_rows = sorted(tuple(r[c] if c != "CPUutilization" else tuple(r[c]) for c in cols)
                       for r in want.collect())
    assert len(got_rows) == len(want_rows) > 0
    assert got_rows == want_rows


def test_stream_reports_across_micro_batches(spark, tmp_path):
    from metricfold.operators.samples import samples_asof
    from metricfold.streaming.reports import run_reports

    base = data_dir("sf0.01")
    schemas = {}
    for table in ("runtime_samples", "host_samples"):
        df = spark.read.parquet(os.path.join(base, f"{table}.parquet"))
        schemas[table] = df.schema
        micros = df.withColumn("m", F.unix_micros("ts"))
        mid = micros.approxQuantile("m", [0.5], 0.0)[0]
        folder = str(tmp_path / "in" / table)
        micros.where(F.col("m") <= mid).drop("m").coalesce(1).write.parquet(folder + "/a")
        micros.where(F.col("m") > mid).drop("m").coalesce(1).write.parquet(folder + "/b")
    rt = spark.readStream.schema(schemas["runtime_samples"]).option("maxFilesPerTrigger", 1) \
        .parquet(str(tmp_path / "in" / "runtime_samples" / "*"))
    hs = spark.readStream.schema(schemas["host_samples"]).option("maxFilesPerTrigger", 1) \
        .parquet(str(tmp_path / "in" / "host_samples" / "*"))
    reports = run_reports(rt, hs, str(tmp_path / "run"))
    ticks = reports.select("source", F.col("tick_ts").alias("ts"))
    runtime = spark.read.parquet(os.path.join(base, "runtime_samples.parquet"))
    host = spark.read.parquet(os.path.join(base, "host_samples.parquet"))
    want = samples_asof(runtime, host, ticks)
    cols = want.columns
    got_rows = sorted(tuple(r[c] if c != "CPUutilization" else tuple(r[c]) for c in cols)
                      for r in reports.select(*cols).collect())
    want_rows = sorted(tuple(r[c] if c != "CPUutilization" else tuple(r[c]) for c in cols)
                       for r in want.collect())
    assert got_rows == want_rows
