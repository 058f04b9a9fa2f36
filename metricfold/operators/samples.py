"""Agent-side reshaping: as-of samples at report ticks, running poll counts, and report batches.

An agent run (``source``) polls its runtime about every 2 s (``runtime_samples``) and its
host (``host_samples``), and reports at ``report_ticks``.  A report carries the latest
runtime and host sample at or before the tick, unpivoted into gauge rows, plus a
``PollCount`` counter holding the number of runtime polls so far.

Skew: one source may hold a large share of all samples, so no window ever spans a whole
source.  Time is cut into buckets of ``bucket_seconds``; each bucket's last sample and
count are aggregated per ``(source, bucket)`` (map-side partial aggregation), carried
forward over the few bucket rows of a source, and combined with a window over
``(source, bucket)`` only.  A hot source is therefore spread over as many tasks as it
has buckets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Go runtime memory statistics that an agent reports as gauges, in the order they are listed.
RUNTIME_FIELDS = [
    "Alloc", "BuckHashSys", "Frees", "GCCPUFraction", "GCSys", "HeapAlloc", "HeapIdle", "HeapInuse",
    "HeapObjects", "HeapReleased", "HeapSys", "LastGC", "Lookups", "MCacheInuse", "MCacheSys",
    "MSpanInuse", "MSpanSys", "Mallocs", "NextGC", "NumForcedGC", "NumGC", "OtherSys", "PauseTotalNs",
    "StackInuse", "StackSys", "Sys", "TotalAlloc",
]
# Further gauges of a report: the random value drawn at each runtime poll and the host memory.
EXTRA_GAUGES = ["RandomValue", "TotalMemory", "FreeMemory"]
HOST_MEMORY = ["TotalMemory", "FreeMemory"]
CPU_FIELD = "CPUutilization"
POLL_COUNT_ID = "PollCount"

DEFAULT_BUCKET_SECONDS = 3600


def _bucket(ts: Column, bucket_seconds: int) -> Column:
    return F.floor(F.unix_micros(ts.cast("timestamp")) / F.lit(bucket_seconds * 1_000_000)).cast("bigint")


def distinct_runtime(runtime: DataFrame) -> DataFrame:
    """One runtime sample per ``(source, ts)``; a repeated delivery is an identical row."""
    return runtime.dropDuplicates(["source", "ts"])


def distinct_host(host: DataFrame) -> DataFrame:
    """One host sample per ``(source, ts)``; a repeated delivery is an identical row."""
    return host.dropDuplicates(["source", "ts"])


def _runtime_struct(runtime_fields) -> Column:
    return F.struct(*[F.col(f) for f in runtime_fields], F.col("RandomValue"))


def samples_asof(runtime: DataFrame, host: DataFrame, ticks: DataFrame,
                 runtime_fields=RUNTIME_FIELDS, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """The latest runtime and host sample of each source at each report tick, with the poll count.

    One row per ``report_ticks`` row: ``source, tick_ts``, the runtime fields,
    ``RandomValue``, ``TotalMemory``, ``FreeMemory``, ``CPUutilization`` and ``poll_count``
    (runtime samples with ``ts`` at or before the tick).  A sample at the tick's own time
    counts.  Host samples whose memory read failed (NULL) are skipped, so the earlier
    sample stays; an empty CPU array is kept as empty.  Before a source's first sample
    numbers are 0 and the CPU array is empty.
    """
    rt = distinct_runtime(runtime).select(
        "source", "ts", F.lit(0).alias("kind"), _runtime_struct(runtime_fields).alias("r"), F.lit(None).alias("h"))
    host_struct = F.struct(*[F.col(c) for c in HOST_MEMORY], F.col(CPU_FIELD))
    hs = (distinct_host(host).where(F.col("TotalMemory").isNotNull() & F.col("FreeMemory").isNotNull())
          .select("source", "ts", F.lit(1).alias("kind"), F.lit(None).alias("r"), host_struct.alias("h")))
    # Ticks come last among events of the same time.
    tk = ticks.select("source", "ts", F.lit(2).alias("kind"), F.lit(None).alias("r"), F.lit(None).alias("h"))
    rt_type = rt.schema["r"].dataType
    h_type = hs.schema["h"].dataType
    events = (rt.unionByName(hs.withColumn("r", F.col("r").cast(rt_type)))
              .unionByName(tk.withColumn("r", F.col("r").cast(rt_type)).withColumn("h", F.col("h").cast(h_type)))
              .withColumn("bucket", _bucket(F.col("ts"), bucket_seconds))
              # Both readers below take the same rows and columns, so Spark scans and shuffles the samples once for both.
              .where("source IS NOT NULL AND bucket IS NOT NULL"))
    is_poll = F.col("kind") == 0

    # Per (source, bucket): the bucket's last runtime and host sample and its runtime count.
    rt_ts = F.when(is_poll, F.col("ts"))
    host_ts = F.when(F.col("h").isNotNull(), F.col("ts"))
    per_bucket = events.groupBy("source", "bucket").agg(
        F.max_by(F.col("r"), rt_ts).alias("b_r"),
        F.max_by(F.col("h"), host_ts).alias("b_h"),
        F.count(F.when(is_poll, 1)).alias("b_n"),
    )
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(
        "source", "bucket",
        F.last("b_r", ignorenulls=True).over(before).alias("c_r"),
        F.last("b_h", ignorenulls=True).over(before).alias("c_h"),
        F.coalesce(F.sum("b_n").over(before), F.lit(0)).alias("c_n"),
    )
    upto = (Window.partitionBy("source", "bucket").orderBy("ts", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.select(
        "source", "ts", "kind", "bucket",
        F.last("r", ignorenulls=True).over(upto).alias("w_r"),
        F.last("h", ignorenulls=True).over(upto).alias("w_h"),
        F.count(F.when(is_poll, 1)).over(upto).alias("w_n"),
    ).where(F.col("kind") == 2)
    at_tick = running.join(carry, ["source", "bucket"])
    r = F.coalesce(F.col("w_r"), F.col("c_r"))
    h = F.coalesce(F.col("w_h"), F.col("c_h"))
    zero_long = F.lit(0).cast("bigint")
    fields = []
    for f in runtime_fields:
        zero = F.lit(0.0) if rt_type[f].dataType.typeName() == "double" else zero_long
        fields.append(F.coalesce(r[f], zero).alias(f))
    return at_tick.select(
        "source", F.col("ts").alias("tick_ts"), *fields,
        F.coalesce(r["RandomValue"], F.lit(0.0)).alias("RandomValue"),
        F.coalesce(h["TotalMemory"], F.lit(0.0)).alias("TotalMemory"),
        F.coalesce(h["FreeMemory"], F.lit(0.0)).alias("FreeMemory"),
        F.coalesce(h[CPU_FIELD], F.array().cast("array<double>")).alias(CPU_FIELD),
        (F.col("c_n") + F.col("w_n")).cast("bigint").alias("poll_count"),
    )


def poll_counts(runtime: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``(source, ts, poll_count)``: the running count of a source's distinct runtime samples in ts order."""
    rows = distinct_runtime(runtime).select("source", "ts").withColumn("bucket", _bucket(F.col("ts"), bucket_seconds))
    per_bucket = rows.groupBy("source", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select("source", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "bucket").orderBy("ts")
    numbered = rows.withColumn("k", F.row_number().over(within))
    return numbered.join(offsets, ["source", "bucket"]).select(
        "source", "ts", (F.col("offset") + F.col("k")).cast("bigint").alias("poll_count"))


def incremental_poll_counts(records: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``(source, tick_ts, delta)``: polls since the source's previous tick (the first tick sends its own count).

    The per-source sum of deltas equals the source's last poll count, so a server that adds
    counters ends with the true number of polls.
    """
    rows = records.select("source", "tick_ts", "poll_count").withColumn("bucket", _bucket(F.col("tick_ts"),
                                                                                          bucket_seconds))
    per_bucket = rows.groupBy("source", "bucket").agg(F.max_by("poll_count", "tick_ts").alias("last_n"))
    before = Window.partitionBy("source").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select("source", "bucket", F.last("last_n", ignorenulls=True).over(before).alias("prev_n"))
    within = Window.partitionBy("source", "bucket").orderBy("tick_ts")
    lagged = rows.withColumn("lag_n", F.lag("poll_count").over(within))
    prev = F.coalesce(F.col("lag_n"), F.col("prev_n"), F.lit(0))
    return lagged.join(carry, ["source", "bucket"]).select(
        "source", "tick_ts", (F.col("poll_count") - prev).cast("bigint").alias("delta"))


def gauge_fields(runtime_fields=RUNTIME_FIELDS) -> list[str]:
    """Names of the scalar gauges of one report: the runtime fields, then RandomValue and host memory."""
    return list(runtime_fields) + EXTRA_GAUGES


def unpivot_gauges(records: DataFrame, runtime_fields=RUNTIME_FIELDS) -> DataFrame:
    """``(source, tick_ts, id, value)``: one gauge per scalar field of each record, cast to double."""
    names = gauge_fields(runtime_fields)
    wide = records.select("source", "tick_ts", *[F.col(n).cast("double").alias(n) for n in names])
    return wide.unpivot(["source", "tick_ts"], names, "id", "value")


def explode_cpu(records: DataFrame) -> DataFrame:
    """``(source, tick_ts, id, value)``: gauges ``CPUutilization1..N`` from each record's CPU array."""
    exploded = records.select("source", "tick_ts", F.posexplode(CPU_FIELD).alias("k", "value"))
    return exploded.select("source", "tick_ts", F.concat(F.lit(CPU_FIELD), (F.col("k") + 1).cast("string")).alias("id"),
                           "value")


def export_counters(records: DataFrame) -> DataFrame:
    """``(source, tick_ts, id, delta)``: one ``PollCount`` counter per record carrying its running poll count."""
    return records.select("source", "tick_ts", F.lit(POLL_COUNT_ID).alias("id"), F.col("poll_count").alias("delta"))


def report_rows(records: DataFrame, runtime_fields=RUNTIME_FIELDS) -> DataFrame:
    """``(source, tick_ts, id, mtype, delta, value)``: every update each record reports."""
    gauges = unpivot_gauges(records, runtime_fields).unionByName(explode_cpu(records))
    gauges = gauges.select("source", "tick_ts", "id", F.lit("gauge").alias("mtype"),
                           F.lit(None).cast("bigint").alias("delta"), "value")
    counters = export_counters(records).select("source", "tick_ts", "id", F.lit("counter").alias("mtype"), "delta",
                                               F.lit(None).cast("double").alias("value"))
    return gauges.unionByName(counters)


def report_array(records: DataFrame, runtime_fields=RUNTIME_FIELDS) -> Column:
    """One report as an array of ``{id, type, delta, value}`` structs, gauges first (by id), then PollCount.

    Built per record without a shuffle; CPU gauges come from the record's own array.
    """
    entry = "struct<id:string,type:string,delta:bigint,value:double>"
    names = sorted(gauge_fields(runtime_fields))
    scalars = F.array(*[F.struct(F.lit(n).alias("id"), F.lit("gauge").alias("type"),
                                 F.lit(None).cast("bigint").alias("delta"), F.col(n).cast("double").alias("value"))
                        for n in names]).cast(f"array<{entry}>")
    cpu = F.transform(F.col(CPU_FIELD), lambda v, k: F.struct(
        F.concat(F.lit(CPU_FIELD), (k + 1).cast("string")).alias("id"), F.lit("gauge").alias("type"),
        F.lit(None).cast("bigint").alias("delta"), v.alias("value"))).cast(f"array<{entry}>")
    poll = F.array(F.struct(F.lit(POLL_COUNT_ID).alias("id"), F.lit("counter").alias("type"),
                            F.col("poll_count").alias("delta"), F.lit(None).cast("double").alias("value"))
                   ).cast(f"array<{entry}>")
    return F.concat(scalars, cpu, poll)


def latest_report_state(reports: DataFrame) -> DataFrame:
    """State after applying every report batch to empty state, batches in ``(tick_ts, source)`` order.

    Report batches never conflict (an id always has one type), so no replay is needed:
    counters sum (64-bit wrap) and each gauge takes the value of its last batch.  Both
    are partial aggregates, so ids present in every report do not concentrate in one task
    before the shuffle.
    """
    from metricfold.functions.columns import wrapped_sum

    per_tick = reports.groupBy("id", "mtype", "tick_ts").agg(
        wrapped_sum("delta").alias("delta"),
        F.max_by("value", "source").alias("value"),
    )
    return per_tick.groupBy("id", "mtype").agg(
        wrapped_sum("delta").alias("delta"),
        F.max_by("value", "tick_ts").alias("value"),
    ).select("id", "mtype", F.when(F.col("mtype") == "counter", F.col("delta")).alias("delta"),
             F.when(F.col("mtype") == "gauge", F.col("value")).alias("value"))
