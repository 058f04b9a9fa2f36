"""Reports on whole agent runs from their raw samples.

One run may hold a large share of all samples, so no window spans a whole run: time is cut into
buckets, each bucket is worked on by itself, and one row per bucket carries on to the next.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from metricfold.operators.samples import DEFAULT_BUCKET_SECONDS, _bucket, distinct_host, distinct_runtime


def _in_bucket() -> WindowSpec:
    return Window.partitionBy("source", "bucket").orderBy("ts")


def _buckets() -> WindowSpec:
    return Window.partitionBy("source").orderBy("bucket")


def with_previous(rows: DataFrame, column: str) -> DataFrame:
    """Add ``previous``: ``column`` of the same run's row before, by ``ts``; NULL for its first."""
    ends = rows.groupBy("source", "bucket").agg(F.max_by(column, "ts").alias("end"))
    ends = ends.select("source", "bucket", F.lag("end").over(_buckets()).alias("end_before"))
    return rows.join(ends, ["source", "bucket"]).withColumn(
        "previous", F.coalesce(F.lag(column).over(_in_bucket()), "end_before")).drop("end_before")


def with_stretch(rows: DataFrame, column: str, goes_on: Callable[[Column, Column], Column]) -> DataFrame:
    """Add ``start``: the ``ts`` at which the stretch began that a row belongs to.

    A row belongs to the stretch of the one before it if ``goes_on(previous value, own value)``.
    """
    begins = ~F.coalesce(goes_on(F.col("previous"), F.col(column)), F.lit(False))
    marked = with_previous(rows, column).withColumn("begin", F.when(begins, F.col("ts")))
    carried = marked.groupBy("source", "bucket").agg(F.max("begin").alias("begin"))
    carried = carried.select("source", "bucket", F.last("begin", ignorenulls=True).over(
        _buckets().rowsBetween(Window.unboundedPreceding, -1)).alias("begun"))
    return marked.join(carried, ["source", "bucket"]).withColumn(
        "start", F.coalesce(F.last("begin", ignorenulls=True).over(_in_bucket()), "begun")).drop("previous", "begin", "begun")


def heap_leaks(runtime: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """For each run, the longest series of garbage collections after each of which more heap stayed in use.

    Samples with the same number of collections form a cycle, whose floor is its lowest ``HeapAlloc``.  ``rising``
    counts the steps up of the longest series of rising floors (the earliest of equally long ones).
    """
    samples = distinct_runtime(runtime).select("source", "ts", "NumGC", "HeapAlloc").withColumn(
        "bucket", _bucket(F.col("ts"), bucket_seconds))
    cycles = with_stretch(samples, "NumGC", lambda before, own: before == own).groupBy(
        "source", F.col("start").alias("ts")).agg(F.min("HeapAlloc").alias("floor"))
    cycles = cycles.withColumn("bucket", _bucket(F.col("ts"), bucket_seconds))
    rises = with_stretch(cycles, "floor", lambda before, own: before < own).groupBy("source", "start").agg(
        (F.count(F.lit(1)) - 1).alias("steps"), F.min("floor").alias("low"), F.max("floor").alias("high"))
    runs = rises.groupBy("source").agg(
        F.sum(F.col("steps") + 1).alias("cycles"),
        F.min_by("low", "start").alias("first_floor"),
        F.max_by("high", "start").alias("last_floor"),
        F.min_by(F.struct("steps", "start", "low", "high"), F.struct(-F.col("steps"), F.col("start"))).alias("best"))
    rose = F.col("best.steps") > 0
    return runs.select("source", "cycles", "first_floor", "last_floor", F.col("best.steps").alias("rising"),
                       F.when(rose, F.col("best.start")).alias("rise_start"),
                       F.when(rose, F.col("best.low")).alias("rise_low"),
                       F.when(rose, F.col("best.high")).alias("rise_high"))


def run_summary(runtime: DataFrame, host: DataFrame, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Length, gaps, failed host reads, CPU, memory and heap of every run that has samples in either table.

    NULL and NaN readings are left out of means and extremes; a figure with nothing left is NULL.
    """
    polls = distinct_runtime(runtime).select("source", "ts", "HeapAlloc").withColumn(
        "bucket", _bucket(F.col("ts"), bucket_seconds))
    gap = (F.unix_micros("ts") - F.unix_micros("previous")) / 1e6
    polls = with_previous(polls, "ts").groupBy("source").agg(
        F.min("ts").alias("first_poll"), F.max("ts").alias("last_poll"), F.count(F.lit(1)).alias("polls"),
        F.max(gap).alias("longest_gap"), F.max("HeapAlloc").alias("peak_heap"))

    cpu = F.filter("CPUutilization", lambda v: v.isNotNull() & ~F.isnan(v))
    free = F.when(F.col("TotalMemory") > 0, F.col("FreeMemory") / F.col("TotalMemory"))
    failed = F.col("TotalMemory").isNull() | F.col("FreeMemory").isNull() | (F.size("CPUutilization") == 0)
    reads = distinct_host(host).withColumn("cpu", cpu).groupBy("source").agg(
        F.min("ts").alias("first_read"), F.max("ts").alias("last_read"), F.count_if(failed).alias("failed_reads"),
        (F.sum(F.aggregate("cpu", F.lit(0.0), lambda total, v: total + v))
         / F.nullif(F.sum(F.size("cpu")), F.lit(0))).alias("mean_cpu"),
        F.max(F.array_max("cpu")).alias("peak_cpu"),
        F.min(F.when(~F.isnan(free), free)).alias("lowest_free"))
    none = F.lit(0).cast("bigint")
    return polls.join(reads, "source", "full_outer").select(
        "source", F.least("first_poll", "first_read").alias("first_ts"),
        F.greatest("last_poll", "last_read").alias("last_ts"), F.coalesce("polls", none).alias("polls"), "longest_gap",
        F.coalesce("failed_reads", none).alias("failed_reads"), "peak_heap", "mean_cpu", "peak_cpu", "lowest_free")
