"""Reports over a stream of samples: every ``every_seconds`` of event time, per agent run.

A report carries the run's latest runtime and host sample and its poll count so far.
Every micro-batch stores its new samples and a summary of each run: its last samples and its poll
count.  Where all new samples of a run are later than those before, its reports follow from the summary and the new
samples alone.  A late sample corrects the reports after it: only then are the run's stored samples read again.
A silent run keeps its count however long it pauses, and the result does not depend on how the stream
was cut into micro-batches.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricfold.operators.samples import samples_asof
from metricfold.sources.files import delete_dir
from metricfold.streaming.store import VersionedTable

REPORT_EVERY_SECONDS = 10


def report_times(samples: DataFrame, since: DataFrame, every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """``source, ts``: whole multiples of the interval between a run's first and last sample.

    ``since`` has ``source, since``: only its runs get times, and none before ``since``.
    """
    every = every_seconds * 1_000_000
    ends = samples.groupBy("source").agg(F.max(F.unix_micros("ts")).alias("last")).join(since, "source")
    first = F.ceil(F.unix_micros("since") / F.lit(every)).cast("bigint")
    last = F.floor(F.col("last") / F.lit(every)).cast("bigint")
    ticks = ends.select("source", first.alias("a"), last.alias("b")).where("a <= b")
    return ticks.select("source", F.explode(F.sequence("a", "b")).alias("tick")).select(
        "source", F.timestamp_micros(F.col("tick") * every).alias("ts"))


def _summary_schema(sample: T.StructType) -> T.StructType:
    return (T.StructType().add("source", sample["source"].dataType).add("last", T.TimestampType())
            .add("poll", sample).add("host", sample).add("polls", T.LongType()))


def _summarize(samples: DataFrame, columns: list[str]) -> DataFrame:
    """Per run: time of its last sample, its last poll and last complete host sample, and its number of polls."""
    polled = F.col("kind") == "runtime"
    complete = ~polled & F.col("TotalMemory").isNotNull() & F.col("FreeMemory").isNotNull()
    return samples.dropDuplicates(["source", "ts", "kind"]).groupBy("source").agg(
        F.max("ts").alias("last"),
        F.max_by(F.struct(*columns), F.when(polled, F.col("ts"))).alias("poll"),
        F.max_by(F.struct(*columns), F.when(complete, F.col("ts"))).alias("host"),
        F.count(F.when(polled, 1)).alias("polls"))


def _stored_samples(samples: VersionedTable, batch_id: int) -> DataFrame:
    """Every sample up to this micro-batch."""
    return samples.spark.read.parquet(*[samples.path(v) for v in samples.committed() if v <= batch_id])


def run_reports(runtime: DataFrame, host: DataFrame, root: str,
                every_seconds: int = REPORT_EVERY_SECONDS) -> DataFrame:
    """Report on the sample streams until their input is consumed; returns all reports so far.

    Columns are those of :func:`metricfold.operators.samples.samples_asof`.  Samples, reports
    and the checkpoint stay under ``root``; a second call on it goes on where the first
    ended.  Samples without a source or time are left out.
    """
    spark = runtime.sparkSession
    samples = VersionedTable(spark, os.path.join(root, "samples"))
    reports = VersionedTable(spark, os.path.join(root, "reports"))

    summaries = VersionedTable(spark, os.path.join(root, "summaries"))
    written: list[int] = []

    def report(batch: DataFrame, batch_id: int) -> None:
        new = samples.write(batch, batch_id)
        older = [v for v in summaries.committed() if v < batch_id]
        before = summaries.read(older[-1]) if older else spark.createDataFrame([], _summary_schema(new.schema))
        runs = new.groupBy("source").agg(F.min("ts").alias("first")).join(before, "source", "left").persist()
        late, on_time = runs.where("first <= last"), runs.where("last IS NULL OR first > last")
        rows = new.join(on_time.select("source"), "source", "left_semi")
        for sample in ("poll", "host"):
            rows = rows.unionByName(on_time.where(F.col(sample).isNotNull()).select(f"{sample}.*"))
        if not late.isEmpty():
            rows = rows.unionByName(_stored_samples(samples, batch_id).join(late.select("source"), "source", "left_semi"))
        # The last poll stands among the rows, so it is counted there.
        earlier = on_time.select("source", (F.coalesce("polls", F.lit(0)) - F.col("poll").isNotNull().cast("int")).alias("earlier"))
        uncounted = F.coalesce("earlier", F.lit(0))

        # Times between a run's last stored sample and its first new one have no report yet.
        times = report_times(rows, runs.select("source", F.least("first", "last").alias("since")), every_seconds)
        made = samples_asof(rows.where("kind = 'runtime'").select(*runtime.columns),
                            rows.where("kind = 'host'").select(*host.columns), times)
        made = made.join(earlier, "source", "left").withColumn("poll_count", F.col("poll_count") + uncounted)
        reports.write(made.drop("earlier"), batch_id)

        now = _summarize(rows, new.columns).join(earlier, "source", "left").withColumn("polls", F.col("polls") + uncounted)
        summaries.write(before.join(runs, "source", "left_anti").unionByName(now.drop("earlier")), batch_id)
        runs.unpersist()
        written.append(batch_id)
        if len(written) > 2:
            # A micro-batch that runs again needs no more than the version before it.
            delete_dir(spark, summaries.path(written.pop(0)))

    both = runtime.withColumn("kind", F.lit("runtime")).unionByName(
        host.withColumn("kind", F.lit("host")), allowMissingColumns=True)
    both = both.withColumn("ts", F.col("ts").cast("timestamp")).where("source IS NOT NULL AND ts IS NOT NULL")
    query = (both.writeStream.option("checkpointLocation", os.path.join(root, "checkpoint"))
             .foreachBatch(report).trigger(availableNow=True).start())
    query.awaitTermination()
    return _newest(reports)


def _newest(reports: VersionedTable) -> DataFrame:
    """The latest micro-batch's report of each run and time."""
    versions = reports.committed()
    if not versions:
        raise ValueError(f"no samples have arrived below {reports.root}")
    every = reports.spark.read.option("basePath", reports.root).parquet(*[reports.path(v) for v in versions])
    turn = F.row_number().over(Window.partitionBy("source", "tick_ts").orderBy(F.desc("v")))
    return every.withColumn("turn", turn).where("turn = 1").drop("turn", "v")
