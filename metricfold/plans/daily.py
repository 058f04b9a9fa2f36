"""Request logs taken in delivery by delivery, each by a run of its own that goes on from the stored state."""

from __future__ import annotations

import datetime as dt
import os
import sys
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir, read_table
from metricfold.operators.state import STATE_COLUMNS, state_frame
from metricfold.plans.ingest import DEFAULT_CIDR, DEFAULT_KEY, ingest_requests
from metricfold.sources.state_store import read_state
from metricfold.streaming.store import CommitLog

DAY_SECONDS = 86_400


def ingest_delivery(initial_state: DataFrame, requests: DataFrame, root: str, name: str,
                    cidr: str | None = DEFAULT_CIDR, key: str | None = DEFAULT_KEY, unwrap=None) -> DataFrame:
    """Apply one delivery of requests to the state stored under ``root``, once.

    The first delivery starts from ``initial_state``.  Returns the closing row of every id that an accepted write
    touched, with ``is_new`` for ids that were not stored before.  The new state counts only once all of it is
    written, so a call that fails leaves the state before it; a delivery whose ``name`` has been
    applied changes nothing and returns its rows again.
    """
    spark = requests.sparkSession
    log = CommitLog(spark, root)
    applied = log.run_dirs_below(sys.maxsize)
    run_dir = next((d for d in applied if os.path.basename(os.path.dirname(d)) == name), None)
    if run_dir is None:
        run_dir = os.path.join(root, "deliveries", name, uuid.uuid4().hex[:12])
        before = read_state(spark, os.path.join(applied[-1], "state")) if applied else initial_state
        ingest = ingest_requests(before, requests, run_dir, cidr, key, unwrap)
        touched = ingest.audit.select(F.explode("metric_ids").alias("id")).distinct()
        known = before.select("id", F.lit(False).alias("is_new"))
        closing = ingest.state.join(touched, "id", "left_semi").join(known, "id", "left")
        closing = closing.select(*STATE_COLUMNS, F.coalesce("is_new", F.lit(True)).alias("is_new"))
        materialize(closing, os.path.join(run_dir, "closing"))
        log.commit(len(applied), run_dir, {})
    return spark.read.parquet(os.path.join(run_dir, "closing"))


def daily_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Closing row per UTC day and id, each day's requests applied to the state that the day before left.

    A later call with the same ``root`` applies only days that it has not seen.
    """
    root = root or new_run_dir(spark, "daily-ingest")
    requests = read_table(spark, base, "requests")
    state = state_frame(read_table(spark, base, "metric_state"))
    # One row per day.
    numbers = requests.select(F.floor(F.unix_seconds("ts") / DAY_SECONDS).cast("bigint").alias("n")).distinct().collect()
    closing = spark.createDataFrame([], "day date, id string, mtype string, delta bigint, value double, hash string, is_new boolean")
    for number in sorted(r["n"] for r in numbers if r["n"] is not None):
        start, end = (F.timestamp_seconds(F.lit(n * DAY_SECONDS)) for n in (number, number + 1))
        day = dt.date(1970, 1, 1) + dt.timedelta(days=number)
        rows = ingest_delivery(state, requests.where((F.col("ts") >= start) & (F.col("ts") < end)), root, day.isoformat())
        closing = closing.unionByName(rows.withColumn("day", F.lit(day)))
    return closing
