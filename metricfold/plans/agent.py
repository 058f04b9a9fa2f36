"""Agent jobs over sample tables, each taking ``(spark, base_dir)``.

``base_dir`` holds ``runtime_samples``, ``host_samples`` and ``report_ticks``.  The
as-of record per report tick (:func:`samples_asof`) is the input of every report job.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import new_run_dir, read_table
from metricfold.operators import samples as P
from metricfold.sources.bodies import protect
from metricfold.sources.delivery import Outbox, Post, body_requests, echo, echoed
from metricfold.sources.requests import gunzipped, open_envelope

LOG = logging.getLogger("metricfold")

# The key agents and the server share for body digests.
DEFAULT_KEY = "k9-synthetic-digest-key"


def _records(spark: SparkSession, base: str) -> DataFrame:
    return P.samples_asof(read_table(spark, base, "runtime_samples"), read_table(spark, base, "host_samples"),
                          read_table(spark, base, "report_ticks"))


def samples_asof(spark: SparkSession, base: str) -> DataFrame:
    """The latest runtime and host sample of each agent run at each report tick, with its poll count."""
    return _records(spark, base)


def poll_counts(spark: SparkSession, base: str) -> DataFrame:
    """Running count of runtime samples per agent run."""
    return P.poll_counts(read_table(spark, base, "runtime_samples"))


def incremental_poll_counts(spark: SparkSession, base: str) -> DataFrame:
    """Polls since the previous report of each agent run, so a server's sum equals the true count."""
    return P.incremental_poll_counts(_records(spark, base))


def unpivot_gauges(spark: SparkSession, base: str) -> DataFrame:
    """One gauge row per scalar field of each report record."""
    return P.unpivot_gauges(_records(spark, base))


def explode_cpu(spark: SparkSession, base: str) -> DataFrame:
    """Gauges CPUutilization1..N from each report record's CPU array."""
    return P.explode_cpu(_records(spark, base))


def export_counters(spark: SparkSession, base: str) -> DataFrame:
    """One PollCount counter row per report record."""
    return P.export_counters(_records(spark, base))


def agent_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Every update each agent run reports at each report tick."""
    return P.report_rows(_records(spark, base))


def agent_to_server_state(spark: SparkSession, base: str) -> DataFrame:
    """The server's state after accepting every report batch in tick order."""
    return P.latest_report_state(P.report_rows(_records(spark, base)))


def agent_send_bodies(spark: SparkSession, base: str) -> DataFrame:
    """Each report as a JSON body, digested with the shared key and gzipped, ready to send."""
    records = _records(spark, base)
    plain = records.select("source", "tick_ts", F.to_json(P.report_array(records)).alias("body"))
    return protect(plain, DEFAULT_KEY, keys=("source", "tick_ts"))


def deliver_reports(spark: SparkSession, base: str, wrap: Callable[[Column], Column] | None = None,
                    unwrap: Callable[[Column], Column] | None = None, post: Post = echo,
                    root: str | None = None) -> DataFrame:
    """Every report digested, sealed, gzipped and posted; returns each request as the receiver got it.

    ``wrap`` protects each request's own data key for the receiver, and ``unwrap`` undoes it; without them the reports
    travel unsealed.  A report with a NaN or an infinity cannot be written as JSON and is not sent.  Reports that
    have not arrived stay under ``root`` and go out with the next call on it.  Columns: ``source``, ``tick_ts``,
    the headers ``content_type``, ``content_encoding``, ``encrypted`` and ``digest``, the ``body`` as received, and
    ``plain``, its JSON text.
    """
    records = _records(spark, base)
    updates = P.report_array(records)
    finite = F.forall(updates, lambda u: u["value"].isNull() | (~F.isnan(u["value"]) & (F.abs(u["value"]) != float("inf"))))
    plain = records.where(finite).select("source", "tick_ts", F.to_json(updates).alias("body"))
    outbox = Outbox(spark, os.path.join(root or new_run_dir(spark, "deliver-reports"), "outbox"))
    outbox.put(body_requests(protect(plain, DEFAULT_KEY, keys=("source", "tick_ts"), wrap=wrap)), "reports")
    if not outbox.send(post):
        LOG.warning("some reports have not arrived; they stay in %s", outbox.path)
    headers, body = echoed(F.col("answer"))
    got = outbox.report().where("delivered").select("source", "tick_ts", headers.alias("headers"), body.alias("got"))
    opened = got.withColumn("inner", gunzipped(F.col("got")))
    text = F.when(F.col("headers")["X-Encrypted"] == "1", open_envelope(F.col("inner"), unwrap)).otherwise(F.col("inner"))
    named = {"content_type": "Content-Type", "content_encoding": "Content-Encoding", "encrypted": "X-Encrypted",
             "digest": "HashSHA256"}
    return opened.select("source", "tick_ts", *[F.col("headers")[h].alias(c) for c, h in named.items()],
                         F.col("got").alias("body"), text.cast("string").alias("plain"))
