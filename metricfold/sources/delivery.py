"""Delivery of requests to a remote receiver, with a ledger of what has arrived.

Requests are stored on shared storage before anything is sent, and every attempt leaves a receipt
beside them.  What a receiver did not accept, because it was down for longer than the retries or because a
job was stopped, is open and goes out again with the next :meth:`Outbox.send`.  A request leaves twice only if a
task is lost between an answer and the write of its receipt.

A receiver is any function ``post(headers, body) -> (status, answer)`` that can be sent to the executors.
"""

from __future__ import annotations

import http.client
import json
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from metricfold.sources.files import child_names, exists, make_dir

Post = Callable[[dict, bytes], tuple[int, bytes]]

#: Waits before the second, third and fourth attempt, in seconds.
RETRY_WAITS = (1.0, 3.0, 5.0)
#: A task stops after so many requests in a row that found no working receiver.
PATIENCE = 3

RECEIPTS = "entry string, status int, attempts int, delivered boolean, answer binary"


def http_post(url: str, timeout: float = 10.0) -> Post:
    """A receiver behind ``url``: each request is posted with its own headers and exactly its bytes."""

    def post(headers: dict, body: bytes) -> tuple[int, bytes]:
        request = urllib.request.Request(url, data=body, headers=headers, method="POST")
        try:
            with urllib.request.urlopen(request, timeout=timeout) as response:
                return response.status, response.read()
        except urllib.error.HTTPError as error:
            return error.code, error.read()

    return post


def echo(headers: dict, body: bytes) -> tuple[int, bytes]:
    """A receiver for trial runs: accepts everything and answers with what it got, headers in the first line."""
    return 200, json.dumps(headers).encode() + b"\n" + body


def echoed(answer: Column) -> tuple[Column, Column]:
    """Headers and body in an answer of :func:`echo`."""
    # One character is one byte in this character set, so places in the text are places in the bytes.
    line = F.substring_index(F.decode(answer, "ISO-8859-1"), "\n", 1)
    body = F.substring(answer, F.length(line) + 2, F.length(answer))
    return F.from_json(line, "map<string,string>"), body


def _try_again(status: int | None) -> bool:
    """Whether a request may still arrive: after network errors (None), 429 and server errors."""
    return status is None or status == 429 or status >= 500


def _attempts(post: Post, waits: Sequence[float], sleep: Callable[[float], None]):
    """Send a task's requests and give their receipts; see :meth:`Outbox.send` for the rules."""

    def send(headers: dict, body: bytes) -> tuple[int | None, int, bytes | None]:
        for attempt, wait in enumerate((0.0, *waits), 1):
            if wait:
                sleep(wait)
            try:
                status, answer = post(headers, body)
            except (OSError, http.client.HTTPException):
                status, answer = None, None
            if not _try_again(status):
                break
        return status, attempt, answer

    def run(requests: Iterator[Row]) -> Iterator[tuple]:
        unanswered = 0
        for entry, headers, body in requests:
            status, attempts, answer = send(headers, bytes(body or b""))
            yield entry, status, attempts, status is not None and 200 <= status < 300, answer
            unanswered = unanswered + 1 if _try_again(status) else 0
            if unanswered == PATIENCE:
                break

    return run


class Outbox:
    """Requests for one receiver, kept under ``path`` on shared storage with the receipts of all attempts."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def put(self, requests: DataFrame, name: str) -> None:
        """Store ``requests`` under ``name``, once: a second call with that name changes nothing.

        ``requests`` has ``headers`` (a map of text) and ``body`` (binary); its other columns come back in :meth:`report`.
        """
        folder = f"{self.path}/requests/{name}"
        if not exists(self.spark, f"{folder}/_SUCCESS"):
            entry = F.concat(F.lit(f"{name}-"), F.monotonically_increasing_id().cast("string"))
            requests.withColumn("entry", entry).write.mode("overwrite").parquet(folder)

    def _names(self) -> list[str]:
        """Names whose requests are completely stored."""
        names = child_names(self.spark, f"{self.path}/requests")
        return [n for n in names if exists(self.spark, f"{self.path}/requests/{n}/_SUCCESS")]

    def _requests(self, names: list[str]) -> DataFrame:
        return self.spark.read.parquet(*[f"{self.path}/requests/{n}" for n in names])

    def _receipts(self, names: list[str]) -> DataFrame:
        """All receipts for ``names``, with ``turn``, the time of their attempt."""
        known = set(child_names(self.spark, f"{self.path}/receipts"))
        folders = [f"{self.path}/receipts/name={n}" for n in names if f"name={n}" in known]
        schema = f"{RECEIPTS}, turn long"
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*folders)

    def open(self) -> DataFrame | None:
        """Stored requests that the receiver has not accepted yet; None if there are none.

        Names that are delivered in full are noted and not read again.
        """
        done = set(child_names(self.spark, f"{self.path}/done"))
        names = [n for n in self._names() if n not in done]
        if not names:
            return None
        requests = self._requests(names)
        left = requests.join(self._receipts(names).filter("delivered").select("entry"), "entry", "left_anti")
        name = F.regexp_extract("entry", r"^(.*)-\d+$", 1)
        still = {r[0] for r in left.select(name).distinct().collect()}
        for finished in set(names) - still:
            make_dir(self.spark, f"{self.path}/done/{finished}")
        return left.withColumn("name", name) if still else None

    def send(
        self, post: Post, senders: int | None = None, waits: Sequence[float] = RETRY_WAITS,
        sleep: Callable[[float], None] = time.sleep,
    ) -> bool:
        """Send every open request from the executors; returns whether all have arrived.

        Network errors, 429 and all statuses from 500 on are tried again after each of ``waits``; any 2xx is a
        delivery.  A task stops after a few requests in a row that failed all their attempts, so that an outage costs
        seconds, not hours; the rest stays open.  ``senders`` bounds the number of connections at a time.
        """
        requests = self.open()
        if requests is None:
            return True
        requests = requests.select("entry", "headers", "body")
        if senders:
            requests = requests.repartition(senders)
        # In a new order each time, requests that always fail cannot hold up the same others for good.
        requests = requests.sortWithinPartitions(F.rand())
        # An RDD hands over few requests at a time and each receipt at once, so that workers never hold many bodies.
        receipts = requests.rdd.mapPartitions(_attempts(post, tuple(waits), sleep))
        receipts = self.spark.createDataFrame(receipts, RECEIPTS)
        receipts = receipts.withColumns({
            "turn": F.lit(time.time_ns()), "name": F.regexp_extract("entry", r"^(.*)-\d+$", 1),
        })
        receipts.write.mode("append").partitionBy("name").parquet(f"{self.path}/receipts")
        return self.open() is None

    def report(self) -> DataFrame | None:
        """Every stored request with its last ``status`` and ``answer``, all ``attempts``, and whether it is ``delivered``."""
        names = self._names()
        if not names:
            return None
        last = F.max_by(F.struct("status", "answer", "delivered"), F.struct("delivered", "turn"))
        tried = self._receipts(names).groupBy("entry").agg(last.alias("last"), F.sum("attempts").alias("attempts"))
        return self._requests(names).join(tried, "entry", "left").select(
            "*", "last.status", "last.answer", F.coalesce("last.delivered", F.lit(False)).alias("delivered")
        ).drop("last", "entry")


def json_requests(rows: DataFrame) -> DataFrame:
    """Each row as a request with a JSON object as its body; NULL fields are left out."""
    headers = F.create_map(F.lit("Content-Type"), F.lit("application/json"))
    return rows.select("*", headers.alias("headers"), F.to_json(F.struct("*")).cast("binary").alias("body"))


def body_requests(bodies: DataFrame) -> DataFrame:
    """Protected bodies (see :func:`metricfold.sources.bodies.protect`) with the headers a server checks them by."""
    sealed = F.col("encrypted") if "encrypted" in bodies.columns else F.lit(False)
    headers = F.create_map(
        F.lit("Content-Type"), F.when(sealed, "application/octet-stream").otherwise("application/json"),
        F.lit("Content-Encoding"), F.col("content_encoding"), F.lit("Accept-Encoding"), F.col("content_encoding"),
        F.lit("X-Encrypted"), F.when(sealed, "1"), F.lit("HashSHA256"), F.col("digest"),
    )
    return bodies.withColumn("headers", F.map_filter(headers, lambda _, value: value.isNotNull()))
