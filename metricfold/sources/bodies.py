"""Outbound request bodies: update batches packed as JSON or protobuf, then digested and gzipped.

Packing groups rows by ``seq``; a batch is one request, so each group is bounded by the
size of one request body.  Protobuf encoding and gzip have no Spark built-in and run in
Python; JSON and the digest stay in the JVM.  Whole bodies go through row-by-row functions, which
Spark feeds in small batches: an Arrow batch would hold thousands of bodies in every worker.
"""

from __future__ import annotations

import os
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricfold.functions import codecs
from metricfold.functions.columns import body_digest, clean_type


def _distinct_rows(updates: DataFrame) -> DataFrame:
    return updates.dropDuplicates(["seq", "pos"])


def pack_json_batches(updates: DataFrame) -> DataFrame:
    """``(seq, body)``: each batch as a JSON array of ``{id, type, delta, value}`` objects in pos order.

    Fields are written as stored (not normalized); NULL fields are left out and no hash is
    written.  A batch holding a NaN or infinite value cannot be written as JSON, so its
    body is NULL.
    """
    rows = _distinct_rows(updates)
    item = F.struct(F.col("pos"), F.struct(F.col("id").alias("id"), F.col("mtype").alias("type"),
                                           F.col("delta").alias("delta"), F.col("value").alias("value")).alias("m"))
    non_finite = F.isnan("value") | (F.abs("value") == F.lit(float("inf")))
    grouped = rows.groupBy("seq").agg(
        F.array_sort(F.collect_list(item)).alias("items"),
        F.max(F.coalesce(non_finite, F.lit(False)).cast("int")).alias("bad"),
    )
    body = F.to_json(F.transform("items", lambda s: s["m"]))
    return grouped.select("seq", F.when(F.col("bad") == 0, body).alias("body"))


@F.pandas_udf(T.BinaryType())
def _encode_proto(batches: pd.Series) -> pd.Series:
    def one(items):
        updates = []
        for m in items:
            kind = codecs.COUNTER_TYPE if m["counter"] else 0
            delta = int(m["delta"]) if m["delta"] is not None else 0
            value = float(m["value"]) if m["value"] is not None else 0.0
            updates.append((m["id"], kind, delta, value))
        return codecs.encode_proto_batch(updates)

    return pd.Series([one(items) for items in batches])


def pack_proto_batches(updates: DataFrame) -> DataFrame:
    """``(seq, body)``: each batch as one protobuf message, one metric per row in pos order.

    The type is COUNTER when the trimmed, lower-cased type is ``counter`` and GAUGE
    otherwise; NULL delta and value are sent as 0; no hash.
    """
    rows = _distinct_rows(updates)
    item = F.struct(F.col("pos"), F.col("id"), (clean_type("mtype") == "counter").alias("counter"),
                    F.col("delta").cast("string").alias("delta"), F.col("value"))
    grouped = rows.groupBy("seq").agg(F.array_sort(F.collect_list(item)).alias("items"))
    return grouped.select("seq", _encode_proto(F.col("items")).alias("body"))


_gzip = F.udf(codecs.gzip_bytes, T.BinaryType(), useArrow=False)


def gzip_column(body: Column) -> Column:
    """A gzip stream of a binary or string column (NULL stays NULL)."""
    return _gzip(body.cast("binary"))


# A fresh random 32-byte data key per row; nondeterministic, so Spark evaluates it once per row.
_data_key = F.udf(lambda: os.urandom(32), T.BinaryType(), useArrow=False).asNondeterministic()


def _be32(n: Column) -> Column:
    """A non-negative int as 4 big-endian bytes."""
    return F.unhex(F.lpad(F.hex(n.cast("bigint")), 8, "0"))


def seal(body: Column, data_key: Column, wrap: Callable[[Column], Column]) -> Column:
    """An envelope: 4-byte big-endian length of the wrapped key, the wrapped key, then AES-256-GCM output.

    Spark's GCM output is the 12-byte nonce, the ciphertext and the 16-byte tag, which is
    the layout :func:`metricfold.sources.requests.open_envelope` reads.  ``wrap`` turns the
    32-byte data key column into the wrapped key (for example RSA-OAEP with the server's
    public key), supplied by the caller.
    """
    wrapped = wrap(data_key)
    return F.concat(_be32(F.length(wrapped)), wrapped,
                    F.aes_encrypt(body.cast("binary"), data_key, F.lit("GCM"), F.lit("DEFAULT")))


def protect(bodies: DataFrame, key: str | None, keys=("seq",),
            wrap: Callable[[Column], Column] | None = None) -> DataFrame:
    """Digest each plain body with ``key`` (NULL for a blank key), optionally seal it, then gzip it.

    Returns the key columns with ``body`` (gzip bytes), ``digest`` and ``content_encoding``.
    With ``wrap`` every body is sealed under its own random data key and an ``encrypted``
    flag is added.
    """
    plain = bodies.where(F.col("body").isNotNull()).withColumn("body", F.col("body").cast("binary"))
    out = plain.withColumn("digest", body_digest(F.col("body"), key))
    if wrap is not None:
        out = out.withColumn("_data_key", _data_key())
        out = out.withColumn("body", seal(F.col("body"), F.col("_data_key"), wrap))
    flags = [F.lit(True).alias("encrypted")] if wrap is not None else []
    return out.select(*keys, gzip_column(F.col("body")).alias("body"), "digest",
                      F.lit("gzip").alias("content_encoding"), *flags)
