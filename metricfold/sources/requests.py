"""Admission and decoding of a raw request log.

A request log has ``seq, ts, transport, path, body, content_encoding, encrypted, digest,
real_ip, client_ip``; ``seq`` is unique per request (repeats are identical copies).
Admission runs in the server's order: trusted subnet, gunzip, envelope, digest; gRPC
requests get only the subnet check.  Decoding turns admitted bodies and paths into update
rows or lookups.

Subnet, envelope and digest checks are JVM expressions.  Gunzip and body decoding have no
Spark built-in with the server's exact rules, so they run as Python functions over the
``body`` column only.
"""

from __future__ import annotations

import ipaddress
from typing import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from metricfold.functions import codecs
from metricfold.functions.columns import body_digest, clean_text, clean_type
from metricfold.functions.numbers import parse_counter_text, parse_gauge_text

# Paths the server routes (the value route is /value/TYPE/ID/, the write route /update/TYPE/ID/VALUE/).
BATCH_PATH = "/updates/"
UPDATE_PATH = "/update/"
LOOKUP_PATH = "/value/"
LISTING_PATH = "/"
PATH_UPDATE_PATTERN = r"^/update/([^/]*)/([^/]*)/([^/]*)/?$"
PATH_LOOKUP_PATTERN = r"^/value/([^/]*)/([^/]*)/?$"

_OCTET = r"(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
IPV4_PATTERN = rf"^{_OCTET}\.{_OCTET}\.{_OCTET}\.{_OCTET}$"


def distinct_requests(requests: DataFrame) -> DataFrame:
    """One row per ``seq`` (a repeated delivery carries an identical row)."""
    return requests.dropDuplicates(["seq"])


# ---------------------------------------------------------------- subnet

def _ipv4_number(col: Column) -> Column:
    parts = F.split(col, r"\.")
    return (parts[0].cast("bigint") * 16777216 + parts[1].cast("bigint") * 65536
            + parts[2].cast("bigint") * 256 + parts[3].cast("bigint"))


@F.pandas_udf(T.BooleanType())
def _in_ipv6_net(ips: pd.Series, nets: pd.Series) -> pd.Series:
    def one(ip, net):
        try:
            return ipaddress.ip_address(ip) in ipaddress.ip_network(net, strict=False)
        except ValueError:
            return False

    return pd.Series([one(i, n) for i, n in zip(ips, nets)], dtype=bool)


def in_subnet(ip: Column, cidr: str | None) -> Column:
    """Whether the trimmed address parses and lies inside ``cidr``; no ``cidr`` admits everything.

    IPv4 networks are checked in the JVM (strict dotted quads, no leading zeros); an
    IPv6 network falls back to Python's :mod:`ipaddress`.
    """
    if not cidr:
        return F.lit(True)
    net = ipaddress.ip_network(cidr.strip(), strict=False)
    addr = clean_text(ip)
    if net.version == 4:
        base = int(net.network_address)
        mask = (0xFFFFFFFF << (32 - net.prefixlen)) & 0xFFFFFFFF
        number = _ipv4_number(addr)
        return F.coalesce(addr.rlike(IPV4_PATTERN) & ((number.bitwiseAND(F.lit(mask))) == F.lit(base)), F.lit(False))
    return F.coalesce(addr.contains(":") & _in_ipv6_net(addr, F.lit(str(net))), F.lit(False))


def filter_subnet(requests: DataFrame, cidr: str | None) -> DataFrame:
    """Requests (one per seq) whose ``real_ip`` lies in the trusted subnet."""
    return distinct_requests(requests).where(in_subnet(F.col("real_ip"), cidr))


# ---------------------------------------------------------------- gunzip

_BODY_STATUS = T.StructType([T.StructField("body", T.BinaryType()), T.StructField("ok", T.BooleanType())])


def _gunzip_one(body: bytes | None) -> tuple[bytes | None, bool]:
    content = codecs.gunzip(body)
    return content, content is not None


# Row by row, since an Arrow batch would hold the contents of thousands of bodies in every worker.
_gunzip = F.udf(_gunzip_one, _BODY_STATUS, useArrow=False)


def gunzipped(body: Column) -> Column:
    """Content of a gzip body, NULL if it is none."""
    return _gunzip(body)["body"]


def inflate(requests: DataFrame) -> DataFrame:
    """Replace ``body`` by its gunzipped bytes where ``content_encoding`` is exactly ``gzip``.

    Adds ``inflate_ok``; a body that claims gzip and is not gets NULL body and ``False``.
    """
    gz = F.coalesce(F.col("content_encoding") == "gzip", F.lit(False))
    return (requests.withColumn("_gz", _gunzip(F.when(gz, F.col("body"))))
            .withColumn("inflate_ok", F.when(gz, F.col("_gz.ok")).otherwise(F.lit(True)))
            .withColumn("body", F.when(gz, F.col("_gz.body")).otherwise(F.col("body")))
            .drop("_gz"))


def inflate_bodies(requests: DataFrame) -> DataFrame:
    """``(seq, body, status)`` for distinct http requests: gunzipped where sent as gzip, else unchanged."""
    http = distinct_requests(requests).where(F.col("transport") == "http")
    out = inflate(http)
    return out.select("seq", "body", F.when(F.col("inflate_ok"), "ok").otherwise("bad_encoding").alias("status"))


# ---------------------------------------------------------------- envelopes

def open_envelope(body: Column, unwrap: Callable[[Column], Column] | None) -> Column:
    """Plain bytes of a sealed body, or NULL when it cannot be opened.

    Layout: a 4-byte big-endian key length ``n``, ``n`` bytes of wrapped key, a 12-byte nonce,
    then AES-256-GCM ciphertext and its 16-byte tag.  ``unwrap`` maps the wrapped-key column
    to the 32-byte data key (NULL when it cannot); without one nothing opens.
    """
    if unwrap is None:
        return F.lit(None).cast("binary")
    size = F.length(body)
    n = F.conv(F.hex(F.substring(body, 1, 4)), 16, 10).cast("bigint")
    wrapped = F.substring(body, F.lit(5), n.cast("int"))
    sealed = F.substring(body, (n + 5).cast("int"), size)
    key = unwrap(wrapped)
    long_enough = (size >= 4) & (size >= n + 4 + 12 + 16)
    return F.when(long_enough & key.isNotNull(),
                  F.try_aes_decrypt(sealed, key, F.lit("GCM"), F.lit("NONE")))


def open_envelopes_frame(requests: DataFrame, unwrap: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds ``envelope_ok`` and replaces an encrypted ``body`` by its plain bytes (NULL if it cannot be opened)."""
    enc = F.coalesce(F.col("encrypted"), F.lit(False))
    opened = open_envelope(F.col("body"), unwrap)
    return (requests.withColumn("_plain", F.when(enc & F.col("body").isNotNull(), opened))
            .withColumn("envelope_ok", F.when(enc, F.col("_plain").isNotNull()).otherwise(F.lit(True)))
            .withColumn("body", F.when(enc, F.col("_plain")).otherwise(F.col("body")))
            .drop("_plain"))


def open_envelopes(requests: DataFrame, unwrap: Callable[[Column], Column] | None = None) -> DataFrame:
    """``(seq, body, status)`` for distinct http requests after gunzip.

    A body whose gunzip failed keeps status bad_encoding (NULL body); a sealed body that
    cannot be opened is bad_envelope with a NULL body; every other row passes as ok.
    """
    http = inflate(distinct_requests(requests).where(F.col("transport") == "http"))
    out = open_envelopes_frame(http.withColumn("encrypted", F.col("encrypted") & F.col("inflate_ok")), unwrap)
    status = (F.when(~F.col("inflate_ok"), F.lit("bad_encoding"))
              .when(F.col("envelope_ok"), F.lit("ok"))
              .otherwise(F.lit("bad_envelope")))
    return out.select("seq", "body", status.alias("status"))


# ---------------------------------------------------------------- digests

def digest_ok(body: Column, digest: Column, key: str | None) -> Column:
    """The digest check on a plain body: a blank key or an empty body passes; else an exact match."""
    k = (key or "").strip()
    if not k:
        return F.lit(True)
    return (F.length(body) == 0) | F.coalesce(digest == body_digest(body, k), F.lit(False))


def _plain_http(requests: DataFrame, unwrap) -> DataFrame:
    http = inflate(distinct_requests(requests).where(F.col("transport") == "http")).where(F.col("inflate_ok"))
    return open_envelopes_frame(http, unwrap).where(F.col("envelope_ok"))


def verify_digests(requests: DataFrame, key: str | None, unwrap=None) -> DataFrame:
    """``(seq, status)`` for http requests whose body opened: ok or bad_digest."""
    plain = _plain_http(requests, unwrap)
    return plain.select("seq", F.when(digest_ok(F.col("body"), F.col("digest"), key), "ok")
                        .otherwise("bad_digest").alias("status"))


def body_digests(requests: DataFrame, key: str | None, unwrap=None) -> DataFrame:
    """``(seq, digest)`` of each opened http body with the shared key (NULL for a blank key)."""
    plain = _plain_http(requests, unwrap)
    return plain.select("seq", body_digest(F.col("body"), key).alias("digest"))


# ---------------------------------------------------------------- admission

def admit(requests: DataFrame, cidr: str | None, key: str | None, unwrap=None) -> DataFrame:
    """Every distinct request with its plain ``body`` (as sent where it cannot be opened) and an admission ``status``.

    Status is the first failure of forbidden, bad_encoding, bad_envelope, bad_digest, else ok.
    """
    reqs = distinct_requests(requests)
    allowed = in_subnet(F.col("real_ip"), cidr)
    http = F.col("transport") == "http"
    staged = reqs.withColumns({"_allowed": allowed, "_sent": F.col("body")})
    gz = F.coalesce(F.col("content_encoding") == "gzip", F.lit(False)) & http & F.col("_allowed")
    staged = (staged.withColumn("_gz", _gunzip(F.when(gz, F.col("body"))))
              .withColumn("inflate_ok", F.when(gz, F.col("_gz.ok")).otherwise(F.lit(True)))
              .withColumn("body", F.when(gz, F.col("_gz.body")).otherwise(F.col("body")))
              .drop("_gz"))
    enc = F.coalesce(F.col("encrypted"), F.lit(False)) & http & F.col("_allowed") & F.col("inflate_ok")
    staged = (staged.withColumn("_plain", F.when(enc, open_envelope(F.col("body"), unwrap)))
              .withColumn("envelope_ok", F.when(enc, F.col("_plain").isNotNull()).otherwise(F.lit(True)))
              .withColumn("body", F.when(enc, F.col("_plain")).otherwise(F.col("body")))
              .drop("_plain"))
    status = (F.when(~F.col("_allowed"), F.lit("forbidden"))
              .when(~F.col("inflate_ok"), F.lit("bad_encoding"))
              .when(~F.col("envelope_ok"), F.lit("bad_envelope"))
              .when(http & ~digest_ok(F.col("body"), F.col("digest"), key), F.lit("bad_digest"))
              .otherwise(F.lit("ok")))
    lost = F.col("status").isin("bad_encoding", "bad_envelope")
    return (staged.withColumn("status", status).withColumn("body", F.when(lost, F.col("_sent")).otherwise(F.col("body")))
            .drop("_allowed", "_sent", "inflate_ok", "envelope_ok"))


def admission_outcomes(requests: DataFrame, cidr: str | None, key: str | None, unwrap=None) -> DataFrame:
    """``(seq, status)`` for every distinct request; rejected requests keep a row with their reason."""
    return admit(requests, cidr, key, unwrap).select("seq", "status")


# ---------------------------------------------------------------- decoding

_METRIC = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("mtype", T.StringType()),
    T.StructField("delta", T.LongType()), T.StructField("value", T.StringType()),
    T.StructField("hash", T.StringType()),
])
_DECODED_BATCH = T.StructType([T.StructField("ok", T.BooleanType()),
                               T.StructField("rows", T.ArrayType(_METRIC))])


def _metric_tuple(f: dict) -> dict:
    return {"id": f["id"], "mtype": f["type"], "delta": f["delta"], "value": codecs.double_text(f["value"]),
            "hash": f["hash"]}


@F.pandas_udf(_DECODED_BATCH)
def _decode_json_batches(bodies: pd.Series) -> pd.DataFrame:
    decoded = [None if b is None else codecs.decode_json_batch(b) for b in bodies]
    return pd.DataFrame({"ok": [d is not None for d in decoded],
                         "rows": [None if d is None else [_metric_tuple(f) for f in d] for d in decoded]})


@F.pandas_udf(_DECODED_BATCH)
def _decode_json_objects(bodies: pd.Series) -> pd.DataFrame:
    decoded = [None if b is None else codecs.decode_json_object(b) for b in bodies]
    return pd.DataFrame({"ok": [d is not None for d in decoded],
                         "rows": [None if d is None else [_metric_tuple(d)] for d in decoded]})


@F.pandas_udf(_DECODED_BATCH)
def _decode_proto_batches(bodies: pd.Series) -> pd.DataFrame:
    decoded = [None if b is None else codecs.decode_proto_batch(b) for b in bodies]

    def rows(ms):
        out = []
        for id_, mtype, delta, value in ms:
            if mtype == codecs.COUNTER_TYPE:
                out.append({"id": id_, "mtype": "counter", "delta": delta, "value": None, "hash": None})
            else:
                out.append({"id": id_, "mtype": "gauge", "delta": None, "value": codecs.double_text(value),
                            "hash": None})
        return out

    return pd.DataFrame({"ok": [d is not None for d in decoded],
                         "rows": [None if d is None else rows(d) for d in decoded]})


_ROW_COLUMNS = ["id", "mtype", "delta", "value", "hash"]


def _field(col: Column, name: str) -> Column:
    """A decoded field with its Spark type; gauge values arrive as exact text."""
    return (col.cast("double") if name == "value" else col).alias(name)


def _decoded_rows(reqs: DataFrame, decode: Callable[[Column], Column], sender: str) -> DataFrame:
    """Decode each body once: one row per element (``pos`` from 0), or one NULL row for a request without any.

    Requests that already failed keep their status and are not decoded; bodies that do not decode are malformed.
    """
    known = F.col("status") if "status" in reqs.columns else F.lit("ok")
    reqs = reqs.select("seq", "ts", F.col(sender).alias("client_ip"), known.alias("_known"), "body")
    decoded = reqs.withColumn("_d", decode(F.when(F.col("_known") == "ok", F.col("body"))))
    failed = F.array(F.lit(None).cast(_METRIC))
    rows = decoded.select(
        "seq", "ts", "client_ip", F.when(F.col("_known") != "ok", F.col("_known")).when(F.col("_d.ok"), "ok")
        .otherwise("malformed").alias("status"),
        F.posexplode(F.when(F.col("_d.ok"), F.col("_d.rows")).otherwise(failed)).alias("pos", "m"))
    return rows.select("seq", F.when(F.col("status") == "ok", F.col("pos")).alias("pos"), "ts", "client_ip",
                       *[_field(F.col(f"m.{c}"), c) for c in _ROW_COLUMNS], "status")


def decode_json_batches(plain: DataFrame) -> DataFrame:
    """Update rows from admitted ``/updates/`` requests (``seq, pos, ts, client_ip, fields, status``).

    The body must be one JSON array of objects; a ``null`` element is a row with all fields NULL; fields
    are as sent, not trimmed.  A body that does not decode, ``null`` included, gives one row with NULL pos and
    fields and status malformed.
    """
    reqs = plain.where((F.col("transport") == "http") & (F.col("path") == BATCH_PATH))
    return _decoded_rows(reqs, _decode_json_batches, "client_ip")


def decode_json_updates(plain: DataFrame) -> DataFrame:
    """One update row per admitted ``/update/`` request (``pos`` 0), or NULL fields with status malformed."""
    reqs = plain.where((F.col("transport") == "http") & (F.col("path") == UPDATE_PATH))
    return _decoded_rows(reqs, _decode_json_objects, "client_ip").withColumn(
        "pos", F.when(F.col("status").isin("ok", "malformed"), 0))


def decode_proto_batches(reqs: DataFrame) -> DataFrame:
    """Update rows from gRPC requests: COUNTER gives a counter with its delta, anything else a gauge.

    Absent protobuf fields are zero; ids are trimmed; hash is NULL.  Bytes that do not parse
    give one row with NULL pos and fields and status malformed.  Their ``client_ip`` is the address that the
    agent gives, as a connection for gRPC may come from a proxy.
    """
    rows = _decoded_rows(reqs.where(F.col("transport") == "grpc"), _decode_proto_batches, "real_ip")
    return rows.withColumn("id", clean_text("id"))


def decode_segment(seg: Column) -> Column:
    """Percent-decode one path segment; ``+`` stays ``+`` and an invalid escape keeps the text as written."""
    return F.coalesce(F.try_url_decode(F.replace(seg, F.lit("+"), F.lit("%2B"))), seg)


def path_updates(reqs: DataFrame) -> DataFrame:
    """Text updates from http paths ``/update/TYPE/ID/VALUE/``: type trimmed and lower-cased, id trimmed."""
    http = reqs.where((F.col("transport") == "http") & F.col("path").rlike(PATH_UPDATE_PATTERN))

    def seg(i):
        return decode_segment(F.regexp_extract("path", PATH_UPDATE_PATTERN, i))

    return http.select("seq", "ts", "client_ip",
                       clean_type(seg(1)).alias("mtype"), clean_text(seg(2)).alias("id"), seg(3).alias("text"))


def read_path_updates(requests: DataFrame) -> DataFrame:
    """``(seq, mtype, id, text, client_ip)`` for every distinct path update request."""
    return path_updates(distinct_requests(requests)).select("seq", "mtype", "id", "text", "client_ip")


def type_text_values(text_updates: DataFrame) -> DataFrame:
    """Typed path updates: ``delta`` for counters, ``value`` for gauges, with a status.

    missing_id for an empty id (checked first), bad_type for another type, bad_value for
    text that does not parse strictly, else ok; the unused field is NULL.
    """
    counter = F.col("mtype") == "counter"
    gauge = F.col("mtype") == "gauge"
    delta = F.when(counter, parse_counter_text(F.col("text")))
    value = F.when(gauge, parse_gauge_text(F.col("text")))
    status = (F.when(F.col("id").isNull() | (F.col("id") == ""), F.lit("missing_id"))
              .when(~(counter | gauge) | F.col("mtype").isNull(), F.lit("bad_type"))
              .when(counter & delta.isNull(), F.lit("bad_value"))
              .when(gauge & value.isNull(), F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    return text_updates.withColumns({"delta": delta, "value": value, "status": status})


def typed_path_rows(reqs: DataFrame) -> DataFrame:
    """Path updates as one-row batches: ``(seq, pos=0, ts, client_ip, id, mtype, delta, value, hash=NULL)``.

    Bad text leaves the field NULL, so validation later rejects the batch with bad_value.
    """
    typed = type_text_values(path_updates(reqs))
    return typed.select("seq", F.lit(0).alias("pos"), "ts", "client_ip", "id", "mtype", "delta", "value",
                        F.lit(None).cast("string").alias("hash"), F.lit("ok").alias("status"))


def lookups_from_requests(plain: DataFrame) -> DataFrame:
    """``(seq, mtype, id, status)`` for read requests: JSON ``/value/`` bodies or ``/value/TYPE/ID/`` paths.

    A request that arrives with a failed ``status`` (such as bad_encoding) keeps it, with
    NULL fields; a body that does not decode is malformed.
    """
    http = plain.where(F.col("transport") == "http")
    incoming = F.col("status") if "status" in plain.columns else F.lit("ok")
    body = (http.where(F.col("path") == LOOKUP_PATH).withColumn("_in", incoming)
            .withColumn("_d", _decode_json_objects(F.when(F.col("_in") == "ok", F.col("body"))))
            .withColumn("_one", F.get("_d.rows", F.lit(0))))
    good = (F.col("_in") == "ok") & F.coalesce(F.col("_d.ok"), F.lit(False))
    from_body = body.select(
        "seq",
        F.when(good, clean_type(F.col("_one.mtype"))).alias("mtype"),
        F.when(good, clean_text(F.col("_one.id"))).alias("id"),
        F.when(F.col("_in") != "ok", F.col("_in")).when(good, F.lit("ok")).otherwise(F.lit("malformed")).alias("status"))
    paths = http.where(F.col("path").rlike(PATH_LOOKUP_PATTERN))

    def seg(i):
        return decode_segment(F.regexp_extract("path", PATH_LOOKUP_PATTERN, i))

    from_path = paths.select("seq", clean_type(seg(1)).alias("mtype"), clean_text(seg(2)).alias("id"),
                             F.lit("ok").alias("status"))
    return from_body.unionByName(from_path)


def request_kind(path: Column, transport: Column) -> Column:
    """write, lookup, listing or other, by route."""
    return (F.when(transport == "grpc", F.lit("write"))
            .when((path == BATCH_PATH) | (path == UPDATE_PATH) | path.rlike(PATH_UPDATE_PATTERN), F.lit("write"))
            .when((path == LOOKUP_PATH) | path.rlike(PATH_LOOKUP_PATTERN), F.lit("lookup"))
            .when(path == LISTING_PATH, F.lit("listing"))
            .otherwise(F.lit("other")))


def plain_http(requests: DataFrame) -> DataFrame:
    """Distinct http requests with bodies gunzipped and no admission checks (for the decode-only readers)."""
    http = inflate(distinct_requests(requests).where(F.col("transport") == "http"))
    return http.withColumn("status", F.when(F.col("inflate_ok"), "ok").otherwise("bad_encoding"))
