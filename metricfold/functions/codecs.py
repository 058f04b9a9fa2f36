"""Per-value decoders that Spark has no built-in for: gunzip, protobuf and strict JSON bodies.

These are small pure-Python helpers.  They run inside Arrow-batched pandas UDFs
(:mod:`metricfold.sources.requests`), so Spark still partitions and schedules the work.

The JSON rules follow the server's decoder: one value is read after leading white space
and any bytes after it are ignored; object keys match field names in any letter case and
the last duplicate wins; ``id``, ``type`` and ``hash`` must be strings, ``delta`` an integer
literal within 64 bits and ``value`` a number within the double range.
"""

from __future__ import annotations

import gzip
import json
import math
import re
import zlib

from google.protobuf import descriptor_pb2, descriptor_pool, message_factory

_JSON_WS = " \t\r\n"
_SURROGATE = re.compile("[\ud800-\udfff]")
_FIELDS = ("id", "type", "delta", "value", "hash")
_STRING_FIELDS = ("id", "type", "hash")


class Malformed(ValueError):
    """The body does not decode."""


class _Float(str):
    """A JSON number literal with a fraction or exponent, kept as text."""


class _NegativeZero(int):
    """The literal ``-0``: zero as an integer, but a negative zero as a double."""


def _integer(text: str) -> int:
    return _NegativeZero() if text == "-0" else int(text)


def _reject_constant(name: str):
    raise Malformed(f"non-standard JSON constant {name}")


_DECODER = json.JSONDecoder(object_pairs_hook=lambda pairs: ("object", pairs),
                            parse_float=_Float, parse_int=_integer, parse_constant=_reject_constant)


def first_json_value(body: bytes | None, alone: bool = False):
    """Decode the first JSON value of ``body``; later bytes are ignored, or malformed if it must stand ``alone``.

    Objects come back as ``("object", [(key, value), ...])``; numbers with a fraction or
    exponent as :class:`_Float` text; integers as ``int``.
    """
    if body is None:
        raise Malformed("no body")
    text = bytes(body).decode("utf-8", errors="replace").lstrip(_JSON_WS)
    try:
        value, end = _DECODER.raw_decode(text)
    except (ValueError, RecursionError) as exc:
        raise Malformed(str(exc)) from exc
    if alone and text[end:].strip(_JSON_WS):
        raise Malformed("text after the value")
    return value


def _field_name(key: str) -> str | None:
    folded = key.replace("ſ", "s").replace("K", "k").lower()
    return folded if folded in _FIELDS else None


def _string(v):
    if not isinstance(v, str) or isinstance(v, _Float):
        raise Malformed("expected a string")
    return _SURROGATE.sub("�", v)


def _int64(v):
    if isinstance(v, bool) or not isinstance(v, int) or not (-2**63 <= v < 2**63):
        raise Malformed("expected a 64-bit integer")
    return v


def _float64(v):
    if isinstance(v, bool):
        raise Malformed("expected a number")
    if isinstance(v, _NegativeZero):
        return -0.0
    if isinstance(v, int):
        try:
            f = float(v)
        except OverflowError as exc:
            raise Malformed("number out of range") from exc
    elif isinstance(v, _Float):
        f = float(v)
    else:
        raise Malformed("expected a number")
    if math.isinf(f):
        raise Malformed("number out of range")
    return f


def metric_fields(obj) -> dict:
    """Fields of one decoded metric object; ``null`` gives all fields NULL."""
    out = dict.fromkeys(_FIELDS)
    if obj is None:
        return out
    if not (isinstance(obj, tuple) and obj[0] == "object"):
        raise Malformed("expected an object")
    for key, v in obj[1]:
        name = _field_name(key)
        if name is None:
            continue
        if name in _STRING_FIELDS:
            if v is not None:
                out[name] = _string(v)
        elif name == "delta":
            out[name] = None if v is None else _int64(v)
        else:
            out[name] = None if v is None else _float64(v)
    return out


def decode_json_batch(body: bytes | None) -> list[dict] | None:
    """Rows of a JSON array body; ``None`` when the body is malformed, as is one that holds ``null``."""
    try:
        value = first_json_value(body)
        if not isinstance(value, list):
            raise Malformed("expected an array")
        return [metric_fields(item) for item in value]
    except Malformed:
        return None


def decode_json_object(body: bytes | None) -> dict | None:
    """Fields of a single JSON object body; ``None`` when the body is malformed, as is one that holds ``null``."""
    try:
        value = first_json_value(body)
        if value is None:
            raise Malformed("expected an object")
        return metric_fields(value)
    except Malformed:
        return None


def double_text(v: float | None) -> str | None:
    """A double as text that Spark casts back to the same double (NaN and infinities spelled out).

    Decoders hand doubles to Spark as text because Arrow turns a NaN leaving Python into NULL.
    """
    if v is None:
        return None
    if math.isnan(v):
        return "NaN"
    if math.isinf(v):
        return "Infinity" if v > 0 else "-Infinity"
    return repr(float(v))


def gunzip(body: bytes | None) -> bytes | None:
    """Decompressed bytes of a gzip stream (several members allowed); ``None`` if it is not valid gzip, as no bytes are."""
    if not body:
        return None
    try:
        return gzip.decompress(bytes(body))
    except (OSError, EOFError, zlib.error):
        return None


def gzip_bytes(body: bytes | None) -> bytes | None:
    """A gzip stream of ``body``."""
    return None if body is None else gzip.compress(bytes(body), mtime=0)


def _batch_messages():
    fdp = descriptor_pb2.FileDescriptorProto(name="metricfold/updates.proto", package="metricfold", syntax="proto3")
    metric = fdp.message_type.add(name="Metric")
    f = descriptor_pb2.FieldDescriptorProto
    metric.field.add(name="id", number=1, type=f.TYPE_STRING, label=f.LABEL_OPTIONAL)
    metric.field.add(name="type", number=2, type=f.TYPE_ENUM, type_name=".metricfold.Metric.MType",
                     label=f.LABEL_OPTIONAL)
    metric.field.add(name="delta", number=3, type=f.TYPE_INT64, label=f.LABEL_OPTIONAL)
    metric.field.add(name="value", number=4, type=f.TYPE_DOUBLE, label=f.LABEL_OPTIONAL)
    enum = metric.enum_type.add(name="MType")
    enum.value.add(name="GAUGE", number=0)
    enum.value.add(name="COUNTER", number=1)
    batch = fdp.message_type.add(name="UpdateBatch")
    batch.field.add(name="updates", number=1, type=f.TYPE_MESSAGE, type_name=".metricfold.Metric",
                    label=f.LABEL_REPEATED)
    pool = descriptor_pool.DescriptorPool()
    pool.Add(fdp)
    return message_factory.GetMessageClass(pool.FindMessageTypeByName("metricfold.UpdateBatch"))


_BATCH_MESSAGE = None
COUNTER_TYPE = 1


def _batch_class():
    global _BATCH_MESSAGE
    if _BATCH_MESSAGE is None:
        _BATCH_MESSAGE = _batch_messages()
    return _BATCH_MESSAGE


def decode_proto_batch(body: bytes | None) -> list[tuple] | None:
    """``(id, type, delta, value)`` per metric of a protobuf batch; ``None`` if the bytes do not parse."""
    if body is None:
        return None
    msg = _batch_class()()
    try:
        msg.ParseFromString(bytes(body))
    except Exception:
        return None
    return [(m.id, int(m.type), int(m.delta), float(m.value)) for m in msg.updates]


def encode_proto_batch(updates: list[tuple]) -> bytes:
    """Protobuf bytes for ``(id, type, delta, value)`` tuples in order."""
    msg = _batch_class()()
    for id_, mtype, delta, value in updates:
        m = msg.updates.add()
        m.id = id_ or ""
        m.type = mtype
        m.delta = delta or 0
        m.value = 0.0 if value is None else value
    return msg.SerializeToString()
