"""Scalar column expressions: trimming, 64-bit wrapping sums, display text, JSON and digests."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Unicode white space as trimmed at both ends of ids, types and hashes:
# tab, line feed, vertical tab, form feed, carriage return, space, U+0085, U+00A0,
# U+1680, U+2000 to U+200A, U+2028, U+2029, U+202F, U+205F and U+3000.
WHITE_SPACE = ("\t\n\x0b\x0c\r \x85\xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B))
               + "\u2028\u2029\u202f\u205f\u3000")

_TWO_63 = 9223372036854775808
_TWO_64 = 18446744073709551616


def clean_text(col: Column | str) -> Column:
    """Trim Unicode white space at both ends; NULL stays NULL, case is kept.

    Uses ``trim`` with a character set, which needs no regular expression per row.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.trim(c, F.lit(WHITE_SPACE))


def clean_type(col: Column | str) -> Column:
    """A metric type as the server reads it: trimmed, then lower-cased."""
    return F.lower(clean_text(col))


def wrapped_sum(col: Column | str) -> Column:
    """Aggregate: sum of 64-bit integers wrapping at two's complement (max + 1 = min).

    Three pieces of 22, 22 and 20 bits are summed as plain integers, exact for groups below 2^41 rows, and
    put together again; what is carried beyond 64 bits falls away.
    """
    c = F.col(col) if isinstance(col, str) else col
    piece = F.lit((1 << 22) - 1)
    low = F.sum(c.bitwiseAND(piece))
    middle = F.sum(F.shiftright(c, 22).bitwiseAND(piece)) + F.shiftright(low, 22)
    high = F.sum(F.shiftright(c, 44)) + F.shiftright(middle, 22)
    return (F.shiftleft(high, 44).bitwiseOR(F.shiftleft(middle.bitwiseAND(piece), 22))
            .bitwiseOR(low.bitwiseAND(piece)))


def wrap_int64(total: Column) -> Column:
    """Reduce an exact integer (decimal) to the int64 it wraps to."""
    two_63 = F.lit(str(_TWO_63)).cast("decimal(20,0)")
    two_64 = F.lit(str(_TWO_64)).cast("decimal(20,0)")
    shifted = F.pmod(total.cast("decimal(38,0)") + two_63, two_64)
    return (shifted - two_63).cast("bigint")


def add_int64(a: Column, b: Column) -> Column:
    """``a + b`` for int64 with two's-complement wrap-around."""
    return wrap_int64(a.cast("decimal(38,0)") + b.cast("decimal(38,0)"))


def _one_gauge_text(v: float) -> str:
    if np.isnan(v):
        return "NaN"
    if np.isinf(v):
        return "+Inf" if v > 0 else "-Inf"
    return np.format_float_positional(v, unique=True, trim="-")


@F.pandas_udf(StringType())
def _gauge_text(values: pd.Series) -> pd.Series:
    # Arrow hands NULL over as NaN; the caller masks NULL rows, so NaN here is spelled NaN.
    return values.map(_one_gauge_text)


def gauge_text(value: Column) -> Column:
    """Shortest decimal text that reads back as the same double, never with an exponent.

    ``42``, ``0.0000001``, ``200000000000000000000000`` for 2e23, ``-0``, ``+Inf``, ``-Inf``, ``NaN``.
    Runs as an Arrow-batched pandas UDF (the JVM has no shortest-round-trip positional format).
    """
    return F.when(value.isNotNull(), _gauge_text(value))


def format_value(mtype: Column, delta: Column, value: Column) -> Column:
    """Display text of a stored metric: base-10 delta for counters, :func:`gauge_text` for gauges.

    NULL when the row cannot be displayed (unknown type or missing field).
    """
    return (F.when(mtype == "counter", delta.cast("string"))
            .when(mtype == "gauge", gauge_text(value)))


def json_number(value: Column) -> Column:
    """Non-finite doubles as the strings NaN, +Inf, -Inf; NULL for finite values."""
    return (F.when(F.isnan(value), F.lit("NaN"))
            .when(value == float("inf"), F.lit("+Inf"))
            .when(value == float("-inf"), F.lit("-Inf")))


def metric_json(id_: Column, mtype: Column, delta: Column, value: Column, hash_: Column) -> Column:
    """A metric as a JSON object ``{id,type,delta,value,hash}``; NULL fields are left out, zeros kept.

    Non-finite gauge values are written as the strings ``NaN``, ``+Inf`` and ``-Inf``.
    """
    special = json_number(value)
    finite = F.to_json(F.struct(id_.alias("id"), mtype.alias("type"), delta.alias("delta"),
                                value.alias("value"), hash_.alias("hash")))
    spelled = F.to_json(F.struct(id_.alias("id"), mtype.alias("type"), delta.alias("delta"),
                                 special.alias("value"), hash_.alias("hash")))
    return F.when(special.isNull(), finite).otherwise(spelled)


def body_digest(body: Column, key: str | None) -> Column:
    """Lower-case hex SHA-256 of the body bytes followed by the key bytes (not an HMAC).

    The key is trimmed; a blank or missing key gives NULL.
    """
    k = (key or "").strip()
    if not k:
        return F.lit(None).cast("string")
    return F.sha2(F.concat(body.cast("binary"), F.lit(k.encode("utf-8"))), 256)


def audit_time(ts: Column) -> Column:
    """Whole Unix seconds of a timestamp."""
    return F.unix_seconds(ts.cast("timestamp"))
