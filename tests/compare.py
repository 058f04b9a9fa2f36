"""Comparing a Spark result with a DuckDB result as multisets of rows.

Rows are compared exactly: NULL differs from NaN, -0.0 from 0.0, and arrays compare by
element; timestamps compare as UTC microseconds.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = ["metric_updates", "metric_state", "metric_lookups", "requests", "runtime_samples", "host_samples",
          "report_ticks", "snapshots", "audit_events"]


def duck(sql: str, base: str) -> tuple[list[str], list[tuple]]:
    """Column names and rows of ``sql`` over the tables in ``base`` registered as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v, math.copysign(1.0, v))
    if isinstance(v, int):
        return ("i", v)
    if isinstance(v, (list, tuple)):
        return ("a", tuple(canon(x) for x in v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("t", v.isoformat())
    if isinstance(v, (bytes, bytearray)):
        return ("y", bytes(v))
    return ("s", str(v))


def counter_of(columns: list[str], rows: list[tuple], wanted: list[str]) -> Counter:
    idx = [columns.index(c) for c in wanted]
    return Counter(tuple(canon(r[i]) for i in idx) for r in rows)


def spark_counter(df, wanted: list[str]) -> Counter:
    return counter_of(df.columns, [tuple(r) for r in df.collect()], wanted)


def diff(got: Counter, want: Counter, limit: int = 4) -> str:
    missing = list((want - got).items())[:limit]
    extra = list((got - want).items())[:limit]
    return (f"missing {sum((want - got).values())} rows, e.g. {missing}\n"
            f"extra {sum((got - want).values())} rows, e.g. {extra}")
