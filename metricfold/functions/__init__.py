"""Column expressions used inside the operators; all run in the JVM unless noted."""

from metricfold.functions.columns import (
    audit_time,
    body_digest,
    clean_text,
    clean_type,
    format_value,
    metric_json,
    wrap_int64,
    wrapped_sum,
)

__all__ = [
    "audit_time",
    "body_digest",
    "clean_text",
    "clean_type",
    "format_value",
    "metric_json",
    "wrap_int64",
    "wrapped_sum",
]
