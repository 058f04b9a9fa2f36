"""metricfold: counters and gauges as Spark DataFrame jobs.

Updates arrive as rows (or as raw request bodies that decode to rows). They are
validated, folded per id (counters add, gauges keep the latest value, an id keeps
its first type) and merged into a table of current values, with batches applied
all or nothing.  Sub-packages:

- ``functions``: column expressions (trimming, number parsing, display text, digests).
- ``operators``: DataFrame-to-DataFrame steps (normalize, validate, fold, replay, lookups, samples).
- ``sources``: request decoding, state and snapshot storage, audit sinks, JDBC.
- ``plans``: end-to-end jobs over whole tables (ingest, lookups, snapshots, agent reports).
- ``streaming``: the same work as Structured Streaming queries.
"""

from metricfold.context import read_table, work_dir

__all__ = ["read_table", "work_dir"]
