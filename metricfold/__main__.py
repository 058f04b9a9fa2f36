"""Run one metricfold job from the command line and write its result.

    python -m metricfold upsert_batches /data/tables /data/out/state
    python -m metricfold --list

The job reads ``<base_dir>/<table>.parquet`` and its result is written as Parquet (or JSON
with ``--format json``) to the output path.  Jobs that keep their own outputs (state
tables, outcomes, audit logs, checkpoints) write them below ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from metricfold.plans import agent, daily, jobs, reports, streams

MODULES = (jobs, agent, daily, reports, streams)


def available() -> dict:
    """Every job: public functions of the job modules that need no more than ``(spark, base)``."""
    found = {}
    for module in MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            needed = [n for n, p in inspect.signature(fn).parameters.items() if p.default is p.empty]
            if needed == ["spark", "base"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m metricfold", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name, see --list")
    parser.add_argument("base_dir", nargs="?", help="folder holding <table>.parquet inputs")
    parser.add_argument("output", nargs="?", help="where to write the result")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    found = available()
    if args.list:
        for name, fn in sorted(found.items()):
            print(f"{name:26s} {(fn.__doc__ or '').strip().splitlines()[0]}")
        return 0
    if not (args.job and args.base_dir and args.output):
        parser.error("job, base_dir and output are required")
    if args.job not in found:
        parser.error(f"unknown job {args.job!r}; see --list")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"metricfold {args.job}").getOrCreate()
    result = found[args.job](spark, args.base_dir)
    result.write.mode("overwrite").format(args.format).save(args.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
