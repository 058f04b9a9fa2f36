"""Find texts that occur more than once and choose the one row of each that stays.

Every partition of the corpus sorts the digests of its texts into a run, one row per distinct text.
The runs are then merged along a tree.  A partition's number is written in digits; in round r the
partitions that differ in digit r only exchange their runs, so that each of them ends up with the digests
that belong to its own new digit.  After the last round all rows of a text have met, and no partition
ever held more than its share of the digests, because a text takes one row per partition before each
round and never more than ``fan_in`` rows in a merge.  What a text's group came to returns to the
documents by the same tree, so a text that a third of the corpus repeats is no hot key on the way back
either.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir

#: What tells texts apart: their SHA-256, verified by their length and a second hash at every merge.
TEXT_KEY = ["digest", "n_bytes", "check"]


def _merged(runs: DataFrame, best: Callable[[str], Column]) -> DataFrame:
    """Merge sorted runs that have the same ``node``: one row per text, with the row that stays so far."""
    return runs.groupBy("node", *TEXT_KEY).agg(best("stays").alias("stays"), F.sum("n").alias("n"))


def exact_copies(
    docs: DataFrame, keep: str = "smallest", normalise: Callable[[Column], Column] | None = None, fan_in: int = 8
) -> DataFrame:
    """The row that stays of each group of equal texts, for every row of ``docs``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored, whatever their names.  ``keep`` says
    whether the ``smallest`` or the ``largest`` ``doc_id`` of a group stays.  Texts are equal if they are identical
    after ``normalise``, or as they are without it.  Returns ``doc_id``, ``keep_id`` (id of the row that
    stays), ``group_size``, ``kept`` and ``text_sha256`` of the normalised text.

    A null text counts as empty, and all empty texts are one group.  A null id is smaller than all others.
    Of rows that share an id and a text one stays.  Texts may have any length: only their digests travel.  An
    empty table gives an empty result.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError("keep must be 'smallest' or 'largest'")
    best = F.min if keep == "smallest" else F.max
    text = F.coalesce("text", F.lit(""))
    text = normalise(text) if normalise else text
    folder = new_run_dir(docs.sparkSession, "exact-copies")

    # Written once, so that a row keeps its partition and its number when a lost task runs again.
    rows = docs.select(
        "doc_id", F.spark_partition_id().alias("node"), F.monotonically_increasing_id().alias("row"),
        F.unhex(F.sha2(text, 256)).alias("digest"), F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"),
    )
    rows = materialize(rows, f"{folder}/rows")
    partitions = (rows.agg(F.max("node")).first()[0] or 0) + 1

    runs = _merged(rows.withColumns({"stays": F.struct("doc_id", "row"), "n": F.lit(1).cast("long")}), best)
    levels, unit = [], 1
    while unit < partitions:
        unit *= fan_in
    digits, home = unit, F.pmod(F.xxhash64("digest"), F.lit(unit))
    unit = 1
    while unit < digits:
        digit = lambda number: F.floor(number / unit) % fan_in
        peer = (F.col("node") + (digit(home) - digit(F.col("node"))) * unit).cast("int")
        runs = materialize(runs.withColumn("peer", peer), f"{folder}/runs-{unit}")
        levels.append(runs)
        runs = _merged(runs.drop("node").withColumnRenamed("peer", "node"), best)
        unit *= fan_in

    # Only texts with copies have anything to tell on the way back.
    groups = runs.filter("n > 1")
    for runs in reversed(levels):
        told = groups.withColumnRenamed("node", "peer")
        groups = runs.drop("stays", "n").join(told, ["peer", *TEXT_KEY]).drop("peer")
    stays = F.col("stays.row")
    return rows.join(groups, ["node", *TEXT_KEY], "left").select(
        "doc_id", F.when(stays.isNull(), F.col("doc_id")).otherwise(F.col("stays.doc_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"), (stays.isNull() | (stays == F.col("row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
