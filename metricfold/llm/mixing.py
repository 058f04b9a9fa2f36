"""Mix sources to target weights over the course of a training run.

Every source has a weight that changes during training, from the start to the end of the
run.  The integral of that schedule up to a moment is the number of words the source has
delivered by then.  Inverting it gives each document the moment at which the run asks for
its first word, and sorting by that moment gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir
from metricfold.operators.state import number_in_order

WORD = r"[^\x20\x09-\x0D]+"
#: Each source's documents are summed up in 2 ** SLOT_BITS slots, so that no source is one task's work.
SLOT_BITS = 12


def source_targets(
    sizes: DataFrame, weights: Sequence[float], ramps: Sequence[float], share: float, repeats: float
) -> DataFrame:
    """How many words each source delivers: ``source``, ``source_size``, ``target``, ``ramp``.

    ``sizes`` has one row per source: ``source``, ``source_size``.  Sources in code point order, null last,
    take ``weights`` and ``ramps`` in turn.  They divide ``share`` times all words by weight;
    none delivers more than ``repeats`` times its size, and what it can't deliver goes to the
    others by weight.
    """
    names = sizes.withColumn("order", F.struct(F.col("source").isNull().alias("last"), F.coalesce("source", F.lit(""))))
    rows = number_in_order(names, F.col("order"), "n")
    place = F.col("n") - 1

    def in_turn(values: Sequence[float]):
        return F.element_at(F.array(*map(F.lit, map(float, values))), (place % len(values) + 1).cast("int"))

    rows = rows.select("source", "source_size", in_turn(weights).alias("weight"), in_turn(ramps).alias("ramp"))
    rows = materialize(rows, new_run_dir(sizes.sparkSession, "source-weights"))
    total = (rows.agg(F.sum("source_size")).first()[0] or 0) * share
    most = F.col("source_size") * float(repeats)
    # Words per unit of weight.  It only grows, and each turn at least one more source is full.
    level, full = 0.0, -1
    while True:
        is_full = most <= F.col("weight") * level
        given, weight, count = rows.agg(
            F.coalesce(F.sum(F.when(is_full, most)), F.lit(0.0)),
            F.coalesce(F.sum(F.when(~is_full, F.col("weight"))), F.lit(0.0)),
            F.count(F.when(is_full, 1)),
        ).first()
        if count == full or not weight:
            break
        level, full = (total - given) / weight, count
    return rows.select("source", "source_size", F.least(most, F.col("weight") * level).alias("target"), "ramp")


def row_key(docs: DataFrame):
    """Key of a document's row: equal only for rows that agree in id, source and text."""
    return F.struct(F.xxhash64("doc_id", "source", "text").alias("a"), F.hash("text", "doc_id").alias("b"))


def training_positions(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    ramps: Sequence[float] = (0.5, 0.0, -0.5),
    share: float = 1.5,
    repeats: float = 2.0,
) -> DataFrame:
    """Where in the training run each document is read, and how much of it.

    ``docs`` needs ``doc_id``, ``text`` and ``source``; other columns are ignored.  The size of a document is
    its number of words.  A source's weight moves linearly from ``1 + ramp`` times its weight at
    the start to ``1 - ramp`` times at the end (``ramp`` between -1 and 1).  Returns one row
    per row of ``docs``: ``doc_id``, ``row`` (see :func:`row_key`), ``source``, ``size``, ``source_size``,
    ``target`` (both of its source), ``taken`` (words that the mix reads, repeats counted) and ``positions``,
    from 0 to 1, one for each time that the document is read.

    The order within a source is that of a hash, so reruns agree.  A null or blank text has size
    0 and is never read; null sources are one source; repeated rows each count.
    """
    spark = docs.sparkSession
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    rows = docs.select("doc_id", "source", size.alias("size"), row_key(docs).alias("row"))
    rows = materialize(
        rows.withColumn("slot", F.shiftright("row.a", 64 - SLOT_BITS)), new_run_dir(spark, "document-sizes")
    )
    slots = rows.groupBy("source", "slot").agg(F.sum("size").alias("slot_size"))
    sizes = slots.groupBy("source").agg(F.sum("slot_size").alias("source_size"))
    targets = source_targets(sizes, weights, ramps, share, repeats)

    # A running sum over a source's slots, then one over each slot's documents.
    earlier = Window.partitionBy("source").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = slots.select(
        F.col("source").alias("of"), F.col("slot").alias("at"),
        F.coalesce(F.sum("slot_size").over(earlier), F.lit(0)).alias("before"),
    ).join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")
    within = Window.partitionBy("source", "slot").orderBy("row").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("ahead", F.coalesce(F.sum("size").over(within), F.lit(0)))
    rows = rows.join(slots, F.col("source").eqNullSafe(F.col("of")) & (F.col("slot") == F.col("at")))

    passes = F.sequence(F.lit(0), F.lit(math.ceil(repeats) - 1))
    start = lambda turn: turn * F.col("source_size") + F.col("before") + F.col("ahead")
    taken = lambda turn: F.greatest(F.lit(0), F.least("size", F.floor("target") - start(turn))).cast("long")

    def position(turn):
        # The schedule's integral is (1 + r) t - r t * t; this is its inverse at the share delivered before.
        done, r = start(turn) / F.col("target"), F.col("ramp")
        return 2 * done / (1 + r + F.sqrt(F.greatest(F.lit(0.0), (1 + r) * (1 + r) - 4 * r * done)))

    return rows.select(
        "doc_id", "row", "source", "size", "source_size", "target",
        F.aggregate(passes, F.lit(0).cast("long"), lambda sum_, turn: sum_ + taken(turn)).alias("taken"),
        F.transform(F.filter(passes, lambda turn: taken(turn) > 0), position).alias("positions"),
    )


def mix_sources(docs: DataFrame, **settings) -> DataFrame:
    """``docs`` in training order, each as often as the mix reads it; columns as in ``docs``.

    Settings are those of :func:`training_positions`.  A document that is read in part only,
    where its source reaches its target, is kept whole.  Partitions are ranges of the order; once written
    to files, :func:`in_written_order` restores it.
    """
    plan = training_positions(docs, **settings).select("row", "positions")
    # Rows that agree in all that tells them apart take turns; the window shares the join's shuffle.
    turn = F.row_number().over(Window.partitionBy("row").orderBy("row")).alias("turn")
    plan = plan.select("row", "positions", turn)
    own = docs.select(F.struct("*").alias("own"), row_key(docs).alias("row")).select("own", "row", turn)
    return (
        own.join(plan, ["row", "turn"])
        .select("own", F.explode("positions").alias("position"))
        .repartitionByRange("position").sortWithinPartitions("position").select("own.*")
    )


def in_written_order(docs: DataFrame) -> DataFrame:
    """Rows in the order in which they were written, with ``place``, a number that grows in that order.

    ``docs`` must come straight from Parquet files that Spark wrote.  It reads large files first,
    so the order of partitions is found in the files' names, and that of rows in their places in the file.
    """
    name = F.col("_metadata.file_name")
    number = lambda pattern: F.regexp_extract(name, pattern, 1).try_cast("long")
    written = F.struct(
        number(r"^part-(\d+)").alias("part"), number(r"-c(\d+)\.").alias("piece"), name.alias("name"),
        F.col("_metadata.row_index").alias("row"),
    )
    rows = docs.select("*", written.alias("written")).repartitionByRange("written").sortWithinPartitions("written")
    return rows.select(*docs.columns, F.monotonically_increasing_id().alias("place"))
