"""What the accepted updates tell over time: hourly history, unusual readings, batches that were sent twice."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir
from metricfold.functions.columns import wrapped_sum
from metricfold.operators.updates import dedupe

HOUR_MICROS = 3_600_000_000


def accepted_rows(rows: DataFrame, outcomes: DataFrame) -> DataFrame:
    """The clean update rows of the batches that a replay accepted."""
    return rows.join(outcomes.where("status = 'ok'").select("seq"), "seq", "left_semi").drop("status")


def hourly_history(accepted: DataFrame) -> DataFrame:
    """One row per id and UTC hour of the rows' own time: a counter's growth, or where a gauge stood.

    ``increase`` wraps at 64 bits.  ``last_value`` is the hour's last reading by ``(seq, pos)``, whatever it
    is; ``lowest`` and ``highest`` leave out NaN, ``mean`` also infinities.
    """
    gauge = F.col("mtype") == "gauge"
    number = F.when(gauge & ~F.isnan("value"), F.col("value"))
    hour = F.timestamp_micros(F.floor(F.unix_micros("ts") / F.lit(HOUR_MICROS)).cast("bigint") * HOUR_MICROS)
    return accepted.groupBy("id", hour.alias("hour")).agg(
        F.min("mtype").alias("mtype"),
        F.count(F.lit(1)).alias("updates"),
        wrapped_sum(F.when(~gauge, F.col("delta"))).alias("increase"),
        F.max_by(F.when(gauge, F.col("value")), F.struct("seq", "pos")).alias("last_value"),
        F.min(number).alias("lowest"),
        F.max(number).alias("highest"),
        F.avg(F.when(F.abs(number) < float("inf"), number)).alias("mean"),
    )


def middle_values(rows: DataFrame) -> DataFrame:
    """``(id, middle, n)``: of each id's ``n`` values in ascending order, the one at place ``n / 2``, rounded up.

    Equal values are counted before they travel.  The counts are then sorted into ranges of ``(id, value)``, so
    that an id with very many values is spread over tasks, and only the range that holds an id's middle is searched.
    """
    counts = rows.groupBy("id", "value").agg(F.count(F.lit(1)).alias("k"))
    ranged = counts.repartitionByRange("id", "value").withColumn("part", F.spark_partition_id())
    # Range bounds are drawn anew whenever a plan runs, so the ranges are written before they are summed up.
    ranged = materialize(ranged, new_run_dir(rows.sparkSession, "middle-values"))
    held = ranged.groupBy("id", "part").agg(F.sum("k").alias("held"))
    held = held.select("id", "part", F.sum("held").over(Window.partitionBy("id").orderBy("part")).alias("upto"),
                       F.sum("held").over(Window.partitionBy("id")).alias("n"), "held")
    place = F.ceil(F.col("n") / 2)
    held = held.where((F.col("upto") >= place) & (F.col("upto") - F.col("held") < place))
    so_far = F.sum("k").over(Window.partitionBy("id", "part").orderBy("value"))
    at = ranged.join(held, ["id", "part"]).withColumn("at", F.col("upto") - F.col("held") + so_far)
    return at.where((F.col("at") >= place) & (F.col("at") - F.col("k") < place)).select(
        "id", F.col("value").alias("middle"), "n")


def gauge_outliers(accepted: DataFrame, factor: float = 10.0, least: int = 10) -> DataFrame:
    """Gauge readings further than ``factor`` times the usual distance from their id's median.

    The usual distance (``spread``) is the median of all distances to the median.  Ids with fewer than ``least``
    finite readings are left out.  With a spread of 0 every reading other than the median is reported.
    """
    readings = accepted.where((F.col("mtype") == "gauge") & (F.abs("value") < float("inf")))
    medians = middle_values(readings).where(F.col("n") >= least).select("id", F.col("middle").alias("median"))
    far = readings.join(medians, "id").withColumn("distance", F.abs(F.col("value") - F.col("median")))
    spreads = middle_values(far.select("id", F.col("distance").alias("value"))).select("id", F.col("middle").alias("spread"))
    return far.join(spreads, "id").where(F.col("distance") > F.lit(factor) * F.col("spread")).select(
        "seq", "pos", "ts", "client_ip", "id", "value", "median", "spread")


def resent_batches(updates: DataFrame, seconds: int = 15) -> DataFrame:
    """``seq`` of each batch that repeats one with a lower number, sent at most ``seconds`` earlier or later.

    Agents that get no answer send the same rows again under a new number.  Batches are compared by 128 bits over
    all their rows as logged.  Each batch meets only those of its own and the two neighbouring stretches of time, so
    that a report sent over and over does not gather in one task.
    """
    span = seconds * 1_000_000
    fields = ["pos", "client_ip", "id", "mtype", "delta", "hash"]
    value = F.when(F.col("value") == 0, F.lit(0.0)).otherwise(F.col("value"))
    parts = [*fields, value, *[F.col(c).isNull() for c in [*fields, "value"]]]
    prints = [F.sum(F.xxhash64(F.lit(k), *parts).cast("decimal(38,0)")).alias(f"print{k}") for k in (1, 2)]
    batches = dedupe(updates).groupBy("seq").agg(
        *prints, F.count(F.lit(1)).alias("rows"), F.min(F.unix_micros("ts")).alias("at"))
    stretch = F.floor(F.col("at") / span)
    met = batches.withColumn("home", stretch).withColumn(
        "stretch", F.explode(F.array(stretch - 1, stretch, stretch + 1)))
    near = Window.partitionBy("print1", "print2", "rows", "stretch").orderBy("at").rangeBetween(-span, span)
    return met.withColumn("first", F.min("seq").over(near)).where("home = stretch AND first < seq").select("seq")


def resent_updates(resent: DataFrame, accepted: DataFrame, state: DataFrame, true_state: DataFrame) -> DataFrame:
    """What each id in an accepted ``resent`` batch holds, and what it would hold had those batches counted once.

    ``accepted`` holds one row per accepted batch and id; ``state`` and ``true_state`` are the final rows of
    a replay of all batches and of one without the resent ones.
    """
    ids = accepted.join(resent, "seq", "left_semi").groupBy("id").agg(F.count(F.lit(1)).alias("resends"))
    true = true_state.select("id", F.col("delta").alias("true_delta"), F.col("value").alias("true_value"))
    return ids.join(state, "id").join(true, "id", "left").select(
        "id", "mtype", "resends", "delta", "value", "true_delta", "true_value")
