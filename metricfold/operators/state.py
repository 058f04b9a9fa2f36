"""Keyed reads and strict writes against a current-state table ``(id, mtype, delta, value, hash)``.

Every probe by id is an equi-join.  State has one row per id, so joins against it are
never skewed on the state side; the probing side is reduced to distinct keys first where
the result allows it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir
from metricfold.functions.columns import add_int64, clean_text, clean_type, format_value, metric_json

STATE_COLUMNS = ["id", "mtype", "delta", "value", "hash"]


def state_frame(state: DataFrame) -> DataFrame:
    """State in its canonical column order; an empty hash reads as NULL."""
    return state.select("id", "mtype", "delta", "value", F.nullif(F.col("hash"), F.lit("")).alias("hash"))


def select_ids(state: DataFrame, ids: DataFrame) -> DataFrame:
    """State rows whose id equals one of the requested ids exactly (case-sensitive, no type check).

    ``ids`` has an ``id`` column; it is trimmed, blanks dropped and de-duplicated before a
    left-semi join, so each stored row appears once.
    """
    wanted = ids.select(clean_text("id").alias("id")).where(F.col("id").isNotNull() & (F.col("id") != "")).distinct()
    return state_frame(state).join(wanted, "id", "left_semi")


def normalize_lookups(lookups: DataFrame) -> DataFrame:
    """One lookup per ``seq`` with type trimmed and lower-cased and id trimmed."""
    return (lookups.dropDuplicates(["seq"])
            .select("seq", clean_type("mtype").alias("mtype"), clean_text("id").alias("id")))


def lookup_rows(state: DataFrame, lookups: DataFrame) -> DataFrame:
    """Full stored row per lookup, with a status, see :func:`judge_lookups`."""
    s = state_frame(state)
    asked = lookups.select("seq", F.col("mtype").alias("asked"), F.col("id").alias("asked_id"))
    return judge_lookups(asked.join(s, F.col("asked_id") == s["id"], "left"))


def judge_lookups(found: DataFrame) -> DataFrame:
    """The answer to each lookup: the row found for it (NULL fields if none), with a status.

    bad_type where the type ``asked`` for is not gauge or counter; not_found for an unknown id or a stored
    id of the other type; bad_value for a stored row missing its field; else ok.
    Fields are NULL unless the status is ok.
    """
    status = (F.when(F.col("asked").isNull() | ~F.col("asked").isin("gauge", "counter"), F.lit("bad_type"))
              .when(F.col("mtype").isNull() | (F.col("mtype") != F.col("asked")), F.lit("not_found"))
              .when(((F.col("mtype") == "counter") & F.col("delta").isNull())
                    | ((F.col("mtype") == "gauge") & F.col("value").isNull()), F.lit("bad_value"))
              .otherwise(F.lit("ok")))
    return found.select("seq", status.alias("status"), *[F.when(status == "ok", F.col(c)).alias(c) for c in STATE_COLUMNS])


def answer_text() -> Column:
    """Display text of an answer's row (NULL unless ok)."""
    return F.when(F.col("status") == "ok", format_value(F.col("mtype"), F.col("delta"), F.col("value")))


def lookup_values(state: DataFrame, lookups: DataFrame) -> DataFrame:
    """:func:`lookup_rows` answered with display text (NULL unless ok)."""
    return lookup_rows(state, lookups).select("seq", "status", answer_text().alias("text"))


def list_values(state: DataFrame) -> DataFrame:
    """Every id with its display text, numbered in byte order of the id (``n`` from 1).

    An invalid stored row gets NULL text instead of failing the listing.  Numbering never
    gathers the listing in one task: rows are range-partitioned by id, counted per
    partition, and each partition adds the counts of the partitions before it.
    """
    rows = state_frame(state).select("id", format_value(F.col("mtype"), F.col("delta"), F.col("value")).alias("text"))
    return number_in_order(rows, F.col("id").cast("binary"), "n")


def number_in_order(df: DataFrame, key, name: str) -> DataFrame:
    """``df`` with ``name`` = 1, 2, ... in ascending order of ``key`` (a distinct key), computed in parallel.

    The range-partitioned rows are written once, with their partition number as a column:
    Spark chooses range bounds anew each time a plan runs, so counts and row numbers taken
    from two runs would not fit together.
    """
    keyed = df.withColumn("_key", key).repartitionByRange("_key").withColumn("_part", F.spark_partition_id())
    ranged = materialize(keyed, new_run_dir(df.sparkSession, "numbered"))
    counts = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition, so this small window and its broadcast are cheap.
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    within = Window.partitionBy("_part").orderBy("_key")
    numbered = ranged.withColumn("_k", F.row_number().over(within)).join(F.broadcast(offsets), "_part")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_k")).alias(name))


def metric_json_rows(state: DataFrame) -> DataFrame:
    """``(id, json)`` per stored row; NULL fields omitted, zeros kept, non-finite gauges spelled as strings."""
    s = state_frame(state)
    return s.select("id", metric_json(F.col("id"), F.col("mtype"), F.col("delta"), F.col("value"), F.col("hash"))
                    .alias("json"))


def plan_changes(state: DataFrame, folded: DataFrame) -> DataFrame:
    """Classify each folded ``(seq, id)`` row against state as given: create, update or type_conflict.

    update keeps the stored type, hash and off-type field; counters add (64-bit wrap),
    gauges take the folded value.  type_conflict rows have NULL merged fields.
    """
    s = state_frame(state).select(F.col("id").alias("s_id"), F.col("mtype").alias("s_mtype"),
                                  F.col("delta").alias("s_delta"), F.col("value").alias("s_value"),
                                  F.col("hash").alias("s_hash"))
    j = folded.join(s, folded["id"] == s["s_id"], "left")
    action = (F.when(F.col("s_id").isNull(), F.lit("create"))
              .when(F.col("s_mtype") == F.col("mtype"), F.lit("update"))
              .otherwise(F.lit("type_conflict")))
    upd = action == "update"
    create = action == "create"
    counter = F.col("mtype") == "counter"
    delta = (F.when(create, F.col("delta"))
             .when(upd & counter, F.when(F.col("s_delta").isNull(), F.col("delta"))
                   .otherwise(add_int64(F.col("s_delta"), F.col("delta"))))
             .when(upd, F.col("s_delta")))
    value = (F.when(create, F.col("value"))
             .when(upd & counter, F.col("s_value"))
             .when(upd, F.col("value")))
    return j.select(
        "seq", "id", action.alias("action"),
        F.when(create, F.col("mtype")).when(upd, F.col("s_mtype")).alias("mtype"),
        delta.alias("delta"), value.alias("value"),
        F.when(create, F.col("hash")).when(upd, F.col("s_hash")).alias("hash"),
    )


def insert_new(state: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict insert of whole rows; returns ``(statuses, new_state)``.

    Status per distinct id: already_exists if the id is stored or occurs in more than one
    row, else ok.  The insert is all or nothing: ``new_state`` equals ``state`` unless every
    status is ok.
    """
    counts = rows.groupBy("id").agg(F.count(F.lit(1)).alias("n"))
    stored = state.select("id").withColumn("stored", F.lit(True))
    statuses = (counts.join(stored, "id", "left")
                .select("id", F.when(F.col("stored") | (F.col("n") > 1), F.lit("already_exists"))
                        .otherwise(F.lit("ok")).alias("status")))
    all_ok = statuses.where(F.col("status") != "ok").isEmpty()
    new_state = state_frame(state).unionByName(rows.select(*STATE_COLUMNS)) if all_ok else state_frame(state)
    return statuses, new_state


def replace_existing(state: DataFrame, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Strict whole-row overwrite; returns ``(statuses, new_state)``.

    ``rows`` carry ``seq`` and ``pos``; per id the highest ``(seq, pos)`` row replaces the stored
    row, type and hash included.  not_found for an id not in state; all or nothing.
    """
    last = rows.groupBy("id").agg(F.max_by(F.struct(*STATE_COLUMNS), F.struct("seq", "pos")).alias("r")).select("r.*")
    stored = state.select("id").withColumn("stored", F.lit(True))
    statuses = (last.select("id").join(stored, "id", "left")
                .select("id", F.when(F.col("stored").isNull(), F.lit("not_found")).otherwise(F.lit("ok"))
                        .alias("status")))
    all_ok = statuses.where(F.col("status") != "ok").isEmpty()
    if not all_ok:
        return statuses, state_frame(state)
    kept = state_frame(state).join(last.select("id"), "id", "left_anti")
    return statuses, kept.unionByName(last.select(*STATE_COLUMNS))
