"""Row-level steps over update logs: de-duplication, normalization, validation and folds.

An update log has the columns ``seq, pos, id, mtype, delta, value, hash`` (plus optional
``ts`` and ``client_ip``).  ``seq`` names a batch (one request) and ``pos`` the row inside
it, so ``(seq, pos)`` is the order of arrival.

Partitioning: everything per batch is computed after one hash repartition on ``seq``
(:func:`by_batch`), which also satisfies the ``(seq, pos)`` de-duplication and every
``(seq, id)`` aggregate, so a log is shuffled once by ``seq``.  Folds across batches group
by ``id`` with partial (map-side) aggregation, so a hot id such as ``PollCount`` collapses
to one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.functions.columns import clean_text, clean_type, wrapped_sum

UPDATE_COLUMNS = ["seq", "pos", "id", "mtype", "delta", "value", "hash"]
TYPES = ("gauge", "counter")


def by_batch(updates: DataFrame) -> DataFrame:
    """Hash-partition rows by ``seq`` so that every per-batch step runs without another shuffle."""
    return updates.repartition("seq")


def dedupe(updates: DataFrame) -> DataFrame:
    """Keep one row per ``(seq, pos)``: a repeated delivery carries identical rows."""
    return updates.dropDuplicates(["seq", "pos"])


def dedupe_by_batch(updates: DataFrame) -> DataFrame:
    """:func:`dedupe` for a whole log, partitioned by batch: one sort brings repeated deliveries together."""
    row = F.struct("pos")
    again = row.eqNullSafe(F.lag(row).over(Window.partitionBy("seq").orderBy("pos")))
    return by_batch(updates).withColumn("_again", again).where(~F.col("_again")).drop("_again")


def normalize(updates: DataFrame) -> DataFrame:
    """Type trimmed and lower-cased; id and hash trimmed; an empty hash becomes NULL.

    Every row is kept (repeats included); normalizing twice equals normalizing once.
    """
    return updates.withColumns({
        "id": clean_text("id"),
        "mtype": clean_type("mtype"),
        "hash": F.nullif(clean_text("hash"), F.lit("")),
    })


def status_column(id_: Column, mtype: Column, delta: Column, value: Column) -> Column:
    """Validity of one normalized row: missing_id, bad_type, bad_value or ok (checked in that order)."""
    return (F.when(id_.isNull() | (id_ == ""), F.lit("missing_id"))
            .when(mtype.isNull() | ~mtype.isin(*TYPES), F.lit("bad_type"))
            .when(((mtype == "counter") & delta.isNull()) | ((mtype == "gauge") & value.isNull()),
                  F.lit("bad_value"))
            .otherwise(F.lit("ok")))


def with_status(updates: DataFrame) -> DataFrame:
    """Add the row ``status`` column to normalized rows."""
    return updates.withColumn("status", status_column(F.col("id"), F.col("mtype"), F.col("delta"), F.col("value")))


def clean_log(updates: DataFrame) -> DataFrame:
    """De-duplicated, normalized rows with their status, partitioned by batch."""
    return with_status(normalize(dedupe_by_batch(updates)))


def validate(updates: DataFrame) -> DataFrame:
    """One ``(seq, pos, status)`` row per distinct ``(seq, pos)`` of a raw update log."""
    return clean_log(updates).select("seq", "pos", "status")


def check_widths(updates: DataFrame, id_width: int = 50, hash_width: int = 64) -> DataFrame:
    """``too_long`` where the normalized id or hash exceeds the relational column widths (in characters)."""
    rows = normalize(dedupe(updates))
    too_long = ((F.coalesce(F.char_length("id"), F.lit(0)) > id_width)
                | (F.coalesce(F.char_length("hash"), F.lit(0)) > hash_width))
    return rows.select("seq", "pos", F.when(too_long, "too_long").otherwise("ok").alias("status"))


def counter_totals(updates: DataFrame) -> DataFrame:
    """Sum of counter deltas per id over the whole log, regardless of batch validity (64-bit wrap)."""
    rows = normalize(dedupe(updates))
    rows = rows.where((F.col("mtype") == "counter") & F.col("delta").isNotNull()
                      & F.col("id").isNotNull() & (F.col("id") != ""))
    return rows.groupBy("id").agg(wrapped_sum("delta").alias("delta"))


def latest_gauges(updates: DataFrame) -> DataFrame:
    """Value of the highest-``(seq, pos)`` gauge row per id; arrival time plays no part."""
    rows = normalize(dedupe(updates))
    rows = rows.where((F.col("mtype") == "gauge") & F.col("value").isNotNull()
                      & F.col("id").isNotNull() & (F.col("id") != ""))
    # Two numeric stages keep both aggregates hash-based: last pos per (seq, id), then last seq per id.
    per_batch = rows.groupBy("seq", "id").agg(F.max_by("value", "pos").alias("value"))
    return per_batch.groupBy("id").agg(F.max_by("value", "seq").alias("value"))


def pair_types(rows: DataFrame) -> DataFrame:
    """Per ``(seq, id)``: whether the batch sends the id as a gauge and as a counter."""
    typed = rows.where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("mtype").isin(*TYPES))
    return typed.groupBy("seq", "id").agg(
        F.max((F.col("mtype") == "gauge").cast("int")).alias("has_gauge"),
        F.max((F.col("mtype") == "counter").cast("int")).alias("has_counter"),
    )


def type_conflicts(updates: DataFrame) -> DataFrame:
    """``(seq, id)`` pairs that a batch sends under both types; repeated deliveries change nothing."""
    rows = normalize(by_batch(updates)).where(F.col("id").isNotNull() & (F.col("id") != "") & F.col("mtype").isin(*TYPES))
    # One aggregate per batch, which holds no more than a request does.
    sent = [F.collect_set(F.when(F.col("mtype") == kind, F.col("id"))) for kind in TYPES]
    return rows.groupBy("seq").agg(F.array_intersect(*sent).alias("ids")).select("seq", F.explode("ids").alias("id"))


def batch_status(rows: DataFrame) -> DataFrame:
    """One status per batch from its own (clean, status-carrying) rows, before any state is consulted.

    missing_id if any row has a blank id; else the status of the lowest-pos bad row
    (bad_type or bad_value); else type_conflict if an id has both types; else ok.
    """
    # The first bad row is found numerically (2*pos, +1 for bad_value) to keep a hash aggregate.
    bad_code = (F.when(F.col("status") == "bad_type", F.col("pos").cast("bigint") * 2)
                .when(F.col("status") == "bad_value", F.col("pos").cast("bigint") * 2 + 1))
    own = rows.groupBy("seq").agg(
        F.max((F.col("status") == "missing_id").cast("int")).alias("missing"),
        F.min(bad_code).alias("bad_code"),
    )
    conflicts = (pair_types(rows)
                 .groupBy("seq")
                 .agg(F.max(F.col("has_gauge") * F.col("has_counter")).alias("conflict")))
    joined = own.join(conflicts, "seq", "left")
    status = (F.when(F.col("missing") == 1, F.lit("missing_id"))
              .when(F.col("bad_code").isNotNull(),
                    F.when(F.col("bad_code") % 2 == 0, F.lit("bad_type")).otherwise(F.lit("bad_value")))
              .when(F.coalesce(F.col("conflict"), F.lit(0)) == 1, F.lit("type_conflict"))
              .otherwise(F.lit("ok")))
    return joined.select("seq", status.alias("status"))


def batch_outcomes(updates: DataFrame) -> DataFrame:
    """One status per batch of a raw update log, from its own rows only."""
    return batch_status(clean_log(updates))


def fold_rows(rows: DataFrame) -> DataFrame:
    """Merge the valid rows of each batch into one row per ``(seq, id)``.

    Input rows must be clean and ``ok``.  A ``(seq, id)`` group sent under both types is
    dropped by the same aggregate, so the log is never joined back to a conflict table.
    Counters sum their deltas (64-bit wrap), gauges take the value of the highest pos,
    hash and the off-type field come from the lowest-pos row even when NULL;
    ``first_pos`` is that pos.
    """
    is_counter = F.col("mtype") == "counter"
    first = F.min_by(F.struct("mtype", "delta", "value", "hash"), "pos")
    folded = rows.groupBy("seq", "id").agg(
        first.alias("first"),
        F.min("pos").alias("first_pos"),
        wrapped_sum(F.when(is_counter, F.col("delta"))).alias("delta_sum"),
        F.max_by(F.col("value"), F.col("pos")).alias("value_last"),
        F.max(is_counter.cast("int")).alias("has_counter"),
        F.min(is_counter.cast("int")).alias("all_counter"),
    ).where(F.col("has_counter") == F.col("all_counter"))
    counter = F.col("first.mtype") == "counter"
    return folded.select(
        "seq", "id",
        F.col("first.mtype").alias("mtype"),
        F.when(counter, F.col("delta_sum")).otherwise(F.col("first.delta")).alias("delta"),
        F.when(counter, F.col("first.value")).otherwise(F.col("value_last")).alias("value"),
        F.col("first.hash").alias("hash"),
        F.col("first_pos").cast("int").alias("first_pos"),
    )


def fold_and_judge(rows: DataFrame) -> DataFrame:
    """:func:`fold_rows` and :func:`batch_status` in one aggregate, for clean rows of all kinds.

    One row per ``(seq, id)`` with the columns of the fold, ``status`` of the whole batch, and ``sender``, the
    time and address of its first row.  Merged fields only mean something where the batch is ok.
    """
    counter = F.col("mtype") == "counter"
    typed = F.col("id").isNotNull() & (F.col("id") != "") & F.col("mtype").isin(*TYPES)
    bad = (F.when(F.col("status") == "bad_type", F.col("pos").cast("bigint") * 2)
           .when(F.col("status") == "bad_value", F.col("pos").cast("bigint") * 2 + 1))
    known = [F.col(c) if c in rows.columns else F.lit(None).cast(t).alias(c)
             for c, t in (("ts", "timestamp"), ("client_ip", "string"))]
    per_id = rows.groupBy("seq", "id").agg(
        F.min_by(F.struct("mtype", "delta", "value", "hash", *known), "pos").alias("first"),
        F.min("pos").cast("int").alias("first_pos"), wrapped_sum(F.when(counter, F.col("delta"))).alias("delta_sum"),
        F.max_by("value", "pos").alias("value_last"), F.min(bad).alias("bad"),
        F.max(F.col("status") == "missing_id").alias("missing"),
        (F.max(typed & counter) & F.max(typed & ~counter)).alias("conflict"),
    )
    batch = Window.partitionBy("seq")
    first_bad = F.min("bad").over(batch)
    status = (F.when(F.max("missing").over(batch), "missing_id")
              .when(first_bad % 2 == 0, "bad_type").when(first_bad % 2 == 1, "bad_value")
              .when(F.max("conflict").over(batch), "type_conflict").otherwise("ok"))
    is_counter = F.col("first.mtype") == "counter"
    return per_id.withColumn("status", status).select(
        "seq", "id", F.col("first.mtype").alias("mtype"),
        F.when(is_counter, F.col("delta_sum")).otherwise(F.col("first.delta")).alias("delta"),
        F.when(is_counter, F.col("first.value")).otherwise(F.col("value_last")).alias("value"),
        F.col("first.hash").alias("hash"), "first_pos", "status",
        F.struct("first.ts", "first.client_ip").alias("sender"))


def fold_updates(updates: DataFrame) -> DataFrame:
    """Per-batch fold of a raw log: valid rows only, ``(seq, id)`` groups with both types dropped."""
    return fold_rows(clean_log(updates).where(F.col("status") == "ok"))


def first_seen_order(folded: DataFrame) -> DataFrame:
    """Number each batch's folded rows from 1 in order of ``first_pos``."""
    w = Window.partitionBy("seq").orderBy("first_pos")
    return folded.select("seq", "id", F.row_number().over(w).cast("int").alias("n"))


def distinct_ids(updates: DataFrame) -> DataFrame:
    """Distinct ids of each batch ordered by the lowest pos at which each appears (case-sensitive)."""
    rows = normalize(by_batch(updates)).where(F.col("id").isNotNull() & (F.col("id") != ""))
    # A repeated delivery only repeats ids, so one aggregate does for it too.
    ids = F.transform(F.array_sort(F.collect_list(F.struct("pos", "id"))), lambda s: s["id"])
    return rows.groupBy("seq").agg(F.array_distinct(ids).alias("ids"))


def distinct_ids_of(rows: DataFrame) -> DataFrame:
    """``(seq, ids)`` from rows with non-blank ids: ids by first appearance within the batch."""
    firsts = rows.groupBy("seq", "id").agg(F.min("pos").alias("first_pos"))
    return firsts.groupBy("seq").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("first_pos", "id"))), lambda s: s["id"]).alias("ids"))


def single_updates(rows: DataFrame, state: DataFrame | None = None) -> DataFrame:
    """Apply clean, status-carrying rows one at a time in ``(seq, pos)`` order; returns the final state.

    Each row stands alone: an invalid row is skipped, and a row whose type differs from its
    id's type (the stored type, else the type of the id's first valid row) is skipped.
    Accepted counters add (64-bit wrap), gauges replace.  A new id takes type, hash and
    off-type field from its first accepted row; a stored id keeps them.

    Both types are aggregated side by side in one pass per id and the winning type is
    picked afterwards, so the log is never joined back to a per-id table.
    """
    ok = rows.where(F.col("status") == "ok")
    is_counter = F.col("mtype") == "counter"
    is_gauge = F.col("mtype") == "gauge"
    order = F.struct("seq", "pos")
    per_id = ok.groupBy("id").agg(
        F.min_by(F.struct("mtype", "delta", "value", "hash"), order).alias("first"),
        wrapped_sum(F.when(is_counter, F.col("delta"))).alias("counter_sum"),
        F.max_by(F.when(is_gauge, F.col("value")), F.when(is_gauge, order)).alias("gauge_last"),
        F.max(is_gauge.cast("int")).alias("any_gauge"),
    )
    new_rows = per_id.select(
        "id",
        F.col("first.mtype").alias("mtype"),
        F.when(F.col("first.mtype") == "counter", F.col("counter_sum")).otherwise(F.col("first.delta")).alias("delta"),
        F.when(F.col("first.mtype") == "gauge", F.col("gauge_last")).otherwise(F.col("first.value")).alias("value"),
        F.col("first.hash").alias("hash"),
        "counter_sum", "gauge_last", "any_gauge",
    )
    if state is None:
        return new_rows.select("id", "mtype", "delta", "value", "hash")
    return merge_into_state(state, new_rows)


def merge_into_state(state: DataFrame, changes: DataFrame) -> DataFrame:
    """Full outer join of state with per-id changes that carry both types' aggregates.

    ``changes`` has ``id, mtype, delta, value, hash`` for a new id plus ``counter_sum``,
    ``gauge_last`` and ``any_gauge`` for the rows of each type; a stored id applies only the
    aggregate of its stored type.
    """
    from metricfold.functions.columns import add_int64

    s = state.select("id", "mtype", "delta", "value", "hash").alias("s")
    c = changes.alias("c")
    joined = s.join(c, F.col("s.id") == F.col("c.id"), "full_outer")
    stored = F.col("s.id").isNotNull()
    s_counter = F.col("s.mtype") == "counter"
    s_gauge = F.col("s.mtype") == "gauge"
    delta = (F.when(~stored, F.col("c.delta"))
             .when(s_counter & F.col("c.counter_sum").isNotNull(),
                   F.when(F.col("s.delta").isNull(), F.col("c.counter_sum"))
                   .otherwise(add_int64(F.col("s.delta"), F.col("c.counter_sum"))))
             .otherwise(F.col("s.delta")))
    value = (F.when(~stored, F.col("c.value"))
             .when(s_gauge & (F.coalesce(F.col("c.any_gauge"), F.lit(0)) == 1), F.col("c.gauge_last"))
             .otherwise(F.col("s.value")))
    return joined.select(
        F.coalesce(F.col("s.id"), F.col("c.id")).alias("id"),
        F.when(stored, F.col("s.mtype")).otherwise(F.col("c.mtype")).alias("mtype"),
        delta.alias("delta"),
        value.alias("value"),
        F.when(stored, F.col("s.hash")).otherwise(F.col("c.hash")).alias("hash"),
    )


def current_values(updates: DataFrame) -> DataFrame:
    """Current value of every metric from the log alone, each row on its own (no batch atomicity)."""
    return single_updates(clean_log(updates))


def upsert_each(state: DataFrame, updates: DataFrame) -> DataFrame:
    """Apply every update row as an independent single update to ``state``; returns the final state."""
    return single_updates(clean_log(updates), state)


def row_outcomes(state: DataFrame, rows: DataFrame) -> DataFrame:
    """Per-row outcome of :func:`single_updates`: the validate status, or type_conflict, or ok.

    A row conflicts when its type differs from the stored type or, for a new id, from the
    type of the id's first valid row.
    """
    ok = rows.where(F.col("status") == "ok")
    first_type = ok.groupBy("id").agg(F.min_by("mtype", F.struct("seq", "pos")).alias("first_type"))
    types = (first_type.join(state.select("id", F.col("mtype").alias("stored_type")), "id", "full_outer")
             .select("id", F.coalesce("stored_type", "first_type").alias("id_type")))
    out = rows.join(types, "id", "left")
    status = (F.when(F.col("status") != "ok", F.col("status"))
              .when(F.col("mtype") != F.col("id_type"), F.lit("type_conflict"))
              .otherwise(F.lit("ok")))
    return out.select("seq", "pos", status.alias("status"))
