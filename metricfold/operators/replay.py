"""Replay of an ordered log of all-or-nothing batches against stored state.

Whether a batch is accepted can depend on earlier acceptances: ``[g(a)]``, ``[c(a), c(b)]``,
``[g(b)]`` accepts the first and third batch, because the second fails on ``a`` and so never
fixes ``b`` as a counter.  The replay is therefore computed as a greedy maximal independent
set over conflicting batches:

1. Batches that fail on their own rows are rejected.  Every ``(id, type)`` pair sent by the
   remaining batches is classified once against state: a pair whose id is stored under the
   other type rejects its batches outright; a new id sent under both types is *contested*.
   Batches with no contested pair are accepted at once (usually all of them).
2. Among undecided batches, reject those that send a contested id with the other type than
   an earlier accepted batch fixed.
3. Accept every undecided batch for which no earlier undecided batch sends one of its
   contested ids with the other type.  The earliest undecided batch always qualifies.
4. Repeat 2-3 until what is undecided is small enough for one task, which decides it in ``seq`` order.

Only contested rows take part, and each round decides at least one batch and is checkpointed.  Usually
the contested rows are few and no round is needed, however long the chains of conflicts are.
The accepted batches are then folded per id in one aggregation and merged into state
with one full outer join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import cut_lineage_sized, materialize, new_run_dir
from metricfold.functions.columns import audit_time, wrap_int64
from metricfold.operators.updates import TYPES, distinct_ids_of, fold_and_judge, merge_into_state

#: Contested rows of at most this many bytes are left to one task.
ONE_TASK_BYTES = 64 << 20


@dataclass
class Replay:
    """Results of one replay: final state, one outcome per batch, the accepted folded rows and audit events."""

    state: DataFrame
    outcomes: DataFrame
    accepted: DataFrame
    audit: DataFrame
    rounds: int
    kept: list

    def release(self) -> None:
        """Unpersist the frames the replay kept in memory (call once its results are written)."""
        for df in self.kept:
            df.unpersist()


def _keep(df: DataFrame, kept: list) -> DataFrame:
    """Persist a frame that is read more than once; its lineage is already short.

    Frames carried from one round to the next are checkpointed instead,
    so that lineage never grows with the number of rounds.
    """
    df = df.persist(StorageLevel.MEMORY_AND_DISK)
    kept.append(df)
    return df


def _per_id_changes(accepted: DataFrame) -> DataFrame:
    """Fold accepted per-batch rows into one change per id (first batch gives type, hash, off-type field)."""
    is_counter = F.col("mtype") == "counter"
    is_gauge = F.col("mtype") == "gauge"
    from metricfold.functions.columns import wrapped_sum

    per_id = accepted.groupBy("id").agg(
        F.min_by(F.struct("mtype", "delta", "value", "hash"), "seq").alias("first"),
        wrapped_sum(F.when(is_counter, F.col("delta"))).alias("counter_sum"),
        F.max_by(F.when(is_gauge, F.col("value")), F.when(is_gauge, F.col("seq"))).alias("gauge_last"),
        F.max(is_gauge.cast("int")).alias("any_gauge"),
    )
    first_counter = F.col("first.mtype") == "counter"
    return per_id.select(
        "id",
        F.col("first.mtype").alias("mtype"),
        F.when(first_counter, F.col("counter_sum")).otherwise(F.col("first.delta")).alias("delta"),
        F.when(first_counter, F.col("first.value")).otherwise(F.col("gauge_last")).alias("value"),
        F.col("first.hash").alias("hash"),
        "counter_sum", "gauge_last", "any_gauge",
    )


def decide_batches(state: DataFrame, candidates: DataFrame, kept: list | None = None,
                   one_task_bytes: int = ONE_TASK_BYTES) -> tuple[DataFrame, int]:
    """``(seq, accepted)`` for each candidate batch, and the number of rounds taken.

    ``candidates`` are folded rows ``(seq, id, mtype, ...)`` of batches that passed their own checks, persisted and
    partitioned by ``seq``.  Frames persisted on the way are appended to ``kept``.  Rounds go on until the
    undecided rows hold at most ``one_task_bytes``; the decisions don't depend on it.
    """
    kept = [] if kept is None else kept
    gauge, counter = (F.max(F.col("mtype") == kind) for kind in TYPES)
    sent = candidates.groupBy("id").agg(F.when(counter, "counter").otherwise("gauge").alias("one"),
                                        F.when(gauge, "gauge").otherwise("counter").alias("other"))
    stored = state.select("id", F.col("mtype").alias("stored_type"))
    # Ids that can refuse a batch: stored under another type than some batch sends, or new and sent under both.
    risky = sent.join(stored, "id", "left").where(
        "one <> other OR (stored_type IS NOT NULL AND stored_type <> one)").select("id", "stored_type", F.lit(True).alias("risky"))
    # Written first, these usually few ids are known to be few: then the log need not be shuffled to meet them.
    risky = materialize(risky, new_run_dir(state.sparkSession, "risky-ids"))
    marked = candidates.select("seq", "id", "mtype").join(risky, "id", "left")
    contested = F.col("risky") & F.col("stored_type").isNull()
    # Rows come back by seq, where one pass finds each batch's conflicts and what is left to decide.
    per_seq = _keep(marked.groupBy("seq").agg(
        F.max(F.col("stored_type") != F.col("mtype")).alias("refused"),
        F.collect_list(F.when(contested, F.struct("id", "mtype"))).alias("contested"),
    ), kept)
    refused, open_ = F.coalesce("refused", F.lit(False)), F.size("contested") > 0
    decided = per_seq.select("seq", F.when(refused, F.lit(False)).when(~open_, F.lit(True)).alias("accepted"))

    rounds = 0
    size = F.when(F.col("accepted").isNull(), F.octet_length("id") + 32)
    rows, undecided = cut_lineage_sized(
        per_seq.where(~refused & open_).select("seq", F.explode("contested").alias("c"))
        .select("seq", "c.id", "c.mtype", F.lit(None).cast("boolean").alias("accepted")), size)
    if not undecided:
        return decided, rounds
    while undecided > one_task_bytes:
        rounds += 1
        rows, undecided = cut_lineage_sized(_decide_round(rows), size)
    if rounds:
        rows = _refuse_clashes(rows)
    return (decided.where(F.col("accepted").isNotNull())
            .unionByName(rows.where("accepted IS NOT NULL").groupBy("seq").agg(F.first("accepted").alias("accepted")))
            .unionByName(_decide_in_order(rows.where("accepted IS NULL")))), rounds


def _refuse_clashes(rows: DataFrame) -> DataFrame:
    """Step 2 for the contested rows ``(seq, id, mtype, accepted)``, where NULL means undecided."""
    fixed = rows.where("accepted").groupBy("id").agg(
        F.min_by("mtype", "seq").alias("fixed_type"), F.min("seq").alias("fixed_seq"))
    clash = (F.col("fixed_type") != F.col("mtype")) & (F.col("fixed_seq") < F.col("seq"))
    clashes = F.max(F.coalesce(clash, F.lit(False))).over(Window.partitionBy("seq"))
    return rows.join(fixed, "id", "left").select(
        "seq", "id", "mtype", F.when(F.col("accepted").isNull() & clashes, False).otherwise(F.col("accepted")).alias("accepted"))


def _decide_round(rows: DataFrame) -> DataFrame:
    """Steps 2 and 3 for the contested rows."""
    rows = _refuse_clashes(rows)
    gauge = F.col("mtype") == "gauge"
    waiting = rows.where("accepted IS NULL").groupBy("id").agg(
        F.min(F.when(gauge, F.col("seq"))).alias("gauge_seq"), F.min(F.when(~gauge, F.col("seq"))).alias("counter_seq"))
    earlier = F.when(gauge, F.col("counter_seq")).otherwise(F.col("gauge_seq")) < F.col("seq")
    free = ~F.max(F.coalesce(earlier, F.lit(False))).over(Window.partitionBy("seq"))
    return rows.join(waiting, "id", "left").select(
        "seq", "id", "mtype", F.coalesce("accepted", F.when(free, True)).alias("accepted"))


def _decide_in_order(undecided: DataFrame) -> DataFrame:
    """``(seq, accepted)`` for batches of which none clashes with an accepted one, taken in order by one task."""
    batches = undecided.groupBy("seq").agg(F.collect_list(F.struct("id", "mtype")).alias("contested"))
    return batches.repartition(1).sortWithinPartitions("seq").mapInArrow(_accept_in_order, "seq bigint, accepted boolean")


def _accept_in_order(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accept each batch whose ids have no other type by then; its own types hold from there on."""
    types: dict[str, str] = {}
    for part in parts:
        accepted = []
        for rows in part.column("contested").to_pylist():
            fits = all(types.get(r["id"], r["mtype"]) == r["mtype"] for r in rows)
            if fits:
                types.update((r["id"], r["mtype"]) for r in rows)
            accepted.append(fits)
        yield pa.RecordBatch.from_arrays([part.column("seq"), pa.array(accepted, pa.bool_())], ["seq", "accepted"])


def replay_batches(state: DataFrame, rows: DataFrame, empty_batches: DataFrame | None = None) -> Replay:
    """Apply clean, status-carrying update rows as all-or-nothing batches in ``seq`` order.

    ``rows`` must be de-duplicated and normalized with a ``status`` column, ideally straight
    from :func:`metricfold.operators.updates.clean_log`, which leaves them partitioned by
    ``seq``; optional ``ts`` and ``client_ip``
    columns feed the audit events.  ``empty_batches`` lists ``seq`` values of batches with no
    rows (accepted, no write, no audit event).
    """
    kept: list = []
    # Rows come hash-partitioned by seq (clean_log), so folding them and judging each batch needs no other shuffle.
    return replay_folded(state, _keep(fold_and_judge(rows), kept), empty_batches, kept)


def replay_folded(state: DataFrame, folded: DataFrame, empty_batches: DataFrame | None = None,
                  kept: list | None = None) -> Replay:
    """:func:`replay_batches` for a log that :func:`metricfold.operators.updates.fold_and_judge` has folded.

    ``folded`` is read more than once and should be persisted; several replays can share it.
    """
    kept = [] if kept is None else kept
    candidates = folded.where(F.col("status") == "ok")
    decisions, rounds = decide_batches(state, candidates, kept)
    decisions = _keep(decisions, kept)

    own = folded.groupBy("seq").agg(F.first("status").alias("status"))
    outcomes = (own.join(decisions, "seq", "left")
                .select("seq",
                        F.when(F.col("status") != "ok", F.col("status"))
                        .when(F.col("accepted"), F.lit("ok"))
                        .otherwise(F.lit("type_conflict")).alias("status")))
    if empty_batches is not None:
        outcomes = outcomes.unionByName(empty_batches.select("seq", F.lit("ok").alias("status")))

    accepted = candidates.join(decisions.where(F.col("accepted")).select("seq"), "seq", "left_semi")
    final_state = merge_into_state(state, _per_id_changes(accepted))
    ids = F.transform(F.array_sort(F.collect_list(F.struct("first_pos", "id"))), lambda s: s["id"])
    first = F.min_by("sender", "first_pos")
    audit = accepted.groupBy("seq").agg(ids.alias("metric_ids"), first.alias("sender")).select(
        audit_time(F.col("sender.ts")).alias("ts"), "metric_ids",
        F.coalesce("sender.client_ip", F.lit("")).alias("ip_address"), "seq")
    accepted = accepted.drop("status", "sender")
    return Replay(final_state, outcomes, accepted, audit, rounds, kept)


def audit_events(rows: DataFrame, accepted: DataFrame) -> DataFrame:
    """One audit event per accepted non-empty batch: Unix seconds, ids in first-seen order, sender."""
    cols = set(rows.columns)
    meta_fields = [c for c in ("ts", "client_ip") if c in cols]
    ids = distinct_ids_of(accepted.select("seq", "id", F.col("first_pos").alias("pos")))
    if not meta_fields:
        return ids.select(F.lit(None).cast("bigint").alias("ts"), F.col("ids").alias("metric_ids"),
                          F.lit("").alias("ip_address"), "seq")
    meta = rows.groupBy("seq").agg(F.min_by(F.struct(*meta_fields), "pos").alias("m"))
    ts = audit_time(F.col("m.ts")) if "ts" in cols else F.lit(None).cast("bigint")
    ip = F.coalesce(F.col("m.client_ip"), F.lit("")) if "client_ip" in cols else F.lit("")
    return ids.join(meta, "seq").select(ts.alias("ts"), F.col("ids").alias("metric_ids"), ip.alias("ip_address"), "seq")


def running_state(state: DataFrame, accepted: DataFrame) -> DataFrame:
    """The row a read would see for each id right after each accepted batch that touches it."""
    return _over_time(state, _events(accepted)).select("seq", "id", "mtype", "delta", "value")


def rows_at_reads(state: DataFrame, accepted: DataFrame, reads: DataFrame) -> DataFrame:
    """The full row that each read ``(seq, id, asked)`` finds after all accepted batches with a lower ``seq``.

    Reads of an id that is neither stored nor written by then get NULL fields.
    """
    asked = reads.select("seq", "id", F.lit(None).cast(_ROW).alias("row"), "asked")
    events = _events(accepted).withColumn("asked", F.lit(None).cast("string")).unionByName(asked)
    return _over_time(state, events, keep=["asked"], only=F.col("row").isNull())


_ROW = "struct<mtype:string,delta:bigint,value:double,hash:string>"


def _events(accepted: DataFrame) -> DataFrame:
    return accepted.select("seq", "id", F.struct("mtype", "delta", "value", "hash").cast(_ROW).alias("row"))


def _over_time(state: DataFrame, events: DataFrame, keep: list[str] | None = None, only: Column | None = None) -> DataFrame:
    """The full row of each event's id right after the event (``only`` for some events).

    ``events`` hold ``seq``, ``id``, the accepted ``row`` (NULL for a read) and the columns ``keep``.  This is
    a prefix scan over ranges of ``(id, seq)``: an id's stored row comes first, then its events.
    Every partition scans its own range.  Only the id at a partition's start can have earlier
    rows elsewhere, so one row per partition, with what that id came to before, completes the scan.  An id
    with very many events is thus spread over many tasks, and nothing is joined by id.
    """
    keep = keep or []
    rows = _events(state.withColumn("seq", F.lit(None).cast("bigint"))).unionByName(events, allowMissingColumns=True)
    ranged = rows.repartitionByRange("id", "seq").withColumn("part", F.spark_partition_id())
    # Range bounds are drawn anew whenever a plan runs, so the parts are written before they are summed up.
    ranged = materialize(ranged, new_run_dir(state.sparkSession, "running-state"))

    delta = F.col("row.delta").cast("decimal(38,0)")
    so_far = Window.partitionBy("part", "id").orderBy("seq").rowsBetween(Window.unboundedPreceding, 0)
    scanned = ranged.withColumns({"first": F.first("row", ignorenulls=True).over(so_far), "sum": F.sum(delta).over(so_far),
                                  "reading": F.last("row.value", ignorenulls=True).over(so_far)})

    ends = ranged.groupBy("part").agg(F.min("id").alias("id"), F.max("id").alias("last_id"))
    at_end = ranged.join(F.broadcast(ends.select("part", F.col("last_id").alias("id"))), ["part", "id"])
    at_end = at_end.groupBy("part", "id").agg(
        F.min_by("row", F.when(F.col("row").isNotNull(), F.struct("seq"))).alias("row"), F.sum(delta).alias("sum"),
        F.max_by("row.value", F.when(F.col("row.value").isNotNull(), F.struct("seq"))).alias("reading"))
    # One row per partition from here on.
    parts = Window.partitionBy("id").orderBy("part")
    at_end = at_end.select(F.col("id").alias("last_id"), "part", F.first("row", ignorenulls=True).over(parts).alias("before_row"),
                           F.sum("sum").over(parts).alias("before_sum"),
                           F.last("reading", ignorenulls=True).over(parts).alias("before_reading"))
    following = F.lead("part").over(Window.orderBy("part"))
    carried = at_end.withColumn("part", following).join(ends.select("part", "id"), "part").where("id = last_id")
    carried = carried.select("part", "id", "before_row", "before_sum", "before_reading")
    out = scanned.where("seq IS NOT NULL").join(F.broadcast(carried), ["part", "id"], "left")

    start = F.coalesce("before_row", "first")
    total = F.when(F.col("before_sum").isNull(), F.col("sum")).otherwise(F.col("before_sum") + F.coalesce("sum", F.lit(0)))
    counter = start["mtype"] == "counter"
    return (out if only is None else out.where(only)).select(
        "seq", "id", *keep, start["mtype"].alias("mtype"),
        F.when(counter, wrap_int64(total)).otherwise(start["delta"]).alias("delta"),
        F.when(counter, start["value"]).otherwise(F.coalesce("reading", "before_reading")).alias("value"),
        start["hash"].alias("hash"))
