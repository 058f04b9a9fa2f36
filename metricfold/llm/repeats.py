"""Find and remove long word sequences that occur earlier in the corpus.

A window of words can only be repeated if its halves are.  So the search goes level by level:

1. Each window is filed under one half-length sequence inside it, the one with the smallest
   hash.  Equal windows choose equal sequences, and neighbouring windows mostly share theirs,
   so the sequences of runs of windows are counted.  Those that occur once end here.
2. Only windows under a repeated sequence are extended to their full length, twice as long, and
   compared.  All but the earliest of equal windows are repeats.

Windows that are repeated within the few megabytes that a task has at hand are marked there.
A passage that many documents share is thus sent on once for each such piece, not once for
each document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.llm.sieve import may_hold, sieve
from metricfold.llm.words import Words, mix, sequence_hashes, text_slices

#: Text searched for repeats before anything is sent on.
PIECE_BYTES = 2 << 20
#: Windows in one row, one bit each of a 64-bit number.
RUN = 32


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` neighbouring values."""
    have = 1
    while have < size:
        step = min(have, size - have)
        values = np.minimum(values[: len(values) - step], values[step:])
        have += step
    return values


def _anchors(window: int):
    """The half-length sequence under which each run of neighbouring windows is filed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text"), PIECE_BYTES):
                words = Words(data, offsets)
                half = sequence_hashes(words.hashes, window // 2)
                if len(half) > window // 2:
                    place, owner, _ = _windows(words, window)
                    anchors = _smallest(half, window // 2 + 1)[place]
                    starts = _run_starts(anchors, owner)
                    # Words that go round in a circle repeat a window within one run: its sequence counts again
                    # wherever a window leaves it behind and the next one holds it once more.
                    starts[1:] |= (half[place[:-1]] == anchors[:-1]) & (anchors[1:] == anchors[:-1]) & (owner[1:] == owner[:-1])
                    begin = np.flatnonzero(starts)
                    yield pa.record_batch([pa.array(anchors[begin].view(np.int64))], names=["anchor"])

    return run


def _windows(words: Words, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of every window: the place of its first word, its text, and its start in that text."""
    counts = np.maximum(np.diff(words.bounds) - window + 1, 0)
    owner = np.repeat(np.arange(len(counts)), counts)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    return words.bounds[owner] + start, owner, start


def _run_starts(anchors: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each window begins a run: up to ``RUN`` windows of one text under one sequence."""
    cut = np.ones(len(anchors), dtype=bool)
    cut[1:] = (anchors[1:] != anchors[:-1]) | (owner[1:] != owner[:-1])
    begin = np.flatnonzero(cut)
    return (np.arange(len(anchors)) - begin[np.cumsum(cut) - 1]) % RUN == 0 if len(anchors) else cut


def _runs(window: int, repeated):
    """Runs of neighbouring windows that are filed under one half-length sequence that may be ``repeated``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, marks = batch.column("doc_id"), batch.column("text_hash")
            for at, data, offsets in text_slices(batch.column("text"), PIECE_BYTES):
                n = len(offsets) - 1
                found = _piece(data, offsets, ids.slice(at, n), marks.slice(at, n), window, repeated.value)
                if found is not None:
                    yield found

    return run


def _piece(data, offsets, ids, marks, window, repeated_halves) -> pa.RecordBatch | None:
    words = Words(data, offsets)
    half = sequence_hashes(words.hashes, window // 2)
    if len(half) <= window // 2:
        return None
    full = mix(half[: -(window // 2)] * np.uint64(0x9E3779B97F4A7C15) + half[window // 2 :])
    anchors = _smallest(half, window // 2 + 1)
    place, owner, start = _windows(words, window)
    if not len(owner):
        return None
    full, anchors = full[place], anchors[place]

    # Documents in the order of id and text; a window is a repeat if an equal one comes earlier.
    order = _dense_rank(ids, marks)
    when = (order[owner].astype(np.int64) << 32) | start
    by_text = np.lexsort((when, full))
    new = np.ones(len(full), dtype=bool)
    new[1:] = full[by_text][1:] != full[by_text][:-1]
    first = when[by_text][np.flatnonzero(new)][np.cumsum(new) - 1]
    repeated = np.zeros(len(full), dtype=bool)
    repeated[by_text] = when[by_text] > first

    starts = _run_starts(anchors, owner)
    # A run with a repeat in it lies under a repeated sequence, so nothing is lost here.
    going_on = may_hold(repeated_halves, anchors)
    full, anchors, owner, start, repeated, starts = (
        column[going_on] for column in (full, anchors, owner, start, repeated, starts)
    )
    if not len(full):
        return None
    begin = np.flatnonzero(starts)
    bit = np.left_shift(np.int64(1), np.arange(len(full)) - begin[np.cumsum(starts) - 1])
    hashes = pa.array(full.view(np.int64), mask=repeated)
    return pa.record_batch(
        [
            ids.take(pa.array(owner[begin])), marks.take(pa.array(owner[begin])),
            pa.array(anchors[begin].view(np.int64)), pa.array(start[begin].astype(np.int32)),
            pa.ListArray.from_arrays(pa.array(np.append(begin, len(full)).astype(np.int32)), hashes),
            pa.array(np.add.reduceat(np.where(repeated, bit, 0), begin)),
        ],
        names=["doc_id", "text_hash", "anchor", "start", "windows", "known"],
    )


def _dense_rank(ids: pa.Array, marks: pa.Array) -> np.ndarray:
    """Place of each document by id, nulls first, then by text hash; equal for equal rows."""
    keys = [(i is not None, i or 0, m) for i, m in zip(ids.to_pylist(), marks.to_pylist())]
    places = {key: place for place, key in enumerate(sorted(set(keys)))}
    return np.array([places[key] for key in keys])


def _without_repeats(window: int):
    """Join the words that no repeated window covers."""

    def text(value: str | None, runs: list[dict] | None) -> tuple[int, int, str]:
        words = (value or "").encode().split()
        if not runs:
            return len(words), 0, b" ".join(words).decode()
        edges = np.zeros(len(words) + 1, dtype=np.int64)
        starts = [r["start"] + bit for r in runs for bit in range(RUN) if r["repeated"] >> bit & 1]
        np.add.at(edges, starts, 1)
        np.add.at(edges, np.array(starts) + window, -1)
        kept = np.flatnonzero(np.cumsum(edges[:-1]) == 0)
        return len(words), len(words) - len(kept), b" ".join([words[i] for i in kept]).decode()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [text(t.as_py(), r.as_py()) for t, r in zip(batch.column("text"), batch.column("runs"))]
            n_words, n_removed, kept = zip(*rows) if rows else ((), (), ())
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()),
                 pa.array(kept, pa.string())],
                names=["doc_id", "n_words", "n_removed", "kept"],
            )

    return run


def repeated_windows(docs: DataFrame, window: int = 20) -> DataFrame:
    """Windows of ``window`` words (an even number) that also start earlier in the corpus.

    Earlier means in a document with a smaller ``doc_id`` (null comes first), or before in the same
    document.  Documents that share an id are ordered by a hash of their text; equal rows are one
    document.  Returns ``doc_id``, ``text_hash`` and ``runs``: of every ``start`` (a word's
    place, from 0), ``repeated`` has bit i set if the window at ``start + i`` is a repeat.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    halves = docs.select("text").mapInArrow(_anchors(window), "anchor long").groupBy("anchor").count()
    repeated = sieve(halves.filter("count > 1"), "anchor")
    runs = docs.select("doc_id", "text", F.hash("text").alias("text_hash")).mapInArrow(
        _runs(window, repeated),
        f"doc_id {kind}, text_hash int, anchor long, start int, windows array<long>, known long",
    )
    shared = F.count("*").over(Window.partitionBy("anchor")) > 1
    runs = runs.withColumn("shared", shared).filter("shared OR known <> 0")
    # From here on everything stays with its half-length sequence: no further exchange.
    extended = runs.select(
        "doc_id", "text_hash", "anchor", "start", "known",
        F.posexplode_outer(F.when(F.col("shared"), F.col("windows"))).alias("at", "rest"),
    )
    place = Window.partitionBy("anchor", "rest").orderBy("doc_id", "text_hash", F.col("start") + F.col("at"))
    repeated = F.col("rest").isNotNull() & (F.rank().over(place) > 1)
    extended = extended.withColumn("bit", F.when(repeated, F.expr("shiftleft(1L, at)")).otherwise(F.lit(0).cast("long")))
    found = extended.groupBy("anchor", "doc_id", "text_hash", "start").agg(
        F.bit_or(F.col("bit").bitwiseOR(F.col("known"))).alias("repeated")
    )
    return found.filter("repeated <> 0").groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("start", "repeated")).alias("runs")
    )


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Texts without the words that repeated windows cover, see :func:`repeated_windows`.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.  Words are
    compared unchanged.  Texts shorter than a window stay whole; null texts have no words.
    """
    found = repeated_windows(docs, window).alias("found")
    own = docs.select("doc_id", "text", F.hash("text").alias("text_hash")).alias("own")
    same = F.col("own.doc_id").eqNullSafe(F.col("found.doc_id")) & (F.col("own.text_hash") == F.col("found.text_hash"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return own.join(found, same, "left").select("own.doc_id", "own.text", "found.runs").mapInArrow(
        _without_repeats(window), f"doc_id {kind}, n_words long, n_removed long, kept string"
    )
