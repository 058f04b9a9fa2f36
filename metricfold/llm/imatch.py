"""I-Match fingerprints with randomised lexicons.

A lexicon keeps the terms of the corpus whose document frequency lies in a band: neither the words that
every text has nor those that hardly any other shares.  Random subsets of it, from an eighth
down to a few thousandths of its terms, each hash the sorted distinct terms that a text has in
them.  Two texts agree in a subset if they differ in none of its terms, so the share of subsets
in which they agree tells how alike they are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.words import Words, distinct, mix, sequence_hashes, text_slices

#: Document frequencies of the lexicon's terms, as shares of all documents.
BAND = (0.0005, 0.1)
#: Subsets of each size; sizes are 2 ** -level of the lexicon.
DRAWS, LEVELS = 24, range(3, 11)
_SEEDS = mix(np.arange(101, 101 + DRAWS, dtype=np.uint64))
#: Words in the sequences by which near copies are found, and the orders in which the smallest is sought.
SEQUENCE = 4
_ORDERS = mix(np.arange(301, 306, dtype=np.uint64))


def text_terms(texts: pa.Array) -> Iterator[np.ndarray]:
    """Sorted distinct word hashes of each text, with A-Z lower-cased."""
    for _, data, offsets in text_slices(texts):
        words = Words(data, offsets, lower=True)
        hashes = words.hashes
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            yield distinct(hashes[start:end])


def _group_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Keys of each text, one row for each order of :data:`_ORDERS`.

    Each is the smallest of the text's hashed word sequences in that order.  Two texts agree in
    a key as often as they share sequences.
    """
    lengths = np.diff(bounds)
    keys = np.zeros((len(_ORDERS), len(lengths)), dtype=np.uint64)
    for i in np.flatnonzero((lengths > 0) & (lengths < SEQUENCE)):
        keys[:, i] = mix(hashes[bounds[i] : bounds[i + 1]].sum() ^ _ORDERS)
    long = lengths >= SEQUENCE
    if long.any():
        sequences = sequence_hashes(hashes, SEQUENCE)
        edges = np.stack([bounds[:-1][long], bounds[1:][long] - SEQUENCE + 1], axis=1).ravel()
        for row, order in enumerate(_ORDERS):
            keys[row, long] = np.minimum.reduceat(np.append(mix(sequences ^ order), np.uint64(0)), edges)[::2]
    return keys


def _copy_groups(docs: DataFrame, least: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Sorted keys that ``least`` or more texts share, and how many do, for each order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, data, offsets in text_slices(batch.column("text")):
                words = Words(data, offsets, lower=True)
                keys = _group_keys(words.hashes, words.bounds)[:, np.diff(words.bounds) > 0]
                turns = np.repeat(np.arange(len(keys), dtype=np.int32), keys.shape[1])
                yield pa.record_batch([pa.array(turns), pa.array(keys.ravel().view(np.int64))], names=["turn", "key"])

    found = docs.select("text").mapInArrow(run, "turn int, key long").groupBy("turn", "key").count()
    found = found.filter(F.col("count") >= least).toArrow()
    turns, keys, sizes = (found[c].to_numpy() for c in ("turn", "key", "count"))
    keys = keys.astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    turns, keys, sizes = turns[order], keys[order], sizes[order]
    return [(keys[turns == turn], sizes[turns == turn]) for turn in range(len(_ORDERS))]


def _weights(keys: np.ndarray, groups: list[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """One over the number of near copies of each text: of the groups by all orders, the middle one counts."""
    sizes = np.ones(keys.shape)
    for row, (known, counts) in enumerate(groups):
        if len(known):
            at = np.minimum(np.searchsorted(known, keys[row]), len(known) - 1)
            sizes[row] = np.where(known[at] == keys[row], counts[at], 1)
    return 1 / np.median(sizes, axis=0)


def lexicon(docs: DataFrame, band: tuple[float, float] = BAND) -> np.ndarray:
    """Sorted hashes of the terms whose document frequency lies in ``band``, counted over all of ``docs``.

    A term counts once for each text that has it, and at least two texts must.  A group of near copies counts
    as one text, or else a text that is copied often would push its own terms out of the band.  Groups
    below the lower limit count by their rows: terms of their own stay out either way.  The lower limit bounds
    the lexicon: at 0.0005 it has at most 2,000 times as many terms as a text has on average, 5 MB for 300.
    """
    groups = _copy_groups(docs, max(2, math.ceil(band[0] * docs.count())))
    shared = docs.sparkSession.sparkContext.broadcast(groups)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        copied = any(len(keys) for keys, _ in shared.value)
        for batch in batches:
            own = list(text_terms(batch.column("text")))
            weights = np.ones(len(own))
            if copied:
                for at, data, offsets in text_slices(batch.column("text")):
                    words = Words(data, offsets, lower=True)
                    weights[at : at + len(offsets) - 1] = _weights(_group_keys(words.hashes, words.bounds), shared.value)
            terms, place = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_inverse=True)
            texts = np.bincount(place, np.repeat(weights, [len(t) for t in own]), len(terms))
            # The row without a term has the number of texts.
            yield pa.record_batch(
                [pa.array(np.append(terms.view(np.int64), 0), mask=np.arange(len(terms) + 1) == len(terms)),
                 pa.array(np.append(texts, weights.sum()))],
                names=["term", "texts"],
            )

    frequency = docs.select("text").mapInArrow(count, "term long, texts double").groupBy("term")
    frequency = frequency.agg(F.round(F.sum("texts"), 6).alias("n")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        total = (frequency.filter("term IS NULL").first() or (None, 0))[1]
        chosen = frequency.filter(F.col("n").between(max(2, math.ceil(band[0] * total)), math.floor(band[1] * total)))
        terms = chosen.filter("term IS NOT NULL").select("term").toArrow()["term"]
    finally:
        frequency.unpersist()
    return np.sort(terms.to_numpy().astype(np.int64).view(np.uint64))


def in_lexicon(terms: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Those of a text's terms that the lexicon ``words`` has."""
    if not len(words) or not len(terms):
        return terms[:0]
    at = np.minimum(np.searchsorted(words, terms), len(words) - 1)
    return terms[words[at] == terms]


def _sums(terms: np.ndarray) -> np.ndarray:
    """Sum of the hashes of ``terms`` in each random subset of all terms."""
    out = np.zeros((len(LEVELS), DRAWS), dtype=np.uint64)
    for at in range(0, len(terms), 2048):
        draws = mix(terms[at : at + 2048] ^ _SEEDS[:, None])
        values = mix(draws + np.uint64(7))
        for row, level in enumerate(LEVELS):
            out[row] += np.where(draws >> np.uint64(64 - level) == 0, values, 0).sum(axis=1, dtype=np.uint64)
    return out


def _short(sums: np.ndarray) -> np.ndarray:
    """16 bits for each subset; 0 where a text has no term of it."""
    short = (sums >> np.uint64(48)).astype(np.uint16)
    return np.where(sums == 0, np.uint16(0), np.maximum(short, 1)).ravel()


class Print:
    """A text's fingerprint: one part by its terms in a lexicon, one by all of its terms."""

    def __init__(self, terms: np.ndarray, words: np.ndarray):
        known = in_lexicon(terms, words)
        sums = _sums(known)
        self.known = _short(sums)
        self.all = _short(sums + _sums(np.setdiff1d(terms, known, assume_unique=True)))

    def likeness(self, other: Print) -> float:
        """:func:`likeness` of the parts by the lexicon, or of those by all terms if a text has none in the lexicon."""
        if self.known.any() and other.known.any():
            return likeness(self.known, other.known)
        return likeness(self.all, other.all)

    def __str__(self) -> str:
        return np.concatenate([self.known, self.all]).astype(">u2").tobytes().hex()


def likeness(self, other: Print) -> float:
        """:func:`likeness` of both texts by the same kind of terms: all, unless both have some in the lexicon."""
        if self.whole == other.whole:
            return likeness(self.bits, other.bits)
        return likeness(fingerprint(self.terms), fingerprint(other.terms))


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Share of subsets in which two texts agree, of those in which either has a term.

    Sizes at which nearly every subset holds terms say little about partly equal texts; the
    smallest ones that leave enough subsets to compare decide.  Equal fingerprints give 1.
    """
    if np.array_equal(a, b):
        return 1.0
    used = ((a | b) != 0).reshape(len(LEVELS), DRAWS)
    equal = (a == b).reshape(len(LEVELS), DRAWS) & used
    compared = agreed = 0
    for row in range(len(LEVELS) - 1, -1, -1):
        compared, agreed = compared + int(used[row].sum()), agreed + int(equal[row].sum())
        if compared >= DRAWS:
            break
    return agreed / compared if compared else 0.0


def fingerprints(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """Fingerprint of each text under a lexicon: ``doc_id``, ``fingerprint`` (hexadecimal).

    Its first half is by the text's terms in the lexicon, the second by all of them.  Equal texts have equal fingerprints; null and blank texts have that of no terms, all zeros.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [str(Print(t, shared.value)) for t in text_terms(batch.column("text"))]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.string())], names=["doc_id", "fingerprint"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, fingerprint string")


def with_next(docs: DataFrame) -> DataFrame:
    """Documents dealt to ranges of ids, each range followed by the document that comes after it.

    Columns: ``range``, ``after`` (true for that extra document), ``key`` (the id, null as the smallest), ``mark``
    (orders texts that share an id), ``doc_id`` and ``text``; sorted by the first four.  The last range is followed by
    the first document.  Only range limits go through the driver.
    """
    lowest = -(1 << 63)
    rows = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(lowest)).alias("key"), F.xxhash64("text").alias("mark"), "doc_id", "text")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    limits = sorted(set(map(int, rows.approxQuantile("key", [i / parts for i in range(1, parts)], 0.2 / parts))))
    place = F.size(F.filter(F.array(*map(F.lit, limits)).cast("array<long>"), lambda limit: limit < F.col("key")))
    rows = rows.withColumn("range", place)
    firsts = [tuple(r) for r in rows.groupBy("range").agg(F.min("key")).orderBy("range").collect()]
    if not firsts:
        return rows.select("range", F.lit(False).alias("after"), "key", "mark", "doc_id", "text")
    before = {key: firsts[i - 1][0] for i, (_, key) in enumerate(firsts)}
    also = F.create_map(*[F.lit(x) for pair in before.items() for x in pair])[F.col("key")]
    own = F.struct(F.col("range"), F.lit(False).alias("after"))
    copies = F.when(also.isNull(), F.array(own)).otherwise(F.array(own, F.struct(also.alias("range"), F.lit(True).alias("after"))))
    dealt = rows.select(F.explode(copies).alias("to"), "key", "mark", "doc_id", "text").select("to.*", "key", "mark", "doc_id", "text")
    return dealt.repartition(parts, "range").sortWithinPartitions("range", "after", "key", "mark")


def edited(text: str, following: str) -> str:
    """``text`` with its last half replaced by as much of the beginning of ``following``."""
    half = len(text) // 2
    return text[: len(text) - half] + following[:half]


def edit_trial(docs: DataFrame, words: np.ndarray) -> DataFrame:
    """How well fingerprints hold when half of a text is replaced by the start of the next document.

    ``docs`` needs ``doc_id`` (a whole number) and ``text``.  Returns ``doc_id``, ``edited`` (the new text),
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next`` (likeness to the edited
    text and to the next document).  Null ids come first, texts that share an id in the order of a hash; a single
    document is its own next one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last = None  # range, after, id, text and fingerprint of the row before
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                prints = [Print(t, shared.value) for t in text_terms(part.column("text"))]
                values = (part.column(c).to_pylist() for c in ("range", "after", "doc_id", "text"))
                rows = [(r, a, i, t or "", p) for r, a, i, t, p in zip(*values, prints)]
                rows, last = ([last] if last else []) + rows, rows[-1]
                pairs = [(a, b) for a, b in zip(rows, rows[1:]) if a[0] == b[0] and not a[1]]
                texts = pa.array([edited(a[3], b[3]) for a, b in pairs], pa.string())
                new = [Print(t, shared.value) for t in text_terms(texts)]
                yield pa.record_batch(
                    [
                        pa.array([a[2] for a, _ in pairs], part.column("doc_id").type), texts,
                        pa.array([len(a[3]) for a, _ in pairs], pa.int64()),
                        pa.array([str(a[4]) for a, _ in pairs], pa.string()),
                        pa.array([str(n) for n in new], pa.string()),
                        pa.array([a[4].likeness(n) for (a, _), n in zip(pairs, new)], pa.float64()),
                        pa.array([a[4].likeness(b[4]) for a, b in pairs], pa.float64()),
                    ],
                    names=["doc_id", "edited", "n_chars", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return with_next(docs).mapInArrow(
        run, f"doc_id {kind}, edited string, n_chars long, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double",
    )
