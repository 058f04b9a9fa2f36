"""Quality scores from a small convolutional network over the bytes of whole texts.

Learned filters slide over every byte.  A text is covered by overlapping chunks; within a
chunk each filter keeps its largest answer.  The chunks' answers are combined by their mean
and their maximum into one probability.  Pooling by chunk shows monotony: where few
different byte patterns occur, most filters stay low in every chunk.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.llm.labels import labelled_sample
from metricfold.llm.words import text_slices

WIDTH, FILTERS = 5, 16
#: A chunk is four segments; the next one starts three segments later.
SEGMENT, CHUNK, STRIDE = 64, 4, 3
SLICE_BYTES = 1 << 18
#: Texts in one gradient step.
BATCH = 24
#: Bytes filtered at once.
PIECE = 64 * SEGMENT


class Chunks:
    """Texts laid out in segments, each text with at least ``WIDTH`` zero bytes after it, and their chunks."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray):
        lengths = np.diff(offsets)
        segments = (lengths + WIDTH) // SEGMENT + 1
        first = np.concatenate([[0], np.cumsum(segments)])
        self.bytes = np.zeros(first[-1] * SEGMENT + WIDTH, dtype=np.uint8)
        for start, length, to in zip(offsets[:-1].tolist(), lengths.tolist(), (first[:-1] * SEGMENT).tolist()):
            self.bytes[to : to + length] = data[start : start + length]
        counts = np.maximum(1, -(-(segments - (CHUNK - STRIDE)) // STRIDE))
        #: Where the chunks of each text begin; of each chunk, its first segment and the end of its text.
        self.bounds = np.concatenate([[0], np.cumsum(counts)])
        owner = np.repeat(np.arange(len(counts)), counts)
        self.first = first[owner] + STRIDE * (np.arange(len(owner)) - self.bounds[owner])
        self.end = first[owner + 1]


@dataclass
class ByteNetwork:
    """``tables``: what each byte adds to each filter at each place; ``out``: weights of the pooled answers."""

    tables: np.ndarray
    offset: np.ndarray
    out: np.ndarray
    bias: float

    def segment_tops(self, bytes_: np.ndarray) -> np.ndarray:
        """Each filter's largest answer in each segment, worked out in pieces that stay in a core's cache."""
        n, filters = len(bytes_) - WIDTH, self.tables.shape[2]
        tops = np.empty((n // SEGMENT, filters), np.float32)
        answers, more = np.empty((2, min(n, PIECE), filters), np.float32)
        places = bytes_.astype(np.intp)
        for at in range(0, n, PIECE):
            size = min(PIECE, n - at)
            total, part = answers[:size], more[:size]
            np.take(self.tables[0], places[at : at + size], axis=0, out=total, mode="clip")
            for place in range(1, WIDTH):
                np.take(self.tables[place], places[at + place : at + place + size], axis=0, out=part, mode="clip")
                total += part
            left = total.reshape(-1, SEGMENT, filters)
            while left.shape[1] > 1:
                half = left.shape[1] // 2
                left = np.maximum(left[:, :half], left[:, half:])
            tops[at // SEGMENT : (at + size) // SEGMENT] = left[:, 0]
        return tops

    def pooled(self, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Each filter's largest answer in each chunk, and the segment that gave it."""
        tops = self.segment_tops(chunks.bytes)
        best, segment = tops[chunks.first], np.repeat(chunks.first[:, None], tops.shape[1], axis=1)
        for step in range(1, CHUNK):
            at = np.minimum(chunks.first + step, chunks.end - 1)
            higher = tops[at] > best
            best, segment = np.where(higher, tops[at], best), np.where(higher, at[:, None], segment)
        return best + self.offset, segment

    def winner(self, chunks: Chunks, segment: np.ndarray, filter_: np.ndarray) -> np.ndarray:
        """Where in its segment each filter found its largest answer."""
        windows = segment[:, None] * SEGMENT + np.arange(SEGMENT)
        cells = chunks.bytes.astype(np.int32) * self.tables.shape[2]
        answers = sum(self.tables[p].ravel().take(cells.take(windows + p) + filter_[:, None]) for p in range(WIDTH))
        return windows[np.arange(len(windows)), answers.argmax(axis=1)]

    def features(self, best: np.ndarray, chunks: Chunks) -> tuple[np.ndarray, np.ndarray]:
        """Mean and maximum over each text's chunks, side by side; and the rectified answers."""
        active = np.maximum(best, 0)
        starts = chunks.bounds[:-1]
        mean = np.add.reduceat(active, starts) / np.diff(chunks.bounds)[:, None]
        return np.hstack([mean, np.maximum.reduceat(active, starts)]), active

    def scores(self, texts: pa.Array) -> np.ndarray:
        found = []
        for _, data, offsets in text_slices(texts, SLICE_BYTES):
            chunks = Chunks(data, offsets)
            features, _ = self.features(self.pooled(chunks)[0], chunks)
            found.append(1 / (1 + np.exp(-np.clip(features @ self.out + self.bias, -30, 30))))
        return np.concatenate(found).astype(np.float64) if found else np.zeros(0)


class _Adam:
    def __init__(self, rate: float):
        self.rate, self.turn, self.state = rate, 0, {}

    def step(self, name: str, value: np.ndarray, slope: np.ndarray) -> np.ndarray:
        m, s = self.state.get(name, (0.0, 0.0))
        m, s = 0.9 * m + 0.1 * slope, 0.99 * s + 0.01 * slope * slope
        self.state[name] = m, s
        t = self.turn + 1
        return (value - self.rate * (m / (1 - 0.9**t)) / (np.sqrt(s / (1 - 0.99**t)) + 1e-7)).astype(np.float32)


def fit(texts: pa.Array, labels: np.ndarray, steps: int = 400, seed: int = 3) -> ByteNetwork:
    """Learn from whole texts by gradient steps over small batches.

    With labels of one kind only, every score is that kind's share, held off 0 and 1.
    """
    random = np.random.default_rng(seed)
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    net = ByteNetwork(
        random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
        np.zeros(2 * FILTERS, np.float32), float(np.log(share / (1 - share))),
    )
    if len(np.unique(labels)) < 2:
        return net
    net.out = random.normal(0, 0.05, 2 * FILTERS).astype(np.float32)
    adam = _Adam(0.01)
    order = np.concatenate([random.permutation(len(labels)) for _ in range(1 + steps * BATCH // len(labels))])
    for step in range(steps):
        adam.rate = 0.015 * (1 - step / steps)
        batch = order[step * BATCH : (step + 1) * BATCH]
        (_, data, offsets), = text_slices(texts.take(pa.array(batch)), 1 << 62)
        _learn(net, adam, Chunks(data, offsets), labels[batch])
    return net


def _learn(net: ByteNetwork, adam: _Adam, chunks: Chunks, labels: np.ndarray) -> None:
    """One gradient step."""
    best, segment = net.pooled(chunks)
    features, active = net.features(best, chunks)
    off = (1 / (1 + np.exp(-np.clip(features @ net.out + net.bias, -30, 30))) - labels) / len(labels)
    owner = np.repeat(np.arange(len(labels)), np.diff(chunks.bounds))
    mean, top = net.out[:FILTERS], net.out[FILTERS:]
    counts = np.diff(chunks.bounds)[owner][:, None]
    is_top = active == features[owner, FILTERS:]
    slope = off[owner][:, None] * (mean / counts + top * is_top) * (best > 0)
    # Only the byte window that won a chunk passes the slope on.
    chunk, filter_ = np.nonzero(slope)
    place = net.winner(chunks, segment[chunk, filter_], filter_)
    tables = np.zeros_like(net.tables)
    for step in range(WIDTH):
        np.add.at(tables[step], (chunks.bytes[place + step], filter_), slope[chunk, filter_])
    net.tables = adam.step("tables", net.tables, tables)
    net.offset = adam.step("offset", net.offset, slope.sum(axis=0))
    net.out = adam.step("out", net.out, features.T @ off + 1e-4 * net.out)
    net.bias = float(adam.step("bias", np.float32(net.bias), np.float32(off.sum())))
    adam.turn += 1


def quality_scores(docs: DataFrame, labelled: DataFrame, most_labelled: int = 2_500) -> DataFrame:
    """Probability that each text is of good quality: ``doc_id``, ``score``, one row per row of ``docs``.

    Learns from up to ``most_labelled`` rows of ``labelled`` (``doc_id``, ``quality`` 0 or 1), chosen by a
    hash of their id, and scores every whole text.  ``docs`` needs ``doc_id`` and ``text``; only the text
    counts.  Null and empty texts get the score of an empty chunk.
    """
    return _scored(docs, train(docs, labelled, most_labelled), ["doc_id"])


def train(docs: DataFrame, labelled: DataFrame, most_labelled: int = 2_500) -> ByteNetwork:
    """The network that :func:`quality_scores` uses."""
    sample = labelled_sample(docs, labelled, "quality", most_labelled)
    return fit(sample["text"].combine_chunks(), sample["label"].to_numpy())


def keep_good(docs: DataFrame, net: ByteNetwork, least: float = 0.5) -> DataFrame:
    """Rows of ``docs`` whose text scores ``least`` or more, with all their columns, whatever their names."""
    name = "score"
    while name in docs.columns:
        name += "_"
    return _scored(docs, net, docs.columns, name).filter(F.col(name) >= least).select(*docs.columns)


def _scored(docs: DataFrame, net: ByteNetwork, columns: list[str], name: str = "score") -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = [batch.column(c) for c in columns]
            yield pa.record_batch([*kept, pa.array(net.scores(batch.column("text")))], names=[*columns, name])

    types = ", ".join(f"`{c}` {docs.schema[c].dataType.simpleString()}" for c in columns)
    return docs.select(*dict.fromkeys([*columns, "text"])).mapInArrow(run, f"{types}, {name} double")
