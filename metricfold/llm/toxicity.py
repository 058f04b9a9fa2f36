"""Toxicity scores from a factorization machine over hashed terms.

Terms are the words of a text and their beginnings, so inflected forms share terms.  Beside a
weight for each term, the machine learns a short vector for each; the inner product of two
terms' vectors is the weight of their occurring together.  That catches texts that are toxic by
combination, such as an insult aimed at a named group, which no sum of single weights tells apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from metricfold.llm.labels import labelled_sample
from metricfold.llm.words import Words, distinct, mix, text_slices

#: Lengths in bytes of the word beginnings that count as terms, beside the whole word.
BEGINNINGS = (4, 5, 6)
BUCKET_BITS = 18
#: Part of their value with which terms enter that tell nothing on their own.
SHADE = 0.1


def term_ids(texts: pa.Array, known: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Sorted distinct term numbers of each text, below ``2 ** BUCKET_BITS``; only those that ``known`` marks, if given."""
    for _, data, offsets in text_slices(texts):
        words = Words(data, offsets, lower=True)
        lower = np.arange(256, dtype=np.uint64)
        lower[65:91] += 32
        lengths = words.ends - words.starts
        state = np.zeros(len(lengths), dtype=np.uint64)
        terms = [words.hashes]
        for at in range(max(BEGINNINGS)):
            inside = lengths > at
            byte = lower[data[np.where(inside, words.starts + at, 0)]] if len(data) else state
            state = np.where(inside, mix(state + byte + np.uint64(1)), state)
            if at + 1 in BEGINNINGS:
                terms.append(mix(state + np.uint64(at)))
        ids = (np.stack(terms, axis=1) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        for start, end in zip(words.bounds[:-1], words.bounds[1:]):
            own = ids[start:end].ravel()
            yield distinct(own if known is None else own[known[own]])


def _evidence(terms: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """Value with which each term enters the machine; 0 for terms that no text has.

    It is how many times likelier the term is in texts of label 1, as a logarithm.  Where that may be chance, the
    term may still matter beside another.  It then enters by its inverse document frequency, less the rarer
    it was seen, and at a small part of that: otherwise the thousands of ordinary words of a long text would drown
    the few that matter.
    """
    share = labels.mean()
    seen = [np.bincount(np.concatenate([t for t, y in zip(terms, labels) if y == kind]), minlength=1 << BUCKET_BITS)
            for kind in (0, 1)]
    without, with_ = seen[0] + 2 * (1 - share), seen[1] + 2 * share
    ratio = np.log(with_ / without) - np.log(share / (1 - share))
    part = (seen[0] + seen[1]) / len(terms)
    alone = SHADE * np.sqrt(part) * np.log((1 + 1 / len(terms)) / np.maximum(part, 1 / len(terms)))
    return np.where(np.abs(ratio) > 2.5 * np.sqrt(1 / without + 1 / with_), ratio, alone)


@dataclass
class FactorizationMachine:
    """``bias``, a weight for each term, and a vector for each term."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def logit(self, ids: np.ndarray) -> float:
        rows = self.vectors[ids]
        total = rows.sum(axis=0)
        return float(self.bias + self.weights[ids].sum() + 0.5 * (total @ total - (rows * rows).sum()))

    def score(self, ids: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.logit(ids), -30, 30))))


def fit(terms: list[np.ndarray], labels: np.ndarray, size: int = 4, turns: int = 15, seed: int = 7) -> FactorizationMachine:
    """Learn by adaptive gradient steps over small batches; terms that no text has are left out.

    With labels of one kind only, every score is that kind's share, held off 0 and 1.
    """
    n_terms = 1 << BUCKET_BITS
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    model = FactorizationMachine(
        float(np.log(share / (1 - share))), np.zeros(n_terms, np.float32), np.zeros((n_terms, size), np.float32)
    )
    if len(np.unique(labels)) < 2:
        return model
    evidence = _evidence(terms, labels)
    known = np.flatnonzero(evidence)
    place = np.full(n_terms, -1, dtype=np.int32)
    place[known] = np.arange(len(known))
    terms = [p[p >= 0] for p in (place[t] for t in terms)]
    evidence = evidence[known]

    random = np.random.default_rng(seed)
    w = np.zeros(len(known))
    v = random.normal(0, 0.1, (len(known), size))
    # Pairs of weak terms start with tiny gradients, which a larger sum would hold back.
    w_sum, v_sum = np.full(w.shape, 1e-2), np.full(v.shape, 1e-6)
    bias, rate, decay = model.bias, 0.1, 1e-4
    for turn in range(turns):
        order = random.permutation(len(terms))
        for at in range(0, len(order), 64):
            batch = order[at : at + 64]
            ids = np.concatenate([terms[i] for i in batch])
            owner = np.repeat(np.arange(len(batch)), [len(terms[i]) for i in batch])
            value = evidence[ids]
            rows = v[ids] * value[:, None]
            total = np.stack([np.bincount(owner, rows[:, f], len(batch)) for f in range(size)], axis=1)
            squares = np.bincount(owner, (rows * rows).sum(axis=1), len(batch))
            logit = bias + np.bincount(owner, w[ids] * value, len(batch)) + 0.5 * ((total * total).sum(axis=1) - squares)
            off = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - labels[batch]) / len(batch)
            bias -= rate * off.sum()
            touched, back = np.unique(ids, return_inverse=True)
            step = np.bincount(back, off[owner] * value) + decay * w[touched]
            w_sum[touched] += step * step
            w[touched] -= rate * step / np.sqrt(w_sum[touched])
            pull = (off[owner] * value)[:, None] * (total[owner] - rows)
            step = np.stack([np.bincount(back, pull[:, f]) for f in range(size)], axis=1) + decay * v[touched]
            v_sum[touched] += step * step
            v[touched] -= rate * step / np.sqrt(v_sum[touched])
    model.bias, model.weights[known], model.vectors[known] = float(bias), w * evidence, v * evidence[:, None]
    return model


def toxicity_scores(docs: DataFrame, labelled: DataFrame, most_labelled: int = 5_000) -> DataFrame:
    """Probability that each text is toxic: ``doc_id``, ``score``, one row per row of ``docs``.

    Learns from up to ``most_labelled`` rows of ``labelled`` (``doc_id``, ``toxic`` 0 or 1), chosen by a
    hash of their id, and scores every whole text.  ``docs`` needs ``doc_id`` and ``text``; only the text
    counts.  Null and blank texts get the score of a text without terms.
    """
    sample = labelled_sample(docs, labelled, "toxic", most_labelled)
    terms = [t for chunk in sample["text"].chunks for t in term_ids(chunk)]
    model = fit(terms, sample["label"].to_numpy())
    # Its size is fixed by BUCKET_BITS: 5 MB.
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = shared.value
        known = machine.weights != 0
        for batch in batches:
            scores = [machine.score(ids) for ids in term_ids(batch.column("text"), known)]
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores, pa.float64())], names=["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")
