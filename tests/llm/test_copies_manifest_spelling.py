"""Exact copies, dataset manifests and spelling variants against plain versions of themselves.

All texts and records in this file are made up for the tests.
"""

from __future__ import annotations

import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from metricfold.llm import spelling
from metricfold.llm.exact_copies import exact_copies
from metricfold.llm.manifest import check_received, dataset_manifest, fold_proof, record_digest
from metricfold.llm.spelling import near_words, spelling_variants, word_counts


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def copies_by_hand(rows, keep):
    groups = {}
    for doc_id, text in rows:
        groups.setdefault(text or "", []).append(doc_id)
    out = []
    for doc_id, text in rows:
        ids = groups[text or ""]
        stays = keep(ids, key=lambda i: (i is not None, i or 0))
        out.append((doc_id, stays, len(ids), digest(text or "")))
    return sorted(out, key=str)


@pytest.mark.parametrize(("keep", "choose"), [("smallest", min), ("largest", max)])
def test_copies_meet_whatever_partitions_they_start_in(spark, keep, choose):
    # A third of all rows share one text, spread over more partitions than are merged at once.
    rows = [(i, "copied" if i % 3 == 0 else f"text {i // 5}") for i in range(600)]
    rows += [(600, None), (601, ""), (602, "é" * 50_000), (603, "é" * 50_000), (None, "text 1"), (604, "own"), (604, "own")]
    table = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"digest": F.lit(1), "n": F.lit("x")})
    got = exact_copies(table.repartition(21), keep, fan_in=3).collect()
    assert sorted(((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in got), key=str) == copies_by_hand(rows, choose)
    assert sum(r.kept for r in got) == len({text or "" for _, text in rows})
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_copies_after_normalising_and_in_an_empty_table(spark):
    table = spark.createDataFrame([(1, "A b"), (2, "a B"), (3, "c")], "doc_id long, text string")
    got = exact_copies(table, normalise=F.lower).collect()
    assert sorted((r.doc_id, r.keep_id, r.kept) for r in got) == [(1, 1, True), (2, 1, False), (3, 3, True)]
    assert exact_copies(table.limit(0)).count() == 0


def proofs_by_hand(leaves):
    """Root and each leaf's proof, level by level over plain lists."""
    nodes, proofs, below = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(nodes) > 1:
        above, merged = [], []
        for i in range(0, len(nodes), 2):
            left, right = nodes[i], nodes[i + 1] if i + 1 < len(nodes) else ""
            for leaf in below[i]:
                proofs[leaf].append(("", right))
            for leaf in below[i + 1] if right else []:
                proofs[leaf].append((left, ""))
            above.append(digest(left + right))
            merged.append(sum(below[i : i + 2], []))
        nodes, below = above, merged
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [2, 12])
def test_manifest_equals_trees_built_by_hand(spark, monkeypatch, levels):
    # Small blocks make a tree of several passes.
    monkeypatch.setattr("metricfold.llm.manifest.BLOCK_LEVELS", levels)
    sizes = {None: 1, "aa": 21, "b": 2, "z": 1, "é": 3}
    rows = [(i, lang, digest(f"{lang} {i}"), "x" * i) for lang, size in sizes.items() for i in range(size)]
    rows.append(rows[5])
    table = spark.createDataFrame(rows, "doc_id long, lang string, leaf string, place string").repartition(5)
    got = dataset_manifest(table).collect()
    branches = {lang: sorted(r for r in rows if r[1] == lang) for lang in sizes}
    trees = {lang: proofs_by_hand([r[2] for r in found]) for lang, found in branches.items()}
    root, above = proofs_by_hand([tree[0] for tree in trees.values()])
    expected = [
        (*row, trees[lang][0], root, proof + above[at])
        for at, lang in enumerate(sizes) for row, proof in zip(branches[lang], trees[lang][1])
    ]
    found = [(r.doc_id, r.lang, r.leaf, r.place, r.subroot, r.root, [tuple(s) for s in r.proof]) for r in got]
    assert sorted(map(str, found)) == sorted(map(str, expected))
    assert dataset_manifest(table.limit(0)).count() == 0


def test_altered_records_do_not_verify(spark):
    rows = [(i, "en" if i % 2 else None, None if i == 3 else f"té{i}") for i in range(10)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, text string")
    text = F.when(F.col("doc_id") == 4, "other").otherwise(F.col("text"))
    received = table.withColumn("received", F.struct("doc_id", text.alias("text")))
    got = {r.doc_id: r for r in check_received(received, ["doc_id", "text"]).collect()}
    assert [i for i in got if not got[i].verified] == [4]
    assert got[5].leaf == digest("1:54:té5") and got[3].leaf == digest("1:3-")
    single = table.limit(1).withColumn("leaf", record_digest(["text"]))
    row = dataset_manifest(single).withColumn("folded", fold_proof(F.col("leaf"), F.col("proof"))).first()
    assert row.leaf == row.subroot == row.root == row.folded and row.proof == []


def one_edit(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


@pytest.mark.parametrize("tile_chars", [60, 1 << 18])
def test_near_words_equal_a_comparison_of_all_pairs(spark, monkeypatch, tile_chars):
    # Small tiles cut families of words into several blocks.
    monkeypatch.setattr(spelling, "TILE_CHARS", tile_chars)
    random = np.random.default_rng(3)
    words = {"".join(random.choice(list("abé"), size)) for size in random.integers(2, 8, 400)} | {"x" * 3000, "x" * 2999}
    table = spark.createDataFrame([(w, len(w)) for w in words], "word string, n long")
    got = [(r.word, r.near, r.near_n) for r in near_words(table).collect()]
    assert sorted(got) == sorted((a, b, len(b)) for a in words for b in words if one_edit(a, b))


def test_variants_follow_their_forms(spark):
    words = {"colour": 40, "color": 10, "colr": 9, "colourr": 9, "colors": 4, "other": 3, "éclair": 6, "eclair": 3, "rare": 50, "seldom": 2}
    texts = [" ".join([word] * n) for word, n in words.items()] + [None, "", "Other9OTHER"]
    table = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    got = {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(table).collect()}
    assert got == {
        "colour": (None, "colour", 40, 2, None), "color": ("colour", "colour", 10, 2, 40), "colourr": ("colour", "colour", 9, 1, 40),
        "colors": ("color", "colour", 4, 1, 10), "other": (None, "other", 5, 0, None),
        "éclair": (None, "éclair", 6, 1, None), "eclair": ("éclair", "éclair", 3, 1, 6),
    }
    assert spelling_variants(table.limit(0)).count() == 0


def test_words_of_long_texts_are_cut_nowhere(spark, monkeypatch):
    monkeypatch.setattr(spelling, "PIECE_BYTES", 50)
    text = "Über naïve café-x×y, ça et là… 日本語word " * 40 + "a" * 500
    got = dict(word_counts(spark.createDataFrame([(text,), (text,)], "text string")).collect())
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert got == {w: 2 * n for w, n in Counter(re.findall("[a-zÀ-ÿ]+", text.translate(lower))).items()}
