"""Text operators against plain versions of themselves, on small rows built here.

Texts, passwords and keys in this file are made up for the tests.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, encode
from metricfold.llm import byte_bpe
from metricfold.llm.byte_bpe import SPLIT, Codec, Vocabulary, decode_tokens, encode_texts
from metricfold.llm.components import connected_components
from metricfold.llm.html_text import extract_main_text, main_text
from metricfold.llm.imatch import edit_trial, edited, fingerprints, in_lexicon, lexicon, text_terms
from metricfold.llm.jaccard_join import drop_near_duplicates, near_duplicates
from metricfold.llm.mixing import mix_sources, training_positions
from metricfold.llm.nearest import nearest_neighbours
from metricfold.llm.quality import quality_scores
from metricfold.llm.repeats import remove_repeats
from metricfold.llm.secret_scan import find_secrets, mask_secrets, spans_text, trigram_query
from metricfold.llm.toxicity import toxicity_scores

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_multi_50k.tiktoken")


def sentence(seed: int, n: int) -> str:
    random = np.random.default_rng(seed)
    return " ".join(f"w{random.integers(5000)}" for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Copies, near copies, a shared passage, and odd rows: null, blank, repeated, with a clashing column."""
    passage, base = sentence(1, 30), sentence(2, 300)
    words = base.split()
    rows = [
        (1, base, "a"), (2, base.upper().replace("W", "w"), "a"), (3, " ".join(words[:290] + ["new"] * 5), "b"),
        (4, f"{sentence(3, 40)} {passage}", "b"), (5, f"{passage} {sentence(4, 50)}", None), (5, f"{passage} {sentence(4, 50)}", None),
        (6, None, "c"), (7, "", "c"), (8, " \t\n", "a"), (9, "one two", "a"), (10, "one  Two", None), (None, sentence(5, 25), "c"),
        (11, "x " * 3000, "c"), (12, " ".join(words[100:]), "a"),
    ]
    return spark.createDataFrame([(*r, 0.5) for r in rows], "doc_id long, text string, source string, score double")


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long"), "a", "b").collect())
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 140)}
    assert not connected_components(spark.createDataFrame([], "a long, b long"), "a", "b").collect()


def test_near_duplicates_equal_a_comparison_of_all_pairs(docs):
    rows = docs.collect()

    def shingles(text):
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(w[i : i + 4]) for i in range(max(1, len(w) - 3))} if w else set()

    sets = [shingles(r.text) for r in rows]
    linked = [[i for i, b in enumerate(sets) if a and 100 * len(a & b) >= 85 * len(a | b)] for a in sets]
    expected = []
    for i, row in enumerate(rows):
        group, before = {i, *linked[i]}, set()
        while group != before:
            before, group = group, group | {k for j in group for k in linked[j]}
        ids = [rows[j].doc_id for j in group if rows[j].doc_id is not None]
        expected.append((row.doc_id, len(sets[i]), min(ids, default=None), max(0, len(linked[i]) - 1)))
    assert sorted(map(str, expected)) == sorted(str(tuple(r)) for r in near_duplicates(docs, 4, 85).collect())
    kept = [r.doc_id for r in drop_near_duplicates(docs, 4, 85).collect()]
    assert sorted(kept, key=str) == [1, 11, 12, 4, 5, 6, 7, 8, 9, None]
    assert near_duplicates(docs.limit(0)).count() == 0


def test_repeats_equal_a_search_of_all_windows(docs):
    got = {r.doc_id: (r.n_words, r.n_removed) for r in remove_repeats(docs).collect()}
    assert got[1] == (300, 0) and got[2] == (300, 300) and got[12] == (200, 200)
    assert got[3] == (295, 290) and got[4] == (70, 0) and got[5] == (80, 30)
    assert got[11] == (3000, 2999)
    assert got[6] == got[7] == got[8] == (0, 0)
    assert remove_repeats(docs.limit(0)).count() == 0


def test_kept_words_equal_a_search_of_all_windows(spark):
    random = np.random.default_rng(11)
    passages = [sentence(700 + i, 25) for i in range(6)]
    rows = [(i, " ".join(passages[random.integers(6)] if random.random() < 0.5 else sentence(1000 * i + j, int(random.integers(1, 15)))
                         for j in range(int(random.integers(1, 8))))) for i in range(60)]
    seen, expected = set(), {}
    for doc_id, text in rows:
        words = text.split()
        gone = set()
        for at in range(len(words) - 19):
            window = tuple(words[at : at + 20])
            gone |= set(range(at, at + 20)) if window in seen else set()
            seen.add(window)
        expected[doc_id] = " ".join(w for i, w in enumerate(words) if i not in gone)
    got = remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").repartition(7)).collect()
    assert {r.doc_id: r.kept for r in got} == expected


def test_short_circles_of_words_are_repeats(spark):
    texts = ["a " * 19, "b " * 20, "c " * 21, "d e f " * 9, f"{sentence(8, 30)} {'g h ' * 12}", " ".join(f"i{i % 11}" for i in range(31))]
    got = remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id")
    assert [r.n_removed for r in got.collect()] == [0, 0, 20, 24, 22, 20]


def test_passages_with_different_edges_are_no_repeats(spark):
    shared = " ".join(f"w{i}" for i in range(19))
    table = spark.range(300_000).select(F.col("id").alias("doc_id"), F.concat(F.lit(f"{shared} edge"), "id").alias("text"))
    assert remove_repeats(table).agg(F.sum("n_removed")).first()[0] == 0


def test_neighbours_equal_double_precision_search(spark):
    random = np.random.default_rng(5)
    rows = [(i, v.tolist()) for i, v in enumerate(random.normal(size=(300, 16)))]
    rows += [(300, rows[7][1]), (301, None), (302, [0.0] * 16), (303, [float("nan")] * 16), (304, [1.0, None]), (305, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(table, F.col("vec_id") % 20 == 0, k=5).collect()
    vectors = np.array([v for _, v in rows[:301]])
    expected = set()
    for q in range(0, 301, 20):
        order = sorted((i for i in range(301) if i != q), key=lambda i: (-(vectors[i] * vectors[q]).sum(), i))
        expected |= {(q, rank, i) for rank, i in enumerate(order[:5], 1)}
    assert {(r.query_id, r.rank, r.vec_id) for r in got} == expected


def test_secrets_are_found_where_the_rules_match(spark):
    texts = ["é password: hunter22 x", "TOKEN='abc'", "password:token:abcdefgh", "AKIA" + "B7" * 8, "f" * 24 + "0g", None, "", "plain"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = dict(find_secrets(table).select("doc_id", spans_text(F.col("secrets"))).collect())
    assert got == {0: "assign:2:20", 1: "", 2: "", 3: "access:0:20", 4: "hex:0:25", 5: "", 6: "", 7: ""}
    assert mask_secrets(table).filter("doc_id = 0").first().text == "é [SECRET] x"
    assert trigram_query("[0-9a-f]{24,}") == [frozenset()]
    assert trigram_query("AKIA[A-Z]+") == [frozenset({"aki", "kia"})]


def test_private_keys_are_masked_whole(spark):
    # Made-up key blocks: no real key has these lines.
    lines = ["MIIE" + "aB3+" * 15, "xY/9" * 16, "Qk9="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    info = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n"
    texts = {
        "\n".join(["a", begin, *lines, end, "b"]): "a\n[SECRET]\nb",
        "\n".join(["a", begin, info, *lines, end, "b"]): "a\n[SECRET]\nb",
        "\\n".join(['{"k": "' + begin, *lines, end + '"}']): '{"k": "[SECRET]"}',
        "\n".join(["a", begin, *lines, "b c"]): "a\n[SECRET]\nb c",
        "\n".join(["a", begin, info, *lines[:2], "xY/9"]): "a\n[SECRET]",
        " ".join([begin, *lines, "b", begin, *lines, end, "c"]): "[SECRET] b [SECRET] c",
        f"The line {begin} starts a key.": "The line [SECRET] starts a key.",
        "\n".join([begin, *lines[:2] * 20_000, end]): "[SECRET]",
    }
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.text for r in mask_secrets(table).orderBy("doc_id").collect()] == list(texts.values())


def test_mix_reaches_targets(docs):
    rows = training_positions(docs).collect()
    sizes, taken = sum(r["size"] for r in rows), sum(r.taken for r in rows)
    assert len(rows) == docs.count() and 0 <= 1.5 * sizes - taken <= 4
    assert all(r.taken <= 2 * r["size"] for r in rows)
    mixed = mix_sources(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(len(r.positions) for r in rows)
    assert mix_sources(docs.limit(0)).count() == 0


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_tokens_decode_to_the_text_and_equal_another_encoder(docs):
    import tiktoken

    rows = decode_tokens(encode_texts(docs, VOCABULARY), VOCABULARY).collect()
    vocabulary = Vocabulary.read(VOCABULARY)
    ranks = {t: i for i, t in enumerate(vocabulary.tokens) if t is not None}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    assert all(r.tokens == plain.encode_ordinary(r.text or "") and r.decoded.decode() == (r.text or "") for r in rows)
    odd = ["a" * 300, " \n\n  x ", "don't  'we", "日本語" * 20, "zxqjkv" * 40]
    assert [t.tolist() for t in Codec(vocabulary).encode(odd)] == [plain.encode_ordinary(t) for t in odd]


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_long_words_equal_another_encoder():
    import tiktoken

    vocabulary = Vocabulary.read(VOCABULARY)
    ranks = {t: i for i, t in enumerate(vocabulary.tokens) if t is not None}
    plain = tiktoken.Encoding("plain", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    random, codec = np.random.default_rng(8), Codec(vocabulary)
    letters = list("etaoinshrdlu日本語東京")
    texts = ["".join(random.choice(letters[: 2 + i % 16], 60 * i + 49)) for i in range(40)]
    texts += ["".join(random.choice(letters[:12], 100_000)), "abcde" * 999, "a" * 5001, "-=" * 999, " " * 3000 + "x"]
    assert [t.tolist() for t in codec.encode(texts)] == [plain.encode_ordinary(t) for t in texts]
    assert [d.decode() for d in codec.decode(codec.encode(texts))] == texts
    assert max(map(len, [*codec.words, *codec.pieces])) <= 48


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_pipeline_keeps_columns_with_any_names(spark, tmp_path):
    clash = ["score", "secrets", "tokens", "place", "own", "position", "key"]
    rows = [(i, sentence(i, 80) if i % 3 else f"junk{i}!! " * 80) for i in range(90)]
    rows += [(90, rows[1][1]), (90, rows[1][1]), (91, None), (92, ""), (None, sentence(500, 90) + " password: hunter22")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"lang": F.lit("en"), "source": F.lit("web")})
    docs = docs.withColumns({"n_chars": F.length("text").cast("long"), **{c: F.concat(F.lit(c), "doc_id") for c in clash}})
    labels = docs.where("doc_id < 90").select("doc_id", (F.col("doc_id") % 3 > 0).cast("int").alias("quality"))
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    for number, start in enumerate((docs, docs.limit(0))):
        kept = start
        for name, stage in STAGES:
            before = kept
            stage(spark, kept, str(tmp_path)).write.parquet(str(tmp_path / f"{number}-{name}"))
            kept = spark.read.parquet(str(tmp_path / f"{number}-{name}"))
            if name != STAGES[-1][0]:
                assert kept.columns == docs.columns
                assert all(r[c] == (None if r.doc_id is None else f"{c}{r.doc_id}") for r in kept.collect() for c in clash)
        assert (kept.count() > 50) == (number == 0)


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(byte_bpe, "REMEMBERED", 8)
    codec, merged = Codec(Vocabulary.read(VOCABULARY)), []
    merge = codec._merge_long
    monkeypatch.setattr(codec, "_merge_long", lambda pieces: merged.extend(pieces) or merge(pieces))
    # Made-up words: one in every text, the others new each time.
    texts = [f" the zqxzqx vwk{'x' * n}  \n q" for n in range(20)]
    assert [codec.decode(codec.encode([text]))[0].decode() for text in texts] == texts
    assert merged.count(b" zqxzqx") == 1
    zeros = ["\0", "\0 a b\0", " a \0b"]
    assert [d.decode() for d in codec.decode(codec.encode(zeros))] == zeros


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_tokens_keep_the_training_order(spark, tmp_path):
    # Later files are larger, and Spark reads large files first.
    rows = [(i * 7 % 80, "en", "a", sentence(i, 20 * i + 1), i) for i in range(80)]
    table = spark.createDataFrame(rows, "doc_id long, lang string, source string, text string, n long")
    table.repartitionByRange(8, "n").sortWithinPartitions("n").drop("n").write.parquet(str(tmp_path / "mix"))
    encode(spark, spark.read.parquet(str(tmp_path / "mix")), "").write.parquet(str(tmp_path / "tokens"))
    got = spark.read.parquet(str(tmp_path / "tokens")).orderBy("place").collect()
    assert [r.doc_id for r in got] == [r[0] for r in rows]


def test_fingerprints_of_equal_and_edited_texts(docs):
    words = lexicon(docs, (0.0, 1.0))
    got = {r.doc_id: r.fingerprint for r in fingerprints(docs, words).collect()}
    assert got[1] == got[2] and got[1] != got[4] and set(got[6]) == {"0"}
    trial = {r.doc_id: r for r in edit_trial(docs, words).collect()}
    assert trial[3].edited == edited(docs.filter("doc_id = 3").first().text, docs.filter("doc_id = 4").first().text)
    assert trial[1].near_next == 1.0 and trial[3].near_edited > trial[3].near_next
    assert len(edit_trial(docs, words).collect()) == docs.count()


def test_a_text_has_one_fingerprint_however_it_came_about(spark):
    # The third text is what the first becomes when its half is replaced by the second.
    first, second = "known " * 20 + "x" * 120, "other words here " * 20
    table = spark.createDataFrame([(1, first), (2, second), (3, edited(first, second)), (4, "")], "doc_id long, text string")
    for words in (lexicon(table, (0.0, 1.0)), np.zeros(0, dtype=np.uint64)):
        trial = {r.doc_id: r for r in edit_trial(table, words).collect()}
        assert trial[1].edited_fingerprint == trial[3].fingerprint


def test_fingerprints_of_a_text_that_many_rows_copy(spark):
    base = sentence(999, 200)
    rows = [(i, f"{base} n{i}" if i % 6 == 0 else base if i % 3 == 0 else sentence(i, 200)) for i in range(120)]
    table = spark.createDataFrame([*rows, (120, " ".join(f"own{i}" for i in range(200)))], "doc_id long, text string")
    words = lexicon(table)
    assert len(in_lexicon(next(text_terms(pa.array([base]))), words)) > 100
    trial = {r.doc_id: r for r in edit_trial(table, words).collect()}
    assert np.mean([trial[i].near_edited > trial[i].near_next for i in range(0, 120, 3)]) > 0.9
    # No other text has the words of the last one, so all of its terms count.
    assert trial[120].near_edited > 0.2 and trial[120].near_next == 0


def test_main_text_of_pages(spark):
    page = (
        "<html><head><title>T</title></head><body><nav><a href=x>Home</a></nav><div class='ad'>Buy.</div><article><h1>A &amp; B</h1>"
        "<p>First  words,<br>and more.<p>Second.</article><div class=comments><p>Nice text, thanks a lot.</div><footer>End</footer>"
    )
    assert main_text(page) == "A & B\nFirst words, and more.\nSecond."
    table = spark.createDataFrame([(1, "u", page), (2, None, None), (3, "v", "")], "page_id long, url string, html string")
    assert [r.text for r in extract_main_text(table).orderBy("page_id").collect()] == [main_text(page), "", ""]


def test_main_text_reads_tags_as_browsers_do():
    page = "<article><p>One <svg class='i'/> two three.</p><p title=it's>Fo\"ur, <b data-x=5\"/>five.</b></p><svg width=5/><p>In.</p></svg></article>"
    assert main_text(page) == "One two three.\nFo\"ur, five."


def test_main_text_keeps_named_sections_and_drops_teasers():
    long = [f"{sentence(i, 60)}, {sentence(i + 50, 20)}." for i in range(8)]
    article = (
        f"<h1>Title</h1><p>{long[0]}<p>Short.<p id='social-effects'>Also short.<ul><li>One<li>Two</ul><h2 id='search-results'>Found</h2>"
        f"<p>{long[1]}<section id='legal-history'><h2>Law</h2><p>{long[2]}<p>{long[3]}</section>"
    )
    kept = ["Title", long[0], "Short.", "Also short.", "One", "Two", "Found", long[1], "Law", long[2], long[3]]
    asides = "<div class='share'>Tell others.</div><div class='comments'><p>Nice text, thanks.</div>"
    cards = "".join(f"<div class='card'><h3><a href=x>Story {i}</a></h3><p>Read on.</p></div>" for i in range(6))
    for name in ("article", "main"):
        page = f"<html><body><{name}>{article}{asides}<div class='cards'>{cards}</div></{name}></body></html>"
        assert main_text(page).split("\n") == kept


def test_toxicity_learns_pairs_of_terms(spark):
    # Made-up texts: each word alone is as common in both classes, only the pair tells them apart.
    rows = [
        (i, f"{sentence(i, 10)} {('vile', 'kind')[i // 2 % 2]} {sentence(-i % 9973, 10)} {('xenians', 'yorbans')[i % 2]}",
         int(i % 2 == i // 2 % 2))
        for i in range(3000)
    ]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(table, table.filter("doc_id < 2600")).collect()}
    assert np.mean([(got[i] >= 0.5) == bool(y) for i, _, y in rows[2600:]]) > 0.9


def test_classifiers_score_held_out_texts(spark):
    bad = ["dreadful", "awful"]
    rows = [(i, sentence(i, 60) + (f" {bad[i % 2]}{i % 7}" if i % 4 == 0 else ""), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, toxic int")
    got = {r.doc_id: r.score for r in toxicity_scores(table, table.filter("doc_id < 300")).collect()}
    assert np.mean([(got[i] >= 0.7) == bool(y) for i, _, y in rows[300:]]) > 0.95 and 0 <= got[400] <= 1
    rows = [(i, sentence(i, 80) if i % 3 else f"junk{i}!! " * 80, int(i % 3 > 0)) for i in range(160)]
    table = spark.createDataFrame([*rows, (400, None, None)], "doc_id long, text string, quality int")
    got = {r.doc_id: r.score for r in quality_scores(table, table.filter("doc_id < 120")).collect()}
    assert np.mean([(got[i] >= 0.7) == bool(y) for i, _, y in rows[120:]]) > 0.9 and 0 <= got[400] <= 1
