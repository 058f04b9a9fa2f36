"""The text operators applied to whole tables, as functions of ``(spark, base_dir)``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import read_table
from metricfold.llm.byte_bpe import round_trip
from metricfold.llm.exact_copies import exact_copies
from metricfold.llm.html_text import extract_main_text
from metricfold.llm.imatch import edit_trial, lexicon
from metricfold.llm.jaccard_join import near_duplicates
from metricfold.llm.mixing import training_positions
from metricfold.llm.nearest import nearest_neighbours
from metricfold.llm.quality import quality_scores
from metricfold.llm.repeats import remove_repeats
from metricfold.llm.secret_scan import find_secrets, spans_text
from metricfold.llm.toxicity import toxicity_scores


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate group of every document: four-word shingles, similarity of 85 % or more."""
    return near_duplicates(read_table(spark, base_dir, "documents"), words=4, percent=85)


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    return nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that a mix of the sources by weights 5, 2 and 1 reads of every document."""
    return training_positions(read_table(spark, base_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions"
    )


def text_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """What is left of every document without the 20-word passages that occur earlier."""
    return remove_repeats(read_table(spark, base_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )


def _judged(scores: DataFrame, held_out) -> DataFrame:
    """Add whether the label was held out from learning, and the decision at 0.7."""
    return scores.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def _held_out(parts: int, part: int):
    """Whether a document's labels are kept from learning: a fixed share of all ids."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from two thirds of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scores = toxicity_scores(docs, labels.filter(~_held_out(3, 1)))
    return _judged(scores, _held_out(3, 1))


def quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, learned from three quarters of the labels."""
    docs, labels = read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels")
    scores = quality_scores(docs, labels.filter(~_held_out(4, 2)))
    return _judged(scores, _held_out(4, 2))


def secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document, with a digest of those that the three basic rules find."""
    found = find_secrets(read_table(spark, base_dir, "documents").select("doc_id", "text"))
    basic = F.filter("secrets", lambda s: s["order"] < 3)

    def count(kind: str):
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", count("assign"), count("access"), count("hex"),
        F.sha2(spans_text(basic), 256).alias("base_sha256"), spans_text(F.col("secrets")).alias("spans"),
    )


def main_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main text of every web page and its length."""
    return extract_main_text(read_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def token_round_trip(spark: SparkSession, base_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to.

    ``vocabulary`` is the file of token ranks; by default the multilingual one in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return round_trip(read_table(spark, base_dir, "documents"), path).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )


def fingerprint_trial(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of every document before and after half of it is replaced, and how alike they are."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "text")
    return edit_trial(docs, lexicon(docs)).select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint", "edited_fingerprint", "near_edited", "near_next",
    )


def exact_copy_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which row of each group of equal texts stays: the one with the largest id."""
    return exact_copies(read_table(spark, base_dir, "documents"), keep="largest")
