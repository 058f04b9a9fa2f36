"""Prepare a text corpus for training: filter, de-duplicate, mask secrets, mix sources, encode.

``STAGES`` lists the steps.  Each takes ``(spark, docs, base_dir)`` and returns what it keeps of ``docs``, with the
columns of the documents table; the last returns token ids and each text's place in the training order.  :func:`run` applies them in order and writes
each result to the shared folder before the next step reads it, so that a lost executor costs
one step at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir, read_table
from metricfold.llm.byte_bpe import encode_texts
from metricfold.llm.jaccard_join import drop_near_duplicates
from metricfold.llm.mixing import in_written_order, mix_sources
from metricfold.llm.quality import keep_good, train
from metricfold.llm.secret_scan import mask_secrets


def filter_quality(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality classifier, learned from the table of labels, finds poor."""
    return keep_good(docs, train(docs, read_table(spark, base_dir, "labels")))


def drop_copies(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group whose five-word shingles agree to 80 % or more."""
    return drop_near_duplicates(docs, words=5, percent=80)


def hide_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Mask passwords, keys and tokens in the texts."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def order_by_mix(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Put documents in training order, each as often as the mix of sources reads it."""
    return mix_sources(docs)


def encode(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of every text under the multilingual vocabulary in ``TOKENIZER_DIR``, in the order of ``docs``.

    Sorting by ``place`` gives that order again, however the result is read.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    docs = in_written_order(docs.select("doc_id", "lang", "source", "text"))
    return encode_texts(docs, path).select(
        "place", "doc_id", "lang", "source", "tokens", F.size("tokens").alias("n_tokens")
    )


STAGES = [
    ("quality", filter_quality),
    ("near duplicates", drop_copies),
    ("secrets", hide_secrets),
    ("mix", order_by_mix),
    ("tokens", encode),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the documents table and return the last one's result."""
    folder = new_run_dir(spark, "corpus")
    docs = read_table(spark, base_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = materialize(stage(spark, docs, base_dir), f"{folder}/{number}")
    return docs
