"""Bounded samples of labelled documents, from which the classifiers learn."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, most: int) -> pa.Table:
    """Up to ``most`` labelled documents, chosen by a hash of their id: columns ``text``, ``label``.

    Labels other than 0 and 1 are ignored; of an id with several labels the largest counts.  Only the ids in the
    sample, ``most`` at the most, are sent to the tasks that read the texts.
    """
    known = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    known = known.groupBy("doc_id").agg(F.max(label).alias("label"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    rows = rows.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("label").cast("int").alias("label"))
    return rows.toArrow().sort_by([("doc_id", "ascending"), ("text", "ascending")]).select(["text", "label"])
