"""Strict number texts, snapshot bodies, and numbering of large listings."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from metricfold.operators.state import number_in_order


def test_numbers_of_a_large_listing_have_no_gaps(spark):
    rows = spark.range(400_000).select(F.sha2(F.col("id").cast("string"), 256).alias("id"))
    got = number_in_order(rows, F.col("id"), "n").toPandas().sort_values("id")
    assert got["n"].tolist() == list(range(1, 400_001))
