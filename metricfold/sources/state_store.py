"""Reading and writing the current-state table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

STATE_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()), T.StructField("mtype", T.StringType()),
    T.StructField("delta", T.LongType()), T.StructField("value", T.DoubleType()),
    T.StructField("hash", T.StringType()),
])


def read_state(spark: SparkSession, *paths: str) -> DataFrame:
    """Full scan of stored state in one or more Parquet locations.

    The read schema is explicit, so files written before the ``hash`` column existed read
    it as NULL alongside newer files that have it; an empty hash reads as NULL.
    """
    df = spark.read.schema(STATE_SCHEMA).parquet(*paths)
    return df.withColumn("hash", F.nullif(F.col("hash"), F.lit("")))


def write_state(state: DataFrame, path: str) -> DataFrame:
    """Write state as a new Parquet table at ``path`` (sorted within files by id for pushdown) and read it back."""
    state.sortWithinPartitions("id").write.mode("overwrite").parquet(path)
    return read_state(state.sparkSession, path)
