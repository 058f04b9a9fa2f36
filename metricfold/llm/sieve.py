"""A bitmap of bounded size that tells which keys can't be in a set, to drop rows before they are shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: 32 MB, whatever the number of keys.  Of keys that are not in a set of n, n / 2 ** BITS pass, at most.
BITS = 28


def sieve(keys: DataFrame, key: str):
    """Broadcast bitmap with one bit for each 64-bit number in the column ``key``; see :func:`may_hold`."""
    place = F.shiftrightunsigned(key, 64 - BITS)
    words = keys.groupBy(F.shiftright(place, 6).cast("int").alias("word")).agg(
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (place % 64).cast("int"))).alias("bits")
    ).toArrow()
    bitmap = np.zeros(1 << (BITS - 6), dtype=np.uint64)
    bitmap[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_hold(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` (unsigned 64-bit numbers) may be in the set.  False is certain."""
    place = keys >> np.uint64(64 - BITS)
    return (bitmap[(place >> np.uint64(6)).astype(np.int64)] >> (place & np.uint64(63))) & np.uint64(1) == 1
