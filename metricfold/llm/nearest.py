"""Nearest neighbours by inner product: a blocked matrix join on 8-bit codes with exact results.

Queries and candidates are dealt over a grid of groups.  In a group, products of 8-bit codes
are computed tile by tile.  Each code carries the length of its rounding error, so a tile
gives every product with a bound on its error.  Only pairs that the bound leaves in the
running are computed again from the original numbers, and a heap per query keeps the best.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Most queries and candidates in one group of the grid.
GROUP_QUERIES, GROUP_CANDIDATES = 16_384, 200_000
TILE_QUERIES, TILE_CANDIDATES = 256, 4_096
#: Pairs computed again at once.
PAIRS_AT_ONCE = 1 << 16


class Codes:
    """Vectors as 8-bit codes: ``vector = scale * code + error``, with the lengths of both parts."""

    def __init__(self, vectors: np.ndarray):
        # Scaled first, so that squares of very large or small numbers stay finite.
        top = np.abs(vectors).max(axis=1)
        codes = np.rint(vectors / top[:, None] * 127)
        self.scale = top / 127
        self.codes = codes.astype(np.int8)
        self.length = np.sqrt((codes * codes).sum(axis=1)) * self.scale
        rest = vectors / self.scale[:, None] - codes
        self.error = np.sqrt((rest * rest).sum(axis=1)) * self.scale


def tile_bounds(a: Codes, b: Codes, rows: slice, columns: slice) -> tuple[np.ndarray, np.ndarray]:
    """Approximate inner products of a tile, and how far each can be off."""
    # Products of 8-bit codes are whole numbers that single precision holds exactly up to 2 ** 24.
    kind = np.float32 if a.codes.shape[1] <= 1024 else np.float64
    whole = a.codes[rows].astype(kind) @ b.codes[columns].astype(kind).T
    about = whole * a.scale[rows, None] * b.scale[columns]
    off = np.outer(a.error[rows], b.length[columns] + b.error[columns]) + np.outer(a.length[rows], b.error[columns])
    return about, off * (1 + 1e-9) + np.abs(about) * 1e-12


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    values = column.combine_chunks().flatten()
    return np.asarray(values, dtype=np.float64).reshape(len(column), -1)


def _search(k: int):
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        empty = {"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.float64())}
        if not left.num_rows or not right.num_rows:
            return pa.table(empty)
        query_ids, ids = np.asarray(left["vec_id"]), np.asarray(right["vec_id"])
        queries, candidates = _matrix(left["vector"]), _matrix(right["vector"])
        a, b = Codes(queries), Codes(candidates)
        heaps: list[list[tuple[float, int]]] = [[] for _ in query_ids]
        for at in range(0, len(query_ids), TILE_QUERIES):
            rows = slice(at, min(at + TILE_QUERIES, len(query_ids)))
            for to in range(0, len(ids), TILE_CANDIDATES):
                columns = slice(to, min(to + TILE_CANDIDATES, len(ids)))
                _tile(k, a, b, rows, columns, query_ids, ids, queries, candidates, heaps)
        found = [(q, -i, s) for q, heap in zip(query_ids.tolist(), heaps) for s, i in heap]
        columns = zip(*found) if found else ([], [], [])
        return pa.table({n: pa.array(c, kind.type) for (n, kind), c in zip(empty.items(), columns)})

    return run


def _tile(k, a, b, rows, columns, query_ids, ids, queries, candidates, heaps) -> None:
    """Put a tile's best pairs on the heaps of (score, -id)."""
    about, off = tile_bounds(a, b, rows, columns)
    own = query_ids[rows, None] == ids[columns]
    lowest, highest = np.where(own, -np.inf, about - off), np.where(own, -np.inf, about + off)
    known = np.array([h[0][0] if len(h) == k else -np.inf for h in heaps[rows]])
    if lowest.shape[1] > k:
        known = np.maximum(known, np.partition(lowest, -k, axis=1)[:, -k])
    pairs = np.argwhere((highest >= known[:, None]) & ~own)
    for at in range(0, len(pairs), PAIRS_AT_ONCE):
        q, c = pairs[at : at + PAIRS_AT_ONCE].T
        scores = (queries[rows][q] * candidates[columns][c]).sum(axis=1)
        # The best k of each query are enough, however many candidates tie.
        order = np.lexsort((ids[columns][c], -scores, q))
        q, c, scores = q[order], c[order], scores[order]
        rank = np.arange(len(q)) - np.searchsorted(q, q)
        best = rank < k
        for i, score, other in zip(q[best].tolist(), scores[best].tolist(), ids[columns][c[best]].tolist()):
            heap = heaps[rows.start + i]
            if len(heap) < k:
                heapq.heappush(heap, (score, -other))
            else:
                heapq.heappushpop(heap, (score, -other))


def nearest_neighbours(
    vectors: DataFrame, is_query, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """The ``k`` rows with the largest inner product for every row that ``is_query`` selects.

    ``is_query`` is a condition on ``vectors``.  Candidates are all rows but the query's own.  Returns
    ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double precision;
    ties go to the smaller id.  Vectors that are null, empty, zero or hold a null or a number that
    isn't finite take no part, nor do rows without an id; vectors meet only others of their length.
    Rows that repeat an id count once, with the smallest of their vectors.
    """
    spark = vectors.sparkSession
    v = F.col(vector_column)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select(
        F.col(id_column).cast("long").alias("vec_id"), v.alias("vector"), is_query.alias("is_query")
    ).filter(F.col("vec_id").isNotNull() & ~F.exists("vector", bad) & F.exists("vector", lambda x: x != 0))
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("vector", "is_query")).alias("row")).select("vec_id", "row.*")
    rows = rows.withColumn("length", F.size("vector"))
    total, asked = rows.agg(F.count("*"), F.count(F.when(F.col("is_query"), 1))).first()

    query_groups = max(1, math.ceil(asked / GROUP_QUERIES))
    tasks = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    groups = max(math.ceil(total / GROUP_CANDIDATES), math.ceil(min(tasks, total / TILE_CANDIDATES + 1) / query_groups))

    def spread(n: int, salt: int):
        return F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n)).cast("int")

    def every(n: int):
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = rows.filter("is_query").select("length", spread(query_groups, 1).alias("row"), every(groups).alias("column"), "vec_id", "vector")
    candidates = rows.select("length", every(query_groups).alias("row"), spread(groups, 2).alias("column"), "vec_id", "vector")
    grid = ["length", "row", "column"]
    found = queries.groupBy(*grid).cogroup(candidates.groupBy(*grid)).applyInArrow(
        _search(k), "query_id long, vec_id long, score double"
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
