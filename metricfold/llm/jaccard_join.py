"""Join texts whose sets of word n-grams are nearly the same (Jaccard similarity).

The work shrinks in three steps:

1. One pass over the texts gives each its shingle set, a 64-bit identity of that set, and
   a few dozen keys, each of six minimum hashes.  Equal sets are one node from here on, so
   any number of copies costs no pairs.  Sets that share a key, directly or through others,
   form a family; two sets at the very threshold miss each other with a probability below
   ``MISSED``.
2. A family is cut into tiles by set size: only sets whose sizes allow the similarity can
   meet.  A family too large for one tile is dealt over several, so a hot group never lands
   in one task.
3. In a tile, hashed bitmaps bound every overlap from above: a bit that only one side has
   stands for at least one shingle that the other lacks.  Pairs that the bound can't rule out
   are settled by intersecting their sorted hash arrays.

A tile returns one row per set (its smallest linked set and its number of links), never pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir
from metricfold.llm.components import connected_components
from metricfold.llm.sieve import may_hold, sieve
from metricfold.llm.words import Words, distinct, mix, sequence_hashes, text_slices

ROWS_PER_KEY = 6
MISSED = 1e-8
#: Shingles of one block of a family; a tile holds two blocks, at most 8 MB of hashes.
BLOCK_SHINGLES = 500_000
#: A smaller set weighs as much as one of this size, since a tile's work grows with its pairs of sets.
LEAST_WEIGHT = 250
#: 64-bit parts of bitmaps compared at once in a tile.
PARTS_AT_ONCE = 1 << 16


def shingle_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    """Sorted distinct 64-bit hashes of each text's ``words``-grams, with A-Z lower-cased.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    for _, data, offsets in text_slices(texts):
        found = Words(data, offsets, lower=True)
        hashes = found.hashes
        grams = sequence_hashes(hashes, words)
        for start, end in zip(found.bounds[:-1], found.bounds[1:]):
            if end - start >= words:
                yield distinct(grams[start : end - words + 1])
            elif end > start:
                yield sequence_hashes(hashes[start:end], int(end - start)) ^ np.uint64(end - start)
            else:
                yield np.zeros(0, dtype=np.uint64)


def keys_for(threshold: float) -> int:
    """Number of keys with which two sets at the threshold miss each other with probability ``MISSED``."""
    return math.ceil(math.log(MISSED) / math.log1p(-(threshold**ROWS_PER_KEY)))


def _multipliers(n: int) -> np.ndarray:
    return (mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)).astype(
        np.uint32
    ) | np.uint32(1)


def candidate_keys(hashes: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """One key for each ``ROWS_PER_KEY`` multipliers: the set's minima under them, hashed together."""
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(multipliers), np.iinfo(np.uint32).max, dtype=np.uint32)
    for at in range(0, len(short), 4096):
        np.minimum(least, np.multiply.outer(multipliers, short[at : at + 4096]).min(axis=1), out=least)
    groups = least.reshape(-1, ROWS_PER_KEY).astype(np.uint64)
    out = np.arange(1, len(groups) + 1, dtype=np.uint64)
    for column in groups.T:
        out = mix(out * np.uint64(0xD6E8FEB86659FD93) + column)
    return out


def _signatures(words: int, n_keys: int):
    multipliers = _multipliers(n_keys * ROWS_PER_KEY)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ids, keys, known = [], [], [], set()
            for hashes in shingle_sets(batch.column("text"), words):
                sizes.append(len(hashes))
                if not len(hashes):
                    ids.append(None)
                    keys.append(None)
                    continue
                ids.append(int(mix(hashes).sum(dtype=np.uint64).astype(np.int64)))
                # Copies within a batch need their keys only once.
                keys.append(None if ids[-1] in known else candidate_keys(hashes, multipliers).astype(np.int64))
                known.add(ids[-1])
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("text_key"),
                    pa.array(sizes, pa.int64()),
                    pa.array(ids, pa.int64()),
                    pa.array(keys, pa.list_(pa.int64())),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_id", "keys"],
            )

    return run


def bitmap(hashes: np.ndarray, bits: int) -> np.ndarray:
    """Set bit ``hash mod bits`` for every hash (``bits``: a multiple of 64), as 64-bit numbers."""
    marks = np.zeros(bits, dtype=np.uint8)
    marks[(hashes % np.uint64(bits)).astype(np.int64)] = 1
    return np.packbits(marks).view(np.uint64)


def linked_pairs(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, np.ndarray]]:
    """Of sets sorted by size: (index, later indexes whose similarity is at least ``percent`` %).

    Sizes and bitmaps rule pairs out first; what is left is intersected exactly.
    """
    sizes = np.array([len(s) for s in sets])
    # The place of each hash among the tile's distinct ones takes the hash's part: an overlap is then a look-up.
    distinct_hashes, places = np.unique(np.concatenate(sets), return_inverse=True)
    starts = np.cumsum(sizes) - sizes
    held = np.zeros(len(distinct_hashes), dtype=bool)
    bits = max(256, 1 << int(2 * sizes.mean()).bit_length())
    maps = np.stack([bitmap(s, bits) for s in sets])
    rows = max(1, PARTS_AT_ONCE // maps.shape[1])
    for i, own in enumerate(sets):
        to = int(np.searchsorted(sizes, len(own) * 100 // percent, side="right"))
        found = [np.zeros(0, dtype=np.int64)]
        mine = places[starts[i] : starts[i] + len(own)]
        held[mine] = True
        for at in range(i + 1, to, rows):
            other, n = maps[at : min(to, at + rows)], sizes[at : min(to, at + rows)]
            most = np.minimum(
                len(own) - np.bitwise_count(maps[i] & ~other).sum(axis=1, dtype=np.int64),
                n - np.bitwise_count(other & ~maps[i]).sum(axis=1, dtype=np.int64),
            )
            left = np.flatnonzero(100 * most >= percent * (len(own) + n - most)) + at
            if len(left):
                overlap = _overlaps(held, places, starts[left], sizes[left])
                found.append(left[100 * overlap >= percent * (len(own) + sizes[left] - overlap)])
        held[mine] = False
        yield i, np.concatenate(found)


def _overlaps(held: np.ndarray, places: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How many places ``held`` marks in each of the runs of ``places`` that begin at ``starts``."""
    ends = np.cumsum(sizes)
    runs = np.repeat(starts - ends + sizes, sizes) + np.arange(ends[-1])
    return np.add.reduceat(held[places[runs]], ends - sizes, dtype=np.int64)


def _link_tile(rows: list[tuple], percent: int) -> list[tuple[int, int, int]]:
    """(set_id, smallest set it is connected with in this tile, links) of the tile's sets.

    ``rows``: (set_id, documents with the set, block, sorted hashes).  In a tile of two blocks,
    links within a block count only in the block's own tile.
    """
    rows = sorted({r[0]: r for r in rows}.values(), key=lambda r: (len(r[3]), r[0]))
    ids, copies, blocks = (np.array(column, dtype=np.int64) for column in list(zip(*rows))[:3])
    two = len(np.unique(blocks)) > 1
    group, links = np.arange(len(rows)), np.zeros(len(rows), dtype=np.int64)
    for i, found in linked_pairs([r[3] for r in rows], percent):
        if two:
            found = found[blocks[found] != blocks[i]]
        if not len(found):
            continue
        links[i] += copies[found].sum()
        links[found] += copies[i]
        joined = np.unique(group[np.append(found, i)])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    smallest = np.full(len(rows), np.iinfo(np.int64).max)
    np.minimum.at(smallest, group, ids)
    linked = links > 0
    return list(zip(ids[linked].tolist(), smallest[group[linked]].tolist(), links[linked].tolist()))


def _link_tiles(percent: int):
    """Work off tiles that arrive sorted by tile, holding one at a time."""

    def out(found: list[tuple]) -> pa.RecordBatch:
        columns = zip(*found) if found else ([], [], [])
        return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names=["set_id", "root", "links"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, rows = None, []
        for batch in batches:
            found: list[tuple] = []
            columns = (batch.column(c) for c in ("tile", "set_id", "copies", "block", "hashes"))
            for key, set_id, copies, block, hashes in zip(*columns):
                if key.as_py() != tile:
                    found += _link_tile(rows, percent) if len(rows) > 1 else []
                    tile, rows = key.as_py(), []
                own = np.frombuffer(hashes.as_py(), dtype=np.uint64)
                rows.append((set_id.as_py(), copies.as_py(), block.as_py(), own))
            yield out(found)
        yield out(_link_tile(rows, percent) if len(rows) > 1 else [])

    return run


def _candidate_hashes(words: int, candidates):
    """Sorted shingle hashes of the rows whose key ``candidates`` may hold, a few texts at a time so that batches stay small."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch.column("row_key").to_numpy().view(np.uint64)
            batch = batch.filter(pa.array(may_hold(candidates.value, keys)))
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                hashes = [s.tobytes() for s in shingle_sets(part.column("text"), words)]
                yield pa.record_batch(
                    [part.column("doc_id"), part.column("text_key"), pa.array(hashes, pa.binary())],
                    names=["doc_id", "text_key", "hashes"],
                )

    return run


def _families(signatures: DataFrame) -> DataFrame:
    """Family of every set that shares a candidate key with another set: ``set_id``, ``family``."""
    keys = signatures.filter("keys IS NOT NULL").select("set_id", F.explode("keys").alias("key"))
    shared = keys.groupBy("key").agg(F.min("set_id").alias("hub"), F.max("set_id").alias("last"))
    links = keys.join(shared.filter("hub < last").select("key", "hub"), "key").filter("set_id <> hub")
    return connected_components(links.select("set_id", "hub"), "set_id", "hub").select(
        F.col("node").alias("set_id"), F.col("component").alias("family")
    )


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """Deal families over tiles: adds ``tile`` and ``block``, one row for each tile a set is in.

    ``members`` has ``family``, ``set_id`` and ``n``, its set's size.  A family that weighs up to
    ``BLOCK_SHINGLES`` is one block and one tile.  A larger one is cut into size bands as wide
    as the similarity allows, so that only sets of one band or of neighbouring bands can link,
    and each band into blocks; there is a tile for each block and each two blocks that can link.
    """
    # A little wider than the similarity needs, so that rounding can't part two sizes at the limit.
    band = F.floor(F.log(F.col("n").cast("double")) / (1.001 * math.log(100 / percent))).cast("int")
    weight = F.greatest("n", F.lit(LEAST_WEIGHT))
    whole = members.groupBy("family").agg(F.sum(weight).alias("size"))
    members = members.join(whole, "family")
    small = F.col("size") <= BLOCK_SHINGLES
    single = members.filter(small).withColumn("block", F.lit(0)).withColumn("tile", F.struct(
        "family", F.lit(0).alias("a"), F.lit(0).alias("i"), F.lit(0).alias("b"), F.lit(0).alias("j")))
    large = members.filter(~small).withColumn("band", band)
    blocks = large.groupBy("family", "band").agg(F.ceil(F.sum(weight) / BLOCK_SHINGLES).cast("int").alias("blocks"))
    near = blocks.select("family", F.explode(F.array(F.col("band") - 1, F.col("band"), F.col("band") + 1)).alias("band"),
                         F.struct(F.col("band").alias("band"), "blocks").alias("other"))
    near = near.groupBy("family", "band").agg(F.collect_set("other").alias("others"))  # three at most
    own = F.expr("pmod(xxhash64(set_id), filter(others, x -> x.band = band)[0].blocks)").cast("int")
    large = large.join(near, ["family", "band"]).withColumn("own", own)
    other = F.explode(F.expr("flatten(transform(others, x -> transform(sequence(0, x.blocks - 1), "
                             "j -> struct(x.band AS band, j AS block))))"))
    large = large.withColumn("other", other)
    mine, theirs = F.struct("band", F.col("own").alias("block")), F.col("other")
    first, second = F.least(mine, theirs), F.greatest(mine, theirs)
    large = large.withColumn("tile", F.struct(
        "family", first["band"].alias("a"), first["block"].alias("i"),
        second["band"].alias("b"), second["block"].alias("j"),
    )).withColumn("block", F.hash("band", "own"))
    columns = ["tile", "block", "set_id"]
    return single.select(columns).unionByName(large.select(columns)).withColumn("tile", F.to_json("tile"))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose ``words``-gram sets have a Jaccard similarity of ``percent`` % or more.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns one row per row
    of ``docs``: ``doc_id``, ``n_shingles`` (size of its set), ``component_id`` (smallest doc_id
    reachable by links, itself included) and ``n_links`` (other rows it is directly linked
    with).  Texts compare by their words with A-Z lower-cased.  A null or blank text has no
    shingles and links with nothing; equal texts always link; a repeated row links with its
    double; a null doc_id takes part and is never the smallest unless its whole group is null.
    An empty table gives an empty result.
    """
    return _grouped(docs, words, percent).select("doc_id", "n_shingles", "component_id", "n_links")


def drop_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of near duplicates, the one with the smallest ``doc_id``.

    Groups are those of :func:`near_duplicates`.  Of rows that are equal in id and text one stays; texts
    without words are in no group and stay.  All columns stay as they are.
    """
    rows = _grouped(docs, words, percent)
    row = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_key")
    first = rows.filter("component IS NOT NULL").groupBy("component").agg(F.min(row).alias("row"))
    kept = first.select("row.doc_id", "row.text_key").unionByName(
        rows.filter("component IS NULL").select("doc_id", "text_key").distinct()
    ).select(F.xxhash64("doc_id", "text_key").alias("a"), F.hash("doc_id", "text_key").alias("b"), F.lit(1).alias("turn"))
    key = [F.xxhash64("doc_id", F.xxhash64("text")).alias("a"), F.hash("doc_id", F.xxhash64("text")).alias("b")]
    # The window over equal rows shares the join's shuffle.
    turn = F.row_number().over(Window.partitionBy("a", "b").orderBy("a")).alias("turn")
    own = docs.select(F.struct("*").alias("own"), *key).select("own", "a", "b", turn)
    return own.join(kept, ["a", "b", "turn"], "left_semi").select("own.*")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """:func:`near_duplicates` with ``text_key`` and ``component``, which is null for texts without words."""
    spark = docs.sparkSession
    folder = new_run_dir(spark, "near-duplicates")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_key long, n_shingles long, set_id long, keys array<long>"
    own = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signatures = materialize(
        own.mapInArrow(_signatures(words, keys_for(percent / 100)), schema), f"{folder}/signatures"
    )
    sets = signatures.filter("set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("doc_id").alias("first"), F.min(F.struct("doc_id", "text_key")).alias("row"),
        F.count("*").alias("copies"), F.min("n_shingles").alias("n"),
    )
    members = materialize(_families(signatures).join(sets, "set_id"), f"{folder}/members")

    # One text of each set is read again for its hashes: storing those of every text would take twice its size.
    candidates = sieve(members.select(F.xxhash64("row.doc_id", "row.text_key").alias("row_key")), "row_key")
    hashes = own.withColumn("row_key", F.xxhash64("doc_id", "text_key")).mapInArrow(
        _candidate_hashes(words, candidates), f"doc_id {id_type}, text_key long, hashes binary"
    ).alias("own")
    same_row = F.col("own.text_key").eqNullSafe(F.col("row.text_key")) & F.col("own.doc_id").eqNullSafe(F.col("row.doc_id"))
    hashes = hashes.join(members.select("row", "set_id"), same_row).select("set_id", "hashes")
    tiles = _tiles(members, percent).join(members.select("set_id", "copies"), "set_id").join(hashes, "set_id")
    links = tiles.repartition("tile").sortWithinPartitions("tile").mapInArrow(
        _link_tiles(percent), "set_id long, root long, links long"
    )
    links = materialize(links, f"{folder}/links")

    components = connected_components(links, "set_id", "root").withColumnRenamed("node", "set_id")
    components = components.join(sets.select("set_id", "first"), "set_id")
    smallest = components.groupBy("component").agg(F.min("first").alias("component_id"))
    labels = components.join(smallest, "component").select("set_id", "component", "component_id")
    labels = labels.join(links.groupBy("set_id").agg(F.sum("links").alias("links")), "set_id")
    labels = sets.join(labels, "set_id", "left").select(
        "set_id", F.coalesce("component", "set_id").alias("component"),
        F.coalesce("component_id", "first").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signatures.join(labels, "set_id", "left").select(
        "doc_id", "text_key", "n_shingles", "component",
        F.coalesce("component_id", "doc_id").alias("component_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
    )
