"""A manifest of a dataset: one hash tree per branch, one over the branches, and a proof for every record.

A reader who trusts the root alone can check any record: its digest, folded with the siblings in its
proof, must give the root.

The trees are computed time-forward.  Nodes are labelled by level and place, digests travel
to their parents in the order of those labels, and when the root is known, one sweep in reverse order
hands every node the siblings on its way to the root.  Inside a block of ``2 ** BLOCK_LEVELS``
neighbouring nodes the messages wait in a heap.  Between blocks, Spark's shuffle sorts and stores them, so
a branch of any size takes as many passes as its height divided by ``BLOCK_LEVELS``, and each pass
has a small part of the rows of the one before.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir
from metricfold.operators.state import number_in_order

BLOCK_LEVELS = 12
PROOF = "array<struct<before string, after string>>"


def record_digest(fields: Sequence[Column | str]) -> Column:
    """SHA-256 of a record: each field as ``<bytes>:<value>``, or ``-`` if it is null, one after the other."""
    texts = [(F.col(f) if isinstance(f, str) else f).cast("string") for f in fields]
    return F.sha2(F.concat(*[
        F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-")) for text in texts
    ]), 256)


def fold_proof(leaf: Column, proof: Column) -> Column:
    """The root that a record with the digest ``leaf`` leads to under ``proof``."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def _to_parents(digests: list[str], levels: int) -> tuple[str, list[tuple]]:
    """Send the digests of neighbouring nodes up by ``levels``: the last digest, and the children of each parent.

    The heap holds messages ``(level, place, digest)``.  A parent's turn comes when all messages with smaller
    labels are delivered, so its one or two children are then the next in the heap.
    """
    queue = [(0, place, digest) for place, digest in enumerate(digests)]
    families = []
    while queue[0][0] < levels:
        level, place, first = heapq.heappop(queue)
        second = heapq.heappop(queue)[2] if queue and queue[0][:2] == (level, place + 1) else ""
        families.append((level, place, first, second))
        heapq.heappush(queue, (level + 1, place // 2, sha256((first + second).encode()).hexdigest()))
    return queue[0][2], families


def _to_children(families: list[tuple], levels: int) -> dict:
    """Hand the siblings on the way up to every node, last parents first: chains ``(before, after, rest)`` by label."""
    chains = {(levels, 0): None}
    for level, place, first, second in reversed(families):
        rest = chains.pop((level + 1, place // 2))
        chains[level, place] = ("", second, rest)
        if second:
            chains[level, place + 1] = (first, "", rest)
    return chains


def _block_root(block: pa.Table) -> pa.Table:
    block = block.sort_by("place")
    tree, left, levels = (block.column(c)[0].as_py() for c in ("tree", "left", "levels"))
    root, _ = _to_parents(block.column("digest").to_pylist(), levels)
    return pa.table({"tree": [tree], "place": [block.column("block")[0].as_py()], "digest": [root], "left": [left - levels]})


def _block_proofs(block: pa.Table, above: pa.Table) -> pa.Table:
    """Proofs of a block's nodes: the siblings inside the block, then the proof of the block's own root."""
    block = block.sort_by("place")
    levels = block.column("levels")[0].as_py()
    _, families = _to_parents(block.column("digest").to_pylist(), levels)
    chains = _to_children(families, levels)
    rest = [(step["before"], step["after"]) for step in above.column("proof")[0].as_py()]
    before, after, offsets = [], [], [0]
    for place in range(block.num_rows):
        chain = chains[0, place]
        while chain is not None:
            before.append(chain[0])
            after.append(chain[1])
            chain = chain[2]
        for step in rest:
            before.append(step[0])
            after.append(step[1])
        offsets.append(len(before))
    steps = pa.StructArray.from_arrays([pa.array(before, pa.string()), pa.array(after, pa.string())], ["before", "after"])
    return pa.table({
        "tree": block.column("tree"), "place": block.column("place"), "own": block.column("own"),
        "proof": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), steps),
    })


class _Trees:
    """Hash trees over ``nodes``.

    ``nodes`` has ``tree``, ``place`` (from 0, without gaps), ``digest``, ``left`` (levels up to the root) and ``own``, any
    column that stays with the node.
    """

    def __init__(self, nodes: DataFrame, folder: str):
        self.passes = []
        more = True
        while more:
            levels = F.least("left", F.lit(BLOCK_LEVELS)).cast("int")
            nodes = nodes.withColumns({"levels": levels, "block": F.shiftright("place", BLOCK_LEVELS)})
            nodes = materialize(nodes, f"{folder}/nodes-{len(self.passes)}")
            self.passes.append(nodes)
            more = nodes.agg(F.max(F.col("left") - F.col("levels"))).first()[0]
            nodes = nodes.drop("own").groupBy("tree", "block").applyInArrow(
                _block_root, "tree long, place long, digest string, left long"
            ).withColumn("own", F.lit(None).cast("int"))
        self.roots = materialize(nodes.select("tree", "digest"), f"{folder}/roots")

    def proofs(self, above: DataFrame) -> DataFrame:
        """``tree``, ``place``, ``own`` and ``proof`` of every node, given each root's own ``proof`` by ``tree``."""
        found = above.select("tree", F.lit(0).cast("long").alias("place"), "proof")
        for nodes in reversed(self.passes):
            schema = nodes.select("tree", "place", "own", F.array().cast(PROOF).alias("proof")).schema
            blocks = nodes.select("tree", "block", "place", "digest", "levels", "own").groupBy("tree", "block")
            found = blocks.cogroup(found.groupBy("tree", "place")).applyInArrow(_block_proofs, schema)
        return found


def _height(size: str) -> Column:
    """Levels between ``size`` leaves and their root."""
    return F.when(F.col(size) < 2, 0).otherwise(F.length(F.bin(F.col(size) - 1))).cast("long")


def dataset_manifest(records: DataFrame, branch: str = "lang", order: str = "doc_id", leaf: str = "leaf") -> DataFrame:
    """``records`` with the ``subroot`` of their branch, the ``root`` of all and their ``proof``.

    ``records`` has a digest in ``leaf``, see :func:`record_digest`.  Every branch is a tree of its records in the
    order of ``order`` (null first); the branches' roots, in the order of ``branch`` (null first, then by bytes), are
    the leaves of the top tree.  A parent is the SHA-256 of its two children's digests, or of one where the
    last has no neighbour; a single record is its own root.  ``proof`` has one step per level from leaf to root,
    with the digest ``before`` or ``after`` the node, both empty where it has no neighbour.

    Other columns stay, apart from earlier ones called ``subroot``, ``root`` or ``proof``; leave long texts out, as
    all columns travel with the digests.  Repeated rows are leaves of their own.  An empty table gives an empty
    result.
    """
    folder = new_run_dir(records.sparkSession, "manifest")
    rows = records.select(F.struct("*").alias("own"), F.col(branch).alias("branch"), F.col(leaf).alias("digest"))
    rows = number_in_order(rows, F.struct("branch", f"own.{order}", "digest"), "n")
    # Rows with equal keys may swap places when a plan runs again, so the numbers are written.
    rows = materialize(rows, f"{folder}/rows")
    branches = rows.groupBy("branch").agg(F.min("n").alias("first"), F.count("*").alias("size"))
    branches = number_in_order(branches, F.col("branch"), "tree")
    branches = materialize(branches.withColumn("left", _height("size")), f"{folder}/branches").alias("b")
    placed = rows.alias("r").join(branches, F.col("r.branch").eqNullSafe(F.col("b.branch")))
    placed = placed.select("own", "digest", F.col("tree").cast("long"), (F.col("n") - F.col("first")).alias("place"), "left")
    trees = _Trees(placed, f"{folder}/branches-trees")
    tops = trees.roots.select(
        F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("place"), "digest", F.lit(None).cast("int").alias("own"),
        F.lit(branches.count()).alias("size"),
    )
    top = _Trees(tops.withColumn("left", _height("size")).drop("size"), f"{folder}/top-tree")
    root = top.roots.select("digest").first()
    above = top.proofs(top.roots.select("tree", F.array().cast(PROOF).alias("proof")))
    above = materialize(above.select((F.col("place") + 1).alias("tree"), "proof"), f"{folder}/branch-proofs")

    named = [F.col("own")[c].alias(c) for c in records.columns if c not in ("subroot", "root", "proof")]
    found = trees.proofs(above).join(trees.roots.withColumnRenamed("digest", "subroot"), "tree")
    return found.select(*named, "subroot", F.lit(root and root[0]).cast("string").alias("root"), "proof")


def check_received(docs: DataFrame, fields: Sequence[str], received: str = "received", branch: str = "lang") -> DataFrame:
    """Whether each record in the struct column ``received`` is the one that the manifest of ``docs`` lists.

    The manifest covers ``fields`` of every row.  Returns ``doc_id``, ``leaf``, ``subroot``, ``root`` and ``proof`` of the
    original, ``folded_root``, to which the received record leads under that proof, and ``verified``.
    """
    seen = record_digest([F.col(received)[f] for f in fields])
    records = docs.select("doc_id", F.col(branch).alias("branch"), record_digest(fields).alias("leaf"), seen.alias("seen"))
    listed = dataset_manifest(records, branch="branch").withColumn("folded_root", fold_proof(F.col("seen"), F.col("proof")))
    return listed.select(
        "doc_id", "leaf", "subroot", "root", "proof", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )
