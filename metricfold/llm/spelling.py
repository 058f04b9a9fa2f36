"""Group spelling variants: words that differ by one letter and the form that most texts use.

If two words differ by one inserted, deleted or replaced code point, what they have in common at the
start and at the end covers all but one code point of the longer word.  One of the two parts is
thus at least half as long.  So each word is filed under its first and its last half, and only words in one
such family are compared.  A task puts the words of its families into two matrices of code points, one
padded at the end and one at the start, and lays block after block of rows over each other: the first difference
from either side gives the lengths of the common prefix and suffix of whole blocks of pairs at once.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metricfold.context import materialize, new_run_dir

#: Letters a-z and U+00C0 to U+00FF in UTF-8.
LETTERS = re.compile(rb"(?:[a-z]|\xC3[\x80-\xBF])+")
#: Where a long text can be cut without cutting a word.
BREAK = re.compile(rb"[\x00-@\[-`{-\x7F]")
PIECE_BYTES = 1 << 20
#: Text counted before the counts are sent on; they never take more room than that text did.
COUNTED_BYTES = 64 << 20
#: Code points of the words that one task compares at a time.
TILE_CHARS = 1 << 18


def _pieces(data: bytes) -> Iterator[bytes]:
    at = 0
    while len(data) - at > PIECE_BYTES:
        cut = BREAK.search(data, at + PIECE_BYTES)
        if cut is None:
            break
        yield data[at : cut.start()]
        at = cut.start()
    yield data[at:] if at else data


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def counted() -> pa.RecordBatch:
        words = pa.array(list(counts), pa.binary()).cast(pa.string())
        return pa.record_batch([words, pa.array(list(counts.values()), pa.int64())], names=["word", "n"])

    counts, size = Counter(), 0
    for batch in batches:
        for text in batch.column(0):
            for piece in _pieces((text.as_py() or "").encode().lower()):
                counts.update(LETTERS.findall(piece))
                size += len(piece)
                if size > COUNTED_BYTES:
                    yield counted()
                    counts, size = Counter(), 0
    yield counted()


def word_counts(docs: DataFrame) -> DataFrame:
    """How often each word occurs in ``text``: ``word``, ``n``.

    Words are runs of Latin letters up to U+00FF, of which A-Z count as a-z.  Null and empty texts have none.
    """
    return docs.select("text").mapInArrow(_count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _common(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Number of equal columns before the first difference of two rows."""
    differ = left != right
    return np.where(differ.any(axis=1), differ.argmax(axis=1), left.shape[1])


def _near_in_tile(tile: pa.Table) -> pa.Table:
    """Pairs of words of a tile that are one edit apart, each in both directions."""
    tile = tile.sort_by([("length", "ascending"), ("at_end", "ascending"), ("part", "ascending")])
    words, counts = np.array(tile.column("word").to_pylist(), dtype=object), tile.column("n").to_numpy()
    lengths, at_end = tile.column("length").to_numpy(), tile.column("at_end").to_numpy(zero_copy_only=False)
    parts, blocks = np.array(tile.column("part").to_pylist(), dtype=object), tile.column("block").to_numpy()
    one_block = (tile.column("one").to_numpy() == tile.column("other").to_numpy())
    rows = np.arange(len(words))
    starts = np.ones(len(words), dtype=bool)
    starts[1:] = (lengths[1:] != lengths[:-1]) | (at_end[1:] != at_end[:-1]) | (parts[1:] != parts[:-1])
    family = np.cumsum(starts) - 1
    later = np.append(np.flatnonzero(starts)[1:], len(words))[family] - rows - 1

    found = [np.zeros((0, 2), dtype=np.int64)]
    for length in np.unique(lengths):
        here = np.flatnonzero(lengths == length)
        first, length = here[0], int(length)
        text = "".join(w.ljust(length, "\0") for w in words[here]).encode("utf-32-le")
        padded_end = np.frombuffer(text, dtype=np.uint32).reshape(-1, length)
        text = "".join(w.rjust(length, "\0")[::-1] for w in words[here]).encode("utf-32-le")
        padded_start = np.frombuffer(text, dtype=np.uint32).reshape(-1, length)
        whole = padded_end[:, -1] != 0
        for shift in range(1, int(later[here].max()) + 1):
            a = here[later[here] >= shift] - first
            b = a + shift
            # The shorter length has its own family, and each pair of blocks its own tile.
            a, b = (side[(whole[a] | whole[b]) & ((blocks[a + first] != blocks[b + first]) | one_block[a + first])] for side in (a, b))
            prefix, suffix = _common(padded_end[a], padded_end[b]), _common(padded_start[a], padded_start[b])
            near = (prefix < length) & (prefix + suffix >= length - 1)
            # A pair that shares both halves counts by its first one.
            near &= ~at_end[a + first] | (prefix < length // 2)
            found.append(np.stack([a[near], b[near]], axis=1) + first)
    pairs = np.concatenate(found)
    pairs = np.concatenate([pairs, pairs[:, ::-1]])
    return pa.table({
        "word": pa.array(words[pairs[:, 0]], pa.string()), "near": pa.array(words[pairs[:, 1]], pa.string()),
        "near_n": pa.array(counts[pairs[:, 1]], pa.int64()),
    })


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of different words that are one inserted, deleted or replaced code point apart.

    ``words`` has distinct ``word`` values of two code points or more, and their counts ``n``.  Returns
    ``word``, ``near`` and ``near_n``, each pair in both directions.
    """
    size = F.char_length("word")
    # A word is the longer one of some pairs, and the shorter one of others.
    filed = words.select("word", "n", F.explode(F.array(size, size + 1)).alias("length"))
    filed = filed.select("*", F.explode(F.array(F.lit(False), F.lit(True))).alias("at_end"))
    half = F.floor(F.col("length") / 2).cast("int")
    filed = filed.withColumn(
        "part", F.when(F.col("at_end"), F.expr("right(word, cast(floor(length / 2) as int))")).otherwise(F.left("word", half))
    )
    # Large families are cut into blocks, and every two blocks of a family meet in a tile.
    family = ["length", "at_end", "part"]
    sizes = filed.groupBy(family).agg(
        F.ceil(F.sum("length") * 2 / F.lit(TILE_CHARS)).cast("int").alias("blocks"), F.count("*").alias("members")
    ).filter("members > 1")
    blocked = filed.join(sizes, family).withColumn("block", F.pmod(F.xxhash64("word"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    tiled = blocked.select("*", others.alias("with")).select(
        "word", "n", *family, "block", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other"),
    )
    tiled = materialize(tiled, new_run_dir(words.sparkSession, "word-tiles"))
    chars = tiled.agg(F.sum("length")).first()[0] or 0
    task = F.pmod(F.xxhash64(*family, "one", "other"), F.lit(chars // TILE_CHARS + 1))
    return tiled.withColumn("task", task).groupBy("task").applyInArrow(_near_in_tile, "word string, near string, near_n long")


def _last_forms(forms: DataFrame, folder: str) -> DataFrame:
    """Follow ``word`` to ``form`` until a form has none itself: ``word``, ``root``.  Each turn doubles the steps taken."""
    steps = materialize(forms.select("word", F.col("form").alias("root")), f"{folder}/steps-0")
    turn, moved = 0, True
    while moved:
        turn += 1
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        steps = materialize(
            steps.join(ahead, "root", "left").select(
                "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
            ), f"{folder}/steps-{turn}",
        )
        moved = not steps.filter("moved").isEmpty()
        steps = steps.drop("moved")
    return steps


def spelling_variants(docs: DataFrame, least_length: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """Words of ``docs`` and the more common word that each is a variant of.

    ``docs`` needs ``text``; other columns are ignored.  Words are those of :func:`word_counts` with at least
    ``least_length`` code points that occur ``least_count`` times or more.  The form of a word is the most frequent word
    that is one edit away (of equally frequent ones the first in code point order), if it is at least ``ratio`` times as
    frequent.  Returns ``word``, ``form`` (null if none), ``root`` (the last form on the way from form to form),
    ``n``, ``n_near`` (words one edit away) and ``form_n``.

    Null and empty texts add nothing, repeated rows count again, texts and words may have any length, and an empty
    table gives an empty result.
    """
    folder = new_run_dir(docs.sparkSession, "spelling")
    words = word_counts(docs).filter((F.char_length("word") >= least_length) & (F.col("n") >= least_count))
    words = materialize(words, f"{folder}/words")
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    found = words.join(near, "word", "left")
    common = -F.col("best.order") >= ratio * F.col("n")
    found = materialize(found.select(
        "word", F.when(common, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.order")).alias("form_n"),
    ), f"{folder}/forms")
    roots = _last_forms(found.filter("form IS NOT NULL"), folder)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
