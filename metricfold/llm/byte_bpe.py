"""Byte-level BPE: encode texts to token ids and decode them again, with DuckDB inside each task.

A vocabulary ranks byte strings.  A text is split by a pattern, and each piece is encoded alone: a
piece that is a token itself is done; otherwise its bytes are tokens at first, and the
neighbours whose union has the lowest rank merge, leftmost first, until no union is a token.

A recursive query does that for all new pieces of a task at once.  Its rows are tokens with
their place; each turn joins neighbours with the merge table and contracts the best of every
piece.  Long pieces are encoded in parts and mended at the seams: tokens are the encoding of a text if each two
neighbours are that of theirs, so only what lies around a seam has to be encoded again.  Decoding joins tokens with their bytes and strings them together in order.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from metricfold.llm.words import text_slices

#: How these vocabularies split a text before encoding.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SLICE_BYTES = 2 << 20
#: Words whose tokens a worker remembers; of more, those not met lately are forgotten.  Longer ones are not remembered.
REMEMBERED, REMEMBERED_CHARS = 500_000, 48
#: A single space between two characters that are no white space.
SPACE = re.compile(r" (?<=\S )(?=\S)")
#: Pieces in one recursive query.
PIECES_AT_ONCE = 10_000
#: Turns of one recursive query.  It keeps every turn's rows, so long pieces take several queries.
TURNS = 48


@dataclass(frozen=True)
class Vocabulary:
    """Tokens in the order of their ids, and every way to merge two tokens into one.

    ``merges`` has the columns left, right, merged and alone.  ``alone`` marks merges after which a
    better one may open up beside the new token, so that they must not be made at several places at once.
    """

    tokens: list[bytes | None]
    merges: pa.Table

    @staticmethod
    def read(path: str) -> "Vocabulary":
        """Read a file of lines ``base64-token rank``."""
        with open(path, "rb") as lines:
            return Vocabulary.of({base64.b64decode(t): int(r) for t, r in map(bytes.split, lines)})

    @staticmethod
    def of(ranks: dict[bytes, int]) -> "Vocabulary":
        rows = [
            (ranks[token[:cut]], ranks[token[cut:]], rank)
            for token, rank in ranks.items()
            for cut in range(1, len(token))
            if token[:cut] in ranks and token[cut:] in ranks
        ]
        left, right, merged = np.array(rows, dtype=np.int32).reshape(-1, 3).T
        size = max(ranks.values(), default=-1) + 1
        best = np.full(size, size, dtype=np.int32)
        np.minimum.at(best, left, merged)
        np.minimum.at(best, right, merged)
        tokens: list[bytes | None] = [None] * size
        for token, rank in ranks.items():
            tokens[rank] = token
        table = {"l": left, "r": right, "merged": merged, "alone": best[merged] < merged}
        return Vocabulary(tokens, pa.table(table))


MERGE = f"""
WITH RECURSIVE turns AS (
    SELECT 0 AS turn, piece, place, token FROM start
  UNION ALL
    SELECT turn + 1, piece, place, coalesce(merged, token)
    FROM (
        SELECT *, lag(merged) OVER (PARTITION BY piece ORDER BY place) IS NOT NULL AS absorbed
        FROM (
            SELECT turn, piece, place, token,
                CASE WHEN merged = best AND (place = first OR NOT alone) AND odd THEN merged END AS merged, best
            FROM (
                SELECT *, min(place) FILTER (merged = best) OVER (PARTITION BY piece) AS first,
                    -- Of overlapping pairs, as in a run of one letter, every other one merges.
                    row_number() OVER (PARTITION BY piece, merged = best, n - hits ORDER BY place) % 2 = 1 AS odd
                FROM (
                    SELECT *, count(*) FILTER (merged = best) OVER (PARTITION BY piece ORDER BY place) AS hits
                    FROM (
                        SELECT p.*, m.merged, m.alone, min(m.merged) OVER (PARTITION BY piece) AS best
                        FROM (
                            SELECT *, lead(token) OVER (PARTITION BY piece ORDER BY place) AS next,
                                row_number() OVER (PARTITION BY piece ORDER BY place) AS n
                            FROM turns WHERE turn < {TURNS}
                        ) p LEFT JOIN merges m ON p.token = m.l AND p.next = m.r
                    )
                )
            )
            WHERE best IS NOT NULL
        )
    )
    WHERE NOT absorbed
)
SELECT piece, place, token, turn FROM turns
QUALIFY turn = max(turn) OVER (PARTITION BY piece)
ORDER BY piece, place
"""

#: The same for short pieces, where nearly all work is: one merge a turn, with joins in place of windows.
#: ``pair`` packs the merged token, its place (23 bits), and how far off the second token and the next one are (7 bits each).
MERGE_SHORT = """
WITH RECURSIVE turns AS (
    SELECT 0 AS turn, piece, place, place + 1 AS after, token FROM start
  UNION ALL (
    WITH best AS (
        SELECT a.piece, min((merged::BIGINT << 37) + (a.place::BIGINT << 14) + ((a.after - a.place) << 7) + b.after - a.place) AS pair
        FROM turns a JOIN turns b ON a.after = b.place AND a.piece = b.piece
            JOIN merges m ON a.token = m.l AND b.token = m.r
        GROUP BY a.piece
    ), cut AS (
        SELECT piece, (pair >> 37)::INTEGER AS merged, ((pair >> 14) & 8388607)::INTEGER AS left_place,
            left_place + ((pair >> 7) & 127)::INTEGER AS right_place, left_place + (pair & 127)::INTEGER AS after
        FROM best
    )
    SELECT turn + 1, piece, place, CASE WHEN place = left_place THEN cut.after ELSE t.after END,
        CASE WHEN place = left_place THEN merged ELSE token END
    FROM turns t JOIN cut USING (piece) WHERE place <> right_place
  )
)
SELECT piece, place, token, 0 AS turn
FROM turns JOIN (SELECT piece, max(turn) AS turn FROM turns GROUP BY piece) USING (piece, turn)
ORDER BY piece, place
"""
SHORT_BYTES = 48
#: Tokens on each side of a seam that are encoded again at first.
SEAM = 4

DECODE = "SELECT bytes FROM ids JOIN tokens USING (token) ORDER BY place"


class Memory:
    """Token ids of up to ``REMEMBERED`` short strings, in two halves: when the newer one is full, the older one goes."""

    def __init__(self):
        self.newer: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __iter__(self) -> Iterator[str]:
        return iter(self.newer.keys() | self.older.keys())

    def find(self, strings: set[str]) -> tuple[dict[str, bytes], list[str]]:
        """What is known of ``strings``, and the others."""
        if len(self.newer) > REMEMBERED // 2:
            self.newer, self.older = {}, self.newer
        self.newer.update({s: self.older[s] for s in strings.difference(self.newer) if s in self.older})
        known = {s: self.newer[s] for s in strings if s in self.newer}
        return known, list(strings.difference(known))

    def add(self, found: dict[str, bytes], known: dict[str, bytes]) -> None:
        """Remember what was ``found``, and put it to what is ``known``."""
        known.update(found)
        self.newer.update({s: ids for s, ids in found.items() if len(s) <= REMEMBERED_CHARS})


class Codec:
    """Encodes and decodes with one in-memory DuckDB connection; pieces once encoded are remembered."""

    def __init__(self, vocabulary: Vocabulary):
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "300MB"})
        tokens = [(i, t) for i, t in enumerate(vocabulary.tokens) if t is not None]
        self.ids, self.tokens = {t: i for i, t in tokens}, vocabulary.tokens
        self.db.register("merges_", vocabulary.merges)
        self.db.execute("CREATE TABLE merges AS FROM merges_")
        self.db.register("tokens_", pa.table({"token": [i for i, _ in tokens], "bytes": [t for _, t in tokens]}))
        self.db.execute("CREATE TABLE tokens AS SELECT token::INTEGER AS token, bytes FROM tokens_")
        self.of_byte = np.array([self.ids.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        self.split = regex.compile(SPLIT)
        self.pieces, self.words = Memory(), Memory()

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Token ids of each text."""
        # No piece reaches over a single space between two other characters.  Words stand without that
        # space; the first of a text, which has none, is marked by a zero character.
        parts = [SPACE.split("\0" + text) if "\0" not in text else ["\0" + text] for text in texts]
        known, new = self.words.find(set().union(*parts))
        split = {word: self.split.findall(word[1:] if word[:1] == "\0" else " " + word) for word in new}
        pieces = self._encoded(set().union(*split.values()))
        self.words.add({word: b"".join([pieces[piece] for piece in own]) for word, own in split.items()}, known)
        return [np.frombuffer(b"".join(map(known.__getitem__, own)), dtype="<i4") for own in parts]

    def _encoded(self, pieces: set[str]) -> dict[str, bytes]:
        """Token ids of each piece, from memory where they are known."""
        found, new = self.pieces.find(pieces)
        data = [piece.encode() for piece in new]
        whole = [self.ids.get(own) for own in data]
        merged = iter(self._merge_long([own for own, token in zip(data, whole) if token is None]))
        self.pieces.add({
            piece: next(merged).astype("<i4").tobytes() if token is None else token.to_bytes(4, "little")
            for piece, token in zip(new, whole)
        }, found)
        return found

    def _merge_long(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of byte strings of any length: those of short parts, joined two by two."""
        cuts = [range(0, len(piece), SHORT_BYTES) for piece in pieces]
        parts = iter(self._merge([piece[at : at + SHORT_BYTES] for piece, own in zip(pieces, cuts) for at in own]))
        runs = [[next(parts) for _ in own] for own in cuts]
        while any(len(run) > 1 for run in runs):
            joined = iter(self._join([(run[i], run[i + 1]) for run in runs for i in range(0, len(run) - 1, 2)]))
            runs = [[next(joined) if i + 1 < len(run) else run[i] for i in range(0, len(run), 2)] for run in runs]
        return [run[0] for run in runs]

    def _join(self, pairs: list[tuple[np.ndarray, np.ndarray]]) -> list[np.ndarray]:
        """Token ids of both sides of each pair as one string.

        Tokens around the seam are encoded again.  If the outermost of them come out as they were, they fit
        their other neighbours as before; if not, more tokens are taken.
        """
        out: list[np.ndarray | None] = [None] * len(pairs)
        todo, reach = list(range(len(pairs))), SEAM
        while todo:
            around = [np.concatenate([pairs[i][0][-reach:], pairs[i][1][:reach]]) for i in todo]
            again = self._merge([b"".join([self.tokens[t] for t in own.tolist()]) for own in around])
            left = []
            for i, before, after in zip(todo, around, again):
                one, other = pairs[i]
                if (len(one) <= reach or before[0] == after[0]) and (len(other) <= reach or before[-1] == after[-1]):
                    out[i] = np.concatenate([one[:-reach], after, other[reach:]])
                else:
                    left.append(i)
            todo, reach = left, reach * 4
        return out

    def _merge(self, pieces: list[bytes]) -> list[np.ndarray]:
        """Token ids of byte strings, by the query that suits their length."""
        out = [np.zeros(0, dtype=np.int32)] * len(pieces)
        short = [i for i, piece in enumerate(pieces) if len(piece) <= 2 * SHORT_BYTES]
        long = [i for i, piece in enumerate(pieces) if len(piece) > 2 * SHORT_BYTES]
        for own, query in ((short, MERGE_SHORT), (long, MERGE)):
            for at in range(0, len(own), PIECES_AT_ONCE):
                self._run_merges(own[at : at + PIECES_AT_ONCE], pieces, query, out)
        return out

    def _run_merges(self, own: list[int], pieces: list[bytes], query: str, out: list[np.ndarray]) -> None:
        data = [pieces[i] for i in own]
        tokens = self.of_byte[np.frombuffer(b"".join(data), dtype=np.uint8)]
        piece = np.repeat(np.arange(len(own), dtype=np.int32), [len(d) for d in data])
        place = np.arange(len(tokens), dtype=np.int32)
        while len(piece):
            self.db.register("start", pa.table({"piece": piece, "place": place, "token": tokens}))
            state = self.db.sql(query).to_arrow_table()
            piece, place, tokens = (state[c].to_numpy() for c in ("piece", "place", "token"))
            left = state["turn"].to_numpy() == TURNS
            done, ids = piece[~left], tokens[~left]
            cuts = np.append(np.flatnonzero(np.diff(done, prepend=-1)), len(done))
            for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
                out[own[done[start]]] = ids[start:end]
            piece, place, tokens = piece[left], place[left], tokens[left]

    def decode(self, ids: list[np.ndarray]) -> list[bytes]:
        """Bytes of each array of token ids."""
        ends = np.cumsum([0] + [len(own) for own in ids])
        if not ends[-1]:
            return [b""] * len(ids)
        rows = {"place": np.arange(ends[-1], dtype=np.int32), "token": np.concatenate(ids)}
        self.db.register("ids", pa.table(rows))
        found = self.db.sql(DECODE).to_arrow_table()["bytes"].combine_chunks()
        return pc.binary_join(pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found), b"").to_pylist()


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The worker's codec of a broadcast vocabulary, kept from task to task."""
    key = hash(tuple(shared.value.tokens))
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(shared.value)
    return _codecs[key]


def encode_texts(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``tokens``, the ids of each whole text (null counts as empty) under the vocabulary at ``path``.

    ``docs`` needs ``text``; all columns stay, save a ``tokens`` column that it may have had.  Special tokens are
    ordinary text.  The file, a few hundred kilobytes, is read here and sent to the tasks.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                texts = [data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])]
                ids = codec.encode(texts)
                ends = np.cumsum([0] + [len(i) for i in ids]).astype(np.int32)
                tokens = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                own = batch.slice(at, len(texts))
                yield pa.record_batch([*own.columns, tokens], names=[*own.schema.names, "tokens"])

    docs = docs.drop("tokens")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{types}, tokens array<int>")


def decode_tokens(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with ``decoded``, the bytes that its ``tokens`` stand for; null tokens give no bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                own = batch.slice(at, 512)
                ids = [np.asarray(t.values if t.is_valid else [], dtype=np.int32) for t in own.column("tokens")]
                decoded = pa.array(codec.decode(ids), pa.binary())
                yield pa.record_batch([*own.columns, decoded], names=[*own.schema.names, "decoded"])

    docs = docs.drop("decoded")
    types = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{types}, decoded binary")


def round_trip(docs: DataFrame, path: str) -> DataFrame:
    """Token ids of each text as they are stored in files, and the bytes that they decode to.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  Returns ``doc_id``, ``n_tokens``, ``ids`` (unsigned
    32-bit numbers, lowest byte first) and ``decoded``.  One worker does both, with one vocabulary.  Null texts count as
    empty, repeated rows stay, texts and words may have any length, and an empty table gives an empty result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_vocabulary(path))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for batch in batches:
            for at, data, offsets in text_slices(batch.column("text"), SLICE_BYTES):
                ids = codec.encode([data[a:b].tobytes().decode() for a, b in zip(offsets[:-1], offsets[1:])])
                yield pa.record_batch([
                    batch.column("doc_id").slice(at, len(ids)), pa.array([len(i) for i in ids], pa.int64()),
                    pa.array([i.astype("<u4").tobytes() for i in ids], pa.binary()), pa.array(codec.decode(ids), pa.binary()),
                ], names=["doc_id", "n_tokens", "ids", "decoded"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_tokens long, ids binary, decoded binary")


@lru_cache(maxsize=2)
def _vocabulary(path: str) -> Vocabulary:
    return Vocabulary.read(path)
