"""Words of whole texts as numpy arrays: where they start, and a 64-bit hash of each.

A word is a run of bytes other than the six ASCII white-space characters.  UTF-8
never uses those bytes inside a longer character, so words of the bytes are words of
the text.  All work is on arrays over many texts at once; :func:`text_slices` keeps
those arrays small, whatever the size of an Arrow batch.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Arrays of this many 64-bit numbers still fit a core's cache.
SLICE_BYTES = 1 << 16
SPACES = np.zeros(256, dtype=bool)
SPACES[[9, 10, 11, 12, 13, 32]] = True

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_CHUNK = 1 << 16


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _byte_values(lower: bool) -> np.ndarray:
    """A random odd number for each byte, 0 for white space; with ``lower``, A-Z count as a-z."""
    values = mix(np.arange(1, 257, dtype=np.uint64)) | np.uint64(1)
    if lower:
        values[65:91] = values[97:123]
    values[SPACES] = 0
    return values


@lru_cache(maxsize=4)
def _powers(base: int) -> np.ndarray:
    """``base ** i`` modulo 2**64 for i below the chunk length."""
    return np.concatenate([[np.uint64(1)], np.full(_CHUNK - 1, base, dtype=np.uint64)]).cumprod(dtype=np.uint64)


def _power_at(base: int, positions: np.ndarray) -> np.ndarray:
    """``base ** position`` modulo 2**64, from two short tables."""
    low = _powers(base)[positions % _CHUNK]
    high = _powers(pow(base, _CHUNK, 1 << 64))[positions // _CHUNK]
    return low * high


class Words:
    """Words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; words of text ``i`` are those from
    ``bounds[i]`` to ``bounds[i + 1]``; ``hashes`` has one 64-bit hash for each word.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, lower: bool = False):
        """``offsets``: where each text starts in ``data``, and the end of the last."""
        self.data, self.offsets = data, offsets
        inside = ~SPACES[data]
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        cuts = offsets[:-1][offsets[:-1] < offsets[1:]]
        first[cuts] = inside[cuts]
        last = inside.copy()
        last[:-1] &= ~inside[1:]
        last[cuts[1:] - 1] = inside[cuts[1:] - 1]
        self.starts = np.flatnonzero(first)
        self.ends = np.flatnonzero(last) + 1
        self.bounds = np.searchsorted(self.starts, offsets)
        self.lower = lower

    @property
    def hashes(self) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, dtype=np.uint64)
        values = _byte_values(self.lower)[self.data]
        for at in range(0, len(values), _CHUNK):
            part = values[at : at + _CHUNK]
            part *= _powers(_BASE)[: len(part)]
            part *= np.uint64(pow(_BASE, at, 1 << 64))
        sums = np.add.reduceat(values, self.starts)
        return mix(sums * _power_at(_BASE_INVERSE, self.starts))


def text_slices(texts: pa.Array, most_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split a string column into runs of about ``most_bytes``: (index of the first text, bytes, offsets).

    A longer text makes a run of its own.  Null texts count as empty.
    """
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    n = len(texts)
    if not n:
        return
    _, where, content = texts.buffers()
    offsets = np.frombuffer(where, dtype=np.int64, count=n + 1 + texts.offset)[texts.offset :]
    data = np.frombuffer(content, dtype=np.uint8) if content and content.size else np.zeros(0, dtype=np.uint8)
    at = 0
    while at < n:
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most_bytes, side="right")) - 1)
        yield at, data[offsets[at] : offsets[to]], offsets[at : to + 1] - offsets[at]
        at = to


def distinct(numbers: np.ndarray) -> np.ndarray:
    """Sorted distinct numbers."""
    numbers = np.sort(numbers)
    new = np.ones(len(numbers), dtype=bool)
    np.not_equal(numbers[1:], numbers[:-1], out=new[1:])
    return numbers[new]


def sequence_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash of the ``length`` numbers from each position on, by doubling; shorter by ``length - 1``."""
    done, out, power = 0, None, hashes
    size = 1
    while True:
        if length & size:
            out = power if out is None else _join(out, power[done:], size)
            done += size
        size *= 2
        if size > length:
            return out
        power = _join(power, power[size // 2 :], size)


def _join(left: np.ndarray, right: np.ndarray, salt: int) -> np.ndarray:
    n = max(0, min(len(left), len(right)))
    return mix(left[:n] * np.uint64(0xD6E8FEB86659FD93) + right[:n] + np.uint64(salt))
