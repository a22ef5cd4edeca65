"""Words of many texts at once, as NumPy arrays, for code that runs inside Spark tasks.

An Arrow column of strings is taken in blocks of a few megabytes.  A block holds the
UTF-8 bytes of its texts end to end; words are (start, end, text number) arrays over
those bytes, so no Python object is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 2 << 20

_STEP = 0x9E3779B97F4A7C15
_BACK = pow(_STEP, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# Byte classes.  Bytes from 0x80 on belong to characters beyond ASCII and count as parts of words.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(48, 58), *range(97, 123), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Texts(NamedTuple):
    """Some texts end to end: text i is data[offsets[i]:offsets[i + 1]]."""
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    text: np.ndarray


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Texts]:
    """The column's texts in blocks of about block_bytes; a longer text is a block of its own.  Null is the empty text."""
    pa.default_memory_pool().release_unused()
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column, "")
    wide = pa.types.is_large_string(column.type)
    offsets = np.frombuffer(column.buffers()[1], np.int64 if wide else np.int32)[column.offset:column.offset + len(column) + 1].astype(np.int64)
    if not len(column):
        return
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + block_bytes, "right")) - 1)
        to = min(to, len(column))
        yield Texts(data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


def words(texts: Texts, kind: np.ndarray) -> Words:
    """Longest runs of bytes of a class, none across two texts."""
    data, offsets = texts
    inside = kind[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    edges = offsets[:-1][offsets[:-1] < offsets[1:]]
    opens[edges] = inside[edges]
    closes[edges[1:] - 1] = inside[edges[1:] - 1]
    start = np.flatnonzero(opens)
    return Words(start, np.flatnonzero(closes) + 1, np.searchsorted(offsets, start, "right") - 1)


def _power(base: int, n: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < n:
        held = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        held[0] = 1
        _powers[base] = held = np.multiply.accumulate(held)
    return held[:n]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, one to one."""
    x = x ^ (x >> np.uint64(33))
    x *= np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def span_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of values[start:end] for many spans, from one running sum of a polynomial.

    Equal sequences have equal hashes wherever they stand; different ones agree with a
    probability of about 2**-64.
    """
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(_STEP, len(values)), out=total[1:])
    return mixed((total[end] - total[start]) * _power(_BACK, len(values) + 1)[start])


def byte_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    return span_hashes(_BYTE_VALUES[data], start, end)


def word_hashes(data: np.ndarray, found: Words) -> np.ndarray:
    return byte_hashes(data, found.start, found.end)


def window_hashes(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """First word and hash of every window of that many words within one text."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    start = np.flatnonzero(text[:n] == text[size - 1:])
    return start, span_hashes(hashes, start, start + size)


def covered(start: np.ndarray, size, n: int) -> np.ndarray:
    """Which of n words lie in a window that begins at one of the starts."""
    change = np.zeros(n + 1, np.int64)
    np.add.at(change, start, 1)
    np.add.at(change, start + size, -1)
    return np.cumsum(change[:-1]) > 0


def per_text(text: np.ndarray, n: int, weights: np.ndarray | None = None) -> np.ndarray:
    """Sum of weights, or number of words, by text."""
    return np.bincount(text, weights, n) if weights is not None else np.bincount(text, minlength=n)
