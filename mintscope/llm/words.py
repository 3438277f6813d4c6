"""Words of many texts at once, as numbers."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))

#: Bytes of any text but ASCII white space, as they are.
PLAIN = np.arange(256, dtype=np.uint8), ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
#: Letters and digits, A-Z as lower case; bytes beyond ASCII count as letters.
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[65:91] += 32
LETTERS = _FOLDED, np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of unsigned 64-bit integers over all others."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(32))


_BYTE_CODES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = np.full(size, _BASE), np.full(size, _INVERSE)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash's base and of its inverse, ``size`` or more of each."""
    return _powers(1 << max(22, int(size).bit_length()))


def text_blocks(column: pa.Array, most: int = 2_000_000) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, UTF-8 bytes and row offsets of consecutive rows: some ``most`` bytes, or one longer text."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)
    k = 0
    while k < len(column):
        end = max(k + 1, int(np.searchsorted(offsets, offsets[k] + most, side="right")) - 1)
        yield k, data[offsets[k] : offsets[end]], offsets[k : end + 1] - offsets[k]
        k = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and how many words lie before each row."""
    word = np.zeros(len(data) + 1, bool)
    word[:-1] = inside[data]
    begins, ends = word[:-1].copy(), word[:-1].copy()
    begins[1:] &= ~word[:-2]
    ends &= ~word[1:]
    cut = offsets[(offsets > 0) & (offsets < len(data))]  # a word ends with its row
    begins[cut] = word[cut]
    ends[cut - 1] = word[cut - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word."""
    up, down = powers(len(data) + 1)
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold][data] * up[: len(data)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))
