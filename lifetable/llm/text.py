"""Word and byte hashing over Arrow text batches, vectorised with NumPy.

Operators that scan whole texts inside tasks share these helpers. A text column is read as one
byte buffer with row offsets, in blocks of bounded size, so memory does not depend on the number
of rows and no Python string is made per word. Hashes of spans come from prefix sums: a span's
hash depends on its bytes only, not on where it stands.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20  # text handled at a time; a longer text is a block of its own

_BASE = 0x9E3779B97F4A7C15 | 1
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the splitmix64 finaliser), so that any of their bits can be used."""
    x = x.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


BYTE_CODES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * np.uint64(_BASE))
LOWER = np.arange(256)
LOWER[65:91] += 32  # A-Z to a-z, every other byte as it is
LOWER_CODES = BYTE_CODES[LOWER]

# Letters and digits of ASCII and every byte of a character beyond it.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[65:91] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


class _Powers:
    """Powers of the hash base and of its inverse, as many as the longest block needed so far."""

    up = np.ones(1, dtype=np.uint64)
    down = np.ones(1, dtype=np.uint64)

    @classmethod
    def get(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = max(n, BLOCK_BYTES + 1)
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                powers = np.full(size, base, dtype=np.uint64)
                powers[0] = 1
                setattr(cls, name, np.cumprod(powers, dtype=np.uint64))
        return cls.up, cls.down


class SpanHasher:
    """Hashes of any spans of one sequence of 64-bit codes, each in constant time."""

    def __init__(self, codes: np.ndarray):
        up, self._down = _Powers.get(len(codes) + 1)
        self._prefix = np.zeros(len(codes) + 1, dtype=np.uint64)
        np.cumsum(codes * up[: len(codes)], out=self._prefix[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._prefix[end] - self._prefix[start]) * self._down[start])

    def windows(self, size: int) -> np.ndarray:
        """Hash of each run of ``size`` codes, by its start."""
        n = len(self._prefix) - size
        if n <= 0:
            return np.zeros(0, dtype=np.uint64)
        return mix((self._prefix[size:] - self._prefix[:n]) * self._down[:n])


def column_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and each row's offsets in them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if len(column) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    rows = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    return np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, dtype=np.uint8), rows


def blocks(column: pa.Array, size: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets from 0) for runs of rows that hold about ``size`` bytes."""
    data, offsets = column_bytes(column)
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = int(np.searchsorted(offsets, offsets[first] + size, side="right")) - 1
        last = min(max(last, first + 1), rows)
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, table: np.ndarray = ALPHANUMERIC) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of bytes in ``table``: starts, ends, and the first word of each row (with an end mark)."""
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[:-1] = table[data]
    breaks = np.zeros(len(data) + 1, dtype=bool)  # a row ends a word even without a separator
    breaks[offsets] = True
    before = np.zeros(len(data) + 1, dtype=bool)
    before[1:] = inside[:-1]
    starts = np.flatnonzero(inside & (breaks | ~before))
    ends = np.flatnonzero(before & (breaks | ~inside))
    return starts, ends, np.searchsorted(starts, offsets)
