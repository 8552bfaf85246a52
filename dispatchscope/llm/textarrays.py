"""Text columns as numpy arrays: bytes, words and hashes of any span.

Tasks receive Arrow batches. Here a string column is one array of UTF-8 bytes
with row bounds, so work on all characters of a batch is a few numpy passes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: White space that separates words: space, tab, line breaks, vertical tab, form feed.
SPACES = b" \t\n\r\x0b\x0c"
#: A block of rows holds about this many bytes of text, which bounds a task's memory.
BLOCK_BYTES = 2 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def blocks(batches: Iterable[pa.RecordBatch], column: str, most: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of at most ``most`` bytes of ``column``,
    or of one row where a single text is longer."""
    for batch in batches:
        _, bounds = utf8(batch.column(column))
        start = 0
        while start < batch.num_rows:
            stop = int(np.searchsorted(bounds, bounds[start] + most, side="right")) - 1
            stop = min(max(stop, start + 1), batch.num_rows)
            yield batch.slice(start, stop - start)
            start = stop


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and the bounds of its rows; null is empty."""
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_binary(column.type) or pa.types.is_large_binary(column.type) else "")
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    if len(column) == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    values = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return values[bounds[0] : bounds[-1]], bounds - bounds[0]


def byte_table(members: bytes) -> np.ndarray:
    """A table of 256 truth values, true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_IS_SPACE = byte_table(SPACES)


def words(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each word, and per row the range of its words.

    A word is a run of bytes other than ``SPACES``; it never crosses rows.
    """
    inside = ~_IS_SPACE[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    filled = bounds[:-1][bounds[1:] > bounds[:-1]]
    first[filled] = inside[filled]
    ends = bounds[1:][bounds[1:] > bounds[:-1]] - 1
    last[ends] = inside[ends]
    starts = np.flatnonzero(first)
    return starts, np.flatnonzero(last) + 1, np.searchsorted(starts, bounds)


def per_row(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``flags`` within each row's bounds."""
    sums = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=sums[1:])
    return sums[bounds[1:]] - sums[bounds[:-1]]


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits, one to one."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def byte_values() -> np.ndarray:
    """A fixed random 64-bit value for each byte."""
    return mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_MULTIPLIER))


_powers: list[np.ndarray] = []


def _powers_to(n: int) -> list[np.ndarray]:
    """Powers of the multiplier and of its inverse, at least ``n`` of each."""
    if not _powers or len(_powers[0]) < n:
        size = 1 << max(16, int(n).bit_length())
        _powers[:] = []
        for base in (_MULTIPLIER, _INVERSE):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers.append(np.multiply.accumulate(steps))
    return _powers


class SpanHashes:
    """64-bit hashes of any spans of a sequence, each in constant time.

    Equal spans have equal hashes wherever they lie, also in other sequences.
    """

    def __init__(self, values: np.ndarray) -> None:
        up, self._down = _powers_to(len(values) + 1)
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * up[: len(values)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        spans = (self._sums[ends] - self._sums[starts]) * self._down[starts]
        return mixed(spans + (ends - starts).astype(np.uint64))


def run_starts(keys: np.ndarray) -> np.ndarray:
    """Where each run of equal neighbours of a sorted array begins."""
    if not len(keys):
        return np.zeros(0, np.int64)
    return np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
