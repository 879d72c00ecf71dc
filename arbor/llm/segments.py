"""Word, line and shingle hashes of whole Arrow string columns with numpy.

A string column is one run of UTF-8 bytes plus row offsets.  Working on those
bytes directly gives every word of a batch its hash in a handful of array
operations, with no Python object per word.  A word's hash is a polynomial over
its bytes modulo 2**64, read off running sums, so equal words get equal hashes
wherever they stand, on every executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once: bounds the temporary arrays whatever the batch holds.
STEP_BYTES = 1 << 18

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

ASCII_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Segments(NamedTuple):
    """Words (or lines) of a run of rows: byte range, row and hash of each."""
    start: np.ndarray
    end: np.ndarray
    row: np.ndarray
    hash: np.ndarray


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def steps(column: pa.Array, limit: int = STEP_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes, offsets); a null counts as an empty text, and a
    row is never cut.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    _, ends, raw = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    raw = np.frombuffer(raw, np.uint8) if raw is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, "right")) - 1
        last = min(max(last, first + 1), first + 4096, len(column))
        yield first, raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n + 1, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE, 2 * STEP_BYTES), _powers(_INVERSE, 2 * STEP_BYTES)


def running_hash(data: np.ndarray) -> np.ndarray:
    up = _UP if len(data) < len(_UP) else _powers(_BASE, len(data))
    out = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[data] * up[:len(data)], out=out[1:])
    return out


def range_hash(running: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of each byte range [start, end), equal for equal bytes."""
    down = _DOWN if len(running) <= len(_DOWN) else _powers(_INVERSE, len(running))
    return mix((running[end] - running[start]) * down[start])


def segments(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Segments:
    """Maximal runs of bytes that are not separators, never across rows."""
    inside = ~separator[data]
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    full = np.flatnonzero(np.diff(offsets))
    heads, tails = offsets[full], offsets[full + 1] - 1
    starts[heads], ends[tails] = inside[heads], inside[tails]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    row = np.searchsorted(offsets, start, "right") - 1
    return Segments(start, end, row, range_hash(running_hash(data), start, end))


def windows(values: np.ndarray, size: int) -> np.ndarray:
    """Order-sensitive hash of every ``size`` consecutive values."""
    n = max(len(values) - size + 1, 0)
    out = np.zeros(n, np.uint64)
    for j in range(size):
        out = out * np.uint64(_BASE) + values[j:j + n]
    return mix(out + np.uint64(size))


def shingles(words: Segments, rows: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each row, sorted, with row offsets.

    A row with fewer than ``size`` words has its whole sequence as its only
    shingle; a row without words has none.
    """
    count = np.bincount(words.row, minlength=rows)
    first = np.concatenate([[0], np.cumsum(count)])
    every = windows(words.hash, size)
    by_length = {n: windows(words.hash, n) for n in range(1, size) if (count == n).any()}
    parts = [np.zeros(0, np.uint64)] * rows
    for r in np.flatnonzero(count):
        n = count[r]
        parts[r] = (np.unique(every[first[r]:first[r + 1] - size + 1]) if n >= size
                    else by_length[n][first[r]:first[r] + 1])
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int64)
    return np.concatenate([*parts, np.zeros(0, np.uint64)]), offsets
