"""Words and word-sequence hashes of whole Arrow batches, computed in numpy.

A word is a maximal run of bytes other than space, tab, line feed, vertical tab,
form feed and carriage return, which is also how ``bytes.split()`` cuts.  Word
hashes depend on the word alone, so they agree between documents and executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20
_BASE = 0x9E3779B97F4A7C13  # odd, so it has an inverse modulo 2**64
_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_powers = {}


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every input bit over the result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_table(n: int, base: int) -> tuple[np.ndarray, np.ndarray]:
    """base**i and base**-i modulo 2**64 for i < n."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = -(-n // (1 << 18)) << 18  # in steps, so that it seldom grows
        tables = []
        for b in (base, pow(base, -1, 1 << 64)):
            factors = np.full(size, b, np.uint64)
            factors[0] = 1
            tables.append(np.multiply.accumulate(factors))
        _powers[base] = tuple(tables)
    up, down = _powers[base]
    return up[:n], down[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int = _BASE) -> np.ndarray:
    """One hash per span ``values[start:end]``, equal for equal spans wherever they lie."""
    up, down = _power_table(len(values) + 1, base)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(texts: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into (first row, bytes, row offsets) of at most
    ``max_bytes``, or one longer row.  NULL counts as empty."""
    column = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = column.buffers()
    n = len(column)
    if not n:
        return
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(offsets, offsets[first] + max_bytes, "right")) - 1
        last = min(n, max(last, first + 1))
        yield first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first]
        first = last


def words(data: np.ndarray, offsets: np.ndarray, lower: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of a slice, and where each row's words begin and end
    among them (one entry more than rows)."""
    if lower:
        data = _LOWER[data]
    inside = ~_WHITE[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[offsets] = True
    before = np.ones(len(data), bool)
    before[1:] = ~inside[:-1]
    after = np.ones(len(data), bool)
    after[:-1] = ~inside[1:]
    starts = np.flatnonzero(inside & (before | edge[:-1]))
    ends = np.flatnonzero(inside & (after | edge[1:])) + 1
    return span_hashes(_BYTE_VALUES[data], starts, ends), np.searchsorted(starts, offsets)


def sequences(hashes: np.ndarray, bounds: np.ndarray, size: int, base: int = _BASE) -> tuple[np.ndarray, np.ndarray]:
    """Start positions and hashes of all runs of ``size`` words that lie in one row."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    row_end = np.repeat(bounds[1:], np.diff(bounds))
    starts = np.flatnonzero(np.arange(n) + size <= row_end[:n])
    return starts, span_hashes(hashes, starts, starts + size, base)
