"""Document fingerprints from prefix polynomial hashes.

One pass over a text gives the hash of each of its prefixes modulo a prime.  From
that array the hash of any span follows in constant time, which tells whether two
spans are equal and, by binary search, how far two texts agree.

A fingerprint keeps the length and hash of a text, and the hashes of the prefixes
and suffixes at lengths that grow by a constant factor.  Two fingerprints thus
tell how much of the texts agrees from the start and from the end.

For what agrees between edits, the text is also cut into spans where the hash of
the last few characters says so.  The same passage is cut alike in every text, so
an edit changes only the spans around it.  A fingerprint keeps the spans with the
smallest hashes, a sample that two texts choose alike.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.texts import mixed

_PRIME = (1 << 31) - 1
_BASES = (1_103_515_245, 1_566_083_941)
#: Lengths of prefixes and suffixes: from 8 on they grow by the cube root of two.
_LENGTHS = np.r_[1, 2, 4, np.round(2.0 ** (np.arange(9, 3 * 40) / 3)).astype(np.int64)]

#: Characters that decide on a border, and characters in a span on average.
_BORDER, _SPAN = 8, 32
#: Spans kept in a fingerprint.
_KEPT_SPANS = 64


@cache
def _tables(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo the prime."""
    tables = []
    for b in (base, pow(base, -1, _PRIME)):
        table = np.ones(size, np.uint64)
        filled = 1
        while filled < size:  # doubled each time
            more = min(filled, size - filled)
            table[filled:filled + more] = table[:more] * np.uint64(pow(b, filled, _PRIME)) % np.uint64(_PRIME)
            filled += more
        tables.append(table)
    return tables[0], tables[1]


class PrefixHashes:
    """Hashes of all prefixes of a text, for one base."""

    def __init__(self, text: str, base: int = _BASES[0]) -> None:
        codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64) + np.uint64(1)
        self.size = len(codes)
        self.powers, self.inverse = _tables(base, 1 << max(16, int(self.size).bit_length()))
        product = codes * self.powers[:self.size]
        product = (product & np.uint64(_PRIME)) + (product >> np.uint64(31))
        self.sums = np.zeros(self.size + 1, np.uint64)
        np.cumsum(product, out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One hash for each span, equal for equal spans wherever they lie."""
        return (self.sums[ends] - self.sums[starts]) % np.uint64(_PRIME) * self.inverse[starts] % np.uint64(_PRIME)

    def common_extension(self, at: int, other: PrefixHashes, other_at: int) -> int:
        """How many characters agree from these positions on."""
        low, high = 0, min(self.size - at, other.size - other_at)
        while low < high:
            middle = (low + high + 1) // 2
            if self.spans(at, at + middle) == other.spans(other_at, other_at + middle):
                low = middle
            else:
                high = middle - 1
        return low


def _kept_spans(hashes: PrefixHashes) -> np.ndarray:
    """The smallest hashes of the text's spans, in order.  A span includes the
    characters that decided on its beginning, so none is too short to tell texts apart."""
    ends = np.arange(_BORDER, hashes.size + 1)
    borders = ends[mixed(hashes.spans(ends - _BORDER, ends)) % np.uint64(_SPAN) == 0]
    borders = np.unique(np.r_[0, borders, hashes.size])
    spans = hashes.spans(np.maximum(borders[:-1] - _BORDER, 0), borders[1:])
    return np.unique(mixed(spans) >> np.uint64(32))[:_KEPT_SPANS]


def fingerprint(text: str | None) -> str:
    """Length, hash, prefix and suffix hashes and kept spans of a text, in hexadecimal."""
    one = PrefixHashes(text or "")
    n = one.size
    whole = int(one.spans(0, n)) << 31 | int(PrefixHashes(text or "", _BASES[1]).spans(0, n))
    lengths = _LENGTHS[_LENGTHS <= n]
    ends = np.r_[one.spans(np.zeros_like(lengths), lengths), one.spans(n - lengths, np.full_like(lengths, n))]
    return f"{n:x}:{whole:016x}:{ends.astype('>u4').tobytes().hex()}:{_kept_spans(one).astype('>u4').tobytes().hex()}"


def _shared_spans(one: np.ndarray, other: np.ndarray) -> float:
    """The share of spans in common, of the text that has more of them.  Only hashes
    up to where both samples are complete are compared."""
    limit = min((int(s[-1]) for s in (one, other) if len(s) == _KEPT_SPANS), default=1 << 32)
    one, other = one[one <= limit], other[other <= limit]
    return len(np.intersect1d(one, other, assume_unique=True)) / max(len(one), len(other), 1)


def likeness(one: str, other: str) -> float:
    """The share of the longer text that the other has too, as far as two
    fingerprints tell; 1 for equal texts.  It is the larger of what agrees from both
    ends and of the share of common spans, wherever they lie."""
    if one == other:
        return 1.0
    (n, _, a, spans), (m, _, b, other_spans) = one.split(":"), other.split(":")
    common = _shared_spans(*(np.frombuffer(bytes.fromhex(x), ">u4") for x in (spans, other_spans)))
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4").reshape(2, -1) for x in (a, b))
    shared = min(a.shape[1], b.shape[1])
    agree = 0
    for side in range(2):
        low, high = 0, shared
        while low < high:  # prefixes agree up to some length
            middle = (low + high + 1) // 2
            if a[side, middle - 1] == b[side, middle - 1]:
                low = middle
            else:
                high = middle - 1
        agree += int(_LENGTHS[low - 1]) if low else 0
    return max(common, min(agree, int(n, 16), int(m, 16)) / max(int(n, 16), int(m, 16), 1))


def fingerprint_texts(docs: DataFrame, columns: dict[str, str]) -> DataFrame:
    """``docs`` with a fingerprint in each key of ``columns`` of the text column it
    maps to.  Equal texts have equal fingerprints; NULL counts as empty."""

    @F.arrow_udf("string")
    def fingerprints(column: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t) for t in column.to_pylist()], pa.string())

    return docs.withColumns({new: fingerprints.asNondeterministic()(old) for new, old in columns.items()})


def fingerprint_likeness(one: str | Column, other: str | Column) -> Column:
    """``likeness`` of two fingerprint columns; NULL if either is NULL."""

    @F.arrow_udf("double")
    def compare(left: pa.Array, right: pa.Array) -> pa.Array:
        return pa.array([None if a is None or b is None else likeness(a, b)
                         for a, b in zip(left.to_pylist(), right.to_pylist(), strict=True)], pa.float64())

    return compare(one, other)
