"""Which keys of a corpus occur more than once, and where.

Rows hand in (row id, position, 64-bit key) triples, packed by slice: a slice's
keys are dealt to buckets, so equal keys of the whole corpus meet in one bucket.
Within a slice only the first occurrence of a key is sent; the others are known
to be repeats at once.  A key that a third of all rows share therefore costs its
bucket one entry for each slice and not one for each row.  The known repeats meet
no other keys and are dealt by their row id, so copies of one text spread out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm.texts import mixed

PACKED = "bucket int, known boolean, rows binary, places binary, keys binary, again binary"
Triples = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def bucket_count(docs: DataFrame, column: str, chars_per_bucket: int = 4_000_000) -> int:
    """Buckets in proportion to the text, so what meets in one keeps its size."""
    total = docs.agg(F.sum(F.length(column))).first()[0] or 0
    return max(1, -(-total // chars_per_bucket))


def _in_order(rows: np.ndarray, places: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Order by key, then row id and position."""
    step = np.diff(rows)
    if np.all((step > 0) | (step == 0) & (np.diff(places) >= 0)):
        return np.argsort(keys, kind="stable")
    return np.lexsort((places, rows, keys))


def _first_and_later(rows: np.ndarray, places: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of ordered entries: which begin a key, and which lie elsewhere than the
    key's first entry.  A row that is there twice is no repeat of itself."""
    first = np.r_[True, keys[1:] != keys[:-1]][:len(keys)]
    head = np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))
    return first, (rows != rows[head]) | (places != places[head])


def _home(rows: np.ndarray, buckets: int) -> np.ndarray:
    """The bucket where all repeats of a row id are gathered."""
    return (mixed(rows.astype(np.uint64)) % np.uint64(buckets)).astype(np.int32)


def _dealt(entries: np.ndarray, came: np.ndarray, bucket: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Each bucket with its entries as they came, which packs well."""
    order = np.lexsort((came, bucket))
    parts = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1)
    return [(int(bucket[p[0]]), entries[p]) for p in parts if len(p)]


def pack(rows: np.ndarray, places: np.ndarray, keys: np.ndarray, deal: np.ndarray, buckets: int,
         report_first: bool) -> Iterator[pa.RecordBatch]:
    """Packed rows of one slice.  ``deal`` is a second hash that picks the bucket."""
    if not len(keys):
        return
    order = _in_order(rows, places, keys)
    rows, places, keys, deal = rows[order], places[order], keys[order], deal[order]
    first, later = _first_and_later(rows, places, keys)
    again = np.zeros(len(keys), bool)
    again[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))[later]] = True
    bucket = (deal % np.uint64(buckets)).astype(np.int32)
    sent, repeated = np.flatnonzero(first), np.flatnonzero(later)
    parts = [(b, False, p) for b, p in _dealt(sent, order[sent], bucket[sent])]
    parts += [(b, True, p) for b, p in _dealt(repeated, order[repeated], _home(rows[repeated], buckets))]
    yield pa.RecordBatch.from_arrays(
        [pa.array([b for b, _, _ in parts], pa.int32()), pa.array([k for _, k, _ in parts]),
         pa.array([_compact(rows[p]) for _, _, p in parts], pa.binary()),
         pa.array([_small(places[p]) for _, _, p in parts], pa.binary()),
         pa.array([b"" if k else keys[p].tobytes() for _, k, p in parts], pa.binary()),
         pa.array([b"" if k else (again[p] & report_first).tobytes() for _, k, p in parts], pa.binary())],
        names=["bucket", "known", "rows", "places", "keys", "again"])


def _small(places: np.ndarray) -> bytes:
    """Positions in two bytes each where they all fit, else in four."""
    return places.astype(np.uint16 if places.max(initial=0) < 1 << 16 else np.uint32).tobytes()


def _compact(rows: np.ndarray) -> bytes:
    """Row ids as distances from the smallest, in as few bytes each as they need:
    the smallest id, the size of a distance, the distances."""
    low = rows.min(initial=np.iinfo(np.int64).max)
    distances = rows.view(np.uint64) - low.view(np.uint64)
    kind = next(k for k in (np.uint16, np.uint32, np.uint64) if distances.max(initial=0) <= np.iinfo(k).max)
    return low.tobytes() + bytes([kind(0).itemsize]) + distances.astype(kind).tobytes()


def _row_ids(packed: pa.Buffer) -> np.ndarray:
    low, size = np.frombuffer(packed, np.uint64, 1), np.frombuffer(packed, np.uint8, 1, 8)[0]
    return (np.frombuffer(packed, f"u{size}", offset=9) + low).view(np.int64)


def _unpacked(batches: list[pa.RecordBatch]) -> tuple[np.ndarray, np.ndarray]:
    """Row ids and positions of packed rows, one after the other."""
    rows, places = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for batch in batches:
        for r, p in zip(batch["rows"], batch["places"], strict=True):
            rows.append(_row_ids(r.as_buffer()))
            wide = p.as_buffer().size == 4 * len(rows[-1])
            places.append(np.frombuffer(p.as_buffer(), np.uint32 if wide else np.uint16).astype(np.int64))
    return np.concatenate(rows), np.concatenate(places)


def repeats(packed: DataFrame, buckets: int, report_first: bool, answer: Callable, schema: str) -> DataFrame:
    """Hand ``answer(rows, places)`` every occurrence of a key that occurs more
    than once in the corpus, all of a row id together; its record batches have
    ``schema``.  Without ``report_first``, the first occurrence of each key, by
    (row id, position), is left out."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [b for b in batches if b.num_rows]
        known = [b.filter(b["known"]) for b in batches]
        asked = [b.filter(pc.invert(b["known"])) for b in batches]
        rows, places = _unpacked(asked)
        keys, again = (np.concatenate([np.zeros(0, d), *(np.frombuffer(x.as_buffer(), d) for b in asked for x in b[n])])
                       for n, d in (("keys", np.uint64), ("again", np.bool_)))
        order = _in_order(rows, places, keys)
        first, later = _first_and_later(rows[order], places[order], keys[order])
        found = later.copy()
        if report_first:
            found |= again[order]
            found[np.maximum.accumulate(np.where(first, np.arange(len(keys)), 0))[later]] = True
        found = np.sort(order[found])
        known_rows, known_places = _unpacked(known)
        rows, places = np.r_[rows[found], known_rows], np.r_[places[found], known_places]
        home = _home(rows, buckets)
        order = np.argsort(home, kind="stable")
        for part in np.split(order, np.flatnonzero(np.diff(home[order])) + 1):
            if len(part):
                yield pa.RecordBatch.from_arrays([pa.array([home[part[0]]], pa.int32()), pa.array([_compact(rows[part])], pa.binary()),
                                                  pa.array([_small(places[part])], pa.binary())], names=["home", "rows", "places"])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, places = _unpacked(list(batches))
        if len(rows):
            yield from answer(rows, places)

    return (packed.repartitionById(buckets, F.col("bucket")).mapInArrow(settle, "home int, rows binary, places binary")
            .repartitionById(buckets, F.col("home")).mapInArrow(gather, schema))
