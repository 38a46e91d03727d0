"""Cutting passages that already stand earlier in the corpus.

Word sequences are recompressed: runs of one word and then, in two rounds, pairs
of neighbours are replaced by symbols.  A symbol's name is a hash of what it
stands for, so all executors give equal passages equal names without a shared
dictionary, and whether two neighbours pair up depends on them alone.  Equal
windows therefore agree on all symbols but those near their ends.

Only symbols of three or more words are looked up in the corpus.  A window that
holds an unshared one, far enough from its ends, has no equal anywhere and is
settled; what is left is compared window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbook.llm import occurrences
from shiftbook.llm.texts import mixed, sequences, text_slices, words

#: Words at either end of a window on whose symbols equal windows may differ:
#: one for a run that begins outside, one and two for a pair of either round.
_EDGE = 4
_LOOKED_UP = 3
_DEAL_BASE = 0xD1342543DE82EF95


def recompress(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length in words and name of each symbol.  Symbols with a run in
    them get length 0: a window over a run is never settled by its symbols."""
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    starts = np.flatnonzero(new)
    length = np.diff(np.r_[starts, len(hashes)])
    run = length > 1
    names = np.where(run, mixed(hashes[starts] + length.astype(np.uint64)), hashes[starts])
    row = row[starts]
    for side in (np.uint64(1 << 17), np.uint64(1 << 41)):
        left = (names & side) == 0
        pair = np.zeros(len(names), bool)  # with the next one
        pair[:-1] = left[:-1] & ~left[1:] & (row[1:] == row[:-1])
        keep = np.ones(len(names), bool)
        keep[1:] = ~pair[:-1]
        first = np.flatnonzero(pair)
        names[first] = mixed(names[first] * np.uint64(3) + mixed(names[first + 1]))
        run[first] |= run[first + 1]
        names, run, starts, row = names[keep], run[keep], starts[keep], row[keep]
    return starts, np.where(run, 0, np.diff(np.r_[starts, len(hashes)])), names


def _slices(ids: pa.Array, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
    """Rows, ids, word hashes and word bounds of slices; rows without an id have no words."""
    texts = pc.if_else(pc.is_valid(ids), texts, None)
    ids = np.asarray(pc.fill_null(ids, 0)).astype(np.int64)
    for first, data, offsets in text_slices(texts):
        rows = slice(first, first + len(offsets) - 1)
        hashes, bounds = words(data, offsets)
        if len(hashes):
            yield rows, ids[rows], hashes, bounds


def _places(rows: np.ndarray, bounds: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Row id and position in the row of positions in a slice."""
    row = np.searchsorted(bounds, at, "right") - 1
    return rows[row], at - bounds[row]


def _listed(rows: np.ndarray, places: np.ndarray) -> Iterator[pa.RecordBatch]:
    """One record for each row id, with its positions."""
    order = np.argsort(rows, kind="stable")
    ids, first = np.unique(rows[order], return_index=True)
    lists = pa.ListArray.from_arrays(pa.array(np.r_[first, len(rows)], pa.int32()), pa.array(places[order], pa.int32()))
    yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), lists], names=["_id", "_places"])


def repeated_windows(docs: DataFrame, window: int = 20, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """(_id, _places): for each document the first words, counted from 0, of all
    windows of ``window`` words (12 at least) whose word sequence also begins
    earlier: in a document with a smaller id, or before in the same one."""
    if window < 2 * _EDGE + _LOOKED_UP + 1:
        raise ValueError(f"a window needs {2 * _EDGE + _LOOKED_UP + 1} words or more")
    buckets = occurrences.bucket_count(docs, text_col)

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, ids, hashes, bounds in _slices(batch[id_col], batch[text_col]):
                starts, length, names = recompress(hashes, bounds)
                asked = length >= _LOOKED_UP
                rows, places = _places(ids, bounds, starts[asked])
                yield from occurrences.pack(rows, places, names[asked], names[asked] >> np.uint64(20), buckets, True)

    lists = "_id long, _places array<int>"
    shared = occurrences.repeats(docs.select(id_col, text_col).mapInArrow(looked_up, occurrences.PACKED), buckets, True, _listed, lists)

    def unsettled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, ids, hashes, bounds in _slices(batch[id_col], batch[text_col]):
                starts, length, _ = recompress(hashes, bounds)
                lists = batch["_places"][rows.start:rows.stop]
                found = np.repeat(bounds[:-1], np.asarray(lists.value_lengths().fill_null(0))) + np.asarray(lists.flatten())
                alone = length >= _LOOKED_UP
                alone &= ~np.isin(starts, found)
                # An unshared symbol settles the windows that hold it between their edges.
                settles = np.zeros(len(hashes) + 1, np.int64)
                np.add.at(settles, np.maximum((starts + length)[alone] + _EDGE - window, 0), 1)
                np.add.at(settles, np.maximum(starts[alone] - _EDGE + 1, 0), -1)
                runs = np.r_[0, np.cumsum(np.r_[hashes[1:] == hashes[:-1], False])]
                at, keys = sequences(hashes, bounds, window)
                left = (np.cumsum(settles)[at] == 0) | (runs[at + window - 1] > runs[at])
                _, deal = sequences(hashes, bounds, window, _DEAL_BASE)
                rows_left, places = _places(ids, bounds, at[left])
                yield from occurrences.pack(rows_left, places, keys[left], deal[left], buckets, False)

    # All columns go along, so that ``cut_repeats`` can use the same shuffle of the documents.
    return occurrences.repeats(_beside(docs, shared, id_col).mapInArrow(unsettled, occurrences.PACKED), buckets, False, _listed, lists)


def _beside(docs: DataFrame, lists: DataFrame, id_col: str) -> DataFrame:
    return docs.join(lists, F.col(id_col) == F.col("_id"), "left").drop("_id")


def cut_repeats(docs: DataFrame, window: int = 20, text_col: str = "text", id_col: str = "doc_id") -> DataFrame:
    """``docs`` without the words that a repeated window covers (see
    ``repeated_windows``), the others joined by one space, and with the columns
    ``n_words`` and ``n_removed``; columns of these names are replaced.

    Windows are judged on the texts as given.  A NULL or blank text becomes
    empty.  Rows that share an id count as one document and lose the same words;
    rows without an id keep all words."""

    @F.arrow_udf("struct<text string, n_words long, n_removed long>")
    def cut(texts: pa.Array, starts: pa.Array) -> pa.Array:
        kept, counts, removed = [], [], []
        for text, at in zip(texts, starts, strict=True):
            found = (text.as_py() or "").encode().split()
            gone = 0
            if at.is_valid and len(at):
                cover = np.zeros(len(found) + 1, np.int64)
                at = np.asarray(at.values)
                np.add.at(cover, np.minimum(at, len(found)), 1)
                np.add.at(cover, np.minimum(at + window, len(found)), -1)
                keep = np.cumsum(cover[:-1]) == 0
                gone = len(found) - int(keep.sum())
                kept.append(b" ".join([w for w, k in zip(found, keep.tolist(), strict=True) if k]))
            else:
                kept.append(b" ".join(found))
            counts.append(len(found))
            removed.append(gone)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()).cast(pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
            names=["text", "n_words", "n_removed"])

    docs = docs.drop("_id", "_places")
    cut_texts = _beside(docs, repeated_windows(docs, window, text_col, id_col), id_col)
    cut_texts = cut_texts.withColumn("_cut", cut.asNondeterministic()(F.col(text_col), F.col("_places")))
    return (cut_texts.withColumns({text_col: F.col("_cut.text"), "n_words": F.col("_cut.n_words"),
                                   "n_removed": F.col("_cut.n_removed")}).drop("_cut", "_places"))
