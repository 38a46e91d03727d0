"""Packing tokenized documents into sequences of a fixed capacity.

Documents are cut into pieces of at most ``capacity`` tokens.  How pieces of one
length are placed does not depend on which documents they come from, so the plan
is made on the number of pieces of each length, of which there are at most
``capacity``, however large the corpus:

1. Of pieces above a third of the capacity no sequence holds more than two.  The
   longest is matched with the longest other one that still fits, and so on.
2. Shorter pieces, the longest first, go where they leave the smallest gap.

The plan says how many sequences get which lengths; every piece then finds its
place by its number among the pieces of its length.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shiftbook.session import ensure_checkpoint_dir

_PARTS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
_BEYOND_LATIN = regex.compile(r"[^\x00-\xff]")
#: Byte-level BPE writes each byte as one character: itself where that is
#: printable, else the next one from U+0100 on.
_PRINTED = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
_BYTE_CHARACTERS = {b: chr(b) for b in _PRINTED} | {b: chr(256 + i) for i, b in enumerate(sorted({*range(256)} - {*_PRINTED}))}
_CACHED_WORDS = 500_000


class _WordIds(dict):
    """Token ids, as little-endian 32-bit numbers, of words between blanks.

    The tokenizer drops white space and never joins tokens across it, so the ids
    of a text are those of its words in a row.  A printable Latin word is put
    together from its parts, which are words too and go straight to the BPE model;
    other words go through the whole tokenizer."""

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def with_special(self, text: str) -> bytes:
        """Ids of a whole text in which special tokens count as such."""
        self.tokenizer.encode_special_tokens = False
        try:
            return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()
        finally:
            self.tokenizer.encode_special_tokens = True

    def __missing__(self, word: str) -> bytes:
        if not word.isprintable() or _BEYOND_LATIN.search(word):
            found = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        elif (parts := _PARTS.findall(word.lower())) == [word]:
            text = word if word.isascii() else "".join([_BYTE_CHARACTERS[b] for b in word.encode()])
            found = array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()
        else:
            found = b"".join([self[p] for p in parts])
        if len(word) <= 40:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = found
        return found


@lru_cache(maxsize=1)
def _word_ids(path: str) -> _WordIds:
    return _WordIds(path)


def token_ids(text: str | None, tokenizer_file: str, spell_special: bool = False) -> bytes:
    """Token ids of a text as little-endian 32-bit numbers.  None are added to the
    text's own.  The name of a special token in the text is that token, as the tokenizer
    has it, or with ``spell_special`` text like any other."""
    text = text or ""
    if not spell_special and any(name in text for name in _word_ids(tokenizer_file).special):
        return _word_ids(tokenizer_file).with_special(text)
    text = text.replace("\n", " ")
    if not _BEYOND_LATIN.search(text):
        text = text.lower()  # as the tokenizer does, so that more words are alike
    return b"".join(map(_word_ids(tokenizer_file).__getitem__, text.split(" ")))


def token_pieces(docs: DataFrame, tokenizer_file: str | None = None, capacity: int = 4096, end_id: int = 1,
                 text_col: str = "text", id_col: str = "doc_id", spell_special: bool = False) -> DataFrame:
    """(id_col, piece, start, length, ids): each document's token ids with
    ``end_id`` behind them, cut into pieces of ``capacity`` tokens.

    ``ids`` are little-endian 32-bit numbers.  ``tokenizer_file`` is a word-level
    BPE file that drops white space, by default ``word_bpe_49k.json`` in the
    folder that TOKENIZER_DIR names.  A NULL or empty text is the end id alone.
    ``spell_special`` keeps texts from holding special tokens, see ``token_ids``."""
    path = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    end, step = np.array([end_id], "<u4").tobytes(), 4 * capacity

    @F.arrow_udf("array<binary>")
    def cut(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        try:
            for column in columns:
                cuts = []
                for text in column:
                    ids = token_ids(text.as_py(), path, spell_special) + end
                    cuts.append([ids[i:i + step] for i in range(0, len(ids), step)])
                yield pa.array(cuts, pa.list_(pa.binary()))
        finally:
            _word_ids.cache_clear()  # workers live on, and later stages need the memory

    return (docs.select(id_col, F.posexplode(cut.asNondeterministic()(text_col)).alias("piece", "ids"))
            .select(id_col, "piece", (F.col("piece").cast("long") * capacity).alias("start"),
                    (F.octet_length("ids") / 4).cast("long").alias("length"), "ids"))


def plan_sequences(counts: np.ndarray) -> list[tuple[int, list[tuple[int, int]]]]:
    """How to pack ``counts[length]`` pieces of each length: (number of sequences,
    [(length, pieces of it in each of them), ...]) for each kind of sequence.  The
    capacity is the largest length ``counts`` has a place for."""
    capacity, left = len(counts) - 1, [int(c) for c in counts]
    small = capacity // 3
    kinds: list[list] = [[] for _ in range(capacity + 1)]  # by the gap that is left
    for length in range(capacity, small, -1):
        other = min(length, capacity - length)
        while left[length]:
            while other > small and not left[other]:
                other -= 1
            if other <= small:
                kinds[capacity - length].append((left[length], [(length, 1)]))
                left[length] = 0
            elif other == length:
                if left[length] > 1:
                    kinds[capacity - 2 * length].append((left[length] // 2, [(length, 2)]))
                left[length] %= 2
                other -= 1
            else:
                n = min(left[length], left[other])
                kinds[capacity - length - other].append((n, [(length, 1), (other, 1)]))
                left[length] -= n
                left[other] -= n
    for length in range(small, 0, -1):
        gap = length
        while left[length]:
            while gap < capacity and not kinds[gap]:
                gap += 1
            fit = gap // length
            if kinds[gap]:
                n, held = kinds[gap].pop()
            else:
                n, held = -(-left[length] // fit), []
            full = min(n, left[length] // fit)
            if full:
                kinds[gap - fit * length].append((full, [*held, (length, fit)]))
                left[length] -= full * fit
            if full < n and left[length]:
                kinds[gap - left[length] * length].append((1, [*held, (length, left[length])]))
                full, left[length] = full + 1, 0
            if full < n and held:
                kinds[gap].append((n - full, held))
    return [kind for same_gap in kinds for kind in same_gap]


def pack_sequences(pieces: DataFrame, capacity: int = 4096, length_col: str = "length") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each one goes so that
    few sequences of at most ``capacity`` are filled without gaps.  Columns of
    these names are replaced.  Lengths must be from 1 to ``capacity``."""
    ensure_checkpoint_dir(pieces.sparkSession)
    # The pieces are read three times and must be the same each time.
    pieces = pieces.withColumns({"_n": F.col(length_col).cast("int"), "_key": F.monotonically_increasing_id()}).checkpoint()
    counts = np.zeros(capacity + 1, np.int64)
    for r in pieces.groupBy("_n").count().collect():
        if r["_n"] is None or not 1 <= r["_n"] <= capacity:
            raise ValueError(f"a piece has {r['_n']} tokens; 1 to {capacity} fit")
        counts[r["_n"]] = r["count"]
    spans: dict[int, list[tuple[int, int, int, int]]] = {}
    used, sequence = np.zeros(capacity + 1, np.int64), 0
    for n, held in plan_sequences(counts):
        offset = 0
        for length, each in held:
            spans.setdefault(length, []).append((int(used[length]), each, sequence, offset))
            used[length] += n * each
            offset += length * each
        sequence += n
    plan = {length: np.array(rows).T for length, rows in spans.items()}

    # A length that very many pieces have is numbered in shares.
    shares = max(64, int(counts.sum() // 50_000))
    pieces = pieces.withColumn("_share", F.pmod(F.xxhash64("_key"), F.lit(shares)))
    before = Window.partitionBy("_n").orderBy("_share").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (pieces.groupBy("_n", "_share").count()
               .select("_n", "_share", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")))
    number = F.row_number().over(Window.partitionBy("_n", "_share").orderBy("_key")) - 1
    numbered = pieces.withColumn("_number", number).join(offsets, ["_n", "_share"])

    @F.arrow_udf("struct<sequence_id long, offset long>")
    def place(lengths: pa.Array, numbers: pa.Array) -> pa.Array:
        lengths, numbers = np.asarray(lengths), np.asarray(numbers)
        sequences, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
        for length in np.unique(lengths):
            at = np.flatnonzero(lengths == length)
            first, each, sequence, offset = plan[int(length)]
            k = np.searchsorted(first, numbers[at], "right") - 1
            past = numbers[at] - first[k]
            sequences[at] = sequence[k] + past // each[k]
            offsets[at] = offset[k] + past % each[k] * length
        return pa.StructArray.from_arrays([pa.array(sequences), pa.array(offsets)], names=["sequence_id", "offset"])

    return (numbered.withColumn("_place", place.asNondeterministic()("_n", F.col("_before") + F.col("_number")))
            .withColumns({"sequence_id": F.col("_place.sequence_id"), "offset": F.col("_place.offset")})
            .drop("_n", "_key", "_share", "_before", "_number", "_place"))
