"""SentencePiece encoding and decoding.

An Aho-Corasick automaton over all pieces runs once over the text.  At each
position it reports the pieces that end there, the longest first and the others by
its output links, and each may extend a segmentation that ends where it begins.
The segmentation of the whole text is read backwards from the end.

In a unigram model the segmentation with the largest sum of scores is kept.  In a
byte-pair model the scores give the order of merges.  There, just one of the pieces
that end at a position is what merging the text up to there leaves last: the one
that merges leave beside the last piece before it.
"""

from __future__ import annotations

import heapq
import os
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

_SPACE = "▁"
_CACHED_WORDS = 200_000
_CACHED_PAIRS = 300_000


class _Pieces(dict):
    """Ids of words with the blanks before them.  No piece has a blank behind
    another character, so the best segmentation of a text is that of its words."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        with open(path, "rb") as file:
            proto = sentencepiece_model_pb2.ModelProto.FromString(file.read())
        rules = proto.normalizer_spec
        if not rules.add_dummy_prefix or not rules.escape_whitespaces or proto.trainer_spec.treat_whitespace_as_suffix:
            raise ValueError(f"{path} does not put a blank before each word")
        self.normalize = model.normalize if rules.precompiled_charsmap or rules.remove_extra_whitespaces else None
        self.automaton, self.text = ahocorasick.Automaton(), []
        self.byte_ids, lowest = {}, 0.0
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            self.text.append(piece)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:5], 16)] = i
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                if _SPACE in piece.lstrip(_SPACE):
                    raise ValueError(f"the piece {piece!r} has a blank inside")
                self.automaton.add_word(piece, (len(piece), model.get_score(i), i))
                lowest = min(lowest, model.get_score(i))
        self.automaton.make_automaton()
        self.unknown, self.unknown_score = model.unk_id(), lowest - 10.0

    def segment(self, text: str) -> list[int]:
        n = len(text)
        best = [0.0] + [-1e300] * n
        back: list[tuple[int, int | None]] = [(0, None)] * (n + 1)
        done = 0
        for last, (length, score, piece) in self.automaton.iter(text):
            end = last + 1
            for at in range(done + 1, end):  # no piece ended there
                self._relax_unknown(best, back, at)
            done = max(done, end - 1)
            if best[end] == -1e300:
                self._relax_unknown(best, back, end)
            if best[end - length] + score > best[end]:
                best[end], back[end] = best[end - length] + score, (end - length, piece)
            done = end
        for at in range(done + 1, n + 1):
            self._relax_unknown(best, back, at)
        ids, at = [], n
        while at:
            start, piece = back[at]
            if piece is not None:
                ids.append(piece)
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in reversed(text[start:at].encode())]
            else:
                ids.append(self.unknown)
            at = start
        return ids[::-1]

    def _relax_unknown(self, best: list[float], back: list[tuple[int, int | None]], end: int) -> None:
        if best[end - 1] + self.unknown_score > best[end]:
            best[end], back[end] = best[end - 1] + self.unknown_score, (end - 1, None)

    def __missing__(self, word: str) -> bytes:
        found = np.array(self.segment(word), np.int32).tobytes()
        if len(word) <= 40:
            if len(self) >= _CACHED_WORDS:
                self.clear()
            self[word] = found
        return found

    def encode(self, text: str) -> bytes:
        if self.normalize:
            text = self.normalize(text)[1:]  # without the blank before the first word
        if not text:
            return b""
        words = text.replace(_SPACE, " ").split(" ")
        if "" not in words:
            return b"".join([self[_SPACE + w] for w in words])
        parts, blanks = [], _SPACE  # of several blanks in a row, all stand before the next word
        for word in words:
            if word:
                parts.append(self[blanks + word])
                blanks = ""
            blanks += _SPACE
        return b"".join(parts) + (self[blanks[1:]] if len(blanks) > 1 else b"")


class _MergedPieces(_Pieces):
    """The same for a byte-pair model, which merges neighbours into the piece with
    the highest score, the leftmost of equal ones, until none is left to merge.

    ``rank`` is the place of a piece in the order of merges and ``halves`` what it
    is merged from.  Pieces that have no place of their own, such as runs of blanks
    that share one score, are ``unordered``; words with one are merged step by step."""

    def __init__(self, path: str) -> None:
        super().__init__(path)
        scores = {piece: score for piece, (_, score, _) in self.automaton.items()}
        self.ids = {piece: i for piece, (_, _, i) in self.automaton.items()}
        self.score = {piece: score for piece, score in scores.items() if len(piece) > 1}
        shared = Counter(self.score.values())
        self.rank, self.halves, self.unordered = {}, {}, set()
        self.automaton = ahocorasick.Automaton()
        for piece in sorted(self.score, key=self.score.get, reverse=True):
            self.automaton.add_word(piece, piece)
            halves = next(((piece[:k], piece[k:]) for k in range(1, len(piece)) if self._is_merged(piece[:k]) and
                           self._is_merged(piece[k:]) and self._stay_apart(piece[:k], piece[k:])), None)
            if halves is None or shared[self.score[piece]] > 1:
                self.unordered.add(piece)
            else:
                self.rank[piece], self.halves[piece] = len(self.rank), halves
        self.automaton.make_automaton()
        self.apart = lru_cache(_CACHED_PAIRS)(self._stay_apart)

    def _is_merged(self, part: str) -> bool:
        return len(part) == 1 or part in self.rank

    def _stay_apart(self, left: str, right: str) -> bool:
        """Whether merges leave these two side by side.  Their own merges are undone,
        the latest first; the parts that then touch must not merge before it."""
        rank, limit = self.rank, len(self.rank)
        while True:
            if rank.get(left + right, limit) < limit:
                return False
            a, b = rank.get(left, -1), rank.get(right, -1)
            if a > b:
                limit, left = a, self.halves[left][1]
            elif b >= 0:  # of equal merges the left one comes first
                limit, right = b + 1, self.halves[right][0]
            else:
                return True

    def segment(self, text: str) -> list[int]:
        if not self.automaton:
            return self._ids(list(text))
        ends_with = ["", *text]  # the last piece of the text up to each position
        done, apart, unordered = 0, self.apart, self.unordered
        for last, piece in self.automaton.iter(text):
            if piece in unordered:
                return self._ids(self._merge(text))
            if last != done:
                start = last + 1 - len(piece)
                if not start or apart(ends_with[start], piece):
                    ends_with[last + 1] = piece
                    done = last
        parts, at = [], len(text)
        while at:
            parts.append(ends_with[at])
            at -= len(ends_with[at])
        return self._ids(parts[::-1])

    def _merge(self, text: str) -> list[str]:
        parts, n = list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[tuple[float, int, str]] = []

        def offer(left: int) -> None:
            if left >= 0 and after[left] < n:
                both = parts[left] + parts[after[left]]
                if both in self.score:
                    heapq.heappush(waiting, (-self.score[both], left, both))

        for left in range(n):
            offer(left)
        while waiting:
            _, left, both = heapq.heappop(waiting)
            right = after[left]
            if not parts[left] or right == n or parts[left] + parts[right] != both:
                continue  # one of the two has merged otherwise
            parts[left], parts[right] = both, ""
            after[left] = after[right]
            if after[left] < n:
                before[after[left]] = left
            offer(before[left])
            offer(left)
        return [p for p in parts if p]

    def _ids(self, parts: list[str]) -> list[int]:
        ids = [self.ids.get(part) for part in parts]
        if None not in ids:
            return ids
        ids = []
        for part in parts:
            if part in self.ids:
                ids.append(self.ids[part])
            elif self.byte_ids:
                ids += [self.byte_ids[b] for b in part.encode()]
            else:
                ids.append(self.unknown)
        return ids


@lru_cache(maxsize=1)
def _pieces(path: str) -> _Pieces:
    with open(path, "rb") as file:
        trained = sentencepiece_model_pb2.ModelProto.FromString(file.read()).trainer_spec
    return _MergedPieces(path) if trained.model_type == trained.BPE else _Pieces(path)


@lru_cache(maxsize=1)
def _spelled(path: str) -> list[bytes]:
    """The bytes that each id stands for."""
    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    return [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace(_SPACE, " ").encode() for i, p in enumerate(pieces)]


def _model(path: str | None) -> str:
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _encoded(texts: Iterable[str | None], path: str) -> pa.ListArray:
    found = [None if t is None else _pieces(path).encode(t) for t in texts]
    bounds = np.r_[0, np.cumsum([len(f or b"") // 4 for f in found])].astype(np.int32)
    ids = np.frombuffer(b"".join(f or b"" for f in found), np.int32)
    return pa.ListArray.from_arrays(pa.array(bounds), pa.array(ids), mask=pa.array([f is None for f in found]))


def _decoded(column: pa.ListArray, path: str) -> pa.Array:
    spelled, texts = _spelled(path), []
    for ids in column:  # one row at a time, as a list of all ids is many times larger than the column
        text = b"".join([spelled[i] for i in ids.values.to_numpy(zero_copy_only=False).tolist()]) if ids.is_valid else None
        texts.append(None if text is None else text.decode(errors="replace")[1:])
    return pa.array(texts, pa.string())


def encode_pieces(docs: DataFrame, model_file: str | None = None, text_col: str = "text", decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the piece ids that SentencePiece gives the text (with a
    blank put before it): those left by the merges of a byte-pair model, or those
    whose scores have the largest sum in a unigram model.

    The text is first normalized as the model says.  A character that no piece has
    becomes its UTF-8 bytes, or the unknown id in a model without byte pieces.  Of equal
    sums, the segmentation whose last piece is longest wins.  An empty text has an empty
    list, a NULL text no ids (NULL).  With ``decoded`` the text that the ids stand for is
    added in the same step, as ``decode_pieces`` would.  Columns of these names are
    replaced.  ``model_file`` is by default ``piece_bpe_32k.model`` in the folder that
    TOKENIZER_DIR names."""
    path = _model(model_file)

    @F.arrow_udf("struct<ids array<int>, decoded string>" if decoded else "struct<ids array<int>>")
    def encode(column: pa.Array) -> pa.Array:
        ids = _encoded((t.as_py() for t in column), path)
        return pa.StructArray.from_arrays(*([ids, _decoded(ids, path)], ["ids", "decoded"]) if decoded else ([ids], ["ids"]))

    both = docs.withColumn("_coded", encode.asNondeterministic()(text_col))
    return both.withColumns({c: F.col(f"_coded.{c}") for c in (["ids", "decoded"] if decoded else ["ids"])}).drop("_coded")


def decode_pieces(docs: DataFrame, model_file: str | None = None, ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``decoded``, the text that the ids stand for; NULL ids give NULL.
    What the model's rules changed before encoding stays changed."""
    path = _model(model_file)
    decode = F.arrow_udf(lambda column: _decoded(column, path), "string")
    return docs.withColumn("decoded", decode.asNondeterministic()(ids_col))
