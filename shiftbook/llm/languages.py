"""Language identification by error-correcting output codes.

Every language has a codeword of bits.  For each bit a naive Bayes classifier
over hashed letter trigrams tells the languages with a 1 from those with a 0.  A
text gets the language whose codeword loses least against the predicted bits,
each bit weighted by how well its classifier separates; a close second language
marks the answer as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 15
_SLICE_BYTES = 1 << 18
_ROWS = 500
UNDETERMINED = "und"
#: Letters of ASCII and all bytes of other characters stay; anything else is a gap.
_LETTERS = np.array([b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256)], np.uint32)


@dataclass(frozen=True)
class LanguageModel:
    names: tuple[str, ...]
    codes: np.ndarray  # language by bit, 0 or 1
    evidence: np.ndarray  # trigram slot by bit, log odds of a 1
    weights: np.ndarray  # by bit
    usual: np.ndarray  # language by mean and deviation of what one of its trigrams adds for it


def codewords(languages: int, seed: int = 7) -> np.ndarray:
    """Every split of the languages in two when there are at most six, else the
    most distant of some random codes of 10 log2(languages) bits."""
    if languages <= 6:
        splits = range(1, 1 << (languages - 1)) if languages > 1 else [0]
        return np.array([[s >> k & 1 for s in splits] for k in range(languages)])
    rng, bits = np.random.default_rng(seed), int(np.ceil(10 * np.log2(languages)))
    tries = [rng.integers(0, 2, (languages, bits)) for _ in range(50)]
    apart = [min((c[i] != c[i + 1:]).sum(1).min() for i in range(languages - 1)) for c in tries]
    best = tries[int(np.argmax(apart))]
    return best[:, (best.min(0) != best.max(0))]


def _trigrams(texts: list[str]) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For slices of texts: first row, trigram slots, and where each row's begin.
    A row's slots start with two that reach into the gap before it."""
    encoded, size, first = [], 0, 0
    for i, text in enumerate([*texts, None]):
        if encoded and (text is None or size > _SLICE_BYTES):
            lengths = np.array([len(e) for e in encoded])
            x = _LETTERS[np.frombuffer(b"".join([b"  ", *encoded]), np.uint8)]
            h = (x[:-2] * np.uint32(961) + x[1:-1] * np.uint32(31 * 1031) + x[2:] * np.uint32(2654435761)) >> np.uint32(7)
            slots = (h % np.uint32(SLOTS - 1) + 1).astype(np.int32)
            slots[(x[1:-1] == 32) & (x[2:] == 32) | (x[1:-1] == 32) & (x[:-2] == 32)] = 0
            yield first, slots, np.r_[0, np.cumsum(lengths)]
            encoded, size, first = [], 0, i
        if text is not None:
            encoded.append(b" " + text.lower().encode() + b" ")
            size += len(encoded[-1])


def fit_languages(docs: DataFrame, per_language: int = 2000, text_col: str = "text", lang_col: str = "lang",
                  id_col: str = "doc_id") -> LanguageModel:
    """A model from the rows of ``docs`` with a language.  About ``per_language``
    of a language's documents are used, chosen by a hash of their id."""
    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
                           F.pmod(F.xxhash64(id_col), F.lit(1 << 30)).alias("at")).where("lang is not null and text is not null")
    sizes = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((0, 1)), np.zeros((SLOTS, 1), np.float32), np.ones(1), np.zeros((0, 2)))
    shares = F.create_map(*[F.lit(x) for k, n in sizes.items() for x in (k, min(1.0, per_language / n))])
    sample = labelled.where(F.col("at") < shares[F.col("lang")] * (1 << 30)).select("lang", "text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch["lang"].to_pylist()
            for first, slots, bounds in _trigrams(batch["text"].to_pylist()):
                for k, lang in enumerate(langs[first:first + len(bounds) - 1]):
                    totals.setdefault(lang, np.zeros(SLOTS, np.int64))
                    totals[lang] += np.bincount(slots[bounds[k]:bounds[k + 1]], minlength=SLOTS)
        for lang, counts in totals.items():
            used = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(used), pa.string()), pa.array(used, pa.int32()),
                                              pa.array(counts[used], pa.int64())], names=["lang", "slot", "n"])

    names = tuple(sorted(sizes))
    counts = np.zeros((len(names), SLOTS))
    # At most SLOTS rows for each language.
    for r in sample.mapInArrow(counted, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).collect():
        counts[names.index(r["lang"]), r["slot"]] = r["n"]
    counts[:, 0] = 0
    shares = (counts + 0.1) / (counts + 0.1).sum(1, keepdims=True)
    codes = codewords(len(names))
    ones = codes.T @ shares / np.maximum(codes.sum(0), 1)[:, None]
    zeros = (1 - codes).T @ shares / np.maximum((1 - codes).sum(0), 1)[:, None]
    evidence = np.log(np.maximum(ones, 1e-9) / np.maximum(zeros, 1e-9))
    weights = ((ones - zeros) * evidence).sum(1) if len(names) > 1 else np.ones(1)
    evidence[:, 0] = 0
    weights = weights / weights.sum()
    adds = (2 * codes - 1) * weights @ evidence
    mean = (shares * adds).sum(1)
    usual = np.c_[mean, np.sqrt((shares * (adds - mean[:, None]) ** 2).sum(1))]
    return LanguageModel(names, codes, evidence.T.astype(np.float32).copy(), weights, usual)


def identify_languages(docs: DataFrame, model: LanguageModel, text_col: str = "text", close: float = 0.55,
                       least_fit: float = 0.3) -> DataFrame:
    """``docs`` with ``lang_pred``, ``score`` (0 to 1), ``ambiguous`` and ``known``; columns
    of these names are replaced.

    The score is the second-best language's loss in the sum of the two smallest
    losses: 1 where all bits fit, 0.5 for a tie, which goes to the first name in
    alphabetical order.  Below ``close`` the answer is ambiguous.  A text that is
    NULL or has no letter is ``und`` with score 0, and ambiguous.

    ``known`` is false where the text is in none of the learned languages: its trigrams
    speak for ``lang_pred`` with less than ``least_fit`` of what is usual in that language,
    by more than two standard deviations for a text of that length.  So a few words
    always count as known, and a close relative of a learned language may."""

    def judged(column: pa.Array) -> pa.Array:
        texts = [t or "" for t in column.to_pylist()]
        sums, trigrams = np.zeros((len(texts), model.evidence.shape[1])), np.zeros(len(texts))
        for first, slots, bounds in _trigrams(texts):
            trigrams[first:first + len(bounds) - 1] = np.add.reduceat(slots > 0, bounds[:-1], dtype=np.int64)
            for b in range(sums.shape[1]):
                sums[first:first + len(bounds) - 1, b] = np.add.reduceat(model.evidence[slots, b], bounds[:-1], dtype=np.float64)
        bits = 1 / (1 + np.exp(-np.clip(sums, -30, 30)))
        lettered = np.array([any(map(str.isalpha, t)) for t in texts], bool) & bool(model.names)
        if not model.names:
            best, score, known = np.zeros(len(texts), int), np.zeros(len(texts)), lettered
        else:
            losses = np.abs(bits[:, None, :] - model.codes[None]) @ model.weights
            best = losses.argmin(1)
            least = np.sort(np.c_[losses, np.ones(len(texts))], 1)
            score = np.where(lettered, least[:, 1] / np.maximum(least[:, 0] + least[:, 1], 1e-12), 0)
            mean, deviation = model.usual[best].T
            fit = (sums * (2 * model.codes[best] - 1)) @ model.weights
            known = lettered & (fit >= least_fit * mean * trigrams - 2 * deviation * np.sqrt(trigrams))
        names = [model.names[k] if ok else UNDETERMINED for k, ok in zip(best, lettered, strict=True)]
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(score, pa.float64()), pa.array(score < close), pa.array(known)],
                                          names=["lang_pred", "score", "ambiguous", "known"])

    @F.arrow_udf("struct<lang_pred string, score double, ambiguous boolean, known boolean>")
    def identify(column: pa.Array) -> pa.Array:
        # A few texts at a time, so that a batch of long ones is not held several times over.
        return pa.concat_arrays([judged(column.slice(i, _ROWS)) for i in range(0, max(len(column), 1), _ROWS)])

    return (docs.withColumn("_language", identify.asNondeterministic()(text_col))
            .withColumns({c: F.col("_language")[c] for c in ("lang_pred", "score", "ambiguous", "known")}).drop("_language"))
