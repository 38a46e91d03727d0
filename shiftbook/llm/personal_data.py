"""Personal data in texts: fixed patterns, and a skip-chain conditional random field.

The patterns find e-mail and IP addresses, card and phone numbers in their usual
form.  The same data is often there again in another form: a phone number without
its country code, a card number in groups.  So every word with a digit or an ``@`` is a
node of a random field whose labels are the kinds of data, or none.  Neighbouring
words are linked, and so is each word to the next one that repeats it or ends in the
same four digits, however far away.  Messages passed along both kinds of links carry
what the patterns found to all its repetitions.

The field's weights are learned from the patterns' own findings, by
pseudo-likelihood: each word's label is predicted from its form and its neighbours'
labels.  In training each of these is hidden from half of the words, so that none is
relied on alone; a disguised number lacks the usual form.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("email", "ip", "card", "phone")  # also the order of spans with the same start
_LABELS = len(KINDS) + 1  # the last one: no personal data
_NONE = len(KINDS)

_HOT = re.compile("[0-9@]")
_WORD = re.compile(r"[^\s]+")
_LOCAL = re.compile("[A-Za-z0-9._%+-]*")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile("[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_EDGE = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) not in "+()")
_FORMS = 24


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _luhn(digits: str) -> bool:
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> list[tuple[int, int]]:
    """Addresses around each ``@``; looking back from there takes linear time in long words."""
    found, free = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > free and _LOCAL.fullmatch(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            found.append((start, free))
        at = text.find("@", free)
    return found


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of all data in its usual form, in order."""
    spans = [(s, 0, e) for s, e in _emails(text)]
    spans += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = _digits(m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            spans.append((m.start(), 2, m.end()))
    spans += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    return sorted(spans)


@dataclass
class _Field:
    """The words of one text that may be personal data, and their links."""
    starts: list[int]
    ends: list[int]
    forms: list[list[int]]
    known: list[int]  # the kind that a pattern found, or -1
    near: list[tuple[int, int]]
    far: list[tuple[int, int]]


def _form(word: str, digits: str) -> list[int]:
    """The word's features, which are numbers below _FORMS."""
    letters = any(c.isalpha() for c in word)
    return [min(len(digits), 3) if len(digits) < 7 else 4 + (len(digits) > 8) + (len(digits) > 11) + (len(digits) > 15) + (len(digits) > 16),
            9 + min(word.count("."), 4), 14 + ("-" in word), 16 + ("(" in word or ")" in word), 18 + letters + 2 * ("@" in word), 22 + (len(word) > 30)]


def _field(text: str, spans: list[tuple[int, int, int]]) -> _Field:
    field, seen, span = _Field([], [], [], [], [], []), {}, 0
    for m in _WORD.finditer(text):
        if not _HOT.search(m[0]):
            continue
        word = m[0].strip(_EDGE)
        if not word:
            continue
        start = m.start() + m[0].index(word)
        end, i, digits = start + len(word), len(field.starts), _digits(word)
        while span < len(spans) and spans[span][2] <= start:
            span += 1
        field.known.append(spans[span][1] if span < len(spans) and spans[span][0] < end else -1)
        if i and text[field.ends[-1]:start].isspace():
            field.near.append((i - 1, i))
        plain = digits if len(digits) > 3 and not any(c.isalpha() for c in word) else word.lower()
        for key in {plain, digits[-4:] if plain == digits else plain}:
            if len(key) > 2 and key in seen:
                field.far.append((seen[key], i))
            seen[key] = i
        field.starts.append(start)
        field.ends.append(end)
        field.forms.append(_form(word, digits))
    field.far = sorted(set(field.far))
    return field


@dataclass(frozen=True)
class DataModel:
    """Log potentials: of a word's features, of neighbours and of distant repetitions."""
    forms: np.ndarray
    near: np.ndarray
    far: np.ndarray


def fit_personal_data(docs: DataFrame, max_documents: int = 20_000, max_words: int = 50_000, id_col: str = "doc_id",
                      text_col: str = "text") -> DataModel:
    """A model learned from what the patterns find in at most ``max_documents``
    documents and ``max_words`` of their words, both chosen by hash."""
    chosen = F.xxhash64(id_col)
    limit = docs.select(chosen.alias("h")).orderBy("h").limit(max_documents).agg(F.max("h")).first()[0]
    word = "struct<forms array<int>, label int, near array<int>, far array<int>>"

    @F.arrow_udf(f"array<{word}>")
    def words(texts: pa.Array) -> pa.Array:
        result = []
        for value in texts:
            text = value.as_py() or ""
            field = _field(text, pattern_spans(text)) if _HOT.search(text) else _Field([], [], [], [], [], [])
            labels = [k if k >= 0 else _NONE for k in field.known]
            linked = []
            for links in (field.near, field.far):
                around = [[0] * _LABELS for _ in labels]
                for a, b in links:
                    around[a][labels[b]] += 1
                    around[b][labels[a]] += 1
                linked.append(around)
            result.append([{"forms": f, "label": k, "near": n, "far": s} for f, k, n, s in zip(field.forms, labels, *linked)])
        ints = pa.list_(pa.int32())
        return pa.array(result, pa.list_(pa.struct([("forms", ints), ("label", pa.int32()), ("near", ints), ("far", ints)])))

    found = docs.where(chosen <= limit).select(F.col(id_col).alias("id"), F.posexplode(words(text_col)).alias("at", "word")) if limit is not None else None
    rows = found.orderBy(F.xxhash64("id", "at"), "id", "at").select("word.*").limit(max_words).collect() if found is not None else []
    return _learned(rows)


def _learned(rows: list) -> DataModel:
    """Softmax regression by gradient descent, with a small ridge."""
    if not rows:
        return DataModel(np.zeros((_FORMS, _LABELS)), np.zeros((_LABELS, _LABELS)), np.zeros((_LABELS, _LABELS)))
    shown = np.random.default_rng(0).random((3, len(rows), 1)) < 0.5
    forms = np.zeros((len(rows), _FORMS))
    forms[np.arange(len(rows))[:, None], np.array([r.forms for r in rows])] = 1
    x = np.hstack([part * seen for part, seen in zip((forms, np.minimum([r.near for r in rows], 2), np.minimum([r.far for r in rows], 2)), shown)])
    y = np.eye(_LABELS)[[r.label for r in rows]]
    w = np.zeros((x.shape[1], _LABELS))
    for _ in range(500):
        logits = x @ w
        p = np.exp(logits - logits.max(1, keepdims=True))
        w += x.T @ (y - p / p.sum(1, keepdims=True)) / len(rows) - 1e-4 * w
    near, far = w[_FORMS:_FORMS + _LABELS], w[_FORMS + _LABELS:]
    return DataModel(w[:_FORMS], (near + near.T) / 2, (far + far.T) / 2)


def _marginals(fields: list[_Field], model: DataModel, rounds: int) -> np.ndarray:
    """Each word's probability of each label, by loopy message passing over all fields at once."""
    first = np.cumsum([0] + [len(f.starts) for f in fields])
    own = np.array([model.forms[f].sum(0) for field in fields for f in field.forms]).reshape(-1, _LABELS)
    known = np.array([k for field in fields for k in field.known], int)
    own[known >= 0] = np.where(np.eye(_LABELS)[known[known >= 0]] > 0, 0.0, -50.0)
    links = [np.array([(a + at, b + at) for field, at in zip(fields, first) for a, b in getattr(field, kind)], int).reshape(-1, 2) for kind in ("near", "far")]
    pairs = np.vstack(links)
    source, target = np.concatenate([pairs, pairs[:, ::-1]]).T
    back = np.roll(np.arange(len(source)), len(pairs))
    is_far = np.tile(np.arange(len(pairs)) >= len(links[0]), 2)
    messages = np.zeros((len(source), _LABELS))

    def beliefs() -> np.ndarray:
        return own + np.stack([np.bincount(target, messages[:, k], len(own)) for k in range(_LABELS)], axis=1)

    for _ in range(rounds if len(pairs) else 0):
        onward = beliefs()[source] - messages[back]
        new = np.empty_like(messages)
        for k in range(_LABELS):
            terms = onward + np.where(is_far[:, None], model.far[:, k], model.near[:, k])
            top = terms.max(1)
            new[:, k] = top + np.log(np.exp(terms - top[:, None]).sum(1))
        messages = 0.5 * messages + 0.5 * (new - new.max(1, keepdims=True))
    p = beliefs()
    p = np.exp(p - p.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _added(text: str, field: _Field, found: list[tuple[int, int, int]], p: np.ndarray, threshold: float) -> list[tuple[int, int, int]]:
    """Spans of unknown words that are likely of one kind; neighbours of a kind are one span.
    A number in groups looks like a phone number, so one that was ``found`` whole keeps its kind.
    Fewer than seven digits are no card or phone number."""
    spans, previous = [], None
    for i, k in enumerate(p[:, :_NONE].argmax(1).tolist()):
        if field.known[i] >= 0 or p[i, k] < threshold:
            continue
        if previous == i - 1 and spans[-1][1] == k and text[field.ends[i - 1]:field.starts[i]].isspace():
            spans[-1] = (spans[-1][0], k, field.ends[i])
        else:
            spans.append((field.starts[i], k, field.ends[i]))
        previous = i
    kinds = {_digits(text[s:e]): k for s, k, e in found if k != KINDS.index("email")} if spans else {}
    return [(s, kinds.get(_digits(text[s:e]), k), e) for s, k, e in spans if k < KINDS.index("card") or len(_digits(text[s:e])) > 6]


def find_personal_data(docs: DataFrame, model: DataModel, threshold: float = 0.9, rounds: int = 10, words_at_once: int = 20_000,
                       text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of (kind, start, end, pattern) in order of start
    and kind, counted in characters, the end exclusive.  A column of this name is replaced.

    ``pattern`` tells the data in its usual form from what the random field adds where a
    word's probability reaches ``threshold``; the latter never touches the former.  A
    NULL or empty text has no spans."""

    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("pattern", pa.bool_())])

    @F.arrow_udf("array<struct<kind string, start bigint, end bigint, pattern boolean>>")
    def spans(texts: pa.Array) -> pa.Array:
        result, waiting = [[] for _ in texts], []

        def settle() -> None:
            p, at = _marginals([field for _, field, _ in waiting], model, rounds), 0
            for row, field, found in waiting:
                more = _added(texts[row].as_py(), field, found, p[at:at + len(field.starts)], threshold)
                at += len(field.starts)
                every = sorted([(*s, True) for s in found] + [(*s, False) for s in more])
                result[row] = [{"kind": KINDS[k], "start": s, "end": e, "pattern": b} for s, k, e, b in every]
            waiting.clear()

        words = 0
        for row, value in enumerate(texts):
            text = value.as_py()
            if not text or not _HOT.search(text):
                continue
            found = pattern_spans(text)
            field = _field(text, found)
            waiting.append((row, field, found))
            words += len(field.starts)
            if words >= words_at_once:
                settle()
                words = 0
        if waiting:
            settle()
        return pa.array(result, pa.list_(span))

    return docs.withColumn("spans", spans(text_col))
