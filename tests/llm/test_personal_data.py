"""Personal data in texts.  All addresses and numbers are made up for the tests."""

from __future__ import annotations

import random
import re

import pytest

from shiftbook.llm.personal_data import KINDS, find_personal_data, fit_personal_data, pattern_spans

SCHEMA = "doc_id long, text string, spans string, word int"
PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _valid(kind, text):
    digits = [int(c) for c in text if c in "0123456789"]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def _by_patterns(text):
    return sorted((m.start(), KINDS.index(kind), m.end()) for kind, p in PATTERNS.items() for m in re.finditer(p, text) if _valid(kind, m[0]))


def test_patterns_match_plain_expressions():
    rng = random.Random(3)
    parts = ["a", "x.y", "@", "@b", ".", "-", " ", "+", "1", "12", "255", "256", "000", "4111 1111", "4111-1111-", "1111", "(55)", "é", "\n", "+1 (555) 010-", "0199"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(0, 14)))
        assert pattern_spans(text) == _by_patterns(text), text


def _letters(rng, n):
    return "".join(rng.choice("etaoinshrdlu") for _ in range(n))


@pytest.fixture(scope="module")
def model_and_docs(spark):
    rng, texts = random.Random(5), []
    for _ in range(400):
        words = [_letters(rng, 5) for _ in range(20)] + rng.sample(["2024,", "17", "3.5", "b2", "1200"], 2)
        phone = f"+1 (5{rng.randint(10, 99)}) 555-{rng.randint(1000, 9999)}"
        words += [rng.choice([phone, f"{_letters(rng, 4)}@mail.example", f"10.{rng.randint(0, 255)}.3.{rng.randint(0, 255)}"])] * rng.randint(1, 2)
        rng.shuffle(words)
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i, t, "clash", 1) for i, t in enumerate(texts)], SCHEMA)
    return fit_personal_data(docs), docs


def test_repeated_number_in_another_form_is_found(spark, model_and_docs):
    text = "Call +1 (571) 555-2468 today. " + "Nothing of note in 2024. " * 50 + "Or (571) 555-2468, says b2."
    rows = find_personal_data(spark.createDataFrame([(1, text, "clash", 1)], SCHEMA), model_and_docs[0]).first().spans
    assert [(s.kind, text[s.start:s.end], s.pattern) for s in rows] == [("phone", "+1 (571) 555-2468", True), ("phone", "(571) 555-2468", False)]


def test_clean_words_are_left_alone_and_patterns_kept(model_and_docs):
    model, docs = model_and_docs
    for r in find_personal_data(docs, model).collect():
        assert [(s.start, KINDS.index(s.kind), s.end) for s in r.spans] == _by_patterns(r.text)


def test_odd_texts(spark, model_and_docs):
    odd = [None, "", " ", "@", "1", "9" * 100_000, "a" * 100_000 + "@", "a@b.c " * 5000, "1.2.3.4 " * 5000]
    docs = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(odd + odd)], SCHEMA)
    for model in (model_and_docs[0], fit_personal_data(docs.limit(0))):
        got = {r.doc_id: len(r.spans) for r in find_personal_data(docs, model).collect()}
        assert [got[i] for i in range(len(odd))] == [0, 0, 0, 0, 0, 0, 0, 5000, 5000]
