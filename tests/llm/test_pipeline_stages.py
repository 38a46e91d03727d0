"""Each stage of the corpus pipeline on small made-up documents."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from shiftbook.llm.text_rules import common_words, judge_texts

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double, _id int, n_words int, predicted string"
EXTRA = (42.0, 7, 8, "mine")


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    lexicon = {"en": ["the", "cat", "of", "house", "and", "river"], "xx": ["zor", "quil", "ba", "vex", "om", "tuk"]}
    texts = [(" ".join(rng.choice(words) + rng.choice("abcdefgh") for _ in range(80)), lang) for lang, words in lexicon.items() for _ in range(20)]
    texts += [(texts[0][0], "en"), ("start " + texts[1][0] + " end", "en"), (None, None), ("", None), ("12 34", "en"),
              ("дом и река у леса, где живёт старый кот и поёт свои песни", None), ("the cat", None)]
    return spark.createDataFrame([(i, t, lang, "made up", len(t or ""), *EXTRA) for i, (t, lang) in enumerate(texts)], SCHEMA)


@pytest.mark.parametrize("stage, gone", [("language", {42, 43, 44, 45}), ("near_duplicates", {40, 41}), ("repeated_passages", {40, 42, 43})])
def test_stage_drops_its_documents_and_keeps_columns(spark, docs, stage, gone):
    kept = dict(corpus_pipeline.STAGES)[stage](spark, docs, "")
    assert kept.dtypes == docs.dtypes
    rows = {r.doc_id: r for r in kept.collect()}
    assert set(range(47)) - set(rows) == gone
    assert {tuple(r)[5:] for r in rows.values()} == {EXTRA}
    if stage == "repeated_passages":
        assert rows[41].text == "start end" and rows[41].n_chars == 9


def test_each_language_has_its_own_common_words(spark):
    texts = [("ab the of", "en"), ("the cat.", "en"), ("The 12 of", "en"), ("и в на", "ru"), ("и в", "ru"), ("и x1", "ru"), (None, "ru"), ("zzz", None)]
    docs = spark.createDataFrame(texts, "text string, lang string")
    assert common_words(docs, for_each=2) == ("of", "the", "в", "и")
    assert common_words(docs.withColumn("lang", F.lit(None).cast("string")), for_each=1) == ("the",)


def test_counts_of_text_rules_match_plain_counting(spark):
    rng = random.Random(9)
    texts = ["".join(rng.choice(["a", "b ", "a ", "\n", "#", "é ", "|\t", "a b a b "]) for _ in range(rng.randint(0, 90))) for _ in range(150)] + [None, "", " \n"]
    docs = spark.createDataFrame([(i, t, "en") for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    for r in judge_texts(docs).collect():
        text = r.text or ""
        words = [w.decode() for w in text.encode().split()]
        lines = [line for line in text.split("\n") if line.encode().split()]
        runs = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        repeated = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 100 * len(repeated) > 50 * len(words))
