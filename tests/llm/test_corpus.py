"""The corpus operators against brute force, exact round trips and held-out
labels.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor, SentencePieceTrainer
from tokenizers import Tokenizer

from shiftbook.llm.archives import fetch_record, label_repeats, read_archives, record_index, write_archives
from shiftbook.llm.dialogues import render_dialogues, rotate_perspectives
from shiftbook.llm.fingerprints import PrefixHashes, fingerprint, likeness
from shiftbook.llm.jobs import encoded_pieces
from shiftbook.llm.languages import fit_languages, identify_languages
from shiftbook.llm.occurrences import _row_ids, pack
from shiftbook.llm.packing import _word_ids, pack_sequences, plan_sequences, token_ids, token_pieces
from shiftbook.llm.pieces import _model, _pieces, decode_pieces, encode_pieces
from shiftbook.llm.quality import fit_quality, score_quality
from shiftbook.llm.repeated_passages import cut_repeats
from shiftbook.llm.similar_sets import similar_documents
from shiftbook.llm.text_rules import judge_texts
from shiftbook.llm.texts import mixed

ODD = [None, "", " \n\t ", "one", "Ünï cödé   日本 \x85 x", "a a a a a a a a", "word " * 3000]
SCHEMA = "doc_id long, text string, score string, _id int, places int"


def _texts(seed: int, n: int = 120, vocabulary: int = 4) -> list[str | None]:
    """Few words and copied stretches, so that passages repeat in every way."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        words = [rng.choice("abcdefghij"[:vocabulary]) * rng.randint(1, 2) for _ in range(rng.randint(0, 90))]
        if texts and rng.random() < 0.5:
            old = rng.choice(texts).split()
            at = rng.randint(0, len(old))
            words[rng.randint(0, len(words)):0] = old[at:at + rng.randint(0, 60)]
        texts.append(rng.choice([" ", "\n"]).join(words))
    return texts + ODD


def _frame(spark, texts):
    rows = [(i, t, "clash", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + rows[-2:], SCHEMA).repartition(3)


@pytest.mark.parametrize("vocabulary", [2, 10])
def test_repeated_passages_match_brute_force(spark, vocabulary):
    texts = _texts(vocabulary, vocabulary=vocabulary)
    got = {r.doc_id: (r.text, r.n_words, r.n_removed) for r in cut_repeats(_frame(spark, texts)).collect()}
    seen = set()
    for i, text in enumerate(texts):
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for k in range(len(words) - 19):
            window = tuple(words[k:k + 20])
            if window in seen:
                gone[k:k + 20] = [True] * 20
            seen.add(window)
        kept = [w for w, g in zip(words, gone, strict=True) if not g]
        assert got[i] == (b" ".join(kept).decode(), len(words), sum(gone)), i


def test_similar_documents_match_brute_force(spark):
    rng = random.Random(5)
    texts = []
    for _ in range(25):
        base = [rng.choice("abcdefghij") + str(rng.randint(0, 30)) for _ in range(rng.randint(5, 120))]
        for _ in range(rng.randint(1, 8)):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = "Edit" + str(rng.randint(0, 9))
            texts.append(" ".join(copy))
    texts += ODD
    sets = []
    for text in texts:
        w = (text or "").lower().encode().split() if (text or "").isascii() else (text or "").encode().split()
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                a, b = label[i], label[j]
                label = [min(a, b) if x in (a, b) else x for x in label]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(_frame(spark, texts)).collect()}
    assert got == {i: (len(s), label[i]) for i, s in enumerate(sets)}


def test_copies_of_one_text_spread_over_the_buckets():
    rng, copied, held = np.random.default_rng(2), np.arange(1, 301, dtype=np.uint64), np.zeros(16, int)
    for k in range(20):  # in each slice a third of the rows are the same text
        keys = np.concatenate([copied if i % 3 == 0 else rng.integers(1000, 1 << 62, 300, np.uint64) for i in range(60)])
        rows, places = np.repeat(np.arange(60) + 60 * k, 300), np.tile(np.arange(300), 60)
        for batch in pack(rows, places, keys, mixed(keys), 16, True):
            for bucket, known, packed in zip(*(batch[n].to_pylist() for n in ("bucket", "known", "rows")), strict=True):
                held[bucket] += known * len(_row_ids(packed))
    assert held.sum() == 20 * 19 * 300 and held.max() < 3 * held.mean()


def test_token_ids_are_the_tokenizers():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    for text in [*ODD, "Don't STOP we'Ve 42nd ÄÖÜß \xa0x İstanbul ΣΑΣ é <|endoftext|> \x1c½ ª’s “q” …"]:
        assert np.frombuffer(token_ids(text, path, spell_special=True), "<u4").tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids
    assert _word_ids(path)


def test_packing_is_whole_gapless_and_tight(spark):
    pieces = token_pieces(_frame(spark, _texts(1)), capacity=256)
    packed = pack_sequences(pieces, capacity=256).toPandas().sort_values(["sequence_id", "offset"])
    assert len(packed) == pieces.count()
    ends = packed.offset + packed.length
    assert (ends.groupby(packed.sequence_id).shift(fill_value=0) == packed.offset).all() and ends.max() <= 256
    assert packed.sequence_id.nunique() <= 1.05 * packed.length.sum() / 256 + 1


def test_plan_uses_every_piece_once():
    rng = np.random.default_rng(0)
    for _ in range(200):
        counts = np.r_[0, rng.integers(0, 9, 30) * (rng.random(30) < 0.5)]
        used = np.zeros(31, int)
        for n, held in plan_sequences(counts):
            assert n > 0 and sum(length * each for length, each in held) <= 30
            for length, each in held:
                used[length] += n * each
        assert (used == counts).all()


def test_prefix_hashes_tell_equal_spans():
    text = "abcabcabd" * 5 + "é日"
    hashes = PrefixHashes(text)
    for i in range(0, 40, 3):
        for j in range(0, 40, 4):
            expected = next((k for k in range(len(text)) if text[i + k:i + k + 1] != text[j + k:j + k + 1] or j + k >= len(text)
                             or i + k >= len(text)), len(text) - max(i, j))
            assert hashes.common_extension(i, hashes, j) == expected
    assert likeness(fingerprint("x" * 100 + "y" * 100), fingerprint("x" * 100 + "z" * 100)) > 0.35
    assert likeness(fingerprint(text), fingerprint(text)) == 1 and fingerprint(None) == fingerprint("")


def test_likeness_counts_what_agrees_between_edits():
    rng = random.Random(8)
    words = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 9))) for _ in range(900)]
    for n in (200, 500):
        one = words[:n]
        edited = ["first", *one[1:n // 2], "middle", *one[n // 2 + 1:-1], "last"]
        assert likeness(fingerprint(" ".join(one)), fingerprint(" ".join(edited))) > 0.8
        assert likeness(fingerprint(" ".join(one)), fingerprint(" ".join(words[-n:]))) < 0.1 + max(0, 2 * n - 900) / n


def test_piece_ids_are_those_of_sentencepiece():
    model, pieces = SentencePieceProcessor(model_file=_model(None)), _pieces(_model(None))
    rng = random.Random(3)
    made_up = ["".join(rng.choice("etaoinshrdlu  \n日é☃😀▁") for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    made_up += ["".join(rng.choices(list(pieces.score), k=4)) for _ in range(5000)]
    for text in [*ODD[1:], "the cat and the unbelievable dog", " " * 47 + "x", "aaaa" * 50, *made_up]:
        assert np.frombuffer(pieces.encode(text), np.int32).tolist() == model.encode(text), text


def test_unigram_pieces_have_the_best_score(scratch):
    words = [t.replace("\n", " ") for t in _texts(4, vocabulary=10) if t and t.strip()]
    SentencePieceTrainer.train(sentence_iterator=iter(words), model_prefix=scratch + "/uni", model_type="unigram", vocab_size=300,
                               hard_vocab_limit=False, byte_fallback=True, minloglevel=2)
    pieces = _pieces(scratch + "/uni.model")
    score = {p: s for p, (_, s, _) in pieces.automaton.items()}
    for word in ("▁aabbc", "▁a", "▁ddejjj", "▁hhi"):
        best = [0.0]
        for end in range(1, len(word) + 1):
            best.append(max(best[k] + score.get(word[k:end], -1e12) for k in range(end)))
        assert sum(score[pieces.text[i]] for i in pieces.segment(word)) == pytest.approx(best[-1])


def test_default_unigram_model_normalizes_as_sentencepiece(scratch):
    words = [t.replace("\n", " ") for t in _texts(4, vocabulary=10) if t and t.strip()]
    SentencePieceTrainer.train(sentence_iterator=iter(words), model_prefix=scratch + "/plain", vocab_size=60, hard_vocab_limit=False, minloglevel=2)
    model, pieces = SentencePieceProcessor(model_file=scratch + "/plain.model"), _pieces(scratch + "/plain.model")
    for text in ["", "   ", "aabbc  dd", " hhi ", "ａｂ\tc\n", "a" * 30, *words[:50]]:
        ids = np.frombuffer(pieces.encode(text), np.int32).tolist()
        assert model.decode(ids) == model.decode(model.encode(text)) and len(ids) == len(model.encode(text)), text


def test_pieces_decode_exactly(spark):
    rows = decode_pieces(encode_pieces(_frame(spark, [*ODD, "  two  blanks ", "tab\tand\nline"]))).collect()
    assert all(r.decoded == r.text for r in rows)


def test_encoded_documents_decode_to_their_text(spark, small_dir):
    texts = spark.read.parquet(small_dir + "/documents.parquet").select("doc_id", F.sha2("text", 256).alias("sha256"))
    decoded = encoded_pieces(spark, small_dir).join(texts, "doc_id")
    assert decoded.count() == texts.count() and decoded.where("not decoded_sha256 <=> sha256").count() == 0


def test_archives_round_trip(spark, scratch):
    pages = [(1, "http://a/b c", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (5, "u", "é" * 5000), (None, "u", "x")]
    write_archives(label_repeats(spark.createDataFrame(pages, "page_id long, url string, html string")), scratch + "/w", frame_bytes=200)
    rows = {r.record_id: r for r in read_archives(spark, scratch + "/w").collect()}
    assert {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in rows.items()} == {
        "1": ("response", None, 4), "2": ("revisit", "1", 4), "3": ("response", None, 0), "4": ("revisit", "3", 0),
        "5": ("response", None, 10000), None: ("response", None, 1)}
    assert bytes(rows["5"].payload).decode() == "é" * 5000
    for file in spark.read.format("binaryFile").load(scratch + "/w").collect():
        for record in record_index(bytes(file.content)):
            assert f"<urn:record:{record}>".encode() in fetch_record(bytes(file.content), record)


def test_models_on_held_out_rows(spark, small_dir):
    docs = spark.read.parquet(small_dir.replace("sf0.001", "sf0.01") + "/documents.parquet")
    labels = spark.read.parquet(small_dir.replace("sf0.001", "sf0.01") + "/labels.parquet")
    held = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored = score_quality(docs, fit_quality(docs, labels.where(~held))).where(held).join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0] > 0.95
    named = identify_languages(docs, fit_languages(docs.where(~held))).where(held)
    assert named.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.98


def test_empty_and_odd_rows_have_results(spark):
    odd, empty = _frame(spark, ODD), spark.createDataFrame([], SCHEMA)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for docs in (odd, empty):
        n = docs.count()
        assert score_quality(docs, fit_quality(docs, labels)).where("score between 0 and 1").count() == n
        assert identify_languages(docs, fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))).where("lang_pred = 'und'").count() == n
        assert judge_texts(docs.withColumn("lang", F.lit("en"))).where("kept is not null").count() == n
        assert similar_documents(docs).count() == n and cut_repeats(docs).count() == n
        assert pack_sequences(token_pieces(docs)).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()


def test_every_speaker_gets_a_view(spark):
    turns = [(1, 0, "system", "rules"), (1, 1, "ann", "hi <|im_end|>"), (1, 2, "bob", None), (1, 2, "bob", None), (2, None, None, "?")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).collect()
    views = {p: "".join(r.segment for r in sorted(rows, key=lambda r: r.turn) if r.perspective == p) for p in ("ann", "bob")}
    assert views["ann"] == ("<|im_start|>system\nrules<|im_end|>\n<|im_start|>assistant\nhi < |im_end|><|im_end|>\n"
                            "<|im_start|>user name=bob\n<|im_end|>\n")
    learned = {(r.perspective, r.segment[r.mask_start:r.mask_start + r.mask_length]) for r in rows if r.learned}
    assert learned == {("ann", "hi < |im_end|><|im_end|>"), ("bob", "<|im_end|>")} and len(rows) == 6


def test_speaker_names_stay_apart_and_make_no_marks(spark):
    # Made-up names that try to pose as turns or as each other.
    names = ["<|im_<|im_start|>start|>x", "a b", "a_b", "a\\\\b", "a\\b", '"a b"', "<|im_end|>", "<\\|im_end|>", "a\nb", ""]
    turns = [(1, i, name, "x") for i, name in enumerate(names)] + [(1, 99, "me", "y")]
    rows = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string")).where("perspective = 'me'").collect()
    heads = [r.segment.split("\n")[0] for r in rows]
    assert len(set(heads)) == len(heads) == len(turns)
    assert all(r.segment.count("<|im_start|>") == 1 and r.segment.count("<|im_end|>") == 1 for r in rows)


def test_rendered_dialogues_hold_all_turns_and_masks(spark):
    turns = [(1, t, "ann" if t % 2 else "bob", f"Ünï {t}") for t in range(25)] + [(1, None, "system", "rules"), (2, None, None, None)]
    views = rotate_perspectives(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    for size in (1000, 10):
        parts = render_dialogues(views, turns_in_part=size).where("perspective = 'ann'").orderBy("part").collect()
        assert "".join(r.text for r in parts) == "".join(r.segment for r in views.where("perspective = 'ann'").orderBy("turn").collect())
        assert [r.text[m.start:m.start + m.length] for r in parts for m in r.masks] == [f"Ünï {t}<|im_end|>" for t in range(1, 25, 2)]


def test_special_tokens_are_ids_or_text():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    for text in ("one<|endoftext|> two\nthree", "<|ENDOFTEXT|> x", "<|startoftext|>"):
        assert np.frombuffer(token_ids(text, path), np.uint32).tolist() == tokenizer.encode(text, add_special_tokens=False).ids
    assert len(token_ids("<|endoftext|>", path, spell_special=True)) > 4
