"""The corpus operators applied to the tables of a folder, one row per document
or record with digests of what the operator returns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.archives import label_repeats, read_archives, write_archives
from shiftbook.llm.dialogues import render_dialogues, rotate_perspectives
from shiftbook.llm.languages import fit_languages, identify_languages
from shiftbook.llm.packing import pack_sequences, token_pieces
from shiftbook.llm.personal_data import KINDS, find_personal_data, fit_personal_data
from shiftbook.llm.pieces import encode_pieces
from shiftbook.llm.quality import fit_quality, score_quality
from shiftbook.llm.repeated_passages import cut_repeats
from shiftbook.llm.similar_sets import similar_documents
from shiftbook.llm.text_rules import judge_texts
from shiftbook.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents that share 85% of their four-word shingles."""
    return similar_documents(_table(spark, tables_dir, "documents"), shingle=4, percent=85)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of each document once passages of 20 words that stand earlier are cut."""
    cut = cut_repeats(_table(spark, tables_dir, "documents").select("doc_id", "text"), window=20)
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def _fold(folds: int) -> Column:
    """The fold of a document: crc32 of its id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document; a fifth of the documents is held out of the labels."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = fit_quality(docs, _table(spark, tables_dir, "labels").where(_fold(5) != 0))
    return score_quality(docs, model).select("doc_id", (_fold(5) == 0).alias("held_out"), "score", "predicted")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; a quarter of the documents is held out of the training."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = fit_languages(docs.where(_fold(4) != 2))
    return (identify_languages(docs.select("doc_id", "text"), model)
            .select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "ambiguous"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, one row per piece."""
    pieces = token_pieces(_table(spark, tables_dir, "documents")).withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return pack_sequences(pieces)


def text_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts, distances to the languages' histograms and verdict for every document."""
    judged = judge_texts(_table(spark, tables_dir, "documents").select("doc_id", "text", "lang"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
                         "class_distance", "word_distance")


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All pages written as WARC bundles into a new folder and read back from it."""
    pages = label_repeats(_table(spark, tables_dir, "pages"))
    path = new_run_dir(spark, "archives")
    write_archives(pages, path)
    return read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to"))


def encoded_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document, and a digest of the text decoded from them."""
    coded = encode_pieces(_table(spark, tables_dir, "documents").select("doc_id", "text"), decoded=True)
    return coded.select("doc_id", "ids", F.sha2("decoded", 256).alias("decoded_sha256"))


def rotated_dialogues(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation from the view of each participant, with what to learn of it."""
    return render_dialogues(rotate_perspectives(_table(spark, tables_dir, "conversations")))


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: what fixed patterns find, and all of it."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    # Each text is searched once: without this, every column below would search again.
    found = find_personal_data(docs, fit_personal_data(docs)).select("doc_id", F.explode(F.array("spans")).alias("spans"))
    usual = F.filter("spans", lambda s: s["pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    return found.select("doc_id", *[F.size(F.filter(usual, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}") for kind in KINDS],
                        F.sha2(listed(usual), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
