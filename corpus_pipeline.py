"""From raw documents to packed training sequences.

``STAGES`` runs in order; each stage gets what the one before has kept, written
as Parquet and read again.  All but the last return the columns of documents, and any
further ones unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbook.llm.languages import fit_languages, identify_languages
from shiftbook.llm.packing import pack_sequences, token_pieces
from shiftbook.llm.quality import fit_quality, score_quality
from shiftbook.llm.repeated_passages import cut_repeats
from shiftbook.llm.similar_sets import similar_documents
from shiftbook.session import new_run_dir


def _aside(docs: DataFrame) -> DataFrame:
    """``docs`` with all columns but id, text and language in ``_others``, so that what an
    operator adds can't clash with them."""
    own = [c for c in docs.columns if c not in ("doc_id", "text", "lang")]
    return docs.select("doc_id", "text", "lang", F.struct(F.lit(0).alias(""), *[F.col(f"`{c}`") for c in own]).alias("_others"))


def _restored(found: DataFrame, docs: DataFrame, **changed: Column) -> DataFrame:
    """The columns of ``docs`` again, some of them ``changed``."""
    return found.select([changed.get(c, F.col(c) if c in ("doc_id", "text", "lang") else F.col("_others")[c]).alias(c) for c in docs.columns])


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that ``docs`` has labels of; ``lang`` becomes the predicted one.
    Texts in other languages, NULL texts and texts without a letter go."""
    found = identify_languages(_aside(docs), fit_languages(docs))
    return _restored(found.where("known"), docs, lang=F.col("lang_pred"))


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that compress like the ones labelled good.  NULL texts are judged as empty ones."""
    model = fit_quality(docs, spark.read.parquet(f"{sf_dir.rstrip('/')}/labels.parquet"))
    return _restored(score_quality(_aside(docs), model).where("predicted = 1"), docs)


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.  Empty texts
    are no duplicates; rows that share an id stay or go together."""
    groups = similar_documents(docs, shingle=5, percent=80)
    dropped = groups.where("component_id < doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has; emptied ones go, and NULL
    and blank texts with them."""
    cut = cut_repeats(_aside(docs), window=20).where("n_words > n_removed")
    return _restored(cut, docs, n_chars=F.char_length("text").cast("long"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences of 4096 tokens: one row per piece, with its token ids."""
    return pack_sequences(token_pieces(docs))


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_similar),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents of ``sf_dir``; the tables between them go to
    a new folder on the cluster's shared storage."""
    root = new_run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
