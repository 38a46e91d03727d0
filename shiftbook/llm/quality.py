"""Text quality from compression.

Two Zstandard dictionaries are built from text labelled good and bad.  A text is
compressed with each, in blocks so that a dictionary counts as much at the end of
a long text as at its start.  What the good dictionary saves over the bad one, in
proportion to the text, and how far the text shrinks at all become a calibrated
probability that the text is good.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 2048
_LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    good: bytes
    bad: bytes
    weights: tuple[float, ...]


@lru_cache(maxsize=4)
def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=_LEVEL)
    return zstandard.ZstdCompressor(level=_LEVEL, dict_data=data, write_content_size=False, write_dict_id=False)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode()
    return [data[i:i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES)]


def _sizes(text: str | None, good: bytes, bad: bytes) -> tuple[float, float]:
    """(saving of the good dictionary, compressed size), both per byte of text."""
    blocks = _blocks(text)
    if not blocks:
        return 0.0, 1.0
    with_good, with_bad = (sum(len(c.compress(b)) for b in blocks) for c in (_compressor(good), _compressor(bad)))
    n = sum(map(len, blocks))
    return (with_bad - with_good) / n, min(with_good, with_bad) / n


def _inputs(sizes: np.ndarray) -> np.ndarray:
    saving, size = np.asarray(sizes, float).reshape(-1, 2).T
    return np.stack([np.ones(len(saving)), 20 * np.clip(saving, -0.2, 0.2), np.log(np.clip(size, 0.005, 1.5))], axis=1)


def _calibrated(sizes: np.ndarray, good: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton's method, with a small ridge."""
    x, w = _inputs(sizes), np.zeros(3)
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ w))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(3), x.T @ (good - p) - 0.01 * w)
    return tuple(w.tolist())


def fit_quality(docs: DataFrame, labels: DataFrame, max_labelled: int = 8000, max_blocks: int = 2000,
                dictionary_bytes: int = 112_640, text_col: str = "text", id_col: str = "doc_id",
                label_col: str = "quality") -> QualityModel:
    """A model from the documents that ``labels`` marks 1 (good) or 0 (bad).

    At most ``max_labelled`` labelled documents are read, chosen by a hash of
    their id.  Half of them give the dictionaries, at most ``max_blocks`` blocks
    for each label; the others calibrate the score.  Without texts of both
    labels every score is the share of good labels, or 0.5 without any."""
    chosen = (labels.where(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
              .select(F.col(id_col).alias("_id"), F.col(label_col).cast("int").alias("_good"), F.xxhash64(id_col).alias("_at"))
              .orderBy("_at", "_id").limit(max_labelled))
    # The sample's size is bounded, so it can be sent to the documents.
    texts = (docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text"))
             .join(F.broadcast(chosen), "_id").withColumn("_half", F.pmod("_at", F.lit(2))))

    @F.arrow_udf("array<binary>")
    def cut(column: pa.Array) -> pa.Array:
        return pa.array([_blocks(t.as_py()) for t in column], pa.list_(pa.binary()))

    blocks = texts.where("_half = 0").select("_good", F.explode(cut("_text")).alias("block"))
    samples = {k: [bytes(r.block) for r in blocks.where(F.col("_good") == k).orderBy(F.xxhash64("block"), "block")
                   .limit(max_blocks).collect()] for k in (1, 0)}
    if not all(samples.values()):
        share = chosen.agg(F.avg("_good")).first()[0]
        share = min(max(0.5 if share is None else share, 0.001), 0.999)
        return QualityModel(b"", b"", (float(np.log(share / (1 - share))), 0.0, 0.0))
    good, bad = (_dictionary(samples[k], dictionary_bytes) for k in (1, 0))

    @F.arrow_udf("array<double>")
    def sized(column: pa.Array) -> pa.Array:
        return pa.array([_sizes(t.as_py(), good, bad) for t in column], pa.list_(pa.float64()))

    rows = texts.where("_half = 1").select("_good", sized("_text").alias("sizes")).collect()
    return QualityModel(good, bad, _calibrated(np.array([r.sizes for r in rows]), np.array([r["_good"] for r in rows], float)))


def _dictionary(samples: list[bytes], size: int) -> bytes:
    try:
        return zstandard.train_dictionary(size, samples, k=256, d=8).as_bytes()
    except zstandard.ZstdError:  # too little text to train on: the text itself serves
        return b"\n".join(samples)[-size:].ljust(8, b"\n")


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3, text_col: str = "text") -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: likelier good) and ``predicted``
    (1 if the score reaches ``threshold``, else 0); columns of these names are
    replaced.  A NULL or empty text is scored as text that no dictionary helps."""

    @F.arrow_udf("double")
    def score(column: pa.Array) -> pa.Array:
        if model.good:
            sizes = np.array([_sizes(t.as_py(), model.good, model.bad) for t in column])
        else:
            sizes = np.tile([0.0, 1.0], (len(column), 1))
        return pa.array(1 / (1 + np.exp(-_inputs(sizes) @ np.array(model.weights))), pa.float64())

    return (docs.withColumn("score", score.asNondeterministic()(text_col))
            .withColumn("predicted", (F.col("score") >= threshold).cast("int")))
