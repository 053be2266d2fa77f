"""A quality classifier: the labels of the most similar known documents vote, in a latent semantic space."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from contango.llm.text import doc_id, shown_id

# Byte trigrams are hashed to so many terms; a few more terms stand for how far a text repeats its words.
TRIGRAMS, REPEATS = 4096, 8
REPEAT_WEIGHT = 0.5
# The labelled documents kept as neighbours, the dimensions of the latent space, and how many neighbours vote.
SAMPLE, DIMENSIONS, NEIGHBOURS = 3000, 64, 15
BLOCK = 256
# Passes over the terms that find the axes, and the dimensions beyond the wanted ones that speed them up.
PASSES, SPARE = 12, 32


class Model(NamedTuple):
    idf: np.ndarray  # weight of each term
    axes: np.ndarray  # terms x dimensions
    vectors: np.ndarray  # labelled documents x dimensions, of length 1
    labels: np.ndarray
    mean: float  # the score of a text that resembles no labelled one


def terms(text: bytes | None) -> np.ndarray:
    """Damped trigram counts of a whole text, of length 1, and the terms for repeated words."""
    out = np.zeros(TRIGRAMS + REPEATS, np.float32)
    raw = np.frombuffer(text or b"", np.uint8).astype(np.uint32)
    if len(raw) >= 3:
        key = (raw[:-2] * 0x9E3779B1 + raw[1:-1] * 0x85EBCA77 + raw[2:] * 0xC2B2AE3D).astype(np.uint32)
        counts = np.log1p(np.bincount((key ^ key >> 15) * np.uint32(0x2C1B3C6D) >> 20, minlength=TRIGRAMS))
        out[:TRIGRAMS] = counts / np.linalg.norm(counts)
    tokens = (text or b"").split()
    if tokens:
        # Longer texts repeat words by nature, so the share of different words is taken a stretch at a time.
        parts = [tokens[i:i + 100] for i in range(0, len(tokens), 100)]
        fresh = sum(len(set(p)) for p in parts) / len(tokens)
        out[TRIGRAMS + min(int(fresh * REPEATS), REPEATS - 1)] = REPEAT_WEIGHT
    return out


def fit(rows: np.ndarray, labels: np.ndarray, dimensions: int = DIMENSIONS) -> Model:
    """Latent semantic analysis of the labelled documents' terms: inverse document frequencies and leading axes.

    The axes come from repeated products with a thin block, so that nothing but
    `rows` itself, which is overwritten, takes much memory.
    """
    idf = np.log((1 + len(rows)) / (1 + np.count_nonzero(rows, axis=0))).astype(np.float32) + 1
    weighted = np.multiply(rows, idf, out=rows)
    block = np.random.default_rng(0).standard_normal((len(rows), dimensions + SPARE), np.float32)
    for _ in range(PASSES):
        basis = np.linalg.qr(weighted.T @ block)[0]
        block = weighted @ basis
    values, turn = np.linalg.eigh(block.T @ block)
    keep = np.argsort(values)[::-1][:dimensions]
    axes = basis @ turn[:, keep[values[keep] > 1e-4]]
    return Model(idf, axes, _unit(weighted @ axes), labels.astype(np.float32), float(labels.mean()))


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def score(rows: np.ndarray, model: Model, neighbours: int = NEIGHBOURS) -> np.ndarray:
    """Similarity-weighted mean label of the nearest labelled documents, for a block of documents' terms."""
    cosines = _unit((rows * model.idf) @ model.axes) @ model.vectors.T
    k = min(neighbours, cosines.shape[1])
    near = np.argpartition(cosines, -k, axis=1)[:, -k:]
    weight = np.maximum(np.take_along_axis(cosines, near, axis=1), 0) ** 2
    total = weight.sum(axis=1)
    votes = (weight * model.labels[near]).sum(axis=1)
    return np.where(total > 1e-6, votes / np.maximum(total, 1e-6), model.mean).clip(0, 1)


def train(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> Model:
    """Fits a model on up to `sample` labelled documents, chosen by a hash of their ids.

    `labels` holds `(doc_id, quality)` with 0 or 1; others are left out. Only
    the sampled documents' fixed-size term vectors reach the driver, one each
    even if rows repeat. Without any labelled document every score is 0.5.
    """
    known = (labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample))
    texts = docs.select(docs["doc_id"], docs["text"].cast("string").alias("text")).join(F.broadcast(known), "doc_id")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            vectors = [terms(t.as_py()).astype(np.float16).tobytes() for t in b.column("text").cast(pa.binary())]
            yield pa.RecordBatch.from_arrays([b.column("doc_id"), b.column("label"), pa.array(vectors, pa.binary())],
                                             ["doc_id", "label", "terms"])

    found = texts.select("doc_id", F.col("label").cast("int").alias("label"), "text").mapInArrow(
        run, "doc_id long, label int, terms binary")
    rows = found.groupBy("doc_id").agg(F.min("label").alias("label"), F.min("terms").alias("terms")).orderBy("doc_id").collect()
    if not rows:
        size = TRIGRAMS + REPEATS
        return Model(np.ones(size, np.float32), np.zeros((size, 1), np.float32), np.zeros((1, 1), np.float32),
                     np.full(1, 0.5, np.float32), 0.5)
    labels = np.array([r.label for r in rows])
    vectors = np.empty((len(rows), TRIGRAMS + REPEATS), np.float32)
    for i in range(len(rows)):
        vectors[i] = np.frombuffer(rows[i].terms, np.float16)
        rows[i] = None
    return fit(vectors, labels)


def score_documents(docs: DataFrame, model: Model) -> DataFrame:
    """`(doc_id, score)` of every row of `docs`, from the text alone, without a shuffle.

    The model has a fixed size, a few megabytes, and is sent to every task.
    Documents are compared with all labelled ones in blocks. Null, empty
    and very short texts resemble none and get the mean label.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = Model(*shared.value)
        for b in batches:
            texts = b.column("text").cast(pa.binary())
            found = [score(np.stack([terms(t.as_py()) for t in texts[at:at + BLOCK]]), model)
                     for at in range(0, len(texts), BLOCK)]
            yield pa.RecordBatch.from_arrays(
                [b.column("id"), pa.array(np.concatenate([np.zeros(0), *found]), pa.float64())], ["id", "score"])

    return docs.select(doc_id(docs).alias("id"), docs["text"].cast("string").alias("text")).mapInArrow(
        run, "id long, score double").select(shown_id("id").alias("doc_id"), "score")
