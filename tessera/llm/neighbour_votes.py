"""Text quality by the votes of the most similar labelled texts.

Texts become vectors in a latent-semantic space: hashed counts of byte pairs,
and of words that come again within a few words, weighted by how telling they
are, and projected on the leading directions of the labelled texts.  A bounded
set of labelled vectors goes to every task, which computes all cosines of its
documents in blocks and lets the nearest labels vote, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.tables import read_table, row_key, store, without
from tessera.llm.word_hashes import find_words, text_slices

# The model is fitted on at most this many labelled texts, taken by a hash of their doc_id.
LABELLED_TEXTS = 3000
TERMS = 2048
DIRECTIONS = 64
NEIGHBOURS = 15
GOOD = 0.3

# Texts worked on together, and how far back a repeated word is looked for.
_BLOCK = 512
_LOOK_BACK = 3


def term_weights(texts: pa.Array) -> np.ndarray:
    """Damped counts of each text's hashed byte pairs, with the weight of its repeated words in the last place."""
    words = find_words(texts)
    sizes = np.diff(np.concatenate([[0], np.cumsum(
        pa.compute.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False), dtype=np.int64)]))
    row = np.repeat(np.arange(len(texts), dtype=np.int64), sizes)
    pairs = words.raw[:-1].astype(np.uint32) << np.uint32(8) | words.raw[1:]
    term = (pairs * np.uint32(0x9E3779B1) >> np.uint32(21)).astype(np.int64) % (TERMS - 1)
    inside = row[:-1] == row[1:]
    counts = np.bincount((row[:-1] * TERMS + term)[inside], minlength=len(texts) * TERMS).astype(np.float32)
    counts = counts.reshape(len(texts), TERMS)
    owner = np.searchsorted(words.bounds, np.arange(len(words.hashes)), "right") - 1
    again = np.zeros(len(owner), dtype=bool)
    for back in range(1, _LOOK_BACK + 1):
        again[back:] |= (words.hashes[back:] == words.hashes[:-back]) & (owner[back:] == owner[:-back])
    weights = np.log1p(counts)
    # As heavy as all byte pairs together where every word is a repeat.
    repeated = np.bincount(owner[again], minlength=len(texts)) / np.maximum(np.diff(words.bounds), 1)
    weights[:, -1] = repeated * np.linalg.norm(weights, axis=1)
    return weights


def _unit_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


class NeighbourVotes:
    """Labelled texts in their latent-semantic space."""

    def __init__(self, weights: np.ndarray, labels: np.ndarray):
        self.rate = float(labels.mean()) if len(labels) else 0.5
        self.labels = labels.astype(np.float32)
        self.telling = np.log((1 + len(weights)) / (1 + (weights > 0).sum(axis=0))).astype(np.float32) + 1
        known = _unit_rows(weights * self.telling)
        _, directions = np.linalg.eigh((known.T @ known).astype(np.float64))
        self.directions = directions[:, ::-1][:, :DIRECTIONS].astype(np.float32)
        self.known = _unit_rows(known @ self.directions)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest labelled texts, weighted by similarity."""
        if not len(self.labels):
            return np.full(len(weights), self.rate)
        cosines = _unit_rows(_unit_rows(weights * self.telling) @ self.directions) @ self.known.T
        count = min(NEIGHBOURS, cosines.shape[1])
        nearest = np.argpartition(-cosines, count - 1, axis=1)[:, :count]
        votes = np.maximum(np.take_along_axis(cosines, nearest, axis=1), 0).astype(np.float64)
        total = votes.sum(axis=1)
        found = (votes * self.labels[nearest]).sum(axis=1) / np.maximum(total, 1e-9)
        return np.where(total > 1e-9, np.clip(found, 0, 1), self.rate)


def _blocks(texts: pa.Array) -> Iterator[pa.Array]:
    for start, stop in text_slices(texts):
        for first in range(start, stop, _BLOCK):
            yield texts[first:min(stop, first + _BLOCK)]


def _weight_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        done = 0
        for block in _blocks(batch["text"]):
            weights = term_weights(block).astype(np.float16)
            yield pa.record_batch({"label": batch["label"][done:done + len(block)],
                                   "weights": pa.array([row.tobytes() for row in weights], pa.binary())})
            done += len(block)


def fit_votes(docs: DataFrame, labels: DataFrame) -> NeighbourVotes:
    """Fit on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) names.

    Of more than ``LABELLED_TEXTS`` labels those with the smallest hash of their
    doc_id are used.  Without any label every score is one half.
    """
    chosen = store(labels.where("label IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "label")
                   .orderBy(F.xxhash64("doc_id"), "doc_id", "label").limit(LABELLED_TEXTS))
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", F.col("label").cast("int")) \
        .mapInArrow(_weight_rows, "label int, weights binary").collect()
    rows.sort(key=lambda row: (row.label, row.weights))
    weights = np.frombuffer(b"".join(row.weights for row in rows), np.float16).reshape(-1, TERMS)
    return NeighbourVotes(weights.astype(np.float32), np.array([row.label for row in rows]))


def vote(spark: SparkSession, model: NeighbourVotes, text: str = "text") -> Column:
    """The score of a text column, from 0 to 1; a text without byte pairs gets the share of label 1."""
    shared = spark.sparkContext.broadcast(model)

    def score(texts: pa.Array) -> pa.Array:
        parts = [shared.value.scores(term_weights(block)) for block in _blocks(texts)]
        return pa.array(np.concatenate(parts) if parts else [], pa.float64())

    return F.arrow_udf(score, "double")(text)


def keep_likely_good(docs: DataFrame, model: NeighbourVotes) -> DataFrame:
    """``docs`` with all columns, without rows that score under ``GOOD``.

    Null and empty texts score the share of label 1; repeated rows score alike.
    """
    scored = docs.select(row_key().alias("row_key"), vote(docs.sparkSession, model).alias("score"))
    return without(docs, store(scored.where(F.col("score") < GOOD).select("row_key").distinct()))


def quality_labels(spark: SparkSession, folder: str) -> DataFrame:
    """(doc_id, label): the quality labels in ``folder``."""
    return read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))


def held_out() -> Column:
    """A fifth of the documents, by a checksum of their doc_id, that no model may learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def document_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document in ``documents``, learnt from labels outside the held-out fifth."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    model = fit_votes(docs, quality_labels(spark, folder).where(~held_out()))
    return docs.select("doc_id", held_out().alias("held_out"), vote(spark, model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= GOOD).cast("int"))
