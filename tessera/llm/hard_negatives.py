"""Hard negatives: rows of another label that are nearly as similar to an anchor as its best partners.

Similarity is the inner product of vectors of whole numbers, so results are
exact.  Every vector is stored with its norm and its angles to a few reference
directions.  By the triangle inequality, the angle between an anchor and a row
lies between the difference and the sum of their angles to each reference;
times the norms, its cosine gives bounds for the score.  Rows lie in order of
their nearest reference and the angle to it, so whole blocks are ruled out
for an anchor at once, and only what may fall into its window is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import store
from tessera.operators.ordering import add_row_index

# Components are multiplied by this and rounded down.
SCALE = 256
POSITIVES = 5
NEGATIVES = 5
# A negative scores between this many percent of the positive's score and all of it.
LEAST_PERCENT = 80
REFERENCES = 32
# Anchors whose vectors go to every task at a time; more take further passes.
ANCHORS = 8192

_BLOCK = 1024
# Angles are stored with an error below this.
_SLACK = 1e-6
_LONG = np.iinfo(np.int64)


class Vectors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    norms: np.ndarray
    angles: np.ndarray   # one row for each vector, one column for each reference


def _matrix(column: pa.Array, rows: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(rows, -1)


def _vectors(batch: pa.RecordBatch | pa.Table) -> Vectors:
    n = batch.num_rows
    column = {name: batch[name].combine_chunks() if isinstance(batch, pa.Table) else batch[name]
              for name in ("vec_id", "label", "vector", "norm", "angles")}
    return Vectors(column["vec_id"].to_numpy(), column["label"].to_numpy(), _matrix(column["vector"], n),
                   column["norm"].to_numpy(), _matrix(column["angles"], n))


def whole_vectors(rows: DataFrame) -> DataFrame:
    """(vec_id, label, vector): the usable rows, with vectors of whole numbers that are all equally long.

    Rows with a null vec_id, label, vector or component, or one that is not
    finite, take no part.  A shorter vector ends in zeros.  Of rows with one
    vec_id, the one with the smallest label and vector stays.
    """
    usable = rows.where("vec_id IS NOT NULL AND label IS NOT NULL AND embedding IS NOT NULL").where(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
    whole = usable.select("vec_id", F.struct(F.col("label").cast("int").alias("label"), F.transform(
        "embedding", lambda x: F.floor(SCALE * x.cast("double"))).alias("vector")).alias("row")) \
        .groupBy("vec_id").agg(F.min("row").alias("row")).select("vec_id", "row.*")
    whole = store(whole)
    longest = whole.agg(F.max(F.size("vector"))).first()[0] or 0
    return whole.withColumn("vector", F.concat("vector", F.array_repeat(
        F.lit(0).cast("long"), F.lit(longest) - F.size("vector"))))


def _angle_rows(batches: Iterator[pa.RecordBatch], references: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not batch.num_rows:
            continue
        values = _matrix(batch["vector"], batch.num_rows).astype(np.float64)
        norms = np.linalg.norm(values, axis=1)
        cosines = values @ references.T / np.maximum(norms, 1e-9)[:, None]
        angles = np.arccos(np.clip(cosines, -1, 1))
        yield pa.record_batch({
            "vec_id": batch["vec_id"], "label": batch["label"], "vector": batch["vector"], "norm": norms,
            "angles": pa.FixedSizeListArray.from_arrays(angles.astype(np.float32).ravel(), angles.shape[1])
            .cast(pa.list_(pa.float32())),
            "nearest": angles.argmin(axis=1).astype(np.int32), "angle": angles.min(axis=1)})


def with_angles(whole: DataFrame) -> DataFrame:
    """Add norms and angles, and lay the rows out by their nearest reference and the angle to it."""
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(REFERENCES).select("vector").collect()
    directions = np.array([row.vector for row in sample] or [[]], np.float64)
    lengths = np.linalg.norm(directions, axis=1)
    directions = directions[lengths > 0] / lengths[lengths > 0, None]
    if not len(directions):
        directions = np.zeros((1, directions.shape[1]))
    placed = whole.mapInArrow(partial(_angle_rows, references=directions),
                              "vec_id long, label int, vector array<long>, norm double, angles array<float>, "
                              "nearest int, angle double")
    return store(placed.repartitionByRange("nearest", "angle", "vec_id")
                 .sortWithinPartitions("nearest", "angle").drop("nearest", "angle"))


class Search(NamedTuple):
    """For each slot, the anchor it belongs to and the scores it asks for; labels must be equal or must differ."""

    anchors: Vectors
    of: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    same_label: bool
    count: int


def score_bounds(anchors: Vectors, rows: Vectors) -> tuple[np.ndarray, np.ndarray]:
    """For each anchor, bounds of its scores with all of ``rows``."""
    least, most = rows.angles.min(axis=0) - _SLACK, rows.angles.max(axis=0) + _SLACK
    apart = np.maximum(anchors.angles - most, least - anchors.angles).max(axis=1)
    together = np.minimum(anchors.angles + most, 2 * np.pi - anchors.angles - least).min(axis=1)
    short, long = rows.norms.min(), rows.norms.max()
    high, low = np.cos(np.clip(apart - _SLACK, 0, np.pi)), np.cos(np.clip(together + _SLACK, 0, np.pi))
    room = 1 + 1e-9 * anchors.norms * long
    return (anchors.norms * low * np.where(low < 0, long, short) - room,
            anchors.norms * high * np.where(high < 0, short, long) + room)


def scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Exact inner products: in floating point while every sum stays a whole number there."""
    largest = float(np.abs(anchors).max(initial=0)) * float(np.abs(rows).max(initial=0)) * anchors.shape[1]
    if largest < 2 ** 52:
        return (anchors.astype(np.float64) @ rows.T.astype(np.float64)).astype(np.int64)
    return anchors @ rows.T


def _found_rows(batches: Iterator[pa.RecordBatch], shared) -> Iterator[pa.RecordBatch]:
    """(slot, score, vec_id): the best rows of this task for each slot, highest score and smallest vec_id first."""
    search: Search = shared.value
    anchors = search.anchors
    # What is kept so far, in order; the last score that is good enough for each slot.
    kept = np.zeros((3, 0), np.int64)
    least = search.lowest.copy()
    for batch in batches:
        for start in range(0, batch.num_rows, _BLOCK):
            rows = _vectors(batch.slice(start, _BLOCK))
            low, high = score_bounds(anchors, rows)
            open_slots = np.flatnonzero((high[search.of] >= least) & (low[search.of] <= search.highest))
            if not len(open_slots):
                continue
            used, place = np.unique(search.of[open_slots], return_inverse=True)
            found = scores(anchors.values[used], rows.values)
            fits = (anchors.labels[used][:, None] == rows.labels) == search.same_label
            fits &= anchors.ids[used][:, None] != rows.ids
            wanted = found[place]
            slot, row = np.nonzero(fits[place] & (wanted >= least[open_slots, None])
                                   & (wanted <= search.highest[open_slots, None]))
            if not len(slot):
                continue
            kept = np.hstack([kept, np.array([open_slots[slot], wanted[slot, row], rows.ids[row]])])
            kept = kept[:, np.lexsort((kept[2], -kept[1], kept[0]))]
            firsts = np.searchsorted(kept[0], kept[0])
            rank = np.arange(kept.shape[1]) - firsts
            kept = kept[:, rank < search.count]
            full = rank[rank < search.count] == search.count - 1
            least[kept[0][full]] = kept[1][full]
    yield pa.record_batch({"slot": kept[0].astype(np.int32), "score": kept[1], "vec_id": kept[2]})


def _best(rows: DataFrame, search: Search) -> DataFrame:
    """(slot, rank, score, vec_id) of the first rows for each slot, from 1."""
    shared = rows.sparkSession.sparkContext.broadcast(search)
    return rows.mapInArrow(partial(_found_rows, shared=shared), "slot int, score long, vec_id long") \
        .withColumn("rank", F.expr("row_number() OVER (PARTITION BY slot ORDER BY score DESC, vec_id)")) \
        .where(F.col("rank") <= search.count)


def hard_negatives(rows: DataFrame, anchor: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for the rows marked by ``anchor``.

    ``rows`` are (vec_id, embedding, label); see ``whole_vectors`` for those
    that take part.  An anchor's positives are its best rows of the same
    label; the negatives of each are the best rows of other labels within the
    allowed scores.  Ties go to the smaller vec_id.  An anchor without
    positives, and a positive without negatives, have no rows.
    """
    spark = rows.sparkSession
    placed = with_angles(whole_vectors(rows))
    anchors = store(add_row_index(placed.where(anchor), [F.col("vec_id")]))
    results = spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, "
                                        "positive_score long, negative_score long")
    for start in range(0, anchors.count(), ANCHORS):
        part = _vectors(anchors.where(F.col("position").between(start, start + ANCHORS - 1))
                        .orderBy("position").drop("position").toArrow())
        every = np.arange(len(part.ids))
        best = _best(placed, Search(part, every, np.full(len(every), _LONG.min), np.full(len(every), _LONG.max),
                                    True, POSITIVES)).orderBy("slot", "rank").toPandas()
        score = best.score.to_numpy()
        pairs = spark.createDataFrame(best.assign(anchor_id=part.ids[best.slot], slot=np.arange(len(best))).rename(
            columns={"vec_id": "positive_id", "score": "positive_score"})[
                ["slot", "anchor_id", "positive_id", "positive_score"]],
            "slot int, anchor_id long, positive_id long, positive_score long")
        found = _best(placed, Search(part, best.slot.to_numpy(), -(-LEAST_PERCENT * score // 100), score,
                                     False, NEGATIVES))
        results = results.unionAll(store(found.join(pairs, "slot").select(
            "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score"))))
    return results
