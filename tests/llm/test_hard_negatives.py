"""Hard negatives against a comparison of all rows; all vectors are made up for the test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import hard_negatives as mining

SCHEMA = "vec_id long, embedding array<float>, label int, norm string"


def made_up_rows(size: float) -> list[tuple]:
    rng = np.random.default_rng(6)
    centres = rng.normal(0, size, (6, 8))
    vectors = centres[rng.integers(0, 6, 700)] + rng.normal(0, size / 4, (700, 8))
    # Ties: equal vectors under several ids and labels.
    vectors[100:140] = vectors[0]
    rows = [(k, v.astype(np.float32).tolist(), int(rng.integers(0, 4)), "clash") for k, v in enumerate(vectors)]
    return rows


def expected(rows: list[tuple], every: int) -> list[tuple]:
    whole = {k: np.array([int(np.floor(mining.SCALE * float(x))) for x in v], dtype=object) for k, v, *_ in rows}
    label, out = {k: row_label for k, _, row_label, _ in rows}, []
    for a in whole:
        if a % every:
            continue
        order = sorted((-int(whole[a] @ v), k) for k, v in whole.items() if k != a)
        for p, positive in [x for x in order if label[x[1]] == label[a]][:5]:
            fits = [x for x in order if label[x[1]] != label[a] and 80 * -p <= 100 * -x[0] <= 100 * -p]
            out += [(a, positive, r + 1, k, -p, -n) for r, (n, k) in enumerate(fits[:5])]
    return sorted(out)


# Scores of the second size do not fit into floating-point numbers exactly.
@pytest.mark.parametrize("size", [1.0, 3e5])
def test_all_rows_compared(spark, size, monkeypatch):
    monkeypatch.setattr(mining, "ANCHORS", 50)
    rows = made_up_rows(size)
    odd = [(None, rows[0][1], 1, ""), (1000, None, 1, ""), (1010, rows[0][1], None, ""), (1020, [None] * 8, 1, ""),
           (1030, [float("nan")] * 8, 1, ""), (1040, [float("inf")] * 8, 2, ""), rows[3], rows[10]]
    docs = spark.createDataFrame(rows + odd, SCHEMA).repartition(3)
    found = mining.hard_negatives(docs, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == expected(rows, 10)


def test_bounds_hold_and_rule_out_rows():
    rng = np.random.default_rng(1)

    def vectors(centre):
        values = np.round(500 * (centre + rng.normal(0, 0.05, (40, 8))))
        norms = np.linalg.norm(values, axis=1)
        directions = np.eye(8)[:3]
        angles = np.arccos(np.clip(values @ directions.T / norms[:, None], -1, 1)).astype(np.float32)
        return mining.Vectors(np.arange(40), np.zeros(40), values.astype(np.int64), norms, angles)

    here, there = vectors(np.eye(8)[0]), vectors(-np.eye(8)[0])
    for one in (here, there):
        low, high = mining.score_bounds(here, one)
        exact = mining.scores(here.values, one.values)
        assert (low[:, None] <= exact).all() and (exact <= high[:, None]).all()
    assert (mining.score_bounds(here, there)[1] < 0).all()


def test_empty_table(spark):
    assert mining.hard_negatives(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
