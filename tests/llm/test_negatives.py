"""Hard negatives against a full ranking. All vectors are made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from ordermill.llm import negatives


@pytest.mark.parametrize("most", [1, 40, 300, 10**6, 2**28])
def test_packed_products_are_exact(most):
    rng = np.random.default_rng(most)
    rows, anchors = rng.integers(-most, most + 1, (37, 9)), rng.integers(-most, most // 2 + 1, (11, 9))
    assert (negatives.packed_products(rows, anchors) == rows @ anchors.T).all()
    assert (negatives.packed_products(np.full((3, 9), most), np.full((2, 9), -most)) == -9 * most * most).all()


def brute(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = set()
    for i, label, v in rows:
        if i % 10:
            continue
        ranked = sorted((-sum(map(lambda x, y: x * y, v, w)), j, other) for j, other, w in rows if j != i and len(w) == len(v))
        for p, positive, _ in [r for r in ranked if r[2] == label][:5]:
            close = [r for r in ranked if r[2] != label and 80 * -p <= 100 * -r[0] <= 100 * -p][:5]
            found |= {(i, positive, k + 1, j, -p, -s) for k, (s, j, _) in enumerate(close)}
    return found


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    base = rng.standard_normal((6, 8))
    rows = [(i, (base[i % 6] + 0.4 * rng.standard_normal(8)).tolist(), int(rng.choice([0, 0, 0, 1, 2]))) for i in range(300)]
    rows += [(300 + i, rows[0][1], i % 2) for i in range(40)]  # many equal vectors: ties by id
    odd = [None, [None] * 8, [float("nan")] * 8, [float("inf")] + [0.0] * 7, [0.0] * 8, [1.0, 2.0]]
    return [*rows, *((400 + i, v, 1) for i, v in enumerate(odd)), (500, rows[1][1], None)]


def mined(spark, rows):
    frame = spark.createDataFrame([(*r, "x", 1) for r in rows], "vec_id long, embedding array<double>, label int, id string, goals int")
    return [tuple(r) for r in negatives.hard_negatives(frame, F.col("vec_id") % 10 == 0).collect()]


def test_equals_a_full_ranking(spark, rows):
    got = mined(spark, rows)
    assert len(got) == len(set(got)) > 100 and set(got) == brute(rows)


def test_small_cells_give_the_same(spark, rows, monkeypatch):
    for name, size in (("ANCHORS", 7), ("ROWS", 60), ("STEP", 16)):
        monkeypatch.setattr(negatives, name, size)
    assert set(mined(spark, rows)) == brute(rows)


def test_repeated_and_missing_rows(spark):
    rows = [(0, [1.0, 0.0], 1), (0, [1.0, 0.0], 1), (1, [1.0, 0.0], 1), (2, [0.9, 0.0], 2), (2, [0.9, 0.0], 2)]
    assert sorted(mined(spark, rows)) == [(0, 1, 1, 2, 65536, 58880), (0, 1, 2, 2, 65536, 58880)]
    assert mined(spark, []) == [] and mined(spark, rows[:3]) == []
