"""Hard negatives against brute force. All vectors here are made up for the tests."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from feedlens.llm import hard_negatives, jobs
from feedlens.workspace import run_folder

SCHEMA = "id long, label int, vector array<float>, score string"


def by_hand(rows, anchors, positives=5, negatives=10):
    """The same by comparing all pairs in Python integers; ``rows`` are ``(id, label, vector)``."""
    sound = [(i, label, [math.floor(256 * float(x)) for x in v]) for i, label, v in rows
             if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for a, label, v in sound:
        if not anchors(a):
            continue
        ranked = sorted((-sum(x * y for x, y in zip(v, w)), i, other) for i, other, w in sound)
        for p, i, _ in [r for r in ranked if r[2] == label and r[1] != a][:positives]:
            far = [r for r in ranked if r[2] != label and 30 * -p <= 100 * -r[0] <= 90 * -p][:negatives]
            out += [(a, i, n, j, -p, -s) for n, (s, j, _) in enumerate(far, 1)]
    return sorted(out)


@pytest.mark.parametrize("shape", [(1, 1, 1), (33, 64, 70), (100, 65, 129), (40, 200, 33)])
def test_product_is_exact(shape):
    m, k, n = shape
    rnd = np.random.default_rng(3)
    a, b = rnd.integers(-2**30, 2**30, (m, k)), rnd.integers(-2**26, 2**26, (k, n))
    assert (hard_negatives.product(a, b) == a @ b).all()


def test_first_prefers_earlier_of_equal_scores():
    assert hard_negatives.first(np.array([1, 5, 5, 2, 5]), 2).tolist() == [1, 2]
    assert hard_negatives.first(np.array([3, 3]), 5).tolist() == [0, 1]


def test_small_tiles_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "CANDIDATES", 37)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 4)
    rnd = np.random.default_rng(5)
    centres = rnd.normal(size=(6, 9)) / 3
    rows = [(i, i % 4, (centres[i % 6] + rnd.normal(size=9) / 6).astype(np.float32).tolist()) for i in range(300)]
    rows += [(i, i % 3, rows[10][2]) for i in range(300, 420)]  # many equal vectors, so many ties
    rows += [(1000, 1, None), (1010, None, rows[0][2]), (1020, 1, [None] * 9), (1030, 1, [float("nan")] * 9),
             (1040, 1, [float("inf")] * 9), (None, 1, rows[0][2]), (1050, 2, [0.5]), (1060, 2, []), (1070, 9, rows[3][2])]
    df = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA).repartition(3)
    got = hard_negatives.mine(df, F.col("id") % 10 == 0, run_folder(spark, "t"))
    want = by_hand(rows, lambda i: i % 10 == 0)
    assert len(want) > 500 and sorted(map(tuple, got.collect())) == want


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True), run_folder(spark, "t")).count() == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_job_equals_brute_force(spark, scale):
    rows = [(r[0], (r[1] + 1) % 10 if r[1] is not None and r[0] % 7 == 0 else r[1], r[2]) for r in
            spark.read.parquet(f"{data_dir(scale)}/embeddings.parquet").select("vec_id", "label", "embedding").collect()]
    want = by_hand(rows, lambda i: i % 100 == 0)
    assert want and sorted(map(tuple, jobs.mined_negatives(spark, data_dir(scale)).collect())) == want
