"""Highest inner products against a comparison of all rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from vitalframe.llm import nearest


def plain_top(rows, k):
    out = []
    for q, v in rows:
        if q % 10 == 0:
            scores = sorted((-float(np.dot(v, w)), i) for i, w in rows if i != q)
            out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


@pytest.mark.parametrize("block_rows", [20_000, 40])
def test_matches_comparison_of_all_rows(spark, monkeypatch, block_rows):
    monkeypatch.setattr(nearest, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest, "STEP", 16)
    rng = np.random.default_rng(6)
    centres = rng.normal(size=(5, 12)) * 60
    rows = [(i, np.floor(centres[i % 5] + rng.normal(size=12) * 12).tolist()) for i in range(500)]
    rows += [(600 + i, rows[7][1]) for i in range(90)] + [(800, [0.0] * 12)]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, rank int")
    got = sorted(tuple(r) for r in nearest.top_k(df, F.col("vec_id") % 10 == 0).collect())
    assert got == plain_top(rows, 5)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 2.0]), (0, [1.0, 2.0]), (1, [3.0, 1.0]), (2, None), (3, []), (4, [nan, 1.0]), (5, [None, 1.0]),
            (6, [inf, 0.0]), (7, [1.0]), (None, [9.0, 9.0]), (10, [3.0, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = sorted(tuple(r) for r in nearest.top_k(df, F.col("vec_id") % 10 == 0).collect())
    assert got == [(0, 1, 1, 5.0), (0, 2, 10, 5.0), (10, 1, 1, 10.0), (10, 2, 0, 5.0)]
    assert nearest.top_k(df.limit(0), F.col("vec_id") % 10 == 0).count() == 0
    assert nearest.top_k(df.limit(1), F.col("vec_id") % 10 == 0).count() == 0
