"""Nearest neighbours against brute force: recall, copies, ties and vectors that take no part."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from orderlens.llm import nearest_vectors as nv


def brute_force(vectors: dict, most: int) -> dict:
    found = {}
    for i, q in vectors.items():
        if i % 20 == 0:
            scores = sorted((-float(np.dot(q, v)), j) for j, v in vectors.items() if j != i and len(v) == len(q))
            found[i] = [(j, -s) for s, j in scores[:most]]
    return found


def neighbours(spark, vectors: dict, most: int = 20, kind: str = "double") -> dict:
    rows = spark.createDataFrame([(i, v.tolist(), "x") for i, v in vectors.items()], f"vec_id long, embedding array<{kind}>, id string")
    found: dict = {}
    for r in nv.nearest_vectors(rows, F.col("vec_id") % 20 == 0, most).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(found[r.query_id])
    return found


def test_chi_square_bound():
    rng = np.random.default_rng(1)
    drawn = (rng.normal(size=(200_000, nv.PROJECTIONS)) ** 2).sum(axis=1)
    assert abs((drawn < nv.chi_square_bound(0.9)).mean() - 0.9) < 0.005


@pytest.mark.parametrize("clusters", [1, 40])
def test_recall_over_many_parts(spark, monkeypatch, clusters):
    monkeypatch.setattr(nv, "PART_VECTORS", 300)
    monkeypatch.setattr(nv, "PART_QUERIES", 20)
    monkeypatch.setattr(nv, "BUCKET_VECTORS", 16)
    rng = np.random.default_rng(clusters)
    x = rng.normal(size=(clusters, 12))[rng.integers(0, clusters, 2000)] * 3 * (clusters > 1) + rng.normal(size=(2000, 12))
    vectors = dict(enumerate(x * rng.uniform(0.2, 5, (2000, 1))))
    found, expected = neighbours(spark, vectors), brute_force(vectors, 20)
    assert found.keys() == expected.keys() and all(len(rows) == 20 for rows in found.values())
    shared = sum(len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) for q in expected)
    assert shared >= 0.95 * 20 * len(expected)
    assert all(math.isclose(s, float(np.dot(vectors[q], vectors[i])), abs_tol=1e-12) for q in found for i, s in found[q])


def test_copies_ties_and_small_tables(spark):
    vectors = {i: np.array([1.0, 0.5]) for i in range(100)} | {200: np.array([0.0, 2.0]), 201: np.array([1.0, 2.0, 3.0]), 220: np.array([5.0, 5.0, 5.0])}
    assert neighbours(spark, vectors, 5) == brute_force(vectors, 5)
    assert neighbours(spark, {20: np.array([1.0])}) == {}


def test_unusable_vectors_take_no_part(spark):
    odd = [(0, [1.0, 1.0]), (1, None), (2, []), (3, [0.0, 0.0]), (4, [float("nan"), 1.0]), (5, [None, 1.0]), (6, [float("inf"), 1.0]), (7, [1e300, 1.0]), (None, [1.0, 1.0]), (20, None), (40, [-1.0, 0.0])]
    rows = spark.createDataFrame(odd, "vec_id long, embedding array<double>")
    found = nv.nearest_vectors(rows, F.col("vec_id") % 20 == 0)
    assert sorted((r.query_id, r["rank"], r.vec_id) for r in found.collect()) == [(0, 1, 7), (0, 2, 40), (40, 1, 0), (40, 2, 7)]
    assert nv.nearest_vectors(rows.limit(0), F.lit(True)).count() == 0
