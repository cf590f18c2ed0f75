"""Whitening against eigenvectors of the covariance, on vectors made up for these tests."""

import math

import numpy as np

from changetide.llm import whitening as w

SCHEMA = "vec_id long, embedding array<float>, whitened string"


def whiten(spark, vectors, k=3):
    table = spark.createDataFrame([(i, v, "own") for i, v in enumerate(vectors)], SCHEMA)
    usable = w.usable_vectors(table.repartition(4))
    model = w.fit(usable)
    if model is None:
        return None, {}, usable
    rows = w.whitened(usable, model, k, ["vec_id", "whitened"]).collect()
    return model, {r[0]: r for r in rows}, usable


def test_against_covariance(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 40).astype(np.float32).tolist()
    vectors += vectors[:50] + [vectors[0]] * 100  # copies count once in the fit
    odd = [None, [], [1.0] * 5, [math.nan] * 6, [math.inf] + [0.0] * 5, [None] + [0.0] * 5]
    model, rows, usable = whiten(spark, vectors + odd)
    x = np.array([[math.floor(64 * c) + 1_000_000 for c in v] for v in vectors])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = (n * fit - sums) / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    assert model.n == n and sorted(rows) == list(range(len(vectors)))
    assert np.allclose(model.variances, values[::-1], rtol=1e-9)
    assert math.isclose(model.total_variance, values.sum(), rel_tol=1e-9)
    want = (n * x - sums) / n @ axes[:, ::-1][:, :3] / np.sqrt(values[::-1][:3])
    got = np.array([rows[i][2] for i in range(len(vectors))])
    assert np.allclose(got * np.sign((got * want).sum(axis=0)), want, atol=1e-7)
    assert [rows[i][3] for i in range(len(vectors))] == ((n * x - sums) ** 2).sum(axis=1).tolist()
    assert rows[0][1] == "own"
    assert w.identity_error(usable, model, 3) < 1e-9


def test_directions_without_variance_are_left_out(spark):
    rng = np.random.default_rng(5)
    plane = rng.normal(size=(60, 2)) * 9
    vectors = np.column_stack([np.floor(plane), np.floor(plane).sum(axis=1), np.full(60, 3.0)]).tolist()
    model, rows, usable = whiten(spark, vectors, k=4)
    assert len(model.variances) == 2 and len(rows[0][2]) == 2
    assert w.identity_error(usable, model, 2) < 1e-9


def test_one_vector_and_none(spark):
    model, rows, _ = whiten(spark, [[1.0, 2.0]] * 3)
    assert model.n == 1 and len(model.variances) == 0 and [r[2] for r in rows.values()] == [[]] * 3
    assert whiten(spark, [])[0] is None


def test_very_large_entries(spark):
    model, rows, _ = whiten(spark, [[3e38, 0.0], [-3e38, 1.0], [0.0, 2.0]])
    assert model.n == 3 and len(rows) == 3
    assert all(r[3] is None for i, r in rows.items() if i < 2)
