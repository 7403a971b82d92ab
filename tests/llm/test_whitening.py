"""Whitening against a plain eigendecomposition, and the exact polynomial against hand-made matrices."""

from __future__ import annotations

import numpy as np

from commsettle.llm.spectrum import ROOT_BITS, characteristic_polynomial, eigenvectors, largest_roots
from commsettle.llm.whitening import whiten_embeddings

SCHEMA = "vec_id long, embedding array<float>, whitened int, i int"


def rows_of(vectors):
    return [(i, v, 0, 0) for i, v in vectors]


def test_whitening_matches_eigendecomposition(spark):
    rng = np.random.default_rng(3)
    data = (rng.normal(size=(300, 10)) @ rng.normal(size=(10, 10))).astype(np.float32)
    vectors = [(i, v.tolist()) for i, v in enumerate(data)]
    odd = [(900, None), (901, []), (902, [1.0, None] + [0.0] * 8), (903, [float("nan")] * 10), (904, [float("inf")] * 10), (905, [1.0, 2.0])]
    repeated = [(5, data[5].tolist()), (None, data[6].tolist())]
    found = whiten_embeddings(spark.createDataFrame(rows_of(vectors + odd + repeated), SCHEMA).repartition(4)).collect()
    x = np.floor(1024 * np.vstack([data, data[5:7]]).astype(float))
    n, centred = len(x), x - x.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / n)
    values, directions = values[::-1][:8], directions[:, ::-1][:, :8]
    want = centred @ directions / np.sqrt(values)
    assert len(found) == 8 * n and {r.n for r in found} == {n}
    got = np.zeros((300, 8))
    for r in found:
        if r.vec_id is not None:
            got[r.vec_id, r.component - 1] = r.whitened
            assert r.deviation == int(((n * x[r.vec_id] - x.sum(axis=0)) ** 2).sum())
            assert abs(r.explained - values[r.component - 1] / centred.var(axis=0).sum()) < 1e-12
    assert np.abs(np.abs(got) - np.abs(want[:300])).max() < 1e-9
    assert found[0].identity_error < 1e-9


def test_few_dimensions_and_no_variance(spark):
    line = spark.createDataFrame(rows_of([(1, [1.0, 2.0, 0.0]), (2, [2.0, 4.0, 0.0]), (3, [3.0, 6.0, 0.0])]), SCHEMA)
    found = whiten_embeddings(line).collect()
    assert [r.component for r in found] == [1, 1, 1] and found[0].explained == 1
    assert whiten_embeddings(spark.createDataFrame(rows_of([(1, [1.0]), (2, [1.0])]), SCHEMA)).count() == 0
    assert whiten_embeddings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_huge_entries_stay_exact(spark):
    far = spark.createDataFrame([(k, [float(k) * 1e14, float(k * k)]) for k in range(5)], "vec_id long, embedding array<double>")
    found = whiten_embeddings(far).collect()
    assert len(found) == 10 and found[0].identity_error < 1e-4
    assert all(r.deviation is None for r in found if r.vec_id != 2)


def test_polynomial_roots_and_vectors(spark):
    # Eigenvalues 7, 7, 3 and 0, turned out of the axes by a reflection that keeps whole numbers.
    turn = 2 * np.eye(4, dtype=int) - np.ones((4, 4), int)
    matrix = (turn @ np.diag([7, 3, 7, 0]) @ turn).astype(object)
    polynomial = characteristic_polynomial(spark, matrix)
    assert polynomial == [0, -28 * 28 * 12, 28 * 28 + 2 * 28 * 12, -(28 + 28 + 12), 1]
    roots = largest_roots(polynomial, 4)
    assert roots == [28 << ROOT_BITS, 28 << ROOT_BITS, 12 << ROOT_BITS, 0]
    vectors = eigenvectors(matrix, roots)
    assert np.allclose(vectors.T @ vectors, np.eye(4), atol=1e-14)
    assert np.allclose(matrix.astype(float) @ vectors, vectors * [28, 28, 12, 0], atol=1e-12)
