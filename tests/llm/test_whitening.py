"""Whitened embeddings against numpy's eigenvectors, and the singular value solver alone."""

import numpy as np
import pytest

from eventide.llm.bidiagonal import leading_right_vectors
from eventide.llm.whitening import fit_whitening, grid_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, whitened string, x int"


def embeddings(spark, rows):
    return spark.createDataFrame([(i, v, None, 7) for i, v in rows], SCHEMA)


def spread_vectors(n, size, seed=5):
    rng = np.random.default_rng(seed)
    return [(i, [float(c) for c in v]) for i, v in enumerate(rng.normal(size=(n, size)) * np.linspace(3, 0.2, size))]


def test_against_eigenvectors(spark):
    rows = spread_vectors(400, 12)
    rows += [(1000 + i, rows[0][1]) for i in range(50)]  # copies count once in the fit, and each has its row
    odd = [(1, None), (2, []), (3, [1.0, None] * 6), (4, [float("nan")] * 12), (5, [float("inf")] * 12), (6, [1.0] * 5)]
    vectors = grid_vectors(embeddings(spark, rows + odd))
    fitted = fit_whitening(vectors, components=5)
    found = {r["vec_id"]: r for r in whiten(vectors, fitted).collect()}
    x = {i: np.floor(64 * np.float32(v).astype(float)).astype(int) + 1_000_000 for i, v in rows}
    fit = np.array(sorted({tuple(v) for v in x.values()}))
    n, sums = len(fit), fit.sum(axis=0)
    values, vecs = np.linalg.eigh(np.cov((fit - sums / n).T, bias=True))
    assert found.keys() == x.keys() and fitted.n == n == 400
    assert np.allclose(fitted.explained, values[::-1][:5] / values.sum(), rtol=1e-9) and fitted.identity_error < 1e-9
    for i, v in x.items():
        want = (v - sums / n) @ vecs[:, ::-1][:, :5] / np.sqrt(values[::-1][:5])
        assert np.allclose(np.abs(found[i]["whitened"]), np.abs(want), atol=1e-8)
        assert int(found[i]["deviation"]) == ((n * v - sums) ** 2).sum()


def test_deviation_beyond_64_bits(spark):
    rows = [(i, [3e38 if i == 0 else 0.0, float(i)]) for i in range(9)]
    vectors = grid_vectors(embeddings(spark, rows))
    fitted = fit_whitening(vectors)
    x = [(2 ** 40 if i == 0 else 0, 64 * i) for i in range(9)]
    sums = [sum(c) for c in zip(*x)]
    want = {i: sum((9 * c - s) ** 2 for c, s in zip(v, sums)) for i, v in enumerate(x)}
    assert {r["vec_id"]: int(r["deviation"]) for r in whiten(vectors, fitted).collect()} == want


@pytest.mark.parametrize("rows, components", [([], None), ([(1, [1.0, 2.0])], 0), ([(1, [1.0, 2.0]), (2, [2.0, 4.0]), (None, [3.0, 6.0])], 1)])
def test_few_directions(spark, rows, components):
    vectors = grid_vectors(embeddings(spark, rows))
    fitted = fit_whitening(vectors)
    if components is None:
        assert fitted is None
    else:
        assert [len(r["whitened"]) for r in whiten(vectors, fitted).collect()] == [components] * len(rows)


def test_singular_vectors():
    rng = np.random.default_rng(2)
    turned = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    cases = [np.eye(9), np.zeros((4, 4)), np.array([[2.0]]), np.diag(np.repeat(np.arange(1, 21.0), 2)) @ turned,
             rng.normal(size=(30, 4)) @ rng.normal(size=(4, 30)), rng.normal(size=(40, 40)) * np.logspace(0, -6, 40)]
    cases += [np.round(rng.normal(size=(n, n)) * 2) for n in range(1, 30)]
    for matrix in cases:
        values, vectors = leading_right_vectors(matrix, 16)
        want = np.linalg.svd(matrix, compute_uv=False)[:16] ** 2
        assert len(values) == (want > want.max() * 1e-22).sum()
        assert np.allclose(values, want[:len(values)], rtol=1e-8, atol=1e-13 * want.max())
        assert np.allclose(vectors.T @ vectors, np.eye(len(values)), atol=1e-9)
        assert np.allclose(matrix.T @ matrix @ vectors, vectors * values, atol=1e-11 * max(want.max(), 1))
