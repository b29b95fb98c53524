"""Whitened embeddings against a dense eigenvalue computation."""

from __future__ import annotations

import math

import numpy as np
import pytest

from barkit.llm import spectrum, whitening

SCHEMA = "vec_id long, embedding array<float>, whitened string, n int, _id int"


def triangle(rows: np.ndarray) -> np.ndarray:
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((rows.shape[1] - len(r), rows.shape[1]))])


def matrices() -> dict[str, np.ndarray]:
    rng = np.random.default_rng(7)
    orthonormal = np.linalg.qr(rng.standard_normal((90, 30)))[0]
    wilkinson = np.diag(np.abs(np.arange(-10.0, 11)) + 2) + np.eye(21, k=1) + np.eye(21, k=-1)
    return {
        "plain": rng.standard_normal((90, 30)),
        "graded": rng.standard_normal((90, 30)) * np.logspace(0, -7, 30),
        "equal values": orthonormal,
        "nearly equal values": orthonormal * (1 + 1e-9 * np.arange(30)),
        "pairs of equal values": orthonormal * (1 + np.arange(30) // 2),
        "pairs that no split separates": np.linalg.cholesky(wilkinson).T,
        "low rank": rng.standard_normal((90, 3)) @ rng.standard_normal((3, 30)),
        "fewer rows than columns": rng.standard_normal((4, 30)),
        "diagonal": np.diag([5.0, 5, 4, 1, 1, 1, 0, 0]),
        "one column": rng.standard_normal((5, 1)),
        "zeros": np.zeros((5, 4)),
    }


@pytest.mark.parametrize("name", matrices())
def test_singular_values_and_vectors(name):
    rows = matrices()[name]
    values, vectors = spectrum.leading_directions(triangle(rows), 8)
    expected = np.zeros(rows.shape[1])
    found = np.linalg.svd(rows, compute_uv=False)
    expected[: len(found)] = found**2
    np.testing.assert_allclose(values, expected, rtol=0, atol=1e-13 * max(expected[0], 1e-9))
    np.testing.assert_allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-11)
    np.testing.assert_allclose(rows.T @ (rows @ vectors), vectors * values[: vectors.shape[1]], atol=1e-12 * max(expected[0], 1e-9))


def test_small_values_keep_their_digits():
    diagonal, above = np.array([1.0, 1e-3, 1e-6, 1e-9]), np.array([1e-2, 1e-5, 1e-8])
    values = spectrum.squared_singular_values(diagonal, above)
    # The product of the singular values is that of the diagonal.
    assert math.isclose(math.prod(values), math.prod(diagonal) ** 2, rel_tol=1e-13)


@pytest.fixture(scope="module")
def vectors() -> list[tuple]:
    """Made-up vectors: ordinary, repeated, and several kinds that can't be used."""
    rng = np.random.default_rng(3)
    good = (rng.standard_normal((300, 6)) @ rng.standard_normal((6, 6)) + 2).astype(np.float32).tolist()
    good += [good[0]] * 150
    odd = [None, [], [None] * 6, [math.nan] + [0.0] * 5, [math.inf] + [0.0] * 5, [1.0, 2.0], [3e38] * 6, [0.0, None, 0.0, 0.0, 0.0, 0.0]]
    return [(i, v, "x", 1, None) for i, v in enumerate(good + odd)]


@pytest.mark.parametrize("partitions", [1, 40])
def test_whitened_embeddings(spark, vectors, tmp_path, partitions):
    spark.createDataFrame(vectors, SCHEMA).repartition(partitions).write.parquet(f"{tmp_path}/embeddings.parquet")
    got = whitening.whitened_embeddings(spark, str(tmp_path)).collect()
    numbers = np.array([[math.floor(1024 * c) + 100_000 for c in v] for _, v, *_ in vectors[:450]])
    n, sums = len(numbers), numbers.sum(axis=0)
    centred = (n * numbers - sums) / n
    variances, directions = np.linalg.eigh(centred.T @ centred / n)
    variances, directions = variances[::-1], directions[:, ::-1]
    found = np.full((n, 6), np.nan)
    for r in got:
        found[r.vec_id, r.component - 1] = r.whitened
        assert (r.n, r.deviation) == (n, ((n * numbers[r.vec_id] - sums) ** 2).sum())
        assert math.isclose(r.explained, variances[r.component - 1] / variances.sum(), rel_tol=1e-12)
        assert 0 <= r.identity_error < 1e-10
    assert len(got) == 6 * n
    expected = centred @ directions / np.sqrt(variances)
    np.testing.assert_allclose(found * np.sign((found * expected).sum(axis=0)), expected, atol=1e-10)


def test_deviations_beyond_a_long_stay_exact(spark):
    rows = [(i, [1e7 * i, -1e7 * i]) for i in range(50)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    fitted = whitening.fit_whitening(df)
    got = {r.vec_id: int(r.deviation) for r in whitening.whiten(df, fitted).collect()}
    step = 1024 * 10**7
    assert got == {i: 2 * (50 * i * step - step * 1225) ** 2 for i in range(50)}


def test_vectors_without_variance_and_empty_tables(spark, tmp_path):
    same = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert [r.whitened for r in whitening.whiten(same, whitening.fit_whitening(same)).collect()] == [[None, None]] * 2
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/embeddings.parquet")
    assert whitening.whitened_embeddings(spark, str(tmp_path)).collect() == []
