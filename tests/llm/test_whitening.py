"""Whitening against numpy's eigenvectors, and the singular-value solver on awkward matrices."""

import numpy as np
import pytest

from barsmith.llm import whitening
from barsmith.llm.bidiagonal import leading_directions
from barsmith.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>, id string"


def orthogonal(rng, n):
    return np.linalg.qr(rng.normal(size=(n, n)))[0]


@pytest.mark.parametrize("values", [
    np.linspace(1, 3, 40), np.repeat([5.0, 3.0, 3 - 1e-9, 1.0], 6), 10.0 ** -np.arange(10), [2.0], [4.0, 0.0, 0.0], 1 + 1e-7 * np.arange(20)])
def test_directions_of_known_matrices(values):
    rng, n = np.random.default_rng(1), len(values)
    a = orthogonal(rng, n) @ np.diag(values) @ orthogonal(rng, n)
    squares, vectors = leading_directions(a, n)
    assert len(squares) == np.count_nonzero(values)
    assert np.allclose(np.sqrt(squares), np.sort(values)[::-1][:len(squares)], rtol=1e-6)
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)), atol=1e-7)
    assert np.allclose(a.T @ (a @ vectors), vectors * squares, atol=1e-7)


@pytest.mark.parametrize("matrix", [np.eye(5), np.diag([5.0, 5, 3, 3, 1]), np.ones((4, 4)), np.zeros((3, 3))])
def test_directions_of_plain_matrices(matrix):
    squares, vectors = leading_directions(matrix, 4)
    assert len(squares) == min(4, np.linalg.matrix_rank(matrix))
    assert np.allclose(vectors.T @ vectors, np.eye(len(squares)))
    assert np.allclose(matrix.T @ (matrix @ vectors), vectors * squares)


@pytest.mark.parametrize("at_once", [16, 2])
def test_whitened_vectors_equal_plain_ones(spark, folder, monkeypatch, at_once):
    monkeypatch.setattr(whitening, "FACTORS_AT_ONCE", at_once)
    monkeypatch.setattr(whitening, "ROWS_AT_ONCE", 7)
    rng = np.random.default_rng(3)
    vectors = (rng.normal(size=(150, 6)) * [8, 5, 3, 2, 1, 0.5] + 40).astype(np.float32)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(7, rows[7][1], "x"), (None, rows[8][1], None), (500, [1.0], "x")]
    odd = [(900, None, "x"), (901, [1.0, None], "x"), (902, [float("nan")] * 6, "x"), (903, [float("inf")] * 6, "x")]
    got = whiten(spark, spark.createDataFrame([*rows, *odd], SCHEMA).repartition(7), folder, components=4).toPandas()

    x = np.array([np.floor(np.pad(np.float32(v).astype(float), (0, 6 - len(v))) * 64) + 1_000_000 for _, v, _ in rows])
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    white = centred @ axes[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    exact = ((n * x - x.sum(0)).astype(np.int64) ** 2).sum(1)
    assert len(got) == 4 * n and set(got.n) == {n} and got.identity_error.max() < 1e-9
    for component, own in got.groupby("component"):
        assert np.allclose(own.explained, values[-component] / values.sum())
        own = own[own.vec_id != 7].set_index("vec_id").whitened
        keep = [i for i, (name, _, _) in enumerate(rows) if name not in (7, None)]
        want = white[keep, component - 1]
        have = own[[rows[i][0] for i in keep]].to_numpy()
        assert np.allclose(have * np.sign(have @ want), want, atol=1e-8)
    assert sorted(got[got.component == 1].deviation) == sorted(exact)


def test_tables_without_variance(spark, folder):
    rows = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    assert whiten(spark, rows, f"{folder}/equal").count() == 0
    assert whiten(spark, rows.limit(0), f"{folder}/none").count() == 0


def test_deviations_stay_exact_beyond_floats():
    big = np.array([[3_000_000_001, 1], [2 ** 33, 0]])
    assert whitening._deviations(big).to_pylist() == [3_000_000_001 ** 2 + 1, None]
