"""Whitening against a full eigendecomposition of the covariance."""

import numpy as np
import pytest

from shoplake.llm.whitening import whiten

VECTORS = "vec_id long, embedding array<double>, id string, vector string"


def table(spark, rows, parts=3):
    """Made-up vectors, with extra columns named like the ones used inside."""
    full = [(i, None if v is None else [None if c is None else float(c) for c in v], "x", "y") for i, v in rows]
    return spark.createDataFrame(full, VECTORS).repartition(parts)


def expected(matrix, components):
    centred = matrix - matrix.mean(axis=0)
    values, turned = np.linalg.eigh(centred.T @ centred / len(matrix))
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    return values, centred @ turned / np.sqrt(values), (centred**2).sum() / len(matrix)


def check(spark, matrix, components, places=1e-7):
    got, model, error = whiten(table(spark, enumerate(matrix)), components)
    values, whitened, trace = expected(matrix, components)
    rows = np.array([r.whitened for r in got.orderBy("id").collect()])
    signs = np.sign((rows * whitened).sum(axis=0))
    assert np.allclose(rows * signs, whitened, atol=places)
    assert np.allclose(model.eigenvalues, values, rtol=1e-10)
    assert np.allclose(model.explained, values / trace, rtol=1e-10)
    assert error < 1e-8


@pytest.mark.parametrize("width", [5, 40, 90])
def test_matches_a_full_decomposition(spark, width):
    draw = np.random.default_rng(width)
    matrix = draw.standard_normal((600, width)) * np.linspace(3, 1, width) + 1000
    check(spark, matrix, min(width, 12))


def test_components_of_the_tables(spark, sf001):
    vectors = spark.read.parquet(f"{sf001}/embeddings.parquet")
    got, model, error = whiten(vectors)
    matrix = np.array([r.embedding for r in vectors.collect()], float)
    values, _, _ = expected(matrix, 32)
    assert got.count() == len(matrix) and error < 1e-8
    assert np.allclose(model.eigenvalues, values, rtol=1e-9)


def test_more_equal_eigenvalues_than_spare_directions(spark):
    # Each of 80 dimensions varies alone and by the same amount.
    matrix = np.vstack([np.eye(80), -np.eye(80)]) * 5
    _, model, error = whiten(table(spark, enumerate(matrix)), 8)
    assert np.allclose(model.eigenvalues, 25 / 80) and error < 1e-8


def test_odd_rows(spark):
    line = [(i, [i, 2 * i, 0]) for i in range(6)]
    odd = [(10, None), (11, [1, None, 2]), (12, [float("nan"), 1, 1]), (13, [float("inf"), 1, 1]), (14, []), (15, [1, 2])]
    got, model, _ = whiten(table(spark, line + [line[0], (None, [1, 2, 0])] + odd))
    rows = got.collect()
    assert sorted(r.id for r in rows if r.id is not None) == [0, 0, 1, 2, 3, 4, 5] and len(rows) == 8
    assert model.n == 8 and all(len(r.whitened) == 1 for r in rows)  # they vary along one line only
    assert whiten(table(spark, odd[:2]))[0].collect() == []
    same, _, error = whiten(table(spark, [(1, [4, 5]), (2, [4, 5])]))
    assert [r.whitened for r in same.collect()] == [[], []] and error == 0
