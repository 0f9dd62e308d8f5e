"""Whitening against NumPy's eigenvectors of the covariance."""

from __future__ import annotations

import numpy as np
import pytest

from salesflow.llm import queries, whitening

FIELDS = "vec_id long, embedding array<double>, whitened string, deviation string"
RANDOM = np.random.default_rng(8)


@pytest.mark.parametrize(
    "rows",
    [
        RANDOM.normal(size=(300, 24)),
        RANDOM.normal(size=(300, 24)) * np.logspace(0, -6, 24),
        np.repeat(RANDOM.normal(size=(300, 6)), 4, axis=1),
        np.tile(np.eye(24), (5, 1)),
        RANDOM.normal(size=(9, 24)),
        RANDOM.normal(size=(40, 1)),
    ],
    ids=["ordinary", "graded", "copied columns", "equal variances", "few rows", "one column"],
)
def test_singular_values_and_directions(rows):
    rows = rows - rows.mean(axis=0)
    square = rows.T @ rows
    triangle = np.zeros_like(square)
    triangle[: len(rows)] = np.linalg.qr(rows, mode="r")
    diagonal, above, right = whitening.bidiagonal(triangle)
    values = whitening.squared_singular_values(diagonal, above)
    directions = right @ whitening.right_directions(diagonal, above, values)
    close = 1e-11 * np.abs(square).max() + 1e-300
    assert np.allclose(values, np.linalg.eigvalsh(square)[::-1], rtol=0, atol=len(square) * close)
    assert np.allclose(directions.T @ directions, np.eye(len(square)), atol=1e-10)
    assert np.allclose(square @ directions, directions * values, atol=len(square) * close)


def test_whitened_rows_have_unit_covariance_and_exact_deviations(spark):
    vectors = RANDOM.normal(0, 40, (400, 10)) @ RANDOM.normal(size=(10, 10))
    vectors[:, 9] = vectors[:, 8]
    odd = [(900, None), (901, []), (902, [None] * 10), (903, [float("nan")] * 10), (904, [float("-inf")] * 10)]
    table = spark.createDataFrame([(k, row, "x", "y") for k, row in [*enumerate(vectors.tolist()), (7, vectors[7].tolist()), *odd]], FIELDS)
    fitted = whitening.fit_whitening(table)
    assert fitted.count == 401 and fitted.directions.shape == (10, 9)  # two equal columns span one direction
    assert whitening.identity_error(table, fitted) < 1e-9
    found = whitening.whiten(table, fitted).collect()
    whole = np.floor(np.concatenate([vectors, vectors[7:8]]) * 64).astype(int) + 1_000_000
    want = ((401 * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert sorted((row.vec_id, int(row.deviation)) for row in found) == sorted(zip([*range(400), 7], want.tolist(), strict=True))
    values = np.array([row.whitened for row in found])
    assert np.allclose(np.cov(values.T, bias=True), np.eye(9), atol=1e-9)


def test_deviations_beyond_64_bits_stay_exact():
    vectors, count = np.array([[10**9, 5], [3, 10**9]]), 10**9 + 7
    sums = np.array([12345, 678])
    want = [sum((count * x - s) ** 2 for x, s in zip(row, sums.tolist(), strict=True)) for row in vectors.tolist()]
    assert [int(value) for value in whitening._deviations(vectors, count, sums).to_pylist()] == want


def test_tables_without_vectors_or_variance(spark):
    empty = spark.createDataFrame([], FIELDS)
    assert whitening.fit_whitening(empty) is None
    assert whitening.whiten(empty, None).count() == 0 and whitening.identity_error(empty, None) == 0
    same = spark.createDataFrame([(k, [1.5, 2.5], "", "") for k in range(5)], FIELDS)
    fitted = whitening.fit_whitening(same)
    assert [tuple(row) for row in whitening.whiten(same, fitted).select("deviation", "whitened").distinct().collect()] == [(0, [])]


def test_the_query_gives_a_row_for_every_component(spark, odd):
    rows = [row for row in spark.read.parquet(f"{odd}/embeddings.parquet").collect() if row.embedding is not None]
    whole = np.floor(np.array([row.embedding for row in rows], float) * 64).astype(int) + 1_000_000
    centred = whole - whole.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(rows))
    values, want = values[::-1], (centred @ directions / np.sqrt(values))[:, ::-1][:, :32]
    found = {(row.vec_id, row.component): row for row in queries.whitened_embeddings(spark, odd).collect()}
    assert len(found) == 32 * len(rows)
    for k, row in enumerate(rows):
        for place in range(32):
            entry = found[row.vec_id, place + 1]
            assert abs(abs(entry.whitened) - abs(want[k, place])) < 1e-8
            assert abs(entry.explained - values[place] / values.sum()) < 1e-10 and entry.identity_error < 1e-9
