"""Whitened embeddings against a direct eigenvalue solver. All vectors are made up for the test."""

import numpy as np
import pytest

from epiframe.llm import whitening

VECTORS = "vec_id long, embedding array<float>, label int, entries string, component string"


@pytest.mark.parametrize(
    "values",
    [np.linspace(1, 2, 40), np.exp(-np.arange(40.0)), np.ones(12), np.array([3.0] * 5 + [2.0] * 5 + [1.0] * 9), np.array([5.0, 4.0] + [0.0] * 9), np.array([2.0]), np.zeros(3)],
)
def test_components_equal_a_direct_solver(values):
    turn = np.linalg.qr(np.random.default_rng(1).normal(size=(len(values),) * 2))[0]
    matrix = (turn * values) @ turn.T
    matrix = (matrix + matrix.T) / 2
    inertia = whitening.Inertia(matrix)
    assert [inertia.below(shift) for shift in (-0.5, 0.77, 1.51, 9.0)] == [int((values < shift).sum()) for shift in (-0.5, 0.77, 1.51, 9.0)]
    found, vectors = whitening.strongest_components(matrix, 8)
    expected = np.sort(values)[::-1][:8]
    assert np.allclose(found, expected[expected > 1e-12], atol=1e-13)
    assert np.allclose(matrix @ vectors, vectors * found, atol=1e-12)
    assert np.allclose(vectors.T @ vectors, np.eye(len(found)), atol=1e-12)


def test_whitened_vectors_equal_numpy(spark):
    rows = np.random.default_rng(2).normal(size=(300, 12)) * np.linspace(0.1, 1, 12)
    good = [(k, row.tolist()) for k, row in enumerate(rows.astype(np.float32))] + [(7, rows[7].astype(np.float32).tolist())]
    bad = [(900, None), (901, []), (902, [1.0] * 11 + [None]), (903, [float("nan")] * 12), (904, [float("-inf")] + [0.0] * 11)]
    docs = spark.createDataFrame([(k, row, None, "own", "own") for k, row in good + bad], VECTORS)
    found = whitening.whitened_vectors(docs, components=5).dropDuplicates(["vec_id", "component"]).orderBy("vec_id", "component").collect()
    whole = np.floor(1024 * np.array([row for _, row in good], np.float64)).astype(int) + 100_000
    apart = whole - whole.mean(axis=0)
    values, vectors = np.linalg.eigh(apart.T @ apart / len(whole))
    expected = (apart @ vectors[:, ::-1][:, :5] / np.sqrt(values[::-1][:5]))[:300]
    white = np.array([row.whitened for row in found]).reshape(300, 5)
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-9)
    assert [row.deviation for row in found[::5]] == ((len(whole) * whole - whole.sum(axis=0)) ** 2).sum(axis=1)[:300].tolist()
    assert np.allclose([row.explained for row in found[:5]], values[::-1][:5] / values.sum())
    assert {row.n for row in found} == {301} and max(row.identity_error for row in found) < 1e-10


def test_without_variance_there_are_no_components(spark):
    same = spark.createDataFrame([(1, [0.5, 0.25]), (2, [0.5, 0.25])], "vec_id long, embedding array<float>")
    assert whitening.whitened_vectors(same).collect() == []
    assert whitening.whitened_vectors(same.limit(0)).collect() == []
