import numpy as np
import pytest
from pyspark.sql import functions as F

from linkgraph.llm import whitening


def _frame(spark, vectors):
    return spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>").withColumn(
        "whitened", F.lit("an extra column"))


def test_polynomial_and_roots_with_multiplicity():
    for values in ([7], [5, 5, 3, 3, 3, 0, 2], [0, 0], [10**30, 1, 10**30 + 1]):
        polynomial = whitening.characteristic_polynomial(np.diag(np.array(values, dtype=object)))
        assert polynomial == _expanded(values)
        found = whitening.largest_roots(polynomial, 9)
        assert found == [(v << 128, values.count(v)) for v in sorted({v for v in values if v}, reverse=True)]


def _expanded(values):
    product = [1]
    for v in values:
        product = [a - v * b for a, b in zip([0, *product], [*product, 0])]
    return product


def test_polynomial_of_a_full_matrix_vanishes_at_its_eigenvalues():
    rows = np.random.default_rng(1).integers(-900, 900, (40, 12))
    scatter = whitening.products(rows)
    roots = whitening.largest_roots(whitening.characteristic_polynomial(scatter), 12)
    assert [r / 2**128 for r, _ in roots] == pytest.approx(np.linalg.eigvalsh(scatter.astype(float))[::-1], rel=1e-12)


def test_coordinates_equal_a_plain_decomposition(spark):
    rng = np.random.default_rng(2)
    vectors = (rng.normal(size=(400, 10)) * np.arange(1, 11) / 20 @ rng.normal(size=(10, 10))).astype(np.float32)
    odd = [None, [], [1.0], [float("nan")] * 10, [None] + [1.0] * 9, [float("inf")] * 10]
    df = _frame(spark, vectors.tolist() + odd)
    model = whitening.fit_whitening(df)
    rows = {r["vec_id"]: r for r in whitening.whiten(df, model).collect()}
    whole = np.floor(vectors.astype(float) * 1024)
    off = whole - whole.mean(axis=0)
    variance, axes = np.linalg.eigh(off.T @ off / 400)
    assert model.n == len(rows) == 400
    assert model.explained == pytest.approx(variance[:1:-1] / variance.sum(), rel=1e-10)
    expected = off @ axes[:, :1:-1] / np.sqrt(variance[:1:-1])
    found = np.array([rows[i]["whitened"] for i in range(400)])
    assert np.abs(found) == pytest.approx(np.abs(expected), abs=1e-9)
    assert [int(rows[i]["deviation"]) for i in range(400)] == ((400 * whole - whole.sum(axis=0))**2).sum(axis=1).astype(int).tolist()
    assert whitening.identity_error(whitening.whiten(df, model), 8) < 1e-12


def test_equal_axes_and_huge_entries(spark):
    square = [[1.0, 0.0, 0.0], [-1.0, 0.0, 0.0], [0.0, 1.0, 0.0], [0.0, -1.0, 0.0]]
    model = whitening.fit_whitening(_frame(spark, square))
    assert model.explained == (0.5, 0.5) and model.axes.shape == (3, 2)  # no variance along the third
    assert whitening.identity_error(whitening.whiten(_frame(spark, square), model), 2) < 1e-12
    huge = _frame(spark, [[3e38, 1.0], [-5e9, 2.0], [7.0, 3.0]])
    model = whitening.fit_whitening(huge)
    assert whitening.identity_error(whitening.whiten(huge, model), 1) < 1e-12
    whole = [(2**62, 1024), (-5 * 10**9 * 1024, 2048), (7 * 1024, 3072)]  # entries stop at 2^62
    exact = [sum((3 * v - sum(column))**2 for v, column in zip(row, zip(*whole))) for row in whole]
    assert [int(r["deviation"]) for r in whitening.whiten(huge, model).orderBy("vec_id").collect()] == exact


def test_vectors_without_variance(spark):
    for vectors in ([], [[1.0, 2.0]], [[1.0, 2.0]] * 5, [None]):
        df = _frame(spark, vectors)
        model = whitening.fit_whitening(df)
        rows = whitening.whiten(df, model).collect()
        assert model.explained == () and all(r["whitened"] == [] and r["deviation"] == 0 for r in rows)
        assert len(rows) == model.n == len([v for v in vectors if v])
