"""Whitened vectors compared with numpy's eigenvectors of the whole covariance."""

import numpy as np
import pytest

from pricepanel.llm.whitening import whiten


def compare(spark, rows, components=32):
    found = whiten(spark.createDataFrame(rows, "vec_id long, embedding array<float>, component string").repartition(5), components)
    found = found.toPandas()
    fit = [(i, np.floor(64 * np.float32(v).astype(float))) for i, v, _ in rows
           if v and all(x is not None and np.isfinite(x) for x in v)]
    x = np.array([v for _, v in fit]) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, vectors = np.linalg.eigh(centred.T @ centred / n)
    values, vectors = values[::-1], vectors[:, ::-1]
    size = min(components, int((values > 1e-9 * values[0]).sum()))
    assert len(found) == n * size
    assert (found.n == n).all() and found.identity_error.nunique() == 1 and found.identity_error[0] <= 1e-9
    np.testing.assert_allclose(found.groupby("component").explained.first(), values[:size] / values.sum(), rtol=1e-10)
    whole = x.astype(int)
    deviation = {i: int(((n * row - whole.sum(0)) ** 2).sum()) for (i, _), row in zip(fit, whole, strict=True)}
    assert all(deviation[i] == d for i, d in zip(found.vec_id, found.deviation, strict=True))
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened")
    return table, {i: row for (i, _), row in zip(fit, centred @ vectors[:, :size] / np.sqrt(values[:size]), strict=True)}


@pytest.mark.parametrize(("width", "components"), [(40, 32), (6, 32), (90, 5)])
def test_components_match_eigenvectors(spark, width, components):
    rng = np.random.default_rng(width)
    data = rng.normal(size=(700, width)) * rng.uniform(0.2, 3, width) @ np.linalg.qr(rng.normal(size=(width, width)))[0]
    rows = [(i, row.tolist(), "x") for i, row in enumerate(data)]
    rows += [(900, None, "x"), (901, [], "x"), (902, [None] + [1.0] * (width - 1), "x"), (903, [float("nan")] * width, "x"),
             (904, [float("inf")] * width, "x"), rows[3]]
    found, expected = compare(spark, rows, components)
    expected = np.array([expected[i] for i in found.index])
    signs = np.sign((found.to_numpy() * expected).sum(0))
    np.testing.assert_allclose(found.to_numpy() * signs, expected, atol=1e-8)


def test_directions_without_variance_and_equal_variances(spark):
    corners = [[float(a), float(b), float(c), float(a + b), 7.0] for a in (0, 1) for b in (0, 1) for c in (0, 1)]
    found, _ = compare(spark, [(i, corner, "x") for i, corner in enumerate(corners)])
    assert found.shape == (8, 3)


def test_nothing_to_whiten(spark):
    schema = "vec_id long, embedding array<float>"
    assert whiten(spark.createDataFrame([], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, None)], schema)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
