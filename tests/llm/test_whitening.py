"""Whitened vectors against numpy, on made-up vectors with odd ones."""

from __future__ import annotations

import numpy as np

from probelens.llm.whitening import whitened

SCHEMA = "vec_id long, vector array<float>, n string"


def test_whitened_vectors_equal_numpy(spark):
    draw = np.random.default_rng(3)
    good = (draw.normal(size=(300, 5)) @ draw.normal(size=(5, 5)) + 7).astype(np.float32)
    good[7] = good[8]
    odd = [None, [], [1.0], [1.0, None, 1.0, 1.0, 1.0], [1.0, float("nan"), 1.0, 1.0, 1.0], [float("inf")] * 5]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(good)] + [(900 + i, v, None) for i, v in enumerate(odd)]
    found = whitened(spark.createDataFrame(rows, SCHEMA).repartition(4), "vector", components=3).toPandas()
    x = np.floor(good.astype(float) * 64).astype(np.int64) + 1_000_000
    n, centred = len(x), x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    found = found.sort_values(["vec_id", "component"])
    assert list(found) == ["vec_id", "deviation", "component", "n", "whitened", "explained", "identity_error"][:1] + [
        "component", "n", "deviation", "whitened", "explained", "identity_error"]
    assert found.vec_id.tolist() == np.repeat(np.arange(n), 3).tolist() and set(found.n) == {n}
    assert found.deviation.tolist() == np.repeat(((n * x - x.sum(0)) ** 2).sum(1), 3).tolist()
    np.testing.assert_allclose(found.explained[:3], values[:3] / values.sum(), rtol=1e-9)
    white = found.whitened.to_numpy().reshape(n, 3)
    expected = centred @ axes[:, :3] / np.sqrt(values[:3])
    np.testing.assert_allclose(white, expected * np.sign((white * expected).sum(0)), atol=1e-8)
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-9


def test_huge_entries_stay_exact(spark):
    rows = [(i, [v, -v / 3], "") for i, v in enumerate([1e12, 3e12, -2e12, 5.0])]
    found = whitened(spark.createDataFrame(rows, "vec_id long, vector array<double>, n string"), "vector").toPandas()
    assert found.identity_error.iloc[0] < 1e-4 and found.deviation.isna().any()


def test_vectors_without_variance_have_no_components(spark):
    same = spark.createDataFrame([(1, [1.0, 2.0], ""), (2, [1.0, 2.0], "")], SCHEMA)
    for vectors in (same, same.limit(0)):
        found = whitened(vectors, "vector")
        assert found.isEmpty() and found.columns[:3] == ["vec_id", "component", "n"]
