"""Whitening against a dense eigendecomposition."""

import math

import numpy as np
import pytest

from sheetfold.llm.whitening import fit_components, scaled_vectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component string"


def check(spark, rows, most=4):
    """Compare the whitened ``rows`` (key, entries) with numpy's eigenvectors; returns the number of components."""
    vectors = spark.createDataFrame([(k, v, "other") for k, v in rows], SCHEMA).repartition(3)
    found = whiten(vectors, fit_components(scaled_vectors(vectors), most)).collect()
    sound = [(k, v) for k, v in rows if v is not None and all(c is not None and math.isfinite(c) for c in v)]
    width = max(len(v) for _, v in sound)
    x = np.array([[math.floor(256 * float(np.float32(c))) for c in v] + [0] * (width - len(v)) for _, v in sound])
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    centred = fit - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    values, axes = values[::-1], axes[:, ::-1]
    rank = min(most, int((values > 1e-9 * values[0]).sum())) if values[0] > 1e-9 else 0
    assert len(found) == rank * len(sound)
    expected = sorted((k, int(((n * row - sums) ** 2).sum())) for (k, _), row in zip(sound, x))
    for component in range(1, rank + 1):
        mine = [r for r in found if r["component"] == component]
        assert sorted((r["vec_id"], r["deviation"]) for r in mine) == expected
        assert {r["n"] for r in mine} == {n} and mine[0]["identity_error"] < 1e-9
        assert mine[0]["explained"] == pytest.approx(values[component - 1] / values.sum(), rel=1e-9)
        at = {k: row for (k, _), row in zip(sound, x)}
        theirs = np.array([(at[r["vec_id"]] - sums / n) @ axes[:, component - 1] for r in mine]) / np.sqrt(values[component - 1])
        ours = np.array([r["whitened"] for r in mine])
        if np.abs(np.delete(values, component - 1) - values[component - 1]).min() > 1e-6 * values[0]:
            assert min(np.abs(ours - theirs).max(), np.abs(ours + theirs).max()) < 1e-8
    return rank


def test_whitening_equals_the_eigendecomposition(spark):
    draw = np.random.default_rng(1)
    data = draw.standard_normal((300, 12)) * np.linspace(3, 0.2, 12) + 5
    rows = [(i, row.tolist()) for i, row in enumerate(data)]
    odd = [(900, None), (901, [1.0, None] + [0.0] * 10), (902, [float("nan")] * 12), (903, [float("inf")] * 12), (904, rows[0][1]), (905, [1.5])]
    assert check(spark, rows + odd) == 4


def test_equal_variances_and_missing_directions(spark):
    corners = [[a, b, 7.0, a] for a in (-1.0, 1.0) for b in (-math.sqrt(2), math.sqrt(2))]
    assert check(spark, list(enumerate(corners))) == 2
    axes = np.vstack([np.eye(6), -np.eye(6)]).tolist()
    assert check(spark, list(enumerate(axes))) == 4
    assert check(spark, [(1, [2.0, 3.0]), (2, [2.0, 3.0])]) == 0


def test_no_vectors(spark):
    empty = spark.createDataFrame([(1, None, "")], SCHEMA)
    assert fit_components(scaled_vectors(empty)) is None and whiten(empty, None).count() == 0
