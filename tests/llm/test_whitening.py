"""Whitening, against a singular value decomposition on one machine."""

import numpy as np
import pytest

from venuelens.llm import whitening


def table(spark, vectors):
    rows = [(i, v, "x", 1) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<float>, id string, at int").repartition(3)


def spread(seed, rows, size, rank=None):
    rng = np.random.default_rng(seed)
    return (rng.normal(size=(rows, rank or size)) @ rng.normal(size=(rank or size, size)) / 4).astype(np.float32)


@pytest.mark.parametrize("vectors", [spread(1, 200, 12), spread(2, 60, 9, 3) * 40, np.vstack([np.eye(8), -np.eye(8)]) * 3, spread(3, 5, 12), np.vstack([spread(4, 40, 20)] * 3)])
def test_matches_decomposition(spark, vectors):
    """Random, flat, evenly spread, few and repeated vectors, and unusable ones between them."""
    size = vectors.shape[1]
    odd = [None, [], [1.0] * (size + 1), [None] + [1.0] * (size - 1), [float("nan")] * size, [float("inf")] + [0.0] * (size - 1)]
    given = table(spark, [*vectors.tolist(), *odd])
    x = np.floor(64 * vectors.astype(float)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, sums = len(fit), fit.sum(0)
    _, values, axes = np.linalg.svd((fit * n - sums) / n, full_matrices=False)
    values, axes = values**2 / n, axes.T
    fitted = whitening.fit_whitening(given, "embedding", components=6)
    kept = min(6, int((values > 1e-9 * values[0]).sum()))
    assert fitted.rows == n and fitted.sums == sums.tolist() and len(fitted.variances) == kept
    np.testing.assert_allclose(fitted.variances, values[:kept], rtol=1e-8)
    assert fitted.total_variance == pytest.approx(values.sum()) and fitted.identity_error < 1e-9
    got = {r.vec_id: r for r in whitening.whiten(given, fitted).collect()}
    assert sorted(got) == list(range(len(vectors)))
    assert [got[i].deviation for i in sorted(got)] == [sum(int(v) ** 2 for v in n * row - sums) for row in x]
    found = np.array([got[i].whitened for i in sorted(got)])
    for k in range(kept):
        if np.sum(np.abs(values - values[k]) < 1e-6 * values[0]) == 1:  # equal variances leave the axis free
            want = (x - sums / n) @ axes[:, k] / np.sqrt(values[k])
            np.testing.assert_allclose(found[:, k] * np.sign(found[:, k] @ want), want, atol=1e-8)


def test_nothing_to_fit(spark):
    given = table(spark, [None, [float("nan")]])
    assert whitening.fit_whitening(given, "embedding") is None
    assert not whitening.whiten(given, None).collect()
    alone = table(spark, [[1.0, 2.0], [1.0, 2.0]])
    fitted = whitening.fit_whitening(alone, "embedding")
    assert [(r.deviation, r.whitened) for r in whitening.whiten(alone, fitted).collect()] == [(0, []), (0, [])]
