"""Projections against NumPy solves of the same problem."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from winnow.operators import project, sums


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(300, 4)) @ rng.normal(size=(4, 12)) + 0.3 * rng.normal(size=(300, 12))
    x = (x - x[:240].mean(0)) / x[:240].std(0)
    rows = [(i, bool(i >= 240), v.tolist()) for i, v in enumerate(x)]
    return x, spark.createDataFrame(rows, "id long, is_test boolean, features array<double>").repartition(5)


def components(frame) -> np.ndarray:
    return np.array([r.components for r in frame.orderBy("id").collect()])


def test_pca_and_factor_scores_match_numpy(data, monkeypatch):
    monkeypatch.setattr(sums, "FAN_IN", 2)
    monkeypatch.setattr(sums, "BLOCK_VALUES", 50)
    x, rows = data
    t = x[:240]
    moments = project.moments(rows.where("not is_test"), 12)
    cov = np.cov(t.T, bias=True)
    assert moments.n == 240 and np.allclose(moments.cov, cov) and np.allclose(moments.mean, t.mean(0))
    pca = project.pca_from_moments(moments, 3)
    values, vectors = np.linalg.eigh(cov)
    want = (x - t.mean(0)) @ project.orient(vectors[:, ::-1][:, :3])
    assert np.allclose(components(pca.projection.apply(rows)), want)
    assert np.allclose(pca.ratios, values[::-1][:3] / values.sum())
    factors = project.factor_analysis_from_moments(moments, 4, tol=1e-10)
    model = factors.loadings.T @ factors.loadings + np.diag(factors.psi)
    posterior = (x - t.mean(0)) @ np.linalg.solve(model, factors.loadings.T)
    assert np.allclose(components(factors.projection.apply(rows)), posterior, atol=1e-6)
    assert np.abs(model - cov).max() < 0.05


def test_rows_are_projected_in_small_pieces(data, monkeypatch):
    x, rows = data
    batch = pa.RecordBatch.from_arrays([pa.array(x.tolist())], ["features"])
    monkeypatch.setattr(project, "_PIECE_VALUES", 12 * 7)
    pieces = list(project._pieces(batch, "features"))
    assert max(map(len, pieces)) == 7 and np.array_equal(np.vstack(pieces), x)


def test_discriminant_matches_a_direct_solve(data):
    x, rows = data
    t, label = x[:240], np.arange(240) % 3 == 0
    train = rows.where("not is_test")
    low, high = (project.moments(train.where(c), 12) for c in ("id % 3 <> 0", "id % 3 = 0"))
    w = project.discriminant(low, high)
    within = np.vstack([t[label] - t[label].mean(0), t[~label] - t[~label].mean(0)])
    pooled = within.T @ within / 238
    want = np.linalg.solve(pooled, t[label].mean(0) - t[~label].mean(0))
    assert np.allclose(w, want / np.sqrt(want @ pooled @ want))
    assert not project.discriminant(low, low).any()
