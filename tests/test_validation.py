"""Predictions for rows that no fit has seen, against plain versions of the same rules."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from winnow.operators import impute, prep, project
from winnow.plans import school, swarm, validation
from winnow.sources.raw import read_table


def plain_fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Class-weighted ridge logistic regression by plain Newton steps with halving."""
    if len(set(y)) == 1:
        return np.array([1.0 if y[0] else -1.0] + [0.0] * x.shape[1])
    a, n = np.hstack([np.ones((len(x), 1)), x]), len(y)
    w = np.where(y == 1, n / (2 * y.sum()), n / (2 * (n - y.sum())))
    ridge = np.r_[0.0, np.ones(x.shape[1])]
    loss = lambda c: w @ np.logaddexp(0, -(2 * y - 1) * (a @ c)) + 0.5 * ridge @ c**2
    c = np.zeros(a.shape[1])
    for _ in range(100):
        p = 0.5 * (1 + np.tanh(a @ c / 2))
        step = np.linalg.solve((a * (w * p * (1 - p))[:, None]).T @ a + np.diag(ridge), a.T @ (w * (p - y)) + ridge * c)
        while loss(c - step) > loss(c) + 1e-12 and np.abs(step).max() > 1e-12:
            step = step / 2
        c = c - step
    return c


def f1(y: np.ndarray, guess: np.ndarray) -> float:
    return 2 * (y & guess).sum() / max(y.sum() + guess.sum(), 1)


def test_months_are_predicted_from_sheets_known_before_them(spark, sf001):
    raw = read_table(spark, sf001, "school_scores").toPandas()
    raw["label"] = raw["record_id"].map({r.id: r.label for r in school.points(spark, sf001).collect()})
    rows = raw[raw[prep.DESCRIPTORS].notna().all(axis=1) & raw["label"].notna()]
    x, y = rows[prep.DESCRIPTORS].to_numpy(), rows["label"].to_numpy(int)
    month = rows["assessed_at"].dt.strftime("%Y-%m-01")
    got = {str(r.month): r for r in validation.backtest_by_month(spark, sf001).collect()}
    assert got.keys() == set(month)
    for first, r in got.items():
        start = pd.Timestamp(first)
        before, inside = ((rows["assessed_at"] < start) & (rows["loaded_at"] < start)).to_numpy(), (month == first).to_numpy()
        assert (r.n_train, r.n_test) == (before.sum(), inside.sum())
        if not r.n_train:
            assert r.accuracy is None and r.f1 is None
            continue
        coef = plain_fit(x[before], y[before])
        guess = (coef[0] + x[inside] @ coef[1:] > 0).astype(int)
        assert r.accuracy == pytest.approx((guess == y[inside]).mean()) and r.f1 == pytest.approx(f1(y[inside], guess))


def test_missing_values_follow_from_the_present_ones():
    # The second column is twice the first and the third varies by itself.
    rng = np.random.default_rng(1)
    a, b = rng.normal(size=(2, 500))
    x = np.stack([a, 2 * a, b], axis=1)
    mean, cov = x.mean(0), np.cov(x.T, bias=True)
    nan = np.nan
    got = impute.expected_values(np.array([[1.0, nan, 5.0], [nan, nan, nan], [nan, 4.0, 0.0], [7.0, 8.0, 9.0]]), mean, cov)
    assert np.allclose(got, [[1, 2, 5], mean, [2, 4, 0], [7, 8, 9]])


def test_incomplete_sheets_are_filled_and_keep_what_they_have(spark, sf001):
    raw = read_table(spark, sf001, "school_scores").toPandas().set_index("record_id")[prep.DESCRIPTORS]
    gaps = raw[raw.isna().any(axis=1)]
    got = {r.id: r for r in validation.predict_incomplete_sheets(spark, sf001).collect()}
    assert got.keys() == set(gaps.index) and len(got) > 0
    for key, values in gaps.iterrows():
        there, filled = values.notna().to_numpy(), np.array(got[key].features)
        assert np.isfinite(filled).all() and np.array_equal(filled[there], values[there]) and got[key].n_missing == (~there).sum()


def test_runs_are_scored_by_fits_that_never_saw_them(spark, sf001):
    got = validation.evaluate_unseen_runs(spark, sf001).toPandas()
    usable = swarm.split_points(spark, sf001).count()
    runs = read_table(spark, sf001, "swarm_runs").toPandas()
    assert got["n"].sum() == usable and set(got["scenario"].dropna()) <= set(runs["scenario"].str.lower())
    assert got["scenario"].is_unique and got[["accuracy", "f1"]].stack().between(0, 1).all()


def test_component_count_is_chosen_once(spark, sf001, monkeypatch):
    monkeypatch.setattr(validation, "COMPONENT_COUNTS", [1, 10, 50])
    got = validation.choose_component_count(spark, sf001).toPandas()
    best = got[got["f1_mean"] >= got["f1_mean"].max() - 1e-9]["k"].min()
    assert got.loc[got["chosen"], "k"].tolist() == [best] and got["test_f1"].notna().equals(got["chosen"])
    # Fewer than 50 train rows span less than 50 dimensions, which keep all of the variance.
    assert got["retained"].is_monotonic_increasing and got["retained"].iloc[-1] == pytest.approx(1)
    ten = swarm.pca_explained_variance(spark, sf001).where("component = 10").first().cumulative
    assert got.loc[got["k"] == 10, "retained"].item() == pytest.approx(ten)


@pytest.mark.parametrize("noise", [0.01, 1.0])
def test_components_found_by_products_equal_the_eigenvectors(spark, noise):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(400, 6)) @ rng.normal(size=(6, 90)) + noise * rng.normal(size=(400, 90))
    rows = spark.createDataFrame([(v.tolist(),) for v in x], "features array<double>").repartition(4)
    fit = project.fit_pca(rows, 90, 8)
    values, vectors = np.linalg.eigh(np.cov(x.T, bias=True))
    assert np.allclose(fit.eigenvalues, values[::-1][:8]) and fit.trace == pytest.approx(values.sum())
    assert np.allclose(fit.projection.matrix, project.orient(vectors[:, ::-1][:, :8]), atol=1e-7)
