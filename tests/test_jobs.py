"""Whole jobs on the small tables, checked by what their results must satisfy."""

from __future__ import annotations

import unicodedata

import numpy as np
import pytest

from winnow.plans import profiling, school, swarm
from winnow.sources.tables import overwrite_table, table_for


def test_reports_agree_with_the_predictions_they_sum_up(spark, sf001):
    parted = school.split_points(spark, sf001)
    pairs = school.predicted(parted).where("is_test").select("label", "prediction").toPandas()
    label, guess = pairs["label"].to_numpy(), pairs["prediction"].to_numpy()
    report = school.classification_report(spark, sf001).first()
    hits = int(((label == 1) & (guess == 1)).sum())
    assert report.n_test == len(pairs)
    assert report.accuracy == pytest.approx((label == guess).mean())
    assert report.f1 == pytest.approx(2 * hits / (label.sum() + guess.sum()))
    assert school.accuracy(spark, sf001).first()[0] == report.accuracy
    full = school.prefix_sweep(spark, sf001).where("n_features = 24").first()
    assert (full.accuracy, full.f1) == (report.accuracy, report.f1)


def test_stored_results_are_rebuilt_when_their_input_changes(spark, scratch_dir):
    source, built = f"{scratch_dir}/input", []

    def build():
        built.append(1)
        return overwrite_table(spark.range(len(built)).toDF("n"), "rebuilt", "results", made_from=spark.read.parquet(source))

    for n, builds in ((3, 1), (3, 1), (4, 2), (4, 2)):
        if not built or n > 3 and builds > len(built):
            spark.range(n).write.mode("overwrite").parquet(source)
        assert table_for(spark.read.parquet(source), "rebuilt", "results", build).count() == builds == len(built)


def test_given_coefficients_score_raw_descriptors(spark):
    values = [[float(i + j) for j in range(24)] for i in range(3)]
    points = spark.createDataFrame(list(enumerate(values)), "id long, features array<double>")
    terms = spark.createDataFrame([("d01", 1.0), ("d24", -0.5), ("intercept", 11.5 - 1)], "term string, coefficient double")
    got = {r.id: (r.margin, r.prediction) for r in school.apply_coefficients(points, terms).collect()}
    assert got == {0: (-1.0, 0), 1: (-0.5, 0), 2: (0.0, 0)}
    with pytest.raises(ValueError, match="unknown terms"):
        school.apply_coefficients(points, spark.createDataFrame([("d25", 1.0)], "term string, coefficient double"))


def test_wide_scaling_uses_train_rows_only(spark, sf001):
    scaled = swarm.standard_scale(spark, sf001).where("not is_test").toPandas()
    x = np.stack(scaled["features"].to_numpy())
    assert np.abs(x.mean(0)).max() < 1e-9 and np.allclose(x.std(0)[x.std(0) > 0], 1)


def test_one_linear_score_equals_scaling_projecting_and_classifying(spark, sf001):
    scorer = swarm.fit_scorer(spark, sf001)
    rows = {r.id: np.array(r.features) for r in swarm.split_points(spark, sf001).select("id", "features").collect()}
    projected = swarm.pca_project(spark, sf001)
    coef = swarm.score_components(projected, swarm.N_COMPONENTS)["coef"]
    for r in projected.collect():
        assert scorer[0] + rows[r.id] @ scorer[1:] == pytest.approx(coef[0] + np.array(r.components) @ coef[1:], abs=1e-6)


def test_discriminant_component_is_centred_and_higher_for_flocking_snapshots(spark, sf001):
    train = swarm.lda_project(spark, sf001, "lda_test").where("not is_test").toPandas()
    assert abs(train["component"].mean()) < 1e-9
    means = train.groupby("label")["component"].mean()
    within = ((train["component"] - train["label"].map(means)) ** 2).sum() / (len(train) - 2)
    assert means[1] > means[0] and within == pytest.approx(1)
    assert [r.method for r in spark.table("lda_test.gold_projection_lda").collect()] == ["LDA"]


def test_validation_chooses_one_size_per_method(spark, sf001):
    found = school.cross_validate_selection(spark, sf001).toPandas()
    assert len(found) == 72 and found["test_f1"].notna().equals(found["chosen"])
    # With all descriptors kept, their order makes no difference.
    assert np.ptp(found.loc[found["n_features"] == 24, "f1_mean"]) < 1e-9
    for _, rows in found.groupby("method"):
        best = rows[rows["f1_mean"] >= rows["f1_mean"].max() - 1e-9]
        assert rows.loc[rows["chosen"], "n_features"].tolist() == [best["n_features"].min()]


def test_prefixes_wider_than_the_table_are_refused():
    with pytest.raises(ValueError, match="features asked for"):
        swarm._sweep(None, {"order": [0, 1, 2]}, [1, 5])


def test_wide_rows_are_packed_in_table_order_and_profiled(spark, sf001):
    raw = swarm.raw(spark, sf001).toPandas().set_index("snapshot_id")
    names = swarm.feature_names(spark, sf001)
    packed = swarm.assemble_features(spark, sf001).collect()
    assert {r.id for r in packed} == set(raw.index[raw["flocking"].notna()])
    for r in packed[:20]:
        assert np.array_equal(np.array(r.features, float), raw.loc[r.id, names].to_numpy(float), equal_nan=True)
    for r in profiling.describe_numeric_approx(spark, sf001).collect()[::200]:
        values = np.sort(raw[r.feature].dropna().to_numpy())
        assert r["count"] == len(values) and r.mean == pytest.approx(values.mean()) and (r.min, r.max) == (values[0], values[-1])
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            low, high = np.searchsorted(values, q, "left"), np.searchsorted(values, q, "right") - 1
            assert q in values and low - 0.01 * len(values) - 1 <= (len(values) - 1) * p <= high + 0.01 * len(values) + 1
