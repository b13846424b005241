"""Classifier, rankers, splits and the neighbour map, by laws that they must keep."""

from __future__ import annotations

import hashlib
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from winnow.operators import logistic, rank, split


def labelled(spark, n: int, d: int, parts: int = 3):
    rng = np.random.default_rng(d)
    x = rng.normal(size=(n, d)) * 3 + 1
    y = (x[:, 0] - x[:, 1] + rng.normal(size=n) > 0.5).astype(int)
    rows = [(i, int(label), v.tolist()) for i, (label, v) in enumerate(zip(y, x))]
    return x, y, spark.createDataFrame(rows, "id long, label int, features array<double>").repartition(parts)


@pytest.mark.parametrize("width", [24, 500, 2400])
def test_fit_ends_where_the_gradient_vanishes(spark, width):
    x, y, rows = labelled(spark, 60, width)
    coef = logistic.fit_logistic(rows, {"all": list(range(width))})["all"]
    weight = np.where(y == 1, len(y) / (2 * y.sum()), len(y) / (2 * (len(y) - y.sum())))
    p = 1 / (1 + np.exp(-(coef[0] + x @ coef[1:])))
    gradient = np.concatenate([[weight @ (p - y)], x.T @ (weight * (p - y)) + coef[1:]])
    assert np.abs(gradient).max() < 1e-6


def test_each_model_has_its_own_time_and_right_scores(spark):
    x, y, rows = labelled(spark, 400, 300)
    parted = rows.withColumn("is_test", F.col("id") % 4 == 0)
    found = logistic.sweep(parted, {"narrow": [0], "wide": list(range(300))})
    assert found["wide"]["time_s"] > 3 * found["narrow"]["time_s"] > 0
    test = np.arange(400) % 4 == 0
    guess = found["wide"]["coef"][0] + x[test] @ found["wide"]["coef"][1:] > 0
    assert found["wide"]["accuracy"] == pytest.approx((guess == y[test]).mean())
    hits = (guess & (y[test] == 1)).sum()
    assert found["wide"]["f1"] == pytest.approx(2 * hits / (guess.sum() + y[test].sum()))


def test_balanced_weights_sum_to_the_row_count(spark):
    _, y, rows = labelled(spark, 101, 3)
    found = logistic.balanced_weights(rows)
    assert sum(n * w for n, w in found.values()) == pytest.approx(101)
    assert found[1][0] == y.sum()


def test_forest_order_does_not_depend_on_partitions(spark):
    weights = {0: 1.0, 1: 1.0}
    orders = []
    for parts in (1, 4, 16):
        _, _, rows = labelled(spark, 200, 6, parts)
        order = rank.forest_order(rows, list("abcdef"), weights, num_trees=20)
        orders.append([tuple(r) for r in order.orderBy("rank").collect()])
    assert orders[0] == orders[1] == orders[2]
    assert {r[2] for r in orders[0][:2]} == {"a", "b"} and sum(r[3] for r in orders[0]) == pytest.approx(1)


def test_split_takes_the_first_hashes_and_moves_no_features(spark, monkeypatch):
    monkeypatch.setattr(split, "_ROWS_PER_BUCKET", 10)
    _, y, rows = labelled(spark, 203, 5)
    parted = split.stratified_split(rows)
    chosen = {r.id for r in parted.where("is_test").collect()}
    quotas = split.class_quotas({0: int((y == 0).sum()), 1: int((y == 1).sum())}, 0.25)
    want = set()
    for label, quota in quotas.items():
        ids = sorted(np.flatnonzero(y == label).tolist(), key=lambda i: (hashlib.md5(f"42:{i}".encode()).hexdigest(), i))
        want |= set(ids[:quota])
    assert chosen == want and len(chosen) == 51
    assert chosen == {r.id for r in split.stratified_split(rows.repartition(9)).where("is_test").collect()}
    stored_rows = spark.createDataFrame(rows.collect(), rows.schema)
    assert "Exchange" not in split.stratified_split(stored_rows)._jdf.queryExecution().executedPlan().toString()
    assert split.exact_sample(rows, 0.2).count() == 41
    assert split.first_by_hash(rows, 7, "x:").count() == 7 and split.first_by_hash(rows, 900, "x:").count() == 203


@pytest.mark.parametrize("bucket_rows", [10, 100_000])
def test_places_follow_the_hash_order_of_each_label(spark, monkeypatch, bucket_rows):
    monkeypatch.setattr(split, "_ROWS_PER_BUCKET", bucket_rows)
    _, y, rows = labelled(spark, 203, 2)
    found = {r.id: r.place for r in split.numbered(rows, "42:").collect()}
    for label in (0, 1):
        ids = sorted(np.flatnonzero(y == label).tolist(), key=lambda i: hashlib.md5(f"42:{i}".encode()).hexdigest())
        assert [found[i] for i in ids] == list(range(len(ids)))


@pytest.mark.parametrize("label", [0, 1])
def test_rows_of_one_label_always_predict_it(spark, label):
    _, _, rows = labelled(spark, 40, 3)
    train = rows.where(F.col("label") == label)
    coef = logistic.fit_logistic(train, {"all": [0, 2]})["all"]
    assert {r.prediction for r in logistic.predict(rows, coef, [0, 2]).select("prediction").collect()} == {label}
    assert [r.pos for r in rank.forest_order(train, list("abc"), {label: 1.0}).collect()] == [0, 1, 2]


@pytest.fixture(scope="module")
def clusters(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3, 8))[np.arange(90) % 3] * 12 + rng.normal(size=(90, 8))
    return x, spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "id long, features array<double>")
