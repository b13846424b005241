"""Class-weighted L2 logistic regression, fitted for many feature subsets in one pass per step.

The model minimises ``0.5 * |w|^2 + sum_i s_i * log(1 + exp(-t_i (w . x_i + b)))`` with the
intercept unpenalised, ``t_i = +1`` for label 1 and ``-1`` for label 0, and ``s_i`` the class
weight. The objective is strictly convex, so the optimum is unique.

All subsets are fitted together by damped Newton: each step is one Spark job in which every
task reduces its rows to the loss, gradient and Hessian of every model (vectorised NumPy over
Arrow batches), the tasks' sums are added with bounded fan-in, and the driver solves the
systems. Only half of each symmetric Hessian crosses the shuffle, whatever the row count.

Each model has its own timer. It runs while a task works on that model and while the driver
solves its system, so models that share a job do not share their times.
"""

from __future__ import annotations

import math
import time
from collections.abc import Hashable

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from winnow.functions.columns import double_array
from winnow.functions.session import stored
from winnow.operators.prep import select_positions
from winnow.operators.sums import PARTIAL_SCHEMA, partial_rows, summed

# A task of a fit gets at most so many rows or bytes, whichever makes more tasks.
_ROWS_PER_FIT_TASK = 8192
_BYTES_PER_FIT_TASK = 128 << 20


def balanced_weights(train: DataFrame) -> dict[int, tuple[int, float]]:
    """label -> (n, weight) with weight = n_train / (k * n_label) over labels present."""
    counts = {r["label"]: r["n"] for r in train.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect()}
    n = sum(counts.values())
    k = len(counts)
    return {lab: (c, n / (k * c)) for lab, c in sorted(counts.items())}


def weight_column(weights: dict[int, float], label: str = "label") -> Column:
    """Per-row class weight looked up from a small literal map."""
    return F.create_map(*[x for k, w in weights.items() for x in (F.lit(int(k)), F.lit(float(w)))])[
        F.col(label)
    ]


def _fit_frame(train: DataFrame, weight: Column, n_rows: int, features: str) -> DataFrame:
    """Packed fit input, stored so that every pass starts from a short plan, then persisted."""
    data = stored(
        train.select(
            F.col(features).alias("features"),
            F.col("label").cast("double").alias("label"),
            weight.cast("double").alias("w"),
        ),
        "fit-rows",
    )
    width = len(data.first()["features"]) if n_rows else 1
    tasks = max(1, math.ceil(8 * width * n_rows / _BYTES_PER_FIT_TASK), math.ceil(n_rows / _ROWS_PER_FIT_TASK))
    dealt = data.repartition(tasks) if data.rdd.getNumPartitions() < tasks else data.coalesce(tasks)
    return dealt.persist(StorageLevel.MEMORY_AND_DISK)


def _design(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    feats = batch.column("features")
    n = batch.num_rows
    values = feats.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    x = values.reshape(n, -1) if n else values.reshape(0, 0)
    return x, batch.column("label").to_numpy(zero_copy_only=False), batch.column("w").to_numpy(zero_copy_only=False)


def _sigmoid(m: np.ndarray) -> np.ndarray:
    return 0.5 * (1.0 + np.tanh(0.5 * m))


def _sums_length(k: int) -> int:
    """Numbers that a task sends for a model of k coefficients: seconds, loss, gradient, half the Hessian."""
    return 2 + k + k * (k + 1) // 2


def _half(h: np.ndarray) -> np.ndarray:
    """The rows of a symmetric matrix from the diagonal on, end to end."""
    return np.concatenate([row[i:] for i, row in enumerate(h)])


def _whole(half: np.ndarray, k: int) -> np.ndarray:
    """The symmetric matrix that ``_half`` came from."""
    h, at = np.zeros((k, k)), 0
    for i in range(k):
        h[i, i:] = h[i:, i] = half[at : at + k - i]
        at += k - i
    return h


def _newton_partials(models: list[tuple[np.ndarray, np.ndarray]], tables: list[np.ndarray] | None):
    """mapInArrow body: a task's sums of each model, end to end.

    With ``tables``, a row's ``w`` is the number of its group, and each model looks its weight up there.
    """

    def run(batches):
        sums = [(np.zeros(2), np.zeros(len(c)), np.zeros((len(c), len(c)))) for _, c in models]
        weights = tables or [None] * len(models)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y, given = _design(batch)
            ones = np.ones((x.shape[0], 1))
            for (pos, c), (head, gradient, hessian), table in zip(models, sums, weights):
                start = time.perf_counter()
                w = given if table is None else table[given.astype(int), y.astype(int)]
                a = np.hstack([ones, x[:, pos]])
                m = a @ c
                p = _sigmoid(m)
                head[1] += float(np.sum(w * np.logaddexp(0.0, -(2.0 * y - 1.0) * m)))
                gradient += a.T @ (w * (p - y))
                hessian += (a * (w * p * (1.0 - p))[:, None]).T @ a
                head[0] += time.perf_counter() - start
        yield from partial_rows(np.concatenate([part for h, g, k in sums for part in (h, g, _half(k))]))

    return run


def _newton_pass(data: DataFrame, parts: int, models: list[tuple], tables: list | None) -> list[np.ndarray]:
    ends = np.cumsum([_sums_length(len(c)) for _, c in models])
    total = summed(data.mapInArrow(_newton_partials(models, tables), PARTIAL_SCHEMA), parts, int(ends[-1]))
    return np.split(total, ends[:-1])


def _newton_fit(
    data: DataFrame, subsets: dict[int, np.ndarray], max_iter: int, tables: dict[int, np.ndarray] | None = None
) -> tuple[dict[int, np.ndarray], dict[int, float]]:
    """Damped Newton with step halving, all models advancing in the same Spark job.

    Returns each model's coefficients and the seconds that its own work took.
    """
    state = {m: {"try": np.zeros(len(pos) + 1), "c": None, "f": math.inf, "t": 1.0} for m, pos in subsets.items()}
    seconds = dict.fromkeys(subsets, 0.0)
    active, parts = sorted(state), data.rdd.getNumPartitions()
    for _ in range(max_iter):
        if not active:
            break
        chosen = [tables[m] for m in active] if tables else None
        sums = _newton_pass(data, parts, [(subsets[m], state[m]["try"]) for m in active], chosen)
        for mid, arr in zip(list(active), sums):
            start = time.perf_counter()
            if _advance(state[mid], arr):
                active.remove(mid)
            seconds[mid] += arr[0] + time.perf_counter() - start
    return {mid: st["try"] if st["c"] is None else st["c"] for mid, st in state.items()}, seconds


def _advance(st: dict, arr: np.ndarray) -> bool:
    """Take the sums at the point tried, and choose the next one; true at the optimum."""
    c = st["try"]
    k = len(c)
    f = arr[1] + 0.5 * float(c[1:] @ c[1:])
    if st["c"] is not None and f > st["f"] + 1e-12 * abs(st["f"]):
        st["t"] *= 0.5
        st["try"] = st["c"] + st["t"] * st["d"]
        return st["t"] < 1e-12
    g = arr[2 : 2 + k] + np.concatenate([[0.0], c[1:]])
    h = _whole(arr[2 + k :], k) + np.diag(np.concatenate([[0.0], np.ones(k - 1)]))
    try:
        d = np.linalg.solve(h, -g)
    except np.linalg.LinAlgError:
        d = np.linalg.lstsq(h, -g, rcond=None)[0]
    done = float(-g @ d) <= 1e-14 * max(1.0, abs(f))
    # So near the optimum the last step needs no check.
    st.update(c=c + d if done else c, f=f, d=d, t=1.0)
    st["try"] = c + d
    return done


def fit_logistic(
    train: DataFrame,
    subsets: dict[Hashable, list[int]],
    weights: dict[int, float] | None = None,
    max_iter: int = 10_000,
    features: str = "features",
) -> dict[Hashable, np.ndarray]:
    """Fit one model per named subset of feature positions; returns [intercept, w...] per subset.

    ``train`` holds (features array, label) rows; ``weights`` maps label to class weight
    (balanced when omitted). Rows of a single label give models that always predict it.
    """
    return _timed_fit(train, subsets, weights, max_iter, features)[0]


def _timed_fit(train, subsets, weights, max_iter, features) -> tuple[dict, dict]:
    """Coefficients and seconds of each subset's model."""
    bw = balanced_weights(train)
    if len(bw) == 1:
        side = 1.0 if 1 in bw else -1.0
        return {k: np.array([side] + [0.0] * len(pos)) for k, pos in subsets.items()}, dict.fromkeys(subsets, 0.0)
    weights = weights or {k: w for k, (_, w) in bw.items()}
    data = _fit_frame(train, weight_column(weights), sum(n for n, _ in bw.values()), features)
    try:
        keys = list(subsets)
        coef, seconds = _newton_fit(data, {i: np.asarray(subsets[k], dtype=np.int64) for i, k in enumerate(keys)}, max_iter)
        return {k: coef[i] for i, k in enumerate(keys)}, {k: seconds[i] for i, k in enumerate(keys)}
    finally:
        data.unpersist()


def fit_on_groups(
    rows: DataFrame, counts: dict[tuple[int, int], int], chosen: dict[Hashable, set[int]], width: int, group: str = "group"
) -> dict[Hashable, np.ndarray]:
    """Fit one model per set of row groups, with shared passes over the rows; returns [intercept, w...] each.

    ``counts`` holds the rows of each (group, label), where groups are numbered from 0. Class
    weights are balanced within a model's own groups. Sets without rows get no model, and
    sets with one label a model that always predicts it.
    """
    found, tables = {}, {}
    for key, groups in chosen.items():
        n = np.array([sum(c for (g, y), c in counts.items() if g in groups and y == label) for label in (0, 1)])
        if n.all():
            table = np.zeros((1 + max(g for g, _ in counts), 2))
            table[sorted(groups)] = n.sum() / (2 * n)
            tables[key] = table
        elif n.any():
            found[key] = np.array([1.0 if n[1] else -1.0] + [0.0] * width)
    if tables:
        data = _fit_frame(rows, F.col(group), sum(counts.values()), "features")
        try:
            keys = list(tables)
            everything = dict.fromkeys(range(len(keys)), np.arange(width))
            coef, _ = _newton_fit(data, everything, 10_000, {i: tables[k] for i, k in enumerate(keys)})
            found |= {k: coef[i] for i, k in enumerate(keys)}
        finally:
            data.unpersist()
    return found


def predict_by(rows: DataFrame, models: dict[int, np.ndarray], key: str) -> DataFrame:
    """Add ``prediction`` by the model that ``models`` holds for the row's ``key``; null where it holds none."""
    table = rows.sparkSession.createDataFrame(
        [(int(k), float(c[0]), c[1:].tolist()) for k, c in models.items()], f"`{key}` long, _bias double, _weights array<double>"
    )
    terms = F.zip_with("features", "_weights", lambda x, w: x * w)
    margin = F.col("_bias") + F.aggregate(terms, F.lit(0.0), lambda s, v: s + v)
    return rows.join(F.broadcast(table), key, "left").select(*rows.columns, (margin > 0).cast("int").alias("prediction"))


def dot(features: Column, weights: np.ndarray) -> Column:
    """Sum of an array column's elements times ``weights``, as one JVM expression."""
    return F.aggregate(F.zip_with(features, double_array(weights), lambda a, b: a * b), F.lit(0.0), lambda s, v: s + v)


def margin_expr(coef: np.ndarray, positions: list[int], features: str = "features") -> Column:
    """b + sum_j w_j * x[pos_j] as one JVM expression."""
    return F.lit(float(coef[0])) + dot(select_positions(features, positions), coef[1:])


def predict(df: DataFrame, coef: np.ndarray, positions: list[int], features: str = "features") -> DataFrame:
    """Add ``margin`` and ``prediction`` (1 when the margin is strictly positive)."""
    return df.withColumn("margin", margin_expr(coef, positions, features)).withColumn(
        "prediction", (F.col("margin") > 0).cast("int")
    )


def _confusion_partials(models: list[tuple[int, np.ndarray, np.ndarray]]):
    def run(batches):
        acc = {mid: np.zeros(5) for mid, _, _ in models}
        for batch in batches:
            if batch.num_rows == 0:
                continue
            x, y, _ = _design(batch)
            actual = y > 0.5
            for mid, pos, c in models:
                start = time.perf_counter()
                pred = (c[0] + x[:, pos] @ c[1:]) > 0
                hits = [np.sum(pred & actual), np.sum(pred & ~actual), np.sum(~pred & actual), np.sum(~pred & ~actual)]
                acc[mid] += [*hits, time.perf_counter() - start]
        counts = [pa.array([int(a[j]) for a in acc.values()], pa.int64()) for j in range(4)]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(acc), pa.int32()), *counts, pa.array([a[4] for a in acc.values()], pa.float64())],
            names=["model", "tp", "fp", "fn", "tn", "seconds"],
        )

    return run


def confusion_many(
    test: DataFrame, models: dict[Hashable, tuple[list[int], np.ndarray]], features: str = "features"
) -> dict[Hashable, tuple[int, int, int, int, float]]:
    """(tp, fp, fn, tn) of class 1 and the seconds of its predictions, for every model in one pass."""
    keys = list(models)
    spec = [(i, np.asarray(models[k][0], dtype=np.int64), np.asarray(models[k][1])) for i, k in enumerate(keys)]
    data = test.select(F.col(features).alias("features"), F.col("label").cast("double").alias("label"), F.lit(1.0).alias("w"))
    columns = ("tp", "fp", "fn", "tn", "seconds")
    rows = (
        data.mapInArrow(_confusion_partials(spec), "model int, tp long, fp long, fn long, tn long, seconds double")
        .groupBy("model")
        .agg(*[F.sum(c).alias(c) for c in columns])
        .collect()
    )
    found = {keys[r["model"]]: tuple(r[c] for c in columns) for r in rows}
    return {k: found.get(k, (0, 0, 0, 0, 0.0)) for k in keys}


def compare_predictions(
    test: DataFrame, models: dict[Hashable, tuple[list[int], np.ndarray]], rivals: dict[Hashable, Hashable]
) -> DataFrame:
    """(model, label, n, lost, gained): rows that only a model's rival gets right, and that only the model does.

    ``model`` is the model's place in ``models``. All models are compared in one pass over the rows.
    """
    keys = list(models)
    spec = [(np.asarray(models[k][0], dtype=np.int64), np.asarray(models[k][1])) for k in keys]
    rival = [keys.index(rivals[k]) for k in keys]

    def run(batches):
        found = np.zeros((len(spec), 2, 3), np.int64)
        for batch in batches:
            if batch.num_rows:
                x, y, _ = _design(batch)
                right = [((c[0] + x[:, pos] @ c[1:]) > 0) == (y > 0.5) for pos, c in spec]
                for i, r in enumerate(rival):
                    for label in (0, 1):
                        of = y == label
                        found[i, label] += [of.sum(), (of & right[r] & ~right[i]).sum(), (of & right[i] & ~right[r]).sum()]
        places = [pa.array(v, pa.int32()) for v in (np.repeat(np.arange(len(spec)), 2), np.tile([0, 1], len(spec)))]
        yield pa.RecordBatch.from_arrays([*places, *map(pa.array, found.reshape(-1, 3).T)], ["model", "label", "n", "lost", "gained"])

    data = test.select("features", F.col("label").cast("double").alias("label"), F.lit(1.0).alias("w"))
    partial = data.mapInArrow(run, "model int, label int, n long, lost long, gained long")
    return partial.groupBy("model", "label").agg(*[F.sum(c).alias(c) for c in ("n", "lost", "gained")])


def scores(tp: int, fp: int, fn: int, tn: int) -> dict[str, float]:
    """Accuracy, precision, recall and class-1 F1; each 0 when its denominator is 0."""
    n = tp + fp + fn + tn
    return {
        "accuracy": (tp + tn) / n if n else 0.0,
        "precision": tp / (tp + fp) if tp + fp else 0.0,
        "recall": tp / (tp + fn) if tp + fn else 0.0,
        "f1": 2 * tp / (2 * tp + fp + fn) if 2 * tp + fp + fn else 0.0,
    }


class Fitter:
    """Fits and applies one model at a time on rows that are already in memory."""

    def __init__(self, split: DataFrame, features: str = "features"):
        train = split.where(~F.col("is_test"))
        balanced = balanced_weights(train)
        weight = weight_column({k: w for k, (_, w) in balanced.items()})
        self.train = _fit_frame(train, weight, sum(n for n, _ in balanced.values()), features)
        self.test = stored(split.where("is_test").select("id", features, "label"), "test-rows").persist(StorageLevel.MEMORY_AND_DISK)
        self.features = features

    def __enter__(self) -> Fitter:
        self.train.count()
        self.test.count()
        return self

    def __exit__(self, *_) -> None:
        self.train.unpersist()
        self.test.unpersist()

    def fit_and_predict(self, positions: list[int], max_iter: int = 10_000) -> np.ndarray:
        """Fit on the train rows, predict all test rows, and return the coefficients."""
        coef = _newton_fit(self.train, {0: np.asarray(positions, dtype=np.int64)}, max_iter)[0][0]
        predict(self.test, coef, positions, self.features).write.format("noop").mode("overwrite").save()
        return coef


def sweep(
    split: DataFrame,
    subsets: dict[Hashable, list[int]],
    max_iter: int = 10_000,
    features: str = "features",
) -> dict[Hashable, dict[str, float]]:
    """Fit every subset on train rows and score it on test rows.

    ``time_s`` is the time that this model's own fit and predictions took, as measured by its
    timer in the tasks and on the driver, without Spark's scheduling.
    """
    coef, seconds = _timed_fit(split.where(~F.col("is_test")), subsets, None, max_iter, features)
    conf = confusion_many(split.where(F.col("is_test")), {k: (subsets[k], coef[k]) for k in subsets}, features)
    return {
        k: scores(*conf[k][:4]) | {"time_s": float(seconds[k] + conf[k][4]), "confusion": conf[k][:4], "coef": coef[k]}
        for k in subsets
    }
