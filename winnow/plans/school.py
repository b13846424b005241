"""Jobs on the narrow assessment table: split, scaling, rankers, classifier and selection sweep."""

from __future__ import annotations

import datetime as dt
import statistics
import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.session import stored
from winnow.operators import logistic, prep, rank, scale, split
from winnow.sources.raw import read_table
from winnow.sources.tables import overwrite_table, table_for

TABLE = "school_scores"
METHOD_RANDOM = "aleatorio"
METHOD_VARIANCE = "variancia"
METHOD_FOREST = "arvore"
SEED = 42


def points(spark: SparkSession, root: str) -> DataFrame:
    """(id, label, features) for every assessment row."""
    return prep.school_points(read_table(spark, root, TABLE))


def split_points(spark: SparkSession, root: str) -> DataFrame:
    """Usable rows with is_test from the seeded stratified 75/25 split."""
    return split_from(read_table(spark, root, TABLE))


def stratified_split(spark: SparkSession, root: str) -> DataFrame:
    """(id, label, is_test) for every usable assessment row."""
    return split_points(spark, root).select("id", "label", "is_test")


def balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    """(label, n, weight) over the train rows."""
    train = split_points(spark, root).where(~F.col("is_test"))
    bw = logistic.balanced_weights(train)
    return spark.createDataFrame(
        [(k, n, w) for k, (n, w) in bw.items()], "label int, n long, weight double"
    )


def minmax_scale(spark: SparkSession, root: str) -> DataFrame:
    """(id, is_test, features) scaled to the training range."""
    return scale.minmax_scale(split_points(spark, root)).select("id", "is_test", "features")


def rank_random(spark: SparkSession, root: str) -> DataFrame:
    """Seeded hash order of the descriptors that the table has."""
    names = [c for c in read_table(spark, root, TABLE).columns if c in prep.DESCRIPTORS]
    return rank.random_order(spark, names, SEED).drop("score")


def rank_variance(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors by scaled training variance."""
    train = split_points(spark, root).where(~F.col("is_test"))
    return rank.variance_order(train, prep.DESCRIPTORS)


def rank_forest(spark: SparkSession, root: str) -> DataFrame:
    """Descriptors by impurity importance of a 300-tree class-weighted forest on train rows."""
    train = split_points(spark, root).where(~F.col("is_test"))
    weights = {k: w for k, (_, w) in logistic.balanced_weights(train).items()}
    return rank.forest_order(train, prep.DESCRIPTORS, weights, seed=SEED)


def _positions(order: DataFrame) -> list[int]:
    return [r["pos"] for r in order.orderBy("rank").select("pos").collect()]


def feature_orders(spark: SparkSession, root: str) -> DataFrame:
    """The three orders stacked under their method names."""
    return _feature_orders(spark, split_points(spark, root))


def _feature_orders(spark: SparkSession, sp: DataFrame, with_forest: bool = True) -> DataFrame:
    train = sp.where(~F.col("is_test"))
    parts = [
        rank.random_order(spark, prep.DESCRIPTORS, SEED).withColumn("method", F.lit(METHOD_RANDOM)),
        rank.variance_order(train, prep.DESCRIPTORS).withColumn("method", F.lit(METHOD_VARIANCE)),
    ]
    if with_forest:
        weights = {k: w for k, (_, w) in logistic.balanced_weights(train).items()}
        parts.append(
            rank.forest_order(train, prep.DESCRIPTORS, weights, seed=SEED).withColumn(
                "method", F.lit(METHOD_FOREST)
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("method", "rank", "pos", "feature", "score")


def select_top_features(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """(id, is_test, features) keeping the first n descriptors of the variance order, raw values."""
    if not 1 <= n <= len(prep.DESCRIPTORS):
        raise ValueError(f"n must be between 1 and {len(prep.DESCRIPTORS)}, got {n}")
    sp = split_points(spark, root)
    pos = _positions(rank.variance_order(sp.where(~F.col("is_test")), prep.DESCRIPTORS))[:n]
    return sp.select("id", "is_test", prep.select_positions("features", pos).alias("features"))


def ranked_skills(spark: SparkSession, root: str) -> DataFrame:
    """Variance order joined to the descriptor catalog by exact code."""
    order = rank_variance(spark, root)
    catalog = read_table(spark, root, "descriptor_catalog").select("code", "skill", "domain")
    return (
        order.join(F.broadcast(catalog), order["feature"] == catalog["code"], "left")
        .select("rank", order["feature"].alias("code"), "skill", "domain", "score")
    )


def logistic_fit(spark: SparkSession, root: str) -> DataFrame:
    """(term, pos, coefficient) of the class-weighted model on all 24 raw descriptors."""
    sp = split_points(spark, root)
    allpos = list(range(len(prep.DESCRIPTORS)))
    coef = logistic.fit_logistic(sp.where(~F.col("is_test")), {"all": allpos})["all"]
    rows = [("intercept", -1, float(coef[0]))] + [
        (prep.DESCRIPTORS[p], p, float(coef[1 + p])) for p in allpos
    ]
    return spark.createDataFrame(rows, "term string, pos int, coefficient double")


def predicted(sp: DataFrame) -> DataFrame:
    """Every usable row with the margin and prediction of the model fitted on the train rows."""
    positions = list(range(len(prep.DESCRIPTORS)))
    coef = logistic.fit_logistic(sp.where(~F.col("is_test")), {"all": positions})["all"]
    return logistic.predict(sp, coef, positions)


def apply_coefficients(points: DataFrame, coefficients: DataFrame) -> DataFrame:
    """(id, margin, prediction) by a table of (term, coefficient) rows, as ``logistic_fit`` gives it.

    Terms are descriptor codes or ``intercept``; absent ones count as 0 and unknown ones are refused.
    """
    given = {r["term"]: r["coefficient"] for r in coefficients.select("term", "coefficient").collect()}
    unknown = given.keys() - {"intercept", *prep.DESCRIPTORS}
    if unknown:
        raise ValueError(f"unknown terms: {sorted(unknown)}")
    coef = np.array([given.get(term, 0.0) for term in ["intercept", *prep.DESCRIPTORS]])
    return logistic.predict(points, coef, list(range(len(prep.DESCRIPTORS)))).select("id", "margin", "prediction")


def logistic_predict(spark: SparkSession, root: str) -> DataFrame:
    """Margins and predictions of the fitted coefficients for every usable row."""
    return apply_coefficients(prep.usable(points(spark, root)), logistic_fit(spark, root))


def attach_labels(spark: SparkSession, root: str) -> DataFrame:
    """(id, label, prediction) per test row."""
    return predicted(split_points(spark, root)).where("is_test").select("id", "label", "prediction")


def confusion_frame(pairs: DataFrame) -> DataFrame:
    """(tp, fp, fn, tn) over (label, prediction) rows."""
    y, p = F.col("label"), F.col("prediction")
    return pairs.agg(
        F.count_if((y == 1) & (p == 1)).alias("tp"),
        F.count_if((y == 0) & (p == 1)).alias("fp"),
        F.count_if((y == 1) & (p == 0)).alias("fn"),
        F.count_if((y == 0) & (p == 0)).alias("tn"),
    )


def _ratio(num, den):
    return F.when(den > 0, num / den).otherwise(F.lit(0.0))


def report_frame(counts: DataFrame) -> DataFrame:
    """n_test, accuracy, precision, recall and F1 from confusion counts."""
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    n = tp + fp + fn + tn
    return counts.select(
        n.alias("n_test"),
        _ratio(tp + tn, n).alias("accuracy"),
        _ratio(tp, tp + fp).alias("precision"),
        _ratio(tp, tp + fn).alias("recall"),
        _ratio(2 * tp, 2 * tp + fp + fn).alias("f1"),
    )


def confusion_counts(spark: SparkSession, root: str) -> DataFrame:
    """Confusion counts of the fitted model over the test rows."""
    return confusion_frame(attach_labels(spark, root))


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Share of test rows that the fitted model gets right."""
    return report_frame(confusion_counts(spark, root)).select("accuracy")


def binary_f1(spark: SparkSession, root: str) -> DataFrame:
    """F1 of the non-critical class on the test rows."""
    return report_frame(confusion_counts(spark, root)).select("f1")


def classification_report(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, precision, recall and F1 on the test rows."""
    return report_frame(confusion_counts(spark, root))


SWEEP_SCHEMA = "method string, n_features long, accuracy double, f1 double, time_s double"


def sweep_orders(sp: DataFrame, orders: dict[str, list[int]], sizes: list[int] | None = None) -> list[tuple]:
    """Fit and score every prefix of every order in one batched sweep."""
    subsets = {}
    for method, pos in orders.items():
        for n in sizes or range(1, len(pos) + 1):
            subsets[(method, n)] = pos[:n]
    res = logistic.sweep(sp, subsets)
    return [
        (m, n, r["accuracy"], r["f1"], r["time_s"]) for (m, n), r in res.items()
    ]


def prefix_sweep(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, F1 and time for every prefix of the variance order."""
    sp = split_points(spark, root)
    pos = _positions(rank.variance_order(sp.where(~F.col("is_test")), prep.DESCRIPTORS))
    return spark.createDataFrame(sweep_orders(sp, {METHOD_VARIANCE: pos}), SWEEP_SCHEMA)


def measure_fit_time(spark: SparkSession, root: str) -> DataFrame:
    """When each prefix's own fit and test predictions ran, one after another, for all three orders.

    Rows are loaded, split, ranked and held in memory before the first clock starts.
    """
    sp = split_points(spark, root)
    orders = _feature_orders(spark, sp).orderBy("method", "rank").select("method", "pos").collect()
    rows = []
    with logistic.Fitter(sp) as fitter:
        for method in (METHOD_RANDOM, METHOD_VARIANCE, METHOD_FOREST):
            positions = [r["pos"] for r in orders if r["method"] == method]
            for n in range(1, len(positions) + 1):
                started = dt.datetime.now(dt.timezone.utc)
                clock = time.perf_counter()
                fitter.fit_and_predict(positions[:n])
                seconds = time.perf_counter() - clock
                rows.append((method, n, started, started + dt.timedelta(seconds=seconds), seconds))
    return spark.createDataFrame(
        rows, "method string, n_features long, started_at timestamp, ended_at timestamp, time_s double"
    )


def split_from(silver: DataFrame) -> DataFrame:
    """Usable rows of a silver (or raw) assessment frame, packed, stored once and split."""
    return split.stratified_split(stored(prep.usable(prep.school_points(silver)), "usable-scores"), 0.25, SEED)


def order_positions(sp: DataFrame) -> dict[str, list[int]]:
    """Descriptor positions in each method's order, fitted on the train rows."""
    by_method: dict[str, list[tuple[int, int]]] = {}
    for r in _feature_orders(sp.sparkSession, sp).select("method", "rank", "pos").collect():
        by_method.setdefault(r["method"], []).append((r["rank"], r["pos"]))
    return {m: [p for _, p in sorted(v)] for m, v in by_method.items()}


def method_sweeps(sp: DataFrame) -> dict[str, DataFrame]:
    """Per-method sweeps over every prefix of the three orders, one batched fit for all."""
    spark = sp.sparkSession
    rows = sweep_orders(sp, order_positions(sp))
    return {
        m: spark.createDataFrame([r for r in rows if r[0] == m], SWEEP_SCHEMA)
        for m in (METHOD_RANDOM, METHOD_VARIANCE, METHOD_FOREST)
    }


FOLDS = 5


def cross_validate_selection(spark: SparkSession, root: str) -> DataFrame:
    """How many descriptors to keep by each method, chosen without looking at test rows.

    Orders and classifiers are fitted on all but one fold of the train rows and scored on that
    fold. Each method's best mean F1 (fewest descriptors on ties) is then fitted on all train
    rows and scored once on the test rows.
    """
    sp = split_points(spark, root)
    numbered = stored(split.numbered(sp.where(~F.col("is_test")), f"{SEED}:"), "numbered-rows")
    found: dict[tuple[str, int], list[float]] = {}
    for fold in range(FOLDS):
        parted = numbered.withColumn("is_test", F.col("place") % FOLDS == fold)
        for method, n, _, f1, _ in sweep_orders(parted, order_positions(parted)):
            found.setdefault((method, n), []).append(f1)
    mean = {k: statistics.fmean(v) for k, v in found.items()}
    chosen = {}
    for method in {m for m, _ in mean}:
        best = max(v for (m, _), v in mean.items() if m == method)
        chosen[method] = min(n for (m, n), v in mean.items() if m == method and v >= best - 1e-9)
    orders = order_positions(sp)
    tested = logistic.sweep(sp, {m: orders[m][:n] for m, n in chosen.items()})
    rows = [
        (m, n, mean[m, n], statistics.stdev(v), n == chosen[m], tested[m]["f1"] if n == chosen[m] else None)
        for (m, n), v in found.items()
    ]
    return spark.createDataFrame(
        rows, "method string, n_features long, f1_mean double, f1_std double, chosen boolean, test_f1 double"
    )


def union_frames(frames: list[DataFrame]) -> DataFrame:
    """Stack result frames by column name, keeping every row."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


GOLD_SELECTION = "gold_selection"


def compare_selection(spark: SparkSession, root: str, namespace: str = "winnow") -> DataFrame:
    """Silver table, one split, three orders, 72 fits; stored as the gold selection table."""
    from winnow.plans import ingest

    silver = ingest.ingest_school_scores(spark, root, namespace)
    sp = split_from(silver)
    stacked = union_frames(list(method_sweeps(sp).values()))
    gold = stacked.select("n_features", "accuracy", "f1", "time_s", "method")
    return overwrite_table(gold, namespace, GOLD_SELECTION, made_from=read_table(spark, root, TABLE))


def stored_selection(spark: SparkSession, root: str, namespace: str = "winnow") -> DataFrame:
    """The gold selection table as stored; the comparison runs only if it is absent or its input has changed."""
    return table_for(read_table(spark, root, TABLE), namespace, GOLD_SELECTION, lambda: compare_selection(spark, root, namespace))


def union_methods(spark: SparkSession, root: str) -> DataFrame:
    """The per-method sweeps stacked, duplicates kept."""
    return union_frames(list(method_sweeps(split_points(spark, root)).values())).select(
        "method", "n_features", "accuracy", "f1", "time_s"
    )


def best_of(gold: DataFrame) -> DataFrame:
    """Per method, the row with the largest f1, fewest features on ties."""
    from pyspark.sql import Window

    w = Window.partitionBy("method").orderBy(F.desc("f1"), F.asc("n_features"))
    return (
        gold.withColumn("_r", F.row_number().over(w))
        .where(F.col("_r") == 1)
        .select("method", "n_features", "f1", "accuracy", "time_s")
    )


def curves_of(gold: DataFrame) -> DataFrame:
    """Two rows per gold row: metric 'f1' and metric 'time_s'."""
    return gold.select(
        "method", "n_features",
        F.explode(
            F.array(
                F.struct(F.lit("f1").alias("metric"), F.col("f1").cast("double").alias("value")),
                F.struct(F.lit("time_s").alias("metric"), F.col("time_s").cast("double").alias("value")),
            )
        ).alias("m"),
    ).select("method", "n_features", "m.metric", "m.value")


def best_per_method(spark: SparkSession, root: str, namespace: str = "winnow") -> DataFrame:
    """The prefix with the best F1 of each method."""
    return best_of(stored_selection(spark, root, namespace))


def selection_curves(spark: SparkSession, root: str, namespace: str = "winnow") -> DataFrame:
    """F1 and time against the number of features, as rows to plot."""
    return curves_of(stored_selection(spark, root, namespace))
