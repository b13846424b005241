"""Jobs that test the classifiers on rows no fit has seen: later months, other simulation runs,
held-out folds, and sheets whose missing descriptors have to be filled in first."""

from __future__ import annotations

import datetime as dt
import statistics

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.columns import all_present, count_missing
from winnow.functions.session import broadcast_if_small, stored
from winnow.operators import impute, logistic, prep, project, scale, split
from winnow.plans import school, swarm
from winnow.sources.raw import read_table

FOLDS = 5
MAX_BROADCAST_RUNS = 1_000_000
COMPONENT_COUNTS = [1, 2, 5, 10, 20, 50, 100, 200]


def _month_number(moment: Column) -> Column:
    """Calendar months in UTC since the year 0, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_micros(moment) / 86_400_000_000).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _hits(right: Column, label: Column, guess: Column) -> list[Column]:
    """Accuracy and class-1 F1 of a group's predictions, both null where there are none."""
    both = F.count_if((label == 1) & (guess == 1))
    either = F.count_if(label == 1) + F.count_if(guess == 1)
    f1 = F.when(F.count(guess) > 0, F.when(either > 0, 2 * both / either).otherwise(0.0))
    return [F.avg(right.cast("double")).alias("accuracy"), f1.alias("f1")]


def backtest_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How well each month's sheets are predicted from those in the export before that month.

    A sheet counts as known from the month after the later of its assessment and its load. All
    months' models are fitted in the same passes over the rows.
    """
    raw = read_table(spark, root, school.TABLE)
    month = _month_number(F.col("assessed_at")).alias("month")
    known = F.greatest(_month_number(F.col("assessed_at")), _month_number(F.col("loaded_at"))).alias("known")
    sheets = stored(prep.usable(prep.school_points(raw, month, known)), "dated-sheets")
    counts = {(r["known"], r["label"]): r["count"] for r in sheets.groupBy("known", "label").count().collect()}
    months = [r["month"] for r in sheets.select("month").distinct().collect()]
    first = min((k for k, _ in counts), default=0)
    models = logistic.fit_on_groups(
        sheets.withColumn("group", F.col("known") - first),
        {(k - first, label): n for (k, label), n in counts.items()},
        {m: {k - first for k, _ in counts if k < m} for m in months},
        len(prep.DESCRIPTORS),
    )
    sizes = spark.createDataFrame(
        [(m, dt.date(m // 12, m % 12 + 1, 1), sum(n for (k, _), n in counts.items() if k < m)) for m in months],
        "number int, month date, n_train long",
    )
    label, guess = F.col("label"), F.col("prediction")
    scored = logistic.predict_by(sheets, models, "month").groupBy(F.col("month").alias("number"))
    scored = scored.agg(F.count("*").alias("n_test"), *_hits(label == guess, label, guess))
    return scored.join(F.broadcast(sizes), "number").select("month", "n_train", "n_test", "accuracy", "f1")


def predict_incomplete_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Predictions for sheets with missing descriptors, which are filled in from those present.

    The fill and the classifier are fitted on the complete train rows alone.
    """
    train = school.split_points(spark, root).where(~F.col("is_test"))
    positions = list(range(len(prep.DESCRIPTORS)))
    known = project.moments(train, len(positions))
    coef = logistic.fit_logistic(train, {"all": positions})["all"]
    gaps = school.points(spark, root).where(~all_present("features"))
    gaps = gaps.withColumn("n_missing", count_missing("features").cast("int"))
    filled = impute.fill_missing(gaps, known.mean, known.cov)
    return logistic.predict(filled, coef, positions).select("id", "label", "n_missing", "features", "prediction")


def evaluate_unseen_runs(spark: SparkSession, root: str) -> DataFrame:
    """Per scenario, how well snapshots are predicted by fits that saw no snapshot of their run."""
    rows = prep.swarm_points(swarm.raw(spark, root), None, F.col("run_id"))
    rows = stored(prep.usable(rows), "usable-snapshots")
    runs = rows.select(F.col("run_id").alias("id"), F.lit(0).alias("label")).distinct()
    folds = split.numbered(runs, f"{swarm.SEED}:").select(F.col("id").alias("run_id"), (F.col("place") % FOLDS).alias("fold"))
    rows = stored(rows.join(broadcast_if_small(stored(folds, "run-folds"), MAX_BROADCAST_RUNS), "run_id"), "dealt-snapshots")
    present = [r["fold"] for r in rows.select("fold").distinct().collect()]
    models = {f: swarm.scorer_from(rows.withColumn("is_test", F.col("fold") == f)) for f in present if len(present) > 1}
    scenarios = read_table(spark, root, "swarm_runs").select("run_id", F.lower("scenario").alias("scenario"))
    label, guess = F.col("label"), F.col("prediction")
    return (
        logistic.predict_by(rows, models, "fold")
        .where(guess.isNotNull())
        .select("run_id", "label", "prediction")
        .join(scenarios, "run_id", "left")
        .groupBy("scenario")
        .agg(F.count_distinct("run_id").alias("n_runs"), F.count("*").alias("n"), *_hits(label == guess, label, guess))
    )


def _on_components(parted: DataFrame, k: int) -> tuple[DataFrame, np.ndarray]:
    """Rows on their first k principal components, and the variance share of the first 1 to k.

    Everything is fitted on the rows that are not ``is_test``. Components without variance are 0.
    """
    train = ~F.col("is_test")
    scaled = stored(scale.fit_standard(parted.where(train)).apply(parted), "scaled-rows")
    fit = project.fit_pca(scaled.where(train), len(scaled.first()["features"]), k)
    matrix = fit.projection.matrix * (fit.eigenvalues > 1e-9 * fit.eigenvalues[0])
    projected = project.apply_linear(scaled, fit.projection.mean, np.pad(matrix, ((0, 0), (0, k - matrix.shape[1]))))
    shares = np.pad(np.cumsum(fit.ratios), (0, k - len(fit.ratios)), "edge")
    return stored(projected, "projected-rows"), shares


def choose_component_count(spark: SparkSession, root: str) -> DataFrame:
    """How many principal components of the snapshots to keep, chosen without looking at test rows.

    Scaler, components and classifier are fitted on all but one fold of the train rows and
    scored on that fold. The count with the best mean F1 (the smallest on ties) is then fitted
    on all train rows and scored once on the test rows.
    """
    schema = "k int, retained double, f1_mean double, f1_std double, chosen boolean, test_f1 double"
    usable = stored(prep.usable(swarm.points_from(swarm.raw(spark, root))), "usable-snapshots")
    if usable.isEmpty():
        return spark.createDataFrame([], schema)
    parted = split.stratified_split(usable, 0.25, swarm.SEED)
    subsets = {k: list(range(k)) for k in COMPONENT_COUNTS}
    numbered = stored(split.numbered(parted.where(~F.col("is_test")), f"{swarm.SEED}:"), "numbered-rows")
    found = {k: [] for k in subsets}
    for fold in range(FOLDS):
        projected, _ = _on_components(numbered.withColumn("is_test", F.col("place") % FOLDS == fold), max(subsets))
        for k, r in logistic.sweep(projected, subsets, features="components").items():
            found[k].append(r["f1"])
    mean = {k: statistics.fmean(v) for k, v in found.items()}
    best = min(k for k, v in mean.items() if v >= max(mean.values()) - 1e-9)
    projected, shares = _on_components(parted, max(subsets))
    tested = logistic.sweep(projected, {best: subsets[best]}, features="components")[best]["f1"]
    rows = [
        (k, float(shares[k - 1]), mean[k], statistics.stdev(v), k == best, tested if k == best else None)
        for k, v in found.items()
    ]
    return spark.createDataFrame(rows, schema)
