"""Jobs on the wide snapshot table: split, standardisation, variance order, prefix sweeps
and the projection comparison (PCA, RBF kernel PCA, factor analysis).

Rows travel as (id, label, is_test, features array<double>). The usable rows are stored
once and shared by every fit; statistics fitted on train rows (means, deviations, the
covariance, kernel references) are model-sized and applied back to all rows inside tasks.
"""

from __future__ import annotations

import time

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.functions.session import stored
from winnow.operators import kernel_pca, logistic, prep, project, rank, scale, split
from winnow.sources.raw import read_table
from winnow.sources.tables import DEFAULT_NAMESPACE, overwrite_table, table_for

TABLE = "swarm_snapshots"
SEED = 42
N_COMPONENTS = 10
PROJECTION_MAX_ITER = 2_000
# Prefix sizes scored on the wide table.
WIDE_PREFIX_SIZES = [1, 2, 5, 10, 20, 50, 100, 200, 500, 1000, 2400]

GOLD_PROJECTION = "gold_projection"
METHOD_PCA = "PCA"
METHOD_KPCA = "KernelPCA"
METHOD_FA = "FactorAnalysis"
METHOD_LDA = "LDA"


def raw(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, TABLE)


def feature_names(spark: SparkSession, root: str) -> list[str]:
    return prep.swarm_feature_columns(raw(spark, root))


def points_from(df: DataFrame) -> DataFrame:
    """(id, label, features) of snapshot rows (raw or silver)."""
    return prep.swarm_points(df, prep.swarm_feature_columns(df))


def assemble_features(spark: SparkSession, root: str) -> DataFrame:
    """(id, features, label) of every labelled snapshot, features in table order."""
    pts = points_from(raw(spark, root))
    return pts.where(F.col("label").isNotNull()).select("id", "features", "label")


def split_from(df: DataFrame) -> DataFrame:
    """Usable snapshots with is_test from the seeded stratified 75/25 split.

    The packed rows are stored first, so that no later plan has to carry 2,400 columns.
    """
    return split.stratified_split(stored(prep.usable(points_from(df)), "usable-snapshots"), 0.25, SEED)


def split_points(spark: SparkSession, root: str) -> DataFrame:
    return split_from(raw(spark, root))


def stratified_split_wide(spark: SparkSession, root: str) -> DataFrame:
    """(id, label, is_test) for every usable snapshot.

    Features are only tested for missing cells in the scan, and none is stored.
    """
    labelled = stored(prep.usable(points_from(raw(spark, root))).select("id", "label"), "usable-labels")
    return split.stratified_split(labelled, 0.25, SEED)


def scaled_from(sp: DataFrame) -> DataFrame:
    """Standardised (id, is_test, label, features) with training means and deviations."""
    return stored(scale.standard_scale(sp).select("id", "is_test", "label", "features"), "scaled-rows")


def standard_scale(spark: SparkSession, root: str) -> DataFrame:
    """Every usable snapshot, standardised by the train rows."""
    return scaled_from(split_points(spark, root))


def rank_variance_wide(spark: SparkSession, root: str) -> DataFrame:
    """The 2,400 snapshot features by scaled training variance."""
    sp = split_points(spark, root)
    return rank.variance_order(sp.where(~F.col("is_test")), feature_names(spark, root))


def _variance_positions(sp: DataFrame, names: list[str]) -> list[int]:
    scores = rank.variance_scores(sp.where(~F.col("is_test")))
    return sorted(range(len(names)), key=lambda p: (-scores[p], p))


SWEEP_SCHEMA = "method string, n_features long, accuracy double, f1 double, time_s double"


def _sweep(sp: DataFrame, orders: dict[str, list[int]], sizes: list[int]) -> list[tuple]:
    width = min(map(len, orders.values()))
    if max(sizes) > width:
        raise ValueError(f"prefix of {max(sizes)} features asked for, but there are {width}")
    subsets = {(m, n): pos[:n] for m, pos in orders.items() for n in sizes}
    res = logistic.sweep(sp, subsets)
    return [(m, n, r["accuracy"], r["f1"], r["time_s"]) for (m, n), r in res.items()]


def prefix_sweep_wide(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy, F1 and time on prefixes of the variance order of the 2,400 features."""
    sp = split_points(spark, root)
    names = feature_names(spark, root)
    rows = _sweep(sp, {"variancia": _variance_positions(sp, names)}, WIDE_PREFIX_SIZES)
    return spark.createDataFrame(rows, SWEEP_SCHEMA).drop("method")


def compare_selection_wide(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Random against variance order on the wide table; stored as a gold table."""
    sp = split_points(spark, root)
    names = feature_names(spark, root)
    orders = {"aleatorio": rank.random_positions(names, SEED), "variancia": _variance_positions(sp, names)}
    res = spark.createDataFrame(_sweep(sp, orders, WIDE_PREFIX_SIZES), SWEEP_SCHEMA)
    gold = res.select("n_features", "accuracy", "f1", "time_s", "method")
    return overwrite_table(gold, namespace, "gold_selection_wide")


def split_balance(spark: SparkSession, root: str) -> DataFrame:
    """Rows and positive rate per side of both splits."""
    from winnow.plans import school

    def side(sp: DataFrame, table: str, width: int) -> DataFrame:
        return sp.groupBy("is_test").agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg(F.col("label").cast("double")).alias("positive_rate")
        ).select(
            F.lit(table).alias("table"), "is_test", "n_rows", F.lit(width).alias("n_features"), "positive_rate"
        )

    return side(school.split_points(spark, root), "school_scores", len(prep.DESCRIPTORS)).unionByName(
        side(split_points(spark, root), TABLE, len(feature_names(spark, root)))
    )


# ---------------------------------------------------------------- projections


def _train(df: DataFrame) -> DataFrame:
    return df.where(~F.col("is_test"))


def fit_pca(scaled: DataFrame, d: int) -> project.PCAFit:
    return project.fit_pca(_train(scaled), d, N_COMPONENTS)


def feature_covariance(spark: SparkSession, root: str) -> DataFrame:
    """(i, j, cov) for i <= j over the standardised train rows."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    cov = project.moments(_train(scaled), d).cov
    return covariance_frame(spark, cov)


def covariance_frame(spark: SparkSession, cov) -> DataFrame:
    """Upper triangle of a covariance matrix as (i, j, cov) rows, built from arrays per row."""
    d = cov.shape[0]
    rows = [(i, cov[i, i:].tolist()) for i in range(d)]
    frame = spark.createDataFrame(rows, "i int, vals array<double>")
    return frame.select("i", F.posexplode("vals").alias("off", "cov")).select(
        "i", (F.col("i") + F.col("off")).cast("int").alias("j"), "cov"
    )


def pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Every usable snapshot on the top 10 principal components."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    return fit_pca(scaled, d).projection.apply(scaled)


def pca_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    """Share of the training variance on each principal component, with the running total."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    return explained_variance_frame(spark, fit_pca(scaled, d))


def explained_variance_frame(spark: SparkSession, fit: project.PCAFit) -> DataFrame:
    from pyspark.sql import Window

    rows = [(j + 1, float(r)) for j, r in enumerate(fit.ratios)]
    frame = spark.createDataFrame(rows, "component int, ratio double")
    w = Window.orderBy("component").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return frame.withColumn("cumulative", F.sum("ratio").over(w))


def labelled_points(spark: SparkSession, root: str) -> DataFrame:
    """First two PCA coordinates of each train snapshot with its label."""
    comp = pca_project(spark, root)
    return labelled_from(comp, METHOD_PCA)


def labelled_from(components: DataFrame, method: str) -> DataFrame:
    return components.where(~F.col("is_test")).select(
        F.lit(method).alias("method"), "id", "label",
        F.col("components")[0].alias("x"), F.col("components")[1].alias("y"),
    )


def factor_analysis_project(spark: SparkSession, root: str) -> DataFrame:
    """Posterior means of 10 latent factors for every usable snapshot."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    mom = project.moments(_train(scaled), d)
    return project.factor_analysis_from_moments(mom, N_COMPONENTS).projection.apply(scaled)


def kernel_pca_project(spark: SparkSession, root: str) -> DataFrame:
    """Every usable snapshot on 10 components of exact RBF kernel PCA."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    return kernel_pca.fit_kernel_pca(_train(scaled), d, N_COMPONENTS).apply(scaled)


# Most landmarks kept by the Nyström form of kernel PCA.
NYSTROM_LANDMARKS = 2_000


def kernel_pca_nystrom(spark: SparkSession, root: str) -> DataFrame:
    """Every usable snapshot on 10 approximate kernel components from a capped set of landmarks."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    return project.kernel_pca_nystrom(_train(scaled), d, N_COMPONENTS, max_rows=NYSTROM_LANDMARKS).apply(scaled)


def score_components(projected: DataFrame, k: int, max_iter: int = PROJECTION_MAX_ITER) -> dict:
    """Fit the class-weighted classifier on train components, score on test components."""
    res = logistic.sweep(projected, {"all": list(range(k))}, max_iter=max_iter, features="components")
    return res["all"]


def _bench_projection(method: str, scaled: DataFrame, make) -> tuple:
    start = time.perf_counter()
    projected = stored(make(scaled), "projected-rows")
    r = score_components(projected, len(projected.first()["components"]))
    return (method, r["accuracy"], r["f1"], time.perf_counter() - start)


PROJECTION_SCHEMA = "method string, accuracy double, f1 double, time_s double"


def _projectors(d: int) -> dict:
    return {
        METHOD_PCA: lambda s: fit_pca(s, d).projection.apply(s),
        METHOD_KPCA: lambda s: kernel_pca.fit_kernel_pca(_train(s), d, N_COMPONENTS).apply(s),
        METHOD_FA: lambda s: project.factor_analysis_from_moments(
            project.moments(_train(s), d), N_COMPONENTS
        ).projection.apply(s),
    }


def evaluate_projection(spark: SparkSession, root: str) -> DataFrame:
    """Classifier on 10 principal components: one 'PCA' row."""
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    row = _bench_projection(METHOD_PCA, scaled, _projectors(d)[METHOD_PCA])
    return spark.createDataFrame([row], PROJECTION_SCHEMA)


def compare_projection_on(scaled: DataFrame, d: int) -> list[tuple]:
    return [_bench_projection(m, scaled, make) for m, make in _projectors(d).items()]


def compare_projection(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """PCA, kernel PCA and factor analysis on the silver snapshots; gold table plus diagnostics
    (explained variance, labelled points and the neighbour map of a 20% train sample)."""
    from winnow.plans import ingest, neighbors

    silver = ingest.ingest_swarm_snapshots(spark, root, namespace)
    sp = split_from(silver)
    d = len(prep.swarm_feature_columns(silver))
    scaled = scaled_from(sp)
    rows = compare_projection_on(scaled, d)
    pca = fit_pca(scaled, d)
    overwrite_table(explained_variance_frame(spark, pca), namespace, "projection_explained_variance")
    overwrite_table(labelled_from(pca.projection.apply(scaled), METHOD_PCA), namespace, "projection_labelled_points")
    sample = neighbors.sample_rows(sp, scaled)
    overwrite_table(neighbors.embed(sample), namespace, "projection_tsne_map")
    gold = spark.createDataFrame(rows, PROJECTION_SCHEMA)
    return overwrite_table(gold, namespace, GOLD_PROJECTION, made_from=raw(spark, root))


def stored_projection(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """The gold projection table as stored; the comparison runs only if it is absent or its input has changed."""
    return table_for(raw(spark, root), namespace, GOLD_PROJECTION, lambda: compare_projection(spark, root, namespace))


def lda_project(spark: SparkSession, root: str, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Every usable snapshot on its linear discriminant, with the prediction made from that alone.

    Accuracy, F1 and run time over the test rows are stored as a gold table of their own.
    """
    start = time.perf_counter()
    scaled = standard_scale(spark, root)
    d = len(feature_names(spark, root))
    low, high = (project.moments(_train(scaled).where(F.col("label") == label), d) for label in (0, 1))
    component = logistic.dot(F.col("features"), project.discriminant(low, high))
    projected = stored(scaled.select("id", "is_test", "label", F.array(component).alias("components")), "projected-rows")
    r = score_components(projected, 1)
    row = (METHOD_LDA, r["accuracy"], r["f1"], time.perf_counter() - start)
    overwrite_table(spark.createDataFrame([row], PROJECTION_SCHEMA), namespace, "gold_projection_lda")
    return logistic.predict(projected, r["coef"], [0], "components").select(
        "id", "is_test", "label", F.col("components")[0].alias("component"), "prediction"
    )


def fit_scorer(spark: SparkSession, root: str) -> np.ndarray:
    """Intercept and weights that score raw snapshot features, fitted on the train rows."""
    return scorer_from(split_points(spark, root))


def scorer_from(sp: DataFrame) -> np.ndarray:
    """Intercept and weights on raw features, fitted on the rows that are not ``is_test``.

    They are the scaler, the principal components and the classifier on those, multiplied out.
    """
    scaler = scale.fit_standard(_train(sp))
    scaled = stored(scaler.apply(sp), "scaled-rows")
    pca = fit_pca(scaled, len(scaler.shift)).projection
    coef = score_components(stored(pca.apply(scaled), "projected-rows"), pca.matrix.shape[1])["coef"]
    weights = pca.matrix @ coef[1:]
    raw_weights = weights / np.array(scaler.divisor)
    return np.array([coef[0] - pca.mean @ weights - np.array(scaler.shift) @ raw_weights, *raw_weights])


def compare_projection_narrow(spark: SparkSession, root: str) -> DataFrame:
    """The three-projector comparison on the standardised 24 descriptors."""
    from winnow.plans import school

    sp = school.split_points(spark, root)
    scaled = scaled_from(sp)
    rows = compare_projection_on(scaled, len(prep.DESCRIPTORS))
    return spark.createDataFrame(rows, PROJECTION_SCHEMA)
