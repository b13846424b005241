"""Feature orders: seeded random, scaled variance and forest impurity importance.

Every ranker returns (rank, pos, feature, score) with one row per feature; ranks are
1-based by score descending, ties to the smaller position. Orders are tiny (one row per
feature), so they are built as small DataFrames.
"""

from __future__ import annotations

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from winnow.operators import forest

ORDER_SCHEMA = "rank int, pos int, feature string, score double"


def _order_frame(spark: SparkSession, names: list[str], scores: list[float | None], keys) -> DataFrame:
    order = sorted(range(len(names)), key=keys)
    rows = [(r + 1, p, names[p], scores[p]) for r, p in enumerate(order)]
    return spark.createDataFrame(rows, ORDER_SCHEMA)


def random_positions(names: list[str], seed: int = 42) -> list[int]:
    """Positions sorted by lower-case hex MD5 of '<seed>:<name>', ties by position."""
    digest = [hashlib.md5(f"{seed}:{n}".encode()).hexdigest() for n in names]
    return sorted(range(len(names)), key=lambda p: (digest[p], p))


def random_order(spark: SparkSession, names: list[str], seed: int = 42) -> DataFrame:
    """Names sorted by lower-case hex MD5 of '<seed>:<name>', ties by position; score is null."""
    place = {p: i for i, p in enumerate(random_positions(names, seed))}
    return _order_frame(spark, names, [None] * len(names), place.get)


def variance_scores(train: DataFrame, features: str = "features") -> list[float]:
    """Sample variance of min-max scaled train values per position: var_samp / range^2, 0 if constant."""
    v = F.col("value")
    rng = F.max(v) - F.min(v)
    rows = (
        train.select(F.posexplode(features).alias("pos", "value"))
        .groupBy("pos")
        .agg(
            F.when(rng > 0, F.var_samp(v) / (rng * rng)).otherwise(F.lit(0.0)).alias("score")
        )
        .orderBy("pos")
        .collect()
    )
    return [float(r["score"] or 0.0) for r in rows]


def variance_order(train: DataFrame, names: list[str], features: str = "features") -> DataFrame:
    """Features by scaled training variance, largest first, ties to the smaller position."""
    scores = variance_scores(train, features)
    return _order_frame(train.sparkSession, names, scores, lambda p: (-scores[p], p))


def forest_order(
    train: DataFrame,
    names: list[str],
    weights: dict[int, float],
    num_trees: int = 300,
    seed: int = 42,
    max_bins: int = 1024,
    features: str = "features",
) -> DataFrame:
    """Features by mean impurity decrease of a class-weighted random forest, normalised to sum 1.

    Trees are grown on bootstrap samples of all rows until their leaves are pure, with
    thresholds from up to ``max_bins`` candidate splits per feature. Each split considers
    floor(sqrt(d)) features. The order depends on the seed and the rows, not on their
    partitions. Rows of a single label leave nothing to split on, so all features score 0.
    """
    if len(weights) < 2:
        return _order_frame(train.sparkSession, names, [0.0] * len(names), int)
    rows = train.select("id", F.col(features).alias("features"), "label")
    imp = forest.importances(rows, weights, num_trees, max(1, math.isqrt(len(names))), max_bins, seed)
    total = float(imp.sum())
    scores = [float(x / total) if total > 0 else 0.0 for x in imp]
    return _order_frame(train.sparkSession, names, scores, lambda p: (-scores[p], p))
