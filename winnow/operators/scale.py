"""Feature scaling fitted on training rows and applied to every row.

Per-position statistics come from one exploded aggregation over train rows; the fitted
vectors have one entry per feature (bounded by the width, not the row count) and are
applied as literal arrays inside a single ``transform`` expression, so scaling stays in
whole-stage code generation.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnow.functions.columns import double_array


@dataclass(frozen=True)
class Affine:
    """x -> (x - shift) / divisor, per feature position."""

    shift: list[float]
    divisor: list[float]

    def apply(self, df: DataFrame, features: str = "features") -> DataFrame:
        shift, div = double_array(self.shift), double_array(self.divisor)
        return df.withColumn(
            features,
            F.transform(features, lambda x, i: (x - shift[i]) / div[i]),
        )


def _position_stats(train: DataFrame, aggs: dict, features: str) -> list[tuple]:
    rows = (
        train.select(F.posexplode(features).alias("pos", "value"))
        .groupBy("pos")
        .agg(*[fn(F.col("value")).alias(name) for name, fn in aggs.items()])
        .orderBy("pos")
        .collect()
    )
    return [tuple(r[name] for name in aggs) for r in rows]


def fit_minmax(train: DataFrame, features: str = "features") -> Affine:
    """Train minimum and range per feature; a zero range divides by 1."""
    stats = _position_stats(train, {"lo": F.min, "hi": F.max}, features)
    return Affine(
        [lo for lo, _ in stats], [(hi - lo) if hi != lo else 1.0 for lo, hi in stats]
    )


def fit_standard(train: DataFrame, features: str = "features") -> Affine:
    """Train mean and population standard deviation per feature; zero deviation divides by 1."""
    stats = _position_stats(train, {"mu": F.avg, "sd": F.stddev_pop}, features)
    return Affine([mu for mu, _ in stats], [sd if sd and sd > 0 else 1.0 for _, sd in stats])


def minmax_scale(split: DataFrame, features: str = "features") -> DataFrame:
    """Fit min-max on ``is_test = false`` rows and scale every row."""
    return fit_minmax(split.where(~F.col("is_test")), features).apply(split, features)


def standard_scale(split: DataFrame, features: str = "features") -> DataFrame:
    """Fit standardisation on ``is_test = false`` rows and scale every row."""
    return fit_standard(split.where(~F.col("is_test")), features).apply(split, features)
