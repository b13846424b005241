"""Filling missing features with what the present ones lead to expect."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def expected_values(x: np.ndarray, mean: np.ndarray, cov: np.ndarray) -> np.ndarray:
    """``x`` with every NaN replaced by its conditional mean under a normal distribution.

    Rows with the same missing positions share one solve. A row without any value gets the mean.
    """
    filled = x.copy()
    patterns, which = np.unique(np.isnan(x), axis=0, return_inverse=True)
    for i, gone in enumerate(patterns):
        rows = np.flatnonzero(which.ravel() == i)
        if gone.all():
            filled[rows] = mean
        elif gone.any():
            there = ~gone
            slope = cov[np.ix_(gone, there)] @ np.linalg.pinv(cov[np.ix_(there, there)], rcond=1e-9, hermitian=True)
            filled[np.ix_(rows, gone)] = mean[gone] + (x[np.ix_(rows, there)] - mean[there]) @ slope.T
    return filled


def fill_missing(rows: DataFrame, mean: np.ndarray, cov: np.ndarray, features: str = "features") -> DataFrame:
    """Replace null and NaN entries of an array column by their expected values; others stay as they are."""

    @F.pandas_udf("array<double>")
    def fill(values: pd.Series) -> pd.Series:
        if values.empty:
            return values
        return pd.Series(list(expected_values(np.stack(values.to_numpy()).astype(float), mean, cov)))

    return rows.withColumn(features, fill(F.transform(features, lambda v: F.coalesce(v, F.lit(float("nan"))))))
