"""Text quality scores learned from trusted good texts and unlabelled ones.

Only texts labelled good are trusted; labels of bad texts are never read. A sample of all
documents serves as unlabelled web text, in which good texts occur at an unknown rate, the
class prior, that is estimated from scores. The linear model minimises the non-negative
unbiased risk of positive-unlabelled learning: the loss of trusted texts as good, weighted by
the prior, plus the loss of unlabelled texts as bad less the share that hidden good texts
contribute to it. That difference estimates the loss on bad texts; where it falls below zero
the model has overfitted, and the step goes the other way.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_SAMPLE = 20_000
MIN_TRUSTED = 10

# Character classes: 0 other control, 1 white space, 2 digit, 3 upper case, 4 lower case,
# 5 sentence mark, 6 other ASCII mark, 7 part of a non-ASCII character.
_CLASS = np.array(
    [7 if b > 127 else 1 if chr(b).isspace() else 2 if chr(b).isdigit() else 3 if chr(b).isupper()
     else 4 if chr(b).islower() else 5 if chr(b) in ".,;:?'\"-()" else 6 if b > 32 else 0 for b in range(256)],
    np.intp,
)
N_FEATURES = 64 + 128 + 5


def features(text: str | None) -> np.ndarray:
    """Shares of characters and of neighbouring character classes, and measures of repetition."""
    x = np.zeros(N_FEATURES, np.float32)
    raw = (text or "").encode()
    if not raw:
        return x
    data = np.frombuffer(raw, np.uint8)
    kinds = _CLASS[data]
    x[:64] = np.sqrt(np.bincount(kinds[:-1] * 8 + kinds[1:], minlength=64) / len(data))
    x[64:192] = np.sqrt(np.bincount(data, minlength=256)[:128] / len(data))
    words = raw.split()
    n = max(len(words), 1)
    again = sum(a == b for a, b in zip(words, words[1:])) / n
    x[192:] = [1.0, again, len(set(words)) / n, np.log1p(len(words)) / 10, np.log1p(len(raw) / n) / 5]
    return x


@dataclass(frozen=True)
class QualityModel:
    """A linear score of standardised features."""

    weights: np.ndarray
    bias: float
    prior: float

    def score(self, text: Column) -> Column:
        """Probability-like score from 0 to 1 of a text column; higher is better."""
        weights, bias = self.weights, self.bias

        @F.pandas_udf("double")
        def quality(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for batch in texts:
                margins = np.array([features(t) @ weights for t in batch], np.float64) + bias
                yield pd.Series(1 / (1 + np.exp(-np.clip(margins, -500, 500))))

        return quality(text)


def fit_positive_unlabelled(
    positive: np.ndarray, unlabelled: np.ndarray, prior: float, steps: int = 600, rate: float = 0.05, decay: float = 1e-4
) -> tuple[np.ndarray, float]:
    """Weights and bias that minimise the non-negative unbiased logistic risk."""
    mean, scale = unlabelled.mean(axis=0), unlabelled.std(axis=0)
    scale = np.where(scale > 1e-6, scale, np.inf)
    p, u = ((x - mean) / scale for x in (positive, unlabelled))
    w, b = np.zeros(p.shape[1]), 0.0
    first, second = np.zeros(len(w) + 1), np.zeros(len(w) + 1)
    for t in range(1, steps + 1):
        zp, zu = p @ w + b, u @ w + b
        sp, su = 1 / (1 + np.exp(-zp)), 1 / (1 + np.exp(-zu))
        bad_risk = np.logaddexp(0, zu).mean() - prior * np.logaddexp(0, zp).mean()
        as_good = prior * (sp - 1) / len(p)
        as_bad_p, as_bad_u = -prior * sp / len(p), su / len(u)
        if bad_risk >= 0:
            cp, cu = as_good + as_bad_p, as_bad_u
        else:
            cp, cu = -as_bad_p, -as_bad_u
        g = np.append(cp @ p + cu @ u + decay * w, cp.sum() + cu.sum())
        first, second = 0.9 * first + 0.1 * g, 0.999 * second + 0.001 * g * g
        step = rate * (first / (1 - 0.9**t)) / (np.sqrt(second / (1 - 0.999**t)) + 1e-8)
        w, b = w - step[:-1], b - step[-1]
    weights = w / scale
    return weights, float(b - mean @ weights)


def estimate_prior(positive: np.ndarray, unlabelled: np.ndarray) -> float:
    """Share of good texts among the unlabelled, from scores of rows that the scoring model has not seen.

    Above any score, the share of unlabelled texts is at least the prior times that of trusted
    ones, and equals it where only good texts score so high. The score with the smallest upper
    bound of the ratio is taken, which avoids scores that few texts reach.
    """
    weights, _ = fit_positive_unlabelled(positive[::2], unlabelled[::2], 0.1)
    p, u = np.sort(positive[1::2] @ weights), np.sort(unlabelled[1::2] @ weights)
    above_p = 1 - np.searchsorted(p, p) / len(p)
    above_u = 1 - np.searchsorted(u, p) / len(u)
    slack = np.sqrt(np.log(40) / 2 / len(p)) + np.sqrt(np.log(40) / 2 / len(u))
    best = np.argmin((above_u + slack) / above_p)
    return float(np.clip(above_u[best] / above_p[best], 1e-3, 1))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    max_sample: int = MAX_SAMPLE,
) -> QualityModel:
    """Learn to tell good texts (label 1) from about ``max_sample`` trusted and as many unlabelled ones.

    Both samples are chosen by a hash of the id, so they do not depend on partitioning. An id
    counts as good if any of its labels is 1; other labels, and rows without an id, change
    nothing. With fewer than ``MIN_TRUSTED`` texts in either sample nothing can be learned,
    and every text scores 0.5.
    """

    @F.pandas_udf("array<float>")
    def featurise(texts: pd.Series) -> pd.Series:
        return pd.Series([features(t) for t in texts])

    def sampled(rows: DataFrame) -> DataFrame:
        share = min(1.0, max_sample / max(rows.count(), 1))
        return rows.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))

    def matrix(texts: DataFrame) -> np.ndarray:
        rows = texts.select(F.xxhash64(text_col).alias("key"), featurise(text_col).alias("x")).toPandas()
        return np.array(rows.sort_values("key")["x"].tolist(), np.float64)

    trusted = sampled(labels.where(F.col(label_col) == 1).select(id_col).where(F.col(id_col).isNotNull()).distinct())
    good = matrix(docs.select(id_col, text_col).join(F.broadcast(trusted), id_col))
    unlabelled = matrix(sampled(docs.select(id_col, text_col)))
    if min(len(good), len(unlabelled)) < MIN_TRUSTED:
        return QualityModel(np.zeros(N_FEATURES), 0.0, 0.5)
    prior = estimate_prior(good, unlabelled)
    return QualityModel(*fit_positive_unlabelled(good, unlabelled, prior), prior)
