"""Projection to fewer dimensions: covariance pass, PCA, factor analysis and RBF kernel PCA.

PCA multiplies the covariance of the training rows by a few directions at a time and never
builds it, so a task sends d × (k + 10) numbers in a pass. Factor analysis needs the whole
population covariance. That is built by one distributed pass: every task folds its Arrow batches into a
count, a column sum and ``XᵀX`` (NumPy), and the tasks' sums are added with bounded fan-in.
The shuffle carries at most one d × d partial per task, whatever the row count; the driver
receives the d × d result (46 MB at d = 2,400), which is model-sized state.

Fitted projections are applied to every row in ``mapInArrow`` with the d × k matrix shipped
once per executor as a broadcast variable, so rows never leave their partitions.

The Nyström form of kernel PCA keeps a capped set of landmarks and is otherwise a linear PCA
of kernel features; ``kernel_pca`` has the exact form.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from winnow.functions.session import stored
from winnow.operators.sums import PARTIAL_SCHEMA, partial_rows, summed

# Numbers of a batch that are worked on at once.
_PIECE_VALUES = 1 << 20


def _matrix(batch: pa.RecordBatch, column: str) -> np.ndarray:
    arr = batch.column(column)
    n = batch.num_rows
    values = arr.flatten().to_numpy(zero_copy_only=False).astype(np.float64, copy=False)
    return values.reshape(n, -1) if n else values.reshape(0, 0)


def _pieces(batch: pa.RecordBatch, column: str) -> Iterator[np.ndarray]:
    """The rows of an array column, a few megabytes at a time, so that copies of them stay small."""
    x = _matrix(batch, column)
    step = max(1, _PIECE_VALUES // max(1, x.shape[1]))
    for at in range(0, len(x), step):
        yield x[at : at + step]


def _moment_partials(d: int, shift_bc):
    def run(batches):
        shift = shift_bc.value
        n = 0
        s = np.zeros(d)
        g = np.zeros((d, d))
        for batch in batches:
            for x in _pieces(batch, "features"):
                x = x - shift
                n += x.shape[0]
                s += x.sum(axis=0)
                g += x.T @ x
        if n:
            yield from partial_rows(np.concatenate([[float(n)], s, g.ravel()]))

    return run


@dataclass(frozen=True)
class Moments:
    """Row count, mean and population covariance of a set of feature rows."""

    n: int
    mean: np.ndarray
    cov: np.ndarray


def moments(rows: DataFrame, d: int, shift: np.ndarray | None = None, features: str = "features") -> Moments:
    """Count, mean and population covariance of an array<double> column of width d.

    Rows are shifted by ``shift`` (default zero) before accumulation, so a shift near the
    mean keeps the sums well conditioned.
    """
    spark = rows.sparkSession
    shift = np.zeros(d) if shift is None else np.asarray(shift, dtype=np.float64)
    shift_bc = spark.sparkContext.broadcast(shift)
    try:
        given = rows.select(F.col(features).alias("features"))
        total = summed(given.mapInArrow(_moment_partials(d, shift_bc), PARTIAL_SCHEMA), given.rdd.getNumPartitions(), 1 + d + d * d)
    finally:
        shift_bc.unpersist()
    if not len(total):
        raise ValueError("no rows to fit on")
    n = int(round(total[0]))
    mu = total[1 : d + 1] / n
    g = total[d + 1 :].reshape(d, d)
    cov = g / n - np.outer(mu, mu)
    cov = 0.5 * (cov + cov.T)
    return Moments(n, mu + shift, cov)


def orient(vectors: np.ndarray) -> np.ndarray:
    """Flip each column so its entry of largest absolute value is positive (ties: first)."""
    v = np.array(vectors, dtype=np.float64, copy=True)
    for j in range(v.shape[1]):
        i = int(np.argmax(np.abs(v[:, j])))
        if v[i, j] < 0:
            v[:, j] = -v[:, j]
    return v


def top_eigh(m: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The k largest eigenvalues (descending) and unit eigenvectors of a symmetric matrix."""
    w, v = np.linalg.eigh(m)
    order = np.argsort(w)[::-1][:k]
    return w[order], v[:, order]


def _top_eigh_warm(m: np.ndarray, k: int, start: np.ndarray | None, tol: float = 1e-11):
    """Top-k eigenpairs by subspace iteration from a warm start, falling back to eigh."""
    d = m.shape[0]
    p = min(d, k + 10)
    if start is None or p >= d:
        return top_eigh(m, k)
    rng = np.random.default_rng(0)
    q = np.hstack([start, rng.standard_normal((d, p - start.shape[1]))])
    q, _ = np.linalg.qr(q)
    scale = max(1.0, float(np.abs(np.diag(m)).max()))
    for _ in range(200):
        z = m @ q
        t = q.T @ z
        w, s = np.linalg.eigh(0.5 * (t + t.T))
        order = np.argsort(w)[::-1]
        w, s = w[order], s[:, order]
        v = q @ s
        resid = np.linalg.norm(z @ s[:, :k] - v[:, :k] * w[:k], axis=0)
        if np.all(resid <= tol * scale):
            return w[:k], v[:, :k]
        q, _ = np.linalg.qr(m @ v)
    return top_eigh(m, k)


@dataclass(frozen=True)
class LinearProjection:
    """components = (x - mean) @ matrix, a d x k map fitted on training rows."""

    mean: np.ndarray
    matrix: np.ndarray

    def apply(self, rows: DataFrame, features: str = "features", out: str = "components") -> DataFrame:
        return apply_linear(rows, self.mean, self.matrix, features, out)


def _linear_map(names: list[str], features: str, out: str, mean_bc, mat_bc):
    def run(batches):
        mean = mean_bc.value
        mat = mat_bc.value
        k = mat.shape[1]
        for batch in batches:
            z = np.vstack([np.zeros((0, k)), *((x - mean) @ mat for x in _pieces(batch, features))])
            cols = [batch.column(c) for c in names if c != features]
            offsets = pa.array(np.arange(0, (batch.num_rows + 1) * k, k, dtype=np.int32))
            comp = pa.ListArray.from_arrays(offsets, pa.array(z.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays(cols + [comp], names=[c for c in names if c != features] + [out])

    return run


def apply_linear(
    rows: DataFrame, mean: np.ndarray, matrix: np.ndarray, features: str = "features", out: str = "components"
) -> DataFrame:
    """Replace the feature array by (x - mean) @ matrix; all other columns pass through."""
    spark = rows.sparkSession
    mean_bc = spark.sparkContext.broadcast(np.asarray(mean, dtype=np.float64))
    mat_bc = spark.sparkContext.broadcast(np.asarray(matrix, dtype=np.float64))
    keep = [f for f in rows.schema.fields if f.name != features]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    schema = (schema + ", " if schema else "") + f"`{out}` array<double>"
    return rows.mapInArrow(_linear_map(rows.columns, features, out, mean_bc, mat_bc), schema)


# ---------------------------------------------------------------- PCA


@dataclass(frozen=True)
class PCAFit:
    projection: LinearProjection
    eigenvalues: np.ndarray
    trace: float

    @property
    def ratios(self) -> np.ndarray:
        return self.eigenvalues / self.trace if self.trace > 0 else np.zeros_like(self.eigenvalues)


def _product_partials(d: int, shift_bc, block_bc):
    def run(batches):
        shift, block = shift_bc.value, block_bc.value
        head, product = np.zeros(d + 2), np.zeros(block.shape)
        for batch in batches:
            for x in _pieces(batch, "features"):
                x = x - shift
                head += np.concatenate([[len(x), np.einsum("ij,ij->", x, x)], x.sum(axis=0)])
                product += x.T @ (x @ block)
        if head[0]:
            yield from partial_rows(np.concatenate([head, product.ravel()]))

    return run


def _covariance_times(rows: DataFrame, parts: int, shift: np.ndarray, block: np.ndarray):
    """Mean and total variance of the rows, and their population covariance times ``block``."""
    d, sc = len(shift), rows.sparkSession.sparkContext
    shared = [sc.broadcast(shift), sc.broadcast(block)]
    try:
        total = summed(rows.mapInArrow(_product_partials(d, *shared), PARTIAL_SCHEMA), parts, 2 + d + block.size)
    finally:
        for each in shared:
            each.unpersist()
    if not len(total):
        raise ValueError("no rows to fit on")
    n, off = total[0], total[2 : d + 2] / total[0]
    product = total[d + 2 :].reshape(block.shape) / n - np.outer(off, off @ block)
    return shift + off, total[1] / n - off @ off, product


def fit_pca(rows: DataFrame, d: int, k: int = 10, tol: float = 1e-11) -> PCAFit:
    """Top-k principal directions of an array<double> column ``features`` of width d, oriented.

    The search space starts from k + 10 random directions and grows by their products with
    the covariance, one pass over the rows each, until the best k directions of that space
    are eigenvectors within ``tol`` of the largest eigenvalue. At worst it grows to the whole
    space, where the result is exact. Rows should be roughly centred, as scaled rows are.
    """
    k = min(k, d)
    rows = rows.select("features")
    parts = rows.rdd.getNumPartitions()
    wide = k + 10 < d
    block = np.linalg.qr(np.random.default_rng(0).standard_normal((d, k + 10)))[0] if wide else np.eye(d)
    mean, basis, products = np.zeros(d), np.zeros((d, 0)), np.zeros((d, 0))
    while True:
        mean, trace, product = _covariance_times(rows, parts, mean, block)
        basis, products = np.hstack([basis, block]), np.hstack([products, product])
        inner = basis.T @ products
        values, turn = top_eigh(0.5 * (inner + inner.T), k)
        vectors = basis @ turn
        error = np.linalg.norm(products @ turn - vectors * values, axis=0).max()
        fresh = product - basis @ (basis.T @ product)
        left, size, _ = np.linalg.svd(fresh, full_matrices=False)
        fresh = left[:, size > tol * max(values[0], 1e-300)][:, : d - basis.shape[1]]
        if error <= tol * values[0] or not fresh.shape[1]:
            return PCAFit(LinearProjection(mean, orient(vectors)), np.maximum(values, 0.0), float(trace))
        # Small remainders are mostly rounding, so they are cleared of the old directions again.
        for _ in range(2):
            fresh = np.linalg.qr(fresh - basis @ (basis.T @ fresh))[0]
        block = fresh


def pca_from_moments(mom: Moments, k: int = 10) -> PCAFit:
    """Top-k principal directions of the covariance, oriented; scores centre on the train mean."""
    w, v = top_eigh(mom.cov, k)
    return PCAFit(LinearProjection(mom.mean, orient(v)), np.maximum(w, 0.0), float(np.trace(mom.cov)))


# ---------------------------------------------------------------- linear discriminant


def discriminant(low: Moments, high: Moments) -> np.ndarray:
    """Direction along which two classes differ most against their spread within.

    It is the pooled covariance's pseudo-inverse times the difference of the means, scaled so
    that the pooled variance along it is 1. Equal means give a direction of zeros.
    """
    pooled = (low.n * low.cov + high.n * high.cov) / max(low.n + high.n - 2, 1)
    values, vectors = np.linalg.eigh(pooled)
    kept = values > 1e-9 * values.max()
    along = vectors[:, kept].T @ (high.mean - low.mean)
    spread = math.sqrt(float(np.sum(along**2 / values[kept])))
    return vectors[:, kept] @ (along / values[kept]) / (spread or 1.0)


# ---------------------------------------------------------------- factor analysis


@dataclass(frozen=True)
class FactorFit:
    projection: LinearProjection
    loadings: np.ndarray
    psi: np.ndarray
    log_likelihood: float
    rounds: int


def factor_analysis_from_moments(
    mom: Moments, k: int = 10, tol: float = 0.01, max_rounds: int = 1000
) -> FactorFit:
    """Maximum-likelihood factor analysis z ~ N(mu, WᵀW + Psi) from the covariance alone.

    Alternates the top-k eigenpairs of Psi^-1/2 S Psi^-1/2 with the diagonal update until the
    log-likelihood gains under ``tol``. Scores are posterior means of the factors.
    """
    s = mom.cov
    d = s.shape[0]
    n = mom.n
    diag = np.diag(s).copy()
    psi = np.ones(d)
    const = d * math.log(2.0 * math.pi) + k
    ll_old = -math.inf
    ll = -math.inf
    w = np.zeros((k, d))
    vecs = None
    rounds = 0
    for rounds in range(1, max_rounds + 1):
        sq = np.sqrt(psi)
        m = s / np.outer(sq, sq)
        lam, vecs = _top_eigh_warm(m, k, vecs)
        tail = float(np.trace(m) - lam.sum())
        w = (np.sqrt(np.maximum(lam - 1.0, 0.0))[:, None] * vecs.T) * sq[None, :]
        ll = -0.5 * n * (const + float(np.sum(np.log(np.maximum(lam, 1e-300)))) + tail + float(np.sum(np.log(psi))))
        psi = np.maximum(diag - np.sum(w * w, axis=0), 1e-12)
        if ll - ll_old < tol:
            break
        ll_old = ll
    # Orient each factor so its largest absolute loading is positive.
    for j in range(k):
        i = int(np.argmax(np.abs(w[j])))
        if w[j, i] < 0:
            w[j] = -w[j]
    wp = w / psi[None, :]
    inner = np.eye(k) + wp @ w.T
    matrix = wp.T @ np.linalg.inv(inner)
    return FactorFit(LinearProjection(mom.mean, matrix), w, psi, ll, rounds)


# ---------------------------------------------------------------- RBF kernel PCA


def _kernel(x: np.ndarray, y: np.ndarray, gamma: float, y_sq: np.ndarray | None = None) -> np.ndarray:
    x_sq = np.einsum("ij,ij->i", x, x)
    if y_sq is None:
        y_sq = np.einsum("ij,ij->i", y, y)
    d2 = np.maximum(x_sq[:, None] + y_sq[None, :] - 2.0 * (x @ y.T), 0.0)
    return np.exp(-gamma * d2)


def _kernel_dot_map(names: list[str], features: str, out: str, gamma: float, ref_bc, coef_bc, offset_bc):
    """Per row: k(x, R) @ coef - offset, with R and coef broadcast."""

    def run(batches):
        ref = ref_bc.value
        coef = coef_bc.value
        offset = offset_bc.value
        ref_sq = np.einsum("ij,ij->i", ref, ref)
        k = coef.shape[1]
        keep = [c for c in names if c != features]
        for batch in batches:
            x = _matrix(batch, features)
            z = _kernel(x, ref, gamma, ref_sq) @ coef - offset if batch.num_rows else np.zeros((0, k))
            offsets = pa.array(np.arange(0, (batch.num_rows + 1) * k, k, dtype=np.int32))
            comp = pa.ListArray.from_arrays(offsets, pa.array(z.ravel(), pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(c) for c in keep] + [comp], names=keep + [out])

    return run


def _kernel_dot(rows: DataFrame, gamma: float, ref: np.ndarray, coef: np.ndarray, offset: np.ndarray,
                features: str = "features", out: str = "components") -> DataFrame:
    spark = rows.sparkSession
    sc = spark.sparkContext
    ref_bc, coef_bc, off_bc = sc.broadcast(ref), sc.broadcast(coef), sc.broadcast(offset)
    keep = [f for f in rows.schema.fields if f.name != features]
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in keep)
    schema = (schema + ", " if schema else "") + f"`{out}` array<double>"
    return rows.mapInArrow(_kernel_dot_map(rows.columns, features, out, gamma, ref_bc, coef_bc, off_bc), schema)


def _whitening(ref: np.ndarray, gamma: float) -> np.ndarray:
    """K_LL^(-1/2) of the landmarks, without directions whose eigenvalue is nearly zero."""
    kll = _kernel(ref, ref, gamma)
    w, v = np.linalg.eigh(0.5 * (kll + kll.T))
    keep = w > 1e-10 * max(1.0, float(w.max()))
    return v[:, keep] / np.sqrt(w[keep])


def kernel_landmarks(
    train: DataFrame, d: int, gamma: float, max_rows: int, tolerance: float, batch_rows: int = 256
) -> tuple[np.ndarray, float]:
    """Rows that span the kernel space of ``train``, and the share of it that they leave unexplained.

    Rows join in batches, drawn by a seeded hash in proportion to what earlier landmarks leave
    unexplained of them, until the mean of that is at most ``tolerance`` or ``max_rows`` is reached.
    """
    sc, ref, step = train.sparkSession.sparkContext, np.zeros((0, d)), 0
    while True:
        left = F.lit(1.0)
        if len(ref):
            shared = sc.broadcast((ref, _whitening(ref, gamma)))

            @F.pandas_udf("double")
            def unexplained(features: pd.Series) -> pd.Series:
                landmarks, root = shared.value
                if features.empty:
                    return pd.Series([], dtype=float)
                explained = (_kernel(np.stack(features.to_numpy()), landmarks, gamma) @ root) ** 2
                return pd.Series(np.maximum(1.0 - explained.sum(axis=1), 0.0))

            left = unexplained("features")
        measured = stored(train.select("id", left.alias("left")), "unexplained-rows")
        error = measured.agg(F.avg("left")).first()[0]
        if error is None:
            raise ValueError("no rows to fit on")
        room = min(batch_rows, max_rows - len(ref))
        chance = (F.pmod(F.xxhash64("id", F.lit(step)), F.lit(1 << 52)) + 1) / ((1 << 52) + 1)
        drawn = measured.where(F.col("left") > 1e-9).orderBy(-F.log(chance) / F.col("left"), "id").limit(max(room, 0))
        ids = [r["id"] for r in drawn.collect()] if error > tolerance and room > 0 else []
        if not ids:
            return ref, error
        rows = train.where(F.col("id").isin(ids)).select("features").orderBy("id").collect()
        ref, step = np.vstack([ref, np.array([r["features"] for r in rows])]), step + 1


@dataclass(frozen=True)
class KernelPCAFit:
    gamma: float
    reference: np.ndarray
    coef: np.ndarray
    offset: np.ndarray
    eigenvalues: np.ndarray
    unexplained: float

    def apply(self, rows: DataFrame, features: str = "features", out: str = "components") -> DataFrame:
        return _kernel_dot(rows, self.gamma, self.reference, self.coef, self.offset, features, out)


def kernel_pca_nystrom(
    train: DataFrame, d: int, k: int = 10, gamma: float | None = None, max_rows: int = 2_000, tolerance: float = 0.01
) -> KernelPCAFit:
    """Approximate RBF kernel PCA from at most ``max_rows`` landmarks among the (id, features) rows.

    Every row is mapped to φ(x) = k(x, L)·K_LL^(-1/2), and a linear PCA of φ over the train
    rows gives the components. ``unexplained`` of the result tells how much of the kernel the
    landmarks miss; at 0 the components equal those of exact kernel PCA.
    """
    gamma = 1.0 / d if gamma is None else gamma
    ref, error = kernel_landmarks(train, d, gamma, max_rows, tolerance)
    root = _whitening(ref, gamma)
    m = root.shape[1]
    phi_train = _kernel_dot(train, gamma, ref, root, np.zeros(m), out="phi")
    fit = pca_from_moments(moments(phi_train, m, features="phi"), min(k, m))
    offset = fit.projection.mean @ fit.projection.matrix
    return KernelPCAFit(gamma, ref, root @ fit.projection.matrix, offset, fit.eigenvalues, error)
