"""Model fitting on Spark: PCA from a distributed covariance, and exact logistic
regression by Newton steps whose gradient and Hessian are single aggregations.

Only model-sized results reach the driver: a covariance matrix, a
Hessian, coefficient vectors.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orchard.operators.features import standard_stats


# ------------------------------------------------------------------ PCA


def standardized_columns(stats: dict[str, tuple[float, float]]) -> dict[str, Column]:
    """(x − mean) / population sd per column; 0 for a constant column."""
    out = {}
    for c, (m, s) in stats.items():
        out[c] = F.lit(0.0) if not s else (F.col(c).cast("double") - F.lit(m)) / F.lit(s)
    return out


def covariance_matrix(df: DataFrame, cols: Sequence[str]) -> np.ndarray:
    """Population covariance of the listed columns from one aggregation."""
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    row = df.agg(*[F.covar_pop(cols[i], cols[j]).alias(f"c{i}_{j}") for i, j in pairs]).first()
    cov = np.zeros((len(cols), len(cols)))
    for i, j in pairs:
        v = row[f"c{i}_{j}"] or 0.0
        cov[i, j] = cov[j, i] = v
    return cov


def principal_components(df: DataFrame, cols: Sequence[str], k: int):
    """Fit PCA on standardised columns.

    Returns (stats, eigenvalues (all), loadings k × len(cols)); each
    component's sign makes its largest-magnitude loading positive.
    """
    stats = standard_stats(df, cols)
    z = df.select(*[e.alias(c) for c, e in standardized_columns(stats).items()])
    cov = covariance_matrix(z, cols)
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    loadings = vecs.T[:k].copy()
    for row in loadings:
        if row[np.argmax(np.abs(row))] < 0:
            row *= -1
    return stats, vals, loadings


def pca_summary_frame(spark, cols: Sequence[str], vals: np.ndarray, loadings: np.ndarray) -> DataFrame:
    total = float(np.sum(vals))
    rows, cum = [], 0.0
    for c in range(loadings.shape[0]):
        ratio = float(vals[c]) / total if total else None
        cum += ratio or 0.0
        for j, name in enumerate(cols):
            rows.append((c + 1, name, float(loadings[c, j]), ratio, cum))
    return spark.createDataFrame(
        rows, "component int, feature string, loading double, explained_ratio double, cumulative_ratio double"
    )


def pca_score_array(stats, cols: Sequence[str], loadings: np.ndarray) -> Column:
    """Array of component scores as JVM-side dot products with literal loadings."""
    z = standardized_columns(stats)
    scores = []
    for row in loadings:
        expr = None
        for j, c in enumerate(cols):
            term = z[c] * F.lit(float(row[j]))
            expr = term if expr is None else expr + term
        scores.append(expr)
    return F.array(*scores)


# ------------------------------------------------------------------ logistic regression


def newton_logistic(
    df: DataFrame, features: Sequence[str], label: str, l2: float = 1.0, iterations: int = 25, tol: float = 1e-10
) -> np.ndarray:
    """Minimise Σ log-loss + (l2/2)·‖w‖² (intercept free) by Newton's method.

    The feature columns are projected once and persisted; each step is then
    one aggregation of the gradient and Hessian over plain columns, and the
    (d + 1)-sized solve happens on the driver.  Returns [intercept, w1, ..., wd].
    """
    d = len(features) + 1
    names = ["_x0"] + [f"_x{j}" for j in range(1, d)]
    base = df.select(
        F.lit(1.0).alias("_x0"),
        *[F.col(c).cast("double").alias(n) for c, n in zip(features, names[1:])],
        F.col(label).cast("double").alias("_y"),
    ).persist(StorageLevel.MEMORY_AND_DISK)
    beta = np.zeros(d)
    pen = np.full(d, l2)
    pen[0] = 0.0
    try:
        for _ in range(iterations):
            eta = sum((F.lit(float(beta[j])) * F.col(names[j]) for j in range(d)), F.lit(0.0))
            step_rows = base.withColumn("_p", F.lit(1.0) / (F.lit(1.0) + F.exp(-eta)))
            step_rows = step_rows.withColumn("_w", F.col("_p") * (F.lit(1.0) - F.col("_p")))
            aggs = [F.sum((F.col("_p") - F.col("_y")) * F.col(names[j])).alias(f"g{j}") for j in range(d)]
            aggs += [
                F.sum(F.col("_w") * F.col(names[i]) * F.col(names[j])).alias(f"h{i}_{j}")
                for i in range(d)
                for j in range(i, d)
            ]
            row = step_rows.agg(*aggs).first()
            grad = np.array([row[f"g{j}"] for j in range(d)]) + pen * beta
            hess = np.zeros((d, d))
            for i in range(d):
                for j in range(i, d):
                    hess[i, j] = hess[j, i] = row[f"h{i}_{j}"]
            hess += np.diag(pen)
            step = np.linalg.solve(hess + 1e-12 * np.eye(d), grad)
            beta = beta - step
            if np.max(np.abs(step)) < tol:
                return beta
    finally:
        base.unpersist()
    raise RuntimeError(f"the logistic fit did not converge in {iterations} steps")


def logistic_gradient(df: DataFrame, features: Sequence[str], label: str, beta: np.ndarray, l2: float = 1.0) -> np.ndarray:
    """Gradient of Σ log-loss + (l2/2)·‖w‖² at ``beta``, for checks."""
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in features]
    eta = sum((F.lit(float(beta[j])) * xs[j] for j in range(len(xs))), F.lit(0.0))
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-eta))
    row = df.agg(*[F.sum((p - F.col(label).cast("double")) * x).alias(f"g{j}") for j, x in enumerate(xs)]).first()
    pen = np.full(len(xs), l2)
    pen[0] = 0.0
    return np.array([row[f"g{j}"] for j in range(len(xs))]) + pen * beta
