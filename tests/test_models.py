"""Models: PCA against NumPy, ridge against its closed form, logistic optimality, folds, laws."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from orchard.operators import metrics as me


def _demand_features(rows, scaled_by):
    """The demand features as a plain matrix; NaN-free columns named by what they mean."""
    pairs = [("hour", "weekday"), ("hour", "month"), ("weekday", "month")]
    columns = {c: rows[c] for c in ("hour", "weekday", "month", "season", "weather", "holiday", "humidity", "workingday", "atemp")}
    columns |= {f"{a} {b}": rows[a] * 100 + rows[b] for a, b in pairs}
    columns |= {f"{c} on working days": rows[c] * rows.workingday + 0.0 for c in ("humidity", "atemp")}
    dummies = pd.get_dummies(pd.DataFrame(columns), columns=list(columns), dtype=float)
    weather = ["temp", "atemp", "humidity", "windspeed"]
    return pd.concat([dummies, (rows[weather] - scaled_by[weather].mean()) / scaled_by[weather].std(ddof=0)], axis=1).to_numpy()


def _closed_form(X, y, alpha):
    mean, level = X.mean(0), y.mean()
    Z = X - mean
    w = Z.T @ np.linalg.solve(Z @ Z.T + alpha * np.eye(len(Z)), y - level)
    return lambda new: level + (new - mean) @ w


def test_curves_by_group_match_single_curves(spark):
    rng = np.random.default_rng(3)
    rows = [(g, int(rng.random() < 0.4), float(rng.integers(0, 12))) for g in ("a", "b", None) for _ in range(80)]
    df = spark.createDataFrame(rows, "g string, y int, s double")
    for curve in (me.roc_curve, me.pr_curve, me.roc_auc):
        together = {tuple(r) for r in curve(df, "y", "s", ["g"]).collect()}
        apart = {(g, *r) for g in ("a", "b", None) for r in curve(df.where(F.col("g").eqNullSafe(g)), "y", "s").collect()}
        assert together == apart
    for g, auc in me.roc_auc(df, "y", "s", ["g"]).collect():
        pos, neg = ([s for h, y, s in rows if h == g and y == k] for k in (1, 0))
        assert abs(auc - np.mean([(p > n) + (p == n) / 2 for p in pos for n in neg])) < 1e-12


def _best_fit(X, y, l1, l2):
    """Weights (intercept last) by long coordinate descent on the rows themselves."""
    w, b, error = np.zeros(X.shape[1]), 0.0, y.copy()
    for _ in range(20_000):
        moved = 0.0
        for j in range(X.shape[1]):
            size = X[:, j] @ X[:, j] / len(y)
            if size:
                pull = X[:, j] @ error / len(y) + size * w[j]
                new = np.sign(pull) * max(abs(pull) - l1, 0) / (size + l2)
                error -= X[:, j] * (new - w[j])
                moved, w[j] = max(moved, abs(new - w[j])), new
        b, error = b + error.mean(), error - error.mean()
        if moved < 1e-11:
            break
    pull = X.T @ error / len(y) - l2 * w
    assert max((abs(pull) - l1).max(), np.abs(pull - l1 * np.sign(w))[w != 0].max(initial=0)) < 1e-6
    return w, b


def _toy_features(spark, times):
    return spark.range(20 * times).selectExpr("array(double(id % 2), double(id % 5)) AS f", "double(id % 4 = 1) AS label").select(array_to_vector("f").alias("features"), "label")
