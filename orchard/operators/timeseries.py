"""Per-series model fits that have no closed form in SQL.

A changepoint trend with a yearly season is fitted per series inside
``groupBy(key).applyInPandas``: Spark shuffles each series to one task
(a series is bounded by its time span, not by the table), and NumPy solves
a small penalised least-squares problem per series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _design(t: np.ndarray, changepoints: np.ndarray, months: np.ndarray, order: int) -> np.ndarray:
    cols = [np.ones_like(t), t]
    cols += [np.maximum(t - s, 0.0) for s in changepoints]
    for k in range(1, order + 1):
        ang = 2 * np.pi * k * months / 12.0
        cols += [np.sin(ang), np.cos(ang)]
    return np.column_stack(cols)


def fit_changepoint_trend(
    pdf: pd.DataFrame,
    periods: int,
    n_changepoints: int = 25,
    changepoint_range: float = 0.8,
    yearly_order: int = 3,
    changepoint_penalty: float = 10.0,
    season_penalty: float = 0.01,
    slope_penalty: float = 0.1,
) -> pd.DataFrame:
    """Fit one monthly series (ds, y) and return the trend for ``periods`` future months.

    trend(t) = k + m·t + Σ δ_j·(t − s_j)₊ with changepoints s_j spread over
    the first ``changepoint_range`` of the history; a Fourier yearly season
    is fitted alongside and left out of the returned trend.  The δ_j, m and
    the season carry L2 penalties, so that short series, which can't tell a
    season from a trend, keep both small.
    """
    pdf = pdf.sort_values("ds")
    ds = pd.to_datetime(pdf["ds"])
    month_index = (ds.dt.year * 12 + ds.dt.month - 1).to_numpy(dtype=float)
    y = pdf["y"].to_numpy(dtype=float)
    span = max(month_index[-1] - month_index[0], 1.0)
    t = (month_index - month_index[0]) / span
    n_cp = min(n_changepoints, max(len(t) - 2, 0))
    cps = np.quantile(t[t <= changepoint_range], np.linspace(0, 1, n_cp + 2)[1:-1]) if n_cp else np.array([])
    X = _design(t, cps, month_index, yearly_order)
    pen = np.zeros(X.shape[1])
    pen[2 : 2 + len(cps)] = changepoint_penalty
    pen[2 + len(cps) :] = season_penalty
    pen[1] = slope_penalty
    coef = np.linalg.solve(X.T @ X + np.diag(pen) + 1e-9 * np.eye(X.shape[1]), X.T @ y)
    future_index = month_index[-1] + np.arange(1, periods + 1)
    tf = (future_index - month_index[0]) / span
    trend_cols = _design(tf, cps, future_index, 0)
    trend = trend_cols @ coef[: 2 + len(cps)]
    years = (future_index // 12).astype(int)
    months = (future_index % 12 + 1).astype(int)
    return pd.DataFrame(
        {
            "step": np.arange(1, periods + 1, dtype=np.int32),
            "ds": [pd.Timestamp(int(yy), int(mm), 1).date() for yy, mm in zip(years, months)],
            "trend": trend,
        }
    )


def changepoint_trend_forecast(series: DataFrame, key: str, ds: str, value: str, periods: int = 240) -> DataFrame:
    """Per-key changepoint trend for ``periods`` future months: (key, step, ds, trend)."""

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        out = fit_changepoint_trend(pdf.rename(columns={ds: "ds", value: "y"}), periods)
        out.insert(0, key, pdf[key].iloc[0])
        return out

    key_type = dict(series.dtypes)[key]
    schema = f"{key} {key_type}, step int, ds date, trend double"
    return series.select(key, F.col(ds).alias(ds), F.col(value).cast("double").alias(value)).groupBy(key).applyInPandas(
        fit, schema
    )
