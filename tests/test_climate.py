"""Station and country climate series against DuckDB."""

from __future__ import annotations

import pytest


def test_trend_forecast_recovers_planted_line(spark):
    import datetime as dt
    import math

    rows = []
    for c, slope in (("AA", 0.01), ("BB", -0.02)):
        for i in range(240):
            y, m = 1990 + i // 12, i % 12 + 1
            rows.append((c, dt.date(y, m, 1), 1.0 + slope * i + 0.5 * math.sin(2 * math.pi * m / 12)))
    series = spark.createDataFrame(rows, "country_code string, ds date, anomaly double")
    from orchard.operators.timeseries import changepoint_trend_forecast

    out = changepoint_trend_forecast(series, "country_code", "ds", "anomaly", 24).toPandas()
    assert len(out) == 48
    for c, slope in (("AA", 0.01), ("BB", -0.02)):
        sub = out[out.country_code == c].sort_values("step")
        got = sub.trend.diff().dropna().mean()
        assert abs(got - slope) < 0.005
        assert sub.ds.min() == dt.date(2010, 1, 1)


def test_short_series_keep_their_season_out_of_the_trend():
    import math

    import pandas as pd

    from orchard.operators.timeseries import fit_changepoint_trend

    for months in (14, 18, 60):
        ds = pd.date_range("2001-01-01", periods=months, freq="MS")
        y = [2 * math.sin(2 * math.pi * d.month / 12) for d in ds]
        trend = fit_changepoint_trend(pd.DataFrame({"ds": ds, "y": y}), 12).trend
        assert abs(trend).max() < 0.5
    assert len(fit_changepoint_trend(pd.DataFrame({"ds": ds[:1], "y": y[:1]}), 12)) == 12
