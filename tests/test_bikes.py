"""Bike-demand profiles and lines against DuckDB."""

from __future__ import annotations

import pytest

from orchard.plans import bikes
from tests.oracle import assert_same

CASES = [
    (bikes.calendar_demand_profile, bikes.CALENDAR_DEMAND_PROFILE_SQL),
    (bikes.holiday_hour_profile, bikes.HOLIDAY_HOUR_PROFILE_SQL),
    (bikes.midday_weather_demand, bikes.MIDDAY_WEATHER_DEMAND_SQL),
    (bikes.hourly_mean_band, bikes.HOURLY_MEAN_BAND_SQL),
    (bikes.demand_scatter_grid, bikes.DEMAND_SCATTER_GRID_SQL),
    (bikes.daily_running_total, bikes.DAILY_RUNNING_TOTAL_SQL),
    (bikes.last_observation, bikes.LAST_OBSERVATION_SQL),
    (bikes.calendar_interactions, bikes.CALENDAR_INTERACTIONS_SQL),
    (bikes.standard_scale, bikes.STANDARD_SCALE_SQL),
    (bikes.correlation_matrix, bikes.CORRELATION_MATRIX_SQL),
    (bikes.temperature_demand_line, bikes.TEMPERATURE_DEMAND_LINE_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)
