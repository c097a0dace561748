"""State sequences against DuckDB, plus chunk-boundary and tie cases."""

from __future__ import annotations

import datetime as dt

import pytest

from orchard.operators import sequences as sq
from orchard.plans import shop
from tests.oracle import assert_same

CASES = [
    (shop.shop_transition_matrix, shop.SHOP_TRANSITION_MATRIX_SQL),
    (shop.next_state_probabilities, shop.NEXT_STATE_PROBABILITIES_SQL),
    (shop.state_occupancy, shop.STATE_OCCUPANCY_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def test_pairs_across_chunks_and_single_visits(spark):
    t0 = dt.datetime(2024, 1, 1)
    rows = [
        (1, t0, 1, "a"),
        (1, t0 + dt.timedelta(hours=5), 2, "b"),
        (1, t0 + dt.timedelta(hours=5), 3, "b"),
        (1, t0 + dt.timedelta(days=3), 4, "c"),
        (2, t0, 5, "a"),
        (None, t0, 6, "z"),
    ]
    ev = spark.createDataFrame(rows, "user_id long, ts timestamp_ntz, event_id long, event_type string")
    pairs = sorted(tuple(r) for r in sq.transitions(ev, "user_id", "ts", shop.ORDER, "event_type").select("src", "dst").collect())
    assert pairs == [("a", "b"), ("b", "b"), ("b", "c")]
