"""Physical plans: pruned scans, pushed filters, no row-at-a-time Python."""

from __future__ import annotations

import pytest

from orchard.plans import bikes, lyrics, passengers, sales


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_revenue_scan_is_pruned(spark, sf001):
    plan = _plan(sales.revenue_by_country_year(spark, sf001))
    assert "ReadSchema: struct<order_id:bigint,unit_price:decimal(18,2),quantity:smallint>" in plan
    assert "discount" not in plan and "shipment_address" not in plan


def test_category_filter_reaches_scan(spark, sf001):
    plan = _plan(sales.category_trade_flows(spark, sf001))
    assert "PushedFilters: [IsNotNull(category_name), EqualTo(category_name,Dairy Products)" in plan


@pytest.mark.parametrize(
    "fn",
    [sales.best_customers, passengers.describe_columns, bikes.calendar_demand_profile, sales.panel_align],
)
def test_no_python_in_hot_path(spark, sf001, fn):
    plan = _plan(fn(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_html_text_uses_arrow_batches_only(spark, sf001):
    plan = _plan(lyrics.tokenize(spark, sf001))
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" in plan
