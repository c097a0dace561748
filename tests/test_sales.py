"""Sales reports against DuckDB over the same tables, on clean and odd data."""

from __future__ import annotations

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from orchard.plans import sales
from orchard.sources.files import csv_sink
from orchard.sources.tables import read_table
from tests.oracle import assert_same

CASES = [
    (sales.orders_per_employee, sales.ORDERS_PER_EMPLOYEE_SQL),
    (sales.product_count, sales.PRODUCT_COUNT_SQL),
    (sales.discontinued_count, sales.DISCONTINUED_COUNT_SQL),
    (sales.product_popularity, sales.PRODUCT_POPULARITY_SQL),
    (sales.best_customers, sales.BEST_CUSTOMERS_SQL),
    (sales.revenue_by_country_year, sales.REVENUE_BY_COUNTRY_YEAR_SQL),
    (sales.country_revenue_geo, sales.COUNTRY_REVENUE_GEO_SQL),
    (sales.category_trade_flows, sales.CATEGORY_TRADE_FLOWS_SQL),
    (sales.product_quantity_by_country, sales.PRODUCT_QUANTITY_BY_COUNTRY_SQL),
    (sales.employee_revenue_by_year, sales.EMPLOYEE_REVENUE_BY_YEAR_SQL),
    (sales.revenue_by_tenure, sales.REVENUE_BY_TENURE_SQL),
    (sales.territories_per_employee, sales.TERRITORIES_PER_EMPLOYEE_SQL),
    (sales.countries_per_employee, sales.COUNTRIES_PER_EMPLOYEE_SQL),
    (sales.dedupe_order_lines, sales.DEDUPE_ORDER_LINES_SQL),
    (sales.panel_align, sales.PANEL_ALIGN_SQL),
    (sales.country_year_pivot, sales.COUNTRY_YEAR_PIVOT_SQL),
    (sales.revenue_wide_to_long, sales.REVENUE_WIDE_TO_LONG_SQL),
    (sales.indicator_snapshots, sales.INDICATOR_SNAPSHOTS_SQL),
    (sales.measure_country_pivot, sales.MEASURE_COUNTRY_PIVOT_SQL),
    (sales.primary_key_audit, sales.PRIMARY_KEY_AUDIT_SQL),
    (sales.foreign_key_audit, sales.FOREIGN_KEY_AUDIT_SQL),
    (sales.sales_column_audit, sales.SALES_COLUMN_AUDIT_SQL),
    (sales.product_pairs, sales.PRODUCT_PAIRS_SQL),
    (sales.customer_retention, sales.CUSTOMER_RETENTION_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def test_best_customer_view_reflects_current_tables(spark, sf001):
    sales.best_customers(spark, sf001)
    assert spark.table("best_customer_view").count() > 0
    assert spark.catalog.tableExists("best_customer_view")


def test_sort_orders(spark, sf001):
    rows = sales.revenue_by_country_year(spark, sf001).collect()
    vals = [r.revenue_per_country_year for r in rows if r.revenue_per_country_year is not None]
    assert vals == sorted(vals, reverse=True)
    rows = sales.countries_per_employee(spark, sf001).collect()
    assert [r.order_rows for r in rows] == sorted(r.order_rows for r in rows)


def test_snapshots_written_per_year(spark, sf0001, tmp_path):
    out = str(tmp_path / "snap")
    sales.indicator_snapshots(spark, sf0001, out_dir=out)
    import os

    assert sorted(d for d in os.listdir(out) if d.startswith("year=")) == [f"year={y}" for y in range(1995, 1999)]


def test_sales_tables_load(spark, odd, tmp_path):
    from tests.oracle import duck_rows

    loc = str(tmp_path / "db")
    got = sorted(tuple(r) for r in sales.sales_tables_load(spark, odd, "sales_load_test", loc).collect())
    assert got == duck_rows(odd, sales.SALES_TABLES_LOAD_SQL)
    # A rerun replaces the tables and the quarantine instead of appending.
    again = sorted(tuple(r) for r in sales.sales_tables_load(spark, odd, "sales_load_test", loc).collect())
    assert again == got
    q = spark.table("sales_load_test.quarantine")
    assert set(q.columns) == {"table_name", "reason", "row"}
    assert dict(spark.table("sales_load_test.order_details").dtypes)["quantity"] == "smallint"


def test_best_customers_view_sees_new_lines(spark, sf0001, tmp_path):
    for name in ("customer_accounts", "trade_orders", "order_details"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(str(tmp_path / f"{name}.parquet"))
    before = sales.best_customers(spark, str(tmp_path), "best_now").first()
    order = spark.sql(
        f"SELECT o.order_id FROM parquet.`{tmp_path}/trade_orders.parquet` o JOIN parquet.`{tmp_path}/customer_accounts.parquet` c"
        f" ON o.customer_id = c.customer_id WHERE c.company_name = '{before.company_name.replace(chr(39), chr(92) + chr(39))}'"
    ).first()[0]
    lines = spark.read.parquet(str(tmp_path / "order_details.parquet"))
    new = spark.createDataFrame([(order, 1, 10)], "order_id long, product_id int, unit_price int").selectExpr(
        "order_id", "product_id", "CAST(unit_price AS DECIMAL(18,2)) AS unit_price", "CAST(3 AS SMALLINT) AS quantity", "0D AS discount"
    )
    new.select(lines.columns).write.mode("append").parquet(str(tmp_path / "order_details.parquet"))
    assert spark.table("best_now").first().revenue == before.revenue + 30


def test_csv_exchange_loses_nothing(spark, odd):
    sales.sales_csv_exchange(spark, odd, database="exchange_test")
    for name in sales.EXCHANGED:
        source, loaded = read_table(spark, odd, name), spark.table(f"exchange_test.{name}")
        assert loaded.schema.simpleString() == source.schema.simpleString()
        assert loaded.count() == source.count()
        assert source.exceptAll(loaded).isEmpty()


def test_csv_keeps_odd_text_and_refuses_bad_lines(spark, tmp_path):
    texts = ["", None, " a ", 'say "hi", twice', "one\ntwo", "one\r\ntwo", "\r", '"', '""', "007", "é\\", '\\"', "null", "#x"]
    rows = [(k, t, datetime(2020, 1, 2, 3, 4, 5, 678901), 0.1 + 0.2, t) for k, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "k int, t string, at timestamp_ntz, x double, last string")
    csv_sink(df, f"{tmp_path}/good")
    sales.load_csv_table(spark, f"{tmp_path}/good", df.schema, "odd_texts")
    assert sorted(map(tuple, spark.table("odd_texts").collect())) == sorted(rows)
    for n, line in enumerate(["1,a,2020-01-02T03:04:05.000000,1.5", "1,a,2020-01-02T03:04:05.000000,1.5,b,c", "x,a,2020-01-02T03:04:05.000000,1.5,b"]):
        (tmp_path / f"bad{n}.csv").write_text(f"k,t,at,x,last\n{line}\n")
        with pytest.raises(Exception, match="(?i)malformed"):
            sales.load_csv_table(spark, f"{tmp_path}/bad{n}.csv", df.schema, "odd_texts")
    assert spark.table("odd_texts").count() == len(rows)


def test_order_value_quantiles_keep_their_rank(spark, sf001, tmp_path):
    values = sales.order_values(spark.read.parquet(f"{sf001}/trade_orders.parquet"), spark.read.parquet(f"{sf001}/order_details.parquet"))
    rows = sorted((r.month, r.value) for r in values.collect())
    months = sorted({m for m, _ in rows})
    cut = months[len(months) // 2]
    sales.summarise_months(values.where(F.col("month") < cut), str(tmp_path))
    for _ in range(2):  # later months come by themselves, and again
        sales.summarise_months(values.where(F.col("month") >= cut), str(tmp_path))
    found = sales.quantiles_so_far(spark, str(tmp_path), [0.2, 0.8]).collect()
    assert {(r.month, r.q) for r in found} == {(m, q) for m in months for q in (0.2, 0.8)}
    for r in found:
        so_far = [v for m, v in rows if m <= r.month]
        assert r.orders == len(so_far)
        assert sum(v < r.order_value for v in so_far) <= (r.q + 0.01) * len(so_far) + 1
        assert sum(v <= r.order_value for v in so_far) >= (r.q - 0.01) * len(so_far) - 1
    assert sales.order_value_quantiles(spark, sf001).count() == 4 * len(months)
