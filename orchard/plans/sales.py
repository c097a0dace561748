"""Sales reports over a wholesaler's orders.

Tables: trade_orders (one row per order), order_details (order lines, the
largest table, with a hot product), products, customer_accounts,
product_suppliers, employees, country_points.

Revenue of a line is ``quantity * unit_price`` in decimal; the discount is
never applied, repeated lines count each time and a NULL price adds nothing.

Scale notes.  order_details is reduced to one row per order before it meets
trade_orders; the aggregate is hash-partitioned on order_id, which is
exactly the partitioning the following join needs, so the reduction costs
no extra shuffle.  Orders are then reduced to the customer (or employee)
grain with map-side partial aggregation before joining the customer table,
so a buyer holding a large share of the orders never lands whole in one
task.  The fixed-size dimensions (products, employees, country_points,
product_suppliers) are broadcast only after a row-count check.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orchard.operators.relational import audit_columns, audit_foreign_key, audit_primary_key, small_side
from orchard.operators.reshape import align_panel, long_to_wide, wide_to_long
from orchard.session import partitioned, scratch_path, stored
from orchard.sources.files import csv_sink, typed_load
from orchard.sources.tables import read_table, table_path

MONEY = T.DecimalType(38, 2)
SALES_YEARS = [1995, 1996, 1997, 1998]


def _tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, n) for n in names]


def line_revenue() -> F.Column:
    """quantity × unit_price in decimal; NULL when the price is NULL."""
    return F.col("quantity").cast(T.DecimalType(5, 0)) * F.col("unit_price")


def order_revenue(order_details: DataFrame) -> DataFrame:
    """One row per order_id with the summed revenue of its lines."""
    return order_details.groupBy("order_id").agg(F.sum(line_revenue()).alias("revenue"))


def _orders_with_revenue(trade_orders: DataFrame, order_details: DataFrame, *cols: str) -> DataFrame:
    orders = trade_orders.select("order_id", *cols)
    return order_revenue(order_details).join(orders, on="order_id", how="inner")


# ---------------------------------------------------------------- counts


def orders_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of orders per employee id."""
    (orders,) = _tables(spark, data_dir, "trade_orders")
    return orders.groupBy("employee_id").agg(F.count(F.lit(1)).alias("order_count"))


ORDERS_PER_EMPLOYEE_SQL = """
SELECT employee_id, count(*) AS order_count FROM trade_orders GROUP BY employee_id
"""


def product_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of the product table."""
    (products,) = _tables(spark, data_dir, "products")
    return products.agg(F.count(F.lit(1)).alias("product_count"))


PRODUCT_COUNT_SQL = "SELECT count(*) AS product_count FROM products"


def discontinued_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of discontinued products; NULL counts as not discontinued."""
    (products,) = _tables(spark, data_dir, "products")
    return products.agg(F.count_if(F.col("discontinued")).alias("discontinued_count"))


DISCONTINUED_COUNT_SQL = """
SELECT count(*) FILTER (WHERE discontinued) AS discontinued_count FROM products
"""


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines per product with its name, most popular first.

    Lines are counted per product_id first (partial aggregation absorbs the
    hot product), then the small product table is joined.
    """
    products, details = _tables(spark, data_dir, "products", "order_details")
    counts = details.groupBy("product_id").agg(F.count(F.lit(1)).alias("line_count"))
    names = small_side(products.select("product_id", "product_name"))
    return (
        counts.join(names, on="product_id", how="inner")
        .select("product_id", "product_name", "line_count")
        .orderBy(F.col("line_count").desc(), F.col("product_id"))
    )


PRODUCT_POPULARITY_SQL = """
SELECT p.product_id, p.product_name, count(*) AS line_count
FROM order_details d JOIN products p ON d.product_id = p.product_id
GROUP BY p.product_id, p.product_name
ORDER BY line_count DESC
"""


# ---------------------------------------------------------------- revenue


# Order lines are added up by order and then by customer, before they meet the names.
BEST_CUSTOMERS_VIEW = """
SELECT c.company_name, CAST(sum(s.revenue) AS DECIMAL(38,2)) AS revenue
FROM (
    SELECT o.customer_id, sum(t.revenue) AS revenue
    FROM (SELECT order_id, sum(quantity * unit_price) AS revenue FROM {order_details} GROUP BY order_id) t
    JOIN {trade_orders} o ON t.order_id = o.order_id
    GROUP BY o.customer_id) s
JOIN {customer_accounts} c ON s.customer_id = c.customer_id
GROUP BY c.company_name
ORDER BY revenue DESC NULLS LAST, c.company_name
"""


def best_customers(spark: SparkSession, data_dir: str, view_name: str = "best_customer_view") -> DataFrame:
    """Revenue per company name, largest first, also published as a view.

    The view is stored as SQL text over the tables' folders, so every read
    lists their files anew and sees rows that were added since.
    """
    files = {name: f"parquet.`{table_path(data_dir, name)}`" for name in ("customer_accounts", "trade_orders", "order_details")}
    spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {view_name} AS {BEST_CUSTOMERS_VIEW.format(**files)}")
    return spark.table(view_name)


BEST_CUSTOMERS_SQL = """
SELECT c.company_name, CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS revenue
FROM customer_accounts c
JOIN trade_orders o ON c.customer_id = o.customer_id
JOIN order_details d ON o.order_id = d.order_id
GROUP BY c.company_name
ORDER BY revenue DESC
"""


def _customer_year_revenue(customers: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """Revenue per (country as stored, order year); NULL dates give a NULL year."""
    dated = orders.withColumn("order_year", F.year("date_of_order"))
    per_customer_year = (
        _orders_with_revenue(dated, details, "customer_id", "order_year")
        .groupBy("customer_id", "order_year")
        .agg(F.sum("revenue").alias("revenue"))
    )
    return (
        per_customer_year.join(customers.select("customer_id", "country"), on="customer_id", how="inner")
        .groupBy("country", "order_year")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
    )


def revenue_by_country_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer country and order year, largest first."""
    customers, orders, details = _tables(spark, data_dir, "customer_accounts", "trade_orders", "order_details")
    return (
        _customer_year_revenue(customers, orders, details)
        .select("country", "order_year", F.col("revenue").alias("revenue_per_country_year"))
        .orderBy(F.col("revenue_per_country_year").desc_nulls_last(), "country", "order_year")
    )


REVENUE_BY_COUNTRY_YEAR_SQL = """
SELECT c.country, CAST(year(o.date_of_order) AS INTEGER) AS order_year,
       CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS revenue_per_country_year
FROM customer_accounts c
JOIN trade_orders o ON c.customer_id = o.customer_id
JOIN order_details d ON o.order_id = d.order_id
GROUP BY c.country, year(o.date_of_order)
ORDER BY revenue_per_country_year DESC
"""


def country_revenue_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total revenue per customer country with its coordinates, for a map.

    Aggregate first, then join the coordinates: the join sees one row per
    country.
    """
    customers, orders, details, points = _tables(
        spark, data_dir, "customer_accounts", "trade_orders", "order_details", "country_points"
    )
    per_country = (
        _customer_year_revenue(customers, orders, details)
        .groupBy("country")
        .agg(F.sum("revenue").cast(MONEY).alias("total_per_country"))
    )
    coords = small_side(points.select("country", "latitude", "longitude"))
    return (
        per_country.join(coords, on="country", how="inner")
        .select("country", "total_per_country", "latitude", "longitude")
        .orderBy(F.col("total_per_country").desc_nulls_last(), "country")
    )


COUNTRY_REVENUE_GEO_SQL = """
WITH totals AS (
  SELECT c.country, CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS total_per_country
  FROM customer_accounts c
  JOIN trade_orders o ON c.customer_id = o.customer_id
  JOIN order_details d ON o.order_id = d.order_id
  GROUP BY c.country)
SELECT t.country, t.total_per_country, p.latitude, p.longitude
FROM totals t JOIN country_points p ON t.country = p.country
ORDER BY total_per_country DESC
"""


def category_trade_flows(
    spark: SparkSession, data_dir: str, category: str = "Dairy Products", min_qty: int = 100
) -> DataFrame:
    """Quantity of one category from each supplier country to each customer country.

    The category filter and the supplier country are resolved on the small
    product side, which is broadcast to the order lines; lines are then
    summed per order and producer before meeting the orders.
    """
    suppliers, products, details, orders, customers = _tables(
        spark, data_dir, "product_suppliers", "products", "order_details", "trade_orders", "customer_accounts"
    )
    made_by = small_side(
        products.where(F.col("category_name") == F.lit(category))
        .select("product_id", "supplier_id")
        .join(small_side(suppliers.select("supplier_id", F.col("country").alias("producers"))), "supplier_id")
        .select("product_id", "producers")
    )
    per_order = (
        details.select("order_id", "product_id", "quantity")
        .join(made_by, on="product_id", how="inner")
        .groupBy("order_id", "producers")
        .agg(F.sum("quantity").alias("qty"))
    )
    per_customer = (
        per_order.join(orders.select("order_id", "customer_id"), on="order_id", how="inner")
        .groupBy("customer_id", "producers")
        .agg(F.sum("qty").alias("qty"))
    )
    return (
        per_customer.join(customers.select("customer_id", F.col("country").alias("consumers")), "customer_id")
        .groupBy("producers", "consumers")
        .agg(F.sum("qty").cast("long").alias("produced_amount"))
        .where(F.col("produced_amount") > F.lit(min_qty))
        .orderBy(F.col("producers").desc_nulls_last(), "consumers")
    )


CATEGORY_TRADE_FLOWS_SQL = """
SELECT s.country AS producers, c.country AS consumers, CAST(sum(d.quantity) AS BIGINT) AS produced_amount
FROM product_suppliers s
JOIN products p ON s.supplier_id = p.supplier_id
JOIN order_details d ON p.product_id = d.product_id
JOIN trade_orders o ON d.order_id = o.order_id
JOIN customer_accounts c ON o.customer_id = c.customer_id
WHERE p.category_name = 'Dairy Products'
GROUP BY s.country, c.country
HAVING sum(d.quantity) > 100
ORDER BY producers DESC
"""


def product_quantity_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantity sold per customer country and product name, largest first."""
    details, products, orders, customers = _tables(
        spark, data_dir, "order_details", "products", "trade_orders", "customer_accounts"
    )
    names = small_side(products.select("product_id", "product_name"))
    lines = details.select("order_id", "product_id", "quantity").join(names, "product_id")
    per_customer = (
        lines.join(orders.select("order_id", "customer_id"), "order_id")
        .groupBy("customer_id", "product_name")
        .agg(F.sum("quantity").alias("qty"))
    )
    return (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "product_name")
        .agg(F.sum("qty").cast("long").alias("total_quantity"))
        .orderBy(F.col("total_quantity").desc(), "country", "product_name")
    )


PRODUCT_QUANTITY_BY_COUNTRY_SQL = """
SELECT c.country, p.product_name, CAST(sum(d.quantity) AS BIGINT) AS total_quantity
FROM order_details d
JOIN products p ON d.product_id = p.product_id
JOIN trade_orders o ON d.order_id = o.order_id
JOIN customer_accounts c ON o.customer_id = c.customer_id
GROUP BY c.country, p.product_name
ORDER BY total_quantity DESC
"""


def _employee_revenue(orders: DataFrame, details: DataFrame, employees: DataFrame, emp_cols, order_cols):
    """Revenue per employee (and order columns) joined to the broadcast employee table."""
    per_emp = (
        _orders_with_revenue(orders, details, "employee_id", *order_cols)
        .groupBy("employee_id", *order_cols)
        .agg(F.sum("revenue").alias("revenue"))
    )
    return per_emp.join(small_side(employees.select("employee_id", *emp_cols)), "employee_id")


def employee_revenue_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per employee first name and order year, largest first."""
    details, orders, employees = _tables(spark, data_dir, "order_details", "trade_orders", "employees")
    dated = orders.withColumn("year", F.year("date_of_order"))
    return (
        _employee_revenue(dated, details, employees, ["first_name"], ["year"])
        .groupBy("first_name", "year")
        .agg(F.sum("revenue").cast(MONEY).alias("revenue"))
        .orderBy(F.col("revenue").desc_nulls_last(), "first_name", "year")
    )


EMPLOYEE_REVENUE_BY_YEAR_SQL = """
SELECT e.first_name, CAST(year(o.date_of_order) AS INTEGER) AS year,
       CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS revenue
FROM order_details d
JOIN trade_orders o ON d.order_id = o.order_id
JOIN employees e ON o.employee_id = e.employee_id
GROUP BY e.first_name, year(o.date_of_order)
ORDER BY revenue DESC
"""


def revenue_by_tenure(spark: SparkSession, data_dir: str, as_of: int = 1998) -> DataFrame:
    """Revenue per first name and years in the company as of ``as_of``, rounded half away from zero."""
    employees, orders, details = _tables(spark, data_dir, "employees", "trade_orders", "order_details")
    staff = employees.select(
        "employee_id", "first_name", (F.lit(as_of) - F.year("date_of_hire")).cast("int").alias("company_years")
    )
    return (
        _employee_revenue(orders, details, staff, ["first_name", "company_years"], [])
        .groupBy("first_name", "company_years")
        .agg(F.round(F.sum("revenue"), 0).cast(T.DecimalType(38, 0)).alias("revenue"))
        .orderBy(F.col("company_years").desc_nulls_last(), "first_name")
    )


REVENUE_BY_TENURE_SQL = """
SELECT e.first_name, CAST(1998 - year(e.date_of_hire) AS INTEGER) AS company_years,
       CAST(round(sum(d.quantity * d.unit_price), 0) AS DECIMAL(38,0)) AS revenue
FROM employees e
JOIN trade_orders o ON e.employee_id = o.employee_id
JOIN order_details d ON o.order_id = d.order_id
GROUP BY e.first_name, 1998 - year(e.date_of_hire)
ORDER BY company_years DESC
"""


def territories_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Named territories per first name, counted through the nested bridge list."""
    (employees,) = _tables(spark, data_dir, "employees")
    return (
        employees.select("first_name", F.explode("territories").alias("t"))
        .groupBy("first_name")
        .agg(F.count("t.territory_description").alias("number_of_territories"))
    )


TERRITORIES_PER_EMPLOYEE_SQL = """
SELECT first_name, count(t.territory_description) AS number_of_territories
FROM (SELECT first_name, unnest(territories) AS t FROM employees)
GROUP BY first_name
"""


def countries_per_employee(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order rows and distinct customer countries per first name, fewest orders first.

    Orders are first counted per (employee, customer): a buyer holding many
    orders becomes one row per employee before the customer join.
    """
    employees, orders, customers = _tables(spark, data_dir, "employees", "trade_orders", "customer_accounts")
    pairs = orders.groupBy("employee_id", "customer_id").agg(F.count(F.lit(1)).alias("n"))
    per_country = (
        pairs.join(customers.select("customer_id", "country"), "customer_id")
        .join(small_side(employees.select("employee_id", "first_name")), "employee_id")
        .groupBy("first_name", "country")
        .agg(F.sum("n").alias("n"))
    )
    return (
        per_country.groupBy("first_name")
        .agg(
            F.coalesce(F.sum(F.when(F.col("country").isNotNull(), F.col("n"))), F.lit(0)).cast("long").alias("order_rows"),
            F.count("country").alias("distinct_countries"),
        )
        .orderBy("order_rows", "first_name")
    )


COUNTRIES_PER_EMPLOYEE_SQL = """
SELECT e.first_name, count(c.country) AS order_rows, count(DISTINCT c.country) AS distinct_countries
FROM employees e
JOIN trade_orders o ON e.employee_id = o.employee_id
JOIN customer_accounts c ON o.customer_id = c.customer_id
GROUP BY e.first_name
ORDER BY order_rows
"""


def dedupe_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order lines without whole-row repeats; NULLs compare equal."""
    (details,) = _tables(spark, data_dir, "order_details")
    return details.dropDuplicates()


DEDUPE_ORDER_LINES_SQL = "SELECT DISTINCT * FROM order_details"


# ---------------------------------------------------------------- baskets and cohorts


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products that share an order, with how often they do and their lift.

    Lift compares the shared orders with what independent purchases would
    give.  Repeated lines of an order count once; lines without an order or a
    product are left out.  Pairs are counted before the shuffle, so a popular
    pair reaches its task as one row per input partition.
    """
    (details,) = _tables(spark, data_dir, "order_details")
    lines = details.select("order_id", "product_id").dropna().distinct()
    baskets = lines.agg(F.count_distinct("order_id").alias("baskets"))
    a, b = (lines.select("order_id", F.col("product_id").alias(f"product_{k}")) for k in "ab")
    together = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    sizes = lines.groupBy("product_id").agg(F.count("*").alias("n"))
    of_a, of_b = (sizes.select(F.col("product_id").alias(f"product_{k}"), F.col("n").alias(f"n_{k}")) for k in "ab")
    n, n_a, n_b = F.col("orders_together"), F.col("n_a"), F.col("n_b")
    return together.join(of_a, "product_a").join(of_b, "product_b").crossJoin(baskets).select(
        "product_a", "product_b", "orders_together",
        (n / n_a).alias("share_of_a"), (n / n_b).alias("share_of_b"),
        (n.cast("double") * F.col("baskets") / (n_a.cast("double") * n_b)).alias("lift"),
    )


PRODUCT_PAIRS_SQL = """
WITH lines AS (SELECT DISTINCT order_id, product_id FROM order_details WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
sizes AS (SELECT product_id, count(*) AS n FROM lines GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS orders_together,
  count(*) / any_value(x.n) AS share_of_a, count(*) / any_value(y.n) AS share_of_b,
  count(*)::DOUBLE * (SELECT count(DISTINCT order_id) FROM lines) / (any_value(x.n)::DOUBLE * any_value(y.n)) AS lift
FROM lines a JOIN lines b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN sizes x ON x.product_id = a.product_id JOIN sizes y ON y.product_id = b.product_id
GROUP BY a.product_id, b.product_id
"""


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the customers who first ordered in a month that order again in each later month.

    Orders are first reduced to one row per customer and month, so that a
    customer with very many orders is no larger than its number of months.
    Orders without a date or a customer are left out.
    """
    (orders,) = _tables(spark, data_dir, "trade_orders")
    month = F.trunc(F.col("date_of_order").cast("date"), "month")
    active = orders.select("customer_id", month.alias("month")).dropna().distinct()
    cohort = F.min("month").over(Window.partitionBy("customer_id"))
    since = 12 * (F.year("month") - F.year("cohort_month")) + F.month("month") - F.month("cohort_month")
    counts = (
        active.withColumn("cohort_month", cohort)
        .groupBy("cohort_month", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active"))
    )
    customers = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(Window.partitionBy("cohort_month"))
    return counts.select("cohort_month", "months_since", customers.alias("customers"), "active").withColumn(
        "retention", F.col("active") / F.col("customers")
    )


CUSTOMER_RETENTION_SQL = """
WITH active AS (SELECT DISTINCT customer_id, date_trunc('month', date_of_order)::DATE AS month
  FROM trade_orders WHERE date_of_order IS NOT NULL AND customer_id IS NOT NULL),
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM active GROUP BY customer_id),
sizes AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY cohort_month)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_since, any_value(customers) AS customers,
  count(*) AS active, count(*) / any_value(customers) AS retention
FROM active JOIN firsts USING (customer_id) JOIN sizes USING (cohort_month)
GROUP BY cohort_month, months_since
"""


# ---------------------------------------------------------------- panel and reshape


def country_year_measures(customers: DataFrame, orders: DataFrame, details: DataFrame) -> DataFrame:
    """order_count, mean_freight and revenue per (country, year), NULL dates excluded.

    One pass: orders carry their summed line revenue (left join, so orders
    without lines still count), are reduced per customer and year, then per
    country and year.
    """
    dated = orders.where(F.col("date_of_order").isNotNull()).select(
        "order_id", "customer_id", "freight", F.year("date_of_order").alias("year")
    )
    with_rev = dated.join(order_revenue(details), "order_id", "left")
    per_customer = with_rev.groupBy("customer_id", "year").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("freight").alias("freight_sum"),
        F.count("freight").alias("freight_n"),
        F.sum("revenue").alias("revenue"),
    )
    return (
        per_customer.join(customers.select("customer_id", "country"), "customer_id")
        .groupBy("country", "year")
        .agg(
            F.sum("orders").cast("long").alias("order_count"),
            F.sum("revenue").cast(MONEY).alias("revenue"),
            F.try_divide(F.sum("freight_sum"), F.sum("freight_n")).alias("mean_freight"),
        )
    )


def panel_align(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three yearly country measures in one panel, one row per present (country, year)."""
    customers, orders, details = _tables(spark, data_dir, "customer_accounts", "trade_orders", "order_details")
    return country_year_measures(customers, orders, details).select(
        "country", "year", "order_count", "revenue", "mean_freight"
    )


PANEL_ALIGN_SQL = """
WITH o AS (
  SELECT o.order_id, c.country, CAST(year(o.date_of_order) AS INTEGER) AS year, o.freight
  FROM trade_orders o JOIN customer_accounts c ON o.customer_id = c.customer_id
  WHERE o.date_of_order IS NOT NULL),
r AS (
  SELECT o.country, o.year, CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS revenue
  FROM o JOIN order_details d ON o.order_id = d.order_id GROUP BY o.country, o.year),
m AS (
  SELECT country, year, count(DISTINCT order_id) AS order_count, avg(freight) AS mean_freight
  FROM o GROUP BY country, year)
SELECT m.country, m.year, m.order_count, r.revenue, m.mean_freight
FROM m LEFT JOIN r ON m.country = r.country AND m.year = r.year
"""


def country_year_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per customer country with one column per order year."""
    customers, orders, details = _tables(spark, data_dir, "customer_accounts", "trade_orders", "order_details")
    long = _customer_year_revenue(customers, orders, details).where(F.col("order_year").isNotNull())
    wide = long_to_wide(long, ["country"], "order_year", "revenue", SALES_YEARS, prefix="y")
    return wide.select("country", *[F.col(f"y{y}").cast(MONEY).alias(f"y{y}") for y in SALES_YEARS])


COUNTRY_YEAR_PIVOT_SQL = """
SELECT c.country,
  CAST(sum(d.quantity * d.unit_price) FILTER (WHERE year(o.date_of_order) = 1995) AS DECIMAL(38,2)) AS y1995,
  CAST(sum(d.quantity * d.unit_price) FILTER (WHERE year(o.date_of_order) = 1996) AS DECIMAL(38,2)) AS y1996,
  CAST(sum(d.quantity * d.unit_price) FILTER (WHERE year(o.date_of_order) = 1997) AS DECIMAL(38,2)) AS y1997,
  CAST(sum(d.quantity * d.unit_price) FILTER (WHERE year(o.date_of_order) = 1998) AS DECIMAL(38,2)) AS y1998
FROM customer_accounts c
JOIN trade_orders o ON c.customer_id = o.customer_id
JOIN order_details d ON o.order_id = d.order_id
WHERE o.date_of_order IS NOT NULL
GROUP BY c.country
"""


def yearly_wide(long: DataFrame, value: str, years=SALES_YEARS) -> DataFrame:
    """Wide table with a text-labelled column per year ('1995', ...)."""
    return long_to_wide(long, ["country"], "year", value, years, prefix="")


def revenue_wide_to_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stack a wide table of yearly revenue per country back into long rows."""
    customers, orders, details = _tables(spark, data_dir, "customer_accounts", "trade_orders", "order_details")
    long = _customer_year_revenue(customers, orders, details).withColumnRenamed("order_year", "year")
    wide = yearly_wide(long.where(F.col("year").isin(SALES_YEARS)), "revenue")
    return wide_to_long(wide, ["country"], [str(y) for y in SALES_YEARS], "year", "revenue").select(
        "country", F.col("year").cast("int").alias("year"), F.col("revenue").cast(MONEY).alias("revenue")
    )


REVENUE_WIDE_TO_LONG_SQL = """
SELECT c.country, CAST(year(o.date_of_order) AS INTEGER) AS year,
       CAST(sum(d.quantity * d.unit_price) AS DECIMAL(38,2)) AS revenue
FROM customer_accounts c
JOIN trade_orders o ON c.customer_id = o.customer_id
JOIN order_details d ON o.order_id = d.order_id
WHERE year(o.date_of_order) BETWEEN 1995 AND 1998
GROUP BY c.country, year(o.date_of_order)
HAVING sum(d.quantity * d.unit_price) IS NOT NULL
"""


def indicator_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Yearly snapshot of three measures for every country with coordinates and every year.

    Each measure is built wide (a column per year), stacked long with empty
    cells dropped, and the three are outer-aligned on (country, year).  The
    dimension (countries with coordinates × years) is a small cross product
    of two fixed-size tables, left-joined to the panel.  The snapshots are
    written below ``out_dir``, by default in the shared folder, one folder per
    year, and read from there.
    """
    customers, orders, details, points = _tables(
        spark, data_dir, "customer_accounts", "trade_orders", "order_details", "country_points"
    )
    measures = country_year_measures(customers, orders, details).where(F.col("year").isin(SALES_YEARS))
    labels = [str(y) for y in SALES_YEARS]
    stacked = []
    for m in ("order_count", "revenue", "mean_freight"):
        wide = yearly_wide(measures.select("country", "year", m), m)
        stacked.append(
            wide_to_long(wide, ["country"], labels, "year", m).withColumn("year", F.col("year").cast("int"))
        )
    panel = align_panel(stacked, ["country", "year"])
    years = spark.range(SALES_YEARS[0], SALES_YEARS[-1] + 1).select(F.col("id").cast("int").alias("year"))
    dim = small_side(points.select("country", "country_code")).crossJoin(F.broadcast(years))
    result = dim.join(panel, ["country", "year"], "left").select(
        "country",
        "country_code",
        "year",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("revenue").cast(MONEY).alias("revenue"),
        F.col("mean_freight").cast("double").alias("mean_freight"),
    )
    return partitioned(result, "year", out_dir or scratch_path(spark, "indicators"))


INDICATOR_SNAPSHOTS_SQL = (
    """
WITH panel AS ("""
    + PANEL_ALIGN_SQL
    + """),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1995, 1999))
SELECT p.country, p.country_code, y.year, panel.order_count, panel.revenue, panel.mean_freight
FROM country_points p CROSS JOIN years y
LEFT JOIN panel ON panel.country = p.country AND panel.year = y.year
"""
)


def measure_country_pivot(
    spark: SparkSession, data_dir: str, countries=("Germany", "France", "USA")
) -> DataFrame:
    """One row per year with order_count and revenue columns per chosen country."""
    customers, orders, details = _tables(spark, data_dir, "customer_accounts", "trade_orders", "order_details")
    chosen = customers.where(F.col("country").isin(list(countries)))
    measures = country_year_measures(chosen, orders, details)
    wide = (
        measures.groupBy("year")
        .pivot("country", list(countries))
        .agg(F.first("order_count").alias("order_count"), F.first("revenue").alias("revenue"))
    )
    years = spark.range(SALES_YEARS[0], SALES_YEARS[-1] + 1).select(F.col("id").cast("int").alias("year"))
    cols = []
    for c in countries:
        cols.append(F.col(f"{c}_order_count").cast("long").alias(f"{c}_order_count"))
        cols.append(F.col(f"{c}_revenue").cast(MONEY).alias(f"{c}_revenue"))
    return years.join(wide, "year", "left").select("year", *cols)


MEASURE_COUNTRY_PIVOT_SQL = """
WITH panel AS (""" + PANEL_ALIGN_SQL + """),
years AS (SELECT CAST(range AS INTEGER) AS year FROM range(1995, 1999))
SELECT y.year,
  max(order_count) FILTER (WHERE country = 'Germany') AS Germany_order_count,
  max(revenue) FILTER (WHERE country = 'Germany') AS Germany_revenue,
  max(order_count) FILTER (WHERE country = 'France') AS France_order_count,
  max(revenue) FILTER (WHERE country = 'France') AS France_revenue,
  max(order_count) FILTER (WHERE country = 'USA') AS USA_order_count,
  max(revenue) FILTER (WHERE country = 'USA') AS USA_revenue
FROM years y LEFT JOIN panel ON panel.year = y.year
GROUP BY y.year
"""


# ---------------------------------------------------------------- audits and loading

# Declared keys of the keyed sales tables.
PRIMARY_KEYS = {
    "trade_orders": "order_id",
    "products": "product_id",
    "customer_accounts": "customer_id",
    "product_suppliers": "supplier_id",
    "employees": "employee_id",
}

# Foreign keys of the sales schema: (child table, child column, parent table, parent key).
FOREIGN_KEYS = [
    ("order_details", "order_id", "trade_orders", "order_id"),
    ("order_details", "product_id", "products", "product_id"),
    ("trade_orders", "customer_id", "customer_accounts", "customer_id"),
    ("trade_orders", "employee_id", "employees", "employee_id"),
    ("products", "supplier_id", "product_suppliers", "supplier_id"),
    ("employees", "reports_to", "employees", "employee_id"),
]


def primary_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """NULL and repeated primary key values of the five keyed tables."""
    parts = [
        audit_primary_key(read_table(spark, data_dir, t), t, k) for t, k in PRIMARY_KEYS.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


PRIMARY_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, CAST({k} AS VARCHAR) AS key_value, count(*) AS occurrences,
       CASE WHEN {k} IS NULL THEN 'null' ELSE 'duplicate' END AS problem
FROM {t} GROUP BY {k} HAVING {k} IS NULL OR count(*) >= 2"""
    for t, k in PRIMARY_KEYS.items()
)


def foreign_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child values without a parent row, per foreign key of the sales schema."""
    parts = []
    for child, col, parent, key in FOREIGN_KEYS:
        parts.append(
            audit_foreign_key(
                read_table(spark, data_dir, child), col, read_table(spark, data_dir, parent), key,
                f"{child}.{col}->{parent}",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


FOREIGN_KEY_AUDIT_SQL = " UNION ALL ".join(
    f"""SELECT '{c}.{col}->{p}' AS relation, CAST(ch.{col} AS VARCHAR) AS child_value, count(*) AS child_rows
FROM {c} ch WHERE ch.{col} IS NOT NULL AND ch.{col} NOT IN (SELECT {k} FROM {p} WHERE {k} IS NOT NULL)
GROUP BY ch.{col}"""
    for c, col, p, k in FOREIGN_KEYS
)


# ---------------------------------------------------------------- typed load with quarantine

# Declared column types of the six raw sales tables, in column order.
SALES_SCHEMAS = {
    "trade_orders": "order_id long, customer_id string, employee_id int, date_of_order timestamp_ntz, "
    "date_of_requirement timestamp_ntz, date_of_shipment string, shipped_via int, freight double, "
    "shipment_name string, shipment_address string, shipment_city string, shipment_region string, "
    "shipment_postal_code string, shipment_country string",
    "order_details": "order_id long, product_id int, unit_price decimal(18,2), quantity short, discount double",
    "products": "product_id int, product_name string, supplier_id int, category_id int, category_name string, "
    "quantity_per_unit string, price_per_unit decimal(18,2), units_in_stock int, units_on_order int, "
    "reorder_level int, discontinued boolean",
    "customer_accounts": "customer_id string, company_name string, contact_name string, contact_title string, "
    "address string, city string, region string, postal_code string, country string, phone string, fax string",
    "product_suppliers": "supplier_id int, company_name string, contact_name string, contact_title string, "
    "address string, city string, region string, postal_code string, country string, phone string, fax string, "
    "homepage string",
    "employees": "employee_id int, last_name string, first_name string, title string, title_of_courtesy string, "
    "date_of_birth timestamp_ntz, date_of_hire timestamp_ntz, address string, city string, region string, "
    "postal_code string, country string, phone string, extension int, notes string, reports_to int, "
    "territories array<struct<territory_id:int,territory_description:string,region_id:int>>",
}

# Columns that must be present for an order line to load.
REQUIRED = {"order_details": ["unit_price", "quantity"]}


def flag_rows(df: DataFrame, key: str | None, required: list[str]) -> DataFrame:
    """Adds ``_reason``: 'null_key', 'duplicate_key' (every copy), 'null_required' or NULL."""
    reason = F.lit(None).cast("string")
    out = df
    if key:
        dups = (
            df.where(F.col(key).isNotNull())
            .groupBy(key)
            .agg(F.count(F.lit(1)).alias("_n"))
            .where(F.col("_n") > 1)
            .select(key, F.lit(True).alias("_dup"))
        )
        out = out.join(dups, key, "left")
        reason = F.when(F.col(key).isNull(), "null_key").when(F.col("_dup"), "duplicate_key")
    for c in required:
        reason = F.coalesce(reason, F.when(F.col(c).isNull(), F.lit("null_required")))
    return out.withColumn("_reason", reason)


def sales_tables_load(
    spark: SparkSession, data_dir: str, database: str = "orchard_sales", location: str | None = None
) -> DataFrame:
    """Load the six sales tables with declared types into managed tables, quarantining bad rows.

    A row is quarantined when its key is NULL or repeated (every copy) or a
    required value is NULL; the quarantine keeps table name, reason and the
    row as JSON.  Reruns overwrite tables and quarantine.  Returns rows read,
    loaded and quarantined per table, counted from the written tables.
    """
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{loc}")
    quarantined = []
    for name, ddl in SALES_SCHEMAS.items():
        fields = [f.strip().split(" ", 1) for f in _split_ddl(ddl)]
        raw = read_table(spark, data_dir, name)
        typed = raw.select(*[F.col(c).cast(t).alias(c) for c, t in fields])
        key = PRIMARY_KEYS.get(name)
        flagged = flag_rows(typed, key, REQUIRED.get(name, []))
        cols = [c for c, _ in fields]
        flagged.where(F.col("_reason").isNull()).select(*cols).write.mode("overwrite").saveAsTable(f"{database}.{name}")
        quarantined.append(
            flagged.where(F.col("_reason").isNotNull()).select(
                F.lit(name).alias("table_name"), F.col("_reason").alias("reason"),
                F.to_json(F.struct(*cols)).alias("row"),
            )
        )
    q = quarantined[0]
    for part in quarantined[1:]:
        q = q.unionByName(part)
    q.write.mode("overwrite").saveAsTable(f"{database}.quarantine")
    return load_summary(spark, data_dir, database)


def _split_ddl(ddl: str) -> list[str]:
    """Top-level comma split of a column list (commas inside <...> or (...) are kept)."""
    out, depth, cur = [], 0, ""
    for ch in ddl:
        if ch in "<(":
            depth += 1
        elif ch in ">)":
            depth -= 1
        if ch == "," and depth == 0:
            out.append(cur)
            cur = ""
        else:
            cur += ch
    out.append(cur)
    return out


def load_summary(spark: SparkSession, data_dir: str, database: str) -> DataFrame:
    """rows_read, rows_loaded, rows_quarantined per table from the source and the written tables."""
    q = spark.table(f"{database}.quarantine").groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_quarantined"))
    parts = []
    for name in SALES_SCHEMAS:
        read = read_table(spark, data_dir, name).agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        parts.append(read.crossJoin(loaded).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.join(q, "table_name", "left").select(
        "table_name", "rows_read", "rows_loaded", F.coalesce("rows_quarantined", F.lit(0)).cast("long").alias("rows_quarantined")
    )


SALES_TABLES_LOAD_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, count(*) AS rows_read,
  count(*) FILTER (WHERE NOT bad) AS rows_loaded, count(*) FILTER (WHERE bad) AS rows_quarantined
FROM (SELECT {cond} AS bad FROM {t} x)"""
    for t, cond in [
        (t, f"(x.{k} IS NULL OR (SELECT count(*) FROM {t} y WHERE y.{k} = x.{k}) > 1)") for t, k in PRIMARY_KEYS.items()
    ]
    + [("order_details", "(x.unit_price IS NULL OR x.quantity IS NULL)")]
)


# ---------------------------------------------------------------- exchange as CSV

EXCHANGED = ["trade_orders", "order_details", "products", "customer_accounts", "product_suppliers"]


def load_csv_table(spark: SparkSession, path: str, schema: T.StructType, table: str) -> None:
    """Replace a managed table by the rows of CSV files; if a line does not fit, the table stays as it was."""
    stored(typed_load(spark, path, schema), "csv-load").write.mode("overwrite").saveAsTable(table)


def sales_csv_exchange(
    spark: SparkSession, data_dir: str, database: str = "orchard_exchange", out_dir: str | None = None
) -> DataFrame:
    """Write five sales tables as CSV, load them from there into managed tables, and return the loaded orders."""
    out_dir = out_dir or scratch_path(spark, "csv")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    for name in EXCHANGED:
        source = read_table(spark, data_dir, name)
        csv_sink(source, f"{out_dir}/{name}")
        load_csv_table(spark, f"{out_dir}/{name}", source.schema, f"{database}.{name}")
    return spark.table(f"{database}.trade_orders")


SALES_CSV_EXCHANGE_SQL = "SELECT * FROM trade_orders"


# ---------------------------------------------------------------- column rules

# What reports rely on: columns that they group, join or mail by must be filled,
# customer ids have six letters, and shipping dates are written yyyy-MM-dd.
COLUMN_RULES = {
    "customer_accounts": {
        "not_null": ["customer_id", "company_name", "contact_title", "postal_code", "country"],
        "max_length": {"customer_id": 6},
    },
    "trade_orders": {
        "not_null": ["order_id", "customer_id", "date_of_order", "date_of_shipment", "freight", "shipment_postal_code"],
        "max_length": {"customer_id": 6, "date_of_shipment": 10},
    },
}


def sales_column_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of required-value and length rules per table, rule and column (one pass per table)."""
    parts = []
    for table, rules in COLUMN_RULES.items():
        audit = audit_columns(read_table(spark, data_dir, table), rules["not_null"], rules["max_length"])
        parts.append(audit.select(F.lit(table).alias("table_name"), "rule", "column", "violations"))
    return parts[0].unionByName(parts[1])


SALES_COLUMN_AUDIT_SQL = " UNION ALL ".join(
    [
        f"SELECT '{t}' AS table_name, 'not_null' AS rule, '{c}' AS column, count(*) FILTER (WHERE {c} IS NULL) AS violations FROM {t}"
        for t, r in COLUMN_RULES.items()
        for c in r["not_null"]
    ]
    + [
        f"SELECT '{t}', 'max_length_{n}', '{c}', count(*) FILTER (WHERE length({c}) > {n}) FROM {t}"
        for t, r in COLUMN_RULES.items()
        for c, n in r["max_length"].items()
    ]
)


# ---------------------------------------------------------------- order values month by month

#: Size of a month's summary; quantiles from it are off by less than 0.4 % of the ranks.
SUMMARY_SIZE = 1000


def order_values(orders: DataFrame, details: DataFrame) -> DataFrame:
    """(month, value) per order: its lines' quantity × unit price; orders without a priced line or a date have no row."""
    priced = details.where("unit_price IS NOT NULL").groupBy("order_id").agg(F.sum(F.col("quantity") * F.col("unit_price")).cast("double").alias("value"))
    dated = orders.where("date_of_order IS NOT NULL").select("order_id", F.trunc("date_of_order", "month").alias("month"))
    return dated.join(priced, "order_id").select("month", "value")


def summarise_months(values: DataFrame, path: str) -> None:
    """Write a small summary per month of (month, value) below `path`; a month that is there already is replaced."""
    months = values.groupBy("month").agg(F.count("*").alias("orders"), F.kll_sketch_agg_double("value", F.lit(SUMMARY_SIZE)).alias("sketch"))
    months.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(path)


def quantiles_so_far(spark: SparkSession, path: str, quantiles: Sequence[float]) -> DataFrame:
    """(month, q, orders, order_value) over all orders up to each month's end, from the stored summaries alone."""
    months = spark.read.schema("orders long, sketch binary, month date").parquet(path)
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # one small row per month
    known = months.select("month", F.sum("orders").over(so_far).alias("orders"), F.kll_merge_agg_double("sketch").over(so_far).alias("sketch"))
    ranks = F.array(*[F.lit(float(q)) for q in quantiles])
    pairs = F.arrays_zip(ranks.alias("q"), F.kll_sketch_get_quantile_double("sketch", ranks).alias("order_value"))
    return known.select("month", "orders", F.explode(pairs).alias("p")).select("month", "p.q", "orders", "p.order_value")


def order_value_quantiles(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Edges of five bins of order values at every month's end; the monthly summaries are kept below `path`."""
    path = path or scratch_path(spark, "order-values")
    summarise_months(order_values(read_table(spark, data_dir, "trade_orders"), read_table(spark, data_dir, "order_details")), path)
    return quantiles_so_far(spark, path, [0.2, 0.4, 0.6, 0.8])
