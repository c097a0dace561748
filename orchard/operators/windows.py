"""Order-dependent operators: running sums and products, changes, last values.

Per-key windows partition on the key.  A running total over one global
order (no key) would put the whole table in one task, so
:func:`global_running_sum` cuts the order into value-range buckets, runs the
window inside each bucket and adds per-bucket offsets from a tiny table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 256


def pct_change(df: DataFrame, col: str, keys: Sequence[str], order: Sequence[str], name: str) -> DataFrame:
    """x / previous x − 1 against the previous row, whatever the gap; NULL first."""
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(name, F.try_divide(F.col(col), F.lag(col).over(w)) - F.lit(1.0))


def last_observation(df: DataFrame, keys: Sequence[str], order: str, cols: Sequence[str]) -> DataFrame:
    """Latest order value and the listed columns of that row, per key (partial aggregation)."""
    return df.groupBy(*keys).agg(
        F.max(order).alias(f"last_{order}"), *[F.max_by(c, order).alias(f"last_{c}") for c in cols]
    )


def global_running_sum(
    df: DataFrame,
    order: str,
    cols: Sequence[str],
    descending: bool = False,
    buckets: int = DEFAULT_BUCKETS,
    inclusive: bool = True,
    by: Sequence[str] = (),
) -> DataFrame:
    """Running totals of ``cols`` over one global order of distinct ``order`` values, or one order per ``by``.

    ``df`` must hold one row per distinct ``order`` value (aggregate first).
    Adds ``cum_<c>`` (including the row itself when ``inclusive``).  Rows whose
    ``by`` is NULL form a group.
    """
    sign = -1.0 if descending else 1.0
    key = F.col(order).cast("double") * F.lit(sign)
    fracs = [i / buckets for i in range(1, buckets)]
    edges = df.agg(F.percentile_approx(key, fracs, 10000).alias("_edges"))
    b = df.crossJoin(F.broadcast(edges)).withColumn("_b", F.size(F.filter("_edges", lambda e: e < key))).drop("_edges")
    b = b.withColumn("_g", F.struct(F.lit(0), *by))
    totals = b.groupBy("_g", "_b").agg(*[F.sum(c).alias(f"_t_{c}") for c in cols])
    prior = Window.partitionBy("_g").orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_g", "_b", *[F.coalesce(F.sum(f"_t_{c}").over(prior), F.lit(0)).alias(f"_o_{c}") for c in cols]
    )
    order_expr: Column = F.col(order).desc() if descending else F.col(order).asc()
    upto = 0 if inclusive else -1
    within = Window.partitionBy("_g", "_b").orderBy(order_expr).rowsBetween(Window.unboundedPreceding, upto)
    out = b.join(offsets, ["_g", "_b"], "inner")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_o_{c}") + F.coalesce(F.sum(c).over(within), F.lit(0))).alias(f"cum_{c}") for c in cols],
    )
