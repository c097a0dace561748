"""Joins, de-duplication and key audits.

Broadcasting is always behind an explicit size check: a side is broadcast
only when it provably has at most ``max_rows`` rows, otherwise the join is
left to the shuffle strategies chosen by Catalyst and AQE.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rows above which a side is never broadcast, whatever the statistics say.
BROADCAST_MAX_ROWS = 200_000


def has_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has no more than ``max_rows`` rows.

    Runs a bounded job: the scan stops after ``max_rows + 1`` rows.
    """
    return df.limit(max_rows + 1).count() <= max_rows


def small_side(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Broadcast hint for a side that passed the size check, else ``df`` as is."""
    return F.broadcast(df) if has_at_most(df, max_rows) else df


def audit_primary_key(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """NULL and repeated key values: table_name, key_value, occurrences, problem.

    Counting is a partial (map-side) aggregation, so a hot key value costs
    one combined row per task before the shuffle.
    """
    counted = df.groupBy(F.col(key).alias("_k")).agg(F.count(F.lit(1)).alias("occurrences"))
    bad = counted.where(F.col("_k").isNull() | (F.col("occurrences") >= 2))
    return bad.select(
        F.lit(table_name).alias("table_name"),
        F.col("_k").cast("string").alias("key_value"),
        F.col("occurrences"),
        F.when(F.col("_k").isNull(), F.lit("null")).otherwise(F.lit("duplicate")).alias("problem"),
    )


def audit_foreign_key(
    child: DataFrame,
    child_col: str,
    parent: DataFrame,
    parent_key: str,
    relation: str,
) -> DataFrame:
    """Non-NULL child values with no parent row: relation, child_value, child_rows.

    The child is first reduced to its distinct values with their row counts,
    so the anti join sees one row per value however skewed the child is.
    """
    values = (
        child.where(F.col(child_col).isNotNull())
        .groupBy(F.col(child_col).alias("_v"))
        .agg(F.count(F.lit(1)).alias("child_rows"))
    )
    keys = parent.select(F.col(parent_key).alias("_v")).where(F.col("_v").isNotNull()).distinct()
    orphans = values.join(keys, on="_v", how="left_anti")
    return orphans.select(
        F.lit(relation).alias("relation"),
        F.col("_v").cast("string").alias("child_value"),
        F.col("child_rows"),
    )


def audit_columns(df: DataFrame, not_null: Sequence[str] = (), max_length: dict | None = None) -> DataFrame:
    """Violations per rule in one aggregation: rule, column, violations."""
    max_length = max_length or {}
    aggs, names = [], []
    for c in not_null:
        aggs.append(F.count_if(F.col(c).isNull()))
        names.append(("not_null", c))
    for c, n in max_length.items():
        aggs.append(F.count_if(F.length(F.col(c)) > F.lit(n)))
        names.append((f"max_length_{n}", c))
    if not aggs:
        raise ValueError("no rule given")
    row = df.agg(*[a.alias(f"v{i}") for i, a in enumerate(aggs)])
    stack = ", ".join(f"'{r}', '{c}', v{i}" for i, (r, c) in enumerate(names))
    return row.selectExpr(f"stack({len(names)}, {stack}) as (rule, column, violations)")


# ------------------------------------------------------------------ projections and filters


def select_numeric(df: DataFrame, exclude: Sequence[str] = ()) -> DataFrame:
    """Numeric columns only, less the excluded ones (e.g. columns that leak the target)."""
    from pyspark.sql.types import NumericType

    keep = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType) and f.name not in exclude]
    return df.select(*keep)


def date_slice(df: DataFrame, ts: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Rows with ``start <= ts`` and ts within the period named by ``end``, both partial dates.

    A partial end ('1950', '1950-06') includes that whole year or month; the
    comparison is on the bare column, so it can reach the Parquet scan.
    """

    def bounds(text: str):
        parts = text.split("-")
        if len(parts) == 1:
            return f"{parts[0]}-01-01", ("year", 1)
        if len(parts) == 2:
            return f"{parts[0]}-{int(parts[1]):02d}-01", ("month", 1)
        return text, ("day", 1)

    cond = F.lit(True)
    if start:
        lo, _ = bounds(start)
        cond = cond & (F.col(ts) >= F.to_timestamp_ntz(F.lit(lo)))
    if end:
        lo, (unit, n) = bounds(end)
        nxt = {"year": f"INTERVAL {n} YEAR", "month": f"INTERVAL {n} MONTH", "day": f"INTERVAL {n} DAY"}[unit]
        cond = cond & (F.col(ts) < F.expr(f"to_timestamp_ntz('{lo}') + {nxt}"))
    return df.where(cond)


# ------------------------------------------------------------------ joins


def attach_columns(left: DataFrame, others: Sequence[DataFrame], id_col: str) -> DataFrame:
    """Column-wise concatenation by id (a full join on the id)."""
    out = left
    for o in others:
        out = out.join(o, id_col, "full")
    return out


def positional_join(left: DataFrame, right: DataFrame, keys: Sequence[str], order_left: str, order_right: str) -> DataFrame:
    """Pair the n-th row of each key's series on one side with the n-th on the other."""
    from pyspark.sql import Window

    lw = Window.partitionBy(*keys).orderBy(order_left)
    rw = Window.partitionBy(*keys).orderBy(order_right)
    lpos = left.withColumn("_pos", F.row_number().over(lw))
    rpos = right.withColumn("_pos", F.row_number().over(rw))
    return lpos.join(rpos, [*keys, "_pos"], "inner").drop("_pos")


# ------------------------------------------------------------------ sorts and limits


def head(df: DataFrame, n: int, order: Sequence[str] | None = None) -> DataFrame:
    """First n rows; a top-k when an order is given (Spark plans a TakeOrdered)."""
    return (df.orderBy(*order) if order else df).limit(n)


def tail(df: DataFrame, n: int, order: Sequence[str]) -> DataFrame:
    """Last n rows in ``order``, returned in that order."""
    last = df.orderBy(*[F.col(c).desc() for c in order]).limit(n)
    return last.orderBy(*order)


def row_slice(df: DataFrame, start: int, stop: int, order: Sequence[str]) -> DataFrame:
    """Rows [start, stop) by position in ``order``."""
    return df.orderBy(*order).offset(start).limit(max(stop - start, 0))
