"""Profiling aggregates: summaries, missing values, frequencies, histograms,
box-plot numbers, kernel densities and correlations.

Missing means NULL, or NaN in floating columns.  Every operator is one or
two aggregations; none brings rows to the driver.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.functions.expressions import is_missing
from orchard.operators.quantiles import quantile_columns

FLOAT_TYPES = ("double", "float")


def _float_cols(df: DataFrame) -> set[str]:
    return {c for c, t in df.dtypes if t in FLOAT_TYPES}


def nan_to_null(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Turn NaN into NULL in floating columns, so aggregates skip them."""
    floats = _float_cols(df)
    targets = [c for c in (cols or df.columns) if c in floats]
    return df.withColumns({c: F.when(~F.isnan(c), F.col(c)) for c in targets}) if targets else df


def _not_missing(df: DataFrame, c: str):
    return ~is_missing(c) if c in _float_cols(df) else F.col(c).isNotNull()


def describe(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample std, min, interpolated quartiles and max per column.

    The columns are stacked into (column, value) rows so that one
    aggregation and one quantile pass serve them all.
    """
    clean = nan_to_null(df.select(*cols))
    long = clean.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], list(cols), "column", "value")
    stats = long.groupBy("column").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    qs = quantile_columns(long, "value", [0.25, 0.5, 0.75], ["q25", "q50", "q75"], by=["column"]).drop("n")
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column string")
    return (
        names.join(stats, "column", "left")
        .join(qs, "column", "left")
        .select(
            "column",
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
            "mean", "std", "min", "q25", "q50", "q75", "max",
        )
    )


def null_profile(df: DataFrame) -> DataFrame:
    """Type, present and missing count of every column, in one aggregation."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, c in enumerate(df.columns):
        aggs.append(F.count_if(_not_missing(df, c)).alias(f"p{i}"))
    row = df.agg(*aggs)
    types = dict(df.dtypes)
    stack = ", ".join(f"'{c}', '{types[c]}', p{i}" for i, c in enumerate(df.columns))
    return row.selectExpr(f"stack({len(df.columns)}, {stack}) as (column, data_type, present)", "_rows").select(
        "column", "data_type", "present", (F.col("_rows") - F.col("present")).alias("missing")
    )


def value_counts(df: DataFrame, col: str, dropna: bool = True) -> DataFrame:
    """Frequency and share of each value, most frequent first."""
    base = df.where(F.col(col).isNotNull()) if dropna else df
    counts = base.groupBy(col).agg(F.count(F.lit(1)).alias("n"))
    total = base.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .select(col, "n", (F.col("n") / F.col("_total")).alias("share"))
        .orderBy(F.col("n").desc(), F.col(col))
    )


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact number of distinct non-missing values per column.

    Values are stacked as text into (column, value) rows, de-duplicated and
    counted; -0.0 is folded into 0.0 before the text form is taken.
    """
    floats = _float_cols(df)
    cols = []
    for c in df.columns:
        x = F.col(c)
        if c in floats:
            x = F.when(~F.isnan(x), x + F.lit(0.0))
        cols.append(x.cast("string").alias(c))
    long = df.select(*cols).unpivot([], df.columns, "column", "value").where(F.col("value").isNotNull())
    counted = long.distinct().groupBy("column").agg(F.count(F.lit(1)).alias("distinct_values"))
    names = df.sparkSession.createDataFrame([(c,) for c in df.columns], "column string")
    return names.join(counted, "column", "left").select(
        "column", F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values")
    )


def group_count(df: DataFrame, keys: Sequence[str], dropna: bool = True) -> DataFrame:
    """Rows and the non-missing count of every other column per group."""
    base = df
    if dropna:
        for k in keys:
            base = base.where(F.col(k).isNotNull())
    others = [c for c in df.columns if c not in keys]
    return base.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_not_missing(df, c)).alias(f"n_{c}") for c in others],
    )


def histogram(df: DataFrame, col: str, bins: int, by: Sequence[str] = ()) -> DataFrame:
    """Equal-width bins over [min, max] per group; the last bin is closed.

    A zero range is widened to [v - 0.5, v + 0.5].  Every bin appears, empty
    ones with n = 0.
    """
    by = list(by)
    vals = nan_to_null(df.select(*by, col)).where(F.col(col).isNotNull())
    rng = vals.groupBy(*by).agg(F.min(col).alias("_lo0"), F.max(col).alias("_hi0"))
    rng = rng.select(
        *by,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(bins))
    joined = vals.join(rng, by, "inner") if by else vals.crossJoin(F.broadcast(rng))
    binned = joined.withColumn(
        "bin", F.least(F.lit(bins), (F.floor((F.col(col) - F.col("_lo")) / F.col("_w")) + 1).cast("int"))
    )
    counts = binned.groupBy(*by, "bin").agg(F.count(F.lit(1)).alias("n"))
    grid = df.sparkSession.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    frame = rng.crossJoin(F.broadcast(grid))
    return frame.join(counts, [*by, "bin"], "left").select(
        *by,
        "bin",
        (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("lower"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )


def box_stats(df: DataFrame, col: str, by: Sequence[str] = ()) -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and the outlier count per group."""
    by = list(by)
    vals = nan_to_null(df.select(*by, col)).where(F.col(col).isNotNull())
    qs = quantile_columns(vals, col, [0.25, 0.5, 0.75], ["q1", "median", "q3"], by)
    qs = qs.withColumn("_iqr", F.col("q3") - F.col("q1"))
    joined = vals.join(qs, by, "inner") if by else vals.crossJoin(F.broadcast(qs))
    low_fence = F.col("q1") - 1.5 * F.col("_iqr")
    high_fence = F.col("q3") + 1.5 * F.col("_iqr")
    whiskers = joined.groupBy(*by, "n", "q1", "median", "q3").agg(
        F.min(F.when(F.col(col) >= low_fence, F.col(col))).alias("lower_whisker"),
        F.max(F.when(F.col(col) <= high_fence, F.col(col))).alias("upper_whisker"),
        F.count_if((F.col(col) < low_fence) | (F.col(col) > high_fence)).alias("_out_fence"),
    )
    # Outside [lower_whisker, upper_whisker] is the same as outside the fences,
    # since the whiskers are the extreme values inside the fences.
    return whiskers.select(
        *by, F.col("n").cast("long").alias("n"), "q1", "median", "q3", "lower_whisker", "upper_whisker",
        F.col("_out_fence").cast("long").alias("outliers"),
    )


def density(df: DataFrame, col: str, by: Sequence[str], grid: Sequence[float]) -> DataFrame:
    """Gaussian KDE with Scott's bandwidth s·n^(-1/5) on a fixed grid, per group.

    Values are reduced to (value, multiplicity) before meeting the grid, so
    the work grows with distinct values, not rows.
    """
    by = list(by)
    vals = nan_to_null(df.select(*by, col)).where(F.col(col).isNotNull())
    stats = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("_n"), F.stddev_samp(col).alias("_s"))
    stats = stats.where((F.col("_n") >= 2) & (F.col("_s") > 0)).withColumn(
        "_h", F.col("_s") * F.pow(F.col("_n"), F.lit(-0.2))
    )
    distinct = vals.groupBy(*by, col).agg(F.count(F.lit(1)).alias("_c"))
    pts = df.sparkSession.createDataFrame([(float(x),) for x in grid], "x double")
    joined = distinct.join(stats, by, "inner").crossJoin(F.broadcast(pts))
    kern = F.col("_c") * F.exp(-F.pow(F.col("x") - F.col(col), 2) / (2 * F.pow(F.col("_h"), 2)))
    return joined.groupBy(*by, "x", "_n", "_h").agg(F.sum(kern).alias("_k")).select(
        *by, "x", (F.col("_k") / (F.col("_n") * F.col("_h") * F.lit(math.sqrt(2 * math.pi)))).alias("density")
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson r for every ordered pair (diagonal included) in one aggregation.

    Each pair uses rows where both values are present; r is NULL when either
    standard deviation is 0 or fewer than two rows remain.
    """
    clean = nan_to_null(df.select(*cols))
    aggs, pairs = [], []
    for i, x in enumerate(cols):
        for j, y in enumerate(cols):
            if j < i:
                continue
            both = F.col(x).isNotNull() & F.col(y).isNotNull()
            xv, yv = F.when(both, F.col(x)), F.when(both, F.col(y))
            k = len(pairs)
            aggs += [
                F.covar_samp(xv, yv).alias(f"c{k}"),
                F.stddev_samp(xv).alias(f"sx{k}"),
                F.stddev_samp(yv).alias(f"sy{k}"),
            ]
            pairs.append((x, y))
    row = clean.agg(*aggs)
    rs = []
    for k, (x, y) in enumerate(pairs):
        denom = F.col(f"sx{k}") * F.col(f"sy{k}")
        r = F.when(denom > 0, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.col(f"c{k}") / denom)))
        rs.append(F.struct(F.lit(x).alias("x"), F.lit(y).alias("y"), r.alias("r")))
        if x != y:
            rs.append(F.struct(F.lit(y).alias("x"), F.lit(x).alias("y"), r.alias("r")))
    return row.select(F.explode(F.array(*rs)).alias("p")).select("p.x", "p.y", "p.r")


def mean_band(df: DataFrame, col: str, by: Sequence[str], z: float = 1.96) -> DataFrame:
    """Group mean with a normal interval mean ± z·sd/√n (NULL when n < 2)."""
    stats = df.groupBy(*by).agg(
        F.count(col).alias("n"), F.avg(col).alias("mean"), F.stddev_samp(col).alias("sd")
    )
    half = F.lit(z) * F.col("sd") / F.sqrt(F.col("n"))
    return stats.select(
        *by, "n", "mean", "sd",
        F.when(F.col("n") >= 2, F.col("mean") - half).alias("lower"),
        F.when(F.col("n") >= 2, F.col("mean") + half).alias("upper"),
    )
