"""Feature engineering: splits, imputation, binning, scaling and encodings.

Anything learned from data (medians, edges, categories, means) is fitted
with a distributed aggregation, and only that model-sized result reaches
the driver, where it becomes literals in column expressions applied to
any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orchard.functions.expressions import hash_unit, is_missing
from orchard.operators.profile import nan_to_null
from orchard.operators.quantiles import exact_quantiles, global_quantiles


# ------------------------------------------------------------------ splits


def split_column(ids: Sequence[str], test: float = 0.25, seed: int = 42) -> Column:
    """'test' or 'train' from a seeded hash of the id columns alone."""
    return F.when(hash_unit(seed, *ids) < F.lit(test), F.lit("test")).otherwise(F.lit("train"))


def train_test_split(df: DataFrame, ids: Sequence[str], test: float = 0.25, seed: int = 42):
    """(train, test) frames; the same seed and id always land on the same side."""
    tagged = df.withColumn("_split", split_column(ids, test, seed))
    return (
        tagged.where(F.col("_split") == "train").drop("_split"),
        tagged.where(F.col("_split") == "test").drop("_split"),
    )


def stratified_folds(df: DataFrame, label: str, ids: Sequence[str], k: int = 5, seed: int = 42) -> DataFrame:
    """Fold 1..k per row: rows ranked by a seeded hash within their class, dealt in turn.

    Within each class the fold sizes differ by at most one.  The rank is a
    window per class; classes are few, so the window partitions are cut
    further by value range of the hash (see :func:`dealt_rank`).
    """
    h = hash_unit(seed, *ids)
    ranked = dealt_rank(df.withColumn("_h", h), [label], "_h", ids)
    return ranked.withColumn("fold", (F.col("_rank") % k + 1).cast("int")).drop("_h", "_rank")


def dealt_rank(df: DataFrame, keys: Sequence[str], order: str, ties: Sequence[str], buckets: int = 4096) -> DataFrame:
    """0-based rank of each row by ``order`` within ``keys``; rows equal in it go by ``ties``.

    Rows are cut into ``buckets`` equal ranges of ``order`` (a value in
    [0, 1)); per-(key, bucket) counts give offsets, and a window ranks rows
    inside each (key, bucket) only.
    """
    b = df.withColumn("_b", F.floor(F.col(order) * buckets).cast("int"))
    counts = b.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_bc"))
    prior = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_bc").over(prior), F.lit(0))).drop("_bc")
    within = Window.partitionBy(*keys, "_b").orderBy(order, *ties)
    return (
        b.join(offsets, [*keys, "_b"], "inner")
        .withColumn("_rank", F.col("_off") + F.row_number().over(within) - 1)
        .drop("_b", "_off")
    )


# ------------------------------------------------------------------ imputation


def median_of(df: DataFrame, col: str) -> float | None:
    """Exact median of the non-missing values (mean of the middle two when even)."""
    return global_quantiles(df, col, [0.5])[0]


def mode_of(df: DataFrame, col: str):
    """Most frequent non-NULL value; ties go to the smallest value."""
    row = (
        df.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.col("n").desc(), F.col(col).asc())
        .limit(1)
        .first()
    )
    return None if row is None else row[col]


def fill_missing(col: str, value) -> Column:
    """The column with NULL and NaN replaced by ``value``."""
    if value is None:
        return F.col(col)
    return F.when(is_missing(col) if _is_float_value(value) else F.col(col).isNull(), F.lit(value)).otherwise(
        F.col(col)
    )


def _is_float_value(v) -> bool:
    return isinstance(v, float)


def impute_by_group(df: DataFrame, col: str, keys: Sequence[str], name: str) -> DataFrame:
    """Missing values of ``col`` filled with the exact median of their group."""
    med = exact_quantiles(df, col, [0.5], keys).select(*keys, F.col("quantile").alias("_med"))
    clean = nan_to_null(df, [col])
    out = clean.join(med, list(keys), "left")
    return out.withColumn(name, F.coalesce(F.col(col), F.col("_med"))).drop("_med")


# ------------------------------------------------------------------ binning


def quantile_edges(df: DataFrame, col: str, qs: Sequence[float]) -> list[float]:
    """Fitted quantile edges, repeated edges kept once, in order."""
    edges = [e for e in global_quantiles(df, col, qs) if e is not None]
    out: list[float] = []
    for e in edges:
        if not out or e != out[-1]:
            out.append(e)
    return out


def count_edges(col: str, edges: Sequence[float], strict: bool) -> Column:
    """Number of edges below (``strict``) or at-or-below the value; NULL when missing."""
    x = F.col(col)
    terms = [F.when(x > F.lit(e) if strict else x >= F.lit(e), 1).otherwise(0) for e in edges]
    total = terms[0]
    for t in terms[1:]:
        total = total + t
    return F.when(~is_missing(col), total.cast("int")) if terms else F.when(~is_missing(col), F.lit(0))


def qcut(df: DataFrame, col: str, q: int, name: str) -> DataFrame:
    """Labelled quantile bins 1..k, closed on the right; the minimum joins bin 1."""
    edges = quantile_edges(df, col, [i / q for i in range(q + 1)])
    below = count_edges(col, edges, strict=True)
    return df.withColumn(name, F.when(below.isNotNull(), F.greatest(F.lit(1), below)))


def quantile_bins(fit: DataFrame, df: DataFrame, col: str, n: int, name: str) -> DataFrame:
    """Bins 0..n-1 from the fitted inner edges, closed on the left, open at both ends."""
    edges = quantile_edges(fit, col, [i / n for i in range(1, n)])
    return df.withColumn(name, count_edges(col, edges, strict=False))


# ------------------------------------------------------------------ scaling


def minmax_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_scaled") -> DataFrame:
    """(x − min) / (max − min), 0 for a constant column, NULL when missing."""
    clean = nan_to_null(df, cols)
    stats = clean.agg(*[F.min(c).alias(f"_mn_{c}") for c in cols], *[F.max(c).alias(f"_mx_{c}") for c in cols])
    out = clean.crossJoin(F.broadcast(stats))
    for c in cols:
        rng = F.col(f"_mx_{c}") - F.col(f"_mn_{c}")
        out = out.withColumn(c + suffix, F.when(rng == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_mn_{c}")) / rng))
        out = out.withColumn(c + suffix, F.when(F.col(c).isNotNull(), F.col(c + suffix)))
    return out.drop(*[f"_mn_{c}" for c in cols], *[f"_mx_{c}" for c in cols])


def standard_stats(df: DataFrame, cols: Sequence[str]) -> dict[str, tuple[float, float]]:
    """Fitted (mean, population sd) per column: a model-sized result."""
    row = nan_to_null(df.select(*cols)).agg(
        *[F.avg(c).alias(f"m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"s_{c}") for c in cols]
    ).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def standard_scale(df: DataFrame, cols: Sequence[str], suffix: str = "_z") -> DataFrame:
    """Centre and divide by the population sd, in one aggregation and one projection."""
    clean = nan_to_null(df, cols)
    stats = clean.agg(*[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols])
    out = clean.crossJoin(F.broadcast(stats))
    for c in cols:
        z = F.when(F.col(f"_s_{c}") == 0, F.lit(0.0)).otherwise((F.col(c) - F.col(f"_m_{c}")) / F.col(f"_s_{c}"))
        out = out.withColumn(c + suffix, F.when(F.col(c).isNotNull(), z))
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


# ------------------------------------------------------------------ encodings


def categories(df: DataFrame, col: str) -> list:
    """Sorted distinct non-NULL values: a model-sized result."""
    return [r[0] for r in df.where(F.col(col).isNotNull()).select(col).distinct().orderBy(col).collect()]


def dummies(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """A 0/1 int column ``<col>_<value>`` per distinct value; NULL gives zeros."""
    out = df
    for c in cols:
        for v in categories(df, c):
            out = out.withColumn(f"{c}_{v}", F.col(c).eqNullSafe(F.lit(v)).cast("int"))
    return out


def one_hot_array(col: str, cats: Sequence) -> list[Column]:
    """One 0/1 entry per fitted category; unseen or NULL values give zeros."""
    return [F.col(col).eqNullSafe(F.lit(v)).cast("int") for v in cats]


def one_hot(fit: DataFrame, df: DataFrame, cols: Sequence[str], name: str) -> DataFrame:
    """Encoding fitted on ``fit`` (categories sorted ascending) applied to ``df`` as an int array."""
    entries: list[Column] = []
    for c in cols:
        entries += one_hot_array(c, categories(fit, c))
    return df.withColumn(name, F.array(*entries) if entries else F.array().cast("array<int>"))


def undersample(df: DataFrame, label: str, ids: Sequence[str], seed: int = 10) -> DataFrame:
    """Every class cut to the smallest class's size by a seeded hash rank."""
    ranked = dealt_rank(df.withColumn("_h", hash_unit(seed, *ids)), [label], "_h", ids)
    sizes = df.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    m = sizes.agg(F.min("_n").alias("_m"))
    return ranked.crossJoin(F.broadcast(m)).where(F.col("_rank") < F.col("_m")).drop("_h", "_rank", "_m")
