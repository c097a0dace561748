"""Evaluation: classification and regression metrics, ROC and PR curves, bootstrap.

Everything reduces rows to counts first (per cell or per distinct score),
so the curves cost one aggregation plus work proportional to the number
of distinct scores.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orchard.operators.windows import global_running_sum


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def classification_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, accuracy and class-1 precision, recall and F1; a ratio with a zero denominator is 0."""
    base = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    c = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == F.col(pred)).alias("_ok"),
        F.count_if((F.col(label) == 1) & (F.col(pred) == 1)).alias("_tp"),
        F.count_if((F.col(label) != 1) & (F.col(pred) == 1)).alias("_fp"),
        F.count_if((F.col(label) == 1) & (F.col(pred) != 1)).alias("_fn"),
    )
    precision = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fp"))
    recall = _ratio(F.col("_tp"), F.col("_tp") + F.col("_fn"))
    c = c.withColumns({"precision": precision, "recall": recall})
    return c.select(
        *by, "rows", _ratio(F.col("_ok"), F.col("rows")).alias("accuracy"), "precision", "recall",
        _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
    )


def confusion_matrix(df: DataFrame, label: str, pred: str, classes: Sequence[int] = (0, 1)) -> DataFrame:
    """Counts per (actual, predicted) cell, empty cells included."""
    base = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    counts = base.groupBy(F.col(label).alias("actual"), F.col(pred).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n")
    )
    spark = df.sparkSession
    cells = spark.createDataFrame([(a, p) for a in classes for p in classes], "actual int, predicted int")
    return cells.join(counts, ["actual", "predicted"], "left").select(
        "actual", "predicted", F.coalesce("n", F.lit(0)).cast("long").alias("n")
    )


def score_counts(df: DataFrame, label: str, score: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """Positives and negatives per distinct score, with running totals from the top score; per ``by`` if given.

    With ``weight``, a row stands for that many equal ones.
    """
    base = df.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    n = F.col(weight) if weight else F.lit(1)
    counts = [F.sum(F.when(found, n).otherwise(0)) for found in (F.col(label) == 1, F.col(label) != 1)]
    per = base.groupBy(*by, F.col(score).cast("double").alias("threshold")).agg(counts[0].alias("pos"), counts[1].alias("neg"))
    cum = global_running_sum(per, "threshold", ["pos", "neg"], descending=True, by=by).withColumn("_g", F.struct(F.lit(0), *by))
    totals = base.groupBy(F.struct(F.lit(0), *by).alias("_g")).agg(counts[0].alias("P"), counts[1].alias("N"))
    return cum.join(totals, "_g").drop("_g")


def roc_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """(by..., threshold, fpr, tpr) per distinct score, plus the origin with a NULL threshold."""
    pts = score_counts(df, label, score, by, weight).select(
        *by, "threshold",
        F.try_divide(F.col("cum_neg"), F.col("N")).cast("double").alias("fpr"),
        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("tpr"),
    )
    starts = df.select(*by).distinct() if by else df.sparkSession.range(1)
    origin = starts.select(*by, F.lit(None).cast("double").alias("threshold"), F.lit(0.0).alias("fpr"), F.lit(0.0).alias("tpr"))
    return origin.unionByName(pts)


def pr_curve(df: DataFrame, label: str, score: str, by: Sequence[str] = (), weight: str | None = None) -> DataFrame:
    """(by..., threshold, precision, recall) per distinct score."""
    return score_counts(df, label, score, by, weight).select(
        *by, "threshold",
        F.try_divide(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).cast("double").alias("precision"),
        F.try_divide(F.col("cum_pos"), F.col("P")).cast("double").alias("recall"),
    )


def roc_auc(df: DataFrame, label: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Trapezoid area under the ROC points, as the rank statistic with ties counting half: (by..., auc).

    Each distinct score contributes neg(s)·(positives above s + pos(s)/2).  The
    area is NULL without both positives and negatives; without ``by``, an
    input without scored rows has one row with NULL.
    """
    term = F.col("neg") * (F.col("cum_pos") - F.col("pos") + F.col("pos") / 2.0)
    pairs = F.max(F.col("P") * F.col("N"))
    return score_counts(df, label, score, by).groupBy(*by).agg(F.when(pairs > 0, F.sum(term) / pairs).alias("auc"))


def regression_metrics(df: DataFrame, label: str, pred: str, by: Sequence[str] = ()) -> DataFrame:
    """rows, MSE, MAE and R² (NULL when the label is constant)."""
    base = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    err = F.col(label).cast("double") - F.col(pred)
    s = base.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(err * err).alias("mse"),
        F.avg(F.abs(err)).alias("mae"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(F.col(label).cast("double")).alias("_var"),
    )
    return s.select(
        *by, "rows", "mse", "mae",
        F.when(F.col("_var") > 0, 1 - F.col("_sse") / (F.col("_var") * F.col("rows"))).alias("r2"),
    )


def bootstrap_accuracy(
    df: DataFrame, label: str, pred: str, reps: int = 1000, seed: int = 42, level: float = 0.95
) -> DataFrame:
    """Bootstrap interval of accuracy from ``reps`` resamples of n rows with replacement.

    Accuracy depends on a resample only through its number of correct rows,
    which is Binomial(n, a) for a resample of n rows drawn with replacement.
    Spark reduces the table to (n, correct); the replicate draws are a
    model-sized table, and their percentiles are computed by Spark.
    """
    spark = df.sparkSession
    base = df.where(F.col(label).isNotNull() & F.col(pred).isNotNull())
    counts = base.agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == F.col(pred)).alias("ok")).first()
    n, ok = int(counts["rows"]), int(counts["ok"])
    rng = np.random.default_rng(seed)
    draws = rng.binomial(n, ok / n, size=reps) if n else np.zeros(reps, dtype=int)
    reps_df = spark.createDataFrame([(i + 1, int(d)) for i, d in enumerate(draws)], "replicate int, correct long")
    lo, hi = (1 - level) / 2, 1 - (1 - level) / 2
    acc = F.col("correct") / F.lit(max(n, 1))
    return reps_df.agg(
        F.lit(n).cast("long").alias("rows"),
        (F.lit(ok / n) if n else F.lit(None)).cast("double").alias("accuracy"),
        F.lit(reps).cast("int").alias("replicates"),
        F.percentile(acc, lo).alias("lower"),
        F.percentile(acc, hi).alias("upper"),
    )
