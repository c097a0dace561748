"""Passenger profiling, features and fixed-rule metrics."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from orchard.plans import passengers as ps
from tests.oracle import assert_same, duck

CASES = [
    (ps.describe_columns, ps.DESCRIBE_COLUMNS_SQL),
    (ps.null_profile, ps.NULL_PROFILE_SQL),
    (ps.value_counts, ps.VALUE_COUNTS_SQL),
    (ps.distinct_counts, ps.DISTINCT_COUNTS_SQL),
    (ps.group_nonnull_counts, ps.GROUP_NONNULL_COUNTS_SQL),
    (ps.survival_rate_by_segment, ps.SURVIVAL_RATE_BY_SEGMENT_SQL),
    (ps.fare_histogram, ps.FARE_HISTOGRAM_SQL),
    (ps.box_stats, ps.BOX_STATS_SQL),
    (ps.age_density, ps.AGE_DENSITY_SQL),
    (ps.passenger_title, ps.PASSENGER_TITLE_SQL),
    (ps.impute_by_group, ps.IMPUTE_BY_GROUP_SQL),
    (ps.impute_global, ps.IMPUTE_GLOBAL_SQL),
    (ps.fare_qcut, ps.FARE_QCUT_SQL),
    (ps.quantile_bins, ps.QUANTILE_BINS_SQL),
    (ps.minmax_scale, ps.MINMAX_SCALE_SQL),
    (ps.train_test_split, ps.TRAIN_TEST_SPLIT_SQL),
    (ps.classification_metrics, ps.CLASSIFICATION_METRICS_SQL),
    (ps.confusion_matrix, ps.CONFUSION_MATRIX_SQL),
    (ps.roc_curve, ps.ROC_CURVE_SQL),
    (ps.pr_curve, ps.PR_CURVE_SQL),
    (ps.roc_auc, ps.ROC_AUC_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_duckdb(spark, request, which, fn, sql):
    folder = request.getfixturevalue(which)
    assert_same(fn(spark, folder), folder, sql)


def _pdf(folder):
    return duck(folder).execute("SELECT * FROM passengers").df()


def test_dummies_follow_values(spark, odd):
    got = ps.dummies(spark, odd).toPandas().set_index("passenger_id").sort_index()
    p = _pdf(odd).set_index("passenger_id").sort_index()
    want = pd.get_dummies(p[["sex", "embarked"]], dtype=int)
    assert sorted(got.columns) == sorted(want.columns)
    assert (got[want.columns].values == want.values).all()


def test_one_hot_fitted_on_train(spark, sf001):
    enc = ps.one_hot_encode(spark, sf001).toPandas()
    split = ps.train_test_split(spark, sf001).toPandas()
    p = _pdf(sf001).merge(split, on="passenger_id").merge(enc, on="passenger_id")
    train = p[p.split == "train"]
    cats = [sorted(train[c].dropna().unique()) for c in ["pclass", "sex", "embarked"]]
    for _, r in p.iterrows():
        want = [int(r[c] == v) for c, vs in zip(["pclass", "sex", "embarked"], cats) for v in vs]
        assert list(r.encoded) == want


def test_split_share_and_stability(spark, sf001):
    a = ps.train_test_split(spark, sf001).toPandas().set_index("passenger_id").sort_index()
    b = ps.train_test_split(spark, sf001).repartition(7).toPandas().set_index("passenger_id").sort_index()
    assert (a.split == b.split).all()
    assert abs((a.split == "test").mean() - 0.25) < 0.03


def test_bootstrap_interval_band(spark, sf001):
    r = ps.bootstrap_interval(spark, sf001).first()
    p = _pdf(sf001)
    p = p[p.survived.notna()]
    a = ((p.sex == "female").astype(int) == p.survived).mean()
    n = len(p)
    se = math.sqrt(a * (1 - a) / n)
    assert r.rows == n and r.replicates == 1000
    assert abs(r.accuracy - a) < 1e-12
    assert abs(r.lower - (a - 1.96 * se)) <= 0.5 * se + 0.001
    assert abs(r.upper - (a + 1.96 * se)) <= 0.5 * se + 0.001


def test_auc_equals_rank_statistic(spark, sf001):
    p = _pdf(sf001)
    p = p[p.survived.notna()]
    s = np.where(p.sex == "female", 2, 0) + 3 - p.pclass.values
    pos, neg = s[p.survived.values == 1], s[p.survived.values != 1]
    want = ((pos[:, None] > neg[None, :]).sum() + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert abs(ps.roc_auc(spark, sf001).first().auc - want) < 1e-12
