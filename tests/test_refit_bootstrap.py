"""Refitted resamples against a plain refit of the rows that each resample draws."""

from __future__ import annotations

import numpy as np
import pytest

from orchard.operators.refit_bootstrap import Bootstrap

QUANTILES = {"a": (0.25, 0.5, 0.75), "f": (0.2, 0.9)}


@pytest.mark.parametrize("margin", [3.0, 0.02])
def test_each_resample_is_refitted(spark, margin):
    rng = np.random.default_rng(4)
    rows = []
    for k in range(2500):
        a, f = (None if rng.random() < 0.2 else float(rng.integers(0, 80))), float(np.round(rng.gamma(2, 15), 2))
        rows.append((k, rng.choice(["x", "y", None]), a, f, int(rng.integers(0, 4)), int(rng.random() < 1 / (1 + np.exp(-f / 20 + (a or 30) / 30)))))
    table = spark.createDataFrame(rows, "id long, c string, a double, f double, s int, y int")
    boot = Bootstrap(table, "id", "y", ["c"], QUANTILES, ["s"], replicates=4, seed=7)
    boot.fit_edges(margin)
    boot.fit_models()
    found = boot.accuracies().set_index("replicate")
    blocks = boot.blocks.toPandas()
    label, fixed, numbers = np.concatenate(blocks.label), np.concatenate(blocks.fixed).reshape(2500, -1), np.concatenate(blocks.numbers).astype(float).reshape(-1, 2)
    for r in range(5):
        drawn = [
            np.bincount(np.random.default_rng([7, r, b]).integers(0, len(y), boot.drawn[b][r]), minlength=len(y)) if r else np.ones(len(y), int)
            for b, y in zip(blocks.block, blocks.label)
        ]
        count = np.concatenate(drawn)
        assert count.sum() == 2500
        x = [fixed]
        for k, (c, qs) in enumerate(QUANTILES.items()):
            values = np.repeat(numbers[:, k], count)
            median = np.nanmedian(values)
            edges = np.quantile(np.where(np.isnan(values), median, values), qs)
            assert np.allclose(boot.edges[c][r], [median, *edges])
            filled = np.where(np.isnan(numbers[:, k]), median, numbers[:, k])
            x.append(np.stack([(filled[:, None] >= boot.edges[c][r][1:]).sum(1) == b for b in range(len(qs) + 1)], 1) * 1.0)
        x, w = np.concatenate(x, 1), boot.weights[r]
        slope = x.T @ (count * (1 / (1 + np.exp(-x @ w)) - label)) + np.r_[0, w[1:]]
        assert abs(slope).max() < 1e-6
        right = (x @ w >= 0) == (label == 1)
        assert abs(found["resample"][r] - np.repeat(right, count).mean()) < 1e-12
        assert np.isnan(found["out_of_bag"][r]) if not r else abs(found["out_of_bag"][r] - right[count == 0].mean()) < 1e-12


def test_models_are_fitted_on_counts_that_do_not_grow_with_the_rows(spark):
    kinds = []
    for times in (40, 400):
        rows = spark.range(6 * times).selectExpr("id", "string(id % 3) AS c", "double(id % 7) AS a", "int(id % 2) AS s", "int(id % 5 < 2) AS y")
        boot = Bootstrap(rows, "id", "y", ["c"], {"a": (0.5,)}, ["s"], replicates=2, seed=7)
        boot.fit_edges()
        boot.fit_models()
        kinds.append(sum(len(row.kinds) for row in boot.tables.collect()))
    assert kinds[0] == kinds[1]
