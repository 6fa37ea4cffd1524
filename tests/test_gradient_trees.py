"""Boosted trees against an exhaustive search of splits, and the laws of their limits.
The rows are made up."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.operators import gradient_trees
from quarry.operators.gradient_trees import Settings, drawn, fit_boosted_trees, route
from quarry.session import work_dir


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(3)
    x = rng.integers(0, 12, (600, 3)).astype(float)
    y = np.where(x[:, 0] < 5, 1.0, 9.0) + x[:, 1] * 0.3 + rng.normal(0, 0.2, 600)
    x[rng.random((600, 3)) < 0.1] = np.nan
    return x, y


def frame(spark, x, y):
    return spark.createDataFrame([(i, float(t), *map(float, r)) for i, (r, t) in enumerate(zip(x, y))], "k long, y double, a double, b double, c double")


def best_gain(x, g, least):
    best = -1.0
    for j in range(x.shape[1]):
        for cut in np.unique(x[:, j][~np.isnan(x[:, j])]):
            for missing_left in (False, True):
                left = np.where(np.isnan(x[:, j]), missing_left, x[:, j] < cut)
                if least <= left.sum() <= len(g) - least:
                    best = max(best, sum(g[s].sum() ** 2 / (s.sum() + 1) for s in (left, ~left)) - g.sum() ** 2 / (len(g) + 1))
    return best


def test_every_split_is_the_best_one_allowed(spark, rows):
    x, y = rows
    df = frame(spark, x, y)
    settings = Settings(depth=3, min_gain=2.0, min_child_rows=20, max_rounds=3)
    model = fit_boosted_trees(df, df, ["a", "b", "c"], "y", "k", f"{work_dir(spark, 'trees')}/bins", settings)
    assert len(model.trees) == 3 and model.valid_rmse == model.train_rmse
    for t, tree in enumerate(model.trees):
        use = drawn(np.arange(600), t + 1, settings)
        g = (model.predict(x, trees=t) - y)[use]
        inside = {0: np.ones(len(g), bool)}
        depth = {0: 0}
        for i, n in enumerate(tree):
            own = inside[i]
            assert (own.sum(), pytest.approx(g[own].sum(), abs=1e-6)) == (n.rows, n.gradient)
            best = best_gain(x[use][own], g[own], 20) if depth[i] < 3 else -1.0
            if n.feature < 0:
                assert best < 2.0
                continue
            assert n.gain == pytest.approx(best) and n.gain >= 2.0
            v = x[use][:, n.feature]
            left = np.where(np.isnan(v), n.missing_left, v < n.threshold)
            inside[n.left], inside[n.right] = own & left, own & ~left
            depth[n.left] = depth[n.right] = depth[i] + 1
        assert all(tree[i].feature < 0 for i in route(tree, x))
    assert np.sqrt(((model.predict(x) - y) ** 2).mean()) == pytest.approx(model.valid_rmse[3])


def test_limits_change_the_trees_and_training_stops_when_validation_stalls(spark, rows):
    x, y = rows
    train, valid = frame(spark, x[:300], y[:300]), frame(spark, x[300:], np.random.default_rng(1).permutation(y[300:]))
    fit = lambda **s: fit_boosted_trees(train, valid, ["a", "b", "c"], "y", "k", f"{work_dir(spark, 'trees')}/bins", Settings(depth=2, patience=2, **s))
    free, gain, size = fit(), fit(min_gain=1e6), fit(min_child_rows=140)
    assert len(free.trees) == free.best_round + 2 < 50
    assert all(len(t) == 1 for t in gain.trees)
    assert min(n.rows for t in size.trees for n in t) >= 140 > min(n.rows for t in free.trees for n in t)


def test_a_round_adds_only_the_newest_tree(spark, rows, monkeypatch):
    added, add = [], gradient_trees.with_trees
    monkeypatch.setattr(gradient_trees, "with_trees", lambda table, trees, *rest: added.append(len(trees)) or add(table, trees, *rest))
    x, y = rows
    df = frame(spark, x, y)
    model = fit_boosted_trees(df, df, ["a", "b", "c"], "y", "k", f"{work_dir(spark, 'trees')}/bins", Settings(depth=2, max_rounds=12, patience=12))
    assert added == [0, *[1] * 9, 10, 1, 1]
    errors = [np.sqrt(np.mean((model.predict(x, trees=t) - y) ** 2)) for t in range(13)]
    assert model.train_rmse == pytest.approx(errors) and model.valid_rmse == pytest.approx(errors)


def test_binned_rows_are_dealt_evenly(spark, rows):
    df, path = frame(spark, *rows).coalesce(1), f"{work_dir(spark, 'trees')}/bins"
    fit_boosted_trees(df, df, ["a", "b", "c"], "y", "k", path, Settings(depth=1, max_rounds=1))
    sizes = [r[0] for r in spark.read.parquet(path).groupBy(F.spark_partition_id()).agg(F.sum(F.length("y") / 8)).select("sum((length(y) / 8))").collect()]
    assert sum(sizes) == 1200 and len(sizes) == spark.sparkContext.defaultParallelism
    assert max(sizes) < 1.3 * sum(sizes) / len(sizes)


def test_equal_splits_do_not_depend_on_how_rows_are_dealt(spark, rows, monkeypatch):
    x, y = rows
    df = frame(spark, np.column_stack([x[:, 0], -x[:, 0], x[:, 0]]), y)  # each split of one input has its like in the others
    found = []
    for size in (1_000_000, 100):
        monkeypatch.setattr(gradient_trees, "TASK_ROWS", size)
        model = fit_boosted_trees(df, df, ["a", "b", "c"], "y", "k", f"{work_dir(spark, 'trees')}/bins", Settings(depth=3, max_rounds=3))
        found.append([[(n.feature, n.bin, n.missing_left, n.rows) for n in tree] for tree in model.trees])
    assert found[0] == found[1]
    assert {n[0] for tree in found[0] for n in tree} == {-1, 0}
