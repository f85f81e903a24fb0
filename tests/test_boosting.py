"""Boosted trees against a plain search over every split."""

from __future__ import annotations

import numpy as np
import pytest

from boxwise import jobs
from boxwise.operators import boosting
from boxwise.operators.model import ModelFitError


def plain_risk(x: np.ndarray, y: np.ndarray, train: np.ndarray, rounds: int) -> np.ndarray:
    """Risk of all rows from trees that try each value of each feature as a border."""
    score = np.full(len(y), np.log(y[train].mean() / (1 - y[train].mean())))
    for _ in range(rounds):
        risk = 1 / (1 + np.exp(-score))
        g, h = (y - risk) * train, risk * (1 - risk) * train

        def worth(rows: np.ndarray) -> float:
            return g[rows].sum() ** 2 / (h[rows].sum() + 1)

        def grow(rows: np.ndarray, depth: int) -> None:
            best, parts = 1e-9, None
            for f in range(x.shape[1]) if depth < 3 else []:
                for border in np.unique(x[rows & train, f])[:-1]:
                    left, right = rows & (x[:, f] <= border), rows & (x[:, f] > border)
                    gain = worth(left) + worth(right) - worth(rows)
                    if gain > best:
                        best, parts = gain, (left, right)
            if parts is None:
                score[rows] += 0.1 * g[rows].sum() / (h[rows].sum() + 1)
            else:
                for part in parts:
                    grow(part, depth + 1)

        grow(np.full(len(y), True), 0)
    return 1 / (1 + np.exp(-score))


def log_loss(y: np.ndarray, risk: np.ndarray) -> float:
    return float(-np.mean(y * np.log(risk) + (1 - y) * np.log(1 - risk)))


def test_few_values_give_the_splits_of_a_plain_search(spark):
    rng = np.random.default_rng(4)
    x = np.stack([rng.integers(0, 6, 500), rng.integers(0, 9, 500)], axis=1)
    y = (rng.random(500) < 1 / (1 + np.exp(3 - x[:, 0] + (x[:, 1] > 4) * 2))).astype(int)
    rows = spark.createDataFrame([(*map(int, r), int(c)) for r, c in zip(x, y)], "a int, b int, churned int")
    edges = boosting.bin_edges(rows, ["a", "b"])
    binned = boosting.with_bins(rows, edges, ["a", "b"]).cache()
    trees = boosting.fit_trees(boosting.training_cells(binned).cache(), rounds=4)
    found = {(r.a, r.b): r.risk for r in binned.select("a", "b", boosting.tree_risk(trees, ["bin0", "bin1"]).alias("risk")).collect()}
    want = plain_risk(x, y, np.full(500, True), 4)
    assert [found[tuple(r)] for r in x.tolist()] == pytest.approx(want.tolist(), abs=1e-9)


def test_job_is_as_good_as_exact_splits(spark, small_dir):
    rows = jobs.churn_boosted_trees(spark, small_dir).toPandas().set_index("customer_id").sort_index()
    table = jobs.churn_training_table(spark, small_dir).toPandas().set_index("customer_id").sort_index()
    assert list(rows.index) == list(table.index) and (rows.churned == table.churned).all()
    test, y = rows.is_test.to_numpy(), rows.churned.to_numpy()
    exact = plain_risk(table[boosting.FEATURES].to_numpy(float), y, ~test, 50)
    for part in (test, ~test):
        assert log_loss(y[part], rows.churn_risk.to_numpy()[part]) <= log_loss(y[part], exact[part]) + 0.01


def test_missing_values_and_constant_features(spark):
    rows = spark.createDataFrame([(None, 1, i % 2) for i in range(8)] + [(5, 1, 1)] * 4, "a int, b int, churned int")
    edges = boosting.bin_edges(rows, ["a", "b"])
    binned = boosting.with_bins(rows, edges, ["a", "b"])
    trees = boosting.fit_trees(boosting.training_cells(binned), rounds=1)
    assert 0 < binned.select(boosting.tree_risk(trees, ["bin0", "bin1"])).first()[0] < 1


@pytest.mark.parametrize("churned", [[], [1, 1, 1], [0, 0, 1]])
def test_too_few_rows_of_a_class_raise(spark, churned):
    rows = spark.createDataFrame([(1, c) for c in churned], "bin0 int, churned int")
    with pytest.raises(ModelFitError):
        boosting.fit_trees(boosting.training_cells(rows))
