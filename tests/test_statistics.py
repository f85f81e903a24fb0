"""Known answers and degenerate inputs for the statistics and the model."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxwise.functions.stats import two_sided_normal_p
from boxwise.operators import experiment, model


def _outcomes(spark, treated, control):
    """Invented experiment outcomes: (reorders, customers) per arm."""
    rows = ([(i, True, int(i < treated[0])) for i in range(treated[1])]
            + [(1000 + i, False, int(i < control[0])) for i in range(control[1])])
    return spark.createDataFrame(rows, "customer_id long, got_discount boolean, reordered int")


@pytest.mark.parametrize("treated,control,z,p,rec", [
    ((60, 100), (40, 100), 2.828427, 0.004678, "roll_out"),
    ((40, 100), (60, 100), -2.828427, 0.004678, "stop"),
    ((50, 100), (50, 100), 0.0, 1.0, "keep_testing"),
])
def test_ztest_known_answers(spark, treated, control, z, p, rec):
    test = experiment.two_proportion_ztest(_outcomes(spark, treated, control))
    row = experiment.with_verdict(test).first()
    assert row.z == pytest.approx(z, abs=1e-6)
    assert row.p_value == pytest.approx(p, abs=1e-6)
    assert row.recommendation == rec


@pytest.mark.parametrize("treated,control", [((0, 0), (3, 5)), ((5, 5), (3, 3)),
                                             ((0, 4), (0, 6))])
def test_ztest_degenerate_arms(spark, treated, control):
    row = experiment.with_verdict(
        experiment.two_proportion_ztest(_outcomes(spark, treated, control))).first()
    assert row.z is None and row.p_value is None
    assert row.significant is False and row.recommendation == "keep_testing"


def test_swapping_arms_negates_z(spark):
    a = experiment.two_proportion_ztest(_outcomes(spark, (37, 80), (21, 70))).first()
    b = experiment.two_proportion_ztest(_outcomes(spark, (21, 70), (37, 80))).first()
    assert a.z == pytest.approx(-b.z) and a.p_value == pytest.approx(b.p_value)


def test_normal_tail(spark):
    zs = [0.0, 0.3, 1.0, 2.99, 3.0, 6.0, 12.0, -4.5]
    df = spark.createDataFrame([(z,) for z in zs], "z double")
    got = [r.p for r in df.select(two_sided_normal_p(F.col("z")).alias("p")).collect()]
    for z, p in zip(zs, got):
        assert p == pytest.approx(math.erfc(abs(z) / math.sqrt(2)), rel=1e-12)
    assert got[2] == pytest.approx(0.3173105079, abs=1e-10)


def test_standardize_sample_deviation(spark):
    df = spark.createDataFrame([(float(x), 5.0) for x in (1, 2, 3, 4)], "a double, b double")
    out = model.standardize(df, ["a", "b"]).collect()
    assert [r.z_a for r in out] == pytest.approx([(x - 2.5) / 1.290994449 for x in (1, 2, 3, 4)])
    assert [r.z_b for r in out] == [0.0] * 4


def test_penalised_fit_known_answer(spark):
    xs, ys = [-2, -1, 0, 1, 2, 3], [0, 0, 1, 0, 1, 1]
    df = spark.createDataFrame([(float(x), y) for x, y in zip(xs, ys)], "x double, churned int")
    fit = model.fit_logistic(df, ["x"], prefix="")
    assert fit.weights[0] == pytest.approx(0.767054, abs=1e-6)
    assert fit.intercept == pytest.approx(-0.383527, abs=1e-6)


def test_fit_needs_two_rows_per_class(spark):
    df = spark.createDataFrame([(1.0, 0), (2.0, 0), (3.0, 1)], "x double, churned int")
    with pytest.raises(model.ModelFitError):
        model.fit_logistic(df, ["x"], prefix="")


def test_auc_with_ties(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1)],
                               "churn_risk double, churned int")
    assert model.exact_auc(df).first().auc == pytest.approx(0.875)
    assert model.binned_auc(df).first().auc == pytest.approx(0.875, abs=0.01)


def test_auc_matches_brute_force(spark):
    rng = np.random.default_rng(7)
    scores = np.round(rng.random(400), 2)
    labels = (rng.random(400) < scores).astype(int)
    df = spark.createDataFrame([(float(s), int(y)) for s, y in zip(scores, labels)],
                               "churn_risk double, churned int")
    pos, neg = scores[labels == 1], scores[labels == 0]
    brute = ((pos[:, None] > neg[None, :]).sum()
             + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    assert model.exact_auc(df).first().auc == pytest.approx(brute, abs=1e-12)
    assert model.binned_auc(df).first().auc == pytest.approx(brute, abs=0.01)


def test_auc_missing_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.4, 1)], "churn_risk double, churned int")
    row = model.exact_auc(df).first()
    assert (row.n_test, row.n_churned, row.auc) == (2, 2, None)
