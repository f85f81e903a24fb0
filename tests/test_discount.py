"""The discount readings against numpy, and against many made-up experiments without an effect."""

from __future__ import annotations

import numpy as np
import pytest

from boxwise.operators import discount
from boxwise.schemas import BOX_ORDERS, SUBSCRIBERS


def subscribers_of(spark, rows: list[tuple]):
    """Lookup rows from (customer_id, plan_meals, signup_week, got_discount)."""
    return spark.createDataFrame([(c, "Sol", "Oslo", plan, week, True, arm) for c, plan, week, arm in rows], SUBSCRIBERS)


def orders_of(spark, rows: list[tuple]):
    """Order rows from (customer_id, week, price)."""
    return spark.createDataFrame([(i, c, w, 3, p, True, None) for i, (c, w, p) in enumerate(rows)], BOX_ORDERS)


@pytest.mark.parametrize("constant_plan", [False, True])
def test_revenue_effect_equals_least_squares(spark, constant_plan):
    rng = np.random.default_rng(3)
    people = [(i, 4 if constant_plan else int(rng.integers(3, 6)), int(rng.integers(0, 20)), bool(rng.random() < 0.4)) for i in range(300)]
    spent = [(c, 5, float(100 * plan + 7 * week + 40 * arm + rng.normal(0, 20 + 10 * arm))) for c, plan, week, arm in people if c % 9]
    found = discount.discount_revenue_effect(orders_of(spark, [*spent, (1, 6, None), (None, 6, 9.0)]), subscribers_of(spark, people)).first()
    revenue = np.array([{c: p for c, _, p in spent}.get(c, 0.0) for c, *_ in people])
    x = np.array([[1, arm, week, plan][:3 if constant_plan else 4] for _, plan, week, arm in people], dtype=float)
    inverse = np.linalg.inv(x.T @ x)
    weights = inverse @ x.T @ revenue
    error = np.sqrt((inverse @ (x.T * (revenue - x @ weights) ** 2) @ x @ inverse)[1, 1])
    raw = revenue[x[:, 1] == 1].mean() - revenue[x[:, 1] == 0].mean()
    assert tuple(found) == pytest.approx((300, raw, weights[1], error, weights[1] - 1.96 * error, weights[1] + 1.96 * error))


def test_revenue_effect_needs_two_arms_that_differ(spark):
    orders = orders_of(spark, [(1, 0, 10.0), (2, 0, 30.0)])
    alone = discount.discount_revenue_effect(orders, subscribers_of(spark, [(1, 3, 0, True), (2, 4, 0, True)])).first()
    assert tuple(alone) == (2, None, None, None, None, None)
    tied = discount.discount_revenue_effect(orders, subscribers_of(spark, [(1, 3, 0, True), (2, 4, 0, False)])).first()
    assert tuple(tied) == (2, -20.0, None, None, None, None)


def test_reading_every_week_raises_few_false_alarms(spark):
    """Made-up experiments in which the discount does nothing."""
    rng, alarms, trials = np.random.default_rng(7), 0, 12
    for _ in range(trials):
        people = [(i, 3, 0, bool(i % 2)) for i in range(600)]
        first, again = rng.integers(0, 30, 600).tolist(), rng.random(600) < 0.5
        rows = [(i, week, 9.0) for i, week in enumerate(first)] + [(i, week + 3, 9.0) for i, week in enumerate(first) if again[i]]
        found = discount.discount_test_any_week(orders_of(spark, rows), subscribers_of(spark, people)).collect()
        p_values = [r.p_value for r in sorted(found, key=lambda r: r.week)]
        assert p_values == sorted(p_values, reverse=True)
        alarms += any(r.significant for r in found)
    assert alarms <= 2
