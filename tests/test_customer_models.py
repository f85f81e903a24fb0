"""The lapse regression and the order-pattern model against plain computations and planted values."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from boxwise.operators import future_orders, hazard
from boxwise.schemas import BOX_ORDERS


def orders_of(spark, rows: list[tuple]):
    """Order rows from (customer_id, week, n_meals, on_time)."""
    return spark.createDataFrame([(i, c, w, m, 9.0, t, None) for i, (c, w, m, t) in enumerate(rows)], BOX_ORDERS)


def test_hazard_weights_solve_a_plain_objective(spark):
    draw = random.Random(5)
    rows = [(c, w, draw.choice([None, 3, 4, 5]), draw.choice([None, True, True, False]))
            for c in range(60) for w in range(24) for _ in range(draw.choice([0, 0, 0, 1, 1, 2]) if draw.random() < c / 60 else 0)]
    signup = {c: draw.choice([None, 0, 2]) for c in range(50)}
    lookup = spark.createDataFrame(list(signup.items()), "customer_id long, signup_week int")
    moments = hazard.order_moments(orders_of(spark, [*rows, (None, 23, 3, True), (1, None, 3, True)]), lookup).cache()
    x, week, lapsed = [], [], []
    for c, w in sorted({(c, w) for c, w, _, _ in rows if w <= 17}):
        past = [r for r in rows if r[0] == c and r[1] <= w]
        recent, meals = [r for r in past if r[1] > w - 8], [m for _, _, m, _ in past if m]
        x.append([len(recent), sum(t is False for *_, t in recent), w - signup[c] if signup.get(c) is not None else 0,
                  sum(meals) / len(meals) if meals else 0])
        week.append(w)
        lapsed.append(not any(r[0] == c and w < r[1] <= w + 6 for r in rows))
    x, week, lapsed = np.array(x, float), np.array(week), np.array(lapsed, float)
    z, deviation = (x - x.mean(0)) / x.std(0, ddof=1), x.std(0, ddof=1)

    def slope(b: np.ndarray) -> np.ndarray:
        out = b - lapsed @ z
        for w in set(week):
            e = np.exp(z[week == w] @ b)
            out = out + lapsed[week == w].sum() * (e @ z[week == w]) / e.sum()
        return out

    found = hazard.lapse_hazard(moments).collect()
    b = np.array([r.weight for r in found])
    bend = np.array([(slope(b + h) - slope(b - h)) / 2e-5 for h in 1e-5 * np.eye(4)])
    assert [r.feature for r in found] == hazard.HAZARD_FEATURES and lapsed.sum() > 20
    assert np.abs(slope(b)).max() < 1e-7
    assert [r.std_error for r in found] == pytest.approx(np.sqrt(np.diag(np.linalg.inv(bend))).tolist(), rel=1e-5)
    assert [r.hazard_ratio for r in found] == pytest.approx(np.exp(b / deviation).tolist())


def test_no_orders_leave_hazards_neutral(spark):
    lookup = spark.createDataFrame([(1, 0)], "customer_id long, signup_week int")
    found = hazard.lapse_hazard(hazard.order_moments(orders_of(spark, [(1, 3, 3, True)]), lookup)).collect()
    assert {tuple(r)[1:] for r in found} == {(0.0, 1.0, 1.0)}


def beta(a: float, b: float) -> float:
    return math.exp(math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b))


def test_chances_add_up_and_match_the_formula():
    p, n = np.array([1.2, 0.8, 0.6, 5.0]), 5
    kinds, ways = [], []
    for weeks in itertools.product([0, 1], repeat=n):
        kinds.append((n, sum(weeks), max([i for i, w in enumerate(weeks, 1) if w], default=0)))
    total = np.exp(future_orders.Lives(np.array(kinds)).total(p))
    assert total.sum() == pytest.approx(1)
    for (_, x, t), found in zip(kinds, total):
        want = beta(p[0] + x, p[1] + n - x) * beta(p[2], p[3] + n) + sum(
            beta(p[0] + x, p[1] + t - x + i) * beta(p[2] + 1, p[3] + t + i) for i in range(n - t))
        assert found == pytest.approx(want / beta(p[0], p[1]) / beta(p[2], p[3]))


def test_planted_parameters_and_outlooks_are_recovered(spark):
    rng, people, weeks = np.random.default_rng(2), 40_000, 30
    buy, leave = rng.beta(2.0, 3.0, people), rng.beta(1.0, 9.0, people)
    gone = rng.geometric(leave)  # the week in which they leave
    ordered = (rng.random((people, weeks + 6)) < buy[:, None]) & (np.arange(1, weeks + 7) < gone[:, None])
    past = ordered[:, :weeks]
    kinds = np.stack([np.full(people, weeks), past.sum(1), (past * np.arange(1, weeks + 1)).max(1)], axis=1)
    patterns = spark.createDataFrame([(i, *map(int, k)) for i, k in enumerate(kinds)],
                                     "customer_id long, chances int, order_weeks int, last_chance int")
    scored, fitted = future_orders.expected_future_orders(patterns)
    assert [r.value for r in fitted.collect()] == pytest.approx([2.0, 3.0, 1.0, 9.0], rel=0.15)
    rows = scored.collect()
    assert np.mean([r.active_probability for r in rows]) == pytest.approx((gone > weeks).mean(), abs=0.01)
    assert np.mean([r.expected_orders for r in rows]) == pytest.approx(ordered[:, weeks:].sum(1).mean(), abs=0.02)


def test_patterns_count_weeks_not_orders(spark):
    rows = [(1, 2, 3, True), (1, 2, 3, True), (1, 5, 3, True), (2, 9, 3, True), (3, 1, 3, True), (None, 4, 3, True), (1, None, 3, True)]
    lookup = spark.createDataFrame([(1,), (2,), (4,)], "customer_id long")
    found = {tuple(r) for r in future_orders.order_patterns(orders_of(spark, rows), lookup).collect()}
    assert found == {(1, 7, 1, 3), (2, 0, 0, 0)}
