"""A nine-customer fixture, invented for the test, with expected values worked out by hand.

Cutoff 25, horizon 6: active weeks 20..25, lookback 18..25, horizon 26..31.
Customer 1: week 18 is in the lookback, week 17 is not but counts in avg_meals.
Customer 2: week 20 is just active, week 32 just past the horizon.
Customer 3: week 19 is just inactive, so its week 26 order is ignored.
Customer 4: two orders in one week; week 31 is just inside the horizon.
Customer 5: an order at the cutoff is history; active but not enrolled.
Customer 6: signs up after the cutoff.  Customer 7: no orders.
Customers 8 and 9: a plain reorder and a plain churn.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from boxwise.operators import (churn, demand, experiment, lifecycle, lookup, overview,
                               sampling)
from boxwise.schemas import BOX_ORDERS, SUBSCRIBERS

SUBS = [
    (1, "A", "north", 3, 17, True, True),
    (2, "A", "south", 4, 19, True, False),
    (3, "B", "north", 5, 19, True, True),
    (4, "B", "east", 3, 24, True, False),
    (5, "C", "east", 4, 25, False, False),
    (6, "C", "south", 5, 27, True, True),
    (7, "D", "west", 3, 10, True, False),
    (8, "A", "north", 4, 22, True, True),
    (9, "B", "south", 5, 22, True, False),
]

ORDERS = [
    (1, 1, 17, 5, 500.0, False), (2, 1, 18, 3, 300.0, False), (3, 2, 19, 4, 400.0, True),
    (4, 3, 19, 5, 500.0, True), (5, 2, 20, 4, 400.0, False), (6, 8, 22, 4, 400.0, True),
    (7, 9, 22, 5, 500.0, True), (8, 4, 24, 3, 300.0, True), (9, 4, 24, 5, 500.0, True),
    (10, 1, 25, 3, 300.0, True), (11, 5, 25, 4, 400.0, False), (12, 1, 26, 3, 300.0, True),
    (13, 3, 26, 5, 500.0, True), (14, 6, 27, 5, 500.0, True), (15, 8, 28, 4, 400.0, True),
    (16, 4, 31, 3, 300.0, True), (17, 2, 32, 4, 400.0, True),
]

WEEK0 = dt.datetime(2026, 1, 5, 12, 0, 0)


@pytest.fixture(scope="module")
def tables(spark):
    subs = spark.createDataFrame(SUBS, SUBSCRIBERS)
    rows = [(*o, WEEK0 + dt.timedelta(weeks=o[2])) for o in ORDERS]
    orders = spark.createDataFrame(rows, BOX_ORDERS)
    return subs, orders, lookup.subscriber_lookup(subs)


def test_features_and_labels(tables):
    subs, orders, lk = tables
    got = {r[0]: tuple(r[1:]) for r in
           churn.churn_training_table(orders, lk, 25, 6).collect()}
    want = {1: (0, 2, 1, 8, 11 / 3, 0), 2: (5, 2, 1, 6, 4.0, 1), 4: (1, 2, 0, 1, 4.0, 0),
            5: (0, 1, 1, 0, 4.0, 1), 8: (3, 1, 0, 3, 4.0, 0), 9: (3, 1, 0, 3, 5.0, 1)}
    assert got.keys() == want.keys()
    for k, row in want.items():
        assert got[k][:4] == row[:4] and got[k][5] == row[5]
        assert got[k][4] == pytest.approx(row[4])


def test_overview_figures(tables):
    subs, orders, lk = tables
    assert overview.customer_count(subs).first()[0] == 9
    k = overview.order_kpis(orders).first()
    assert (k.total_orders, k.total_revenue_nok) == (17, 6900.0)
    assert k.on_time_rate == pytest.approx(13 / 17)
    assert [tuple(r) for r in overview.revenue_by_brand(orders, lk).collect()] == \
        [("A", 9, 3400.0), ("B", 6, 2600.0), ("C", 2, 900.0)]
    assert [tuple(r) for r in overview.revenue_by_region(orders, lk).collect()] == \
        [("north", 8, 3200.0), ("south", 5, 2200.0), ("east", 4, 1500.0)]
    assert [tuple(r) for r in overview.customers_by_region(subs).collect()] == \
        [("north", 3), ("south", 3), ("east", 2), ("west", 1)]


def test_weekly_series_and_forecast(tables):
    _, orders, _ = tables
    weekly = overview.weekly_orders(orders)
    ma = demand.moving_average(weekly).collect()
    assert [r.week for r in ma] == [17, 18, 19, 20, 22, 24, 25, 26, 27, 28, 31, 32]
    assert [r.orders for r in ma] == [1, 1, 2, 1, 2, 2, 2, 2, 1, 1, 1, 1]
    assert [r.moving_avg_4w for r in ma] == \
        [None, None, None, 1.25, 1.5, 1.75, 1.75, 2.0, 1.75, 1.5, 1.25, 1.0]
    fc = demand.forecast_next_week(weekly).first()
    assert (fc.week, fc.forecast) == (33, 1.0)


def test_churn_summary(tables):
    _, orders, _ = tables
    s = churn.churn_summary(churn.churn_labels(orders, 25, 6)).first()
    assert (s.active_customers, s.churn_rate) == (6, 0.5)


def test_ztest(tables):
    _, orders, lk = tables
    t = experiment.two_proportion_ztest(experiment.reorder_outcome(orders, lk, 25, 6)).first()
    assert (t.x1, t.n1, t.x2, t.n2) == (2, 2, 1, 3)
    assert t.p_pool == pytest.approx(0.6)
    assert t.se == pytest.approx(0.447214, abs=1e-6)
    assert t.z == pytest.approx(1.490712, abs=1e-6)
    assert t.p_value == pytest.approx(0.136037, abs=1e-6)


def test_sample_of_four(tables):
    subs, _, _ = tables
    got = {r.customer_id for r in sampling.sample_customers(subs, 4, 42).collect()}
    assert got == {2, 3, 9, 6}


def test_reorder_drivers(tables):
    _, orders, lk = tables
    got = {(r.was_late, r.got_discount): (r.customer_weeks, r.reordered)
           for r in lifecycle.reorder_drivers(orders, lk).collect()}
    assert got == {(False, False): (4, 1), (False, True): (7, 1),
                   (True, False): (2, 0), (True, True): (2, 1)}


def test_cohort_retention(tables):
    _, orders, lk = tables
    got = [(r.age_weeks, r.active_customers) for r in
           lifecycle.cohort_retention(orders, lk).where(F.col("signup_week") == 19)
           .orderBy("age_weeks").collect()]
    assert got == [(0, 2), (1, 1), (7, 1), (13, 1)]


def test_subscriber_flow(tables):
    _, orders, _ = tables
    rows = {r.week: r for r in lifecycle.subscriber_flow(orders).collect()}
    w26 = rows[26]
    assert (w26.new, w26.retained, w26.reactivated, w26.lapsed) == (0, 1, 1, 1)
    assert sorted(rows) == list(range(17, 33))
    for w, r in rows.items():
        ordering = sum(1 for o in {(c, wk) for _, c, wk, *_ in ORDERS} if o[1] == w)
        assert r.new + r.retained + r.reactivated == ordering


def test_data_rules(tables):
    from boxwise.operators.quality import RULES, validate_tables
    subs, orders, _ = tables
    got = {r.rule: r.violations for r in validate_tables(subs, orders).collect()}
    assert set(got) == set(RULES)
    # Customer 4 orders twice in week 24; orders 1 and 9 differ from the plan;
    # customers 1, 2, 3, 4 and 8 skip weeks.
    assert got == {"no_nulls": 0, "unique_customer_id": 0, "unique_order_id": 0,
                   "order_has_customer": 0, "discount_implies_enrolled": 0,
                   "order_not_before_signup": 0, "one_order_per_week": 1,
                   "meals_match_plan": 2, "no_week_gaps": 5}


def test_churn_by_brand(tables):
    _, orders, lk = tables
    got = {r.brand: (r.active_customers, r.churned_customers, r.churn_rate)
           for r in churn.churn_by_brand(churn.churn_labels(orders, 25, 6), lk).collect()}
    assert got == {"A": (3, 1, 1 / 3), "B": (2, 1, 0.5), "C": (1, 1, 1.0)}


def test_late_rate_by_region(tables):
    _, orders, lk = tables
    got = {r.region: (r.orders, r.rated_orders, r.late_orders, r.late_rate)
           for r in overview.late_rate_by_region(orders, lk).collect()}
    assert got == {"north": (8, 8, 2, 0.25), "south": (5, 5, 1, 0.2), "east": (4, 4, 1, 0.25)}


def test_brand_forecasts(tables):
    _, orders, lk = tables
    got = {r.brand: (r.week, r.forecast)
           for r in demand.brand_demand_forecast(orders, lk).collect()}
    assert got == {"A": (33, 1.0), "B": (32, 1.25), "C": (28, None)}
