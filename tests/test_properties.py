"""Laws that must hold for any input, checked on generated order tables."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings, strategies as st
from pyspark.sql import functions as F

from boxwise.operators import churn, experiment, lookup, model, sampling, sensitivity
from boxwise.schemas import BOX_ORDERS, SUBSCRIBERS

WEEK0 = dt.datetime(2026, 1, 5)

order_rows = st.lists(
    st.tuples(st.integers(1, 12), st.one_of(st.none(), st.integers(0, 51)),
              st.integers(2, 6), st.one_of(st.none(), st.booleans())),
    min_size=1, max_size=60)

SETTINGS = settings(max_examples=6, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])


def _orders(spark, rows):
    data = [(i + 1, c, w, m, 100.0 * m, ot, WEEK0 + dt.timedelta(hours=i))
            for i, (c, w, m, ot) in enumerate(rows)]
    return spark.createDataFrame(data, BOX_ORDERS)


def _subs(spark):
    # Made-up subscribers for customers 1..12, half enrolled, a third treated.
    rows = [(c, "B", "R", 4, c % 7, c % 2 == 0, c % 3 == 0) for c in range(1, 13)]
    return spark.createDataFrame(rows, SUBSCRIBERS)


@SETTINGS
@given(rows=order_rows, later=order_rows)
def test_features_ignore_orders_after_cutoff(spark, rows, later):
    lk = lookup.subscriber_lookup(_subs(spark))
    base = _orders(spark, rows)
    extra = [(c, 26 + (w or 0) % 26, m, ot) for c, w, m, ot in later]
    more = base.unionByName(_orders(spark, extra).withColumn("order_id", F.col("order_id") + 1000))
    a = sorted(churn.churn_features(base, lk, 25).collect())
    b = sorted(churn.churn_features(more, lk, 25).collect())
    assert a == b


@SETTINGS
@given(rows=order_rows)
def test_churn_never_rises_with_horizon(spark, rows):
    orders = _orders(spark, rows)
    prev = None
    for h in (2, 5, 10):
        labels = {r.customer_id: r.churned for r in churn.churn_labels(orders, 25, h).collect()}
        if prev is not None:
            assert all(labels[k] <= prev[k] for k in labels)
        prev = labels


@SETTINGS
@given(rows=order_rows)
def test_grid_cells_equal_single_runs(spark, rows):
    orders = _orders(spark, rows)
    lk = lookup.subscriber_lookup(_subs(spark))
    grid = {(r.cutoff, r.horizon): r for r in sensitivity.churn_sensitivity(orders).collect()}
    egrid = {(r.cutoff, r.horizon): r
             for r in sensitivity.experiment_sensitivity(orders, lk).collect()}
    for c, h in ((25, 6), (10, 2), (45, 10), (30, 3)):
        s = churn.churn_summary(churn.churn_labels(orders, c, h)).first()
        assert grid[(c, h)].active_customers == s.active_customers
        assert grid[(c, h)].churn_rate == s.churn_rate
        t = experiment.two_proportion_ztest(experiment.reorder_outcome(orders, lk, c, h)).first()
        e = egrid[(c, h)]
        assert (e.x1, e.n1, e.x2, e.n2) == (t.x1, t.n1, t.x2, t.n2)
        assert e.z == t.z


@SETTINGS
@given(rows=order_rows)
def test_reordered_is_one_minus_churned(spark, rows):
    orders = _orders(spark, rows)
    lk = lookup.subscriber_lookup(_subs(spark))
    churned = {r.customer_id: r.churned for r in churn.churn_labels(orders, 25, 6).collect()}
    for r in experiment.reorder_outcome(orders, lk, 25, 6).collect():
        assert r.reordered == 1 - churned[r.customer_id]


def test_sample_and_split_ignore_partitioning(spark):
    ids = spark.range(1, 5001).select(F.col("id").alias("customer_id"))
    a = {r.customer_id for r in sampling.sample_customers(ids, 300, 42).collect()}
    b = {r.customer_id for r in
         sampling.sample_customers(ids.repartition(13).orderBy(F.rand(3)), 300, 42).collect()}
    small = {r.customer_id for r in sampling.sample_customers(ids, 100, 42).collect()}
    assert a == b and small <= a and len(a) == 300
    labelled = ids.withColumn("churned", (F.col("customer_id") % 3 == 0).cast("int"))
    s1 = {tuple(r) for r in model.stratified_split(labelled).select("customer_id", "is_test")
          .collect()}
    s2 = {tuple(r) for r in model.stratified_split(labelled.repartition(7))
          .select("customer_id", "is_test").collect()}
    assert s1 == s2
