"""Tables that change between runs, and parameters other than the defaults."""

from __future__ import annotations

import datetime as dt

import pytest

from boxwise import jobs
from boxwise.operators.churn import churn_labels
from boxwise.operators.model import ModelFitError, fit_logistic
from boxwise.plans.orders_table import OrdersTable
from boxwise.schemas import BOX_ORDERS
from boxwise.sources import catalog
from boxwise.sources.store import source_tag

NOON = dt.datetime(2026, 2, 2, 12)


def line(spark, minutes: int):
    """One invented feed line for order 1, landed so many minutes after noon."""
    return spark.createDataFrame([("f.csv", 1, NOON + dt.timedelta(minutes=minutes), 1, 5, 3, 4, 99.0, True)],
                                 "feed_file string, line_no int, received_at timestamp, order_id long, customer_id long, "
                                 "week int, n_meals int, box_price_nok double, delivered_on_time boolean")


def test_tied_orders_stay_out_until_a_later_line_lands(spark, scratch):
    # Invented orders: the two rows of order 1 landed together and disagree.
    orders = spark.createDataFrame([(1, 5, 3, 4, 10.0, True, NOON), (1, 5, 3, 4, 10.0, False, NOON),
                                    (2, 6, 3, 4, 20.0, True, NOON)], BOX_ORDERS)
    at_once, stepwise = OrdersTable(spark, scratch + "/a"), OrdersTable(spark, scratch + "/b")
    at_once.create_from(orders, line(spark, -5))
    stepwise.create_from(orders)
    for table in (at_once, stepwise, stepwise):
        table.merge(line(spark, -5))
        assert [r.order_id for r in table.orders().collect()] == [2]
    stepwise.merge(line(spark, 5))
    assert sorted((r.order_id, r.box_price_nok) for r in stepwise.orders().collect()) == [(1, 99.0), (2, 20.0)]


def test_a_changed_folder_gets_a_new_tag(spark, scratch):
    spark.range(3).write.parquet(scratch + "/t.parquet")
    before = source_tag(spark, scratch)
    assert before == source_tag(spark, scratch) != source_tag(spark, scratch + "#sample")
    spark.range(4).write.mode("append").parquet(scratch + "/t.parquet")
    assert source_tag(spark, scratch) != before


def test_jobs_take_parameters(spark, small_dir):
    early, late = (jobs.churn_summary(spark, small_dir, cutoff=c, horizon=4).first() for c in (15, 35))
    assert early != late
    assert jobs.sample_customers(spark, small_dir, sample_size=7).count() == 7
    assert jobs.run_sql(spark, small_dir, "SELECT count(*) AS n FROM subscribers").columns == ["n"]


def test_label_scans_read_only_the_weeks_that_matter(spark, small_dir):
    plan = churn_labels(spark.read.parquet(f"{small_dir}/box_orders.parquet"), 25, 6)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(week,20)" in plan and "LessThanOrEqual(week,31)" in plan


def test_csv_times_are_utc_in_any_time_zone(spark, scratch):
    # An hour that Oslo's clocks skip.
    moment = "TIMESTAMP '2026-03-29 02:30:00 UTC'"
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Oslo")
        catalog.write_csv(spark.sql(f"SELECT {moment} AS t"), scratch + "/csv")
        assert spark.read.text(scratch + "/csv").collect()[1][0] == "2026-03-29T02:30:00.000000Z"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_a_fit_that_does_not_settle_is_refused(spark):
    rows = spark.createDataFrame([(float(i), int(i % 3 == 0)) for i in range(20)], "z_x double, churned int")
    with pytest.raises(ModelFitError):
        fit_logistic(rows, features=["x"], prefix="z_", max_iter=1)
