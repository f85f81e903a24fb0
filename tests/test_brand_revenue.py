"""Running revenue per brand equals a recount after every batch of changes."""

from __future__ import annotations

import datetime
import random

import pytest
from pyspark.sql import functions as F

from boxwise.functions import partitions
from boxwise.operators import overview
from boxwise.schemas import BOX_ORDERS, ORDER_FEED
from boxwise.streaming.brand_revenue import BrandRevenue
from boxwise.streaming.feed_merge import StreamedOrders
from tests.compare import same_multiset, spark_rows


def at(minute: int) -> datetime.datetime:
    return datetime.datetime(2026, 2, 1, minute // 60, minute % 60)


def lookup_of(spark):
    return spark.createDataFrame([(1, "Sol"), (2, "Sol"), (3, None), (4, "Luna")], "customer_id long, brand string")


def feed_of(spark, lines: list[tuple]):
    """Feed lines from (order_id, customer_id, price, minute); all fields are text, as in landed files."""
    return spark.createDataFrame([("f.csv", n, at(minute), order, customer, "3", "4", price, "True")
                                  for n, (order, customer, price, minute) in enumerate(lines, 1)], ORDER_FEED)


def stored_orders(spark, scratch: str, rows: list[tuple]) -> StreamedOrders:
    target = StreamedOrders(spark, f"{scratch}/orders", compact_every=2)
    target.create_from(spark.createDataFrame([(o, c, 3, 4, p, True, at(m)) for o, c, p, m in rows], BOX_ORDERS))
    return target


def test_each_kind_of_change(spark, scratch):
    target = stored_orders(spark, scratch, [(1, 1, 100.0, 10), (2, 3, None, 10), (3, 4, 50.0, 10), (4, 9, 70.0, 10),
                                            (5, 1, 10.0, 10), (5, 1, 20.0, 10)])  # order 5 is in conflict
    totals = BrandRevenue(target, lookup_of(spark), f"{scratch}/totals")
    totals.start()
    assert {tuple(r) for r in totals.revenue().collect()} == {("Sol", 1, 100.0), (None, 1, None), ("Luna", 1, 50.0)}
    assert {tuple(r)[:5] for r in target.tied_rows().collect()} == {(5, 1, 3, 4, 10.0), (5, 1, 3, 4, 20.0)}
    batch = feed_of(spark, [("1", "2", "110", 20), ("3", "9", "50", 20), ("4", "3", "71.5", 20), ("5", "1", "30", 20),
                            ("6", "1", "", 20), ("1", "4", "999", 5), ("x", "1", "1", 30)])
    for _ in range(2):  # a batch that runs again changes nothing
        totals.apply_batch(batch, 0)
        assert {tuple(r) for r in totals.revenue().collect()} == {("Sol", 3, 140.0), (None, 2, 71.5)}
    assert target.tied_rows().count() == 0


@pytest.mark.parametrize("seed", [3])
def test_totals_equal_a_recount_after_every_batch(spark, scratch, seed):
    draw = random.Random(seed)
    target = stored_orders(spark, scratch, [(o, draw.randrange(6), float(draw.randrange(99)), 10) for o in range(60)])
    totals = BrandRevenue(target, lookup_of(spark), f"{scratch}/totals")
    totals.start()
    for epoch in range(4):
        lines = [(str(draw.randrange(80)), str(draw.randrange(6)), draw.choice(["", "40", "7.5"]), draw.randrange(1000))
                 for _ in range(30)]
        totals.apply_batch(feed_of(spark, lines).withColumn("feed_file", F.lit(f"{epoch}.csv")), epoch)
        assert same_multiset(spark_rows(totals.revenue()), spark_rows(overview.revenue_by_brand(target.orders(), lookup_of(spark))))


def test_a_batch_reads_stored_orders_without_sorting_them(spark, scratch):
    target = stored_orders(spark, scratch, [(o, 1, 1.0, 10) for o in range(50)])
    named = target.state(only=spark.range(3).withColumnRenamed("id", "order_id"))
    assert named.count() == 3
    plan = named._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "Sort [" not in plan, plan


def test_larger_tables_get_more_buckets(spark, scratch, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 10)
    target = stored_orders(spark, scratch, [(o, 1, 1.0, 10) for o in range(95)])
    assert target.table.buckets() == 10
    assert target.orders().count() == 95
