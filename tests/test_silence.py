"""Silence alerts over files that land one by one, with late rows and restarts."""

from __future__ import annotations

import random

import pytest

from boxwise.schemas import BOX_ORDERS
from boxwise.streaming import order_streams, silence


def land(spark, folder: str, rows: list[tuple]) -> None:
    """Add one file of (customer_id, week) rows."""
    values = [(i, customer, week, 3, 300.0, True, None) for i, (customer, week) in enumerate(rows)]
    spark.createDataFrame(values, BOX_ORDERS).coalesce(1).write.mode("append").parquet(folder)


def catch_up(spark, base: str) -> None:
    orders = order_streams.order_rows_stream(spark, f"{base}/landing", max_files_per_trigger=1)
    silence.start_silence_alerts(orders, f"{base}/alerts", f"{base}/checkpoint").awaitTermination()


def standing(spark, base: str) -> set[tuple]:
    return set(map(tuple, silence.standing_alerts(spark, f"{base}/alerts").collect()))


def test_alerts_are_raised_changed_and_withdrawn(spark, scratch):
    land(spark, f"{scratch}/landing", [(1, 0), (2, 0), (2, 0), (None, 5), (3, None)])
    catch_up(spark, scratch)
    assert standing(spark, scratch) == set()
    land(spark, f"{scratch}/landing", [(None, 6)])  # the clock alone decides
    catch_up(spark, scratch)
    assert standing(spark, scratch) == {(1, 0, 6, None), (2, 0, 6, None)}
    land(spark, f"{scratch}/landing", [(1, 9), (2, 8), (2, 9)])
    catch_up(spark, scratch)
    assert standing(spark, scratch) == {(1, 0, 6, 9), (2, 0, 6, 8)}
    land(spark, f"{scratch}/landing", [(1, 3), (2, 7)])  # both landed late; one fills the gap
    catch_up(spark, scratch)
    assert standing(spark, scratch) == {(2, 0, 6, 7)}
    log = [r for r in silence.silence_changes(spark, f"{scratch}/alerts").collect() if r.customer_id == 1]
    assert [r.standing for r in sorted(log, key=lambda r: r.epoch)] == [True, True, False]


@pytest.mark.parametrize("seed", [1, 2])
def test_any_landing_order_ends_alike(spark, scratch, seed):
    draw = random.Random(seed)
    rows = [(customer, week) for customer in range(40) for week in range(30) if draw.random() < 0.15]
    draw.shuffle(rows)
    for part in range(4):
        land(spark, f"{scratch}/landing", rows[part::4])
        if part != 1:
            catch_up(spark, scratch)
    latest, want = max(week for _, week in rows), set()
    for customer in range(40):
        weeks = sorted({week for c, week in rows if c == customer})
        want |= {(customer, week, week + 6, back) for week, back in zip(weeks, [*weeks[1:], None])
                 if latest >= week + 6 and (back is None or back > week + 6)}
    assert standing(spark, scratch) == want


def test_weeks_far_apart(spark, scratch):
    land(spark, f"{scratch}/landing", [(1, -3), (1, 2), (1, 58), (1, 62), (2, 57), (2, 130)])
    catch_up(spark, scratch)
    assert standing(spark, scratch) == {(1, 2, 8, 58), (1, 62, 68, None), (2, 57, 63, 130)}
    land(spark, f"{scratch}/landing", [(2, 61), (1, 119)])
    catch_up(spark, scratch)
    assert standing(spark, scratch) == {(1, 2, 8, 58), (1, 62, 68, 119), (1, 119, 125, None), (2, 61, 67, 130)}


def test_customers_are_followed_without_a_python_call_for_each(spark):
    orders = spark.createDataFrame([(1, 3), (2, None)], "customer_id long, week int")
    changes = silence.alert_changes(silence.order_weeks(orders).selectExpr("*", "0 as epoch"), 0)
    plan = changes._jdf.queryExecution().toString()
    assert "Pandas" not in plan and "Python" not in plan and "Arrow" not in plan
