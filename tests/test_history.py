"""Order versions against repeated merges, and nowcasts of made-up delays."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from boxwise.operators import history, nowcast, orders as ords
from boxwise.schemas import BOX_ORDERS, ORDER_COLUMNS
from tests.compare import same_multiset, spark_rows

START = dt.datetime(2026, 1, 5, tzinfo=dt.timezone.utc)


def test_any_past_moment_can_be_repeated(spark):
    draw = random.Random(9)

    def rows(n: int) -> list[tuple]:
        return [(draw.randrange(12), draw.choice([None, 1, 2]), 3, draw.choice([3, 4]), draw.choice([None, 9.0]), True,
                 START + dt.timedelta(hours=draw.randrange(8))) for _ in range(n)]

    stored = spark.createDataFrame(rows(60) * 2, BOX_ORDERS)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in BOX_ORDERS)
    lines = spark.createDataFrame([("f", i, *r) for i, r in enumerate(rows(40))], f"feed_file string, line_no int, {columns}")
    versions = history.order_history(stored, lines)
    versions.cache()
    for hour in range(9):
        moment = F.lit(START + dt.timedelta(hours=hour))
        known = ords.order_candidates(stored, 0).unionByName(ords.feed_candidates(lines)).where(F.col("received_at") <= moment)
        want = ords.merged_orders(ords.merge_candidates(known))
        assert same_multiset(spark_rows(history.known_at(versions, moment)), spark_rows(want.select(*ORDER_COLUMNS)))


@pytest.mark.parametrize("late", [(0.5, 0.3, 0.2), (1.0,)])
def test_known_delays_are_recovered(spark, late):
    rows = [(week * 1000 + i, 1, week, 3, 9.0, True, START + dt.timedelta(weeks=week + delay, days=2))
            for week in range(30) for i, delay in enumerate(d for d, share in enumerate(late) for _ in range(int(100 * share)))]
    found = nowcast.weekly_orders_nowcast(spark.createDataFrame(rows, BOX_ORDERS), 10, 29).collect()
    assert len(found) == sum(cutoff + 1 for cutoff in range(10, 30))
    for r in found:
        assert r.landed == round(100 * sum(late[:r.cutoff - r.week + 1])) and r.final == 100
        assert r.expected == pytest.approx(100)
