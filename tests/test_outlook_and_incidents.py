"""Demand outlook and delivery incidents on hand-made orders."""

from __future__ import annotations

from fractions import Fraction
from math import comb

import pytest
from pyspark.sql import functions as F

from boxwise.functions.stats import binomial_tail
from boxwise.operators import incidents, outlook
from boxwise.schemas import BOX_ORDERS, SUBSCRIBERS


def orders_of(spark, rows: list[tuple]):
    """Order rows from (customer_id, week, on_time, copies)."""
    return spark.createDataFrame([(i, c, w, 3, 9.0, t, None) for c, w, t, n in rows for i in range(n)], BOX_ORDERS)


def subscribers_of(spark, rows: list[tuple]):
    """Lookup rows from (customer_id, brand, region)."""
    return spark.createDataFrame([(c, b, r, 3, 0, False, False) for c, b, r in rows], SUBSCRIBERS)


def test_binomial_tail_is_exact(spark):
    cases = [(k, n, p) for n in (1, 2, 7, 21, 60, 400) for p in (0.001, 0.05, 0.5, 0.93) for k in {0, 1, n // 20 + 1, n // 2, n - 1, n}]
    cases += [(0, 5, 0.0), (1, 5, 0.0), (5, 5, 1.0), (3, 5, 1.0), (6, 5, 0.5)]
    found = (spark.createDataFrame(cases, "k long, n long, p double")
             .select("k", "n", "p", binomial_tail(F.col("k"), F.col("n"), F.col("p")).alias("tail")).collect())
    for k, n, p, tail in found:
        hit = Fraction(p)
        assert tail == pytest.approx(float(sum(comb(n, i) * hit ** i * (1 - hit) ** (n - i) for i in range(k, n + 1))), abs=1e-11)


def test_binomial_tail_of_many_tries(spark):
    """Around the mean of a billion tries half of all outcomes lie on either side."""
    n, p = 10 ** 9, 0.05
    found = spark.range(1).select(binomial_tail(F.lit(n // 20), F.lit(n), F.lit(p)),
                                  1 - binomial_tail(F.lit(n // 20 + 1), F.lit(n), F.lit(p))).first()
    exactly = 1 / (2 * 3.141592653589793 * n * p * (1 - p)) ** 0.5
    assert found[0] + found[1] == pytest.approx(1 + exactly, abs=1e-9)
    assert found[0] == pytest.approx(0.5, abs=1e-4)


def test_outlook_follows_a_trend_and_fills_gaps(spark):
    growing = [(1, week, True, 10 + 3 * week) for week in range(12)]
    gap = [(2, 3, True, 4), (2, 5, True, 4), (3, 11, True, 2), (None, 40, True, 1), (9, 2, True, 1)]
    lookup = subscribers_of(spark, [(1, " SOL", "Oslo"), (2, None, "Oslo"), (3, "Ny", "Oslo")])
    brands = spark.createDataFrame([("Sol", "NO")], "brand string, country string")
    orders = orders_of(spark, growing + gap[:3] + gap[4:])
    series = {r.brand: r["values"] for r in outlook.brand_series(orders, lookup, brands).collect()}
    assert series == {"Sol": [10.0 + 3 * w for w in range(12)], None: [4.0, 0.0, 4.0] + [0.0] * 6, "Ny": [2.0]}
    found = {(r.brand, r.week): r for r in outlook.demand_outlook(orders, lookup, brands).collect()}
    assert len(found) == 18 and {week for _, week in found} == set(range(12, 18))
    assert found["Sol", 17].forecast == pytest.approx(10 + 3 * 17, abs=1.5)
    assert found["Sol", 17].high - found["Sol", 17].low > found["Sol", 12].high - found["Sol", 12].low > 0
    assert tuple(found["Ny", 14])[2:] == (2.0, None, None)
    # An order without a known customer still says which week it is.
    later = outlook.demand_outlook(orders_of(spark, growing + gap), lookup, brands)
    assert later.agg(F.min("week")).first()[0] == 41


def test_one_bad_week_is_an_incident(spark):
    rows = [(c, week, True, 19) for c in (1, 2) for week in range(20)] + [(c, week, False, 1) for c in (1, 2) for week in range(20)]
    rows += [(1, 20, False, 12), (1, 20, True, 8), (2, 20, True, 20), (3, 1, True, 5), (1, None, False, 9), (1, 3, None, 9), (8, 3, False, 9)]
    lookup = subscribers_of(spark, [(1, "Sol", "OSLO "), (2, "Sol", "oslo, ring twice"), (3, "Sol", None)])
    found = incidents.late_delivery_incidents(orders_of(spark, rows), lookup).collect()
    assert [(r.region, r.week, r.orders, r.late_orders) for r in found if r.incident] == [("Oslo", 20, 40, 12)]
    assert all(r.p_value <= r.q_value <= 1 for r in found)
    assert [(r.usual_rate, r.p_value) for r in found if r.region is None] == [(0.0, 1.0)]
