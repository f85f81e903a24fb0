"""Two more readings of the discount experiment: one that may be read every week, and one in money."""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

# Spread of the differences in reorder rate that the weekly test expects, squared.
EXPECTED_SPREAD = 0.08 ** 2
REVENUE_INPUTS = ["one", "plan_meals", "signup_week", "treated"]


def enrolled(lookup: DataFrame) -> DataFrame:
    """Subscribers of the experiment whose arm is known."""
    return lookup.where("in_experiment and got_discount is not null")


def discount_test_any_week(orders: DataFrame, lookup: DataFrame, horizon: int = 6, alpha: float = 0.05) -> DataFrame:
    """The reorder test after each week, with p-values that stay valid however often they are read.

    A customer's outcome is known ``horizon`` weeks after the first order: did
    they order again by then?  ``x1`` of ``n1`` customers with discount and
    ``x2`` of ``n2`` without did.  The evidence against equal arms is a mixture
    of likelihood ratios (Robbins, 1970), so the smallest p-value so far holds.
    """
    order_weeks = (orders.where("customer_id is not null and week is not null").groupBy("customer_id")
                   .agg(F.sort_array(F.collect_set("week")).alias("weeks")))  # no more than the calendar has
    first = F.col("weeks")[0]
    again = F.coalesce(F.get("weeks", F.lit(1)) <= first + horizon, F.lit(False)).cast("long")
    known = (order_weeks.join(enrolled(lookup).select("customer_id", "got_discount"), "customer_id")
             .groupBy((first + horizon).alias("week"))
             .agg(F.sum(F.when(F.col("got_discount"), again)).alias("x1"), F.count_if("got_discount").alias("n1"),
                  F.sum(F.when(~F.col("got_discount"), again)).alias("x2"), F.count_if(~F.col("got_discount")).alias("n2")))
    # One row for each week from here on.
    last = orders.agg(F.max("week").alias("last"))
    weeks = known.agg(F.min("week").alias("start")).join(last, F.col("start") <= F.col("last")).select(
        F.explode(F.sequence("start", "last")).alias("week"))
    so_far = Window.orderBy("week")
    n1, n2, x1, x2 = (F.col(c) for c in ("n1", "n2", "x1", "x2"))
    both = (n1 > 0) & (n2 > 0)
    totals = weeks.join(known, "week", "left").select(
        "week", *(F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in ("x1", "n1", "x2", "n2")))
    share = (x1 + x2) / (n1 + n2)
    tested = totals.withColumn("diff", F.when(both, F.try_divide(x1, n1) - F.try_divide(x2, n2))).withColumn(
        "v", F.when(both, share * (1 - share) * (F.try_divide(F.lit(1), n1) + F.try_divide(F.lit(1), n2))))
    v, t = F.col("v"), F.lit(EXPECTED_SPREAD)
    evidence = F.when(v > 0, F.sqrt(v / (v + t)) * F.exp(t * F.pow("diff", F.lit(2)) / (2 * v * (v + t)))).otherwise(1.0)
    p_value = F.min(F.least(F.lit(1.0), 1 / evidence)).over(so_far)
    return (tested.withColumn("p_value", p_value)
            .select("week", "x1", "n1", "x2", "n2", "diff", "p_value", (F.col("p_value") < alpha).alias("significant")))


def independent_inputs(gram: list[list[int]]) -> list[int]:
    """Places of the inputs that do not follow from earlier ones, from their exact sums of products."""
    rows, kept = [[Fraction(v) for v in row] for row in gram], []
    for i in range(len(rows)):
        if rows[i][i] == 0:
            continue
        kept.append(i)
        for j in range(i + 1, len(rows)):
            factor = rows[j][i] / rows[i][i]
            rows[j] = [a - factor * b for a, b in zip(rows[j], rows[i])]
    return kept


def discount_revenue_effect(current_orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Revenue that the discount adds per enrolled subscriber, with plan size and signup week held equal.

    Least squares with standard errors that allow for unequal spread (White,
    1980).  Two aggregates find the sums that the small equations need.  Inputs
    that are constant or follow from others are left out.  The effect is null if
    the arm itself follows from the others; with an empty arm all but
    ``customers`` is null.
    """
    spent = (current_orders.where("customer_id is not null").groupBy("customer_id")
             .agg(F.sum("box_price_nok").alias("spent")))
    rows = (enrolled(lookup).where("plan_meals is not null and signup_week is not null").join(spent, "customer_id", "left")
            .select(F.coalesce("spent", F.lit(0.0)).alias("revenue"), F.lit(1).cast("long").alias("one"),
                    F.col("plan_meals").cast("long").alias("plan_meals"), F.col("signup_week").cast("long").alias("signup_week"),
                    F.col("got_discount").cast("long").alias("treated")))
    k = len(REVENUE_INPUTS)
    pairs = [(a, b) for a in REVENUE_INPUTS for b in REVENUE_INPUTS]
    sums = rows.agg(*(F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0)) for a, b in pairs),
                    *(F.coalesce(F.sum(F.col(a) * F.col("revenue")), F.lit(0.0)) for a in REVENUE_INPUTS)).first()
    gram, products = [list(sums[i * k:i * k + k]) for i in range(k)], np.array(sums[k * k:], dtype=float)
    customers, treated = gram[0][0], gram[3][3]
    result: list[float | None] = [None] * 5
    if 0 < treated < customers:
        result[0] = float(products[3] / treated - (products[0] - products[3]) / (customers - treated))
        kept = independent_inputs(gram)
        if kept[-1] == k - 1:
            inverse = np.linalg.inv(np.array(gram, dtype=float)[np.ix_(kept, kept)])
            weights = inverse @ products[kept]
            names = [REVENUE_INPUTS[i] for i in kept]
            error = F.col("revenue") - sum((F.lit(float(w)) * F.col(c) for w, c in zip(weights, names)), F.lit(0.0))
            squares = rows.withColumn("square", error * error).agg(
                *(F.sum(F.col("square") * F.col(a) * F.col(b)) for a in names for b in names)).first()
            spread = inverse @ np.array(squares, dtype=float).reshape(len(kept), -1) @ inverse
            effect, deviation = float(weights[-1]), float(np.sqrt(max(0.0, spread[-1, -1])))
            result[1:] = [effect, deviation, effect - 1.96 * deviation, effect + 1.96 * deviation]
    return lookup.sparkSession.createDataFrame(
        [(customers, *result)], "customers long, raw_diff double, effect_nok double, std_error double, ci_low double, ci_high double")


# Reference SQL (DuckDB).
DISCOUNT_TEST_ANY_WEEK_SQL = """
WITH s AS (SELECT customer_id, any_value(got_discount) AS d, any_value(in_experiment) AS e
           FROM (SELECT DISTINCT * FROM subscribers) GROUP BY 1 HAVING count(*) = 1),
f AS (SELECT customer_id, min(week) AS f FROM box_orders WHERE week IS NOT NULL GROUP BY 1),
o AS (SELECT f + 6 AS known, d, EXISTS (SELECT 1 FROM box_orders b WHERE b.customer_id = f.customer_id
                                        AND b.week > f AND b.week <= f + 6)::INT AS r
      FROM f JOIN s USING (customer_id) WHERE e AND d IS NOT NULL),
w AS (SELECT unnest(range((SELECT min(known) FROM o), (SELECT max(week) + 1 FROM box_orders)))::INT AS week),
c AS (SELECT week, coalesce(sum(r) FILTER (d), 0)::BIGINT AS x1, count(r) FILTER (d) AS n1,
             coalesce(sum(r) FILTER (NOT d), 0)::BIGINT AS x2, count(r) FILTER (NOT d) AS n2
      FROM w JOIN o ON known <= week GROUP BY week),
v AS (SELECT *, CASE WHEN n1 > 0 AND n2 > 0 THEN x1 / n1 - x2 / n2 END AS diff,
             CASE WHEN n1 > 0 AND n2 > 0 THEN (x1 + x2) / (n1 + n2) * (1 - (x1 + x2) / (n1 + n2)) * (1 / n1 + 1 / n2) END AS v FROM c),
e AS (SELECT *, CASE WHEN v > 0 THEN sqrt(v / (v + 0.0064)) * exp(0.0064 * diff * diff / (2 * v * (v + 0.0064))) ELSE 1 END AS ev FROM v),
p AS (SELECT *, min(least(1, 1 / ev)) OVER (ORDER BY week) AS p_value FROM e)
SELECT week, x1, n1, x2, n2, diff, p_value, p_value < 0.05 AS significant FROM p
"""
