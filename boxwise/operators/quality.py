"""Data rules the analyses assume, with a count of violations for each.

Order rules that need the subscriber side are evaluated on orders counted per
(customer_id, week, n_meals), so the join to the subscriber keys sees one row
per combination instead of one per order.  Comparisons with NULL are not
violations.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from boxwise.operators.lookup import subscriber_keys

RULES = ["no_nulls", "unique_customer_id", "unique_order_id", "order_has_customer",
         "discount_implies_enrolled", "order_not_before_signup", "one_order_per_week",
         "meals_match_plan", "no_week_gaps"]


def _any_null(df: DataFrame):
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in df.columns])


def _as_rules(row: DataFrame) -> DataFrame:
    """Turn a one-row aggregate into (rule, violations) rows, one per column."""
    pairs = ", ".join(f"'{c}', `{c}`" for c in row.columns)
    return row.selectExpr(f"stack({len(row.columns)}, {pairs}) AS (rule, violations)")


def validate_tables(subscribers: DataFrame, orders: DataFrame) -> DataFrame:
    """Nine rows: ``rule`` and ``violations`` (0 when the rule holds).

    Each aggregate below is computed once and emits its rules as rows; the
    per-(customer, week, meals) counts feed three of them through one shared
    exchange.
    """
    subs = subscribers.agg(
        F.count(F.when(_any_null(subscribers), 1)).alias("no_nulls"),
        (F.count(F.lit(1)) - F.count_distinct("customer_id")).alias("unique_customer_id"),
        F.count(F.when((F.col("got_discount") == F.lit(True))
                       & ~F.coalesce(F.col("in_experiment"), F.lit(False)), 1))
        .alias("discount_implies_enrolled"))
    ords = orders.agg(
        F.count(F.when(_any_null(orders), 1)).alias("no_nulls"),
        (F.count(F.lit(1)) - F.count_distinct("order_id")).alias("unique_order_id"))

    per_cwm = orders.groupBy("customer_id", "week", "n_meals").agg(F.count(F.lit(1)).alias("n"))
    keys = subscriber_keys(subscribers).select(
        "customer_id", F.lit(True).alias("_known"), "signup_week", "plan_meals")
    linked = per_cwm.join(keys, "customer_id", "left").agg(
        F.sum(F.when(F.col("_known").isNull(), F.col("n"))).alias("order_has_customer"),
        F.sum(F.when(F.col("week") < F.col("signup_week"), F.col("n")))
        .alias("order_not_before_signup"),
        F.sum(F.when(F.col("n_meals") != F.col("plan_meals"), F.col("n")))
        .alias("meals_match_plan"))

    per_cw = (per_cwm.where(F.col("customer_id").isNotNull() & F.col("week").isNotNull())
              .groupBy("customer_id", "week").agg(F.sum("n").alias("n")))
    repeats = per_cw.agg(F.sum(F.col("n") - 1).alias("one_order_per_week"))
    gaps = (per_cw.groupBy("customer_id")
            .agg((F.max("week") - F.min("week") + 1 != F.count(F.lit(1))).alias("_gap"))
            .agg(F.count(F.when(F.col("_gap"), 1)).alias("no_week_gaps")))

    parts = [_as_rules(df.select(*[F.col(c).cast("bigint") for c in df.columns]))
             for df in (subs, ords, linked, repeats, gaps)]
    # Global aggregates always return one row, so every rule is present.
    return reduce(DataFrame.unionByName, parts).groupBy("rule").agg(
        F.coalesce(F.sum("violations"), F.lit(0)).cast("bigint").alias("violations"))


# Reference SQL (DuckDB).
VALIDATE_TABLES_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
known AS (SELECT DISTINCT customer_id FROM subscribers),
cw AS (SELECT customer_id, week, count(*) AS n FROM box_orders
       WHERE customer_id IS NOT NULL AND week IS NOT NULL GROUP BY 1, 2),
spans AS (SELECT customer_id, max(week) - min(week) + 1 <> count(*) AS gap
          FROM cw GROUP BY customer_id)
SELECT 'no_nulls' AS rule,
  ((SELECT count(*) FROM subscribers WHERE customer_id IS NULL OR brand IS NULL
     OR region IS NULL OR plan_meals IS NULL OR signup_week IS NULL OR in_experiment IS NULL
     OR got_discount IS NULL)
   + (SELECT count(*) FROM box_orders WHERE order_id IS NULL OR customer_id IS NULL
     OR week IS NULL OR n_meals IS NULL OR box_price_nok IS NULL OR delivered_on_time IS NULL
     OR received_at IS NULL))::BIGINT AS violations
UNION ALL SELECT 'unique_customer_id',
  ((SELECT count(*) FROM subscribers) - (SELECT count(DISTINCT customer_id) FROM subscribers))::BIGINT
UNION ALL SELECT 'unique_order_id',
  ((SELECT count(*) FROM box_orders) - (SELECT count(DISTINCT order_id) FROM box_orders))::BIGINT
UNION ALL SELECT 'order_has_customer',
  (SELECT count(*) FROM box_orders o WHERE o.customer_id IS NULL
     OR o.customer_id NOT IN (SELECT customer_id FROM known WHERE customer_id IS NOT NULL))::BIGINT
UNION ALL SELECT 'discount_implies_enrolled',
  (SELECT count(*) FROM subscribers WHERE got_discount AND in_experiment IS NOT TRUE)::BIGINT
UNION ALL SELECT 'order_not_before_signup',
  (SELECT count(*) FROM box_orders o JOIN lookup l USING (customer_id)
   WHERE o.week < l.signup_week)::BIGINT
UNION ALL SELECT 'one_order_per_week', (SELECT coalesce(sum(n - 1), 0) FROM cw)::BIGINT
UNION ALL SELECT 'meals_match_plan',
  (SELECT count(*) FROM box_orders o JOIN lookup l USING (customer_id)
   WHERE o.n_meals <> l.plan_meals)::BIGINT
UNION ALL SELECT 'no_week_gaps', (SELECT count(*) FROM spans WHERE gap)::BIGINT
"""
