"""Towns and weeks whose deliveries broke down, told apart from bad luck."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.functions.stats import binomial_tail
from boxwise.functions.text import canonical_region
from boxwise.operators.country import NORMALIZE_SUBSCRIBER_TEXT_SQL
from boxwise.operators.lookup import CLEAN_SUBSCRIBERS_SQL
from boxwise.operators.orders import CLEAN_BOX_ORDERS_SQL


def late_delivery_incidents(orders: DataFrame, lookup: DataFrame, alpha: float = 0.05) -> DataFrame:
    """Late boxes of each town and week against the town's usual share, from current ``orders``.

    ``p_value`` is the chance of at least that many late boxes if each were late
    with the usual share.  Many towns and weeks are tested at once, so
    ``q_value`` bounds the share of false alarms among all rows that are at
    least as unlikely (Benjamini and Hochberg, 1995).  Orders without a week, a
    delivery mark or a known customer are left out; no town is one of its own.
    """
    towns = lookup.select("customer_id", canonical_region(F.col("region")).alias("region"))
    # Counting per customer first folds an account that holds a large share of the orders.
    per_customer = (orders.where("week is not null and delivered_on_time is not null").groupBy("customer_id", "week")
                    .agg(F.count("*").alias("orders"), F.count_if(~F.col("delivered_on_time")).alias("late_orders")))
    weekly = (per_customer.join(towns, "customer_id").groupBy("region", "week")
              .agg(F.sum("orders").alias("orders"), F.sum("late_orders").alias("late_orders")))
    town = Window.partitionBy("region")
    tested = (weekly.withColumn("usual_rate", F.sum("late_orders").over(town) / F.sum("orders").over(town))
              .withColumn("p_value", binomial_tail(F.col("late_orders"), F.col("orders"), F.col("usual_rate"))))
    # From here on there is one row for each town and week, however many orders there are.
    as_unlikely = F.count("*").over(Window.orderBy("p_value"))
    ranked = tested.withColumn("bound", F.col("p_value") * (F.count("*").over(Window.partitionBy()) / as_unlikely))
    q_value = F.min("bound").over(Window.orderBy(F.col("p_value").desc()))
    return (ranked.withColumn("q_value", q_value).withColumn("incident", F.col("q_value") < alpha).drop("bound"))


# Reference SQL (DuckDB): the chances summed term by term.
LATE_DELIVERY_INCIDENTS_SQL = f"""
WITH current AS ({CLEAN_BOX_ORDERS_SQL}),
known AS ({CLEAN_SUBSCRIBERS_SQL}),
spelled AS ({NORMALIZE_SUBSCRIBER_TEXT_SQL.replace("FROM subscribers", "FROM known")}),
weekly AS (SELECT region, week, count(*) AS orders, count(*) FILTER (WHERE NOT delivered_on_time) AS late_orders
           FROM current JOIN spelled USING (customer_id)
           WHERE week IS NOT NULL AND delivered_on_time IS NOT NULL GROUP BY region, week),
usual AS (SELECT *, sum(late_orders) OVER t / sum(orders) OVER t AS usual_rate FROM weekly WINDOW t AS (PARTITION BY region)),
tested AS (SELECT *, CASE WHEN late_orders = 0 OR usual_rate = 1 THEN 1.0 ELSE list_sum(list_transform(
               range(late_orders, orders + 1), lambda i: exp(lgamma(orders + 1) - lgamma(i + 1) - lgamma(orders - i + 1)
                   + i * ln(usual_rate) + (orders - i) * ln(1 - usual_rate)))) END AS p_value FROM usual),
bounds AS (SELECT round(p_value, 12) AS p, count(*) AS n FROM tested GROUP BY p),
ranks AS (SELECT p, p * sum(n) OVER () / sum(n) OVER (ORDER BY p) AS bound FROM bounds),
least AS (SELECT p, min(bound) OVER (ORDER BY p DESC) AS q_value FROM ranks)
SELECT region, week, orders, late_orders, usual_rate, p_value, q_value, q_value < 0.05 AS incident
FROM tested JOIN least ON p = round(p_value, 12)
"""
