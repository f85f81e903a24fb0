"""Overview figures: customer and order counts, revenue, delivery quality.

Orders are joined to subscribers only after they are aggregated per customer.
A single account can hold a large share of all order rows; map-side partial
aggregation collapses it to one row per map task before anything is shuffled,
and the join then pairs one row per customer on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boxwise.functions.display import nok_text, percent_text, thousands
from boxwise.functions.joins import join_with_hot_keys
from boxwise.schemas import ORDER_COLUMNS, SUBSCRIBER_COLUMNS


def _late():
    return F.col("delivered_on_time") == F.lit(False)


def customer_count(subscribers: DataFrame) -> DataFrame:
    """``total_customers``: distinct customer_ids, including those who never ordered."""
    return subscribers.agg(F.count_distinct("customer_id").alias("total_customers"))


def order_kpis(orders: DataFrame) -> DataFrame:
    """One row: every stored order row, revenue of non-null prices, on-time share."""
    return orders.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("box_price_nok").alias("total_revenue_nok"),
        F.avg(F.col("delivered_on_time").cast("int")).alias("on_time_rate"))


def orders_per_customer(orders: DataFrame) -> DataFrame:
    """Per non-null customer_id: row count, revenue, rated and late boxes."""
    return (orders.where(F.col("customer_id").isNotNull())
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("orders"),
                 F.sum("box_price_nok").alias("revenue_nok"),
                 F.count("delivered_on_time").alias("rated_orders"),
                 F.count(F.when(_late(), 1)).alias("late_orders")))


def _revenue_by(orders: DataFrame, lookup: DataFrame, dim: str) -> DataFrame:
    per_customer = orders_per_customer(orders)
    joined = per_customer.join(lookup.select("customer_id", dim), "customer_id")
    return (joined.groupBy(dim)
            .agg(F.sum("orders").alias("orders"), F.sum("revenue_nok").alias("revenue_nok"))
            .orderBy(F.col("revenue_nok").desc_nulls_last(), F.col(dim).asc_nulls_last()))


def revenue_by_brand(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders and revenue per stored brand value, highest revenue first."""
    return _revenue_by(orders, lookup, "brand")


def revenue_by_region(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Orders and revenue per stored region value, highest revenue first."""
    return _revenue_by(orders, lookup, "region")


def customers_by_region(subscribers: DataFrame) -> DataFrame:
    """Distinct customers per stored region value (NULL is one group), largest first."""
    return (subscribers.groupBy("region")
            .agg(F.count_distinct("customer_id").alias("customers"))
            .orderBy(F.col("customers").desc(), F.col("region").asc_nulls_last()))


def weekly_orders(orders: DataFrame) -> DataFrame:
    """Order rows per non-null week, in week order; empty weeks have no row."""
    return (orders.where(F.col("week").isNotNull())
            .groupBy("week").agg(F.count(F.lit(1)).alias("orders"))
            .orderBy("week"))


def late_rate_by_region(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Boxes, rated boxes, late boxes and late share per stored region value."""
    per_customer = orders_per_customer(orders)
    joined = per_customer.join(lookup.select("customer_id", "region"), "customer_id")
    agg = joined.groupBy("region").agg(
        F.sum("orders").alias("orders"),
        F.sum("rated_orders").alias("rated_orders"),
        F.sum("late_orders").alias("late_orders"))
    return agg.withColumn("late_rate", F.try_divide(F.col("late_orders"), F.col("rated_orders")))


def orders_with_customers(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Every order row whose customer has a lookup row, with the subscriber's attributes.

    This join cannot be pre-aggregated, so keys that hold an outsized share of
    the order rows are split off and joined map-side (see ``join_with_hot_keys``).
    """
    attrs = [c for c in SUBSCRIBER_COLUMNS if c != "customer_id"]
    joined = join_with_hot_keys(orders.where(F.col("customer_id").isNotNull()),
                                lookup, "customer_id")
    return joined.select(*ORDER_COLUMNS, *attrs)


def overview_report(subscribers: DataFrame, orders: DataFrame) -> DataFrame:
    """The headline tiles in one row, with display text (NULL text for NULL figures)."""
    customers = customer_count(subscribers)
    kpis = order_kpis(orders)
    row = kpis.select(customers.scalar().alias("total_customers"), "*")
    return row.select(
        "total_customers", "total_orders", "total_revenue_nok", "on_time_rate",
        thousands(F.col("total_customers")).alias("customers_text"),
        thousands(F.col("total_orders")).alias("orders_text"),
        nok_text(F.col("total_revenue_nok")).alias("revenue_text"),
        percent_text(F.col("on_time_rate")).alias("on_time_text"))


# Reference SQL (DuckDB) for the overview queries; tests compare with them.
CUSTOMER_COUNT_SQL = "SELECT count(DISTINCT customer_id) AS total_customers FROM subscribers"

ORDER_KPIS_SQL = """
SELECT count(*) AS total_orders, sum(box_price_nok) AS total_revenue_nok,
       avg(delivered_on_time::INT) AS on_time_rate
FROM box_orders
"""

_LOOKUP_CTE = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id))
"""

REVENUE_BY_BRAND_SQL = _LOOKUP_CTE + """
SELECT c.brand, count(*) AS orders, sum(o.box_price_nok) AS revenue_nok
FROM box_orders o JOIN lookup c ON o.customer_id = c.customer_id
GROUP BY c.brand ORDER BY revenue_nok DESC NULLS LAST, brand NULLS LAST
"""

REVENUE_BY_REGION_SQL = _LOOKUP_CTE + """
SELECT c.region, count(*) AS orders, sum(o.box_price_nok) AS revenue_nok
FROM box_orders o JOIN lookup c ON o.customer_id = c.customer_id
GROUP BY c.region ORDER BY revenue_nok DESC NULLS LAST, region NULLS LAST
"""

CUSTOMERS_BY_REGION_SQL = """
SELECT region, count(DISTINCT customer_id) AS customers FROM subscribers
GROUP BY region ORDER BY customers DESC, region NULLS LAST
"""

WEEKLY_ORDERS_SQL = """
SELECT week, count(*) AS orders FROM box_orders WHERE week IS NOT NULL
GROUP BY week ORDER BY week
"""

LATE_RATE_BY_REGION_SQL = _LOOKUP_CTE + """
SELECT c.region, count(*) AS orders, count(o.delivered_on_time) AS rated_orders,
       count(*) FILTER (WHERE NOT o.delivered_on_time) AS late_orders,
       (count(*) FILTER (WHERE NOT o.delivered_on_time))::DOUBLE
           / NULLIF(count(o.delivered_on_time), 0) AS late_rate
FROM box_orders o JOIN lookup c ON o.customer_id = c.customer_id
GROUP BY c.region
"""

ORDERS_WITH_CUSTOMERS_SQL = _LOOKUP_CTE + """
SELECT o.order_id, o.customer_id, o.week, o.n_meals, o.box_price_nok,
       o.delivered_on_time, o.received_at, c.brand, c.region, c.plan_meals,
       c.signup_week, c.in_experiment, c.got_discount
FROM box_orders o JOIN lookup c ON o.customer_id = c.customer_id
"""

OVERVIEW_REPORT_SQL = """
WITH k AS (SELECT count(*) AS total_orders, sum(box_price_nok) AS total_revenue_nok,
                  avg(delivered_on_time::INT) AS on_time_rate FROM box_orders),
c AS (SELECT count(DISTINCT customer_id) AS total_customers FROM subscribers)
SELECT c.total_customers, k.total_orders, k.total_revenue_nok, k.on_time_rate,
       format('{:,}', c.total_customers) AS customers_text,
       format('{:,}', k.total_orders) AS orders_text,
       format('{:,.0f}', k.total_revenue_nok) || ' NOK' AS revenue_text,
       format('{:.1f}', k.on_time_rate * 100) || '%' AS on_time_text
FROM k, c
"""
