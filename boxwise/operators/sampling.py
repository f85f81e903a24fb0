"""A repeatable sample of exactly n customers, and the orders that belong to it.

Customers are ordered by the MD5 of ``'sample:<seed>:<customer_id>'`` and then
by id; the first n are the sample.  The order depends only on the ids, so the
sample is the same whatever the row order or partitioning, and a larger n
always contains a smaller one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.functions.ordering import hash_key
from boxwise.operators.overview import order_kpis

BUCKET_HEX = 4
# Samples of at most this many ids are broadcast to the orders; larger ones are joined by shuffling.
BROADCAST_IDS = 100_000


def sample_customers(subscribers: DataFrame, n: int = 1000, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, customers)`` distinct customer_ids, without replacement.

    Keys are uniform, so their first digits make 65,536 even buckets.  Counts
    per bucket tell which buckets hold the first n keys; only those are ranked.
    """
    keyed = (subscribers.where(F.col("customer_id").isNotNull()).select("customer_id").distinct()
             .withColumn("_key", hash_key("sample", seed, F.col("customer_id")))
             .withColumn("_b", F.substring("_key", 1, BUCKET_HEX)))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)  # one row per bucket
    buckets = (keyed.groupBy("_b").agg(F.count(F.lit(1)).alias("_n"))
               .select("_b", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
               .where(F.col("_before") < n))
    inside = Window.partitionBy("_b").orderBy("_key", "customer_id")
    return (keyed.join(F.broadcast(buckets), "_b").withColumn("_rank", F.row_number().over(inside))
            .where(F.col("_before") + F.col("_rank") <= n).select("customer_id"))


def restrict_orders(orders: DataFrame, sample: DataFrame, n: int | None = None) -> DataFrame:
    """Order rows of sampled customers, all columns unchanged, repeats kept.

    When the caller passes the sample size bound ``n`` and it is small, the
    sample is broadcast (its size is proven by ``n``); otherwise the planner
    chooses the join.
    """
    keys = F.broadcast(sample) if n is not None and n <= BROADCAST_IDS else sample
    return orders.join(keys, "customer_id", "left_semi").select(*orders.columns)


def sampled_order_kpis(orders: DataFrame, sample: DataFrame, n: int | None = None) -> DataFrame:
    """Sample size plus the headline order figures of the sampled customers."""
    kpis = order_kpis(restrict_orders(orders, sample, n))
    total = sample.agg(F.count(F.lit(1)).alias("total_customers"))
    return kpis.select(total.scalar().alias("total_customers"), "*")


_SAMPLE = """
WITH sample AS (SELECT customer_id FROM (SELECT DISTINCT customer_id FROM subscribers
                                         WHERE customer_id IS NOT NULL)
                ORDER BY md5('sample:42:' || customer_id::VARCHAR), customer_id LIMIT 1000)
"""

# Reference SQL (DuckDB) for n = 1,000 and seed 42.
SAMPLE_CUSTOMERS_SQL = _SAMPLE + "SELECT customer_id FROM sample"

RESTRICT_ORDERS_SQL = _SAMPLE + """
SELECT o.* FROM box_orders o WHERE o.customer_id IN (SELECT customer_id FROM sample)
"""

SAMPLED_ORDER_KPIS_SQL = _SAMPLE + """
SELECT (SELECT count(*) FROM sample) AS total_customers, count(*) AS total_orders,
       sum(box_price_nok) AS total_revenue_nok, avg(delivered_on_time::INT) AS on_time_rate
FROM box_orders WHERE customer_id IN (SELECT customer_id FROM sample)
"""
