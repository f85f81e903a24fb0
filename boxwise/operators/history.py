"""Every version of every order, with the time during which it was the known one.

At each moment at which rows of an order land, one of them becomes the known
version: a feed line before a stored row, and of several lines the last.  If
different stored rows land at the same moment, nobody knows which is right and
the order has no version until the next row lands.  Reports of any past moment
can be repeated from the versions whose time includes it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxwise.operators.orders import MERGE_KEY, feed_candidates, order_candidates
from boxwise.schemas import ORDER_COLUMNS
from boxwise.sources.feed import PARSED_FEED_SQL

_VALUES = [c for c in ORDER_COLUMNS if c not in ("order_id", "received_at")]


def order_history(orders: DataFrame, valid_lines: DataFrame) -> DataFrame:
    """The order columns of each version, ``known_from`` and ``known_to`` (null while it is current).

    Rows move once, by order_id; moments and versions are found where they land.
    """
    stored = F.when(F.col("_source") == 0, F.struct(*_VALUES))
    moments = (order_candidates(orders.where("order_id is not null"), source=0).unionByName(feed_candidates(valid_lines))
               .repartition("order_id").groupBy("order_id", "received_at")
               .agg(F.max(F.struct(*MERGE_KEY[1:], *_VALUES)).alias("_known"), F.min(stored).alias("_low"), F.max(stored).alias("_high")))
    tied = (F.col("_known._source") == 0) & (F.col("_low") != F.col("_high"))
    later = F.lead("received_at").over(Window.partitionBy("order_id").orderBy("received_at"))
    return (moments.withColumn("known_to", later).where(~tied)
            .select("order_id", *(f"_known.{c}" for c in _VALUES), F.col("received_at").alias("known_from"), "known_to"))


def known_at(history: DataFrame, moment: Column) -> DataFrame:
    """The orders as they were known at ``moment``, with the columns of the orders table."""
    current = (F.col("known_from") <= moment) & (F.col("known_to").isNull() | (F.col("known_to") > moment))
    return history.where(current).withColumnRenamed("known_from", "received_at").select(*ORDER_COLUMNS)


# Reference SQL (DuckDB).
ORDER_HISTORY_SQL = PARSED_FEED_SQL + """,
cand AS (
  SELECT DISTINCT order_id, received_at, 0 AS src, '' AS feed_file, 0 AS line_no,
         customer_id, week, n_meals, box_price_nok, delivered_on_time
  FROM box_orders WHERE order_id IS NOT NULL
  UNION ALL
  SELECT order_id, received_at, 1, feed_file, line_no, customer_id, week, n_meals, box_price_nok, delivered_on_time
  FROM r WHERE reason IS NULL),
best AS (SELECT *, rank() OVER at_once AS rk, count(*) OVER (PARTITION BY order_id, received_at, src, feed_file, line_no) AS equal
         FROM cand WINDOW at_once AS (PARTITION BY order_id, received_at ORDER BY src DESC, feed_file DESC, line_no DESC)),
moments AS (SELECT order_id, received_at, lead(received_at) OVER (PARTITION BY order_id ORDER BY received_at) AS known_to
            FROM (SELECT DISTINCT order_id, received_at FROM cand))
SELECT order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at AS known_from, known_to
FROM best JOIN moments USING (order_id, received_at) WHERE rk = 1 AND equal = 1
"""
