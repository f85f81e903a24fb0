"""The subscriber lookup: one trustworthy row per customer_id.

Subscriber exports repeat rows and sometimes disagree about a key.  Exact
repeats count once; a key whose rows still differ is ambiguous and has no
lookup row at all.  Every job that needs a subscriber attribute joins this
lookup, never the raw export.

The check is a single ``groupBy(customer_id)`` computing the smallest and the
largest whole row: they are equal exactly when every row of the key is the
same.  That is one shuffle with map-side partial aggregation, instead of a
``distinct`` followed by a second grouping.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boxwise.schemas import SUBSCRIBER_COLUMNS

_ATTRS = [c for c in SUBSCRIBER_COLUMNS if c != "customer_id"]


def subscriber_keys(subscribers: DataFrame) -> DataFrame:
    """Per customer_id: ``ambiguous`` flag and the row (NULL when ambiguous)."""
    row = F.struct(*_ATTRS)
    bounds = (subscribers.where(F.col("customer_id").isNotNull())
              .groupBy("customer_id")
              .agg(F.min(row).alias("_lo"), F.max(row).alias("_hi")))
    same = F.col("_lo") == F.col("_hi")
    return bounds.select(
        "customer_id",
        (~same).alias("ambiguous"),
        *[F.when(same, F.col(f"_hi.{c}")).alias(c) for c in _ATTRS])


def subscriber_lookup(subscribers: DataFrame) -> DataFrame:
    """One row per unambiguous customer_id, values unchanged (NULLs kept)."""
    return (subscriber_keys(subscribers).where(~F.col("ambiguous"))
            .select(*SUBSCRIBER_COLUMNS))


def conflicting_subscribers(subscribers: DataFrame) -> DataFrame:
    """The distinct rows of every ambiguous customer_id, for the quarantine."""
    keys = subscriber_keys(subscribers).where(F.col("ambiguous")).select("customer_id")
    return subscribers.join(keys, "customer_id", "left_semi").distinct()


CLEAN_SUBSCRIBERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1)
SELECT d.* FROM d JOIN k USING (customer_id)
"""
