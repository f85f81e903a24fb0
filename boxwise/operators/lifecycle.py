"""Customer lifecycle: cohort retention, weekly subscriber flow, reorder drivers.

All three start from distinct (customer, week) pairs: a partial aggregate
that folds repeated orders (and a hot customer) map-side.  Per-customer
sequences then use windows partitioned by customer_id, whose partitions hold
at most one row per week.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F


def customer_weeks(orders: DataFrame) -> DataFrame:
    """Distinct (customer_id, week) pairs with both values present."""
    return (orders.where(F.col("customer_id").isNotNull() & F.col("week").isNotNull())
            .select("customer_id", "week").distinct())


def cohort_retention(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Per (signup_week, age_weeks): cohort size, customers ordering at that age, share."""
    cohorts = lookup.where(F.col("signup_week").isNotNull()).select("customer_id", "signup_week")
    sizes = cohorts.groupBy("signup_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    aged = (customer_weeks(orders).join(cohorts, "customer_id")
            .select("signup_week", (F.col("week") - F.col("signup_week")).alias("age_weeks"))
            .where(F.col("age_weeks") >= 0))
    active = aged.groupBy("signup_week", "age_weeks").agg(
        F.count(F.lit(1)).alias("active_customers"))
    return (active.join(sizes, "signup_week")
            .select("signup_week", "age_weeks", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


def subscriber_flow(orders: DataFrame) -> DataFrame:
    """Per week from the first to the last ordered week: new, retained,
    reactivated and lapsed customers (repeated orders count once)."""
    cw = customer_weeks(orders)
    seq = Window.partitionBy("customer_id").orderBy("week")
    flagged = cw.select("customer_id", "week",
                        F.lag("week").over(seq).alias("prev"),
                        F.lead("week").over(seq).alias("next"))
    moves = flagged.groupBy("week").agg(
        F.count(F.when(F.col("prev").isNull(), 1)).alias("new"),
        F.count(F.when(F.col("prev") == F.col("week") - 1, 1)).alias("retained"),
        F.count(F.when(F.col("prev") < F.col("week") - 1, 1)).alias("reactivated"))
    lapsed = (flagged.where(F.col("next").isNull() | (F.col("next") > F.col("week") + 1))
              .groupBy((F.col("week") + 1).alias("week"))
              .agg(F.count(F.lit(1)).alias("lapsed")))
    weeks = cw.agg(F.min("week").alias("lo"), F.max("week").alias("hi")).select(
        F.explode(F.sequence("lo", "hi")).alias("week"))
    return (weeks.join(moves, "week", "left").join(lapsed, "week", "left")
            .select("week", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                              for c in ("new", "retained", "reactivated", "lapsed")])
            .orderBy("week"))


def reorder_drivers(orders: DataFrame, lookup: DataFrame) -> DataFrame:
    """Share of customer-weeks followed by an order the next week, per
    (was_late, got_discount).  The table's last week has no next week and is
    left out; so are customers without a lookup row or with NULL got_discount."""
    base = orders.where(F.col("customer_id").isNotNull() & F.col("week").isNotNull())
    last_week = orders.agg(F.max("week")).scalar()
    late = (F.col("delivered_on_time") == F.lit(False)).cast("int")
    cw = base.groupBy("customer_id", "week").agg(
        F.coalesce(F.max(late) > 0, F.lit(False)).alias("was_late"))
    seq = Window.partitionBy("customer_id").orderBy("week")
    nxt = cw.withColumn("reordered", F.coalesce(
        F.lead("week").over(seq) == F.col("week") + 1, F.lit(False)))
    arms = lookup.where(F.col("got_discount").isNotNull()).select("customer_id", "got_discount")
    rows = nxt.where(F.col("week") < last_week).join(arms, "customer_id")
    return (rows.groupBy("was_late", "got_discount")
            .agg(F.count(F.lit(1)).alias("customer_weeks"),
                 F.count(F.when(F.col("reordered"), 1)).alias("reordered"))
            .withColumn("reorder_rate", F.col("reordered") / F.col("customer_weeks")))


_LOOKUP = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
cw AS (SELECT DISTINCT customer_id, week FROM box_orders
       WHERE customer_id IS NOT NULL AND week IS NOT NULL)
"""

# Reference SQL (DuckDB).
COHORT_RETENTION_SQL = _LOOKUP + """,
coh AS (SELECT customer_id, signup_week FROM lookup WHERE signup_week IS NOT NULL),
sizes AS (SELECT signup_week, count(*) AS cohort_size FROM coh GROUP BY signup_week),
act AS (SELECT c.signup_week, (w.week - c.signup_week) AS age_weeks,
               count(DISTINCT c.customer_id) AS active_customers
        FROM cw w JOIN coh c USING (customer_id) WHERE w.week >= c.signup_week
        GROUP BY 1, 2)
SELECT a.signup_week, a.age_weeks::INT AS age_weeks, s.cohort_size, a.active_customers,
       a.active_customers / s.cohort_size AS retention
FROM act a JOIN sizes s USING (signup_week)
"""

SUBSCRIBER_FLOW_SQL = _LOOKUP + """,
weeks AS (SELECT unnest(range(min(week), max(week) + 1))::INT AS week FROM cw),
firsts AS (SELECT customer_id, min(week) AS first_week FROM cw GROUP BY customer_id)
SELECT w.week,
  (SELECT count(*) FROM firsts f WHERE f.first_week = w.week) AS new,
  (SELECT count(*) FROM cw a JOIN cw b ON a.customer_id = b.customer_id AND b.week = a.week - 1
   WHERE a.week = w.week) AS retained,
  (SELECT count(*) FROM cw a JOIN firsts f USING (customer_id)
   WHERE a.week = w.week AND f.first_week < w.week - 1 AND NOT EXISTS
     (SELECT 1 FROM cw b WHERE b.customer_id = a.customer_id AND b.week = w.week - 1))
     AS reactivated,
  (SELECT count(*) FROM cw a WHERE a.week = w.week - 1 AND NOT EXISTS
     (SELECT 1 FROM cw b WHERE b.customer_id = a.customer_id AND b.week = w.week)) AS lapsed
FROM weeks w
"""

REORDER_DRIVERS_SQL = _LOOKUP + """,
lw AS (SELECT customer_id, week, coalesce(bool_or(delivered_on_time = false), false) AS was_late
       FROM box_orders WHERE customer_id IS NOT NULL AND week IS NOT NULL
       GROUP BY customer_id, week),
rows AS (SELECT lw.*, l.got_discount,
                EXISTS (SELECT 1 FROM cw n WHERE n.customer_id = lw.customer_id
                        AND n.week = lw.week + 1) AS reordered
         FROM lw JOIN lookup l USING (customer_id)
         WHERE l.got_discount IS NOT NULL
           AND lw.week < (SELECT max(week) FROM box_orders))
SELECT was_late, got_discount, count(*) AS customer_weeks,
       count(*) FILTER (WHERE reordered) AS reordered,
       (count(*) FILTER (WHERE reordered)) / count(*) AS reorder_rate
FROM rows GROUP BY was_late, got_discount
"""
