"""Churn and discount-test results for every cutoff and horizon, in one job.

Running the analysis once per (cutoff, horizon) pair would scan the orders
324 times.  Instead the orders are reduced to distinct customer-weeks and a
customer-week w, whose next ordered week is n, is expanded to the cutoffs C
for which it is the latest order at or before C while the customer is still
active: C in [w, min(w + 5, n - 1)].  That yields exactly one row per
(active customer, cutoff), at most six per customer-week, carrying n.  The
customer churns at (C, H) when n is missing or n > C + H, so every horizon
is answered from counts per (cutoff, n - C): a table of a few hundred rows
that is joined to the parameter grid.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from boxwise.operators import experiment
from boxwise.operators.churn import ACTIVE_WEEKS
from boxwise.operators.lifecycle import customer_weeks

CUTOFFS = (10, 45)
HORIZONS = (2, 10)


def parameter_grid(spark: SparkSession, cutoffs=CUTOFFS, horizons=HORIZONS) -> DataFrame:
    """Every (cutoff, horizon) pair of the inclusive ranges."""
    return (spark.range(1)
            .select(F.explode(F.sequence(F.lit(cutoffs[0]), F.lit(cutoffs[1]))).alias("cutoff"))
            .select("cutoff", F.explode(F.sequence(F.lit(horizons[0]), F.lit(horizons[1])))
                    .alias("horizon")))


def active_by_cutoff(cw: DataFrame, cutoffs=CUTOFFS, active_weeks: int = ACTIVE_WEEKS,
                     extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per (active customer, cutoff) with ``gap`` = next order week - cutoff."""
    seq = Window.partitionBy("customer_id").orderBy("week")
    nxt = F.lead("week").over(seq)
    with_next = cw.withColumn("_next", nxt)
    lo = F.greatest(F.col("week"), F.lit(cutoffs[0]))
    hi = F.least(F.col("week") + active_weeks - 1,
                 F.coalesce(F.col("_next") - 1, F.lit(cutoffs[1])), F.lit(cutoffs[1]))
    expanded = with_next.select(
        "customer_id", "_next", *extra,
        F.explode(F.when(lo <= hi, F.sequence(lo, hi))).alias("cutoff"))
    return expanded.select("customer_id", "cutoff", *extra,
                           (F.col("_next") - F.col("cutoff")).alias("gap"))


def _max_week(orders: DataFrame):
    return orders.agg(F.max("week")).scalar()


def churn_sensitivity(orders: DataFrame, cutoffs=CUTOFFS, horizons=HORIZONS) -> DataFrame:
    """Per (cutoff, horizon): active base, churners, churn rate, horizon completeness."""
    spark = orders.sparkSession
    per_gap = (active_by_cutoff(customer_weeks(orders), cutoffs)
               .groupBy("cutoff", "gap").agg(F.count(F.lit(1)).alias("n")))
    churned = F.col("gap").isNull() | (F.col("gap") > F.col("horizon"))
    res = (parameter_grid(spark, cutoffs, horizons).join(per_gap, "cutoff", "left")
           .groupBy("cutoff", "horizon")
           .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("active_customers"),
                F.coalesce(F.sum(F.when(churned, F.col("n"))), F.lit(0))
                .alias("churned_customers")))
    return res.select(
        F.col("cutoff").cast("int"), F.col("horizon").cast("int"),
        F.col("active_customers").cast("bigint"), F.col("churned_customers").cast("bigint"),
        F.try_divide(F.col("churned_customers"), F.col("active_customers")).alias("churn_rate"),
        (F.col("cutoff") + F.col("horizon") <= _max_week(orders)).alias("horizon_complete")
    ).orderBy("cutoff", "horizon")


def experiment_sensitivity(orders: DataFrame, lookup: DataFrame, cutoffs=CUTOFFS,
                           horizons=HORIZONS) -> DataFrame:
    """Per (cutoff, horizon): arm counts, z, p_value and horizon completeness.

    The enrolled subscribers are joined at the customer-week level, so the
    join's partitioning on customer_id also serves the per-customer window.
    """
    spark = orders.sparkSession
    enrolled = (lookup.where(F.col("in_experiment") == F.lit(True))
                .select("customer_id", "got_discount"))
    cw = customer_weeks(orders).join(enrolled, "customer_id")
    per_gap = (active_by_cutoff(cw, cutoffs, extra=("got_discount",))
               .groupBy("cutoff", "got_discount", "gap").agg(F.count(F.lit(1)).alias("n")))
    treated = F.col("got_discount") == F.lit(True)
    control = F.col("got_discount") == F.lit(False)
    stayed = F.col("gap").isNotNull() & (F.col("gap") <= F.col("horizon"))
    counts = (parameter_grid(spark, cutoffs, horizons).join(per_gap, "cutoff", "left")
              .groupBy("cutoff", "horizon")
              .agg(*[F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint").alias(a)
                     for a, cond in (("x1", treated & stayed), ("n1", treated),
                                     ("x2", control & stayed), ("n2", control))]))
    test = experiment.ztest_from_counts(counts, ["cutoff", "horizon"])
    return test.select(
        F.col("cutoff").cast("int"), F.col("horizon").cast("int"),
        "x1", "n1", "x2", "n2", "z", "p_value",
        (F.col("cutoff") + F.col("horizon") <= _max_week(orders)).alias("horizon_complete")
    ).orderBy("cutoff", "horizon")


_GRID = """
WITH cw AS (SELECT DISTINCT customer_id, week FROM box_orders
            WHERE customer_id IS NOT NULL AND week IS NOT NULL),
grid AS (SELECT c.cutoff, h.horizon FROM range(10, 46) c(cutoff), range(2, 11) h(horizon)),
act AS (SELECT g.cutoff, cw.customer_id FROM range(10, 46) g(cutoff)
        JOIN cw ON cw.week BETWEEN g.cutoff - 5 AND g.cutoff GROUP BY 1, 2),
nxt AS (SELECT a.cutoff, a.customer_id, min(f.week) AS next_week FROM act a
        LEFT JOIN cw f ON f.customer_id = a.customer_id AND f.week > a.cutoff GROUP BY 1, 2)
"""

# Reference SQL (DuckDB).
CHURN_SENSITIVITY_SQL = _GRID + """,
res AS (SELECT g.cutoff, g.horizon, count(n.customer_id) AS active_customers,
               count(n.customer_id) FILTER (WHERE n.next_week IS NULL
                                            OR n.next_week > g.cutoff + g.horizon)
                   AS churned_customers
        FROM grid g LEFT JOIN nxt n USING (cutoff) GROUP BY 1, 2)
SELECT cutoff::INT AS cutoff, horizon::INT AS horizon, active_customers, churned_customers,
       churned_customers / NULLIF(active_customers, 0) AS churn_rate,
       cutoff + horizon <= (SELECT max(week) FROM box_orders) AS horizon_complete
FROM res ORDER BY cutoff, horizon
"""

EXPERIMENT_SENSITIVITY_SQL = _GRID + """,
d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
arm AS (SELECT n.*, l.got_discount FROM nxt n JOIN lookup l USING (customer_id)
        WHERE l.in_experiment),
counts AS (SELECT g.cutoff, g.horizon,
       count(a.customer_id) FILTER (WHERE a.got_discount AND a.next_week <= g.cutoff + g.horizon)
           AS x1,
       count(a.customer_id) FILTER (WHERE a.got_discount) AS n1,
       count(a.customer_id) FILTER (WHERE NOT a.got_discount
                                    AND a.next_week <= g.cutoff + g.horizon) AS x2,
       count(a.customer_id) FILTER (WHERE NOT a.got_discount) AS n2
     FROM grid g LEFT JOIN arm a USING (cutoff) GROUP BY 1, 2),
t AS (SELECT *, x1 / NULLIF(n1, 0) - x2 / NULLIF(n2, 0) AS diff,
             (x1 + x2) / NULLIF(n1 + n2, 0) AS pp FROM counts),
s AS (SELECT *, sqrt(pp * (1 - pp) * (1 / NULLIF(n1, 0) + 1 / NULLIF(n2, 0))) AS se FROM t),
zt AS (SELECT *, CASE WHEN se > 0 THEN diff / se END AS z FROM s)
SELECT cutoff::INT AS cutoff, horizon::INT AS horizon, x1, n1, x2, n2, z,
       {p} AS p_value,
       cutoff + horizon <= (SELECT max(week) FROM box_orders) AS horizon_complete
FROM zt ORDER BY cutoff, horizon
""".replace("{p}", experiment.stats.NORMAL_P_DUCKDB.format(z="z"))
