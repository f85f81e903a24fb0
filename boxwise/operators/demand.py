"""Demand: weekly order series, four-week moving average and next-week forecast.

The moving average spans the last four *observed* series rows (a row frame,
no gap filling), so it is NULL for the first three rows and the forecast is
NULL with fewer than four rows.  The series holds one row per week, so the
ordered window over it is tiny whatever the size of the order table; the
order rows themselves are only ever reduced by a partial aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.operators.overview import weekly_orders

WINDOW = 4


def moving_average(weekly: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add ``moving_avg_4w``: mean of this row and the ``window - 1`` rows before it."""
    frame = Window.orderBy("week").rowsBetween(-(window - 1), 0)
    return (weekly.select("week", "orders",
                          F.when(F.count(F.lit(1)).over(frame) == window,
                                 F.avg("orders").over(frame)).alias("moving_avg_4w"))
            .orderBy("week"))


def _last_rows(series: DataFrame, keys: list[str], window: int) -> DataFrame:
    spec = Window.partitionBy(*keys) if keys else Window
    order = spec.orderBy(F.col("week").desc())
    return series.withColumn("_pos", F.row_number().over(order))


def forecast_next_week(weekly: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row: the week after the last observed one and the last moving average."""
    ranked = _last_rows(weekly, [], window)
    recent = F.col("_pos") <= window
    return ranked.agg(
        (F.max("week") + 1).alias("week"),
        F.when(F.count(F.when(recent, 1)) == window,
               F.avg(F.when(recent, F.col("orders")))).alias("forecast"))


def demand_forecast_report(orders: DataFrame, window: int = WINDOW) -> DataFrame:
    """Weekly actuals with their moving average plus one forecast row."""
    weekly = weekly_orders(orders)
    actual = moving_average(weekly, window).select(F.lit("actual").alias("kind"), "*")
    fc = (forecast_next_week(weekly, window).where(F.col("week").isNotNull())
          .select(F.lit("forecast").alias("kind"), "week",
                  F.lit(None).cast("bigint").alias("orders"),
                  F.col("forecast").alias("moving_avg_4w")))
    return actual.unionByName(fc)


def brand_demand_forecast(orders: DataFrame, lookup: DataFrame, window: int = WINDOW) -> DataFrame:
    """Next-week forecast per stored brand value from its own weekly series.

    Orders are first counted per (customer, week), which folds a hot customer
    map-side, then joined to the lookup and summed per (brand, week).
    """
    per_cw = (orders.where(F.col("customer_id").isNotNull() & F.col("week").isNotNull())
              .groupBy("customer_id", "week").agg(F.count(F.lit(1)).alias("n")))
    series = (per_cw.join(lookup.select("customer_id", "brand"), "customer_id")
              .groupBy("brand", "week").agg(F.sum("n").alias("orders")))
    ranked = _last_rows(series, ["brand"], window)
    recent = F.col("_pos") <= window
    return ranked.groupBy("brand").agg(
        (F.max("week") + 1).alias("week"),
        F.when(F.count(F.when(recent, 1)) == window,
               F.avg(F.when(recent, F.col("orders")))).alias("forecast"))


def approx_weekly_active_customers(orders: DataFrame, lg_entries: int = 14) -> DataFrame:
    """Distinct ordering customers per week, estimated with mergeable theta sketches.

    A sketch counts up to about 2**lg_entries customers exactly and estimates
    more with a relative error of about 0.8% at 14.  A week whose orders have no
    customer has 0.
    """
    return (orders.where(F.col("week").isNotNull()).groupBy("week")
            .agg(F.theta_sketch_estimate(F.theta_sketch_agg("customer_id", lg_entries)).cast("bigint").alias("customers"))
            .orderBy("week"))


def forecast_backtest(weekly: DataFrame, longest: int = 12) -> DataFrame:
    """Error of the moving-average forecast in past weeks, for windows of 1 to ``longest`` rows.

    Every window is tested on the same weeks: those with at least ``longest``
    series rows before them.  The means are NULL when there is no such week.
    """
    order = Window.orderBy("week")
    windows = range(1, longest + 1)
    past = weekly.select(
        "orders", F.row_number().over(order).alias("_pos"),
        *[(F.avg("orders").over(order.rowsBetween(-k, -1)) - F.col("orders")).alias(f"_e{k}") for k in windows])
    tested = past.where(F.col("_pos") > longest)
    share = F.lit(100.0) / F.col("orders")
    totals = tested.agg(F.count(F.lit(1)).alias("weeks_tested"), *[
        F.struct(F.lit(k).alias("window_weeks"), F.avg(f"_e{k}").alias("mean_error"),
                 F.avg(F.abs(f"_e{k}")).alias("mean_abs_error"),
                 F.avg(F.abs(f"_e{k}") * share).alias("mean_abs_pct_error")).alias(f"_w{k}") for k in windows])
    return (totals.select("weeks_tested", F.explode(F.array(*[f"_w{k}" for k in windows])).alias("_w"))
            .select("_w.window_weeks", "weeks_tested", "_w.mean_error", "_w.mean_abs_error", "_w.mean_abs_pct_error"))


_WEEKLY = """
WITH weekly AS (SELECT week, count(*) AS orders FROM box_orders WHERE week IS NOT NULL
                GROUP BY week),
ma AS (SELECT week, orders,
              CASE WHEN count(*) OVER w = 4 THEN avg(orders) OVER w END AS moving_avg_4w
       FROM weekly WINDOW w AS (ORDER BY week ROWS BETWEEN 3 PRECEDING AND CURRENT ROW)),
last4 AS (SELECT * FROM weekly ORDER BY week DESC LIMIT 4),
fc AS (SELECT (SELECT max(week) + 1 FROM weekly) AS week,
              CASE WHEN count(*) = 4 THEN avg(orders) END AS forecast FROM last4)
"""

# Reference SQL (DuckDB).
MOVING_AVERAGE_SQL = _WEEKLY + "SELECT * FROM ma ORDER BY week"

FORECAST_NEXT_WEEK_SQL = _WEEKLY + "SELECT week::INT AS week, forecast FROM fc"

DEMAND_FORECAST_REPORT_SQL = _WEEKLY + """
SELECT 'actual' AS kind, week, orders, moving_avg_4w FROM ma
UNION ALL
SELECT 'forecast', week::INT, NULL, forecast FROM fc WHERE week IS NOT NULL
"""

BRAND_DEMAND_FORECAST_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
series AS (SELECT l.brand, o.week, count(*) AS orders
           FROM box_orders o JOIN lookup l USING (customer_id)
           WHERE o.week IS NOT NULL GROUP BY l.brand, o.week),
ranked AS (SELECT *, row_number() OVER (PARTITION BY brand ORDER BY week DESC) AS pos
           FROM series)
SELECT brand, (max(week) + 1)::INT AS week,
       CASE WHEN count(*) FILTER (WHERE pos <= 4) = 4
            THEN avg(orders) FILTER (WHERE pos <= 4) END AS forecast
FROM ranked GROUP BY brand
"""

FORECAST_BACKTEST_SQL = """
WITH weekly AS (SELECT week, count(*) AS orders, row_number() OVER (ORDER BY week) AS pos
                FROM box_orders WHERE week IS NOT NULL GROUP BY week),
errors AS (SELECT k, t.week, t.orders, avg(p.orders) - t.orders AS error
           FROM range(1, 13) w(k) JOIN weekly t ON t.pos > 12
           JOIN weekly p ON p.pos BETWEEN t.pos - k AND t.pos - 1
           GROUP BY k, t.week, t.orders)
SELECT w.k::INT AS window_weeks, count(error) AS weeks_tested, avg(error) AS mean_error,
       avg(abs(error)) AS mean_abs_error, avg(100 * abs(error) / orders) AS mean_abs_pct_error
FROM range(1, 13) w(k) LEFT JOIN errors USING (k) GROUP BY w.k
"""
