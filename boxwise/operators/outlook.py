"""Demand of the next weeks per brand: level, trend and the range to expect.

Each brand's weekly series is smoothed by a level and a slope that follow the
latest orders (Holt, 1957).  How fast they follow is chosen per brand, from a
grid, by the error that forecasts one week ahead would have had.  A series
has one value for each week of the calendar, so it fits into an array of one
row whatever the number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boxwise.operators.country import DIM_SQL, normalize_subscriber_text

SPEEDS = [k / 10 for k in range(1, 10)]
RANGE = 1.96  # normal deviations that hold 95% of outcomes


def brand_series(orders: DataFrame, lookup: DataFrame, brand_countries: DataFrame) -> DataFrame:
    """Per brand in its canonical spelling: ``values``, orders of each week from its first to the latest of all.

    ``last_week`` is that latest week.  Orders count if their customer has a
    lookup row; repeated rows count.  No brand is a group of its own.
    """
    dated = orders.where("week is not null")
    brands = normalize_subscriber_text(lookup, brand_countries).select("customer_id", "brand")
    # Counting per customer first folds an account that holds a large share of the orders.
    weekly = (dated.groupBy("customer_id", "week").agg(F.count("*").alias("orders")).join(brands, "customer_id")
              .groupBy("brand", "week").agg(F.sum("orders").alias("orders")))
    counted = weekly.groupBy("brand").agg(F.min("week").alias("first_week"),
                                          F.map_from_entries(F.collect_list(F.struct("week", "orders"))).alias("counts"))
    values = F.transform(F.sequence("first_week", "last_week"),
                         lambda week: F.coalesce(F.try_element_at("counts", week), F.lit(0)).cast("double"))
    latest = dated.agg(F.max("week")).scalar()
    return counted.withColumn("last_week", latest).select("brand", "last_week", values.alias("values"))


def smoothed(series: DataFrame) -> DataFrame:
    """Add the ``fit`` of each row's ``values``: ``sse``, ``alpha``, ``beta``, ``level`` and ``slope``.

    ``alpha`` and ``beta`` are the speeds with the least sum of squared errors;
    of equal ones the smaller.
    """
    def follow(alpha, beta):
        def step(state, value):
            error = value - state["level"] - state["slope"]
            return F.struct((state["sse"] + error * error).alias("sse"),
                            (state["level"] + state["slope"] + alpha * error).alias("level"),
                            (state["slope"] + alpha * beta * error).alias("slope"))
        start = F.struct(F.lit(0.0).alias("sse"), F.col("values")[0].alias("level"), F.lit(0.0).alias("slope"))
        return F.aggregate(F.slice("values", 2, F.size("values")), start, step)

    speeds = F.array(*map(F.lit, SPEEDS))
    tried = (series.withColumn("alpha", F.explode(speeds)).withColumn("beta", F.explode(speeds))
             .withColumn("state", follow(F.col("alpha"), F.col("beta"))))
    return tried.groupBy(*series.columns).agg(
        F.min(F.struct("state.sse", "alpha", "beta", "state.level", "state.slope")).alias("fit"))


def demand_outlook(orders: DataFrame, lookup: DataFrame, brand_countries: DataFrame, weeks: int = 6) -> DataFrame:
    """Forecast orders of each brand for the next ``weeks`` weeks, with the range that holds 95% of outcomes.

    ``low`` and ``high`` are NULL for a brand with a single week, which has shown no error yet.
    """
    fitted = smoothed(brand_series(orders, lookup, brand_countries))
    alpha, beta, ahead = F.col("fit.alpha"), F.col("fit.beta"), F.col("ahead")
    between = ahead - 1
    # Sum of (alpha + alpha * beta * j)**2 over the weeks j between the last one and the forecast's.
    carried = alpha * alpha * (between + beta * between * ahead + beta * beta * between * ahead * (2 * ahead - 1) / 6)
    variance = F.try_divide(F.col("fit.sse"), F.size("values") - 1)
    forecast = F.col("fit.level") + ahead * F.col("fit.slope")
    margin = RANGE * F.sqrt(variance * (1 + carried))
    return (fitted.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(weeks))))
            .select("brand", (F.col("last_week") + ahead).alias("week"), forecast.alias("forecast"),
                    (forecast - margin).alias("low"), (forecast + margin).alias("high")))


# Reference SQL (DuckDB): the weeks one after the other.
DEMAND_OUTLOOK_SQL = "WITH RECURSIVE " + DIM_SQL + """,
d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1),
brands AS (SELECT d.customer_id, nullif(coalesce(m.canon, nfc_normalize(trim(d.brand))), '') AS brand
           FROM d JOIN k USING (customer_id) LEFT JOIN dim m ON lower(nfc_normalize(trim(d.brand))) = m.bkey),
counts AS (SELECT coalesce(brand, '') AS brand, week, count(*) AS orders FROM box_orders JOIN brands USING (customer_id)
           WHERE week IS NOT NULL GROUP BY ALL),
latest AS (SELECT max(week) AS last_week FROM box_orders),
weeks AS (SELECT brand, unnest(range(min(week), (SELECT last_week FROM latest) + 1)) AS week FROM counts GROUP BY brand),
series AS (SELECT brand, w.week, coalesce(orders, 0)::DOUBLE AS y,
                  row_number() OVER (PARTITION BY brand ORDER BY w.week) AS pos
           FROM weeks w LEFT JOIN counts c USING (brand, week)),
speeds AS (SELECT i / 10 AS speed FROM range(1, 10) r(i)),
states AS (
    SELECT brand, pos, a.speed AS alpha, b.speed AS beta, y AS l, 0.0::DOUBLE AS b, 0.0::DOUBLE AS sse
    FROM series, speeds a, speeds b WHERE pos = 1
    UNION ALL
    SELECT s.brand, n.pos, alpha, beta, l + b + alpha * (y - l - b), b + alpha * beta * (y - l - b), sse + (y - l - b) ** 2
    FROM states s JOIN series n ON n.brand = s.brand AND n.pos = s.pos + 1),
ends AS (SELECT * FROM states QUALIFY row_number() OVER (PARTITION BY brand ORDER BY pos DESC, sse, alpha, beta) = 1),
ahead AS (SELECT *, l + h * b AS forecast,
                 1.96 * sqrt(sse / nullif(pos - 1, 0) * (1 + coalesce(list_sum(list_transform(range(1, h),
                     lambda j: (alpha + alpha * beta * j) ** 2)), 0))) AS margin
          FROM ends, range(1, 7) r(h))
SELECT nullif(brand, '') AS brand, (last_week + h)::INT AS week, forecast, forecast - margin AS low, forecast + margin AS high
FROM ahead, latest
"""
