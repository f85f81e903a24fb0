"""Estimates of recent weeks whose orders are still landing.

Orders land up to some weeks after their delivery week.  How much a week's
count grew from one week of delay to the next is known from the weeks before
it; multiplied, these growth factors tell how far today's count will still
rise (the chain-ladder method of insurers).  Each cutoff uses only what had
landed by then, so the estimates can be held against the final counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

WEEK_SECONDS = 7 * 24 * 3600
FIRST_MONDAY = "2026-01-05 00:00:00+00:00"


def landed_by_delay(orders: DataFrame) -> DataFrame:
    """``landed``: orders of each ``week`` that came at most ``delay`` weeks late, for every delay seen in any week.

    An order counts once for each week it names, at its earliest landing.
    """
    first = (orders.where("week is not null").groupBy("order_id", "week")
             .agg(F.min("received_at").alias("received_at")))
    since = F.unix_seconds("received_at") - F.unix_seconds(F.lit(FIRST_MONDAY).cast("timestamp"))
    delay = F.greatest(F.floor(since / WEEK_SECONDS) - F.col("week"), F.lit(0)).cast("int")
    counts = first.groupBy("week", delay.alias("delay")).agg(F.count(F.lit(1)).alias("n"))
    # From here on there is a row for each week and delay, however many orders there are.
    longest = F.max(F.max("delay")).over(Window.partitionBy())
    grid = counts.groupBy("week").agg(longest.alias("longest")).select(
        "week", F.explode(F.sequence(F.lit(0), "longest")).alias("delay"))
    so_far = Window.partitionBy("week").orderBy("delay")
    return grid.join(counts, ["week", "delay"], "left").select(
        "week", "delay", F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("landed"))


def weekly_orders_nowcast(orders: DataFrame, first_cutoff: int = 10, last_cutoff: int = 45) -> DataFrame:
    """For each ``cutoff`` and ``week`` up to it: orders ``landed`` by then, ``expected`` in the end, and the ``final`` count."""
    landed = landed_by_delay(orders)
    by_delay = Window.partitionBy("week").orderBy("delay")

    def cutoffs(start):
        """A row for each cutoff from ``start`` on."""
        first = F.greatest(start, F.lit(first_cutoff))
        return F.explode(F.when(first <= last_cutoff, F.sequence(first, F.lit(last_cutoff)))).alias("cutoff")

    # At a cutoff, growth over one more week of delay is known from the weeks that are old enough to show it.
    shown = (landed.withColumn("next", F.lead("landed").over(by_delay)).where("next is not null")
             .select("delay", "landed", "next", cutoffs(F.col("week") + F.col("delay") + 1)))
    growth = shown.groupBy("cutoff", "delay").agg(
        F.when(F.sum("landed") > 0, F.sum("next") / F.sum("landed")).otherwise(1.0).alias("growth"))
    onwards = Window.partitionBy("cutoff", "week").orderBy(F.col("delay").desc())
    final = F.max("landed").over(Window.partitionBy("week"))
    grown = (landed.select("week", "delay", "landed", final.alias("final"), cutoffs(F.col("week")))
             .join(growth, ["cutoff", "delay"], "left")
             .withColumn("factor", F.product(F.coalesce("growth", F.lit(1.0))).over(onwards)))
    # The delay that counts at the cutoff; weeks older than the longest delay are complete.
    reached = Window.partitionBy("cutoff", "week").orderBy(F.col("delay").desc())
    return (grown.where("week + delay <= cutoff and landed > 0").withColumn("_at", F.row_number().over(reached)).where("_at = 1")
            .select("cutoff", "week", "landed", (F.col("landed") * F.col("factor")).alias("expected"), "final"))


# Reference SQL (DuckDB) for cutoffs 10 to 45.
WEEKLY_ORDERS_NOWCAST_SQL = """
WITH f AS (SELECT order_id, week, min(received_at) AS first_landed FROM box_orders WHERE week IS NOT NULL GROUP BY ALL),
o AS (SELECT week, greatest(floor((epoch_us(first_landed) - epoch_us(TIMESTAMP '2026-01-05')) / 604800e6)::INT - week, 0) AS delay FROM f),
d AS (SELECT unnest(range(0, (SELECT max(delay) + 60 FROM o)))::INT AS delay),
n AS (SELECT w.week, d.delay, (SELECT count(*) FROM o WHERE o.week = w.week AND o.delay <= d.delay) AS n
      FROM (SELECT DISTINCT week FROM o) w, d),
c AS (SELECT unnest(range(10, 46))::INT AS cutoff),
g AS (SELECT cutoff, a.delay, CASE WHEN sum(a.n) > 0 THEN sum(b.n) / sum(a.n) ELSE 1 END AS growth
      FROM c JOIN n a ON a.week <= cutoff - a.delay - 1 JOIN n b ON b.week = a.week AND b.delay = a.delay + 1 GROUP BY ALL)
SELECT cutoff, week, n AS landed,
       n * coalesce((SELECT product(growth) FROM g WHERE g.cutoff = c.cutoff AND g.delay >= c.cutoff - week), 1) AS expected,
       (SELECT count(*) FROM o WHERE o.week = n.week) AS final
FROM c JOIN n ON week <= cutoff AND delay = cutoff - week WHERE n > 0
"""
