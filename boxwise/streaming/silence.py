"""Alerts for subscribers who fall silent, raised while their orders keep landing.

The clock is the latest delivery week that any landed row names.  A customer
who ordered in week w and not in the six weeks after it gets an alert once the
clock reaches w + 6, so no further row of that customer is needed.  A row that
lands late may fill the gap; the alert is then withdrawn.

Each batch stores the weeks in which its customers ordered, never its rows: a
customer has one number for every 60 weeks, with a bit for each week.  Together
with the weeks of earlier batches they tell which alerts stood before the batch
and which stand after it.  A batch that runs again finds its weeks stored and
comes to the same changes.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwise.functions.partitions import partitions_for
from boxwise.streaming.order_streams import trigger_options
from boxwise.streaming.sinks import committed_epochs, new_attempt

SILENT_WEEKS = 6
# Weeks that one number holds, all below its sign.
SPAN = 60
WEEKS = "customer_id long, span int, weeks long, latest int"
ALERTS = "customer_id long, last_order_week int, alert_week int, returned_week int, standing boolean"


def order_weeks(orders: DataFrame) -> DataFrame:
    """``WEEKS`` of order rows: each customer's order weeks as bits, and the latest of them; a null customer counts too."""
    return (orders.where("week is not null")
            .groupBy("customer_id", F.expr(f"cast(floor(week / {SPAN}) as int)").alias("span"))
            .agg(F.bit_or(F.expr(f"shiftleft(1L, pmod(week, {SPAN}))")).alias("weeks"), F.max("week").alias("latest")))


def _first(bits: Column) -> Column:
    """Position of the lowest bit; null if there is none."""
    return F.when(bits != 0, F.bit_count(bits.bitwiseAND(-bits) - 1))


def _silences(bits: Column) -> Column:
    """The bits that none of the next six follows."""
    return bits.bitwiseAND(F.bitwise_not(reduce(Column.bitwiseOR, [F.shiftright(bits, n + 1) for n in range(SILENT_WEEKS)])))


def alert_changes(weeks: DataFrame, epoch: int) -> DataFrame:
    """Alerts raised, changed or withdrawn (``standing`` false) by batch ``epoch``.

    ``weeks`` are the ``WEEKS`` of this batch and all before it, with their ``epoch``.
    """
    earlier = F.col("epoch") < epoch
    clocks = weeks.agg(F.max(F.when(earlier, F.col("latest"))), F.max("latest")).first()
    clock = dict(zip(("old", "now"), (F.lit(c).cast("int") for c in clocks)))
    spans = (weeks.where("customer_id is not null")
             .repartition(partitions_for(weeks), "customer_id").groupBy("customer_id", "span")
             .agg(F.coalesce(F.bit_or(F.when(earlier, F.col("weeks"))), F.lit(0)).alias("old"), F.bit_or("weeks").alias("now")))
    later = Window.partitionBy("customer_id").orderBy("span").rowsBetween(1, Window.unboundedFollowing)
    start = F.col("span") * SPAN
    spans = spans.select("*", *[F.min(start + _first(F.col(c))).over(later).alias(f"{c}_later") for c in clock])
    spans = spans.withColumn("_silent", _silences(F.col("old")).bitwiseOR(_silences(F.col("now"))))
    bits = F.explode(F.sequence(F.lit(0), F.lit(SPAN - 1)))
    found = spans.withColumn("_bit", bits).where(F.getbit("_silent", F.col("_bit")) == 1)
    week = start + F.col("_bit")
    found = found.select("customer_id", week.alias("last_order_week"), (week + SILENT_WEEKS).alias("alert_week"), *[
        F.struct((F.getbit(c, F.col("_bit")) == 1).alias("ordered"),
                 F.coalesce(week + 1 + _first(F.expr(f"shiftright({c}, _bit + 1)")), F.col(f"{c}_later")).alias("back")).alias(c)
        for c in clock])
    stood, stands = (F.coalesce(F.col(f"{c}.ordered") & (clock[c] >= F.col("alert_week")), F.lit(False))
                     & F.coalesce(F.col(f"{c}.back") > F.col("alert_week"), F.lit(True)) for c in clock)
    return (found.where((stood != stands) | (stands & ~F.col("old.back").eqNullSafe(F.col("now.back"))))
            .select("customer_id", "last_order_week", "alert_week",
                    F.when(stands, F.col("now.back")).alias("returned_week"), stands.alias("standing")))


def start_silence_alerts(orders: DataFrame, sink_root: str, checkpoint: str,
                         interval: str | None = None) -> StreamingQuery:
    """Write every batch's alert changes below ``sink_root``; returns the running query."""
    seen = sink_root.rstrip("/") + "/weeks"

    def apply_batch(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        if not committed_epochs(spark, seen, after=epoch - 1):
            order_weeks(batch).write.parquet(new_attempt(seen, epoch))
        paths = [path for _, path in committed_epochs(spark, seen)]
        weeks = spark.read.schema(f"{WEEKS}, epoch int, attempt string").option("basePath", seen).parquet(*paths)
        alert_changes(weeks, epoch).write.parquet(new_attempt(sink_root, epoch))

    return (orders.writeStream.foreachBatch(apply_batch)
            .option("checkpointLocation", checkpoint)
            .queryName("silence_alerts")
            .trigger(**trigger_options(interval))
            .start())


def silence_changes(spark: SparkSession, sink_root: str) -> DataFrame:
    """All changes so far, with the ``epoch`` of the batch that made them."""
    paths = [path for _, path in committed_epochs(spark, sink_root)]
    if not paths:
        return spark.createDataFrame([], f"{ALERTS}, epoch int")
    return (spark.read.schema(f"{ALERTS}, epoch int, attempt string").option("basePath", sink_root)
            .parquet(*paths).drop("attempt"))


def standing_alerts(spark: SparkSession, sink_root: str) -> DataFrame:
    """One row for each alert that stands: customer, last order week, alert week and week of return, if any."""
    key = ["customer_id", "last_order_week", "alert_week"]
    newest = F.max_by(F.struct("returned_week", "standing"), "epoch").alias("last")
    return (silence_changes(spark, sink_root).groupBy(*key).agg(newest)
            .where("last.standing").select(*key, "last.returned_week"))


# Reference SQL (DuckDB): the alerts that stand once all rows have landed.
STANDING_ALERTS_SQL = """
WITH w AS (SELECT DISTINCT customer_id, week FROM box_orders WHERE customer_id IS NOT NULL AND week IS NOT NULL),
n AS (SELECT *, lead(week) OVER (PARTITION BY customer_id ORDER BY week) AS back FROM w)
SELECT customer_id, week AS last_order_week, week + 6 AS alert_week, back AS returned_week
FROM n WHERE (back IS NULL OR back > week + 6) AND week + 6 <= (SELECT max(week) FROM box_orders)
"""
