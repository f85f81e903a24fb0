"""Weekly order counts and headline order figures, kept current from a stream.

Order rows land as files in a folder, in landing order, and some rows land
weeks after their delivery week.  The aggregates hold no watermark: their
state is one row per week (or a single row), which stays small at any data
size, and a late row simply updates its own week.  Each micro-batch stores
the complete current result (see ``sinks``), and the checkpoint makes a
restart resume without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T
from pyspark.sql.streaming import StreamingQuery

from boxwise.schemas import BOX_ORDERS
from boxwise.streaming.sinks import latest_snapshot, snapshot_writer

WEEKLY_SCHEMA = T.StructType([T.StructField("week", T.IntegerType()),
                              T.StructField("orders", T.LongType())])
KPI_SCHEMA = T.StructType([T.StructField("total_orders", T.LongType()),
                           T.StructField("total_revenue_nok", T.DoubleType()),
                           T.StructField("on_time_rate", T.DoubleType())])


def order_rows_stream(spark: SparkSession, landing: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed order-row Parquet files as a stream, with the declared schema."""
    reader = spark.readStream.schema(BOX_ORDERS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def trigger_options(interval: str | None) -> dict:
    """Run every ``interval`` (e.g. '5 minutes'), or catch up on what has landed and stop."""
    return {"processingTime": interval} if interval else {"availableNow": True}


def _start(result: DataFrame, sink_root: str, checkpoint: str, name: str,
           interval: str | None = None) -> StreamingQuery:
    return (result.writeStream.outputMode("complete")
            .foreachBatch(snapshot_writer(sink_root))
            .option("checkpointLocation", checkpoint)
            .queryName(name)
            .trigger(**trigger_options(interval))
            .start())


def weekly_order_counts(rows: DataFrame) -> DataFrame:
    """Running order count per non-null week (all rows, repeats included)."""
    return (rows.where(F.col("week").isNotNull())
            .groupBy("week").agg(F.count(F.lit(1)).alias("orders")))


def order_kpi_totals(rows: DataFrame) -> DataFrame:
    """Running headline figures: rows, revenue of non-null prices, on-time share."""
    return rows.agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("box_price_nok").alias("total_revenue_nok"),
        F.avg(F.col("delivered_on_time").cast("int")).alias("on_time_rate"))


def start_weekly_orders(rows: DataFrame, sink_root: str, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Keep weekly order counts current; returns the running query."""
    return _start(weekly_order_counts(rows), sink_root, checkpoint, "weekly_orders", interval)


def start_order_kpis(rows: DataFrame, sink_root: str, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Keep the headline order figures current; returns the running query."""
    return _start(order_kpi_totals(rows), sink_root, checkpoint, "order_kpis", interval)


def weekly_orders_result(spark: SparkSession, sink_root: str) -> DataFrame:
    return latest_snapshot(spark, sink_root, WEEKLY_SCHEMA).orderBy("week")


def order_kpis_result(spark: SparkSession, sink_root: str) -> DataFrame:
    snap = latest_snapshot(spark, sink_root, KPI_SCHEMA)
    # Before the first batch the figures are those of an empty table.
    empty = spark.range(1).select(F.lit(0).cast("bigint").alias("total_orders"),
                                  F.lit(None).cast("double").alias("total_revenue_nok"),
                                  F.lit(None).cast("double").alias("on_time_rate"))
    return snap if not snap.isEmpty() else empty
