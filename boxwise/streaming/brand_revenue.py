"""Revenue per brand, kept current while a stream of feed lines changes the orders.

A batch looks up only the orders that its lines name.  What the lines replace
is taken out of the totals and what they bring is put in, at the brand of the
customer that each version of the order names.

The totals of a batch are written before its lines reach the orders table.  A
batch that runs again after a stop finds its totals there and leaves them, so
nothing counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F
from pyspark.sql.streaming import StreamingQuery

from boxwise.operators import orders as ords
from boxwise.sources import feed
from boxwise.sources.store import materialize
from boxwise.streaming.feed_merge import StreamedOrders
from boxwise.streaming.order_streams import trigger_options
from boxwise.streaming.sinks import committed_epochs, new_attempt

TOTALS = "brand string, orders long, priced long, revenue double"


def _counted(rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """``TOTALS`` of order rows, each counted ``sign`` times; customers are summed before they meet the lookup."""
    price = F.col("box_price_nok")
    per_customer = rows.where("customer_id is not null").groupBy("customer_id").agg(
        F.sum("sign").alias("orders"), F.sum(F.when(price.isNotNull(), F.col("sign")).otherwise(0)).alias("priced"),
        F.sum(F.coalesce(price * F.col("sign"), F.lit(0.0))).alias("revenue"))
    return _added(per_customer.join(lookup.select("customer_id", "brand"), "customer_id"))


def _added(parts: DataFrame) -> DataFrame:
    return parts.groupBy("brand").agg(*(F.sum(c).alias(c) for c in ("orders", "priced", "revenue")))


class BrandRevenue:
    """Running totals per brand beside a streamed orders table."""

    def __init__(self, target: StreamedOrders, lookup: DataFrame, root: str):
        self.spark, self.target, self.lookup, self.root = target.spark, target, lookup, root.rstrip("/")

    def _totals(self, before: int | None = None) -> DataFrame:
        """The totals after the newest batch, or after the newest one ``before`` an epoch."""
        done = [path for epoch, path in committed_epochs(self.spark, self.root + "/batches") if before is None or epoch < before]
        if done:
            return self.spark.read.schema(TOTALS).parquet(done[-1])
        return materialize(_counted(self.target.orders().withColumn("sign", F.lit(1)), self.lookup), self.root + "/start")

    def start(self) -> None:
        """Count the orders that the table holds before the stream begins; done once."""
        self._totals()

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        """Bring the totals up to date, then merge the lines into the orders table."""
        batch.persist()
        try:
            if epoch not in dict(committed_epochs(self.spark, self.root + "/batches", after=epoch - 1)):
                lines = ords.feed_candidates(feed.valid_lines(feed.parse_order_feed(batch)))
                changes = ords.order_changes(self.target.state(only=lines.select("order_id").distinct()), lines)
                totals = _added(self._totals(before=epoch).unionByName(_counted(changes, self.lookup)))
                totals.coalesce(1).write.parquet(new_attempt(self.root + "/batches", epoch))  # a row for each brand
            self.target.apply_batch(batch, epoch)
        finally:
            batch.unpersist()

    def revenue(self) -> DataFrame:
        """``brand``, ``orders`` and ``revenue_nok`` of every brand with orders; null revenue if none has a price."""
        return self._totals().where("orders > 0").select(
            "brand", "orders", F.when(F.col("priced") > 0, F.col("revenue")).alias("revenue_nok"))


def start_brand_revenue(lines: DataFrame, revenue: BrandRevenue, checkpoint: str,
                        interval: str | None = None) -> StreamingQuery:
    """Apply landed feed files batch by batch to the orders and the totals; returns the running query."""
    revenue.start()
    return (lines.writeStream.foreachBatch(revenue.apply_batch)
            .option("checkpointLocation", checkpoint)
            .queryName("brand_revenue")
            .trigger(**trigger_options(interval))
            .start())
