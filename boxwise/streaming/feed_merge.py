"""Upsert a stream of landed order-feed lines into the orders table.

Each micro-batch is parsed with the batch rules; its invalid lines go to a
quarantine folder and its valid lines are appended to the table's change
log as that epoch's change set.  The table a reader sees is the latest
compacted version merged with every committed change set after it, so it
reflects each batch as soon as the batch commits, while a batch only writes
its own lines.  Every ``compact_every`` batches the change sets are folded
into a new version of the versioned orders table.

Merging is an idempotent maximum over precedence keys, so folding a change
set twice is harmless: a stop between a compaction and its marker, or a
replayed epoch (which writes a second, identical attempt), leaves the
result unchanged.  Lines landing late still win when their ``received_at``
is the latest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from boxwise.operators import orders as ords
from boxwise.plans.orders_table import OrdersTable
from boxwise.schemas import ORDER_FEED
from boxwise.sources import feed
from boxwise.sources.store import list_subfolders
from boxwise.streaming.order_streams import trigger_options
from boxwise.streaming.sinks import committed_epochs, new_attempt

QUARANTINE_SCHEMA = "feed_file string, line_no int, received_at timestamp, reason string"


def feed_lines_stream(spark: SparkSession, landing: str, fmt: str = "parquet",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed feed files (CSV with header, or Parquet) as a stream of text lines."""
    reader = spark.readStream.schema(ORDER_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        return (reader.option("header", True).option("ignoreLeadingWhiteSpace", False)
                .option("ignoreTrailingWhiteSpace", False).csv(landing))
    return reader.parquet(landing)


class StreamedOrders:
    """A versioned orders table plus the change sets of a stream."""

    def __init__(self, spark: SparkSession, root: str, compact_every: int = 8):
        self.spark = spark
        self.root = root.rstrip("/")
        self.table = OrdersTable(spark, self.root + "/versions")
        self.changes_root = self.root + "/changes"
        self.marks_root = self.root + "/compacted"
        self.quarantine_root = self.root + "/quarantine"
        self.compact_every = compact_every

    def create_from(self, orders: DataFrame) -> None:
        self.table.create_from(orders)

    def _compacted_through(self) -> int:
        marks = [int(n[len("through="):]) for n in list_subfolders(self.spark, self.marks_root)
                 if n.startswith("through=")]
        return max(marks) if marks else -1

    def _pending(self) -> list[tuple[int, str]]:
        return committed_epochs(self.spark, self.changes_root, after=self._compacted_through())

    def state(self, only: DataFrame | None = None) -> DataFrame:
        """Merged state: latest version plus every change set not yet compacted.

        ``only`` (order_id) leaves other orders out before anything is merged.
        """
        def chosen(rows: DataFrame) -> DataFrame:
            # The few ids are hashed, so the stored orders are read through without being sorted.
            return rows if only is None else rows.join(only.hint("shuffle_hash"), "order_id", "left_semi")

        base = chosen(self.table.state())
        pending = [p for _, p in self._pending()]
        if not pending:
            return base
        lines = chosen(self.spark.read.parquet(*pending))
        return ords.merge_into_state(base, ords.feed_candidates(lines)).drop("changed")

    def orders(self) -> DataFrame:
        return ords.merged_orders(self.state())

    def tied_rows(self) -> DataFrame:
        """The stored rows of orders that are still in conflict, for the quarantine."""
        return self.table.tied_rows(self.state().where("conflict"))

    def quarantined_lines(self) -> DataFrame:
        paths = [p for _, p in committed_epochs(self.spark, self.quarantine_root)]
        if not paths:
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return (self.spark.read.schema(QUARANTINE_SCHEMA).parquet(*paths)
                .dropDuplicates(["feed_file", "line_no"]))

    def compact(self) -> None:
        """Fold the pending change sets into a new version, then mark them done."""
        pending = self._pending()
        if not pending:
            return
        through = pending[-1][0]
        lines = self.spark.read.parquet(*[p for _, p in pending])
        self.table.merge(lines)
        self.spark.range(1).write.parquet(f"{self.marks_root}/through={through:012d}")

    def apply_batch(self, batch: DataFrame, epoch: int) -> None:
        batch.persist()
        try:
            parsed = feed.parse_order_feed(batch)
            feed.rejected_lines(parsed).write.parquet(new_attempt(self.quarantine_root, epoch))
            feed.valid_lines(parsed).write.parquet(new_attempt(self.changes_root, epoch))
        finally:
            batch.unpersist()
        if (epoch + 1) % self.compact_every == 0:
            self.compact()


def start_feed_merge(lines: DataFrame, target: StreamedOrders, checkpoint: str,
                     interval: str | None = None) -> StreamingQuery:
    """Apply landed feed files batch by batch; returns the running query."""
    return (lines.writeStream.foreachBatch(target.apply_batch)
            .option("checkpointLocation", checkpoint)
            .queryName("order_feed_merge")
            .trigger(**trigger_options(interval))
            .start())
