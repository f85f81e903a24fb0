"""A versioned orders table that feed lines are upserted into.

The table lives in one folder; each version is a subfolder ``v=<n>`` holding
the merged *state*: one row per order_id with the winning values, the
winner's precedence (source, feed file and line) and a conflict flag.  A
version is current once its write has committed (``_SUCCESS``); a stop during
a write leaves an incomplete folder that readers ignore.  Old versions are
never modified.

Versions are bucketed by order_id (the bucket count is fixed when the table
is created and recorded in its folder).  A merge resolves the incoming lines
among themselves, then joins them to the stored state on order_id: the state
side is read bucket by bucket without a shuffle, only the lines move.  The
merge first checks whether any line beats its stored winner (or brings a new
order_id); lines already applied never do, so re-merging them writes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise.functions.partitions import partitions_for
from boxwise.operators import orders as ords
from boxwise.session import shared_root
from boxwise.sources.feed import PARSED_FEED_SQL
from boxwise.sources.store import complete_attempt, is_complete, list_subfolders, write_attempt

STATE_DATABASE = "boxwise_state"


class OrdersTable:
    def __init__(self, spark: SparkSession, root: str, buckets: int | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets

    # Layout ------------------------------------------------------------------

    def _versions(self) -> list[int]:
        return sorted(int(n[2:]) for n in list_subfolders(self.spark, self.root)
                      if n.startswith("v=") and n[2:].isdigit())

    def _version_path(self, version: int) -> str:
        return f"{self.root}/v={version:08d}"

    def buckets(self) -> int:
        """The table's bucket count: recorded at creation, else the given or default one."""
        recorded = [int(n[len("buckets="):]) for n in list_subfolders(self.spark, self.root)
                    if n.startswith("buckets=")]
        if recorded:
            return recorded[0]
        return self._buckets or int(self.spark.conf.get("spark.sql.shuffle.partitions"))

    def _record_buckets(self, buckets: int) -> None:
        if not any(n.startswith("buckets=") for n in list_subfolders(self.spark, self.root)):
            self.spark.range(1).write.parquet(f"{self.root}/buckets={buckets}")

    def current_version(self) -> int | None:
        complete = [v for v in self._versions()
                    if is_complete(self.spark, self._version_path(v))]
        return max(complete) if complete else None

    def _table_name(self, version: int) -> str:
        tag = hashlib.sha1(self.root.encode()).hexdigest()[:12]
        return f"{STATE_DATABASE}.orders_{tag}_v{version:08d}"

    def _ensure_database(self) -> None:
        location = shared_root(self.spark) + "/catalog/" + STATE_DATABASE
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {STATE_DATABASE} LOCATION '{location}'")

    def _write(self, state: DataFrame) -> None:
        self._ensure_database()
        buckets = self.buckets()
        self._record_buckets(buckets)
        version = (self._versions() or [-1])[-1] + 1
        (state.write.bucketBy(buckets, "order_id").sortBy("order_id").format("parquet")
         .option("path", self._version_path(version)).saveAsTable(self._table_name(version)))

    # Reading -----------------------------------------------------------------

    def state(self) -> DataFrame:
        """The current state, read as a table bucketed by order_id."""
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        name, path = self._table_name(version), self._version_path(version)
        self._ensure_database()
        if not self.spark.catalog.tableExists(name):
            # A new session: register the committed files with their bucketing.
            schema = self.spark.read.parquet(path).schema
            columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
            self.spark.sql(
                f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                f"CLUSTERED BY (order_id) SORTED BY (order_id) INTO {self.buckets()} BUCKETS "
                f"LOCATION '{path}'")
        return self.spark.table(name)

    def orders(self) -> DataFrame:
        """The visible table: one row per order_id, conflicts left out."""
        return ords.merged_orders(self.state())

    def conflicts(self) -> DataFrame:
        """``order_id`` and ``received_at`` of the orders whose latest rows differ."""
        return self.state().where("conflict").select("order_id", "received_at")

    def tied_rows(self, conflicts: DataFrame | None = None) -> DataFrame:
        """The rows that ``conflicts`` (by default the table's own) are about, for the quarantine."""
        stored = self.spark.read.parquet(complete_attempt(self.spark, self.root + "/tied_rows"))
        return ords.tied_rows(stored, self.conflicts() if conflicts is None else conflicts)

    # Writing -----------------------------------------------------------------

    def create_from(self, orders: DataFrame, valid_lines: DataFrame | None = None) -> int:
        """Write version 0 from stored order rows, unless a version exists.

        Passing ``valid_lines`` merges them into the first version in the same
        pass, as if they had been merged right after creation.  The stored rows of
        orders in conflict are kept beside the versions; feed lines never tie.
        """
        if self.current_version() is None:
            candidates = ords.order_candidates(orders, source=0)
            if valid_lines is not None:
                candidates = candidates.unionByName(ords.feed_candidates(valid_lines))
            self._buckets = self._buckets or partitions_for(orders)
            self._write(ords.merge_candidates(candidates.repartition(self.buckets(), "order_id")))
        if complete_attempt(self.spark, self.root + "/tied_rows") is None:
            write_attempt(ords.tied_rows(orders, self.conflicts()), self.root + "/tied_rows")
        return self.current_version()

    def merged_with(self, valid_lines: DataFrame) -> DataFrame:
        """Current state merged with the lines (lazy), with a ``changed`` flag."""
        return ords.merge_into_state(self.state(), ords.feed_candidates(valid_lines))

    def merge(self, valid_lines: DataFrame) -> int:
        """Upsert parsed, valid feed lines; returns the current version after it."""
        merged = self.merged_with(valid_lines)
        if merged.where(F.col("changed")).isEmpty():
            return self.current_version()
        self._write(merged.drop("changed"))
        return self.current_version()


# Reference SQL (DuckDB): box_orders merged with the valid feed lines at once.
MERGE_ORDER_FEED_SQL = PARSED_FEED_SQL + """,
cand AS (
  SELECT order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at,
         0 AS src, NULL::VARCHAR AS feed_file, NULL::INT AS line_no
  FROM (SELECT DISTINCT * FROM box_orders)
  UNION ALL
  SELECT order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at,
         1, feed_file, line_no
  FROM r WHERE reason IS NULL),
top AS (SELECT * FROM (SELECT *, rank() OVER (PARTITION BY order_id
                       ORDER BY received_at DESC, src DESC, feed_file DESC NULLS LAST,
                                line_no DESC NULLS LAST) AS rk FROM cand) WHERE rk = 1),
vals AS (SELECT DISTINCT order_id, customer_id, week, n_meals, box_price_nok,
                delivered_on_time, received_at FROM top),
ok AS (SELECT order_id FROM vals GROUP BY order_id HAVING count(*) = 1)
SELECT vals.* FROM vals JOIN ok USING (order_id)
"""
