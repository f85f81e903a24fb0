"""Order-table hygiene: one current row per order_id, dense ids, feed upserts.

Winner selection is the same everywhere: each candidate row carries a
precedence key, the greatest key per order_id wins, and when the winning key
is shared by different rows the order_id is a conflict for the quarantine.
Resolving raw rows is one shuffle on order_id: a window max of the key over
each order_id, then a grouping on the same partitioning that compares the
smallest and largest tied row.  Merging new feed lines into an already
resolved state is a join on order_id instead, so a state stored bucketed by
order_id is never shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.functions.ordering import global_row_number
from boxwise.schemas import ORDER_COLUMNS

_VALUE_COLUMNS = [c for c in ORDER_COLUMNS if c != "order_id"]


def resolve_latest(candidates: DataFrame, key: list[str]) -> DataFrame:
    """Per order_id: the winning row, its key, and ``conflict``.

    ``candidates`` holds the seven order columns plus the ``key`` columns
    (compared in order, greatest wins) and optionally ``_conflict``, a flag
    carried over from an earlier resolution.  ``conflict`` is true when
    different rows share the greatest key, or the winner was already a
    conflict; the values are then NULL.
    """
    if "_conflict" not in candidates.columns:
        candidates = candidates.withColumn("_conflict", F.lit(False))
    key_struct = F.struct(*key)
    top = F.max(key_struct).over(Window.partitionBy("order_id"))
    tied = (candidates.withColumn("_key", key_struct).withColumn("_top", top)
            .where(F.col("_key") == F.col("_top")))
    row = F.struct(*_VALUE_COLUMNS)
    grouped = tied.groupBy("order_id").agg(F.first("_key").alias("_key"),
                                           F.min(row).alias("_lo"), F.max(row).alias("_hi"),
                                           F.max("_conflict").alias("_was_conflict"))
    conflict = (F.col("_lo") != F.col("_hi")) | F.col("_was_conflict")
    return grouped.select("order_id", "_key", conflict.alias("conflict"),
                          *[F.when(~conflict, F.col(f"_hi.{c}")).alias(c) for c in _VALUE_COLUMNS])


def resolve_box_orders(orders: DataFrame) -> DataFrame:
    """Per order_id the latest-landed row and a ``conflict`` flag (see resolve_latest)."""
    return resolve_latest(orders.where(F.col("order_id").isNotNull()), ["received_at"])


def split_resolved(orders: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, quarantine) from a resolution of ``orders``."""
    current = resolved.where(~F.col("conflict")).select(*ORDER_COLUMNS)
    bad = resolved.where(F.col("conflict")).select("order_id")
    quarantine = orders.join(bad, "order_id", "left_semi").distinct().select(*ORDER_COLUMNS)
    return current, quarantine


def clean_box_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(current rows, quarantine): latest ``received_at`` per order_id wins.

    An order_id whose latest time is shared by different rows is left out
    and all its distinct rows go to the quarantine.  Exact repeats count once.
    """
    return split_resolved(orders, resolve_box_orders(orders))


def assign_order_ids(orders: DataFrame) -> DataFrame:
    """Every row (repeats kept) with ``new_order_id``: its 1-based position in
    (week, customer_id, order_id, received_at, n_meals, box_price_nok,
    delivered_on_time) order, NULLs last.  Rows tied on all of these are
    identical, so which copy gets which id does not matter.
    """
    order = [F.col(c).asc_nulls_last() for c in
             ("week", "customer_id", "order_id", "received_at", "n_meals",
              "box_price_nok", "delivered_on_time")]
    ranked = global_row_number(orders.select(*ORDER_COLUMNS), order, "new_order_id")
    return ranked.select("new_order_id", *ORDER_COLUMNS)


# Precedence of an upsert candidate: later landing first, then a feed line over
# a stored row (source 1 over 0), then the greater (feed_file, line_no).
MERGE_KEY = ["received_at", "_source", "feed_file", "line_no"]


def order_candidates(orders: DataFrame, source: int) -> DataFrame:
    """Stored order rows as upsert candidates (no feed position)."""
    return orders.select(*ORDER_COLUMNS, F.lit(source).alias("_source"),
                         F.lit(None).cast("string").alias("feed_file"),
                         F.lit(None).cast("int").alias("line_no"))


def feed_candidates(valid_lines: DataFrame) -> DataFrame:
    """Parsed, valid feed lines as upsert candidates."""
    return valid_lines.select(*ORDER_COLUMNS, F.lit(1).alias("_source"), "feed_file", "line_no")


def merge_candidates(candidates: DataFrame) -> DataFrame:
    """Resolve upsert candidates to the merged state (one row per order_id).

    The state keeps the winning precedence key and the conflict flag, so that
    merging the same lines again resolves to the same state.
    """
    resolved = resolve_latest(candidates, MERGE_KEY)
    # A conflict keeps its landing time too: only a later line may replace it.
    return (resolved.withColumn("received_at", F.col("_key.received_at"))
            .select(*ORDER_COLUMNS, "conflict", *[F.col(f"_key.{k}").alias(k) for k in MERGE_KEY[1:]]))


def resolve_lines(lines: DataFrame) -> DataFrame:
    """Per order_id the winning feed candidate with its precedence key.

    Feed lines have distinct keys (their file position), so there is never a
    conflict among them; a line landed twice is the same row twice.
    """
    resolved = resolve_latest(lines, MERGE_KEY)
    return resolved.select(*ORDER_COLUMNS, *[F.col(f"_key.{k}").alias(k) for k in MERGE_KEY[1:]])


def merge_into_state(state: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge feed candidates into a merged state with one join on order_id.

    The lines are resolved among themselves first (a shuffle of the lines
    only), then joined to the state: where a line's precedence key beats the
    stored winner, or the order_id is new, the line wins; otherwise the stored
    row (and its conflict flag) stays.  Adds ``changed``: the line won.
    """
    new = resolve_lines(lines).select(
        "order_id", F.struct(*[c for c in ORDER_COLUMNS if c != "order_id"],
                             *MERGE_KEY[1:]).alias("_line"))
    stored = state.select("order_id", F.struct(*[c for c in state.columns
                                                 if c != "order_id"]).alias("_old"))
    joined = stored.join(new, "order_id", "full_outer")
    line_key = F.struct(*[F.col(f"_line.{k}") for k in MERGE_KEY])
    old_key = F.struct(*[F.col(f"_old.{k}") for k in MERGE_KEY])
    wins = F.col("_line").isNotNull() & (F.col("_old").isNull() | (line_key > old_key))
    cols = [c for c in state.columns if c not in ("order_id", "conflict")]
    return joined.select(
        "order_id",
        *[F.when(wins, F.col(f"_line.{c}")).otherwise(F.col(f"_old.{c}")).alias(c)
          for c in cols if c in ORDER_COLUMNS or c in MERGE_KEY],
        F.when(wins, F.lit(False)).otherwise(F.col("_old.conflict")).alias("conflict"),
        wins.alias("changed")).select(*state.columns, "changed")


def order_changes(state: DataFrame, lines: DataFrame) -> DataFrame:
    """What merging feed candidates does to the visible orders, as rows that go (``sign`` -1) and come (1).

    ``state`` needs to hold only the order_ids that the lines name.  An order
    in conflict is not visible, so nothing goes when a line settles it.
    """
    values = F.struct(*_VALUE_COLUMNS)
    new = resolve_lines(lines).select("order_id", F.struct(*MERGE_KEY).alias("_new_key"), values.alias("_new"))
    old = state.select("order_id", F.struct(*MERGE_KEY).alias("_old_key"), F.when(~F.col("conflict"), values).alias("_old"))
    wins = F.col("_old_key").isNull() | (F.col("_new_key") > F.col("_old_key"))
    both = F.array(F.struct(F.lit(-1).alias("sign"), F.col("_old").alias("row")),
                   F.struct(F.lit(1).alias("sign"), F.col("_new").alias("row")))
    return (new.join(old, "order_id", "left").where(wins).select("order_id", F.explode(both).alias("_change"))
            .where("_change.row is not null").select("_change.sign", "order_id", "_change.row.*"))


def tied_rows(orders: DataFrame, conflicts: DataFrame) -> DataFrame:
    """The different ``orders`` rows behind each conflict (order_id, received_at), for the quarantine."""
    return (orders.join(conflicts.select("order_id", "received_at"), ["order_id", "received_at"], "left_semi")
            .select(*ORDER_COLUMNS).distinct())


def merged_orders(state: DataFrame) -> DataFrame:
    """The visible orders table of a merged state: conflicts left out."""
    return state.where(~F.col("conflict")).select(*ORDER_COLUMNS)


# Reference SQL (DuckDB).
CLEAN_BOX_ORDERS_SQL = """
WITH d AS (SELECT DISTINCT * FROM box_orders),
top AS (SELECT *, max(received_at) OVER (PARTITION BY order_id) AS latest FROM d),
tied AS (SELECT * FROM top WHERE received_at = latest),
ok AS (SELECT order_id FROM tied GROUP BY order_id HAVING count(*) = 1)
SELECT order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at
FROM tied JOIN ok USING (order_id)
"""

ASSIGN_ORDER_IDS_SQL = """
SELECT row_number() OVER (ORDER BY week NULLS LAST, customer_id NULLS LAST,
       order_id NULLS LAST, received_at NULLS LAST, n_meals NULLS LAST,
       box_price_nok NULLS LAST, delivered_on_time NULLS LAST) AS new_order_id,
       order_id, customer_id, week, n_meals, box_price_nok, delivered_on_time, received_at
FROM box_orders
"""
