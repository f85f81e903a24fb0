"""Exact, repeatable ranks over a whole table without a single-task window.

``row_number().over(Window.orderBy(...))`` moves every row into one task.
``global_row_number`` instead range-partitions the rows on the sort key
(Spark samples the key to balance the ranges), sorts within each partition,
numbers rows locally, and adds the running count of all earlier partitions.
The per-partition counts form a table with one row per partition, so its
running sum and its broadcast back are bounded by the partition count.  The
numbered rows are checkpointed first, so a recomputation can never draw
different range boundaries for the two uses.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from boxwise.session import ensure_checkpoint_dir


def hash_key(tag: str, seed: int, value: Column) -> Column:
    """Lower-case hex MD5 of ``'<tag>:<seed>:' || value``: a seeded, repeatable order."""
    return F.md5(F.concat(F.lit(f"{tag}:{seed}:"), value.cast("string")))


def global_row_number(df: DataFrame, order: list[Column], name: str = "row_number",
                      partitions: int | None = None) -> DataFrame:
    """Add ``name``: the 1-based position of each row in ``order`` over the whole table.

    Rows tied on every sort column get distinct, arbitrary positions among
    themselves, so callers sort on a key that makes ties identical rows.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    numbered = (df.repartitionByRange(n, *order)
                .sortWithinPartitions(*order)
                .withColumn("_pid", F.spark_partition_id())
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    per_part = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"),
                                           F.min("_mid").alias("_first"))
    running = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("_pid", "_first",
                              F.coalesce(F.sum("_cnt").over(running), F.lit(0)).alias("_before"))
    return (numbered.join(F.broadcast(offsets), "_pid")
            .withColumn(name, F.col("_before") + F.col("_mid") - F.col("_first") + 1)
            .drop("_pid", "_mid", "_first", "_before"))
