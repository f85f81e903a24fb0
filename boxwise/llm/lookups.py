"""Joins to a table of one row per key that hold up when some keys are very frequent."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

from boxwise.functions.joins import hot_share


def look_up(rows: DataFrame, counted: DataFrame, key: str, total: int | Column, spread_by: str,
            needed: Column | None = None) -> DataFrame:
    """``rows`` with ``found``, a struct of what ``counted`` says about their ``key``, or null.

    ``counted`` has one row per key, with ``n``, the rows it stands for among
    about ``total``.  Keys with a large share of these are few whatever the
    data: they are broadcast.  Their rows, and those for which ``needed`` is
    false, are spread over all tasks by ``spread_by``.
    """
    needed = F.lit(True) if needed is None else needed
    values = F.struct(*[c for c in counted.columns if c not in (key, "n")])
    frequent = F.col("n") > F.lit(hot_share(rows)) * total
    near = counted.where(frequent).select(key, values.alias("near"))
    far = counted.where(~frequent).select(key, values.alias("far"), F.xxhash64(key).alias("place"))
    # A part of the join key, so that rows which find nothing here need not meet where their key would.
    place = F.when(needed & F.col("near").isNull(), F.xxhash64(key)).otherwise(F.xxhash64(spread_by))
    return (rows.join(F.broadcast(near), key, "left").withColumn("place", place).join(far, [key, "place"], "left")
            .select(*rows.columns, F.when(needed, F.coalesce("near", "far")).alias("found")))
