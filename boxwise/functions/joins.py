"""Skew-aware equi-join of a large fact table to a one-row-per-key dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

# A key is hot when it holds more rows than this many average shuffle partitions.
HOT_PARTITIONS = 2


def hot_share(fact: DataFrame) -> float:
    """The share of rows above which a key would make its shuffle partition a straggler."""
    return min(1.0, HOT_PARTITIONS / int(fact.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def hot_keys(fact: DataFrame, key: str, share: float | None = None) -> list:
    """Keys holding more than ``share`` (see ``hot_share``) of ``fact``'s rows: at most 1/share values.

    Counting is a partial aggregate on the key column alone, so a hot key is
    combined map-side before the shuffle; only the qualifying keys, a list of
    proven-bounded size, reach the driver.
    """
    share = hot_share(fact) if share is None else share
    counts = fact.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = counts.agg(F.sum("_n")).scalar()
    return [r[0] for r in counts.where(F.col("_n") > total * F.lit(share)).select(key).collect()]


def join_with_hot_keys(fact: DataFrame, dim: DataFrame, key: str,
                       share: float | None = None) -> DataFrame:
    """Inner join ``fact`` to ``dim`` (unique ``key``) without a straggler task.

    Rows of hot keys are joined map-side against their dimension rows (at most
    1/share of them, so that broadcast is bounded); the remaining rows take the
    ordinary shuffle join that the planner and adaptive execution choose.
    """
    hot = hot_keys(fact, key, share)
    if not hot:
        return fact.join(dim, key)
    is_hot = F.col(key).isin(hot)
    hot_part = fact.where(is_hot).join(F.broadcast(dim.where(is_hot)), key)
    cold_part = fact.where(~is_hot).join(dim.where(~is_hot), key)
    return hot_part.unionByName(cold_part)
