"""Connected components of a large edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from boxwise.llm.lookups import look_up
from boxwise.llm.storage import written


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.coalesce(F.bit_xor(F.xxhash64("a", "b")), F.lit(0))).first())


def _with_least(edges: DataFrame, rows: DataFrame, total: int) -> DataFrame:
    """``rows`` (a, b) with ``m``, the smallest neighbour of ``a`` among ``edges``; hubs are spread over all tasks."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"), F.count("*").alias("n"))
    return look_up(rows, least, "a", total, spread_by="b").select("a", "b", F.col("found.m").alias("m"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (a, b) that has a neighbour.

    Alternates the large-star and small-star steps of Kiveris et al. (2014):
    each step links neighbours to the smallest node around them and keeps no
    more edges than before, so long chains and huge components both settle
    in a few rounds.  Every round is written to the shared folder.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    before = _fingerprint(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (_with_least(both, both.where("b > a"), before[0])
                 .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        small = (_with_least(large, large, before[0]).select(F.explode(F.array(
            F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
            F.struct(F.col("a").alias("a"), F.col("m").alias("b")))).alias("e")).select("e.*")
                 .where("a <> b").distinct())
        edges = written(small, "edges")
        after = _fingerprint(edges)
        if after == before:
            break
        before = after
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))
