"""Exact top-k search by inner product, without random access to the vectors' components.

Each component has a list of all vectors sorted by it.  For a query the lists
are read from the end where they add most.  What has been read gives every
vector a lower and an upper bound of its score (the NRA algorithm of Fagin,
Lotem and Naor, 2003).  Reading stops once all but a few vectors have upper
bounds below the k-th lower bound; only those few get their final scores.

Vectors are dealt into shards and queries into blocks.  Every block meets
every shard in a task of its own, and the shards' best are merged by query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window, functions as F

from boxwise.llm.storage import written
from boxwise.llm.vectors import equal_length, grouped, matrix, usable

SHARD_VECTORS = 16_384
BLOCK_QUERIES = 4_096
QUERIES_AT_ONCE = 128
# Shares of the lists after which the bounds are compared.
READ = (0.25, 0.6, 0.8, 0.9, 0.95)


class SortedLists:
    """The sorted lists of a shard, one for each component of its integer vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        # Whole numbers stay exact in single precision up to 2**24.
        exact = vectors.shape[1] * float(np.abs(vectors).max(initial=0)) ** 2 < 2 ** 24
        self.vectors = vectors.astype(np.float32 if exact else np.float64)
        order = np.argsort(self.vectors, axis=0, kind="stable")
        self.lists = np.take_along_axis(self.vectors, order, axis=0)
        self.places = np.empty(order.shape, dtype=np.int32)  # of each vector in each list
        np.put_along_axis(self.places, order, np.arange(len(ids), dtype=np.int32)[:, None], axis=0)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """The ``k`` best (id, score) for each query, ties to the smaller id, itself left out.

        The lists are read on until few vectors are left, for some queries to
        their ends, where every score is complete.
        """
        few = max(8 * k, len(self.ids) // 16)
        reading = Reading(self, queries.astype(self.vectors.dtype))
        for share in READ if len(self.ids) > few else ():
            reading.read_on(max(1, int(share * len(self.ids))))
            lower, upper = reading.bounds()
            lower[query_ids[:, None] == self.ids] = -np.inf
            possible = upper >= np.partition(lower, -k, axis=1)[:, -k, None]
            decided = possible.sum(1) <= few
            for i in np.flatnonzero(decided):
                at = np.flatnonzero(possible[i])
                yield self._best(query_ids[i], self.ids[at], self.vectors[at] @ reading.queries[i], k)
            query_ids = query_ids[~decided]
            reading.keep(~decided)
            if not len(query_ids):
                return
        reading.read_on(len(self.ids))
        for query, scores in zip(query_ids, reading.scores):
            yield self._best(query, self.ids, scores, k)

    @staticmethod
    def _best(query: int, ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[int, np.ndarray, np.ndarray]:
        other = ids != query
        ids, scores = ids[other], scores[other]
        if len(ids) > k:
            enough = scores >= np.partition(scores, -k)[-k]
            ids, scores = ids[enough], scores[enough]
        order = np.lexsort((ids, -scores))[:k]
        return query, ids[order], scores[order].astype(np.int64)


class Reading:
    """Scores of some queries as far as the lists have been read.

    A list is read from its high end for queries with a positive component and
    from its low end for the others.  Each entry is added to the scores once.
    """

    def __init__(self, lists: SortedLists, queries: np.ndarray):
        self.lists, self.queries, self.depth = lists, queries, 0
        self.scores = np.zeros((len(queries), len(lists.ids)), dtype=queries.dtype)

    def _ends(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """For both reading directions: components that read so, each vector's distance from that end, and the lists."""
        places, lists = self.lists.places, self.lists.lists
        yield np.maximum(self.queries, 0), len(places) - 1 - places, lists[::-1]
        yield np.minimum(self.queries, 0), places, lists

    def read_on(self, depth: int) -> None:
        """Add the entries between the present depth and ``depth``."""
        for weights, distance, _ in self._ends():
            new = (distance >= self.depth) & (distance < depth)
            self.scores += weights @ np.where(new, self.lists.vectors, 0).T
        self.depth = depth

    def bounds(self) -> tuple[np.ndarray, np.ndarray]:
        """Lower and upper scores: an unread entry lies between the last one read and the far end of its list."""
        lower, upper = self.scores.copy(), self.scores.copy()
        for weights, distance, lists in self._ends():
            unread = (distance >= self.depth).astype(self.scores.dtype).T
            lower += (weights * lists[-1]) @ unread
            upper += (weights * lists[self.depth - 1]) @ unread
        return lower, upper

    def keep(self, which: np.ndarray) -> None:
        """Go on with some of the queries only."""
        self.queries, self.scores = self.queries[which], self.scores[which]


def top_k(vectors: DataFrame, is_query: str, k: int, scale: float) -> DataFrame:
    """The ``k`` highest scores of each query (query_id, rank, vec_id, score) among all rows (vec_id, embedding).

    Components become ``floor(scale * x)``; the score is their inner product.
    ``is_query`` is a condition on ``vec_id``.  Vectors that are null or not
    finite take no part, rows with the query's own id are no answers to it,
    and an id that several queries share is searched for once.
    """
    good, length = equal_length(vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
                                .where(usable(F.col("embedding")) & F.col("vec_id").isNotNull()))
    whole = written(good.select("vec_id", F.transform("embedding", lambda x: F.floor(x * scale).cast("double"))
                                .alias("vector")), "whole-vectors")
    queries = whole.where(is_query).dropDuplicates(["vec_id"])
    shards = max(1, math.ceil(whole.count() / SHARD_VECTORS))
    blocks = max(1, math.ceil(queries.count() / BLOCK_QUERIES))

    def dealt(rows: DataFrame, own: int, others: int, asks: bool) -> DataFrame:
        mine = F.pmod(F.xxhash64("vec_id"), F.lit(own)).cast("long")
        theirs = F.explode(F.sequence(F.lit(0), F.lit(others - 1)).cast("array<long>"))
        rows = rows.select("vec_id", "vector", mine.alias("mine"), theirs.alias("theirs"))
        shard, block = ("theirs", "mine") if asks else ("mine", "theirs")
        return rows.select((F.col(shard) * blocks + F.col(block)).alias("meeting"), F.lit(asks).alias("asks"), "vec_id", "vector")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches):
            ids, x, asks = rows["vec_id"].to_numpy(), matrix(rows["vector"].combine_chunks(), length), rows["asks"].to_numpy()
            if asks.all() or not asks.any():
                continue
            lists, query_ids, queries = SortedLists(ids[~asks], x[~asks]), ids[asks], x[asks]
            for at in range(0, len(queries), QUERIES_AT_ONCE):
                found = list(lists.search(query_ids[at:at + QUERIES_AT_ONCE], queries[at:at + QUERIES_AT_ONCE], k))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([q for q, _, _ in found], [len(i) for _, i, _ in found])),
                     pa.array(np.concatenate([i for _, i, _ in found])), pa.array(np.concatenate([s for _, _, s in found]))],
                    names=["query_id", "vec_id", "score"])

    met = (dealt(whole, shards, blocks, False).unionByName(dealt(queries, blocks, shards, True))
           .repartition(shards * blocks, "meeting").sortWithinPartitions("meeting"))
    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return (met.mapInArrow(search, "query_id long, vec_id long, score long")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
