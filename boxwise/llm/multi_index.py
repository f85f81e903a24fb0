"""Near-duplicate vectors through an inverted multi-index.

Vectors are cut in halves, and each half has a codebook of its own: the
product of the two is a fine grid of cells (Babenko and Lempitsky, 2012).
Each vector lies in one cell and looks for links in the cells nearest to it,
visited in order of distance until the target recall is reached.  Cells that
hold many vectors are cut into chunks, and only counts and a spanning forest
of links leave a task, never the pairs.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxwise.llm.components import connected_components
from boxwise.llm.storage import written
from boxwise.llm.vectors import equal_length, grouped, matrix, usable

# Vectors that the codebooks are fitted to, chosen by hash; every vector is indexed.
TRAINING_VECTORS = 10_000
# Comparing vectors costs little beside sending them to many cells, so cells are large.
VECTORS_PER_CELL = 512
CHUNK = 2048


def directions(column: pa.Array, length: int) -> np.ndarray:
    """A row of length 1 in double precision for each vector."""
    x = matrix(column, length).astype(np.float64)
    x /= np.abs(x).max(1, initial=0, keepdims=True)  # keeps the squares of huge and tiny components finite
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _distances(x: np.ndarray, codes: np.ndarray) -> np.ndarray:
    return np.maximum(0, (x * x).sum(1)[:, None] - 2 * x @ codes.T + (codes * codes).sum(1))


def fit_codebook(x: np.ndarray, size: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """k-means centres of ``x``."""
    codes = x[rng.choice(len(x), size, replace=False)].copy()
    for _ in range(rounds):
        near = _distances(x, codes).argmin(1)
        for k in np.unique(near):
            codes[k] = x[near == k].mean(0)
    return codes


@dataclass(frozen=True)
class MultiIndex:
    """Two codebooks, and how much farther than the nearest cell a search goes."""

    first: np.ndarray
    second: np.ndarray
    reach: float

    def distances(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = self.first.shape[1]
        return _distances(x[:, :half], self.first), _distances(x[:, half:], self.second)

    def cells(self, x: np.ndarray) -> np.ndarray:
        a, b = self.distances(x)
        return a.argmin(1) * len(self.second) + b.argmin(1)

    def traverse(self, a: np.ndarray, b: np.ndarray) -> Iterator[int]:
        """Cells in order of distance, from one vector's distances to both codebooks."""
        by_a, by_b = np.argsort(a).tolist(), np.argsort(b).tolist()
        a, b = a[by_a].tolist(), b[by_b].tolist()
        limit = a[0] + b[0] + self.reach
        queue = [(a[0] + b[0], 0, 0)]
        while queue and queue[0][0] <= limit:
            _, i, j = heapq.heappop(queue)
            yield by_a[i] * len(by_b) + by_b[j]
            if j + 1 < len(b):
                heapq.heappush(queue, (a[i] + b[j + 1], i, j + 1))
            if j == 0 and i + 1 < len(a):
                heapq.heappush(queue, (a[i + 1] + b[0], i + 1, 0))


def fit_index(x: np.ndarray, vectors: int, cosine: float, recall: float, seed: int = 0) -> MultiIndex:
    """Fit codebooks to unit vectors, and the reach to partners made at just the ``cosine`` wanted.

    ``vectors`` is how many can meet each other; the grid grows with it.
    """
    rng = np.random.default_rng(seed)
    size = max(1, min(len(x), math.ceil(math.sqrt(vectors / VECTORS_PER_CELL))))
    half = x.shape[1] // 2
    index = MultiIndex(fit_codebook(x[:, :half], size, rng), fit_codebook(x[:, half:], size, rng), 0.0)
    a, b = index.distances(x)
    rows, reach = np.arange(len(x)), 0.0
    # Partners lie in any direction, or in that of other vectors, as they do within a cluster.
    for aside in [rng.normal(size=x.shape), *(x[rng.permutation(len(x))] - x for _ in range(3))]:
        aside -= (aside * x).sum(1)[:, None] * x
        aside /= np.maximum(np.linalg.norm(aside, axis=1), 1e-12)[:, None]
        partner = index.cells(cosine * x + math.sqrt(1 - cosine ** 2) * aside)
        further = a[rows, partner // size] + b[rows, partner % size] - a.min(1) - b.min(1)
        reach = max(reach, float(np.quantile(further, recall)))
    return MultiIndex(index.first, index.second, reach + 1e-9)


def _place(index: MultiIndex, length: int):
    """Task function: each vector's own cell and the cells that it searches."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = directions(batch.column("vector"), length)
            if len(x):
                searched = [list(index.traverse(a, b)) for a, b in zip(*index.distances(x))]
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(index.cells(x), pa.int32()), pa.array(searched, pa.list_(pa.int32()))],
                    names=[*batch.schema.names, "cell", "searched"])

    return place


def _meet(length: int, cosine: float):
    """Task function: compare the searching vectors of each meeting with those that live there."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in grouped(batches):
            node, copies = rows["node"].to_numpy(), rows["copies"].to_numpy()
            x, lives = directions(rows["vector"].combine_chunks(), length), rows["lives"].to_numpy()
            q, m = np.flatnonzero(~lives), np.flatnonzero(lives)
            if not len(q) or not len(m):
                continue
            linked = (x[q] @ x[m].T >= cosine) & (node[q][:, None] < node[m])
            q, m = q[linked.any(1)], m[linked.any(0)]
            if not len(q):
                continue
            linked = linked[linked.any(1)][:, linked.any(0)]
            far = np.iinfo(np.int64).max
            root_q, root_m, total = node[q], node[m], -1
            while total != (total := int(root_q.sum()) + int(root_m.sum())):
                root_q = np.minimum(root_q, np.where(linked, root_m, far).min(1))
                root_m = np.minimum(root_m, np.where(linked, root_q[:, None], far).min(0))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([node[q], node[m]])), pa.array(np.concatenate([root_q, root_m])),
                 pa.array(np.concatenate([linked @ copies[m], copies[q] @ linked]))], names=["node", "root", "links"])

    return meet


def near_duplicate_vectors(vectors: DataFrame, cosine: float, recall: float = 0.99) -> DataFrame:
    """``vec_id``, ``n_links``, ``component_id`` and ``kept`` for every row (vec_id, embedding, label).

    Vectors with equal labels are linked if their cosine is at least
    ``cosine``.  A vector that is null, zero or not finite, or has no label or
    id, has no links.  Shorter vectors count as ending in zeros.  Each row gets
    the result of its own vector, also where rows share an id.  ``recall`` is
    the share of links right at the limit that the search must find; closer
    pairs are found more surely.
    """
    kind = vectors.schema["embedding"].dataType
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", "embedding")
    takes_part = (usable(F.col("embedding")) & F.coalesce(F.exists("embedding", lambda v: v != 0), F.lit(False))
                  & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    good, length = equal_length(rows.where(takes_part))
    # In their own type vectors take less room on the way; tasks work in double precision.
    good = good.select("vec_id", "label", F.col("embedding").cast(kind).alias("vector"))
    # Equal vectors are one node, so they never meet each other.
    nodes = written(good.groupBy("label", "vector").agg(F.min("vec_id").alias("node"), F.count("*").alias("copies")),
                    "vector-nodes")
    sample = nodes.orderBy(F.xxhash64("node")).limit(TRAINING_VECTORS).select("vector").toArrow()["vector"]
    links = None
    if len(sample):
        largest = nodes.groupBy("label").count().agg(F.max("count")).first()[0]
        index = fit_index(directions(sample.combine_chunks(), length), largest, cosine, recall)
        placed = written(nodes.mapInArrow(
            _place(index, length), nodes.schema.simpleString()[7:-1].replace(":", " ") + ", cell int, searched array<int>"),
            "vector-cells")
        key = ["label", "cell"]
        living = placed.select(*key, "node", "copies", "vector")
        searching = placed.select("label", F.explode("searched").alias("cell"), "node", "copies", "vector")
        # Only cells where a later vector lives can hold a link that is still to be found.
        homes = living.groupBy(*key).agg(F.count("*").alias("n"), F.max("node").alias("last"))
        searches = (searching.drop("vector").join(homes, key).where("node < last").groupBy(*key)
                    .agg(F.count("*").alias("searches")))
        cut = homes.join(searches, key).select(*key, "last", F.ceil(F.col("n") / CHUNK).cast("int").alias("home_chunks"),
                                               F.ceil(F.col("searches") / CHUNK).cast("int").alias("search_chunks"))
        cut = written(cut, "cell-chunks")

        def sides(rows: DataFrame, own: str, other: str, lives: bool) -> DataFrame:
            mine, theirs = F.pmod(F.xxhash64("node"), F.col(own)), F.col("theirs")
            pair = (mine, theirs) if lives else (theirs, mine)
            return (rows.join(cut, key).where(F.lit(lives) | (F.col("node") < F.col("last")))
                    .withColumn("theirs", F.explode(F.sequence(F.lit(0), F.col(other) - 1)))
                    .select(F.xxhash64(*key, *(p.cast("int") for p in pair)).alias("meeting"), F.lit(lives).alias("lives"),
                            "node", "copies", "vector"))

        met = (sides(living, "home_chunks", "search_chunks", True)
               .unionByName(sides(searching, "search_chunks", "home_chunks", False))
               .repartition("meeting").sortWithinPartitions("meeting"))
        links = written(met.mapInArrow(_meet(length, cosine), "node long, root long, links long"), "vector-links")
    else:
        links = vectors.sparkSession.createDataFrame([], "node long, root long, links long")
    components = connected_components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counted = links.groupBy("node").agg(F.sum("links").alias("links"))
    found = (nodes.join(counted, "node", "left").join(components, "node", "left")
             .select("label", "vector", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                     F.coalesce("component", "node").alias("component_id")))
    linked = good.join(found, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~takes_part).select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    return linked.unionByName(alone).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
