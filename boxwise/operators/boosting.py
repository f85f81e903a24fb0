"""Boosted trees for churn, grown from histograms.

Features are cut into bins at their quantiles.  Customers with equal bins are
alike to every tree, so training works on one row for each combination of
bins with its customers and churners counted.  Each level of a tree is one
pass over those rows: every task sums gradients and curvatures per node,
feature and bin, and only these sums, whose number depends on the bins alone,
reach the driver, which picks the splits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from boxwise.operators.model import ModelFitError
from boxwise.schemas import FEATURES

BINS = 64
DEPTH = 3


def bin_edges(df: DataFrame, features: list[str] = FEATURES, bins: int = BINS) -> list[list[float]]:
    """Where each feature is cut: its quantiles, fewer where values repeat."""
    shares = [i / bins for i in range(1, bins)]
    found = df.agg(*[F.percentile_approx(F.col(f).cast("double"), shares).alias(f) for f in features]).first()
    return [sorted(set(found[f] or [])) for f in features]


def bin_of(value: Column, edges: list[float]) -> Column:
    """Number of edges below ``value``; a missing value counts as the smallest."""
    below = F.filter(F.array(*map(F.lit, edges)), lambda edge: edge < value)
    return F.coalesce(F.size(below), F.lit(0)) if edges else F.lit(0)


@dataclass
class Trees:
    """Fitted trees of equal depth; a node that needs no split sends everything left."""

    start: float
    rate: float
    levels: list[list[tuple[np.ndarray, np.ndarray]]] = field(default_factory=list)  # per tree and level: feature, last bin to the left
    leaves: list[np.ndarray] = field(default_factory=list)

    def nodes(self, levels: list[tuple[np.ndarray, np.ndarray]], bins: np.ndarray) -> np.ndarray:
        """The node that each row of ``bins`` reaches."""
        node, rows = np.zeros(len(bins), dtype=np.int64), np.arange(len(bins))
        for feature, last in levels:
            node = 2 * node + (bins[rows, feature[node]] > last[node])
        return node

    def risk(self, bins: np.ndarray) -> np.ndarray:
        score = np.full(len(bins), self.start)
        for levels, values in zip(self.levels, self.leaves):
            score += self.rate * values[self.nodes(levels, bins)]
        return 1.0 / (1.0 + np.exp(-score))


def _histograms(cells: DataFrame, trees: Trees, grown: list[tuple[np.ndarray, np.ndarray]], width: int) -> np.ndarray:
    """Sums of gradient and curvature by node, feature and bin at the level that follows ``grown``."""
    features = len([c for c in cells.columns if c.startswith("bin")])
    shape = (1 << len(grown), features, width)

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, int(np.prod(shape))))
        for batch in batches:
            bins = np.stack([batch.column(f"bin{i}").to_numpy() for i in range(features)], axis=1)
            people, churned = batch.column("people").to_numpy(), batch.column("churned").to_numpy()
            risk = trees.risk(bins)
            place = (trees.nodes(grown, bins)[:, None] * features + np.arange(features)) * width + bins
            for kind, value in enumerate((churned - people * risk, people * risk * (1 - risk))):
                total[kind] += np.bincount(place.ravel(), np.repeat(value, features), total.shape[1])
        used = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[0][used]), pa.array(total[1][used])], names=["place", "g", "h"])

    out = np.zeros((2, int(np.prod(shape))))
    summed = cells.mapInArrow(sums, "place long, g double, h double").groupBy("place").agg(F.sum("g"), F.sum("h"))
    for place, g, h in summed.collect():
        out[:, place] = g, h
    return out.reshape(2, *shape)


def _best_splits(sums: np.ndarray) -> tuple[tuple[np.ndarray, np.ndarray], np.ndarray]:
    """The best split of each node, and the leaf values of its two parts."""
    left = sums.cumsum(axis=3)
    whole = left[:, :, :1, -1:]  # every feature adds up to the same
    right = whole - left

    def worth(part: np.ndarray) -> np.ndarray:
        return part[0] ** 2 / (part[1] + 1)

    gain = (worth(left) + worth(right) - worth(whole))[:, :, :-1]
    nodes, width = np.arange(gain.shape[0]), gain.shape[2]
    best = gain.reshape(len(nodes), -1).argmax(axis=1)
    feature, last = best // width, best % width
    last = np.where(gain[nodes, feature, last] > 1e-9, last, width)
    parts = np.stack([left[:, nodes, feature, last], right[:, nodes, feature, last]], axis=2)
    return (feature, last), (parts[0] / (parts[1] + 1)).ravel()


def fit_trees(cells: DataFrame, rounds: int = 50, rate: float = 0.1, depth: int = DEPTH) -> Trees:
    """Grow ``rounds`` trees on rows of ``bin0``, ``bin1``, ..., ``people`` and ``churned``."""
    features = [c for c in cells.columns if c.startswith("bin")]
    people, churned, *most = cells.agg(F.sum("people"), F.sum("churned"), *[F.max(c) for c in features]).first()
    if people is None or min(churned, people - churned) < 2:
        raise ModelFitError("a class has fewer than 2 training rows")
    trees = Trees(float(np.log(churned / (people - churned))), rate)
    for _ in range(rounds):
        levels = []
        for _ in range(depth):
            # One bin more than there is, so that a node can send everything left.
            split, values = _best_splits(_histograms(cells, trees, levels, max(most) + 2))
            levels.append(split)
        trees.levels.append(levels)
        trees.leaves.append(values)
    return trees


def with_bins(df: DataFrame, edges: list[list[float]], features: list[str] = FEATURES) -> DataFrame:
    """Add the bin of each feature as ``bin0``, ``bin1``, ..."""
    return df.withColumns({f"bin{i}": bin_of(F.col(f), cuts) for i, (f, cuts) in enumerate(zip(features, edges))})


def training_cells(binned: DataFrame) -> DataFrame:
    """Customers and churners of each combination of bins."""
    bins = [c for c in binned.columns if c.startswith("bin")]
    return binned.groupBy(*bins).agg(F.count("*").alias("people"), F.sum("churned").cast("long").alias("churned"))


def tree_risk(trees: Trees, bins: list[str]) -> Column:
    """Churn risk of each row from its bins."""
    @F.pandas_udf("double")
    def risk(*columns: pd.Series) -> pd.Series:
        return pd.Series(trees.risk(np.stack([c.to_numpy() for c in columns], axis=1)))

    return risk(*bins)
