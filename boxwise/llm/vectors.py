"""Reading vector columns in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def equal_length(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """Vectors as doubles, with zeros added up to the longest, and that length."""
    length = vectors.agg(F.coalesce(F.max(F.size(column)), F.lit(0))).first()[0]
    padded = F.concat(F.col(column).cast("array<double>"),
                      F.array_repeat(F.lit(0.0), F.lit(length) - F.size(column)))
    return vectors.withColumn(column, padded), length


def matrix(column: pa.Array, length: int) -> np.ndarray:
    """A row for each vector."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, length)


def grouped(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Tables of rows with equal values in the first column, by which the rows are sorted."""
    held, key = [], None
    for batch in batches:
        keys = batch.column(0).to_numpy()
        cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a == b:
                continue
            if held and keys[a] != key:
                yield pa.Table.from_batches(held).combine_chunks()
                held = []
            key = keys[a]
            held.append(batch.slice(a, b - a))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()
