"""Short codes for long vectors: product quantisation in exact whole numbers.

Vectors become whole numbers and are cut into parts; each part position has a
codebook, and a vector is stored as the places of its parts' nearest entries.
Distances are exact, so codes are the same on every machine: numbers too large
for exact products in double precision are broken into limbs, each product of
limbs runs as an ordinary matrix product below 2**53, and the products are put
together again in 64-bit integers.

Learning sends only sums to the driver, one for each codebook entry; the
vectors stay where they are.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxwise.llm.storage import written
from boxwise.llm.vectors import equal_length, matrix, usable

MAX_ENTRIES = 256


def limbs(x: np.ndarray, bits: int) -> list[np.ndarray]:
    """Digits of ``x`` in base ``2**bits`` as doubles, lowest first; the last carries the sign."""
    found = []
    while x.size and (x.max() >= 1 << bits or x.min() <= -1 << bits):
        found.append((x & (1 << bits) - 1).astype(np.float64))
        x = x >> bits
    return [*found, x.astype(np.float64)]


def exact_products(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """``x @ y.T`` of 64-bit integers, exact wherever the result fits into 64 bits."""
    bits = (53 - (x.shape[1] - 1).bit_length()) // 2
    total = np.zeros((len(x), len(y)), dtype=np.int64)
    for i, a in enumerate(limbs(x, bits)):
        for j, b in enumerate(limbs(y, bits)):
            total += (a @ b.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(x: np.ndarray, codebook: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row the first of the nearest entries, and its squared distance."""
    # The row's own square is the same for all entries.
    gaps = (codebook * codebook).sum(1) - 2 * exact_products(x, codebook)
    places = gaps.argmin(1)
    return places, gaps[np.arange(len(x)), places] + (x * x).sum(1)


def _parts(batch: pa.RecordBatch, codebooks: np.ndarray) -> np.ndarray:
    """Vectors of a batch as (row, part, component)."""
    parts, _, width = codebooks.shape
    x = matrix(batch.column("vector"), parts * width)
    # Distances up to four times this square, in every component, still fit into 64 bits.
    limit = math.isqrt((1 << 61) // (parts * width))
    if x.size and (x.max() > limit or x.min() < -limit):
        raise ValueError(f"vector components beyond {limit} have no exact 64-bit distances")
    return x.reshape(-1, parts, width)


def whole_vectors(vectors: DataFrame, scale: float, parts: int) -> DataFrame:
    """``vec_id``, ``label`` and ``vector``, each component as ``floor(scale * x)``; written to the shared folder.

    Vectors that are null, empty or hold null or non-finite components are
    left out.  Shorter ones, and lengths that do not divide by ``parts``, end
    in zeros.
    """
    good, length = equal_length(vectors.select("vec_id", "label", "embedding").where(usable(F.col("embedding"))))
    vector = F.transform("embedding", lambda x: F.floor(x * F.lit(float(scale))).cast("long"))
    zeros = F.array_repeat(F.lit(0).cast("long"), -length % parts)
    return written(good.select("vec_id", "label", F.concat(vector, zeros).alias("vector")), "whole-vectors")


def learn_codebooks(whole: DataFrame, parts: int, entries: int = MAX_ENTRIES, rounds: int = 4) -> np.ndarray:
    """Codebooks as (part, entry, component), learned from all vectors of ``whole_vectors``.

    They start as the parts of the vectors with the smallest ids (rows of one
    id in order of their components, a missing id last).  In each round every
    part goes to its nearest entry, ties to the first, and entries become the
    rounded-down means of their parts; unused entries stay.  With fewer vectors
    than ``entries`` there are as many entries as vectors.
    """
    if not 0 < entries <= MAX_ENTRIES:
        raise ValueError(f"a codebook holds 1 to {MAX_ENTRIES} entries")
    first = whole.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()
    if not len(first):
        return np.zeros((parts, 0, 0), dtype=np.int64)
    start = np.array(first["vector"].to_pylist(), dtype=np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(start), parts, -1).transpose(1, 0, 2))
    width = codebooks.shape[2]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, totals = np.zeros(codebooks.shape[:2], dtype=np.int64), np.zeros_like(codebooks)
        for batch in batches:
            x = _parts(batch, codebooks)
            for part, codebook in enumerate(codebooks):
                places, _ = nearest(x[:, part], codebook)
                counts[part] += np.bincount(places, minlength=len(codebook))
                np.add.at(totals[part], places, x[:, part])
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
             pa.array(list(totals[part, entry]), pa.list_(pa.int64()))], names=["part", "entry", "n", "total"])

    for _ in range(rounds):
        found = (whole.select("vector").mapInArrow(sums, "part int, entry int, n long, total array<long>")
                 .groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(width))))
        rows = np.array(found.collect(), dtype=np.int64)  # one row for each entry in use
        codebooks[rows[:, 0], rows[:, 1]] = rows[:, 3:] // rows[:, 2:3]
    return codebooks


def encode_vectors(whole: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` and ``error`` of every row of ``whole_vectors``.

    ``code`` names the nearest entry of each part in two hexadecimal digits;
    ``error`` is the squared distance between the vector and those entries.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [nearest(part, codebook) for part, codebook in zip(_parts(batch, codebooks).transpose(1, 0, 2), codebooks)]
            digits = np.stack([places for places, _ in found], axis=1).astype(np.uint8).tobytes().hex()
            size = 2 * len(codebooks)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.array([digits[i:i + size] for i in range(0, len(digits), size)], pa.string()),
                 pa.array(sum(distance for _, distance in found))], names=["vec_id", "label", "code", "error"])

    kept = ", ".join(f"{name} {whole.schema[name].dataType.simpleString()}" for name in ("vec_id", "label"))
    return whole.mapInArrow(encode, f"{kept}, code string, error long")


def decode_vectors(codes: DataFrame, codebooks: np.ndarray, scale: float) -> DataFrame:
    """``vec_id`` and the ``embedding`` that each ``code`` stands for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.frombuffer(bytes.fromhex("".join(batch.column("code").to_pylist())), np.uint8)
            entries = codebooks[np.arange(len(codebooks)), places.reshape(-1, len(codebooks))] if len(places) else codebooks[:0]
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(list(entries.reshape(batch.num_rows, -1) / scale), pa.list_(pa.float64()))],
                names=["vec_id", "embedding"])

    return codes.select("vec_id", "code").mapInArrow(
        decode, f"vec_id {codes.schema['vec_id'].dataType.simpleString()}, embedding array<double>")


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, with commas between them."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
