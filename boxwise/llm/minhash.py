"""Near-duplicate documents by circulant MinHash, confirmed on full shingle sets.

Signatures follow C-MinHash (Li and Li, 2022): one permutation scatters the
shingles over a circle of 2**32 places, and a second one, turned by one place
for each coordinate, ranks them.  Documents that agree on a whole band are
candidates.  Candidates are only grouped, never listed as pairs: each group
of candidates is cut into chunks of bounded size, and every two chunks meet
in one task that walks from document to document along true links and never
looks again at what it has reached.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxwise.llm.components import connected_components
from boxwise.llm.shingles import mix, shingle_sets
from boxwise.llm.storage import written

BAND_ROWS = 6
# Shingles of one chunk: what a task holds is a small multiple of twice this.
CHUNK_SHINGLES = 400_000


def bands_needed(threshold: float, rows: int = BAND_ROWS, miss: float = 1e-4) -> int:
    """Bands with which a pair just at ``threshold`` escapes with probability ``miss`` at most."""
    return math.ceil(math.log(miss) / math.log(1 - threshold ** rows))


def _rank(x: np.ndarray) -> np.ndarray:
    """The second permutation: a one-to-one scrambling of unsigned 32-bit integers, in place."""
    x ^= x >> np.uint32(16)
    x *= np.uint32(0x85EBCA6B)
    x ^= x >> np.uint32(13)
    x *= np.uint32(0xC2B2AE35)
    x ^= x >> np.uint32(16)
    return x


def signatures(sets: list[np.ndarray], coordinates: int) -> np.ndarray:
    """Circulant MinHash signatures of non-empty sets: a row each."""
    scattered = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    out = np.empty((coordinates, len(sets)), dtype=np.uint32)
    for k in range(coordinates):
        out[k] = np.minimum.reduceat(_rank(scattered + np.uint32(k)), starts)
    return out.T


def band_keys(signature: np.ndarray, rows: int) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    bands = signature.astype(np.uint64).reshape(len(signature), -1, rows)
    keys = np.broadcast_to(np.arange(1, bands.shape[1] + 1, dtype=np.uint64), bands.shape[:2])
    for i in range(rows):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + bands[:, :, i])
    return keys.view(np.int64)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the index of the first set that a chain of links joins it to.

    Two sets are linked if their intersection is at least ``percent`` percent
    of their union.  Sets already reached leave the inverted lists, so a large
    group of copies costs little more than reading it.
    """
    sizes = np.array([len(s) for s in sets])
    ends = np.cumsum(sizes)
    _, flat = np.unique(np.concatenate(sets), return_inverse=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    group = np.full(len(sets), -1)
    free = np.ones(len(sets), dtype=bool)
    listed = 2 * len(sets) + 1
    posts = np.empty(0, dtype=np.int64)
    at = np.empty(0, dtype=np.int64)
    for first in range(len(sets)):
        if not free[first]:
            continue
        free[first], group[first], reached = False, first, [first]
        while reached:
            left = int(free.sum())
            if not left:
                break
            if 2 * left < listed:
                live = free[owner]
                posts = owner[live][np.argsort(flat[live], kind="stable")]
                at = np.concatenate([[0], np.cumsum(np.bincount(flat[live], minlength=flat.max() + 1))])
                listed = left
            one = reached.pop()
            mine = flat[ends[one] - sizes[one]:ends[one]]
            low, long = at[mine], at[mine + 1] - at[mine]
            picks = np.repeat(low - np.cumsum(long) + long, long) + np.arange(long.sum())
            common = np.bincount(posts[picks], minlength=len(sets))
            hits = np.flatnonzero(free & (100 * common >= percent * (sizes[one] + sizes - common)))
            free[hits], group[hits] = False, first
            reached.extend(hits.tolist())
    return group


def _describe(width: int, bands: int, rows: int):
    """Task function: shingle count, fingerprint and band keys of each document."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, prints, keys, held, total = [], [], [], [], 0

            def flush() -> None:
                if held:
                    keys.extend(band_keys(signatures(held, bands * rows), rows))
                    held.clear()

            for found in shingle_sets(batch.column(1), width):
                counts.append(len(found))
                prints.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
                if len(found):
                    held.append(found)
                    total += len(found)
                    if total > 1 << 16:
                        flush()
                        total = 0
            flush()
            lists = np.concatenate(keys) if keys else np.empty(0, np.int64)
            ends = np.cumsum([0, *(bands if c else 0 for c in counts)])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(prints, pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(lists))],
                names=["doc_id", "n_shingles", "print", "bands"])

    return describe


def _confirm(width: int, percent: int):
    """Task function: walk the links of each meeting of chunks; rows arrive sorted by ``meeting``."""

    def walk(ids: list[int], texts: list[pa.Array]) -> pa.RecordBatch:
        sets = list(shingle_sets(pa.chunked_array(texts).combine_chunks(), width))
        nodes = np.array(ids)
        roots = nodes[linked_groups(sets, percent)]
        found = nodes != roots
        return pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(roots[found])], names=["a", "b"])

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        meeting, ids, texts = None, [], []
        for batch in batches:
            keys = batch.column(0).to_numpy()
            cuts = [0, *(np.flatnonzero(keys[1:] != keys[:-1]) + 1).tolist(), len(keys)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a < b and keys[a] != meeting:
                    if len(ids) > 1:
                        yield walk(ids, texts)
                    meeting, ids, texts = keys[a], [], []
                ids.extend(batch.column(1)[a:b].to_pylist())
                texts.append(batch.column(2)[a:b])
        if len(ids) > 1:
            yield walk(ids, texts)

    return confirm


def near_duplicates(docs: DataFrame, width: int, percent: int, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for every row.

    Documents are linked if their sets of ``width``-word shingles have at
    least ``percent`` percent of their union in common; a component is what
    chains of links join, named by its smallest id, whose document is kept.
    Null and empty texts have no shingles and no links.  Rows that share an
    id are one document.  A row without an id has no component and is kept.
    """
    bands = bands_needed(percent / 100)
    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    described = written(rows.mapInArrow(_describe(width, bands, BAND_ROWS),
                                        "doc_id long, n_shingles long, print binary, bands array<long>"), "signatures")
    # Equal sets are one candidate, so groups of copies never meet each other.
    sets = written(described.where("print is not null and doc_id is not null").groupBy("print")
                   .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"),
                        F.first("bands").alias("bands")), "shingle-sets")

    keyed = sets.select("node", F.explode("bands").alias("key"))
    shared = keyed.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("top")).where("b < top")
    candidates = connected_components(keyed.join(shared, "key").select(F.col("node").alias("a"), "b"))

    members = candidates.join(sets.select("node", "n_shingles"), "node")
    chunks = members.groupBy("component").agg(F.ceil(F.sum("n_shingles") / CHUNK_SHINGLES).cast("int").alias("chunks"))
    chunk = F.pmod(F.xxhash64("node"), F.col("chunks")).cast("int")
    meetings = (members.join(chunks, "component").withColumn("chunk", chunk)
                .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)))
                .where("chunks = 1 or other <> chunk")
                .select("node", F.xxhash64("component", F.least("chunk", "other"),
                                           F.greatest("chunk", "other")).alias("meeting")))
    met = (meetings.join(rows.withColumnRenamed("doc_id", "node"), "node").select("meeting", "node", "text")
           .repartition("meeting").sortWithinPartitions("meeting"))
    links = connected_components(met.mapInArrow(_confirm(width, percent), "a long, b long"))

    named = sets.select("print", "node").join(links, "node", "left").select(
        "print", F.coalesce("component", "node").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "print").join(named, "print", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
                    .alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))
