"""Fingerprints of texts from the phrases that a compressor would learn from them.

Each text is cut into phrases as Lempel and Ziv (1978) do: a phrase is the
shortest piece that has not occurred as a phrase before.  Texts that compress
each other well share many phrases, so the overlap of two phrase sets measures
their likeness (Raff and Nicholas, 2017).  A fingerprint keeps the smallest
hash in each of ``PLACES`` equal shares of all hashes; the share of places in
which two fingerprints agree estimates that overlap.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from boxwise.llm.shingles import mix

PLACES = 256
# Texts are hashed together up to about this many bytes.
CHUNK_BYTES = 1 << 20


def phrase_ends(data: bytes) -> list[int]:
    """Where the phrases of ``data`` end; only the last may repeat an earlier one."""
    ends, children, node = [], {}, 0
    find = children.get
    for at, byte in enumerate(data, 1):
        # Nodes are numbered in steps of 256, so a node and the next byte make one key.
        node = find(key := node + byte)
        if node is None:
            ends.append(at)
            children[key] = len(ends) << 8
            node = 0
    if node:
        ends.append(len(data))
    return ends


def _hashes(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each phrase: two sums over its bytes, weighed by their places, scrambled together."""
    begins = np.concatenate([[0], ends[:-1]])
    place = (np.arange(len(data)) - np.repeat(begins, ends - begins)).astype(np.uint64)
    return mix(np.add.reduceat(mix((place << np.uint64(8)) + data + np.uint64(1)), begins))


def fingerprints(texts: list[bytes]) -> np.ndarray:
    """A row of ``PLACES`` 16-bit numbers for each text; 0 where no phrase falls into a place."""
    out = np.zeros((len(texts), PLACES), dtype=np.uint16)
    first = 0
    while first < len(texts):
        last, size, ends, counts = first, 0, [], []
        while last < len(texts) and (last == first or size < CHUNK_BYTES):
            found = phrase_ends(texts[last])
            ends.append(np.array(found, dtype=np.int64) + size)
            counts.append(len(found))
            size += len(texts[last])
            last += 1
        if size:
            hashes = _hashes(np.frombuffer(b"".join(texts[first:last]), np.uint8), np.concatenate(ends))
            place = np.repeat(np.arange(first, last), counts) * PLACES + (hashes % np.uint64(PLACES)).astype(np.int64)
            order = np.lexsort((hashes, place))
            least = order[np.flatnonzero(np.diff(place[order], prepend=-1))]
            out.reshape(-1)[place[least]] = (hashes[least] >> np.uint64(8)) % np.uint64(65535) + np.uint64(1)
        first = last
    return out


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Estimated overlap of the phrase sets behind two rows of fingerprints, 0 to 1; 1 for two empty texts."""
    used = ((a > 0) | (b > 0)).sum(1)
    same = ((a == b) & (a > 0)).sum(1)
    return np.where(used > 0, same / np.maximum(used, 1), 1.0)


def compare_texts(rows: DataFrame, texts: dict[str, str], pairs: dict[str, tuple[str, str]],
                  keep: list[str]) -> DataFrame:
    """Columns ``keep`` of every row, fingerprints of its texts, and how alike they are.

    ``texts`` names each fingerprint and the text column that it describes;
    ``pairs`` names each likeness and the two text columns that it compares.
    Fingerprints are hexadecimal; equal texts have equal ones on any machine.
    Null counts as the empty text, whose fingerprint is all zeros.
    """
    columns = sorted({*texts.values(), *(c for pair in pairs.values() for c in pair)})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[bytes, np.ndarray] = {}
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = {c: [t or b"" for t in part.column(f"text_{i}").cast(pa.binary()).to_pylist()] for i, c in enumerate(columns)}
                # Neighbouring rows often hold the same text in different columns.
                new = list({t for texts_ in found.values() for t in texts_} - known.keys())
                fresh = dict(zip(new, fingerprints(new)))
                known = {t: fresh[t] if t in fresh else known[t] for texts_ in found.values() for t in texts_}
                prints = {c: np.stack([known[t] for t in texts_]) for c, texts_ in found.items()}
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(f"kept_{i}") for i in range(len(keep))),
                     *(pa.array([row.tobytes().hex() for row in prints[c].astype("<u2")]) for c in texts.values()),
                     *(pa.array(likeness(prints[a], prints[b])) for a, b in pairs.values())],
                    names=[*keep, *texts, *pairs])

    chosen = rows.select(*(rows[c].alias(f"kept_{i}") for i, c in enumerate(keep)),
                         *(rows[c].cast("string").alias(f"text_{i}") for i, c in enumerate(columns)))
    schema = [*(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in keep),
              *(f"`{c}` string" for c in texts), *(f"`{c}` double" for c in pairs)]
    return chosen.mapInArrow(compare, ", ".join(schema))
