"""Word shingles of many texts at once, as sets of 64-bit hashes."""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACES = [0x20, *range(0x09, 0x0E)]
BATCH_BYTES = 2 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """A one-to-one scrambling of unsigned 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@functools.cache
def _bytes_and_places() -> tuple[np.ndarray, np.ndarray]:
    """A random number for each byte, 0 for white space, A-Z as a-z; an odd factor for each place of a shingle."""
    value = mix(np.arange(1, 257, dtype=np.uint64))
    value[65:91] = value[97:123]
    value[SPACES] = 0
    return value, mix(np.arange(1000, 1064, dtype=np.uint64)) | np.uint64(1)


@functools.lru_cache(maxsize=2)
def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of an odd factor and of its inverse, modulo 2**64."""
    factor = 0x9E3779B97F4A7C15
    pair = []
    for base in (factor, pow(factor, -1, 1 << 64)):
        out = np.ones(n, dtype=np.uint64)
        done = 1
        while done < n:
            step = np.uint64(pow(base, done, 1 << 64))
            out[done:2 * done] = out[:min(done, n - done)] * step
            done *= 2
        pair.append(out)
    return pair[0], pair[1]


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """For each text in turn, its distinct ``width``-word shingles as sorted hashes.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than ``width`` make one shingle; no words, or null, make none.
    """
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2], dtype=np.uint8) if texts.buffers()[2] else np.empty(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1)
        yield from _sets(raw[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first], width)
        first = last


def _sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    texts = len(offsets) - 1
    value, place = _bytes_and_places()
    terms = value[data]
    begins = terms != 0
    begins[1:] &= (terms[:-1] == 0)
    inner = offsets[:-1][offsets[:-1] < len(data)]
    begins[inner] = terms[inner] != 0
    starts = np.flatnonzero(begins)
    if not len(starts):
        yield from [np.empty(0, np.uint64)] * texts
        return
    power, inverse = _powers(1 << max(21, int(len(data)).bit_length()))
    terms *= power[:len(data)]
    words = mix(np.add.reduceat(terms, starts) * inverse[starts])
    edges = np.searchsorted(starts, offsets)
    count = max(0, len(words) - width + 1)
    sums = np.zeros(count, dtype=np.uint64)
    for i in range(width):
        sums += words[i:i + count] * place[i]
    sums = mix(sums)
    for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
        if b - a >= width:
            yield np.unique(sums[a:b - width + 1])
        elif b > a:
            yield mix(np.array([(words[a:b] * place[:b - a]).sum() + np.uint64(b - a)], dtype=np.uint64))
        else:
            yield np.empty(0, np.uint64)
