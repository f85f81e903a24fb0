"""Sampled SentencePiece segmentations, exact under the model and repeatable by row.

All ways to cut a text into pieces form a lattice.  Forward filtering sums
the weight of all paths to each place; backward sampling then draws a path
from the end, so each segmentation comes up with its own probability.  Pieces
never reach across a space that follows something else, nor over a line end,
so the lattice falls into short chunks, and equal chunks are filtered once.
The numbers drawn depend on the row's key and the place in its text alone.

A merge-based model holds ranks instead of probabilities; by Zipf's law a
piece counts as 1 / rank.  Bytes stand in for characters that have no piece.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from boxwise.llm.shingles import _powers, mix

SPACE, LINE_END = 0x20, 0x0A
BATCH_BYTES = 2 << 20
FILTER_SHIFT = np.uint64(44)


class PieceSampler:
    """Samples piece ids for texts.  ``sharpness`` above 1 favours likely segmentations."""

    def __init__(self, model_file: str, sharpness: float = 1.0):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=model_file)
        self.text_of = [b""] * model.get_piece_size()
        self.byte_ids = np.zeros(256, dtype=np.int32)
        pieces = []
        for i in range(model.get_piece_size()):
            name = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(name[1:-1], 16)] = i
                self.text_of[i] = bytes([int(name[1:-1], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text_of[i] = name.replace("▁", " ").encode()
                pieces.append((self.text_of[i], i, -sharpness * np.log(12 * (1 - model.get_score(i)))))
        self.value = mix(np.arange(1, 257, dtype=np.uint64))
        keys = np.array([self._sums(np.frombuffer(p, np.uint8))[-1] for p, _, _ in pieces], dtype=np.uint64)
        order = np.argsort(keys)
        self.keys = keys[order]
        self.ids = np.array([i for _, i, _ in pieces], dtype=np.int32)[order]
        self.scores = np.array([s for _, _, s in pieces])[order]
        self.lengths = sorted({len(p) for p, _, _ in pieces})
        self.present = np.zeros(1 << 20, dtype=bool)
        self.present[self.keys >> FILTER_SHIFT] = True
        lead = np.arange(256)
        self.char_bytes = np.select([lead < 0xC0, lead < 0xE0, lead < 0xF0], [1, 2, 3], 4)

    def _sums(self, data: np.ndarray) -> np.ndarray:
        """Running polynomial hash: differences of it give the hash of any part."""
        power, _ = _powers(1 << max(21, len(data).bit_length()))
        return np.concatenate([np.zeros(1, np.uint64), np.cumsum(self.value[data] * power[:len(data)])])

    def _edges(self, data: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, ...]:
        """All pieces that end at each byte: last byte, length, id and score.  ``place`` counts from 1 in each chunk."""
        sums, (_, inverse) = self._sums(data), _powers(1 << max(21, len(data).bit_length()))
        covered = np.zeros(len(data), dtype=bool)
        found = []
        for n in self.lengths:
            if n > len(data):
                break
            key = (sums[n:] - sums[:-n]) * inverse[:len(data) - n + 1]
            last = np.flatnonzero(self.present[key >> FILTER_SHIFT] & (place[n - 1:] >= n))
            key = key[last]
            at = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            same = self.keys[at] == key
            first, at = last[same], at[same]
            if n <= 4:
                own = first[self.char_bytes[data[first]] == n]
                for i in range(n):
                    covered[own + i] = True
            found.append((first + n - 1, np.full(len(first), n), self.ids[at], self.scores[at]))
        rest = np.flatnonzero(~covered)
        found.append((rest, np.ones(len(rest), dtype=int), self.byte_ids[data[rest]], np.full(len(rest), -12.0)))
        return tuple(np.concatenate(c) for c in zip(*found))

    def sample(self, data: np.ndarray, offsets: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Piece ids of texts that lie in ``data`` between ``offsets``, and the number of each text's ids."""
        filled = np.diff(offsets) > 0
        if not filled.any():
            return np.empty(0, np.int32), np.zeros(len(keys), np.int64)
        data = np.insert(data, offsets[:-1][filled], SPACE)  # the model's texts begin with a space
        offsets = offsets + np.concatenate([[0], np.cumsum(filled)])
        cut = (data == SPACE)
        cut[1:] &= data[:-1] != SPACE
        cut |= data == LINE_END
        cut[1:] |= data[:-1] == LINE_END
        cut[offsets[:-1][filled]] = True
        starts = np.flatnonzero(cut)
        sizes = np.diff(np.append(starts, len(data)))
        sums, (_, inverse) = self._sums(data), _powers(1 << max(21, len(data).bit_length()))
        _, first, which = np.unique(mix((sums[starts + sizes] - sums[starts]) * inverse[starts]) + sizes.astype(np.uint64),
                                    return_index=True, return_inverse=True)

        # Distinct chunks, longest first: those that reach place p are then the first ones.
        order = np.argsort(-sizes[first], kind="stable")
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(len(order))
        first, which = first[order], rank[which]
        size = sizes[first]
        ends = np.cumsum(size)
        chunk = np.repeat(np.arange(len(size)), size)
        place = np.arange(len(chunk)) - np.repeat(ends - size, size) + 1
        last, length, piece, score = self._edges(data[np.repeat(starts[first], size) + place - 1], place)
        reach = np.searchsorted(-size, -np.arange(size[0] + 1), side="right")
        base = np.concatenate([[0], np.cumsum(reach)])  # nodes: chunks at place 0, chunks at place 1, ...
        node = base[place[last]] + chunk[last]
        source = base[place[last] - length] + chunk[last]
        by_node = np.argsort(node, kind="stable")
        node, source, length, piece, score = (x[by_node] for x in (node, source, length, piece, score))

        weight = np.full(base[-1], -np.inf)
        weight[:base[1]] = 0
        drawn = np.empty(len(node))
        levels = np.searchsorted(node, base)
        for a, b in zip(levels[1:-1].tolist(), levels[2:].tolist()):
            if a == b:
                continue
            value, here = weight[source[a:b]] + score[a:b], node[a:b]
            rows = np.flatnonzero(np.concatenate([[True], here[1:] != here[:-1]]))
            counts = np.diff(np.append(rows, b - a))
            top = np.maximum.reduceat(value, rows)
            share = np.exp(value - np.repeat(top, counts))
            total = np.add.reduceat(share, rows)
            weight[here[rows]] = top + np.log(total)
            running = np.cumsum(share)
            before = np.repeat(running[rows] - share[rows], counts)
            drawn[a:b] = here + (running - before) / np.repeat(total, counts)
            drawn[a + np.append(rows[1:], b - a) - 1] = here[rows] + 1

        out = np.full(len(data), -1, dtype=np.int32)
        text = np.searchsorted(offsets, starts, side="right") - 1
        left, end = sizes.copy(), starts + sizes
        salt = mix(keys.astype(np.int64).view(np.uint64))[text] - offsets[text].astype(np.uint64)
        while len(left):
            chance = (mix(salt + end.astype(np.uint64)) >> np.uint64(12)) * 2.0 ** -52
            edge = np.searchsorted(drawn, base[left] + which + chance, side="right")
            out[end - 1] = piece[edge]
            left, end = left - length[edge], end - length[edge]
            on = left > 0
            left, end, which, salt = left[on], end[on], which[on], salt[on]
        taken = np.concatenate([[0], np.cumsum(out >= 0)])
        return out[out >= 0], np.diff(taken[offsets])

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``: exactly what was encoded."""
        return b"".join([self.text_of[i] for i in ids])[1:].decode()


def encode_sampled(docs: DataFrame, model_file: str, seed: int = 0, sharpness: float = 1.0) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` and ``lossless`` for every row (doc_id, text).

    ``lossless`` tells whether the ids decode to the very text.  Null and empty texts have no
    ids.  Rows with equal ids and texts get equal segmentations.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file, sharpness)
        pieces = sampler.text_of
        for batch in batches:
            texts = batch.column(2).fill_null("").cast(pa.large_string())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
            raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
            keys, first = batch.column(1).to_numpy(), 0
            while first < len(texts):
                last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + BATCH_BYTES, side="right")) - 1)
                data = raw[offsets[first]:offsets[last]]
                ids, counts = sampler.sample(data, offsets[first:last + 1] - offsets[first], keys[first:last])
                ends = np.concatenate([[0], np.cumsum(counts)])
                flat = ids.tolist()
                same = [b"".join([pieces[i] for i in flat[a:b]])[1:] == data[c - offsets[first]:d - offsets[first]].tobytes()
                        for a, b, c, d in zip(ends[:-1].tolist(), ends[1:].tolist(),
                                              offsets[first:last].tolist(), offsets[first + 1:last + 1].tolist())]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[first:last], pa.array(counts, pa.int64()),
                     pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids, pa.int32())), pa.array(same)],
                    names=["doc_id", "n_tokens", "ids", "lossless"])
                first = last

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.lit(seed), "doc_id").alias("key"), "text")
    return rows.mapInArrow(encode, "doc_id long, n_tokens long, ids array<int>, lossless boolean")


def decode_pieces(encoded: DataFrame, model_file: str) -> DataFrame:
    """``doc_id`` and ``text`` for rows of ``doc_id`` and ``ids``; null ids give a null text."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = PieceSampler(model_file)
        for batch in batches:
            texts = [None if ids is None else sampler.decode(ids) for ids in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string())], names=["doc_id", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, text string")
