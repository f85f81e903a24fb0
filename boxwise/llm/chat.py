"""Conversations as training text: token ids with a mask of what the model learns to say.

A conversation is rendered as a whole and encoded once.  A byte-level
tokenizer keeps every byte, so the sizes of the tokens give their offsets, and
a binary search for the ends of the turns in the ends of the tokens gives the
mask.  The marks around turns
are tokens of their own.  A text that holds something like a mark gets a
backslash after the ``<``, which reading takes away again.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

TURN, SAYS, END = "<|turn|>", "<|says|>", "<|end|>"
# A conversation of more turns is encoded in several records, cut between turns: its ids stay the same.
RECORD_TURNS = 256
RECORD_BYTES = 1 << 20
BATCH_BYTES = 1 << 20
RECORDS = "conv_id long, part long, piece int, ids array<int>, learned array<boolean>"
DIGESTS = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
           "formatted_chars long")


def escape(text: Column) -> Column:
    """``text`` with one more backslash in whatever looks like a mark."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """Undo ``escape``."""
    return F.regexp_replace(text, r"<\\(\\*)\|", "<$1|")


class MarkedTokenizer:
    """A byte-level tokenizer that knows the marks, and the bytes of each of its tokens."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import AddedToken, Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.tokenizer.add_special_tokens([AddedToken(mark, normalized=False) for mark in (TURN, SAYS, END)])
        # Byte-level vocabularies write printable bytes as themselves, and the others as U+0100 and on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(plain))
        byte_of = {chr(b): b for b in plain} | {chr(0x100 + i): b for i, b in enumerate(others)}
        names = self.tokenizer.get_vocab()
        added = {i: t.content.encode() for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        tokens = [b""] * (max(names.values()) + 1)
        for name, i in names.items():
            tokens[i] = added[i] if i in added else bytes(byte_of[c] for c in name)
        self.data = np.frombuffer(b"".join(tokens), np.uint8)
        self.sizes = np.array([len(t) for t in tokens])
        self.starts = np.cumsum(self.sizes) - self.sizes

    def encode(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of each text, and the byte where each token ends."""
        found = [np.array(e.ids, dtype=np.int32)
                 for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return [(ids, np.cumsum(self.sizes[ids])) for ids in found]

    def decode(self, ids: np.ndarray) -> bytes:
        sizes = self.sizes[ids]
        places = np.repeat(self.starts[ids] - np.cumsum(sizes) + sizes, sizes)
        return self.data[places + np.arange(len(places))].tobytes()


def learned_tokens(ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Mask of the tokens, given by where they end, that lie in sorted spans of bytes."""
    change = np.zeros(len(ends) + 1, dtype=np.int32)
    np.add.at(change, np.searchsorted(ends, spans[:, 0], side="right"), 1)
    np.add.at(change, np.searchsorted(ends, spans[:, 1], side="right"), -1)
    return np.cumsum(change[:-1]) > 0


def format_conversations(turns: DataFrame, tokenizer_file: str, learn_from: str = "assistant") -> DataFrame:
    """Records (conv_id, part, piece, ids, learned) of all conversations (conv_id, turn, role, text).

    Turns follow each other by ``turn``, a missing one last, then by role and
    text; repeated rows are all there.  Null roles and texts count as empty,
    and turns without ``conv_id`` are one conversation.  ``learned`` marks the
    tokens of what ``learn_from`` says, without the marks around it.  The
    records of a conversation follow each other by ``part`` and ``piece``.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    last = F.lit((1 << 63) - 1)
    rows = turns.select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.coalesce(F.floor(F.col("turn") / RECORD_TURNS), last).cast("long").alias("part"),
        F.concat(F.lit(TURN), escape(role), F.lit(SAYS)).alias("head"), escape(text).alias("body"),
        (role == learn_from).alias("learn"), F.coalesce(F.col("turn").cast("long"), last).alias("turn"))
    ordered = (rows.repartition("conv_id", "part").sortWithinPartitions("conv_id", "part", "turn", "head", "body"))

    def rendered(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        key, piece, texts, spans, size = None, 0, [], [], 0
        for batch in batches:
            for conv_id, part, head, body, learn in zip(*(c.to_pylist() for c in batch.columns[:5])):
                if key != (conv_id, part) or size > RECORD_BYTES:
                    if texts:
                        yield *key, piece, "".join(texts), spans
                    piece = piece + 1 if key == (conv_id, part) else 0
                    key, texts, spans, size = (conv_id, part), [], [], 0
                texts += head, body, END
                start = size + len(head.encode())
                end = start + len(body.encode())
                if learn:
                    spans.append((start, end))
                size = end + len(END)
        if texts:
            yield *key, piece, "".join(texts), spans

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = MarkedTokenizer(tokenizer_file)

        def encoded(held: list[tuple]) -> pa.RecordBatch:
            conv_id, part, piece, texts, spans = zip(*held)
            ids, masks = [], []
            for (found, ends), span in zip(tokenizer.encode(texts), spans):
                ids.append(found)
                masks.append(learned_tokens(ends, np.array(span, dtype=np.int64).reshape(-1, 2)))
            cuts = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
            return pa.RecordBatch.from_arrays(
                [pa.array(conv_id, pa.int64()), pa.array(part, pa.int64()), pa.array(piece, pa.int32()),
                 pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(ids))),
                 pa.ListArray.from_arrays(cuts, pa.array(np.concatenate(masks)))],
                names=["conv_id", "part", "piece", "ids", "learned"])

        held, size = [], 0
        for record in rendered(batches):
            held.append(record)
            size += len(record[3])
            if size > BATCH_BYTES:
                yield encoded(held)
                held, size = [], 0
        if held:
            yield encoded(held)

    return ordered.mapInArrow(encode, RECORDS)


def read_conversations(records: DataFrame, tokenizer_file: str) -> DataFrame:
    """What records say: ``chars`` of the formatted text, ``learned`` text, and ``turns`` (role, text)."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = MarkedTokenizer(tokenizer_file)
        for batch in batches:
            texts, said = [], []
            for ids, learned in zip(batch.column(3), batch.column(4)):
                ids, learned = ids.values.to_numpy(), learned.values.to_numpy(zero_copy_only=False)
                data, starts = tokenizer.decode(ids), np.append(0, np.cumsum(tokenizer.sizes[ids]))
                texts.append(data.decode())
                # Marks part the learned texts, so each run of learned tokens is one of them.
                spans = starts[np.flatnonzero(np.diff(learned, prepend=False, append=False))].reshape(-1, 2)
                said.append([data[start:end].decode() for start, end in spans])
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(texts, pa.string()),
                                              pa.array(said, pa.list_(pa.string()))],
                                             names=["conv_id", "part", "piece", "formatted", "said"])

    read = records.mapInArrow(decode, "conv_id long, part long, piece int, formatted string, said array<string>")
    turns = F.transform(F.split(F.expr(f"substring(formatted, {len(TURN) + 1})"), rf"\Q{TURN}\E"), lambda t: F.struct(
        unescape(F.substring_index(t, SAYS, 1)).alias("role"),
        unescape(F.regexp_replace(F.substring_index(t, SAYS, -1), rf"\Q{END}\E$", "")).alias("text")))
    return read.select("conv_id", "part", "piece", F.length("formatted").cast("long").alias("chars"),
                       F.array_join(F.transform("said", unescape), "").alias("learned"), turns.alias("turns"))


def conversation_digests(read: DataFrame) -> DataFrame:
    """A row for each conversation with counts and SHA-256 digests of what its records say.

    ``turns_sha256`` covers role, line end, text and line end of each turn,
    ``loss_sha256`` all learned text.  Texts pass through the digest one record at a time.
    """
    lines = F.concat_ws("", F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))))
    rows = (read.select("conv_id", "part", "piece", F.size("turns").alias("n"), lines.alias("lines"), "learned",
                        F.length("learned").alias("learned_chars"), "chars")
            .repartition("conv_id").sortWithinPartitions("conv_id", "part", "piece"))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [c.split()[0] for c in DIGESTS.split(", ")]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        current = None
        for batch in batches:
            done = []
            for conv_id, _, _, n, text, said, said_chars, chars in zip(*(c.to_pylist() for c in batch.columns)):
                if current is None or current[0] != conv_id:
                    if current:
                        done.append(current)
                    current = [conv_id, 0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                current[1] += n
                current[2].update(text.encode())
                current[3] += said_chars
                current[4].update(said.encode())
                current[5] += chars
            yield finished(done, names, types)
        if current:
            yield finished([current], names, types)

    def finished(rows: list[list], names: list[str], types: list[pa.DataType]) -> pa.RecordBatch:
        plain = [[v.hexdigest() if i in (2, 4) else v for i, v in enumerate(row)] for row in rows]
        columns = zip(*plain) if plain else [()] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    return rows.mapInArrow(digest, DIGESTS)
