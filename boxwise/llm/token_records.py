"""Token ids as length-delimited binary records with a separate offset index.

Each document is one record of the framing that TFRecord readers understand:
the length as 8 bytes, its masked CRC-32C as 4, the ids, and their masked
CRC-32C as 4, all little-endian.  Ids take two bytes each if the vocabulary
allows.  The index holds a row per record, so training can read records in
any order without scanning the files.
"""

from __future__ import annotations

import functools
import struct
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window, functions as F

from boxwise.llm.storage import RecordFiles, read_ranges, shuffle_partitions, written
from boxwise.llm.words import word_encoder

INDEX_SCHEMA = ("doc_id long, part int, position long, part_start long, n_tokens long, "
                "id_bytes int, file string, offset long, length long")
BLOCK = 1024
ARROW = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "array<int>": pa.list_(pa.int32())}


def batch_of(rows: list[tuple], schema: str) -> pa.RecordBatch:
    """Rows as a batch whose columns ``schema`` names and types."""
    names, types = zip(*(c.split() for c in schema.split(", ")))
    columns = zip(*rows) if rows else [()] * len(names)
    return pa.RecordBatch.from_arrays([pa.array(c, ARROW[t]) for c, t in zip(columns, types)], names=names)


@functools.cache
def _crc_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """CRC-32C of one byte; of one byte with 0 to BLOCK-1 bytes behind it; of a state BLOCK bytes on."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(0x82F63B78), one >> 1)
    behind = np.empty((BLOCK, 256), dtype=np.uint32)
    behind[BLOCK - 1] = one
    for i in range(BLOCK - 2, -1, -1):
        behind[i] = one[behind[i + 1] & 0xFF] ^ (behind[i + 1] >> 8)
    on = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(BLOCK):
        on = one[on & 0xFF] ^ (on >> 8)
    return one, behind.ravel(), on


def crc32c(data: bytes) -> int:
    """CRC-32C (Castagnoli) of ``data``."""
    one, behind, on = _crc_tables()
    state = 0xFFFFFFFF
    if len(data) < 4:
        for byte in bytes(data):
            state = int(one[(state ^ byte) & 0xFF]) ^ state >> 8
        return state ^ 0xFFFFFFFF
    pad = -len(data) % BLOCK
    padded = np.zeros(pad + len(data), dtype=np.int32)
    padded[pad:] = np.frombuffer(data, dtype=np.uint8)
    padded[pad:pad + 4] ^= 0xFF  # the starting state, all ones, meets the first four bytes
    padded = padded.reshape(-1, BLOCK) + np.arange(0, BLOCK * 256, 256, dtype=np.int32)
    state = 0
    for block in np.bitwise_xor.reduce(behind[padded], axis=1).tolist():
        state = block ^ int(on[0, state & 0xFF] ^ on[1, state >> 8 & 0xFF]
                            ^ on[2, state >> 16 & 0xFF] ^ on[3, state >> 24])
    return state ^ 0xFFFFFFFF


def masked(crc: int) -> int:
    """A checksum rotated and shifted, so that records may hold checksums themselves."""
    return ((crc >> 15 | crc << 17) + 0xA282EAD8) & 0xFFFFFFFF


def frame(data: bytes) -> bytes:
    """One record around ``data``."""
    length = struct.pack("<Q", len(data))
    return b"".join((length, struct.pack("<I", masked(crc32c(length))), data,
                     struct.pack("<I", masked(crc32c(data)))))


def unframe(record: memoryview) -> memoryview:
    """The data of one record; raises ValueError if a length or checksum is wrong."""
    (length, check), data = struct.unpack("<QI", record[:12]), record[12:-4]
    if length != len(data) or check != masked(crc32c(record[:8])) \
            or struct.unpack("<I", record[-4:])[0] != masked(crc32c(data)):
        raise ValueError("damaged record")
    return data


def write_token_records(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int,
                        id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Encode every document, write the records in id order, and return the index.

    Rows are range-partitioned on the id (then on the text, so that repeated
    ids are spread and ordered too); files follow each other by ``part``.  A null text counts as
    empty, a null id comes first, and every document ends with ``end_id``.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, files = word_encoder(tokenizer_file), RecordFiles(folder, ".tokens")
        end = np.array([end_id], dtype=encoder.dtype).tobytes()
        part, tokens, position = TaskContext.get().partitionId(), 0, 0
        for batch in batches:
            ids, texts = batch.column(0).to_pylist(), batch.column(1)
            for at in range(0, len(ids), 256):
                rows = []
                encoded = encoder.encode([t or "" for t in texts[at:at + 256].to_pylist()])
                for doc_id, data in zip(ids[at:at + 256], encoded):
                    record = frame(data + end)
                    n = (len(data) + len(end)) // len(end)
                    file, offset = files.append(record)
                    rows.append((doc_id, part, position, tokens, n, len(end), file, offset, len(record)))
                    tokens, position = tokens + n, position + 1
                yield batch_of(rows, INDEX_SCHEMA)
        files.close()

    chosen = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    ordered = (chosen.repartitionByRange("doc_id", F.xxhash64("text"))
               .sortWithinPartitions("doc_id", F.xxhash64("text")))
    return written(ordered.mapInArrow(write, INDEX_SCHEMA), "token-index")


def map_token_records(index: DataFrame, folder: str, each: Callable[[np.ndarray], tuple],
                      columns: str) -> DataFrame:
    """Read the records that ``index`` lists; return ``doc_id``, ``start`` and what ``each`` makes of the ids.

    ``columns`` names and types the values of ``each``.  ``start`` counts the
    ids of all documents before this one, over all files.
    """
    totals = index.groupBy("part").agg(F.sum("n_tokens").alias("_n"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # a row for each file's task
    starts = totals.select("part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    rows = (index.join(F.broadcast(starts), "part")
            .select("doc_id", (F.col("_before") + F.col("part_start")).alias("start"),
                    "id_bytes", "file", "offset", "length")
            .repartitionByRange(shuffle_partitions(index), "file", "offset").sortWithinPartitions("file", "offset"))
    schema = f"doc_id long, start long, {columns}"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, start, width, file, offset, length = (c.to_pylist() for c in batch.columns)
            records = read_ranges(folder, zip(file, offset, length))
            yield batch_of([(i, s, *each(np.frombuffer(unframe(r), dtype=f"<u{w}")))
                            for i, s, w, r in zip(doc_id, start, width, records)], schema)

    return rows.mapInArrow(read, schema)


def read_token_records(index: DataFrame, folder: str) -> DataFrame:
    """The documents that ``index`` lists: ``doc_id``, ``start`` and ``ids``."""
    return map_token_records(index, folder, lambda ids: (ids.tolist(),), "ids array<int>")
