"""Token counts of whole documents from the counts of their distinct pieces.

A byte-level tokenizer never joins characters across certain borders around
white space.  Texts are cut there; the tokenizer sees each distinct piece
once, and a document's count is the sum over its pieces.  No ids are kept.

Pieces that make up at least one in ``MAX_FREQUENT`` of all pieces can number
``MAX_FREQUENT`` at most, so their counts are broadcast and summed where the
text is read.  Only the rare rest is shuffled, once for each document and
piece.
"""

from __future__ import annotations

import functools
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from boxwise.llm.storage import written

MAX_FREQUENT = 2_000_000
# Longer pieces are never broadcast.
MAX_FREQUENT_BYTES = 64

# White space as Unicode defines it, and letters up to U+00FF, for use inside a character class.
SPACE = r"\t-\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
LETTERS = r"A-Za-z\x{C0}-\x{D6}\x{D8}-\x{F6}\x{F8}-\x{FF}"
# A run of letters ends a piece only if ASCII follows: what comes next is then certainly no letter.
PIECES = (rf" ?[{LETTERS}]++(?![^\x00-\x7F])| ?[^{SPACE}]++"
          rf"|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")


def pieces(text: Column, special: list[str]) -> Column:
    """Array of the pieces of ``text``; each special token's string is a piece of its own."""
    if not special:
        return F.regexp_extract_all(text, F.lit(f"({PIECES})"))
    quoted = "|".join(rf"\Q{s}\E" for s in sorted(special, key=len, reverse=True))
    parts = F.split(text, f"(?={quoted})|(?<={quoted})")
    cut = F.flatten(F.transform(parts, lambda p: F.when(p.isin(special), F.array(p)).otherwise(
        F.regexp_extract_all(p, F.lit(f"({PIECES})")))))
    holds = F.lit(False)
    for s in special:
        holds = holds | text.contains(s)
    return F.when(holds, cut).otherwise(F.regexp_extract_all(text, F.lit(f"({PIECES})")))


@functools.cache
def _load(path: str):
    """One tokenizer for all tasks that a Python worker runs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def piece_lengths(found: DataFrame, tokenizer_file: str) -> DataFrame:
    """Add ``piece_tokens`` to a table with one row for each ``piece``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _load(tokenizer_file)
        for batch in batches:
            encoded = tokenizer.encode_batch_fast(batch.column("piece").to_pylist(), add_special_tokens=False)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array([len(e) for e in encoded], pa.int32())],
                                             names=[*batch.schema.names, "piece_tokens"])

    return found.mapInArrow(count, "piece string, uses long, piece_tokens int")


def count_tokens(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``doc_id``, ``n_bytes`` and ``n_tokens`` of every row; null and empty texts have no tokens.

    Repeated rows are each returned.  Rows are told apart by their place in the
    table (``row``), which stays the same when a lost task runs again.
    """
    special = [t.content for t in _load(tokenizer_file).get_added_tokens_decoder().values()]
    text = F.coalesce(F.col(text_column), F.lit(""))
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    cut = pieces(F.col("text"), special)

    counted = written(piece_lengths(rows.select(F.explode(cut).alias("piece")).groupBy("piece").agg(F.count("*").alias("uses")),
                                    tokenizer_file), "piece-tokens")
    total = counted.agg(F.coalesce(F.sum("uses"), F.lit(0))).first()[0]
    is_frequent = (F.col("uses") * MAX_FREQUENT >= total) & (F.octet_length("piece") <= MAX_FREQUENT_BYTES)
    frequent = counted.where(is_frequent).select("piece", "piece_tokens")
    rare = counted.where(~is_frequent).select(F.col("piece").alias("rest"), F.col("piece_tokens").alias("rest_tokens"))

    # A row's frequent pieces end in one row without a rest, which also carries what describes the
    # whole text, from an empty piece of its own.  In the join such a row has its number for a rest,
    # which keeps these rows apart; whatever it may meet there is ignored.
    numbered = (rows.withColumn("row", F.monotonically_increasing_id())
                .select("row", "doc_id", F.octet_length("text").alias("bytes"),
                        F.explode(F.concat(F.array(F.lit("")), cut)).alias("piece")))
    whole, about = F.col("piece") == "", ["doc_id", "bytes"]
    by_row = (numbered.join(F.broadcast(frequent), "piece", "left")
              .select("row", *(F.when(whole, F.col(c)).alias(c) for c in about),
                      F.when(whole, 0).otherwise(F.coalesce("piece_tokens", F.lit(1))).alias("n"),
                      F.when(F.col("piece_tokens").isNull(), F.col("piece")).otherwise("").alias("rest"))
              .groupBy("row", "rest").agg(F.sum("n").alias("n"), *(F.max(c).alias(c) for c in about))
              .select("row", "n", F.when(F.col("bytes").isNotNull(), F.struct(*about)).alias("about"),
                      F.when(F.col("bytes").isNotNull(), F.col("row").cast("string")).otherwise(F.col("rest")).alias("rest")))
    each = F.when(F.col("about").isNull(), F.col("rest_tokens"))
    return (by_row.join(rare, "rest", "left").groupBy("row")
            .agg(*(F.max(f"about.{c}").alias(c) for c in about), F.sum(F.col("n") * F.coalesce(each, F.lit(1))).alias("n_tokens"))
            .select("doc_id", F.col("bytes").cast("long").alias("n_bytes"), "n_tokens"))
