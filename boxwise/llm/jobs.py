"""The subpackage's operators on whole tables: functions of (spark, folder of tables)."""

from __future__ import annotations

import os
import zlib

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from boxwise.functions.joins import join_with_hot_keys
from boxwise.llm import (chat, lattice, lexical, minhash, mixing, multi_index, quality, token_counts,
                         token_records, top_k, vector_codes, warc)
from boxwise.llm.storage import written
from boxwise.session import fresh_folder


def _read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_record_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token records; length, start and checksum of each as read back."""
    files = fresh_folder(spark, "llm", "token-records")
    index = token_records.write_token_records(
        _read(spark, folder, "documents"), _tokenizer("word_bpe_49k.json"), files, end_id=1)

    def summary(ids: np.ndarray) -> tuple[int, int]:
        return len(ids), zlib.crc32(ids.astype("<u4").tobytes())

    return token_records.map_token_records(index, files, summary, "n_tokens long, ids_crc32 long")


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC and return what the archives hold for each."""
    archives = fresh_folder(spark, "llm", "archives")
    index = warc.write_archives(_read(spark, folder, "pages"), archives, date="2026-01-05T00:00:00Z")
    records = written(warc.read_archives(index, archives, with_payload=False), "archived-pages")
    return warc.resolve_revisits(records).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def document_token_counts(spark: SparkSession, folder: str, limit: int = 512) -> DataFrame:
    """Bytes and tokens of each document, and whether it exceeds ``limit`` tokens."""
    counts = token_counts.count_tokens(_read(spark, folder, "documents"), _tokenizer("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents: three-word shingles, 85 percent in common."""
    return minhash.near_duplicates(_read(spark, folder, "documents"), width=3, percent=85)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """What a mix of 1.5 times all words takes of each document, sources weighing 5, 2 and 1 in turn."""
    planned = mixing.plan_mix(_read(spark, folder, "documents"), [5, 2, 1], share=1.5, max_repeats=2)
    return planned.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                          F.col("mix_target").alias("target"),
                          (F.size("mix_copies") * F.col("mix_size")).cast("long").alias("taken"))


def held_out(doc_id: Column) -> Column:
    """Whether the quality model must not learn from a document's label."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def known_labels(spark: SparkSession, folder: str) -> DataFrame:
    """The labels that may be learned from."""
    return _read(spark, folder, "labels").where(~held_out(F.col("doc_id")))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document; labels of a fixed third are never learned from."""
    scored = quality.with_quality(_read(spark, folder, "documents"), known_labels(spark, folder), ["doc_id"])
    return scored.select("doc_id", F.coalesce(held_out(F.col("doc_id")), F.lit(False)).alias("held_out"),
                         F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))


def sampled_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """A sampled segmentation of every document into SentencePiece ids."""
    return lattice.encode_sampled(_read(spark, folder, "documents"), _tokenizer("piece_bpe_32k.model"))


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Components of embeddings with equal labels and a cosine of 0.93 or more."""
    return multi_index.near_duplicate_vectors(_read(spark, folder, "embeddings"), cosine=0.93)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, by inner product of 64ths."""
    return top_k.top_k(_read(spark, folder, "embeddings"), "vec_id % 20 = 0", k=20, scale=64.0)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Four-byte codes of all embeddings in 1024ths, their errors, and the errors of all vectors with the same label."""
    whole = vector_codes.whole_vectors(_read(spark, folder, "embeddings"), scale=1024, parts=4)
    codebooks = vector_codes.learn_codebooks(whole, parts=4)
    # As text with a mark in front, a missing label is a key like any other.
    key = F.coalesce(F.concat(F.lit("="), F.col("label").cast("string")), F.lit(""))
    codes = written(vector_codes.encode_vectors(whole, codebooks).select("vec_id", "code", "error", key.alias("same")),
                    "vector-codes")
    totals = codes.groupBy("same").agg(F.sum("error").alias("label_error"))
    return join_with_hot_keys(codes, totals, "same").select(
        "vec_id", "code", "error", "label_error", F.lit(vector_codes.codebook_digest(codebooks)).alias("codebooks_sha256"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that share the rarest terms with each benchmark item: where to look for leaked passages."""
    return lexical.search_documents(_read(spark, folder, "documents"), _read(spark, folder, "benchmark"), k=10)


def formatted_conversations(turns: DataFrame) -> DataFrame:
    """Write all conversations as token ids with loss masks, and digest what the written records say."""
    tokenizer = _tokenizer("byte_bpe_50k.json")
    records = written(chat.format_conversations(turns, tokenizer), "conversations")
    return chat.conversation_digests(chat.read_conversations(records, tokenizer))
