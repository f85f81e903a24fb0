"""From raw documents to sampled token ids: filter, de-duplicate, mix and encode.

Every stage takes the documents that the one before it kept and returns
documents with the same columns, whatever their names; the last returns token
ids.  A null text counts as an empty one everywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise.llm import jobs, lattice, minhash, mixing, quality
from boxwise.llm.storage import written


def packed(docs: DataFrame) -> DataFrame:
    """What the stages look at, and the whole document as ``row``, so that its columns clash with none of theirs."""
    return docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("row"))


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score lies above the border learned from the labels.

    Every row is scored for itself, repeated and empty ones too.  Without labels
    of both kinds all are kept.
    """
    scored = quality.with_quality(packed(docs), jobs.known_labels(spark, sf_dir), ["row"])
    # As an array the score is computed once; a condition would be pushed down and compute it again.
    good = F.explode(F.filter(F.array("quality_score"), lambda score: score >= 0.5))
    return scored.withColumn("quality_score", good).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group that shares 80 percent of its five-word shingles; repeated rows once.

    Documents without words are no duplicates of each other and stay.
    """
    near = minhash.near_duplicates(docs, width=5, percent=80)
    rows = packed(docs).select("doc_id", F.xxhash64("text").alias("text_hash"), "row")
    kept = rows.join(near.where("not kept").select("doc_id").distinct(), "doc_id", "left_anti")
    return kept.dropDuplicates(["doc_id", "text_hash"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of a mix that weighs sources 5, 2 and 1 in turn, none more than twice.

    Documents without a source form one of their own.  A source without words is left out.
    """
    return mixing.draw_mix(mixing.plan_mix(packed(docs), [5, 2, 1], share=1.5, max_repeats=2), ["row"]).select("row.*")


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A sampled segmentation of each document into SentencePiece ids; an empty text has none."""
    return lattice.encode_sampled(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


STAGES = [("keep_good", keep_good), ("drop_near_duplicates", drop_near_duplicates),
          ("mix_sources", mix_sources), ("encode_pieces", encode_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each stage's rows are written before the next reads them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name)
    return docs
