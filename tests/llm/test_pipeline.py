"""The corpus pipeline from end to end on small tables with odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline
from boxwise.llm.storage import written


def test_each_stage_keeps_its_promise(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        docs = written(stage(spark, docs, odd_dir), name)
        counts.append(docs.count())
        if name != "encode_pieces":
            assert docs.columns == columns
        if name == "drop_near_duplicates":
            assert docs.where("text is not null").groupBy("text").count().where("count > 1").count() == 0
    raw, good, distinct, mixed, encoded = counts
    assert raw * 0.7 < good < raw and good * 0.8 < distinct < good and mixed == encoded > 0
    assert docs.where("not lossless").count() == 0


def test_columns_of_any_name_come_back_unchanged(spark, odd_dir):
    names = ["quality_score", "mix_size", "mix_origin", "mix_copy", "text_hash", "row", "features", "kept"]
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet").withColumns({n: F.concat(F.lit(n), F.col("doc_id")) for n in names})
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = written(stage(spark, docs, odd_dir), name)
    changed = [F.count_if(~F.col(n).eqNullSafe(F.concat(F.lit(n), F.col("doc_id")))) for n in names]
    assert docs.count() > 0 and set(docs.agg(*changed).first()) == {0}


def test_no_documents_give_no_ids(spark, odd_dir, scratch):
    for table, rows in (("documents", 0), ("labels", 100)):
        spark.read.parquet(f"{odd_dir}/{table}.parquet").limit(rows).write.parquet(f"{scratch}/{table}.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
