"""The helpers that keep jobs balanced on skewed data give exact results."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from boxwise import jobs
from boxwise.functions import partitions
from boxwise.functions.joins import hot_keys, join_with_hot_keys
from boxwise.functions.ordering import global_row_number
from boxwise.operators import model, sampling
from boxwise.sources.tables import read_source
from tests.compare import same_multiset, spark_rows


@pytest.fixture(scope="module")
def skewed(spark):
    # Invented facts: key 7 holds 40% of 5,000 rows, the rest spread over 300 keys,
    # plus NULL keys and keys missing from the dimension.
    facts = spark.range(5000).select(
        F.when(F.col("id") % 5 < 2, F.lit(7))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .otherwise(F.col("id") % 320).alias("k"),
        F.col("id").alias("v"))
    dim = spark.range(300).select(F.col("id").alias("k"), (F.col("id") * 10).alias("attr"))
    return facts, dim


def test_hot_keys_are_found_and_bounded(skewed):
    facts, _ = skewed
    assert hot_keys(facts, "k", share=0.05) == [7]
    assert len(hot_keys(facts, "k", share=0.001)) <= 1000


@pytest.mark.parametrize("share", [0.05, 0.9])
def test_hot_key_join_equals_plain_join(skewed, share):
    facts, dim = skewed
    got = spark_rows(join_with_hot_keys(facts, dim, "k", share=share).select("k", "v", "attr"))
    want = spark_rows(facts.join(dim, "k").select("k", "v", "attr"))
    assert same_multiset(got, want)


def test_global_row_number_is_dense_and_ordered(spark):
    # Invented rows with many exact duplicates and NULL sort keys.
    df = spark.range(3000).select((F.col("id") % 17).alias("a"),
                                  F.when(F.col("id") % 11 == 0, F.lit(None))
                                  .otherwise(F.col("id") % 5).alias("b"))
    order = [F.col("a").asc_nulls_last(), F.col("b").asc_nulls_last()]
    rows = global_row_number(df, order, "rn", partitions=7).collect()
    ranks = sorted(r.rn for r in rows)
    assert ranks == list(range(1, 3001))
    by_rank = [(r.a, 99 if r.b is None else r.b) for r in sorted(rows, key=lambda r: r.rn)]
    assert by_rank == sorted(by_rank)


@pytest.mark.parametrize("n", [1, 10, 1999, 2000, 2500])
def test_sample_equals_brute_force(spark, n):
    ids = spark.range(1, 2001).select(F.col("id").alias("customer_id"))
    repeated = ids.unionByName(ids.where(F.col("customer_id") % 3 == 0))
    got = {r.customer_id for r in sampling.sample_customers(repeated, n, 7).collect()}
    order = sorted(range(1, 2001),
                   key=lambda c: (hashlib.md5(f"sample:7:{c}".encode()).hexdigest(), c))
    assert got == set(order[:n])


def test_exact_auc_when_every_score_ties(spark):
    df = spark.createDataFrame([(0.3, i % 2) for i in range(50)], "churn_risk double, churned int")
    assert model.exact_auc(df).first().auc == pytest.approx(0.5)


def test_tasks_keep_their_size_when_tables_grow(spark, monkeypatch):
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 100)
    before = spark.conf.get(partitions.PARTITIONS)
    for rows, tasks in ((1000, 10), (5001, 51), (1, int(before))):
        with partitions.small_tasks(spark.range(rows)):
            assert spark.conf.get(partitions.PARTITIONS) == str(tasks)
    assert spark.conf.get(partitions.PARTITIONS) == before


@pytest.mark.parametrize("name", ["validate_tables", "expected_future_orders", "churn_model_backtest"])
def test_large_tables_are_worked_on_in_more_tasks(spark, small_dir, monkeypatch, name):
    seen, store = [], jobs.materialize

    def watched(df, folder):
        seen.append(int(spark.conf.get(partitions.PARTITIONS)))
        return store(df, folder)

    monkeypatch.setattr(jobs, "materialize", watched)
    monkeypatch.setattr(partitions, "ROWS_PER_PARTITION", 500)
    getattr(jobs, name)(spark, small_dir)
    assert seen and min(seen) == -(-read_source(spark, small_dir, "box_orders").count() // 500)
