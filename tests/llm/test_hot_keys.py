"""Very frequent keys do not end up in one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from boxwise.llm import components, warc


@pytest.fixture()
def fixed_partitions(spark):
    """Small shuffles keep their partitions, as large ones would."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    yield
    for name in ("adaptive.coalescePartitions.enabled", "autoBroadcastJoinThreshold"):
        spark.conf.unset(f"spark.sql.{name}")
    spark.conf.set("spark.sql.shuffle.partitions", "4")


def test_copies_of_one_page_are_archived_by_many_tasks(spark, fixed_partitions):
    common, twice = "<p>not found</p>" * 100, "<p>seen twice</p>" * 100
    html = {**{i: common for i in range(600)}, **{i: "" for i in range(600, 1000)}, 1000: twice, 1001: twice}
    pages = spark.createDataFrame([(i, "http://a.example", h) for i, h in html.items()], "page_id long, url string, html string")
    planned = warc.plan_records(pages).select("page_id", "refers_to", F.spark_partition_id().alias("task")).collect()
    assert {r.page_id: r.refers_to for r in planned} == {
        i: 599 if i < 599 else 1001 if i == 1000 else None for i in html}
    tasks = [r.task for r in planned]
    assert max(map(tasks.count, set(tasks))) < 150


def test_components_with_hubs_and_chains(spark, fixed_partitions):
    names = list(range(900))
    random.Random(3).shuffle(names)  # hubs and ends of chains have any rank among their neighbours
    edges = [(0, i) for i in range(1, 400)] + [(i, i + 1) for i in range(400, 470)] + [(500, i) for i in range(501, 800)] + [(399, 500)]
    edges = [(names[a], names[b]) for a, b in edges] + [(names[850], names[850])]
    found = components.connected_components(spark.createDataFrame(edges * 2, "a long, b long")).collect()
    first = {*names[:400], *names[500:800]}
    second = set(names[400:471])
    assert len(found) == len(first) + len(second)
    assert {r.node: r.component for r in found} == {n: min(group) for group in (first, second) for n in group}
