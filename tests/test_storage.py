"""Round trips and restart safety of the storage jobs."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boxwise import jobs
from boxwise.operators import orders as ords
from boxwise.plans.orders_table import OrdersTable
from boxwise.sources import catalog, feed
from boxwise.sources.tables import read_source
from tests.compare import same_multiset, spark_rows


def test_csv_round_trip_keeps_rows_and_types(spark, odd_dir, scratch):
    orders = read_source(spark, odd_dir, "box_orders")
    target = os.path.join(scratch, "csv")
    catalog.export_orders_csv(orders, target)
    back = catalog.read_orders_csv(spark, target)
    assert back.schema == orders.schema
    assert same_multiset(spark_rows(back), spark_rows(orders))
    text = spark.read.text(target).where(~F.col("value").startswith("order_id")).limit(200)
    flags = {v.split(",")[5] for (v,) in text.collect()}
    assert flags <= {"True", "False", ""}
    header = spark.read.text(target).first()[0]
    assert header == "order_id,customer_id,week,n_meals,box_price_nok,delivered_on_time,received_at"


def test_export_refuses_foreign_folder(spark, small_dir, scratch):
    os.makedirs(os.path.join(scratch, "taken"))
    with pytest.raises(FileExistsError):
        catalog.export_orders_csv(read_source(spark, small_dir, "box_orders"),
                                  os.path.join(scratch, "taken"))


def test_save_and_list_tables(spark, small_dir, scratch):
    src = {n: read_source(spark, small_dir, n) for n in ("subscribers", "brand_countries")}
    counts = {r.table_name: r.row_count for r in
              catalog.save_tables(spark, src, "boxwise_test_db", scratch + "/db").collect()}
    assert counts == {n: df.count() for n, df in src.items()}
    names = {r.name for r in catalog.list_tables(spark, "boxwise_test_db").collect()}
    assert names == {"subscribers", "brand_countries"}
    assert spark.table("boxwise_test_db.subscribers").schema == src["subscribers"].schema


def test_load_or_build_reuses_and_survives_partial_writes(spark, small_dir, scratch):
    subs = read_source(spark, small_dir, "subscribers")
    calls = []

    def build():
        calls.append(1)
        return subs.limit(10)

    # A stopped earlier attempt: files but no commit marker.
    partial = os.path.join(scratch, "t", "attempt=00000000000000-stopped")
    os.makedirs(partial)
    open(os.path.join(partial, "part-0.parquet"), "w").close()
    first = catalog.load_or_build(spark, scratch, {"t": build}).first()
    second = catalog.load_or_build(spark, scratch, {"t": build}).first()
    assert first.row_count == second.row_count == 10
    assert len(calls) == 1


def test_merge_is_idempotent_and_keeps_conflicts(spark, odd_dir, scratch):
    orders = read_source(spark, odd_dir, "box_orders")
    lines = feed.valid_lines(feed.parse_order_feed(read_source(spark, odd_dir, "order_feed")))
    table = OrdersTable(spark, scratch + "/orders")
    table.create_from(orders)
    v1 = table.merge(lines)
    after_first = spark_rows(table.orders())
    v2 = table.merge(lines)
    assert v2 == v1
    assert same_multiset(after_first, spark_rows(table.orders()))
    at_once = ords.merged_orders(ords.merge_candidates(
        ords.order_candidates(orders, 0).unionByName(ords.feed_candidates(lines))))
    assert same_multiset(after_first, spark_rows(at_once))


def test_clean_box_orders_is_a_fixed_point(spark, odd_dir):
    orders = read_source(spark, odd_dir, "box_orders")
    once, _ = ords.clean_box_orders(orders)
    twice, quarantine = ords.clean_box_orders(once)
    assert same_multiset(spark_rows(once), spark_rows(twice))
    assert quarantine.count() == 0


def test_feed_lines_partition_into_valid_and_rejected(spark, odd_dir):
    raw = read_source(spark, odd_dir, "order_feed")
    parsed = feed.parse_order_feed(raw)
    valid = feed.valid_lines(parsed).select("feed_file", "line_no")
    bad = feed.rejected_lines(parsed).select("feed_file", "line_no")
    assert valid.intersect(bad).count() == 0
    assert valid.count() + bad.count() == raw.select("feed_file", "line_no").distinct().count()


def test_assign_order_ids_dense(spark, odd_dir):
    ids = jobs.assign_order_ids(spark, odd_dir)
    n = read_source(spark, odd_dir, "box_orders").count()
    agg = ids.agg(F.min("new_order_id"), F.max("new_order_id"),
                  F.count_distinct("new_order_id")).first()
    assert tuple(agg) == (1, n, n)


def test_orders_table_reopens_with_its_bucketing(spark, small_dir, scratch):
    orders = read_source(spark, small_dir, "box_orders")
    table = OrdersTable(spark, scratch + "/orders", buckets=3)
    table.create_from(orders)
    before = spark_rows(table.orders())
    name = table._table_name(table.current_version())
    spark.sql(f"DROP TABLE {name}")  # as in a new session: files stay, catalog entry is gone
    reopened = OrdersTable(spark, scratch + "/orders", buckets=7)
    assert reopened.buckets() == 3
    grouped = reopened.state().groupBy("order_id").count()
    grouped.write.format("noop").mode("overwrite").save()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan, plan
    assert same_multiset(spark_rows(reopened.orders()), before)


def test_write_csv_round_trips_any_table(spark, odd_dir, scratch):
    from boxwise.schemas import SUBSCRIBERS
    from boxwise.sources.tables import read_csv
    subs = read_source(spark, odd_dir, "subscribers")
    catalog.write_csv(subs, scratch + "/subs")
    back = read_csv(spark, scratch + "/subs", SUBSCRIBERS)
    # Empty strings and NULLs share the empty field in CSV; the source has no empty strings.
    assert same_multiset(spark_rows(back), spark_rows(subs))


def test_csv_feed_lines_parse_end_to_end(spark, scratch):
    path = os.path.join(scratch, "feed.csv")
    # An invented landed file: padded fields, a decimal comma and an unknown flag.
    with open(path, "w") as fh:
        fh.write("feed_file,line_no,received_at,order_id,customer_id,week,n_meals,"
                 "box_price_nok,delivered_on_time\n")
        fh.write('f1,1,2026-02-01 10:00:00, 5000000723 ,1000,7,5,429.0, TRUE \n')
        fh.write('f1,2,2026-02-01 10:00:00,77,1000,7,5,"429,00",True\n')
        fh.write('f1,3,2026-02-01 10:00:00,78,1000,7,5,429,yes\n')
    parsed = feed.parse_order_feed(feed.read_order_feed(spark, path, fmt="csv"))
    rows = {r.line_no: r for r in parsed.collect()}
    assert rows[1].reason is None and rows[1].order_id == 5000000723
    assert rows[1].delivered_on_time is True
    assert rows[2].reason == "bad_box_price_nok"
    assert rows[3].reason == "bad_delivered_on_time"
