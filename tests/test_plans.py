"""Physical-plan shape: pushdown, pruning, no Python on the hot paths."""

from __future__ import annotations

import pytest

from boxwise import jobs
from boxwise.operators import quality
from boxwise.sources.tables import read_source

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas",
                "MapInPandas", "PythonUDF")

# Queries whose plans must stay entirely in the JVM.
JVM_ONLY = ["order_kpis", "revenue_by_brand", "revenue_by_region", "churn_features",
            "churn_training_table", "churn_summary", "two_proportion_ztest",
            "demand_forecast_report", "churn_sensitivity", "experiment_sensitivity",
            "ingest_order_feed", "clean_box_orders", "validate_tables", "cohort_retention",
            "subscriber_flow", "reorder_drivers", "late_rate_by_region", "with_country",
            "normalize_subscriber_text", "revenue_by_country"]


def _result(spark, folder: str, name: str):
    if name == "validate_tables":  # the job returns stored counts; the plan behind them is the operator's
        return quality.validate_tables(*(read_source(spark, folder, table) for table in ("subscribers", "box_orders")))
    return getattr(jobs, name)(spark, folder)


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JVM_ONLY)
def test_no_python_in_plan(spark, small_dir, name):
    if name in ("ingest_order_feed", "clean_box_orders"):
        from boxwise.sources import feed
        from boxwise.operators import orders as ords
        from boxwise.sources.tables import load_sources
        s = load_sources(spark, small_dir)
        df = (feed.valid_lines(feed.parse_order_feed(s.order_feed)) if name == "ingest_order_feed"
              else ords.clean_box_orders(s.box_orders)[0])
    else:
        df = _result(spark, small_dir, name)
    plan = _plan(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_cutoff_filter_reaches_the_scan(spark, small_dir):
    plan = _plan(jobs.churn_features(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "box_orders" in line]
    assert scan and "LessThanOrEqual(week,25)" in scan[0]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = _plan(jobs.weekly_orders(spark, small_dir))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line][0]
    assert "ReadSchema: struct<week:int>" in scan


def test_order_rows_are_aggregated_before_the_subscriber_join(spark, small_dir):
    plan = jobs.revenue_by_brand(spark, small_dir)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.index("Join Inner")
    assert "Aggregate [customer_id" in plan[join_at:]


def test_only_partial_aggregates_gather_to_one_task(spark, small_dir):
    """Row-level data never funnels into one task: a single-partition exchange
    only ever carries the output of a partial (map-side) aggregate."""
    for name in ("churn_training_table", "subscriber_flow", "cohort_retention",
                 "churn_sensitivity", "experiment_sensitivity", "revenue_by_brand",
                 "orders_with_customers", "validate_tables"):
        df = _result(spark, small_dir, name)
        df.collect()
        lines = _plan(df).splitlines()
        for i, line in enumerate(lines):
            if "Exchange SinglePartition" in line:
                child = next(x for x in lines[i + 1:] if x.strip())
                assert "Aggregate" in child, (name, line, child)


def test_merge_reads_the_stored_state_without_a_shuffle(spark, small_dir, scratch):
    from boxwise.plans.orders_table import OrdersTable
    from boxwise.sources import feed
    from boxwise.sources.tables import load_sources
    s = load_sources(spark, small_dir)
    table = OrdersTable(spark, scratch + "/orders", buckets=4)
    table.create_from(s.box_orders)
    merged = table.merged_with(feed.valid_lines(feed.parse_order_feed(s.order_feed)))
    merged.write.format("noop").mode("overwrite").save()
    lines = _plan(merged).splitlines()
    scan = next(i for i, line in enumerate(lines) if "boxwise_state" in line)
    parent = lines[scan - 1]
    assert "Exchange" not in parent, parent
    assert any("SortMergeJoin" in line and "FullOuter" in line for line in lines[:scan])
