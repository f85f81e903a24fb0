"""The dashboard refresh writes the same tables the standalone jobs return."""

from __future__ import annotations

from boxwise import jobs
from boxwise.operators import sampling
from boxwise.plans import dashboard
from boxwise.sources.tables import load_sources
from tests.compare import same_multiset, spark_rows
from tests.conftest import data_root


def test_whole_population_matches_the_jobs(spark, small_dir, scratch):
    s = load_sources(spark, small_dir)
    listing = {(r.view, r.table_name): r.row_count for r in dashboard.refresh(
        spark, s.subscribers, s.box_orders, small_dir + "#dash", scratch + "/dash").collect()}
    assert set(v for v, _ in listing) == {"overview", "churn", "experiment", "demand"}
    pairs = [("overview/revenue_by_brand", jobs.revenue_by_brand),
             ("overview/headline", jobs.overview_report),
             ("experiment/ab_test_report", jobs.ab_test_report),
             ("demand/forecast_report", jobs.demand_forecast_report),
             ("churn/model_weights", jobs.model_weights)]
    for path, job in pairs:
        written = spark.read.parquet(f"{scratch}/dash/{path}")
        assert same_multiset(spark_rows(written), spark_rows(job(spark, small_dir))), path


def test_sampled_headline_counts_the_sample(spark, small_dir, scratch):
    s = load_sources(spark, small_dir)
    dashboard.refresh(spark, s.subscribers, s.box_orders, small_dir, scratch + "/d2",
                      sample_size=200, seed=42).collect()
    head = spark.read.parquet(scratch + "/d2/overview/headline").first()
    sample = sampling.sample_customers(s.subscribers, 200, 42)
    want = sampling.sampled_order_kpis(s.box_orders, sample, 200).first()
    assert (head.total_customers, head.total_orders) == (want.total_customers, want.total_orders)


def test_all_customers_are_covered_by_default(spark, scratch, monkeypatch):
    folder = data_root() + "/sf0.01"
    monkeypatch.setattr(jobs, "fresh_folder", lambda *_: scratch + "/d3")
    jobs.dashboard_refresh(spark, folder).collect()
    head = spark.read.parquet(scratch + "/d3/overview/headline")
    assert jobs.customer_count(spark, folder).first()[0] > 1000
    assert same_multiset(spark_rows(head), spark_rows(jobs.overview_report(spark, folder)))
