"""Analyses on stored tables give what they give on the files the tables came from."""

from __future__ import annotations

import pytest

from boxwise import jobs
from boxwise.sources.catalog import write_csv
from boxwise.sources.tables import load_sources
from tests.compare import same_multiset, spark_rows


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
def test_figures_from_exports_equal_the_jobs(spark, request, scratch, which):
    folder = request.getfixturevalue(which)
    sources = load_sources(spark, folder)
    write_csv(sources.subscribers, f"{scratch}/customers")
    write_csv(sources.box_orders, f"{scratch}/orders")
    found = dict(map(tuple, jobs.analyze_csv_exports(spark, scratch).collect()))
    kpis, churn = jobs.order_kpis(spark, folder).first(), jobs.churn_summary(spark, folder).first()
    test = jobs.ab_test_report(spark, folder).first()
    assert found == pytest.approx({
        "total_customers": jobs.customer_count(spark, folder).first()[0], **kpis.asDict(), **churn.asDict(),
        "model_auc": jobs.roc_auc(spark, folder).first()["auc"], "discount_lift_pp": test["lift_pp"],
        "discount_p_value": test["p_value"], "forecast_orders": jobs.forecast_next_week(spark, folder).first()["forecast"]})
    stored = "catalog:" + jobs.IMPORT_DATABASE
    for job in (jobs.revenue_by_brand, jobs.churn_by_brand, jobs.cohort_retention):
        assert same_multiset(spark_rows(job(spark, stored)), spark_rows(job(spark, folder)))


def test_too_few_customers_leave_only_the_model_out(spark, small_dir, scratch):
    sources = load_sources(spark, small_dir)
    write_csv(sources.subscribers, f"{scratch}/customers")
    write_csv(sources.box_orders.limit(0), f"{scratch}/orders")
    found = dict(map(tuple, jobs.analyze_csv_exports(spark, scratch).collect()))
    assert len(found) == 10 and found["model_auc"] is None
    assert found["total_customers"] > 0 and found["total_orders"] == 0
