"""Recompute the four dashboard views for one cutoff, horizon and sample size.

The dashboard works on a repeatable sample of customers (all of them when the
sample size covers the base).  Each view's tables are written under one
output folder, and the result lists what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise.operators import demand, experiment, lookup as lk, model, overview, sampling
from boxwise.plans import churn_model


def refresh(spark: SparkSession, subscribers: DataFrame, orders: DataFrame, source: str,
            out: str, cutoff: int = 25, horizon: int = 6,
            sample_size: int | None = None, seed: int = 42) -> DataFrame:
    """Write the overview, churn, experiment and demand tables; list them.

    Returns one row per written table: ``view``, ``table_name``, ``row_count``.
    """
    if sample_size is not None:
        sample = sampling.sample_customers(subscribers, sample_size, seed)
        restricted = {"subscribers": subscribers.join(sample, "customer_id", "left_semi"),
                      "orders": sampling.restrict_orders(orders, sample)}
        for name, df in restricted.items():  # written once, read by every view
            df.write.parquet(f"{out.rstrip('/')}/sample/{name}")
        subscribers, orders = (spark.read.parquet(f"{out.rstrip('/')}/sample/{name}") for name in restricted)
        source = f"{source}#sample={sample_size}:{seed}"
    lookup = lk.subscriber_lookup(subscribers)
    run = churn_model.run(spark, orders, lookup, source, cutoff, horizon)
    scored = run.scored()
    views = {
        ("overview", "headline"): overview.overview_report(subscribers, orders),
        ("overview", "revenue_by_brand"): overview.revenue_by_brand(orders, lookup),
        ("overview", "customers_by_region"): overview.customers_by_region(subscribers),
        ("churn", "model_report"): churn_model.churn_model_report(
            spark, orders, lookup, source, cutoff, horizon, result=run),
        ("churn", "model_weights"): model.model_weights(run.fit, spark),
        ("churn", "top_at_risk"): model.top_at_risk(scored),
        ("experiment", "arm_summary"): experiment.arm_summary(
            experiment.reorder_outcome(orders, lookup, cutoff, horizon)),
        ("experiment", "ab_test_report"): experiment.ab_test_report(
            orders, lookup, cutoff, horizon),
        ("demand", "forecast_report"): demand.demand_forecast_report(orders),
    }
    listing = None
    for (view, name), df in views.items():
        path = f"{out.rstrip('/')}/{view}/{name}"
        df.write.parquet(path)
        row = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(view).alias("view"), F.lit(name).alias("table_name"), "row_count")
        listing = row if listing is None else listing.unionByName(row)
    return listing
