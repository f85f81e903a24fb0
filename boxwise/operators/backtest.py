"""How a churn model trained on the past would have ranked each later week's customers.

The labelled rows of all cutoffs come from one pass over the orders: they are
reduced to customer-weeks, and each customer-week stands for the cutoffs at
which it is the customer's latest order (at most six).  All models are then
fitted together, one aggregate per Newton step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.operators import model
from boxwise.operators.churn import ACTIVE_WEEKS, LOOKBACK_WEEKS
from boxwise.schemas import FEATURES


def training_rows_by_cutoff(orders: DataFrame, lookup: DataFrame, first: int, last: int, horizon: int) -> DataFrame:
    """The labelled feature table of every cutoff from ``first`` to ``last``, with its ``cutoff``."""
    late = F.col("delivered_on_time") == F.lit(False)
    weeks = (orders.where(F.col("customer_id").isNotNull() & (F.col("week") <= last + horizon))
             .groupBy("customer_id", "week")
             .agg(F.count(F.lit(1)).alias("_n"), F.count(F.when(late, 1)).alias("_late"),
                  F.sum("n_meals").alias("_meals"), F.count("n_meals").alias("_boxes")))
    order = Window.partitionBy("customer_id").orderBy("week")
    past = order.rowsBetween(Window.unboundedPreceding, 0)
    ages = []
    for age in range(ACTIVE_WEEKS):  # weeks from the latest order to the cutoff
        recent = order.rangeBetween(age - LOOKBACK_WEEKS + 1, 0)
        ages.append(F.struct(F.lit(age).alias("weeks_since_last_order"),
                             F.sum("_n").over(recent).alias("orders_last_8w"),
                             F.sum("_late").over(recent).alias("late_last_8w")))
    seen = weeks.select("customer_id", "week", F.lead("week").over(order).alias("_next"),
                        F.try_divide(F.sum("_meals").over(past), F.sum("_boxes").over(past)).alias("_avg"),
                        F.array(*ages).alias("_ages"))
    rows = (seen.select("customer_id", "_next", "_avg", "week", F.explode("_ages").alias("_a"))
            .select("customer_id", "_next", "_avg", "_a.*",
                    (F.col("week") + F.col("_a.weeks_since_last_order")).alias("cutoff"))
            .where(F.col("cutoff").between(first, last) & (F.col("_next").isNull() | (F.col("_next") > F.col("cutoff")))))
    return rows.join(lookup.select("customer_id", "signup_week"), "customer_id", "left").select(
        "cutoff", "customer_id", "weeks_since_last_order", "orders_last_8w", "late_last_8w",
        F.coalesce(F.col("cutoff") - F.col("signup_week"), F.lit(0)).alias("tenure_weeks"),
        F.coalesce("_avg", F.lit(0.0)).alias("avg_meals"),
        (F.col("_next").isNull() | (F.col("_next") > F.col("cutoff") + horizon)).cast("int").alias("churned"))


def churn_model_backtest(rows: DataFrame, first: int, last: int, horizon: int) -> DataFrame:
    """One row per cutoff: sizes, the AUC of the model and of recency alone, and the mean risk.

    ``rows`` hold the cutoffs from ``first - horizon``; the model tested at a
    cutoff is trained and scaled on the rows of ``horizon`` weeks before, whose
    labels were known by then.
    """
    spark = rows.sparkSession
    scales = rows.groupBy(F.col("cutoff").alias("_model")).agg(
        *[F.avg(f).alias(f"_m_{f}") for f in FEATURES], *[F.stddev_samp(f).alias(f"_s_{f}") for f in FEATURES])

    def scaled(part: DataFrame) -> DataFrame:
        joined = part.join(F.broadcast(scales), "_model", "left")  # one row per cutoff
        return joined.select(*part.columns, *[
            model.z_score(F.col(f), F.col(f"_m_{f}"), F.col(f"_s_{f}")).alias(model.Z_PREFIX + f) for f in FEATURES])

    train = rows.where(F.col("cutoff") <= last - horizon).withColumn("_model", F.col("cutoff"))
    test = rows.where(F.col("cutoff") >= first).withColumn("_model", F.col("cutoff") - horizon)
    fits = model.fit_logistic_groups(scaled(train), "_model")
    weights = spark.createDataFrame([(m, [*fit.weights, fit.intercept]) for m, fit in fits.items()],
                                    "_model int, _w array<double>")
    logit = sum((F.col("_w")[i] * F.col(model.Z_PREFIX + f) for i, f in enumerate(FEATURES)), F.col("_w")[len(FEATURES)])
    scored = scaled(test).join(F.broadcast(weights), "_model", "left").select(
        "cutoff", "churned", "weeks_since_last_order", model.risk(logit).alias("churn_risk"))
    sizes = scored.groupBy("cutoff").agg(F.count(F.lit(1)).alias("n_test"), F.sum("churned").alias("n_churned"),
                                         F.avg("churn_risk").alias("mean_risk"))
    auc = model.exact_auc_groups(scored, "cutoff").select("cutoff", "auc")
    recency = (model.exact_auc_groups(scored, "cutoff", score_col="weeks_since_last_order")
               .select("cutoff", F.col("auc").alias("recency_auc")))
    trained = train.groupBy((F.col("cutoff") + horizon).alias("cutoff")).agg(F.count(F.lit(1)).alias("n_train"))
    every = spark.range(first, last + 1).select(F.col("id").cast("int").alias("cutoff"))
    for part in (trained, sizes, auc, recency):
        every = every.join(part, "cutoff", "left")
    return every.select("cutoff", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("n_train", "n_test", "n_churned")],
                        "auc", "recency_auc", "mean_risk").orderBy("cutoff")
