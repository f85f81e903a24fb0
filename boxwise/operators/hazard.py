"""What makes an order a customer's last one for a while: a Cox regression over order weeks.

Every week in which a customer orders is one observation, described by what was
known at that moment.  In each week the customers who lapse are compared with
all who ordered in it (Breslow's partial likelihood with a ridge penalty), so
whatever makes a whole week good or bad cancels out.

The behaviour at all moments comes from one pass: orders are summed by customer
and week, and windows over a customer's weeks do the rest.  Each Newton step of
the fit sends a few sums for each week to the driver, never the observations.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from boxwise.operators.churn import LOOKBACK_WEEKS
from boxwise.operators.model import ModelFitError

HAZARD_FEATURES = ["orders_last_8w", "late_last_8w", "tenure_weeks", "avg_meals"]


def order_moments(orders: DataFrame, lookup: DataFrame, horizon: int = 6) -> DataFrame:
    """``customer_id``, ``week``, the features at its end and ``lapsed``, for every order week whose horizon has passed."""
    late = F.col("delivered_on_time") == F.lit(False)
    weekly = (orders.where("customer_id is not null and week is not null").groupBy("customer_id", "week")
              .agg(F.count(F.lit(1)).alias("n"), F.count_if(late).alias("late"),
                   F.sum("n_meals").alias("meals"), F.count("n_meals").alias("counted")))
    by_week = Window.partitionBy("customer_id").orderBy("week")
    recent = by_week.rangeBetween(1 - LOOKBACK_WEEKS, 0)
    silent = F.coalesce(F.lead("week").over(by_week) > F.col("week") + horizon, F.lit(True))
    moments = weekly.select(
        "customer_id", "week", F.sum("n").over(recent).alias("orders_last_8w"), F.sum("late").over(recent).alias("late_last_8w"),
        F.coalesce(F.try_divide(F.sum("meals").over(by_week), F.sum("counted").over(by_week)), F.lit(0.0)).alias("avg_meals"),
        silent.cast("int").alias("lapsed"))
    last = orders.agg(F.max("week")).scalar()
    tenure = F.coalesce(F.col("week") - F.col("signup_week"), F.lit(0))
    return (moments.where(F.col("week") <= last - horizon)
            .join(lookup.select("customer_id", "signup_week"), "customer_id", "left")
            .withColumn("tenure_weeks", tenure).select("customer_id", "week", *HAZARD_FEATURES, "lapsed"))


def lapse_hazard(moments: DataFrame, features: list[str] = HAZARD_FEATURES, tol: float = 1e-10,
                 max_iter: int = 50) -> DataFrame:
    """One row for each feature: ``weight`` of its standardised value, ``std_error``, and ``hazard_ratio`` of one unit more.

    ``moments`` is read once for each step, so pass a stored table.  A constant
    feature has weight 0 and hazard ratio 1.
    """
    k, spark = len(features), moments.sparkSession
    found = moments.agg(*(F.struct(F.avg(f), F.stddev_samp(f)) for f in features)).first()
    means, deviations = (np.array([pair[i] or 0.0 for pair in found]) for i in (0, 1))
    z = [(F.col(f) - float(m)) / float(s) if s > 0 else F.lit(0.0) for f, m, s in zip(features, means, deviations)]
    # A week without a lapse says nothing about the weights.
    lapses = moments.groupBy("week").agg(F.sum("lapsed").alias("lapses")).where("lapses > 0")
    rows = moments.join(F.broadcast(lapses), "week").select("week", "lapsed", *(c.alias(f"z{i}") for i, c in enumerate(z)))
    total = rows.agg(*(F.coalesce(F.sum(F.col("lapsed") * F.col(f"z{i}")), F.lit(0.0)) for i in range(k))).first()

    def step_from(b: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
        """The objective at ``b`` with its gradient and second derivatives."""
        size = F.exp(sum((F.lit(float(w)) * F.col(f"z{i}") for i, w in enumerate(b)), F.lit(0.0)))
        pairs = [(i, j) for i in range(k) for j in range(i, k)]
        sums = np.array(rows.withColumn("e", size).groupBy("week").agg(
            F.sum("lapsed"), F.sum("e"), *(F.sum(F.col("e") * F.col(f"z{i}")) for i in range(k)),
            *(F.sum(F.col("e") * F.col(f"z{i}") * F.col(f"z{j}")) for i, j in pairs)).drop("week").collect(), dtype=float)
        objective, gradient, bend = float(b @ b) / 2 - float(b @ total), b - total, np.eye(k)
        for lapsed, all_, *rest in sums:  # one row for each week
            mean, second = np.array(rest[:k]) / all_, np.zeros((k, k))
            for (i, j), value in zip(pairs, rest[k:]):
                second[i, j] = second[j, i] = value / all_
            objective += lapsed * np.log(all_)
            gradient = gradient + lapsed * mean
            bend += lapsed * (second - np.outer(mean, mean))
        return objective, gradient, bend

    b, best = np.zeros(k), None
    for _ in range(max_iter):
        objective, gradient, bend = step_from(b)
        if best is not None and objective > best[0] + 1e-9 * abs(best[0]):
            b = (b + best[1]) / 2  # too far
            continue
        best, step = (objective, b), np.linalg.solve(bend, gradient)
        if np.abs(step).max() < tol:
            break
        b = b - step
    else:
        raise ModelFitError(f"the fit has not settled after {max_iter} steps")
    errors = np.sqrt(np.diag(np.linalg.inv(bend)))
    ratios = [np.exp(w / s) if s > 0 else 1.0 for w, s in zip(b, deviations)]
    return spark.createDataFrame([(f, float(w), float(e), float(r)) for f, w, e, r in zip(features, b, errors, ratios)],
                                 "feature string, weight double, std_error double, hazard_ratio double")
