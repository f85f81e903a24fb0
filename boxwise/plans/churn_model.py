"""The churn analysis as one plan: training table, scaling, split, fit, reports.

The labelled feature table is written once per (input, cutoff, horizon) to the
application's folder and read back, which cuts the lineage before the
iterative fit and lets every model job reuse it.  The prepared table (raw
features, z-scores, label, split flag) is written the same way.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise.operators import boosting, churn, model
from boxwise.schemas import FEATURES
from boxwise.session import fresh_folder, run_folder
from boxwise.sources.store import complete_attempt, materialize, source_tag, write_attempt


def model_folder(spark: SparkSession, source: str, cutoff: int, horizon: int) -> str:
    return run_folder(spark, "churn_model", source_tag(spark, source), f"c{cutoff}_h{horizon}")


def training_table(spark: SparkSession, orders: DataFrame, lookup: DataFrame, source: str,
                   cutoff: int, horizon: int) -> DataFrame:
    """The labelled feature table, written for reuse and read back."""
    table = churn.churn_training_table(orders, lookup, cutoff, horizon)
    return materialize(table, model_folder(spark, source, cutoff, horizon) + "/training_table")


@dataclass(frozen=True)
class ChurnModelRun:
    """Prepared rows (raw and z features, churned, is_test) and the fitted model."""

    prepared: DataFrame
    fit: model.LogisticFit

    def scored(self) -> DataFrame:
        return model.score(self.prepared, self.fit)

    def test_rows(self) -> DataFrame:
        return self.scored().where(F.col("is_test"))


def prepare(spark: SparkSession, orders: DataFrame, lookup: DataFrame, source: str,
            cutoff: int, horizon: int) -> DataFrame:
    """Training table with z-scores and the stratified split flag, materialised."""
    table = training_table(spark, orders, lookup, source, cutoff, horizon)
    prepared = model.stratified_split(model.standardize(table))
    return materialize(prepared, model_folder(spark, source, cutoff, horizon) + "/prepared")


def run(spark: SparkSession, orders: DataFrame, lookup: DataFrame, source: str,
        cutoff: int = 25, horizon: int = 6) -> ChurnModelRun:
    """Prepare the rows and fit the model; both are stored and reused by later jobs."""
    prepared = prepare(spark, orders, lookup, source, cutoff, horizon)
    folder = model_folder(spark, source, cutoff, horizon) + "/coefficients"
    path = complete_attempt(spark, folder)
    if path is not None:
        fit = model.LogisticFit.from_coefficients(spark.read.parquet(path))
    else:
        fit = model.fit_logistic(prepared.where(~F.col("is_test")))
        write_attempt(fit.coefficients(spark).coalesce(1), folder)
    return ChurnModelRun(prepared, fit)


def standardized_features(prepared: DataFrame) -> DataFrame:
    """customer_id, the five z-scores under the feature names, churned."""
    return prepared.select("customer_id",
                           *[F.col(model.Z_PREFIX + f).alias(f) for f in FEATURES], "churned")


def churn_model_report(spark: SparkSession, orders: DataFrame, lookup: DataFrame,
                       source: str, cutoff: int = 25, horizon: int = 6,
                       result: ChurnModelRun | None = None) -> DataFrame:
    """One row with the base, split sizes and test metrics; writes the side tables.

    Side tables (next to the training table): ``model_weights``, ``risk_scores``
    for every active customer and ``top_at_risk``.  Pass ``result`` to reuse
    a model run of the same inputs.
    """
    result = result or run(spark, orders, lookup, source, cutoff, horizon)
    folder = model_folder(spark, source, cutoff, horizon)
    scored = result.scored()
    write_attempt(model.model_weights(result.fit, spark), folder + "/model_weights")
    scores = materialize(scored.select("customer_id", "churn_risk", "prediction", "is_test",
                                       "churned", "weeks_since_last_order", "orders_last_8w",
                                       "late_last_8w"), folder + "/risk_scores")
    write_attempt(model.top_at_risk(scores), folder + "/top_at_risk")
    test = scores.where(F.col("is_test"))
    summary = scores.agg(F.count(F.lit(1)).alias("active_customers"),
                         F.avg("churned").alias("churn_rate"),
                         F.count(F.when(~F.col("is_test"), 1)).alias("n_train"),
                         F.count(F.when(F.col("is_test"), 1)).alias("n_test"),
                         F.avg(F.when(F.col("is_test"),
                                      (F.col("prediction") == F.col("churned")).cast("int")))
                         .alias("accuracy"))
    auc = model.exact_auc(test).select("auc")
    return summary.select("active_customers", "churn_rate", "n_train", "n_test",
                          auc.scalar().alias("auc"), "accuracy")


def boosted_trees(spark: SparkSession, orders: DataFrame, lookup: DataFrame, source: str,
                  cutoff: int = 25, horizon: int = 6) -> DataFrame:
    """Churn risk of every active customer from boosted trees, fitted on the same training rows as the regression."""
    prepared = prepare(spark, orders, lookup, source, cutoff, horizon)
    train = prepared.where(~F.col("is_test"))
    edges = boosting.bin_edges(train)
    cells = materialize(boosting.training_cells(boosting.with_bins(train, edges)), fresh_folder(spark, "churn_tree_cells"))
    trees = boosting.fit_trees(cells)
    binned = boosting.with_bins(prepared, edges)
    risk = boosting.tree_risk(trees, [f"bin{i}" for i in range(len(edges))])
    return binned.select("customer_id", "is_test", "churned", risk.alias("churn_risk"))


def retention_call_list(spark: SparkSession, orders: DataFrame, lookup: DataFrame, source: str,
                        horizon: int = 6, revenue_weeks: int = 8) -> DataFrame:
    """Customers active in the latest order week, with their churn risk and recent revenue, most at stake first.

    The model learns from the customers active ``horizon`` weeks earlier, whose
    outcome is known by now.  Its weights and scaling values (``scoring_model``)
    and the list itself are written next to the training table.
    """
    today = orders.agg(F.max("week")).first()[0]
    if today is None:
        raise model.ModelFitError("there are no orders with a week to learn from")
    past = training_table(spark, orders, lookup, source, today - horizon, horizon)
    scales = model.scaling(past)
    fit = model.fit_logistic(model.standardize(past, scales=scales))
    folder = model_folder(spark, source, today, horizon)
    used = spark.createDataFrame([(f, *scales[f]) for f in FEATURES], "term string, mean double, deviation double")
    write_attempt(fit.coefficients(spark).join(used, "term", "left").coalesce(1), folder + "/scoring_model")
    now = model.standardize(churn.churn_features(orders, lookup, today), scales=scales)
    revenue = (churn.trailing_window(orders, today, revenue_weeks).groupBy("customer_id")
               .agg(F.sum("box_price_nok").alias("_revenue")))
    calls = (model.score(now, fit).join(revenue, "customer_id", "left")
             .select("customer_id", "churn_risk", F.coalesce("_revenue", F.lit(0.0)).alias("revenue_last_8w"))
             .withColumn("revenue_at_risk", F.col("churn_risk") * F.col("revenue_last_8w")))
    return materialize(calls, folder + "/call_list").orderBy(F.col("revenue_at_risk").desc(), "customer_id")


def _z(col: str, i: int) -> str:
    return f"CASE WHEN s{i} > 0 THEN ({col} - m{i}) / s{i} ELSE 0.0 END AS {col}"


# Reference SQL (DuckDB) at cutoff 25 and horizon 6.
STANDARDIZE_FEATURES_SQL = churn.TRAINING_ROWS_CTE + """,
stats AS (SELECT """ + ", ".join(
    f"avg({c}) AS m{i}, stddev_samp({c}) AS s{i}" for i, c in enumerate(FEATURES)) + """
          FROM training)
SELECT customer_id, """ + ", ".join(_z(c, i) for i, c in enumerate(FEATURES)) + """, churned
FROM training, stats
"""

STRATIFIED_SPLIT_SQL = churn.TRAINING_ROWS_CTE + """,
ranked AS (SELECT customer_id, churned,
                  row_number() OVER (PARTITION BY churned
                                     ORDER BY md5('split:42:' || customer_id::VARCHAR),
                                              customer_id) AS rk,
                  count(*) OVER (PARTITION BY churned) AS size
           FROM training)
SELECT customer_id, churned, 10 * rk <= 3 * size + 5 AS is_test FROM ranked
"""
