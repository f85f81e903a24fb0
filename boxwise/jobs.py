"""Runnable jobs: each takes a session and a data folder and returns a DataFrame.

The folder holds one Parquet file per source table (``subscribers``,
``box_orders``, ``order_feed``, ``brand_countries``); ``catalog:<database>``
in its place reads stored tables, such as those of ``import_csv_tables``.  Jobs that write tables
put them in a fresh folder under the session's shared checkpoint folder.
Parameters default to the dashboard's: cutoff week 25, horizon 6 weeks,
sample of 1,000 customers with seed 42.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F

from boxwise import __version__
from boxwise.functions.partitions import small_tasks
from boxwise.operators import backtest as bt
from boxwise.operators import churn as ch
from boxwise.operators import country as co
from boxwise.operators import demand as dm
from boxwise.operators import discount as di
from boxwise.operators import experiment as ex
from boxwise.operators import future_orders as fo
from boxwise.operators import hazard as hz
from boxwise.operators import history as hi
from boxwise.operators import incidents as ic
from boxwise.operators import lifecycle as lc
from boxwise.operators import lookup as lk
from boxwise.operators import model as md
from boxwise.operators import nowcast as nc
from boxwise.operators import orders as ords
from boxwise.operators import outlook as ol
from boxwise.operators import overview as ov
from boxwise.operators import quality as qa
from boxwise.operators import sampling as sp
from boxwise.operators import sensitivity as sv
from boxwise.plans import churn_model as cm
from boxwise.plans import dashboard as dash
from boxwise.plans.orders_table import OrdersTable
from boxwise.schemas import BOX_ORDERS, SUBSCRIBERS
from boxwise.session import fresh_folder, run_folder, shared_root
from boxwise.sources import catalog as ct
from boxwise.sources import feed as fd
from boxwise.sources.store import CATALOG, materialize, source_tag
from boxwise.sources.tables import load_sources, register_views, run_sql as sql_text
from boxwise.sources.tables import table_row_counts as _row_counts

CUTOFF = 25
HORIZON = 6
SAMPLE_SIZE = 1000
SEED = 42


def _src(spark: SparkSession, folder: str):
    return load_sources(spark, folder)


# Overview ------------------------------------------------------------------

def customer_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct customers, including those who never ordered."""
    return ov.customer_count(_src(spark, folder).subscribers)


def order_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows, revenue and on-time share."""
    return ov.order_kpis(_src(spark, folder).box_orders)


def revenue_by_brand(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per subscriber brand, largest revenue first."""
    s = _src(spark, folder)
    return ov.revenue_by_brand(s.box_orders, lk.subscriber_lookup(s.subscribers))


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per delivery region, largest revenue first."""
    s = _src(spark, folder)
    return ov.revenue_by_region(s.box_orders, lk.subscriber_lookup(s.subscribers))


def customers_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Customers per delivery region, largest first."""
    return ov.customers_by_region(_src(spark, folder).subscribers)


def weekly_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Order rows per week: the demand series."""
    return ov.weekly_orders(_src(spark, folder).box_orders)


def late_rate_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Boxes, late boxes and late share per delivery region."""
    s = _src(spark, folder)
    return ov.late_rate_by_region(s.box_orders, lk.subscriber_lookup(s.subscribers))


def orders_with_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row of a known subscriber, with the subscriber's attributes."""
    s = _src(spark, folder)
    return ov.orders_with_customers(s.box_orders, lk.subscriber_lookup(s.subscribers))


def overview_report(spark: SparkSession, folder: str) -> DataFrame:
    """The headline figures in one row, with display text."""
    s = _src(spark, folder)
    return ov.overview_report(s.subscribers, s.box_orders)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Stored rows per source table, as a load check."""
    return _row_counts(_src(spark, folder).as_dict())


# Churn framing -----------------------------------------------------------------

def active_customers(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Customers who ordered in the six weeks up to the cutoff."""
    return ch.active_customers(_src(spark, folder).box_orders, cutoff)


def horizon_customers(spark: SparkSession, folder: str,
                      cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Customers who ordered in the horizon after the cutoff."""
    return ch.horizon_customers(_src(spark, folder).box_orders, cutoff, horizon)


def churn_features(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Point-in-time behaviour features per active customer."""
    s = _src(spark, folder)
    return ch.churn_features(s.box_orders, lk.subscriber_lookup(s.subscribers), cutoff)


def churn_training_table(spark: SparkSession, folder: str,
                         cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The labelled feature table; written to the run folder for the model jobs."""
    s = _src(spark, folder)
    return cm.training_table(spark, s.box_orders, lk.subscriber_lookup(s.subscribers),
                             folder, cutoff, horizon)


def churn_labels(spark: SparkSession, folder: str,
                 cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Churn label per active customer (no order in the horizon)."""
    return ch.churn_labels(_src(spark, folder).box_orders, cutoff, horizon)


def churn_summary(spark: SparkSession, folder: str,
                  cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Active base and churn rate at the cutoff."""
    return ch.churn_summary(ch.churn_labels(_src(spark, folder).box_orders, cutoff, horizon))


def churn_by_brand(spark: SparkSession, folder: str,
                   cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Active base, churners and churn rate per brand."""
    s = _src(spark, folder)
    labels = ch.churn_labels(s.box_orders, cutoff, horizon)
    return ch.churn_by_brand(labels, lk.subscriber_lookup(s.subscribers))


# Experiment --------------------------------------------------------------------

def experiment_cohort(spark: SparkSession, folder: str, cutoff: int = CUTOFF) -> DataFrame:
    """Enrolled customers active at the cutoff, with their arm."""
    s = _src(spark, folder)
    return ex.experiment_cohort(s.box_orders, lk.subscriber_lookup(s.subscribers), cutoff)


def reorder_outcome(spark: SparkSession, folder: str,
                    cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Whether each cohort customer ordered again in the horizon."""
    s = _src(spark, folder)
    return ex.reorder_outcome(s.box_orders, lk.subscriber_lookup(s.subscribers), cutoff, horizon)


def arm_summary(spark: SparkSession, folder: str,
                cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Reorder rate and size of each experiment arm."""
    return ex.arm_summary(reorder_outcome(spark, folder, cutoff, horizon))


def two_proportion_ztest(spark: SparkSession, folder: str,
                         cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Pooled two-proportion z-test of the arms' reorder rates."""
    return ex.two_proportion_ztest(reorder_outcome(spark, folder, cutoff, horizon))


def experiment_verdict(spark: SparkSession, folder: str,
                       cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Lift, significance and recommendation of the discount test."""
    return ex.experiment_verdict(two_proportion_ztest(spark, folder, cutoff, horizon))


def ab_test_report(spark: SparkSession, folder: str,
                   cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The whole discount analysis in one row."""
    s = _src(spark, folder)
    return ex.ab_test_report(s.box_orders, lk.subscriber_lookup(s.subscribers), cutoff, horizon)


def experiment_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Whether the discount was assigned at random: arm sizes and attributes compared."""
    s = _src(spark, folder)
    return ex.experiment_balance(lk.subscriber_lookup(s.subscribers), s.brand_countries)


def discount_survival(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """How long the customers of each arm keep ordering."""
    s = _src(spark, folder)
    return ex.discount_survival(s.box_orders, lk.subscriber_lookup(s.subscribers), horizon)


def discount_test_any_week(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """The reorder test after each week, valid however often it is read."""
    s = _src(spark, folder)
    return di.discount_test_any_week(s.box_orders, lk.subscriber_lookup(s.subscribers), horizon)


def discount_revenue_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that the discount adds per enrolled subscriber."""
    s = _src(spark, folder)
    current = ords.merged_orders(ords.resolve_box_orders(s.box_orders))
    return di.discount_revenue_effect(current, lk.subscriber_lookup(s.subscribers))


# Demand ------------------------------------------------------------------------

def moving_average(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly orders with their four-week moving average."""
    return dm.moving_average(ov.weekly_orders(_src(spark, folder).box_orders))


def forecast_next_week(spark: SparkSession, folder: str) -> DataFrame:
    """Next week's order forecast: the last four-week average."""
    return dm.forecast_next_week(ov.weekly_orders(_src(spark, folder).box_orders))


def demand_forecast_report(spark: SparkSession, folder: str) -> DataFrame:
    """Weekly actuals with moving average, plus the forecast row."""
    return dm.demand_forecast_report(_src(spark, folder).box_orders)


def brand_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week order forecast per brand."""
    s = _src(spark, folder)
    return dm.brand_demand_forecast(s.box_orders, lk.subscriber_lookup(s.subscribers))


def approx_weekly_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct ordering customers per week."""
    return dm.approx_weekly_active_customers(_src(spark, folder).box_orders)


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Past errors of the moving-average forecast for windows of 1 to 12 weeks."""
    return dm.forecast_backtest(ov.weekly_orders(_src(spark, folder).box_orders))


def weekly_orders_nowcast(spark: SparkSession, folder: str) -> DataFrame:
    """Final order counts of recent weeks as they could be estimated at each cutoff."""
    return nc.weekly_orders_nowcast(_src(spark, folder).box_orders)


def demand_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Orders to expect per brand in the next six weeks, with trend and range."""
    s = _src(spark, folder)
    return ol.demand_outlook(s.box_orders, lk.subscriber_lookup(s.subscribers), s.brand_countries)


def late_delivery_incidents(spark: SparkSession, folder: str) -> DataFrame:
    """Towns and weeks with more late boxes than chance explains."""
    s = _src(spark, folder)
    current = ords.merged_orders(ords.resolve_box_orders(s.box_orders))
    return ic.late_delivery_incidents(current, lk.subscriber_lookup(s.subscribers))


# Sampling ----------------------------------------------------------------------

def sample_customers(spark: SparkSession, folder: str,
                     sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """A repeatable sample of customers."""
    return sp.sample_customers(_src(spark, folder).subscribers, sample_size, seed)


def restrict_orders(spark: SparkSession, folder: str,
                    sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """The order rows of the sampled customers."""
    s = _src(spark, folder)
    sample = sp.sample_customers(s.subscribers, sample_size, seed)
    return sp.restrict_orders(s.box_orders, sample, sample_size)


def sampled_order_kpis(spark: SparkSession, folder: str,
                       sample_size: int = SAMPLE_SIZE, seed: int = SEED) -> DataFrame:
    """Headline figures of the sampled customers."""
    s = _src(spark, folder)
    sample = sp.sample_customers(s.subscribers, sample_size, seed)
    return sp.sampled_order_kpis(s.box_orders, sample, sample_size)


# Churn model -------------------------------------------------------------------

def _model_run(spark: SparkSession, folder: str,
               cutoff: int = CUTOFF, horizon: int = HORIZON) -> cm.ChurnModelRun:
    s = _src(spark, folder)
    return cm.run(spark, s.box_orders, lk.subscriber_lookup(s.subscribers), folder,
                  cutoff, horizon)


def standardize_features(spark: SparkSession, folder: str,
                         cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The five churn features as z-scores over all active customers."""
    s = _src(spark, folder)
    prepared = cm.prepare(spark, s.box_orders, lk.subscriber_lookup(s.subscribers), folder,
                          cutoff, horizon)
    return cm.standardized_features(prepared)


def stratified_split(spark: SparkSession, folder: str,
                     cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The repeatable 70/30 split per churn class."""
    s = _src(spark, folder)
    prepared = cm.prepare(spark, s.box_orders, lk.subscriber_lookup(s.subscribers), folder,
                          cutoff, horizon)
    return prepared.select("customer_id", "churned", "is_test")


def fit_churn_model(spark: SparkSession, folder: str,
                    cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Weights and intercept of the penalised churn regression."""
    return _model_run(spark, folder, cutoff, horizon).fit.coefficients(spark)


def model_weights(spark: SparkSession, folder: str,
                  cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Feature weights ranked, with the direction of their effect."""
    return md.model_weights(_model_run(spark, folder, cutoff, horizon).fit, spark)


def score_churn_risk(spark: SparkSession, folder: str,
                     cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Churn probability of every active customer."""
    return _model_run(spark, folder, cutoff, horizon).scored().select("customer_id", "churn_risk")


def predict_churn(spark: SparkSession, folder: str,
                  cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Churn probability and class prediction at 0.5."""
    return _model_run(spark, folder, cutoff, horizon).scored().select("customer_id", "churn_risk", "prediction")


def roc_auc(spark: SparkSession, folder: str,
            cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Exact ROC AUC on the held-out rows."""
    return md.exact_auc(_model_run(spark, folder, cutoff, horizon).test_rows())


def roc_auc_binned(spark: SparkSession, folder: str,
                   cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """ROC AUC on the held-out rows from score bins."""
    return md.binned_auc(_model_run(spark, folder, cutoff, horizon).test_rows())


def test_accuracy(spark: SparkSession, folder: str,
                  cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Share of held-out rows classified correctly."""
    return md.accuracy(_model_run(spark, folder, cutoff, horizon).test_rows())


def top_at_risk(spark: SparkSession, folder: str,
                cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """The ten active customers most likely to churn."""
    return md.top_at_risk(_model_run(spark, folder, cutoff, horizon).scored())


def churn_model_report(spark: SparkSession, folder: str,
                       cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Base, split sizes and test metrics; writes the model's side tables."""
    s = _src(spark, folder)
    return cm.churn_model_report(spark, s.box_orders, lk.subscriber_lookup(s.subscribers),
                                 folder, cutoff, horizon)


def churn_boosted_trees(spark: SparkSession, folder: str,
                        cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Churn risk from boosted trees, to compare with the regression on the same held-out customers."""
    s = _src(spark, folder)
    return cm.boosted_trees(spark, s.box_orders, lk.subscriber_lookup(s.subscribers), folder, cutoff, horizon)


def retention_call_list(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """Today's active customers by the revenue at risk; writes the list and the model behind it."""
    s = _src(spark, folder)
    return cm.retention_call_list(spark, s.box_orders, lk.subscriber_lookup(s.subscribers), folder, horizon)


def churn_model_backtest(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """How well a model of the past ranked the customers of each later week (cutoffs 16 to 45)."""
    s = _src(spark, folder)
    first, last = 16, 45
    rows = bt.training_rows_by_cutoff(s.box_orders, lk.subscriber_lookup(s.subscribers), first - horizon, last, horizon)
    out = fresh_folder(spark, "churn_model_backtest")
    with small_tasks(s.box_orders):
        stored = materialize(rows, out + "/rows")
        result = materialize(bt.churn_model_backtest(stored, first, last, horizon), out + "/result")
    return result.orderBy("cutoff")


def lapse_hazard(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """What makes a customer's order the last one for at least the horizon, from every order week."""
    s = _src(spark, folder)
    moments = hz.order_moments(s.box_orders, lk.subscriber_lookup(s.subscribers), horizon)
    return hz.lapse_hazard(materialize(moments, fresh_folder(spark, "lapse_hazard")))


def expected_future_orders(spark: SparkSession, folder: str, horizon: int = HORIZON) -> DataFrame:
    """Expected order weeks of each customer within the horizon; writes the fitted parameters beside them."""
    s = _src(spark, folder)
    out = fresh_folder(spark, "expected_future_orders")
    with small_tasks(s.box_orders):
        patterns = materialize(fo.order_patterns(s.box_orders, lk.subscriber_lookup(s.subscribers)), out + "/patterns")
    scored, parameters = fo.expected_future_orders(patterns, horizon)
    parameters.coalesce(1).write.parquet(out + "/parameters")
    return scored


# Text and country --------------------------------------------------------------

def with_country(spark: SparkSession, folder: str) -> DataFrame:
    """Each subscriber row with the country of its brand."""
    s = _src(spark, folder)
    return co.with_country(s.subscribers, s.brand_countries)


def normalize_subscriber_text(spark: SparkSession, folder: str) -> DataFrame:
    """Subscriber rows with canonical brand and region spellings."""
    s = _src(spark, folder)
    return co.normalize_subscriber_text(s.subscribers, s.brand_countries)


def revenue_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per country of the subscriber's brand."""
    s = _src(spark, folder)
    return co.revenue_by_country(s.box_orders, lk.subscriber_lookup(s.subscribers),
                                 s.brand_countries)


# Table hygiene -----------------------------------------------------------------

def clean_subscribers(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the lookup and the quarantine of conflicting keys; returns the lookup."""
    s = _src(spark, folder)
    out = fresh_folder(spark, "clean_subscribers")
    lk.subscriber_lookup(s.subscribers).write.parquet(out + "/clean_subscribers")
    lk.conflicting_subscribers(s.subscribers).write.parquet(out + "/quarantine")
    return spark.read.parquet(out + "/clean_subscribers")


def clean_box_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the current orders and the quarantine of conflicting ids; returns the orders."""
    orders = _src(spark, folder).box_orders
    out = fresh_folder(spark, "clean_box_orders")
    resolved = ords.resolve_box_orders(orders).select(*ords.ORDER_COLUMNS, "conflict")
    resolved.write.partitionBy("conflict").parquet(out + "/clean_box_orders")
    # Current rows lie in a folder of their own, beside the ids of the conflicts.
    current, quarantine = ords.split_resolved(
        orders, spark.read.schema(resolved.schema).parquet(out + "/clean_box_orders"))
    quarantine.write.parquet(out + "/quarantine")
    return current


def assign_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every order row with a dense new id in week and customer order."""
    return ords.assign_order_ids(_src(spark, folder).box_orders)


def ingest_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Writes typed rows and the quarantine of invalid lines; returns the typed rows."""
    out = fresh_folder(spark, "ingest_order_feed")
    parsed = fd.parse_order_feed(_src(spark, folder).order_feed).withColumn("valid", F.col("reason").isNull())
    parsed.write.partitionBy("valid").parquet(out + "/order_lines")  # the quarantine is valid=false
    return fd.valid_lines(spark.read.schema(parsed.schema).parquet(out + "/order_lines").where("valid"))


def order_feed_rejects(spark: SparkSession, folder: str) -> DataFrame:
    """Feed lines that fail parsing, with the first failing field."""
    return fd.rejected_lines(fd.parse_order_feed(_src(spark, folder).order_feed))


def merge_order_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Upserts the valid feed lines into this run's orders table; returns the table.

    The table starts as box_orders; the first run builds it with the lines
    merged in one pass, later runs merge into the current version (a no-op
    when the lines are already applied).  Invalid lines and the tied rows of
    order_ids whose latest rows conflict go to quarantine folders.
    """
    s = _src(spark, folder)
    table = OrdersTable(spark, run_folder(spark, "orders_table", source_tag(spark, folder)))
    out = fresh_folder(spark, "merge_order_feed")
    parsed = materialize(fd.parse_order_feed(s.order_feed), out + "/parsed")
    fd.rejected_lines(parsed).write.parquet(out + "/quarantine")
    lines = fd.valid_lines(parsed)
    existed = table.current_version() is not None
    table.create_from(s.box_orders, lines)
    if existed:
        table.merge(lines)
    table.tied_rows().write.parquet(out + "/tied_rows")
    return table.orders()


def order_history(spark: SparkSession, folder: str) -> DataFrame:
    """Writes every version of every order and the quarantine of invalid lines; returns the versions."""
    s = _src(spark, folder)
    out = fresh_folder(spark, "order_history")
    parsed = materialize(fd.parse_order_feed(s.order_feed), out + "/parsed")
    fd.rejected_lines(parsed).write.parquet(out + "/quarantine")
    return materialize(hi.order_history(s.box_orders, fd.valid_lines(parsed)), out + "/order_history")


# Lifecycle, quality and sensitivity ---------------------------------------------

def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each signup cohort ordering at each age in weeks."""
    s = _src(spark, folder)
    return lc.cohort_retention(s.box_orders, lk.subscriber_lookup(s.subscribers))


def subscriber_flow(spark: SparkSession, folder: str) -> DataFrame:
    """New, retained, reactivated and lapsed customers per week."""
    return lc.subscriber_flow(_src(spark, folder).box_orders)


def reorder_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Next-week reorder rate by late delivery and discount."""
    s = _src(spark, folder)
    return lc.reorder_drivers(s.box_orders, lk.subscriber_lookup(s.subscribers))


def validate_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Violations of each data rule the analyses assume."""
    s = _src(spark, folder)
    with small_tasks(s.box_orders):
        return materialize(qa.validate_tables(s.subscribers, s.box_orders), fresh_folder(spark, "validate_tables"))


def churn_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """Active base and churn rate for every cutoff and horizon."""
    return sv.churn_sensitivity(_src(spark, folder).box_orders)


def experiment_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    """The discount z-test for every cutoff and horizon."""
    s = _src(spark, folder)
    return sv.experiment_sensitivity(s.box_orders, lk.subscriber_lookup(s.subscribers))


# Storage, SQL and the dashboard ---------------------------------------------------

SOURCE_DATABASE = "boxwise_sources"
IMPORT_DATABASE = "boxwise_imports"

# Example caller SQL for ``run_sql``: orders per week over the registered tables.
WEEKLY_ORDERS_TEXT = RUN_SQL_SQL = """
SELECT week, COUNT(*) AS orders
FROM box_orders
GROUP BY week
ORDER BY week
"""


def save_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Stores the four source tables in this run's catalog database."""
    return ct.save_tables(spark, _src(spark, folder).as_dict(), SOURCE_DATABASE,
                          run_folder(spark, "catalog", SOURCE_DATABASE))


def list_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the stored source tables, after storing them."""
    save_tables(spark, folder)
    return ct.list_tables(spark, SOURCE_DATABASE)


def export_orders_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Writes box_orders as CSV to this run's export folder; returns the folder read back."""
    target = run_folder(spark, "export_orders_csv", source_tag(spark, folder))
    ct.export_orders_csv(_src(spark, folder).box_orders, target)
    return ct.read_orders_csv(spark, target)


def _import_exports(spark: SparkSession, folder: str) -> None:
    exports = {"customers": SUBSCRIBERS, "orders": BOX_ORDERS}
    ct.save_tables(spark, {name: ct.read_csv_export(spark, f"{folder.rstrip('/')}/{name}", schema)
                           for name, schema in exports.items()}, IMPORT_DATABASE, run_folder(spark, "catalog", IMPORT_DATABASE))


def import_csv_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Loads the CSV folders ``customers`` and ``orders`` into stored tables and profiles what arrived."""
    _import_exports(spark, folder)
    return ct.profile_tables(spark, IMPORT_DATABASE, ["customers", "orders"])


def analyze_csv_exports(spark: SparkSession, folder: str, cutoff: int = CUTOFF, horizon: int = HORIZON) -> DataFrame:
    """Imports the CSV folders ``customers`` and ``orders`` and answers every question from the stored tables.

    One row for each figure (metric, value).  ``model_auc`` is null when there
    are too few customers of a kind to learn from.
    """
    _import_exports(spark, folder)
    source = CATALOG + IMPORT_DATABASE
    try:
        auc = roc_auc(spark, source, cutoff, horizon)
    except md.ModelFitError:
        auc = spark.createDataFrame([(None,)], "auc double")
    test = ab_test_report(spark, source, cutoff, horizon)
    found = [customer_count(spark, source), order_kpis(spark, source), churn_summary(spark, source, cutoff, horizon),
             auc.select(F.col("auc").alias("model_auc")),
             test.select(F.col("lift_pp").alias("discount_lift_pp"), F.col("p_value").alias("discount_p_value")),
             forecast_next_week(spark, source).select(F.col("forecast").alias("forecast_orders"))]
    return reduce(DataFrame.unionByName, [figures.select(*(F.col(c).cast("double").alias(c) for c in figures.columns))
                                          .unpivot([], figures.columns, "metric", "value") for figures in found])


def load_or_build_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Builds clean_subscribers and clean_box_orders once per input folder, then reuses them."""
    s = _src(spark, folder)
    root = "/".join([shared_root(spark), "tables", f"v{__version__}", source_tag(spark, folder)])
    return ct.load_or_build(spark, root, {
        "clean_subscribers": lambda: lk.subscriber_lookup(s.subscribers),
        "clean_box_orders": lambda: ords.clean_box_orders(s.box_orders)[0],
    })


def run_sql(spark: SparkSession, folder: str, text: str = WEEKLY_ORDERS_TEXT) -> DataFrame:
    """Registers subscribers and box_orders as views and runs a caller's query text."""
    s = _src(spark, folder)
    register_views(spark, subscribers=s.subscribers, box_orders=s.box_orders)
    return sql_text(spark, text)


def dashboard_refresh(spark: SparkSession, folder: str,
                      cutoff: int = CUTOFF, horizon: int = HORIZON, sample_size: int | None = None, seed: int = SEED) -> DataFrame:
    """All four dashboard views for a cutoff and horizon, of all customers or a sample of them."""
    s = _src(spark, folder)
    return dash.refresh(spark, s.subscribers, s.box_orders, folder,
                        fresh_folder(spark, "dashboard"), cutoff, horizon, sample_size, seed)
