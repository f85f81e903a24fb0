"""Point-in-time churn framing: active base, horizon outcome, features, labels.

A cutoff week C splits time.  Customers are *active* when they ordered in
the six weeks C-5..C; features use only rows with week <= C; a customer
*churns* when it has no order in the horizon C+1..C+H.  Rows with a NULL week
match no window.

Everything per customer comes out of one conditional ``groupBy(customer_id)``
over the rows with week <= C + H: recency, the eight-week counts, the meal
average and the horizon flag are all partial aggregates, so the plan is one
shuffle on customer_id, and a hot customer is combined map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

ACTIVE_WEEKS = 6
LOOKBACK_WEEKS = 8


def _week_between(lo: int, hi: int):
    return F.col("week").between(F.lit(lo), F.lit(hi))


def history_as_of(orders: DataFrame, cutoff: int) -> DataFrame:
    """Order rows with week <= cutoff (the only rows features may see)."""
    return orders.where(F.col("week") <= F.lit(cutoff))


def active_customers(orders: DataFrame, cutoff: int = 25,
                     active_weeks: int = ACTIVE_WEEKS) -> DataFrame:
    """Distinct non-null customer_ids with a row in weeks cutoff-active_weeks+1..cutoff."""
    return (orders.where(_week_between(cutoff - active_weeks + 1, cutoff)
                         & F.col("customer_id").isNotNull())
            .select("customer_id").distinct())


def horizon_customers(orders: DataFrame, cutoff: int = 25, horizon: int = 6) -> DataFrame:
    """Distinct non-null customer_ids with a row in weeks cutoff+1..cutoff+horizon."""
    return (orders.where(_week_between(cutoff + 1, cutoff + horizon)
                         & F.col("customer_id").isNotNull())
            .select("customer_id").distinct())


def customer_activity(orders: DataFrame, cutoff: int = 25, horizon: int = 6,
                      active_weeks: int = ACTIVE_WEEKS,
                      lookback: int = LOOKBACK_WEEKS) -> DataFrame:
    """One row per active customer with raw features and the horizon flag.

    Columns: customer_id, last_week, orders_last_8w, late_last_8w, avg_meals,
    reordered (boolean).
    """
    hist = F.col("week") <= F.lit(cutoff)
    in_lookback = _week_between(cutoff - lookback + 1, cutoff)
    late = F.col("delivered_on_time") == F.lit(False)
    in_horizon = _week_between(cutoff + 1, cutoff + horizon)
    per_customer = (
        orders.where(F.col("customer_id").isNotNull()
                     & (F.col("week") <= F.lit(cutoff + horizon)))
        .groupBy("customer_id")
        .agg(F.max(F.when(hist, F.col("week"))).alias("last_week"),
             F.count(F.when(in_lookback, 1)).alias("orders_last_8w"),
             F.count(F.when(in_lookback & late, 1)).alias("late_last_8w"),
             F.avg(F.when(hist, F.col("n_meals"))).alias("avg_meals"),
             (F.count(F.when(in_horizon, 1)) > 0).alias("reordered")))
    return per_customer.where(F.col("last_week") >= F.lit(cutoff - active_weeks + 1))


def recent_activity(orders: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Active customers with ``reordered``; earlier history cannot change either and is not read."""
    recent = orders.where(F.col("week") >= F.lit(cutoff - ACTIVE_WEEKS + 1))
    return customer_activity(recent, cutoff, horizon).select("customer_id", "reordered")


def churn_features(orders: DataFrame, lookup: DataFrame, cutoff: int = 25) -> DataFrame:
    """The five point-in-time features per active customer (missing values 0).

    The horizon is irrelevant to features; passing 0 keeps every row after the
    cutoff out of the scan.
    """
    return _features(customer_activity(orders, cutoff, 0), lookup, cutoff)


def _features(activity: DataFrame, lookup: DataFrame, cutoff: int,
              keep: tuple[str, ...] = ()) -> DataFrame:
    joined = activity.join(lookup.select("customer_id", "signup_week"), "customer_id", "left")
    return joined.select(
        "customer_id",
        (F.lit(cutoff) - F.col("last_week")).cast("int").alias("weeks_since_last_order"),
        "orders_last_8w",
        "late_last_8w",
        F.coalesce(F.lit(cutoff) - F.col("signup_week"), F.lit(0)).cast("int").alias("tenure_weeks"),
        F.coalesce(F.col("avg_meals"), F.lit(0.0)).alias("avg_meals"),
        *keep)


def churn_labels(orders: DataFrame, cutoff: int = 25, horizon: int = 6) -> DataFrame:
    """``churned`` = 1 when an active customer has no row in the horizon."""
    act = recent_activity(orders, cutoff, horizon)
    return act.select("customer_id", (~F.col("reordered")).cast("int").alias("churned"))


def churn_training_table(orders: DataFrame, lookup: DataFrame, cutoff: int = 25,
                         horizon: int = 6) -> DataFrame:
    """Features plus the churn label, one row per active customer."""
    feats = _features(customer_activity(orders, cutoff, horizon), lookup, cutoff,
                      keep=("reordered",))
    return feats.select(*[c for c in feats.columns if c != "reordered"],
                        (~F.col("reordered")).cast("int").alias("churned"))


def trailing_window(orders: DataFrame, cutoff: int, weeks: int) -> DataFrame:
    """Order rows with week in (cutoff - weeks, cutoff]."""
    return orders.where(_week_between(cutoff - weeks + 1, cutoff))


def horizon_window(orders: DataFrame, cutoff: int, horizon: int) -> DataFrame:
    """Order rows with week in (cutoff, cutoff + horizon]."""
    return orders.where(_week_between(cutoff + 1, cutoff + horizon))


def active_history(orders: DataFrame, cutoff: int = 25,
                   active_weeks: int = ACTIVE_WEEKS) -> DataFrame:
    """All rows up to the cutoff of the customers active at the cutoff."""
    return history_as_of(orders, cutoff).join(
        active_customers(orders, cutoff, active_weeks), "customer_id", "left_semi")


def with_late_flag(orders: DataFrame) -> DataFrame:
    """Add ``late``: 1 when the box was not delivered on time, 0 when it was."""
    return orders.withColumn("late", (~F.col("delivered_on_time")).cast("int"))


def _feature(orders: DataFrame, lookup: DataFrame | None, cutoff: int, name: str) -> DataFrame:
    lk = lookup if lookup is not None else orders.sparkSession.createDataFrame(
        [], "customer_id bigint, signup_week int")
    return churn_features(orders, lk, cutoff).select("customer_id", name)


def feature_recency(orders: DataFrame, cutoff: int = 25) -> DataFrame:
    """weeks_since_last_order per active customer."""
    return _feature(orders, None, cutoff, "weeks_since_last_order")


def feature_frequency(orders: DataFrame, cutoff: int = 25) -> DataFrame:
    """orders_last_8w per active customer (repeats included)."""
    return _feature(orders, None, cutoff, "orders_last_8w")


def feature_late_deliveries(orders: DataFrame, cutoff: int = 25) -> DataFrame:
    """late_last_8w per active customer."""
    return _feature(orders, None, cutoff, "late_last_8w")


def feature_tenure(orders: DataFrame, lookup: DataFrame, cutoff: int = 25) -> DataFrame:
    """tenure_weeks per active customer (0 without a lookup row or signup week)."""
    return _feature(orders, lookup, cutoff, "tenure_weeks")


def feature_avg_meals(orders: DataFrame, cutoff: int = 25) -> DataFrame:
    """avg_meals per active customer over all rows up to the cutoff."""
    return _feature(orders, None, cutoff, "avg_meals")


def attach_features(base: DataFrame, *tables: DataFrame, fill: float | None = 0) -> DataFrame:
    """Left-join feature tables to a key table; base rows stay, extra keys drop."""
    out = base
    for t in tables:
        out = out.join(t, "customer_id", "left")
    return out.na.fill(fill) if fill is not None else out


def churn_summary(labels: DataFrame) -> DataFrame:
    """``active_customers`` and ``churn_rate`` (NULL without active customers)."""
    return labels.agg(F.count(F.lit(1)).alias("active_customers"),
                      F.avg("churned").alias("churn_rate"))


def churn_by_brand(labels: DataFrame, lookup: DataFrame) -> DataFrame:
    """Active base, churners and churn rate per stored brand value (no lookup row: NULL brand)."""
    joined = labels.join(lookup.select("customer_id", "brand"), "customer_id", "left")
    return (joined.groupBy("brand")
            .agg(F.count(F.lit(1)).alias("active_customers"),
                 F.sum("churned").cast("bigint").alias("churned_customers"))
            .withColumn("churn_rate",
                        F.col("churned_customers") / F.col("active_customers")))


_LOOKUP = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
"""

_ACTIVE = """
active AS (SELECT DISTINCT customer_id FROM box_orders
           WHERE week BETWEEN 20 AND 25 AND customer_id IS NOT NULL),
future AS (SELECT DISTINCT customer_id FROM box_orders
           WHERE week BETWEEN 26 AND 31 AND customer_id IS NOT NULL),
labels AS (SELECT a.customer_id, (f.customer_id IS NULL)::INT AS churned
           FROM active a LEFT JOIN future f USING (customer_id))
"""

# Reference SQL (DuckDB) at cutoff 25 and horizon 6.
ACTIVE_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM box_orders
WHERE week BETWEEN 20 AND 25 AND customer_id IS NOT NULL
"""

HORIZON_CUSTOMERS_SQL = """
SELECT DISTINCT customer_id FROM box_orders
WHERE week BETWEEN 26 AND 31 AND customer_id IS NOT NULL
"""

CHURN_LABELS_SQL = "WITH " + _ACTIVE + "SELECT customer_id, churned FROM labels"

CHURN_SUMMARY_SQL = ("WITH " + _ACTIVE +
                     "SELECT count(*) AS active_customers, avg(churned) AS churn_rate FROM labels")

_FEATURES = """
feats AS (
  SELECT a.customer_id,
         (25 - max(o.week))::INT AS weeks_since_last_order,
         count(*) FILTER (WHERE o.week BETWEEN 18 AND 25) AS orders_last_8w,
         count(*) FILTER (WHERE o.week BETWEEN 18 AND 25 AND o.delivered_on_time = false)
             AS late_last_8w,
         coalesce(25 - any_value(l.signup_week), 0)::INT AS tenure_weeks,
         avg(o.n_meals) AS avg_meals
  FROM active a JOIN box_orders o ON o.customer_id = a.customer_id AND o.week <= 25
  LEFT JOIN lookup l ON l.customer_id = a.customer_id
  GROUP BY a.customer_id)
"""

CHURN_FEATURES_SQL = _LOOKUP + _ACTIVE + "," + _FEATURES + "SELECT * FROM feats"

CHURN_TRAINING_TABLE_SQL = (_LOOKUP + _ACTIVE + "," + _FEATURES +
                            "SELECT f.*, l.churned FROM feats f JOIN labels l USING (customer_id)")

CHURN_BY_BRAND_SQL = _LOOKUP + _ACTIVE + """
SELECT k.brand, count(*) AS active_customers, sum(l.churned)::BIGINT AS churned_customers,
       sum(l.churned) / count(*) AS churn_rate
FROM labels l LEFT JOIN lookup k USING (customer_id)
GROUP BY k.brand
"""

# The labelled training rows as a CTE named ``training``, for SQL built on them.
TRAINING_ROWS_CTE = (_LOOKUP + _ACTIVE + "," + _FEATURES +
                     ", training AS (SELECT f.*, l.churned FROM feats f "
                     "JOIN labels l USING (customer_id))")
