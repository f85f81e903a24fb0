"""The discount experiment: cohort, reorder outcome, arms, z-test and verdict.

The cohort is the enrolled customers (lookup ``in_experiment`` true) who were
active at the cutoff; unenrolled customers are not controls.  ``reordered`` is
1 when the customer ordered in the horizon.  The treated arm has
``got_discount`` true, the control arm false; NULL is in neither arm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from boxwise.functions import stats
from boxwise.operators.churn import active_customers, recent_activity
from boxwise.operators.country import DIM_SQL, normalize_subscriber_text

ZTEST_COLUMNS = ["x1", "n1", "x2", "n2", "p1", "p2", "diff", "p_pool", "se", "z", "p_value"]


def _enrolled(lookup: DataFrame) -> DataFrame:
    return lookup.where(F.col("in_experiment") == F.lit(True)).select("customer_id", "got_discount")


def experiment_cohort(orders: DataFrame, lookup: DataFrame, cutoff: int = 25) -> DataFrame:
    """Enrolled customers active at the cutoff, with their arm (NULL kept)."""
    return _enrolled(lookup).join(active_customers(orders, cutoff), "customer_id", "left_semi")


def reorder_outcome(orders: DataFrame, lookup: DataFrame, cutoff: int = 25,
                    horizon: int = 6) -> DataFrame:
    """Cohort customers with ``reordered`` (1 if any row in the horizon, else 0)."""
    act = recent_activity(orders, cutoff, horizon)
    return (_enrolled(lookup).join(act, "customer_id")
            .select("customer_id", "got_discount",
                    F.col("reordered").cast("int").alias("reordered")))


def select_arm(cohort: DataFrame, treated: bool) -> DataFrame:
    """The treated (``got_discount`` true) or control (false) part of a cohort."""
    return cohort.where(F.col("got_discount") == F.lit(treated))


def arm_summary(outcomes: DataFrame) -> DataFrame:
    """Reorder rate and size of each arm that has customers."""
    return (outcomes.where(F.col("got_discount").isNotNull())
            .groupBy("got_discount")
            .agg(F.avg("reordered").alias("reorder_rate"),
                 F.count(F.lit(1)).alias("customers")))


def arm_counts(outcomes: DataFrame) -> DataFrame:
    """One row: x1, n1 (treated) and x2, n2 (control)."""
    treated = F.col("got_discount") == F.lit(True)
    control = F.col("got_discount") == F.lit(False)
    return outcomes.agg(
        F.count(F.when(treated & (F.col("reordered") == 1), 1)).alias("x1"),
        F.count(F.when(treated, 1)).alias("n1"),
        F.count(F.when(control & (F.col("reordered") == 1), 1)).alias("x2"),
        F.count(F.when(control, 1)).alias("n2"))


def ztest_from_counts(counts: DataFrame, keys: list[str] | None = None) -> DataFrame:
    """Add p1, p2, diff, p_pool, se, z and p_value to rows holding x1, n1, x2, n2."""
    cols = stats.two_proportion_ztest(F.col("x1"), F.col("n1"), F.col("x2"), F.col("n2"))
    base = counts.select(*(keys or []), "x1", "n1", "x2", "n2",
                         *[cols[c].alias(c) for c in ("p1", "p2", "diff", "p_pool", "se", "z")])
    return base.withColumn("p_value", stats.two_sided_normal_p(F.col("z")))


def two_proportion_ztest(outcomes: DataFrame) -> DataFrame:
    """Pooled two-proportion z-test of reorder rates, treated minus control."""
    return ztest_from_counts(arm_counts(outcomes))


def with_verdict(test: DataFrame, alpha: float = 0.05) -> DataFrame:
    v = stats.verdict(F.col("diff"), F.col("p_value"), alpha)
    return test.select("*", *[v[c].alias(c) for c in ("lift_pp", "significant", "recommendation")])


def experiment_verdict(test: DataFrame, alpha: float = 0.05) -> DataFrame:
    """z, p_value, lift in points, significance and recommendation."""
    return with_verdict(test, alpha).select("z", "p_value", "lift_pp", "significant",
                                            "recommendation")


def ab_test_report(orders: DataFrame, lookup: DataFrame, cutoff: int = 25,
                   horizon: int = 6, alpha: float = 0.05) -> DataFrame:
    """The whole experiment analysis in one row: counts, rates, test and verdict."""
    test = two_proportion_ztest(reorder_outcome(orders, lookup, cutoff, horizon))
    return with_verdict(test, alpha).select(*ZTEST_COLUMNS, "lift_pp", "significant",
                                            "recommendation")


BALANCE_ATTRIBUTES = ["brand", "region", "plan_meals", "signup_week"]


def experiment_balance(lookup: DataFrame, brand_countries: DataFrame) -> DataFrame:
    """Whether the arms look randomly assigned: their sizes and four attributes compared by chi-square.

    All enrolled customers count, also those who never ordered.  Customers are
    first counted per attribute value and arm; everything later works on those
    counts.  ``arm_size`` tests the arms against equal halves, the others test
    that the attribute does not depend on the arm.
    """
    arms = normalize_subscriber_text(lookup, brand_countries).where(
        F.col("in_experiment") & F.col("got_discount").isNotNull())
    treated = F.col("got_discount").cast("long")
    values = F.array(*[F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value"))
                       for a in BALANCE_ATTRIBUTES])
    cells = (arms.select(treated.alias("_t"), F.explode(values).alias("_v")).select("_t", "_v.*")
             .where(F.col("value").isNotNull()).groupBy("attribute", "value")
             .agg(F.count(F.lit(1)).alias("_n"), F.sum("_t").alias("_x")))
    totals = cells.groupBy("attribute").agg(F.sum("_n").alias("customers"), F.sum("_x").alias("_treated"))
    share = F.try_divide(F.col("_treated"), F.col("customers"))
    # One row per attribute: small whatever the number of customers.
    fit = cells.join(F.broadcast(totals), "attribute").groupBy("attribute", "customers").agg(
        F.sum(F.try_divide((F.col("_x") - F.col("_n") * share) ** 2, F.col("_n") * share * (1.0 - share)))
        .alias("statistic"), (F.count(F.lit(1)) - 1).cast("int").alias("degrees_of_freedom"))
    sizes = arms.agg(F.count(F.lit(1)).alias("_all"), F.coalesce(F.sum(treated), F.lit(0)).alias("_on"))
    own = F.col("attribute") == "arm_size"
    rows = sizes.select("*", F.explode(F.array(*map(F.lit, ["arm_size", *BALANCE_ATTRIBUTES]))).alias("attribute"))
    tested = rows.join(fit, "attribute", "left").select(
        "attribute",
        F.when(own, F.col("_all")).otherwise(F.coalesce("customers", F.lit(0))).alias("customers"),
        F.when(own, F.try_divide((2.0 * F.col("_on") - F.col("_all")) ** 2, F.col("_all")))
        .when(F.col("degrees_of_freedom") > 0, F.col("statistic")).alias("statistic"),
        F.when(own, F.lit(1)).otherwise(F.coalesce("degrees_of_freedom", F.lit(0))).alias("degrees_of_freedom"))
    return tested.withColumn("p_value", stats.chi_square_p(F.col("statistic"), F.col("degrees_of_freedom")))


def discount_survival(orders: DataFrame, lookup: DataFrame, horizon: int = 6) -> DataFrame:
    """How long each arm keeps ordering: customers at risk, lapses and survival per week since the first order.

    A customer lapses in the first order week that no order follows within
    ``horizon`` weeks; weeks too recent to tell are not judged, and who has not
    lapsed by then is at risk up to that point.
    """
    last = orders.agg(F.max("week").alias("week")).scalar() - horizon
    weeks = (orders.where(F.col("customer_id").isNotNull() & F.col("week").isNotNull())
             .select("customer_id", "week").distinct())
    following = F.lead("week").over(Window.partitionBy("customer_id").orderBy("week"))
    silent = F.col("_next").isNull() | (F.col("_next") > F.col("week") + horizon)
    spells = (weeks.withColumn("_next", following).groupBy("customer_id")
              .agg(F.min("week").alias("_first"), F.min(F.when(silent, F.col("week"))).alias("_lapse"))
              .withColumn("_last", last).where(F.col("_first") <= F.col("_last")))
    lapsed = F.coalesce(F.col("_lapse") <= F.col("_last"), F.lit(False))
    ended = (_enrolled(lookup).where(F.col("got_discount").isNotNull()).join(spells, "customer_id")
             .groupBy("got_discount", (F.when(lapsed, F.col("_lapse")).otherwise(F.col("_last"))
                                       - F.col("_first")).alias("weeks_since_first_order"))
             .agg(F.count(F.lit(1)).alias("_ended"), F.count(F.when(lapsed, 1)).alias("_lapsed")))
    # From here on there is at most one row per arm and week.
    every = ended.groupBy("got_discount").agg(F.max("weeks_since_first_order").alias("_end")).select(
        "got_discount", F.explode(F.sequence(F.lit(0), F.col("_end"))).alias("weeks_since_first_order"))
    order = Window.partitionBy("got_discount").orderBy("weeks_since_first_order")
    at_risk = F.sum("_ended").over(order.rowsBetween(0, Window.unboundedFollowing))
    table = every.join(ended, ["got_discount", "weeks_since_first_order"], "left").select(
        "got_discount", "weeks_since_first_order", at_risk.alias("at_risk"),
        F.coalesce("_lapsed", F.lit(0)).alias("lapsed"))
    kept = F.product(1.0 - F.col("lapsed") / F.col("at_risk"))
    return table.withColumn("survival", kept.over(order.rowsBetween(Window.unboundedPreceding, 0)))


_COHORT = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
lookup AS (SELECT d.* FROM d JOIN (SELECT customer_id FROM d GROUP BY customer_id
                                   HAVING count(*) = 1) k USING (customer_id)),
active AS (SELECT DISTINCT customer_id FROM box_orders
           WHERE week BETWEEN 20 AND 25 AND customer_id IS NOT NULL),
future AS (SELECT DISTINCT customer_id FROM box_orders
           WHERE week BETWEEN 26 AND 31 AND customer_id IS NOT NULL),
cohort AS (SELECT l.customer_id, l.got_discount FROM lookup l
           JOIN active a USING (customer_id) WHERE l.in_experiment),
outcome AS (SELECT c.customer_id, c.got_discount, (f.customer_id IS NOT NULL)::INT AS reordered
            FROM cohort c LEFT JOIN future f USING (customer_id)),
counts AS (SELECT count(*) FILTER (WHERE got_discount AND reordered = 1) AS x1,
                  count(*) FILTER (WHERE got_discount) AS n1,
                  count(*) FILTER (WHERE NOT got_discount AND reordered = 1) AS x2,
                  count(*) FILTER (WHERE NOT got_discount) AS n2 FROM outcome),
rates AS (SELECT *, x1 / NULLIF(n1, 0) AS p1, x2 / NULLIF(n2, 0) AS p2,
                 (x1 + x2) / NULLIF(n1 + n2, 0) AS p_pool FROM counts),
test AS (SELECT *, p1 - p2 AS diff,
                sqrt(p_pool * (1 - p_pool) * (1 / NULLIF(n1, 0) + 1 / NULLIF(n2, 0))) AS se
         FROM rates),
zt AS (SELECT x1, n1, x2, n2, p1, p2, diff, p_pool, se,
              CASE WHEN se > 0 THEN diff / se END AS z FROM test),
ztest AS (SELECT *, """ + stats.NORMAL_P_DUCKDB.format(z="z") + """ AS p_value FROM zt),
verdict AS (SELECT *, 100 * diff AS lift_pp, coalesce(p_value < 0.05, false) AS significant
            FROM ztest)
"""

# Reference SQL (DuckDB) at cutoff 25 and horizon 6.
EXPERIMENT_COHORT_SQL = _COHORT + "SELECT customer_id, got_discount FROM cohort"

REORDER_OUTCOME_SQL = _COHORT + "SELECT customer_id, got_discount, reordered FROM outcome"

ARM_SUMMARY_SQL = _COHORT + """
SELECT got_discount, avg(reordered) AS reorder_rate, count(*) AS customers
FROM outcome WHERE got_discount IS NOT NULL GROUP BY got_discount
"""

TWO_PROPORTION_ZTEST_SQL = _COHORT + "SELECT * FROM ztest"

_RECOMMEND = """CASE WHEN significant AND diff > 0 THEN 'roll_out'
            WHEN significant AND diff < 0 THEN 'stop' ELSE 'keep_testing' END"""

EXPERIMENT_VERDICT_SQL = _COHORT + f"""
SELECT z, p_value, lift_pp, significant, {_RECOMMEND} AS recommendation FROM verdict
"""

AB_TEST_REPORT_SQL = _COHORT + f"""
SELECT x1, n1, x2, n2, p1, p2, diff, p_pool, se, z, p_value, lift_pp, significant,
       {_RECOMMEND} AS recommendation FROM verdict
"""

EXPERIMENT_BALANCE_SQL = "WITH " + DIM_SQL + """,
d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1),
arms AS (SELECT d.got_discount AS treated, nullif(coalesce(m.canon, nfc_normalize(trim(d.brand))), '') AS brand,
                nullif(lower(nfc_normalize(trim(split_part(d.region, ',', 1)))), '') AS region,
                d.plan_meals, d.signup_week
         FROM d JOIN k USING (customer_id) LEFT JOIN dim m ON lower(nfc_normalize(trim(d.brand))) = m.bkey
         WHERE d.in_experiment AND d.got_discount IS NOT NULL),
long AS (SELECT 'brand' AS attribute, brand AS value, treated FROM arms
         UNION ALL SELECT 'region', region, treated FROM arms
         UNION ALL SELECT 'plan_meals', plan_meals::VARCHAR, treated FROM arms
         UNION ALL SELECT 'signup_week', signup_week::VARCHAR, treated FROM arms),
present AS (SELECT * FROM long WHERE value IS NOT NULL),
grid AS (SELECT a.attribute, v.value, t.treated,
                (SELECT count(*) FROM present p WHERE p.attribute = a.attribute AND p.value = v.value
                                                  AND p.treated = t.treated) AS seen,
                (SELECT count(*) FROM present p WHERE p.attribute = a.attribute AND p.value = v.value)
                * (SELECT count(*) FROM present p WHERE p.attribute = a.attribute AND p.treated = t.treated)
                / a.n AS expected
         FROM (SELECT attribute, count(*) AS n FROM present GROUP BY attribute) a
         JOIN (SELECT DISTINCT attribute, value FROM present) v USING (attribute)
         CROSS JOIN (VALUES (true), (false)) t(treated)),
tests AS (SELECT attribute, count(DISTINCT value)::INT - 1 AS df,
                 CASE WHEN min(expected) > 0 AND count(DISTINCT value) > 1
                      THEN sum((seen - expected) ^ 2 / nullif(expected, 0)) END AS x
          FROM grid GROUP BY attribute),
every AS (SELECT 'arm_size' AS attribute, count(*) AS customers, 1 AS df,
                 (count(*) FILTER (WHERE treated) - count(*) FILTER (WHERE NOT treated)) ^ 2
                 / nullif(count(*), 0) AS x FROM arms
          UNION ALL
          SELECT a.attribute, (SELECT count(*) FROM present p WHERE p.attribute = a.attribute),
                 coalesce(t.df, 0), t.x
          FROM (VALUES ('brand'), ('region'), ('plan_meals'), ('signup_week')) a(attribute)
          LEFT JOIN tests t USING (attribute)),
tails AS (SELECT *, CASE WHEN df % 2 = 0 THEN 1.0 ELSE 0.5 END AS a0,
                 CASE WHEN df % 2 = 0 THEN exp(-x / 2) ELSE """ + stats.NORMAL_P_DUCKDB.format(z="sqrt(x)") + """ END
                 AS tail FROM every)
SELECT attribute, customers, x AS statistic, df AS degrees_of_freedom,
       CASE WHEN x = 0 THEN 1.0 WHEN x > 0 THEN tail + coalesce(list_sum(list_transform(
           range(0, (df - 1) // 2),
           lambda j: exp((a0 + j) * ln(greatest(x, 1e-300) / 2) - x / 2 - lgamma(a0 + j + 1)))), 0) END AS p_value
FROM tails
"""

DISCOUNT_SURVIVAL_SQL = """
WITH d AS (SELECT DISTINCT * FROM subscribers WHERE customer_id IS NOT NULL),
k AS (SELECT customer_id FROM d GROUP BY customer_id HAVING count(*) = 1),
arms AS (SELECT customer_id, got_discount FROM d JOIN k USING (customer_id)
         WHERE in_experiment AND got_discount IS NOT NULL),
bound AS (SELECT max(week) - 6 AS last FROM box_orders),
weeks AS (SELECT DISTINCT customer_id, week FROM box_orders JOIN arms USING (customer_id) WHERE week IS NOT NULL),
lapses AS (SELECT w.customer_id, min(w.week) AS week FROM weeks w, bound
           WHERE w.week <= last AND NOT EXISTS (SELECT 1 FROM weeks n WHERE n.customer_id = w.customer_id
                                                AND n.week BETWEEN w.week + 1 AND w.week + 6)
           GROUP BY w.customer_id),
times AS (SELECT a.got_discount, l.week IS NOT NULL AS lapsed, coalesce(l.week, last) - f.week AS t
          FROM arms a JOIN (SELECT customer_id, min(week) AS week FROM weeks GROUP BY customer_id) f USING (customer_id)
          LEFT JOIN lapses l USING (customer_id), bound WHERE f.week <= last),
steps AS (SELECT e.got_discount, s.t, count(*) FILTER (WHERE x.t >= s.t) AS at_risk,
                 count(*) FILTER (WHERE x.t = s.t AND x.lapsed) AS lapsed
          FROM (SELECT got_discount, max(t) AS longest FROM times GROUP BY got_discount) e
          JOIN range(0, 1000) s(t) ON s.t <= e.longest JOIN times x ON x.got_discount = e.got_discount
          GROUP BY e.got_discount, s.t)
SELECT got_discount, t::INT AS weeks_since_first_order, at_risk, lapsed,
       product(1 - lapsed / at_risk) OVER (PARTITION BY got_discount ORDER BY t) AS survival
FROM steps
"""
