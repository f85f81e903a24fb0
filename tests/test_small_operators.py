"""The single-step operators: windows, features, flags, rounding, previews."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from boxwise.functions.display import percent_text, round_half_even, signed_points
from boxwise.operators import churn, experiment, views
from boxwise.schemas import BOX_ORDERS
from boxwise.sources.tables import read_csv

# Order rows invented for the test (one with an unknown delivery flag).
ROWS = [(1, 1, 17, 5, 500.0, False), (2, 1, 18, 3, 300.0, False), (3, 2, 20, 4, 400.0, True),
        (4, 1, 25, 3, 300.0, True), (5, 3, 19, 5, 500.0, None), (6, 2, 26, 4, 400.0, True)]


def _orders(spark):
    t0 = dt.datetime(2026, 1, 5)
    return spark.createDataFrame([(*r, t0 + dt.timedelta(weeks=r[2])) for r in ROWS], BOX_ORDERS)


def test_windows_and_history(spark):
    o = _orders(spark)
    assert sorted(r.week for r in churn.trailing_window(o, 25, 6).collect()) == [20, 25]
    assert [r.week for r in churn.horizon_window(o, 25, 6).collect()] == [26]
    assert sorted(r.week for r in churn.active_history(o, 25).collect()) == [17, 18, 20, 25]


def test_single_features_agree_with_the_table(spark):
    o = _orders(spark)
    lk = spark.createDataFrame([(1, 10), (2, None)], "customer_id bigint, signup_week int")
    table = {r.customer_id: r for r in churn.churn_features(o, lk, 25).collect()}
    pairs = [(churn.feature_recency(o), "weeks_since_last_order"),
             (churn.feature_frequency(o), "orders_last_8w"),
             (churn.feature_late_deliveries(o), "late_last_8w"),
             (churn.feature_tenure(o, lk), "tenure_weeks"),
             (churn.feature_avg_meals(o), "avg_meals")]
    for df, name in pairs:
        assert {r[0]: r[1] for r in df.collect()} == {k: v[name] for k, v in table.items()}
    joined = churn.attach_features(churn.active_customers(o), churn.feature_recency(o))
    assert sorted(tuple(r) for r in joined.collect()) == [(1, 0), (2, 5)]


def test_late_flag_and_arms(spark):
    flags = [r.late for r in churn.with_late_flag(_orders(spark)).orderBy("order_id").collect()]
    assert flags == [1, 1, 0, 0, None, 0]
    cohort = spark.createDataFrame([(1, True), (2, False), (3, None)],
                                   "customer_id long, got_discount boolean")
    assert [r.customer_id for r in experiment.select_arm(cohort, True).collect()] == [1]
    assert [r.customer_id for r in experiment.select_arm(cohort, False).collect()] == [2]


def test_rounding_and_text(spark):
    df = spark.createDataFrame([(1.015, 0.88, 0.032), (2.5, 0.8765, -0.1)], "x double, r double, d double")
    rows = df.select(round_half_even(F.col("x"), 2).alias("a"), round_half_even(F.col("x")).alias("b"),
                     percent_text(F.col("r")).alias("p"), signed_points(F.col("d")).alias("s")).collect()
    assert [(r.a, r.b) for r in rows] == [(1.01, 1.0), (2.5, 2.0)]
    assert [r.p for r in rows] == ["88.0%", "87.6%"]
    assert [r.s for r in rows] == ["+3.2 pp", "-10.0 pp"]


def test_previews(spark):
    df = spark.createDataFrame([(w, w * 10) for w in range(10)], "week int, orders int")
    assert [r.week for r in views.head_rows(df, "week", 3).collect()] == [0, 1, 2]
    assert [r.week for r in views.tail_rows(df, "week", 3).collect()] == [7, 8, 9]
    assert [r.week for r in views.sort_rows(df, "orders", False).limit(2).collect()] == [9, 8]


def test_read_csv_declared_and_inferred(spark, scratch):
    path = scratch + "/c.csv"
    with open(path, "w") as fh:
        fh.write("customer_id,in_experiment\n1,True\n2,False\n")
    inferred = read_csv(spark, path)
    assert dict(inferred.dtypes) == {"customer_id": "int", "in_experiment": "boolean"}
    declared = read_csv(spark, path, "customer_id long, in_experiment boolean")
    assert [tuple(r) for r in declared.collect()] == [(1, True), (2, False)]


def test_nfc_paths_agree(spark):
    import unicodedata

    from boxwise.functions.text import _nfc_pandas, canonical_region, nfc
    # Decomposed and composed spellings, invented for the test.
    vals = ["Älvhamn", "Älvhamn", "Sörstrand", None, "", "éé", "x"]
    df = spark.createDataFrame([(v,) for v in vals], "s string")
    rows = df.select(nfc(F.col("s")).alias("a"), _nfc_pandas(F.col("s")).alias("b"),
                     canonical_region(F.col("s")).alias("c")).collect()
    want = [None if v is None else unicodedata.normalize("NFC", v) for v in vals]
    assert [r.a for r in rows] == want
    assert [r.b for r in rows] == want
    assert [r.c for r in rows][:3] == ["Älvhamn", "Älvhamn", "Sörstrand"]


def test_approx_weekly_customers(spark):
    from boxwise.operators.demand import approx_weekly_active_customers
    from boxwise.schemas import BOX_ORDERS
    t0 = dt.datetime(2026, 1, 5)
    # Invented order rows: week 1 has 40 customers, week 2 has 5,000, with repeats.
    rows = [(i, c, 1, 3, 1.0, True, t0) for i, c in enumerate(list(range(40)) * 3)]
    rows += [(10_000 + c, c, 2, 3, 1.0, True, t0) for c in range(5000)]
    rows += [(20_000, None, 3, 3, 1.0, True, t0)]
    df = spark.createDataFrame(rows, BOX_ORDERS)
    got = {r.week: r.customers for r in approx_weekly_active_customers(df).collect()}
    assert got[1] == 40
    assert abs(got[2] - 5000) / 5000 < 0.05
    assert got[3] == 0


def test_command_line_lists_every_job():
    from boxwise.__main__ import job_names
    names = job_names()
    assert "revenue_by_brand" in names and "churn_model_report" in names
    assert all(not n.startswith("_") for n in names)
