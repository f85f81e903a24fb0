"""Backtests, the call list, the chi-square tail and the CSV import against plain computations."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from boxwise import jobs
from boxwise.functions.stats import chi_square_p
from boxwise.operators import churn, lookup
from boxwise.schemas import BOX_ORDERS, FEATURES, SUBSCRIBERS
from boxwise.sources import catalog
from boxwise.sources.tables import load_sources
from tests.compare import same_multiset, spark_rows


def _fit(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Penalised logistic regression by plain Newton steps."""
    x = np.column_stack([x, np.ones(len(x))])
    penalty = np.diag([1.0] * (x.shape[1] - 1) + [0.0])
    w = np.zeros(x.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty, x.T @ (p - y) + penalty @ w)
    return w


def _auc(y: np.ndarray, s: np.ndarray) -> float:
    above = s[y == 1][:, None] - s[y == 0][None, :]
    return float(np.mean((above > 0) + 0.5 * (np.abs(above) == 0)))


def _table(spark, folder: str, cutoff: int) -> tuple[np.ndarray, np.ndarray, list[int]]:
    s = load_sources(spark, folder)
    rows = churn.churn_training_table(s.box_orders, lookup.subscriber_lookup(s.subscribers), cutoff, 6).toPandas()
    return rows[FEATURES].to_numpy(float), rows["churned"].to_numpy(), rows["customer_id"].tolist()


def _scaled(train: np.ndarray, rows: np.ndarray) -> np.ndarray:
    deviation = train.std(axis=0, ddof=1)
    return np.where(deviation > 0, (rows - train.mean(axis=0)) / np.where(deviation > 0, deviation, 1), 0)


def test_model_backtest_matches_separate_fits(spark, small_dir):
    got = {r.cutoff: r for r in jobs.churn_model_backtest(spark, small_dir).collect()}
    assert sorted(got) == list(range(16, 46))
    for cutoff in (16, 31, 45):
        (x, y, _), (tx, ty, _) = _table(spark, small_dir, cutoff - 6), _table(spark, small_dir, cutoff)
        w = _fit(_scaled(x, x), y)
        risk = 1 / (1 + np.exp(-(_scaled(x, tx) @ w[:-1] + w[-1])))
        row = got[cutoff]
        assert (row.n_train, row.n_test, row.n_churned) == (len(y), len(ty), ty.sum())
        assert row.auc == pytest.approx(_auc(ty, risk), abs=1e-4)
        assert row.recency_auc == pytest.approx(_auc(ty, tx[:, 0]), abs=1e-12)
        assert row.mean_risk == pytest.approx(risk.mean(), abs=1e-7)


def test_call_list_scores_today_with_a_model_of_the_past(spark, small_dir):
    orders = load_sources(spark, small_dir).box_orders
    today = orders.agg(F.max("week")).first()[0]
    x, y, _ = _table(spark, small_dir, today - 6)
    now, _, ids = _table(spark, small_dir, today)
    w = _fit(_scaled(x, x), y)
    risk = dict(zip(ids, 1 / (1 + np.exp(-(_scaled(x, now) @ w[:-1] + w[-1])))))
    paid = {r[0]: r[1] for r in orders.where(F.col("week") > today - 8).groupBy("customer_id")
            .agg(F.sum("box_price_nok")).collect()}
    got = jobs.retention_call_list(spark, small_dir).collect()
    assert sorted(r.customer_id for r in got) == sorted(ids)
    for r in got:
        assert r.churn_risk == pytest.approx(risk[r.customer_id], abs=1e-7)
        assert r.revenue_last_8w == pytest.approx(paid.get(r.customer_id) or 0)
        assert r.revenue_at_risk == pytest.approx(r.churn_risk * r.revenue_last_8w)
    stakes = [r.revenue_at_risk for r in got]
    assert stakes == sorted(stakes, reverse=True)


def test_chi_square_tail(spark):
    # Statistics whose upper tail is 0.05, from printed tables; then closed forms.
    known = [(3.841458820694124, 1, 0.05), (5.991464547107979, 2, 0.05), (7.814727903251179, 3, 0.05),
             (18.307038053275146, 10, 0.05), (0.0, 4, 1.0), (2000.0, 2, 0.0), (3.0, 4, math.exp(-1.5) * 2.5)]
    df = spark.createDataFrame(known, "x double, k int, p double")
    for r in df.select("p", chi_square_p(F.col("x"), F.col("k")).alias("got")).collect():
        assert r.got == pytest.approx(r.p, abs=1e-9)
    none = spark.createDataFrame([(None, 1), (1.0, 0)], "x double, k int")
    assert [r[0] for r in none.select(chi_square_p(F.col("x"), F.col("k"))).collect()] == [None, None]


def test_csv_import_keeps_every_value(spark, scratch):
    # Texts invented to be awkward in CSV files.
    texts = [None, "", " a ", 'say "hi"', "a,b", "line\nbreak", "cr\r\nlf", "back\\slash", '\\"', "Å", "NULL", '""']
    subs = spark.createDataFrame([(i, t, t, None, i, None, i % 2 == 0) for i, t in enumerate(texts)] * 2, SUBSCRIBERS)
    t0 = dt.datetime(2026, 3, 29, 2, 30, 0, 17)
    orders = spark.createDataFrame([(1, None, 3, 4, 429.5, True, t0), (1, 2, None, None, None, None, None)], BOX_ORDERS)
    catalog.write_csv(subs, scratch + "/in/customers")
    catalog.write_csv(orders, scratch + "/in/orders")
    profile = {(r.table_name, r.column_name): tuple(r[2:]) for r in jobs.import_csv_tables(spark, scratch + "/in").collect()}
    for name, source in (("customers", subs), ("orders", orders)):
        stored = spark.table(f"boxwise_imports.{name}")
        assert stored.dtypes == source.dtypes
        assert same_multiset(spark_rows(stored), spark_rows(source))
    assert profile["customers", "brand"] == (24, 2, 11)
    assert profile["orders", "received_at"] == (2, 1, 1)
