"""The churn model jobs against independent computations on the same rows."""

from __future__ import annotations

import numpy as np
import pytest

from boxwise import jobs
from boxwise.schemas import FEATURES


@pytest.fixture(scope="module")
def frames(spark, small_dir):
    z = jobs.standardize_features(spark, small_dir).toPandas()
    split = jobs.stratified_split(spark, small_dir).toPandas()
    raw = jobs.churn_training_table(spark, small_dir).toPandas()
    return raw, z.merge(split[["customer_id", "is_test"]], on="customer_id")


def _newton(x, y):
    xa = np.c_[x, np.ones(len(x))]
    w = np.zeros(xa.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-xa @ w))
        g = xa.T @ (p - y)
        g[:-1] += w[:-1]
        h = xa.T @ (xa * (p * (1 - p))[:, None])
        h[np.arange(len(w) - 1), np.arange(len(w) - 1)] += 1
        w -= np.linalg.solve(h, g)
    return w


def test_standardized_columns(frames):
    raw, z = frames
    merged = raw.merge(z, on="customer_id", suffixes=("", "_z"))
    for f in FEATURES:
        col = merged[f].astype(float)
        sd = col.std(ddof=1)
        expect = (col - col.mean()) / sd if sd > 0 else col * 0.0
        assert np.allclose(merged[f + "_z"], expect, atol=1e-12)


def test_split_quota_per_class(frames):
    _, z = frames
    for _, g in z.groupby("churned"):
        s = len(g)
        assert g.is_test.sum() == (3 * s + 5) // 10


def test_split_follows_hash_order(frames):
    import hashlib
    _, z = frames
    for _, g in z.groupby("churned"):
        keyed = sorted(g.itertuples(), key=lambda r: (
            hashlib.md5(f"split:42:{r.customer_id}".encode()).hexdigest(), r.customer_id))
        flags = [r.is_test for r in keyed]
        quota = (3 * len(g) + 5) // 10
        assert flags == [True] * quota + [False] * (len(g) - quota)


def test_fit_matches_newton(spark, small_dir, frames):
    _, z = frames
    train = z[~z.is_test]
    w = _newton(train[FEATURES].to_numpy(float), train.churned.to_numpy(float))
    got = {r.term: r.weight for r in jobs.fit_churn_model(spark, small_dir).collect()}
    for i, f in enumerate(FEATURES):
        assert got[f] == pytest.approx(w[i], abs=1e-9)
    assert got["intercept"] == pytest.approx(w[-1], abs=1e-9)


def test_scores_auc_accuracy_top(spark, small_dir, frames):
    _, z = frames
    coef = {r.term: r.weight for r in jobs.fit_churn_model(spark, small_dir).collect()}
    logit = coef["intercept"] + sum(coef[f] * z[f] for f in FEATURES)
    z = z.assign(risk=1 / (1 + np.exp(-logit)))
    scores = jobs.score_churn_risk(spark, small_dir).toPandas().merge(z, on="customer_id")
    assert np.allclose(scores.churn_risk, scores.risk, atol=1e-12)
    test = z[z.is_test]
    pos, neg = test[test.churned == 1].risk.to_numpy(), test[test.churned == 0].risk.to_numpy()
    brute = ((pos[:, None] > neg[None, :]).sum()
             + 0.5 * (pos[:, None] == neg[None, :]).sum()) / (len(pos) * len(neg))
    auc = jobs.roc_auc(spark, small_dir).first()
    assert (auc.n_test, auc.n_churned) == (len(test), len(pos))
    assert auc.auc == pytest.approx(brute, abs=1e-12)
    assert jobs.roc_auc_binned(spark, small_dir).first().auc == pytest.approx(brute, abs=0.01)
    acc = jobs.test_accuracy(spark, small_dir).first()
    assert acc.accuracy == pytest.approx(((test.risk > 0.5).astype(int) == test.churned).mean())
    top = jobs.top_at_risk(spark, small_dir).collect()
    want = z.sort_values(["risk", "customer_id"], ascending=[False, True]).head(10)
    assert [r.customer_id for r in top] == list(want.customer_id)
    assert [r.rank for r in top] == list(range(1, 11))


def test_model_weights_ranked(spark, small_dir):
    rows = jobs.model_weights(spark, small_dir).collect()
    weights = [r.weight for r in rows]
    assert weights == sorted(weights, reverse=True)
    assert all(r.effect == ("raises" if r.weight > 0 else "lowers") for r in rows)


def test_churn_model_report_consistent(spark, small_dir, frames):
    _, z = frames
    r = jobs.churn_model_report(spark, small_dir).first()
    assert r.active_customers == len(z)
    assert r.n_train + r.n_test == len(z) and r.n_test == int(z.is_test.sum())
    assert r.auc == pytest.approx(jobs.roc_auc(spark, small_dir).first().auc)
    assert r.accuracy == pytest.approx(jobs.test_accuracy(spark, small_dir).first().accuracy)
    assert r.churn_rate == pytest.approx(z.churned.mean())
