"""Every job that has reference SQL returns the same rows as DuckDB running it.

Runs on the small scale and on the odd tables (NULLs, repeated rows, repeated
keys, text variants).
"""

from __future__ import annotations

import importlib

import pytest

from boxwise import jobs
from tests.compare import (diff_summary, duck, duck_columns, duck_rows, same_multiset,
                           spark_rows)

MODULES = ["boxwise.operators.overview", "boxwise.operators.churn",
           "boxwise.operators.experiment", "boxwise.operators.demand",
           "boxwise.operators.discount", "boxwise.operators.history", "boxwise.operators.nowcast",
           "boxwise.operators.incidents", "boxwise.operators.outlook",
           "boxwise.operators.sampling", "boxwise.operators.country",
           "boxwise.operators.orders", "boxwise.operators.lookup",
           "boxwise.operators.lifecycle", "boxwise.operators.quality",
           "boxwise.operators.sensitivity", "boxwise.sources.feed",
           "boxwise.sources.tables", "boxwise.sources.catalog",
           "boxwise.plans.orders_table", "boxwise.plans.churn_model", "boxwise.jobs"]


def _pairs():
    out = []
    for mod_name in MODULES:
        mod = importlib.import_module(mod_name)
        for const in sorted(dir(mod)):
            if not const.endswith("_SQL") or const.startswith("_"):
                continue
            name = const[:-4].lower()
            if hasattr(jobs, name):
                out.append(pytest.param(name, mod_name, const, id=name))
    return out


PAIRS = _pairs()


def test_pairs_cover_jobs():
    assert len(PAIRS) >= 45


@pytest.mark.parametrize("which", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name,mod_name,const", PAIRS)
def test_job_matches_reference_sql(spark, request, which, name, mod_name, const):
    folder = request.getfixturevalue(which)
    sql = getattr(importlib.import_module(mod_name), const)
    con = duck(folder)
    df = getattr(jobs, name)(spark, folder)
    got, want = spark_rows(df), duck_rows(con, sql)
    assert df.columns == duck_columns(con, sql)
    assert same_multiset(got, want), diff_summary(got, want)
