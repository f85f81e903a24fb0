"""Helpers that compare a Spark result with a DuckDB reference result."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

SOURCE_TABLES = ("subscribers", "box_orders", "order_feed", "brand_countries")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the source tables of ``folder`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, int):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    try:
        import decimal
        if isinstance(v, decimal.Decimal):
            return round(float(v), digits) + 0.0
    except ImportError:
        pass
    return v


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 6) -> list[tuple]:
    return [tuple(_norm(v, digits) for v in r) for r in con.execute(sql).fetchall()]


def duck_columns(con, sql: str) -> list[str]:
    return [d[0] for d in con.execute(sql).description]


def same_multiset(a: list[tuple], b: list[tuple]) -> bool:
    return Counter(map(repr, a)) == Counter(map(repr, b))


def diff_summary(a: list[tuple], b: list[tuple], n: int = 5) -> str:
    ca, cb = Counter(map(repr, a)), Counter(map(repr, b))
    only_a = list((ca - cb).elements())[:n]
    only_b = list((cb - ca).elements())[:n]
    return f"spark-only {only_a}\nreference-only {only_b}"
