"""Ordering and previews of result tables.

Ties are broken on a key so results are repeatable; NULLs sort last.
``head_rows`` and ``tail_rows`` are top-n selections (a per-partition top-n
and a merge), never a full sort of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F


def sort_rows(df: DataFrame, by: str, ascending: bool = True, key: str | None = None) -> DataFrame:
    first = F.col(by).asc_nulls_last() if ascending else F.col(by).desc_nulls_last()
    return df.orderBy(first, *([F.col(key).asc()] if key else []))


def head_rows(df: DataFrame, by: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows in ``by`` order."""
    return df.orderBy(F.col(by).asc_nulls_last()).limit(n)


def tail_rows(df: DataFrame, by: str, n: int = 5) -> DataFrame:
    """The last ``n`` rows in ``by`` order, returned in ascending order."""
    return df.orderBy(F.col(by).desc_nulls_last()).limit(n).orderBy(F.col(by).asc_nulls_last())
