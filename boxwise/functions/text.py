"""Canonical spellings for free-text subscriber attributes.

Trimming, case mapping and word capitalisation are built-in column
functions.  Unicode NFC composition has no Spark built-in; it calls ICU's
normaliser (bundled with Spark for collations) through ``reflect``, so it
runs in the JVM next to the other expressions.  Where ICU is missing from
the classpath an Arrow-batched pandas UDF does the same.
"""

from __future__ import annotations

import pandas as pd
from pyspark import SparkContext
from pyspark.sql import Column, functions as F, types as T

# Outer white space: ASCII white space and Unicode separators.
_OUTER_SPACE = r"^[\s\p{Z}]+|[\s\p{Z}]+$"


ICU_NORMALIZER = "com.ibm.icu.text.Normalizer"
_ICU: dict[str, bool] = {}


@F.pandas_udf(T.StringType())
def _nfc_pandas(values: pd.Series) -> pd.Series:
    return values.str.normalize("NFC")


def _icu_available() -> bool:
    if "ok" not in _ICU:
        try:
            jvm = SparkContext._active_spark_context._jvm
            jvm.java.lang.Class.forName(ICU_NORMALIZER)
            _ICU["ok"] = True
        except Exception:
            _ICU["ok"] = False
    return _ICU["ok"]


def nfc(col: Column) -> Column:
    """Unicode NFC form of each string (NULL stays NULL)."""
    if _icu_available():
        composed = F.reflect(F.lit(ICU_NORMALIZER), F.lit("compose"), col, F.lit(False))
        return F.when(col.isNotNull(), composed)
    return _nfc_pandas(col)


def trim_space(col: Column) -> Column:
    return F.regexp_replace(col, _OUTER_SPACE, "")


def empty_to_null(col: Column) -> Column:
    return F.when(col != F.lit(""), col)


def brand_key(col: Column) -> Column:
    """Comparison key of a brand: trimmed, NFC, lower case."""
    return F.lower(nfc(trim_space(col)))


def _capitalise(word: Column) -> Column:
    return F.concat(F.upper(F.substring(word, 1, 1)), F.lower(F.substring(word, 2, 1 << 30)))


def title_words(col: Column) -> Column:
    """Each word (split at spaces and hyphens) with an upper-case first letter."""
    return F.array_join(
        F.transform(F.split(col, " "),
                    lambda w: F.array_join(F.transform(F.split(w, "-"), _capitalise), "-")),
        " ")


def canonical_region(col: Column) -> Column:
    """Town part of a region: text before the first comma, trimmed, NFC, title case."""
    town = nfc(trim_space(F.substring_index(col, ",", 1)))
    return empty_to_null(title_words(town))
