"""Rounding and display text for report figures.

Figures are rounded only for display, after all computation.  Rounding is
half to even on the binary value, like NumPy: ``round_half_even(1.015, 2)``
is 1.01, because 1.015 is stored slightly below 1.015.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def round_half_even(col: Column, digits: int = 0) -> Column:
    scale = float(10 ** digits)
    return F.rint(col * scale) / scale


def thousands(col: Column, decimals: int = 0) -> Column:
    """Number with ',' thousands separators and fixed decimals (half to even)."""
    return F.format_number(col, decimals)


def nok_text(col: Column) -> Column:
    """Whole kroner with separators and the unit, e.g. '1,234,567 NOK'."""
    return F.concat(F.format_number(col, 0), F.lit(" NOK"))


def percent_text(rate: Column, decimals: int = 1) -> Column:
    """A share as a percentage with fixed decimals, e.g. '88.0%'."""
    return F.concat(F.format_number(rate * 100, decimals), F.lit("%"))


def signed_points(diff: Column, decimals: int = 1) -> Column:
    """A difference of rates in signed percentage points, e.g. '+3.2 pp'."""
    pts = F.format_number(F.abs(diff) * 100, decimals)
    return F.concat(F.when(diff < 0, F.lit("-")).otherwise(F.lit("+")), pts, F.lit(" pp"))


def effect_label(weight: Column) -> Column:
    """'raises' for a positive model weight, 'lowers' otherwise."""
    return F.when(weight > 0, F.lit("raises")).otherwise(F.lit("lowers"))
