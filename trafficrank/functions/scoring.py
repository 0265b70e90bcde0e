"""Normalisation used by the preference and weight formulas."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def log_share(value: str | Column, maximum: str | Column) -> Column:
    """ln(value + 1) / ln(maximum + 1); NULL instead of an error when the
    divisor is ln 1 = 0."""
    return F.try_divide(F.log(_col(value) + F.lit(1.0)), F.log(_col(maximum) + F.lit(1.0)))


def geometric_mean(a: str | Column, b: str | Column) -> Column:
    """sqrt(a * b)."""
    return F.sqrt(_col(a) * _col(b))
