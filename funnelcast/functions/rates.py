"""Rate expressions shared by every funnel table."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_or_zero(numerator, denominator) -> Column:
    """numerator / denominator as a double, 0.0 when the denominator is 0 or null."""
    return F.coalesce(F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double")), F.lit(0.0))


def ratio_or_null(numerator, denominator) -> Column:
    """numerator / denominator as a double, null when the denominator is 0."""
    return F.try_divide(_col(numerator).cast("double"), _col(denominator).cast("double"))


def direction(delta) -> Column:
    """``lower`` for a negative gap, else ``higher`` (a zero gap is higher)."""
    return F.when(_col(delta) < 0, F.lit("lower")).otherwise(F.lit("higher"))
