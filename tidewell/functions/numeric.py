"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round the scaled double half-to-even: rint(x * 10^p) / 10^p."""
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale)


def ratio(numerator: Column, denominator: Column, places: int | None = None) -> Column:
    """numerator / denominator, null when the denominator is null or 0."""
    q = F.when(denominator != 0, numerator / denominator)
    return round_half_even(q, places) if places is not None else q


def present(c: Column) -> Column:
    """Non-null and, for floating values, not NaN."""
    return c.isNotNull() & ~F.isnan(c)
