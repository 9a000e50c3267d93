"""Numeric expressions with the analysis's conventions for missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null so it does not propagate through sums."""
    return F.nanvl(value, F.lit(None))


def total(value: Column | str, where: Column | None = None) -> Column:
    """Sum the non-null values, optionally filtered by `where`; return 0 if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return F.coalesce(
        F.sum(value if where is None else F.when(where, value)), F.lit(0.0)
    )


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide two columns, returning null unless the denominator is positive."""
    return F.when(denominator > 0, F.try_divide(numerator, denominator))


def clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    """Clamp the value to `[low, high]`, preserving nulls."""
    return F.when(value < low, low).when(value > high, high).otherwise(value)
