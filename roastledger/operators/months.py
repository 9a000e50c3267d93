"""Operators for monthly time series.

A series has at most one row per calendar month, so window partitions stay small regardless of
the size of the source data.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from roastledger.functions.numbers import total
from roastledger.functions.times import month_end, calendar_months_between


def month_window(keys: Sequence[str] = ()) -> WindowSpec:
    """Return a window partitioned by `keys` and ordered by month."""
    return Window.partitionBy(*keys).orderBy("month_end")


def running_sum(value: Column | str, keys: Sequence[str] = ()) -> Column:
    """Return the cumulative sum of each series up to and including the current row's month."""
    return F.sum(value).over(
        month_window(keys).rowsBetween(Window.unboundedPreceding, 0)
    )


def fill_months(
    monthly: DataFrame, keys: Sequence[str] = (), through: date | None = None
) -> DataFrame:
    """Fill in each series' missing months, with 0 in numeric columns and null in the others.

    A series runs from its first month to its last, or to the month of `through` if that is later.
    Each row is exploded to cover the gap after it, which avoids joining a calendar table.
    """
    end_exclusive = F.add_months("month_end" if through is None else F.lit(through), 1)
    next_month = F.coalesce(F.lead("month_end").over(month_window(keys)), end_exclusive)
    spans = monthly.withColumn(
        "_span", F.greatest(calendar_months_between("month_end", next_month), F.lit(1))
    )
    month_offset = F.col("_ahead")
    measures = [
        F.when(month_offset == 0, F.col(field.name))
        .otherwise(0 if isinstance(field.dataType, NumericType) else None)
        .alias(field.name)
        for field in monthly.schema
        if field.name not in (*keys, "month_end")
    ]
    return spans.withColumn(
        "_ahead", F.explode(F.sequence(F.lit(0), F.col("_span") - 1))
    ).select(*keys, month_end(F.add_months("month_end", month_offset)), *measures)


def monthly_totals(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), time: str = "created_at"
) -> DataFrame:
    """Sum a column per key and calendar month. Months without rows are omitted."""
    return df.groupBy(*keys, month_end(time)).agg(total(value_col).alias(value_col))


def collect_in_month_order(value: Column | str) -> Column:
    """Aggregate a series' values into an array ordered by month."""
    value = F.col(value) if isinstance(value, str) else value
    return F.sort_array(F.collect_list(F.struct("month_end", value.alias("value"))))[
        "value"
    ]
