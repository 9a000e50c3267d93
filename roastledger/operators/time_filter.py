"""Timestamp parsing and date range filters."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from roastledger.functions.evaluation import evaluate_once
from roastledger.functions.times import in_window, parse_wall_time
from roastledger.settings import DateWindow


def with_timestamp_ntz(
    df: DataFrame, window: DateWindow, column: str = "created_at"
) -> DataFrame:
    """Convert a column to `timestamp_ntz`, with null where none of the window's formats match.

    Non-string columns are only cast, which preserves predicate pushdown.
    """
    if not isinstance(df.schema[column].dataType, StringType):
        return df.withColumn(column, F.col(column).cast("timestamp_ntz"))
    return df.withColumn(
        column, evaluate_once(parse_wall_time(F.col(column), window.time_forms))
    )


def prefilter_months(
    df: DataFrame,
    window: DateWindow,
    months: Sequence[date],
    column: str = "created_at",
) -> DataFrame:
    """Keep rows in `months`, plus rows whose month cannot be determined without parsing.

    A string whose fifth character is a dash either starts with its year and month or is invalid,
    unless the window defines additional timestamp formats.
    """
    if not months:
        return df.limit(0)
    if window.time_forms or not isinstance(df.schema[column].dataType, StringType):
        return df
    in_months = F.substring(column, 1, 7).isin(
        [month.isoformat()[:7] for month in months]
    )
    return df.where(in_months | (F.substring(column, 5, 1) != "-"))


def filter_to_window(
    df: DataFrame, window: DateWindow, column: str = "created_at"
) -> DataFrame:
    """Parse the timestamp column and keep rows with a valid timestamp inside the window."""
    return with_timestamp_ntz(df, window, column).where(
        in_window(F.col(column), window)
    )
