"""Gap-filled time series of monthly pounds, with growth and seasonality metrics.

Unlike the dashboard summaries, these include undocumented SKUs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.numbers import clamp, safe_divide
from roastledger.functions.times import month_index
from roastledger.operators.bootstrap import interval, resample
from roastledger.operators.months import (
    month_window,
    fill_months,
    monthly_totals,
    running_sum,
)
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.scratch import checkpoint

ORIGIN_SERIES = ("channel", "origin")


def with_customers(series: DataFrame, growth: DataFrame) -> DataFrame:
    """Add the month's cumulative customer count, which is null outside the range of `growth`.

    `growth` has one row per month, so it is small enough to broadcast.
    """
    return series.join(
        F.broadcast(growth.select("month_end", "customers")), "month_end", "left"
    )


def join_pounds_and_customers(monthly_lbs: DataFrame, growth: DataFrame) -> DataFrame:
    """Join one series of monthly pounds to the customer count and number its months."""
    return with_customers(fill_months(monthly_lbs), growth).withColumn(
        "elapsed_month", F.row_number().over(month_window()).cast("double")
    )


def origin_series(
    monthly_lbs: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Fill missing months for each channel and origin, and add a running total of pounds."""
    return fill_months(monthly_lbs, ORIGIN_SERIES).select(
        *(*ORIGIN_SERIES, "month_end"),
        month_index("month_end", window).alias("month_index"),
        "lbs",
        running_sum("lbs", ORIGIN_SERIES).alias("running_lbs"),
    )


def growth_rates(series: DataFrame) -> DataFrame:
    """Compute the three-month moving average, YoY growth and channel share of `origin_series`."""
    lbs = F.col("lbs")
    series_window = month_window(ORIGIN_SERIES)
    moving_avg = F.when(
        F.row_number().over(series_window) >= 3,
        F.avg(lbs).over(series_window.rowsBetween(-2, 0)),
    )
    channel_lbs = F.sum(lbs).over(Window.partitionBy("channel", "month_end"))
    return series.select(
        *(*ORIGIN_SERIES, "month_end", "lbs"),
        moving_avg.alias("moving_lbs"),
        (safe_divide(lbs, F.lag(lbs, 12).over(series_window)) - 1).alias(
            "yearly_growth"
        ),
        safe_divide(lbs, channel_lbs).alias("channel_share"),
    )


def _totals_by_calendar_month(sales: DataFrame) -> DataFrame:
    monthly = fill_months(monthly_totals(sales, "lbs", ["channel"]), ["channel"])
    return monthly.select("channel", F.month("month_end").alias("month"), "lbs")


def seasonal_profile(sales: DataFrame) -> DataFrame:
    """Compute each channel's mean monthly pounds by month of the year."""
    return (
        _totals_by_calendar_month(sales)
        .groupBy("channel", "month")
        .agg(F.count("*").alias("observations"), F.avg("lbs").alias("mean_lbs"))
    )


def seasonal_interval(
    sales: DataFrame, replicates: int = 1000, confidence: float = 0.95
) -> DataFrame:
    """Compute the seasonal profile with bootstrap confidence intervals."""
    keys = ["channel", "month"]
    totals = checkpoint(_totals_by_calendar_month(sales))
    # Clamp the mean so that floating-point error cannot push it outside the range of its inputs.
    mean = clamp(F.avg("lbs"), F.min("lbs"), F.max("lbs")).alias("mean_lbs")
    bounds = (
        resample(totals, keys, replicates)
        .groupBy(*keys, "replicate")
        .agg(mean)
        .groupBy(*keys)
        .agg(*interval("mean_lbs", confidence))
    )
    return totals.groupBy(*keys).agg(mean).join(bounds, keys)
