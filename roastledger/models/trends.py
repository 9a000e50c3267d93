"""Trend models that fit thousands of monthly series in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.evaluation import evaluate_once
from roastledger.functions.times import month_index
from roastledger.functions.trends import (
    least_absolute_slope,
    least_squares,
    holt_linear_trend,
)
from roastledger.operators.months import (
    fill_months,
    collect_in_month_order,
    monthly_totals,
)
from roastledger.plans.series import ORIGIN_SERIES
from roastledger.settings import DEFAULTS, DateWindow, Settings


def sku_trends(fact: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Fit a least-squares trend to each SKU's monthly pounds, from its first sale to its last."""
    return (
        fill_months(monthly_totals(fact, "lbs", ["sku"]), ["sku"])
        .withColumn("month_index", month_index("month_end", window))
        .groupBy("sku")
        .agg(least_squares("lbs", "month_index").alias("line"))
        .select("sku", "line.*")
    )


def robust_trends(series: DataFrame) -> DataFrame:
    """Fit a least absolute deviations (LAD) trend to each series in `origin_series`."""
    residual = F.col("y") - F.col("slope") * F.col("x")
    return (
        series.groupBy(*ORIGIN_SERIES)
        .agg(
            F.collect_list(
                F.struct(F.col("month_index").alias("x"), F.col("lbs").alias("y"))
            ).alias("months")
        )
        .withColumn("slope", evaluate_once(least_absolute_slope(F.col("months"))))
        .select(*ORIGIN_SERIES, "slope", F.inline("months"))
        .withColumn(
            "intercept", F.median(residual).over(Window.partitionBy(*ORIGIN_SERIES))
        )
        .groupBy(*ORIGIN_SERIES)
        .agg(
            F.count("*").alias("points"),
            F.first("slope").alias("slope"),
            F.first("intercept").alias("intercept"),
            F.avg(F.abs(residual - F.col("intercept"))).alias("mean_abs_error"),
        )
    )


def seasonal_forecast(series: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Forecast each series in `origin_series` with one slope and an intercept per calendar month.

    Series without two observations of every calendar month are excluded. The joint least-squares
    slope equals the pooled within-month slope, so no linear system has to be solved.
    """
    series_window = Window.partitionBy(*ORIGIN_SERIES)
    seasonal_stats = series.groupBy(
        *ORIGIN_SERIES, F.month("month_end").alias("month")
    ).agg(
        F.count("*").alias("n"),
        F.avg("month_index").alias("mean_index"),
        F.avg("lbs").alias("mean_lbs"),
        F.regr_sxy("lbs", "month_index").alias("sxy"),
        F.regr_sxx("lbs", "month_index").alias("sxx"),
    )
    target_month = (
        F.col("month") + settings.window.month_index(settings.forecast_year, 1) - 1
    )
    forecast_lbs = F.col("mean_lbs") + F.col("slope") * (
        target_month - F.col("mean_index")
    )
    return (
        seasonal_stats.withColumns(
            {
                "months": F.sum("n").over(series_window),
                "slope": F.try_divide(
                    F.sum("sxy").over(series_window), F.sum("sxx").over(series_window)
                ),
            }
        )
        .where(F.col("months") >= 24)
        .select(
            *(*ORIGIN_SERIES, target_month.alias("month_index"), "slope"),
            forecast_lbs.alias("monthly_sales_forecast"),
        )
    )


def smoothing_forecast(
    fact: DataFrame,
    window: DateWindow = DEFAULTS.window,
    level_weight: float = 0.3,
    trend_weight: float = 0.1,
) -> DataFrame:
    """Forecast each product's pounds for the month after the window by exponential smoothing."""
    state = holt_linear_trend(F.col("history"), level_weight, trend_weight)
    return (
        fill_months(
            monthly_totals(fact, "lbs", ["sku_index"]), ["sku_index"], window.last_day
        )
        .groupBy("sku_index")
        .agg(
            F.count("*").alias("points"), collect_in_month_order("lbs").alias("history")
        )
        .select("sku_index", "points", evaluate_once(state).alias("state"))
        .select("sku_index", "points", "state.*")
        .withColumn("forecast_lbs", F.col("level") + F.col("trend"))
    )
