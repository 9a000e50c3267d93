"""Time series, trends and forecasts by channel, origin, product and SKU."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.models import trends, two_stage
from roastledger.plans import series
from roastledger.settings import DEFAULTS, Settings


def origin_monthly_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return gap-filled monthly pounds and running totals per channel and origin."""
    return SalesAnalysis.from_folder(spark, folder, settings).origin_series


def origin_growth_rates(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each origin's moving average, year-on-year growth and share of its channel."""
    return series.growth_rates(origin_monthly_series(spark, folder, settings))


def seasonal_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each channel's mean monthly pounds by month of the year."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return series.seasonal_profile(analysis.sales)


def seasonal_interval(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the seasonal profile with 95% bootstrap confidence intervals."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return series.seasonal_interval(analysis.sales)


def origin_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the two-stage forecast per channel and origin."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return two_stage.origin_forecast(
        analysis.origin_series, analysis.customer_growth, settings
    )


def forecast_backtest(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare out-of-sample error by horizon for the two-stage and naive (no-change) forecasts."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return two_stage.backtest(analysis.origin_series, analysis.customer_growth)


def green_coffee_budget(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next year's green coffee purchases, in pounds and cost, by origin and month."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "origin", "cost"
    )
    return two_stage.green_budget(analysis.sales, analysis.customer_growth, settings)


def seasonal_regression_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast demand per channel and origin using both trend and seasonality."""
    return trends.seasonal_forecast(
        origin_monthly_series(spark, folder, settings), settings
    )


def robust_origin_trends(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a trend per channel and origin that is robust to outliers such as bulk orders."""
    return trends.robust_trends(origin_monthly_series(spark, folder, settings))


def sku_trend_fits(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a trend line per SKU to identify growing and declining demand."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return trends.sku_trends(analysis.fact, settings.window)


def product_smoothing_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next month's pounds per product, weighting recent months more heavily."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_index"
    )
    return trends.smoothing_forecast(analysis.fact, settings.window)
