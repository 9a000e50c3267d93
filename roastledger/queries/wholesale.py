"""The wholesale forecast and its diagnostics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.models import two_stage
from roastledger.operators import distributions
from roastledger.settings import DEFAULTS, Settings


def b2b_monthly_series(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return monthly wholesale pounds with the running customer count."""
    return SalesAnalysis.from_folder(spark, folder, settings).wholesale_series


def b2b_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast one year of wholesale pounds from the customer count trend.

    `exports.export_forecast` writes the forecast and reports both regression fits.
    """
    return SalesAnalysis.from_folder(spark, folder, settings).wholesale_forecast


def b2b_forecast_intervals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the wholesale forecast with 95% bootstrap intervals."""
    return two_stage.forecast_intervals(
        b2b_monthly_series(spark, folder, settings), settings
    )


def b2b_regression_fits(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return coefficients and in-sample fit metrics for the forecast's two regressions."""
    return two_stage.fit_report(b2b_monthly_series(spark, folder, settings))


def b2b_residuals(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare actual and fitted monthly values for both regressions."""
    return two_stage.residuals(b2b_monthly_series(spark, folder, settings))


def residual_histogram(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a ten-bin density histogram of the pounds regression residuals."""
    histogram_df = distributions.histogram(
        b2b_residuals(spark, folder, settings), "residual"
    )
    return histogram_df.withColumnRenamed("count", "residuals")


def residual_normal_fit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a normal distribution to the pounds regression residuals."""
    return distributions.normal_fit(b2b_residuals(spark, folder, settings), "residual")


def residual_density(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a kernel density estimate of the pounds regression residuals."""
    return distributions.kernel_density(
        b2b_residuals(spark, folder, settings), "residual"
    )
