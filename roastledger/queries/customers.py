"""Customer reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.plans import customers
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.feeds import CUSTOMERS


def customer_growth(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count new customers per month, with a running total."""
    return SalesAnalysis.from_folder(spark, folder, settings).customer_growth


def customer_first_seen_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find customers counted as new after the month in which they first appeared."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return customers.find_late_counted_customers(
        analysis.input(CUSTOMERS), settings.window
    )


def active_customers_by_channel(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count active, new and cumulative buyers per channel and month from the sales data."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return customers.active_customers(analysis.sales)


def customer_cohort_retention(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute retention by month for each monthly cohort of new buyers."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return customers.cohort_retention(analysis.sales, settings.window)


def b2b_reorder_gaps(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each wholesale account's reorder intervals and time since its last order."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return customers.reorder_gaps(analysis.channel("b2b"), settings.window)


def returns_traced(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Match each return to its preceding purchase to identify refunds with no matching sale."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return customers.trace_returns(analysis.fact)


def approx_active_customers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate distinct buyers over the trailing twelve months per channel, origin and month."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "origin"
    )
    return customers.trailing_buyers(analysis.sales)
