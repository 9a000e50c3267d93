"""Product assortment and pricing reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.plans import assortment, baskets, prices, skus
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.feeds import TRANSACTIONS


def top_products_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the ten best-selling products per channel and month."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_index"
    )
    return assortment.top_products(analysis.sales)


def sku_volume_ranking(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank all sold SKUs by pounds and compute their cumulative share."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return assortment.volume_ranking(analysis.fact)


def undocumented_key_backlog(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Prioritise missing catalog entries by pounds sold."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    inferred = skus.inferred_origins(analysis.product_keys)
    fact = analysis.with_attributes("sku_index", "geisha").fact
    return assortment.documentation_backlog(inferred, fact)


def approx_frequent_skus(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate counts for the most frequent SKUs in the raw lines, including unlisted SKUs."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return assortment.frequent_skus(analysis.input(TRANSACTIONS))


def green_margin_by_origin(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare revenue with green coffee cost per channel, month and origin."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "origin", "cost"
    )
    return prices.green_margins(analysis.sales)


def revenue_bridge(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Decompose each channel's year-on-year revenue change into volume, mix, price and range."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return prices.revenue_bridge(analysis.sales, settings.window)


def price_by_grade_and_size(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute price-per-pound statistics by coffee grade and package size."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "geisha", "microlot"
    )
    return prices.price_stats_by_grade_and_size(analysis.sales)


def price_outliers(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sales with outlier prices for their product, such as prices entered in cents."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_row_id", "sku_index"
    )
    return prices.find_outliers(analysis.sales)


def approx_price_quantiles(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute approximate price-per-pound quantiles per channel and month."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return prices.monthly_quantiles(analysis.sales)


def products_bought_together(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find sets of products frequently ordered together in each channel, for bundle planning."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_index"
    )
    return baskets.find_frequent_itemsets(analysis.sales)
