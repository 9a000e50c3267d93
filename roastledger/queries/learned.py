"""Reports that train a model on the inputs and apply it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.models.elasticity import estimate_price_elasticities
from roastledger.models.expected_price import PRICE_ATTRIBUTES, predict_prices
from roastledger.models.hierarchy import build_reconciled_forecast
from roastledger.models.lapse import score_lapse_risk
from roastledger.models.name_classifier import predict_attributes
from roastledger.models.price_index import fit_constant_mix_index
from roastledger.models.recommendations import recommend_products
from roastledger.models.segments import segment_customers
from roastledger.settings import DEFAULTS, Settings


def constant_mix_price_index(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each channel's monthly price index, controlling for changes in product mix."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return fit_constant_mix_index(analysis.sales, settings.window)


def price_elasticity(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the price elasticity of pounds sold per channel and origin."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "origin"
    )
    return estimate_price_elasticities(analysis.sales, settings.window)


def sku_attribute_classifier(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Predict each SKU's origin, roast level and season type from its item name."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return predict_attributes(analysis.decoded_skus)


def price_per_lb_model(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted and actual price per pound in the final year, training on earlier years."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_row_id", *PRICE_ATTRIBUTES
    )
    return predict_prices(analysis.sales, date(settings.window.last_day.year, 1, 1))


def customer_segments(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster consumers into five segments by volume, frequency and blend preference."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "blend"
    )
    return segment_customers(analysis.channel("b2c"))


def b2b_lapse_risk(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return predicted and actual churn (no purchases for three months) per wholesale account."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return score_lapse_risk(analysis.channel("b2b"), settings.window.end)


def product_recommendations(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    cutoff: date = date(2017, 3, 1),
) -> DataFrame:
    """Recommend ten new products per customer as of the cutoff and flag those purchased later."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_index"
    )
    return recommend_products(analysis.sales, cutoff)


def reconciled_product_forecast(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast next year's pounds, reconciled across channel, origin, product and SKU levels."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "origin", "sku_index"
    )
    return build_reconciled_forecast(analysis.sales, analysis.customer_growth, settings)
