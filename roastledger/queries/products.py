"""Reports on the product catalog and the SKU list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.analysis import SalesAnalysis
from roastledger.exports import export_dimension, read_dimension
from roastledger.plans import audits, catalog, skus
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER
from roastledger.sources.scratch import create_temp_dir


def catalog_build(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned catalog, with one row per product key."""
    return SalesAnalysis.from_folder(spark, folder, settings).catalog.drop(
        "cost_source"
    )


def catalog_costs(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each product's green coffee cost per pound and the source of that cost."""
    return SalesAnalysis.from_folder(spark, folder, settings).catalog.select(
        "header_row_id", "sku_index", "origin", "cost", "cost_source"
    )


def distinct_origins(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the products for each distinct origin spelling in the catalog."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return catalog.distinct_origins(analysis.catalog)


def sku_key_match(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listed SKU's product key and whether that key is in the catalog."""
    return SalesAnalysis.from_folder(spark, folder, settings).decoded_skus.select(
        "sku_row_id", "sku", "sku_index", "sku_index_length", "documented"
    )


def inferred_origins(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Infer the origin and blend class of each product key missing from the catalog."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return skus.inferred_origins(analysis.product_keys)


def sku_weights(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listed SKU's unit code and package weight in pounds."""
    return SalesAnalysis.from_folder(spark, folder, settings).decoded_skus.select(
        "sku_row_id", "sku", "unit_code", "unit_lbs"
    )


def sku_dimension(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each listed SKU with its product attributes and package weight."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return analysis.dimension.select(*skus.DIMENSION_COLUMNS)


def sku_dimension_export(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Export the SKU dimension to CSV and read it back as downstream jobs would."""
    store = store or create_temp_dir(spark, "dimension")
    export_dimension(SalesAnalysis.from_folder(spark, folder, settings), store)
    return read_dimension(spark, store)


def catalog_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the source sheet rows that the catalog build drops, overrides or cannot use."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return audits.audit_catalog(*analysis.inputs(SKU_HEADER, SKU_DETAIL))


def sku_list_audit(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report listed SKUs that duplicate or drop sales rows, or may have an incorrect weight."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return audits.audit_sku_list(analysis.decoded_skus, settings.rules)
