"""The product catalog, built from two manually maintained sheets.

The header sheet has one row per product; the detail sheet describes the coffees that products
reference by subclass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.products import blend_label, product_key, season_label
from roastledger.functions.text import look_up, parse_dollars
from roastledger.operators.dedup import keep_first
from roastledger.operators.lookup import lookup_join
from roastledger.settings import DEFAULTS, ProductRules
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER

# Product attributes that SKUs inherit from the catalog.
ATTRIBUTES = (
    "sub_name",
    "origin",
    "roast_level",
    "type",
    "blend",
    "cost",
    "geisha",
    "microlot",
)


def list_products(header: DataFrame) -> DataFrame:
    """Return the first header row per product key, which is enough to match SKUs to products."""
    products = SKU_HEADER.check(header).select(
        F.col("row_id").alias("header_row_id"),
        product_key().alias("sku_index"),
        *("category", "class", "subclass", "sub_name"),
    )
    return keep_first(products, ["sku_index"], "header_row_id")


def build_catalog(
    header: DataFrame, detail: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Join each product key's first header row to the first detail row of its subclass."""
    return describe_products(list_products(header), detail, rules)


def describe_products(
    products: DataFrame, detail: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Enrich the output of `list_products` with details, costs and labels to form the catalog.

    Both sheets are deduplicated before the join, so duplicate keys cannot cause fan-out.
    """
    enriched = lookup_join(
        products,
        _deduplicate_coffee_details(SKU_DETAIL.check(detail)),
        ["subclass"],
        spread_by=["header_row_id"],
        match_nulls=True,
    )
    labelled = fill_costs(enriched, rules).withColumns(
        {"sku_index_length": F.length("sku_index"), **product_labels()}
    )
    return labelled.select(
        *("header_row_id", "detail_row_id", "sku_index", "sku_index_length"),
        *("category", "class", "subclass", *ATTRIBUTES, "cost_source"),
    )


def product_labels() -> dict[str, Column]:
    """Return the label columns derived from the sheet's `origin`, `roast_level` and `type`."""
    sheet_type = F.col("type")
    blend = blend_label(F.col("origin"))
    return {
        "roast_level": F.lower("roast_level"),
        "type": season_label(sheet_type, blend),
        "blend": blend,
        "geisha": sheet_type.eqNullSafe("Geisha"),
        "microlot": sheet_type.eqNullSafe("Microlot"),
    }


def _deduplicate_coffee_details(detail: DataFrame) -> DataFrame:
    coffees = detail.select(
        F.col("row_id").alias("detail_row_id"),
        *("subclass", "origin", "roast_level", "type"),
        parse_dollars("cost").alias("cost"),
    )
    return keep_first(coffees, ["subclass"], "detail_row_id")


def fill_costs(products: DataFrame, rules: ProductRules = DEFAULTS.rules) -> DataFrame:
    """Impute a null `cost` from the origin's mean, then from market prices; add `cost_source`."""
    origin_means = products.groupBy("origin").agg(F.avg("cost").alias("origin_mean"))
    candidates = {
        "given": F.col("cost"),
        "origin_mean": F.col("origin_mean"),
        "fallback": look_up(F.col("origin"), rules.fallback_costs),
    }
    sources = [F.when(cost.isNotNull(), source) for source, cost in candidates.items()]
    return (
        lookup_join(products, origin_means, ["origin"], spread_by=["header_row_id"])
        .withColumns(
            {
                "cost": F.coalesce(*candidates.values()),
                "cost_source": F.coalesce(*sources, F.lit("none")),
            }
        )
        .drop("origin_mean")
    )


def distinct_origins(catalog: DataFrame) -> DataFrame:
    """Count products per exact origin string and blend class to expose spelling variants."""
    return (
        catalog.where(F.col("origin").isNotNull())
        .groupBy("blend", "origin")
        .agg(F.count("*").alias("products"))
    )
