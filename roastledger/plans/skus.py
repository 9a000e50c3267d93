"""Build the SKU dimension: product attributes and package weight for each listed SKU.

A SKU is *documented* if its product is in the catalog and has an origin. Other SKUs fall back to
attributes inferred from the name of the first SKU listed under the same product key. That name
also disambiguates 2.5 pounds from 2.5 ounces, so an undocumented SKU's weight can be off by a
factor of 16 in either direction; `audits.audit_sku_list` reports those cases.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.products import (
    bag_lbs,
    bags_per_package,
    infer_blend,
    name_or_unknown,
    infer_origin_from_name,
    unit_code,
)
from roastledger.functions.text import first_word
from roastledger.operators.lookup import lookup_join
from roastledger.operators.prefixes import prefix_matches
from roastledger.plans.catalog import ATTRIBUTES
from roastledger.settings import DEFAULTS, ProductRules
from roastledger.sources.feeds import SKU_LIST

DIMENSION_COLUMNS = ("sku_row_id", "sku", *ATTRIBUTES, "unit_lbs")


def assign_keys(
    sku_list: DataFrame, products: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Assign each listed SKU a product key, `sku_index`, from the catalog or `list_products`.

    If several variant keys are prefixes of the SKU, the last in catalog order is used, even if
    another is longer; `longer_key_lost` flags that case. If none match, the key defaults to the
    first `rules.key_length` characters of the SKU.
    """
    skus = SKU_LIST.check(sku_list).select(
        F.col("row_id").alias("sku_row_id"), "sku", "item_name"
    )
    key_length = F.length("sku_index")
    variants = products.select("sku_index", "header_row_id").where(
        key_length > rules.key_length
    )
    matches = (
        prefix_matches(skus, "sku_row_id", "sku", variants, "sku_index")
        .groupBy("sku_row_id")
        .agg(
            F.max_by(key_length, "header_row_id").alias("won"),
            F.max(key_length).alias("longest"),
        )
    )
    return skus.join(matches, "sku_row_id", "left").select(
        *skus.columns,
        F.left("sku", F.coalesce("won", F.lit(rules.key_length))).alias("sku_index"),
        (~F.equal_null("won", "longest")).alias("longer_key_lost"),
    )


def describe_keys(
    keyed_skus: DataFrame, catalog: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Return one row per product key in use, with catalog or inferred attributes.

    Undocumented keys get only `origin` and `blend`, both inferred from `first_name`.
    """
    used_keys = keyed_skus.groupBy("sku_index").agg(
        F.min("sku_row_id").alias("first_row_id"),
        F.count("*").alias("sku_rows"),
        name_or_unknown(F.min_by("item_name", "sku_row_id")).alias("first_name"),
    )
    documented = F.col("origin").isNotNull()
    inferred_origin = infer_origin_from_name("first_name", rules)
    catalog_attributes = catalog.select("sku_index", "sku_index_length", *ATTRIBUTES)
    return used_keys.join(catalog_attributes, "sku_index", "left").withColumns(
        {
            **{name: F.when(documented, F.col(name)) for name in ATTRIBUTES},
            "origin": F.coalesce("origin", inferred_origin),
            "blend": F.coalesce("blend", infer_blend(inferred_origin)),
            "sku_index_length": F.coalesce("sku_index_length", F.lit(rules.key_length)),
            "documented": documented,
        }
    )


def inferred_origins(product_keys: DataFrame) -> DataFrame:
    """Return the undocumented rows of `describe_keys`, with the word used to infer each origin."""
    return product_keys.where(~F.col("documented")).select(
        *("first_row_id", "sku_index", "sku_rows"),
        F.col("first_name").alias("item_name"),
        first_word("first_name").alias("first_word"),
        *("origin", "blend"),
    )


def decode_skus(
    keyed_skus: DataFrame, product_keys: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Return one row per listed SKU with its product attributes, `unit_code` and `unit_lbs`."""
    enriched_skus = lookup_join(
        keyed_skus,
        product_keys.drop("first_row_id", "sku_rows"),
        ["sku_index"],
        spread_by=["sku_row_id"],
        match_nulls=True,
    )
    code = unit_code("sku")
    name = F.when(F.col("documented"), F.col("item_name")).otherwise(
        F.col("first_name")
    )
    unit_lbs = bag_lbs(code, name, rules) * bags_per_package(F.col("sku_index"), rules)
    return enriched_skus.withColumns({"unit_code": code, "unit_lbs": unit_lbs})


def with_unit_weights(
    sku_list: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Return each listed SKU with `unit_lbs` parsed from only its own code and item name.

    The catalog can change a weight's value but not whether it is null, so jobs that only check
    which lines can be matched use this to avoid reading the catalog.
    """
    lbs = bag_lbs(unit_code("sku"), F.col("item_name"), rules)
    return SKU_LIST.check(sku_list).select("sku", lbs.alias("unit_lbs"))
