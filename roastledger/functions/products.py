"""Expressions that decode product keys, origins and package weights."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastledger.functions.text import first_word, look_up, strip_whitespace
from roastledger.settings import ProductRules

UNKNOWN = "Unknown"

# This unit code means either 2.5 lb or 2.5 oz; the item name disambiguates it.
AMBIGUOUS_UNIT = "25"
OUNCES_PER_POUND = 16


def product_key() -> Column:
    """Concatenate a SKU header row's category, class and subclass; null if any is missing."""
    return F.concat(
        *(strip_whitespace(part) for part in ("category", "class", "subclass"))
    )


def blend_label(origin: Column) -> Column:
    """Return `Blend` for a multi-country origin, else `Single`; null if the origin is null."""
    return F.when(origin.contains(","), "Blend").when(origin.isNotNull(), "Single")


def season_label(product_type: Column, blend: Column) -> Column:
    """Return `Evergreen` for blends and products of type `Evergreen`, otherwise `Seasonal`."""
    is_evergreen = (product_type == "Evergreen") | (blend == "Blend")
    return F.when(is_evergreen, "Evergreen").otherwise("Seasonal")


def grade_label(geisha: Column, microlot: Column) -> Column:
    """Derive the quality grade from the catalog's `geisha` and `microlot` flags."""
    return (
        F.when(geisha.isNull(), "undocumented")
        .when(geisha, "geisha")
        .when(microlot, "microlot")
        .otherwise("regular")
    )


def name_or_unknown(item_name: Column | str) -> Column:
    """Return the item name, or `Unknown` if it is null."""
    return F.coalesce(item_name, F.lit(UNKNOWN))


def infer_origin_from_name(item_name: Column | str, rules: ProductRules) -> Column:
    """Look up the origin by the item name's first word, defaulting to `Unknown`."""
    return F.coalesce(
        look_up(first_word(item_name), rules.origin_keywords), F.lit(UNKNOWN)
    )


def infer_blend(inferred_origin: Column) -> Column:
    """Return `Blend` if no origin could be inferred from the name, otherwise `Single`."""
    return F.when(inferred_origin == UNKNOWN, "Blend").otherwise("Single")


def unit_code(sku: Column | str) -> Column:
    """Extract the unit code: the two characters before a SKU's last two, ignoring dots."""
    return F.substring(F.replace(sku, F.lit(".")), -4, 2)


def bag_lbs(code: Column, item_name: Column, rules: ProductRules) -> Column:
    """Return the bag weight in pounds for a unit code.

    An unknown code returns null, or fails the job if `rules.strict_units` is set.
    """
    inferred_lbs = F.when(item_name.contains("lb"), 2.5).otherwise(
        2.5 / OUNCES_PER_POUND
    )
    lbs = F.when(code == AMBIGUOUS_UNIT, inferred_lbs).otherwise(
        look_up(code, rules.unit_lbs)
    )
    if not rules.strict_units:
        return lbs
    error_message = F.format_string(
        "Unknown unit code '%s' on item '%s'", code, item_name
    )
    return F.coalesce(lbs, F.when(code.isNotNull(), F.raise_error(error_message)))


def bags_per_package(key: Column, rules: ProductRules) -> Column:
    """Return 4 for a four-pack (a variant key ending in 4), otherwise 1."""
    return F.when((F.length(key) > rules.key_length) & key.endswith("4"), 4).otherwise(
        1
    )
