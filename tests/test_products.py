"""Tests for the catalog and SKU dimension against hand-computed results for the test shop."""

import pytest
from pyspark.errors import PySparkException

from roastledger import InputError, ProductRules, Settings
from roastledger.plans.catalog import build_catalog
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER
from tests import shop
from tests.support import assert_rows_equal, create_df


def collect_dimension_by_sku(analysis):
    return {row.sku: row for row in analysis.dimension.collect()}


def test_dimension_has_expected_attributes(spark):
    rows = collect_dimension_by_sku(shop.build_analysis(spark)).values()
    expected = [
        (
            1,
            "Santos",
            "Brazil",
            "medium",
            "Evergreen",
            "Single",
            2.0,
            False,
            False,
            0.75,
        ),
        (
            2,
            "Santos",
            "Brazil",
            "medium",
            "Evergreen",
            "Single",
            2.0,
            False,
            False,
            5.0,
        ),
        (3, "Reserve", "Brazil", "light", "Seasonal", "Single", 4.0, False, True, 2.5),
        (
            4,
            "House",
            shop.HOUSE_BLEND,
            "dark",
            "Evergreen",
            "Blend",
            2.545,
            False,
            False,
            0.5,
        ),
        (
            5,
            "Mocha",
            "Yemen",
            "light",
            "Seasonal",
            "Single",
            6.81,
            True,
            False,
            0.15625,
        ),
        (
            6,
            "Four Pack",
            "Brazil",
            "medium",
            "Evergreen",
            "Single",
            3.0,
            False,
            False,
            3.0,
        ),
        (7, "Andes", "Peru", None, "Seasonal", "Single", None, False, False, 0.4375),
        (8, None, "Costa Rica", None, None, "Single", None, None, None, 2.5),
        (9, None, "Costa Rica", None, None, "Single", None, None, None, 2.5),
        (10, None, "Unknown", None, None, "Blend", None, None, None, 0.625),
    ]
    assert_rows_equal([(row.sku_row_id, *row[2:11]) for row in rows], expected)


def test_last_matching_prefix_takes_precedence_even_if_shorter(spark):
    header = [*shop.SKU_HEADER_ROWS, ("C", "S", "BRAP", "Pouch")]
    row = collect_dimension_by_sku(shop.build_analysis(spark, sku_header=header))[
        "CSBRAP412WB"
    ]
    assert (row.sku_index, row.unit_lbs) == ("CSBRAP", 0.75)


def test_skus_are_undocumented_when_product_has_no_origin(spark):
    row = collect_dimension_by_sku(
        shop.build_analysis(spark, sku_detail=shop.SKU_DETAIL_ROWS[:-1])
    )["CSPER70WB"]
    assert (row.sub_name, row.origin, row.blend, row.geisha) == (
        None,
        "Unknown",
        "Blend",
        None,
    )


def test_unknown_unit_has_null_weight_or_raises_in_strict_mode(spark):
    skus = [*shop.SKU_LIST_ROWS, ("CSBRA99WB", "Brazil sack")]
    assert (
        collect_dimension_by_sku(shop.build_analysis(spark, sku_list=skus))[
            "CSBRA99WB"
        ].unit_lbs
        is None
    )
    strict = Settings(rules=ProductRules(strict_units=True))
    assert len(collect_dimension_by_sku(shop.build_analysis(spark, strict))) == len(
        shop.SKU_LIST_ROWS
    )
    with pytest.raises(PySparkException, match="Unknown unit code '99'"):
        collect_dimension_by_sku(shop.build_analysis(spark, strict, sku_list=skus))


def test_default_product_rules_can_be_overridden(spark):
    rules = ProductRules(
        unit_lbs={"10": 10}, origin_keywords={"Holiday": "Peru"}, fallback_costs={}
    )
    rows = collect_dimension_by_sku(shop.build_analysis(spark, Settings(rules=rules)))
    assert (rows["XXHOL10WB"].origin, rows["XXHOL10WB"].unit_lbs) == ("Peru", 10.0)
    assert (rows["CSYEM25WB"].cost, rows["CSBRA12WB"].unit_lbs) == (None, None)


def test_build_catalog_raises_on_missing_required_column(spark):
    header = create_df(spark, SKU_HEADER, [])
    detail = create_df(spark, SKU_DETAIL, [])
    with pytest.raises(
        InputError, match=r"sku_detail lacks the required columns \['cost'\]"
    ):
        build_catalog(header, detail.drop("cost"))
