"""Data quality audits that report what cleaning silently drops, overrides or duplicates."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import evaluate_once
from roastledger.functions.numbers import total
from roastledger.functions.products import bag_lbs, blend_label, product_key
from roastledger.functions.text import parse_dollars
from roastledger.functions.times import (
    in_window,
    month_end,
    parse_with_format,
    parse_wall_time,
)
from roastledger.operators.dedup import flag_duplicates
from roastledger.operators.lookup import lookup_join
from roastledger.operators.time_filter import with_timestamp_ntz
from roastledger.plans.matching import mark_matches
from roastledger.plans.sales import (
    SALE_KEY_COLUMNS,
    is_zero_quantity,
    with_channel,
    replace_nan_with_null,
)
from roastledger.settings import DEFAULTS, DateWindow, ProductRules
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER


def _explode_issues(checks: Mapping[str, Column]) -> Column:
    """Return a generator column that emits the name of each check that flags the row."""
    issues = F.array(*(F.when(condition, name) for name, condition in checks.items()))
    return F.explode(F.array_compact(issues)).alias("issue")


def _flag_unmatched(sheet: DataFrame, other: DataFrame) -> DataFrame:
    other_keys = other.select("subclass", F.lit(False).alias("unpaired")).distinct()
    flagged = lookup_join(
        sheet, other_keys, ["subclass"], spread_by=["row_id"], match_nulls=True
    )
    return flagged.fillna(True, ["unpaired"])


def audit_catalog(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Audit both catalog sheets, returning one row per sheet row and issue."""
    header = SKU_HEADER.check(header)
    detail = SKU_DETAIL.check(detail)
    key, origin = F.col("sku_index"), F.col("origin")
    header_checks = {
        "incomplete_key": key.isNull(),
        "repeated_key": F.col("repeated") & key.isNotNull(),
        "no_detail": F.col("unpaired"),
    }
    detail_checks = {
        "repeated_subclass": F.col("repeated"),
        "unused": F.col("unpaired"),
        "no_origin": origin.isNull(),
        "bad_cost": F.col("cost").isNotNull() & parse_dollars("cost").isNull(),
        "blend_conflict": F.col("blend") != blend_label(origin),
    }
    products = flag_duplicates(
        header.withColumn("sku_index", product_key()), "sku_index"
    )
    header_issues = _flag_unmatched(products, detail).select(
        F.lit(SKU_HEADER.name).alias("sheet"), "row_id", _explode_issues(header_checks)
    )
    detail_issues = _flag_unmatched(flag_duplicates(detail, "subclass"), header).select(
        F.lit(SKU_DETAIL.name).alias("sheet"), "row_id", _explode_issues(detail_checks)
    )
    return header_issues.unionByName(detail_issues)


def audit_sku_list(
    decoded: DataFrame, rules: ProductRules = DEFAULTS.rules
) -> DataFrame:
    """Report `skus.decode_skus` rows that duplicate or drop sales, or may have a wrong weight."""
    code = F.col("unit_code")
    has_sku = F.col("sku").isNotNull()
    own_lbs, inherited_lbs = (
        bag_lbs(code, F.col(name), rules) for name in ("item_name", "first_name")
    )
    checks = {
        "null_sku": ~has_sku,
        "repeated_sku": has_sku & F.col("repeated"),
        "unknown_unit": has_sku & F.col("unit_lbs").isNull(),
        "shorter_prefix_won": F.col("longer_key_lost"),
        "weight_from_sibling": ~F.col("documented") & (own_lbs != inherited_lbs),
    }
    return flag_duplicates(decoded, "sku", "sku_row_id").select(
        "sku_row_id", _explode_issues(checks), "sku"
    )


def profile_lines(
    lines: DataFrame, skus: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Count the raw lines by source and by the first filter that excludes them, if any."""
    outcome = (
        F.when(F.col("created_at").isNull(), "invalid_time")
        .when(~in_window(F.col("created_at"), window), "outside_window")
        .when(is_zero_quantity(), "zero_quantity")
        .when(F.col("fact_rows") == 0, "unmatched")
        .when(F.col("channel").isNull(), "no_channel")
        .otherwise("used")
    )
    return (
        with_channel(
            mark_matches(
                with_timestamp_ntz(replace_nan_with_null(lines), window), skus, lines
            )
        )
        .groupBy("source", outcome.alias("outcome"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if(F.col("price").isNull()).alias("null_prices"),
            F.count_if(F.col("quantity").isNull()).alias("null_quantities"),
            F.count_if(F.col("quantity") < 0).alias("return_lines"),
            total("line_item_net_sales").alias("net_sales"),
        )
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Return one row per group of raw lines that record the same sale.

    Load days are counted with `collect_set`, which stays small because dates have low
    cardinality; a distinct count would shuffle every line a second time.
    """
    return (
        replace_nan_with_null(lines)
        .groupBy(*SALE_KEY_COLUMNS)
        .agg(
            F.min("row_id").alias("first_row_id"),
            F.max("row_id").alias("last_row_id"),
            F.count("*").alias("copies"),
            F.size(F.collect_set("loaded_on")).cast("long").alias("load_days"),
        )
        .where(F.col("copies") > 1)
        .select("first_row_id", "last_row_id", "sku", "copies", "load_days")
    )


def audit_time_formats(
    inputs: Mapping[str, DataFrame], formats: Sequence[str] = ()
) -> DataFrame:
    """Count each named input's rows by month and by the first format that parses `created_at`.

    Each row is labelled `missing`, `standard`, `unreadable` or one of the fallback `formats`.
    Rows counted under a fallback format would be dropped from the analysis without it.
    """
    text = F.col("created_at")

    def build_attempt(fmt: str, timestamp: Column) -> Column:
        return F.struct(F.lit(fmt).alias("form"), timestamp.alias("time"))

    attempts = [build_attempt(fmt, parse_with_format(text, fmt)) for fmt in formats]
    attempts = F.array(build_attempt("standard", parse_wall_time(text)), *attempts)
    first_parsed = F.get(
        F.filter(attempts, lambda attempt: attempt["time"].isNotNull()), 0
    )
    format_label = F.coalesce(
        "read.form", F.when(text.isNull(), "missing").otherwise("unreadable")
    )
    tagged_dfs = (
        df.select(F.lit(name).alias("input_name"), text) for name, df in inputs.items()
    )
    return (
        reduce(DataFrame.unionByName, tagged_dfs)
        .withColumn("read", evaluate_once(first_parsed))
        .groupBy("input_name", format_label.alias("form"), month_end("read.time"))
        .agg(
            F.count("*").alias("row_count"),
            F.min("read.time").alias("earliest"),
            F.max("read.time").alias("latest"),
        )
    )
