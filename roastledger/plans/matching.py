"""Match sale lines to usable SKUs and suggest corrections for unlisted ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.numbers import total
from roastledger.operators.lookup import lookup_join
from roastledger.operators.near_matches import nearest_within_one_edit
from roastledger.operators.sizing import materialize
from roastledger.plans.sales import analysed_lines
from roastledger.settings import DEFAULTS, DateWindow


def mark_matches(
    lines: DataFrame, skus: DataFrame, key_profile: DataFrame
) -> DataFrame:
    """Add `fact_rows`, the number of fact rows that each line produces, and a `reason` if none.

    `skus` has `sku` and `unit_lbs`. It is aggregated per SKU first, so the join cannot fan out.
    """
    listings = count_listings(skus)
    marked = lookup_join(
        lines, listings, ["sku"], spread_by=["row_id"], key_profile=key_profile
    )
    fact_rows = F.zeroifnull("fact_rows")
    return marked.withColumns({"reason": unmatched_reason(), "fact_rows": fact_rows})


def count_listings(skus: DataFrame) -> DataFrame:
    """Count each SKU's listings with a non-null `unit_lbs`, as `fact_rows`."""
    return skus.groupBy("sku").agg(F.count("unit_lbs").alias("fact_rows"))


def unmatched_reason() -> Column:
    """Return why a row is unmatched after a left join to `count_listings`, or null if matched."""
    return (
        F.when(F.isnull("sku"), "no_sku")
        .when(F.isnull("fact_rows"), "not_listed")
        .when(F.col("fact_rows") == 0, "unknown_unit")
    )


def match_lines(
    lines: DataFrame, skus: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Clean the raw lines, filter them to the window and apply `mark_matches`."""
    return mark_matches(analysed_lines(lines, window), skus, lines)


def unmatched_lines(marked: DataFrame) -> DataFrame:
    """Return the lines excluded from the fact table, with the reason."""
    return marked.where(F.col("reason").isNotNull()).select(
        "row_id", "created_at", "sku", "quantity", "line_item_net_sales", "reason"
    )


def sales_by_sku(lines: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Aggregate sales per SKU, listed or not. `lines` may be a streaming DataFrame."""
    return (
        analysed_lines(lines, window)
        .groupBy("sku")
        .agg(
            F.count("*").alias("line_count"),
            F.min("created_at").alias("first_sold"),
            F.max("created_at").alias("last_sold"),
            total("line_item_net_sales").alias("net_sales"),
        )
    )


def unmatched_skus(sku_sales: DataFrame, listings: DataFrame) -> DataFrame:
    """Return `sales_by_sku` rows that have no usable match in `count_listings`, with the reason."""
    marked = sku_sales.join(listings, "sku", "left").withColumn(
        "reason", unmatched_reason()
    )
    return marked.where(F.isnotnull("reason")).select(
        "sku", "reason", *sku_sales.drop("sku").columns
    )


def join_coverage(marked: DataFrame) -> DataFrame:
    """Return one row of join coverage totals from rows of `lines` counts and `fact_rows` per line.

    Duplicate SKU listings can push `percent_matched` above 100.
    """
    line_count = F.col("lines")
    fact_rows = F.zeroifnull("fact_rows")
    return marked.agg(
        F.zeroifnull(F.sum(line_count)).alias("total_lines"),
        F.zeroifnull(F.sum(line_count * fact_rows)).alias("matched_rows"),
        F.zeroifnull(F.sum(F.when(fact_rows == 0, line_count))).alias(
            "unmatched_lines"
        ),
    ).withColumn(
        "percent_matched", F.try_divide(100.0 * F.col("matched_rows"), "total_lines")
    )


def daily_match_counts(marked: DataFrame) -> DataFrame:
    """Count matched and unmatched lines per sale date."""
    return marked.groupBy(F.to_date("created_at").alias("sale_date")).agg(
        F.count_if(F.col("reason").isNull()).alias("matched_lines"),
        F.count("reason").alias("unmatched_lines"),
    )


def suggest_skus(lines: DataFrame, sku_list: DataFrame) -> DataFrame:
    """Suggest the nearest listed SKU within edit distance 1 for each unlisted SKU in the lines.

    Case and leading or trailing spaces are ignored, and ties go to the earliest listing.
    `candidates` counts the equally close listed SKUs.
    """
    has_sku = F.col("sku").isNotNull()
    normalized_sku = F.upper(F.trim("sku")).alias("text")
    listed = sku_list.where(has_sku).groupBy("sku").agg(F.min("row_id").alias("row_id"))
    # Avoid an anti-join: Spark may push it below the aggregation and shuffle a hot SKU's raw lines.
    unlisted = materialize(
        lines.where(has_sku)
        .groupBy("sku")
        .agg(F.count("*").alias("line_count"))
        .join(listed, "sku", "left")
        .where(F.col("row_id").isNull())
        .select("sku", "line_count", normalized_sku)
    )
    nearest = nearest_within_one_edit(
        unlisted.select("text").distinct(),
        listed.groupBy(normalized_sku).agg(
            F.count("*").alias("weight"), F.min(F.struct("row_id", "sku")).alias("best")
        ),
    )
    return unlisted.join(nearest, "text", "left").select(
        *("sku", "line_count", F.col("best.sku").alias("suggested_sku"), "distance"),
        F.zeroifnull("weight").alias("candidates"),
    )
