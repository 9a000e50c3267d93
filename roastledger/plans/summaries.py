"""Dashboard aggregates: monthly pounds and mean price per pound by product attributes.

As elsewhere in the project, `sales` is measured in pounds rather than revenue. Fact inputs are
expected to contain only rows that have a channel.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from roastledger.functions.channels import consumer_source_label
from roastledger.functions.numbers import total
from roastledger.functions.times import month_end
from roastledger.plans.sales import is_documented

PRODUCT_FILTERS = ("origin", "blend", "roast_level", "type")
SUMMARY_KEYS = (
    "channel",
    "year",
    "month",
    "origin",
    "source",
    "blend",
    "roast_level",
    "type",
)


def is_complete() -> Column:
    """Check that a fact row has all required dashboard fields. False for undocumented SKUs."""
    return reduce(
        operator.and_, map(F.isnotnull, (*PRODUCT_FILTERS, "unit_price", "lbs"))
    )


def monthly_summaries(sales: DataFrame) -> DataFrame:
    """Compute the monthly summaries for all three channels in one aggregation.

    `source` is set for consumers only. `unit_price` is a simple mean, not weighted by pounds.
    """
    derived_columns = {
        "year": F.year("created_at"),
        "month": F.month("created_at"),
        "source": consumer_source_label(F.col("source")),
    }
    return (
        sales.where(is_complete())
        .withColumns(derived_columns)
        .groupBy(*SUMMARY_KEYS)
        .agg(F.sum("lbs").alias("sales"), F.avg("unit_price").alias("unit_price"))
    )


def group_by_summary_keys(totals: DataFrame, dimension: DataFrame) -> GroupedData:
    """Join monthly SKU totals to dashboard-eligible listings and group by `SUMMARY_KEYS`."""
    eligible = (
        dimension.select("sku", "unit_lbs", *PRODUCT_FILTERS)
        .dropna()
        .where("unit_lbs != 0")
    )
    return (
        totals.where(F.isnotnull("channel"))
        .join(eligible, "sku")
        .withColumns({"year": F.year("month_end"), "month": F.month("month_end")})
        .groupBy(*SUMMARY_KEYS)
    )


def summarise_totals(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute `monthly_summaries` from `total_lines`, adding a `fact_rows` count per group."""
    return group_by_summary_keys(
        totals.where(F.col("priced_lines") > 0), dimension
    ).agg(
        F.sum(F.col("priced_quantity") * F.col("unit_lbs")).alias("sales"),
        (F.sum(F.try_divide("prices", "unit_lbs")) / F.sum("priced_lines")).alias(
            "unit_price"
        ),
        F.sum("priced_lines").alias("fact_rows"),
    )


def totals_by_product(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join `total_lines` to the dimension once and aggregate for `split_product_totals`.

    The output scales with the number of dashboard groups rather than SKUs. Listings excluded from
    the dashboard have null attributes. A SKU's `lines` are counted for only one of its listings.
    """
    weight = F.col("unit_lbs")
    sku_window = Window.partitionBy("sku").orderBy(*PRODUCT_FILTERS)
    full_sku_window = sku_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_weight = (weight != 0) & ~F.isnan(weight)
    eligible = reduce(operator.and_, map(F.isnotnull, PRODUCT_FILTERS), has_weight)
    listings = dimension.where(F.isnotnull("sku") & weight.isNotNull()).select(
        *(
            "sku",
            weight,
            *(F.when(eligible, F.col(name)).alias(name) for name in PRODUCT_FILTERS),
        ),
        F.count("*").over(full_sku_window).alias("fact_rows"),
        F.row_number().over(sku_window).alias("listing"),
    )
    return (
        totals.join(listings, "sku", "left")
        .groupBy("month_end", "channel", "source", "fact_rows", *PRODUCT_FILTERS)
        .agg(
            F.sum(F.when(F.col("listing") > 1, 0).otherwise(F.col("lines"))).alias(
                "lines"
            ),
            F.sum(weight * F.col("quantity")).alias("lbs"),
            F.sum("priced_lines").alias("priced_lines"),
            F.sum(weight * F.col("priced_quantity")).alias("sales"),
            F.sum(F.try_divide("prices", weight)).alias("prices"),
        )
    )


def split_product_totals(product_totals: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Derive the `summarise_totals` and `monthly_figures` outputs from `totals_by_product`."""
    summaries = (
        product_totals.where(F.col("priced_lines") > 0)
        .dropna(subset=["channel", *PRODUCT_FILTERS])
        .withColumns({"year": F.year("month_end"), "month": F.month("month_end")})
        .groupBy(*SUMMARY_KEYS)
        .agg(
            F.sum("sales").alias("sales"),
            (F.sum("prices") / F.sum("priced_lines")).alias("unit_price"),
            F.sum("priced_lines").alias("fact_rows"),
        )
    )
    grouped = product_totals.groupBy(
        "month_end", "channel", F.zeroifnull("fact_rows").alias("fact_rows")
    )
    return summaries, grouped.agg(
        *(F.sum(name).alias(name) for name in ("lines", "lbs"))
    )


def revised_skus(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct SKUs whose summary inputs differ between two dimension versions."""
    columns = ("sku", "unit_lbs", *PRODUCT_FILTERS)
    signed = before.select(*columns, F.lit(-1).alias("sign")).union(
        after.select(*columns, F.lit(1))
    )
    net_counts = signed.groupBy(*columns).agg(F.sum("sign").alias("net"))
    return net_counts.where("net != 0").select("sku").distinct()


def summary_month() -> Column:
    """Derive `month_end` from a summary row's `year` and `month`."""
    return month_end(F.make_date("year", "month", F.lit(1)))


def rollups(sales: DataFrame) -> DataFrame:
    """Compute totals for every combination of the dashboard's six filters; null means "all".

    The cube expands its input 64-fold, so rows are pre-aggregated at the finest grain first.
    """
    pre_aggregated = (
        sales.where(is_complete())
        .groupBy("channel", month_end(), *PRODUCT_FILTERS)
        .agg(
            F.count("*").alias("n"),
            F.sum("lbs").alias("lbs"),
            F.sum("unit_price").alias("prices"),
        )
    )
    return pre_aggregated.cube("channel", "month_end", *PRODUCT_FILTERS).agg(
        F.sum("n").alias("fact_rows"),
        F.sum("lbs").alias("sales"),
        (F.sum("prices") / F.sum("n")).alias("unit_price"),
    )


def reconcile(sales: DataFrame) -> DataFrame:
    """Split each channel's monthly pounds into those the dashboard includes and excludes.

    `sales` must also have a `repeated` column, true where the dimension row duplicates an
    earlier listing.
    """
    documented = is_documented()
    return sales.groupBy("channel", month_end()).agg(
        total("lbs").alias("fact_lbs"),
        total("lbs", where=is_complete()).alias("summary_lbs"),
        total("lbs", where=~documented).alias("undocumented_lbs"),
        total("lbs", where=documented & ~is_complete()).alias("incomplete_lbs"),
        total("lbs", where=F.col("repeated")).alias("doubled_lbs"),
    )


def late_arriving_pounds(sales: DataFrame) -> DataFrame:
    """Compute each month's cumulative pounds by load date, in days after month close."""
    days_after_close = F.greatest(
        F.datediff("loaded_on", F.last_day("created_at")), F.lit(0)
    )
    cumulative_window = Window.partitionBy("channel", "month_end").orderBy(
        "days_after_close"
    )
    return (
        sales.where(F.col("loaded_on").isNotNull())
        .groupBy("channel", month_end(), days_after_close.alias("days_after_close"))
        .agg(F.count("*").alias("fact_rows"), total("lbs").alias("lbs"))
        .withColumn("known_lbs", F.sum("lbs").over(cumulative_window))
    )


def compare_summaries(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare pounds per channel, month and origin between two versions of the summaries."""
    return _compare(
        before, after, ["channel", "year", "month", "origin"], sales=F.col("sales")
    )


def compare_sales(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare total and undocumented pounds per channel and month between two sales versions."""
    lbs = F.col("lbs")
    keys = ["channel", month_end()]
    return _compare(
        before, after, keys, lbs=lbs, undocumented_lbs=F.when(~is_documented(), lbs)
    )


def _compare(
    before: DataFrame,
    after: DataFrame,
    keys: Sequence[Column | str],
    **measures: Column,
) -> DataFrame:
    combined = before.withColumn("side", F.lit("before")).unionByName(
        after.withColumn("side", F.lit("after"))
    )
    totals = [
        total(measure, where=F.col("side") == side).alias(f"{name}_{side}")
        for name, measure in measures.items()
        for side in ("before", "after")
    ]
    return combined.groupBy(*keys).agg(*totals)
