"""Pre-aggregate sale lines by SKU, month and sales channel before the dimension join.

Pounds and prices per pound can be rescaled by a SKU's weight after aggregation, so monthly reports
can join these totals instead of the lines. Partial aggregation handles skewed SKUs without
salting, and the totals stay valid when the catalog or the SKU list is revised.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from roastledger.functions.channels import consumer_source_label
from roastledger.functions.times import month_end
from roastledger.plans.sales import analysed_lines, with_channel
from roastledger.settings import DEFAULTS, DateWindow

_KEYS = ("sku", "month_end", "channel", "source")
_SUMS = ("lines", "quantity", "priced_lines", "priced_quantity", "prices")


def is_priced() -> Column:
    """Check that a cleaned line has both a quantity and a price."""
    return F.isnotnull("quantity") & F.isnotnull("price")


def group_by_sku_and_month(
    lines: DataFrame, time_col: str = "created_at"
) -> GroupedData:
    """Group lines by SKU, month, channel (null if none applies) and dashboard source label."""
    source = consumer_source_label(F.col("source")).alias("source")
    return with_channel(lines).groupBy("sku", month_end(time_col), "channel", source)


def total_lines(lines: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Aggregate analysed lines with `group_by_sku_and_month`, with subtotals for priced lines."""
    priced = is_priced()
    return group_by_sku_and_month(analysed_lines(lines, window)).agg(
        F.count("*").alias("lines"),
        F.sum("quantity").alias("quantity"),
        F.count_if(priced).alias("priced_lines"),
        F.sum(F.when(priced, F.col("quantity"))).alias("priced_quantity"),
        F.sum(F.when(priced, F.col("price"))).alias("prices"),
    )


def add_totals(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Merge two sets of totals by summing their measures per key."""
    return (
        earlier.unionByName(later)
        .groupBy(*_KEYS)
        .agg(*(F.sum(c).alias(c) for c in _SUMS))
    )


def join_unit_weights(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Join totals to each listing with a weight and add `lbs`, as `build_fact` does for lines."""
    joined = totals.join(dimension.where(F.isnotnull("unit_lbs")), "sku")
    return joined.withColumn("lbs", F.col("unit_lbs") * F.col("quantity"))


def monthly_figures(totals: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sum `lines` and `lbs` by month, channel and join fan-out (`fact_rows` per line).

    Join coverage, channel sizes and monthly pounds are all derived from this small table.
    """
    listings = dimension.groupBy("sku").agg(
        F.count("unit_lbs").alias("fact_rows"), F.sum("unit_lbs").alias("unit_lbs")
    )
    return (
        totals.join(listings, "sku", "left")
        .groupBy("month_end", "channel", F.zeroifnull("fact_rows").alias("fact_rows"))
        .agg(
            F.sum("lines").alias("lines"),
            F.sum(F.expr("unit_lbs * quantity")).alias("lbs"),
        )
    )
