"""Prices per pound and margins over green coffee cost, from the fact rows that have a channel."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.numbers import safe_divide, total
from roastledger.functions.products import grade_label
from roastledger.functions.times import month_end, month_position
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import exact_medians
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.scratch import checkpoint, spool

QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def green_margins(sales: DataFrame) -> DataFrame:
    """Compute margin over green coffee cost per channel, month and origin, ignoring roast loss."""
    revenue = F.col("price") * F.col("quantity")
    green_cost = F.col("cost") * F.col("lbs")
    is_costed = revenue.isNotNull() & green_cost.isNotNull()
    margin = F.col("revenue") - F.col("green_cost")
    return (
        sales.groupBy("channel", month_end(), "origin")
        .agg(
            total("lbs", where=is_costed).alias("costed_lbs"),
            total("lbs", where=~is_costed).alias("uncosted_lbs"),
            total(revenue, where=is_costed).alias("revenue"),
            total(green_cost, where=is_costed).alias("green_cost"),
        )
        .withColumn("margin_per_lb", F.try_divide(margin, "costed_lbs"))
    )


def revenue_bridge(sales: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Decompose the year-over-year change in each channel's monthly revenue.

    SKUs sold in both months contribute volume, mix and price effects; the others count as gained
    or lost. The five components sum to the change. Returns and unpriced rows are excluded.
    """
    lbs = F.col("lbs")
    revenue = F.col("revenue")
    is_prior = F.col("months_on") > 0
    per_sku = (
        sales.where((lbs > 0) & F.col("price").isNotNull())
        .groupBy("channel", "sku", month_end())
        .agg(
            F.sum(lbs).alias("lbs"),
            F.sum(F.col("price") * F.col("quantity")).alias("revenue"),
        )
        .withColumn("months_on", F.explode(F.lit([0, 12])))
        .withColumn("month_end", month_end(F.add_months("month_end", "months_on")))
        .where(month_position("month_end", window).between(13, window.months))
        .groupBy("channel", "sku", "month_end")
        .agg(
            total(lbs, where=is_prior).alias("prior_lbs"),
            total(revenue, where=is_prior).alias("prior_revenue"),
            total(lbs, where=~is_prior).alias("lbs"),
            total(revenue, where=~is_prior).alias("revenue"),
        )
    )
    prior_lbs = F.col("prior_lbs")
    prior_revenue = F.col("prior_revenue")
    sum_retained = partial(total, where=(lbs > 0) & (prior_lbs > 0))
    at_prior_mix = F.zeroifnull(
        sum_retained(lbs)
        * safe_divide(sum_retained(prior_revenue), sum_retained(prior_lbs))
    )
    at_prior_prices = sum_retained(lbs * safe_divide(prior_revenue, prior_lbs))
    return per_sku.groupBy("channel", "month_end").agg(
        total(prior_revenue).alias("prior_revenue"),
        (at_prior_mix - sum_retained(prior_revenue)).alias("volume_effect"),
        (at_prior_prices - at_prior_mix).alias("mix_effect"),
        (sum_retained(revenue) - at_prior_prices).alias("price_effect"),
        total(revenue, where=prior_lbs == 0).alias("gained_skus"),
        total(-prior_revenue, where=lbs == 0).alias("lost_skus"),
        total(revenue).alias("revenue"),
    )


def price_stats_by_grade_and_size(sales: DataFrame) -> DataFrame:
    """Compute the mean, pound-weighted mean and exact median price per channel, grade and size."""
    keys = ["channel", "grade", "unit_lbs"]
    price = F.col("unit_price")
    row_count = F.col("n")
    lbs = F.col("lbs")
    price_counts = checkpoint(
        sales.where((lbs > 0) & price.isNotNull())
        .withColumn("grade", grade_label(F.col("geisha"), F.col("microlot")))
        .groupBy(*keys, "unit_price")
        .agg(F.count("*").alias("n"), F.sum(lbs).alias("lbs"))
    )
    means = price_counts.groupBy(*keys).agg(
        F.sum(row_count).alias("fact_rows"),
        F.sum(lbs).alias("lbs"),
        (F.sum(price * row_count) / F.sum(row_count)).alias("mean_unit_price"),
        (F.sum(price * lbs) / F.sum(lbs)).alias("weighted_unit_price"),
    )
    median = (F.col("lower_median") + F.col("upper_median")) / 2
    medians = exact_medians(price_counts, keys, "unit_price", "n")
    return means.join(medians.select(*keys, median.alias("median_unit_price")), keys)


def find_outliers(sales: DataFrame, factor: float = 8.0) -> DataFrame:
    """Find sales priced more than `factor` times above or below their product's median price.

    The median is the exact lower median for the product in that channel.
    """
    keys = ["channel", "sku_index"]
    price = F.col("unit_price")
    median = F.col("median_unit_price")
    priced = spool(
        sales.where(price > 0).select("row_id", "sku_row_id", *keys, "unit_price")
    )
    medians = exact_medians(
        priced.groupBy(*keys, "unit_price").count(), keys, "unit_price", "count"
    ).select(*keys, F.col("lower_median").alias("median_unit_price"))
    direction = F.when(price > median * factor, "high").when(
        price < median / factor, "low"
    )
    return (
        lookup_join(priced, medians, keys, "inner", spread_by=["row_id"])
        .select(*priced.columns, median, direction.alias("direction"))
        .where(F.col("direction").isNotNull())
    )


def monthly_quantiles(sales: DataFrame, rank_error: float = 0.0005) -> DataFrame:
    """Estimate price quantiles per channel and month, to within `rank_error` of their rank."""
    estimates = F.percentile_approx(
        "unit_price", list(QUANTILES.values()), int(1 / rank_error)
    )
    return (
        sales.where(F.col("unit_price").isNotNull())
        .groupBy("channel", month_end())
        .agg(
            F.count("*").alias("fact_rows"),
            *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )
