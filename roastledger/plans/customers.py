"""Customer metrics, derived from source-system customer records and from sales."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.numbers import safe_divide, total
from roastledger.functions.times import in_window, month_end, calendar_months_between
from roastledger.operators.dedup import keep_first
from roastledger.operators.months import (
    month_window,
    fill_months,
    monthly_totals,
    running_sum,
)
from roastledger.operators.sizing import materialize
from roastledger.operators.time_filter import filter_to_window, with_timestamp_ntz
from roastledger.plans.sales import is_purchase
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.feeds import CUSTOMERS


def first_sightings(
    records: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Return each customer's first record in the window, by `row_id` rather than by timestamp.

    A null `customer_id` also keeps one row. `records` may be a streaming DataFrame.
    """
    customers = CUSTOMERS.check(records).select("customer_id", "row_id", "created_at")
    return keep_first(filter_to_window(customers, window), ["customer_id"]).select(
        "customer_id",
        F.col("row_id").alias("first_row_id"),
        F.col("created_at").alias("first_seen"),
        month_end(),
    )


def customer_growth(first_seen: DataFrame) -> DataFrame:
    """Count new customers per month, with a running total, from `first_sightings`."""
    monthly = first_seen.groupBy("month_end").agg(
        F.count("customer_id").alias("new_customers")
    )
    return fill_months(monthly).withColumn("customers", running_sum("new_customers"))


def find_late_counted_customers(
    records: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Find customers that `customer_growth` counts in a later month than their earliest record."""
    in_window_row_id = F.when(in_window(F.col("created_at"), window), F.col("row_id"))
    is_earliest_in_window = in_window(F.col("earliest_at"), window)
    return (
        with_timestamp_ntz(
            CUSTOMERS.check(records).where(F.col("customer_id").isNotNull()), window
        )
        .groupBy("customer_id")
        .agg(
            F.min_by("created_at", in_window_row_id).alias("counted_at"),
            F.min("created_at").alias("earliest_at"),
        )
        .withColumn("months_late", calendar_months_between("earliest_at", "counted_at"))
        .where(F.col("months_late") > 0)
        .withColumn(
            "reason",
            F.when(is_earliest_in_window, "file_order").otherwise("before_window"),
        )
    )


def _cohort_activity(sales: DataFrame) -> DataFrame:
    """Aggregate buyers and pounds by channel, month and cohort (month of first purchase)."""
    buyer_keys = ("channel", "customer_id")
    return (
        monthly_totals(sales.where(is_purchase()), "lbs", buyer_keys)
        .withColumn(
            "cohort_end", F.min("month_end").over(Window.partitionBy(*buyer_keys))
        )
        .groupBy("channel", "cohort_end", "month_end")
        .agg(F.count("*").alias("active_customers"), F.sum("lbs").alias("lbs"))
    )


def active_customers(sales: DataFrame) -> DataFrame:
    """Count active, new and cumulative buyers per channel and month."""
    active_count = F.col("active_customers")
    new_count = F.when(
        F.col("cohort_end") == F.col("month_end"), active_count
    ).otherwise(0)
    monthly = (
        _cohort_activity(sales)
        .groupBy("channel", "month_end")
        .agg(
            F.sum(active_count).alias("active_customers"),
            F.sum(new_count).alias("new_customers"),
            F.sum("lbs").alias("lbs"),
        )
    )
    return fill_months(monthly, ["channel"]).select(
        *("channel", "month_end", "active_customers", "new_customers"),
        running_sum("new_customers", ["channel"]).alias("customers"),
        safe_divide(F.col("lbs"), active_count).alias("lbs_per_active"),
    )


def cohort_retention(
    sales: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Compute retention for each monthly cohort through the end of the window."""
    cohort_keys = ("channel", "cohort_end")
    cohort_size = F.first("active_customers").over(month_window(cohort_keys))
    return fill_months(
        _cohort_activity(sales), cohort_keys, through=window.last_day
    ).select(
        *cohort_keys,
        calendar_months_between("cohort_end", "month_end").alias("months_since"),
        cohort_size.alias("cohort_size"),
        "active_customers",
        (F.col("active_customers") / cohort_size).alias("retention"),
        "lbs",
    )


def reorder_gaps(sales: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Compute each customer's days between orders and days inactive at the end of the window.

    Lines are first deduplicated by order date, so even the busiest customer has at most one row
    per day.
    """
    previous_order_date = F.lag("day").over(
        Window.partitionBy("customer_id").orderBy("day")
    )
    return (
        sales.where(is_purchase())
        .select("customer_id", F.to_date("created_at").alias("day"))
        .distinct()
        .withColumn("gap", F.datediff("day", previous_order_date))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("order_days"),
            F.min("day").alias("first_order"),
            F.max("day").alias("last_order"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("max_gap"),
            F.datediff(F.lit(window.end), F.max("day")).alias("days_silent"),
        )
    )


def trace_returns(fact: DataFrame) -> DataFrame:
    """Reconcile each known customer's daily returns of a SKU against their purchases of it.

    `last_bought` is the latest purchase on or before the return date. A negative `balance_lbs`
    means that cumulative returns exceed cumulative purchases. Lines are first aggregated by day,
    which bounds each customer and SKU partition by the number of days, and only partitions with a
    return are sorted.
    """
    lbs, keys = F.col("lbs"), ("customer_id", "sku")
    running_window = Window.partitionBy(*keys).orderBy("day")
    last_bought = F.max(F.when(F.col("bought_lbs") > 0, F.col("day"))).over(
        running_window
    )
    daily_totals = (
        fact.where(F.col("customer_id").isNotNull())
        .groupBy(*keys, F.to_date("created_at").alias("day"))
        .agg(
            total(lbs, where=lbs > 0).alias("bought_lbs"),
            total(-lbs, where=lbs < 0).alias("returned_lbs"),
        )
    )
    daily_totals = materialize(daily_totals)
    has_return = F.col("returned_lbs") > 0
    return (
        daily_totals.join(
            daily_totals.where(has_return).select(*keys), list(keys), "left_semi"
        )
        .select(
            *(*keys, F.col("day").alias("return_date"), "returned_lbs"),
            last_bought.alias("last_bought"),
            F.datediff("day", last_bought).alias("days_held"),
            F.sum(F.col("bought_lbs") - F.col("returned_lbs"))
            .over(running_window)
            .alias("balance_lbs"),
        )
        .where(has_return)
    )


def trailing_buyers(
    sales: DataFrame, months: int = 12, sketch_bits: int = 13
) -> DataFrame:
    """Estimate distinct buyers per channel and origin over the trailing `months` months.

    Monthly theta sketches are merged over a rolling window, so each sale is read only once. The
    estimate is exact up to 2 ** `sketch_bits` buyers, has an error of about 1% beyond that, and
    depends only on the set of buyers, not on row order or duplicates.
    """
    series_keys = ("channel", "origin")
    buyer_hash = F.when(is_purchase(), F.xxhash64("customer_id"))
    monthly = sales.groupBy(*series_keys, month_end()).agg(
        F.theta_sketch_agg(buyer_hash, sketch_bits).alias("buyers")
    )
    trailing_window = month_window(series_keys).rowsBetween(1 - months, 0)
    merged_sketch = F.theta_union_agg("buyers", sketch_bits).over(trailing_window)
    return fill_months(monthly, series_keys).select(
        *series_keys,
        "month_end",
        F.theta_sketch_estimate(merged_sketch).alias("customers_estimate"),
    )
