"""Tests for sketch estimates and bootstrap confidence intervals against reference results."""

import itertools
import math
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from roastledger.models import two_stage
from roastledger.plans import assortment, customers, prices, series
from tests.support import assert_rows_equal, create_df


def test_trailing_buyer_estimates_are_within_tolerance_and_ignore_order_and_duplicates(
    spark,
):
    month = (F.col("id") / 4000).cast("int")
    month_offset = F.when(month < 13, month).otherwise(26)
    sales_df = spark.range(14 * 4000).select(
        F.lit("b2c").alias("channel"),
        F.lit("Kenya").alias("origin"),
        F.add_months(F.lit("2015-01-15"), month_offset).alias("created_at"),
        (F.col("id") - month * 1000).cast("string").alias("customer_id"),
        F.when(month < 13, 1.0).otherwise(-1.0).alias("quantity"),
    )
    estimates = sorted(customers.trailing_buyers(sales_df).collect())
    assert len(estimates) == 27
    for month, row in enumerate(estimates):
        active_months = len(range(max(month - 11, 0), min(month, 12) + 1))
        assert row.customers_estimate == pytest.approx(
            active_months and 3000 * active_months + 1000, rel=0.05
        )
    assert_rows_equal(
        customers.trailing_buyers(sales_df.union(sales_df).repartition(5)), estimates
    )


def test_price_quantiles_stay_within_their_rank_error(spark):
    sales_df = spark.range(1, 100_001, numPartitions=40).select(
        F.lit("b2b").alias("channel"),
        F.lit("2016-01-01").alias("created_at"),
        (F.col("id") * 7919 % 100_000 + 1.0).alias("unit_price"),
    )
    row = prices.monthly_quantiles(sales_df).first()
    assert row.fact_rows == 100_000
    for name, quantile in prices.QUANTILES.items():
        assert row[name] == pytest.approx(quantile * 100_000, abs=100)


def test_detects_frequent_skus_in_long_tail_distribution(spark):
    bucket = F.col("id") % 10_000
    sku = (
        F.when(bucket < 3000, "hot")
        .when(bucket < 3050, "just enough")
        .when(bucket < 3089, "too rare")
        .otherwise(F.col("id").cast("string"))
    )
    lines_df = spark.range(410_000, numPartitions=9).select(
        F.when(F.col("id") < 400_000, sku).alias("sku")
    )
    rows_by_sku = {row.sku: row for row in assortment.frequent_skus(lines_df).collect()}
    assert set(rows_by_sku) == {"hot", "just enough"}
    assert rows_by_sku["hot"].lines_estimate == pytest.approx(120_000, abs=200)
    assert rows_by_sku["just enough"].lines_estimate == pytest.approx(2000, abs=200)
    assert rows_by_sku["hot"].total_lines == 400_000
    assert assortment.frequent_skus(lines_df.where("sku IS NULL")).collect() == []


def test_seasonal_intervals_match_exact_bootstrap_distribution(spark):
    totals = [3.1, 10.0, 4.7, 25.0]
    rows = [
        ("b2b", datetime(2015 + year_offset, 1, 5), lbs)
        for year_offset, lbs in enumerate(totals)
    ]
    rows.append(("retail", datetime(2015, 1, 5), 0.1))
    sales_df = create_df(
        spark, "channel string, created_at timestamp_ntz, lbs double", rows
    )
    intervals = series.seasonal_interval(sales_df).where("month = 1").collect()
    b2b, retail = sorted(intervals)
    means = [np.mean(resample) for resample in itertools.product(totals, repeat=4)]
    quantiles = np.quantile(means, [0.005, 0.06, 0.94, 0.995], method="inverted_cdf")
    assert (
        quantiles[0] <= b2b.ci_low <= quantiles[1]
        and quantiles[2] <= b2b.ci_high <= quantiles[3]
    )
    assert b2b.mean_lbs == pytest.approx(10.7)
    assert retail[2:] == (0.1, 0.1, 0.1)
    assert_rows_equal(
        series.seasonal_interval(sales_df.repartition(3)).where("month = 1"), intervals
    )


def test_forecast_intervals_match_large_reference_bootstrap(sample):
    monthly_pdf = sample.wholesale_series.dropna().toPandas()
    resample_indices = np.random.default_rng(0).integers(
        len(monthly_pdf), size=(40_000, len(monthly_pdf))
    )
    lbs, buyers, elapsed_months = (
        monthly_pdf[column].to_numpy()[resample_indices]
        for column in ("lbs", "customers", "elapsed_month")
    )

    def predict_ols(y, x, x_new):
        slope = ((x * y).mean(1) - x.mean(1) * y.mean(1)) / x.var(1)
        return y.mean(1) + slope * (x_new - x.mean(1))

    intervals = two_stage.forecast_intervals(sample.wholesale_series).collect()
    assert len(intervals) == 12
    for row in intervals:
        forecasts = predict_ols(
            lbs, buyers, predict_ols(buyers, elapsed_months, row.month_index)
        )
        quantiles = np.quantile(forecasts, [0.005, 0.06, 0.94, 0.995])
        assert (
            quantiles[0] <= row.ci_low <= quantiles[1]
            and quantiles[2] <= row.ci_high <= quantiles[3]
        )
        assert math.isclose(
            row.monthly_sales_forecast, np.median(forecasts), rel_tol=0.02
        )


def test_forecast_intervals_are_null_for_empty_series(sample):
    intervals_df = two_stage.forecast_intervals(sample.wholesale_series.limit(0))
    assert_rows_equal(
        intervals_df, [(month, None, None, None) for month in range(37, 49)]
    )
