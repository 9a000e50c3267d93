"""Tests for the fact table, summaries and wholesale forecast on the hand-computed shop dataset."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roastledger import DateWindow, Settings
from roastledger.models import two_stage
from roastledger.operators.distributions import normal_fit
from roastledger.plans.audits import audit_time_formats
from roastledger.plans.customers import trace_returns
from roastledger.plans.prices import revenue_bridge
from roastledger.plans.sales import build_fact, channel_counts, clean_lines
from roastledger.sources.feeds import TRANSACTIONS
from roastledger.sources.scratch import spool
from tests import shop
from tests.support import assert_rows_equal, create_df


@pytest.fixture(scope="module")
def dimension(spark):
    return spool(shop.build_analysis(spark).dimension)


@pytest.fixture(scope="module")
def analysis(spark, dimension):
    return shop.build_analysis(spark).using(dimension)


def test_fact_measures_and_channels(analysis):
    expected = [
        (1, "b2b", 10.0, 10.0),
        (2, "b2b", 15.0, 12.0),
        (3, "b2b", 15.0, 12.0),
        (4, "b2b", 10.0, 10.0),
        (5, "b2c", 3.0, 20.0),
        (6, "b2c", 5.0, 12.0),
        (7, "b2c", -0.5, 18.0),
        (8, "retail", 5.0, 16.0),
        (9, "b2c", None, 20.0),
    ]
    assert_rows_equal(
        analysis.sales.select("row_id", "channel", "lbs", "unit_price"), expected
    )
    assert_rows_equal(
        channel_counts(analysis.fact), [("b2b", 4), ("b2c", 4), ("retail", 1)]
    )
    assert_rows_equal(analysis.coverage, [(11, 10, 1, 1000 / 11)])


def test_duplicate_sku_fans_out_fact_rows(spark):
    duplicate_analysis = shop.build_analysis(
        spark, sku_list=[*shop.SKU_LIST_ROWS, shop.SKU_LIST_ROWS[1]]
    )
    assert_rows_equal(duplicate_analysis.coverage, [(11, 13, 1, 1300 / 11)])
    assert duplicate_analysis.fact.count() == 13


@pytest.mark.parametrize("name", ["", "B2B", "wholesale", None])
def test_unknown_channels_are_rejected(analysis, name):
    with pytest.raises(ValueError, match="choose one of b2c, b2b, retail"):
        analysis.channel(name)


def test_clean_lines_is_idempotent(analysis):
    cleaned_df = clean_lines(analysis.input(TRANSACTIONS))
    assert_rows_equal(clean_lines(cleaned_df), cleaned_df)


def test_extra_columns_pass_through_and_are_prefixed_on_name_collision(
    analysis, dimension
):
    extra_columns = {"Type": F.lit("refund"), "till.no": F.lit(7)}
    fact_df = build_fact(
        analysis.input(TRANSACTIONS).withColumns(extra_columns), dimension
    )
    row = fact_df.where("row_id = 1").first()
    assert (row["line_Type"], row["till.no"], row["type"]) == ("refund", 7, "Evergreen")


def test_build_fact_accepts_already_parsed_timestamps(analysis, dimension):
    timestamp_col = F.col("created_at").try_cast("timestamp_ntz")
    fact_df = build_fact(
        analysis.input(TRANSACTIONS).withColumn("created_at", timestamp_col), dimension
    )
    assert_rows_equal(
        fact_df.agg(F.count("*"), F.min("created_at")), [(10, datetime(2015, 1, 1))]
    )


def test_summaries(analysis):
    assert_rows_equal(analysis.summaries, shop.EXPECTED_SUMMARIES)


def test_wholesale_series_fits_and_forecast(analysis):
    series_df = spool(analysis.wholesale_series)
    expected_series = [
        (date(2015, 1, 31), 10.0, 1, 1.0),
        (date(2015, 2, 28), 15.0, 2, 2.0),
        (date(2015, 3, 31), 0.0, 2, 3.0),
        (date(2015, 4, 30), 25.0, 4, 4.0),
    ]
    expected_fits = [
        ("lbs_on_customers", 4, 5.789474, -0.526316, 41.447368, 0.489879),
        ("customers_on_elapsed_month", 4, 0.9, 0.0, 0.175, 0.852632),
    ]
    forecast_df = two_stage.forecast(series_df).where("month IN ('Jan', 'Dec')")
    assert_rows_equal(series_df, expected_series)
    assert_rows_equal(two_stage.fit_report(series_df), expected_fits)
    assert_rows_equal(
        forecast_df, [(37, "Jan", 33.3, 192.263158), (48, "Dec", 43.2, 249.578947)]
    )
    assert_rows_equal(
        normal_fit(two_stage.residuals(series_df), "residual"), [(4, 0.0, 6.437963)]
    )


def test_customer_counts_are_not_forward_filled_past_last_observation(spark, dimension):
    series_df = (
        shop.build_analysis(spark, customers=shop.CUSTOMER_ROWS[:3])
        .using(dimension)
        .wholesale_series
    )
    assert [row.customers for row in series_df.orderBy("month_end").collect()] == [
        1,
        2,
        None,
        None,
    ]


def test_date_window_and_forecast_year_are_configurable(spark, dimension):
    settings = Settings(
        window=DateWindow(date(2015, 2, 1), date(2015, 5, 1)), forecast_year=2016
    )
    forecast_df = (
        shop.build_analysis(spark, settings).using(dimension).wholesale_forecast
    )
    # Customers are 1, 1, 3 and pounds 15, 0, 25. January 2016 is month 13 for any window start.
    assert_rows_equal(
        forecast_df.where("month = 'Jan'"), [(13, "Jan", 38 / 3, 8.75 * 38 / 3 - 1.25)]
    )


@pytest.mark.parametrize("year", [2010, 2014])
def test_extending_window_over_empty_months_does_not_change_forecast(
    spark, analysis, year
):
    settings = Settings(window=DateWindow(start=date(year, 1, 1)))
    inputs_from_2015 = {
        "transactions": shop.TRANSACTION_ROWS[:12],
        "customers": shop.CUSTOMER_ROWS[1:],
    }
    extended_analysis = shop.build_analysis(spark, settings, **inputs_from_2015)
    forecast_rows = extended_analysis.using(
        analysis.dimension
    ).wholesale_forecast.collect()
    assert sorted(row.month_index for row in forecast_rows) == list(range(37, 49))
    assert_rows_equal(forecast_rows, analysis.wholesale_forecast)


def test_extra_timestamp_formats_are_parsed_only_when_configured(spark, dimension):
    formats = ("YYYY-MM-DD HH:MM", "D.M.YYYY H:MM:SS")
    raw_times = [
        " 2016-03-13 02:30 ",
        "5.4.2016 9:07:09",
        "2016-03-05",
        "31.4.2016 9:07:09",
        None,
    ]
    inputs = {
        "transactions": [(raw_time, "CSBRA05WB", 1) for raw_time in raw_times],
        "customers": list(zip("ABCDE", raw_times)),
    }
    default_analysis = shop.build_analysis(spark, **inputs).using(dimension)
    custom_analysis = shop.build_analysis(
        spark, Settings(DateWindow(time_forms=formats)), **inputs
    ).using(dimension)
    parsed = [
        datetime(2016, 3, 13, 2, 30),
        datetime(2016, 4, 5, 9, 7, 9),
        datetime(2016, 3, 5),
    ]
    assert_rows_equal(default_analysis.fact.select("created_at"), zip(parsed[2:]))
    assert_rows_equal(custom_analysis.fact.select("created_at"), zip(parsed))
    assert_rows_equal(custom_analysis.customer_growth.select("customers"), [(2,), (3,)])

    audit_df = audit_time_formats(
        {"lines": default_analysis.input(TRANSACTIONS)}, formats
    )
    expected = zip(
        [*formats, "standard", "unreadable", "missing"], [*parsed, None, None], [1] * 5
    )
    assert_rows_equal(audit_df.select("form", "earliest", "row_count"), expected)
    with pytest.raises(ValueError, match="needs YYYY"):
        audit_time_formats({}, ["MM-DD"])


def test_revenue_bridge_separates_volume_mix_and_price(spark):
    before = datetime(2015, 2, 28)
    after = datetime(2016, 2, 29)
    rows = [
        *[("cheap", before, 10, 1), ("dear", before, 10, 3), ("old", before, 1, 5)],
        *[("cheap", after, 10, 2), ("dear", after, 30, 3), ("new", after, 1, 7)],
        *[("dear", after, -4, 3), ("dear", after, 4, None)],
    ]
    sales_df = create_df(
        spark, "sku string, created_at timestamp_ntz, lbs double, price double", rows
    )
    bridge_df = revenue_bridge(
        sales_df.withColumns({"quantity": F.col("lbs"), "channel": F.lit("b2c")})
    )
    expected = [
        ("b2c", date(2016, 2, 29), 45.0, 40.0, 20.0, 10.0, 7.0, -5.0, 117.0),
        ("b2c", date(2017, 2, 28), 117.0, 0.0, 0.0, 0.0, 0.0, -117.0, 0.0),
    ]
    assert_rows_equal(bridge_df, expected)


def test_returns_match_only_earlier_purchases(spark):
    transactions = [
        ("A", 1, 2),
        ("A", 4, -1),
        ("A", 9, 5),
        ("B", 2, -3),
        ("B", 3, 3),
        (None, 2, -1),
    ]
    rows = [
        (customer_id, "K1", datetime(2016, 1, day), lbs)
        for customer_id, day, lbs in transactions
    ]
    schema = "customer_id string, sku string, created_at timestamp_ntz, lbs double"
    expected = [
        ("A", "K1", date(2016, 1, 4), 1.0, date(2016, 1, 1), 3, 1.0),
        ("B", "K1", date(2016, 1, 2), 3.0, None, None, -3.0),
    ]
    assert_rows_equal(trace_returns(create_df(spark, schema, rows)), expected)
