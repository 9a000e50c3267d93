"""Tests for reports on synthetic sales, checking hand-computed values and invariants."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from roastledger.functions.times import month_end
from roastledger.models import trends, two_stage
from roastledger.operators.months import monthly_totals
from roastledger.plans import audits, customers, prices, summaries
from roastledger.plans.baskets import find_frequent_itemsets
from roastledger.plans.series import ORIGIN_SERIES, origin_series
from roastledger.queries.dashboard import summary_reconciliation
from roastledger.queries.deliveries import delivery_impact
from roastledger.sources.feeds import CUSTOMERS, DELIVERIES, SKU_DETAIL, SKU_HEADER
from tests import shop
from tests.support import assert_rows_equal, create_df, add_row_ids, write_parquet_file

SALES_SCHEMA = (
    "channel string, origin string, created_at timestamp_ntz, lbs double, cost double"
)
PURCHASES_SCHEMA = (
    "customer_id string, created_at timestamp_ntz, quantity double, sku_index string"
)


def mid_month_timestamp(month_index: int) -> datetime:
    return datetime(2015 + (month_index - 1) // 12, (month_index - 1) % 12 + 1, 15)


def build_origin_series(sales_df):
    return origin_series(monthly_totals(sales_df, "lbs", ORIGIN_SERIES))


def create_purchases_df(spark, rows):
    extra_columns = {"channel": F.lit("b2b"), "lbs": F.col("quantity") * 5}
    return create_df(spark, PURCHASES_SCHEMA, rows).withColumns(extra_columns)


@pytest.fixture(scope="module")
def growth(spark):
    """Return monthly customer counts of 10 + 2 * month for months 1 to 14."""
    rows = [(mid_month_timestamp(month), 10 + 2 * month) for month in range(1, 15)]
    counts_df = create_df(spark, "created_at timestamp_ntz, customers bigint", rows)
    return counts_df.select(month_end(), "customers")


def test_origin_forecast_and_green_coffee_budget(spark, growth):
    # b2b is 3 * customers - 5, retail is 100 - 2 * customers, and b2c has a single month. Kenya has
    # no month with a customer count. Month 37 has 84 customers, though the series start in month 5.
    rows = [
        ("b2b", "Peru", mid_month_timestamp(month), 25 + 6 * month, 2)
        for month in (5, 6, 7, 8)
    ]
    rows += [
        ("retail", "Peru", mid_month_timestamp(5), 60),
        ("retail", "Peru", mid_month_timestamp(6), 56),
    ]
    rows += [
        ("b2c", "Peru", mid_month_timestamp(6), 7, 4),
        ("b2c", "Kenya", mid_month_timestamp(20), 9, 1),
    ]
    sales_df = create_df(spark, SALES_SCHEMA, rows)
    forecast_rows = two_stage.origin_forecast(
        build_origin_series(sales_df), growth
    ).collect()
    january_rows = [
        (row.channel, *row[-2:]) for row in forecast_rows if row[2:4] == (37, "Jan")
    ]
    assert len(forecast_rows) == 36
    assert_rows_equal(
        january_rows,
        [("b2b", 84.0, 247.0), ("retail", 84.0, -68.0), ("b2c", 22.0, 7.0)],
    )

    avg_cost = (256 * 2 + 7 * 4) / 263
    budget_df = two_stage.green_budget(sales_df, growth).where("month_index = 37")
    assert_rows_equal(budget_df, [("Peru", 37, 247.0 + 7, avg_cost, 254 * avg_cost)])


def test_backtest_does_not_train_on_data_after_cutoff(spark, growth):
    # Pounds equal customers until month 14, which is 10 higher. The cutoffs are months 12 and 13.
    rows = [
        ("b2b", "Peru", mid_month_timestamp(n), 10 + 2 * n + 10 * (n == 14))
        for n in range(1, 15)
    ]
    errors_df = two_stage.backtest(
        build_origin_series(create_df(spark, SALES_SCHEMA, rows)), growth
    )
    assert_rows_equal(
        errors_df.drop(*ORIGIN_SERIES),
        [(1, 2, 5.0, -5.0, 7.0), (2, 1, 10.0, -10.0, 14.0)],
    )


def test_seasonal_forecast_recovers_trend_and_seasonality_from_two_full_years(spark):
    rows = [
        ("b2c", "Peru", mid_month_timestamp(n), 2 * n + 30 * (n % 12 == 0))
        for n in range(1, 25)
    ]
    rows += [("b2c", "Kenya", mid_month_timestamp(n), 1) for n in (1, 23)]
    expected = [
        ("b2c", "Peru", n, 2.0, 2.0 * n + 30 * (n == 48)) for n in range(37, 49)
    ]
    assert_rows_equal(
        trends.seasonal_forecast(
            build_origin_series(create_df(spark, SALES_SCHEMA, rows))
        ),
        expected,
    )


def test_smoothing_forecast_treats_missing_month_as_zero(spark):
    # The series 10, 0, 20 gives levels 10, 7, 10.69 and trends 0, -0.3, 0.099.
    fact_df = create_purchases_df(
        spark,
        [
            ("A", mid_month_timestamp(30), 2, "P"),
            ("A", mid_month_timestamp(32), 4, "P"),
        ],
    )
    assert_rows_equal(
        trends.smoothing_forecast(fact_df), [("P", 3, 10.69, 0.099, 10.789)]
    )


def test_cohorts_and_reorder_gaps_count_only_purchases(spark):
    rows = [
        ("A", 6, 1, 1),
        ("A", 6, 1, 1),
        ("A", 6, 4, 1),
        ("A", 8, 3, 2),
        ("A", 7, 1, -1),
    ]
    rows += [("B", 6, 30, 1), ("C", 8, 31, 3), (None, 7, 7, 9)]
    sales_df = create_purchases_df(
        spark,
        [
            (customer_id, datetime(2017, *month_day), qty)
            for customer_id, *month_day, qty in rows
        ],
    )
    june = date(2017, 6, 30)
    august = date(2017, 8, 31)
    expected_cohorts = [
        (june, 0, 2, 2, 1.0, 20.0),
        (june, 1, 2, 0, 0.0, 0.0),
        (june, 2, 2, 1, 0.5, 10.0),
    ]
    expected_cohorts.append((august, 0, 1, 1, 1.0, 15.0))
    assert_rows_equal(
        customers.cohort_retention(sales_df).drop("channel"), expected_cohorts
    )
    expected_gaps = [
        ("A", 3, date(2017, 6, 1), date(2017, 8, 3), 31.5, 60, 29),
        ("B", 1, june, june, None, None, 63),
        ("C", 1, august, august, None, None, 1),
    ]
    assert_rows_equal(customers.reorder_gaps(sales_df), expected_gaps)


def test_reconciliation_components_sum_to_fact_lbs(spark, tmp_path):
    without_roast_level = ("2015-01-18", "CSPER70WB", 16, 7, 112, "DTC", None)
    transactions = [*shop.TRANSACTION_ROWS, without_roast_level]
    skus = [*shop.SKU_LIST_ROWS, shop.SKU_LIST_ROWS[1]]
    rows = summary_reconciliation(
        spark,
        shop.write_parquet_inputs(tmp_path, transactions=transactions, sku_list=skus),
    ).collect()
    expected = [
        ("b2b", date(2015, 1, 31), 20.0, 20.0, 0.0, 0.0, 10.0),
        ("b2b", date(2015, 2, 28), 30.0, 30.0, 0.0, 0.0, 15.0),
        ("b2b", date(2015, 4, 30), 25.0, 15.0, 10.0, 0.0, 0.0),
        ("b2c", date(2015, 1, 31), 19.5, 12.5, 0.0, 7.0, 5.0),
        ("b2c", date(2015, 2, 28), 0.0, 0.0, 0.0, 0.0, 0.0),
        ("retail", date(2015, 3, 31), 5.0, 5.0, 0.0, 0.0, 0.0),
    ]
    assert_rows_equal(rows, expected)
    assert all(row.fact_lbs == sum(row[3:6]) for row in rows)


def test_every_rollup_sums_to_grand_total(spark):
    totals_by_grouping = {}
    for row in summaries.rollups(shop.build_analysis(spark).sales).collect():
        totals_by_grouping.setdefault(
            tuple(value is None for value in row[:6]), []
        ).append(row[6:])
    assert len(totals_by_grouping) == 64
    assert_rows_equal(totals_by_grouping[(True,) * 6], [(7, 52.5, 100 / 7)])
    assert {
        tuple(map(sum, zip(*rows)))[:2] for rows in totals_by_grouping.values()
    } == {(7, 52.5)}


def test_flags_prices_beyond_a_factor_of_eight_from_lower_median(spark):
    price_rows = [("P", price) for price in (1.2, 1.25, 10, 12, 80, 81, 0, None)] + [
        ("Q", 9_999)
    ]
    sales_df = create_df(
        spark,
        "row_id bigint, sku_index string, unit_price double",
        add_row_ids(price_rows),
    )
    outliers_df = prices.find_outliers(
        sales_df.withColumns({"channel": F.lit("b2c"), "sku_row_id": F.lit(1)})
    )
    assert_rows_equal(
        [row[-3:] for row in outliers_df.collect()],
        [(1.2, 10.0, "low"), (81.0, 10.0, "high")],
    )


def test_adding_product_to_catalog_restates_historical_lbs(spark, tmp_path):
    # Once in the catalog, the four samples use the 2.5 oz from their name, not a sibling SKU's lb.
    records = [
        (feed.name, "new.csv", text)
        for feed, record in (
            (SKU_HEADER, "X,X,COS,Tarrazu"),
            (SKU_DETAIL, "COS,Costa Rica"),
        )
        for text in (",".join(field.header for field in feed.required), record)
    ]
    write_parquet_file(
        tmp_path / "csv_records.parquet", DELIVERIES, add_row_ids(records)
    )
    changed_df = delivery_impact(spark, shop.write_parquet_inputs(tmp_path)).where(
        "lbs_before != lbs_after"
    )
    assert_rows_equal(changed_df, [("b2b", date(2015, 4, 30), 25.0, 15.625, 10.0, 0.0)])


def test_audits_report_all_injected_data_quality_issues(spark):
    analysis = shop.build_analysis(
        spark,
        sku_header=[*shop.SKU_HEADER_ROWS, (None, "S", "BRA"), ("C", "S", "BRAP")],
        sku_detail=[
            *shop.SKU_DETAIL_ROWS,
            ("BRA", None, None, None, None, "TBD"),
            ("OLD", "Peru"),
        ],
        sku_list=[
            *shop.SKU_LIST_ROWS,
            (None, "Nameless"),
            shop.SKU_LIST_ROWS[0],
            ("CSBRA99WB", "Mug"),
        ],
    )
    header_issues = [(5, "repeated_key"), (8, "incomplete_key"), (9, "no_detail")]
    detail_issues = [(1, "blend_conflict"), (8, "unused")]
    detail_issues += [
        (7, issue) for issue in ("repeated_subclass", "no_origin", "bad_cost")
    ]
    assert_rows_equal(
        audits.audit_catalog(*analysis.inputs(SKU_HEADER, SKU_DETAIL)),
        [("sku_header", *row) for row in header_issues]
        + [("sku_detail", *row) for row in detail_issues],
    )
    sku_issues = [
        (6, "shorter_prefix_won"),
        (9, "weight_from_sibling"),
        (11, "null_sku"),
    ]
    sku_issues += [(12, "repeated_sku"), (13, "unknown_unit")]
    assert_rows_equal(
        audits.audit_sku_list(analysis.decoded_skus).select("sku_row_id", "issue"),
        sku_issues,
    )
    late_customers_df = customers.find_late_counted_customers(
        analysis.input(CUSTOMERS)
    ).drop("counted_at", "earliest_at")
    assert_rows_equal(
        late_customers_df, [("A", 8, "before_window"), ("C", 3, "file_order")]
    )


def test_frequent_itemsets_require_min_support_of_five_baskets(spark):
    # Of 20 baskets, 14 contain a, 7 contain b and 6 contain c. Only 4 contain d, excluding a return.
    baskets = ["abcc"] * 5 + ["ab"] * 2 + ["ad"] * 4 + ["a"] * 3 + ["c"] + ["e"] * 5
    rows = [
        ("A", mid_month_timestamp(n), 1, item)
        for n, items in enumerate(baskets, 1)
        for item in items
    ]
    actual_df = find_frequent_itemsets(
        create_purchases_df(spark, [*rows, ("A", mid_month_timestamp(1), -1, "d")])
    )
    rules = [("a", "b", 7, 7), ("b", "a", 7, 14), ("a", "c", 5, 6), ("c", "a", 5, 14)]
    rules += [("b", "c", 5, 6), ("c", "b", 5, 7), ("a", "bc", 5, 5), ("b", "ac", 5, 5)]
    support = {"a": 14 / 20, "b": 7 / 20, "c": 6 / 20}
    expected = [
        (
            "b2b",
            consequent,
            list(antecedent),
            freq,
            freq / antecedent_freq,
            freq / antecedent_freq / support[consequent],
        )
        for consequent, antecedent, freq, antecedent_freq in [*rules, ("c", "ab", 5, 7)]
    ]
    assert_rows_equal(actual_df, expected)
