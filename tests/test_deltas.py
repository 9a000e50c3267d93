"""Tests that incremental updates recompute only affected data and match a full rebuild."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from roastledger import DateWindow, InputError, Settings, cli, exports
from roastledger.plans.summaries import (
    split_product_totals,
    summarise_totals,
    totals_by_product,
)
from roastledger.plans.totals import monthly_figures
from roastledger.sources.feeds import DELIVERIES, SKU_DETAIL, SKU_HEADER, TRANSACTIONS
from roastledger.sources.scratch import spool
from roastledger.stores.history import SHEETS, CatalogHistory
from roastledger.stores.ledger import Ledger
from tests import shop
from tests.support import assert_rows_equal, create_df

JANUARY = date(2015, 1, 31)
FEBRUARY = date(2015, 2, 28)
MARCH = date(2015, 3, 31)
SALE = ("2015-02-11", "CSBRA05WB", 1, 40, 40, "Wholesale", None)


@pytest.fixture(scope="module")
def dimension(spark):
    return spool(shop.build_analysis(spark).dimension)


def delivery(spark, *files, start=1):
    """Build a delivery from (feed, file name, *records) tuples, prepending each feed's header."""
    rows = [
        (feed.name, file_name, record)
        for feed, file_name, *records in files
        for record in (",".join(field.header for field in feed.required), *records)
    ]
    return create_df(
        spark, DELIVERIES, [(n * start, *row) for n, row in enumerate(rows, 1)]
    )


def list_month_partitions(version_dir) -> list[str]:
    return sorted(
        {path.name.removeprefix("of=") for path in version_dir.glob("*/of=*")}
    )


def test_cli_detects_changes_in_exports_with_arbitrary_file_names(
    spark, tmp_path, capsys
):
    input_dir = shop.write_parquet_inputs(tmp_path / "in", transactions=[])
    shop.write_csv_input(
        tmp_path / "again", TRANSACTIONS, [SALE, shop.TRANSACTION_ROWS[7]]
    )
    shop.write_csv_input(
        tmp_path / "sheet",
        SKU_DETAIL,
        [("BR2", "Kenya", "Light"), *shop.SKU_DETAIL_ROWS],
    )
    transactions_option = f"--transactions={tmp_path}/again"
    runs = {
        (f"--input={input_dir}",): [],
        (transactions_option,): [FEBRUARY, MARCH],
        (
            transactions_option,
            f"--input={input_dir}",
            f"--sku-detail={tmp_path}/sheet",
        ): [MARCH],
    }
    for options, expected_months in runs.items():
        cli.main(["changes", *options, f"--output={tmp_path}/feed"])
        assert json.loads(capsys.readouterr().out)["months_rewritten"] == list(
            map(str, expected_months)
        )


def test_ledger_rewrites_only_affected_month_partitions(spark, tmp_path):
    ledger = Ledger(spark, str(tmp_path))
    ledger.found(shop.build_analysis(spark))
    record = ",".join(map(str, SALE[:-1]))
    report = ledger.refresh(delivery(spark, (TRANSACTIONS, "a.csv", record)))
    assert (
        report["months_rewritten"]
        == list_month_partitions(tmp_path / "version=1")
        == [str(FEBRUARY)]
    )
    assert not (tmp_path / "version=1" / "dimension").exists()

    report = ledger.refresh(
        delivery(spark, (SKU_DETAIL, "b.csv", "BR2,Kenya,Light"), start=10)
    )
    assert (
        report["months_rewritten"]
        == list_month_partitions(tmp_path / "version=2")
        == [str(MARCH)]
    )
    detail_rows = [("BR2", "Kenya", "Light"), *shop.SKU_DETAIL_ROWS]
    rebuilt = shop.build_analysis(
        spark, transactions=[*shop.TRANSACTION_ROWS, SALE], sku_detail=detail_rows
    )
    assert_rows_equal(
        exports.read_summaries(spark, ledger.outputs()), rebuilt.summaries
    )
    assert report["coverage"] == rebuilt.coverage.first().asDict()
    column_types = {"monthly_sales_forecast": "double"}
    forecast_df = exports.read_output(
        spark, ledger.outputs(), "b2b_forecast", column_types
    )
    assert_rows_equal(
        forecast_df.select(*column_types),
        rebuilt.wholesale_forecast.select(*column_types),
    )


def test_ledger_applies_appends_and_window_changes_but_rejects_modified_export(
    spark, dimension, tmp_path, capsys
):
    input_dir = shop.write_parquet_inputs(tmp_path / "in")
    export_path = tmp_path / "sales[1].csv"

    def refresh(rows, *options):
        shop.write_csv_input(export_path, TRANSACTIONS, rows)
        path_options = [
            f"--input={input_dir}",
            f"--transactions={export_path}",
            f"--output={tmp_path}/ledger",
        ]
        cli.main(["refresh", *path_options, *options])
        return json.loads(capsys.readouterr().out)

    assert refresh(shop.TRANSACTION_ROWS[:4])["coverage"]["total_lines"] == 4
    assert_rows_equal(
        exports.read_summaries(spark, refresh(shop.TRANSACTION_ROWS)["output"]),
        shop.EXPECTED_SUMMARIES,
    )
    extended_settings = Settings(DateWindow(end=date(2017, 11, 1)))
    published_df = exports.read_summaries(
        spark, refresh(shop.TRANSACTION_ROWS, "--end=2017-11-01")["output"]
    )
    assert_rows_equal(
        published_df,
        shop.build_analysis(spark, extended_settings).using(dimension).summaries,
    )
    assert published_df.count() == len(shop.EXPECTED_SUMMARIES) + 1

    shop.write_csv_input(export_path, TRANSACTIONS, [SALE, *shop.TRANSACTION_ROWS])
    ledger = Ledger(spark, f"{tmp_path}/ledger", extended_settings)
    with pytest.raises(InputError, match="no longer starts with the records"):
        ledger.refresh_from_files({"transactions": str(export_path)})


def test_ledger_infers_date_order_per_file_and_restates_when_majority_changes(
    spark, tmp_path, capsys
):
    input_dir = shop.write_parquet_inputs(tmp_path / "in")
    export_path = tmp_path / "sales.csv"
    timestamps = []

    def append_sales(*new_timestamps, options=("--infer-times",)):
        """Append 5 lb sales and refresh; return the rewritten months and pounds per month."""
        timestamps.extend(new_timestamps)
        shop.write_csv_input(
            export_path,
            TRANSACTIONS,
            [(created_at, *SALE[1:]) for created_at in timestamps],
        )
        path_options = [
            f"--input={input_dir}",
            f"--transactions={export_path}",
            f"--output={tmp_path}/ledger",
        ]
        cli.main(["refresh", *path_options, *options])
        report = json.loads(capsys.readouterr().out)
        published_df = exports.read_summaries(spark, report["output"]).select(
            "month", "sales"
        )
        return report.get("months_rewritten"), dict(published_df.collect())

    assert append_sales("25/3/2015", "1/4/2015", options=()) == ("all", {1: 5})
    assert append_sales() == ("all", {3: 5, 4: 5})
    assert append_sales("6/2/2015") == ([str(FEBRUARY)], {2: 5, 3: 5, 4: 5})
    affected_month_ends = ["01-31", "02-28", "03-31", "04-30", "06-30", "07-31"]
    restated_months = [f"2015-{month_end}" for month_end in affected_month_ends]
    assert append_sales("7/20/2015", "7/21/2015") == (
        restated_months,
        {1: 5, 6: 5, 7: 10},
    )


def test_catalog_history_adds_one_revision_per_new_file(spark, tmp_path, interrupt):
    history = CatalogHistory(spark, str(tmp_path))
    history.found(*shop.build_analysis(spark).inputs(*SHEETS))
    # The last record of the first file is intentionally malformed.
    initial_files = [
        (SKU_DETAIL, "a.csv", "BRA,Peru,Dark", "BRA,Kenya,Light,,,$3", 'x,"cut'),
        (SKU_HEADER, "b.csv", "X,X,NEW,Novelty", "C,S,YEM,Mocha"),
    ]
    history.extend(delivery(spark, *initial_files))
    revert_file = (SKU_DETAIL, "a.csv", "BRA,Brazil,MEDIUM,Evergreen,,2", "NEW,Haiti")
    interrupt(history.extend, delivery(spark, revert_file, start=100))
    history.extend(delivery(spark, *initial_files[::-1], start=10))
    assert history.latest_revision() == 2

    history.extend(delivery(spark, revert_file, initial_files[1], start=100))
    columns = ("sku_index", "version", "valid_from", "valid_to", "origin", "own_cost")
    assert_rows_equal(
        history.read()
        .where("sku_index IN ('CSBRA', 'XXNEW', 'CSYEM')")
        .select(*columns),
        [
            ("CSBRA", 1, 0, 1, "Brazil", 2.0),
            ("CSBRA", 2, 1, 3, "Kenya", 3.0),
            ("CSBRA", 3, 3, None, "Brazil", 2.0),
            ("CSYEM", 1, 0, None, "Yemen", None),
            ("XXNEW", 1, 2, 3, None, None),
            ("XXNEW", 2, 3, None, "Haiti", None),
        ],
    )
    assert [history.as_of(revision).count() for revision in range(4)] == [6, 6, 7, 7]
    assert_rows_equal(
        history.quarantined().select("file_name", "reason"),
        [("a.csv", "broken quoting")],
    )


def test_late_arriving_row_compacts_monthly_totals_only_at_layer_limit(
    spark, dimension, tmp_path, monkeypatch
):
    def count_february_lines(version):
        totals_df = spark.read.parquet(f"{tmp_path}/version={version}/totals")
        return (
            totals_df.where(F.col("month_end") == FEBRUARY)
            .agg(F.sum("lines"))
            .first()[0]
        )

    ledger = Ledger(spark, str(tmp_path))
    record = "2015-02-11,CSBRA05WB,1,40,40,Wholesale,"
    ledger.found(shop.build_analysis(spark))
    ledger.refresh(delivery(spark, (TRANSACTIONS, "a.csv", record)))
    assert count_february_lines(1) == 1

    monkeypatch.setattr("roastledger.stores.ledger.MOST_LAYERS", 2)
    ledger.refresh(delivery(spark, (TRANSACTIONS, "b.csv", record)))
    assert count_february_lines(2) == count_february_lines(0) + 2
    for version in (1, 2):
        rebuilt = shop.build_analysis(
            spark, transactions=[*shop.TRANSACTION_ROWS, *[SALE] * version]
        )
        published_df = exports.read_summaries(spark, f"{tmp_path}/version={version}")
        assert_rows_equal(published_df, rebuilt.using(dimension).summaries)


def test_single_join_yields_summaries_and_figures_with_duplicate_skus_and_nulls(
    spark, dimension
):
    weights = F.explode(F.lit([0.0, 2.0, None]))
    duplicates_df = dimension.where(F.col("sku") == SALE[1]).withColumn(
        "unit_lbs", weights
    )
    listings_df = spool(
        dimension.union(duplicates_df).union(
            duplicates_df.withColumn("type", F.lit(None))
        )
    )
    totals_df = spool(shop.build_analysis(spark).totals)
    summaries_df, figures_df = split_product_totals(
        spool(totals_by_product(totals_df, listings_df))
    )
    assert_rows_equal(summaries_df, summarise_totals(totals_df, listings_df))
    assert_rows_equal(figures_df, monthly_figures(totals_df, listings_df))
