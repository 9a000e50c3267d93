"""Ingest delivered files and merge them into stored tables.

Quarantined records and tables are written under `store`, which defaults to a temporary directory
scoped to the application. A missing table is built from the inputs; later runs only merge.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.analysis import SalesAnalysis
from roastledger.exports import read_summaries
from roastledger.functions.products import name_or_unknown
from roastledger.operators.sizing import materialize
from roastledger.plans.summaries import compare_sales, summary_month
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources import deliveries
from roastledger.sources.feeds import (
    CUSTOMERS,
    DELIVERIES,
    FEEDS,
    SKU_DETAIL,
    SKU_HEADER,
    SKU_LIST,
    TRANSACTIONS,
    Feed,
)
from roastledger.sources.scratch import create_temp_dir, spool
from roastledger.stores.catalog import CatalogStore
from roastledger.stores.change_feed import SummaryFeed
from roastledger.stores.customers import CustomerRegistry
from roastledger.stores.dimension import DimensionStore
from roastledger.stores.history import CatalogHistory
from roastledger.stores.ledger import Ledger
from roastledger.stores.summaries import SummaryStore


def _resolve_store_path(spark: SparkSession, store: str | None, name: str) -> str:
    return f"{store}/{name}" if store else create_temp_dir(spark, name)


def _receive(
    analysis: SalesAnalysis, store: str | None, *feeds: Feed
) -> list[DataFrame]:
    quarantine_path = _resolve_store_path(analysis.spark, store, "quarantine")
    return deliveries.receive(analysis.input(DELIVERIES), feeds, quarantine_path)


def _apply_deliveries(
    analysis: SalesAnalysis, store: str | None, *feeds: Feed
) -> SalesAnalysis:
    return analysis.with_deliveries(dict(zip(feeds, _receive(analysis, store, *feeds))))


def _revised_catalog(analysis: SalesAnalysis, store: str | None) -> CatalogStore:
    spark = analysis.spark
    catalog = CatalogStore(
        spark, _resolve_store_path(spark, store, "catalog"), analysis.settings.rules
    )
    if not catalog.exists():
        catalog.build(*analysis.inputs(SKU_HEADER, SKU_DETAIL))
    catalog.merge(*_receive(analysis, store, SKU_HEADER, SKU_DETAIL))
    return catalog


def csv_file_validation(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Validate delivered files, quarantine unparseable records, and count records by status."""
    records = SalesAnalysis.from_folder(spark, folder, settings).input(DELIVERIES)
    classified = deliveries.classify_records(records)
    deliveries.quarantine(classified, _resolve_store_path(spark, store, "quarantine"))
    return deliveries.file_report(classified)


def read_transaction_files(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Read the delivered sale lines as typed rows, regardless of each file's column order."""
    (lines,) = _receive(
        SalesAnalysis.from_folder(spark, folder, settings), store, TRANSACTIONS
    )
    return lines.drop("note", "loaded_on")


def read_sku_list_files(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Read the delivered SKUs, filling missing names with `Unknown`."""
    (skus,) = _receive(
        SalesAnalysis.from_folder(spark, folder, settings), store, SKU_LIST
    )
    return skus.withColumn("item_name", name_or_unknown("item_name"))


def read_catalog_files(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Union the delivered rows of both catalog sheets into one table with short column names."""
    sheets = (SKU_HEADER, SKU_DETAIL)
    received = _receive(
        SalesAnalysis.from_folder(spark, folder, settings), store, *sheets
    )
    header, detail = (
        df.select(
            "row_id", F.lit(feed.name).alias("feed"), *(f.name for f in feed.required)
        )
        for feed, df in zip(sheets, received)
    )
    return header.unionByName(detail, allowMissingColumns=True)


def customer_file_merge(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Merge new customers from the deliveries into the stored registry and return it."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    registry = CustomerRegistry(
        spark, _resolve_store_path(spark, store, "customers"), settings.window
    )
    if not registry.exists():
        registry.merge(analysis.input(CUSTOMERS))
    registry.merge(*_receive(analysis, store, CUSTOMERS))
    return registry.read()


def sku_dimension_upsert(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Upsert the delivered SKUs into the stored SKU dimension and return it.

    Appended SKUs have no row in the SKU list, so their `sku_row_id` is null.
    """
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    catalog = spool(analysis.catalog)
    dimension = DimensionStore(
        spark, _resolve_store_path(spark, store, "dimension"), settings.rules
    )
    if not dimension.exists():
        dimension.build(analysis.input(SKU_LIST), catalog)
    dimension.upsert(*_receive(analysis, store, SKU_LIST), catalog)
    sku_row_id = F.when(~F.col("appended"), F.col("sku_row_id"))
    return (
        dimension.read()
        .withColumn("sku_row_id", sku_row_id)
        .drop("sku_index", "appended")
    )


def catalog_revision_merge(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Merge the delivered revisions of both sheets into the stored catalog and return it."""
    return _revised_catalog(
        SalesAnalysis.from_folder(spark, folder, settings), store
    ).products()


def catalog_history(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Store and return each product's version history, with one revision per delivered sheet."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    history = CatalogHistory(spark, _resolve_store_path(spark, store, "history"))
    history.found(*analysis.inputs(SKU_HEADER, SKU_DETAIL))
    history.extend(analysis.input(DELIVERIES))
    return history.read()


def summary_restatement(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Restate the stored summaries using the revised catalog and report the change in pounds.

    Revisions are merged into the stored catalog, so revisions from earlier runs still apply.
    """
    before = SalesAnalysis.from_folder(spark, folder, settings)
    totals = materialize(before.totals)
    summaries = SummaryStore(spark, _resolve_store_path(spark, store, "summaries"))
    if not summaries.exists():
        summaries.publish(before.using(totals=totals).summaries)
    inputs = {
        **_revised_catalog(before, store).sheets(),
        SKU_LIST: before.input(SKU_LIST),
    }
    return summaries.restate(
        SalesAnalysis(spark, inputs.get, settings, totals=totals).summaries
    )


def catalog_change_feed(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Log the summary groups inserted, updated or emptied by delivered sheets and SKU lists.

    Entries with `round_no` 1 are the initial snapshot: inserts of the pre-delivery summaries.
    """
    before = SalesAnalysis.from_folder(spark, folder, settings)
    after = _apply_deliveries(before, store, SKU_HEADER, SKU_DETAIL, SKU_LIST)
    lines = before.input(TRANSACTIONS)
    feed = SummaryFeed(spark, _resolve_store_path(spark, store, "changes"))
    if not feed.exists():
        feed.start(before.dimension)
    feed.follow(lines, settings.window, round_no=1)
    feed.follow(lines, settings.window, dimension=after.dimension)
    return feed.changes()


def month_close(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Advance the ledger through the window's last month and flag the `restated` summaries.

    A new ledger is initialised from the days before that month, if the window has any.
    """
    ledger_path = _resolve_store_path(spark, store, "ledger")
    window = settings.window
    month_start = window.last_day.replace(day=1)
    initial_window = (
        replace(window, end=month_start) if window.start < month_start else window
    )
    Ledger(
        spark, ledger_path, replace(settings, window=initial_window)
    ).found_from_files(folder)
    ledger = Ledger(spark, ledger_path, settings)
    months = ledger.refresh().get("months_rewritten", [])
    restated = (
        F.lit(True) if months == "all" else summary_month().cast("string").isin(months)
    )
    return read_summaries(spark, ledger.outputs()).withColumn("restated", restated)


def delivery_impact(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Compare monthly pounds per channel before and after loading deliveries for all five feeds."""
    before = SalesAnalysis.from_folder(spark, folder, settings)
    after = _apply_deliveries(before, store, *FEEDS)
    return compare_sales(
        *(side.with_attributes("geisha").sales for side in (before, after))
    )
