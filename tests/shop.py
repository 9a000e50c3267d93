"""Synthetic shop dataset, small enough to calculate every expected result by hand."""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import SparkSession

from roastledger import SalesAnalysis, Settings
from roastledger.settings import DEFAULTS
from roastledger.sources.feeds import FEEDS, Feed
from tests.support import create_df, add_row_ids, write_parquet_file

HOUSE_BLEND = "Guatemala, Brazil "

SKU_HEADER_ROWS = [
    ("C", "S", "BRA", "Santos"),
    ("C", "S", "BR2", "Reserve"),
    ("C", "B", "HSE", "House"),
    ("C", "S", "YEM", "Mocha"),
    (" C ", "S", "BRA", "Duplicate"),
    ("C", "S", "BRAP4", "Four Pack"),
    ("C", "S", "PER", "Andes"),
]
SKU_DETAIL_ROWS = [
    ("BRA", "Brazil", "Medium", "Evergreen", "Blend", "$2.00"),
    ("BR2", "Brazil", "LIGHT", "Microlot", None, "$4.00"),
    ("HSE", HOUSE_BLEND, "Dark", "Seasonal", None, None),
    ("YEM", "Yemen", "Light", "Geisha", None, None),
    ("BRAP4", "Brazil", "Medium", "Evergreen", None, None),
    ("PER", "Peru", None, None, None, None),
]
SKU_LIST_ROWS = [
    ("CSBRA12WB", "Brazil 12oz"),
    ("CSBRA05WB", "Brazil 5lb"),
    ("CSBR22.5WB", "Reserve 2.5lb"),
    ("CBHSE08WB", "House 8oz"),
    ("CSYEM25WB", None),
    ("CSBRAP412WB", "Brazil 4-pack"),
    ("CSPER70WB", "Peru 7oz"),
    ("XXCOS25WB", "Costa Rica 2.5lb"),
    ("XXCOS25GR", "Sample 2.5oz"),
    ("XXHOL10WB", "Holiday Mix"),
]
TRANSACTION_ROWS = [
    ("2015-01-01", "CSBRA05WB", 2, 50, 100, "Wholesale", "Cafe"),
    ("2015-02-10", "CSBRA05WB", 3, None, 180, "Wholesale", None),
    ("2015-04-05", "CSBRAP412WB", 5, 36, 180, "Wholesale", "Cafe"),
    ("2015-04-20", "XXCOS25GR", 4, 25, 100, "Wholesale", "Cafe"),
    ("2015-01-15", "CSBRA12WB", 4, 15, 60, "DTC", None),
    ("2015-01-16", "CSBRA05WB", 1, 60, 60, "DTC", None),
    ("2015-01-17", "CBHSE08WB", -1, 9, -9, "Retail", None),
    ("2015-03-01", "CSBR22.5WB", 2, 40, 80, "Wholesale", "Internal"),
    ("2015-02-02", "CSBRA12WB", None, 15, None, "DTC", None),
    ("2015-02-03", "CSBRA12WB", 1, 15, 15, "Other", None),
    ("2015-02-01", "NOSUCH", 1, 15, 15, "DTC", None),
    ("2015-01-20", "CSBRA12WB", 0, None, 0, "DTC", None),
    ("2014-12-31", "CSBRA12WB", 1, 15, 15, "DTC", None),
    ("2017-09-01", "CSBRA12WB", 1, 15, 15, "DTC", None),
    ("not a date", "CSBRA12WB", 1, 15, 15, "DTC", None),
]
CUSTOMER_ROWS = [
    ("A", "2014-06-01"),
    ("B", "2015-01-05"),
    ("A", "2015-02-07"),
    ("C", "2015-04-02"),
    ("C", "2015-01-09"),
    ("D", "2015-04-30"),
    ("E", "not a date"),
]
INPUTS = {
    "sku_header": SKU_HEADER_ROWS,
    "sku_detail": SKU_DETAIL_ROWS,
    "sku_list": SKU_LIST_ROWS,
    "transactions": TRANSACTION_ROWS,
    "customers": CUSTOMER_ROWS,
}

EXPECTED_SUMMARIES = [
    ("b2c", 2015, 1, "Brazil", "Online", "Single", "medium", "Evergreen", 8.0, 16.0),
    ("b2c", 2015, 1, HOUSE_BLEND, "In Store", "Blend", "dark", "Evergreen", -0.5, 18.0),
    ("b2b", 2015, 1, "Brazil", None, "Single", "medium", "Evergreen", 10.0, 10.0),
    ("b2b", 2015, 2, "Brazil", None, "Single", "medium", "Evergreen", 15.0, 12.0),
    ("b2b", 2015, 4, "Brazil", None, "Single", "medium", "Evergreen", 15.0, 12.0),
    ("retail", 2015, 3, "Brazil", None, "Single", "light", "Seasonal", 5.0, 16.0),
]


def build_analysis(
    spark: SparkSession, settings: Settings = DEFAULTS, **overrides
) -> SalesAnalysis:
    """Build a SalesAnalysis from the shop dataset, replacing the rows of feeds in `overrides`."""
    rows_by_feed = {**INPUTS, **overrides}
    feed_dfs = {
        feed.name: create_df(spark, feed, add_row_ids(rows_by_feed[feed.name]))
        for feed in FEEDS
    }
    return SalesAnalysis.from_frames(spark, settings, **feed_dfs)


def write_csv_inputs(data_dir: Path, without: str | None = None) -> str:
    """Write the five feeds as source-system CSV exports, skipping the feed named by `without`."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for feed in FEEDS:
        if feed.name != without:
            write_csv_input(data_dir / f"{feed.name}.csv", feed, INPUTS[feed.name])
    return str(data_dir)


def write_csv_input(path: Path, feed: Feed, rows: list[tuple]) -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file).writerows([[field.header for field in feed.required], *rows])


def write_parquet_inputs(data_dir: Path, **overrides) -> str:
    """Write the shop dataset as Parquet tables, replacing the rows of feeds in `overrides`."""
    rows_by_feed = {**INPUTS, **overrides}
    for feed in FEEDS:
        write_parquet_file(
            data_dir / f"{feed.table}.parquet",
            feed,
            add_row_ids(rows_by_feed[feed.name]),
        )
    return str(data_dir)
