"""Reports on transaction lines: cleaning, SKU matching, the sales fact table and data quality."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.analysis import SalesAnalysis
from roastledger.operators.sizing import materialize_with_size
from roastledger.operators.time_filter import filter_to_window
from roastledger.plans import audits, matching, sales
from roastledger.settings import DEFAULTS, DateWindow, Settings
from roastledger.sources.archive import SalesArchive
from roastledger.sources.feeds import SKU_LIST, TRANSACTIONS
from roastledger.sources.inputs import load_lines_zone_map, read_exports
from roastledger.sources.scratch import create_temp_dir

log = logging.getLogger(__name__)

# Default lookups: a single month, a range across a year boundary, and the full analysis window.
ARCHIVE_REQUESTS = (
    DateWindow(date(2016, 4, 1), date(2016, 5, 1)),
    DateWindow(date(2016, 12, 24), date(2017, 1, 3)),
    DEFAULTS.window,
)


def clean_transactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter out fake transaction lines and fill missing prices from net sales."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return sales.clean_lines(analysis.input(TRANSACTIONS))


def date_window(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the parsed timestamp, year and month of each line in the date window."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return filter_to_window(analysis.input(TRANSACTIONS), settings.window).select(
        "row_id",
        "created_at",
        F.year("created_at").alias("year"),
        F.month("created_at").alias("month"),
    )


def sales_archive_lookup(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    requests: Sequence[DateWindow] = ARCHIVE_REQUESTS,
) -> DataFrame:
    """Archive lines by load month and return totals per requested window and scanned partition."""
    archive_path = f"{store}/archive" if store else create_temp_dir(spark, "archive")
    archive = SalesArchive.under(spark, archive_path, settings)
    archive.add(0, read_exports(spark, folder, TRANSACTIONS, settings))
    for window in requests:
        log.info(
            "Request for %s to %s: %s",
            window.start,
            window.end,
            archive.skipping(window),
        )
    return archive.look_up(requests)


def month_scan_costs(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Update the zone map of the transaction files and return the scan cost per sale month."""
    zone_map_path = f"{store}/zones" if store else create_temp_dir(spark, "zones")
    zone_map = load_lines_zone_map(spark, folder, zone_map_path, settings)
    zone_map.update()
    return zone_map.scan_costs()


def enrich_transactions(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    broadcast_fraction: float = 0.25,
) -> DataFrame:
    """Add origin and pounds to matched lines when the SKU dimension is too large to broadcast.

    At most `broadcast_fraction` of the dimension's bytes are broadcast. Best-selling SKUs take
    priority, so most lines still avoid a shuffle.
    """
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    dimension_df, size_bytes = materialize_with_size(
        analysis.with_attributes("sku_row_id", "origin").dimension
    )
    lines_df = analysis.input(TRANSACTIONS)
    max_broadcast_bytes = int(broadcast_fraction * size_bytes)
    return sales.build_fact(
        lines_df, dimension_df, settings.window, max_broadcast_bytes
    ).select(
        "row_id",
        "sku_row_id",
        "created_at",
        "sku",
        "origin",
        "unit_lbs",
        "lbs",
        "unit_price",
    )


def sales_fact(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each matched line with its product attributes, pounds and price per pound.

    `exports.export_fact` writes this table and reports how many lines were matched.
    """
    return SalesAnalysis.from_folder(spark, folder, settings).fact.drop("sku_index")


def channel_split(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    channel: str | None = None,
) -> DataFrame:
    """Return fact rows that have a sales channel, labeled and optionally filtered by `channel`.

    `exports.export_fact` writes one channel and reports its size.
    """
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return (analysis.sales if channel is None else analysis.channel(channel)).drop(
        "sku_index"
    )


def channel_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the fact rows in each channel."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return sales.channel_counts(analysis.fact)


def unmatched_transactions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the lines excluded from the fact table for lack of a usable SKU, with the reason."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return matching.unmatched_lines(analysis.marked_lines)


def join_coverage(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how many lines join to a SKU with a known weight."""
    return SalesAnalysis.from_folder(spark, folder, settings).coverage


def daily_match_counts(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count matched and unmatched lines per day, to show whether join misses cluster in time."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return matching.daily_match_counts(analysis.marked_lines)


def unmatched_sku_suggestions(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Suggest the most likely match in the SKU list for each mistyped SKU."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return matching.suggest_skus(*analysis.inputs(TRANSACTIONS, SKU_LIST))


def transaction_quality_profile(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Profile all raw lines by source: the stage that drops them and their missing values."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    lines_df = analysis.input(TRANSACTIONS)
    return audits.profile_lines(lines_df, analysis.weighed_skus, settings.window)


def repeated_transaction_lines(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find duplicate lines from sales that were entered or exported more than once."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return audits.find_duplicate_lines(analysis.input(TRANSACTIONS))
