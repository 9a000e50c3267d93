"""Dashboard exports and supporting reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.analysis import SalesAnalysis
from roastledger.exports import (
    DIMENSION_FILE,
    export_summaries,
    read_summaries,
    release_dashboard,
)
from roastledger.operators.dedup import flag_duplicates
from roastledger.operators.sizing import materialize
from roastledger.plans import summaries
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.parallel import parallel_map
from roastledger.sources.releases import Release
from roastledger.sources.scratch import create_temp_dir


def channel_summaries(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Export monthly pounds and mean prices as one CSV output per channel, and return them."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    return export_summaries(analysis, store or create_temp_dir(spark, "dashboard"))


def channel_export(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
) -> DataFrame:
    """Export the summaries and read them back from the files the dashboard consumes."""
    store = store or create_temp_dir(spark, "dashboard")
    channel_summaries(spark, folder, settings, store)
    return read_summaries(spark, store)


def dashboard_release(
    spark: SparkSession,
    folder: str,
    settings: Settings = DEFAULTS,
    store: str | None = None,
    end_dates: Sequence[date] | None = None,
) -> DataFrame:
    """Publish a dashboard release for each of `end_dates` and return the published records.

    The dates default to the previous year's close and the end of the window. Releases are numbered
    from 1. Each record is listed in file order with its `labels`, pounds and price.
    """
    analysis = SalesAnalysis.from_folder(spark, folder, settings)
    window = settings.window
    if end_dates is None:
        end_dates = [
            end
            for end in (date(window.last_day.year, 1, 1), window.end)
            if end > window.start
        ]
    dimension = materialize(analysis.dimension)
    path = store or create_temp_dir(spark, "releases")
    releases = []
    for release_no, end in enumerate(end_dates, 1):
        as_of_settings = replace(settings, window=replace(window, end=end))
        as_of_analysis = SalesAnalysis(spark, analysis.input, as_of_settings, dimension)
        releases.append(release_dashboard(as_of_analysis, path, release_no))
    return reduce(DataFrame.union, parallel_map(spark, _list_records, releases))


def _list_records(release: Release) -> DataFrame:
    def align_schema(file_name: str, df: DataFrame) -> DataFrame:
        if file_name == DIMENSION_FILE:
            cols = (
                F.array(F.coalesce("sku", F.lit(""))),
                "unit_lbs",
                F.lit(None).cast("double"),
            )
        else:
            keys = df.drop("record_no", "sales", "unit_price").columns
            cols = (
                F.array(*(F.col(key).cast("string") for key in keys)),
                "sales",
                "unit_price",
            )
        return df.select(F.lit(release.number), F.lit(file_name), "record_no", *cols)

    records = reduce(
        DataFrame.union, (align_schema(*file) for file in release.read().items())
    )
    return records.toDF(
        "release_no", "file_name", "record_no", "labels", "lbs", "unit_price"
    )


def dashboard_rollups(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pounds and mean price for every combination of the dashboard's filters."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        *summaries.PRODUCT_FILTERS
    )
    return summaries.rollups(analysis.sales)


def summary_reconciliation(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the dashboard's pounds with the fact table per channel and month."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes(
        "sku_row_id", "geisha", *summaries.PRODUCT_FILTERS
    )
    flagged = flag_duplicates(materialize(analysis.dimension), "sku", "sku_row_id")
    return summaries.reconcile(analysis.using(flagged).sales)


def late_pounds_by_month(
    spark: SparkSession, folder: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report how late-arriving lines changed each month's pounds after month close."""
    analysis = SalesAnalysis.from_folder(spark, folder, settings).with_attributes()
    return summaries.late_arriving_pounds(analysis.sales)
