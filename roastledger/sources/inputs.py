"""Resolve input paths and read the raw inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.settings import Settings
from roastledger.sources.archive import SalesArchive
from roastledger.sources.csv_files import read_csv_exports
from roastledger.sources.export_times import with_export, with_standard_times
from roastledger.sources.feeds import FEEDS, TRANSACTIONS, Feed, InputError
from roastledger.sources.folders import exists, literal
from roastledger.sources.zone_map import ZoneMap


def resolve_input_path(
    spark: SparkSession, folder: str | None, feed: Feed, settings: Settings
) -> str:
    """Return the feed's configured path, falling back to its Parquet or CSV path in `folder`."""
    if feed.name in settings.input_paths:
        return settings.input_paths[feed.name]
    if folder is None:
        raise InputError(f"There is neither an input folder nor a path for {feed.name}")
    parquet_path = f"{folder}/{feed.table}.parquet"
    csv_path = f"{folder}/{feed.name}.csv"
    if not exists(spark, parquet_path):
        return csv_path
    if exists(spark, csv_path):
        raise InputError(
            f"Both {parquet_path} and {csv_path} exist; give the path of the one to read"
        )
    return parquet_path


def is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


def has_input(
    spark: SparkSession, folder: str | None, feed: Feed, settings: Settings
) -> bool:
    """Return whether the feed has a configured path or exists in `folder`."""
    if feed.name in settings.input_paths:
        return True
    return folder is not None and exists(
        spark, resolve_input_path(spark, folder, feed, settings)
    )


def csv_inputs(
    spark: SparkSession, folder: str | None, settings: Settings
) -> dict[str, str]:
    """Return the paths of existing CSV inputs, keyed by feed name."""
    paths = {
        feed.name: resolve_input_path(spark, folder, feed, settings) for feed in FEEDS
    }
    return {
        name: path
        for name, path in paths.items()
        if not is_parquet(path) and exists(spark, path)
    }


def load_lines_zone_map(
    spark: SparkSession, folder: str | None, map_folder: str, settings: Settings
) -> ZoneMap:
    """Load the zone map for the transaction lines found by `resolve_input_path`."""
    if not is_parquet(
        path := resolve_input_path(spark, folder, TRANSACTIONS, settings)
    ):
        raise InputError(
            f"Only Parquet files can be mapped; archive the lines of {path} instead"
        )
    return ZoneMap(spark, map_folder, [path], settings)


def read_input(
    spark: SparkSession, folder: str | None, feed: Feed, settings: Settings
) -> DataFrame:
    """Read a feed from the archive or its resolved input path, validating its required columns."""
    if feed is TRANSACTIONS and settings.archive:
        archive = SalesArchive.under(spark, settings.archive, settings)
        return archive.lines(settings.window, settings.infer_types)
    if feed is TRANSACTIONS and settings.zone_map:
        return load_lines_zone_map(spark, folder, settings.zone_map, settings).lines(
            settings.window
        )
    return with_standard_times(
        read_exports(spark, folder, feed, settings), feed, settings
    )


def read_exports(
    spark: SparkSession, folder: str | None, feed: Feed, settings: Settings
) -> DataFrame:
    """Read a feed with raw timestamps and the `with_export` column, as stores should persist it."""
    path = resolve_input_path(spark, folder, feed, settings)
    if is_parquet(path):
        return with_export(feed.check(spark.read.parquet(literal(path))), path)
    return read_csv_exports(
        spark, path, feed, settings.quarantine, settings.infer_types
    )
