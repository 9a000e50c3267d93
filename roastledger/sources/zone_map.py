"""A data-skipping index that prunes Parquet files of sale lines by date window.

Timestamps are stored as strings, so Parquet's own statistics cannot be used for pruning. The zone
map stores the min and max parsed timestamp per file and sale month. A late-arriving line therefore
adds a zone instead of widening its file's range across the intervening months. Unlike an archive,
the index copies no data.

Files are identified by path, size and modification time. A file with no matching index entry is
always scanned, so a stale index slows reads but never drops rows.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import replace
from hashlib import sha256
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.operators.time_filter import filter_to_window, with_timestamp_ntz
from roastledger.operators.time_inference import explode_candidate_times
from roastledger.settings import DEFAULTS, DateWindow, Settings
from roastledger.sources.csv_files import FILE_COLUMN
from roastledger.sources.export_times import needs_time_inference, with_export
from roastledger.sources.feeds import TRANSACTIONS, InputError
from roastledger.sources.folders import is_folder, literal
from roastledger.sources.tables import BatchTable

_FILE, _TIME = "_file", "_sold_at"


def overlaps(
    window: DateWindow, earliest: str = "earliest", latest: str = "latest"
) -> Column:
    """Build a predicate that is true if the dates `earliest` to `latest` overlap the window."""
    min_date, max_date = (F.col(name).cast("date") for name in (earliest, latest))
    return (min_date < window.end) & (max_date >= window.start)


class ZoneMap:
    """A zone map, stored in `folder`, over the Parquet files at `paths`, which share one schema.

    Each timestamp parsing configuration has its own index. With `infer_times`, timestamps are
    indexed as both day-first and month-first, and zones record their `export`, so the index stays
    valid whichever order is inferred.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        paths: Sequence[str],
        settings: Settings = DEFAULTS,
    ):
        self._spark = spark
        self._paths = paths
        self._settings = settings
        time_zone = spark.conf.get("spark.sql.session.timeZone")
        parse_config = json.dumps(
            [settings.window.time_forms, settings.infer_times, time_zone]
        ).encode()
        self._table = BatchTable(
            spark, f"{folder}/reading-{sha256(parse_config).hexdigest()[:16]}"
        )

    def update(self) -> int:
        """Index new or modified files, reading only their timestamps, and return the file count."""
        unindexed_files = self.zones().where(F.isnull("lines")).select("file")
        if paths := _collect_file_paths(unindexed_files):
            zones = self._zones_of(self._scan(paths))
            index_entries = unindexed_files.join(zones, "file", "left").fillna(
                0, "lines"
            )
            self._table.append(self._table.next_batch(), index_entries)
        return len(paths)

    def zones(self) -> DataFrame:
        """Return `lines`, `earliest` and `latest` for each existing `file` and sale `month_end`.

        The month is null for invalid timestamps and empty files. An unindexed file has a single
        row with null `lines`.
        """
        listing = self._spark.read.load(list(map(literal, self._paths)), "binaryFile")
        files = listing.select(_file_metadata_struct().alias("file"))
        index_df = (
            self._table.read()
            if self._table.batches()
            else self._zones_of(self._scan([]))
        )
        return files.join(index_df.drop("batch"), "file", "left")

    def open(self, predicate: Column) -> DataFrame:
        """Read all lines from files that are unindexed or have a zone matching `predicate`."""
        return self._scan(
            _collect_file_paths(self.zones().where(predicate | F.isnull("lines")))
        )

    def lines(self, window: DateWindow) -> DataFrame:
        """Return the raw lines sold within the window, including late arrivals."""
        if self._settings.infer_times:
            raise InputError(
                "Times are inferred from whole exports, so no file can be skipped"
            )
        candidate_lines = self.open(overlaps(window)).withColumn(
            _TIME, F.col("created_at")
        )
        filter_window = replace(window, time_forms=self._settings.window.time_forms)
        return filter_to_window(candidate_lines, filter_window, _TIME).drop(_TIME)

    def skipping(self, window: DateWindow) -> dict[str, int]:
        """Return the number of files and bytes opened and skipped for the window."""
        is_opened = F.bool_or(overlaps(window).eqNullSafe(True) | F.isnull("lines"))
        files = self.zones().groupBy("file").agg(is_opened.alias("opened"))
        aggregations = [
            F.zeroifnull(F.sum(F.when(condition, amount))).alias(f"{unit}_{status}")
            for unit, amount in (("files", F.lit(1)), ("bytes", F.col("file.bytes")))
            for status, condition in (
                ("opened", F.col("opened")),
                ("skipped", ~F.col("opened")),
            )
        ]
        return files.agg(*aggregations).first().asDict()

    def scan_costs(self) -> DataFrame:
        """Return each sale month's `lines` and the `files` and `scanned_lines` needed to read them.

        High read amplification means late-arriving lines have spread a month across many files,
        so a sorted archive would be worth the cost of copying the data.
        """
        zones = self.zones().groupBy("file", "month_end").agg(*_zone_aggregations())
        line_counts = zones.groupBy("file").agg(F.sum("lines").alias("file_lines"))
        cost_metrics = F.count("*").alias("files"), F.sum("file_lines").alias(
            "scanned_lines"
        )
        dated_zones = zones.where(F.isnotnull("month_end")).join(line_counts, "file")
        return dated_zones.groupBy("month_end").agg(
            *_zone_aggregations(), *cost_metrics
        )

    def _scan(self, files: Sequence[str]) -> DataFrame:
        """Read the given files with the full dataset's schema, including partition columns."""
        full_df = TRANSACTIONS.check(
            self._spark.read.parquet(*map(literal, self._paths))
        )
        reader = self._spark.read.schema(full_df.schema)
        if len(self._paths) == 1 and is_folder(self._spark, self._paths[0]):
            reader = reader.option("basePath", self._paths[0])
        return reader.parquet(*map(literal, files))

    def _zones_of(self, lines: DataFrame) -> DataFrame:
        lines = lines.withColumns(
            {_FILE: _file_metadata_struct(), _TIME: F.col("created_at")}
        )
        window = self._settings.window
        export = F.lit(None).cast("string")
        if needs_time_inference(lines, self._settings):
            parsed_df = explode_candidate_times(
                with_export(lines), _TIME, stated_forms=window.time_forms
            )
            export = F.col(FILE_COLUMN)
        else:
            parsed_df = with_timestamp_ntz(lines, window, _TIME)
        group_keys = {
            "file": F.col(_FILE),
            "export": export,
            "month_end": F.last_day(_TIME),
        }
        return parsed_df.groupBy(
            *(key.alias(name) for name, key in group_keys.items())
        ).agg(
            F.count("*").alias("lines"),
            F.min(_TIME).alias("earliest"),
            F.max(_TIME).alias("latest"),
        )


def _file_metadata_struct() -> Column:
    metadata = F.col("_metadata")
    mtime = F.unix_micros(metadata.file_modification_time).alias("changed")
    return F.struct(
        metadata.file_path.alias("path"), metadata.file_size.alias("bytes"), mtime
    )


def _zone_aggregations() -> list[Column]:
    agg_funcs = {"lines": F.sum, "earliest": F.min, "latest": F.max}
    return [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]


def _collect_file_paths(zones: DataFrame) -> list[str]:
    """Collect the distinct file paths to the driver, which needs them anyway to plan the scan."""
    return sorted(
        unquote(row.path) for row in zones.select("file.path").distinct().collect()
    )
