"""Archive of raw transaction lines, partitioned by load month, with a zone map for file pruning.

Source timestamps are strings, so readers cannot use them for data skipping, and late-arriving
lines are spread across later loads. The archive parses each timestamp once, sorts each partition
by it, and records the min and max per file and sale month. An outlier from 1970 gets its own zone
instead of widening its file's range to overlap every window.
"""

from __future__ import annotations

import json
import operator
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastledger.functions.numbers import nan_to_null, total
from roastledger.operators.time_filter import with_timestamp_ntz
from roastledger.operators.type_inference import (
    infer_types,
    merge_types,
    union_widened,
    with_types,
)
from roastledger.settings import DateWindow, Settings
from roastledger.sources.export_times import with_export, with_standard_times
from roastledger.sources.feeds import TRANSACTIONS, InputError, require_columns
from roastledger.sources.folders import literal, read_text, write_text
from roastledger.sources.publishing import publishing
from roastledger.sources.tables import BatchTable
from roastledger.sources.zone_map import overlaps

FILE_LINES = 5_000_000

# Parquet predicate pushdown skips row groups and pages for dates, but not for TIMESTAMP_NTZ.
_SEGMENT = "_loaded_month"
_TIME = "_sold_at"
_DAY = "_sold_on"


class SalesArchive:
    """An append-only archive with one partition (segment) per `loaded_month`, including null.

    `loaded_month` is the last day of the month of `loaded_on`. Lines are appended in numbered
    batches, each with its own files and zone map, so an append does not scan existing data.
    `time_forms` and `infer_times` determine the zones and must not change. An export with an
    ambiguous day/month order raises an error unless a `quarantine` folder is set.

    Each batch also stores the inferred types of its undeclared columns, so a window can be cast to
    types that fit the whole archive without scanning additional data files.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        time_forms: Sequence[str] = (),
        infer_times: bool = False,
        quarantine: str | None = None,
    ):
        self._spark = spark
        self._batches = BatchTable(spark, folder)
        window = DateWindow(time_forms=tuple(time_forms))
        self._settings = Settings(
            window, quarantine=quarantine, infer_times=infer_times
        )

    @classmethod
    def under(
        cls, spark: SparkSession, folder: str, settings: Settings
    ) -> SalesArchive:
        """Return an archive that uses the timestamp parsing options from `settings`."""
        time_forms = settings.window.time_forms
        return cls(spark, folder, time_forms, settings.infer_times, settings.quarantine)

    def batches(self) -> list[int]:
        return self._batches.batches()

    def add(
        self, batch_id: int, lines_df: DataFrame, file_lines: int = FILE_LINES
    ) -> None:
        """Write the raw lines and their zone map. Do nothing if the batch already exists."""
        if self._batches.has(batch_id):
            return
        require_columns(
            TRANSACTIONS.check(lines_df).columns, ["loaded_on"], "An archived input"
        )
        for last_batch_path in list(self._batches.paths().values())[-1:]:
            self._layout_of(last_batch_path)
        parsed_df = with_standard_times(
            with_export(lines_df), TRANSACTIONS, self._settings, into=_TIME
        )
        parsed_df = with_timestamp_ntz(parsed_df, self._settings.window, _TIME)
        parsed_df = parsed_df.withColumn(_DAY, F.to_date(_TIME))
        sort_keys = (_SEGMENT, _TIME, "row_id")
        partitioned_df = parsed_df.withColumn(
            _SEGMENT, F.last_day("loaded_on")
        ).repartitionByRange(*sort_keys)
        with publishing(
            self._spark, self._batches.folder, f"batch={batch_id}"
        ) as staging_dir:
            writer = partitioned_df.sortWithinPartitions(*sort_keys).write.partitionBy(
                _SEGMENT
            )
            writer.option("maxRecordsPerFile", file_lines).parquet(
                f"{staging_dir}/lines"
            )
            staged_df = self._spark.read.schema(partitioned_df.schema).parquet(
                literal(f"{staging_dir}/lines")
            )
            _build_zone_map(staged_df, batch_id).write.parquet(f"{staging_dir}/zones")
            layout = {
                "schema": parsed_df.schema.json(),
                "time_forms": self._settings.window.time_forms,
                "infer_times": self._settings.infer_times,
                "types": _undeclared_types(staged_df.drop(_SEGMENT, _TIME, _DAY)),
            }
            write_text(self._spark, f"{staging_dir}/layout.json", json.dumps(layout))

    def after_stored_lines(self, lines_df: DataFrame) -> DataFrame:
        """Offset the `row_id` of newly numbered lines by the highest archived `row_id`."""
        if not self.batches():
            return lines_df
        max_row_id = self.zones().agg(F.zeroifnull(F.max("last_row_id"))).first()[0]
        return lines_df.withColumn("row_id", F.col("row_id") + max_row_id)

    def zones(self) -> DataFrame:
        """Return line counts and min/max timestamps per file and `sale_month` (null if invalid)."""
        if not (paths := self._batches.paths().values()):
            raise InputError(f"Nothing has been archived in {self._batches.folder} yet")
        return self._spark.read.parquet(*(literal(f"{path}/zones") for path in paths))

    def segments(self) -> DataFrame:
        """Return each partition's line count, min/max valid timestamps and `sale_months`."""
        return (
            self.zones()
            .groupBy("loaded_month")
            .agg(
                F.sum("lines").alias("segment_lines"),
                F.min("earliest").alias("earliest"),
                F.max("latest").alias("latest"),
                F.sort_array(F.collect_set("sale_month")).alias("sale_months"),
            )
        )

    def lines(self, window: DateWindow, cast_types: bool = False) -> DataFrame:
        """Read the raw lines sold in the window, scanning only files with an overlapping zone.

        Inferred timestamps are returned as ISO strings. With `cast_types`, each undeclared string
        column is cast to the narrowest type that fits its values across the whole archive.
        """
        lines_df = self._open([window])
        if self._settings.infer_times:
            lines_df = lines_df.withColumn("created_at", F.col(_TIME).cast("string"))
        paths = self._batches.paths().values() if cast_types else ()
        batch_types = (self._layout_of(path)["types"] for path in paths)
        return with_types(lines_df.drop(_TIME, _DAY), merge_types(batch_types))

    def look_up(self, requests: Sequence[DateWindow]) -> DataFrame:
        """Return `line_count` and `net_sales` per request (numbered from 1) and scanned partition.

        A request scans the partitions that contain any of its calendar months.
        """
        sales_df = self._open(requests).select(
            _explode_matching_requests(
                requests, lambda window: overlaps(window, _DAY, _DAY)
            ),
            F.last_day("loaded_on").alias("loaded_month"),
            nan_to_null("line_item_net_sales").alias("net_sales"),
            F.lit(1).alias("line"),
        )
        scanned_partitions_df = self.segments().select(
            _explode_matching_requests(
                requests,
                lambda window: F.exists(
                    "sale_months", _month_in_window_predicate(window)
                ),
            ),
            *("loaded_month", "segment_lines", "earliest", "latest"),
        )
        return (
            scanned_partitions_df.unionByName(sales_df, allowMissingColumns=True)
            .groupBy("request_no", "loaded_month")
            .agg(
                *(
                    F.max(name).alias(name)
                    for name in ("segment_lines", "earliest", "latest")
                ),
                F.count("line").alias("line_count"),
                total("net_sales").alias("net_sales"),
            )
        )

    def skipping(self, window: DateWindow) -> dict[str, int]:
        """Count the partitions and files that a window scans and skips, using only the zone map."""
        agg_exprs = []
        for name, key, is_scanned in (
            (
                "segments",
                F.struct("loaded_month"),
                _month_in_window_predicate(window)(F.col("sale_month")),
            ),
            ("files", F.struct("batch", "file"), overlaps(window)),
        ):
            scanned = F.count_distinct(F.when(is_scanned, key))
            skipped = F.count_distinct(key) - scanned
            agg_exprs += [
                scanned.alias(f"{name}_opened"),
                skipped.alias(f"{name}_skipped"),
            ]
        return self.zones().agg(*agg_exprs).first().asDict()

    def _open(self, windows: Sequence[DateWindow]) -> DataFrame:
        """Read the lines in any window, collecting only the file list needed to plan the scan."""

        def overlaps_any_window(min_col: str, max_col: str) -> Column:
            return reduce(
                operator.or_, (overlaps(window, min_col, max_col) for window in windows)
            )

        files_df = (
            self.zones()
            .where(overlaps_any_window("earliest", "latest"))
            .select("batch", "file")
            .distinct()
        )
        files_by_batch = dict(
            files_df.groupBy("batch").agg(F.collect_list("file")).collect()
        )
        files_by_schema = defaultdict(list)
        batch_paths = self._batches.paths()
        for batch_id, names in sorted({max(batch_paths): [], **files_by_batch}.items()):
            schema = self._layout_of(batch_paths[batch_id])["schema"]
            files_by_schema[schema] += [
                literal(f"{batch_paths[batch_id]}/{name}") for name in names
            ]
        dfs = [
            self._spark.read.schema(StructType.fromJson(json.loads(schema))).parquet(
                *file_paths
            )
            for schema, file_paths in files_by_schema.items()
        ]
        return union_widened(dfs).where(overlaps_any_window(_DAY, _DAY))

    def _layout_of(self, batch_path: str) -> dict:
        """Load a batch's layout metadata and check that its timestamp parsing options match.

        A zone map built with different options could cause matching lines to be skipped.
        """
        layout = json.loads(read_text(self._spark, f"{batch_path}/layout.json"))
        if tuple(layout["time_forms"]) != self._settings.window.time_forms:
            raise InputError(
                f"The archive was made with the time forms {layout['time_forms']}"
            )
        if layout["infer_times"] != self._settings.infer_times:
            qualifier = "with" if layout["infer_times"] else "without"
            raise InputError(
                f"The archive was made {qualifier} inferred times, and must be used so"
            )
        return layout


def _build_zone_map(staged_df: DataFrame, batch_id: int) -> DataFrame:
    return staged_df.groupBy(
        F.lit(batch_id).cast("long").alias("batch"),
        F.substring_index("_metadata.file_path", "/", -3).alias("file"),
        F.col(_SEGMENT).alias("loaded_month"),
        F.last_day(_TIME).alias("sale_month"),
    ).agg(
        F.count("*").alias("lines"),
        F.min(_TIME).alias("earliest"),
        F.max(_TIME).alias("latest"),
        F.max("row_id").cast("long").alias("last_row_id"),
    )


def _undeclared_types(lines_df: DataFrame) -> dict[str, str]:
    """Return each undeclared column's type: inferred for strings, unchanged for the rest."""
    dtypes = dict(
        lines_df.drop("row_id", *(field.name for field in TRANSACTIONS.fields)).dtypes
    )
    return dtypes | infer_types(
        lines_df, [name for name, dtype in dtypes.items() if dtype == "string"]
    )


def _month_in_window_predicate(window: DateWindow) -> Callable[[Column], Column]:
    return lambda month: month.between(window.start, F.last_day(F.lit(window.last_day)))


def _explode_matching_requests(
    requests: Sequence[DateWindow], predicate: Callable[[DateWindow], Column]
) -> Column:
    """Explode each row into one row per matching request, identified by `request_no`."""
    request_numbers = (
        F.when(predicate(window), number) for number, window in enumerate(requests, 1)
    )
    return F.explode(F.array_compact(F.array(*request_numbers))).alias("request_no")
