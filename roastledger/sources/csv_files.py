"""Read and write CSV files with a header row and RFC 4180 quoting."""

from __future__ import annotations

import csv
import io
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.functions.csv_text import WRITER_OPTIONS, parse_header
from roastledger.operators.type_inference import with_inferred_types
from roastledger.sources import deliveries
from roastledger.sources.csv_columns import ARROW_TYPES, MAX_COLUMNS, Layout
from roastledger.sources.csv_records import (
    TypedScan,
    sniff_header,
    number_records,
    scan_splits,
)
from roastledger.sources.feeds import Feed, Field, InputError, require_columns
from roastledger.sources.folders import (
    child_names,
    exists,
    literal,
    remove_temporary_folder,
    write_text,
)
from roastledger.sources.parallel import run_concurrently
from roastledger.sources.scratch import checkpoint, release, create_temp_dir, spool

FILE_COLUMN = "_file_name"

# Use a sentinel absent from the data, so only unquoted empty fields are null and "" stays empty.
_NULL = "\x00null\x00"
_REJECTED = "_rejected"


def write_csv(df: DataFrame, path: str) -> None:
    """Write a new CSV folder, preserving the surrounding whitespace that Spark trims by default."""
    df.write.options(**WRITER_OPTIONS).csv(path, header=True)


def write_csv_file(df: DataFrame, path: str) -> None:
    """Write a single new CSV file with one header, even if `df` is empty. Preserve sort order.

    Tasks sort and write part files to a temporary directory in parallel. The only sequential step
    is streaming those parts into the output file, using a fixed-size buffer and no rename.
    """
    spark, header = df.sparkSession, io.StringIO()
    csv.writer(header, lineterminator="\n").writerow(df.columns)
    temp_dir = create_temp_dir(spark, "parts")
    df.write.options(**WRITER_OPTIONS).csv(f"{temp_dir}/rows", compression="none")
    part_files = [
        name
        for name in child_names(spark, f"{temp_dir}/rows")
        if name.startswith("part-")
    ]
    part_files.sort(key=lambda name: (int(name.split("-")[1]), len(name), name))
    write_text(
        spark,
        path,
        header.getvalue(),
        then=(f"{temp_dir}/rows/{name}" for name in part_files),
    )
    remove_temporary_folder(spark, temp_dir)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read `write_csv` output as string columns. Use `read_csv_feed` for external files."""
    if not exists(spark, path):
        raise InputError(f"The input {path} does not exist")
    return spark.read.csv(
        literal(path), header=True, escape='"', multiLine=True, nullValue=_NULL
    )


def read_csv_feed(
    spark: SparkSession,
    path: str,
    feed: Feed,
    quarantine: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a feed with its declared types, mapping columns by name and numbering rows from 1.

    Files in a folder are ordered by name, and each is mapped using its own header. Null markers
    become null, missing optional columns are added as null, and blank lines are skipped.
    Undeclared columns pass through as strings, or with `infer_types` as the narrowest type that
    fits all their values. Downstream steps read a materialized columnar copy.

    A record with malformed quoting or too many fields raises an error with its file and line, or
    is written to the `quarantine` folder if one is set. A missing required column always raises.
    """
    return read_csv_exports(spark, path, feed, quarantine, infer_types).drop(
        FILE_COLUMN
    )


def read_csv_exports(
    spark: SparkSession,
    path: str,
    feed: Feed,
    quarantine: str | None = None,
    infer_types: bool = False,
) -> DataFrame:
    """Read a feed like `read_csv_feed`, including each row's source file in `FILE_COLUMN`."""
    read_args = (spark, path, feed, quarantine)
    df, extra_fields = _read_with_shared_header(*read_args) or _read_with_mixed_headers(
        *read_args
    )
    return (
        with_inferred_types(df, [field.name for field in extra_fields])
        if infer_types
        else df
    )


def _read_with_shared_header(
    spark: SparkSession, path: str, feed: Feed, quarantine: str | None
) -> tuple[DataFrame, list[Field]] | None:
    """Read rows and undeclared fields in one pass; None unless all files share a valid header."""
    header, names = sniff_header(spark, path)
    extra_fields = _uniquely_named_fields(
        names[: len(feed.fields)] if feed.leading_only else names, feed
    )
    extended_feed = replace(feed, fields=(*feed.fields, *extra_fields))
    if (layout := _build_layout(names, feed, extended_feed)) is None:
        return None
    scan = TypedScan(spark, path, layout)
    records_df = scan.other_records().withColumn("feed", F.lit(feed.name))
    headers_df = checkpoint(deliveries.header_records(records_df))
    if not headers_df.where(F.col("record_text") != header).isEmpty():
        scan.release()
        return None
    fallback_df = _parse_valid_rows(records_df, headers_df, extended_feed, quarantine)
    scan.release(keep_typed=True)
    return (
        scan.typed_records().toDF(*fallback_df.columns).union(fallback_df),
        extra_fields,
    )


def _build_layout(names: list[str], feed: Feed, extended_feed: Feed) -> Layout | None:
    """Map the declared and undeclared fields in `extended_feed` to their header positions.

    Return None if the fast path cannot be used. This includes single-column files, where a blank
    line is indistinguishable from a record.
    """
    feed_names, extended_names = (
        names[: len(f.fields)] if f.leading_only else names
        for f in (feed, extended_feed)
    )
    is_supported = 1 < len(names) <= MAX_COLUMNS and all(
        f.type in ARROW_TYPES for f in feed.fields
    )
    if not is_supported or any(
        field.header not in feed_names for field in feed.required
    ):
        return None
    fields = (
        (f.type, extended_names.index(f.header) if f.header in extended_names else None)
        for f in extended_feed.fields
    )
    return Layout(len(names), tuple(fields))


def _read_with_mixed_headers(
    spark: SparkSession, path: str, feed: Feed, quarantine: str | None
) -> tuple[DataFrame, list[Field]]:
    """Read rows and undeclared fields in two passes: split into records, then map to columns."""
    scanned_df = scan_splits(spark, path)
    records_df = number_records(scanned_df).withColumn("feed", F.lit(feed.name))
    headers_df = checkpoint(deliveries.header_records(records_df))
    extra_fields = _undeclared_fields(headers_df, feed, path)
    valid_df = _parse_valid_rows(
        records_df,
        headers_df,
        replace(feed, fields=(*feed.fields, *extra_fields)),
        quarantine,
    )
    release(scanned_df)
    return valid_df, extra_fields


def _parse_valid_rows(
    records_df: DataFrame, headers_df: DataFrame, feed: Feed, quarantine: str | None
) -> DataFrame:
    classified_df = deliveries.classify_records(records_df, [feed], headers_df)
    rejection_details = F.when(
        F.isnotnull("reason"), F.struct(*deliveries.QUARANTINE_COLUMNS)
    )
    data_df = classified_df.where(~F.col("status").isin("header", "blank"))
    data_df = data_df.withColumns(
        {FILE_COLUMN: F.col("file_name"), _REJECTED: rejection_details}
    )
    parsed_df = spool(
        deliveries.bind_fields(data_df, feed, "row_id", FILE_COLUMN, _REJECTED)
    )
    is_valid = F.isnull(f"{_REJECTED}.reason")
    _quarantine_or_raise(
        parsed_df.where(~is_valid).select(f"{_REJECTED}.*"), quarantine
    )
    return parsed_df.where(is_valid).drop(_REJECTED)


def _undeclared_fields(headers_df: DataFrame, feed: Feed, path: str) -> list[Field]:
    """Validate every header and return uniquely named fields for the undeclared columns.

    Regardless of the file count, only one header (the first invalid one, if any) and the distinct
    column names are collected to the driver.
    """
    names = parse_header("record_text")
    required = [field.header for field in feed.required]
    names = F.slice(names, 1, len(feed.fields)) if feed.leading_only else names
    names_df = headers_df.select(
        "file_name", F.coalesce(names, F.array()).alias("names")
    )
    has_required = F.size(F.array_except(F.lit(required), "names")) == 0
    known_headers = ["", *(field.header for field in feed.fields)]
    undeclared_df = names_df.select("file_name", F.posexplode("names")).where(
        ~F.col("col").isin(known_headers)
    )
    first_seen_df = undeclared_df.groupBy("col").agg(
        F.min(F.struct("file_name", "pos")).alias("place")
    )
    header_to_check, extra_columns = run_concurrently(
        headers_df.sparkSession,
        names_df.orderBy(has_required, "file_name").first,
        first_seen_df.collect,
    )
    file_name, header = header_to_check or (path, [])
    require_columns(header, required, file_name)
    return _uniquely_named_fields(
        (row.col for row in sorted(extra_columns, key=lambda row: row.place)), feed
    )


def _uniquely_named_fields(headers: Iterable[str], feed: Feed) -> list[Field]:
    """Create a field for each undeclared column, prefixing `extra_` to resolve name collisions."""
    known_headers = {"", *(field.header for field in feed.fields)}
    used_names = {
        "row_id",
        FILE_COLUMN,
        _REJECTED,
        *(field.name for field in feed.fields),
    }
    extra_fields = []
    for header in dict.fromkeys(
        header for header in headers if header not in known_headers
    ):
        name = header
        while name.lower() in used_names:
            name = f"extra_{name}"
        used_names.add(name.lower())
        extra_fields.append(Field(name, heading=header, required=False))
    return extra_fields


def _quarantine_or_raise(rejected_df: DataFrame, quarantine: str | None) -> None:
    first_error_expr = F.min(F.struct("file_name", "first_line", "reason"))
    count, first_error = rejected_df.agg(F.count("*"), first_error_expr).first()
    if count and quarantine:
        deliveries.quarantine(rejected_df, f"{quarantine}/{rejected_df.first().feed}")
    elif count:
        raise InputError(
            f"{first_error.file_name}, line {first_error.first_line}: {first_error.reason}. Unreadable records in "
            f"all: {count}. Repair them, or name a quarantine folder to set them aside."
        )
