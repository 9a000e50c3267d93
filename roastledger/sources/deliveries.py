"""Validate and parse delivered CSV files, represented as one row per raw record.

Each file has its own header, column order and quoting, any of which may be invalid. Files whose
header does not match the feed schema are rejected, malformed records are quarantined, and all
other records are processed normally.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.functions.csv_text import parse_header, split_record, unquote
from roastledger.functions.evaluation import evaluate_once
from roastledger.operators.dedup import keep_first
from roastledger.operators.lookup import lookup_join
from roastledger.sources.csv_records import read_records
from roastledger.sources.feeds import DELIVERIES, FEEDS, Feed
from roastledger.sources.parallel import parallel_map
from roastledger.sources.tables import BatchTable

FILE_KEYS = ("feed", "file_name")
STATUSES = ("good", "blank", "malformed", "refused")
QUARANTINE_COLUMNS = (
    *FILE_KEYS,
    "row_id",
    "first_line",
    "record_text",
    "status",
    "reason",
)


def read_files(spark: SparkSession, paths: Mapping[str, str]) -> DataFrame:
    """Run `read_records` on each feed's path and union the results with a `feed` column."""

    def read_feed(feed_name: str) -> DataFrame:
        return read_records(spark, paths[feed_name]).withColumn(
            "feed", F.lit(feed_name)
        )

    return reduce(DataFrame.unionByName, parallel_map(spark, read_feed, list(paths)))


def header_records(records: DataFrame) -> DataFrame:
    """Filter `read_files` output to header records, checking only the start of each file."""
    return records.where((F.col("split") == 0) & (F.col("split_line") == 1))


def recover(records: DataFrame, quarantine_folder: str) -> DataFrame:
    """Return all `read_files` records with unquoted `fields` and `status`; quarantine invalid ones.

    `fields` is null for an empty or unparseable record.
    """
    classified_df = classify_records(records, headers=header_records(records))
    quarantine(classified_df, quarantine_folder)
    fields = F.when(F.col("record_text") != "", F.transform("fields", unquote)).alias(
        "fields"
    )
    return classified_df.select(
        *FILE_KEYS, "record_no", "first_line", "record_text", fields, "status"
    )


def classify_records(
    records: DataFrame, feeds: Sequence[Feed] = FEEDS, headers: DataFrame | None = None
) -> DataFrame:
    """Assign each record a `status`: `header` or one of `STATUSES`.

    Invalid records also get a `reason`. `fields` holds the raw field values, and `positions` holds
    the position in the file of each field the feed declares. Pass `headers` if already known.
    """
    columns = ("row_id", *FILE_KEYS, "record_text")
    if headers is None:
        headers = keep_first(DELIVERIES.check(records).select(*columns), FILE_KEYS)
    # Only records read from raw files have record and line numbers.
    location_cols = [
        name if name in records.columns else F.lit(None).cast("long").alias(name)
        for name in ("record_no", "first_line")
    ]
    records = records.select(*columns, *location_cols)
    joined_df = lookup_join(
        records, _build_file_layouts(headers, feeds), FILE_KEYS, spread_by=["row_id"]
    )
    reason = (
        F.when(F.col("row_id") == F.col("header_row_id"), None)
        .when(F.col("refusal").isNotNull(), F.col("refusal"))
        .when(F.col("record_text").isNull(), None)
        .when(F.col("fields").isNull(), "broken quoting")
        .when(F.size("fields") > F.col("most_fields"), "more fields than the header")
    )
    status = (
        F.when(F.col("row_id") == F.col("header_row_id"), "header")
        .when(F.col("refusal").isNotNull(), "refused")
        .when(F.col("reason").isNotNull(), "malformed")
        .when(F.col("record_text") != "", "good")
        .otherwise("blank")
    )
    return (
        joined_df.withColumn(
            "fields", evaluate_once(split_record(F.col("record_text")))
        )
        .withColumn("reason", reason)
        .withColumn("status", status)
    )


def _build_file_layouts(headers: DataFrame, feeds: Sequence[Feed]) -> DataFrame:
    """Return one row per file with its header's column layout and any rejection reason."""
    names = F.col("names")
    layout = F.coalesce(
        *(F.when(F.col("feed") == f.name, _layout_struct(names, f)) for f in feeds)
    )
    return (
        headers.withColumn("names", parse_header("record_text"))
        .withColumn("layout", layout)
        .select(
            *FILE_KEYS,
            F.col("row_id").alias("header_row_id"),
            *("layout.positions", "layout.most_fields"),
            F.when(F.col("layout").isNull(), "unknown feed")
            .when(names.isNull(), "unreadable header")
            .when(
                F.col("layout.missing") != "",
                F.concat(F.lit("header lacks "), "layout.missing"),
            )
            .alias("refusal"),
        )
    )


def _layout_struct(names: Column, feed: Feed) -> Column:
    max_fields = F.lit(None).cast("int") if feed.leading_only else F.size(names)
    if feed.leading_only:
        names = F.slice(names, 1, len(feed.fields))
    missing = F.array_except(F.lit([field.header for field in feed.required]), names)
    return F.struct(
        F.array(*(F.array_position(names, f.header) for f in feed.fields)).alias(
            "positions"
        ),
        max_fields.alias("most_fields"),
        F.array_join(missing, ", ").alias("missing"),
    )


def file_report(classified_df: DataFrame) -> DataFrame:
    """Return one row per file with an `accepted` flag and record counts by status."""
    return classified_df.groupBy(*FILE_KEYS).agg(
        F.bool_and(F.col("refusal").isNull()).alias("accepted"),
        *(
            F.count_if(F.col("status") == status).alias(f"{status}_records")
            for status in STATUSES
        ),
    )


def bind_fields(classified_df: DataFrame, feed: Feed, *kept: str) -> DataFrame:
    """Select the `kept` columns, followed by the feed's fields parsed to their declared types.

    All fields of a record are unquoted in one expression. Unquoting each field separately would
    make the generated method too large for the JVM to compile.
    """
    names = [f"_field_{i}" for i in range(len(feed.fields))]
    indices = ((F.get("positions", i) - 1).cast("int") for i in range(len(names)))
    unquoted = F.when(
        F.col("record_text").contains('"'), F.transform("fields", unquote)
    )
    return (
        classified_df.withColumn("fields", unquoted.otherwise(F.col("fields")))
        .select(
            *kept,
            *(
                F.get("fields", index).alias(name)
                for index, name in zip(indices, names)
            ),
        )
        .select(
            *kept,
            *(field.parse(F.col(name)) for field, name in zip(feed.fields, names)),
        )
    )


def typed_records(classified_df: DataFrame, feed: Feed) -> DataFrame:
    """Return a feed's valid records with `row_id`, `file_name` and its declared, typed fields."""
    valid_df = classified_df.where(
        (F.col("feed") == feed.name) & (F.col("status") == "good")
    )
    return bind_fields(valid_df, feed, "row_id", "file_name")


def rejected_records(classified_df: DataFrame) -> DataFrame:
    """Return the `malformed` and `refused` records with their rejection reasons."""
    return classified_df.where(F.isnotnull("reason")).select(*QUARANTINE_COLUMNS)


def quarantine(classified_df: DataFrame, folder: str) -> None:
    """Append rejected records to the table in `folder`, skipping those already quarantined."""
    rejected_df = rejected_records(classified_df)
    table = BatchTable(classified_df.sparkSession, folder)
    quarantined_df = table.read() if table.batches() else None
    table.append(table.next_batch(), exclude_quarantined(rejected_df, quarantined_df))


def exclude_quarantined(
    rejected_df: DataFrame, quarantined_df: DataFrame | None
) -> DataFrame:
    """Drop records that are already quarantined, matching on feed, file, position and text."""
    if quarantined_df is None:
        return rejected_df
    position = F.coalesce("first_line", "row_id").alias("place")
    join_key = F.struct(*FILE_KEYS, position, "record_text").alias("identity")
    new_df = rejected_df.select("*", join_key).join(
        quarantined_df.select(join_key), "identity", "left_anti"
    )
    return new_df.drop("identity")


def receive(
    records: DataFrame, feeds: Sequence[Feed], quarantine_folder: str
) -> list[DataFrame]:
    """Quarantine the feeds' invalid records and return the typed, valid records for each feed."""
    classified_df = classify_records(
        DELIVERIES.check(records).where(
            F.col("feed").isin([feed.name for feed in feeds])
        ),
        feeds,
    )
    quarantine(classified_df, quarantine_folder)
    return [typed_records(classified_df, feed) for feed in feeds]
