"""Change detection for deliveries that may include previously ingested files.

File names are not enough, since exports are appended to and spreadsheets are overwritten. A store
therefore tracks each file's record count and digest. The digest sums hashes of the records and
their positions, so it can be aggregated in any order and computed for a prefix of a longer file.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.operators.dedup import keep_last
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals
from roastledger.sources.deliveries import (
    FILE_KEYS,
    classify_records,
    exclude_quarantined,
    rejected_records,
)
from roastledger.sources.feeds import DELIVERIES
from roastledger.sources.scratch import checkpoint, spool
from roastledger.sources.tables import TableSet


class Intake(NamedTuple):
    """The new or changed `files`, and their new records `classified` against their headers.

    A file that was only appended to contributes the appended records. A file whose loaded records
    changed is marked `rewritten` and contributes all its records. Unchanged files are omitted.
    """

    files: DataFrame
    classified: DataFrame


class FileRegistry:
    """Manages a store's `files` and `quarantine` tables. Each version appends its own rows."""

    def __init__(self, tables: TableSet):
        self._tables = tables

    def loaded(self) -> DataFrame | None:
        """Return the latest entry for each ingested file, or None before the first ingestion."""
        files_df = self._tables.read_all("files")
        return None if files_df is None else keep_last(files_df, FILE_KEYS, "delivery")

    def quarantined(self) -> DataFrame | None:
        """Return all quarantined records without duplicates, or None before the first ingestion."""
        return self._tables.read_all("quarantine")

    def after_earlier_files(self, records: DataFrame) -> DataFrame:
        """Offset the `row_id` of newly numbered records by the highest one already loaded."""
        files_df = self._tables.read_all("files")
        max_row_id = (
            0
            if files_df is None
            else files_df.agg(F.max("last_row_id")).first()[0] or 0
        )
        return records.withColumn("row_id", F.col("row_id") + max_row_id)

    def take_in(self, records: DataFrame) -> Intake:
        """Diff records in `csv_records` format against the loaded files, without committing."""
        numbered_df = _with_record_numbers(DELIVERIES.check(records))
        files_df = checkpoint(_find_changed_files(numbered_df, self.loaded()))
        joined_df = lookup_join(
            numbered_df,
            files_df.select(*FILE_KEYS, "known"),
            FILE_KEYS,
            spread_by=["row_id"],
        )
        headers = numbered_df.where(F.col("record_no") == 1)
        is_new = F.isnotnull("known") & ~F.col("record_no").between(2, F.col("known"))
        classified_df = spool(
            classify_records(joined_df.where(is_new), headers=headers)
        )
        file_status_df = classified_df.where(F.col("status") == "header")
        file_status_df = file_status_df.select(
            *FILE_KEYS, F.isnull("refusal").alias("accepted")
        )
        return Intake(
            files_df.drop("known").join(file_status_df, list(FILE_KEYS)), classified_df
        )

    def record(self, intake: Intake, staging_path: str) -> None:
        """Write the file metadata and newly rejected records to the staged version."""
        delivery_number = F.lit(self._tables.next_number())
        intake.files.withColumn("delivery", delivery_number).write.parquet(
            f"{staging_path}/files"
        )
        rejected_df = exclude_quarantined(
            rejected_records(intake.classified), self.quarantined()
        )
        rejected_df.write.parquet(f"{staging_path}/quarantine")


def _with_record_numbers(records: DataFrame) -> DataFrame:
    if "record_no" in records.columns:
        return records
    ranked_df = running_totals(records, [*FILE_KEYS, "row_id"], {"record_no": F.lit(1)})
    counts_df = running_totals(
        records.groupBy(*FILE_KEYS).count(), FILE_KEYS, {"through": F.col("count")}
    )
    offsets_df = counts_df.select(
        *FILE_KEYS, (F.col("through") - F.col("count")).alias("before")
    )
    joined_df = lookup_join(ranked_df, offsets_df, FILE_KEYS, spread_by=["row_id"])
    record_no = (F.col("record_no") - F.col("before")).alias("record_no")
    return spool(joined_df.select("row_id", *FILE_KEYS, "record_text", record_no))


def _find_changed_files(
    numbered_df: DataFrame, loaded_df: DataFrame | None
) -> DataFrame:
    """Return new or changed files with their updated record counts and digests.

    `known` is the number of leading records that are already loaded and can be skipped.
    """
    if loaded_df is None:
        null_state = F.lit(None).cast(
            "struct<records: long, digest: decimal(38), accepted: boolean>"
        )
        joined_df = numbered_df.withColumn("earlier", null_state)
    else:
        previous_df = loaded_df.select(
            *FILE_KEYS, F.struct("records", "digest", "accepted").alias("earlier")
        )
        joined_df = lookup_join(
            numbered_df, previous_df, FILE_KEYS, spread_by=["row_id"]
        )

    def compute_digest(condition: Column) -> Column:
        return F.sum(
            F.when(
                condition, F.xxhash64("record_no", "record_text").cast("decimal(38)")
            )
        )

    prefix_matches = compute_digest(
        F.col("record_no") <= F.col("earlier.records")
    ) == F.col("earlier.digest")
    files_df = joined_df.groupBy(*FILE_KEYS, "earlier").agg(
        F.min("row_id").alias("first_row_id"),
        F.max("row_id").alias("last_row_id"),
        F.count("*").alias("records"),
        compute_digest(F.lit(True)).alias("digest"),
        F.when(prefix_matches, F.col("earlier.records")).otherwise(0).alias("known"),
        (F.col("earlier.accepted") & ~prefix_matches)
        .eqNullSafe(True)
        .alias("rewritten"),
    )
    return files_df.where(F.col("records") > F.col("known")).drop("earlier")
