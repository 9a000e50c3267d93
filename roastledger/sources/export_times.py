"""Infer the timestamp format of each export, for jobs that enable `infer_times`."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.csv_text import WRITER_OPTIONS
from roastledger.functions.text import quoted
from roastledger.operators.time_inference import InferredTimes, infer_times, tally_votes
from roastledger.settings import Settings
from roastledger.sources.csv_files import FILE_COLUMN
from roastledger.sources.deliveries import quarantine
from roastledger.sources.feeds import Feed, InputError

log = logging.getLogger(__name__)


def with_export(df: DataFrame, default_name: str = "") -> DataFrame:
    """Identify each row's export in `FILE_COLUMN`.

    Keeps the CSV file name if present, falling back to `loaded_on` and then `default_name`.
    """
    if FILE_COLUMN in df.columns:
        return df
    export_col = (
        F.col("loaded_on") if "loaded_on" in df.columns else F.lit(default_name)
    )
    return df.withColumn(FILE_COLUMN, export_col.cast("string"))


def tally_parts(parts: Sequence[DataFrame], settings: Settings) -> list[DataFrame]:
    """Run `tally_votes` on each part of an input that needs timestamp inference."""
    formats = settings.window.time_forms
    parts_to_infer = (part for part in parts if needs_time_inference(part, settings))
    return [
        tally_votes(part, F.col(FILE_COLUMN), stated_forms=formats)
        for part in parts_to_infer
    ]


def with_standard_times(
    df: DataFrame,
    feed: Feed,
    settings: Settings,
    vote_counts_df: DataFrame | None = None,
    into: str = "created_at",
) -> DataFrame:
    """Write `created_at` to column `into`, normalized to an ISO string if `infer_times` is enabled.

    Values that fail to parse become null. `FILE_COLUMN` identifies each row's export and is dropped.
    If `df` holds only part of its exports, pass `vote_counts_df` for the full exports. Rows with an
    ambiguous day/month order fail the job unless a quarantine is configured.
    """
    if into != "created_at":
        df = df.withColumn(into, F.col("created_at"))
    if not needs_time_inference(df, settings):
        return df.drop(FILE_COLUMN)
    export_col = F.col(FILE_COLUMN)
    formats = settings.window.time_forms
    inferred = infer_times(
        df, export_col, stated_forms=formats, column=into, tally=vote_counts_df
    )
    rejected_df = (
        inferred.refused if into == "created_at" else inferred.refused.drop(into)
    )
    reject_ambiguous(
        inferred._replace(refused=rejected_df), feed, export_col, settings.quarantine
    )
    parsed_df = inferred.rows.toDF(*df.columns, "_day_order").drop(
        "_day_order", FILE_COLUMN
    )
    return parsed_df.withColumn(into, F.col(into).cast("string"))


def needs_time_inference(df: DataFrame, settings: Settings) -> bool:
    """Return whether `infer_times` is enabled and `created_at` is a string column."""
    return settings.infer_times and ("created_at", "string") in df.dtypes


def reject_ambiguous(
    inferred: InferredTimes,
    feed: Feed,
    export_col: Column,
    quarantine_folder: str | None,
) -> None:
    """Quarantine each ambiguous row once with its raw text, or raise if there is no quarantine."""
    min_ambiguous_export = F.min(F.when(F.col("refused_lines") > 0, F.col("export")))
    totals = (F.zeroifnull(F.sum(name)) for name in ("refused_lines", "unread_lines"))
    num_rejected, num_unparsed, example_export = inferred.report.agg(
        *totals, min_ambiguous_export
    ).first()
    log.info(
        "Times of %s: %d lines unread, %d of them refused",
        feed.name,
        num_unparsed,
        num_rejected,
    )
    if not num_rejected:
        return
    if quarantine_folder is None:
        raise InputError(
            f"Nothing in the export {example_export} shows whether the day or the month comes first. Lines "
            f"in doubt: {num_rejected}. State the time form, or name a quarantine folder to go on."
        )
    data_cols = [
        quoted(name) for name in inferred.refused.drop("row_id", FILE_COLUMN).columns
    ]
    records = inferred.refused.select(
        *(
            F.lit(feed.name).alias("feed"),
            export_col.cast("string").alias("file_name"),
            "row_id",
        ),
        F.lit(None).cast("long").alias("first_line"),
        F.to_csv(F.struct(*data_cols), WRITER_OPTIONS).alias("record_text"),
        *(
            F.lit("refused").alias("status"),
            F.lit("ambiguous day order").alias("reason"),
        ),
    )
    quarantine(records, f"{quarantine_folder}/{feed.name}")
