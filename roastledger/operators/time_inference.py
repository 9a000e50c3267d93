"""Timestamp parsing with format inference.

A string's pattern determines its format, except for day/month order: 3/5/2016 could be in March
or May. The order is a property of the export, so it is inferred by majority vote: a value that is
valid in only one order counts towards that order. On a tie, the ambiguous rows are rejected.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import evaluate_once
from roastledger.functions.text import quoted
from roastledger.functions.times import (
    parse_with_format,
    parse_wall_time,
    extract_time_parts,
    time_from_parts,
)
from roastledger.operators.lookup import lookup_join
from roastledger.sources.scratch import checkpoint

# Date formats recognised in addition to ISO, each with an optional time of day.
_DATE_FORMATS = (
    *("M/D/YYYY", "M/D/YY", "M-D-YYYY", "M.D.YYYY", "YYYY-M-D", "YYYY/M/D"),
    *(
        "D MMM YYYY",
        "D MMMM YYYY",
        "D-MMM-YYYY",
        "D-MMM-YY",
        "MMM D, YYYY",
        "MMMM D, YYYY",
    ),
)
COMMON_FORMATS = tuple(
    f"{date_format}[ H:MM[:SS][ AM]]" for date_format in _DATE_FORMATS
)

_STANDARD_SLASH_FORMAT = "M/D/YYYY[ H:MM]"
_AMBIGUOUS_ORDER_PATTERN = re.compile(r"MM?\WDD?\W")
_ORDERS = ("month_first", "day_first")


class InferredTimes(NamedTuple):
    """`rows` has all rows with parsed timestamps and their export's `day_order`; `refused` has the
    original rows left unparsed due to an ambiguous order; `report` has one row per export.
    """

    rows: DataFrame
    refused: DataFrame
    report: DataFrame


def infer_times(
    df: DataFrame,
    export: Column,
    formats: Sequence[str] = COMMON_FORMATS,
    stated_forms: Sequence[str] = (),
    column: str = "created_at",
    tally: DataFrame | None = None,
) -> InferredTimes:
    """Parse a string column as timestamps, inferring the day/month order for each `export`.

    Any of the `formats` that starts with a numeric month and day is tried in both orders. The
    explicit formats in `stated_forms` take precedence and are excluded from the vote. `day_order`
    is `month_first`, `day_first`, `ambiguous` or, if no value depends on it, `none`. Values that
    are unparseable or invalid in their export's order become null. The report includes
    `line_count`, `month_first_votes`, `day_first_votes`, `refused_lines` and total `unread_lines`.

    Votes are counted in one aggregation, and only the result is joined back to the rows. If `df`
    contains partial exports, pass the `tally` of the full exports; the report then describes those.
    """
    candidates = _with_parse_candidates(
        df.withColumn("_export", export), F.col(column), formats, stated_forms
    )
    month_first, day_first = (F.isnotnull(f"_{order}") for order in _ORDERS)
    report = checkpoint(
        resolve_day_order(_tally(candidates) if tally is None else tally)
    )

    day_orders = report.select("export", "day_order").toDF("_export", "_order")
    resolved = lookup_join(
        candidates, day_orders, ["_export"], spread_by=["row_id"], match_nulls=True
    )
    times_by_order = (
        F.when(F.col("_order") == order, F.col(f"_{order}")) for order in _ORDERS
    )
    parsed = resolved.withColumn(column, F.coalesce("_certain", *times_by_order))
    rejected = resolved.where(
        (F.col("_order") == "ambiguous") & (month_first | day_first)
    )
    input_cols = list(map(quoted, df.columns))
    return InferredTimes(
        parsed.select(*input_cols, F.col("_order").alias("day_order")),
        rejected.select(input_cols),
        report,
    )


def tally_votes(
    df: DataFrame,
    export: Column,
    formats: Sequence[str] = COMMON_FORMATS,
    stated_forms: Sequence[str] = (),
    column: str = "created_at",
) -> DataFrame:
    """Count day/month order votes per `export`. Counts are additive across parts of an export."""
    with_export = df.withColumn("_export", export)
    return _tally(
        _with_parse_candidates(with_export, F.col(column), formats, stated_forms)
    )


def merge_tallies(*tallies: DataFrame) -> DataFrame:
    """Merge tallies by summing their counts per export."""
    combined = reduce(DataFrame.unionByName, tallies)
    sums = (F.sum(name).alias(name) for name in combined.drop("export").columns)
    return combined.groupBy("export").agg(*sums)


def overturned(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each `export` whose values in the `before` tally parse differently under `after`."""
    previous = (
        resolve_day_order(before)
        .where(F.col("day_order") != "none")
        .select("export", "day_order")
    )
    combined = previous.union(resolve_day_order(after).select(previous.columns))
    order_counts = combined.groupBy("export").agg(
        F.count_distinct("day_order").alias("orders")
    )
    return order_counts.where(F.col("orders") > 1).select("export")


def explode_candidate_times(
    df: DataFrame,
    column: str,
    formats: Sequence[str] = COMMON_FORMATS,
    stated_forms: Sequence[str] = (),
) -> DataFrame:
    """Emit one row per possible timestamp in either day/month order, or null if there is none."""
    candidates = _with_parse_candidates(df, F.col(column), formats, stated_forms)
    times = F.array_distinct(
        F.array_compact(F.array("_certain", "_month_first", "_day_first"))
    )
    return candidates.withColumn(column, F.explode_outer(times)).select(
        *map(quoted, df.columns)
    )


def _with_parse_candidates(
    df: DataFrame, text: Column, formats: Sequence[str], stated_forms: Sequence[str]
) -> DataFrame:
    """Parse `text` into `_certain`, or into `_month_first` and `_day_first` if it is ambiguous."""
    ambiguous_formats = [
        _STANDARD_SLASH_FORMAT,
        *filter(_AMBIGUOUS_ORDER_PATTERN.match, formats),
    ]
    iso_time = F.when(~text.contains("/"), parse_wall_time(text))
    known_time = F.coalesce(
        *(parse_with_format(text, fmt) for fmt in stated_forms), iso_time
    )

    def extract_parts(candidate_formats: Sequence[str], condition: Column) -> Column:
        parts = F.coalesce(
            *(extract_time_parts(text, fmt) for fmt in candidate_formats), F.lit(None)
        )
        return evaluate_once(F.when(condition, parts.cast("array<string>")))

    unambiguous_formats = [fmt for fmt in formats if fmt not in ambiguous_formats]
    return (
        df.withColumn("_known", evaluate_once(known_time))
        .withColumn("_open", extract_parts(ambiguous_formats, F.isnull("_known")))
        .withColumn(
            "_closed",
            extract_parts(unambiguous_formats, F.isnull("_known") & F.isnull("_open")),
        )
        .withColumns(
            {
                "_certain": F.coalesce("_known", time_from_parts(F.col("_closed"))),
                "_month_first": time_from_parts(F.col("_open")),
                "_day_first": time_from_parts(F.col("_open"), swapped=True),
            }
        )
    )


def _tally(candidates: DataFrame) -> DataFrame:
    month_first, day_first = (F.isnotnull(f"_{order}") for order in _ORDERS)
    return candidates.groupBy(F.col("_export").alias("export")).agg(
        F.count("*").alias("line_count"),
        F.count_if(month_first & ~day_first).alias("month_first_votes"),
        F.count_if(day_first & ~month_first).alias("day_first_votes"),
        F.count_if(month_first & day_first).alias("either_way"),
        F.count("_certain").alias("certain"),
    )


def resolve_day_order(tally: DataFrame) -> DataFrame:
    """Resolve each export's day/month order from a tally and return the `infer_times` report."""
    month_first, day_first = (F.col(f"{order}_votes") for order in _ORDERS)
    ambiguous_count = month_first + day_first + F.col("either_way")
    is_tied = month_first == day_first
    order = (
        F.when(ambiguous_count == 0, "none")
        .when(is_tied, "ambiguous")
        .when(month_first > day_first, "month_first")
        .otherwise("day_first")
    )
    resolved_count = F.when(is_tied, 0).otherwise(
        F.greatest(month_first, day_first) + F.col("either_way")
    )
    return tally.select(
        *("export", "line_count", month_first, day_first, order.alias("day_order")),
        F.when(is_tied, ambiguous_count).otherwise(0).alias("refused_lines"),
        (F.col("line_count") - F.col("certain") - resolved_count).alias("unread_lines"),
    )
