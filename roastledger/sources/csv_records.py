"""Split CSV files into records in parallel, with multiple tasks per file and no dropped lines.

Lines end in LF or CRLF. If the text from the start of a record to some line ending is well-formed
CSV, it forms one record. Otherwise its first line alone is treated as a malformed record.

Files are read once. Each scan task assembles and ranks the records in its own splits, and
summarizes each split's effect on the quote state: unchanged, set or toggled. Chaining the summaries
gives each split its initial state and record offset. Only fragments of records that cross a split
boundary are shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from roastledger.functions.csv_text import (
    parse_header,
    is_valid_record,
    has_unclosed_quote,
)
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals
from roastledger.sources.csv_columns import Layout
from roastledger.sources.csv_splits import SCAN_SCHEMA, settle_splits
from roastledger.sources.feeds import InputError
from roastledger.sources.folders import exists, literal
from roastledger.sources.scratch import checkpoint, release, spool

_SPLIT_KEYS = ["file_name", "split"]


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read raw CSV records from a file or directory tree, dropping any leading byte-order mark.

    `record_no` and `first_line` are 1-based within each `file_name`. `record_text` is the original
    text without its final line ending. `row_id` is sequential across files in name order and does
    not count each file's first record. A record starts on line `split_line` of the split at byte
    offset `split`. The path is treated literally, never as a glob pattern.
    """
    return number_records(scan_splits(spark, path))


def scan_splits(spark: SparkSession, path: str) -> DataFrame:
    """Scan the files once and materialize each split's records, fragments and summary."""
    return spool(
        _lines(spark, path).mapInArrow(settle_splits, from_arrow_schema(SCAN_SCHEMA))
    )


class TypedScan:
    """A variant of `scan_splits` that parses regular records into typed columns during the scan.

    Assumes every file has the given layout. Only `other_records`, including headers, remain text.
    """

    def __init__(self, spark: SparkSession, path: str, layout: Layout) -> None:
        schema = from_arrow_schema(layout.schema)
        self._scanned = spool(
            _lines(spark, path).mapInArrow(layout.type_splits, schema)
        )
        self._pieces = spool(
            self._scanned.where(F.isnull("rank")).select("split_id", "piece.*")
        )
        self._splits = checkpoint(_link_splits(self._pieces, "split_id"))

    def other_records(self) -> DataFrame:
        """Return the unparsed records in the format of `read_records`."""
        return _number_pieces(self._pieces.drop("split_id"), self._splits)

    def typed_records(self) -> DataFrame:
        """Return `row_id`, `file_name` and then the layout's fields for each regular record."""
        typed_df = self._scanned.where(F.isnotnull("rank")).drop("piece")
        rank = F.col("rank") + F.when(F.col("continued"), F.col("shift")).otherwise(0)
        joined_df = lookup_join(
            typed_df, self._splits, ["split_id"], spread_by=["rank"]
        )
        field_names = typed_df.drop("split_id", "rank", "shift").columns
        return joined_df.select(_row_id(rank), "file_name", *field_names)

    def release(self, keep_typed: bool = False) -> None:
        """Free the storage for unparsed records and, unless `keep_typed` is set, typed records."""
        release(self._pieces, *([] if keep_typed else [self._scanned]))


def sniff_header(spark: SparkSession, path: str) -> tuple[str, list[str]]:
    """Return the first line scanned, usually a file header, and the column names parsed from it."""
    line = _strip_line_ending(F.col("text"))
    text, names = _lines(spark, path).select(line, parse_header(line)).first() or (
        "",
        None,
    )
    return text, names or []


def _lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the files as lines, each with its split offset and quote state flags.

    `opens`: the line leaves a quote open when parsed from the start of a record. `closes`: when
    parsed from inside a quote, it completes the record (true), makes it malformed (false) or leaves
    it open (null).
    """
    if not exists(spark, path):
        raise InputError(f"The input {path} does not exist")
    line = _strip_line_ending(F.col("value"))
    has_quote = F.col("value").contains('"')
    in_quote = F.concat(F.lit('"'), line)
    return spark.read.text(
        literal(path), lineSep="\n", recursiveFileLookup=True
    ).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("split"),
        F.col("value").alias("text"),
        (has_quote & has_unclosed_quote(line)).alias("opens"),
        F.when(
            has_quote & ~has_unclosed_quote(in_quote), is_valid_record(in_quote)
        ).alias("closes"),
    )


def number_records(scan_df: DataFrame) -> DataFrame:
    """Convert `scan_splits` output into numbered records in the format of `read_records`."""
    return _number_pieces(scan_df, _link_splits(scan_df))


def _number_pieces(scan_df: DataFrame, splits_df: DataFrame) -> DataFrame:
    fragments_df = scan_df.where(F.isnotnull("split_line")).drop("summary")
    rank = F.least(_column_for_split_case("rank"), "records")
    is_partial = _column_for_split_case("is_part") | (
        F.col("runs_on") & (rank == F.col("records"))
    )
    numbered_df = lookup_join(
        fragments_df, splits_df, _SPLIT_KEYS, "inner", spread_by=["split_line"]
    ).select(
        _row_id(rank),
        *(*_SPLIT_KEYS, "split_line"),
        (F.col("records_before") + rank).alias("record_no"),
        (F.col("lines_before") + F.col("split_line")).alias("first_line"),
        "text",
        (F.col("unsettled") & is_partial).alias("is_part"),
    )
    start_cols = [
        F.min_by(name, "first_line").alias(name) for name in ("split", "split_line")
    ]
    sorted_parts = F.sort_array(F.collect_list(F.struct("first_line", "text")))["text"]
    merged_df = (
        numbered_df.where("is_part")
        .groupBy("row_id", "file_name", "record_no")
        .agg(
            *start_cols,
            F.min("first_line").alias("first_line"),
            sorted_parts.alias("parts"),
        )
        .withColumn("text", F.array_join("parts", "\n"))
    )
    records = (
        numbered_df.where(~F.col("is_part"))
        .drop("is_part")
        .unionByName(merged_df.drop("parts"))
    )
    return records.withColumn("record_text", _strip_line_ending(F.col("text"))).drop(
        "text"
    )


def _row_id(rank: Column) -> Column:
    return (F.col("rows_through") - F.col("records") + rank).alias("row_id")


def _strip_line_ending(text: Column) -> Column:
    return F.when(text.endswith("\r"), F.left(text, F.length(text) - 1)).otherwise(text)


def _column_for_split_case(name: str) -> Column:
    return F.when(F.col("continued"), F.col(f"{name}_continued")).otherwise(
        F.col(f"{name}_fresh")
    )


def _link_splits(scan_df: DataFrame, *extra_cols: str) -> DataFrame:
    """Compute each split's line and record offsets and its boundary flags.

    `continued` marks a record carried over from the previous split, and `runs_on` marks one that
    extends into the next.
    """
    summaries_df = scan_df.where(F.isnull("split_line")).select(
        *_SPLIT_KEYS, *extra_cols, "summary.*"
    )
    file_window = Window.partitionBy("file_name").orderBy("split")
    open_if_fresh = F.col("ends_open_fresh")
    open_if_continued = F.col("ends_open_continued")
    reset_state = F.when(
        open_if_fresh == open_if_continued, open_if_fresh.cast("int") + F.col("flips")
    )
    ends_open = (
        F.zeroifnull(F.last(reset_state, True).over(file_window)) + F.col("flips")
    ) % 2 == 1
    closes_later = (
        F.expr("lead(first_closes) IGNORE NULLS").over(file_window).eqNullSafe(True)
    )
    continuation_lines = F.when(F.col("runs_on"), F.col("tail_lines")).otherwise(0)
    splits_df = (
        summaries_df.withColumn(
            "flips", F.count_if(open_if_fresh & ~open_if_continued).over(file_window)
        )
        .withColumn("runs_on", ends_open & closes_later)
        .withColumn("continued", F.lag("runs_on", 1, False).over(file_window))
        .withColumn("records", _column_for_split_case("records") - continuation_lines)
    )
    offset_cols = [
        (F.sum(name).over(file_window) - F.col(name)).alias(f"{name}_before")
        for name in ("lines", "records")
    ]
    splits_df = splits_df.select(
        *_SPLIT_KEYS, *extra_cols, "continued", "runs_on", "records", *offset_cols
    )
    data_row_count = F.col("records") - (F.col("split") == 0).cast("int")
    return running_totals(
        splits_df, _SPLIT_KEYS, {"rows_through": data_row_count}
    ).drop("rows_through_overall")
