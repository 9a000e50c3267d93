"""Column helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from roastledger.functions.text import quoted
from roastledger.llm.arrays import get_offsets, iter_chunks

# Tasks process each Arrow batch in chunks of this many bytes to bound memory usage.
PORTION_SIZE = 1 << 20


def text_or_empty(text: Column | str = "text") -> Column:
    return F.coalesce(text, F.lit(""))


def sanitize_utf8(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(text_or_empty(text))


def temp_column_names(df: DataFrame, *names: str) -> list[str]:
    """Return temporary column names that do not collide with the columns of `df`."""
    prefix = "_"
    while any(column.startswith(prefix) for column in df.columns):
        prefix += "_"
    return [prefix + name for name in names]


def join_key(schema: str, *fields: Column | str) -> Column:
    """Build a null-safe struct join key.

    Its fields are nullable, as they are after a Parquet round trip, so the join needs no cast.
    """
    return F.struct(*fields).cast(f"struct<{schema}>")


def map_text_to_number(
    text: Column,
    func: Callable[[pa.Array], np.ndarray],
    return_type: str,
    chunk_size: int = PORTION_SIZE,
) -> Column:
    """Apply `func`, which maps an array of non-null strings to numbers, as an Arrow UDF."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        chunks = iter_chunks(get_offsets(texts), chunk_size)
        return pa.array(np.concatenate([func(texts[chunk]) for chunk in chunks]))

    # Make the result non-nullable, or a join on it would rerun the UDF just to filter out nulls.
    return F.coalesce(F.arrow_udf(apply_in_chunks, return_type)(text), F.lit(0))


def convert_column(
    df: DataFrame,
    input_col: str,
    output_col: str,
    return_type: DataType,
    func: Callable[[pa.Array], pa.Array],
    chunk_size: int = PORTION_SIZE,
) -> DataFrame:
    """Replace a string or array column with the output of `func`. Other columns pass through."""
    passthrough_cols = df.drop(input_col, output_col).columns
    # Use temporary positional names, because `mapInArrow` mishandles dots and backticks in names.
    temp_names = [f"c{i}" for i in range(len(passthrough_cols) + 1)]
    df = df.select(*map(quoted, passthrough_cols), input_col).toDF(*temp_names)

    def apply_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_chunks(get_offsets(batch.columns[-1]), chunk_size):
                *passthrough, values = batch[chunk].columns
                yield pa.record_batch([*passthrough, func(values)], temp_names)
            # A reused worker would otherwise retain the memory of its largest batch indefinitely.
            pa.default_memory_pool().release_unused()

    schema = StructType([*df.schema[:-1], StructField(temp_names[-1], return_type)])
    return df.mapInArrow(apply_in_chunks, schema).toDF(*passthrough_cols, output_col)
