"""Salting helpers that disambiguate duplicate rows without shuffling all copies to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.text import quoted
from roastledger.llm.columns import temp_column_names
from roastledger.operators.lookup import lookup_join
from roastledger.sources.scratch import spool

# A salt bucket holds at most 2^16 consecutive rows of one input partition.
SALT_BITS = 16


def add_salted_row_number(
    df: DataFrame, keys: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col`, a 1-based row number per non-null key, in arbitrary order.

    Rows are numbered within salt buckets, and only the bucket counts are combined per key. The
    salt assignment is materialized, so a retried task cannot assign rows to different buckets.
    """
    original_cols = list(map(quoted, df.columns))
    salt_col, offset_col, row_id_col = temp_column_names(df, "lane", "before", "place")
    df = spool(df.withColumn(row_id_col, F.monotonically_increasing_id()))
    df = df.withColumn(salt_col, F.shiftright(row_id_col, SALT_BITS))
    bucket_counts = df.groupBy(*keys, salt_col).agg(F.count("*").alias(offset_col))
    bucket_offset = F.sum(offset_col).over(
        Window.partitionBy(*keys).orderBy(salt_col)
    ) - F.col(offset_col)
    local_row_number = F.row_number().over(
        Window.partitionBy(*keys, salt_col).orderBy(row_id_col)
    )
    joined_df = df.join(
        bucket_counts.withColumn(offset_col, bucket_offset).hint("merge"),
        [*keys, salt_col],
    )
    return joined_df.select(
        *original_cols, (F.col(offset_col) + local_row_number).alias(output_col)
    )


def scatter(df: DataFrame, hash_col: str, hot_keys: DataFrame) -> DataFrame:
    """Assign a separate hash to each row whose `hash_col` is in the materialized `hot_keys` table.

    The new hashes depend only on each hot key and its row count, not on the physical data layout.
    """
    if hot_keys.isEmpty():
        return df
    is_hot_col, row_number_col = temp_column_names(df, "listed", "number")
    hot_keys = hot_keys.select(hash_col, F.lit(True).alias(is_hot_col))
    flagged_df = lookup_join(df, hot_keys, [hash_col], spread_by=[hash_col])
    skewed_df, unskewed_df = (
        flagged_df.where(condition).select(*map(quoted, df.columns))
        for condition in (F.col(is_hot_col), F.isnull(is_hot_col))
    )
    numbered_df = add_salted_row_number(skewed_df, [hash_col], row_number_col)
    return unskewed_df.union(
        numbered_df.withColumn(hash_col, F.xxhash64(hash_col, row_number_col)).drop(
            row_number_col
        )
    )
