"""Deduplicate rows by key using an ordering column.

These operators use aggregations rather than window functions, so partial aggregation reduces a
hot key to one row per task before the shuffle. Null keys form one group.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Return the row with the lowest `order_by` for each key."""
    return _deduplicate(df, keys, order_by, F.min_by)


def keep_last(
    df: DataFrame, keys: Sequence[str], order_by: str = "row_id"
) -> DataFrame:
    """Return the row with the highest `order_by` for each key."""
    return _deduplicate(df, keys, order_by, F.max_by)


def flag_duplicates(df: DataFrame, key: str, order_by: str = "row_id") -> DataFrame:
    """Add a `repeated` flag that is true if a row with a lower `order_by` has the same key."""
    duplicate_keys = (
        df.groupBy(key)
        .agg(F.min(order_by).alias("_first"), F.count("*").alias("_rows"))
        .where(F.col("_rows") > 1)
        .drop("_rows")
    )
    return (
        lookup_join(df, duplicate_keys, [key], spread_by=[order_by], match_nulls=True)
        .withColumn(
            "repeated", F.coalesce(F.col(order_by) > F.col("_first"), F.lit(False))
        )
        .drop("_first")
    )


def _deduplicate(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    agg_func: Callable[[str, str], Column],
) -> DataFrame:
    agg_exprs = [
        agg_func(name, order_by).alias(name) for name in df.columns if name not in keys
    ]
    return df.groupBy(*keys).agg(*agg_exprs)
