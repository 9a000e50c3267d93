"""Ranks, running totals and medians over groups that may be too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.sources.scratch import checkpoint


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], top_n: int
) -> DataFrame:
    """Return the first `top_n` rows of each group, with their row number in `place`.

    Spark applies the limit in each map task, so large groups are truncated before the shuffle.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).where(F.col("place") <= top_n)


def _assign_range_buckets(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition the rows into buckets of similar size, with the bucket ID in `_slice`.

    The boundaries come from a random sample, so the result is checkpointed to keep them stable.
    """
    partitioned = df.repartitionByRange(*order_by)
    return checkpoint(partitioned.withColumn("_slice", F.spark_partition_id()))


def running_totals(
    df: DataFrame, order_by: Sequence[Column | str], amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a global running sum for each amount, and its grand total as `<name>_overall`.

    `order_by` must define a total order, and amounts must not be null. An amount of 1 produces
    row numbers. Each range bucket is summed independently, then offset by the totals of the
    preceding buckets. Only those totals, one row per bucket, are processed in a single task.
    """
    bucketed = _assign_range_buckets(df.withColumns(dict(amounts)), order_by)
    preceding_window = Window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    full_window = preceding_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        bucketed.groupBy("_slice")
        .agg(*(F.sum(name).alias(name) for name in amounts))
        .select(
            "_slice",
            *(
                F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"_shift_{name}")
                for name in amounts
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_overall")
                for name in amounts
            ),
        )
    )
    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        bucketed.join(F.broadcast(offsets), "_slice")
        .withColumns(
            {
                name: F.sum(name).over(running_window) + F.col(f"_shift_{name}")
                for name in amounts
            }
        )
        .drop("_slice", *(f"_shift_{name}" for name in amounts))
    )


def exact_medians(
    counts: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute the exact `lower_median` and `upper_median` of each group.

    `counts` has one row per group and distinct non-null value, with its frequency. The built-in
    `median` holds all of a group's distinct values in one task's memory. Here large groups are
    split across range buckets, and only the buckets containing the median ranks are searched.
    """
    bucketed = _assign_range_buckets(
        counts.select(*keys, value_col, count_col), [*keys, value_col]
    ).withColumn("_piece", F.struct("_slice", *keys))
    group_window = Window.partitionBy(*(f"_piece.{key}" for key in keys))
    group_size = F.sum("_size").over(group_window)
    lower_rank = F.col("_lower")
    upper_rank = F.col("_upper")
    offset = F.col("_before")
    median_buckets = (
        bucketed.groupBy("_piece")
        .agg(F.sum(count_col).alias("_size"))
        .withColumns(
            {
                "_before": F.sum("_size").over(group_window.orderBy("_piece._slice"))
                - F.col("_size"),
                "_lower": F.ceil(group_size / 2),
                "_upper": F.floor(group_size / 2) + 1,
            }
        )
        .where((offset < upper_rank) & (offset + F.col("_size") >= lower_rank))
    )
    cumulative_count = offset + F.sum(count_col).over(
        Window.partitionBy("_piece").orderBy(value_col)
    )
    return (
        bucketed.join(median_buckets, "_piece")
        .withColumn("_reached", cumulative_count)
        .groupBy(*keys)
        .agg(
            F.min(F.when(F.col("_reached") >= lower_rank, F.col(value_col))).alias(
                "lower_median"
            ),
            F.min(F.when(F.col("_reached") >= upper_rank, F.col(value_col))).alias(
                "upper_median"
            ),
        )
    )
