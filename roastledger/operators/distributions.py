"""Distribution statistics for charting short series such as monthly residuals."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A spread below this is floating-point noise around a single value.
NEGLIGIBLE_SPREAD = 1e-6


def histogram(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), bins: int = 10
) -> DataFrame:
    """Compute an equal-width histogram over each group's range, including empty bins.

    Every bin except the last excludes its upper edge. A group with constant values uses a range
    of width 1 centred on that value, and its rows fall in the bin just above the midpoint.
    """
    group_window = Window.partitionBy(*keys)
    x = F.col(value_col)
    bin_number = F.col("bin")
    low, high = F.col("_low"), F.col("_high")
    is_constant = high - low < NEGLIGIBLE_SPREAD
    centre = F.round(low, 5)
    with_bounds = (
        df.where(x.isNotNull())
        .withColumns(
            {"_low": F.min(x).over(group_window), "_high": F.max(x).over(group_window)}
        )
        .withColumns(
            {
                value_col: F.when(is_constant, centre + NEGLIGIBLE_SPREAD).otherwise(x),
                "_low": F.when(is_constant, centre - 0.5).otherwise(low),
                "_high": F.when(is_constant, centre + 0.5).otherwise(high),
            }
        )
    )
    width = (high - low) / bins
    is_last = bin_number == bins
    bin_count = F.count_if(
        (x >= F.col("bin_low")) & ((x < F.col("bin_high")) | is_last)
    )
    return (
        with_bounds.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .withColumns(
            {
                "bin_low": low + (bin_number - 1) * width,
                "bin_high": F.when(is_last, high).otherwise(low + bin_number * width),
            }
        )
        .groupBy(*keys, "bin", "bin_low", "bin_high")
        .agg(
            bin_count.alias("count"),
            (bin_count / (F.count("*") * F.max(width))).alias("density"),
        )
    )


def normal_fit(df: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Return `points`, `mu` and `sigma` of a maximum-likelihood normal fit for each group."""
    return df.groupBy(*keys).agg(
        F.count(value_col).alias("points"),
        F.avg(value_col).alias("mu"),
        F.stddev_pop(value_col).alias("sigma"),
    )


def kernel_density(
    df: DataFrame, value_col: str, keys: Sequence[str] = (), grid_points: int = 100
) -> DataFrame:
    """Compute a Gaussian kernel density estimate on a uniform grid, using Scott's bandwidth.

    The grid extends three bandwidths beyond the data. Groups with constant values are omitted.
    """
    group_window = Window.partitionBy(*keys)
    bandwidth = F.col("_bandwidth")
    scott_bandwidth = F.stddev_samp(value_col).over(group_window) * F.pow(
        F.count(value_col).over(group_window), -1 / 5
    )
    grid_min = F.col("_low") - 3 * bandwidth
    grid_max = F.col("_high") + 3 * bandwidth
    distance = (F.col("x") - F.col("_value")) / bandwidth
    kernel = F.exp(-distance * distance / 2) / (bandwidth * math.sqrt(2 * math.pi))
    return (
        df.withColumns(
            {
                "_value": F.col(value_col),
                "_bandwidth": scott_bandwidth,
                "_low": F.min(value_col).over(group_window),
                "_high": F.max(value_col).over(group_window),
            }
        )
        .where(bandwidth >= NEGLIGIBLE_SPREAD)
        .withColumn("grid_index", F.explode(F.sequence(F.lit(1), F.lit(grid_points))))
        .withColumn(
            "x",
            grid_min
            + (grid_max - grid_min) * (F.col("grid_index") - 1) / (grid_points - 1),
        )
        .groupBy(*keys, "grid_index", "x")
        .agg(F.avg(kernel).alias("density"))
    )
