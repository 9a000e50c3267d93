"""Bootstrap resampling of short series, such as a few years of monthly totals."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def resample(
    df: DataFrame, keys: Sequence[str], replicates: int, seed: int = 0
) -> DataFrame:
    """Sample each group with replacement `replicates` times, numbering samples in `replicate`.

    Each group is collected into one array, so it must be small. Indices into the sorted array
    are hashes rather than random numbers, so sampling is deterministic across runs and retries.
    """
    value_cols = [name for name in df.columns if name not in keys]
    group_size = F.size("_pool")
    index = F.pmod(
        F.xxhash64(F.lit(seed), *keys, "replicate", "_draw"), group_size
    ).cast("int")
    return (
        df.groupBy(*keys)
        .agg(F.sort_array(F.collect_list(F.struct(*value_cols))).alias("_pool"))
        .where(group_size > 0)
        .withColumn("replicate", F.explode(F.sequence(F.lit(1), F.lit(replicates))))
        .withColumn("_draw", F.explode(F.sequence(F.lit(1), group_size)))
        .select(*keys, "replicate", F.get("_pool", index).alias("_row"))
        .select(*keys, "replicate", "_row.*")
    )


def interval(statistic: str, confidence: float) -> list[Column]:
    """Return `ci_low` and `ci_high` aggregates for a bootstrap percentile confidence interval."""
    if not 0 < confidence < 1:
        raise ValueError(f"Confidence must lie between 0 and 1, not {confidence}")
    tail = (1 - confidence) / 2
    return [
        F.percentile(statistic, tail).alias("ci_low"),
        F.percentile(statistic, 1 - tail).alias("ci_high"),
    ]
