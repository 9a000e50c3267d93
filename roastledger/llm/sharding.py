"""A uniform random shuffle into shards of exact sizes, with built-in Spark functions only.

See Gustedt, "Efficient Sampling of Random Permutations", 2008. Under a uniform permutation, the
row counts sent from each partition to each shard are multivariate hypergeometric, so this
communication matrix is sampled first. Each partition then permutes its rows and splits them
according to its row of the matrix, the rows are exchanged, and each receiver permutes its input.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.text import quoted
from roastledger.llm.columns import temp_column_names
from roastledger.llm.crowds import scatter
from roastledger.sources.folders import write_text
from roastledger.sources.scratch import create_temp_dir, spool

ROWS_PER_PARTITION = 2_000_000
# Cap the matrix, the only broadcast data, at 2,048 rows regardless of input size.
LEAST_PARTITIONS, MOST_PARTITIONS = 256, 2_048
MAX_MATRIX_ENTRIES = 1 << 23
# A row with fewer duplicates than this is never worth salting across partitions.
MIN_HOT_KEY_ROWS = 500


def shuffle_into_shards(
    docs: DataFrame,
    n_shards: int,
    seed: int = 0,
    by: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add `shard` and `slot`, the row's 0-based position in it. Shard sizes differ by at most one.

    The order depends only on the seed and the `by` columns of all rows, not on their physical
    layout, so task retries are deterministic. Nulls are treated as ordinary values. Duplicate rows
    are placed independently, and heavily duplicated rows are spread across tasks. Empty input
    returns no rows. Existing `shard` or `slot` columns are replaced and all others are preserved.

    Each shard is interleaved across receivers to maintain parallelism when there are few shards.
    """
    if not 1 <= n_shards <= MAX_MATRIX_ENTRIES // LEAST_PARTITIONS:
        raise ValueError(f"Cannot shuffle into {n_shards} shards")
    target_partitions = max(
        LEAST_PARTITIONS, math.ceil(docs.count() / ROWS_PER_PARTITION)
    )
    receivers_per_shard = math.ceil(min(target_partitions, MOST_PARTITIONS) / n_shards)
    n_receivers = n_shards * receivers_per_shard
    n_partitions = min(
        target_partitions, MOST_PARTITIONS, MAX_MATRIX_ENTRIES // n_receivers
    )
    temp_columns = temp_column_names(
        docs, "draw", "rest", "partition", "place", "ends", "receiver"
    )
    shuffle_key, tiebreaker, partition, position, end_offsets, receiver = temp_columns

    def random_rank(group: str, salt: str) -> Column:
        window = Window.partitionBy(group).orderBy(F.xxhash64(F.lit(salt), shuffle_key))
        return F.row_number().over(window).cast("long") - 1

    df = docs.withColumns(
        {
            shuffle_key: F.xxhash64(F.lit(seed), *by),
            tiebreaker: _hash_row(docs.drop(*by)),
        }
    )
    sizes = _partition_sizes(df, shuffle_key, n_partitions)
    if sizes.max() > 2 * (
        hot_key_threshold := max(int(sizes.mean()), MIN_HOT_KEY_ROWS)
    ):
        counts = df.groupBy(shuffle_key).count()
        df = scatter(
            df, shuffle_key, spool(counts.where(F.col("count") > hot_key_threshold))
        )
        sizes = _partition_sizes(df, shuffle_key, n_partitions)
    matrix = sample_communication_matrix(
        sizes, n_receivers, np.random.default_rng(seed)
    )

    # Duplicate rows share a shuffle key, so rehash each key with the row's rank in its partition.
    rank = F.row_number().over(
        Window.partitionBy(partition).orderBy(shuffle_key, tiebreaker)
    )
    df = df.withColumn(partition, F.pmod(shuffle_key, F.lit(n_partitions)))
    df = df.withColumn(shuffle_key, F.xxhash64(shuffle_key, rank))
    df = df.withColumn(position, random_rank(partition, "send"))
    df = df.join(
        F.broadcast(_build_cumulative_table(docs, matrix).toDF(partition, end_offsets)),
        partition,
    )
    # Binary search for the first receiver whose end offset is greater than the row's position.
    df = df.withColumn(receiver, F.lit(0))
    for step in (1 << bit for bit in reversed(range(n_receivers.bit_length()))):
        should_advance = F.get(end_offsets, F.col(receiver) + (step - 1)) <= F.col(
            position
        )
        df = df.withColumn(
            receiver, F.col(receiver) + F.when(should_advance, step).otherwise(0)
        )
    slot = random_rank(receiver, "receive") * receivers_per_shard + F.floor(
        F.col(receiver) / n_shards
    )
    return df.withColumns({"shard": F.col(receiver) % n_shards, "slot": slot}).drop(
        *temp_columns
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by `shard`, with file name order matching slot order."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def sample_communication_matrix(
    sizes: np.ndarray, n_receivers: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample the row count for each partition and receiver. The first receivers get the remainder."""
    capacity = (sizes.sum() - np.arange(n_receivers) + n_receivers - 1) // n_receivers
    matrix = np.empty((len(sizes), n_receivers), np.int64)
    for partition, size in enumerate(sizes):
        matrix[partition] = sample_hypergeometric(capacity, size, rng)
        capacity -= matrix[partition]
    return matrix


def sample_hypergeometric(
    population: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Return per-category counts of `sample_size` items drawn from `population` without replacement.

    NumPy's sampler is limited to a billion items. This one selects each item independently, then
    corrects any surplus or shortfall the same way. Every step is uniform over items, so it is exact.
    """
    sampled = np.zeros_like(population)
    while shortfall := sample_size - sampled.sum():
        pool = population - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _hash_row(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, together with their null flags."""
    values = [F.col(quoted(name)) for name in df.columns]
    return F.xxhash64(
        F.lit(0), *(value.cast("string") for value in values), *map(F.isnull, values)
    )


def _partition_sizes(df: DataFrame, shuffle_key: str, n_partitions: int) -> np.ndarray:
    sizes = np.zeros(n_partitions, np.int64)
    for partition, size in (
        df.groupBy(F.pmod(shuffle_key, F.lit(n_partitions))).count().collect()
    ):
        sizes[partition] = size
    return sizes


def _build_cumulative_table(docs: DataFrame, matrix: np.ndarray) -> DataFrame:
    """Load the matrix's row-wise cumulative sums via a shared file to avoid starting Python workers."""
    spark = docs.sparkSession
    path = f"{create_temp_dir(spark, 'matrix')}/ends.json"
    rows = enumerate(matrix.cumsum(axis=1))
    lines = (
        json.dumps({"partition": partition, "ends": end_offsets.tolist()})
        for partition, end_offsets in rows
    )
    write_text(spark, path, "\n".join(lines))
    return spark.read.schema("partition long, ends array<long>").json(path)
