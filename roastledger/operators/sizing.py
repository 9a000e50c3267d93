"""Size estimates for choosing join strategies and partitioning. They never affect results."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from roastledger.functions.text import quoted
from roastledger.sources.scratch import checkpoint

MEMORY_LIMIT_KEY = "spark.roastledger.lookupMemoryBytes"
DEFAULT_MEMORY_LIMIT = 128 * 1024 * 1024
PART_BYTES_KEY = "spark.roastledger.partBytes"
DEFAULT_PART_BYTES = 32 * 1024 * 1024


def memory_limit(spark: SparkSession) -> int:
    """Return the maximum decoded lookup bytes to broadcast. The per-task limit is half of this."""
    return int(spark.conf.get(MEMORY_LIMIT_KEY, str(DEFAULT_MEMORY_LIMIT)))


def broadcast_limit(spark: SparkSession) -> int:
    """Return the `memory_limit`, or -1 if broadcast joins are disabled for the session."""
    return memory_limit(spark) if spark._jconf.autoBroadcastJoinThreshold() >= 0 else -1


def _is_plain_scan(df: DataFrame) -> bool:
    node = df._jdf.queryExecution().analyzed()
    while node.nodeName() in ("Project", "Filter"):
        node = node.child()
    return node.nodeName() in ("LogicalRelation", "LocalRelation", "LogicalRDD")


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for reuse, unless it is already a plain scan.

    With `cleanCheckpoints` enabled, Spark deletes the files once the DataFrame is unreferenced.
    """
    return df if _is_plain_scan(df) else checkpoint(df)


def decoded_size(df: DataFrame) -> int:
    """Scan the DataFrame to estimate its in-memory size in bytes."""
    return df.agg(F.zeroifnull(F.sum(row_bytes(df)))).collect()[0][0]


def materialize_with_size(df: DataFrame) -> tuple[DataFrame, int]:
    """Like `materialize`, but also return the `decoded_size`, measured while checkpointing."""
    if _is_plain_scan(df):
        return df, decoded_size(df)
    observed = df.observe("decoded_size", F.zeroifnull(F.sum(row_bytes(df))))
    checkpointed = checkpoint(observed)
    # An `Observation` would wait for a listener event, which a busy application may drop.
    metric = observed._jdf.queryExecution().observedMetrics().get("decoded_size")
    return checkpointed, (
        metric.get().getLong(0) if metric.isDefined() else decoded_size(checkpointed)
    )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether broadcast joins are enabled and the DataFrame is within the size limit."""
    limit = broadcast_limit(df.sparkSession)
    return limit >= 0 and decoded_size(df) <= limit


def max_partition_bytes(df: DataFrame, keys: Sequence[str]) -> int:
    """Estimate the decoded size in bytes of the largest partition after a shuffle on `keys`."""
    partition_id = F.pmod(F.hash(*keys), F.lit(shuffle_partitions(df.sparkSession)))
    partition_sizes = df.groupBy(partition_id).agg(F.sum(row_bytes(df)).alias("bytes"))
    return partition_sizes.agg(F.zeroifnull(F.max("bytes"))).first()[0]


def row_bytes(df: DataFrame) -> Column:
    """Estimate each row's size as eight bytes per field plus its variable-length data."""
    size_bytes = F.lit(8 * (len(df.columns) + 1)).cast("long")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_bytes += F.zeroifnull(F.octet_length(quoted(field.name)))
        elif isinstance(field.dataType, (ArrayType, MapType, StructType)):
            size_bytes += (
                F.zeroifnull(F.octet_length(F.to_json(quoted(field.name)))) * 4
            )
    return size_bytes


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_for_expansion(df: DataFrame, *cols: Column | str) -> DataFrame:
    """Repartition a small DataFrame across all shuffle partitions before its row count grows."""
    return df.repartition(shuffle_partitions(df.sparkSession), *cols)


def repartition_by_size(
    df: DataFrame, size_bytes: int, *cols: Column | str
) -> DataFrame:
    """Repartition, scaling the partition count with the decoded or expanded `size_bytes`.

    Grouping by any superset of `cols` then needs no further shuffle, and per-task memory does
    not grow with the table. Spark would size the partitions by their compressed bytes.
    """
    spark = df.sparkSession
    target_bytes = int(spark.conf.get(PART_BYTES_KEY, str(DEFAULT_PART_BYTES)))
    return df.repartition(
        max(size_bytes // target_bytes + 1, spark.sparkContext.defaultParallelism),
        *cols,
    )
