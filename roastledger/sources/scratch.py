"""Intermediate results persisted to shared storage to survive executor loss."""

from __future__ import annotations

from tempfile import gettempdir
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from roastledger.sources.folders import (
    literal,
    remove_temporary_folder,
    temporary_folder,
)

_SPOOL_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _shared_folder(spark: SparkSession) -> str:
    """The folder named in `spark.checkpoint.dir`; only a local session may do without one."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if not sc.getCheckpointDir():
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(
            configured_dir or temporary_folder(spark, gettempdir(), "roastledger")
        )
    return configured_dir or sc.getCheckpointDir()


def create_temp_dir(spark: SparkSession, purpose: str) -> str:
    """Create a shared temporary directory that is removed when the application exits."""
    return temporary_folder(spark, _shared_folder(spark), purpose)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage."""
    _shared_folder(df.sparkSession)
    return df.checkpoint()


def save(df: DataFrame, path: str) -> DataFrame:
    """Write the DataFrame to a new Parquet directory and read it back."""
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(literal(path))


def spool(df: DataFrame) -> DataFrame:
    """Materialize like `checkpoint`, but as Parquet to allow column pruning on large DataFrames."""
    temp_dir = create_temp_dir(df.sparkSession, "spool")
    spooled_df = save(df, f"{temp_dir}/rows")
    _SPOOL_FOLDERS[spooled_df] = temp_dir
    return spooled_df


def release(*spooled_dfs: DataFrame) -> None:
    """Delete the files backing DataFrames returned by `spool`. Call only after their last read."""
    for df in spooled_dfs:
        remove_temporary_folder(df.sparkSession, _SPOOL_FOLDERS.pop(df))
