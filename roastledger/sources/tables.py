"""Four table abstractions for persisting plain Parquet data between runs.

Every write is staged and then published atomically, so an interrupted job leaves the previous
state readable, and existing data is never overwritten or deleted. This also holds on object stores;
see `publishing`. Each directory supports one writer at a time.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from roastledger.operators.dedup import keep_last
from roastledger.operators.type_inference import union_widened
from roastledger.sources.folders import (
    child_names,
    exists,
    literal,
    read_text,
    write_text,
)
from roastledger.sources.publishing import (
    ATTEMPT_COLUMN,
    is_logged,
    published,
    publishing,
)

# An empty partitioned batch has no data files to infer its schema from.
_SCHEMA_FILE = "_schema.json"


def _list_numbered_paths(
    spark: SparkSession, folder: str, prefix: str
) -> dict[int, str]:
    """Return the paths of outputs named `<prefix><number>`, keyed and sorted by number."""
    paths = published(spark, folder)
    numbers = sorted(
        int(name.removeprefix(prefix)) for name in paths if name.startswith(prefix)
    )
    return {number: paths[f"{prefix}{number}"] for number in numbers}


@dataclass(frozen=True)
class TableSet:
    """A group of related tables, published together atomically as `version=<number>`.

    A version only needs to contain the tables it replaces or appends to.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> dict[int, str]:
        """Return the path of each version, oldest first."""
        return _list_numbered_paths(self.spark, self.folder, "version=")

    def versions(self) -> list[int]:
        return list(self.paths())

    def next_number(self) -> int:
        return max(self.versions(), default=-1) + 1

    def exists(self) -> bool:
        return self.next_number() > 0

    def next_version(self) -> AbstractContextManager[str]:
        """Open a staging directory that is published as the next version if the block succeeds."""
        return publishing(self.spark, self.folder, f"version={self.next_number()}")

    def latest(self, name: str) -> str | None:
        """Return a table's path in the latest version that contains it."""
        paths = (
            f"{version_dir}/{name}" for version_dir in reversed(self.paths().values())
        )
        return next((path for path in paths if exists(self.spark, path)), None)

    def read(self, name: str) -> DataFrame:
        """Read the latest snapshot of a table that is fully replaced on each write."""
        if (path := self.latest(name)) is None:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet")
        return self.spark.read.parquet(literal(path))

    def parts(self, name: str, versions: Sequence[int] | None = None) -> list[str]:
        """List the paths appended to a table by the given versions (default: all)."""
        selected = (
            path
            for n, path in self.paths().items()
            if versions is None or n in versions
        )
        return [
            f"{path}/{name}"
            for path in selected
            if exists(self.spark, f"{path}/{name}")
        ]

    def read_all(
        self, name: str, versions: Sequence[int] | None = None
    ) -> DataFrame | None:
        """Read the data appended by the given versions (default: all); None if there is none."""
        paths = self.parts(name, versions)
        return self.spark.read.parquet(*map(literal, paths)) if paths else None

    def write_note(self, staging_dir: str, name: str, metadata: Any) -> None:
        """Write a JSON metadata file to the staged version."""
        write_text(self.spark, f"{staging_dir}/{name}.json", json.dumps(metadata))

    def read_note(self, name: str) -> Any:
        """Read the latest JSON metadata file with this name, or return None if there is none."""
        path = self.latest(f"{name}.json")
        return path and json.loads(read_text(self.spark, path))


def get_distinct_months(df: DataFrame) -> list[date]:
    """Return the sorted distinct values of `month_end`."""
    return sorted(df.agg(F.collect_set("month_end")).first()[0])


def _get_versions_by_month(manifest: dict | None) -> dict[str, list[int]]:
    """Map each month to the versions containing it. Legacy manifests store a single version."""
    partitions = manifest["holders"] if manifest else {}
    return {
        month: value if isinstance(value, list) else [value]
        for month, value in partitions.items()
    }


@dataclass(frozen=True)
class MonthlyTable:
    """A `TableSet` table partitioned by `month_end`, with partition-level overwrites.

    A JSON manifest records which versions contain each month.
    """

    tables: TableSet
    name: str

    def exists(self) -> bool:
        return self.tables.read_note(self.name) is not None

    def read(self, months: Sequence[date] | None = None) -> DataFrame:
        """Read the given months (default: all) without listing or scanning other partitions."""
        if (manifest := self.tables.read_note(self.name)) is None:
            raise FileNotFoundError(
                f"Nothing has been stored in {self.tables.folder} yet"
            )
        return self._open(manifest, months, {})

    def rewrite(
        self, staging_dir: str, df: DataFrame, months: Sequence[date] | None = None
    ) -> DataFrame:
        """Overwrite the given months (default: all) and return the full updated table."""
        return self._write(staging_dir, df, months, adding=False)

    def add(
        self, staging_dir: str, df: DataFrame, replacing: Sequence[date] = ()
    ) -> DataFrame:
        """Overwrite the months in `replacing` and append the rows for all other months."""
        return self._write(staging_dir, df, replacing, adding=True)

    def layers(self) -> dict[date, int]:
        """Count the versions that contain rows for each month."""
        partitions = _get_versions_by_month(self.tables.read_note(self.name))
        return {
            date.fromisoformat(month): len(versions)
            for month, versions in partitions.items()
        }

    def _write(
        self,
        staging_dir: str,
        df: DataFrame,
        months: Sequence[date] | None,
        adding: bool,
    ) -> DataFrame:
        version = self.tables.next_number()
        partitions = {}
        if months is not None:
            existing = _get_versions_by_month(self.tables.read_note(self.name))
            replaced = set(map(str, months))
            partitions = {
                month: versions
                for month, versions in existing.items()
                if month not in replaced
            }
        rebalanced_df = df.withColumn("of", F.col("month_end")).hint("rebalance", "of")
        rebalanced_df.write.partitionBy("of").parquet(f"{staging_dir}/{self.name}")
        for partition_dir in child_names(
            self.tables.spark, f"{staging_dir}/{self.name}"
        ):
            if partition_dir.startswith("of="):
                month = partition_dir.removeprefix("of=")
                partitions[month] = (
                    [*partitions.get(month, []), version] if adding else [version]
                )
        manifest = {"schema": df.schema.jsonValue(), "holders": partitions}
        self.tables.write_note(staging_dir, self.name, manifest)
        return self._open(manifest, None, {version: staging_dir})

    def _open(
        self,
        manifest: dict,
        months: Sequence[date] | None,
        staging_dirs: dict[int, str],
    ) -> DataFrame:
        version_dirs = self.tables.paths() | staging_dirs
        paths = [
            literal(f"{version_dirs[version]}/{self.name}/of={month}")
            for month, versions in _get_versions_by_month(manifest).items()
            if months is None or date.fromisoformat(month) in months
            for version in versions
        ]
        return self.tables.spark.read.schema(
            StructType.fromJson(manifest["schema"])
        ).parquet(*paths)


@dataclass(frozen=True)
class BatchTable:
    """An append-only table of numbered batches, each published as `batch=<number>`.

    Publishing a batch also marks it as complete.
    """

    spark: SparkSession
    folder: str

    def paths(self) -> dict[int, str]:
        """Return the path of each batch, in ascending batch ID order."""
        return _list_numbered_paths(self.spark, self.folder, "batch=")

    def batches(self) -> list[int]:
        return list(self.paths())

    def next_batch(self) -> int:
        return max(self.batches(), default=-1) + 1

    def has(self, batch_id: int) -> bool:
        return batch_id in self.paths()

    def append(
        self,
        batch_id: int,
        df: DataFrame,
        partition_by: str | None = None,
        arranged: bool = False,
    ) -> None:
        """Write the DataFrame as the given batch, unless that batch already exists.

        Rows are rebalanced by `partition_by` to reduce the file count. Set `arranged` to skip the
        shuffle when they are already partitioned that way.
        """
        if self.has(batch_id):
            return
        with publishing(self.spark, self.folder, f"batch={batch_id}") as staging_dir:
            if partition_by is None:
                df.write.parquet(staging_dir)
            else:
                partitioned_df = df if arranged else df.hint("rebalance", partition_by)
                partitioned_df.write.partitionBy(partition_by).parquet(staging_dir)
            write_text(self.spark, f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (default: all), with the batch ID in a `batch` column."""
        paths = self.paths()
        return self._open(
            paths
            if batch_ids is None
            else {batch_id: paths[batch_id] for batch_id in batch_ids}
        )

    def read_widened(self) -> DataFrame:
        """Read all batches, merging schemas and widening types as needed; see `union_widened`."""
        paths_by_schema = defaultdict(dict)
        for batch_id, path in self.paths().items():
            paths_by_schema[self._schema_at(path).simpleString()][batch_id] = path
        return union_widened(
            [self._open(paths) for paths in paths_by_schema.values()] or [self.read()]
        )

    def _open(self, paths: Mapping[int, str]) -> DataFrame:
        """Read the batches with one scan per directory layout (rename or commit log)."""
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored in {self.folder} yet")
        schema = self._schema_at(paths[max(paths)])
        paths_by_layout = defaultdict(list)
        for path in paths.values():
            paths_by_layout[is_logged(self.folder, path)].append(literal(path))
        reader = self.spark.read.schema(schema.add("batch", "long")).option(
            "basePath", self.folder
        )
        scans = (
            reader.parquet(*group).drop(ATTEMPT_COLUMN)
            for group in paths_by_layout.values()
        )
        return reduce(DataFrame.unionByName, scans)

    def _schema_at(self, path: str) -> StructType:
        return StructType.fromJson(
            json.loads(read_text(self.spark, f"{path}/{_SCHEMA_FILE}"))
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one row per key, stored as a snapshot plus subsequent upserts.

    An upsert writes only the changed rows. Every `compact_every` upserts, they are compacted into
    a new snapshot to keep reads cheap. Key comparisons are null-safe.
    """

    spark: SparkSession
    folder: str
    keys: Sequence[str]
    compact_every: int = 20

    @property
    def _snapshots(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/snapshots")

    @property
    def _upserts(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/upserts")

    def _live_versions(self) -> tuple[list[int], list[int]]:
        """Return the latest snapshot version, if any, and the upsert versions after it."""
        snapshot = self._snapshots.batches()[-1:]
        return snapshot, [
            v for v in self._upserts.batches() if v > max(snapshot, default=-1)
        ]

    def _next_version(self) -> int:
        return max(self._snapshots.next_batch(), self._upserts.next_batch())

    def exists(self) -> bool:
        return self._next_version() > 0

    def has(self, version: int) -> bool:
        """Return whether the upsert with this version has been applied."""
        return self._upserts.has(version)

    def replace(self, df: DataFrame) -> None:
        """Replace the table contents with a new snapshot."""
        self._snapshots.append(self._next_version(), df)

    def upsert(self, df: DataFrame, version: int | None = None) -> None:
        """Upsert rows by key. Streams pass their batch ID as `version` so replays are ignored."""
        self._upserts.append(self._next_version() if version is None else version, df)
        pending = self._live_versions()[1]
        if len(pending) >= self.compact_every:
            self._snapshots.append(pending[-1], self.read())

    def read(self) -> DataFrame:
        """Read the current table state. Later writes do not affect the returned DataFrame."""
        snapshot, pending = self._live_versions()
        if not pending:
            return self._snapshots.read(snapshot).drop("batch")
        upserts_df = self._upserts.read(pending)
        latest_df = (
            keep_last(upserts_df, self.keys, "batch")
            if len(pending) > 1
            else upserts_df
        )
        latest_df = latest_df.select(upserts_df.drop("batch").columns)
        if not snapshot:
            return latest_df
        snapshot_df = self._snapshots.read(snapshot).drop("batch")
        join_condition = [
            snapshot_df[key].eqNullSafe(latest_df[key]) for key in self.keys
        ]
        return snapshot_df.join(latest_df, join_condition, "left_anti").unionByName(
            latest_df
        )
