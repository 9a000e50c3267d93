"""Atomic releases of named CSV files on storage without rename support.

Nothing at the destination is ever renamed, overwritten or deleted:

    release-<number>-<attempt>/         CSV files and a `manifest.json` that lists them
    commits/<sequence>.<release name>   empty commit marker, written last; the latest is current

Creating an empty file is atomic on every store, and uncommitted directories are invisible. Readers
therefore see either all old or all new files, even if a publisher is interrupted. Only one
publisher may run at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.functions.csv_text import split_record, unquote
from roastledger.functions.evaluation import evaluate_once
from roastledger.sources.csv_files import write_csv_file
from roastledger.sources.csv_records import read_records
from roastledger.sources.feeds import InputError
from roastledger.sources.folders import file_size, read_text, write_text
from roastledger.sources.parallel import parallel_map
from roastledger.sources.publishing import CommitLog


class ManifestEntry(NamedTuple):
    """Manifest metadata for one file. `columns` maps column names to data types."""

    records: int
    bytes: int
    columns: dict[str, str]


@dataclass(frozen=True)
class Release:
    """An immutable, committed set of files."""

    spark: SparkSession
    number: int
    folder: str
    files: Mapping[str, ManifestEntry]

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def read(self) -> dict[str, DataFrame]:
        """Read each file into a typed DataFrame with a leading, 1-based `record_no` column.

        Raises `InputError` if a file's size does not match the manifest.
        """
        for name, entry in self.files.items():
            if file_size(self.spark, self.path(name)) != entry.bytes:
                raise InputError(
                    f"{self.path(name)} no longer has its {entry.bytes} bytes"
                )
        records = read_records(self.spark, self.folder).where(F.col("record_no") > 1)
        return {
            name: _typed(records, name, entry) for name, entry in self.files.items()
        }


@dataclass(frozen=True)
class Releases:
    """The release history stored in one directory."""

    spark: SparkSession
    folder: str

    def numbers(self) -> list[int]:
        return sorted(set(map(_parse_release_number, self._log.entries())))

    def current(self) -> Release:
        """Return the current release. Call once and reuse it to read a consistent set of files."""
        if not (commits := self._log.entries()):
            raise InputError(f"Nothing has been released in {self.folder} yet")
        return self._open(commits[-1])

    def get(self, number: int) -> Release:
        for name in self._log.entries():
            if _parse_release_number(name) == number:
                return self._open(name)
        raise InputError(f"There is no release {number} in {self.folder}")

    def publish(
        self, outputs: Mapping[str, DataFrame], number: int | None = None
    ) -> Release:
        """Write each output to one named CSV file, preserving row order, and commit the release.

        `number` defaults to the next release number. An already committed release is returned
        unchanged, so a job that passes an explicit number is idempotent and safe to retry.
        """
        committed_numbers = self.numbers()
        number = max(committed_numbers, default=0) + 1 if number is None else number
        if number in committed_numbers:
            return self.get(number)
        if number < 0:
            raise ValueError(f"A release cannot have the number {number}")
        name = f"release-{number:06}-{uuid.uuid4().hex[:12]}"

        def write_output(file_name: str) -> dict:
            df = outputs[file_name]
            path = f"{self.folder}/{name}/{file_name}"
            write_csv_file(df, path)
            return ManifestEntry(
                df.count(), file_size(self.spark, path), dict(df.dtypes)
            )._asdict()

        files = dict(
            zip(outputs, parallel_map(self.spark, write_output, list(outputs)))
        )
        manifest = json.dumps({"release_no": number, "files": files}, indent=2)
        write_text(self.spark, f"{self.folder}/{name}/manifest.json", manifest)
        return self._commit(name)

    def restore(self, number: int) -> Release:
        """Make an earlier release current again."""
        return self._commit(self.get(number).folder.rpartition("/")[2])

    @property
    def _log(self) -> CommitLog:
        """The log of release directory names, in commit order."""
        return CommitLog(self.spark, f"{self.folder}/commits")

    def _commit(self, name: str) -> Release:
        self._log.append(name)
        return self._open(name)

    def _open(self, name: str) -> Release:
        manifest = json.loads(
            read_text(self.spark, f"{self.folder}/{name}/manifest.json")
        )
        files = {
            file_name: ManifestEntry(**entry)
            for file_name, entry in manifest["files"].items()
        }
        return Release(
            self.spark, manifest["release_no"], f"{self.folder}/{name}", files
        )


def _parse_release_number(folder_name: str) -> int:
    return int(folder_name.split("-")[1])


def _typed(records: DataFrame, name: str, entry: ManifestEntry) -> DataFrame:
    """Parse one file's records and cast the fields to the manifest schema.

    An unquoted empty field is null; a quoted empty field is an empty string.
    """
    decoded_path = F.url_decode(F.replace("file_name", F.lit("+"), F.lit("%2B")))
    parsed_df = records.where(decoded_path.endswith(f"/{name}")).withColumn(
        "fields", evaluate_once(split_record(F.col("record_text")))
    )
    typed_columns = [
        unquote(F.nullif(F.get("fields", index), F.lit("")))
        .cast(data_type)
        .alias(column)
        for index, (column, data_type) in enumerate(entry.columns.items())
    ]
    return parsed_df.select((F.col("record_no") - 1).alias("record_no"), *typed_columns)
