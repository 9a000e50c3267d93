"""Atomic publishing of output directories on file systems and object stores.

Where rename is atomic, a completed staging directory is renamed to `<parent>/<name>`. Object stores
rename a directory by copying each file, so there the output stays in place and a commit is logged:

    <parent>/_attempts/_attempt=<token>/<name>/   data files, invisible until committed
    <parent>/_commits/<sequence>.<token>.<name>   empty commit marker, written last

Readers resolve paths through `published`, which supports both layouts, so a store remains usable
after being copied from a file system to an object store. Each directory supports one writer at a
time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import SparkSession

from roastledger.sources import folders

METHOD_KEY = "spark.roastledger.publishBy"
METHODS = RENAME, LOG = "rename", "log"
# Attempt directories use partition-style names so Spark can read several in one scan.
ATTEMPT_COLUMN = "_attempt"

_ATOMIC_RENAME_SCHEMES = ("file", "hdfs", "viewfs", "webhdfs", "swebhdfs")
_COMMITS = "_commits"


@dataclass(frozen=True)
class CommitLog:
    """An append-only log stored as names of empty files, which every store creates atomically."""

    spark: SparkSession
    folder: str

    def entries(self) -> list[str]:
        """Return the log entries, oldest first."""
        return [entry for _, entry in self._steps()]

    def append(self, entry: str) -> None:
        seq = max((seq for seq, _ in self._steps()), default=0) + 1
        folders.write_text(self.spark, f"{self.folder}/{seq:010}.{entry}", "")

    def _steps(self) -> list[tuple[int, str]]:
        name_parts = (
            name.partition(".") for name in folders.child_names(self.spark, self.folder)
        )
        return [(int(seq), entry) for seq, _, entry in name_parts if seq.isdigit()]


def publishing(
    spark: SparkSession, parent: str, name: str, replace: bool = False
) -> AbstractContextManager[str]:
    """Return a context manager that yields a staging path and publishes it as `name` on success.

    Publishing is atomic. An existing name is rejected unless `replace` is set, in which case the
    previous output is retained. Cleanup only ever removes this call's own failed staging directory.
    """
    stage_output = (
        folders.renamed_draft
        if resolve_publish_method(spark, parent) == RENAME
        else _logged_draft
    )
    return stage_output(spark, parent, name, replace)


def resolve_publish_method(spark: SparkSession, parent: str) -> str:
    """Return the configured method or the storage default. An existing commit log forces `LOG`."""
    default_method = (
        RENAME if folders.scheme_of(spark, parent) in _ATOMIC_RENAME_SCHEMES else LOG
    )
    if (method := spark.conf.get(METHOD_KEY, default_method)) not in METHODS:
        raise ValueError(f"{METHOD_KEY} must be one of {METHODS}, not {method!r}")
    return LOG if folders.exists(spark, f"{parent}/{_COMMITS}") else method


def published(spark: SparkSession, parent: str) -> dict[str, str]:
    """Map each published output's name to its path. Outputs in the commit log are immutable."""
    names = folders.child_names(spark, parent)
    paths = {
        name: f"{parent}/{name}" for name in names if not name.startswith(("_", "."))
    }
    if _COMMITS in names:
        for entry in CommitLog(spark, f"{parent}/{_COMMITS}").entries():
            token, _, name = entry.partition(".")
            paths[name] = f"{_attempt(parent, token)}/{name}"
    return paths


def resolve_published_path(spark: SparkSession, parent: str, name: str) -> str:
    """Return the path of an output, or a nonexistent path if it has not been published."""
    return published(spark, parent).get(name, f"{parent}/{name}")


def is_logged(parent: str, path: str) -> bool:
    """Return whether a path from `published` was committed through the log rather than renamed."""
    return path.startswith(_attempt(parent, ""))


def unused_attempts(spark: SparkSession, parent: str) -> list[str]:
    """List superseded and uncommitted attempts so the caller can apply a retention policy.

    In-progress attempts are included, so call this only when no job is running.
    """
    in_use = {path.rpartition("/")[0] for path in published(spark, parent).values()}
    attempts_dir = _attempt(parent, "").rpartition("/")[0]
    attempts = (
        f"{attempts_dir}/{name}" for name in folders.child_names(spark, attempts_dir)
    )
    return [attempt for attempt in attempts if attempt not in in_use]


def _attempt(parent: str, token: str) -> str:
    return f"{parent}/_attempts/{ATTEMPT_COLUMN}={token}"


@contextmanager
def _logged_draft(
    spark: SparkSession, parent: str, name: str, replace: bool
) -> Iterator[str]:
    """Yield an attempt path and commit it to the log on success.

    Nothing is cleaned up on failure, because a commit that raises may still have been persisted.
    """
    token = uuid.uuid4().hex
    yield f"{_attempt(parent, token)}/{name}"
    if not replace and name in published(spark, parent):
        raise FileExistsError(
            f"{parent}/{name} was written by someone else in the meantime"
        )
    CommitLog(spark, f"{parent}/{_COMMITS}").append(f"{token}.{name}")
