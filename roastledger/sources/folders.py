"""File and directory utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager
from datetime import datetime, timezone

from pyspark.sql import SparkSession

_COPY_BUFFER_BYTES = 1 << 20
_temporary_folders: set[str] = set()


def _resolve(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def _rename(spark: SparkSession, source: str, target: str) -> None:
    file_system, target_path = _resolve(spark, target)
    if file_system.exists(target_path):
        raise FileExistsError(f"{target} was written by someone else in the meantime")
    file_system.mkdirs(target_path.getParent())
    if not file_system.rename(_resolve(spark, source)[1], target_path):
        raise OSError(f"Could not rename {source} to {target}")


def _swap(spark: SparkSession, draft: str, target: str, retired: str) -> None:
    _rename(spark, target, retired)
    try:
        _rename(spark, draft, target)
    except BaseException:
        _rename(spark, retired, target)
        raise


def literal(path: str) -> str:
    """The path for Spark's readers, which would take a name like `sales[1].csv` as a pattern."""
    authority = re.match(r"(\w+://[^/]*)?", path)[0]
    return authority + re.sub(r"[][{}*?\\]", r"\\\g<0>", path.removeprefix(authority))


def exists(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).isDirectory()


def scheme_of(spark: SparkSession, path: str) -> str:
    """Return the URI scheme of the path's file system, such as `hdfs` or `s3a`."""
    return _resolve(spark, path)[0].getUri().getScheme()


def child_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names of a directory, or an empty list if it does not exist."""
    file_system, hadoop_path = _resolve(spark, folder)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


def file_size(spark: SparkSession, path: str) -> int:
    file_system, hadoop_path = _resolve(spark, path)
    return file_system.getFileStatus(hadoop_path).getLen()


def write_text(
    spark: SparkSession, path: str, text: str, then: Iterable[str] = ()
) -> None:
    """Write a short string to a new file, followed by the files in `then`, streamed in order."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.create(hadoop_path, False)) as stream:
        stream.write(text.encode())
        for part_file_system, part_path in (_resolve(spark, part) for part in then):
            with closing(part_file_system.open(part_path)) as part:
                copy_bytes = spark._jvm.org.apache.hadoop.io.IOUtils.copyBytes
                copy_bytes(part, stream, _COPY_BUFFER_BYTES, False)


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file into a string."""
    file_system, hadoop_path = _resolve(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def temporary_folder(spark: SparkSession, parent: str, purpose: str) -> str:
    """Create a temporary directory under `parent` that is deleted when the application exits."""
    folder = f"{parent}/{purpose}-{uuid.uuid4().hex}"
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.mkdirs(hadoop_path)
    file_system.deleteOnExit(hadoop_path)
    _temporary_folders.add(folder)
    return folder


def remove_temporary_folder(spark: SparkSession, folder: str) -> None:
    """Delete a `temporary_folder` from this run before exit. Any other path raises `KeyError`."""
    _temporary_folders.remove(folder)
    file_system, hadoop_path = _resolve(spark, folder)
    file_system.delete(hadoop_path, True)
    file_system.cancelDeleteOnExit(hadoop_path)


@contextmanager
def renamed_draft(
    spark: SparkSession, parent: str, name: str, replace: bool
) -> Iterator[str]:
    """Yield a hidden staging path and, on success, commit it to `<parent>/<name>` in one rename.

    Readers therefore never see partial output. With `replace`, existing output of that name is
    archived under `<parent>/_history` and restored if the commit fails. Only this call's own
    staging path is ever deleted.
    """
    token = uuid.uuid4().hex
    staging_path = f"{parent}/_drafts/{token}"
    target = f"{parent}/{name}"
    try:
        yield staging_path
        if replace and exists(spark, target):
            timestamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ")
            _swap(
                spark,
                staging_path,
                target,
                f"{parent}/_history/{name}-{timestamp}-{token[:8]}",
            )
        else:
            _rename(spark, staging_path, target)
    except Exception:
        file_system, hadoop_path = _resolve(spark, staging_path)
        file_system.delete(hadoop_path, True)
        raise
