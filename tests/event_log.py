"""Collect per-task shuffle metrics from Spark's event log."""

from __future__ import annotations

import json
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from typing import NamedTuple

from pyspark.sql import SparkSession


class Task(NamedTuple):
    """Shuffle metrics for one task: records written, records read and bytes written."""

    shuffled: int
    received: int
    shuffled_bytes: int


@contextmanager
def logged_tasks(spark: SparkSession, folder: Path) -> Iterator[list[Task]]:
    """Write an event log to `folder` during the block and populate the yielded list on exit."""
    jvm, sc, tasks = spark._jvm, spark._jsc.sc(), []
    folder.mkdir(exist_ok=True)
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events",
        jvm.scala.Option.empty(),
        jvm.java.net.URI(folder.as_uri()),
        conf.set("spark.eventLog.rolling.enabled", "false"),
    )
    listener.start()
    sc.listenerBus().waitUntilEmpty()
    sc.addSparkListener(listener)
    try:
        yield tasks
    finally:
        sc.listenerBus().waitUntilEmpty()
        sc.removeSparkListener(listener)
        listener.stop()
    for event in map(json.loads, (folder / "events").read_bytes().splitlines()):
        if metrics := event.get("Task Metrics"):
            write_metrics = metrics["Shuffle Write Metrics"]
            num_rows = write_metrics["Shuffle Records Written"]
            num_bytes = write_metrics["Shuffle Bytes Written"]
            tasks.append(
                Task(
                    num_rows,
                    metrics["Shuffle Read Metrics"]["Total Records Read"],
                    num_bytes,
                )
            )
