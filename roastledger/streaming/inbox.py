"""Structured Streaming file source for a landing folder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roastledger.session import session_conf
from roastledger.sources.feeds import Feed


@dataclass(frozen=True)
class Inbox:
    """Streams one feed's Parquet files as they arrive in `folder`.

    With a trigger `interval` such as "5 minutes", jobs keep polling the folder. Without one, they
    process the available files and stop; the next run resumes from the checkpoint.

    Spark cannot change a stateful query's shuffle partition count, and commits state for each
    partition in every batch. Set `partitions` to about the number of cores if the session's
    shuffle partition count is much higher.
    """

    spark: SparkSession
    folder: str
    feed: Feed
    files_per_batch: int = 1000
    interval: str | None = None
    partitions: int | None = None

    def stream(self) -> DataFrame:
        reader = self.spark.readStream.schema(self.feed.schema)
        return reader.option("maxFilesPerTrigger", self.files_per_batch).parquet(
            self.folder
        )

    def start(
        self,
        df: DataFrame,
        mode: str,
        folder: str,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Start a query derived from this source, passing each batch and its ID to `process_batch`.

        The checkpoint is stored in the job's folder, next to its tables, so they stay in sync.
        After a restart, the last batch may be replayed with the same batch ID.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            df.writeStream.outputMode(mode)
            .option("checkpointLocation", f"{folder}/progress")
            .trigger(**trigger)
        )
        conf = (
            {"spark.sql.shuffle.partitions": str(self.partitions)}
            if self.partitions
            else {}
        )
        with session_conf(self.spark, conf):
            return writer.foreachBatch(process_batch).start()
