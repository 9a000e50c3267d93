"""Storage and incremental batch loading for the sales fact table."""

from __future__ import annotations

from datetime import date
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.functions.numbers import total
from roastledger.functions.times import month_end
from roastledger.operators import sizing
from roastledger.plans.sales import analysed_lines, build_fact
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.tables import BatchTable


def compute_content_digest(lines: DataFrame) -> str:
    """Hash a delivery with positional row IDs into a delivery ID that only a replay will share."""
    row_json = F.to_json(F.struct("*"))
    hash_sums = (
        F.sum(F.xxhash64(F.lit(seed), row_json).cast("decimal(38)")) for seed in (0, 1)
    )
    return sha256(str(tuple(lines.agg(*hash_sums).first())).encode()).hexdigest()[:32]


def _repartition_by_month(lines: DataFrame) -> DataFrame:
    """Rebalance lines by sale month, splitting large months across several partitions."""
    month_col = "_" * max(map(len, lines.columns)) + "month"
    return (
        lines.withColumn(month_col, month_end())
        .hint("rebalance", month_col)
        .drop(month_col)
    )


class FactStore:
    """The sales fact table, partitioned by sale month within each batch.

    Late-arriving lines are appended to their sale month without rewriting it. Lines are keyed by
    `delivery_id` and `row_id`; `row_id` must be unique within a batch.

    Fact rows are about twice as wide as input lines, so deduplication uses only the IDs, and when
    the dimension is broadcast, lines are repartitioned by month before the join.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DateWindow = DEFAULTS.window
    ):
        self._table = BatchTable(spark, folder)
        self._window = window

    def finished_batches(self) -> list[int]:
        return self._table.batches()

    def load(
        self,
        batch_id: int,
        lines: DataFrame,
        dimension: DataFrame,
        delivery_id: str = "",
    ) -> None:
        """Append a batch of fact rows, deduplicating against earlier batches.

        If `row_id` restarts in each delivery, as in CSV files, pass a `delivery_id` such as the
        result of `compute_content_digest`. Completed batches are skipped, so an interrupted load
        can be resumed by rerunning it.
        """
        if self._table.has(batch_id):
            return
        new_lines = (
            self._not_yet_stored(lines, delivery_id)
            if self.finished_batches()
            else lines
        )
        fact = build_fact(
            new_lines, dimension, self._window, arrange=_repartition_by_month
        )
        fact = fact.withColumns(
            {"delivery_id": F.lit(delivery_id), "month_end": month_end()}
        )
        self._table.append(batch_id, fact, partition_by="month_end", arranged=True)

    def _not_yet_stored(self, lines: DataFrame, delivery_id: str) -> DataFrame:
        """Filter out lines that have already been loaded.

        Full rows are shuffled only if the duplicate IDs exceed the broadcast limit.
        """
        stored_ids = self._stored_lines_near(lines, delivery_id)
        duplicate_ids, size = sizing.materialize_with_size(
            lines.select("row_id").join(stored_ids, "row_id", "left_semi")
        )
        if size == 0:
            return lines
        can_broadcast = size <= sizing.broadcast_limit(lines.sparkSession)
        return lines.join(
            F.broadcast(duplicate_ids) if can_broadcast else duplicate_ids,
            "row_id",
            "left_anti",
        )

    def _stored_lines_near(self, lines: DataFrame, delivery_id: str) -> DataFrame:
        """Read the delivery's stored IDs, pruning the scan to the batch's months and ID range."""
        months, min_id, max_id = (
            analysed_lines(lines, self._window)
            .agg(F.collect_set(month_end()), F.min("row_id"), F.max("row_id"))
            .first()
        )
        in_range = F.col("month_end").isin(months) & F.col("row_id").between(
            min_id, max_id
        )
        return (
            self._table.read()
            .where(in_range & (F.col("delivery_id") == delivery_id))
            .select("row_id")
        )

    def read(self, month: date | None = None) -> DataFrame:
        """Read the full fact table, or only the month containing the given date.

        Undeclared columns whose types differ between batches are widened to a common type.
        """
        fact = self._table.read_widened().drop("batch")
        return (
            fact
            if month is None
            else fact.where(F.col("month_end") == F.last_day(F.lit(month)))
        )

    def monthly_report(self) -> DataFrame:
        """Summarize row and line counts, total pounds and the latest load date by sale month."""
        return (
            self.read()
            .groupBy("month_end")
            .agg(
                F.count("*").alias("fact_rows"),
                F.count_distinct("delivery_id", "row_id").alias("line_count"),
                total("lbs").alias("lbs"),
                F.max("loaded_on").alias("last_loaded_on"),
            )
        )
