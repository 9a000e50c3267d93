"""Daily sales totals by source, with deduplication and a separate table for very late lines."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastledger.operators.sizing import decoded_size, repartition_by_size, row_bytes
from roastledger.operators.time_filter import filter_to_window
from roastledger.plans.sales import (
    AMOUNTS,
    SALE_KEY_COLUMNS,
    is_zero_quantity,
    replace_nan_with_null,
)
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.tables import BatchTable, KeyedTable
from roastledger.streaming.inbox import Inbox

GROUP_KEYS = ("sale_date", "source")
MEASURES = ("line_count", "net_sales", "late_lines")


class LiveDailySales:
    """Maintains daily totals over a stream of sale lines.

    Lateness depends on a line's `loaded_on` value rather than on when the stream processes it, so
    a watermark cannot safely evict deduplication state. Counted sales are therefore stored in a
    table instead of the state store, and each batch scans back only to the earliest batch that
    counted any of its sale dates.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        window: DateWindow = DEFAULTS.window,
        allowed_lateness_days: int = 7,
    ):
        self._folder = folder
        self._counted = BatchTable(spark, f"{folder}/counted")
        self._late = BatchTable(spark, f"{folder}/late")
        self._totals = KeyedTable(spark, f"{folder}/totals", GROUP_KEYS)
        self._window = window
        self._days_allowed = allowed_lateness_days

    def start(self, source: Inbox) -> StreamingQuery:
        # Deduplication uses the raw timestamp string, so parse a copy of the column.
        raw_df = replace_nan_with_null(source.stream()).withColumn(
            "sold_at", F.col("created_at")
        )
        filtered_df = filter_to_window(
            raw_df.where(~is_zero_quantity()), self._window, "sold_at"
        )
        sales_df = filtered_df.withColumn("sale_date", F.to_date("sold_at")).drop(
            "sold_at"
        )
        return source.start(sales_df, "append", self._folder, self._store)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch idempotently. Totals go last, so a replay completes any missing writes."""
        if self._totals.has(batch_id):
            return
        delay_days = F.datediff("loaded_on", "sale_date")
        is_late = F.coalesce(delay_days > self._days_allowed, F.lit(False))
        self._late.append(batch_id, batch_df.where(is_late))
        self._counted.append(
            batch_id, self._not_yet_counted(batch_df.where(~is_late), batch_id)
        )
        self._totals.upsert(self._changed_totals(batch_id), batch_id)

    def _not_yet_counted(self, lines: DataFrame, batch_id: int) -> DataFrame:
        """Deduplicate sales within this batch and against earlier batches.

        A single shuffle handles both. It is sized for this batch, since the stream's shuffle
        partition count is fixed when the query first starts.
        """
        sales = lines.select(
            "sale_date", *SALE_KEY_COLUMNS, F.lit(batch_id).cast("long").alias("batch")
        )
        batch_stats = sales.agg(
            F.collect_set("sale_date"), F.zeroifnull(F.sum(row_bytes(sales)))
        )
        sale_dates, size_bytes = batch_stats.first()
        if (existing := self._counted_on(sale_dates, batch_id)) is not None:
            sales = sales.unionByName(existing)
            size_bytes = size_bytes + decoded_size(existing)
        # Spark groups by normalised doubles, so partitioning by raw ones would add a shuffle.
        return (
            repartition_by_size(
                sales,
                size_bytes,
                *(name for name in SALE_KEY_COLUMNS if name not in AMOUNTS),
            )
            .groupBy(*SALE_KEY_COLUMNS)
            .agg(*(F.min(name).alias(name) for name in ("sale_date", "batch")))
            .where(F.col("batch") == batch_id)
            .select("sale_date", *SALE_KEY_COLUMNS)
        )

    def _counted_on(self, sale_dates: list[date], batch_id: int) -> DataFrame | None:
        """Return the sales on these dates counted by earlier batches, or None if there are none."""
        if not self._totals.exists():
            return None
        date_filter = F.col("sale_date").isin(sale_dates)
        start_id = (
            self._totals.read().where(date_filter).agg(F.min("first_batch")).first()[0]
        )
        return (
            None
            if start_id is None
            else self._counted.read(range(start_id, batch_id)).where(date_filter)
        )

    def _changed_totals(self, batch_id: int) -> DataFrame:
        """Return new totals for this batch's groups, each with the `first_batch` that counted it."""
        counted_df = self._counted.read([batch_id]).select(
            *(*GROUP_KEYS, "batch", F.col("batch").alias("first_batch")),
            F.lit(1).alias("line_count"),
            F.col("line_item_net_sales").alias("net_sales"),
        )
        late_df = self._late.read([batch_id]).withColumn("late_lines", F.lit(1))
        combined_df = counted_df.unionByName(late_df, allowMissingColumns=True)
        if self._totals.exists():
            combined_df = combined_df.unionByName(
                self._totals.read(), allowMissingColumns=True
            )
        return (
            combined_df.groupBy(*GROUP_KEYS)
            .agg(
                *(F.zeroifnull(F.sum(name)).alias(name) for name in MEASURES),
                F.min("first_batch").alias("first_batch"),
                F.count("batch").alias("arrivals"),
            )
            .where(F.col("arrivals") > 0)
            .drop("arrivals")
        )

    def read(self) -> DataFrame:
        """Return the totals as of the last completed batch."""
        return self._totals.read().drop("first_batch")

    def read_late(self) -> DataFrame:
        """Return the lines that exceeded the allowed lateness."""
        return self._late.read().drop("batch")
