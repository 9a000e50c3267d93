"""Streaming aggregates: each micro-batch upserts the groups that it changed.

There is no watermark, because an arbitrarily late line must still update its month. State grows
with the number of groups rather than lines. Lines are pre-aggregated by SKU before the dimension
join, so a hot SKU cannot cause skew, whichever batch it appears in.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastledger.operators.sizing import materialize
from roastledger.plans.customers import first_sightings
from roastledger.plans.matching import count_listings, sales_by_sku, unmatched_skus
from roastledger.plans.summaries import PRODUCT_FILTERS, SUMMARY_KEYS, summarise_totals
from roastledger.plans.totals import total_lines
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.scratch import checkpoint
from roastledger.sources.tables import KeyedTable
from roastledger.streaming.inbox import Inbox


class _LiveAggregate:
    keys: Sequence[str]

    def __init__(
        self, spark: SparkSession, folder: str, window: DateWindow = DEFAULTS.window
    ):
        self._table = KeyedTable(spark, folder, self.keys)
        self._window = window

    def read(self) -> DataFrame:
        """Return the aggregate as of the last completed batch."""
        return self._table.read()

    def _store(self, updates_df: DataFrame, batch_id: int) -> None:
        if self._table.has(batch_id):
            # Send a replayed batch to the noop sink: Spark commits its state only if it executes.
            updates_df.write.format("noop").mode("append").save()
        else:
            self._table.upsert(updates_df, batch_id)


class LiveSummaries(_LiveAggregate):
    """Maintains the dashboard's monthly summaries, using the stored table as state."""

    keys = SUMMARY_KEYS

    def start(self, source: Inbox, dimension: DataFrame) -> StreamingQuery:
        skus = materialize(
            dimension.select("sku", "unit_lbs", *PRODUCT_FILTERS).dropna()
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if not self._table.has(batch_id):
                new_df = summarise_totals(total_lines(batch_df, self._window), skus)
                self._table.upsert(self._added_to_stored(new_df), batch_id)

        return source.start(
            source.stream(), "append", self._table.folder, process_batch
        )

    def read(self) -> DataFrame:
        return self._table.read().drop("fact_rows")

    def _added_to_stored(self, new_df: DataFrame) -> DataFrame:
        if not self._table.exists():
            return new_df
        existing_df = self._table.read().withColumn("is_new", F.lit(False))
        weighted_price_sum = F.sum(F.col("unit_price") * F.col("fact_rows"))
        return (
            existing_df.unionByName(new_df.withColumn("is_new", F.lit(True)))
            .groupBy(*self.keys)
            .agg(
                F.sum("sales").alias("sales"),
                (weighted_price_sum / F.sum("fact_rows")).alias("unit_price"),
                F.sum("fact_rows").alias("fact_rows"),
                F.bool_or("is_new").alias("changed"),
            )
            .where("changed")
            .drop("changed")
        )


class LiveUnmatchedSkus(_LiveAggregate):
    """Tracks SKUs that appear in sales but cannot be matched."""

    keys = ("sku", "reason")

    def start(self, source: Inbox, sku_weights: DataFrame) -> StreamingQuery:
        listings = materialize(count_listings(sku_weights))

        def process_batch(updates_df: DataFrame, batch_id: int) -> None:
            # Checkpointing evaluates every partition exactly once, which the state commit requires.
            self._store(unmatched_skus(checkpoint(updates_df), listings), batch_id)

        sku_sales = sales_by_sku(source.stream(), self._window)
        return source.start(sku_sales, "update", self._table.folder, process_batch)


class LiveCustomerFirstSeen(_LiveAggregate):
    """Tracks when each customer was first seen. At high cardinality, use the RocksDB state store."""

    keys = ("customer_id",)

    def start(self, source: Inbox) -> StreamingQuery:
        identified_df = source.stream().dropna(subset="customer_id")
        first_seen_df = first_sightings(identified_df, self._window)
        return source.start(first_seen_df, "update", self._table.folder, self._store)
