"""Streaming job that appends incoming sale lines to the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import materialize
from roastledger.plans.matching import count_listings, unmatched_lines, unmatched_reason
from roastledger.plans.sales import analysed_lines, with_channel, with_measures
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.tables import BatchTable
from roastledger.streaming.inbox import Inbox

LIVE_FACT_COLUMNS = (
    *("row_id", "sku_row_id", "created_at", "sku", "customer_id"),
    *("channel", "origin", "quantity", "lbs", "unit_price"),
)


class LiveFact:
    """Routes each analysed line exactly once to either the fact table or the unmatched lines.

    One join per batch produces both. They are committed together under the batch ID as the
    `matched=yes` and `matched=no` partitions, so a replay after a restart creates no duplicates.
    Hot SKUs are detected separately for each batch.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DateWindow = DEFAULTS.window
    ):
        self._folder = folder
        self._table = BatchTable(spark, f"{folder}/rows")
        self._window = window

    def start(self, source: Inbox, dimension: DataFrame) -> StreamingQuery:
        skus = materialize(dimension.select("sku_row_id", "sku", "origin", "unit_lbs"))
        with_weight = skus.where(F.isnotnull("unit_lbs")).withColumn(
            "fact_rows", F.lit(1)
        )
        missing_weight = count_listings(skus).where(F.col("fact_rows") == 0)
        listings = materialize(
            with_weight.unionByName(missing_weight, allowMissingColumns=True)
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            analysed_df = analysed_lines(batch_df, self._window)
            joined = lookup_join(
                analysed_df,
                listings,
                ["sku"],
                spread_by=["row_id"],
                key_profile=batch_df,
            )
            matched = (
                F.when(F.col("fact_rows") > 0, "yes").otherwise("no").alias("matched")
            )
            audit_cols = (
                "line_item_net_sales",
                unmatched_reason().alias("reason"),
                matched,
            )
            output_df = with_channel(with_measures(joined)).select(
                *LIVE_FACT_COLUMNS, *audit_cols
            )
            self._table.append(batch_id, output_df, partition_by="matched")

        return source.start(source.stream(), "append", self._folder, process_batch)

    def read(self) -> DataFrame:
        return (
            self._table.read()
            .where(F.col("matched") == "yes")
            .select(*LIVE_FACT_COLUMNS)
        )

    def read_unmatched(self) -> DataFrame:
        return unmatched_lines(self._table.read().where(F.col("matched") == "no"))
