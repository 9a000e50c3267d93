"""Streaming job that refits the wholesale forecast as sale lines arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from roastledger.models.two_stage import forecast
from roastledger.operators.months import monthly_totals
from roastledger.operators.sizing import materialize
from roastledger.plans.sales import select_channel
from roastledger.plans.series import join_pounds_and_customers
from roastledger.plans.totals import total_lines, join_unit_weights
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.scratch import checkpoint, save
from roastledger.sources.tables import TableSet
from roastledger.streaming.inbox import Inbox


class LiveForecast:
    """Keeps one total per month as state, so a refit never rereads earlier lines.

    After each batch, the monthly pounds and the resulting forecast are replaced atomically. The
    version number matches the batch ID, so a replayed batch is not counted twice.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._tables = TableSet(spark, folder)
        self._settings = settings

    def start(
        self, source: Inbox, dimension: DataFrame, growth: DataFrame
    ) -> StreamingQuery:
        growth, weights = checkpoint(growth), materialize(
            dimension.select("sku", "unit_lbs")
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            if batch_id in self._tables.versions():
                return
            totals = total_lines(batch_df, self._settings.window)
            lbs = join_unit_weights(totals, weights).select("month_end", "lbs")
            if self._tables.exists():
                lbs = lbs.unionByName(self.read_monthly_lbs())
            with self._tables.next_version() as staging_dir:
                monthly = save(
                    monthly_totals(lbs, "lbs", time="month_end"),
                    f"{staging_dir}/monthly_lbs",
                )
                series = join_pounds_and_customers(monthly, growth)
                forecast(series, self._settings).write.parquet(
                    f"{staging_dir}/forecast"
                )

        wholesale = select_channel(source.stream(), "b2b")
        return source.start(wholesale, "append", self._tables.folder, process_batch)

    def read(self) -> DataFrame:
        """Return the latest published forecast."""
        return self._tables.read("forecast")

    def read_monthly_lbs(self) -> DataFrame:
        return self._tables.read("monthly_lbs")
