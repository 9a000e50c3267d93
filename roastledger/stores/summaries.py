"""Storage and restatement of the monthly summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roastledger.plans.summaries import SUMMARY_KEYS, compare_summaries
from roastledger.sources.tables import KeyedTable


class SummaryStore:
    """Stores the published summaries. Earlier versions are retained as an audit trail."""

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, SUMMARY_KEYS)

    def exists(self) -> bool:
        return self._table.exists()

    def publish(self, summaries: DataFrame) -> None:
        self._table.replace(summaries)

    def restate(self, revised_df: DataFrame) -> DataFrame:
        """Overwrite the summaries, dropping obsolete groups, and return the changes in pounds."""
        previous_df = self.read()
        self.publish(revised_df)
        return compare_summaries(previous_df, self.read())

    def read(self) -> DataFrame:
        return self._table.read()
