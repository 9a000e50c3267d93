"""Storage for the customer registry."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.plans.customers import first_sightings
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.tables import BatchTable


class CustomerRegistry:
    """A table with one row per customer ID and its first-seen timestamp.

    Existing customers are never updated, so the registry is stored as append-only batches.
    """

    def __init__(
        self, spark: SparkSession, folder: str, window: DateWindow = DEFAULTS.window
    ):
        self._table = BatchTable(spark, folder)
        self._window = window

    def exists(self) -> bool:
        return bool(self._table.batches())

    def merge(self, customer_records: DataFrame) -> None:
        """Insert customer IDs not yet in the registry. The first merge is the initial load."""
        batch_id = self._table.next_batch()
        new_customers = first_sightings(customer_records, self._window).dropna(
            subset="customer_id"
        )
        if batch_id > 0:
            new_customers = new_customers.join(
                self._table.read(), "customer_id", "left_anti"
            )
        self._table.append(batch_id, new_customers.select("customer_id", "first_seen"))

    def read(self) -> DataFrame:
        """Read the registry, with `is_new` flagging customers added after the initial load."""
        is_new = F.col("batch") > 0
        return self._table.read().select(
            "customer_id", "first_seen", is_new.alias("is_new")
        )
