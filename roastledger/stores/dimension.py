"""Storage and upserts for the SKU dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import materialize
from roastledger.plans.revisions import sku_list_changes
from roastledger.plans.skus import (
    DIMENSION_COLUMNS,
    assign_keys,
    decode_skus,
    describe_keys,
)
from roastledger.settings import DEFAULTS, ProductRules
from roastledger.sources.scratch import spool
from roastledger.sources.tables import KeyedTable

# Columns required to decode a stored row again.
_SKU_LIST_COLUMNS = ("sku_row_id", "sku", "item_name", "sku_index", "appended")


class DimensionStore:
    """The SKU dimension table. Updates rewrite only affected rows but match a full rebuild.

    Upserts assume the catalog the dimension was built with; call `refresh` after it changes.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ProductRules = DEFAULTS.rules
    ):
        self._table = KeyedTable(spark, folder, ["sku_row_id"])
        self._rules = rules

    def exists(self) -> bool:
        return self._table.exists()

    def build(self, sku_list: DataFrame, catalog: DataFrame) -> None:
        """Build the dimension from the SKU list, replacing any existing contents."""
        keyed_df = assign_keys(sku_list, catalog, self._rules).withColumn(
            "appended", F.lit(False)
        )
        self._table.replace(self._decode(keyed_df, catalog))

    def upsert(self, updates_df: DataFrame, catalog: DataFrame) -> None:
        """Update the names of existing SKUs and insert new ones, using each SKU's latest update.

        An undocumented SKU inherits its attributes from the first SKU with the same `sku_index`,
        so stored undocumented SKUs that share a key with a changed row are decoded again too.
        """
        current_df = self._table.read()
        sku_list = current_df.select(*_SKU_LIST_COLUMNS).withColumn(
            "row_id", F.col("sku_row_id")
        )
        renamed_df, unmatched_df = sku_list_changes(sku_list, updates_df)
        inserts_df = assign_keys(unmatched_df, catalog, self._rules).withColumn(
            "appended", F.lit(True)
        )
        changed_df = spool(
            renamed_df.select(*_SKU_LIST_COLUMNS).unionByName(
                inserts_df.select(*_SKU_LIST_COLUMNS)
            )
        )

        dependent_df = lookup_join(
            current_df.where(~F.col("documented")),
            changed_df.select("sku_index").distinct(),
            ["sku_index"],
            "inner",
            spread_by=["sku_row_id"],
        ).join(changed_df, "sku_row_id", "left_anti")
        self._table.upsert(
            self._decode(
                changed_df.unionByName(dependent_df.select(*_SKU_LIST_COLUMNS)), catalog
            )
        )

    def refresh(self, catalog: DataFrame) -> None:
        """Decode all stored SKUs against a revised catalog, preserving earlier upserts."""
        current_df = self._table.read()
        keyed_df = assign_keys(
            current_df.withColumnRenamed("sku_row_id", "row_id"), catalog, self._rules
        )
        flagged_df = keyed_df.join(
            current_df.select("sku_row_id", "appended"), "sku_row_id"
        )
        self._table.replace(self._decode(flagged_df, catalog))

    def read(self) -> DataFrame:
        """Read the dimension for `build_fact`. Appended rows are numbered after the originals."""
        return self._table.read().select(*DIMENSION_COLUMNS, "sku_index", "appended")

    def _decode(self, keyed_df: DataFrame, catalog: DataFrame) -> DataFrame:
        keyed_df = materialize(keyed_df)
        decoded_df = decode_skus(
            keyed_df, describe_keys(keyed_df, catalog, self._rules), self._rules
        )
        return decoded_df.select(
            *dict.fromkeys((*DIMENSION_COLUMNS, *_SKU_LIST_COLUMNS, "documented"))
        )
