"""Versioned storage for the product catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.plans.catalog import ATTRIBUTES, build_catalog
from roastledger.plans.revisions import apply_delivery, select_sheet_columns
from roastledger.settings import DEFAULTS, ProductRules
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER, Feed
from roastledger.sources.scratch import save
from roastledger.sources.tables import TableSet


class CatalogStore:
    """The product catalog, stored with its source header and detail sheets.

    Revising one cost changes the mean for its origin, and therefore other products' imputed costs,
    so the catalog is fully rebuilt from the merged sheets. All three tables share an atomic commit.
    """

    def __init__(
        self, spark: SparkSession, folder: str, rules: ProductRules = DEFAULTS.rules
    ):
        self._tables = TableSet(spark, folder)
        self._rules = rules

    def exists(self) -> bool:
        return self._tables.exists()

    def build(self, header: DataFrame, detail: DataFrame) -> None:
        """Replace the stored sheets and rebuild the catalog from them."""
        with self._tables.next_version() as staging_dir:
            header = save(
                select_sheet_columns(SKU_HEADER, header), f"{staging_dir}/header"
            )
            detail = save(
                select_sheet_columns(SKU_DETAIL, detail), f"{staging_dir}/detail"
            )
            is_new_flags = header.select(
                F.col("row_id").alias("header_row_id"), "is_new"
            )
            catalog = build_catalog(header, detail, self._rules).join(
                is_new_flags, "header_row_id"
            )
            catalog.write.parquet(f"{staging_dir}/catalog")

    def merge(self, header_revisions: DataFrame, detail_revisions: DataFrame) -> None:
        """Upsert product revisions. This operation is idempotent."""
        self.build(
            apply_delivery(SKU_HEADER, self._tables.read("header"), header_revisions),
            apply_delivery(SKU_DETAIL, self._tables.read("detail"), detail_revisions),
        )

    def sheets(self) -> dict[Feed, DataFrame]:
        """Return the header and detail sheets with all revisions applied."""
        return {
            SKU_HEADER: self._tables.read("header"),
            SKU_DETAIL: self._tables.read("detail"),
        }

    def read(self) -> DataFrame:
        """Read the `build_catalog` output, with `is_new` flagging products added by a delivery."""
        return self._tables.read("catalog")

    def products(self) -> DataFrame:
        """Return the attributes of each product with a non-null `sku_index`."""
        return (
            self.read()
            .dropna(subset="sku_index")
            .select("sku_index", *ATTRIBUTES, "is_new")
        )
