"""SCD Type 2 history of the product catalog, loaded incrementally from files."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals
from roastledger.plans.history import product_versions
from roastledger.sources.deliveries import FILE_KEYS, read_files, typed_records
from roastledger.sources.feeds import DELIVERIES, SKU_DETAIL, SKU_HEADER, Feed
from roastledger.sources.intake import FileRegistry
from roastledger.sources.parallel import parallel_map
from roastledger.sources.scratch import save
from roastledger.sources.tables import TableSet

SHEETS = (SKU_HEADER, SKU_DETAIL)


class CatalogHistory:
    """Stores every product version. The initial load is revision 0, and each file adds a revision.

    Source rows are retained for all revisions. Each load is committed by one atomic rename, along
    with its file registry entries and quarantined records, so an interrupted load is safe to retry.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._tables = TableSet(spark, folder)
        self._files = FileRegistry(self._tables)

    def exists(self) -> bool:
        return self._tables.exists()

    def found(self, header: DataFrame, detail: DataFrame) -> None:
        """Initialize the history from the original sheets. Do nothing if it already exists."""
        if not self.exists():
            with self._tables.next_version() as staging_dir:
                sheets = (
                    df.withColumn("revision", F.lit(0)) for df in (header, detail)
                )
                self._add(dict(zip(SHEETS, sheets)), staging_dir)

    def extend(self, records: DataFrame) -> None:
        """Load the sheet files in a table like `csv_records`, ordered by their first row ID.

        A rejected file still consumes a revision number. A file redelivered unchanged is skipped,
        while an appended or modified file becomes a new revision.
        """
        is_sheet_feed = F.col("feed").isin([feed.name for feed in SHEETS])
        intake = self._files.take_in(DELIVERIES.check(records).where(is_sheet_feed))
        if intake.files.isEmpty():
            return
        ranked = running_totals(
            intake.files, ["first_row_id", *FILE_KEYS], {"place": F.lit(1)}
        )
        revision_col = (
            (F.col("place") + self.latest_revision()).cast("int").alias("revision")
        )
        with self._tables.next_version() as staging_dir:
            self._files.record(intake, staging_dir)
            revisions = save(
                ranked.select(revision_col, *FILE_KEYS), f"{staging_dir}/revisions"
            )

            def assign_revisions(feed: Feed) -> DataFrame:
                feed_revisions = revisions.where(F.col("feed") == feed.name)
                df = typed_records(intake.classified, feed)
                return lookup_join(
                    df, feed_revisions, ["file_name"], spread_by=["row_id"]
                )

            self._add({feed: assign_revisions(feed) for feed in SHEETS}, staging_dir)

    def extend_from_files(self, paths: Mapping[str, str]) -> None:
        """Run `extend` on CSV files or folders keyed by feed name, ordered after earlier files."""
        self.extend(self._files.after_earlier_files(read_files(self._spark, paths)))

    def read(self) -> DataFrame:
        """Return the stored output of `product_versions`."""
        return self._tables.read("history")

    def as_of(self, revision: int) -> DataFrame:
        """Return a snapshot of the products as of the given revision."""
        is_expired = (F.col("valid_to") <= revision).eqNullSafe(True)
        return self.read().where((F.col("valid_from") <= revision) & ~is_expired)

    def revisions(self) -> DataFrame | None:
        """Return the feed and file name of each revision, or None before the first delivery."""
        return self._tables.read_all("revisions")

    def latest_revision(self) -> int:
        return 0 if (revisions := self.revisions()) is None else revisions.count()

    def quarantined(self) -> DataFrame | None:
        """Return each malformed or rejected record once, or None before the first delivery."""
        return self._files.quarantined()

    def _add(self, sheets: Mapping[Feed, DataFrame], staging_dir: str) -> None:
        def append_rows(feed: Feed) -> DataFrame:
            columns = ("row_id", "revision", *(field.name for field in feed.required))
            new_df = save(
                feed.check(sheets[feed]).select(*columns), f"{staging_dir}/{feed.table}"
            )
            existing_df = self._tables.read_all(feed.table)
            return new_df if existing_df is None else existing_df.unionByName(new_df)

        versions = product_versions(*parallel_map(self._spark, append_rows, SHEETS))
        versions.write.parquet(f"{staging_dir}/history")
