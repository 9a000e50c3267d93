"""Versioned store for all five input feeds and the outputs published from them."""

from __future__ import annotations

import operator
from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger import exports
from roastledger.analysis import SalesAnalysis
from roastledger.operators.time_inference import merge_tallies, overturned
from roastledger.plans.revisions import apply_delivery
from roastledger.plans.summaries import (
    revised_skus,
    split_product_totals,
    summary_month,
    totals_by_product,
)
from roastledger.plans.totals import add_totals, total_lines
from roastledger.settings import DEFAULTS, DateWindow, Settings
from roastledger.sources import deliveries
from roastledger.sources.csv_files import FILE_COLUMN
from roastledger.sources.export_times import (
    tally_parts,
    with_export,
    with_standard_times,
)
from roastledger.sources.feeds import (
    CUSTOMERS,
    FEEDS,
    SKU_DETAIL,
    SKU_HEADER,
    SKU_LIST,
    TRANSACTIONS,
    Feed,
    InputError,
)
from roastledger.sources.folders import literal
from roastledger.sources.inputs import csv_inputs, read_exports
from roastledger.sources.intake import FileRegistry, Intake
from roastledger.sources.parallel import run_concurrently, parallel_map
from roastledger.sources.releases import Release
from roastledger.sources.scratch import checkpoint, save
from roastledger.sources.tables import MonthlyTable, TableSet, get_distinct_months
from roastledger.sources.zone_map import ZoneMap, overlaps

# Maximum number of versions a month's totals can span before they are compacted into one.
MOST_LAYERS = 8

# Files in these feeds may gain new rows, but rows that were already loaded must not change.
_APPEND_ONLY_FEEDS = (TRANSACTIONS.name, CUSTOMERS.name)
# Settings that control how timestamp strings are parsed.
_TIME_PARSING_SETTINGS = ("time_forms", "infer_times")


class _DateOrderVotes(NamedTuple):
    """Vote counts for all exports and for newly delivered ones, plus exports whose order changed.

    Each field is None when it has no data.
    """

    of_all: DataFrame | None = None
    of_delivered: DataFrame | None = None
    overturned: DataFrame | None = None


class Ledger:
    """Incrementally maintains the dashboard feed and wholesale forecast, matching a full rebuild.

    Each refresh writes one version containing its new rows, loaded files, quarantined records and
    outputs. The version is committed atomically, so a failed refresh leaves the previous one in
    place and is safe to retry.

    A refresh recomputes only what its delivery affects. Sale lines are read once and aggregated by
    SKU and month. New lines rewrite their own months, and a revised product rewrites the months in
    which its SKUs sold. The dimension and customer count are reused until their feeds get new data.
    New totals are stored as deltas, so a late-arriving line does not copy its month's totals.

    Timestamps are stored as raw strings. With `infer_times`, date order votes from appended rows
    are added to the file's earlier votes. If that changes the file's inferred day/month order, or
    if the date window changes, only the affected months are reaggregated, using a `ZoneMap` to
    prune the stored files. The zone map is updated only in those cases. Changing the time parsing
    settings triggers a full reaggregation.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings = DEFAULTS):
        self._spark = spark
        self._tables = TableSet(spark, folder)
        self._files = FileRegistry(self._tables)
        self._settings = settings

    def exists(self) -> bool:
        return self._tables.exists()

    def found(
        self, analysis: SalesAnalysis, csv_paths: Mapping[str, str] | None = None
    ) -> exports.Report:
        """Load the five raw inputs and publish their outputs. Do nothing if the ledger exists.

        `csv_paths` maps each feed to its source files, so that only new records are loaded if one
        of them is redelivered. Timestamps already inferred by the analysis are final;
        `found_from_files` keeps the raw strings instead.
        """
        if self.exists():
            return {}
        inputs = dict(zip(FEEDS, analysis.inputs(*FEEDS)))
        inputs |= {
            feed: with_export(inputs[feed]) for feed in (TRANSACTIONS, CUSTOMERS)
        }
        with self._tables.next_version() as staging_dir:
            if csv_paths:
                records = deliveries.read_files(self._spark, csv_paths)
                self._files.record(self._files.take_in(records), staging_dir)
            return self._update(self._save(inputs, staging_dir), staging_dir)

    def found_from_files(self, folder: str | None) -> exports.Report:
        """Run `found` on the inputs in `folder`, or at the paths configured in the settings."""
        spark, settings = self._spark, self._settings
        analysis = SalesAnalysis(
            spark, lambda feed: read_exports(spark, folder, feed, settings)
        )
        return self.found(analysis, csv_inputs(spark, folder, settings))

    def refresh(self, records: DataFrame | None = None) -> exports.Report:
        """Ingest new records from a table like `csv_records`, apply new settings and republish.

        Only the new rows of an appended file are loaded. An overwritten sheet or SKU list is a new
        revision, in which a higher `row_id` is more recent. If previously loaded records changed
        in a transactions or customers file, the whole delivery is rejected.
        """
        intake = None if records is None else self._files.take_in(records)
        has_new_files = intake is not None and not intake.files.isEmpty()
        if not has_new_files and not self._changed_settings():
            return {}
        with self._tables.next_version() as staging_dir:
            return self._update(
                self._receive(intake, staging_dir) if has_new_files else {}, staging_dir
            )

    def refresh_from_files(self, paths: Mapping[str, str]) -> exports.Report:
        """Run `refresh` on CSV files or folders keyed by feed name, ordered after earlier files."""
        if not paths:
            return self.refresh()
        records = deliveries.read_files(self._spark, paths)
        return self.refresh(self._files.after_earlier_files(records))

    def loaded_files(self) -> DataFrame | None:
        """Return the feed, name and record count of each loaded file, or None if there are none."""
        return self._files.loaded()

    def quarantined(self) -> DataFrame | None:
        """Return each malformed or rejected record once, or None before any file is loaded."""
        return self._files.quarantined()

    def outputs(self) -> str:
        """Return the immutable version folder whose `current` holds the latest CSV outputs."""
        return list(self._tables.paths().values())[-1]

    def release(self, folder: str) -> Release:
        """Publish the latest version as single-file dashboard exports, without reading sale lines.

        Version n maps to release n + 1, so this is idempotent: a retry completes an interrupted
        release and leaves a committed one unchanged. Only this ledger may write to the folder.
        """
        tables = (
            self._tables.read("dimension"),
            MonthlyTable(self._tables, "summaries").read(),
        )
        return exports.release_tables(*tables, folder, self._tables.next_number())

    def _receive(self, intake: Intake, staging_dir: str) -> dict[Feed, DataFrame]:
        """Stage the valid records of each feed that has any."""
        modified_file = intake.files.where(
            F.col("rewritten") & F.col("feed").isin(*_APPEND_ONLY_FEEDS)
        ).first()
        if modified_file:
            raise InputError(
                f"{modified_file.file_name} no longer starts with the records that were loaded from it. "
                "Deliver new records under a new name, or follow a re-sent export with `changes`."
            )
        self._files.record(intake, staging_dir)
        valid_df = intake.classified.where(F.col("status") == "good")
        feed_names = valid_df.agg(F.collect_set("feed")).first()[0]

        def parse(feed: Feed) -> DataFrame:
            df = deliveries.typed_records(intake.classified, feed)
            has_timestamps = feed.name in _APPEND_ONLY_FEEDS
            return (
                df.withColumnRenamed("file_name", FILE_COLUMN) if has_timestamps else df
            )

        return self._save(
            {feed: parse(feed) for feed in FEEDS if feed.name in feed_names},
            staging_dir,
        )

    def _save(
        self, dfs: Mapping[Feed, DataFrame], staging_dir: str
    ) -> dict[Feed, DataFrame]:
        saved = parallel_map(
            self._spark, lambda f: save(dfs[f], f"{staging_dir}/{f.table}"), list(dfs)
        )
        return dict(zip(dfs, saved))

    def _described_settings(self) -> dict[str, str]:
        options = {
            n: getattr(self._settings, n)
            for n in ("infer_times", "rules", "forecast_year")
        }
        return {
            name: str(value)
            for name, value in (vars(self._settings.window) | options).items()
        }

    def _changed_settings(self) -> set[str]:
        stored = self._tables.read_note("settings") or {}
        return {
            key
            for key, value in self._described_settings().items()
            if stored.get(key) != value
        }

    def _update(
        self, new_dfs: Mapping[Feed, DataFrame], staging_dir: str
    ) -> exports.Report:
        """Update the derived tables from the new rows and settings, then publish the outputs."""
        changed = self._changed_settings() | set(new_dfs)
        merged = SalesAnalysis(
            self._spark, lambda feed: self._merged(feed, new_dfs), self._settings
        )

        def read_or_rebuild(name: str, *depends_on: Feed | str) -> DataFrame:
            if changed.isdisjoint(depends_on):
                return self._tables.read(name)
            return save(getattr(merged, name), f"{staging_dir}/{name}")

        dimension_deps = ("rules", SKU_HEADER, SKU_DETAIL, SKU_LIST)
        needs_reparse = not changed.isdisjoint(_TIME_PARSING_SETTINGS)
        dimension, growth, (totals, stale_months) = run_concurrently(
            self._spark,
            lambda: read_or_rebuild("dimension", *dimension_deps),
            lambda: read_or_rebuild(
                "customer_growth", "start", "end", *_TIME_PARSING_SETTINGS, CUSTOMERS
            ),
            lambda: self._update_totals(
                new_dfs.get(TRANSACTIONS), needs_reparse, staging_dir
            ),
        )
        if stale_months is not None and not changed.isdisjoint(dimension_deps):
            other_totals = totals.where(~F.col("month_end").isin(stale_months))
            stale_months = sorted(
                {*stale_months, *self._months_revised(other_totals, dimension)}
            )

        affected = (
            totals
            if stale_months is None
            else totals.where(F.col("month_end").isin(stale_months))
        )
        summaries, figures = split_product_totals(
            checkpoint(totals_by_product(affected, dimension))
        )
        recomputed = {
            "summaries": summaries.select("*", summary_month()),
            "figures": figures,
        }
        summaries, figures = parallel_map(
            self._spark,
            lambda name: MonthlyTable(self._tables, name).rewrite(
                staging_dir, recomputed[name], stale_months
            ),
            list(recomputed),
        )
        self._tables.write_note(staging_dir, "settings", self._described_settings())
        results = exports.AnalysisResults(
            dimension, summaries.drop("month_end"), figures, growth
        )
        report = exports.write_outputs(
            results, self._settings, f"{staging_dir}/{exports.CURRENT}"
        )
        return {
            **report,
            "months_rewritten": (
                "all" if stale_months is None else list(map(str, stale_months))
            ),
        }

    def _months_revised(self, totals: DataFrame, dimension: DataFrame) -> list[date]:
        """Return the months in `totals` with a SKU that differs from the stored dimension."""
        if totals.isEmpty():
            return []
        changed_skus = revised_skus(self._tables.read("dimension"), dimension)
        return get_distinct_months(totals.join(changed_skus, "sku", "left_semi"))

    def _update_totals(
        self, lines: DataFrame | None, full_refresh: bool, staging_dir: str
    ) -> tuple[DataFrame, list[date] | None]:
        """Update the totals and return them with the changed months (None means all months)."""
        table = MonthlyTable(self._tables, "totals")
        new_parts = [] if lines is None else [lines]
        if full_refresh:
            parts = self._stored(TRANSACTIONS) + new_parts
            vote_counts = self._update_votes(parts, full_refresh, staging_dir).of_all
            totals = reduce(
                add_totals, (self._total(part, vote_counts) for part in parts)
            )
            return table.rewrite(staging_dir, totals), None

        votes = self._update_votes(new_parts, full_refresh, staging_dir)
        restated, parts = self._restate(votes)
        parts += [self._total(part, votes.of_delivered) for part in new_parts]
        if not parts:
            return table.read(), []
        delta_df = checkpoint(reduce(add_totals, parts))
        months = sorted({*restated, *get_distinct_months(delta_df)})
        layers = table.layers()
        to_compact = [
            m for m in months if m not in restated and layers.get(m, 0) >= MOST_LAYERS
        ]
        output_df = (
            add_totals(table.read(to_compact), delta_df) if to_compact else delta_df
        )
        return (
            table.add(staging_dir, output_df, replacing=[*restated, *to_compact]),
            months,
        )

    def _total(self, lines: DataFrame, vote_counts: DataFrame | None) -> DataFrame:
        normalized_df = with_standard_times(
            lines, TRANSACTIONS, self._settings, vote_counts
        )
        return total_lines(normalized_df, self._settings.window)

    def _restate(self, votes: _DateOrderVotes) -> tuple[list[date], list[DataFrame]]:
        """Return the months affected by a window or date order change, and their partial totals."""
        previous = self._tables.read_note("settings")
        old_window = DateWindow(
            *(date.fromisoformat(previous[key]) for key in ("start", "end"))
        )
        changed_ranges = self._settings.window.differences(old_window)
        if not changed_ranges and votes.overturned is None:
            return [], []

        zones_dir = f"{self._tables.folder}/zones"
        path_groups = self._stored_paths(TRANSACTIONS)
        zone_maps = [
            ZoneMap(self._spark, zones_dir, paths, self._settings)
            for paths in path_groups
        ]
        for zone_map in zone_maps:
            zone_map.update()
        zones = reduce(
            DataFrame.unionByName, (zone_map.zones() for zone_map in zone_maps)
        )
        affected = zones.where(
            reduce(operator.or_, map(overlaps, changed_ranges), F.lit(False))
        )
        if votes.overturned is not None:
            changed_exports = votes.overturned.toDF("turned")
            affected = affected.union(
                zones.join(changed_exports, F.equal_null("export", "turned"), "semi")
            )
        if not (months := get_distinct_months(affected)):
            return [], []
        month_filter = F.col("month_end").isin(months)
        return months, [
            self._total(zm.open(month_filter), votes.of_all).where(month_filter)
            for zm in zone_maps
        ]

    def _update_votes(
        self, parts: Sequence[DataFrame], full_refresh: bool, staging_dir: str
    ) -> _DateOrderVotes:
        """Merge these lines' date order votes into the stored counts; reset on `full_refresh`."""
        has_votes = (
            self._settings.infer_times
            and not full_refresh
            and self._tables.latest("time_votes")
        )
        existing = self._tables.read("time_votes") if has_votes else None
        if not (vote_counts := tally_parts(parts, self._settings)):
            return _DateOrderVotes(existing)
        if existing is None:
            merged = save(merge_tallies(*vote_counts), f"{staging_dir}/time_votes")
            return _DateOrderVotes(merged, merged)
        delta = checkpoint(merge_tallies(*vote_counts))
        merged = save(merge_tallies(existing, delta), f"{staging_dir}/time_votes")
        delivered = merged.join(delta, "export", "left_semi")
        changed = overturned(existing, merged)
        return _DateOrderVotes(
            merged, delivered, None if changed.isEmpty() else changed
        )

    def _stored_paths(self, feed: Feed) -> list[list[str]]:
        """Group a feed's paths into initial and incremental loads, whose schemas may differ."""
        initial, *later = self._tables.versions() or [0]
        parts = (
            self._tables.parts(feed.table, versions) for versions in ([initial], later)
        )
        return list(filter(None, parts))

    def _stored(self, feed: Feed) -> list[DataFrame]:
        return [
            self._spark.read.parquet(*map(literal, part))
            for part in self._stored_paths(feed)
        ]

    def _merged(self, feed: Feed, new_dfs: Mapping[Feed, DataFrame]) -> DataFrame:
        base, *deltas = (
            df for df in (*self._stored(feed), new_dfs.get(feed)) if df is not None
        )
        df = (
            apply_delivery(feed, base, reduce(DataFrame.unionByName, deltas))
            if deltas
            else base
        )
        return (
            with_standard_times(df, feed, self._settings) if feed is CUSTOMERS else df
        )
