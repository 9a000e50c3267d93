"""Jobs that run the analysis and publish its results as files.

A job's outputs are published atomically to the folder returned by `resolve_current_outputs`.
Reruns overwrite them, so an interrupted job is safe to retry. Give each job its own output folder.
Each output is a directory of part files; `release_dashboard` writes single named files instead.
"""

from __future__ import annotations

import logging
from contextlib import AbstractContextManager
from functools import reduce
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roastledger.analysis import SalesAnalysis
from roastledger.functions.channels import CHANNELS
from roastledger.functions.numbers import total
from roastledger.models import two_stage
from roastledger.operators.months import monthly_totals
from roastledger.operators.sizing import materialize
from roastledger.plans.matching import join_coverage
from roastledger.plans.sales import is_documented
from roastledger.plans.series import join_pounds_and_customers
from roastledger.plans.skus import DIMENSION_COLUMNS
from roastledger.plans.summaries import SUMMARY_KEYS, summarise_totals
from roastledger.plans.totals import monthly_figures
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.csv_files import read_csv_text, write_csv
from roastledger.sources.feeds import FEEDS, require_columns
from roastledger.sources.parallel import run_concurrently, parallel_map
from roastledger.sources.publishing import resolve_published_path, publishing
from roastledger.sources.releases import Release, Releases
from roastledger.sources.scratch import checkpoint, save

log = logging.getLogger(__name__)

# Audit metrics for a run, keyed by name.
Report = dict[str, Any]

CURRENT = "current"
DIMENSION_FILE = "encoded_SKUs.csv"

# Maps each output of a full run to its weight column (in pounds).
POUNDS_COLUMNS = {
    "sku_dimension": "unit_lbs",
    **dict.fromkeys(CHANNELS, "sales"),
    "b2b_monthly_series": "lbs",
    "b2b_forecast": "monthly_sales_forecast",
}

# Data types of the exported non-string columns.
_DIMENSION_TYPES = {
    "sku_row_id": "bigint",
    "cost": "double",
    "geisha": "boolean",
    "microlot": "boolean",
    "unit_lbs": "double",
}
_SUMMARY_TYPES = {
    "year": "int",
    "month": "int",
    "sales": "double",
    "unit_price": "double",
}


class AnalysisResults(NamedTuple):
    """The tables used to derive all outputs and audit metrics of a full run."""

    dimension: DataFrame
    summaries: DataFrame
    monthly_figures: DataFrame
    customer_growth: DataFrame


def stage_outputs(
    spark: SparkSession, output_folder: str
) -> AbstractContextManager[str]:
    """Provide a staging directory that is committed as the current outputs on success."""
    return publishing(spark, output_folder, CURRENT, replace=True)


def resolve_current_outputs(spark: SparkSession, output_folder: str) -> str:
    """Return `<output_folder>/current`, or the latest committed path on an object store."""
    return resolve_published_path(spark, output_folder, CURRENT)


def export_dimension(analysis: SalesAnalysis, output_folder: str) -> None:
    """Publish the SKU dimension as the CSV output `sku_dimension`."""
    with stage_outputs(analysis.spark, output_folder) as staging_dir:
        _write_dimension(analysis.dimension, staging_dir)


def export_fact(
    analysis: SalesAnalysis, output_folder: str, channel: str | None = None
) -> Report:
    """Publish the fact table, optionally for one channel, as the Parquet output `sales_fact`."""
    fact = analysis.fact if channel is None else analysis.channel(channel)
    with stage_outputs(analysis.spark, output_folder) as staging_dir:
        row_count = save(fact, f"{staging_dir}/sales_fact").count()
    return _write_run_report(
        output_folder, coverage=analysis.coverage.first().asDict(), rows=row_count
    )


def export_summaries(analysis: SalesAnalysis, output_folder: str) -> DataFrame:
    """Publish the dashboard feed as the CSV outputs `b2c`, `b2b` and `retail`; return its rows."""
    with stage_outputs(analysis.spark, output_folder) as staging_dir:
        return _write_summaries(analysis.summaries, staging_dir)


def export_forecast(analysis: SalesAnalysis, output_folder: str) -> Report:
    """Publish the CSV outputs `b2b_monthly_series` and `b2b_forecast`."""
    with stage_outputs(analysis.spark, output_folder) as staging_dir:
        fits = _write_forecast(
            analysis.wholesale_series, analysis.settings, staging_dir
        )
    return _write_run_report(output_folder, fits=fits)


def release_dashboard(
    analysis: SalesAnalysis, folder: str, number: int | None = None
) -> Release:
    """Publish `b2c.csv`, `b2b.csv`, `retail.csv` and the SKU dimension as a versioned release.

    Channel files are sorted by their grouping keys. The dimension is sorted with documented SKUs
    first, then in SKU list order.
    """
    dimension = materialize(analysis.dimension)
    return release_tables(
        dimension, analysis.using(dimension).summaries, folder, number
    )


def release_tables(
    dimension: DataFrame, summaries: DataFrame, folder: str, number: int | None = None
) -> Release:
    """Publish a release from a precomputed dimension and summaries; see `release_dashboard`."""
    summaries = materialize(summaries.select(*SUMMARY_KEYS, "sales", "unit_price"))
    outputs = {
        f"{channel}.csv": _select_channel_summary(
            summaries.orderBy(*SUMMARY_KEYS), channel
        )
        for channel in CHANNELS
    }
    sorted_dimension = dimension.orderBy(~is_documented(), "sku_row_id").select(
        *DIMENSION_COLUMNS
    )
    outputs[DIMENSION_FILE] = sorted_dimension.drop("sku_row_id")
    return Releases(dimension.sparkSession, folder).publish(outputs, number)


def run_full_analysis(
    spark: SparkSession,
    input_folder: str | None,
    output_folder: str,
    settings: Settings = DEFAULTS,
) -> Report:
    """Run the analysis on the five inputs and publish the six outputs in `POUNDS_COLUMNS`.

    All inputs are validated up front. Sales lines are scanned once and aggregated by SKU and
    month; all outputs and audit metrics are derived from those totals.
    """
    analysis = SalesAnalysis.from_folder(spark, input_folder, settings)
    analysis.inputs(*FEEDS)
    dimension, totals = run_concurrently(
        spark,
        lambda: materialize(analysis.dimension),
        lambda: materialize(analysis.totals),
    )
    monthly_metrics = checkpoint(monthly_figures(totals, dimension))
    summaries = summarise_totals(totals, dimension)
    results = AnalysisResults(
        dimension, summaries, monthly_metrics, analysis.customer_growth
    )
    with stage_outputs(spark, output_folder) as staging_dir:
        report = write_outputs(results, settings, staging_dir)
    return _write_run_report(output_folder, **report)


def write_outputs(results: AnalysisResults, settings: Settings, folder: str) -> Report:
    """Write the six outputs concurrently; return coverage, channel row counts and model fits."""
    metrics = results.monthly_figures
    wholesale = metrics.where((F.col("channel") == "b2b") & (F.col("fact_rows") > 0))
    monthly_lbs = monthly_totals(wholesale, "lbs", (), "month_end")
    fits, coverage, row_counts, *_ = run_concurrently(
        metrics.sparkSession,
        lambda: _write_forecast(
            join_pounds_and_customers(monthly_lbs, results.customer_growth),
            settings,
            folder,
        ),
        lambda: join_coverage(metrics).first().asDict(),
        lambda: dict(
            metrics.groupBy("channel").agg(F.expr("sum(lines * fact_rows)")).collect()
        ),
        lambda: _write_summaries(results.summaries, folder),
        lambda: _write_dimension(results.dimension, folder),
    )
    channel_rows = {channel: row_counts.get(channel, 0) for channel in CHANNELS}
    return {"coverage": coverage, "channel_rows": channel_rows, "fits": fits}


def _write_dimension(dimension: DataFrame, folder: str) -> None:
    write_csv(dimension.select(*DIMENSION_COLUMNS), f"{folder}/sku_dimension")


def _select_channel_summary(summaries: DataFrame, channel: str) -> DataFrame:
    drop_columns = ("channel",) if channel == "b2c" else ("channel", "source")
    return summaries.where(F.col("channel") == channel).drop(*drop_columns)


def _write_summaries(summaries: DataFrame, folder: str) -> DataFrame:
    sorted_df = checkpoint(summaries.drop("fact_rows").orderBy(*SUMMARY_KEYS))

    def write_channel(channel: str) -> None:
        write_csv(_select_channel_summary(sorted_df, channel), f"{folder}/{channel}")

    parallel_map(summaries.sparkSession, write_channel, CHANNELS)
    return sorted_df


def _write_forecast(series: DataFrame, settings: Settings, folder: str) -> list[Report]:
    series = checkpoint(series)
    forecast = two_stage.forecast(series, settings)
    write_csv(series.orderBy("month_end"), f"{folder}/b2b_monthly_series")
    write_csv(forecast.orderBy("month_index"), f"{folder}/b2b_forecast")
    return [row.asDict() for row in two_stage.fit_report(series).collect()]


def _write_run_report(output_folder: str, **figures: Any) -> Report:
    log.info("Published in %s: %s", output_folder, figures)
    return figures


def read_output(
    spark: SparkSession, output_folder: str, name: str, types: dict[str, str]
) -> DataFrame:
    """Read a published CSV output, casting the columns in `types`; the rest stay strings."""
    return _read_typed(
        spark, resolve_current_outputs(spark, output_folder), name, types
    )


def _read_typed(
    spark: SparkSession, outputs: str, name: str, types: dict[str, str]
) -> DataFrame:
    df = read_csv_text(spark, f"{outputs}/{name}")
    require_columns(df.columns, types, f"The output {name}")
    return df.withColumns(
        {column: F.col(column).cast(dtype) for column, dtype in types.items()}
    )


def read_dimension(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read a published SKU dimension for use in building a fact table."""
    return read_output(spark, output_folder, "sku_dimension", _DIMENSION_TYPES)


def read_summaries(spark: SparkSession, output_folder: str) -> DataFrame:
    """Read and union the three published channel summaries."""
    current_dir = resolve_current_outputs(spark, output_folder)
    b2c, b2b, retail = (
        _read_typed(spark, current_dir, name, _SUMMARY_TYPES).withColumn(
            "channel", F.lit(name)
        )
        for name in CHANNELS
    )
    combined_df = b2c.unionByName(b2b.unionByName(retail), allowMissingColumns=True)
    return combined_df.select(*SUMMARY_KEYS, "sales", "unit_price")


def compute_control_totals(spark: SparkSession, output_folder: str) -> DataFrame:
    """Compute control totals (row count and pounds) for each published output of a full run."""
    current_dir = resolve_current_outputs(spark, output_folder)

    def summarise(name: str) -> DataFrame:
        lbs_column = POUNDS_COLUMNS[name]
        return _read_typed(spark, current_dir, name, {lbs_column: "double"}).agg(
            F.lit(name).alias("output_name"),
            F.count("*").alias("row_count"),
            total(lbs_column).alias("total_lbs"),
        )

    return reduce(
        DataFrame.unionByName, parallel_map(spark, summarise, list(POUNDS_COLUMNS))
    )
