"""Monthly price index that controls for changes in product mix."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import register_pickle_by_value
from roastledger.functions.times import month_end, month_position
from roastledger.settings import DEFAULTS, DateWindow

register_pickle_by_value(__name__)


def fit_constant_mix_index(
    sales: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Regress log price per pound on SKU and month fixed effects for each channel.

    The channel's first month is the base (100). Months not connected to it through shared SKUs
    are null. The SKU effects are eliminated algebraically, leaving one equation per month: the
    solution is exact, takes one pass over the sales, and the size of the linear system does not
    depend on the number of SKUs.
    """
    schema = "channel string, month_end date, fact_rows bigint, price_index double"
    return (
        _build_month_equations(sales, window)
        .groupBy("channel")
        .applyInPandas(_solve, schema)
    )


def _solve(equations: pd.DataFrame) -> pd.DataFrame:
    """Solve one channel's equations for months connected to the base month, whose effect is 0."""
    equations = equations.sort_values("month_end")
    overlap = np.stack(equations["overlap"])[:, equations["month_position"] - 1]
    is_connected = np.arange(len(equations)) == 0
    for _ in range(len(equations)):
        is_connected = (overlap[is_connected] > 0).any(axis=0)
    free_idx = np.flatnonzero(is_connected)[1:]
    matrix = np.diag(equations["fact_rows"]) - overlap
    effects = np.where(is_connected, 0.0, np.nan)
    effects[free_idx] = np.linalg.solve(
        matrix[np.ix_(free_idx, free_idx)], equations["excess"].iloc[free_idx]
    )
    months = equations[["channel", "month_end", "fact_rows"]]
    return months.assign(price_index=100 * np.exp(effects))


def _build_month_equations(sales: DataFrame, window: DateWindow) -> DataFrame:
    """Build the normal equations for the month effects, one row per channel and month.

    `excess` is the sum of the month's log price deviations from their SKU means. `overlap` holds
    the weight that each month of the window has in those means.
    """
    n = F.col("n")
    months = range(1, window.months + 1)
    sku_stats = (
        sales.where(F.col("unit_price") > 0)
        .groupBy("channel", "sku", month_end())
        .agg(F.count("*").alias("n"), F.sum(F.log("unit_price")).alias("logs"))
        .withColumn("month_position", month_position("month_end", window))
        .groupBy("channel", "sku")
        .agg(
            F.collect_list(F.struct("month_end", "month_position", "n", "logs")).alias(
                "months"
            ),
            F.sum(n).alias("sku_rows"),
            (F.sum("logs") / F.sum(n)).alias("sku_mean"),
        )
        .withColumn("rows_in", F.map_from_arrays("months.month_position", "months.n"))
    )
    shares = F.transform(
        F.lit(list(months)),
        lambda month: F.zeroifnull(F.try_element_at("rows_in", month))
        / F.col("sku_rows"),
    )
    return (
        sku_stats.withColumn("shares", shares)
        .select("channel", "sku_mean", "shares", F.inline("months"))
        .groupBy("channel", "month_end", "month_position")
        .agg(
            F.sum(n).alias("fact_rows"),
            F.sum(F.col("logs") - n * F.col("sku_mean")).alias("excess"),
            F.array(*(F.sum(n * F.element_at("shares", m)) for m in months)).alias(
                "overlap"
            ),
        )
    )
