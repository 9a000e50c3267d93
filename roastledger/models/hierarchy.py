"""Hierarchical sales forecast, reconciled so that all levels from channel to SKU add up.

Each series at each level selects its model by holdout error over the last year. Aggregates are
far less volatile than their components, so the levels are then reconciled top-down: each
parent's forecast is allocated to its children (Athanasopoulos, Ahmed and Hyndman, 2009).

Individual products turn over quickly and their trends rarely persist. A child's share is therefore
a weighted average of its historical shares, unless its model far outperformed its yearly mean.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import register_pickle_by_value
from roastledger.functions.times import month_position
from roastledger.operators.lookup import lookup_join
from roastledger.operators.months import monthly_totals
from roastledger.settings import DEFAULTS, DateWindow, Settings
from roastledger.sources.scratch import spool

register_pickle_by_value(__name__)

# Hierarchy levels from the top down, mapped to the key column each adds to a series' path.
LEVELS = {
    "channel": "channel",
    "origin": "origin",
    "product": "sku_index",
    "sku": "sku",
}
PATH = tuple(LEVELS.values())

# Ordered by complexity; ties go to the simpler model.
MODELS = (
    "recent_mean",
    "yearly_mean",
    "linear_trend",
    "customer_driven",
    "seasonal_trend",
)
MIN_TREND_MONTHS = 12

# Trailing holdout lengths, chosen so that models are evaluated on every season and horizon.
HOLDOUT_MONTHS = (12, 9, 6, 3)

# Weights of a child's allocation components: its shares of the last quarter, the last year and
# the full history, and an equal share.
SHARE_WEIGHTS = (0.2, 0.3, 0.45, 0.05)

# A child's forecast replaces its history if its RMSE is below this fraction of the yearly mean's.
TRUSTED_ERROR = 0.2

# Shrinks a channel's forecast towards its yearly mean, keeping this fraction of the difference.
# Most growth comes from products not yet launched and must not be allocated to existing ones.
CHANNEL_DAMPING = 0.3

# Added to every share so that the parent is split evenly when all its children forecast zero.
_EPSILON_LBS = 1e-9

_BASE_FORECAST_SCHEMA = (
    "model string, holdout_rmse double, "
    "base array<double>, damped array<double>, claims array<double>"
)


def build_reconciled_forecast(
    sales: DataFrame, growth: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return twelve monthly forecasts per series, with null path columns below its `level`.

    `base_lbs` is the base forecast from the selected `model` and `forecast_lbs` is the
    reconciled forecast; both are non-negative. `holdout_rmse` is the model's error on the
    holdout months, or null if the series has too little history to evaluate.
    """
    window = settings.window
    customers = np.full(window.months, np.nan)
    for month, count in growth.select(
        month_position("month_end", window), "customers"
    ).collect():
        customers[month - 1] = count
    january_index = window.month_index(settings.forecast_year, 1)
    target_months = window.month_position(settings.forecast_year, 1) + np.arange(12)

    @F.pandas_udf(_BASE_FORECAST_SCHEMA)
    def base_forecast_udf(months: pd.Series, lbs: pd.Series) -> pd.DataFrame:
        history = _history_matrix(months, lbs, len(customers))
        return _select_best_forecasts(history, customers, target_months)

    base_forecasts = spool(
        _build_hierarchy_series(sales, window)
        .withColumn("own", base_forecast_udf("sold.month", "sold.lbs"))
        .select("level", *PATH, "own.*")
    )
    level_dfs = [base_forecasts.where(F.col("level") == level) for level in LEVELS]
    reconciled = [level_dfs[0].withColumn("forecast", F.col("damped"))]
    for depth, children in enumerate(level_dfs[1:], start=1):
        reconciled.append(_allocate_to_children(reconciled[-1], children, depth))
    return (
        reduce(DataFrame.unionByName, reconciled)
        .select("*", F.posexplode("forecast").alias("offset", "forecast_lbs"))
        .select(
            *("level", *PATH, (F.col("offset") + january_index).alias("month_index")),
            *(
                "model",
                "holdout_rmse",
                F.get("base", "offset").alias("base_lbs"),
                "forecast_lbs",
            ),
        )
    )


def _build_hierarchy_series(sales: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row per series at each level, with its monthly sales collected in `sold`."""
    grouping_sets = [[*PATH[:depth], "month_end"] for depth in range(1, len(PATH) + 1)]
    month_sales = F.struct(month_position("month_end", window).alias("month"), "lbs")
    level = F.coalesce(
        *(F.when(F.isnotnull(key), name) for name, key in reversed(LEVELS.items()))
    )
    return (
        monthly_totals(sales, "lbs", PATH)
        .groupingSets(grouping_sets, *PATH, "month_end")
        .agg(F.sum("lbs").alias("lbs"))
        .groupBy(*PATH)
        .agg(level.alias("level"), F.collect_list(month_sales).alias("sold"))
    )


def _allocate_to_children(
    parents: DataFrame, children: DataFrame, depth: int
) -> DataFrame:
    """Allocate parent forecasts pro rata to child `claims` (twelve months per share weight)."""
    parent_keys = list(PATH[:depth])
    basis_totals = F.array(
        *(F.sum(F.get("claims", i)) for i in range(12 * len(SHARE_WEIGHTS)))
    )
    weights = F.lit(list(SHARE_WEIGHTS))
    weighted_lbs = F.transform(
        weights, lambda w: F.transform("forecast", lambda lbs: w * lbs)
    )
    scales = (
        children.groupBy(*parent_keys)
        .agg(basis_totals.alias("claimed"))
        .join(parents, parent_keys)
        .select(
            *parent_keys,
            F.zip_with(F.flatten(weighted_lbs), "claimed", F.try_divide).alias(
                "scales"
            ),
        )
    )

    def allocate_month(month: Column) -> Column:
        indices = (month + 12 * component for component in range(len(SHARE_WEIGHTS)))
        return sum(F.get("claims", i) * F.get("scales", i) for i in indices)

    return (
        lookup_join(children, scales, parent_keys, "inner", spread_by=[PATH[depth]])
        .withColumn(
            "forecast", F.transform(F.sequence(F.lit(0), F.lit(11)), allocate_month)
        )
        .drop("scales")
    )


def _history_matrix(months: pd.Series, lbs: pd.Series, num_months: int) -> np.ndarray:
    """Build a series-by-month matrix, with NaN before the first sale and 0 for later gaps."""
    history = np.full((len(months), num_months), np.nan)
    row_idx = np.repeat(np.arange(len(months)), months.map(len))
    history[row_idx, np.concatenate(months.to_numpy()) - 1] = np.concatenate(
        lbs.to_numpy()
    )
    has_started = np.logical_or.accumulate(~np.isnan(history), axis=1)
    return np.where(has_started & np.isnan(history), 0.0, history)


def _select_best_forecasts(
    history: np.ndarray, customers: np.ndarray, target_months: np.ndarray
) -> pd.DataFrame:
    """Select each series' model by lowest holdout RMSE and refit it on the full history."""
    with np.errstate(invalid="ignore", divide="ignore"):
        rmse = _holdout_errors(history, customers)
        forecasts = _forecast_all_models(history, customers, target_months)
    is_valid = ~np.isnan(rmse) & ~np.isnan(forecasts).any(axis=2)
    best_idx = np.where(is_valid, rmse.round(9), np.inf).argmin(axis=0)
    series_idx = np.arange(len(history))
    base = forecasts[best_idx, series_idx]
    actuals = np.nan_to_num(history)
    mean_3m, mean_12m, mean_all = (
        _nanmean(actuals[:, start:]).clip(min=0) for start in (-3, -12, 0)
    )
    is_trusted = (
        rmse[best_idx, series_idx] < TRUSTED_ERROR * rmse[MODELS.index("yearly_mean")]
    )
    allocation_basis = [
        np.where(is_trusted[:, np.newaxis], base, mean)
        for mean in (mean_3m, mean_12m, mean_all)
    ]
    return pd.DataFrame(
        {
            "model": np.take(MODELS, best_idx),
            "holdout_rmse": rmse[best_idx, series_idx],
            "base": list(base),
            "damped": list(mean_12m + CHANNEL_DAMPING * (base - mean_12m)),
            "claims": list(
                np.hstack([*allocation_basis, np.ones_like(base)]) + _EPSILON_LBS
            ),
        }
    )


def _holdout_errors(history: np.ndarray, customers: np.ndarray) -> np.ndarray:
    """Compute RMSE by model and series across all holdouts.

    A model with insufficient history falls back to the simplest model's error.
    """
    num_months = history.shape[1]
    errors = [np.empty((len(MODELS), len(history), 0))]
    for cutoff in (
        num_months - holdout for holdout in HOLDOUT_MONTHS if holdout < num_months
    ):
        forecasts = _forecast_all_models(
            history[:, :cutoff], customers[:cutoff], np.arange(cutoff, num_months) + 1
        )
        errors.append(
            np.where(np.isnan(forecasts), forecasts[0], forecasts) - history[:, cutoff:]
        )
    return np.sqrt(_nanmean(np.concatenate(errors, axis=2) ** 2)).squeeze(axis=2)


def _forecast_all_models(
    history: np.ndarray, customers: np.ndarray, target_months: np.ndarray
) -> np.ndarray:
    """Forecast pounds by model, series and target month; NaN where history is insufficient."""
    months = np.arange(history.shape[1]) + 1
    intercept, slope = _lines(history, months)
    growth_intercept, growth_slope = _lines(customers[np.newaxis], months)
    demand_intercept, demand_slope = _lines(history, customers)
    drift = _nanmean(history[:, 12:] - history[:, :-12]) / 12
    detrended = history - drift * months
    seasonal = np.hstack(
        [_nanmean(detrended[:, (m - 1) % 12 :: 12]) for m in target_months]
    )
    forecasts = [
        _nanmean(history[:, -3:]),
        _nanmean(history[:, -12:]),
        intercept + slope * target_months,
        demand_intercept
        + demand_slope * (growth_intercept + growth_slope * target_months),
        seasonal + drift * target_months,
    ]
    return np.stack(np.broadcast_arrays(*forecasts)).clip(min=0)


def _nanmean(values: np.ndarray) -> np.ndarray:
    """Average non-NaN values along the last axis, keeping that axis; NaN if there are none."""
    return np.nansum(values, -1, keepdims=True) / np.sum(
        ~np.isnan(values), -1, keepdims=True
    )


def _lines(y: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the least-squares intercept and slope of each row of y on x, ignoring NaN."""
    is_valid = ~np.isnan(y + x)
    is_valid &= is_valid.sum(axis=1, keepdims=True) >= MIN_TREND_MONTHS
    x = np.where(is_valid, x, np.nan)
    y = np.where(is_valid, y, np.nan)
    x_centred = x - _nanmean(x)
    variance = _nanmean(x_centred**2)
    slope = np.where(variance == 0, 0.0, _nanmean(x_centred * y) / variance)
    return _nanmean(y) - slope * _nanmean(x), slope
