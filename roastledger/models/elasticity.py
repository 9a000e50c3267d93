"""Estimate the price elasticity of pounds sold, controlling for SKU and month fixed effects."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import register_pickle_by_value
from roastledger.functions.times import month_position
from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import exact_medians
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.scratch import spool

register_pickle_by_value(__name__)

# Minimum residual price variation, as a sum of squares, required to produce an estimate.
MIN_VARIATION = 0.001

_GROUP_KEYS = ["channel", "origin"]
_POINT_KEYS = [*_GROUP_KEYS, "sku", "month"]
_EFFECTS_SCHEMA = (
    "channel string, origin string, x_effects array<double>, y_effects array<double>"
)


def estimate_price_elasticities(
    sales: DataFrame, window: DateWindow = DEFAULTS.window
) -> DataFrame:
    """Estimate the slope of log pounds (y) on log median price (x) per channel and origin.

    Each observation is a SKU-month, aggregated from rows with positive pounds and price. The model
    has SKU and month fixed effects, and the `standard_error` is clustered by SKU.

    The fit is exact and needs no iteration. Demeaning within each SKU removes the SKU effects,
    leaving one equation per month regardless of the number of SKUs. After partialling out the month
    effects too, the slope of the residuals equals that of the full model (Frisch-Waugh-Lovell).
    """
    skus = spool(_points_by_sku(sales, window))
    equations = _build_month_equations(skus, window.months).groupBy(_GROUP_KEYS)
    effects = equations.applyInArrow(_solve, _EFFECTS_SCHEMA)

    def residualize(name: str) -> Column:
        month_effects = F.transform(
            "months", lambda month: F.element_at(f"{name}_effects", month)
        )
        return _demean(
            F.zip_with(name, month_effects, lambda value, effect: value - effect)
        )

    fitted = lookup_join(
        skus, effects, _GROUP_KEYS, spread_by=["sku"], match_nulls=True
    )
    fitted = fitted.withColumns({name: residualize(name) for name in "xy"})
    xx, xy = F.col("xx"), F.col("xy")
    slope = F.when(F.sum(xx) >= MIN_VARIATION, F.try_divide(F.sum(xy), F.sum(xx)))
    # Sum of (xy - slope * xx) squared over SKUs, expanded so it takes a single aggregation.
    score_sum_sq = (
        F.sum(xy * xy) - 2 * slope * F.sum(xy * xx) + slope * slope * F.sum(xx * xx)
    )
    return (
        fitted.withColumns({"xx": _dot("x", "x"), "xy": _dot("x", "y")})
        .groupBy(_GROUP_KEYS)
        .agg(
            F.sum(F.size("months")).alias("points"),
            F.count("*").alias("skus"),
            slope.alias("elasticity"),
            F.try_divide(F.sqrt(F.abs(score_sum_sq)), F.sum(xx)).alias(
                "standard_error"
            ),
        )
    )


def _points_by_sku(sales: DataFrame, window: DateWindow) -> DataFrame:
    """Return one row per group and SKU, with arrays of its `months` and demeaned `x` and `y`."""
    month = month_position("created_at", window).alias("month")
    prices = spool(
        sales.where((F.col("lbs") > 0) & (F.col("unit_price") > 0))
        .groupBy(*_GROUP_KEYS, "sku", month, "unit_price")
        .agg(F.count("*").alias("n"), F.sum("lbs").alias("lbs"))
    )
    medians = exact_medians(prices, _POINT_KEYS, "unit_price", "n")
    skus = (
        prices.unionByName(medians, allowMissingColumns=True)
        .groupBy(_POINT_KEYS)
        .agg(F.log(F.max("lower_median")).alias("x"), F.log(F.sum("lbs")).alias("y"))
        .groupBy(*_GROUP_KEYS, "sku")
        .agg(F.collect_list(F.struct("month", "x", "y")).alias("points"))
    )
    demeaned = (_demean(F.col(f"points.{name}")).alias(name) for name in "xy")
    return skus.select(
        *_GROUP_KEYS, "sku", F.col("points.month").alias("months"), *demeaned
    )


def _build_month_equations(skus: DataFrame, num_months: int) -> DataFrame:
    """Build one normal equation per month: demeaned sums and each month's weight in SKU means."""
    positions = range(1, num_months + 1)
    weights = [
        F.array_contains("months", n).cast("int") / F.size("months") for n in positions
    ]
    return (
        skus.withColumn("weights", F.array(weights))
        .select(*_GROUP_KEYS, "weights", F.inline(F.arrays_zip("months", "x", "y")))
        .groupBy(*_GROUP_KEYS, F.col("months").alias("month"))
        .agg(
            F.count("*").alias("points"),
            *(F.sum(name).alias(name) for name in "xy"),
            F.array(*(F.sum(F.element_at("weights", n)) for n in positions)).alias(
                "weights"
            ),
        )
    )


def _solve(equations: pa.Table) -> pa.Table:
    """Solve for the month effects using the pseudoinverse.

    The effects are identified only up to constants, but every solution gives the same residuals.
    """
    weights = np.array(equations["weights"].to_pylist())
    months = equations["month"].to_numpy() - 1
    eigvals, eigvecs = np.linalg.eigh(
        np.diag(equations["points"].to_numpy()) - weights[:, months]
    )
    is_nonzero = eigvals > 1e-12 * equations["points"].to_numpy().max()
    pseudoinverse = (eigvecs[:, is_nonzero] / eigvals[is_nonzero]) @ eigvecs[
        :, is_nonzero
    ].T
    result = equations.select(_GROUP_KEYS)[:1]
    for name in "xy":
        effects = np.zeros(weights.shape[1])
        effects[months] = pseudoinverse @ equations[name].to_numpy()
        result = result.append_column(f"{name}_effects", pa.array([effects]))
    return result


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, value: total + value)


def _demean(values: Column) -> Column:
    means = F.array_repeat(_array_sum(values) / F.size(values), F.size(values))
    return F.zip_with(values, means, lambda value, mean: value - mean)


def _dot(left: str, right: str) -> Column:
    return _array_sum(F.zip_with(left, right, lambda a, b: a * b))
