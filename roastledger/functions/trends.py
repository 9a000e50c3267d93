"""Linear trend fitting with aggregate expressions, so one job can fit any number of series."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_BISECTION_STEPS = 80


def least_squares(y: str, x: str, window: WindowSpec | None = None) -> Column:
    """Fit y on x by least squares, returning a struct of `points`, `slope`, `intercept` and `r2`.

    Acts as an aggregate, or a window function if `window` is given. Pairs with a null are skipped.
    A constant x gives slope 0 and the mean of y as the intercept. `r2` is 1 for a constant y and
    null for fewer than two points. With no points, `slope`, `intercept` and `r2` are all null.
    """

    def apply_window(aggregate: Column) -> Column:
        return aggregate if window is None else aggregate.over(window)

    def varies(column: str, other_column: str) -> Column:
        paired = F.when(F.isnotnull(other_column), F.col(column))
        return apply_window(F.min(paired)) < apply_window(F.max(paired))

    num_points = apply_window(F.regr_count(y, x))
    x_varies = varies(x, y)
    y_varies = varies(y, x)
    sxy = apply_window(F.regr_sxy(y, x))
    sxx = apply_window(F.regr_sxx(y, x))
    syy = apply_window(F.regr_syy(y, x))
    slope = F.when(x_varies & y_varies, F.try_divide(sxy, sxx)).when(
        num_points > 0, 0.0
    )
    r2 = F.when(y_varies, F.try_divide(slope * sxy, syy)).when(num_points > 1, 1.0)
    return F.struct(
        num_points.alias("points"),
        slope.alias("slope"),
        (
            apply_window(F.regr_avgy(y, x)) - slope * apply_window(F.regr_avgx(y, x))
        ).alias("intercept"),
        r2.alias("r2"),
    )


def evaluate_line(line_col: str, x: Column) -> Column:
    """Evaluate a fitted line at x, given a struct column with `slope` and `intercept`."""
    return F.col(f"{line_col}.intercept") + F.col(f"{line_col}.slope") * x


def least_absolute_slope(points: Column) -> Column:
    """Return the slope of a least absolute deviations (LAD) fit.

    `points` is a short array of structs with `y` and distinct integer `x`. For a given slope the
    best line passes through the median residual, and its error is convex in the slope. Increasing
    the slope reduces the error while the upper half of the residuals has a larger sum of x than
    the lower half, so bisection finds the minimum to machine precision.
    """
    half_size = F.floor(F.size(points) / 2).cast("int")

    def sum_x(subset: Column) -> Column:
        return F.aggregate(subset, F.lit(0.0), lambda acc, point: acc + point["x"])

    def bisect_slope(state: Column, _: Column) -> Column:
        slope, step = state["slope"], state["step"]
        residuals = F.sort_array(
            F.transform(
                points, lambda p: F.struct(p["y"] - slope * p["x"], p["x"].alias("x"))
            )
        )
        neg_gradient = sum_x(F.slice(F.reverse(residuals), 1, half_size)) - sum_x(
            F.slice(residuals, 1, half_size)
        )
        return F.struct(
            (slope + F.signum(neg_gradient) * step).alias("slope"),
            (step / 2).alias("step"),
        )

    max_slope = F.array_max(points["y"]) - F.array_min(points["y"])
    initial = F.struct(F.lit(0.0).alias("slope"), max_slope.alias("step"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(_BISECTION_STEPS)), initial, bisect_slope
    )["slope"]


def holt_linear_trend(
    values: Column, level_weight: float, trend_weight: float
) -> Column:
    """Apply Holt's linear exponential smoothing to an array; return the final `level` and `trend`.

    The level is initialized to the first value and the trend to 0.
    """

    def update_state(state: Column, value: Column) -> Column:
        level = level_weight * value + (1 - level_weight) * (
            state["level"] + state["trend"]
        )
        trend = (
            trend_weight * (level - state["level"])
            + (1 - trend_weight) * state["trend"]
        )
        return F.struct(level.alias("level"), trend.alias("trend"))

    initial = F.struct(F.get(values, 0).alias("level"), F.lit(0.0).alias("trend"))
    return F.aggregate(F.slice(values, 2, F.size(values)), initial, update_state)
