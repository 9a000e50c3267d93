"""Two-stage forecast: regress customer count on time, then pounds on customer count.

Each series has `lbs`, a cumulative `customers` count and a month number. Months with a null
count are excluded from both fits. Forecasts are not clipped, so a declining series can go negative.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from roastledger.functions.numbers import safe_divide, total
from roastledger.functions.times import forecast_calendar, month_end
from roastledger.functions.trends import least_squares, evaluate_line
from roastledger.operators.bootstrap import interval, resample
from roastledger.operators.months import month_window
from roastledger.plans.series import ORIGIN_SERIES, origin_series, with_customers
from roastledger.settings import DEFAULTS, Settings
from roastledger.sources.scratch import checkpoint


def _regression_columns(
    time_col: str, window_spec: WindowSpec | None = None
) -> list[Column]:
    return [
        least_squares("customers", time_col, window_spec).alias("growth"),
        least_squares("lbs", "customers", window_spec).alias("demand"),
    ]


def forecast(
    series: DataFrame,
    settings: Settings = DEFAULTS,
    keys: Sequence[str] = (),
    time_col: str = "elapsed_month",
) -> DataFrame:
    """Forecast the twelve months of `settings.forecast_year` for each series.

    Forecast months are numbered from the window's origin month. `elapsed_month` counts from the
    first sale instead, so use `time_col="month_index"` for series that may start later.
    """
    return (
        series.where(F.col("customers").isNotNull())
        .groupBy(*keys)
        .agg(*_regression_columns(time_col))
        .select("*", forecast_calendar(settings.forecast_year, settings.window))
        .withColumn(
            "predicted_customers", evaluate_line("growth", F.col("month_index"))
        )
        .withColumn(
            "monthly_sales_forecast",
            evaluate_line("demand", F.col("predicted_customers")),
        )
        .drop("growth", "demand")
    )


def _with_fitted_values(
    series: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    return (
        series.where(F.col("customers").isNotNull())
        .select("*", *_regression_columns(time_col, Window.partitionBy(*keys)))
        .withColumn("fitted_lbs", evaluate_line("demand", F.col("customers")))
        .withColumn("residual", F.col("lbs") - F.col("fitted_lbs"))
        .withColumn("fitted_customers", evaluate_line("growth", F.col(time_col)))
    )


def residuals(
    series: DataFrame, keys: Sequence[str] = (), time_col: str = "elapsed_month"
) -> DataFrame:
    """Return monthly actual and fitted values for both regressions, plus the pounds residual."""
    return _with_fitted_values(series, keys, time_col).select(
        *keys,
        "month_end",
        "lbs",
        "customers",
        "fitted_lbs",
        "residual",
        "fitted_customers",
    )


def fit_report(
    series: DataFrame, keys: Sequence[str] = (), time_col: str = "elapsed_month"
) -> DataFrame:
    """Return one row per regression with its coefficients and in-sample fit metrics."""

    def build_report(model_name: str, fit_col: str, error: Column) -> Column:
        fit = F.first(fit_col)
        return F.struct(
            F.lit(model_name).alias("model"),
            F.count("*").alias("points"),
            fit["slope"].alias("slope"),
            fit["intercept"].alias("intercept"),
            F.avg(error * error).alias("mse"),
            fit["r2"].alias("r2"),
        )

    reports = F.array(
        build_report("lbs_on_customers", "demand", F.col("residual")),
        build_report(
            f"customers_on_{time_col}",
            "growth",
            F.col("customers") - F.col("fitted_customers"),
        ),
    )
    per_series = (
        _with_fitted_values(series, keys, time_col)
        .groupBy(*keys)
        .agg(reports.alias("reports"))
    )
    return per_series.select(*keys, F.inline("reports"))


def forecast_intervals(
    series: DataFrame,
    settings: Settings = DEFAULTS,
    replicates: int = 1000,
    confidence: float = 0.95,
) -> DataFrame:
    """Forecast a single series with bootstrap confidence intervals from resampled months."""
    history = checkpoint(series.where(F.col("customers").isNotNull()))
    bounds = (
        forecast(resample(history, [], replicates), settings, ["replicate"])
        .groupBy("month_index")
        .agg(*interval("monthly_sales_forecast", confidence))
    )
    point_forecast = forecast(history, settings).select(
        "month_index", "monthly_sales_forecast"
    )
    return point_forecast.join(bounds, "month_index", "left")


def origin_forecast(
    series: DataFrame, growth: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast every series in `origin_series`."""
    return forecast(
        with_customers(series, growth), settings, ORIGIN_SERIES, "month_index"
    )


def backtest(
    series: DataFrame, growth: DataFrame, min_months: int = 12, horizon: int = 12
) -> DataFrame:
    """Compare the out-of-sample errors of `origin_forecast` with a naive last-value baseline.

    Each month is a cutoff: the regressions are fitted over an expanding window up to it, and a
    forward-looking window collects the actual pounds for comparison.
    """
    train_window = month_window(ORIGIN_SERIES).rowsBetween(Window.unboundedPreceding, 0)
    test_window = month_window(ORIGIN_SERIES).rowsBetween(1, horizon)
    predicted_customers = evaluate_line(
        "growth", F.col("month_index") + F.col("horizon")
    )
    error = evaluate_line("demand", predicted_customers) - F.col("actual")
    return (
        with_customers(series, growth)
        .select(
            *(*ORIGIN_SERIES, "month_index", "lbs"),
            *_regression_columns("month_index", train_window),
            F.collect_list(F.struct("month_index", "lbs"))
            .over(test_window)
            .alias("ahead"),
        )
        .where(F.col("growth.points") >= min_months)
        .select("*", F.inline("ahead").alias("target_month", "actual"))
        .withColumn("horizon", F.col("target_month") - F.col("month_index"))
        .groupBy(*ORIGIN_SERIES, "horizon")
        .agg(
            F.count("*").alias("forecasts"),
            F.avg(F.abs(error)).alias("mae"),
            F.avg(error).alias("bias"),
            F.avg(F.abs(F.col("lbs") - F.col("actual"))).alias("naive_mae"),
        )
    )


def green_budget(
    sales: DataFrame, growth: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Budget green coffee per origin and forecast month, at its pound-weighted historical cost."""
    lbs, cost = F.col("lbs"), F.col("cost")
    is_costed = (lbs > 0) & cost.isNotNull()
    monthly = checkpoint(
        sales.groupBy(*ORIGIN_SERIES, month_end()).agg(
            total(lbs).alias("lbs"),
            total(lbs, where=is_costed).alias("costed_lbs"),
            total(lbs * cost, where=is_costed).alias("spent"),
        )
    )
    costs = monthly.groupBy("origin").agg(
        safe_divide(F.sum("spent"), F.sum("costed_lbs")).alias("cost_per_lb")
    )
    return (
        origin_forecast(origin_series(monthly, settings.window), growth, settings)
        .groupBy("origin", "month_index")
        .agg(
            F.sum(F.greatest("monthly_sales_forecast", F.lit(0.0))).alias(
                "forecast_lbs"
            )
        )
        .join(costs, "origin")
        .withColumn("budget", F.col("forecast_lbs") * F.col("cost_per_lb"))
    )
