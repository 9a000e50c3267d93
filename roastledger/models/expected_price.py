"""Predict the expected price per pound of a sale from historical sales."""

from __future__ import annotations

import math
from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.times import month_end, calendar_months_between
from roastledger.operators.lookup import lookup_join
from roastledger.sources.scratch import spool

# Dimension columns used by the model, in addition to the SKU's weight.
PRICE_ATTRIBUTES = ("sku_index", "cost", "geisha", "microlot", "blend")
_OFFER_KEYS = ("channel", "sku", "unit_lbs", *PRICE_ATTRIBUTES)


def predict_prices(sales: DataFrame, training_end: date) -> DataFrame:
    """Train on the priced sales before `training_end` and predict all later ones.

    Log price is regressed on channel, package size, grade, green cost and time. Predictions add
    the SKU's median residual, which is robust to prices mistakenly entered in cents. An unseen SKU
    falls back to the mean effect of its product, then to that of all SKUs. Training uses monthly
    means, so high-volume SKUs neither dominate the fit nor cause task skew.
    """
    price = F.col("unit_price")
    is_past = F.col("is_past")
    priced_df = spool(
        sales.where(price > 0).select(
            *("row_id", "sku_row_id", "unit_price", *_OFFER_KEYS, month_end()),
            (F.to_date("created_at") < training_end).alias("is_past"),
        )
    )
    history = spool(
        priced_df.where(is_past & (price < math.inf))
        .groupBy(*_OFFER_KEYS, "month_end")
        .agg(F.avg(F.log(price)).alias("log_price"))
    )
    baseline = _fit_regular_price(history, training_end)
    by_sku = spool(
        history.groupBy("sku_index", "sku").agg(
            F.median(F.col("log_price") - baseline).alias("sku_effect")
        )
    )
    by_product = by_sku.groupBy("sku_index").agg(
        F.avg("sku_effect").alias("product_effect")
    )
    global_effect = by_sku.agg(F.zeroifnull(F.avg("sku_effect"))).first()[0]

    test_df = priced_df.where(~is_past)
    scored = lookup_join(
        test_df, by_sku.drop("sku_index"), ["sku"], spread_by=["row_id"]
    )
    scored = lookup_join(
        scored, by_product, ["sku_index"], spread_by=["row_id"], key_profile=test_df
    )
    predicted = F.exp(
        baseline + F.coalesce("sku_effect", "product_effect", F.lit(global_effect))
    )
    return scored.select(
        "row_id", "sku_row_id", "unit_price", predicted.alias("predicted_unit_price")
    )


def _fit_regular_price(history: DataFrame, training_end: date) -> Column:
    """Return the fitted log price, without its intercept, as an expression; 0 if no history.

    Channels sell different SKUs and the product mix changes over time, so channel and time effects
    are estimated from within-SKU variation only.
    """
    if history.isEmpty():
        return F.lit(0.0)
    channel = F.col("channel")
    log_size = F.log("unit_lbs")
    log_cost = F.log("cost")
    market_features = _to_numeric_features(
        channel == "b2b",
        channel == "retail",
        calendar_months_between(F.lit(training_end), "month_end"),
    )
    product_features = _to_numeric_features(
        *(log_size, log_size * log_size, log_cost, log_cost.isNull()),
        *(F.col("geisha"), F.col("microlot"), F.col("blend") == "Blend"),
    )
    demeaned = [
        col - F.avg(col).over(Window.partitionBy("sku")) for col in market_features
    ]
    train_df = history.withColumn(
        "features", array_to_vector(F.array(*demeaned, *product_features))
    )
    model = LinearRegression(labelCol="log_price", solver="normal", regParam=1e-3).fit(
        train_df
    )
    terms = zip([*market_features, *product_features], model.coefficients)
    return sum((feature * float(weight) for feature, weight in terms), F.lit(0.0))


def _to_numeric_features(*features: Column) -> list[Column]:
    return [F.zeroifnull(feature.cast("double")) for feature in features]
