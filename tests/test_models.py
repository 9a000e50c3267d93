"""Model tests covering brute-force comparisons, holdout accuracy and data leakage."""

import itertools
import random
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from roastledger import DateWindow, Settings
from roastledger.functions.products import infer_origin_from_name
from roastledger.functions.times import month_index
from roastledger.models.expected_price import predict_prices
from roastledger.models.hierarchy import LEVELS, PATH, build_reconciled_forecast
from roastledger.models.lapse import score_lapse_risk
from roastledger.models.name_classifier import predict_attributes
from roastledger.models.price_index import fit_constant_mix_index
from roastledger.models.segments import segment_customers
from roastledger.models.trends import robust_trends
from roastledger.sources.scratch import spool
from tests.support import assert_rows_equal, create_df, add_row_ids

NEW_YEAR = date(2017, 1, 1)
PURCHASES_SCHEMA = "customer_id string, created_at timestamp_ntz, quantity double"


def mid_month_timestamp(index):
    return datetime(2015 + (index - 1) // 12, (index - 1) % 12 + 1, 15)


def test_robust_trends_minimize_absolute_error(spark):
    rng = random.Random(4)
    pounds = [
        [5.0],
        [1.0, 9.0],
        [2.0] * 7,
        [0.0] * 9 + [1e7],
        [1.0, 2.0, 3.0, 900.0, 5.0],
    ]
    pounds += [
        [rng.choice([0.0, 0.75, rng.gauss(x, 9)]) for x in range(n)]
        for n in range(3, 33)
    ]
    rows = [
        ("b2b", str(n), x, y)
        for n, ys in enumerate(pounds)
        for x, y in enumerate(ys, 3)
    ]
    series = create_df(
        spark, "channel string, origin string, month_index int, lbs double", rows
    )
    fits = robust_trends(series).collect()
    assert len(fits) == len(pounds)
    for fit in fits:
        y = np.array(pounds[int(fit.origin)])
        x = np.arange(len(y)) + 3
        two_point_fit_errors = [
            np.abs(y - y[i] - (y[j] - y[i]) / (j - i) * (x - x[i])).mean()
            for i, j in itertools.combinations(range(len(y)), 2)
        ]
        mae = np.abs(y - fit.intercept - fit.slope * x).mean()
        assert fit.mean_abs_error == pytest.approx(mae, abs=1e-9)
        assert mae == pytest.approx(min(two_point_fit_errors, default=0), abs=1e-6)
        assert fit.points == len(y) and (len(y) > 1 or fit.slope == 0)


def test_price_index_matches_least_squares_with_sku_fixed_effects(spark):
    rng, months = random.Random(5), [2, 3, 5, 9]
    linked_sales = [
        (rng.randrange(12), rng.choice(months), rng.uniform(5, 40)) for _ in range(150)
    ]
    rows = [
        ("b2b", str(sku), mid_month_timestamp(month), price)
        for sku, month, price in linked_sales
    ]
    rows += [
        ("b2b", "alone", mid_month_timestamp(7), 9.0),
        ("b2b", "1", mid_month_timestamp(7), 0.0),
    ]
    rows += [
        ("retail", "1", mid_month_timestamp(4), 3.0),
        ("retail", "1", mid_month_timestamp(1), None),
    ]
    schema = "channel string, sku string, created_at timestamp_ntz, unit_price double"
    design = [
        [*np.eye(12)[sku], *(month == m for m in months[1:])]
        for sku, month, _ in linked_sales
    ]
    effects = np.linalg.lstsq(
        np.array(design), np.log([row[2] for row in linked_sales])
    )[0][12:]
    expected = [
        ("b2b", m, float(100 * np.exp(e))) for m, e in zip(months, [0, *effects])
    ]
    index = fit_constant_mix_index(create_df(spark, schema, rows))
    assert_rows_equal(
        index.select("channel", F.month("month_end"), "price_index"),
        [*expected, ("b2b", 7, None), ("retail", 4, 100.0)],
    )


def create_skus_df(spark, rows):
    """Build SKUs from (product key, item name, origin) rows, marking those with an origin documented."""
    schema = "sku_row_id bigint, sku_index string, item_name string, origin string"
    skus = create_df(
        spark, f"{schema}, roast_level string, type string", add_row_ids(rows)
    )
    return skus.withColumn("documented", F.col("origin").isNotNull())


def test_classifier_beats_baselines_on_unseen_products(sample):
    decoded = spool(sample.decoded_skus)
    labelled = predict_attributes(decoded).toPandas().dropna(subset="known_value")
    accuracy = (
        (labelled.known_value == labelled.predicted_value)
        .groupby(labelled.attribute)
        .mean()
    )
    for attribute, group in labelled.groupby("attribute"):
        assert (
            accuracy[attribute]
            > group.known_value.value_counts(normalize=True).max() + 0.1
        )
    rule_is_correct = infer_origin_from_name(
        "item_name", sample.settings.rules
    ) == F.col("origin")
    baseline = (
        decoded.where("documented").agg(F.avg(rule_is_correct.cast("int"))).first()[0]
    )
    assert accuracy["origin"] > baseline + 0.2
    assert labelled.confidence.between(0, 1).all()


def test_classifier_excludes_own_product_from_training_and_ignores_case(spark):
    rows = [
        *[("K1", "Secret Süß", "Kenya")] * 3,
        ("P1", "Andes Süß", "Peru"),
        ("X1", "SECRET SÜSS", None),
        ("X2", None, None),
    ]
    result = (
        predict_attributes(create_skus_df(spark, rows))
        .toPandas()
        .sort_values("sku_row_id")
    )
    origins = result[result.attribute == "origin"].predicted_value.tolist()
    assert (
        origins[:5] == ["Peru", "Peru", "Peru", "Kenya", "Kenya"]
        and origins[5] is not None
    )
    assert result[result.attribute == "type"].predicted_value.isna().sum() == len(rows)


def test_price_model_beats_channel_medians_without_leakage(sample):
    is_train = F.year("created_at") < 2017
    price = F.col("unit_price")
    priced = sample.sales.where(price > 0)
    medians = (
        priced.where(is_train).groupBy("channel").agg(F.median(price).alias("median"))
    )

    def mean_abs_log_error(df, prediction_col):
        return df.agg(F.avg(F.abs(F.log(F.col(prediction_col) / price)))).first()[0]

    predictions = predict_prices(sample.sales, NEW_YEAR)
    baseline = mean_abs_log_error(
        priced.where(~is_train).join(medians, "channel"), "median"
    )
    assert mean_abs_log_error(predictions, "predicted_unit_price") < 0.5 * baseline
    assert (
        predictions.where("predicted_unit_price > 0").count()
        == priced.where(~is_train).count()
    )

    perturbed_df = sample.sales.withColumn(
        "unit_price", F.when(is_train, price).otherwise(price * 9)
    )
    perturbed_predictions = predict_prices(perturbed_df, NEW_YEAR)
    assert_rows_equal(
        perturbed_predictions.drop("unit_price"), predictions.drop("unit_price")
    )


def test_price_model_predicts_without_history(sample):
    predictions = predict_prices(sample.sales, date(2015, 1, 1))
    assert_rows_equal(predictions.select("predicted_unit_price").distinct(), [(1.0,)])


def test_segment_inertia_is_close_to_best_k_means_run(sample):
    result = segment_customers(sample.channel("b2c")).toPandas()
    points = np.c_[np.log(result.lbs), np.log(result.order_days), result.blend_share]
    points = (points - points.mean(0)) / points.std(0)

    def compute_centroids(labels):
        return pd.DataFrame(points).groupby(labels).mean().to_numpy()

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(2)

    def compute_k_means_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(50):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(1)
            )
        return compute_squared_distances(centroids).min(1).sum()

    assigned = result.segment.to_numpy() - 1
    sq_distances = compute_squared_distances(compute_centroids(assigned))
    assert set(result.segment) == {1, 2, 3, 4, 5}
    assert sq_distances[np.arange(len(assigned)), assigned].sum() < 1.1 * min(
        map(compute_k_means_inertia, range(20))
    )
    assert (sq_distances.argmin(1) == assigned).mean() > 0.97


@pytest.mark.parametrize("kinds", [0, 1, 5])
def test_identical_customers_share_a_segment_and_distinct_ones_do_not(spark, kinds):
    pounds = [1.0, 1.01, 1.02, 900.0, 901.0][:kinds]
    rows = [
        (f"{n}-{lbs}", mid_month_timestamp(1), 1, lbs, "Single")
        for lbs in pounds
        for n in range(30)
    ]
    schema = f"{PURCHASES_SCHEMA}, lbs double, blend string"
    pairs = (
        segment_customers(create_df(spark, schema, rows))
        .select("lbs", "segment")
        .distinct()
    )
    assert_rows_equal(pairs, zip(pounds, range(1, 6)))


def test_lapse_risk_ranks_accounts_without_target_leakage(sample):
    b2b_sales = sample.channel("b2b")
    end = sample.settings.window.end
    scored = score_lapse_risk(b2b_sales, end).toPandas()
    risk = scored.risk.to_numpy()
    lapsed = scored.lapsed.to_numpy()
    assert (risk[lapsed][:, None] > risk[~lapsed]).mean() > 0.75
    assert ((risk - lapsed) ** 2).mean() < 0.8 * lapsed.var()

    pre_cutoff_scores = score_lapse_risk(
        b2b_sales.where(F.to_date("created_at") < "2017-06-01"), end
    )
    assert_rows_equal(
        pre_cutoff_scores,
        zip(scored.customer_id, itertools.repeat(True), risk.tolist()),
    )


def test_lapse_risk_defaults_to_half_without_history(spark):
    days = {"a": (2017, 5, 31), "b": (2017, 6, 1), None: (2017, 5, 1)}
    rows = [(account, datetime(*day), 1) for account, day in days.items()]
    sales = create_df(spark, PURCHASES_SCHEMA, rows)
    assert_rows_equal(score_lapse_risk(sales, date(2017, 9, 1)), [("a", True, 0.5)])


def test_reconciled_forecast_is_coherent_and_beats_seasonal_naive(sample):
    settings = Settings(window=DateWindow(end=NEW_YEAR), forecast_year=2017)
    train_df = sample.sales.where(F.year("created_at") < 2017)
    growth = sample.customer_growth.where(F.col("month_end") < NEW_YEAR)
    result = build_reconciled_forecast(train_df, growth, settings).toPandas()
    assert (result.forecast_lbs >= 0).all()
    assert (result.level == "sku").sum() == 12 * train_df.select(
        "channel", "sku"
    ).distinct().count()
    for depth, levels in enumerate(itertools.pairwise(LEVELS), 1):
        parent_keys = [*PATH[:depth], "month_index"]
        parents, children = (
            result[result.level == level].groupby(parent_keys) for level in levels
        )
        pd.testing.assert_series_equal(
            parents.forecast_lbs.sum(), children.forecast_lbs.sum()
        )

    actual = (
        sample.origin_series.toPandas().groupby(["month_index", "channel"]).lbs.sum()
    )
    channels = result[result.level == "channel"].groupby(["month_index", "channel"])
    errors = channels.forecast_lbs.sum().loc[25:32] - actual.loc[25:32]
    naive_errors = actual.loc[13:20].to_numpy() - actual.loc[25:32]
    assert errors.abs().mean() < naive_errors.abs().mean()


@pytest.mark.parametrize("cutoff", [date(2016, 9, 1), NEW_YEAR])
def test_every_reconciled_level_is_no_worse_than_trailing_12_month_mean(sample, cutoff):
    window = DateWindow(end=cutoff)
    train_df = sample.sales.where(F.to_date("created_at") < cutoff)
    growth = sample.customer_growth.where(F.col("month_end") < cutoff)
    result = build_reconciled_forecast(
        train_df, growth, Settings(window, forecast_year=2017)
    )
    result = result.where("month_index <= 32").toPandas()
    month = month_index("created_at", window).alias("month_index")
    sales = sample.sales.select(*PATH, month, "lbs").toPandas()
    last_year = sales[sales.month_index.between(window.months - 11, window.months)]
    for depth, level in enumerate(LEVELS, 1):
        path = list(PATH[:depth])
        keys = [*PATH[:depth], "month_index"]
        df = result[result.level == level].join(sales.groupby(keys).lbs.sum(), on=keys)
        df = df.join(last_year.groupby(path).lbs.sum().rename("year"), on=path)
        actual = df.lbs.fillna(0)
        baseline = df.year.fillna(0) / 12
        assert ((df.forecast_lbs - actual) ** 2).sum() <= (
            (baseline - actual) ** 2
        ).sum(), level


def test_selects_best_model_per_series(spark):
    patterns = {
        "flat": lambda month: 4.0,
        "rising": lambda month: 2.0 * month,
        "summer": lambda month: 50.0 * (month % 12 in (6, 7, 8)),
        "new": lambda month: 3.0 if month > 30 else None,
    }
    sales = [
        (sku, month, pattern(month))
        for sku, pattern in patterns.items()
        for month in range(1, 33)
    ]
    rows = [
        ("b2c", "Peru", "P", sku, mid_month_timestamp(m), lbs)
        for sku, m, lbs in sales
        if lbs is not None
    ]
    schema = (
        "".join(f"{name} string, " for name in PATH)
        + "created_at timestamp_ntz, lbs double"
    )
    growth = create_df(spark, "month_end date, customers bigint", [])
    result = build_reconciled_forecast(create_df(spark, schema, rows), growth)
    forecasts = {row.sku: row for row in result.where("month_index = 43").collect()}
    assert [forecasts[sku].model for sku in patterns] == [
        *("recent_mean", "linear_trend", "seasonal_trend", "recent_mean")
    ]
    assert [forecasts[sku].base_lbs for sku in patterns] == pytest.approx(
        [4, 86, 50, 3]
    )
    assert forecasts["new"].holdout_rmse is None
