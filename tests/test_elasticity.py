"""Tests for price elasticities against a reference regression with SKU and month fixed effects."""

import math
import statistics
from collections import defaultdict
from datetime import datetime

import numpy as np

from roastledger.models.elasticity import estimate_price_elasticities
from tests.support import assert_rows_equal, create_df

COLUMNS = ("channel", "origin", "sku", "created_at", "lbs", "unit_price")
SALES_SCHEMA = (
    "{} string, {} string, {} string, {} timestamp_ntz, {} double, {} double".format(
        *COLUMNS
    )
)


def reference_elasticities(rows):
    groups = defaultdict(lambda: defaultdict(list))
    for channel, origin, sku, created_at, lbs, price in rows:
        if (lbs or 0) > 0 and (price or 0) > 0:
            groups[channel, origin][sku, (created_at.year, created_at.month)].append(
                (lbs, price)
            )
    for group_key, observations in groups.items():
        y = np.log([sum(lbs for lbs, _ in sales) for sales in observations.values()])
        x = np.log(
            [
                statistics.median_low(price for _, price in sales)
                for sales in observations.values()
            ]
        )
        sku_dummies, month_dummies = (
            np.array(
                [[value == level for level in set(values)] for value in values], float
            )
            for values in zip(*observations)
        )
        dummies = np.hstack([sku_dummies, month_dummies])
        xy = np.column_stack([x, y])
        x_resid, y_resid = (
            xy - dummies @ np.linalg.lstsq(dummies, xy, rcond=1e-10)[0]
        ).T
        fit = (None, None)
        if x_resid @ x_resid >= 0.001:
            slope = x_resid @ y_resid / (x_resid @ x_resid)
            fit = (
                slope,
                np.linalg.norm((x_resid * (y_resid - slope * x_resid)) @ sku_dummies)
                / (x_resid @ x_resid),
            )
        yield (*group_key, *sku_dummies.shape, *fit)


def test_elasticities_match_reference_on_sample_sales(sample):
    sales_df = sample.sales.select(*COLUMNS)
    assert_rows_equal(
        estimate_price_elasticities(sales_df),
        reference_elasticities(sales_df.collect()),
    )


def test_recovers_known_elasticity_with_disconnected_skus_and_invalid_rows(
    spark, as_if_large
):
    rng, rows = np.random.default_rng(0), []
    for sku in range(12):
        for month in range(1, 7) if sku % 2 else range(7, 13):
            price = (10 + sku + month) * rng.uniform(0.8, 1.2)
            lbs = (sku + 1) * math.sqrt(month) * price**-1.5
            rows.append(
                ("b2c", "Kenya", f"K{sku}", datetime(2016, month, 5), lbs, price)
            )
    created_at = datetime(2016, 1, 9)
    rows += [
        ("b2c", "Kenya", "K1", created_at, *invalid)
        for invalid in ((-1, 9), (1, 0), (None, 9), (1, None))
    ]
    rows += [("b2b", "Kenya ", "K1", created_at, 1, price) for price in (8, 9)]
    actual_df = estimate_price_elasticities(create_df(spark, SALES_SCHEMA, rows))
    assert_rows_equal(
        actual_df,
        [("b2c", "Kenya", 72, 12, -1.5, 0.0), ("b2b", "Kenya ", 1, 1, None, None)],
    )
