"""Tests for recommendations: hand-computed cases, a popularity baseline and data leakage."""

from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import islice
from random import Random

from roastledger.models.recommendations import NEIGHBOURS, recommend_products
from roastledger.operators.sizing import MEMORY_LIMIT_KEY
from roastledger.session import session_conf
from tests.event_log import logged_tasks
from tests.support import assert_rows_equal, create_df

CUTOFF = date(2017, 3, 1)
BEFORE = datetime(2017, 2, 28, 23, 59)
AFTER = datetime(2017, 3, 1)
SALES_SCHEMA = (
    "customer_id string, sku_index string, created_at timestamp_ntz, quantity double, "
    "channel string"
)


def make_purchase_rows(
    customer_id, products, created_at=BEFORE, quantity=1.0, channel="b2c"
):
    return [
        (customer_id, product, created_at, quantity, channel) for product in products
    ]


def test_recommendations_beat_popularity_baseline_on_holdout_sales(sample):
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_df = sample.sales.where("quantity > 0 AND channel <> 'retail'")
    rows = (
        purchases_df.select("customer_id", "sku_index", "created_at").dropna().collect()
    )
    for customer_id, product, created_at in rows:
        (history if created_at < AFTER else holdout)[customer_id].add(product)
    buyer_counts = Counter(
        product for products in history.values() for product in products
    )
    bestsellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for row in sorted(recommend_products(sample.sales, CUTOFF).collect()):
        recommendations[row.customer_id].append(row.sku_index)
        assert row.place == len(recommendations[row.customer_id])
        assert row.bought_later == (row.sku_index in holdout[row.customer_id])
    assert recommendations.keys() == history.keys()
    model_hits = baseline_hits = 0
    for customer_id, top_k in recommendations.items():
        assert (
            len(top_k)
            == len((buyer_counts.keys() - history[customer_id]) & set(top_k))
            == 10
        )
        baseline = (
            product for product in bestsellers if product not in history[customer_id]
        )
        model_hits += len(holdout[customer_id].intersection(top_k))
        baseline_hits += len(holdout[customer_id].intersection(islice(baseline, 10)))
    assert model_hits > 1.1 * baseline_hits


def test_similarity_outranks_popularity_and_future_sales_do_not_leak(spark):
    past_rows = [
        row for n in range(200) for row in make_purchase_rows(f"dark {n}", "DE")
    ]
    past_rows += [
        row for n in range(250) for row in make_purchase_rows(f"mild {n}", "M")
    ]
    past_rows += make_purchase_rows("new", "D") + make_purchase_rows("other", "X")
    future_rows = [
        row
        for n in range(999)
        for row in make_purchase_rows(f"mild {n}", "DX", AFTER, channel="b2b")
    ]
    without_future, with_future = (
        recommend_products(
            create_df(spark, SALES_SCHEMA, rows), CUTOFF, places=2
        ).collect()
        for rows in (past_rows, future_rows + past_rows[::-1])
    )
    assert_rows_equal(
        [row[:3] for row in without_future], [row[:3] for row in with_future]
    )
    assert_rows_equal(
        [row[:3] for row in without_future if row.customer_id in ("new", "other")],
        [("new", 1, "E"), ("new", 2, "M"), ("other", 1, "M"), ("other", 2, "D")],
    )


def test_counts_only_purchases_and_returns_all_candidates_below_limit(
    spark, as_if_large
):
    rows = (
        make_purchase_rows("all", "ABC")
        + make_purchase_rows("one", "AA")
        + make_purchase_rows("cafe", "C", channel="b2b")
    )
    rows += make_purchase_rows("one", "BN", AFTER, channel="b2b") + make_purchase_rows(
        "late", "A", AFTER
    )
    rows += make_purchase_rows("one", "CR", quantity=-1.0) + make_purchase_rows(
        "one", "C", AFTER, channel="retail"
    )
    rows += make_purchase_rows(None, "W") + make_purchase_rows(
        "own", "O", channel="retail"
    )
    expected = [("one", 1, "B", True), ("one", 2, "C", False)]
    expected += [("cafe", 1, "A", False), ("cafe", 2, "B", False)]
    assert_rows_equal(
        recommend_products(create_df(spark, SALES_SCHEMA, rows), CUTOFF), expected
    )


def test_returns_no_recommendations_without_purchase_history(spark):
    assert recommend_products(
        create_df(spark, SALES_SCHEMA, make_purchase_rows("late", "A", AFTER)), CUTOFF
    ).isEmpty()


def test_neighbour_scores_are_not_shuffled_individually(spark, tmp_path):
    products = [f"P{n}" for n in range(400)]
    rng = Random(0)
    baskets = [rng.sample(products, 8) for _ in range(400)]
    rows = [
        row
        for n, basket in enumerate(baskets * 4)
        for row in make_purchase_rows(str(n), basket)
    ]
    with logged_tasks(spark, tmp_path) as tasks:
        recommendations = recommend_products(
            create_df(spark, SALES_SCHEMA, rows), CUTOFF
        ).collect()
    assert len(recommendations) == 10 * 4 * len(baskets)
    assert sum(task.shuffled for task in tasks) < len(rows) * NEIGHBOURS / 2
    with session_conf(spark, {MEMORY_LIMIT_KEY: "200000"}):
        assert_rows_equal(
            recommend_products(create_df(spark, SALES_SCHEMA, rows), CUTOFF),
            recommendations,
        )
