"""Product recommendations based on item co-occurrence and recent popularity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join
from roastledger.operators.ordering import running_totals, top_per_group
from roastledger.operators.sizing import broadcast_limit, repartition_by_size, row_bytes
from roastledger.plans.sales import is_purchase
from roastledger.sources.parallel import run_concurrently
from roastledger.sources.scratch import spool

RECOMMENDATION_CHANNELS = ("b2b", "b2c")
HALF_LIFE_DAYS = 60
# Pair each product with at most this many of the customer's preceding ones, so pairs grow linearly.
MAX_PAIRED_PRODUCTS = 10
NEIGHBOURS = 30
# Pseudocount added to each product's pair count to down-weight rarely purchased products.
PRIOR_PAIRS = 100

_CUSTOMER_PRODUCT_KEYS = ("customer_id", "sku_index")
_LIST_COLUMNS = ("offers", "votes")
# Approximate size of one array entry: a product key and a number.
_ENTRY_BYTES = 24


def recommend_products(sales: DataFrame, cutoff: date, places: int = 10) -> DataFrame:
    """Recommend the top `places` unpurchased products to each customer who bought before `cutoff`.

    A candidate's score sums co-occurrence votes from the customer's products and bestseller votes
    from their channel, both weighted by recency. Any product purchased before the cutoff is
    eligible, and ties go to the smaller `sku_index`. Sales on or after the cutoff affect only
    `bought_later`. The seller's own cafes are excluded.

    Each product's votes are stored as one array, then exploded, summed and ranked within the
    customer's partition. Arrays for popular products are broadcast; only the rest are shuffled.
    """
    interactions = spool(_customer_products(sales, cutoff))
    history = interactions.where("owned")
    products = spool(_products(history))
    history_bytes = history.count() * _ENTRY_BYTES
    (popular, long_tail), bestseller_votes = run_concurrently(
        sales.sparkSession,
        lambda: _neighbour_votes(
            _count_product_pairs(history, history_bytes), products
        ),
        lambda: _bestseller_votes(history, products, places),
    )
    neighbour_votes = lookup_join(
        history.select(*_CUSTOMER_PRODUCT_KEYS),
        long_tail,
        ["sku_index"],
        "inner",
        spread_by=["customer_id"],
    ).drop("sku_index")
    flag_cols = ("owned", "bought_later")
    flags = interactions.select(
        "customer_id", *_own_product_vote_arrays(F.lit(None).cast("long")), *flag_cols
    )
    votes = neighbour_votes.unionByName(bestseller_votes).unionByName(
        flags, allowMissingColumns=True
    )
    # A row's flags apply only to its first product, not to the appended neighbours.
    is_source_product = F.col("position") == 0
    candidates = (
        _with_popular_votes(
            repartition_by_size(votes, history_bytes * NEIGHBOURS, "customer_id"),
            popular,
        )
        .select("*", F.posexplode_outer("offers").alias("position", "sku_index"))
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.sum(F.get("votes", "position")).alias("votes"),
            *(
                (F.count_if(is_source_product & F.col(flag)) > 0).alias(flag)
                for flag in flag_cols
            ),
        )
        .where(F.isnotnull("votes") & ~F.col("owned"))
    )
    ranked = top_per_group(
        candidates, ["customer_id"], [F.desc("votes"), "sku_index"], places
    )
    return ranked.select("customer_id", "place", "sku_index", "bought_later")


def _to_millionths(share: Column) -> Column:
    """Convert a share to a positive fixed-point integer so sums do not depend on row order."""
    return F.floor(share * 1_000_000) + 1


def _own_product_vote_arrays(votes: Column) -> list[Column]:
    """Build single-element `offers` and `votes` arrays for the row's product."""
    return [F.array("sku_index").alias("offers"), F.array(votes).alias("votes")]


def _with_popular_votes(votes: DataFrame, popular: DataFrame) -> DataFrame:
    """Broadcast popular products' neighbour arrays and append them to matching `owned` rows."""
    lookup = F.broadcast(popular.toDF("voter", "more_offers", "more_votes"))
    join_key = F.when(F.col("owned"), F.get("offers", 0))
    merged_arrays = {
        col: F.coalesce(F.concat(col, f"more_{col}"), col) for col in _LIST_COLUMNS
    }
    joined = votes.join(lookup, join_key == F.col("voter"), "left")
    return joined.withColumns(merged_arrays).select(votes.columns)


def _customer_products(sales: DataFrame, cutoff: date) -> DataFrame:
    """Return one row per customer and product, flagged `owned` if bought before the cutoff."""
    created_at = F.col("created_at")
    before_cutoff = F.to_date(created_at) < F.lit(cutoff)
    age_days = F.datediff(
        F.lit(cutoff), F.max(F.when(before_cutoff, F.to_date(created_at)))
    )
    return (
        sales.where(is_purchase() & F.col("channel").isin(*RECOMMENDATION_CHANNELS))
        .groupBy(*_CUSTOMER_PRODUCT_KEYS)
        .agg(
            F.bool_or(before_cutoff).alias("owned"),
            F.bool_or(~before_cutoff).alias("bought_later"),
            F.min(F.when(before_cutoff, created_at)).alias("first_bought"),
            F.bool_or(before_cutoff & (F.col("channel") == "b2b")).alias("wholesale"),
            _to_millionths(F.pow(0.5, age_days / HALF_LIFE_DAYS)).alias("recency"),
        )
    )


def _products(history: DataFrame) -> DataFrame:
    """Compute each product's relative recency (`freshness`) and recency-weighted channel shares."""

    def channel_share(in_channel: Column) -> Column:
        recency = F.sum(F.when(in_channel, F.col("recency")))
        return F.zeroifnull(recency / F.lit(history.agg(recency).first()[0] or 1))

    mean_recency = F.sum("recency") / F.count("*")
    return history.groupBy("sku_index").agg(
        (mean_recency / (history.agg(mean_recency).first()[0] or 1)).alias("freshness"),
        channel_share(F.col("wholesale")).alias("wholesale_share"),
        channel_share(~F.col("wholesale")).alias("consumer_share"),
    )


def _count_product_pairs(history: DataFrame, history_bytes: int) -> DataFrame:
    """Count customers per unordered pair of nearby first purchases, then emit both directions."""
    window = Window.partitionBy("customer_id").orderBy("first_bought", "sku_index")
    preceding = F.collect_list("sku_index").over(
        window.rowsBetween(-MAX_PAIRED_PRODUCTS, -1)
    )
    partitioned = repartition_by_size(
        history, history_bytes * MAX_PAIRED_PRODUCTS, "customer_id"
    )
    product = F.col("sku_index")
    other = F.col("other")
    pair_counts = spool(
        partitioned.withColumn("earlier", preceding)
        .select(product, F.explode("earlier").alias("other"))
        .groupBy(
            F.when(product < other, product).otherwise(other).alias("low"),
            F.when(product < other, other).otherwise(product).alias("high"),
        )
        .count()
    )
    symmetric_pairs = F.stack(F.lit(2), "low", "high", "high", "low")
    return pair_counts.select(symmetric_pairs.alias("sku_index", "other"), "count")


def _neighbour_votes(pairs: DataFrame, products: DataFrame) -> list[DataFrame]:
    """Collect each product's nearest neighbours as `offers` and `votes`, ignoring one-off pairs.

    Returns the products with the most pairs that fit within the broadcast limit, then the rest.
    """
    edges = pairs.where(F.col("count") > 1)
    for lookup in (
        pairs.groupBy("sku_index").agg(F.sum("count").alias("pairs")),
        products.select(F.col("sku_index").alias("other"), "freshness"),
    ):
        edges = lookup_join(
            edges, lookup, lookup.columns[:1], spread_by=["sku_index", "other"]
        )
    score = (F.col("count") - 1) / (F.col("pairs") + PRIOR_PAIRS) * F.col("freshness")
    edges = edges.select(
        "sku_index", "pairs", "other", _to_millionths(score).alias("votes")
    )
    nearest = top_per_group(
        edges, ["sku_index"], [F.desc("votes"), "other"], NEIGHBOURS
    )
    vote_arrays = (
        nearest.groupBy("sku_index", "pairs")
        .agg(
            F.collect_list(F.struct(F.col("other").alias("offers"), "votes")).alias(
                "nearest"
            )
        )
        .select("sku_index", "pairs", "nearest.offers", "nearest.votes")
    )
    order_by = [F.desc("pairs"), "sku_index"]
    ranked = spool(
        running_totals(vote_arrays, order_by, {"bytes": row_bytes(vote_arrays)})
    )
    can_broadcast = F.col("bytes") <= broadcast_limit(pairs.sparkSession)
    return [
        ranked.where(cond).select("sku_index", *_LIST_COLUMNS)
        for cond in (can_broadcast, ~can_broadcast)
    ]


def _bestseller_votes(
    history: DataFrame, products: DataFrame, places: int
) -> DataFrame:
    """Score `places` more bestsellers than each customer owns, so enough are new to them."""
    shares = F.stack(
        F.lit(2), F.lit(True), "wholesale_share", F.lit(False), "consumer_share"
    )
    candidates = products.select("sku_index", shares.alias("wholesale", "share"))
    order_by = ["wholesale", F.desc("share"), "sku_index"]
    ranked = running_totals(candidates, order_by, {"rank": F.lit(1)}).select(
        *("wholesale", "sku_index", _to_millionths(F.col("share")).alias("votes")),
        ((F.col("rank") - 1) % F.floor(F.col("rank_overall") / 2)).alias("rank"),
    )
    required_ranks = (
        history.groupBy("customer_id")
        .agg(F.bool_or("wholesale").alias("wholesale"), F.count("*").alias("products"))
        .withColumn(
            "rank", F.explode(F.sequence(F.lit(0), F.col("products") + places - 1))
        )
    )
    scored = lookup_join(
        required_ranks,
        ranked,
        ["wholesale", "rank"],
        "inner",
        spread_by=["customer_id"],
    )
    return scored.select("customer_id", *_own_product_vote_arrays(F.col("votes")))
