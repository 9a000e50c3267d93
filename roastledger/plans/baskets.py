"""Market basket analysis of products that are ordered together."""

from __future__ import annotations

from fractions import Fraction
from functools import reduce
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.channels import CHANNELS
from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import shuffle_partitions
from roastledger.plans.sales import is_purchase
from roastledger.sources.parallel import parallel_map
from roastledger.sources.scratch import spool


def find_frequent_itemsets(
    sales: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 10_000)
) -> DataFrame:
    """Return one row per channel, frequent itemset of two or more products, and item in it.

    A basket is what one customer bought at one time. An itemset is frequent if it appears in at
    least `min_baskets` baskets and at least a `min_support` fraction of its channel's baskets.
    `confidence` is the fraction of baskets with the other items (`bought_with`) that also contain
    the item, and `lift` is the confidence divided by the item's support.
    """
    spark = sales.sparkSession
    baskets = spool(
        sales.where(is_purchase())
        .groupBy("channel", "customer_id", "created_at")
        .agg(F.collect_set("sku_index").alias("items"))
        .select("channel", "items")
    )
    basket_counts = dict(baskets.groupBy("channel").count().collect())

    def mine_itemsets(channel: str) -> DataFrame:
        basket_count = basket_counts.get(channel, 1)
        min_count = max(min_baskets, ceil(min_support * basket_count), 1)
        # Subtract 0.5 so that rounding the support back up to a count cannot exceed `min_count`.
        support = min(1.0, (min_count - 0.5) / basket_count)
        fp_growth = FPGrowth(
            minSupport=support, numPartitions=shuffle_partitions(spark)
        )
        channel_itemsets = fp_growth.fit(
            baskets.where(F.col("channel") == channel)
        ).freqItemsets
        return channel_itemsets.where(F.col("freq") >= min_count).select(
            F.lit(channel).alias("channel"),
            F.sort_array("items").alias("items"),
            F.col("freq").alias("baskets"),
            (F.col("freq") / basket_count).alias("share"),
        )

    itemsets = spool(
        reduce(DataFrame.unionByName, parallel_map(spark, mine_itemsets, CHANNELS))
    )
    rules = (
        itemsets.where(F.size("items") > 1)
        .select("channel", "items", "baskets", F.explode("items").alias("sku_index"))
        .withColumn("bought_with", F.array_remove("items", F.col("sku_index")))
    )
    antecedents = itemsets.select("channel", "items", "baskets").toDF(
        "channel", "bought_with", "with_rest"
    )
    consequents = itemsets.where(F.size("items") == 1).withColumn(
        "sku_index", F.get("items", 0)
    )
    for lookup_df in (antecedents, consequents.select("channel", "sku_index", "share")):
        rules = lookup_join(
            rules, lookup_df, lookup_df.columns[:2], "inner", spread_by=["items"]
        )
    confidence = F.col("baskets") / F.col("with_rest")
    return rules.select(
        *("channel", "sku_index", "bought_with", "baskets"),
        confidence.alias("confidence"),
        (confidence / F.col("share")).alias("lift"),
    )
