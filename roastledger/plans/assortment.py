"""Product and SKU rankings by sales volume."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.functions.numbers import total
from roastledger.functions.times import month_end
from roastledger.operators.ordering import running_totals, top_per_group
from roastledger.plans.sales import is_documented

# Number of map task sketches per intermediate merge. The final merge runs in a single task.
_SKETCH_FAN_IN = 256


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` products by pounds sold for each channel and month."""
    products = sales.groupBy("channel", month_end(), "sku_index").agg(
        total("lbs").alias("lbs"), F.count_distinct("sku").alias("skus_sold")
    )
    ranked = top_per_group(
        products, ["channel", "month_end"], [F.desc("lbs"), "sku_index"], top_n
    )
    return ranked.select(
        "channel", "month_end", "place", "sku_index", "lbs", "skus_sold"
    )


def volume_ranking(fact: DataFrame) -> DataFrame:
    """Rank SKUs with positive net pounds and compute their cumulative share of volume."""
    lbs = F.col("lbs")
    sku_totals = (
        fact.groupBy("sku")
        .agg(total(lbs).alias("lbs"), total(-lbs, where=lbs < 0).alias("returned_lbs"))
        .where(lbs > 0)
    )
    ranked = running_totals(
        sku_totals, [lbs.desc(), "sku"], {"place": F.lit(1), "so_far": lbs}
    )
    share = F.col("so_far") / F.col("so_far_overall")
    return ranked.select(
        "sku", "lbs", "returned_lbs", "place", share.alias("cumulative_share")
    )


def documentation_backlog(inferred_origins: DataFrame, fact: DataFrame) -> DataFrame:
    """Rank the undocumented product keys from `skus.inferred_origins` by pounds sold."""
    undocumented_totals = (
        fact.where(~is_documented())
        .groupBy("sku_index")
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_distinct("sku").alias("skus_sold"),
            total("lbs").alias("lbs"),
        )
    )
    backlog = (
        inferred_origins.select("sku_index", "item_name", "origin")
        .where(F.col("sku_index").isNotNull())
        .join(undocumented_totals, "sku_index", "left")
        .fillna(0, ["fact_rows", "skus_sold", "lbs"])
    )
    ranked = running_totals(
        backlog, [F.desc("lbs"), "sku_index"], {"priority": F.lit(1)}
    )
    return ranked.select(*backlog.columns, "priority")


def frequent_skus(
    lines: DataFrame, share: float = 0.005, tolerance: float = 0.001
) -> DataFrame:
    """Find SKUs on at least `share` of the raw lines, in one pass with a fixed-size top-k sketch.

    The count error is less than half of `tolerance` times `total_lines`. No SKU below `share`
    minus `tolerance` is reported. The long tail of rare SKUs is never shuffled.
    """
    if not 0 < tolerance < share:
        raise ValueError("The tolerance must lie between 0 and the share")
    max_tracked = math.ceil(8 / tolerance)
    top_k = math.ceil(1 / (share - tolerance))
    sketches = (
        lines.where(F.col("sku").isNotNull())
        .select("sku", F.floor(F.spark_partition_id() / _SKETCH_FAN_IN).alias("branch"))
        .groupBy("branch")
        .agg(
            F.expr(f"approx_top_k_accumulate(sku, {max_tracked})").alias("sketch"),
            F.count("*").alias("line_count"),
        )
    )
    top_skus = F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {max_tracked}), {top_k})"
    )
    # Group by a constant so empty input yields no rows; Spark fails to combine zero sketches.
    return (
        sketches.groupBy(F.lit(True))
        .agg(top_skus.alias("top"), F.sum("line_count").alias("total_lines"))
        .select(F.inline("top").alias("sku", "lines_estimate"), "total_lines")
        .where(
            F.col("lines_estimate") >= (share - tolerance / 2) * F.col("total_lines")
        )
    )
