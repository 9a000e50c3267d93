"""Product version history (SCD Type 2) across revisions of the two catalog sheets.

No historical catalog snapshots are built. Each sheet is converted to validity intervals per key,
and a product's versions are the intersections of its header and detail intervals. The cost
therefore scales with the number of changes, not with products times revisions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.functions.products import product_key
from roastledger.functions.text import parse_dollars
from roastledger.operators.lookup import lookup_join
from roastledger.plans.catalog import product_labels

TRACKED_COLUMNS = (
    "sub_name",
    "origin",
    "roast_level",
    "type",
    "blend",
    "geisha",
    "microlot",
    "own_cost",
)


def product_versions(header: DataFrame, detail: DataFrame) -> DataFrame:
    """Return one row per product and `version`; any change in `TRACKED_COLUMNS` starts a new one.

    Both sheets contain all historical rows, each with its `revision`, where 0 is the original. A
    version runs from `valid_from` to `valid_to` (exclusive), which is null for the current version.
    `own_cost` is never imputed, so a revision affects only the products that it references.
    """
    products = _validity_intervals(header, product_key(), "sub_name", "subclass")
    placeholders = detail.select("subclass", F.lit(0).alias("revision"))
    coffees = _validity_intervals(
        detail.unionByName(placeholders, allowMissingColumns=True),
        F.col("subclass"),
        *("origin", "roast_level", "type", parse_dollars("cost").alias("own_cost")),
    ).withColumnsRenamed(
        {"key": "subclass", "since": "coffee_since", "until": "coffee_until"}
    )

    start = F.greatest("since", "coffee_since")
    end = F.least("until", "coffee_until")
    states = (
        lookup_join(products, coffees, ["subclass"], spread_by=["key"])
        .where(end.isNull() | (start < end))
        .withColumns(product_labels())
        .select(
            F.col("key").alias("sku_index"), start.alias("valid_from"), *TRACKED_COLUMNS
        )
    )
    version_window = Window.partitionBy("sku_index").orderBy("valid_from")
    state = F.struct(*TRACKED_COLUMNS)
    return (
        states.withColumn(
            "is_change", ~state.eqNullSafe(F.lag(state).over(version_window))
        )
        .where("is_change")
        .select(
            "sku_index",
            F.row_number().over(version_window).alias("version"),
            "valid_from",
            F.lead("valid_from").over(version_window).alias("valid_to"),
            *TRACKED_COLUMNS,
        )
    )


def _validity_intervals(
    sheet: DataFrame, key: Column, *fields: Column | str
) -> DataFrame:
    """Return the field values in effect for each non-null key from revision `since` to `until`.

    The first row per key is used in the original sheet. Delivered rows override it, with the
    last one taking precedence.
    """
    is_delivered = F.col("revision") > 0
    priority = F.when(is_delivered, F.col("row_id")).otherwise(F.bitwise_not("row_id"))
    revision_window = Window.partitionBy("key").orderBy("since")
    return (
        sheet.groupBy(key.alias("key"), F.col("revision").alias("since"))
        .agg(
            F.max(
                F.struct(is_delivered, priority, F.struct(*fields).alias("fields"))
            ).alias("row")
        )
        .where(F.isnotnull("key"))
        .withColumns(
            {
                "row": F.max("row").over(revision_window),
                "until": F.lead("since").over(revision_window),
            }
        )
        .select("key", "since", "until", "row.fields.*")
    )
