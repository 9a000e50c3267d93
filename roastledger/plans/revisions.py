"""Apply delivered rows to each input: upsert into sheets and the SKU list, append to the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.evaluation import evaluate_once
from roastledger.functions.products import product_key
from roastledger.operators.dedup import keep_first, keep_last
from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import materialize
from roastledger.sources.feeds import SKU_DETAIL, SKU_HEADER, SKU_LIST, Feed


def apply_delivery(feed: Feed, existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return a feed's rows after upserting or appending the incoming rows."""
    if feed is SKU_HEADER:
        return _upsert_sheet(feed, product_key(), existing, incoming)
    if feed is SKU_DETAIL:
        return _upsert_sheet(feed, F.col("subclass"), existing, incoming)
    if feed is SKU_LIST:
        sku_list = existing.select("row_id", "sku", "item_name")
        updates, inserts = sku_list_changes(sku_list, incoming)
        return (
            sku_list.join(updates, "row_id", "left_anti")
            .unionByName(updates)
            .unionByName(inserts)
        )
    inserts = _offset_row_ids(incoming.drop("file_name"), existing)
    return existing.unionByName(inserts, allowMissingColumns=True)


def sku_list_changes(
    sku_list: DataFrame, incoming: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return existing rows with an updated `item_name`, and new SKUs numbered after the list.

    The last incoming row for each SKU is used, and rows with a null SKU are ignored.
    """
    valid = incoming.select("row_id", "sku", "item_name").dropna(subset="sku")
    latest = materialize(keep_last(valid, ["sku"]))
    updates = lookup_join(
        sku_list.drop("item_name"),
        latest.drop("row_id"),
        ["sku"],
        "inner",
        spread_by=["row_id"],
    )
    inserts = latest.join(sku_list.select("sku").distinct(), "sku", "left_anti")
    return updates, _offset_row_ids(inserts, sku_list)


def select_sheet_columns(
    feed: Feed, sheet: DataFrame, is_new: bool = False
) -> DataFrame:
    """Select `row_id`, the required columns and `is_new`, preserving an existing `is_new`."""
    is_new_col = (
        "is_new" if "is_new" in sheet.columns else F.lit(is_new).alias("is_new")
    )
    return feed.check(sheet).select(
        "row_id", *(field.name for field in feed.required), is_new_col
    )


def _upsert_sheet(
    feed: Feed, key: Column, sheet: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Upsert the incoming rows into a sheet, returning one row per key.

    The last incoming row for a key overwrites every field, even with nulls, and keeps the existing
    `row_id`. New keys are appended and marked `is_new`. Incoming rows with a null key are ignored.
    """
    current = keep_first(
        select_sheet_columns(feed, sheet).withColumn("key", key), ["key"]
    )
    keyed = select_sheet_columns(feed, incoming, is_new=True).withColumn(
        "key", evaluate_once(key)
    )
    latest = keep_last(keyed.dropna(subset="key"), ["key"])
    return (
        current.unionByName(_offset_row_ids(latest, sheet))
        .groupBy("key")
        .agg(
            F.min("row_id").alias("row_id"),
            *(
                F.max_by(field.name, "row_id").alias(field.name)
                for field in feed.required
            ),
            F.bool_and("is_new").alias("is_new"),
        )
        .drop("key")
    )


def _offset_row_ids(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Shift the incoming `row_id` values past all existing rows, preserving their order."""
    incoming = materialize(incoming)
    max_existing_id = existing.agg(F.zeroifnull(F.max("row_id"))).first()[0]
    min_incoming_id = incoming.agg(F.zeroifnull(F.min("row_id"))).first()[0]
    return incoming.withColumn(
        "row_id", F.col("row_id") - min_incoming_id + max_existing_id + 1
    )
