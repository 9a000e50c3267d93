"""The sales fact table: sale lines with product attributes, pounds and price per pound."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.functions.channels import CHANNELS, classify_channel, channel_filters
from roastledger.functions.numbers import nan_to_null
from roastledger.functions.text import quoted
from roastledger.operators.lookup import lookup_join
from roastledger.operators.time_filter import filter_to_window
from roastledger.settings import DEFAULTS, DateWindow
from roastledger.sources.feeds import TRANSACTIONS, require_columns

AMOUNTS = ("quantity", "price", "line_item_net_sales")

# Lines have no order id, so those that match on these raw columns are treated as the same sale.
SALE_KEY_COLUMNS = ("created_at", "sku", *AMOUNTS, "source", "unit_type", "customer_id")


def replace_nan_with_null(lines: DataFrame) -> DataFrame:
    """Replace NaN with null in the amount columns."""
    return TRANSACTIONS.check(lines).withColumns(
        {name: nan_to_null(name) for name in AMOUNTS}
    )


def is_zero_quantity() -> Column:
    """Return whether the quantity is exactly 0. Returns and null quantities are valid lines."""
    return F.col("quantity").eqNullSafe(0)


def clean_lines(lines: DataFrame) -> DataFrame:
    """Drop zero-quantity lines and fill null prices from net sales. Other columns pass through."""
    price = F.coalesce("price", F.try_divide("line_item_net_sales", "quantity"))
    return (
        replace_nan_with_null(lines)
        .where(~is_zero_quantity())
        .withColumn("price", price)
    )


def analysed_lines(lines: DataFrame, window: DateWindow = DEFAULTS.window) -> DataFrame:
    """Return the cleaned lines sold within the window, with `created_at` parsed."""
    return filter_to_window(clean_lines(lines), window)


def build_fact(
    lines: DataFrame,
    dimension: DataFrame,
    window: DateWindow = DEFAULTS.window,
    broadcast_bytes: int | None = None,
    arrange: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Inner-join the analysed lines on `sku` to the dimension rows with a non-null `unit_lbs`.

    A SKU that is listed twice therefore duplicates its lines. `lbs` is the line's weight and
    `unit_price` its price per pound. A pass-through column whose name collides with a fact
    column is renamed to `line_<name>`. `broadcast_bytes` and `arrange` are forwarded to
    `lookup_join`.
    """
    require_columns(dimension.columns, ["sku", "unit_lbs"], "The SKU dimension")
    reserved_names = {*dimension.columns, "lbs", "unit_price", "channel"} - {"sku"}
    lines = TRANSACTIONS.check(lines).withColumnsRenamed(
        {
            name: f"line_{name}"
            for name in lines.columns
            if name.lower() in reserved_names
        }
    )
    matched = lookup_join(
        lines,
        dimension.where(F.col("unit_lbs").isNotNull()),
        ["sku"],
        "inner",
        spread_by=["row_id"],
        prepare=lambda df: analysed_lines(df, window),
        broadcast_bytes=broadcast_bytes,
        arrange=arrange,
    )
    columns = dict.fromkeys(lines.columns + dimension.columns)
    ordered_columns = sorted(
        columns, key=lambda name: name not in ("row_id", "sku_row_id")
    )
    return with_measures(matched.select(*map(quoted, ordered_columns)))


def with_measures(df: DataFrame) -> DataFrame:
    """Add `lbs` and `unit_price` to lines already joined to their SKU's `unit_lbs`."""
    lbs = F.col("unit_lbs") * F.col("quantity")
    unit_price = F.try_divide("price", "unit_lbs")
    return df.withColumns({"lbs": lbs, "unit_price": unit_price})


def with_channel(df: DataFrame) -> DataFrame:
    """Add `channel`, which is null for rows that match no channel."""
    return df.withColumn(
        "channel", classify_channel(F.col("source"), F.col("unit_type"))
    )


def split_channels(fact: DataFrame) -> DataFrame:
    """Return the fact rows that belong to a channel, with `channel` added."""
    return with_channel(fact).where(F.col("channel").isNotNull())


def select_channel(fact: DataFrame, channel: str) -> DataFrame:
    """Return the fact rows of one channel, with `channel` added."""
    if channel not in CHANNELS:
        raise ValueError(
            f"Unknown channel {channel!r}; choose one of {', '.join(CHANNELS)}"
        )
    in_channel = channel_filters(F.col("source"), F.col("unit_type"))[channel]
    return fact.where(in_channel).withColumn("channel", F.lit(channel))


def channel_counts(fact: DataFrame) -> DataFrame:
    """Count the fact rows in each of the three channels, including empty channels."""
    counts = [F.count_if(F.col("channel") == name).alias(name) for name in CHANNELS]
    return (
        with_channel(fact)
        .agg(*counts)
        .unpivot([], list(CHANNELS), "channel", "fact_rows")
    )


def is_documented() -> Column:
    """Return whether a row's product is in the catalog; its grade flags are null otherwise."""
    return F.col("geisha").isNotNull()


def is_purchase() -> Column:
    """Return whether a row has a positive quantity and a known customer."""
    return (F.col("quantity") > 0) & F.col("customer_id").isNotNull()
