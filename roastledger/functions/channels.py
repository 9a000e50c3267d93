"""The three sales channels: consumers (b2c), wholesale accounts (b2b), own cafes (retail)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roastledger.functions.text import look_up

CHANNELS = ("b2c", "b2b", "retail")

# Maps each consumer sales source to its dashboard label.
CONSUMER_SOURCES = {"DTC": "Online", "Retail": "In Store"}


def channel_filters(source: Column, unit_type: Column) -> dict[str, Column]:
    """Return a filter predicate for each channel. These can be pushed down to a Parquet scan.

    Source `Retail` means point-of-sale transactions, so it maps to b2c. Channel `retail` covers
    internal wholesale orders to the seller's own cafes.
    """
    is_wholesale = source == "Wholesale"
    is_internal = unit_type.eqNullSafe("Internal")
    return {
        "b2c": source.isin(*CONSUMER_SOURCES),
        "b2b": is_wholesale & ~is_internal,
        "retail": is_wholesale & is_internal,
    }


def classify_channel(source: Column, unit_type: Column) -> Column:
    """Return a sales line's channel, or null if none matches."""
    filters = channel_filters(source, unit_type)
    return F.coalesce(*(F.when(predicate, name) for name, predicate in filters.items()))


def consumer_source_label(source: Column) -> Column:
    """Return the dashboard label for a consumer source, or null for other sources."""
    return look_up(source, CONSUMER_SOURCES)
