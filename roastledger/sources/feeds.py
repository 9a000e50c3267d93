"""Input feed definitions and their required columns.

Every input also has a `row_id` column with the row's position in that input. Throughout the
analysis, "first" and "last" refer to the lowest and highest `row_id`, never to storage order.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession

from roastledger.functions.text import null_if_missing, parse_number
from roastledger.sources.folders import literal


class InputError(ValueError):
    """Raised when an input is missing or lacks a required column."""


def require_columns(
    columns: Iterable[str], required: Iterable[str], input_name: str
) -> None:
    """Raise `InputError` if any required column is missing."""
    columns = list(columns)
    missing = [name for name in required if name not in columns]
    if missing:
        raise InputError(
            f"{input_name} lacks the required columns {missing}; it has {columns}"
        )


@dataclass(frozen=True)
class Field:
    """A column in a feed schema. `heading` is its CSV header name, if different from `name`."""

    name: str
    type: str = "string"
    heading: str | None = None
    required: bool = True

    @property
    def header(self) -> str:
        return self.heading or self.name

    def parse(self, text: Column) -> Column:
        """Parse CSV text into a column with this name and type; null if missing or invalid."""
        if self.type == "double":
            return parse_number(text).alias(self.name)
        return null_if_missing(text).try_cast(self.type).alias(self.name)


@dataclass(frozen=True)
class Feed:
    """An input feed and its schema.

    `name` identifies its CSV files and deliveries, and `table` names its Parquet table. With
    `leading_only`, the declared fields must be the file's first columns and the rest are ignored.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    leading_only: bool = False

    @property
    def required(self) -> list[Field]:
        return [field for field in self.fields if field.required]

    @property
    def schema(self) -> str:
        return ", ".join(
            ["row_id bigint", *(f"`{f.name}` {f.type}" for f in self.fields)]
        )

    def check(self, df: DataFrame) -> DataFrame:
        """Return `df` unchanged, or raise `InputError` if a required column is missing."""
        require_columns(
            df.columns, ["row_id", *(f.name for f in self.required)], self.table
        )
        return df


TRANSACTIONS = Feed(
    "transactions",
    "transaction_lines",
    (
        Field("created_at"),
        Field("sku"),
        Field("quantity", "double"),
        Field("price", "double"),
        Field("line_item_net_sales", "double"),
        Field("source"),
        Field("unit_type"),
        Field("customer_id", required=False),
        Field("note", required=False),
        Field("loaded_on", "date", required=False),
    ),
)
CUSTOMERS = Feed(
    "customers", "customer_sightings", (Field("customer_id"), Field("created_at"))
)
SKU_LIST = Feed(
    "sku_list", "sku_list", (Field("sku"), Field("item_name")), leading_only=True
)
SKU_HEADER = Feed(
    "sku_header",
    "sku_header",
    (
        Field("category", heading="Category"),
        Field("class", heading="Class"),
        Field("subclass", heading="Subclass"),
        Field("sub_name", heading="Subclass Name"),
    ),
)
SKU_DETAIL = Feed(
    "sku_detail",
    "sku_detail",
    (
        Field("subclass", heading="Subclass"),
        Field("origin", heading="Origin (if not described)"),
        Field("roast_level", heading="Roast Level "),
        Field("type", heading="Type"),
        Field("blend", heading="Blend vs. Single"),
        Field("cost", heading="Green Cost/lb"),
        Field("notes", heading="Notes", required=False),
    ),
)
FEEDS = (SKU_HEADER, SKU_DETAIL, SKU_LIST, CUSTOMERS, TRANSACTIONS)

# Subsequent deliveries of the five feeds, with one row per unparsed CSV record.
DELIVERIES = Feed(
    "deliveries",
    "csv_records",
    (Field("feed"), Field("file_name"), Field("record_text")),
)


def read_parquet_feed(spark: SparkSession, folder: str, feed: Feed) -> DataFrame:
    """Read `<folder>/<table>.parquet` and validate its required columns."""
    return feed.check(spark.read.parquet(literal(f"{folder}/{feed.table}.parquet")))
