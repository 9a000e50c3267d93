"""Choosing the types of text columns from all of their values.

Each value has the set of types that can hold it, one bit per type, and a column's set is the
intersection. That is a plain `bit_and`, so tasks merge their findings in any order, and a single
odd value at the very end still counts. No value is ever lost to a guess.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NullType, NumericType, StructType

from roastledger.functions.text import is_number, quoted
from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import decoded_size, repartition_by_size
from roastledger.sources.scratch import spool

# From the narrowest. A column that fits none is a string, and one without values is `empty`.
TYPES = ("boolean", "bigint", "double")

_BOOLEAN = r"^(?i:true|false)\z"
_WHOLE_NUMBER = r"^ *+[+-]?\d{1,19} *+\z"
# A code such as 007 would not survive as a number.
_LEADING_ZERO = r"^ *+[+-]?0\d"


def column_type(text: Column) -> Column:
    """Aggregate: the first of `empty`, `TYPES` and `string` that fits every non-null text."""
    common = F.bit_and(_compatible_type_mask(text))
    chosen = F.when(common.isNull(), "empty")
    for place, name in enumerate(TYPES):
        chosen = chosen.when(F.getbit(common, F.lit(place)) == 1, name)
    return chosen.otherwise("string")


def infer_types(rows: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """The `column_type` of each of these text columns, from one pass over all rows."""
    if not columns:
        return {}
    return dict(
        zip(columns, rows.agg(*(column_type(rows[quoted(c)]) for c in columns)).first())
    )


def with_inferred_types(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast these text columns to their inferred types. One without values stays text."""
    return with_types(rows, infer_types(rows, columns))


def with_types(rows: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Cast the text columns that have one of the `TYPES` among `kinds`."""
    typed = [
        name
        for name, own in rows.dtypes
        if own == "string" and kinds.get(name) in TYPES
    ]
    return rows.withColumns(
        {name: rows[quoted(name)].cast(kinds[name]) for name in typed}
    )


def merge_types(parts: Iterable[Mapping[str, str]]) -> dict[str, str]:
    """What `infer_types` would say of several sets of rows together, from what it said of each."""
    merged: dict[str, str] = {}
    for kinds in parts:
        for name, kind in kinds.items():
            found = {kind, merged.get(name, "empty")} - {"empty"}
            wider = "double" if found == {"bigint", "double"} else "string"
            merged[name] = wider if len(found) > 1 else next(iter(found), "empty")
    return merged


def union_widened(parts: Sequence[DataFrame]) -> DataFrame:
    """Stack tables by column name. A column that they type differently, numbers aside, is text.

    A plain union would go the other way, and read the code 007 as the number 7.
    """
    families = defaultdict(set)
    for field in (
        field for part in parts for field in part.schema if field.dataType != NullType()
    ):
        is_numeric = isinstance(field.dataType, NumericType)
        families[field.name.lower()].add(
            "number" if is_numeric else field.dataType.typeName()
        )

    def widened(part: DataFrame) -> DataFrame:
        mixed = [name for name in part.columns if len(families[name.lower()]) > 1]
        return part.withColumns(
            {name: part[quoted(name)].cast("string") for name in mixed}
        )

    return reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), map(widened, parts)
    )


def profile_columns(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Type the columns separately for each group, such as an export, and measure their values.

    `filled` and `distinct_values` count typed values, so 1.5 and 1.50 are one. Numbers have their
    `total`, in which true is 1, and strings their `least_text`.

    Values are told apart in parts of a fixed size, so a column of ids needs more tasks as it
    grows, not larger ones.
    """
    keys = [*by, "column_name"]
    text = F.col("text")
    kind = F.col("column_type")
    texts = spool(_count_texts(rows, list(columns), list(by)))
    types = texts.groupBy(*keys).agg(column_type(text).alias("column_type"))
    typed = lookup_join(texts, types, keys, spread_by=["text"], match_nulls=True)

    value = {name: F.when(kind == name, text.cast(name)) for name in (*TYPES, "string")}
    # Equal values get one spelling. Adding zero turns minus zero into zero.
    plain = (value["boolean"], value["bigint"], value["double"] + 0.0, text)
    spelled = typed.withColumn(
        "text", F.coalesce(*(each.cast("string") for each in plain))
    )
    distinct = (
        repartition_by_size(spelled, decoded_size(texts), *keys, "text")
        .groupBy(*keys, kind, text)
        .agg(F.sum("times").alias("times"))
    )
    whole = F.coalesce(value["bigint"], value["boolean"].cast("long")).cast(
        "decimal(19)"
    )
    sums = (
        F.sum(number * F.col("times")).cast("double")
        for number in (whole, value["double"])
    )
    return distinct.groupBy(*keys, kind).agg(
        F.sum("times").alias("filled"),
        F.count(text).alias("distinct_values"),
        F.coalesce(*sums).alias("total"),
        F.min(value["string"]).alias("least_text"),
    )


def _count_texts(rows: DataFrame, columns: list[str], by: list[str]) -> DataFrame:
    """How many `times` a group has each `text` under each `column_name`; 0 for the null text.

    Every Arrow batch is counted by itself, so a text can have several rows. That thins out common
    texts, while a grouping's first step would hold all different texts of a scan task at once.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.columns[: len(by)]
            texts = batch.columns[len(by) :]
            for name, text in zip(columns, texts):
                cells = pa.table([*groups, text], names=keys).group_by(
                    keys, use_threads=False
                )
                counts = cells.aggregate([("text", "count")]).select(
                    [*keys, "text_count"]
                )
                named = [*counts.columns, pa.repeat(name, len(counts))]
                yield from pa.table(named, names=schema.names).to_batches()

    keys = [*by, "text"]
    schema = StructType(list(rows.select(*by).schema)).add("text", "string")
    schema = schema.add("times", "long").add("column_name", "string")
    texts = (
        rows[quoted(name)].cast("string").alias(f"_{n}")
        for n, name in enumerate(columns)
    )
    return rows.select(*by, *texts).mapInArrow(count, schema)


def _compatible_type_mask(text: Column) -> Column:
    boolean, bigint, double = (1 << place for place in range(len(TYPES)))
    return (
        F.when(text.isNull(), None)
        .when(text.rlike(_LEADING_ZERO), 0)
        .when(
            text.rlike(_WHOLE_NUMBER) & text.try_cast("bigint").isNotNull(),
            bigint | double,
        )
        .when(is_number(text), double)
        .when(text.rlike(_BOOLEAN), boolean)
        .otherwise(0)
    )
