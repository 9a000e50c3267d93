"""A prefix join that runs as an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.operators.lookup import lookup_join


def prefix_matches(
    df: DataFrame, id_col: str, text_col: str, lookup: DataFrame, key_col: str
) -> DataFrame:
    """Pair each `id_col` with every `lookup` row whose `key_col` is a prefix of its `text_col`.

    A join on `startswith` would compare every string with every key. Keys have few distinct
    lengths, so each string is truncated to those lengths and the prefixes are equi-joined.
    """
    key_lengths = lookup.agg(F.collect_set(F.length(key_col))).scalar()
    prefixes = (
        df.select(id_col, text_col, key_lengths.alias("_lengths"))
        .select(id_col, text_col, F.explode_outer("_lengths").alias("_length"))
        .where(F.col("_length") <= F.length(text_col))
        .select(id_col, F.left(text_col, "_length").alias(key_col))
    )
    return lookup_join(prefixes, lookup, [key_col], "inner", spread_by=[id_col])
