"""Join documents to a table that matches few of them, using a Bloom filter to limit the shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roastledger.llm.columns import temp_column_names
from roastledger.operators.lookup import lookup_join
from roastledger.operators.sizing import can_broadcast, memory_limit
from roastledger.sources.scratch import spool

_WORD_ROW_BYTES = 24


def bloom_filter_join(docs: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left-join documents to a materialized `table`.

    The table is broadcast if its measured size is small enough. Otherwise only the documents that
    pass a Bloom filter are shuffled for the join, and hot keys are salted.
    """
    if can_broadcast(table):
        return docs.join(F.broadcast(table), key, "left")
    candidates, unmatched = split_by_bloom_filter(docs, table, key)
    joined = lookup_join(candidates, table, [key], spread_by=["doc_id"])
    return joined.unionByName(unmatched, allowMissingColumns=True)


def split_by_bloom_filter(df: DataFrame, table: DataFrame, key: str) -> list[DataFrame]:
    """Split `df` into rows whose key may be in `table` and rows whose key definitely is not.

    Each key sets two bits in one word of the Bloom filter. The filter has as many words as the
    broadcast limit allows, regardless of corpus size; more keys only raise the false positive rate.
    """
    word_col, bits_col = temp_column_names(df, "word", "marks")
    n_words = max(1, memory_limit(df.sparkSession) // _WORD_ROW_BYTES)
    hash_sql = f"xxhash64({key})"
    word_index = F.expr(f"pmod({hash_sql} >> 12, {n_words})")
    key_mask = F.expr(
        f"(1L << int({hash_sql} & 63)) | (1L << int(({hash_sql} >> 6) & 63))"
    )
    bloom_filter = spool(
        table.groupBy(word_index.alias(word_col)).agg(
            F.bit_or(key_mask).alias(bits_col)
        )
    )
    probed = df.withColumn(word_col, word_index).join(
        F.broadcast(bloom_filter), word_col, "left"
    )
    might_match = F.zeroifnull(bits_col).bitwiseAND(key_mask) == key_mask
    return [
        probed.where(condition).drop(word_col, bits_col)
        for condition in (might_match, ~might_match)
    ]
