"""Data skew tests: a third of all rows are duplicates of a single row, including its ID."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from roastledger.llm.crowds import add_salted_row_number
from roastledger.llm.exact_dedup import find_exact_duplicates
from roastledger.llm.mixing import MixtureConfig, mix_sources
from roastledger.llm.repeats import remove_duplicate_substrings
from roastledger.llm.sharding import shuffle_into_shards
from roastledger.llm.simhash import drop_near_copies
from roastledger.session import session_conf
from tests.event_log import logged_tasks

ROWS, COPIES, CROWDED_ID = 18_000, 6_000, -1

# Each operator, with its expected output row count for the hot key.
OPERATORS = {
    "exact dedup": (lambda df: find_exact_duplicates(df).where("kept"), 1),
    "near dedup": (drop_near_copies, 1),
    "passages": (
        lambda df: remove_duplicate_substrings(df, 12, pack_bytes=5_000),
        COPIES,
    ),
    "sharding": (lambda df: shuffle_into_shards(df, 40), COPIES),
    "mixing": (
        lambda df: mix_sources(df, MixtureConfig({"crowd": 1}, budget=0.25)),
        COPIES // 2,
    ),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_hot_key_is_distributed_across_tasks(spark, tmp_path, name):
    is_duplicate = F.col("id") % 3 == 0
    docs_df = spark.range(ROWS, numPartitions=12).select(
        F.when(is_duplicate, CROWDED_ID).otherwise(F.col("id")).alias("doc_id"),
        F.when(is_duplicate, "made-up boilerplate")
        .otherwise(F.hex(F.col("id") % 50))
        .alias("text"),
        F.when(is_duplicate, "crowd").otherwise("rest").alias("source"),
    )
    operator, expected = OPERATORS[name]
    with session_conf(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        with logged_tasks(spark, tmp_path) as tasks:
            rows = operator(docs_df).collect()
    assert Counter(row.doc_id for row in rows)[CROWDED_ID] == expected
    assert max(task.received for task in tasks) < 0.75 * COPIES


def test_salted_row_numbers_are_contiguous_across_partitions(spark):
    df = spark.range(900, numPartitions=7).selectExpr("id % 3 AS key", "'x' AS _lane")
    actual = sorted(add_salted_row_number(df, ["key"], "number").collect())
    assert actual == [
        (key, "x", number) for key in range(3) for number in range(1, 301)
    ]
