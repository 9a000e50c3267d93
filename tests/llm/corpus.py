"""Small synthetic corpora and shared helpers for the LLM tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import create_df

SYLLABLES = ["ka", "lo", "mi", "the", "ing", "ré", "ün", "sto", "qu", "an", "er", "ñe"]

# Names that collide with operators' internal or output columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    *(
        "fingerprint",
        "count",
        "size",
        "target",
        "lane",
        "name",
        "root",
        "pack",
        "place",
        "score",
    ),
    *(
        "kept",
        "row",
        "shard",
        "part",
        "speaker",
        "ids",
        "_key",
        "_draw",
        "_count",
        "_text",
    ),
    *("_plan", "_partition", "_salt", "a.b", "odd `name`"),
)


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(words)
    )


def documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from rows of doc_id, text and an optional source."""
    return create_df(
        spark, "doc_id bigint, text string, source string", rows
    ).repartition(num_partitions)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMNS})


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_native_plan(df: DataFrame) -> None:
    plan = get_executed_plan(df)
    assert not [
        keyword
        for keyword in ("Python", "Pandas", "Arrow", "Cartesian")
        if keyword in plan
    ]


def assert_not_shuffled(df: DataFrame) -> None:
    assert "Exchange" not in get_executed_plan(df).replace("BroadcastExchange", "")


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using naive relabelling."""
    labels = {node: node for node in nodes}
    for left, right in edges:
        low, high = sorted((labels[left], labels[right]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels
