from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.llm import exact_dedup, queries
from roastledger.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from roastledger.llm.quotient_filter import QuotientFilter
from roastledger.llm.sieve import split_by_bloom_filter
from roastledger.operators.sizing import MEMORY_LIMIT_KEY
from roastledger.session import session_conf
from tests.event_log import logged_tasks
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_test_data_dir

# Values at each end of the range share a quotient, producing long runs that overflow past the
# last canonical slot.
FINGERPRINTS = (
    st.integers(0, 2**64 - 1) | st.integers(0, 5) | st.integers(2**64 - 6, 2**64 - 1)
)

LONG_TEXT = prose(1, 150_000)
# Each input row with its expected (keep_id, group_size, kept).
EDGE_CASE_ROWS = [
    ((1, None), (2, 2, False)),
    ((2, ""), (2, 2, True)),
    ((3, " "), (3, 1, True)),
    ((4, LONG_TEXT), (5, 2, False)),
    ((5, LONG_TEXT), (5, 2, True)),
    ((6, LONG_TEXT + "."), (6, 1, True)),
    ((7, "twice"), (7, 3, True)),
    ((7, "twice"), (7, 3, False)),
    ((None, "twice"), (7, 3, False)),
    ((8, "Twice"), (8, 1, True)),
    ((None, "é"), (None, 2, True)),
    ((None, "é"), (None, 2, False)),
    ((9, "e\u0301"), (9, 1, True)),
]


@settings(max_examples=150, deadline=None)
@given(st.lists(st.lists(FINGERPRINTS, max_size=40), min_size=1, max_size=4))
def test_quotient_filters_of_any_size_merge_losslessly(partitions):
    serialized = [
        QuotientFilter.of(np.array(values, np.uint64)).to_bytes()
        for values in partitions
    ]
    fingerprints, counts = QuotientFilter.merge(
        map(QuotientFilter.from_bytes, serialized)
    ).counts()
    expected = Counter(value for values in partitions for value in values)
    assert list(zip(fingerprints.tolist(), counts.tolist())) == sorted(expected.items())


def test_sample_duplicate_groups_match_sql_and_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    groups_df = queries.exact_duplicate_groups(spark, data_dir)
    assert_matches_sql(groups_df, queries.EXACT_DUPLICATE_GROUPS_SQL, data_dir)
    ids_by_text = defaultdict(list)
    for doc in queries.read_table(spark, data_dir).collect():
        ids_by_text[doc.text.encode()].append(doc.doc_id)
    expected = [
        (doc_id, max(ids), len(ids), doc_id == max(ids), sha256(text).hexdigest())
        for text, ids in ids_by_text.items()
        for doc_id in ids
    ]
    assert_rows_equal(groups_df, expected)


def test_deep_merge_tree_counts_exactly_and_respects_fan_out(
    spark, monkeypatch, tmp_path
):
    monkeypatch.setattr(exact_dedup, "FAN_OUT", 3)
    fingerprints_df = spark.range(6_000, numPartitions=60).selectExpr(
        "xxhash64(id % 4000) AS fingerprint"
    )
    with logged_tasks(spark, tmp_path) as tasks:
        actual = exact_dedup.find_duplicate_fingerprints(
            fingerprints_df, entries=100
        ).collect()
    expected = Counter(row[0] for row in fingerprints_df.collect())
    assert_rows_equal(actual, [item for item in expected.items() if item[1] > 1])
    assert max(task.shuffled for task in tasks if not task.received) == 3
    assert all(task.shuffled <= 3 * task.received for task in tasks if task.received)


@pytest.mark.parametrize(
    ("bits", "broadcast_bytes"), [(64, 10_000), (1, 10_000), (64, 24)]
)
def test_deduplicates_edge_cases_despite_hash_collisions(spark, bits, broadcast_bytes):
    docs_df = with_conflicting_columns(
        documents(spark, [row for row, _ in EDGE_CASE_ROWS])
    )
    with session_conf(spark, {MEMORY_LIMIT_KEY: str(broadcast_bytes)}):
        groups_df = find_exact_duplicates(docs_df, bits)
        deduped_df = drop_exact_duplicates(docs_df, bits)
    assert_rows_equal(
        groups_df.drop("text"), [(row[0], *rest) for row, rest in EDGE_CASE_ROWS]
    )
    assert deduped_df.columns == docs_df.columns
    expected = [(*row, "extra") for row, (*_, is_kept) in EDGE_CASE_ROWS if is_kept]
    assert_rows_equal(deduped_df.select("doc_id", "text", "_count"), expected)


def test_large_duplicate_group_is_verified_across_tasks(spark, as_if_large):
    docs_df = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    rows = (
        find_exact_duplicates(docs_df)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert {(row.keep_id, row.group_size) for row in rows} == {(5_999, 6_000)}
    assert [row.doc_id for row in rows if row.kept] == [5_999] and len(rows) == 6_000
    assert max(Counter(row.task for row in rows).values()) < 2_000


def test_fingerprint_count_join_avoids_skew_without_broadcast(spark, as_if_large):
    docs_df = spark.range(6_000).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )
    with_counts_df = exact_dedup._with_fingerprint_counts(
        docs_df, "fingerprint", "copies", 64
    )
    rows = with_counts_df.select(
        "copies", F.spark_partition_id().alias("task")
    ).collect()
    assert Counter(row.copies for row in rows) == {6_000: 6_000}
    assert max(Counter(row.task for row in rows).values()) < 2_000


def test_bloom_filter_prunes_most_unique_rows_without_false_negatives(spark):
    df = spark.range(20_000).select("id", F.xxhash64("id").alias("fingerprint"))
    with session_conf(spark, {MEMORY_LIMIT_KEY: "4800"}):
        candidates_df, unique_df = split_by_bloom_filter(
            df, df.where("id < 2000"), "fingerprint"
        )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(2_000)) and len(candidate_ids) < 4_000
    assert unique_df.count() == 20_000 - len(candidate_ids)


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
