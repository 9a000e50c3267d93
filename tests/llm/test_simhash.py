from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.llm import queries, simhash
from roastledger.llm.components import connected_components
from tests.llm.corpus import (
    assert_not_shuffled,
    find_connected_components,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_test_data_dir, create_df


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text: str | None, shingle_size: int = 4) -> int:
    words = (text or "").encode().lower().split()
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64_intdigest(b" ".join(words[pos : pos + shingle_size]), 42)
        for pos in starts
    ]
    bit_counts = (
        np.array(hashes, np.uint64)[:, None] >> np.arange(64, dtype=np.uint64) & 1
    ).sum(axis=0)
    return signed(
        sum(1 << bit for bit in range(64) if 2 * bit_counts[bit] > len(hashes))
    )


def reference_components(fingerprints: dict, max_distance: int) -> dict:
    pairs = combinations(fingerprints, 2)
    return find_connected_components(
        fingerprints,
        (p for p in pairs if distance(*map(fingerprints.get, p)) <= max_distance),
    )


@settings(max_examples=60, deadline=None)
@given(
    st.lists(st.text("aAZÉé \t\n\x0b\r\xa0\x1c", max_size=30), min_size=1),
    st.integers(1, 5),
)
def test_fingerprints_match_reference(texts, shingle_size):
    actual = simhash._compute_fingerprints(
        shingle_size, pa.array(["skipped", *texts])[1:]
    )
    assert actual.tolist() == [
        reference_fingerprint(text, shingle_size) for text in texts
    ]


def test_near_duplicate_groups_matches_all_pairs_comparison(spark):
    data_dir = get_test_data_dir("sf0.01")
    rows = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in rows}
    components = reference_components(fingerprints, 4)
    assert (
        len(set(components.values()))
        < len(set(fingerprints.values()))
        < len(fingerprints)
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id] % 2**64:016x}", components[doc_id])
        for doc_id in fingerprints
    ]
    assert_rows_equal(queries.near_duplicate_groups(spark, data_dir), expected)


def generate_nearby_fingerprints(count: int) -> list[int]:
    """Generate fingerprints by flipping one to six bits of an earlier fingerprint.

    This produces pairs on both sides of the Hamming distance threshold.
    """
    rng = random.Random(1)
    fingerprints = [0, 2**63, 2**64 - 1, 0x0123456789ABCDEF]
    while len(fingerprints) < count:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        fingerprints.append(rng.choice(fingerprints) ^ flip_mask)
    return sorted(set(map(signed, fingerprints)))


@pytest.mark.parametrize(
    ("max_distance", "capacity"), [(0, 10**6), (3, 10**6), (4, 40_000)]
)
def test_link_fingerprints_preserves_connected_components(
    spark, max_distance, capacity
):
    fingerprints = generate_nearby_fingerprints(200)
    fingerprints_df = create_df(spark, "fingerprint bigint", zip(fingerprints))
    edges = simhash.link_fingerprints(fingerprints_df, max_distance, capacity).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        dict(zip(fingerprints, fingerprints)), max_distance
    )


def test_skewed_prefix_is_split_without_losing_variants(spark):
    fingerprints = [
        signed(1 << first | 1 << second)
        for first, second in combinations(range(40, 64), 2)
    ]
    prefixes_df = simhash._partition_by_prefix(
        create_df(spark, "fingerprint bigint", zip(fingerprints)), 2, 60_000
    )
    suffix_bits = 64 - F.col("length")
    remaining_flips = F.col("spare")
    num_variants = 1 + F.when(remaining_flips > 0, suffix_bits).otherwise(0)
    num_variants += F.when(
        remaining_flips > 1, suffix_bits * (suffix_bits - 1) / 2
    ).otherwise(0)
    loads_df = prefixes_df.groupBy("length", "stem").agg(
        F.sum(num_variants).alias("load")
    )
    total_load, max_load = loads_df.agg(F.sum("load"), F.max("load")).first()
    assert total_load == 2081 * len(fingerprints) and max_load <= 60_000


def test_connected_components_on_shuffled_chain_and_star_graph(spark):
    chain = random.Random(2).sample(range(-20, 20), 40)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(400, 600)), (7, 7)]
    result_df = connected_components(create_df(spark, "a bigint, b bigint", edges * 2))
    expected = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(
        result_df, [(node, root) for node, root in expected.items() if node != root]
    )


LONG_TEXT = prose(1, 120_000)
EDGE_CASE_ROWS = [
    (5, None),
    (4, ""),
    (6, " \n"),
    (8, LONG_TEXT),
    (
        7,
        LONG_TEXT.upper().replace("É", "é").replace("Ü", "ü").replace("Ñ", "ñ")
        + " more",
    ),
    (9, "one word"),
    (9, "one word"),
    (None, "one  word"),
    (None, prose(2, 30)),
]


def test_assigns_components_to_edge_case_rows(spark):
    result_df = simhash.find_near_duplicates(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    )
    expected = zip(EDGE_CASE_ROWS, [4, 4, 4, 7, 7, 9, 9, 9, None])
    assert_rows_equal(
        result_df,
        [
            (row[0], reference_fingerprint(row[1]), component)
            for row, component in expected
        ],
    )


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark, as_if_large):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduped_df = simhash.drop_near_copies(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert_rows_equal(
        deduped_df.select("doc_id", "_key"),
        [(doc_id, "extra") for doc_id in (4, 7, 9, None)],
    )


def test_dedup_keeps_first_doc_per_component_without_shuffling_text(spark):
    docs_df = queries.read_table(spark, get_test_data_dir("sf0.01"))
    fingerprints = {
        doc.doc_id: reference_fingerprint(doc.text) for doc in docs_df.collect()
    }
    deduped_df = simhash.drop_near_copies(docs_df)
    assert_not_shuffled(deduped_df)
    assert_rows_equal(
        deduped_df.select("doc_id"),
        zip(set(reference_components(fingerprints, 4).values())),
    )


def test_empty_input_returns_no_rows(spark):
    assert simhash.find_near_duplicates(documents(spark, [])).collect() == []
