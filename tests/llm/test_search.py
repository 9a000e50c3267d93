from __future__ import annotations

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from roastledger.llm import queries
from roastledger.llm.kdtree import HIGHEST, LOWEST, KDTree
from roastledger.llm.search import quantize, top_inner_products
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_test_data_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def reference_top_k(
    query_rows: list[tuple], candidate_rows: list[tuple], k: int
) -> list[tuple]:
    rows = []
    for query_id, query in query_rows:
        scores = [
            (sum(map(math.prod, zip(query, vector))), vec_id)
            for vec_id, vector in candidate_rows
        ]
        scores = [
            (-min(max(score, LOWEST), HIGHEST), vec_id) for score, vec_id in scores
        ]
        top_k = sorted(pair for pair in scores if pair[1] != query_id)[:k]
        rows += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(top_k, 1)
        ]
    return rows


def build_and_verify_tree(
    points: np.ndarray, query_ids: np.ndarray, k: int, leaf_size: int
) -> KDTree:
    """Build a k-d tree, check its search results against brute force, and return the tree."""
    tree = KDTree(np.arange(len(points)), points.astype(float), leaf_size)
    actual = tree.search(
        query_ids, points[query_ids].astype(float), np.full(len(query_ids), LOWEST), k
    ).entries
    actual[0] = query_ids[actual[0]]
    rows = list(enumerate(points.tolist()))
    expected = reference_top_k([rows[index] for index in query_ids], rows, k)
    assert actual.T.tolist() == [
        [query_id, score, vec_id] for query_id, _, vec_id, score in expected
    ]
    return tree


@settings(max_examples=50, deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-3, 3)] * 3), min_size=1, max_size=60),
    st.integers(1, 6),
)
def test_kdtree_with_ties_matches_reference(points, k):
    build_and_verify_tree(
        np.array(points), np.arange(0, len(points), 3), k, leaf_size=2
    )


def test_nearest_vectors_matches_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    embeddings = queries.read_table(spark, data_dir, "embeddings").collect()
    rows = [
        (row.vec_id, [math.floor(256 * x) for x in row.embedding]) for row in embeddings
    ]
    query_rows = [row for row in rows if row[0] % 50 == 0]
    assert_rows_equal(
        queries.nearest_vectors(spark, data_dir), reference_top_k(query_rows, rows, 5)
    )


def test_bounding_boxes_prune_most_candidates_in_low_dimensions():
    points = np.random.default_rng(0).integers(-1000, 1000, (5_000, 3))
    tree = build_and_verify_tree(points, np.arange(8), k=5, leaf_size=16)
    assert tree.scored < 0.1 * 8 * len(points)


def test_nearest_vectors_matches_sql(spark):
    data_dir = get_test_data_dir("sf0.1")
    assert_matches_sql(
        queries.nearest_vectors(spark, data_dir), queries.NEAREST_VECTORS_SQL, data_dir
    )


def test_search_handles_skew_across_shards_and_blocks(spark, as_if_large):
    points = np.random.default_rng(1).integers(-4, 5, (300, 4))
    points[::3] = 4
    rows = list(enumerate(points.tolist()))
    vectors_df = spark.createDataFrame(rows, VECTORS_SCHEMA)
    result_df = top_inner_products(
        vectors_df.where("vec_id % 5 = 0"), vectors_df, 4, 25, 16
    )
    assert_rows_equal(result_df, reference_top_k(rows[::5], rows, 4))


def test_handles_edge_case_vectors(spark):
    valid_rows = [
        (1, [1, 2]),
        (2, [3]),
        (3, []),
        (4, [2**62, 2**62]),
        (5, [2**53 + 1, 0]),
        (2, [3]),
    ]
    invalid_rows = [(None, [9, 9]), (6, None), (7, [1, None])]
    vectors_df = with_conflicting_columns(
        spark.createDataFrame(valid_rows + invalid_rows, VECTORS_SCHEMA)
    )
    assert_rows_equal(
        top_inner_products(vectors_df, vectors_df, 9),
        reference_top_k(valid_rows[:-1], valid_rows, 9),
    )


def test_only_finite_embeddings_are_quantized(spark):
    embeddings = [[0.5, -0.001], [], None, [math.nan], [-math.inf, 1.0], [1.0, None]]
    embeddings_df = spark.createDataFrame(
        list(zip(embeddings)), "embedding array<float>"
    )
    actual = [row[0] for row in embeddings_df.select(quantize("embedding")).collect()]
    assert actual == [[128, -1], [], None, None, None, None]


def test_empty_input_returns_no_rows(spark):
    vectors_df = spark.createDataFrame([(1, [1])], VECTORS_SCHEMA)
    assert top_inner_products(vectors_df, vectors_df.limit(0)).collect() == []
    assert top_inner_products(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
