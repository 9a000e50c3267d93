from __future__ import annotations

import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from roastledger.functions.text import quoted
from roastledger.llm import queries
from roastledger.llm.vector_codes import (
    compress,
    decode,
    encode,
    reassign,
    train_codebooks,
)
from tests.llm.corpus import assert_not_shuffled, with_conflicting_columns
from tests.support import assert_matches_sql, assert_rows_equal, get_test_data_dir

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def pairwise_squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_report(rows: list[tuple]) -> list[tuple]:
    """Compute the product quantization report using brute-force k-means (Lloyd's algorithm)."""
    valid_rows = sorted(
        row for row in rows if row[1] and np.isfinite(np.array(row[1], float)).all()
    )
    vectors = np.floor(4096 * np.array([row[1] for row in valid_rows])).astype(np.int64)
    codes, errors, codebook_values = [], 0, []
    for points in np.hsplit(vectors, 8):
        centroids = points[:16].copy()
        for _ in range(6):
            nearest = pairwise_squared_distances(points, centroids).argmin(axis=1)
            for cluster in set(nearest):
                centroids[cluster] = (
                    points[nearest == cluster].sum(axis=0) // (nearest == cluster).sum()
                )
        codes.append(pairwise_squared_distances(points, centroids).argmin(axis=1))
        errors += pairwise_squared_distances(points, centroids).min(axis=1)
        codebook_values += map(str, centroids.ravel())
    error_by_label = Counter()
    digest = sha256(",".join(codebook_values).encode()).hexdigest()
    for row, error in zip(valid_rows, errors.tolist()):
        error_by_label[row[2]] += error
    return [
        (vec_id, bytes(code).hex(), error, error_by_label[label], digest)
        for (vec_id, _, label), code, error in zip(
            valid_rows, zip(*codes), errors.tolist()
        )
    ]


small_ints = st.integers(-3, 3)


@given(
    arrays(np.int64, (30, 2), elements=small_ints, fill=st.nothing()),
    arrays(np.int64, (6, 2), elements=small_ints),
    arrays(np.int64, 30, elements=st.integers(0, 5)),
)
def test_reassign_finds_nearest_centroid_from_any_assignment_with_ties(
    points, centroids, assignments
):
    nearest, errors, _ = reassign(points, centroids, assignments)
    assert (
        nearest.tolist()
        == pairwise_squared_distances(points, centroids).argmin(axis=1).tolist()
    )
    assert (
        errors.tolist()
        == pairwise_squared_distances(points, centroids).min(axis=1).tolist()
    )


def test_reassign_prunes_most_comparisons_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (16, 8))
    assignments = rng.integers(0, 16, 5000)
    for stddev, max_comparisons in ((20, 0), (200, 0.05 * 5000 * 15)):
        points = centroids[assignments] + rng.normal(0, stddev, (5000, 8)).astype(
            np.int64
        )
        assert reassign(points, centroids, assignments).comparisons <= max_comparisons


def test_compressed_vectors_matches_sql_and_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    report_df = queries.compressed_vectors(spark, data_dir)
    assert_matches_sql(report_df, queries.COMPRESSED_VECTORS_SQL, data_dir)
    assert_rows_equal(
        report_df,
        reference_report(queries.read_table(spark, data_dir, "embeddings").collect()),
    )


@pytest.mark.parametrize("usable", [5, 90])
def test_handles_edge_case_embeddings(spark, tmp_path, usable):
    vectors = np.random.default_rng(usable).integers(-4, 4, (usable, 16)) / 8
    vectors[::3] = vectors[0]
    rows = [(7 * n, vector, n % 3 or None) for n, vector in enumerate(vectors.tolist())]
    rows += [rows[1], (-1, None, 1)]
    rows += [
        (-2, [invalid] + [0.0] * 15, 1)
        for invalid in (None, math.nan, math.inf, -math.inf)
    ]
    embeddings_df = spark.createDataFrame(
        rows, "vec_id long, embedding array<float>, label int"
    )
    embeddings_df.write.parquet(f"{tmp_path}/embeddings.parquet")
    assert_rows_equal(
        queries.compressed_vectors(spark, str(tmp_path)), reference_report(rows)
    )


def test_ragged_vectors_are_padded_and_decode_to_centroids(spark):
    rows = [
        (None, [9, 9, 9]),
        (2, [1, 2, 3]),
        (1, []),
        (3, [-1, 0]),
        (4, None),
        (5, [None]),
    ]
    vectors_df = with_conflicting_columns(spark.createDataFrame(rows, VECTORS_SCHEMA))
    codebooks = train_codebooks(vectors_df, parts=2, entries=2, passes=1)
    assert codebooks.tolist() == [[[-1, 0], [5, 5]], [[0, 0], [6, 0]]]
    encoded_df = encode(vectors_df, codebooks)
    assert_not_shuffled(encoded_df)
    assert set(encoded_df.columns) == {*vectors_df.columns, "code", "error"} - {
        "vector"
    }
    low, high = [-1, 0, 0, 0], [5, 5, 6, 0]
    expected = [(None, high, 41), (2, low, 17), (1, low, 1), (3, low, 0)]
    assert_rows_equal(
        decode(encoded_df, codebooks).select("vec_id", "vector", "error"), expected
    )


@pytest.mark.parametrize("passes", [0, 2])
def test_warm_start_encoding_matches_cold_start(spark, passes):
    rows = list(enumerate(np.random.default_rng(1).integers(-3, 3, (60, 4)).tolist()))
    vectors_df = spark.createDataFrame(
        [*rows, rows[0], (None, [1]), (61, None)], VECTORS_SCHEMA
    )
    vectors_df = with_conflicting_columns(vectors_df).selectExpr(
        "*", "1 AS totals", "2 AS c0", "3 AS code"
    )
    codebooks, encoded_df = compress(vectors_df, parts=2, entries=5, passes=passes)
    expected_df = encode(
        vectors_df, train_codebooks(vectors_df, parts=2, entries=5, passes=passes)
    )
    assert codebooks.shape == (2, 5, 2) and sorted(encoded_df.columns) == sorted(
        expected_df.columns
    )
    assert_rows_equal(encoded_df, expected_df.select(*map(quoted, encoded_df.columns)))


def test_null_and_invalid_codes_decode_to_null(spark):
    codes = [b"\x01\x00", None, b"", b"\x00", b"\x00\x02", b"\x00\x01\x00", b"\x00\x01"]
    codes_df = spark.createDataFrame(
        list(enumerate(codes)), "n int, code binary"
    ).coalesce(1)
    decoded = (
        decode(codes_df, np.array([[[1], [2]], [[3], [4]]])).orderBy("n").collect()
    )
    assert [row.vector for row in decoded] == [[2, 3], *[None] * 5, [1, 4]]


def test_rejects_components_that_would_overflow_distances(spark):
    with pytest.raises(ValueError, match="beyond"):
        train_codebooks(spark.createDataFrame([(1, [-(2**63)])], VECTORS_SCHEMA))


def test_empty_input_returns_empty_codebooks_and_no_rows(spark):
    vectors_df = spark.createDataFrame([], VECTORS_SCHEMA)
    codebooks = train_codebooks(vectors_df)
    assert codebooks.size == 0 and encode(vectors_df, codebooks).collect() == []
    assert compress(vectors_df)[1].collect() == []
