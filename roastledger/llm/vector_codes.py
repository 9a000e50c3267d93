"""Compress vectors to a few bytes using product quantisation, trained with ball k-means.

See Xia et al., "Ball k-Means: Fast Adaptive Clustering With No Bounds", 2020. The subvectors
assigned to a centroid form a ball around it. They can only be reassigned to a neighbour, meaning
a centroid within twice the ball's radius. Half the distance to each neighbour defines a boundary:
subvectors inside the first boundary (the stable area) need no comparisons, and those in the nth
annulus are compared with only the n nearest neighbours. All distances are squared and computed in
integer arithmetic, so the result exactly matches a brute-force search.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructType

from roastledger.functions.text import quoted
from roastledger.llm import arrays
from roastledger.llm.columns import PORTION_SIZE, convert_column, temp_column_names
from roastledger.sources.scratch import release, spool

_MAX_DISTANCE = np.iinfo(np.int64).max
# Vectors are stored as packed int32 between passes. Each chunk's `totals` are on its first row.
_STATE_SCHEMA = (
    StructType()
    .add("vector", BinaryType())
    .add("code", BinaryType())
    .add("totals", ArrayType(LongType()))
)
_ENCODED_SCHEMA = StructType().add("code", BinaryType()).add("error", LongType())


class Assignment(NamedTuple):
    """The nearest centroid and squared distance per subvector, plus the total comparison count."""

    nearest: np.ndarray
    errors: np.ndarray
    comparisons: int


def train_codebooks(
    vectors: DataFrame, parts: int = 8, entries: int = 16, passes: int = 6
) -> np.ndarray:
    """Fit one codebook per subspace on all vectors, as an array of shape (parts, entries, width).

    `vectors` must have `vec_id` and `vector`, an integer array; other columns are ignored. Null
    vectors and those with a null component are skipped. Vectors are zero-padded to the maximum
    length, rounded up to a multiple of `parts`. Centroids are initialised from the vectors with
    the smallest ids (nulls last, ties broken by vector). With fewer vectors than `entries`, there
    is one centroid per vector, possibly none. Each pass assigns all subvectors, including
    duplicates, and updates each centroid to its cluster's mean, rounded down. Empty clusters keep
    their centroid. Components that could overflow 64-bit distances raise an error.

    Only the per-centroid sums are shuffled, and only the latest assignments stay materialized.
    """
    with _fit_codebooks(vectors, [], parts, entries, passes) as (codebooks, _):
        return codebooks


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, passes: int = 6
) -> tuple[np.ndarray, DataFrame]:
    """Return the `train_codebooks` result and the materialized `encode` output for `vectors`.

    The final assignment starts from the last pass's clusters, so it also skips their stable areas.
    This carries the other columns through every pass; if they are wide, `encode` is cheaper.
    """
    other_cols = vectors.drop("vector", *_ENCODED_SCHEMA.names).columns
    with _fit_codebooks(vectors, other_cols, parts, entries, passes) as (
        codebooks,
        state,
    ):
        schema = StructType([*state.schema[: len(other_cols)], *_ENCODED_SCHEMA])
        encoded_df = spool(
            state.mapInArrow(partial(_assign_final_codes, codebooks), schema)
        )
    return codebooks, encoded_df.toDF(*other_cols, *_ENCODED_SCHEMA.names)


@contextmanager
def _fit_codebooks(
    vectors: DataFrame, carried: Sequence[str], parts: int, entries: int, passes: int
) -> Iterator[tuple[np.ndarray, DataFrame]]:
    """Yield the codebooks and the final state (`carried` columns first), released on exit."""
    if parts < 1 or not 1 <= entries <= 256 or passes < 0:
        raise ValueError(
            f"Cannot fit {parts} codebooks of {entries} entries in {passes} passes"
        )
    vectors = _filter_valid_vectors(vectors)
    sorted_df = vectors.select("vec_id", "vector").orderBy(
        F.asc_nulls_last("vec_id"), "vector"
    )
    seeds = sorted_df.limit(entries).collect()
    max_length = vectors.agg(F.max(F.size("vector"))).first()[0] or 1
    shape = (parts, len(seeds), math.ceil(max_length / parts))
    codebooks = _split_subvectors(
        pa.array([row.vector for row in seeds], pa.list_(pa.int64())), shape
    )

    aliases = (f"c{i}" for i in range(len(carried)))
    state = vectors.select(*map(quoted, carried), "vector").toDF(*aliases, "vector")
    spooled = []
    schema = StructType([*state.schema[:-1], *_STATE_SCHEMA])
    for _ in range(passes if seeds else 0):
        state = spool(
            state.mapInArrow(partial(_assign_and_aggregate, codebooks), schema)
        )
        release(*spooled)
        codebooks = _compute_centroids(state, codebooks)
        spooled = [state]
    yield codebooks, state
    release(*spooled)


def encode(vectors: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace `vector` with its `code` (one byte per subvector) and squared quantisation `error`.

    Ties go to the lowest centroid index. Null vectors and those with a null component are dropped.
    All other rows and columns are preserved, but existing `code` and `error` columns are
    overwritten. No shuffle is needed. Empty codebooks, and vectors longer than the codebooks were
    fitted for, raise an error.
    """

    def to_codes(list_array: pa.Array) -> pa.Array:
        codes, errors = _assign_codes(
            _split_subvectors(list_array, codebooks.shape), codebooks
        )
        return pa.StructArray.from_arrays(
            [_to_binary_rows(codes, np.uint8), errors], _ENCODED_SCHEMA.names
        )

    (temp_col,) = temp_column_names(vectors, "coded")
    df = convert_column(
        _filter_valid_vectors(vectors), "vector", temp_col, _ENCODED_SCHEMA, to_codes
    )
    return df.withColumns(
        {name: F.col(temp_col)[name] for name in _ENCODED_SCHEMA.names}
    ).drop(temp_col)


def decode(df: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """Replace each `code` produced by `encode` with its reconstructed `vector`.

    Codes that are null or invalid for these codebooks decode to a null vector.
    """
    parts, entries, width = codebooks.shape

    def to_vectors(codes: pa.Array) -> pa.Array:
        data, offsets = arrays.to_byte_buffer(codes.fill_null(b""))
        is_valid = np.diff(offsets) == parts
        is_valid[arrays.offsets_to_parent_indices(offsets)[data >= entries]] = False
        centroid_ids = data[offsets[:-1][is_valid, None] + np.arange(parts)]
        list_offsets = arrays.lengths_to_offsets(is_valid * parts * width).astype(
            np.int32
        )
        components = codebooks[np.arange(parts), centroid_ids].ravel()
        return pa.ListArray.from_arrays(
            list_offsets, components, mask=pa.array(~is_valid)
        )

    return convert_column(df, "code", "vector", ArrayType(LongType()), to_vectors)


def reassign(points: np.ndarray, entries: np.ndarray, balls: np.ndarray) -> Assignment:
    """Reassign each point to its nearest centroid in `entries`, breaking ties by lowest index.

    `balls` holds the current assignments. Radii are computed from the local points, which is
    tighter than using global radii and needs no shuffle. A point on a boundary counts as outside
    it, since it may be tied.
    """
    nearest = balls.copy()
    errors = _squared_norm(points - entries[balls])
    # Distances are squared, so doubling one means multiplying by four.
    point_bounds = 4 * errors
    ball_bounds = np.full(len(entries), -1)
    np.maximum.at(ball_bounds, balls, point_bounds)
    centroid_distances = _squared_norm(entries[:, None] - entries)
    is_neighbour = (centroid_distances <= ball_bounds[:, None]) & ~np.eye(
        len(entries), dtype=bool
    )
    boundaries = np.where(is_neighbour, centroid_distances, _MAX_DISTANCE)
    neighbours = np.argsort(boundaries)
    boundaries = np.sort(boundaries)

    active, comparisons = np.arange(len(points)), 0
    for annulus in range(is_neighbour.sum(axis=1).max()):
        active = active[point_bounds[active] >= boundaries[balls[active], annulus]]
        candidates = neighbours[balls[active], annulus]
        distances = _squared_norm(points[active] - entries[candidates])
        best = errors[active]
        better = (distances < best) | (
            (distances == best) & (candidates < nearest[active])
        )
        nearest[active[better]], errors[active[better]] = (
            candidates[better],
            distances[better],
        )
        comparisons += len(active)
    return Assignment(nearest, errors, comparisons)


def _squared_norm(differences: np.ndarray) -> np.ndarray:
    return np.einsum("...i,...i", differences, differences)


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed_df = df.withColumn("vector", F.col("vector").cast("array<long>"))
    return typed_df.where(F.forall("vector", F.isnotnull))


def _split_subvectors(list_array: pa.Array, shape: tuple[int, ...]) -> np.ndarray:
    """Zero-pad and split vectors for the codebook `shape`, returning (parts, vectors, width)."""
    parts, _, width = shape
    values = list_array.flatten().to_numpy()
    lengths = np.diff(arrays.get_offsets(list_array))
    limit = math.isqrt(_MAX_DISTANCE // (16 * parts * width))
    if (
        lengths.max(initial=0) > parts * width
        or ((values < -limit) | (values > limit)).any()
    ):
        raise ValueError(
            f"A vector has over {parts * width} components, or one beyond {limit}"
        )
    padded = np.zeros((len(list_array), parts * width), np.int64)
    padded[np.arange(parts * width) < lengths[:, None]] = values
    return padded.reshape(len(list_array), parts, width).swapaxes(0, 1)


def _to_binary_rows(values: np.ndarray, dtype: type) -> pa.Array:
    """Pack an array of shape (parts, vectors, ...) into one binary value per vector."""
    rows = np.ascontiguousarray(values.swapaxes(0, 1), dtype)
    offsets = np.arange(len(rows) + 1) * rows[0].nbytes
    return arrays.from_byte_buffer(rows.ravel().view(np.uint8), offsets, pa.binary())


def _assign_codes(
    points: np.ndarray, codebooks: np.ndarray, codes: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return (parts, vectors) codes and per-vector errors. New vectors start in cluster 0."""
    if not codebooks.size:
        raise ValueError("Codebooks that were fitted to no vector cannot encode one")
    codes = np.zeros(points.shape[:2], np.int64) if codes is None else codes
    nearest, errors, _ = zip(*map(reassign, points, codebooks, codes))
    return np.array(nearest), np.sum(errors, axis=0)


def _assign_and_aggregate(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    parts, entries, width = codebooks.shape
    for carried, points, previous_codes in _iter_state_chunks(batches, codebooks.shape):
        codes, _ = _assign_codes(points, codebooks, previous_codes)
        totals = np.zeros((parts, entries, width + 1), np.int64)
        np.add.at(
            totals,
            (np.arange(parts)[:, None], codes),
            np.insert(points, width, 1, axis=2),
        )
        totals_offsets = np.minimum(np.arange(codes.shape[1] + 1), 1) * totals.size
        yield pa.record_batch(
            {
                **carried,
                "vector": _to_binary_rows(points, np.int32),
                "code": _to_binary_rows(codes, np.uint8),
                "totals": arrays.as_lists(totals.ravel(), totals_offsets),
            }
        )


def _assign_final_codes(
    codebooks: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for carried, points, previous_codes in _iter_state_chunks(batches, codebooks.shape):
        codes, errors = _assign_codes(points, codebooks, previous_codes)
        yield pa.record_batch(
            {**carried, "code": _to_binary_rows(codes, np.uint8), "error": errors}
        )


def _iter_state_chunks(
    batches: Iterator[pa.RecordBatch], shape: tuple[int, ...]
) -> Iterator[tuple[dict[str, pa.Array], np.ndarray, np.ndarray | None]]:
    """Yield each chunk's passthrough columns, subvectors and codes (None on the first pass)."""
    parts, _, width = shape
    for batch in batches:
        carried = batch.column_names[: batch.column_names.index("vector")]
        for row_slice in arrays.iter_chunks(
            np.arange(len(batch) + 1) * parts * width, PORTION_SIZE
        ):
            chunk = batch[row_slice]
            yield {name: chunk[name] for name in carried}, *_read_state(chunk, shape)


def _read_state(
    batch: pa.RecordBatch, shape: tuple[int, ...]
) -> tuple[np.ndarray, np.ndarray | None]:
    if "code" not in batch.column_names:
        return _split_subvectors(batch["vector"], shape), None
    values, codes = (
        arrays.to_byte_buffer(batch[name])[0] for name in ("vector", "code")
    )
    points = values.view(np.int32).reshape(len(batch), shape[0], -1).swapaxes(0, 1)
    return points.astype(np.int64), codes.reshape(len(batch), -1).T.astype(np.int64)


def _compute_centroids(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Compute new centroids by aggregating the per-chunk component sums and counts."""
    parts, entries, width = codebooks.shape
    grouped = state.select(F.posexplode("totals")).groupBy("pos")
    sums = sorted(grouped.agg(F.sum(F.col("col").cast("decimal(38)"))).collect())
    totals = np.array([int(total) for _, total in sums], object).reshape(
        parts, entries, -1
    )
    counts = totals[..., width:]
    means = totals[..., :width] // np.maximum(counts, 1)
    return np.where(counts > 0, means, codebooks).astype(np.int64)
