"""Exact top-k search by inner product, with a KD-tree for each shard of the vectors."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roastledger.llm.kdtree import LOWEST, KDTree, KDNode
from roastledger.operators.ordering import top_per_group
from roastledger.operators.sizing import repartition_for_expansion
from roastledger.sources.scratch import spool

LEAF_SIZE = 128
QUERIES_PER_TRAVERSAL = 256
MIN_SHARDS = 8
_RESULT_COLUMNS = ("query_id", "score", "vec_id")


def quantize(embedding: Column | str, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x); return null if any is null, infinite or NaN."""
    all_finite = F.forall(embedding, lambda x: F.abs(x) < math.inf)
    return F.when(
        all_finite, F.transform(embedding, lambda x: F.floor(x.cast("double") * scale))
    )


def top_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 5,
    shard_rows: int = 32_768,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return the top k vectors per query as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs have `vec_id` and `vector`, an array of integers; other columns are ignored. A
    query never matches its own id, and ties go to the smaller id. Rows with a null id, vector or
    component are dropped. Short vectors are zero-padded, and scores that overflow 64 bits are
    clamped to the long range. Duplicate vectors are separate candidates, duplicate query ids are
    deduplicated to their largest vector, and an empty input returns no rows.

    Each task holds one shard of about `shard_rows` vectors and one block of about `block_rows`
    queries. Every query first searches one shard. Its kth score there is a lower bound that all
    other shards use to prune their search and filter their results.
    """
    if k < 1:
        raise ValueError(f"k must be at least 1, not {k}")
    vectors = spool(_filter_valid_vectors(vectors))
    queries = spool(
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    n_shards = max(MIN_SHARDS, math.ceil(vectors.count() / shard_rows))
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    home_shard = F.pmod(F.xxhash64("vec_id"), F.lit(n_shards)).cast("int")
    vectors = vectors.withColumn("shard", home_shard)

    initial_queries = queries.withColumns({"shard": home_shard, "floor": F.lit(LOWEST)})
    initial_matches = spool(
        _search(initial_queries, vectors, math.ceil(n_blocks / n_shards), k)
    )
    lower_bounds = initial_matches.groupBy(F.col("query_id").alias("vec_id")).agg(
        F.when(F.count("*") == k, F.min("score")).alias("floor")
    )
    cross_shard_queries = (
        repartition_for_expansion(
            queries.join(lower_bounds, "vec_id", "left"), "vec_id"
        )
        .withColumn("floor", F.coalesce("floor", F.lit(LOWEST)))
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1))))
        .where(F.col("shard") != home_shard)
    )
    candidates = initial_matches.unionByName(
        _search(cross_shard_queries, vectors, n_blocks, k)
    )
    top_k = top_per_group(candidates, ["query_id"], [F.desc("score"), "vec_id"], k)
    return top_k.select("query_id", F.col("place").alias("rank"), "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return typed.where(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))


def _search(queries: DataFrame, vectors: DataFrame, n_blocks: int, k: int) -> DataFrame:
    """Run each query against the shard in its `shard` column."""
    query_blocks = queries.withColumn(
        "block", F.pmod(F.hash("vec_id"), F.lit(n_blocks))
    )
    shard_replicas = vectors.withColumn(
        "block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1)))
    )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return pa.table(list(_search_shard(block, shard, k)), names=_RESULT_COLUMNS)

    query_blocks, shard_replicas = (
        repartition_for_expansion(df, "shard", "block").groupBy("shard", "block")
        for df in (query_blocks, shard_replicas)
    )
    return query_blocks.cogroup(shard_replicas).applyInArrow(
        search, ", ".join(f"{name} long" for name in _RESULT_COLUMNS)
    )


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> np.ndarray:
    results = [np.empty((len(_RESULT_COLUMNS), 0), np.int64)]
    if len(block) and len(shard):
        queries, points = _to_matrices(block["vector"], shard["vector"])
        ids = block["vec_id"].to_numpy()
        lower_bounds = block["floor"].to_numpy()
        tree = KDTree(shard["vec_id"].to_numpy(), points, LEAF_SIZE)
        for query_leaf in KDNode(
            queries, np.arange(len(queries)), QUERIES_PER_TRAVERSAL
        ).leaves():
            rows = query_leaf.rows
            query_indices, *matches = tree.search(
                ids[rows], queries[rows], lower_bounds[rows], k
            ).entries
            results.append(np.stack([ids[rows][query_indices], *matches]))
    return np.hstack(results)


def _to_matrices(*columns: pa.ChunkedArray) -> list[np.ndarray]:
    """Convert columns to equal-width matrices in the fastest dtype with exact inner products."""
    lengths = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(1, *(int(row_lengths.max()) for row_lengths in lengths))
    matrices = [np.zeros((len(column), width), np.int64) for column in columns]
    for matrix, column, row_lengths in zip(matrices, columns, lengths):
        matrix[np.arange(width) < row_lengths[:, None]] = pc.list_flatten(
            column
        ).to_numpy()
    max_product = math.prod(
        max(int(matrix.max()), -int(matrix.min())) for matrix in matrices
    )
    return [
        matrix.astype(float if max_product * width < 2**53 else object)
        for matrix in matrices
    ]
