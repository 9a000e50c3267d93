from __future__ import annotations

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from roastledger.llm import queries, sharding
from roastledger.llm.mixing import MixtureConfig, mix_sources
from roastledger.llm.sharding import shuffle_into_shards
from roastledger.sources.scratch import spool
from tests.llm.corpus import (
    assert_native_plan,
    documents,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, get_test_data_dir


def assert_evenly_sharded(rows: list, num_rows: int, num_shards: int) -> None:
    positions = sorted((row.slot, row.shard) for row in rows)
    assert positions == [divmod(index, num_shards) for index in range(num_rows)]


def spark_xxhash64(*values: int | str, ints: tuple[int, ...] = ()) -> int:
    """Reproduce Spark's `xxhash64`. Numbers are 64-bit, or 32-bit at the indices in `ints`."""
    digest = 42
    for index, value in enumerate(values):
        width = 4 if index in ints else 8
        data = (
            value.encode()
            if isinstance(value, str)
            else np.array(value, f"<i{width}").tobytes()
        )
        digest = xxhash.xxh64_intdigest(data, digest)
    return digest - (digest >> 63 << 64)


def reference_shuffle(docs: list[tuple], num_shards: int) -> list[tuple]:
    """Return the expected (doc_id, shard, slot) for each document.

    Permute each partition, split it by the communication matrix, exchange rows, and permute again.
    """
    receivers_per_shard = math.ceil(sharding.LEAST_PARTITIONS / num_shards)
    partitions = [[] for _ in range(sharding.LEAST_PARTITIONS)]
    rows_by_receiver = defaultdict(list)
    for row_hash, doc_id in sorted(
        (spark_xxhash64(0, *doc, ints=(0,)), doc[0]) for doc in docs
    ):
        partition = partitions[row_hash % len(partitions)]
        partition.append(
            (spark_xxhash64(row_hash, len(partition) + 1, ints=(1,)), doc_id)
        )
    sizes = np.array(list(map(len, partitions)))
    rng = np.random.default_rng(0)
    matrix = sharding.sample_communication_matrix(
        sizes, num_shards * receivers_per_shard, rng
    )
    for partition, counts in zip(partitions, matrix):
        partition.sort(key=lambda row: spark_xxhash64("send", row[0]))
        for receiver, row in zip(
            np.repeat(np.arange(len(counts)), counts).tolist(), partition
        ):
            rows_by_receiver[receiver].append(
                (spark_xxhash64("receive", row[0]), row[1])
            )
    return [
        (
            doc_id,
            receiver % num_shards,
            index * receivers_per_shard + receiver // num_shards,
        )
        for receiver, rows in rows_by_receiver.items()
        for index, (_, doc_id) in enumerate(sorted(rows))
    ]


def test_samples_follow_hypergeometric_distribution():
    rng = np.random.default_rng(0)
    population = np.array([5, 3, 2])
    trials = 6_000
    observed = Counter(
        tuple(sharding.sample_hypergeometric(population, 4, rng)) for _ in range(trials)
    )
    for sample, count in observed.items():
        probability = math.prod(map(math.comb, population, sample)) / math.comb(10, 4)
        assert count / trials == pytest.approx(
            probability, abs=4 * (probability / trials) ** 0.5
        )


def test_communication_matrix_has_exact_marginals_for_a_trillion_rows():
    sizes = np.array([10**12, 0, 7, 3 * 10**9])
    matrix = sharding.sample_communication_matrix(sizes, 5, np.random.default_rng(1))
    assert matrix.min() >= 0 and matrix.sum(axis=1).tolist() == sizes.tolist()
    assert (matrix.sum(axis=0) - sizes.sum() // 5).tolist() == [1, 1, 0, 0, 0]


def test_shuffled_shards_matches_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    report_df = queries.shuffled_shards(spark, data_dir)
    rows = report_df.collect()
    texts = {
        row.doc_id: row.text.encode()
        for row in queries.read_table(spark, data_dir).collect()
    }
    assert_evenly_sharded(rows, len(texts), 40)
    expected = [
        (doc_id, len(data) + 16, zlib.crc32(data)) for doc_id, data in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)
    assert {(row.law, row.grown_shard) for row in rows} == {("rows", None)}
    docs = [(doc_id, data.decode()) for doc_id, data in texts.items()]
    assert_rows_equal(
        [(row.doc_id, row.shard, row.slot) for row in rows], reference_shuffle(docs, 40)
    )
    assert_native_plan(report_df)


def test_upsampled_duplicates_are_shuffled_independently(spark):
    docs_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    mixed_df = spool(mix_sources(docs_df, MixtureConfig([1], budget=2)))
    sharded_rows = sorted(shuffle_into_shards(mixed_df, 40).collect())
    assert (
        sorted(shuffle_into_shards(mixed_df.repartition(3), 40).collect())
        == sharded_rows
    )
    shards, slots = np.array([(row.shard, row.slot) for row in sharded_rows]).T.reshape(
        2, 20_000, 2
    )
    assert np.mean(shards[:, 0] == shards[:, 1]) == pytest.approx(1 / 40, abs=0.005)
    assert abs(np.corrcoef(slots.min(axis=1), slots.max(axis=1))[0, 1] - 0.5) < 0.03


def test_order_is_random_and_depends_only_on_seed(spark):
    docs_df = spark.range(5_003).select(
        F.col("id").alias("doc_id"), F.lit("same").alias("text")
    )

    def get_shuffled_positions(df, seed):
        sharded_rows = sorted(shuffle_into_shards(df, 7, seed).collect())
        assert_evenly_sharded(sharded_rows, 5_003, 7)
        return np.array([row.slot * 7 + row.shard for row in sharded_rows])

    baseline = get_shuffled_positions(docs_df, 0)
    reseeded = get_shuffled_positions(docs_df, 1)
    assert np.array_equal(get_shuffled_positions(docs_df.repartition(3), 0), baseline)
    correlations = np.corrcoef(
        [baseline, reseeded, np.roll(baseline, 1), np.arange(5_003)]
    )
    assert np.abs(correlations[0, 1:]).max() < 0.06
    assert np.mean(baseline[1:] % 7 == baseline[:-1] % 7) == pytest.approx(
        1 / 7, abs=0.02
    )


def test_edge_case_rows_are_sharded_and_written_in_slot_order(spark, tmp_path):
    rows = [
        (1, None),
        (2, ""),
        (3, prose(1, 150_000)),
        (None, None),
        *[(4, "again")] * 4,
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    sharded_df = shuffle_into_shards(docs_df, 3)
    assert sharded_df.columns == [*docs_df.columns, "slot"]
    sharding.write_shards(sharded_df, str(tmp_path / "out"))
    written_rows = spark.read.parquet(str(tmp_path / "out")).collect()
    assert_evenly_sharded(written_rows, len(rows), 3)
    assert_rows_equal([row[:2] for row in written_rows], rows)
    files = sorted((tmp_path / "out" / "shard=0").glob("part-*"))
    slots = [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files]
    assert sum(slots, []) == [0, 1, 2]


def test_empty_input_returns_no_rows(spark):
    assert shuffle_into_shards(documents(spark, []), 40).collect() == []
