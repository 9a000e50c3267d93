from __future__ import annotations

from collections import Counter
from fractions import Fraction
from itertools import cycle, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from roastledger.llm import queries
from roastledger.llm.knapsack import fit_budget, solve_bounded_knapsack
from roastledger.llm.mixing import MixtureConfig, mix_sources, plan_mix
from tests.llm.corpus import assert_not_shuffled, documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_test_data_dir


def reference_targets(sizes: dict) -> dict:
    """Allocate a 150% budget by weights 3, 1, 2, redistributing any excess over 2x source size."""
    weights = dict(
        zip(sorted(sizes, key=lambda name: (name is None, name)), cycle((3, 1, 2)))
    )
    targets, remaining = {}, Fraction(3, 2) * sum(sizes.values())
    while True:
        shares = {
            name: remaining * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [name for name in shares if shares[name] > 2 * sizes[name]]
        if not capped_sources:
            return {**targets, **shares}
        for name in capped_sources:
            targets[name] = 2 * sizes[name]
            remaining -= targets[name]
            del weights[name]


@settings(max_examples=150, deadline=None)
@given(
    st.dictionaries(st.integers(0, 40), st.integers(1, 6), min_size=1, max_size=4),
    st.data(),
)
def test_bounded_knapsack_finds_nearest_sum(counts_by_length, data):
    lengths, counts = np.array(list(counts_by_length.items())).T
    budget = data.draw(st.integers(0, int(lengths @ counts)))
    selected = solve_bounded_knapsack(lengths, counts, budget, np.random.default_rng(0))
    sums = np.array(list(product(*(range(count + 1) for count in counts)))) @ lengths
    assert (0 <= selected).all() and (selected <= counts).all()
    assert selected @ lengths == min(
        sums, key=lambda total: (abs(total - budget), total)
    )


@settings(max_examples=300, deadline=None)
@given(
    st.dictionaries(
        st.integers(1, 9) | st.integers(9_000, 30_000), st.integers(1, 5), max_size=6
    ),
    st.sampled_from([1, 1, 6]),
    st.floats(0, 1),
)
def test_fit_budget_finds_nearest_sum_for_long_documents(
    counts_by_length, scale, fraction
):
    lengths, counts = np.array([(0, 1), *counts_by_length.items()]).T * [[scale], [1]]
    budget = int(fraction * (lengths @ counts))
    selected = fit_budget(lengths, counts, budget, np.random.default_rng(budget))
    sums = np.indices(counts + 1).reshape(len(counts), -1).T @ lengths
    assert (0 <= selected).all() and (selected <= counts).all()
    assert selected @ lengths == np.sort(sums)[np.abs(np.sort(sums) - budget).argmin()]


def test_source_with_few_long_documents_meets_target(spark):
    sizes_in_thousands = (10, 11, 14, 15, 17, 18, 19, 20)
    docs_df = documents(
        spark, [(size, "w " * 1_000 * size) for size in sizes_in_thousands]
    )
    plan = plan_mix(docs_df, queries.MIXTURE_CONFIG).collect()
    assert sum(row.size * row.copies for row in plan) == 186_000


def test_large_budget_is_met_exactly_without_length_bias():
    rng = np.random.default_rng(0)
    lengths = np.arange(20_000)
    counts = rng.integers(1, 100_000, 20_000)
    budget = int(lengths @ counts * 0.37)
    selected = fit_budget(lengths, counts, budget, rng)
    assert selected @ lengths == budget and (selected <= counts).all()
    assert selected[:5_000].sum() / counts[:5_000].sum() == pytest.approx(
        0.37, abs=1e-3
    )


def test_sample_mix_minimizes_deviation_from_source_targets(spark):
    data_dir = get_test_data_dir("sf0.01")
    docs = queries.read_table(spark, data_dir).collect()
    word_counts = {doc.doc_id: len(doc.text.encode().split()) for doc in docs}
    rows = queries.source_mix(spark, data_dir).collect()
    sizes = Counter()
    sampled_sizes = Counter()
    assert_rows_equal([(row.doc_id, row.size) for row in rows], word_counts.items())
    for row in rows:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = reference_targets(sizes)
    subset_sums = dict.fromkeys(sizes, {0})
    for row in rows:
        assert row.source_size == sizes[row.source] and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        assert row.target == pytest.approx(targets[row.source])
        sums = subset_sums[row.source]
        subset_sums[row.source] = sums | {total + row.size for total in sums}
    for source, target in targets.items():
        min_error = min(
            abs(total - round(target) % sizes[source]) for total in subset_sums[source]
        )
        assert abs(sampled_sizes[source] - round(target)) == min_error


def test_edge_cases_produce_expected_mix(spark):
    # Weights 3, 1, 2, 3 split a budget of 150,030 words. Every source except "a" is capped at twice
    # its size, leaving 149,990 for "a": one full epoch plus a repeat of the three short documents,
    # which is closer to the target than repeating the long one.
    rows = [
        (1, "x y", "B"),
        (1, "x y", "B"),
        (2, None, "B"),
        (3, "", "é"),
        (None, "w " * 16, None),
    ]
    rows += [
        (4, "w\n" * 99_985, "a"),
        *((doc_id, "v\xa0v w w w w", "a") for doc_id in (5, 6, 7)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan_df = plan_mix(docs_df, queries.MIXTURE_CONFIG)
    expected = [(1, 2, 4, 8.0, 2)] * 2 + [(2, 0, 4, 8.0, 2), (3, 0, 0, 0.0, 0)]
    expected += [(None, 16, 16, 32.0, 2), (4, 99_985, 100_000, 149_990.0, 1)]
    expected += [(doc_id, 5, 100_000, 149_990.0, 2) for doc_id in (5, 6, 7)]
    assert_rows_equal(
        plan_df.select("doc_id", "size", "source_size", "target", "copies"), expected
    )
    mixed_df = mix_sources(docs_df, queries.MIXTURE_CONFIG)
    assert mixed_df.columns == docs_df.columns
    expected_mix = [(row[0], "extra") for row in expected for _ in range(row[-1])]
    assert_rows_equal(mixed_df.select("doc_id", "size"), expected_mix)


def test_sampling_equal_length_documents_avoids_skew_and_depends_only_on_seed(
    spark, as_if_large
):
    source = F.when(F.col("doc_id") < 3_000, "web").otherwise("unlisted")
    docs_df = (
        spark.range(4_000)
        .toDF("doc_id")
        .withColumns({"text": F.lit("a b"), "source": source})
    )

    def sample_docs(df, seed):
        mixed_df = mix_sources(df, MixtureConfig({"web": 1}, budget=0.25, seed=seed))
        return dict(mixed_df.select("doc_id", F.spark_partition_id()).collect())

    baseline = sample_docs(docs_df, 0)
    assert len(baseline) == 1_000 and max(baseline) < 3_000
    assert max(Counter(baseline.values()).values()) < 300
    assert (
        set(sample_docs(docs_df.repartition(3), 0))
        == set(baseline)
        != set(sample_docs(docs_df, 1))
    )


def test_samples_lowest_hashes_without_shuffling_text(spark):
    docs_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "'a b' AS text", "'web' AS source"
    )
    mixed_df = mix_sources(docs_df, MixtureConfig([1], budget=0.3))
    assert_not_shuffled(mixed_df)
    assert_rows_equal(
        mixed_df, docs_df.orderBy(F.xxhash64(F.lit(0), "doc_id", "text")).limit(1_500)
    )


def test_quota_cutoff_can_split_duplicate_group(spark):
    docs_df = with_conflicting_columns(
        documents(spark, [(1, "a b"), (2, "c d"), (None, "e f")] * 10)
    )
    mixed_df = mix_sources(docs_df, MixtureConfig([1], budget=1.5))
    assert mixed_df.columns == docs_df.columns
    assert sorted(Counter(row.doc_id for row in mixed_df.collect()).values()) == [
        10,
        15,
        20,
    ]


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(documents(spark, []), queries.MIXTURE_CONFIG).collect() == []
