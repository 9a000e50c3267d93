from __future__ import annotations

import math
import os
import zlib
from bisect import bisect_left, insort
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roastledger.llm import packing, queries
from roastledger.llm.packing import assemble_sequences, pack_best_fit, split_into_pieces
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_test_data_dir, create_df


def reference_chunks(
    tokenizer: Tokenizer, docs: list[tuple], capacity: int
) -> list[tuple]:
    chunks = []
    for doc_id, text in docs:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = np.array(ids[start : start + capacity], "<u4")
            chunks.append(
                (doc_id, chunk_index, start, len(chunk_tokens), chunk_tokens.tobytes())
            )
    return chunks


def reference_best_fit(lengths: list[int], capacity: int) -> int:
    """Return the number of sequences used by sequential best-fit decreasing bin packing."""
    gaps: list[int] = []
    for length in sorted(lengths, reverse=True):
        index = bisect_left(gaps, length)
        insort(gaps, (gaps.pop(index) if index < len(gaps) else capacity) - length)
    return len(gaps)


def validate_and_count_sequences(rows: list, capacity: int) -> int:
    """Assert that sequences have no gaps or overlaps and fit the capacity; return their count."""
    token_counts = Counter()
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == token_counts[row.sequence_id]
        token_counts[row.sequence_id] += row.length
    assert max(token_counts.values()) <= capacity and sorted(token_counts) == list(
        range(len(token_counts))
    )
    return len(token_counts)


def create_chunks_df(spark, lengths):
    rows = ((doc_id, 0, length) for doc_id, length in enumerate(lengths))
    return create_df(spark, "doc_id bigint, piece int, length bigint", rows)


def test_sample_chunking_and_packing_match_reference(spark):
    data_dir = get_test_data_dir("sf0.01")
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    docs = queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    rows = queries.packed_pieces(spark, data_dir).collect()
    expected = [
        (*chunk, zlib.crc32(ids))
        for *chunk, ids in reference_chunks(tokenizer, docs, 4096)
    ]
    assert_rows_equal([row[:5] for row in rows], expected)
    assert (
        validate_and_count_sequences(rows, 4096)
        <= reference_best_fit([row.length for row in rows], 4096) + 1
    )


@pytest.mark.parametrize(
    "ranges",
    [
        [(1, 513)],
        [(100, 280)],
        [(257, 262), *[(1, 4)] * 30],
        [(7, 8), (1, 200), (1, 200)],
    ],
    ids=["any", "middling", "few long among tiny", "a third alike"],
)
def test_sequence_count_is_within_one_percent_of_sequential_best_fit(spark, ranges):
    rng = np.random.default_rng(1)
    lengths = np.concatenate(
        [rng.integers(*bounds, 3000 // len(ranges)) for bounds in ranges]
    )
    rows = pack_best_fit(create_chunks_df(spark, lengths.tolist()), 512).collect()
    assert sorted(row.doc_id for row in rows) == list(range(len(lengths)))
    assert validate_and_count_sequences(rows, 512) <= math.ceil(
        1.01 * reference_best_fit(lengths.tolist(), 512)
    )


def test_assigns_chunk_to_smallest_gap_that_fits(spark):
    rows = pack_best_fit(
        create_chunks_df(spark, [60, 70, 80, 29, 28, 15]), 100
    ).collect()
    first_chunk_lengths = {
        row.sequence_id: row.length for row in rows if not row.offset
    }
    assert {
        row.length: first_chunk_lengths[row.sequence_id] for row in rows if row.offset
    } == {
        29: 70,
        28: 60,
        15: 80,
    }


def test_packing_equal_length_chunks_avoids_skew_and_is_independent_of_partitioning(
    spark, as_if_large, monkeypatch
):
    max_partition_sizes = []

    def fill_gaps_spy(matched_df, capacity, fill_gaps=packing._fill_gaps):
        for df in (matched_df, filled_df := fill_gaps(matched_df, capacity)):
            tasks = df.withColumn("task", F.spark_partition_id()).groupBy("task")
            max_partition_sizes.append(
                max(row[1] for row in tasks.agg(F.count("sequence_id")).collect())
            )
        return filled_df

    chunks_df = create_chunks_df(spark, [5] * 6000 + [60] * 100)
    expected = pack_best_fit(chunks_df.repartition(5), 100).collect()
    monkeypatch.setattr(packing, "_fill_gaps", fill_gaps_spy)
    assert_rows_equal(pack_best_fit(chunks_df, 100), expected)
    assert (
        validate_and_count_sequences(expected, 100) == 360
        and 0 < max(max_partition_sizes) < 6100 / 4
    )


def test_edge_cases_round_trip_through_packed_sequences(spark, vocabulary, library):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "a " * 14 + "a"),
        (4, "a " * 15 + "a"),
    ]
    rows += [(5, "<|endoftext|> 珈琲"), (6, prose(1, 3_000)), *[(7, "again")] * 3]
    docs_df = with_conflicting_columns(documents(spark, rows)).withColumns(
        {
            name: F.lit("extra")
            for name in ("piece", "start", "length", "offset", "sequence_id")
        }
    )
    packed_df = pack_best_fit(split_into_pieces(docs_df, vocabulary, 16, end_id=1), 16)
    assert set(packed_df.columns) == set(docs_df.columns) - {"text"}
    expected = reference_chunks(library, rows, 16)
    assert_rows_equal(
        packed_df.select("doc_id", "piece", "start", "length", "ids"), expected
    )
    sequences = assemble_sequences(packed_df).collect()
    assert len(sequences) == validate_and_count_sequences(packed_df.collect(), 16)
    unpacked = [
        (doc_id, chunk_index, sequence.ids[4 * offset : 4 * (offset + length)])
        for sequence in sequences
        for offset, length, doc_id, chunk_index in sequence.pieces
    ]
    assert_rows_equal(
        unpacked,
        [(doc_id, chunk_index, ids) for doc_id, chunk_index, *_, ids in expected],
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_chunk_length(spark, length):
    with pytest.raises(ValueError, match="length of 1 to 10"):
        pack_best_fit(create_chunks_df(spark, [3, length]), 10)


def test_empty_input_returns_no_rows(spark, vocabulary):
    packed_df = pack_best_fit(
        split_into_pieces(documents(spark, []), vocabulary, 16, end_id=1), 16
    )
    assert packed_df.collect() == assemble_sequences(packed_df).collect() == []
