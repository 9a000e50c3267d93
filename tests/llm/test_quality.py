from __future__ import annotations

import zlib
from functools import reduce

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from roastledger.llm import quality, queries
from roastledger.llm.quality import (
    TrainingConfig,
    filter_by_quality_score,
    train_quality_model,
)
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_test_data_dir, create_df

LABELS_SCHEMA = "doc_id bigint, label int"
FAST_TRAINING_CONFIG = TrainingConfig(steps=600, bucket_bits=14)


def spam(seed: int, words: int) -> str:
    """Generate synthetic low-quality text by inserting dollar signs between words."""
    return prose(seed, words).replace(" ", "$$$ ")


DOCUMENT_ROWS = [
    (doc_id, (spam, prose)[doc_id % 2](doc_id, 40)) for doc_id in range(60)
]
LABEL_ROWS = [(doc_id, doc_id % 2) for doc_id in range(60)]


def reference_score(model: quality.QualityModel, text: str) -> float:
    """Score text by hashing each word's features, averaging their vectors and applying softmax."""

    def fibonacci_hash(value: int) -> int:
        return value * 0x9E3779B97F4A7C15 % 2**64

    def mix_bits(value: int) -> int:
        return fibonacci_hash(value) ^ fibonacci_hash(value) >> 32

    hashes, previous_hash = [], 1
    for word in text.encode().split():
        code_points = [ord(character) for character in f" {word.decode()} "]
        word_hash = sum(
            mix_bits(mix_bits(code) + index) for index, code in enumerate(code_points)
        )
        hashes += [word_hash, word_hash - previous_hash]
        previous_hash = word_hash
        for length in model.training.ngram_lengths:
            for ngram in zip(*(code_points[offset:] for offset in range(length))):
                hashes.append(reduce(lambda acc, code: mix_bits(acc + code), ngram, 0))
    buckets = [
        fibonacci_hash(value) >> 64 - model.training.bucket_bits for value in hashes
    ]
    logits = (
        model.vectors[buckets].astype(float).sum(axis=0)
        / max(len(buckets), 1)
        @ model.output
    )
    return np.exp(logits[1] - np.logaddexp(*logits))


@pytest.fixture(scope="module")
def model(spark):
    return train_quality_model(
        documents(spark, DOCUMENT_ROWS),
        create_df(spark, LABELS_SCHEMA, LABEL_ROWS),
        FAST_TRAINING_CONFIG,
    )


def test_held_out_predictions_meet_recall_thresholds(spark):
    data_dir = get_test_data_dir("sf0.1")
    labels_df = queries.read_table(spark, data_dir, "labels")
    rows = (
        queries.quality_scores(spark, data_dir)
        .join(labels_df, "doc_id", "left")
        .collect()
    )
    assert len(rows) == queries.read_table(spark, data_dir).count()
    for row in rows:
        assert row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.3)
    for label, min_recall in ((1, 0.99), (0, 0.95)):
        predictions = [
            row.predicted for row in rows if row.held_out and row.quality == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions)


def test_scores_match_reference_regardless_of_held_out_labels(spark, tmp_path):
    data_dir = get_test_data_dir("sf0.001")
    docs_df = queries.read_table(spark, data_dir)
    fitted_model = queries.fit_quality_model(spark, data_dir)
    flipped = F.when(queries.is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels_df = queries.read_table(spark, data_dir, "labels").withColumn(
        "quality", flipped
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    scores = dict(
        queries.quality_scores(spark, str(tmp_path)).select("doc_id", "score").collect()
    )
    expected = {
        doc.doc_id: reference_score(fitted_model, doc.text) for doc in docs_df.collect()
    }
    assert scores == pytest.approx(expected, abs=1e-5)


def test_score_is_softmax_of_mean_vector(spark, model):
    texts = [
        prose(100, 25),
        spam(101, 3),
        "é",
        "a a a a",
        prose(102, 9) + "\n" + spam(103, 5),
    ]
    expected = [reference_score(model, text) for text in texts]
    scores = create_df(spark, "text string", zip(texts)).select(model.score()).collect()
    assert [row[0] for row in scores] == pytest.approx(expected, abs=1e-5)


def test_extracts_unigram_bigram_and_character_ngram_features():
    buckets, weights = quality._bag_of_features(
        pa.array(["café"]), TrainingConfig(ngram_lengths=(3, 4))
    )
    assert len(buckets) == 1 + 1 + 4 + 3 and weights.sum() == pytest.approx(1)


def test_edge_cases_and_partitioning_do_not_change_model(spark, model):
    rows = [
        *DOCUMENT_ROWS[::-1],
        DOCUMENT_ROWS[3],
        (None, "no id"),
        (70, None),
        (71, " "),
        (72, "no label"),
    ]
    labels = [
        *LABEL_ROWS,
        LABEL_ROWS[5],
        (0, 1),
        (None, 1),
        (70, 1),
        (71, 0),
        (72, None),
        (99, 1),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows, 5))
    retrained_model = train_quality_model(
        docs_df,
        with_conflicting_columns(create_df(spark, LABELS_SCHEMA, labels)),
        FAST_TRAINING_CONFIG,
    )
    assert np.array_equal(retrained_model.vectors, model.vectors)


def test_filter_scores_full_text_and_preserves_columns(spark, model):
    spam_with_clean_prefix = prose(1, 2_000) + " " + spam(2, 150_000)
    rows = [(1, None), (2, ""), (3, spam_with_clean_prefix), (None, prose(3, 50))]
    docs_df = with_conflicting_columns(documents(spark, rows + [(5, prose(5, 50))] * 2))
    filtered_df = filter_by_quality_score(docs_df, model, 0.3)
    assert filtered_df.columns == docs_df.columns
    assert_rows_equal(filtered_df.select("doc_id"), [(1,), (2,), (None,), (5,), (5,)])


def test_training_sample_respects_example_and_byte_limits(spark):
    docs_df = documents(spark, DOCUMENT_ROWS)
    labels_df = create_df(spark, LABELS_SCHEMA, LABEL_ROWS)
    assert (
        len(
            quality._sample_training_examples(
                docs_df, labels_df, TrainingConfig(max_examples=7)
            )
        )
        == 7
    )
    texts = quality._sample_training_examples(
        docs_df, labels_df, TrainingConfig(max_bytes=2_000)
    )["text"].to_pylist()
    assert 1_500 < len("".join(texts).encode()) <= 2_000


def test_all_scores_are_one_half_without_training_examples(spark):
    untrained_model = train_quality_model(
        documents(spark, []), create_df(spark, LABELS_SCHEMA, [])
    )
    assert {
        row[0]
        for row in documents(spark, DOCUMENT_ROWS)
        .select(untrained_model.score())
        .collect()
    } == {0.5}
    assert (
        filter_by_quality_score(documents(spark, []), untrained_model, 0.3).collect()
        == []
    )
