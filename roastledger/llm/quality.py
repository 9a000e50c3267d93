"""A fastText-style quality classifier based on averaged subword embeddings.

Words, word bigrams and character n-grams within words are hashed into a single embedding table.
The mean of a text's embeddings is passed through a linear softmax layer (Joulin et al.,
"Bag of Tricks for Efficient Text Classification", 2016).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import cycle
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roastledger.llm import arrays
from roastledger.llm.columns import map_text_to_number, sanitize_utf8
from roastledger.sources.scratch import spool

_START_OF_TEXT = 1


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training the classifier.

    Training uses a seeded sample of at most `max_examples` untruncated labelled texts, totalling
    at most `max_bytes`. Only that sample is collected to the driver; scoring covers every document.
    """

    max_examples: int = 2_000
    max_bytes: int = 16 << 20
    bucket_bits: int = 18
    dimensions: int = 8
    ngram_lengths: tuple[int, ...] = (3, 4, 5)
    steps: int = 12_000
    learning_rate: float = 0.2
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A trained classifier with one embedding per hash bucket and one `output` column per label."""

    training: TrainingConfig
    vectors: np.ndarray
    output: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability of label 1 for the full text, or 0.5 if null or without words.

        The model is linear before the softmax, so tasks only need one weight per bucket: its
        contribution to the log-odds of label 1. Even a very long text is scored by a single task,
        whose memory use grows with the word count and the total length of the distinct words.
        """
        bucket_log_odds = self.vectors @ (self.output[:, 1] - self.output[:, 0])
        score_batch = partial(_score_texts, bucket_log_odds, self.training)
        return map_text_to_number(sanitize_utf8(text), score_batch, "double")


def train_quality_model(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train the classifier on the documents labelled 0 or 1 in `labels` (`doc_id`, `label`).

    Features come from the text only. Null IDs, other label values and texts without words are
    ignored. Rows are deduplicated, and conflicting labels resolve to 0. With no training examples,
    every score is 0.5. The model is deterministic regardless of input partitioning.
    """
    sample = _sample_training_examples(docs, labels, training)
    texts = sample["text"].combine_chunks()
    bags = (_bag_of_features(texts[i : i + 1], training) for i in range(len(texts)))
    labelled_bags = zip(bags, sample["label"].to_pylist())
    return _fit_sgd(
        [(*bag, label) for bag, label in labelled_bags if len(bag[0])], training
    )


def filter_by_quality_score(
    docs: DataFrame, model: QualityModel, threshold: float
) -> DataFrame:
    """Return the rows whose text scores at least `threshold`, preserving all columns.

    Null and empty texts score 0.5, so they pass any threshold of 0.5 or lower.
    """
    return docs.where(model.score("text") >= threshold)


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, training: TrainingConfig
) -> pa.Table:
    """Collect the training sample, selecting by ID and size to avoid shuffling unsampled text."""
    labels_by_doc = labels.where(F.col("label").isin(0, 1)).groupBy("doc_id")
    texts = docs.select("doc_id", sanitize_utf8().alias("text"))
    texts = texts.withColumn("draw", F.xxhash64(F.lit(training.seed), "doc_id", "text"))
    sample_keys_df = spool(
        texts.select("doc_id", "draw", F.octet_length("text").alias("bytes"))
        .where(F.col("bytes") <= training.max_bytes)
        .join(labels_by_doc.agg(F.min("label").cast("int").alias("label")), "doc_id")
        .distinct()
        .orderBy("draw")
        .limit(training.max_examples)
        .withColumn("bytes_so_far", F.sum("bytes").over(Window.orderBy("draw")))
        .where(F.col("bytes_so_far") <= training.max_bytes)
    )
    sample_df = texts.join(F.broadcast(sample_keys_df), ["doc_id", "draw"]).select(
        "draw", "text", "label"
    )
    return sample_df.distinct().toArrow().sort_by("draw")


class _Features(NamedTuple):
    """Hashed features for a batch of texts. Subword features are stored once per distinct word."""

    words: np.ndarray
    word_offsets: np.ndarray
    pair_buckets: np.ndarray
    subword_owners: np.ndarray
    subword_buckets: np.ndarray


def _extract_features(texts: pa.Array, training: TrainingConfig) -> _Features:
    def assign_buckets(hashes: np.ndarray) -> np.ndarray:
        return (hashes * arrays.GOLDEN_RATIO_64 >> 64 - training.bucket_bits).view(
            np.int64
        )

    data, offsets = arrays.to_byte_buffer(texts)
    word_spans = arrays.find_words(data, offsets)
    byte_offsets = arrays.lengths_to_offsets(word_spans.ends - word_spans.starts)
    words = arrays.from_byte_buffer(
        data[~arrays.is_space(data)], byte_offsets
    ).dictionary_encode()
    padded_words = pc.binary_join_element_wise(" ", words.dictionary, " ", "")
    utf32_bytes = (
        arrays.to_byte_buffer(padded_words)[0].tobytes().decode().encode("utf-32-le")
    )
    code_points = np.frombuffer(utf32_bytes, np.uint32).astype(np.uint64)
    word_starts = arrays.lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
    char_word_ids = arrays.offsets_to_parent_indices(word_starts)

    positions = (np.arange(len(char_word_ids)) - word_starts[char_word_ids]).view(
        np.uint64
    )
    word_hashes = np.add.reduceat(
        arrays.mix_bits(arrays.mix_bits(code_points) + positions), word_starts[:-1]
    )
    parent_word_ids = [np.arange(len(word_hashes))]
    buckets = [assign_buckets(word_hashes)]
    ngram_hashes = np.zeros(len(code_points) + 1, np.uint64)
    for length in range(1, max(training.ngram_lengths) + 1):
        ngram_hashes = arrays.mix_bits(ngram_hashes[:-1] + code_points[length - 1 :])
        if length in training.ngram_lengths:
            valid_starts = np.flatnonzero(
                char_word_ids[: len(ngram_hashes)] == char_word_ids[length - 1 :]
            )
            parent_word_ids.append(char_word_ids[valid_starts])
            buckets.append(assign_buckets(ngram_hashes[valid_starts]))

    # Bigrams use the difference of their word hashes, so all repeats ("the the") share one feature.
    word_ids = words.indices.to_numpy()
    prev_hashes = np.append(np.uint64(0), word_hashes[word_ids])
    prev_hashes[word_spans.offsets] = _START_OF_TEXT
    bigram_buckets = assign_buckets(word_hashes[word_ids] - prev_hashes[:-1])
    return _Features(
        word_ids,
        word_spans.offsets,
        bigram_buckets,
        np.hstack(parent_word_ids),
        np.hstack(buckets),
    )


def _bag_of_features(
    text: pa.Array, training: TrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct feature buckets of a single text and their relative frequencies."""
    features = _extract_features(text, training)
    subword_counts = np.bincount(features.words)[features.subword_owners]
    counts = np.append(subword_counts, np.ones(len(features.pair_buckets)))
    all_buckets = np.append(features.subword_buckets, features.pair_buckets)
    buckets, inverse = np.unique(all_buckets.astype(np.int32), return_inverse=True)
    return buckets, np.bincount(inverse, counts / max(counts.sum(), 1)).astype(
        np.float32
    )


def _fit_sgd(
    examples: list[tuple[np.ndarray, np.ndarray, int]], training: TrainingConfig
) -> QualityModel:
    """Minimize cross-entropy with SGD, using one example per step and linear learning rate decay.

    Steps alternate between the labels to compensate for class imbalance.
    """
    rng = np.random.default_rng(training.seed)
    embeddings = np.zeros((1 << training.bucket_bits, training.dimensions), np.float32)
    output_weights = rng.normal(0, training.dimensions**-0.5, (training.dimensions, 2))
    output_weights = output_weights.astype(np.float32)
    lr_schedule = np.linspace(
        training.learning_rate, 0, training.steps if examples else 0
    ).tolist()
    examples_by_label = (
        [example for example in examples if example[-1] == label] for label in (0, 1)
    )
    for lr, class_examples in zip(lr_schedule, cycle(filter(None, examples_by_label))):
        buckets, freqs, label = class_examples[rng.integers(len(class_examples))]
        active_embeddings = embeddings.take(buckets, axis=0)
        mean_embedding = freqs @ active_embeddings
        logits = mean_embedding @ output_weights
        error = np.exp(logits - np.logaddexp(*logits))
        error[label] -= 1
        if abs(error[label]) > 1e-3:
            # Scale the update so that the change in the mean embedding is independent of text length.
            embeddings[buckets] = active_embeddings - np.outer(
                freqs * (lr / (freqs @ freqs)), output_weights @ error
            )
            output_weights -= lr * np.outer(mean_embedding, error)
    return QualityModel(training, embeddings, output_weights)


def _score_texts(
    leads: np.ndarray, training: TrainingConfig, texts: pa.Array
) -> np.ndarray:
    features = _extract_features(texts, training)
    word_log_odds = np.bincount(
        features.subword_owners, leads[features.subword_buckets]
    )
    features_per_word = np.bincount(features.subword_owners)
    text_indices = arrays.offsets_to_parent_indices(features.word_offsets)
    log_odds_sums = np.bincount(
        text_indices,
        word_log_odds[features.words] + leads[features.pair_buckets],
        len(texts),
    )
    feature_counts = np.bincount(
        text_indices, features_per_word[features.words] + 1, len(texts)
    )
    return np.exp(-np.logaddexp(0, -log_odds_sums / np.maximum(feature_counts, 1)))
