"""Test token encoding, decoding and counting against the `tokenizers` library."""

from __future__ import annotations

import json
import os
import random
from hashlib import sha256
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from roastledger.llm import bpe, queries, word_memo
from roastledger.llm.token_counts import token_count
from roastledger.llm.vocabulary import TOMBSTONE, Vocabulary
from tests.llm.corpus import documents, prose, with_conflicting_columns
from tests.support import assert_rows_equal, get_test_data_dir

# Synthetic inputs covering edge cases in normalization and pre-tokenization.
EDGE_CASE_TEXTS = [
    "",
    " ",
    "It's  WE'LL they'd 's!'t\r\n\n\tend. ",
    "a<|endoftext|>b <|ENDOFTEXT|> <|startoftext|><|endoftext|>  <|endoftext",
    "ΟΔΟΣ İstanbul ẞ ǅ Ⅻ e\u0301 \u0301x A\u030a 한글 \u1112\u1161\u11ab",
    "x \xa0y  \u2003 z \x85\x1c\x00 \u3000 ¿qué? \u200b",
    "2024-01-05 ½ ٣ 😀👍🏽 日本語のテキスト",
    "a" * 3_001 + " " + "!" * 777 + "ab" * 500,
    "".join(map(chr, range(0x300))),
    " ".join(f"a{chr(codepoint)}B" for codepoint in range(0x300)),
    "\n".join(
        f"{chr(codepoint)}{punct}s" for codepoint in range(0x180) for punct in "'.|="
    ),
]
TEXT_FRAGMENTS = [
    *"abtesAİΣÉéß÷1'!.,= \n\t\xa0\x85\x1f\u0301\u2003",
    "'ll",
    "the",
    "<|endoftext|>",
    "😀",
]


def reference_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def apply_bpe_merges(vocabulary: Vocabulary, word: str) -> list[int]:
    symbols = vocabulary.symbols(word)
    vocabulary.merge(symbols)
    return [token for token in symbols if token != TOMBSTONE]


@pytest.fixture(scope="module")
def speculator(vocabulary) -> bpe.SpeculativeEncoder:
    return bpe.SpeculativeEncoder(vocabulary)


def encode_with_cache(
    vocabulary: Vocabulary, encoder: bpe.SpeculativeEncoder, texts: list[str]
) -> list[list]:
    added_token_bytes = {
        token_id: np.int32(token_id).tobytes() for token_id in vocabulary.added.values()
    }
    cache = word_memo.WordMemo(
        vocabulary, encoder.encode, added_token_bytes, b"".join, pa.binary()
    )
    pieces, offsets = cache.by_piece(pa.array(texts))
    buffers = (
        b"".join(pieces[start:stop].to_pylist())
        for start, stop in zip(offsets, offsets[1:])
    )
    return [np.frombuffer(buffer, np.int32).tolist() for buffer in buffers]


@settings(max_examples=150, deadline=None)
@given(
    st.lists(
        st.text() | st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_encode_matches_reference_tokenizer(vocabulary, speculator, library, texts):
    assert encode_with_cache(vocabulary, speculator, texts) == [
        reference_token_ids(library, text) for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(vocabulary, library, monkeypatch):
    monkeypatch.setattr(word_memo, "MEMO_BYTES", 400)
    monkeypatch.setattr(word_memo, "PIECES_AT_ONCE", 30)
    encode = bpe.make_encoder(vocabulary)
    for text in 2 * [prose(1, 300) + "<|endoftext|>", *EDGE_CASE_TEXTS]:
        assert encode(pa.array([text])).to_pylist() == [
            reference_token_ids(library, text)
        ]


@given(
    st.lists(st.lists(st.text("abé\0", min_size=1, max_size=3))),
    st.sampled_from([0, 60, 900]),
)
def test_cache_returns_correct_results_regardless_of_capacity(batches, max_bytes):
    cache = word_memo.TextCache(pa.string(), max_bytes)
    for texts in batches:
        actual = cache.look_up(pa.array(texts, pa.string()), pc.utf8_upper)
        assert actual.to_pylist() == [text.upper() for text in texts]


def test_cache_with_enough_capacity_computes_each_result_once():
    cache = word_memo.TextCache(pa.string(), word_memo.MEMO_BYTES)
    cache_misses = []

    def record_misses(texts: pa.Array) -> pa.Array:
        cache_misses.extend(texts.to_pylist())
        return texts

    for texts in (["ab", "ba", "ab"], ["ba", "c"], ["c", "ab"]):
        cache.look_up(pa.array(texts), record_misses)
    assert cache_misses == ["ab", "ba", "c"]


def test_verification_rejects_exactly_the_incorrect_proposals(vocabulary, speculator):
    words = prose(3, 3_000).split() + [
        "".join(letters) for letters in product("aes", repeat=6)
    ]
    tokens, offsets = speculator.propose(words)
    is_compatible = speculator.compatible(
        tokens[:-1], tokens[1:], np.full(len(tokens) - 1, 10**6)
    )
    spans = list(zip(offsets, offsets[1:]))
    is_accepted = [is_compatible[start : stop - 1].all() for start, stop in spans]
    proposals = [tokens[start:stop].tolist() for start, stop in spans]
    assert is_accepted == [
        ids == apply_bpe_merges(vocabulary, word) for word, ids in zip(words, proposals)
    ]
    assert 0 < sum(is_accepted) < len(words)


def test_batched_merge_matches_per_word_merge(vocabulary, speculator):
    words = prose(4, 2_000).split() + [
        "a" * length for length in range(1, 2 * bpe.LOCKSTEP_BYTES)
    ]
    tokens, offsets = speculator.merge(words)
    actual = [word_tokens.tolist() for word_tokens in np.split(tokens, offsets[1:-1])]
    assert actual == [apply_bpe_merges(vocabulary, word) for word in words]


def test_edge_case_rows_are_counted_encoded_and_decoded(spark, vocabulary, library):
    long_word = "".join(random.Random(0).choices("etaoinsh", k=20_000))
    texts = [None, *EDGE_CASE_TEXTS, long_word, prose(2, 30_000)]
    rows = [*enumerate(texts), (None, "no id"), (1, "")]
    docs_df = with_conflicting_columns(documents(spark, rows, 2))
    encoded_df = bpe.encode(
        docs_df.withColumn("n", token_count("text", vocabulary)), vocabulary
    )
    decoded_df = bpe.decode(encoded_df.withColumn("copy", F.col("ids")), vocabulary)
    assert set(decoded_df.columns) == {*docs_df.columns, "n", "copy"} - {"ids"}
    expected = [(doc_id, reference_token_ids(library, text)) for doc_id, text in rows]
    assert_rows_equal(
        decoded_df.select("doc_id", "copy", "n", "text", "_text"),
        [
            (doc_id, ids, len(ids), library.decode(ids, False), "extra")
            for doc_id, ids in expected
        ],
    )


def test_decode_matches_reference_tokenizer(spark, vocabulary, library):
    rng = random.Random(1)
    sequences = [rng.choices(range(vocabulary.size + 500), k=200), list(range(300))]
    sequences.append([65, *vocabulary.special_ids, 66])
    rows = [*enumerate(sequences), (3, None), (4, [65, None, -7])]
    decoded_df = bpe.decode(
        spark.createDataFrame(rows, "n int, ids array<int>"), vocabulary, True
    )
    assert_rows_equal(
        decoded_df, enumerate(map(library.decode, [*sequences, [], [65]]))
    )


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, vocabulary, library):
    invalid_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    count = invalid_df.select(token_count("text", vocabulary)).first()[0]
    assert count == len(reference_token_ids(library, "a\ufffdb"))


def test_empty_input_returns_no_rows(spark, vocabulary):
    counts_df = documents(spark, []).withColumn("n", token_count("text", vocabulary))
    assert bpe.decode(bpe.encode(counts_df, vocabulary), vocabulary).collect() == []


def test_token_reports_match_reference_tokenizer(spark):
    data_dir = get_test_data_dir("sf0.001")
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], queries.VOCABULARY_FILE))
    )
    digests, counts = [], []
    for doc_id, text in (
        queries.read_table(spark, data_dir).select("doc_id", "text").collect()
    ):
        ids = reference_token_ids(tokenizer, text)
        hash_inputs = " ".join(map(str, ids)), tokenizer.decode(ids, False)
        digests.append(
            (
                doc_id,
                len(ids),
                *(sha256(value.encode()).hexdigest() for value in hash_inputs),
            )
        )
        counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 2048))
    assert_rows_equal(queries.token_round_trip(spark, data_dir), digests)
    assert_rows_equal(queries.token_counts(spark, data_dir), counts)


def test_rejects_unsupported_normalizer(library):
    spec = {**json.loads(library.to_str()), "normalizer": {"type": "NFKC"}}
    with pytest.raises(ValueError, match="word splitting"):
        Vocabulary(json.dumps(spec))
