"""Count byte-pair encoding (BPE) tokens without materializing token ids."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from roastledger.llm import arrays
from roastledger.llm.columns import map_text_to_number, sanitize_utf8
from roastledger.llm.vocabulary import Vocabulary
from roastledger.llm.word_memo import TEXT_CHUNK_SIZE, WordMemo


def token_count(text: Column | str, vocabulary: Vocabulary) -> Column:
    """Return the number of tokens in each text as a long column, without a shuffle.

    A word's count is its byte length minus the merges applied by `Vocabulary.merge`, so no token
    ids are emitted. Null and empty texts count as 0, and each added token counts as 1. As a
    column expression, it drops no rows and leaves other columns unchanged. A very long text is
    processed by a single task, using about ten times its size in memory.
    """

    def count_word_tokens(words: pa.Array) -> pa.Array:
        symbols = map(vocabulary.symbols, words.to_numpy(zero_copy_only=False))
        return pa.array(
            [len(ids) - vocabulary.merge(ids) for ids in symbols], pa.int64()
        )

    added_token_counts = dict.fromkeys(vocabulary.added.values(), 1)
    memo = WordMemo(vocabulary, count_word_tokens, added_token_counts, sum, pa.int64())

    def count_text_tokens(texts: pa.Array) -> np.ndarray:
        counts, offsets = memo.by_piece(texts)
        return np.diff(arrays.lengths_to_offsets(counts.to_numpy())[offsets])

    return map_text_to_number(
        sanitize_utf8(text), count_text_tokens, "long", TEXT_CHUNK_SIZE
    )
