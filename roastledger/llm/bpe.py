"""Speculative byte-pair encoding (BPE) with verification, and BPE decoding.

A token sequence is the encoding of its text if and only if each adjacent pair is the encoding of
the pair's text (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023). The encoder
therefore proposes greedy longest-match tokens for a batch of words, validates all adjacent pairs
at once, and falls back to iterative merging only for words with an invalid pair.
"""

from __future__ import annotations

from array import array
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType

from roastledger.llm import arrays
from roastledger.llm.columns import convert_column, sanitize_utf8
from roastledger.llm.vocabulary import TOMBSTONE, Vocabulary, token_to_bytes
from roastledger.llm.word_memo import TEXT_CHUNK_SIZE, WordMemo

IDS_CHUNK_SIZE = 1 << 17
# Vectorized merging takes one pass per merge, so longer words use the heap-based merge instead.
LOCKSTEP_BYTES = 48
_ID_BYTES = 4


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize `text` and replace it with an `ids` column. Does not shuffle.

    Null and empty texts give an empty array. Special tokens in the text map to their ids, but none
    are inserted. All rows and other columns are preserved; an existing `ids` column is overwritten.
    Even a very long text is encoded by a single task, using about ten times its size in memory.
    """
    sanitized_df = docs.withColumn("text", sanitize_utf8())
    encoder = make_encoder(vocabulary)
    return convert_column(
        sanitized_df, "text", "ids", ArrayType(IntegerType()), encoder, TEXT_CHUNK_SIZE
    )


def make_encoder(vocabulary: Vocabulary) -> Callable[[pa.Array], pa.Array]:
    """Build the executor-side function for `encode`, mapping non-null texts to token id lists."""
    packed_added_ids = {
        token_id: array("i", [token_id]).tobytes()
        for token_id in vocabulary.added.values()
    }
    memo = WordMemo(
        vocabulary,
        SpeculativeEncoder(vocabulary).encode,
        packed_added_ids,
        b"".join,
        pa.binary(),
    )

    def encode_batch(texts: pa.Array) -> pa.Array:
        pieces, offsets = memo.by_piece(texts)
        packed, byte_offsets = arrays.to_byte_buffer(pieces)
        return arrays.as_lists(
            packed.view(np.int32), byte_offsets[offsets] // _ID_BYTES
        )

    return encode_batch


def decode(
    df: DataFrame, vocabulary: Vocabulary, skip_special: bool = False
) -> DataFrame:
    """Decode `ids` and replace it with a `text` column, matching the `tokenizers` library.

    A byte-level decoder restores the original text, with U+FFFD for invalid UTF-8. If the tokenizer
    file has no decoder, tokens are joined with spaces. Null and unknown ids are skipped, and a null
    array gives an empty string. Rows and other columns are preserved as in `encode`.
    """
    skipped_ids = vocabulary.special_ids if skip_special else []
    is_byte_level = vocabulary.decodes_to_bytes
    token_bytes: list[bytes | None] = [None] * vocabulary.size
    for token_id, token in vocabulary.tokens.items():
        if token_id not in skipped_ids:
            is_byte_encoded = is_byte_level and token not in vocabulary.added
            token_bytes[token_id] = (
                token_to_bytes(token) if is_byte_encoded else token.encode()
            )
    lookup_table = pa.array(token_bytes, pa.binary())
    # Out-of-range ids are clipped to -1 or the table length; both index the trailing sentinel.
    is_decodable = np.array([entry is not None for entry in [*token_bytes, None]])

    def decode_batch(id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        offsets = arrays.get_offsets(id_lists)
        is_valid = is_decodable[ids.clip(-1, len(lookup_table))]
        valid_offsets = arrays.lengths_to_offsets(is_valid)[offsets - offsets[0]]
        tokens = arrays.as_lists(lookup_table.take(ids[is_valid]), valid_offsets)
        if not is_byte_level:
            return pc.binary_join(tokens, b" ").view(pa.string())
        joined = pc.binary_join(tokens, b"").to_pylist()
        return pa.array([data.decode(errors="replace") for data in joined], pa.string())

    filled_df = df.withColumn("ids", F.coalesce("ids", F.array()))
    return convert_column(
        filled_df, "ids", "text", StringType(), decode_batch, IDS_CHUNK_SIZE
    )


class SpeculativeEncoder:
    """Vectorized BPE encoder for batches of words. Each token must have exactly one merge tree."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._vocabulary = vocabulary
        vocab_size = vocabulary.size
        left, right, merged = np.array(vocabulary.merges, np.int64).reshape(-1, 3).T
        ranks = np.arange(len(merged))
        self._birth, self._left_part, self._right_part = np.full((3, vocab_size), -1)
        self._birth[merged], self._left_part[merged], self._right_part[merged] = (
            ranks,
            left,
            right,
        )
        max_child_rank = np.maximum(self._birth[left], self._birth[right])
        if (self._birth[merged] != ranks).any() or (max_child_rank >= ranks).any():
            raise ValueError("Every token must come from one merge of earlier tokens")
        self._rank_of_pair = pd.Index(left * vocab_size + right)
        self._merged = merged

        # Build a trie of tokens reachable by merging. Nodes below `vocab_size` are single symbols.
        paths = {
            symbol: [symbol]
            for symbol in vocabulary.inner_symbols + vocabulary.final_symbols
        }
        nodes = {symbol: symbol for symbol in paths}
        edges = {}
        compatible_mask = self.compatible(left, right, ranks)
        for (left_id, right_id, token), is_compatible in zip(
            vocabulary.merges, compatible_mask
        ):
            if is_compatible and left_id in paths and right_id in paths:
                node = nodes[left_id]
                for symbol in paths[right_id]:
                    node = edges.setdefault(
                        node * vocab_size + symbol, vocab_size + len(edges)
                    )
                paths[token], nodes[token] = paths[left_id] + paths[right_id], node
        self._edges = pd.Index(list(edges), np.int64)
        self._token_at = np.full(vocab_size + len(edges), -1)
        self._token_at[list(nodes.values())] = list(nodes)

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the token ids of each word, packed as 32-bit integers."""
        tokens, offsets = self.propose(words)
        word_idx = arrays.offsets_to_parent_indices(offsets)
        pair_starts = np.flatnonzero(word_idx[:-1] == word_idx[1:])
        rank_limit = np.full(len(pair_starts), len(self._rank_of_pair))
        is_compatible = self.compatible(
            tokens[pair_starts], tokens[pair_starts + 1], rank_limit
        )
        fallback_idx = np.flatnonzero(
            np.bincount(word_idx[pair_starts[~is_compatible]])
        )

        encodings = [
            _pack_token_ids(tokens, offsets),
            _pack_token_ids(*self.merge(words.take(fallback_idx))),
        ]
        result_idx = np.arange(len(words))
        result_idx[fallback_idx] = len(words) + np.arange(len(fallback_idx))
        return pa.concat_arrays(encodings).take(result_idx)

    def merge(self, words: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return exact BPE tokens and offsets, applying each word's lowest-rank merge per pass."""
        tokens, offsets = self._symbols(words)
        word_idx = arrays.offsets_to_parent_indices(offsets)
        is_long = np.diff(offsets) > LOCKSTEP_BYTES
        for span in map(slice, offsets[:-1][is_long], offsets[1:][is_long]):
            self._vocabulary.merge(symbols := tokens[span].tolist())
            tokens[span] = symbols

        positions = np.flatnonzero(~is_long[word_idx])
        no_merge = len(self._merged)
        while len(positions):
            left = tokens[positions]
            bounds = arrays.run_offsets(arrays.is_run_start(word_idx[positions]))
            ranks = self._rank_of_pair.get_indexer(
                left * self._vocabulary.size + np.roll(left, -1)
            )
            ranks[ranks < 0] = ranks[bounds[1:] - 1] = no_merge
            min_keys = np.minimum.reduceat(
                ranks << 32 | np.arange(len(positions)), bounds[:-1]
            )
            has_merge = min_keys >> 32 < no_merge
            merge_idx = min_keys[has_merge] & 0xFFFFFFFF
            tokens[positions[merge_idx]], tokens[positions[merge_idx + 1]] = (
                self._merged[ranks[merge_idx]],
                TOMBSTONE,
            )
            is_active = np.repeat(has_merge, np.diff(bounds))
            is_active[merge_idx + 1] = False
            positions = positions[is_active]
        return (
            tokens[tokens != TOMBSTONE],
            arrays.lengths_to_offsets(tokens != TOMBSTONE)[offsets],
        )

    def _symbols(self, words: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        data, offsets = arrays.to_byte_buffer(pa.array(words, pa.string()))
        symbols = np.take(self._vocabulary.inner_symbols, data)
        last_idx = offsets[1:] - 1
        symbols[last_idx] = np.take(self._vocabulary.final_symbols, data[last_idx])
        return symbols, offsets

    def propose(self, words: pa.Array | list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Tokenize each word left to right by greedy longest match; return tokens and offsets."""
        symbols, offsets = self._symbols(words)
        is_continuation = np.ones(len(symbols) + 1, bool)
        is_continuation[offsets] = False

        # Walk the trie from every position at once, to find the longest token that starts there.
        vocab_size = self._vocabulary.size
        starts = np.arange(len(symbols))
        nodes = symbols
        length = 1
        longest_match = symbols.copy()
        match_ends = starts + 1
        while len(starts):
            can_extend = is_continuation[starts + length]
            starts = starts[can_extend]
            nodes = nodes[can_extend]
            edges = self._edges.get_indexer(
                nodes * vocab_size + symbols[starts + length]
            )
            starts = starts[edges >= 0]
            nodes = vocab_size + edges[edges >= 0]
            length = length + 1
            tokens = self._token_at[nodes]
            matched = starts[tokens >= 0]
            longest_match[matched], match_ends[matched] = (
                tokens[tokens >= 0],
                matched + length,
            )

        is_token_start = np.zeros(len(symbols), bool)
        positions = offsets[:-1]
        while len(positions):
            is_token_start[positions] = True
            positions = match_ends[positions]
            positions = positions[is_continuation[positions]]
        return (
            longest_match[is_token_start],
            arrays.lengths_to_offsets(is_token_start)[offsets],
        )

    def compatible(
        self, left: np.ndarray, right: np.ndarray, rank_limit: np.ndarray
    ) -> np.ndarray:
        """Check that adjacent tokens both form and no merge ranked below `rank_limit` joins them.

        The merges that built them are undone in reverse order. At each step, the two subtokens at
        the boundary must have no merge that would take priority over the one just undone.
        """
        is_compatible = np.ones(len(left), bool)
        pending = np.arange(len(left))
        while len(pending):
            rank = self._rank_of_pair.get_indexer(left * self._vocabulary.size + right)
            has_conflict = (rank >= 0) & (rank < rank_limit)
            is_compatible[pending[has_conflict]] = False
            left_rank = self._birth[left]
            right_rank = self._birth[right]
            undo_left = left_rank > right_rank
            # Ties in rank are broken in favor of the leftmost merge.
            rank_limit = np.where(undo_left, left_rank, right_rank + 1)
            left = np.where(undo_left, self._right_part[left], left)
            right = np.where(undo_left, right, self._left_part[right])
            active = np.flatnonzero(~has_conflict & (undo_left | (right_rank >= 0)))
            pending = pending[active]
            left = left[active]
            right = right[active]
            rank_limit = rank_limit[active]
        return is_compatible


def _pack_token_ids(tokens: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return arrays.from_byte_buffer(
        tokens.astype(np.int32).view(np.uint8), offsets * _ID_BYTES, pa.binary()
    )
