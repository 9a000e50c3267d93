"""Memoize tokenization so that each task processes a distinct word only once."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from itertools import chain
from string import punctuation
from typing import Generic, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from roastledger.llm import arrays
from roastledger.llm.vocabulary import Vocabulary

# Use larger chunks than the default, since they have a higher share of duplicate words.
TEXT_CHUNK_SIZE = 4 << 20
MEMO_BYTES = 32 << 20
PIECES_AT_ONCE = 10_000

# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_BYTES_PER_SLOT = 8

Result = TypeVar("Result")
Solver = Callable[[pa.Array], pa.Array]


class TextCache:
    """An Arrow-backed cache of results keyed by text, cleared once it exceeds `max_bytes`.

    The cache is direct-mapped: each text hashes to one slot, which points to the latest text stored
    there. Hits are verified byte by byte, so a hash collision only costs a recomputation.
    """

    def __init__(self, kind: pa.DataType, max_bytes: int) -> None:
        self._kind, self._most_bytes = kind, max_bytes
        # Allocate the slots lazily so they are not serialized with every task.
        self._start_afresh(slots=0)

    def look_up(self, texts: pa.Array, compute: Solver) -> pa.Array:
        """Return results in input order, calling `compute` on misses. Texts must be non-empty."""
        if (
            not len(self._places)
            or self._texts.nbytes + self._results.nbytes > self._most_bytes
        ):
            self._start_afresh(self._most_bytes // _BYTES_PER_SLOT + 1)
        slots = arrays.hash_texts(texts) % len(self._places)
        indices = self._places[slots]
        is_miss = pc.not_equal(self._texts.take(indices), texts).to_numpy(
            zero_copy_only=False
        )
        if is_miss.any():
            misses = texts.filter(is_miss).dictionary_encode()
            indices[is_miss] = len(self._texts) + misses.indices.to_numpy()
            self._places[slots] = indices
            self._add(misses.dictionary, compute)
        return self._results.take(indices)

    def _add(self, texts: pa.Array, compute: Solver) -> None:
        batches = (
            texts.slice(i, PIECES_AT_ONCE) for i in range(0, len(texts), PIECES_AT_ONCE)
        )
        self._results = pa.concat_arrays([self._results, *map(compute, batches)])
        self._texts = pa.concat_arrays([self._texts, texts])

    def _start_afresh(self, slots: int) -> None:
        """Reset the cache. Unused slots point to an empty-string sentinel that never matches."""
        self._places = np.zeros(slots, np.int32)
        self._texts, self._results = pa.array([""]), pa.nulls(1, self._kind)


class WordMemo(Generic[Result]):
    """Cache the per-word results of `compute`, using little more than MEMO_BYTES of memory.

    `added_token_results` maps added token ids to their results, and `combine` merges the results
    of consecutive words. Only uncached pieces that are not one plain word become Python objects.
    """

    def __init__(
        self,
        vocabulary: Vocabulary,
        compute: Solver,
        added_token_results: Mapping[int, Result],
        combine: Callable[[Iterable[Result]], Result],
        kind: pa.DataType,
    ) -> None:
        self._vocabulary = vocabulary
        self._solve = compute
        self._combine = combine
        self._kind = kind
        self._for_added = added_token_results
        self._words = TextCache(kind, MEMO_BYTES)
        self._pieces = TextCache(kind, MEMO_BYTES // 8)

    def by_piece(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into pieces; return the results in order and each text's offsets in them."""
        data, offsets = arrays.to_byte_buffer(texts)
        splits = self._safe_cuts(data, offsets)
        pieces = arrays.from_byte_buffer(data, splits).dictionary_encode()
        return self._results(pieces.dictionary).take(pieces.indices), np.searchsorted(
            splits, offsets
        )

    def _results(self, pieces: pa.Array) -> pa.Array:
        is_plain, words = self._vocabulary.plain_words(pieces)
        plain_results = self._words.look_up(words, self._solve)
        other_results = self._pieces.look_up(
            pieces.filter(~is_plain), self._word_by_word
        )
        indices = (
            np.where(is_plain, is_plain.cumsum(), len(words) + (~is_plain).cumsum()) - 1
        )
        return pa.concat_arrays([plain_results, other_results]).take(indices)

    def _word_by_word(self, pieces: pa.Array) -> pa.Array:
        word_lists = list(
            map(self._vocabulary.words, pieces.to_numpy(zero_copy_only=False))
        )
        words = list(set(chain(*word_lists)).difference(self._for_added))
        results = self._words.look_up(pa.array(words, pa.string()), self._solve)
        lookup = (
            dict(zip(words, results.to_numpy(zero_copy_only=False).tolist()))
            | self._for_added
        )
        return pa.array(
            [self._combine(map(lookup.__getitem__, keys)) for keys in word_lists],
            self._kind,
        )

    def _safe_cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return split offsets that cannot affect normalisation or pre-tokenization: before the
        whitespace preceding a word, and between a Latin-1 letter and punctuation in no added token.
        """
        is_space = arrays.is_space(data)
        is_split = np.zeros(len(data) + 1, bool)
        last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:])
        unsafe_bytes = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._vocabulary.added),
        ]
        is_split[last_spaces[~_is_in(data[last_spaces + 1], unsafe_bytes)]] = True
        delimiters = set(punctuation.encode()).difference(
            "".join(self._vocabulary.added).encode()
        )
        is_letter = _is_letter_end(data)
        word_ends = np.flatnonzero(is_letter[:-1] & ~(is_letter | is_space)[1:]) + 1
        is_split[word_ends[_is_in(data[word_ends], delimiters)]] = True
        is_split[offsets - 1] = False
        is_split[offsets] = True
        return np.flatnonzero(is_split)


def _is_in(data: np.ndarray, byte_values: Iterable[int]) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))[data]


def _is_letter_end(data: np.ndarray) -> np.ndarray:
    """Flag UTF-8 bytes that are an ASCII letter or the last byte of À to ÿ, except × and ÷."""
    lowercased = data | 0x20
    is_letter = (lowercased >= ord("a")) & (lowercased <= ord("z"))
    is_letter[1:] |= (data[:-1] == 0xC3) & (lowercased[1:] != 0xB7)
    return is_letter
