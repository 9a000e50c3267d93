"""NumPy views of Arrow arrays and ragged array operations, for use on executors.

A ragged array is a flat array with `offsets`: item i is `flat[offsets[i] : offsets[i + 1]]`.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# An odd multiplier with well-distributed bits: 2^64 divided by the golden ratio.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_POSITION_WEIGHTS = np.cumprod(np.full(64, GOLDEN_RATIO_64))


def get_offsets(values: pa.Array) -> np.ndarray:
    """Return the offsets of a string, binary or list array, including the final end offset."""
    is_large = values.type in (pa.large_string(), pa.large_binary())
    raw_offsets = np.frombuffer(values.buffers()[1], np.int64 if is_large else np.int32)
    return raw_offsets[values.offset : values.offset + len(values) + 1].astype(np.int64)


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes of non-null strings, and their offsets."""
    offsets = get_offsets(texts)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_byte_buffer(
    data: np.ndarray, offsets: np.ndarray, dtype: pa.DataType = pa.string()
) -> pa.Array:
    """Build an Arrow array from bytes and offsets; the inverse of `to_byte_buffer`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(dtype, len(offsets) - 1, buffers)


def as_lists(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the parent item for each flat element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return `data[ranges(starts, lengths)]` without materializing the index array."""
    views = pa.LargeListViewArray.from_arrays(starts, lengths, pa.array(data))
    return views.flatten().to_numpy()


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    start_mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=start_mask[1:])
    return start_mask


def run_offsets(start_mask: np.ndarray) -> np.ndarray:
    """Convert a mask of run starts to run offsets."""
    return np.append(np.flatnonzero(start_mask), len(start_mask))


def is_in_duplicate_run(start_mask: np.ndarray) -> np.ndarray:
    """Return a mask marking the elements of runs longer than one."""
    return ~(start_mask & np.roll(start_mask, -1))


def iter_chunks(offsets: np.ndarray, chunk_size: int) -> Iterator[slice]:
    """Iterate over item slices of about `chunk_size` flat elements. Items are never split."""
    bounds = run_offsets(
        is_run_start((offsets[:-1] - offsets[0]) // chunk_size)
    ).tolist()
    return map(slice, bounds, bounds[1:])


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Apply a bijective mixer to uint64 values, so each output bit depends on many input bits."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> 32
    return mixed


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Compute a fast uint64 hash of each non-empty string. Callers must check for collisions."""
    data, offsets = to_byte_buffer(texts)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    return mix_bits(
        np.add.reduceat(_POSITION_WEIGHTS[positions & 63] * data, offsets[:-1])
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class WordSpans(NamedTuple):
    """Start and end byte positions of words, with offsets that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray) -> WordSpans:
    """Find the word spans in each text, splitting on ASCII whitespace."""
    is_word_byte = ~is_space(data)
    is_continuation = np.zeros(len(data) + 1, bool)
    is_continuation[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    is_continuation[offsets] = False
    starts = np.flatnonzero(is_word_byte & ~is_continuation[:-1])
    ends = np.flatnonzero(is_word_byte & ~is_continuation[1:]) + 1
    return WordSpans(starts, ends, np.searchsorted(starts, offsets))
