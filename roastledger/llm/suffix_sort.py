"""Depth-limited radix sort of the suffixes in a single task's byte buffer.

A window is the first `depth` bytes of a suffix, identified by its start offset.
"""

from __future__ import annotations

import numpy as np

from roastledger.llm import arrays


def to_uint64_digits(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes at each offset as a big-endian uint64, preserving sort order."""
    padded = np.append(data, np.zeros(8, np.uint8))
    return np.ndarray(len(data), ">u8", padded, strides=(1,))


def sort_suffixes(
    digits: np.ndarray, suffixes: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes with duplicate windows and the offsets of each duplicate group.

    Each pass splits every group by its next most significant digit, which is as many bytes as fit
    into 64 bits alongside the group id. Singleton groups are dropped, and groups whose digits are
    already in order skip the sort.
    """
    is_start = np.arange(len(suffixes)) == 0
    prefix_len = 0
    suffixes = suffixes.copy()
    while prefix_len < depth and len(suffixes):
        group_ids = np.cumsum(is_start) - 1
        width = min(depth - prefix_len, (64 - int(group_ids[-1]).bit_length()) // 8)
        keys = digits[prefix_len:][suffixes] >> 64 - 8 * width
        keys |= group_ids.view(np.uint64) << 8 * width

        is_unsorted = np.zeros(group_ids[-1] + 1, bool)
        is_unsorted[group_ids[np.flatnonzero(keys[1:] < keys[:-1])]] = True
        indices = np.flatnonzero(is_unsorted[group_ids])
        order = indices[np.argsort(keys[indices])]
        suffixes[indices], keys[indices] = suffixes[order], keys[order]

        is_start = arrays.is_run_start(keys)
        is_tied = arrays.is_in_duplicate_run(is_start)
        suffixes = suffixes[is_tied]
        is_start = is_start[is_tied]
        prefix_len = prefix_len + width
    return suffixes, arrays.run_offsets(is_start)


def is_later_duplicate(
    digits: np.ndarray, doc_offsets: np.ndarray, windows: np.ndarray, depth: int
) -> np.ndarray:
    """Flag windows that duplicate one in an earlier document. `windows` must be ascending."""
    suffixes, group_offsets = sort_suffixes(digits, windows, depth)
    earliest = np.minimum.reduceat(suffixes, group_offsets[:-1])
    first_doc_end = doc_offsets[np.searchsorted(doc_offsets, earliest, "right")]
    duplicates = np.sort(
        suffixes[suffixes >= np.repeat(first_doc_end, np.diff(group_offsets))]
    )
    mask = np.zeros(len(windows), bool)
    mask[np.searchsorted(windows, duplicates)] = True
    return mask
