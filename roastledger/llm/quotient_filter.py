"""A counting quotient filter over 64-bit fingerprints, built and read in bulk.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count", 2017. A
fingerprint's high bits (the quotient) index its home slot, and only the remainder is stored.
Remainders with the same quotient form a sorted run that starts at the home slot or, if that is
occupied, immediately after the previous run. A count greater than one uses an extra slot. All
fingerprint bits are preserved, so filters of any size can be merged losslessly.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable
from typing import NamedTuple

import numpy as np

from roastledger.llm import arrays

_HEADER_FORMAT = "<BI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


class QuotientFilter(NamedTuple):
    """A counting quotient filter stored as parallel arrays of slot flags and values.

    The flags mark whether each slot is a run's home slot, ends a run, is in use or holds a count.
    """

    remainder_bits: int
    is_home: np.ndarray
    ends_run: np.ndarray
    is_used: np.ndarray
    is_counter: np.ndarray
    slots: np.ndarray

    @classmethod
    def of(
        cls, fingerprints: np.ndarray, counts: np.ndarray | None = None
    ) -> QuotientFilter:
        """Build a filter from unsigned fingerprints and their `counts`, which default to one."""
        order = np.argsort(fingerprints, kind="stable")
        counts = np.ones(len(order), np.uint64) if counts is None else counts[order]
        return cls._from_sorted(fingerprints[order], counts)

    @classmethod
    def merge(cls, filters: Iterable[QuotientFilter]) -> QuotientFilter:
        """Merge filters by summing their counts.

        Each filter yields sorted fingerprints, so the stable sort only has to merge sorted runs.
        """
        return cls.of(*map(np.concatenate, zip(*(qf.counts() for qf in filters))))

    @classmethod
    def _from_sorted(
        cls, fingerprints: np.ndarray, counts: np.ndarray
    ) -> QuotientFilter:
        group_starts = np.flatnonzero(arrays.is_run_start(fingerprints))
        fingerprints = fingerprints[group_starts]
        counts = np.add.reduceat(counts, group_starts)
        entries = np.repeat(fingerprints, 1 + (counts > 1))
        quotient_bits = max(1, len(entries).bit_length())
        remainder_bits = 64 - quotient_bits
        quotients = (entries >> remainder_bits).view(np.int64)
        values = entries & np.uint64((1 << remainder_bits) - 1)
        counter_mask = ~arrays.is_run_start(entries)
        values[counter_mask] = counts[counts > 1]

        entry_indices = np.arange(len(entries))
        slot_indices = np.maximum.accumulate(quotients - entry_indices) + entry_indices
        num_slots = max(1 << quotient_bits, slot_indices.max(initial=0) + 1)
        qf = cls(
            remainder_bits,
            *np.zeros((4, num_slots), bool),
            np.zeros(num_slots, np.uint64),
        )
        qf.is_home[quotients] = qf.is_used[slot_indices] = qf.is_counter[
            slot_indices[counter_mask]
        ] = True
        qf.ends_run[slot_indices] = np.roll(arrays.is_run_start(quotients), -1)
        qf.slots[slot_indices] = values
        return qf

    def counts(self) -> tuple[np.ndarray, np.ndarray]:
        """Return all fingerprints in ascending order, along with their counts.

        Quotients are recovered by matching the nth run to the nth home slot.
        """
        slot_indices = np.flatnonzero(self.is_used & ~self.is_counter)
        quotients = np.flatnonzero(self.is_home)[
            arrays.lengths_to_offsets(self.ends_run)[slot_indices]
        ]
        counts = np.ones(len(slot_indices), np.uint64)
        counts[np.roll(self.is_counter, -1)[slot_indices]] = self.slots[self.is_counter]
        return (
            quotients.view(np.uint64) << self.remainder_bits | self.slots[slot_indices],
            counts,
        )

    def to_bytes(self) -> bytes:
        """Serialize the filter as a header, four flag bits per slot and the used slots' values."""
        flags = np.packbits(
            [self.is_home, self.ends_run, self.is_used, self.is_counter]
        )
        header = struct.pack(_HEADER_FORMAT, self.remainder_bits, len(self.slots))
        return header + flags.tobytes() + self.slots[self.is_used].tobytes()

    @classmethod
    def from_bytes(cls, data: bytes) -> QuotientFilter:
        remainder_bits, num_slots = struct.unpack_from(_HEADER_FORMAT, data)
        packed_flags = np.frombuffer(
            data, np.uint8, (num_slots + 1) // 2, _HEADER_BYTES
        )
        flags = (
            np.unpackbits(packed_flags, count=4 * num_slots)
            .view(bool)
            .reshape(4, num_slots)
        )
        qf = cls(remainder_bits, *flags, np.zeros(num_slots, np.uint64))
        qf.slots[qf.is_used] = np.frombuffer(
            data[_HEADER_BYTES + len(packed_flags) :], np.uint64
        )
        return qf
