"""Multi-level routing for an all-to-all shuffle from packs to buckets in a few large blocks.

In a direct shuffle, each of millions of packs would send a tiny block to each of millions of
buckets. The shuffle is therefore split into levels, as in a butterfly network. A relay gathers from
a few senders and scatters to a few receivers, each covering a narrower range of buckets. Relays
can also deduplicate across their senders, so a bucket never receives the same data once per pack.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class RoutingTopology(NamedTuple):
    """A routing network with packs at level 0 and buckets at the last level."""

    levels: int = 1
    gather: int = 1
    scatter: int = 1

    @classmethod
    def between(cls, packs: int, buckets: int, fan_out: int) -> RoutingTopology:
        """Build the shallowest topology whose per-node fan-in and fan-out are at most `fan_out`."""
        if fan_out < 2:
            raise ValueError(f"A fan-out of {fan_out} leads nowhere")
        levels = 1
        while fan_out**levels < max(packs, buckets):
            levels += 1
        return cls(
            levels,
            *(min(math.ceil(n ** (1 / levels)), fan_out) for n in (packs, buckets)),
        )

    def next_stops(self, level: int, sender: int, buckets: np.ndarray) -> np.ndarray:
        """Return the next hop at `level` from `sender` to each bucket, monotonic in the bucket id."""
        nodes_per_range = self.gather ** (self.levels - level)
        range_size = self.scatter ** (self.levels - level)
        return buckets // range_size * nodes_per_range + sender % nodes_per_range
