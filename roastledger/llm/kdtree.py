"""A KD-tree for maximum inner product search over one shard of integer vectors."""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from itertools import count

import numpy as np

from roastledger.llm import arrays

LOWEST, HIGHEST = -(2**63), 2**63 - 1


class KDNode:
    """A set of matrix `rows` and their bounding box, split at the widest dimension's median."""

    def __init__(self, points: np.ndarray, rows: np.ndarray, leaf_size: int) -> None:
        node_points = points[rows]
        self.rows = rows
        self.low = node_points.min(axis=0)
        self.high = node_points.max(axis=0)
        self.children: list[KDNode] = []
        if len(rows) > leaf_size:
            middle = len(rows) // 2
            order = np.argpartition(
                node_points[:, np.argmax(self.high - self.low)], middle
            )
            halves = np.split(rows[order], [middle])
            self.children = [KDNode(points, half, leaf_size) for half in halves]

    def leaves(self) -> Iterator[KDNode]:
        if not self.children:
            yield self
        for child in self.children:
            yield from child.leaves()


class TopKCandidates:
    """The running top k candidates per query, as parallel arrays of query index, score and id.

    `bar` is each query's pruning threshold: its kth best score, or the initial minimum score.
    """

    def __init__(self, min_scores: np.ndarray, k: int) -> None:
        self.k, self.bar = k, min_scores.copy()
        self.entries = np.empty((3, 0), np.int64)

    def offer(
        self, query_indices: np.ndarray, scores: np.ndarray, ids: np.ndarray
    ) -> None:
        entries = np.hstack([self.entries, [query_indices, scores, ids]])
        entries = entries[:, np.lexsort((entries[2], ~entries[1], entries[0]))]
        group_sizes = np.diff(arrays.run_offsets(arrays.is_run_start(entries[0])))
        ranks = arrays.ranges(np.ones_like(group_sizes), group_sizes)
        self.entries, kth_best = (
            entries[:, ranks <= self.k],
            entries[:, ranks == self.k],
        )
        self.bar[kth_best[0]] = kth_best[1]


class KDTree:
    """A KD-tree whose points are floats when that is exact, and Python integers otherwise."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf_size: int) -> None:
        self.ids, self.points = ids, points
        self.root = KDNode(points, np.arange(len(points)), leaf_size)
        self.scored = 0

    def search(
        self, ids: np.ndarray, queries: np.ndarray, min_scores: np.ndarray, k: int
    ) -> TopKCandidates:
        """Find the top k points for a small batch of similar queries in one best-first traversal.

        A branch is pruned for a query once its upper bound falls below the query's threshold.
        Ties are not pruned, since they may win on id. Points with the query's own id are excluded.
        """
        top_k = TopKCandidates(min_scores, k)
        tie_breaker = count()
        positive = np.maximum(queries, 0)
        negative = np.minimum(queries, 0)
        frontier = [(0, next(tie_breaker), self.root, np.full(len(queries), HIGHEST))]
        while frontier:
            _, _, node, bounds = heapq.heappop(frontier)
            active = np.flatnonzero(bounds >= top_k.bar)
            if not len(active):
                continue
            for child in node.children:
                bounds = _as_long(positive @ child.high + negative @ child.low)
                heapq.heappush(
                    frontier, (~bounds[active].max(), next(tie_breaker), child, bounds)
                )
            if not node.children:
                leaf_ids = self.ids[node.rows]
                scores = _as_long(queries[active] @ self.points[node.rows].T)
                is_candidate = (scores >= top_k.bar[active, None]) & (
                    leaf_ids != ids[active, None]
                )
                query_idx, point_idx = np.nonzero(is_candidate)
                top_k.offer(
                    active[query_idx], scores[query_idx, point_idx], leaf_ids[point_idx]
                )
                self.scored += scores.size
        return top_k


def _as_long(values: np.ndarray) -> np.ndarray:
    return (values.clip(LOWEST, HIGHEST) if values.dtype == object else values).astype(
        np.int64
    )
