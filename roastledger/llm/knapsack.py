"""Choose how many documents of each length to select to meet a word budget.

Uses the balanced knapsack algorithm (Pisinger, "Linear Time Algorithms for Knapsack Problems with
Bounded Weights", 1999). An optimal selection can be reached from any initial one by adding a
document when the sum is under budget and removing one when it is over. The sum then stays within
the longest document's length of the budget, which bounds the table regardless of corpus size.
"""

from __future__ import annotations

import numpy as np

_UNREACHABLE = np.iinfo(np.int64).max


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents per length, up to `counts`, come closest to `budget` words.

    The solver starts from the same fraction of every length, so among the optimal selections it
    finds one that preserves the distribution of document lengths.
    """
    quotas = np.where(lengths > 0, counts, 0) * min(
        1, budget / max(1, lengths @ counts)
    )
    selected = np.floor(quotas).astype(np.int64)
    # Round up in a seeded random order that favors larger fractional parts.
    fractions = quotas - selected
    order = np.argsort(rng.random(len(lengths)) - fractions, kind="stable")
    order = order[fractions[order] > 0]
    selected[order[np.cumsum(lengths[order]) <= budget - lengths @ selected]] += 1
    return solve_bounded_knapsack(lengths, counts, budget, rng, selected)


def solve_bounded_knapsack(
    lengths: np.ndarray,
    counts: np.ndarray,
    budget: int,
    rng: np.random.Generator,
    initial: np.ndarray | None = None,
) -> np.ndarray:
    """Return the selection whose word total is closest to `budget`, taking the lower on a tie."""
    selected = np.zeros(len(lengths), np.int64) if initial is None else initial.copy()
    # Common lengths tend to be tried first, as they would be when sampling individual documents.
    items = np.argsort(rng.exponential(1 / counts), kind="stable")
    if not len(items := items[lengths[items] > 0]):
        return selected
    gcd = int(np.gcd.reduce(lengths))
    target = (2 * budget + gcd - 1) // (2 * gcd)
    sizes = lengths[items] // gcd
    table = _ReachableSums(
        sizes, selected[items], int(sizes @ selected[items]) - target
    )
    table.explore(counts[items] - selected[items])
    gaps = table.gaps()
    selected[items] += table.way_to(
        gaps[np.argmin(np.abs((target + gaps) * gcd - budget))]
    )
    return selected


class _ReachableSums:
    """Dynamic programming table of sums near the target reachable by adding or removing documents.

    Each item is one document length. The initially `selected` documents are considered for removal
    in a fixed order. For each sum, `_passed` stores the shortest prefix of that order needed to
    reach it, which leaves as many documents as possible available for later removal.
    """

    def __init__(self, sizes: np.ndarray, selected: np.ndarray, gap: int) -> None:
        self._sizes = sizes
        self._goal = max(int(sizes.max()), abs(gap))
        ends = np.cumsum(selected)
        self._row = [
            (item, ends[item] - selected[item], ends[item])
            for item in np.flatnonzero(selected)
        ]
        self._passed, self._tried_with = np.full((2, 2 * self._goal + 1), _UNREACHABLE)
        self._moves: list[tuple[int, int, np.ndarray]] = []
        self._passed[self._goal + gap] = 0
        self._give_back(np.array([self._goal + gap]))

    def explore(self, unselected: np.ndarray) -> None:
        """Add unselected documents to sums below the target until it is met or nothing improves."""
        for item in np.flatnonzero(unselected):
            below_target = np.flatnonzero(self._passed[: self._goal] < _UNREACHABLE)
            for _ in range(unselected[item]):
                if self._is_met():
                    return
                below_target = self._give_back(
                    self._move(below_target, item, 1, self._passed[below_target])
                )
                if not len(below_target):
                    break

    def gaps(self) -> np.ndarray:
        """Return each reached sum's signed offset from the target, in ascending order."""
        return np.flatnonzero(self._passed < _UNREACHABLE) - self._goal

    def way_to(self, gap: int) -> np.ndarray:
        """Backtrack from `gap` to find how many documents of each length to add or remove."""
        deltas = np.zeros(len(self._sizes), np.int64)
        current = self._goal + gap
        for item, step, reached in reversed(self._moves):
            if current in reached:
                deltas[item] += step
                current -= step * self._sizes[item]
        return deltas

    def _is_met(self) -> bool:
        return self._passed[self._goal] < _UNREACHABLE

    def _move(
        self, sums: np.ndarray, item: int, step: int, prefix_lengths: np.ndarray
    ) -> np.ndarray:
        """Add or remove one document for each sum, and return the resulting sums that improved."""
        reached = sums + step * self._sizes[item]
        is_better = prefix_lengths < self._passed[reached]
        self._passed[reached[is_better]] = prefix_lengths[is_better]
        if is_better.any():
            self._moves.append((item, step, reached[is_better]))
        return reached[is_better]

    def _give_back(self, sums: np.ndarray) -> np.ndarray:
        """Try all removals from sums above the target; return input and improved sums below it."""
        improved = [sums]
        above_target = sums[sums > self._goal]
        for item, start, end in self._row:
            frontier = above_target = above_target[
                self._tried_with[above_target] > start
            ]
            if self._is_met() or not len(above_target):
                break
            still_above = [above_target]
            while len(frontier := frontier[self._passed[frontier] < end]):
                frontier = self._move(
                    frontier, item, -1, np.maximum(self._passed[frontier], start) + 1
                )
                improved.append(frontier)
                still_above.append(frontier := frontier[frontier > self._goal])
            above_target = np.unique(np.concatenate(still_above))
        sums = np.unique(np.concatenate(improved))
        self._tried_with[sums] = self._passed[sums]
        return sums[sums < self._goal]
