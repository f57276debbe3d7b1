"""Choosing how many documents of each length to select so that their total length matches a budget."""

from __future__ import annotations

import numpy as np

# Approximate portion of the budget solved by dynamic programming. Time and memory grow with this value.
EXACT_BUDGET = 1 << 16


def fit_budget(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int = 0
) -> np.ndarray:
    """Return how many documents to select per length, given ascending ``lengths`` and their ``counts``.

    Most of a large budget is allocated proportionally across lengths, which preserves the source's length
    distribution. A bounded knapsack then fills the remainder as closely as possible.
    """
    base_quotas = _allocate_proportionally(lengths.tolist(), counts.tolist(), budget)
    return base_quotas + _solve_bounded_knapsack(
        lengths, counts - base_quotas, budget - int(lengths @ base_quotas), seed
    )


def _allocate_proportionally(
    lengths: list[int], counts: list[int], budget: int
) -> np.ndarray:
    """Allocate quotas from longest to shortest, carrying unused budget over to the next length."""
    shorter_total = total = sum(
        length * count for length, count in zip(lengths, counts)
    )
    quotas = np.zeros(len(lengths), np.int64)
    allocated = 0
    if budget <= EXACT_BUDGET:
        return quotas
    for index in reversed(np.flatnonzero(lengths).tolist()):
        length, count = lengths[index], counts[index]
        shorter_total -= length * count
        proportional_quota = (
            (budget - EXACT_BUDGET) * (total - shorter_total) // total - allocated
        ) // length
        min_quota = -((allocated + shorter_total - budget) // length)
        quotas[index] = quota = min(
            max(proportional_quota, min_quota, 0), count, (budget - allocated) // length
        )
        allocated += quota * length
    return quotas


def _solve_bounded_knapsack(
    lengths: np.ndarray, counts: np.ndarray, budget: int, seed: int
) -> np.ndarray:
    """Return the quotas whose total length is closest to the budget, preferring the lower total on a tie.

    Uses binary splitting: documents of each length are bundled in sizes 1, 2, 4 and so on. Each reachable sum
    stores a backpointer to the bundle that first reached it. A seeded shuffle of the bundles avoids length bias.
    """
    limit = budget + min(budget, int(lengths.max(initial=0)))
    bundles = [
        (index, size)
        for index in np.flatnonzero(lengths)
        for size in _bundle_sizes(min(counts[index], limit // lengths[index]))
    ]
    reachable = np.zeros(limit + 1, bool)
    backpointers = np.zeros(limit + 1, np.int32)
    reachable[0] = True
    for bundle_id in np.random.default_rng(seed).permutation(len(bundles)):
        if reachable[budget]:
            break
        index, size = bundles[bundle_id]
        weight = lengths[index] * size
        new_sums = np.flatnonzero(reachable[:-weight] & ~reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_id
    sums = np.flatnonzero(reachable)
    quotas = np.zeros(len(lengths), np.int64)
    remaining = sums[np.abs(sums - budget).argmin()]
    while remaining:
        index, size = bundles[backpointers[remaining]]
        quotas[index] += size
        remaining -= lengths[index] * size
    return quotas


def _bundle_sizes(count: int) -> list[int]:
    """Return the fewest bundle sizes whose subset sums cover every integer up to ``count``."""
    sizes = [1 << power for power in range(int(count + 1).bit_length() - 1)]
    return sizes + [count - sum(sizes)] if count > sum(sizes) else sizes
