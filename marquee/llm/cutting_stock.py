"""Plan sequence packing as a cutting-stock problem (Gilmore and Gomory, 1961).

The input is a length histogram, so the cost depends only on sequence length, not on item count.
"""

import numpy as np

Plan = list[tuple[np.ndarray, int]]

_EPSILON = 1e-9
_DAMPING = 0.9


def choose_length_buckets(
    lengths: np.ndarray, counts: np.ndarray, limit: int
) -> np.ndarray:
    """Greedily choose at most ``limit`` bucket sizes from ascending lengths to keep padding low."""
    counts = counts.copy()
    while len(lengths) > limit:
        merge_idx = np.argmin(counts[:-1] * np.diff(lengths))
        counts[merge_idx + 1] += counts[merge_idx]
        lengths = np.delete(lengths, merge_idx)
        counts = np.delete(counts, merge_idx)
    return lengths


def plan_patterns(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float = 2e-4
) -> Plan:
    """Return ``(pattern, repeat count)`` pairs that meet the demand exactly.

    A pattern holds an item count for each of the ascending ``sizes``. The LP solution is rounded to
    integers, capped by the remaining demand. The few leftover items are packed greedily.
    """
    patterns, usage = solve_relaxation(sizes, demand, capacity, gap)
    floors, fractions = np.divmod(usage + _EPSILON, 1)
    order = np.argsort(-fractions, kind="stable")
    remaining, plan = demand.copy(), []
    for pattern, target in [
        *zip(patterns, floors),
        *zip(patterns[order], fractions[order].round()),
    ]:
        if repeats := min(int(target), _max_pattern_uses(pattern, remaining)):
            remaining -= repeats * pattern
            plan.append((pattern, repeats))
    return plan + first_fit_decreasing(sizes, remaining, capacity)


def first_fit_decreasing(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Plan:
    """Pack each sequence in turn with the largest remaining items that fit."""
    remaining, plan = demand.copy(), []
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_space = capacity
        for item in np.flatnonzero(remaining)[::-1]:
            pattern[item] = min(remaining[item], free_space // sizes[item])
            free_space -= pattern[item] * sizes[item]
        plan.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= plan[-1][1] * pattern
    return plan


def solve_relaxation(
    sizes: np.ndarray, demand: np.ndarray, capacity: int, gap: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return LP patterns and their fractional usage, totalling at most ``optimum * (1 + gap) + 1``.

    Uses the revised simplex method with column generation, seeded with greedy patterns. Given the
    dual price of each size, a knapsack subproblem finds patterns whose value exceeds their cost of
    one sequence, and those enter the basis. The best pattern's value also gives Farley's lower
    bound, which is used in the stopping criterion.
    """
    basis = np.diag(np.minimum(capacity // sizes, demand))
    inverse = np.diag(1 / basis.diagonal())
    usage = inverse @ demand
    lower_bound = sizes @ demand / capacity
    greedy_patterns = [
        pattern for pattern, _ in first_fit_decreasing(sizes, demand, capacity)
    ]
    while usage.sum() > lower_bound * (1 + gap) + 1:
        duals = inverse.sum(axis=0)
        best = _find_best_patterns(sizes, duals, capacity)
        lower_bound = max(lower_bound, usage.sum() / (best @ duals).max())
        # Dual prices oscillate between iterations. Damping yields columns that stay useful longer.
        damped_duals = _DAMPING * sizes / capacity + (1 - _DAMPING) * duals
        candidates = np.vstack(
            [best, _find_best_patterns(sizes, damped_duals, capacity), *greedy_patterns]
        )
        while (values := candidates @ inverse.sum(axis=0)).max() > 1 + gap / 2:
            entering = candidates[values.argmax()]
            direction = inverse @ entering
            limiting = np.flatnonzero(direction > _EPSILON)
            leaving = limiting[
                np.argmin((usage[limiting] + _EPSILON) / direction[limiting])
            ]
            step = usage[leaving] / direction[leaving]
            row = inverse[leaving] / direction[leaving]
            usage = np.maximum(usage - step * direction, 0)
            inverse -= np.outer(direction, row)
            basis[leaving], usage[leaving], inverse[leaving] = entering, step, row
    return basis, usage


def _find_best_patterns(
    sizes: np.ndarray, duals: np.ndarray, capacity: int
) -> np.ndarray:
    """Find the highest-value pattern containing each size, using one unbounded knapsack table."""
    best = np.zeros(capacity + 1)
    last_item = np.full(capacity + 1, -1)
    for item in np.flatnonzero(duals > _EPSILON):
        weight, value = sizes[item], duals[item]
        while weight <= capacity:
            candidate = best[:-weight] + value
            improved = candidate > best[weight:] + _EPSILON
            best[weight:][improved], last_item[weight:][improved] = (
                candidate[improved],
                item,
            )
            weight, value = 2 * weight, 2 * value

    patterns = np.eye(len(sizes))
    free_space = capacity - sizes
    while len(unfinished := np.flatnonzero(last_item[free_space] >= 0)):
        items = last_item[free_space[unfinished]]
        patterns[unfinished, items] += 1
        free_space[unfinished] -= sizes[items]
    return patterns


def _max_pattern_uses(pattern: np.ndarray, remaining: np.ndarray) -> int:
    return int((remaining[pattern > 0] // pattern[pattern > 0]).min())
