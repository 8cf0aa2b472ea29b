"""Choose a decision threshold from labelled scores."""

import numpy as np


def find_min_cost_threshold(
    scores: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the lowest-cost threshold, where scores at or above it are predicted positive.

    A false positive costs 1 and a false negative costs ``false_negative_cost``. The threshold is
    the midpoint of two scores, or infinite if it is best to accept all or none. Ties are broken by
    the lowest threshold, so everything is accepted when there are no examples.
    """
    unique_scores, score_idx = np.unique(scores, return_inverse=True)
    cost_deltas = np.bincount(
        score_idx, np.where(labels, false_negative_cost, -1.0), len(unique_scores)
    )
    cutoff_idx = int(np.argmin(np.concatenate([[0.0], np.cumsum(cost_deltas)])))
    if cutoff_idx == 0:
        return -np.inf
    return (
        np.inf
        if cutoff_idx == len(unique_scores)
        else float(unique_scores[cutoff_idx - 1 : cutoff_idx + 1].mean())
    )
