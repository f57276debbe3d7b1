"""A binary linear-chain conditional random field (CRF), vectorised over a batch of sequences.

All sequences are stacked into one matrix with a row per item, and ``lengths`` gives each sequence's length.
A labelling's score is the sum of the weighted features of all items labelled 1, plus a transition bonus
for each adjacent pair with the same label.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from tieout.llm.arrays import lengths_to_offsets


@dataclass(frozen=True)
class LinearChainCRF:
    weights: np.ndarray
    bias: float
    bonus: float

    def marginals(self, features: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return each item's marginal probability of label 1 given its sequence. Sequences must be non-empty."""
        scores = features @ self.weights + self.bias
        forward, backward = _forward_backward(scores, lengths, self.bonus)
        return _sigmoid(scores + forward + backward)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, lengths: np.ndarray, penalty: float = 1.0
) -> LinearChainCRF:
    """Fit a CRF by maximum conditional likelihood, with an L2 ``penalty`` on standardised weights."""
    if not len(labels):
        return LinearChainCRF(np.zeros(features.shape[1]), 0.0, 0.0)
    mean = features.mean(axis=0)
    std = features.std(axis=0).clip(1e-3)
    design = np.column_stack(
        [(features - mean) / std, np.ones(len(labels), features.dtype)]
    )
    last_idx = lengths_to_offsets(lengths)[1:] - 1
    left_idx = np.delete(np.arange(len(labels)), last_idx)
    n_same_label = np.count_nonzero(labels[left_idx] == labels[left_idx + 1])

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        scores = (design @ params[:-1].astype(design.dtype)).astype(float)
        bonus = params[-1]
        forward, backward = _forward_backward(scores, lengths, bonus)
        left = (scores + forward)[left_idx]
        right = (scores + backward)[left_idx + 1]
        log_partition = (
            np.logaddexp(left, bonus).sum()
            + np.logaddexp((scores + forward)[last_idx], 0).sum()
        )
        p_same_label = _sigmoid(
            bonus + np.logaddexp(left + right, 0) - np.logaddexp(left, right)
        )
        residuals = (_sigmoid(scores + forward + backward) - labels).astype(
            design.dtype
        )
        loss = (
            log_partition
            - scores @ labels
            - bonus * n_same_label
            + penalty * params @ params / 2
        )
        return (
            loss,
            np.append(residuals @ design, p_same_label.sum() - n_same_label)
            + penalty * params,
        )

    *standardised_weights, bias, bonus = _minimise_lbfgs(
        loss_and_gradient, np.zeros(design.shape[1] + 1)
    )
    weights = np.array(standardised_weights) / std
    return LinearChainCRF(weights, bias - weights @ mean, bonus)


def _forward_backward(
    scores: np.ndarray, lengths: np.ndarray, bonus: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the forward and backward messages for each item, as log odds."""
    longest_first = np.argsort(-lengths)
    offsets = lengths_to_offsets(lengths)
    active_counts = len(lengths) - np.cumsum(np.bincount(lengths))

    def propagate(starts: np.ndarray, direction: int) -> np.ndarray:
        messages = np.zeros(len(scores))
        for step in range(1, len(active_counts) - 1):
            source_idx = starts[: active_counts[step]] + direction * (step - 1)
            log_odds = scores[source_idx] + messages[source_idx]
            messages[source_idx + direction] = np.logaddexp(
                log_odds + bonus, 0
            ) - np.logaddexp(log_odds, bonus)
        return messages

    return propagate(offsets[longest_first], 1), propagate(
        offsets[longest_first + 1] - 1, -1
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _minimise_lbfgs(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimise a strictly convex function with L-BFGS, stopping when the improvement falls below tolerance."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=30)
    loss, gradient = loss_fn(params)
    while True:
        step = -_apply_inverse_hessian(gradient, history)
        while (trial := loss_fn(params + step))[0] > loss + 1e-4 * (
            gradient @ step
        ) and np.abs(step).max() > 1e-9:
            step /= 2
        if not loss - trial[0] > 1e-6 * (1 + loss):
            return params
        history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return gradient / max(1, np.linalg.norm(gradient))
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
