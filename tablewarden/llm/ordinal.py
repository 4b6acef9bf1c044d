"""Cumulative-link regression: P(grade > k) = sigmoid(score - threshold k), with one score shared across all k.

This is McCullagh's proportional-odds model ("Regression models for ordinal data", 1980).
"""

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

MAX_ITERATIONS = 60
LBFGS_HISTORY_SIZE = 10
REWEIGHTING_ROUNDS = 4


class SparseRows(NamedTuple):
    """Sparse matrix in coordinate (COO) format with ``height`` rows."""

    height: int
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, self.values * weights[self.columns], self.height)

    def scaled(self, scales: np.ndarray) -> "SparseRows":
        """Select the columns with a positive scale, multiply them by it and reindex them."""
        entry_mask = (scales > 0)[self.columns]
        new_indices = np.cumsum(scales > 0) - 1
        columns = self.columns[entry_mask]
        return SparseRows(
            self.height,
            self.rows[entry_mask],
            new_indices[columns],
            self.values[entry_mask] * scales[columns],
        )


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return P(grade > k) for each score and each threshold k."""
    return _sigmoid(scores[:, None] - thresholds)


def fit_ordinal(
    features: SparseRows, num_features: int, ranks: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and increasing thresholds to ``ranks``, which must be contiguous integers starting at 0.

    A few strongly predictive words matter more than many weak ones, so the ridge fit is iteratively reweighted,
    penalizing previously large weights less. This approximates an L1 penalty and leaves most weights at 0.
    """
    scales = np.ones(num_features)
    weights = np.zeros(num_features)
    initial_params = np.zeros(ranks.max())
    for _ in range(REWEIGHTING_ROUNDS):
        active, scaled_features = scales > 0, features.scaled(scales)
        initial_params = np.concatenate(
            [initial_params, weights[active] / scales[active]]
        )
        solution = _minimise(
            lambda params: _loss(params, scaled_features, ranks, penalty),
            initial_params,
        )
        initial_params = solution[: ranks.max()]
        weights = np.zeros(num_features)
        weights[active] = solution[ranks.max() :] * scales[active]
        scales = np.sqrt(np.abs(weights)) * (
            np.abs(weights) > 0.01 * np.abs(weights).max(initial=0)
        )
    return weights, _decode_thresholds(initial_params)


def _decode_thresholds(threshold_params: np.ndarray) -> np.ndarray:
    """Convert the first threshold and the subsequent log increments into monotonically increasing thresholds."""
    return np.cumsum(
        np.concatenate(
            [threshold_params[:1], np.exp(threshold_params[1:].clip(max=20))]
        )
    )


def _loss(
    params: np.ndarray, features: SparseRows, ranks: np.ndarray, penalty: float
) -> tuple[float, np.ndarray]:
    threshold_params, weights = np.split(params, [ranks.max()])
    cutpoints = np.concatenate(
        [[-np.inf], _decode_thresholds(threshold_params), [np.inf]]
    )
    scores = features.times(weights)
    lower_margin = scores - cutpoints[ranks]
    upper_margin = cutpoints[ranks + 1] - scores
    gap_factor = -np.expm1(-np.diff(cutpoints).clip(min=1e-12))[ranks]
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(gap_factor)
    ).sum()

    d_lower = _sigmoid(-lower_margin)
    d_upper = _sigmoid(-upper_margin)
    d_gap = 1 / gap_factor - 1
    d_cutpoints = np.bincount(ranks, d_lower + d_gap, len(cutpoints)) - np.bincount(
        ranks + 1, d_upper + d_gap, len(cutpoints)
    )
    d_threshold_params = np.cumsum(d_cutpoints[-2:0:-1])[::-1] * np.concatenate(
        [[1], np.diff(cutpoints[1:-1])]
    )
    d_weights = np.bincount(
        features.columns,
        features.values * (d_upper - d_lower)[features.rows],
        len(weights),
    )
    return loss + penalty * weights @ weights / 2, np.concatenate(
        [d_threshold_params, d_weights + penalty * weights]
    )


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search on ``objective``, which returns ``(loss, gradient)``."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta in reversed(history):
            alphas.append(param_delta @ step / (param_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        param_delta, grad_delta = (
            history[-1] if history else (gradient, gradient * np.linalg.norm(gradient))
        )
        step = step * (param_delta @ grad_delta) / max(grad_delta @ grad_delta, 1e-30)
        for param_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (param_delta @ grad_delta))
                * param_delta
            )

        while (trial := objective(params + step))[
            0
        ] > loss + 1e-4 * gradient @ step and step @ step > 1e-20:
            step = step / 2
        if loss - trial[0] < 1e-6 * loss:
            break
        if step @ (trial[1] - gradient) > 0:
            history.append((step, trial[1] - gradient))
        params, (loss, gradient) = params + step, trial
    return params


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
