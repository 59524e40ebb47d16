"""Fit a sparse cumulative-link (proportional odds) model to a sample of bounded size.

An example with score ``s`` has a label of at most ``k`` with probability ``sigmoid(thresholds[k] - s)``. All
thresholds share the same score, which is linear in the features, so the class ordering is always preserved.
"""

from typing import NamedTuple

import numpy as np

_RIDGE = 0.01
_MAX_STEP_SIZE = 1.0
_CONVERGENCE_TOLERANCE = 1e-4


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format: the row, column and value of each nonzero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, n_rows: int) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], n_rows
        ).astype(np.float64)


def sigmoid(values: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(values / 2)


def fit_cumulative_link(
    features: SparseRows, n_features: int, labels: np.ndarray, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the weights and thresholds that minimize the regularized loss, using Newton coordinate descent.

    Weights are non-negative, so padding a text cannot cancel out its other features. The L1 ``penalty`` keeps
    most of them at zero. Iteration stops once a pass no longer reduces the loss, which is guaranteed to happen
    because the loss is bounded below.

    Args:
        labels: The ordinal class index of each example. Every value from 0 to the maximum must occur.
    """
    state = _FitState(features, n_features, labels, penalty)
    loss = np.inf
    while loss - (loss := state.loss()) > _CONVERGENCE_TOLERANCE * max(loss, 1):
        for feature in state.movable_features():
            state.move_weight(feature)
        for threshold in range(1, len(state.bounds) - 1):
            state.move_threshold(threshold)
    return state.weights, state.bounds[1:-1]


class _FitState:
    """Coordinate descent state. Class ``k`` lies between ``bounds[k]`` and ``bounds[k + 1]``."""

    def __init__(
        self, features: SparseRows, n_features: int, labels: np.ndarray, penalty: float
    ):
        by_column = np.argsort(features.columns, kind="stable")
        self.features = SparseRows(*(array[by_column] for array in features))
        self.column_starts = np.searchsorted(
            self.features.columns, np.arange(n_features + 1)
        )
        self.ranks, self.penalty = labels, penalty
        self.weights = np.zeros(n_features)
        self.scores = np.zeros(len(labels))
        cumulative_counts = np.cumsum(np.bincount(labels))[:-1]
        self.bounds = np.array(
            [
                -np.inf,
                *np.log(cumulative_counts / (len(labels) - cumulative_counts)),
                np.inf,
            ]
        )

    def loss(self) -> float:
        lower, upper = self._cumulative(slice(None))
        neg_log_likelihood = -np.log(
            np.maximum(upper - lower, np.finfo(float).tiny)
        ).sum()
        return (
            neg_log_likelihood
            + self.penalty * self.weights.sum()
            + _RIDGE / 2 * self.weights @ self.weights
        )

    def movable_features(self) -> np.ndarray:
        """Return the active set: features whose weight is positive or would reduce the loss if increased."""
        lower, upper = self._cumulative(slice(None))
        rows, columns, values = self.features
        gradients = np.bincount(
            columns, values * (1 - lower - upper)[rows], len(self.weights)
        )
        return np.flatnonzero((self.weights > 0) | (gradients + self.penalty < 0))

    def move_weight(self, feature: int) -> None:
        entries = slice(*self.column_starts[feature : feature + 2])
        rows = self.features.rows[entries]
        values = self.features.values[entries]
        weight = self.weights[feature]
        lower, upper = self._cumulative(rows)
        gradient = values @ (1 - lower - upper) + self.penalty + _RIDGE * weight
        hessian = values**2 @ (lower * (1 - lower) + upper * (1 - upper)) + _RIDGE
        max_step = _MAX_STEP_SIZE / values.max()
        step = min(max(-gradient / hessian, -weight, -max_step), max_step)
        self.weights[feature] += step
        self.scores[rows] += step * values

    def move_threshold(self, index: int) -> None:
        """Move the threshold between classes ``index - 1`` and ``index``, at most halfway to an adjacent threshold."""
        below, above = (
            sigmoid(self.bounds[index] - self.scores[self.ranks == label])
            for label in (index - 1, index)
        )
        gaps = np.diff(self.bounds[index - 1 : index + 2])
        class_sizes = np.array([len(below), len(above)])
        gap_terms = 1 / np.expm1(gaps)
        gradient = above.sum() - (1 - below).sum() + (class_sizes * gap_terms) @ [-1, 1]
        hessian = (
            below @ (1 - below)
            + above @ (1 - above)
            + class_sizes @ (gap_terms * (1 + gap_terms))
            + _RIDGE
        )
        max_decrease, max_increase = np.minimum(gaps / 2, _MAX_STEP_SIZE)
        self.bounds[index] += np.clip(-gradient / hessian, -max_decrease, max_increase)

    def _cumulative(self, rows: np.ndarray | slice) -> tuple[np.ndarray, np.ndarray]:
        """Return the cumulative probabilities ``P(y < label)`` and ``P(y <= label)`` for the given examples."""
        labels = self.ranks[rows]
        scores = self.scores[rows]
        return sigmoid(self.bounds[labels] - scores), sigmoid(
            self.bounds[labels + 1] - scores
        )
