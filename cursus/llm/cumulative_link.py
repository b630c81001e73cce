"""Cumulative-link (proportional odds) regression on sparse rows.

All grades share one weight vector and differ only in ordered thresholds:
``P(grade > k) = sigmoid(weights @ features - thresholds[k])``.
"""

from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row ``i`` spans ``offsets[i]:offsets[i + 1]`` of ``columns`` and ``values``."""

    columns: np.ndarray
    values: np.ndarray
    offsets: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        sums = np.zeros(len(self.offsets) - 1)
        is_nonempty = np.diff(self.offsets) > 0
        sums[is_nonempty] = np.add.reduceat(
            weights[self.columns] * self.values, self.offsets[:-1][is_nonempty]
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        weighted_values = np.repeat(row_weights, np.diff(self.offsets)) * self.values
        return np.bincount(self.columns, weighted_values, n_columns)


@dataclass(frozen=True)
class CumulativeLinkModel:
    """A fitted model with ascending ``grades`` and one threshold between each adjacent pair."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return ``P(grade >= g)`` for each row and each grade ``g``."""
        return _sigmoid(
            rows.dot(self.weights)[:, None] - np.append(-np.inf, self.thresholds)
        )

    def expected_grades(self, tail_probabilities: np.ndarray) -> np.ndarray:
        return tail_probabilities @ np.diff(self.grades, prepend=0.0)


def fit_cumulative_link(
    rows: SparseRows,
    ratings: np.ndarray,
    n_columns: int,
    penalty: float,
    scale_columns: Callable[[SparseRows, np.ndarray, int], np.ndarray] | None = None,
    max_iterations: int = 50,
) -> CumulativeLinkModel:
    """Maximise the log-likelihood of ``ratings`` with an L2 penalty of ``penalty / 2 * ||w||^2``.

    ``scale_columns`` computes each column's prior standard deviation from the rows and ratings.
    With a single grade the model always predicts that grade, and with no rows it predicts 0.
    """
    grades, levels = np.unique(ratings, return_inverse=True)
    weights = np.zeros(n_columns, np.float32)
    if len(grades) < 2:
        return CumulativeLinkModel(
            grades if len(grades) else np.zeros(1), weights, np.zeros(0)
        )

    scales = (
        scale_columns(rows, ratings, n_columns) if scale_columns else np.ones(n_columns)
    )
    is_active = (np.bincount(rows.columns, minlength=n_columns) > 0) & (scales > 0)
    active_entries = np.flatnonzero(is_active[rows.columns])
    compact_rows = SparseRows(
        (np.cumsum(is_active) - 1)[rows.columns[active_entries]],
        rows.values[active_entries] * scales[rows.columns[active_entries]],
        np.searchsorted(active_entries, rows.offsets),
    )
    n_active = int(is_active.sum())
    empirical_cdf = np.cumsum(np.bincount(levels))[:-1] / len(levels)
    logits = np.log(empirical_cdf / (1 - empirical_cdf))
    x0 = np.concatenate((np.zeros(n_active), logits[:1], np.log(np.diff(logits))))
    solution = _minimise_lbfgs(
        lambda x: _loss_and_gradient(x, compact_rows, levels, n_active, penalty),
        x0,
        max_iterations,
    )
    weights[is_active] = solution[:n_active] * scales[is_active]
    return CumulativeLinkModel(grades, weights, _unpack_thresholds(solution[n_active:]))


def _unpack_thresholds(parameters: np.ndarray) -> np.ndarray:
    """Build thresholds from an unconstrained first value and log gaps, which ensures ordering."""
    return np.cumsum(np.append(parameters[:1], np.exp(parameters[1:])))


def _loss_and_gradient(
    parameters: np.ndarray,
    rows: SparseRows,
    levels: np.ndarray,
    n_columns: int,
    penalty: float,
) -> tuple[float, np.ndarray]:
    """Return the penalised negative log-likelihood and its gradient."""
    weights = parameters[:n_columns]
    threshold_params = parameters[n_columns:]
    cutpoints = np.concatenate(
        ([-np.inf], _unpack_thresholds(threshold_params), [np.inf])
    )
    scores = rows.dot(weights)
    lower_margin = scores - cutpoints[levels]
    upper_margin = cutpoints[levels + 1] - scores
    width_term = -np.expm1(-np.diff(cutpoints)[levels])
    loss = (
        np.logaddexp(0, -lower_margin)
        + np.logaddexp(0, -upper_margin)
        - np.log(width_term)
    )

    grad_lower = _sigmoid(-lower_margin) + (1 - width_term) / width_term
    grad_upper = -_sigmoid(-upper_margin) - (1 - width_term) / width_term
    grad_cutpoints = np.bincount(levels, grad_lower, len(cutpoints)) + np.bincount(
        levels + 1, grad_upper
    )
    grad_threshold_params = np.cumsum(grad_cutpoints[-2:0:-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    grad_weights = (
        rows.column_sums(-grad_lower - grad_upper, n_columns) + penalty * weights
    )
    return loss.sum() + penalty / 2 * (weights @ weights), np.append(
        grad_weights, grad_threshold_params
    )


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iterations: int,
) -> np.ndarray:
    """Minimise ``objective`` from ``x`` using L-BFGS with a backtracking line search."""
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = objective(x)
    for _ in range(max_iterations):
        step = _quasi_newton_step(gradient, history)
        while True:
            with np.errstate(all="ignore"):
                new_loss, new_gradient = objective(x + step)
            if new_loss <= loss + 1e-4 * (gradient @ step):
                break
            step = step / 2
        if step @ (new_gradient - gradient) > 0:
            history.append((step, new_gradient - gradient))
        converged = loss - new_loss <= _TOLERANCE * max(loss, 1)
        x = x + step
        loss = new_loss
        gradient = new_gradient
        if converged:
            break
    return x


def _quasi_newton_step(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    if not history:
        return -gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = -gradient, []
    for step, grad_delta in reversed(history):
        alphas.append(step @ direction / (step @ grad_delta))
        direction -= alphas[-1] * grad_delta
    step, grad_delta = history[-1]
    direction *= step @ grad_delta / (grad_delta @ grad_delta)
    for (step, grad_delta), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_delta @ direction / (step @ grad_delta)) * step
    return direction


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
