"""In-memory logistic regression for samples of bounded size."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np

_CELLS_PER_BLOCK = 1 << 19
_MAX_STEPS = 300
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-7


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    @property
    def T(self) -> SparseMatrix:
        return SparseMatrix(self.columns, self.rows, self.values, self.shape[::-1])

    def __matmul__(self, vector: np.ndarray) -> np.ndarray:
        product = np.zeros(self.shape[0])
        for start in range(0, len(self.rows), _CELLS_PER_BLOCK):
            block = slice(start, start + _CELLS_PER_BLOCK)
            terms = self.values[block] * vector[self.columns[block]]
            product += np.bincount(self.rows[block], terms, len(product))
        return product


class LinearModel(NamedTuple):
    weights: np.ndarray
    bias: float

    def margins(self, features: np.ndarray | SparseMatrix) -> np.ndarray:
        """Return the log-odds for each row."""
        return features @ self.weights + self.bias


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0.0, -margins))


def fit_logistic(
    features: np.ndarray | SparseMatrix,
    targets: np.ndarray,
    penalty: float = 1.0,
    sample_weight: np.ndarray | float = 1.0,
) -> LinearModel:
    """Fit a logistic regression model with L2 regularization.

    Minimizes the log loss, weighted per row by ``sample_weight``, plus ``penalty`` / 2 times the
    sum of squared coefficients. The bias is not regularized.
    """

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights = params[:-1]
        margins = features @ weights + params[-1]
        errors = sample_weight * (sigmoid(margins) - targets)
        loss = (sample_weight * (np.logaddexp(0.0, margins) - targets * margins)).sum()
        gradient = np.append(features.T @ errors + penalty * weights, errors.sum())
        return loss + penalty * (weights @ weights) / 2, gradient

    params = _minimize_lbfgs(objective, np.zeros(features.shape[1] + 1))
    return LinearModel(params[:-1], float(params[-1]))


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
) -> np.ndarray:
    """Minimize a convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(params)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_STEPS):
        step = -_apply_inverse_hessian(gradient, history)
        if -(step @ gradient) <= _TOLERANCE * max(loss, 1.0):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * (step @ gradient):
            step /= 2
        if step @ (grad_diff := trial[1] - gradient) > 0:
            history.append((step, grad_diff))
        params, (loss, gradient) = params + step, trial
    return params


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1.0)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for step, grad_diff in history:
        direction += (alphas.pop() - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
