"""A linear support vector classifier with the squared hinge loss, which MLlib doesn't offer.

Each iteration aggregates the loss and its derivatives in one scan. With few features this includes
the full Hessian, and Newton's method converges in a few scans; with many, L-BFGS is used instead.
"""

from collections import deque
from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from patronkit.models.regression import LinearFit
from patronkit.models.training import TrainingSet
from patronkit.operators.blocks import (
    SparseRows,
    to_arrow_compatible,
    read_matrix,
    read_vectors,
    summarise,
)
from patronkit.runtime import cached

MAX_NEWTON_WIDTH = 512
MAX_EVALUATIONS = 200
LBFGS_HISTORY_SIZE = 20

_SUFFICIENT_DECREASE = 1e-4
_MIN_CURVATURE = 1e-9


class _ObjectiveState(NamedTuple):
    """The objective at ``weights`` (intercept last). Curvature is the Hessian or its diagonal."""

    weights: np.ndarray
    value: float
    gradient: np.ndarray
    curvature: np.ndarray


def fit_linear_svm(
    train: TrainingSet, c: float = 1.0, tolerance: float = 1e-7
) -> LinearFit:
    """Minimise ``c`` times the total squared hinge loss plus ``||coefficients||^2 / 2``.

    Stops when a step's expected relative decrease in the objective is at most ``tolerance``.
    """
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=LBFGS_HISTORY_SIZE)
    with cached(
        train.rows.select(to_arrow_compatible(train.rows, "features"), "label")
    ) as rows:
        best = _evaluate_objective(rows, np.zeros(train.width + 1), c)
        step = _descent_direction(best, history)
        for _ in range(MAX_EVALUATIONS):
            expected_decrease = -best.gradient @ step
            if expected_decrease <= tolerance * max(best.value, 1.0):
                break
            trial = _evaluate_objective(rows, best.weights + step, c)
            if trial.value > best.value - _SUFFICIENT_DECREASE * expected_decrease:
                step = step / 4
                continue
            history.append((step, trial.gradient - best.gradient))
            best = trial
            step = _descent_direction(best, history)
    return LinearFit(float(best.weights[-1]), best.weights[:-1])


def _evaluate_objective(
    rows: DataFrame, weights: np.ndarray, c: float
) -> _ObjectiveState:
    use_newton = len(weights) <= MAX_NEWTON_WIDTH

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[float, np.ndarray, np.ndarray]:
        features = (read_matrix if use_newton else read_vectors)(batch["features"])
        signs = 2.0 * batch["label"].to_numpy() - 1
        slack = np.maximum(1 - signs * (features @ weights[:-1] + weights[-1]), 0)
        is_active = slack > 0
        if use_newton:
            active = np.column_stack([features[is_active], np.ones(is_active.sum())])
            curvature = active.T @ active
        else:
            curvature = _column_sums(features, is_active, power=2)
        return slack @ slack, _column_sums(features, -signs * slack), curvature

    loss, gradient, curvature = summarise(rows, aggregate_batch)
    penalty = np.append(np.ones(len(weights) - 1), _MIN_CURVATURE)
    return _ObjectiveState(
        weights,
        c * loss + weights[:-1] @ weights[:-1] / 2,
        2 * c * gradient + np.append(weights[:-1], 0.0),
        2 * c * curvature + (np.diag(penalty) if use_newton else penalty),
    )


def _column_sums(
    features: np.ndarray | SparseRows, weights: np.ndarray, power: int = 1
) -> np.ndarray:
    """Return the weighted column sums of ``features**power``, with the intercept column last."""
    if isinstance(features, SparseRows):
        weighted_values = weights[features.entry_rows()] * features.values**power
        sums = np.bincount(features.indices, weighted_values, features.width)
    else:
        sums = weights @ features**power
    return np.append(sums, weights.sum())


def _descent_direction(
    state: _ObjectiveState, history: Sequence[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Return the Newton step, or its L-BFGS approximation from past steps and gradient changes."""
    if state.curvature.ndim == 2:
        return -np.linalg.solve(state.curvature, state.gradient)
    direction, alphas = -state.gradient, []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction = direction - alphas[-1] * grad_diff
    direction = direction / state.curvature
    if history:
        step, grad_diff = history[-1]
        direction *= step @ grad_diff / (grad_diff @ (grad_diff / state.curvature))
    for (step, grad_diff), alpha in zip(history, reversed(alphas)):
        direction = (
            direction + (alpha - grad_diff @ direction / (step @ grad_diff)) * step
        )
    return direction
