"""Least-squares, ridge and lasso regression from moments whose last column is the target.

The moments are sufficient statistics for both fitting and scoring. One scan therefore supports
any number of penalties and folds, and the problem size depends only on the number of features.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from patronkit.functions.numbers import weighted_sum
from patronkit.operators.moments import Moments, pool_moments

MAX_LASSO_SWEEPS = 1000

_RANK_TOLERANCE = 1e-13
_OPTIMALITY_TOLERANCE = 1e-10


@dataclass(frozen=True)
class LinearFit:
    """A fitted linear model with an intercept and one coefficient per feature."""

    intercept: float
    coefficients: np.ndarray

    def predict(self, features: Sequence[Column]) -> Column:
        """Return the predicted value for each row."""
        return weighted_sum(features, self.coefficients) + self.intercept

    def terms(self, names: Sequence[str]) -> list[tuple[str, float]]:
        """Return ``(feature name, coefficient)`` pairs, followed by the ``intercept``."""
        return [
            *zip(names, self.coefficients.tolist(), strict=True),
            ("intercept", self.intercept),
        ]

    def squared_error(self, rows: Moments) -> float:
        """Compute the sum of squared errors from the given moments."""
        weights = np.append(self.coefficients, -1.0)
        bias = self.intercept + weights @ rows.mean
        return float(max(weights @ rows.scatter @ weights, 0.0) + rows.count * bias**2)

    def r_squared(self, rows: Moments) -> float:
        """Compute R-squared from the given moments; NaN if the target has zero variance."""
        total_ss = float(rows.scatter[-1, -1])
        return 1 - self.squared_error(rows) / total_ss if total_ss else math.nan


def _fit_intercept(rows: Moments, coefficients: np.ndarray) -> LinearFit:
    return LinearFit(float(rows.mean[-1] - coefficients @ rows.mean[:-1]), coefficients)


def _solve_min_norm(matrix: np.ndarray, rhs: np.ndarray) -> np.ndarray:
    return np.linalg.lstsq(matrix, rhs, rcond=_RANK_TOLERANCE)[0]


def ridge(rows: Moments, alpha: float) -> LinearFit:
    """Minimise the sum of squared errors plus ``alpha`` times the coefficients' squared L2 norm."""
    penalised = rows.scatter[:-1, :-1] + alpha * np.eye(len(rows.mean) - 1)
    return _fit_intercept(rows, _solve_min_norm(penalised, rows.scatter[:-1, -1]))


def least_squares(rows: Moments) -> LinearFit:
    """Fit ordinary least squares, returning the minimum-norm solution if it is not unique."""
    return ridge(rows, 0.0)


def fit_least_squares_subset(
    rows: Moments, feature_indices: Sequence[int]
) -> LinearFit:
    """Fit least squares on a standardised subset of features, which must be non-constant.

    The coefficients are returned in the original units.
    """
    scales = np.zeros(len(rows.mean) - 1)
    scales[feature_indices] = rows.variance[feature_indices] ** -0.5
    scatter = rows.scatter[:-1, :-1] * np.outer(scales, scales)
    rhs = rows.scatter[:-1, -1]
    return _fit_intercept(rows, scales * _solve_min_norm(scatter, scales * rhs))


def lasso_objective(fit: LinearFit, rows: Moments, alpha: float) -> float:
    """Return half the mean squared error plus ``alpha`` times the coefficients' L1 norm."""
    penalty = alpha * float(np.abs(fit.coefficients).sum())
    return fit.squared_error(rows) / (2 * rows.count) + penalty


def lasso(rows: Moments, alpha: float) -> LinearFit:
    """Minimise ``lasso_objective``.

    Coordinate descent identifies the active set but converges slowly on correlated features, so
    each sweep ends with an exact step for the current coefficient signs.
    """
    if alpha == 0:
        return least_squares(rows)
    cov_xx = rows.scatter[:-1, :-1] / rows.count
    cov_xy = rows.scatter[:-1, -1] / rows.count
    coefficients = least_squares(rows).coefficients * (np.diag(cov_xx) > 0)
    for _ in range(MAX_LASSO_SWEEPS):
        for j in np.flatnonzero(np.diag(cov_xx)):
            rho = cov_xy[j] - cov_xx[j] @ coefficients + cov_xx[j, j] * coefficients[j]
            coefficients[j] = np.sign(rho) * max(abs(rho) - alpha, 0.0) / cov_xx[j, j]
        coefficients = _active_set_step(coefficients, cov_xx, cov_xy, alpha)

        neg_grad = cov_xy - cov_xx @ coefficients
        signs = np.sign(coefficients)
        violations = np.where(
            signs == 0, np.abs(neg_grad) - alpha, np.abs(neg_grad - alpha * signs)
        )
        if violations.max() <= _OPTIMALITY_TOLERANCE * max(np.abs(cov_xy).max(), alpha):
            break
    return _fit_intercept(rows, coefficients)


def _active_set_step(
    coefficients: np.ndarray, cov_xx: np.ndarray, cov_xy: np.ndarray, alpha: float
) -> np.ndarray:
    """Step towards the optimum for the current signs, stopping at the first zero crossing."""
    active = np.flatnonzero(coefficients)
    neg_grad = (cov_xy - cov_xx @ coefficients - alpha * np.sign(coefficients))[active]
    step = np.zeros_like(coefficients)
    step[active] = _solve_min_norm(cov_xx[np.ix_(active, active)], neg_grad)
    crossing = np.flatnonzero(coefficients * (coefficients + step) < 0)
    if not crossing.size:
        return coefficients + step
    step_sizes = -coefficients[crossing] / step[crossing]
    updated = coefficients + step_sizes.min() * step
    updated[crossing[step_sizes.argmin()]] = 0.0
    return updated


@dataclass(frozen=True)
class FoldFit:
    """A model fitted with one fold held out, and its train and test scores."""

    fold_no: int
    test_rows: int
    fit: LinearFit
    train_r2: float
    test_r2: float


def cross_validated_fits(
    folds: Mapping[int, Moments], fit_fn: Callable[[Moments], LinearFit]
) -> list[FoldFit]:
    """Fit one model per held-out fold. A single fold leaves no training data and yields no fits."""
    results = []
    for fold_no, test in folds.items():
        train = pool_moments(
            moments for other, moments in folds.items() if other != fold_no
        )
        if train is not None:
            fit = fit_fn(train)
            scores = fit.r_squared(train), fit.r_squared(test)
            results.append(FoldFit(fold_no, test.count, fit, *scores))
    return results
