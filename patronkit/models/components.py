"""Z-scores and principal component analysis (PCA) as column expressions derived from moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column

from patronkit.functions.numbers import weighted_sum
from patronkit.operators.moments import Moments


def _inverse_stddevs(moments: Moments) -> np.ndarray:
    stddevs = np.sqrt(moments.variance)
    return np.divide(1, stddevs, out=np.zeros_like(stddevs), where=stddevs > 0)


def z_scores(columns: Sequence[Column], moments: Moments) -> list[Column]:
    """Standardise columns using the population standard deviation. Constant columns become 0."""
    return [
        (column - float(mean)) * float(scale)
        for column, mean, scale in zip(columns, moments.mean, _inverse_stddevs(moments))
    ]


def select_by_variance(moments: Moments, threshold: float) -> list[int]:
    """Return the indices of the columns whose population variance exceeds ``threshold``."""
    return np.flatnonzero(moments.variance > threshold).tolist()


@dataclass(frozen=True)
class PrincipalComponents:
    """The principal axes of standardised columns, one per row, ordered by descending variance.

    Each axis's sign is chosen so that its largest-magnitude loading is positive.
    """

    moments: Moments
    axes: np.ndarray
    variances: np.ndarray

    @classmethod
    def of(cls, moments: Moments) -> "PrincipalComponents":
        """Fit PCA by eigendecomposition of the correlation matrix derived from ``moments``."""
        scales = _inverse_stddevs(moments)
        correlations = moments.scatter / moments.count * np.outer(scales, scales)
        eigenvalues, eigenvectors = np.linalg.eigh(correlations)
        axes = eigenvectors.T[::-1]
        top_loadings = np.take_along_axis(
            axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1
        )
        return cls(
            moments, axes * np.sign(top_loadings), np.maximum(eigenvalues[::-1], 0)
        )

    def scores(self, columns: Sequence[Column], count: int) -> list[Column]:
        """Standardise the columns and project them onto the first ``count`` principal axes."""
        standardised = z_scores(columns, self.moments)
        return [weighted_sum(standardised, axis) for axis in self.axes[:count]]

    def variance_shares(self) -> np.ndarray:
        """Return each component's explained variance ratio, or zeros if the total variance is 0."""
        return self.variances / (self.variances.sum() or 1.0)
