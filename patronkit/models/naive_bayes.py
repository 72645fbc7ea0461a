"""Gaussian naive Bayes fitted from per-label moments, so a single scan covers all folds."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import weighted_sum
from patronkit.operators.moments import Moments, grouped_moments, pool_moments

# Fraction of the largest feature variance added to every variance to avoid zeros.
VARIANCE_SMOOTHING = 1e-9


@dataclass(frozen=True)
class GaussianClass:
    """Parameters of one class: its prior, and each feature's mean and smoothed variance."""

    prior: float
    mean: np.ndarray
    variance: np.ndarray

    def log_joint(self, features: Sequence[Column]) -> Column:
        """Return the joint log likelihood: the log prior plus the row's Gaussian log densities."""
        if not self.variance.all():
            return F.lit(math.log(self.prior))
        squared_diffs = [
            F.pow(value - float(mean), 2) for value, mean in zip(features, self.mean)
        ]
        log_constant = (
            math.log(self.prior) - float(np.log(2 * math.pi * self.variance).sum()) / 2
        )
        return log_constant - weighted_sum(squared_diffs, 0.5 / self.variance)


def fit_gaussian_classes(
    moments_by_label: Mapping[int, Moments],
) -> dict[int, GaussianClass]:
    """Fit the class parameters for each observed label."""
    pooled = pool_moments(moments_by_label.values())
    return {
        label: GaussianClass(
            prior=moments.count / pooled.count,
            mean=moments.mean,
            variance=moments.variance + VARIANCE_SMOOTHING * pooled.variance.max(),
        )
        for label, moments in moments_by_label.items()
    }


def log_odds(
    classes: Mapping[int, GaussianClass], features: Sequence[Column]
) -> Column:
    """Return the posterior log odds of label 1; infinite if only one label was seen."""
    if len(classes) == 2:
        return classes[1].log_joint(features) - classes[0].log_joint(features)
    return F.lit(math.inf if 1 in classes else -math.inf if 0 in classes else 0.0)


def with_out_of_fold_log_odds(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Add ``log_odds``, scoring each row with a model trained without its ``fold_no``."""
    group_moments = grouped_moments(df, features, by=["fold_no", "label"])

    def fit_without_fold(fold_no: int) -> dict[int, GaussianClass]:
        training = {
            key: moments for key, moments in group_moments.items() if key[0] != fold_no
        }
        return fit_gaussian_classes(
            {
                label: pool_moments(
                    moments for key, moments in training.items() if key[1] == label
                )
                for _, label in training
            }
        )

    feature_cols = [F.col(name) for name in features]
    fold_log_odds = [
        F.when(
            F.col("fold_no") == fold_no,
            log_odds(fit_without_fold(fold_no), feature_cols),
        )
        for fold_no in sorted({int(fold_no) for fold_no, _ in group_moments})
    ]
    return df.withColumn("log_odds", F.coalesce(*fold_log_odds, F.lit(0.0)))
