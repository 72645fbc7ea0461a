"""Regression models that predict chest circumference from the other measurements."""

from collections.abc import Mapping, Sequence
from decimal import Decimal
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import equal_width_bin
from patronkit.functions.vectors import dense_vector
from patronkit.models import regression
from patronkit.models.forests import ForestSettings, mean_importances, regression_forest
from patronkit.models.training import TrainingSet
from patronkit.operators.moments import Moments, grouped_moments, moments
from patronkit.operators.sampling import consecutive_folds, repeated_holdouts
from patronkit.plans.sizing.bodies import CHEST, FEATURES
from patronkit.plans.sizing.shapes import component_names, with_components
from patronkit.runtime import create_small_df

PENALTIES = {"lasso": regression.lasso, "ridge": regression.ridge}
LINEAR_MODELS = {
    "least_squares": regression.least_squares,
    "ridge": partial(regression.ridge, alpha=0.5),
    "lasso": partial(regression.lasso, alpha=0.35),
}
RESIDUAL_BINS = 10
# Residual differences below this many millimetres are treated as floating-point error.
RESIDUAL_TOLERANCE = 1e-6

_TERM_SCHEMA = "alpha decimal(5, 2), term string, coefficient double"


def _compute_fold_moments(
    df: DataFrame, features: Sequence[str], num_folds: int
) -> dict[int, Moments]:
    folds_df = consecutive_folds(df, "row_id", num_folds)
    fold_moments = grouped_moments(folds_df, [*features, CHEST], by=["fold_no"])
    return {fold_no: stats for (fold_no,), stats in fold_moments.items()}


def fit_ridge_models(df: DataFrame, alphas: Sequence[Decimal]) -> DataFrame:
    """Return ridge coefficients and ``r2`` for each alpha; alpha 0 is ordinary least squares."""
    rows = []
    if stats := moments(df, [*FEATURES, CHEST]):
        for alpha in alphas:
            model = regression.ridge(stats, float(alpha))
            rows += [
                (alpha, *term, model.r_squared(stats)) for term in model.terms(FEATURES)
            ]
    return create_small_df(df.sparkSession, rows, f"{_TERM_SCHEMA}, r2 double")


def fit_lasso_models(df: DataFrame, alphas: Sequence[Decimal]) -> DataFrame:
    """Return lasso coefficients and the minimised ``objective`` for each alpha."""
    rows = []
    if stats := moments(df, [*FEATURES, CHEST]):
        for alpha in alphas:
            model = regression.lasso(stats, float(alpha))
            objective = regression.lasso_objective(model, stats, float(alpha))
            rows += [(alpha, *term, objective) for term in model.terms(FEATURES)]
    return create_small_df(df.sparkSession, rows, f"{_TERM_SCHEMA}, objective double")


def compute_regularization_path(
    df: DataFrame, alphas: Mapping[str, Sequence[Decimal]], num_folds: int
) -> DataFrame:
    """Compute the cross-validated ``mean_r2`` for each penalty and alpha.

    ``alphas`` maps names from ``PENALTIES`` to the values to evaluate.
    """
    fold_moments = _compute_fold_moments(df, FEATURES, num_folds)

    def compute_mean_r2(penalty: str, alpha: Decimal) -> float | None:
        estimator = partial(PENALTIES[penalty], alpha=float(alpha))
        results = regression.cross_validated_fits(fold_moments, estimator)
        return np.mean([result.test_r2 for result in results]) if results else None

    return create_small_df(
        df.sparkSession,
        [
            (name, alpha, compute_mean_r2(name, alpha))
            for name in alphas
            for alpha in alphas[name]
        ],
        "penalty string, alpha decimal(5, 2), mean_r2 double",
    )


def cross_validate_pca_regression(df: DataFrame, num_folds: int) -> DataFrame:
    """Cross-validate a least-squares regression on the first two principal components.

    Returns each fold's coefficients and scores, along with the mean test score across folds.
    """
    fold_moments = _compute_fold_moments(
        with_components(df, 2), component_names(2), num_folds
    )
    results = regression.cross_validated_fits(fold_moments, regression.least_squares)
    scores = np.array([result.test_r2 for result in results])
    rows = [
        (
            result.fold_no,
            result.test_rows,
            result.fit.intercept,
            *result.fit.coefficients,
            result.train_r2,
            result.test_r2,
            scores.mean(),
            2 * scores.std(),
        )
        for result in results
    ]
    return create_small_df(
        df.sparkSession,
        rows,
        """fold_no int, test_rows bigint, intercept double, pc1_coefficient double,
           pc2_coefficient double, train_r2 double, test_r2 double, mean_test_r2 double,
           spread double""",
    )


def compute_holdout_scores(
    df: DataFrame, num_splits: int, test_fraction: float
) -> DataFrame:
    """Compute each linear model's mean R-squared over random holdout splits.

    ``spread`` is twice the standard deviation of the scores.
    """
    splits_df = repeated_holdouts(df, "row_id", num_splits, test_fraction)
    split_moments = grouped_moments(
        splits_df, [*FEATURES, CHEST], by=["split_no", "is_test"]
    )
    train_test_pairs = [
        (stats, split_moments[split_no, True])
        for (split_no, is_test), stats in split_moments.items()
        if not is_test
    ]
    rows = []
    for name, estimator in LINEAR_MODELS.items():
        if scores := [
            estimator(train).r_squared(test) for train, test in train_test_pairs
        ]:
            rows.append((name, np.mean(scores), 2 * np.std(scores)))
    schema = "model_name string, mean_r2 double, spread double"
    return create_small_df(df.sparkSession, rows, schema)


def compute_residuals(df: DataFrame) -> DataFrame:
    """Return each row's least-squares prediction, residual and residual histogram bin."""
    prediction = F.lit(0.0)
    if stats := moments(df, [*FEATURES, CHEST]):
        prediction = regression.least_squares(stats).predict(
            [F.col(name) for name in FEATURES]
        )
    residual = F.col("residual")
    residuals_df = df.select(
        "row_id", CHEST, prediction.alias("predicted_chest")
    ).withColumn("residual", F.col(CHEST) - F.col("predicted_chest"))
    bounds = residuals_df.agg(F.min(residual), F.max(residual)).first()
    low, high = (F.lit(bound).cast("double") for bound in bounds)
    bin_no = equal_width_bin(residual, low, high, RESIDUAL_BINS)
    return residuals_df.withColumn(
        "bin_no", F.when(high - low > RESIDUAL_TOLERANCE, bin_no).otherwise(0)
    )


def compute_feature_importance(df: DataFrame, settings: ForestSettings) -> DataFrame:
    """Rank features by random forest importance (share of the reduction in squared error)."""
    examples = df.select(
        "row_id", F.col(CHEST).alias("label"), dense_vector(*FEATURES).alias("features")
    )
    tree_importances = regression_forest(
        TrainingSet.of(examples, "row_id"), settings
    ).tree_importances()
    ranked_features = sorted(
        zip(FEATURES, mean_importances(tree_importances), tree_importances.std(axis=0)),
        key=lambda entry: (-entry[1], entry[0]),
    )
    return create_small_df(
        df.sparkSession,
        [
            (name, rank, *stats)
            for rank, (name, *stats) in enumerate(ranked_features, start=1)
        ],
        "feature string, rank_no int, importance double, tree_sd double",
    )
