"""Simple, interpretable models of loyalty membership."""

import logging
import statistics
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import sigmoid, softplus
from patronkit.models.classifiers import fit_logistic, with_prediction
from patronkit.models.metrics import MAX_LOG_LOSS
from patronkit.models.naive_bayes import fit_gaussian_classes, with_out_of_fold_log_odds
from patronkit.models.regression import LinearFit
from patronkit.models.svm import fit_linear_svm
from patronkit.models.training import TrainingSet
from patronkit.models.validation import share_correct
from patronkit.operators.moments import grouped_moments
from patronkit.operators.sampling import stratified_folds
from patronkit.plans.loyalty.shoppers import FEATURES, assemble_features
from patronkit.runtime import create_small_df

log = logging.getLogger(__name__)


def _signed_margin(raw_score: Column) -> Column:
    """Return the signed margin, which is positive when the prediction matches the label."""
    return F.when(F.col("label") == 1, raw_score).otherwise(-raw_score)


def fit_naive_bayes(clean_df: DataFrame) -> DataFrame:
    """Fit Gaussian naive Bayes and return per-class priors, feature means and smoothed variances."""
    class_moments = grouped_moments(clean_df, FEATURES, by=["label"])
    class_params = fit_gaussian_classes(
        {label: moments for (label,), moments in class_moments.items()}
    )
    return create_small_df(
        clean_df.sparkSession,
        [
            (label, feature, params.prior, mean, variance)
            for label, params in class_params.items()
            for feature, mean, variance in zip(FEATURES, params.mean, params.variance)
        ],
        """label int, feature string, class_prior double, feature_mean double,
           feature_variance double""",
    )


def compute_out_of_fold_scores(clean_df: DataFrame, num_folds: int) -> DataFrame:
    """Compute an out-of-fold naive Bayes score for each shopper and log per-fold metrics."""
    log_odds_df = with_out_of_fold_log_odds(
        stratified_folds(clean_df, "row_id", num_folds), FEATURES
    )
    log_odds = F.col("log_odds")
    loss = F.least(softplus(-_signed_margin(log_odds)), F.lit(MAX_LOG_LOSS))
    scores = with_prediction(log_odds_df.withColumn("score", sigmoid(log_odds))).select(
        "row_id", "label", "fold_no", "score", "prediction", loss.alias("log_loss")
    )
    _log_fold_results(scores)
    return scores


def _log_fold_results(scores: DataFrame) -> None:
    accuracy = share_correct(F.col("label"), F.col("score")).alias("accuracy")
    fold_metrics = sorted(
        scores.groupBy("fold_no").agg(accuracy, F.avg("log_loss")).collect()
    )
    for fold in fold_metrics:
        log.info("fold %d: accuracy %.4f, mean log loss %.4f", *fold)
    if accuracies := [fold.accuracy for fold in fold_metrics]:
        mean = statistics.fmean(accuracies)
        stddev = statistics.pstdev(accuracies)
        log.info("mean accuracy %.4f +/- %.4f", mean, 2 * stddev)


def _build_coefficient_table(
    clean_df: DataFrame,
    fit_fn: Callable[[TrainingSet], LinearFit],
    loss_fn: Callable[[Column], Column],
) -> DataFrame:
    """Fit a model and return its coefficients and ``objective`` (total loss + 0.5 * ||w||^2)."""
    rows = []
    train = TrainingSet.of(assemble_features(clean_df), "row_id")
    if train.size:
        model = fit_fn(train)
        margin = _signed_margin(model.predict([F.col(name) for name in FEATURES]))
        (total_loss,) = clean_df.agg(F.sum(loss_fn(margin))).first()
        objective = total_loss + float(model.coefficients @ model.coefficients) / 2
        rows = [
            (term, coefficient, objective)
            for term, coefficient in model.terms(FEATURES)
        ]
    schema = "term string, coefficient double, objective double"
    return create_small_df(clean_df.sparkSession, rows, schema)


def fit_logistic_regression(clean_df: DataFrame) -> DataFrame:
    """Fit a logistic regression (C = 1) on the unscaled features and return its coefficients."""

    def fit_model(train: TrainingSet) -> LinearFit:
        model = fit_logistic(train)
        return LinearFit(model.intercept, model.coefficients.toArray())

    return _build_coefficient_table(
        clean_df, fit_model, lambda margin: softplus(-margin)
    )


def svm_coefficients(clean_df: DataFrame) -> DataFrame:
    """Fit a linear SVM classifier (C = 1) on the unscaled features and return its coefficients."""
    return _build_coefficient_table(
        clean_df,
        fit_linear_svm,
        lambda margin: F.pow(F.greatest(1 - margin, F.lit(0.0)), 2),
    )
