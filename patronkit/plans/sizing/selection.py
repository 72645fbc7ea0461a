"""Chest regression with variance-threshold feature selection, evaluated on random holdouts."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import row_sum
from patronkit.models.components import select_by_variance
from patronkit.models.regression import fit_least_squares_subset
from patronkit.models.validation import mean_and_spread
from patronkit.operators.distributions import histograms
from patronkit.operators.moments import Moments, grouped_moments
from patronkit.operators.sampling import repeated_holdouts
from patronkit.plans.sizing.bodies import CHEST, FEATURES
from patronkit.runtime import create_small_df
from patronkit.sources.delimited import write_reports

# A binary feature falls below this threshold when over 80% of rows have the same value.
VARIANCE_THRESHOLD = 0.16

_FIT_SCHEMA = """
    split_no int, kept_features array<string>, intercept double, coefficients array<double>,
    standardised array<struct<term: string, coefficient: double>>, train_r2 double, test_r2 double
"""


def evaluate_feature_selection(
    df: DataFrame, num_splits: int, test_fraction: float, output_dir: str
) -> DataFrame:
    """Return test predictions for each split, selecting features by variance in its training rows.

    Writes the coefficients, mean test R-squared and a residual histogram to ``output_dir``.
    """
    spark = df.sparkSession
    splits_df = repeated_holdouts(df, "row_id", num_splits, test_fraction)
    split_moments = grouped_moments(
        splits_df, [*FEATURES, CHEST], by=["split_no", "is_test"]
    )
    model_rows = [
        _fit_split(split_no, stats, split_moments[split_no, True])
        for (split_no, is_test), stats in split_moments.items()
        if not is_test
    ]
    models_df = create_small_df(spark, model_rows, _FIT_SCHEMA)

    terms = (F.col(name) * F.col("coefficients")[i] for i, name in enumerate(FEATURES))
    predictions_df = (
        splits_df.filter("is_test")
        .join(F.broadcast(models_df), "split_no", "left")
        .withColumn("predicted_chest", F.col("intercept") + row_sum(terms))
    )
    residuals_df = predictions_df.select(
        (F.col(CHEST) - F.col("predicted_chest")).alias("residual")
    )
    reports = {
        "coefficients": models_df.select("split_no", F.inline("standardised")),
        "r_squared": models_df.agg(*mean_and_spread("test_r2")).toDF(
            "mean_r2", "spread"
        ),
        "test_residuals": histograms(residuals_df, ["residual"]),
    }
    write_reports(spark, output_dir, reports)
    return predictions_df.select(
        "split_no",
        "row_id",
        CHEST,
        "kept_features",
        "predicted_chest",
        "train_r2",
        "test_r2",
    )


def _fit_split(split_no: int, train: Moments, test: Moments) -> tuple:
    selected_indices = [
        i for i in select_by_variance(train, VARIANCE_THRESHOLD) if i < len(FEATURES)
    ]
    model = fit_least_squares_subset(train, selected_indices)
    selected_features = [FEATURES[i] for i in selected_indices]
    scaled_coefficients = (
        model.coefficients[selected_indices] * train.variance[selected_indices] ** 0.5
    )
    standardised_terms = [
        *zip(selected_features, scaled_coefficients),
        ("intercept", train.mean[-1]),
    ]
    scores = [
        None if math.isnan(r2) else r2 for r2 in map(model.r_squared, (train, test))
    ]
    return (
        split_no,
        selected_features,
        model.intercept,
        model.coefficients,
        standardised_terms,
        *scores,
    )
