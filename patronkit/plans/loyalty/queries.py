"""Loyalty analysis queries over the tables in a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag
from patronkit.models import metrics
from patronkit.operators import distributions, sampling
from patronkit.operators.oversampling import generate_smote_rows
from patronkit.operators.profiling import pairwise_trends
from patronkit.plans.loyalty import linear_models, scoring, shoppers
from patronkit.plans.loyalty.shoppers import FEATURES, NUMERIC_COLUMNS
from patronkit.runtime import scratch_path, create_small_df, spread
from patronkit.sources.tables import read_table

JITTER_WIDTH = 0.3
HOLDOUT_SPLITS = 5
SCORING_FOLDS = 5


def _read_raw_shoppers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "loyalty_customers")


def loyalty_summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the raw numeric columns to reveal out-of-range values before cleaning."""
    return distributions.describe(_read_raw_shoppers(spark, data_dir), NUMERIC_COLUMNS)


def loyalty_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quartiles, whiskers and outlier counts for the raw numeric columns."""
    return distributions.box_statistics(
        _read_raw_shoppers(spark, data_dir), NUMERIC_COLUMNS
    )


def loyalty_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count members and non-members in ten equal-width bins per numeric column."""
    classes = {"members": F.col("loyalty"), "non_members": ~F.col("loyalty")}
    return distributions.histograms(
        _read_raw_shoppers(spark, data_dir), NUMERIC_COLUMNS, classes=classes
    )


def loyalty_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a kernel density estimate for each numeric column."""
    return distributions.density_curves(
        _read_raw_shoppers(spark, data_dir), NUMERIC_COLUMNS
    )


def _unpivot_as_scores(
    spark: SparkSession, data_dir: str, columns: Sequence[str]
) -> DataFrame:
    labelled_df = _read_raw_shoppers(spark, data_dir).filter(F.isnotnull("loyalty"))
    return distributions.finite_values(labelled_df, columns, keep=["loyalty"]).select(
        "column_name",
        F.col("value").alias("score"),
        flag(F.col("loyalty")).alias("label"),
    )


def loyalty_threshold_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision-recall and ROC curves using purchase amount as the loyalty score."""
    scored_df = _unpivot_as_scores(spark, data_dir, ["purch_amt"])
    return metrics.threshold_curves(metrics.threshold_counts(scored_df))


def loyalty_feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each numeric column as a predictor of membership."""
    scored_df = _unpivot_as_scores(spark, data_dir, NUMERIC_COLUMNS)
    group_cols = ["column_name"]
    auc_df = metrics.roc_area(
        metrics.threshold_counts(scored_df, group_cols), group_cols
    )
    columns_df = create_small_df(
        spark, [(name,) for name in NUMERIC_COLUMNS], "column_name string"
    )
    return columns_df.join(auc_df, group_cols, "left").fillna(
        0, ["positives", "negatives"]
    )


def loyalty_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete, out-of-range and outlier rows, and encode categorical columns as 0/1."""
    return shoppers.clean_shoppers(_read_raw_shoppers(spark, data_dir))


def loyalty_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations and trend lines for the cleaned features and the label."""
    return pairwise_trends(loyalty_clean(spark, data_dir), [*FEATURES, "label"])


def loyalty_scaled_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each shopper's z-scores for the features that pass the variance threshold."""
    return shoppers.scale_features(loyalty_clean(spark, data_dir))


def loyalty_jitter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add jitter to the cleaned features to reduce overplotting in scatter plots."""
    clean_df = loyalty_clean(spark, data_dir).drop("label")
    return sampling.jitter(clean_df, "row_id", FEATURES, JITTER_WIDTH)


def loyalty_oversampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the synthetic SMOTE rows that balance the classes, identifying their source rows."""
    synthetic_df = generate_smote_rows(
        shoppers.assemble_features(loyalty_clean(spark, data_dir)), "row_id"
    )
    return synthetic_df.select("*", *shoppers.extract_feature_columns()).drop(
        "features"
    )


def loyalty_naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a Gaussian naive Bayes loyalty model and return its parameters."""
    return linear_models.fit_naive_bayes(loyalty_clean(spark, data_dir))


def loyalty_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a regularised logistic regression loyalty model and return its coefficients."""
    return linear_models.fit_logistic_regression(loyalty_clean(spark, data_dir))


def loyalty_linear_svm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear SVM loyalty classifier and return its coefficients."""
    return linear_models.svm_coefficients(loyalty_clean(spark, data_dir))


def loyalty_out_of_fold_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an out-of-fold naive Bayes score for each shopper."""
    return linear_models.compute_out_of_fold_scores(
        loyalty_clean(spark, data_dir), SCORING_FOLDS
    )


def loyalty_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the loyalty random forest, then score every raw shopper row."""
    return scoring.train_and_score(
        _read_raw_shoppers(spark, data_dir), scratch_path(spark, "loyalty-model")
    )


def loyalty_score_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the forest, then return the feature contributions to each shopper's score."""
    raw_df = _read_raw_shoppers(spark, data_dir)
    model_path = scratch_path(spark, "explained-model")
    scoring.fit_loyalty_forest(
        scoring.split_examples(raw_df, scoring.FOREST.seed), model_path
    )
    return scoring.explain_shoppers(spread(raw_df), model_path)
