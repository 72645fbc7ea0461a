"""Garment sizing queries over a data directory."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import zero_to_null
from patronkit.models.forests import ForestSettings
from patronkit.operators.cleaning import sparse_column_report
from patronkit.operators.distributions import describe_approximately
from patronkit.operators.profiling import pairwise_trends
from patronkit.plans.sizing import bodies, chest, prediction, scoring, selection, shapes
from patronkit.runtime import scratch_path, spread
from patronkit.sources.tables import read_table

COMPONENTS = 10
RIDGE_ALPHAS = (Decimal(0), Decimal("0.5"), Decimal(60))
LASSO_ALPHAS = (Decimal("0.1"), Decimal("0.35"))
PATH_ALPHAS = {
    "lasso": [Decimal(tenths) / 10 for tenths in range(10)],
    "ridge": [Decimal(alpha) for alpha in range(0, 400, 10)],
}
PATH_FOLDS = 10
COMPONENT_FOLDS = 5
HOLDOUT_SPLITS = 5
IMPORTANCE_FOREST = ForestSettings(tree_count=200, min_leaf_rows=4)


def _read_measurements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "measurements")


def _read_measured_values(spark: SparkSession, data_dir: str) -> DataFrame:
    cleaned_cols = {name: zero_to_null(F.col(name)) for name in bodies.ALL_COLUMNS}
    return spread(
        _read_measurements(spark, data_dir).select(*cleaned_cols)
    ).withColumns(cleaned_cols)


def _load_model_data(spark: SparkSession, data_dir: str) -> DataFrame:
    return bodies.prepare_model_data(_read_measurements(spark, data_dir))


def measurement_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which measurement columns are too sparse to keep."""
    measurements = _read_measurements(spark, data_dir)
    return sparse_column_report(
        measurements, bodies.ALL_COLUMNS, bodies.MAX_ZERO_FRACTION
    )


def measurement_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each measurement by gender in a single pass, with approximate quartiles."""
    valid_df = _read_measured_values(spark, data_dir).filter(F.isnotnull("sex"))
    encoded_df = valid_df.withColumn("gender_code", bodies.gender_code())
    return describe_approximately(
        encoded_df, bodies.NUMERIC_COLUMNS, by=["gender_code"]
    )


def measurement_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation and regression line for each pair of measurements."""
    return pairwise_trends(
        _read_measured_values(spark, data_dir), bodies.NUMERIC_COLUMNS
    )


def garment_size_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the shirt size for each complete row that meets the size chart minimum."""
    labelled_df = bodies.build_size_labels(_read_measurements(spark, data_dir))
    return labelled_df.select("row_id", "gender_code", bodies.CHEST, "shirt_size")


def garment_size_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the row count and mean age, weight, height and chest circumference per size."""
    mean_cols = ["age_months", "weight", "stature", bodies.CHEST]
    return (
        bodies.build_size_labels(_read_measurements(spark, data_dir))
        .groupBy("gender_code", "shirt_size")
        .agg(
            F.count("*").alias("people"),
            *(F.avg(name).alias(f"mean_{name}") for name in mean_cols),
        )
    )


def measurement_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten principal component scores for each person."""
    components_df = shapes.with_components(
        _load_model_data(spark, data_dir), COMPONENTS
    )
    return components_df.select("row_id", *shapes.component_names(COMPONENTS))


def measurement_component_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the variance explained by each of the first ten principal components."""
    return shapes.compute_explained_variance(
        _load_model_data(spark, data_dir), COMPONENTS
    )


def measurement_map_2d(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's 2D PCA projection and shirt size."""
    return shapes.with_components(_load_model_data(spark, data_dir), 2).select(
        "row_id", "shirt_size", F.col("pc1").alias("map_x"), F.col("pc2").alias("map_y")
    )


def measurement_mean_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster body shapes with mean shift, which needs no preset number of clusters."""
    return shapes.cluster_body_shapes(_load_model_data(spark, data_dir))


def chest_linear_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit least-squares and ridge regression models for chest circumference."""
    return chest.fit_ridge_models(_load_model_data(spark, data_dir), RIDGE_ALPHAS)


def chest_lasso_fits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit lasso regression models for chest circumference."""
    return chest.fit_lasso_models(_load_model_data(spark, data_dir), LASSO_ALPHAS)


def chest_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate fifty lasso and ridge alphas with ten-fold cross-validation."""
    return chest.compute_regularization_path(
        _load_model_data(spark, data_dir), PATH_ALPHAS, PATH_FOLDS
    )


def chest_component_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate a regression of chest circumference on the first two principal components."""
    return chest.cross_validate_pca_regression(
        _load_model_data(spark, data_dir), COMPONENT_FOLDS
    )


def chest_holdout_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the least-squares, ridge and lasso chest models on five random holdout splits."""
    return chest.compute_holdout_scores(
        _load_model_data(spark, data_dir), HOLDOUT_SPLITS, prediction.TEST_FRACTION
    )


def chest_selected_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions for five random holdout splits after dropping low-variance features."""
    df = _load_model_data(spark, data_dir)
    output_dir = scratch_path(spark, "chest-selection")
    return selection.evaluate_feature_selection(
        df, HOLDOUT_SPLITS, prediction.TEST_FRACTION, output_dir
    )


def chest_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person's least-squares chest prediction and binned residual."""
    return chest.compute_residuals(_load_model_data(spark, data_dir))


def chest_forest_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank measurements by random forest feature importance for predicting chest circumference."""
    return chest.compute_feature_importance(
        _load_model_data(spark, data_dir), IMPORTANCE_FOREST
    )


def chest_forest_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate 256 hyperparameter combinations for the forest on weight and height."""
    return prediction.search_forest_grid(_read_measurements(spark, data_dir))


def garment_size_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size model's out-of-fold chest circumference prediction for each person."""
    output_dir = scratch_path(spark, "garment-size-validation")
    return prediction.cross_validate(_read_measurements(spark, data_dir), output_dir)


def garment_size_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test the size model; return actual and predicted chest circumference and size."""
    output_dir = scratch_path(spark, "garment-size")
    return prediction.run_size_prediction(
        _read_measurements(spark, data_dir), output_dir
    )


def garment_size_batch_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the size model, then score all rows, even without a chest value."""
    return scoring.train_and_predict_sizes(
        _read_measurements(spark, data_dir), scratch_path(spark, "size-model")
    )
