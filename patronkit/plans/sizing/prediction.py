"""Predict shirt size from weight and height, the two measurements people usually know."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import all_of, is_finite
from patronkit.functions.vectors import dense_vector
from patronkit.locations import Location
from patronkit.models import metrics, validation
from patronkit.models.forests import (
    REGRESSION,
    Forest,
    ForestSettings,
    SubForest,
    fit_forest,
    regression_forest,
)
from patronkit.models.training import TrainingSet
from patronkit.models.validation import ForestGrid
from patronkit.operators.distributions import histograms
from patronkit.operators.moments import grouped_moments
from patronkit.operators.sampling import consecutive_folds, holdout_split, in_split
from patronkit.plans.sizing.bodies import CHEST, shirt_size, build_size_labels
from patronkit.plans.sizing.chest import LINEAR_MODELS
from patronkit.runtime import materialize, create_small_df, spread
from patronkit.sources.delimited import write_reports

PREDICTORS = ("weight", "stature")
# Saved alongside the model; holds the min and max of each predictor in the training data.
RANGES_FILE = "ranges.json"
TEST_FRACTION = 0.2
FOREST = ForestSettings(tree_count=200, min_leaf_rows=5, split_candidates=64)
VALIDATION_FOLDS = 10
SEARCH_FOLDS = 3
FOREST_GRID = ForestGrid(
    use_bootstrap=(True, False),
    max_depth=(6, 8, 12, FOREST.max_depth),
    min_leaf_rows=(3, FOREST.min_leaf_rows),
    tree_count=(25, 50, 100, FOREST.tree_count),
    min_split_rows=(FOREST.min_split_rows, 12, 50, 200),
    others=FOREST,
)


def _build_examples(measurements: DataFrame) -> DataFrame:
    labelled_df = build_size_labels(measurements).select(
        "row_id", "gender_code", "shirt_size", CHEST, *PREDICTORS
    )
    return labelled_df.withColumns(
        {"label": F.col(CHEST), "features": dense_vector(*PREDICTORS)}
    )


def split_examples(measurements: DataFrame, seed: int) -> DataFrame:
    """Build examples from rows with a size label and assign a random 20% to the ``test`` split."""
    return holdout_split(_build_examples(measurements), "row_id", TEST_FRACTION, seed)


def fit_size_forest(
    examples: DataFrame,
    model_dir: str,
    settings: ForestSettings = FOREST,
    pre_save_hook: Callable[[SubForest], None] | None = None,
) -> Forest:
    """Fit a random forest on the training split, saving to or resuming from ``model_dir``."""
    train_df = examples.filter(in_split("train"))
    training_set = TrainingSet.of(train_df, "row_id")
    forest = fit_forest(
        REGRESSION, training_set, settings, model_dir, PREDICTORS, pre_save_hook
    )
    ranges_df = train_df.agg(
        *(F.array(F.min(name), F.max(name)).alias(name) for name in PREDICTORS)
    )
    Location(examples.sparkSession, model_dir).write_json_once(
        RANGES_FILE, ranges_df.first().asDict()
    )
    return forest


def _compute_r2_by_split(scored_df: DataFrame) -> DataFrame:
    """Compute ``r2`` per split for the forest and for linear baselines trained on the same rows."""
    split_moments = grouped_moments(scored_df, [*PREDICTORS, CHEST], by=["split_name"])
    train_stats = split_moments.get(("train",))
    models = {
        name: estimator(train_stats)
        for name, estimator in LINEAR_MODELS.items()
        if train_stats
    }
    linear_r2_df = create_small_df(
        scored_df.sparkSession,
        [
            (name, *split, models[name].r_squared(split_moments[split]))
            for name in models
            for split in split_moments
        ],
        "model_name string, split_name string, r2 double",
    )
    forest_r2_df = scored_df.groupBy("split_name").agg(
        F.lit("random_forest").alias("model_name"),
        metrics.r_squared(F.col(CHEST), F.col("predicted_chest")).alias("r2"),
    )
    return linear_r2_df.unionByName(forest_r2_df)


def run_size_prediction(
    measurements: DataFrame, output_dir: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Train and evaluate a random forest and return predictions for both splits.

    The model and evaluation reports are written to ``output_dir``.
    """
    examples = split_examples(measurements, settings.seed)
    forest = fit_size_forest(examples, f"{output_dir}/model", settings)

    predictions_df = forest(spread(examples)).drop("features", "label")
    scored_df = materialize(
        predictions_df.withColumnRenamed("score", "predicted_chest")
    )
    residual = F.col(CHEST) - F.col("predicted_chest")
    test_residuals_df = scored_df.filter(in_split("test")).select(
        residual.alias("residual")
    )
    reports = {
        "r_squared": _compute_r2_by_split(scored_df),
        "test_residuals": histograms(test_residuals_df, ["residual"]),
    }
    write_reports(measurements.sparkSession, output_dir, reports)
    return scored_df.select(
        "row_id",
        "split_name",
        CHEST,
        "shirt_size",
        "predicted_chest",
        shirt_size(F.col("gender_code"), F.col("predicted_chest")).alias(
            "predicted_size"
        ),
    )


def estimate_chests(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``predicted_chest`` using a saved size model, without retraining.

    ``df`` must contain the model's feature columns. The prediction is null where any feature is
    missing, non-finite or not positive.
    """
    forest = Forest.load(df.sparkSession, model_dir)
    features = [F.col(name).cast("double") for name in forest.feature_names]
    features_df = df.drop("predicted_chest").select(
        F.struct("*").alias("row"),
        all_of(is_finite(feature) & (feature > 0) for feature in features).alias(
            "is_measured"
        ),
        dense_vector(*map(F.zeroifnull, features)).alias("features"),
    )
    prediction = F.when(F.col("is_measured"), F.col("score"))
    return forest(features_df).select("row.*", prediction.alias("predicted_chest"))


def cross_validate(
    measurements: DataFrame, output_dir: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Return out-of-fold predictions and per-fold R-squared from ten-fold cross-validation.

    The mean and spread of R-squared across folds are written to ``output_dir``.
    """
    folds_df = consecutive_folds(
        materialize(_build_examples(measurements)), "row_id", VALIDATION_FOLDS
    )
    trials = validation.whole_fold_trials(folds_df, "row_id", VALIDATION_FOLDS)
    estimators = {"random_forest": partial(regression_forest, settings=settings)}
    scored_df = validation.held_out_scores(trials, estimators)

    r2 = metrics.r_squared(F.col(CHEST), F.col("score")).alias("fold_r2")
    fold_r2_df = materialize(scored_df.groupBy("fold_no").agg(r2))
    summary_df = fold_r2_df.agg(*validation.mean_and_spread("fold_r2")).toDF(
        "mean_r2", "spread"
    )
    write_reports(measurements.sparkSession, output_dir, {"r_squared": summary_df})
    return scored_df.join(F.broadcast(fold_r2_df), "fold_no").select(
        "row_id", "fold_no", CHEST, F.col("score").alias("predicted_chest"), "fold_r2"
    )


def search_forest_grid(
    measurements: DataFrame, grid: ForestGrid = FOREST_GRID
) -> DataFrame:
    """Compute the cross-validated R-squared for each combination of forest hyperparameters."""
    folds_df = consecutive_folds(
        materialize(_build_examples(measurements)), "row_id", SEARCH_FOLDS
    )
    trials = validation.whole_fold_trials(folds_df, "row_id", SEARCH_FOLDS)
    result_df = validation.search_forests(
        trials, grid, regression_forest, metrics.r_squared
    )
    return result_df.withColumnsRenamed(
        {"fold_scores": "fold_r2", "mean_score": "mean_r2"}
    )
