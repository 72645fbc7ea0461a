"""Recommend shirt sizes using a saved random forest model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import all_of
from patronkit.locations import Location
from patronkit.models.forests import ReferenceScores, ForestSettings
from patronkit.operators.sampling import in_split
from patronkit.plans.sizing.bodies import CHEST, gender_code, shirt_size
from patronkit.plans.sizing.prediction import (
    FOREST,
    RANGES_FILE,
    estimate_chests,
    fit_size_forest,
    split_examples,
)
from patronkit.runtime import spread


def recommend_sizes(df: DataFrame, model_dir: str) -> DataFrame:
    """Add ``status``, ``predicted_chest`` and ``predicted_size`` without retraining the model.

    ``df`` must have sex, weight and stature columns. All rows are returned, and those missing any
    of these values are marked ``unmeasured``. Rows with a weight or height outside the training
    range are marked ``out_of_range``, because a random forest cannot extrapolate: a toddler would
    get the size of the smallest child in the training data. Only the remaining rows, marked
    ``sized``, receive predictions.
    """
    feature_ranges = Location(df.sparkSession, model_dir).read_json(RANGES_FILE)
    if feature_ranges is None:
        raise FileNotFoundError(f"{model_dir} holds no finished size model")

    predicted_chest = F.col("predicted_chest")
    is_measured = predicted_chest.isNotNull() & (F.col("sex") > 0)
    is_in_range = all_of(
        F.col(name).between(*map(F.lit, bounds))
        for name, bounds in feature_ranges.items()
    )
    is_valid = is_measured & is_in_range
    status = (
        F.when(is_valid, "sized")
        .when(is_measured, "out_of_range")
        .otherwise("unmeasured")
    )
    return estimate_chests(df, model_dir).withColumns(
        {
            "status": status,
            "predicted_chest": F.when(is_valid, predicted_chest),
            "predicted_size": F.when(
                is_valid, shirt_size(gender_code(), predicted_chest)
            ),
        }
    )


def train_and_predict_sizes(
    measurements: DataFrame, model_dir: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Train a model and save it to a new directory, then reload it and score all rows.

    Test rows also include ``chest_before_saving``, which can be used to verify that the save/load
    round trip preserves predictions.
    """
    examples = split_examples(measurements, settings.seed)
    reference_scores = ReferenceScores(examples.filter(in_split("test")), "row_id")
    forest = fit_size_forest(examples, model_dir, settings, reference_scores)
    pre_save_df = reference_scores.scores(forest.mean_label).toDF(
        "row_id", "chest_before_saving"
    )
    reference_df = examples.select("row_id", "split_name").join(
        pre_save_df, "row_id", "left"
    )
    return (
        recommend_sizes(spread(measurements), model_dir)
        .join(reference_df, "row_id", "left")
        .select(
            "row_id",
            "status",
            "split_name",
            F.nullifzero(CHEST).alias(CHEST),
            "predicted_chest",
            "predicted_size",
            "chest_before_saving",
        )
    )
