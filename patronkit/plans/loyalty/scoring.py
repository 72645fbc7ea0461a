"""Training, persistence and batch scoring for the loyalty random forest."""

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum
from patronkit.functions.vectors import dense_vector
from patronkit.models.classifiers import with_prediction
from patronkit.models.forests import (
    CLASSIFICATION,
    ReferenceScores,
    Forest,
    ForestSettings,
    SubForest,
    fit_forest,
)
from patronkit.models.training import TrainingSet
from patronkit.operators.sampling import holdout_split, in_split
from patronkit.plans.loyalty.shoppers import (
    FEATURES,
    assemble_features,
    clean_shoppers,
    encode_features,
    is_complete,
    is_in_valid_range,
)
from patronkit.runtime import materialize, spread

TEST_FRACTION = 0.2
FOREST = ForestSettings(tree_count=100, min_leaf_rows=3)


def split_examples(shoppers_df: DataFrame, seed: int) -> DataFrame:
    """Materialize cleaned shoppers as examples and assign a random 20% to the ``test`` split."""
    examples_df = materialize(spread(assemble_features(clean_shoppers(shoppers_df))))
    return holdout_split(examples_df, "row_id", TEST_FRACTION, seed)


def fit_loyalty_forest(
    examples_df: DataFrame,
    model_path: str,
    settings: ForestSettings = FOREST,
    pre_save_hook: Callable[[SubForest], None] | None = None,
) -> Forest:
    """Fit a forest on the balanced training split, saving to or resuming from ``model_path``."""
    train_df = settings.training_rows(
        examples_df.filter(in_split("train")), "row_id", balance=True
    )
    training_set = TrainingSet.of(train_df, "row_id")
    return fit_forest(
        CLASSIFICATION, training_set, settings, model_path, FEATURES, pre_save_hook
    )


def score_shoppers(shoppers_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``status``, ``score`` and ``prediction`` using a saved forest, without refitting.

    Accepts any DataFrame with the five shopper attributes and returns every row. Rows with missing
    values (``incomplete``) or out-of-range values (``impossible``) get a null score. All others
    are ``scored``, including outliers and shoppers with unknown membership.
    """
    forest, features_df = _prepare_scoring_inputs(
        shoppers_df.drop("score", "prediction"), model_path
    )
    return _select_scoring_output(
        with_prediction(forest(features_df)), ["score", "prediction"]
    )


def explain_shoppers(shoppers_df: DataFrame, model_path: str) -> DataFrame:
    """Add ``status`` and ``score`` as in ``score_shoppers``, plus feature contributions.

    The score is the forest's ``baseline`` plus a ``<feature>_effect`` for each feature.
    ``main_reason`` is the feature with the largest absolute effect (the first on a tie), or null
    if all effects are zero.
    """
    forest, features_df = _prepare_scoring_inputs(shoppers_df, model_path)
    effects = F.col("effects")
    abs_effects = F.transform("effects", lambda effect: F.abs(effect))
    max_abs_effect = F.array_max(abs_effects)
    top_feature = F.lit(list(forest.feature_names))[
        F.array_position(abs_effects, max_abs_effect) - 1
    ]
    output_cols = {
        "score": F.least(
            F.greatest(F.col("baseline") + array_sum(effects), F.lit(0)), F.lit(1)
        ),
        "baseline": F.col("baseline"),
        **{
            f"{name}_effect": effects[index]
            for index, name in enumerate(forest.feature_names)
        },
        "main_reason": F.when(max_abs_effect > 0, top_feature),
    }
    explained_df = forest.explain(
        features_df.withColumn("row", F.col("row").dropFields(*output_cols))
    )
    return _select_scoring_output(explained_df.withColumns(output_cols), output_cols)


def _prepare_scoring_inputs(
    shoppers_df: DataFrame, model_path: str
) -> tuple[Forest, DataFrame]:
    """Return the saved forest and each input ``row`` struct with ``status`` and ``features``."""
    forest = Forest.load(shoppers_df.sparkSession, model_path)
    feature_exprs = encode_features()
    if not forest.feature_names or not feature_exprs.keys() >= set(
        forest.feature_names
    ):
        raise ValueError(
            f"{model_path} is no forest of shoppers; it takes {forest.feature_names}"
        )

    status = F.when(~is_complete(), "incomplete").when(
        ~is_in_valid_range(), "impossible"
    )
    features = dense_vector(
        *(F.zeroifnull(feature_exprs[name]) for name in forest.feature_names)
    )
    return forest, shoppers_df.drop("status").select(
        F.struct("*").alias("row"),
        status.otherwise("scored").alias("status"),
        features.alias("features"),
    )


def _select_scoring_output(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    is_scored = F.col("status") == "scored"
    return df.select(
        "row.*", "status", *(F.when(is_scored, F.col(c)).alias(c) for c in columns)
    )


def train_and_score(
    shoppers_df: DataFrame, model_path: str, settings: ForestSettings = FOREST
) -> DataFrame:
    """Train and save a forest in a new directory, then reload it and score every shopper.

    Test rows also get ``score_before_saving`` to verify that the save/load round trip is lossless.
    """
    examples_df = split_examples(shoppers_df, settings.seed)
    reference_scores = ReferenceScores(examples_df.filter(in_split("test")), "row_id")
    forest = fit_loyalty_forest(examples_df, model_path, settings, reference_scores)
    pre_save_df = reference_scores.scores(forest.mean_label).toDF(
        "row_id", "score_before_saving"
    )
    splits_df = examples_df.select("row_id", "split_name").join(
        pre_save_df, "row_id", "left"
    )
    return (
        score_shoppers(spread(shoppers_df), model_path)
        .join(splits_df, "row_id", "left")
        .select(
            "row_id",
            F.col("loyalty").cast("int").alias("label"),
            "status",
            "split_name",
            "score",
            "prediction",
            "score_before_saving",
        )
    )
