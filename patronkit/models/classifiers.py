"""The four binary classifiers that every study compares, behind a common interface.

A learner takes a training set and returns a scorer. A scorer adds ``score`` to rows that have MLlib
``features``; a score above 0.5 predicts label 1.
"""

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    NaiveBayes,
    ProbabilisticClassificationModel,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag, sigmoid
from patronkit.models.forests import ForestSettings, classification_forest
from patronkit.models.svm import fit_linear_svm
from patronkit.models.training import TrainingSet
from patronkit.operators.blocks import (
    to_arrow_compatible,
    map_batches,
    read_vectors,
    with_ml_vectors,
)

Scorer = Callable[[DataFrame], DataFrame]
Learner = Callable[[TrainingSet], Scorer]

# Predictions converge long before coefficients do, so prediction-only fits use a looser tolerance.
PREDICTION_TOLERANCE = 1e-5


def fit_logistic(
    train: TrainingSet, c: float = 1.0, tolerance: float = 1e-10
) -> LogisticRegressionModel:
    """Fit L2-regularised logistic regression without feature standardisation.

    Minimises ``c`` times the summed log loss plus half the squared L2 norm of the coefficients.
    """
    estimator = LogisticRegression(
        family="binomial",
        regParam=1 / (c * train.size),
        standardization=False,
        tol=tolerance,
    )
    return estimator.fit(train.rows)


def _predict_probabilities(
    model: ProbabilisticClassificationModel, examples: DataFrame
) -> DataFrame:
    score = vector_to_array("probability")[1].alias("score")
    return model.transform(examples).select(*examples.columns, score)


def logistic(train: TrainingSet) -> Scorer:
    """Fit logistic regression with C = 1 and return its scorer."""
    return partial(
        _predict_probabilities, fit_logistic(train, tolerance=PREDICTION_TOLERANCE)
    )


def gaussian_nb(train: TrainingSet) -> Scorer:
    """Fit Gaussian naive Bayes and return its scorer."""
    return partial(
        _predict_probabilities, NaiveBayes(modelType="gaussian").fit(train.rows)
    )


def linear_svm(train: TrainingSet) -> Scorer:
    """Fit a linear SVM with C = 1 and return a scorer that applies a sigmoid to the margin."""
    model = fit_linear_svm(train, tolerance=PREDICTION_TOLERANCE)
    coefficients = model.coefficients
    intercept = model.intercept

    def scorer(examples: DataFrame) -> DataFrame:
        margin = map_batches(
            to_arrow_compatible(examples, "features"),
            lambda batch: read_vectors(batch) @ coefficients + intercept,
            "double",
        )
        return examples.withColumn("score", sigmoid(margin))

    return scorer


def standard_learners(forest_settings: ForestSettings) -> dict[str, Learner]:
    """Return the four learners keyed by name, slowest first."""
    return {
        "random_forest": partial(classification_forest, settings=forest_settings),
        "linear_svm": linear_svm,
        "logistic": logistic,
        "gaussian_nb": gaussian_nb,
    }


def train_classifier(learner: Learner, train: TrainingSet) -> Scorer:
    """Train a scorer, falling back to the positive-class rate for a degenerate training set."""
    if train.is_learnable:
        return learner(train)
    return lambda examples: examples.withColumn("score", F.lit(float(train.mean_label)))


def with_prediction(scored_df: DataFrame) -> DataFrame:
    """Add ``prediction``: 1 where ``score`` exceeds 0.5, else 0."""
    return scored_df.withColumn("prediction", flag(F.col("score") > 0.5))


def classify(scorer: Scorer, examples: DataFrame) -> DataFrame:
    """Score the examples, replacing non-MLlib ``features`` with ``score`` and ``prediction``."""
    return with_prediction(scorer(with_ml_vectors(examples, "features"))).drop(
        "features"
    )
