from dataclasses import replace

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from patronkit import runtime
from patronkit.models.classifiers import classify, standard_learners, train_classifier
from patronkit.models.forests import (
    classification_forest,
    mean_importances,
    regression_forest,
)
from patronkit.models.training import TrainingSet
from patronkit.models.tree_nodes import Pruning
from patronkit.operators.blocks import with_ml_vectors
from tests.builders import SMALL_FOREST_SETTINGS, vector_frame


def make_separable_dataset(spark, df_factory=vector_frame):
    """Build a binary classification dataset where only the first feature is informative."""
    features = np.random.default_rng(13).normal(size=(400, 3))
    features[1::2, 0] += 5
    return df_factory(spark, features, "features").withColumns(
        {"label": F.expr("int(id % 2)"), "fold_no": F.expr("int(id div 200) + 1")}
    )


def test_single_class_produces_constant_score(spark):
    examples = make_separable_dataset(spark).where("label = 1")
    train = TrainingSet.of(examples, "id")
    for learner in standard_learners(SMALL_FOREST_SETTINGS).values():
        scored = classify(train_classifier(learner, train), examples)
        assert scored.select("score", "prediction").distinct().collect() == [(1.0, 1)]


def test_forest_is_independent_of_input_order_and_parallelism(spark, monkeypatch):
    def fit_and_score(examples):
        settings = replace(SMALL_FOREST_SETTINGS, max_depth=30, trees_per_grove=4)
        train = settings.training_rows(
            examples.where("label = 0 OR id < 200"), "id", balance=True
        )
        forest = classification_forest(TrainingSet.of(train, "id"), settings)
        return dict(classify(forest, examples).select("id", "score").collect())

    noisy_examples = make_separable_dataset(spark).withColumn(
        "label", F.expr("int(id % 2 = 1 AND id % 7 > 0)")
    )
    baseline = fit_and_score(noisy_examples)
    monkeypatch.setattr(SparkContext, "defaultParallelism", 13)
    monkeypatch.setattr(runtime, "CONCURRENT_JOBS", 1)
    assert (
        fit_and_score(noisy_examples.repartition(7)) == baseline
        and len(set(baseline.values())) > 5
    )


def test_subforests_combine_into_one_forest(spark):
    examples = make_separable_dataset(spark)
    train = TrainingSet.of(examples, "id")
    vector_df = with_ml_vectors(examples, "features")
    forest = classification_forest(
        train, replace(SMALL_FOREST_SETTINGS, trees_per_grove=4)
    )
    tree_importances = forest.tree_importances()
    importances = mean_importances(tree_importances)
    assert tree_importances.shape == (10, 3) and importances.argmax() == 0
    assert np.allclose(
        importances, tree_importances.mean(axis=0)
    ) and importances.sum() == pytest.approx(1)

    first_subforest = classification_forest(
        train, replace(SMALL_FOREST_SETTINGS, tree_count=4)
    )
    pruned_scores = forest.pruned_scores(vector_df, [Pruning(4, 4, 2)]).selectExpr(
        "id", "scores[0]"
    )
    assert dict(pruned_scores.collect()) == dict(
        first_subforest(vector_df).select("id", "score").collect()
    )


def test_single_tree_matches_subforest_without_sampling(spark):
    examples = make_separable_dataset(spark).withColumn(
        "label", F.expr("features[0] + sin(id)")
    )
    train = TrainingSet.of(examples, "id")
    vector_df = with_ml_vectors(examples, "features")
    settings = replace(SMALL_FOREST_SETTINGS, use_bootstrap=False)
    (trees,) = settings.groves(train.size)
    estimator = RandomForestRegressor(
        featureSubsetStrategy="all", **settings.parameters(trees)
    )
    reference = estimator.fit(train.rows)
    forest = regression_forest(train, settings)

    expected = dict(reference.transform(vector_df).select("id", "prediction").collect())
    assert dict(forest(vector_df).select("id", "score").collect()) == pytest.approx(
        expected
    )
    tree_importances = forest.tree_importances()
    assert len(tree_importances) == len(trees) and np.allclose(
        tree_importances, reference.featureImportances.toArray()
    )


def test_forest_trains_on_capped_sample_and_scores_all_rows(spark):
    examples = make_separable_dataset(spark)
    settings = replace(SMALL_FOREST_SETTINGS, max_training_rows=60)
    train = TrainingSet.of(settings.training_rows(examples, "id"), "id")
    scored = classify(classification_forest(train, settings), examples).toPandas()
    assert (train.size, len(scored)) == (60, 400)
    assert (scored.prediction == scored.label).mean() > 0.95


def test_regression_trees_train_on_all_rows_regardless_of_row_limit(spark):
    examples = vector_frame(spark, np.arange(30.0)[:, None], "features")
    examples = examples.withColumn("label", F.expr("double(id % 2)"))
    settings = replace(
        SMALL_FOREST_SETTINGS, max_training_rows=10, max_depth=30, use_bootstrap=False
    )

    # A fully grown tree reproduces its training labels exactly.
    forest = regression_forest(TrainingSet.of(examples, "id"), settings)
    first_tree_scores = forest.pruned_scores(examples, [Pruning(1, 30, 2)])
    assert [row.scores == [row.label] for row in first_tree_scores.collect()] == [
        True
    ] * 30
