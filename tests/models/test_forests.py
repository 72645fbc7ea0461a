import json
import pickle
import shutil
import tracemalloc
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from patronkit import runtime
from patronkit.models import forests, tree_growth, tree_nodes
from patronkit.models.forests import (
    CLASSIFICATION,
    REGRESSION,
    ReferenceScores,
    Forest,
    fit_forest,
)
from patronkit.models.metrics import r_squared
from patronkit.models.training import TrainingSet
from patronkit.models.tree_nodes import Pruning, TreeNodes
from patronkit.models.tree_splits import SplitRules
from patronkit.operators.blocks import to_arrow
from patronkit.runtime import create_small_df
from tests.builders import SMALL_FOREST_SETTINGS, sparse_frame, vector_frame

FEATURES = np.random.default_rng(3).normal(size=(200, 3)).round(1)
SETTINGS = replace(SMALL_FOREST_SETTINGS, tree_count=6, max_depth=5, trees_per_grove=2)
LABEL_EXPR = "int(sin(id) + features[0] > features[1])"


@pytest.fixture(scope="module")
def examples(spark):
    return vector_frame(spark, FEATURES, "features").withColumn(
        "label", F.expr(LABEL_EXPR)
    )


@pytest.fixture(scope="module")
def train(examples):
    return TrainingSet.of(examples, "id")


@pytest.fixture(scope="module")
def deep_forest(train):
    return fit_forest(REGRESSION, train, SETTINGS)


def scores(scored_df, column="score"):
    return np.array([row[column] for row in scored_df.orderBy("id").collect()])


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_handcrafted_trees_give_expected_results_for_each_pruning(spark):
    schema = """tree_no int, node_no int, row_count bigint, value double, feature int,
                threshold double, left int, right int, gain double"""
    nodes = [
        (0, 0, 10, 5.0, 0, 0.0, 1, 4, 6.0),
        (0, 1, 6, 3.0, 1, 1.0, 2, 3, 2.0),
        (0, 2, 3, 2.0, -1, None, -1, -1, -1.0),
        (0, 3, 3, 4.0, -1, None, -1, -1, -1.0),
        (0, 4, 4, 8.0, -1, None, -1, -1, -1.0),
        (1, 0, 10, 100.0, -1, None, -1, -1, -1.0),
    ]
    trees = TreeNodes(create_small_df(spark, nodes, schema), [5, 1], width=2)
    prunings = [
        Pruning(*args)
        for args in [(1, 9, 2), (1, 1, 2), (1, 9, 6), (1, 9, 7), (2, 0, 2)]
    ]
    df = sparse_frame(spark, np.array([[0.0, 1.0], [0.0, 1.5], [0.5, 0.0]]))
    assert scores(trees.with_votes(df, prunings, "votes"), "votes").tolist() == [
        [2, 3, 2, 3, 105],
        [4, 3, 4, 3, 105],
        [8, 8, 8, 8, 105],
    ]
    effects_df = trees.with_effects(df, Pruning(2, 9, 2), "effects")
    assert scores(effects_df, "effects").tolist() == [
        [-2, -1, 105],
        [-2, 1, 105],
        [3, 0, 105],
    ]
    assert trees.gains(2).tolist() == [[6, 2], [0, 0]] and trees.gains(7)[
        0
    ].tolist() == [6, 0]


@pytest.mark.parametrize("page_values", [tree_nodes.PAGE_VALUES, 9 * 29])
def test_pruned_scores_match_naive_traversal(
    examples, deep_forest, monkeypatch, page_values
):
    nodes = {row[:2]: row for row in deep_forest.nodes.table.collect()}

    def predict(tree_no, features, pruning):
        node = nodes[tree_no, 0]
        for _ in range(pruning.max_depth):
            if node.feature >= 0 and node.row_count >= pruning.min_split_rows:
                goes_left = features[node.feature] <= node.threshold
                node = nodes[tree_no, node.left if goes_left else node.right]
        return node.value

    monkeypatch.setattr(tree_nodes, "PAGE_VALUES", page_values)
    prunings = [Pruning(*args) for args in product((1, 3, 6), (0, 2, 5), (2, 30))]
    expected = [
        [
            np.mean([predict(tree, row, p) for tree in range(p.tree_count)])
            for p in prunings
        ]
        for row in FEATURES
    ]
    assert np.allclose(
        scores(deep_forest.pruned_scores(examples, prunings), "scores"), expected
    )


@pytest.mark.parametrize("page_values", [tree_nodes.PAGE_VALUES, 4 * 71])
def test_contributions_match_naive_traversal(
    examples, deep_forest, monkeypatch, page_values
):
    nodes = {row[:2]: row for row in deep_forest.nodes.table.collect()}
    expected = np.zeros_like(FEATURES)
    for (features, contributions), tree_no in product(
        zip(FEATURES, expected), range(6)
    ):
        node = nodes[tree_no, 0]
        while node.feature >= 0 and node.row_count >= 30:
            goes_left = features[node.feature] <= node.threshold
            parent = node
            node = nodes[tree_no, node.left if goes_left else node.right]
            contributions[parent.feature] += (node.value - parent.value) / 6

    forest = replace(deep_forest, settings=replace(SETTINGS, min_split_rows=30))
    predictions = scores(forest(examples))
    monkeypatch.setattr(tree_nodes, "PAGE_VALUES", page_values)
    explained_df = forest.explain(examples)
    assert np.allclose(scores(explained_df, "effects"), expected)
    assert np.allclose(
        scores(explained_df, "baseline") + expected.sum(axis=1), predictions
    )


def test_depth_pruning_matches_training_with_same_max_depth(
    examples, train, deep_forest
):
    shallow_forest = fit_forest(REGRESSION, train, replace(SETTINGS, max_depth=2))
    pruned_df = deep_forest.pruned_scores(examples, [Pruning(6, 2, 2)])
    assert np.allclose(
        scores(pruned_df, "scores")[:, 0], scores(shallow_forest(examples))
    )
    with pytest.raises(ValueError, match="deeper"):
        shallow_forest.pruned_scores(examples, [Pruning(6, 3, 2)])


@pytest.mark.parametrize("task", [CLASSIFICATION, REGRESSION])
def test_copied_forest_matches_mllib_scores(spark, examples, train, tmp_path, task):
    reference = ReferenceScores(examples, "id")
    importances = []

    def record_reference(model):
        reference(model)
        importances.extend(tree.featureImportances.toArray() for tree in model.trees)

    fit_forest(
        task, train, SETTINGS, f"{tmp_path}/first", ["a", "b", "c"], record_reference
    )
    loaded = Forest.load(
        spark, str(shutil.copytree(tmp_path / "first", tmp_path / "copy"))
    )
    assert (loaded.settings, loaded.feature_names) == (SETTINGS, ["a", "b", "c"])
    assert np.allclose(
        scores(loaded(examples)), scores(reference.scores(0.0)), rtol=0, atol=1e-12
    )
    assert np.allclose(
        loaded.tree_importances().sum(axis=0), np.sum(importances, axis=0)
    )


def test_interrupted_fit_resumes(
    spark, examples, train, deep_forest, tmp_path, monkeypatch
):
    def fail_after_first_batch(model):
        trained.append(model)
        if len(trained) > 1:
            raise OSError("the job stopped here")

    monkeypatch.setattr(runtime, "CONCURRENT_JOBS", 1)
    trained, resumed, path = [], [], str(tmp_path)
    with pytest.raises(OSError, match="stopped here"):
        fit_forest(
            REGRESSION, train, SETTINGS, path, before_saving=fail_after_first_batch
        )
    with pytest.raises(FileNotFoundError, match="no finished forest"):
        Forest.load(spark, path)

    # Simulate a partially written tree batch left behind by a crash.
    (partial_dir := tmp_path / "groves/first_tree=2/attempt-0/data").mkdir(parents=True)
    (partial_dir / "part-0.parquet").write_text("cut off")
    same_data = TrainingSet.of(examples.repartition(3), "id")
    for _ in range(2):
        forest = fit_forest(
            REGRESSION, same_data, SETTINGS, path, before_saving=resumed.append
        )
    assert len(resumed) == 2
    assert scores(forest(examples)).tolist() == scores(deep_forest(examples)).tolist()

    changed_data = TrainingSet.of(
        examples.withColumn("label", 1 - F.col("label")), "id"
    )
    for training_set, settings in [
        (changed_data, SETTINGS),
        (train, replace(SETTINGS, seed=1)),
    ]:
        with pytest.raises(ValueError, match="other rows or settings"):
            fit_forest(REGRESSION, training_set, settings, path)


def test_larger_trees_use_smaller_batches_and_preserve_tree_count():
    settings = replace(SETTINGS, tree_count=7, max_depth=30, trees_per_grove=5)
    sizes = [
        [len(batch) for batch in settings.groves(n_rows)]
        for n_rows in (100, 150_000, 10**9)
    ]
    assert sizes == [[5, 2], [3, 3, 1], [1] * 7]


def test_job_count_does_not_increase_with_tree_depth(spark, train):
    def count_jobs(depth):
        spark.sparkContext.setJobGroup(f"depth {depth}", "growing")
        try:
            fit_forest(
                REGRESSION, train, replace(SETTINGS, tree_count=2, max_depth=depth)
            )
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(
            spark.sparkContext.statusTracker().getJobIdsForGroup(f"depth {depth}")
        )

    assert 0 < count_jobs(30) <= count_jobs(1)


@pytest.mark.parametrize("task", [CLASSIFICATION, REGRESSION])
def test_distributed_training_matches_single_task_training(train, monkeypatch, task):
    def fit_nodes():
        nodes_df = fit_forest(task, train, settings).nodes.table
        return nodes_df.toPandas().sort_values(["tree_no", "node_no"]).to_numpy()

    settings = replace(SETTINGS, tree_count=3, trees_per_grove=3, max_depth=7)
    binned = tree_growth.BinnedRows.of(train, settings.split_candidates, settings.seed)
    monkeypatch.setattr(tree_growth.BinnedRows, "of", lambda *_: binned)
    expected = fit_nodes()
    monkeypatch.setattr(tree_growth, "TASK_ROWS", 60)
    assert len(expected) > 60 and np.array_equal(fit_nodes(), expected, equal_nan=True)


def test_loads_forest_saved_in_legacy_mllib_format(spark, examples, train, tmp_path):
    settings = replace(SETTINGS, tree_count=2)
    fit_forest(REGRESSION, train, settings, f"{tmp_path}/new")
    model = RandomForestRegressor(**settings.parameters(range(2))).fit(train.rows)
    model.save(f"{tmp_path}/old/groves/first_tree=0/attempt-0")
    record = {
        "path": "groves/first_tree=0/attempt-0",
        "tree_sizes": [tree.numNodes for tree in model.trees],
    }
    manifest = json.loads((tmp_path / "new/manifest.json").read_text()) | {
        "groves": [record]
    }
    (tmp_path / "old/manifest.json").write_text(json.dumps(manifest))

    reference = ReferenceScores(examples, "id")
    reference(model)
    loaded = Forest.load(spark, f"{tmp_path}/old")
    assert np.allclose(
        scores(loaded(examples)), scores(reference.scores(0.0)), rtol=0, atol=1e-12
    )


def test_rows_in_same_bins_share_one_traversal(deep_forest, monkeypatch):
    (page,) = deep_forest.nodes._pages([SETTINGS.pruning])
    expected = page.votes(to_arrow(FEATURES))
    find_leaves = page._leaves
    sizes = []
    monkeypatch.setattr(
        page, "_leaves", lambda rows: sizes.append(len(rows)) or find_leaves(rows)
    )
    votes = page.votes(to_arrow(np.tile(FEATURES, (5, 1))))
    assert (votes == np.tile(expected, (5, 1))).all() and sum(sizes) <= len(FEATURES)


def test_histograms_do_not_copy_statistics_per_feature():
    rng = np.random.default_rng(4)
    rules = SplitRules(12, 12, 32, 30, 1, 1.0)
    bins = rng.integers(32, size=(10_000, 12), dtype="u1")
    stats = rng.random((2, 10_000))
    rows = np.arange(10_000)
    features = rules.features(np.zeros(2, "u8"))
    nodes = rows // 5000
    actual, peak = measure_peak_memory(
        lambda: rules.histograms(bins, stats, rows, nodes, features)
    )
    expected = [
        [0, *np.bincount(column[nodes == node], weights[nodes == node])[1:]]
        for weights, node, column in product(stats, (0, 1), bins.T)
    ]
    assert np.allclose(actual.ravel(), np.ravel(expected)) and peak < 8 * bins.size


def test_large_inputs_traverse_trees_in_batches(deep_forest, monkeypatch):
    (page,) = deep_forest.nodes._pages([SETTINGS.pruning])
    expected = page._leaves(FEATURES)
    descend = page._descend
    batch_sizes = []
    monkeypatch.setattr(tree_nodes, "_PATHS_PER_WALK", 4 * len(FEATURES))
    monkeypatch.setattr(
        page, "_descend", lambda *a: batch_sizes.append(len(a[0])) or descend(*a)
    )
    assert (page._leaves(FEATURES) == expected).all() and batch_sizes == [4, 2]


def test_driver_holds_only_compressed_pages(spark):
    # Build 100 synthetic trees, each a chain of splits whose left children are leaves.
    nodes_df = spark.range(100 * 2001).selectExpr(
        "int(id div 2001) AS tree_no",
        "int(id % 2001) AS node_no",
        "2L AS row_count",
        "double(node_no) AS value",
        "if(node_no % 2 = 0 AND node_no < 2000, 0, -1) AS feature",
        "double(node_no) AS threshold",
        "if(feature < 0, -1, node_no + 1) AS `left`",
        "if(feature < 0, -1, node_no + 2) AS `right`",
        "0D AS gain",
    )
    trees = TreeNodes(nodes_df, [2001] * 100, width=1)
    (page,), peak = measure_peak_memory(
        lambda: list(trees._pages([Pruning(100, 2000, 2)]))
    )
    assert page.votes(to_arrow(np.array([[3.0], [9999.0]]))).tolist() == [
        [500],
        [200_000],
    ]
    assert peak < 24 * 100 * 2001


def test_batch_of_small_trees_uses_one_task_and_one_write(train, tmp_path, monkeypatch):
    paths, write = [], DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *a: paths.append(a[1]) or write(*a)
    )
    settings = replace(SETTINGS, tree_count=25, trees_per_grove=25)
    forest = fit_forest(REGRESSION, train, settings, str(tmp_path))
    assert len(paths) == len(list(tmp_path.rglob("part-*.parquet"))) == 1
    assert forest.nodes.table.select("tree_no").distinct().count() == 25


def make_term_training_set(spark, build_df):
    rng = np.random.default_rng(6)
    matrix = rng.random((400, 200)) * (rng.random((400, 200)) < 4 / np.arange(4, 204))
    matrix[5] = 0
    df = build_df(spark, matrix, "features").withColumn(
        "label", F.expr("int(sin(id) > 0)")
    )
    return TrainingSet.of(df, "id")


def train_and_collect_nodes(train):
    settings = replace(SETTINGS, tree_count=2, max_depth=8)
    nodes_df = fit_forest(CLASSIFICATION, train, settings).nodes.table
    return nodes_df.toPandas().sort_values(["tree_no", "node_no"]).to_numpy()


def test_sparse_input_stays_sparse_and_yields_same_trees_as_dense(spark):
    dense = make_term_training_set(spark, vector_frame)
    sparse = make_term_training_set(spark, sparse_frame)
    expected = train_and_collect_nodes(dense)
    assert len(expected) > 40 and np.array_equal(
        train_and_collect_nodes(sparse), expected, equal_nan=True
    )
    bins, *_ = tree_growth._unpack_block(
        tree_growth.BinnedRows.of(sparse, 32, 0).blocks.first().block
    )
    assert len(pickle.dumps(bins)) < sparse.size * sparse.width / 3


def test_sparse_task_size_depends_on_bytes_not_feature_count(spark, monkeypatch):
    train = make_term_training_set(spark, sparse_frame)
    binned = tree_growth.BinnedRows.of(train, SETTINGS.split_candidates, SETTINGS.seed)
    scans, scan = [], tree_growth.summarise
    monkeypatch.setattr(tree_growth.BinnedRows, "of", lambda *_: binned)
    monkeypatch.setattr(
        tree_growth, "summarise", lambda *a, **k: scans.append(1) or scan(*a, **k)
    )
    monkeypatch.setattr(tree_growth, "TASK_CODES", train.size * train.width // 2)
    expected = train_and_collect_nodes(train)
    assert not scans
    monkeypatch.setattr(tree_growth, "TASK_ROWS", 250)
    assert (
        np.array_equal(train_and_collect_nodes(train), expected, equal_nan=True)
        and scans
    )


def test_mllib_trains_full_batches_when_feature_count_is_low(train, monkeypatch):
    monkeypatch.setattr(forests, "GROVE_NODES", 200)
    settings = replace(SETTINGS, max_depth=30, split_candidates=2, trees_per_grove=6)
    models = []
    fit_forest(REGRESSION, train, settings, before_saving=models.append)
    assert [model.getNumTrees for model in models] == [6] and models[
        0
    ].totalNumNodes <= 200


def test_votes_are_cached_across_batches_within_task(deep_forest):
    (page,) = deep_forest.nodes._pages([SETTINGS.pruning])
    expected = np.vstack(list(map(page._votes, page._walks(to_arrow(FEATURES)))))
    assert (page.votes(to_arrow(FEATURES[:50])) == expected[:50]).all()
    assert (page.votes(to_arrow(FEATURES)) == expected).all()
    page._leaves = lambda _: pytest.fail("these rows have been walked")
    assert (page.votes(to_arrow(FEATURES[::-1])) == expected[::-1]).all()
