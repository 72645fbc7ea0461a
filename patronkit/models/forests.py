"""Random forests, trained in sub-forests of a few trees ("groves") and persisted to a directory.

::

    recipe.json                        fit config: settings, feature names and data fingerprint
    groves/first_tree=0/attempt-.../   one sub-forest's node table
    groves/first_tree=0/grove.json     the committed attempt and its tree sizes
    manifest.json                      the fit config and all sub-forests; written last

Tasks train and write the trees, so driver memory doesn't depend on tree size, and a resumed fit
trains only the missing sub-forests. Every tree samples from all training rows. Sub-forests and
their seeds depend only on the settings and the data, so results are reproducible on any cluster.
"""

import json
import logging
import math
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
from pyspark.ml.classification import RandomForestClassificationModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum, constant
from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.locations import Location, TemporaryFolder
from patronkit.models.training import TrainingSet
from patronkit.models.tree_growth import BinnedRows, TreeGrower
from patronkit.models.tree_nodes import NODE_COLUMNS, Pruning, TreeNodes
from patronkit.models.tree_splits import SplitRules
from patronkit.operators.blocks import with_ml_vectors
from patronkit.operators.oversampling import oversample_minority
from patronkit.operators.sampling import sample_at_most
from patronkit.runtime import (
    CONCURRENT_JOBS,
    run_in_parallel,
    materialize,
    scratch_path,
    get_shared_folder,
    create_small_df,
)

log = logging.getLogger(__name__)

SubForest = RandomForestClassificationModel | RandomForestRegressionModel

CLASSIFICATION = "classification"
REGRESSION = "regression"
# MLlib uses 32-bit node ids, so larger depth limits are capped at this value.
MAX_TREE_DEPTH = 30
LEVELS_PER_CHECKPOINT = 5
# Node limit per MLlib model. Large trees are passed in smaller batches, down to a single tree.
GROVE_NODES = 1_000_000

RECIPE = "recipe.json"
MANIFEST = "manifest.json"
GROVE_RECORD = "grove.json"
_MLLIB_MODELS = {
    CLASSIFICATION: RandomForestClassificationModel,
    REGRESSION: RandomForestRegressionModel,
}
_MLLIB_NODE_SCHEMA = """
    first_tree int, treeID int, nodeData struct<
        id: int, prediction: double, impurityStats: array<double>, rawCount: bigint, gain: double,
        leftChild: int, rightChild: int,
        split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>
"""

_subforest_fit_semaphore = threading.BoundedSemaphore(CONCURRENT_JOBS)
_subforest_memory_semaphore = threading.BoundedSemaphore(2)


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    A split requires at least ``min_split_rows`` in the node and ``min_leaf_rows`` in each child.
    ``max_training_rows`` caps the labelled rows that ``training_rows`` samples for a classifier
    that then scores every row. Regressions and feature importance reports train on all rows.
    """

    tree_count: int = 100
    max_depth: int = MAX_TREE_DEPTH
    min_leaf_rows: int = 1
    min_split_rows: int = 2
    use_bootstrap: bool = True
    split_candidates: int = 32
    max_training_rows: int = 100_000
    trees_per_grove: int = 25
    seed: int = DEFAULT_SEED

    def __post_init__(self) -> None:
        if self.min_leaf_rows < 1 or self.split_candidates < 2:
            raise ValueError(
                "a forest needs a row in each leaf, and two or more split candidates"
            )

    def training_rows(
        self, examples: DataFrame, key: str, balance: bool = False
    ) -> DataFrame:
        """Sample the training rows, adding synthetic minority-class rows if ``balance`` is set."""
        sampled_df = sample_at_most(examples, key, self.max_training_rows, self.seed)
        return (
            oversample_minority(sampled_df, key, self.seed) if balance else sampled_df
        )

    def groves(self, rows: int, width: int = MAX_TREE_DEPTH) -> list[range]:
        """Split tree ids into batches small enough for MLlib to load, given the training row count.

        The feature count ``width`` also bounds tree size: each leaf has a distinct bin combination.
        """
        bin_combinations = self.split_candidates ** min(width, MAX_TREE_DEPTH)
        max_nodes = 2 * min(
            rows // self.min_leaf_rows + 1, 2**self.max_depth, bin_combinations
        )
        batch_size = min(max(GROVE_NODES // max_nodes, 1), self.trees_per_grove)
        tree_ids = range(self.tree_count)
        return [
            tree_ids[start : start + batch_size] for start in tree_ids[::batch_size]
        ]

    def parameters(self, tree_ids: range) -> dict[str, object]:
        """Return the MLlib parameters for one sub-forest."""
        return {
            "numTrees": len(tree_ids),
            "maxDepth": min(self.max_depth, MAX_TREE_DEPTH),
            "minInstancesPerNode": self.min_leaf_rows,
            "bootstrap": self.use_bootstrap,
            "maxBins": self.split_candidates,
            "seed": np.random.SeedSequence([self.seed, tree_ids.start])
            .generate_state(1)
            .item(),
            # Cache each row's node id to avoid resending all trees to the tasks at every level.
            "cacheNodeIds": True,
            "checkpointInterval": LEVELS_PER_CHECKPOINT,
        }

    @property
    def pruning(self) -> Pruning:
        """The pruning configuration that matches these settings."""
        return Pruning(self.tree_count, self.max_depth, self.min_split_rows)

    def covers(self, pruning: Pruning) -> bool:
        """Return whether a forest with these settings has every node that ``pruning`` retains."""
        return (
            pruning.tree_count <= self.tree_count
            and min(pruning.max_depth, MAX_TREE_DEPTH) <= self.max_depth
        )


@dataclass(frozen=True)
class Forest:
    """A fitted forest. If trained on degenerate data, it has no nodes and predicts the mean label."""

    nodes: TreeNodes | None
    settings: ForestSettings
    feature_names: Sequence[str]
    width: int
    least_label: float
    greatest_label: float
    mean_label: float

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Forest":
        """Load a saved forest lazily. Raise ``FileNotFoundError`` if its fit is incomplete."""
        manifest = Location(spark, folder).read_json(MANIFEST)
        if manifest is None:
            raise FileNotFoundError(f"{folder} holds no finished forest")
        config = manifest["recipe"]
        subforests = manifest["groves"]
        nodes = None
        if subforests:
            nodes_df = _read_node_table(spark, folder, subforests, config["task"])
            tree_sizes = [
                size for subforest in subforests for size in subforest["tree_sizes"]
            ]
            nodes = TreeNodes(nodes_df, tree_sizes, config["width"])
        settings = ForestSettings(**config["settings"])
        return cls(
            nodes,
            settings,
            config["feature_names"],
            config["width"],
            **manifest["labels"],
        )

    def __call__(self, examples: DataFrame) -> DataFrame:
        """Add ``score``: the probability of label 1, or the predicted value for regression."""
        scored_df = self.pruned_scores(examples, [self.settings.pruning], "score")
        return scored_df.withColumn("score", F.col("score")[0])

    def explain(self, examples: DataFrame) -> DataFrame:
        """Add ``baseline`` (the score before any split) and ``effects`` (feature contributions).

        The baseline and a row's contributions sum to its score.
        """
        if self.nodes is None:
            zeros = F.array_repeat(F.lit(0.0), max(self.width, len(self.feature_names)))
            return examples.withColumns(
                {"baseline": F.lit(self.mean_label), "effects": zeros}
            )
        totals_df = self.nodes.with_effects(examples, self.settings.pruning, "effects")
        means = F.transform("effects", lambda total: total / len(self.nodes.tree_sizes))
        columns = {
            "baseline": means[self.width],
            "effects": F.slice(means, 1, self.width),
        }
        return totals_df.withColumns(columns)

    def pruned_scores(
        self, examples: DataFrame, prunings: Sequence[Pruning], name: str = "scores"
    ) -> DataFrame:
        """Score dense or sparse ``features``, adding an array column with one score per pruning."""
        if not all(map(self.settings.covers, prunings)):
            raise ValueError(
                "a pruning can't have more or deeper trees than the forest"
            )
        if self.nodes is None:
            return examples.withColumn(
                name, F.array_repeat(F.lit(self.mean_label), len(prunings))
            )
        tree_counts = [
            min(pruning.tree_count, len(self.nodes.tree_sizes)) for pruning in prunings
        ]
        min_label = F.lit(self.least_label)
        max_label = F.lit(self.greatest_label)
        means = F.zip_with(
            name,
            constant(tree_counts, "array<int>"),
            lambda votes, n_trees: F.least(
                F.greatest(votes / n_trees, min_label), max_label
            ),
        )
        return self.nodes.with_votes(examples, prunings, name).withColumn(name, means)

    def tree_importances(self) -> np.ndarray:
        """Return normalised impurity-based feature importances, one row per tree."""
        if self.nodes is None:
            return np.zeros((1, self.width))
        gains = self.nodes.gains(self.settings.min_split_rows)
        totals = gains.sum(axis=1, keepdims=True)
        importances = gains / np.where(totals > 0, totals, 1)
        return np.broadcast_to(importances, (self.settings.tree_count, self.width))


def fit_forest(
    task: str,
    train: TrainingSet,
    settings: ForestSettings,
    folder: str | None = None,
    feature_names: Sequence[str] = (),
    before_saving: Callable[[SubForest], None] | None = None,
) -> Forest:
    """Train a forest, save it to ``folder`` or a scratch directory, and load it.

    An interrupted fit is resumed, and a completed one is loaded without retraining. A directory
    created with different data or settings raises ``ValueError``; nothing is ever overwritten.

    ``before_saving`` is called with each batch of newly trained trees as an MLlib model.
    """
    spark = train.rows.sparkSession
    folder = folder or scratch_path(spark, "forest")
    model_dir = Location(spark, folder)
    config = {
        "task": task,
        "settings": asdict(settings),
        "feature_names": list(feature_names),
        "width": train.width,
        "training_rows": train.size,
        "fingerprint": train.fingerprint,
    }
    if model_dir.write_json_once(RECIPE, config) != config:
        raise ValueError(
            f"{folder} holds a forest of other rows or settings; name a new folder"
        )

    max_features = math.isqrt(train.width) if task == CLASSIFICATION else train.width
    # Without bootstrapping or feature subsampling all trees are identical, so train only one.
    is_randomised = settings.use_bootstrap or max_features < train.width
    all_ids = range(settings.tree_count if is_randomised else 1)
    size = settings.trees_per_grove
    batches = [
        all_ids[start:][:size] for start in all_ids[::size] if train.is_learnable
    ]

    def get_commit_path(tree_ids: range) -> str:
        return f"groves/first_tree={tree_ids.start}/{GROVE_RECORD}"

    def train_and_save(tree_ids: range, path: str, temp_path: str) -> list[int]:
        if before_saving is None:
            return grower.grow(binned, tree_ids, path, f"{temp_path}/subtrees")[1]
        nodes, sizes = grower.grow(
            binned, tree_ids, f"{temp_path}/nodes", f"{temp_path}/subtrees"
        )
        for batch in settings.groves(train.size, train.width):
            if overlap := range(
                max(batch.start, tree_ids.start), min(batch.stop, tree_ids.stop)
            ):
                with _subforest_memory_semaphore:
                    before_saving(_as_mllib_model(nodes, overlap, task, train.width))
        nodes.write.parquet(path)
        return sizes

    def get_or_train_subforest(tree_ids: range) -> dict:
        if commit := commits[tree_ids]:
            if len(commit["tree_sizes"]) != len(tree_ids):
                raise ValueError(
                    f"{folder} was begun with smaller groves; name a new folder"
                )
            log.info(
                "trees %d to %d are already in %s", tree_ids[0], tree_ids[-1], folder
            )
            return commit
        path = f"groves/first_tree={tree_ids.start}/attempt-{uuid.uuid4().hex}"
        with _subforest_fit_semaphore:
            temp_dir = TemporaryFolder(spark, get_shared_folder(spark))
            sizes = train_and_save(tree_ids, f"{folder}/{path}", temp_dir.path)
            temp_dir.remove()
        return model_dir.write_json_once(
            get_commit_path(tree_ids), {"nodes": path, "tree_sizes": sizes}
        )

    if model_dir.read_json(MANIFEST):
        return Forest.load(spark, folder)
    commits = {
        tree_ids: model_dir.read_json(get_commit_path(tree_ids)) for tree_ids in batches
    }
    if not all(commits.values()):
        n_bins = settings.split_candidates
        min_label = float(train.least_label)
        depth = min(settings.max_depth, MAX_TREE_DEPTH)
        label_range = float(train.greatest_label) - min_label
        rules = SplitRules(
            train.width,
            max_features,
            n_bins,
            depth,
            settings.min_leaf_rows,
            label_range,
        )
        binned = BinnedRows.of(train, n_bins, settings.seed)
        # The Gini impurity of a 0/1 label is twice its variance.
        label_args = min_label, train.mean_label, 2 if task == CLASSIFICATION else 1
        grower = TreeGrower(
            rules, binned.edges, settings.use_bootstrap, settings.seed, *label_args
        )
    subforests = run_in_parallel(spark, get_or_train_subforest, batches)
    stat_names = "least_label", "greatest_label", "mean_label"
    stats = {name: float(getattr(train, name)) for name in stat_names}
    model_dir.write_json_once(
        MANIFEST, {"recipe": config, "labels": stats, "groves": subforests}
    )
    return Forest.load(spark, folder)


def classification_forest(train: TrainingSet, settings: ForestSettings) -> Forest:
    """Fit a binary classification forest that considers sqrt(feature count) features per split."""
    return fit_forest(CLASSIFICATION, train, settings)


def regression_forest(train: TrainingSet, settings: ForestSettings) -> Forest:
    """Fit a regression forest that considers every feature at each split."""
    return fit_forest(REGRESSION, train, settings)


def mean_importances(importances: np.ndarray) -> np.ndarray:
    """Average per-tree importances, renormalising to sum to 1 as unsplit trees contribute zeros."""
    return importances.sum(axis=0) / (importances.sum() or 1.0)


class ReferenceScores:
    """Collects sub-forest predictions before saving, as a reference for testing the saved forest.

    Pass it as ``before_saving`` to a fit that starts from scratch and has no minimum split size.
    """

    def __init__(self, examples: DataFrame, key: str) -> None:
        self._rows = materialize(
            with_ml_vectors(examples.select(key, "features"), "features")
        )
        self._key = key
        self._votes = [
            self._rows.select(key, F.lit(0).alias("trees"), F.lit(0.0).alias("mean"))
        ]

    def __call__(self, model: SubForest) -> None:
        is_classifier = isinstance(model, RandomForestClassificationModel)
        mean = (
            vector_to_array("probability")[1] if is_classifier else F.col("prediction")
        )
        votes_df = model.transform(self._rows).select(
            self._key, F.lit(model.getNumTrees), mean
        )
        self._votes.append(materialize(votes_df))

    def scores(self, default_score: float) -> DataFrame:
        """Return each key's mean ``score`` over all trees, or ``default_score`` with no trees."""
        mean = F.try_divide(F.sum(F.col("trees") * F.col("mean")), F.sum("trees"))
        score = F.coalesce(mean, F.lit(default_score)).alias("score")
        return reduce(DataFrame.union, self._votes).groupBy(self._key).agg(score)


def _as_mllib_model(
    nodes: DataFrame, tree_ids: range, task: str, width: int
) -> SubForest:
    """Convert a range of trees to an MLlib model for prediction and feature importances.

    MLlib can only load trees from files, so they are staged in a scratch directory.
    """
    spark = nodes.sparkSession
    model_class = _MLLIB_MODELS[task]
    impurity = "gini" if task == CLASSIFICATION else "variance"
    metadata = {
        "class": f"org.apache.spark.ml.{task}.{model_class.__name__}",
        "timestamp": 0,
        "sparkVersion": spark.version,
        "uid": f"grove_{uuid.uuid4().hex}",
        "paramMap": {"numTrees": len(tree_ids), "impurity": impurity},
        "defaultParamMap": {},
        "numFeatures": width,
        "numClasses": 2,
        "numTrees": len(tree_ids),
    }
    weight = F.greatest("row_count", F.lit(1.0))
    value = F.col("value")
    if task == CLASSIFICATION:
        prediction = F.rint(value)
        statistics = F.array(weight * (1 - value), weight * value)
    else:
        prediction = value
        statistics = F.array(weight, weight * value, weight * value * value)
    split = F.struct(
        F.col("feature").alias("featureIndex"),
        F.array_compact(F.array("threshold")).alias("leftCategoriesOrThreshold"),
        F.lit(-1).alias("numCategories"),
    )
    node = F.struct(
        F.col("node_no").alias("id"),
        prediction.alias("prediction"),
        F.lit(math.nan).alias("impurity"),
        statistics.alias("impurityStats"),
        F.col("row_count").alias("rawCount"),
        (F.col("gain") / weight).alias("gain"),
        F.col("left").alias("leftChild"),
        F.col("right").alias("rightChild"),
        split.alias("split"),
    )
    path = scratch_path(spark, "grove")
    subforest_df = nodes.filter(F.col("tree_no").between(tree_ids[0], tree_ids[-1]))
    data = subforest_df.select(F.col("tree_no") - tree_ids.start, node).toDF(
        "treeID", "nodeData"
    )
    data.write.parquet(f"{path}/data")
    tree_class = metadata["class"].replace("RandomForest", "DecisionTree")
    tree_metadata = json.dumps(metadata | {"class": tree_class, "paramMap": {}})
    tree_rows = [(tree_id, tree_metadata, 1.0) for tree_id in range(len(tree_ids))]
    schema = "treeID int, metadata string, weights double"
    create_small_df(spark, tree_rows, schema).coalesce(1).write.parquet(
        f"{path}/treesMetadata"
    )
    metadata_df = create_small_df(spark, [(json.dumps(metadata),)], "value string")
    metadata_df.coalesce(1).write.text(f"{path}/metadata")
    return model_class.load(path)


def _read_node_table(
    spark: SparkSession, folder: str, groves: Sequence[dict], task: str
) -> DataFrame:
    """Read the nodes of all sub-forests, including any saved in the legacy MLlib format."""
    node_dfs = []
    if paths := [
        f"{folder}/{commit['nodes']}" for commit in groves if "nodes" in commit
    ]:
        node_dfs.append(
            spark.read.schema(f"tree_no int, {NODE_COLUMNS}").parquet(*paths)
        )
    if paths := [
        f"{folder}/{commit['path']}/data" for commit in groves if "path" in commit
    ]:
        node_dfs.append(_read_mllib_nodes(spark, folder, paths, task))
    return reduce(DataFrame.unionByName, node_dfs)


def _read_mllib_nodes(
    spark: SparkSession, folder: str, paths: list[str], task: str
) -> DataFrame:
    """Read sub-forests from MLlib's Parquet files and convert them to the ``TreeNodes`` schema."""
    mllib_df = spark.read.load(
        paths, "parquet", _MLLIB_NODE_SCHEMA, basePath=f"{folder}/groves"
    )
    # impurityStats holds the class weights, or the weight, sum and sum of squares for regression.
    node = F.col("nodeData")
    statistics = F.col("nodeData.impurityStats")
    if task == CLASSIFICATION:
        weight = array_sum(statistics)
        value = F.zeroifnull(F.try_divide(statistics[1], weight))
    else:
        weight, value = statistics[0], node.prediction
    return mllib_df.select(
        (F.col("first_tree") + F.col("treeID")).alias("tree_no"),
        node.id.alias("node_no"),
        node.rawCount.alias("row_count"),
        value.alias("value"),
        node.split.featureIndex.alias("feature"),
        F.get(node.split.leftCategoriesOrThreshold, 0).alias("threshold"),
        node.leftChild.alias("left"),
        node.rightChild.alias("right"),
        (node.gain * weight).alias("gain"),
    )
