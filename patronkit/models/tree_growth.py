"""Distributed decision tree training into a node table, based on PLANET (Panda et al., 2009).

Features are binned once. Nodes with too many rows for one task are split using histograms
aggregated across tasks, with one scan per level for all trees. The rows of smaller nodes are then
shuffled to tasks that build and write their subtrees. The driver therefore only holds the few large
nodes, and the many small ones need no job or shuffle of their own.
"""

import itertools
import math
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.models.sparse_bins import SparseBins
from patronkit.models.training import TrainingSet
from patronkit.models.tree_nodes import NODE_COLUMNS
from patronkit.models.tree_splits import (
    CACHED_VALUES,
    Codes,
    SplitRules,
    children,
    leaves,
    number_in_preorder,
    select_rows_at_nodes,
    route_to_children,
)
from patronkit.operators.blocks import (
    SparseRows,
    add_parts,
    to_arrow_compatible,
    pack,
    read_vectors,
    summarise,
    unpack,
)
from patronkit.runtime import materialize

# Maximum rows, and maximum bytes of binned values, that a task holds when building subtrees.
TASK_ROWS = 400_000
TASK_CODES = 128_000_000
BLOCKS_PER_TASK = 4
# Trees whose roots fit in a task share one copy of the rows, in groups this size (larger for small trees).
TREES_PER_TASK = 5
MIN_CODES_PER_TASK = 200_000
# As in MLlib, bin edges are quantiles of a sample. All rows are then binned and used for training.
EDGE_SAMPLE_ROWS = 10_000

_CODEC = "zstd"
_MAX_DEDUP_ROW_BYTES = 8
_NODE_SCHEMA = f"root int, {NODE_COLUMNS}"


@dataclass(frozen=True)
class BinnedRows:
    """Materialized blocks of training rows, with binned vectors deduplicated within each block.

    ``edges`` has one row of ascending thresholds per feature. ``vectors`` is the number of binned
    vectors across all blocks, and ``vector_bytes`` is their average size.
    """

    blocks: DataFrame
    edges: np.ndarray
    vectors: int
    vector_bytes: int

    @classmethod
    def of(cls, train: TrainingSet, bins: int, seed: int) -> "BinnedRows":
        """Discretize each feature into at most ``bins`` bins of roughly equal frequency."""
        fraction = min(max(EDGE_SAMPLE_ROWS, bins**2) / train.size, 1.0)
        sample = (
            train.rows.sample(fraction, seed).select("features").toArrow()["features"]
        )
        edges = np.stack(
            [
                _compute_bin_edges(column, bins)
                for column in _iter_feature_values(read_vectors(sample))
            ]
        )
        block_rows = max(_rows_per_task(train.width) // BLOCKS_PER_TASK, 1)

        def bin_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            first_block_id = TaskContext.get().partitionId() << 32
            for block_id, rows in enumerate(
                _rebatch(batches, block_rows), first_block_id
            ):
                codes = _stack_codes(
                    [
                        _bin_features(read_vectors(c), edges)
                        for c in rows["features"].chunks
                    ]
                )
                unique_idx, inverse_idx = _deduplicate_rows(codes)
                labels = np.asarray_chkfinite(rows["label"].to_numpy(), float)
                codes = codes[unique_idx]
                block = _packed(codes, inverse_idx, labels)
                sizes = {"vectors": [len(codes)], "bytes": [codes.nbytes]}
                yield pa.record_batch({"number": [block_id], **sizes, "block": [block]})

        schema = "number bigint, vectors bigint, bytes bigint, block binary"
        examples = train.rows.select(
            "label", to_arrow_compatible(train.rows, "features")
        )
        blocks = materialize(examples.mapInArrow(bin_partition, schema))
        num_vectors, total_bytes = blocks.agg(F.sum("vectors"), F.sum("bytes")).first()
        return cls(blocks, edges, num_vectors, math.ceil(total_bytes / num_vectors))


@dataclass(frozen=True)
class TreeGrower:
    """Grows trees deterministically from the training rows, the ``seed`` and the tree number.

    A node's impurity is ``gain_factor`` times the variance of its labels.
    """

    rules: SplitRules
    edges: np.ndarray
    use_bootstrap: bool
    seed: int
    least_label: float
    mean_label: float
    gain_factor: int = 1

    def grow(
        self, rows: "BinnedRows", trees: range, path: str, staging_path: str
    ) -> tuple[DataFrame, list[int]]:
        """Grow the trees and return their nodes in the ``TreeNodes`` schema, plus per-tree node counts.

        The table is written to ``path``. ``staging_path`` is only used if trees are grown in parts.
        Both must be unused paths accessible to all executors.
        """
        spark = rows.blocks.sparkSession
        max_rows = _rows_per_task(rows.vector_bytes)
        if rows.vectors <= max_rows:
            levels = [self._roots(trees, np.zeros((2, 1)))]
            subtree_roots = np.arange(len(trees))
            codes_per_tree = rows.vectors * self.rules.tried
            task_ids = subtree_roots // max(
                TREES_PER_TASK, MIN_CODES_PER_TASK // codes_per_tree
            )
        else:
            levels = self._split_large(rows.blocks, trees, max_rows)
            subtree_roots, task_ids = self._deal(np.concatenate(levels), max_rows)
        top_nodes = np.concatenate(levels)
        subtrees = self._subtrees(rows.blocks, trees, levels, subtree_roots, task_ids)
        if len(subtree_roots) == len(top_nodes):
            nodes = _write_and_reload_nodes(subtrees, trees.start + F.col("root"), path)
            counts = dict(nodes.groupBy("tree_no").count().collect())
            return nodes, [counts[tree] for tree in trees]

        subtrees.write.parquet(staging_path)
        subtrees = spark.read.schema(_NODE_SCHEMA).parquet(staging_path)
        sizes = np.ones(len(top_nodes), np.int64)
        for root, size in subtrees.groupBy("root").count().collect():
            sizes[root] = size
        preorder_ids = number_in_preorder(
            levels, np.split(sizes, np.cumsum(list(map(len, levels)))[:-1])
        )
        offset = constant(preorder_ids[0].tolist(), "array<int>")[F.col("root")]
        renumbered_cols = {
            name: F.when(F.col(name) >= 0, offset + F.col(name)).otherwise(-1)
            for name in ("node_no", "left", "right")
        }
        nodes = subtrees.withColumns(renumbered_cols)
        if len(
            driver_node_idx := np.setdiff1d(np.arange(len(top_nodes)), subtree_roots)
        ):
            nodes = nodes.union(
                spark.createDataFrame(
                    self._table(top_nodes, preorder_ids).take(driver_node_idx)
                )
            )
        tree_no = constant((trees.start + top_nodes["root"]).tolist(), "array<int>")[
            F.col("root")
        ]
        return (
            _write_and_reload_nodes(nodes, tree_no, path),
            sizes[: len(trees)].tolist(),
        )

    def _roots(self, trees: range, sums: np.ndarray) -> np.ndarray:
        keys = [
            np.random.SeedSequence([self.seed, tree]).generate_state(1, "u8")
            for tree in trees
        ]
        return leaves(np.concatenate(keys), sums, np.arange(len(trees)), 0)

    def _drawn(
        self, batch: pa.RecordBatch, trees: range
    ) -> Iterator[tuple[Codes, list]]:
        """Yield each block's vectors with their sample weights and label sums for each tree."""
        for block_id, block in zip(batch["number"].to_pylist(), batch["block"]):
            codes, inverse_idx, labels = _unpack_block(block.as_py())
            labels, weights, sums = labels - self.least_label, np.ones(len(labels)), []
            for tree in trees:
                if self.use_bootstrap:
                    rng = np.random.default_rng([self.seed, tree, 1, block_id])
                    weights = rng.poisson(1, len(labels))
                sums.append(
                    np.stack(
                        [
                            np.bincount(inverse_idx, w)
                            for w in (weights, weights * labels)
                        ]
                    )
                )
            yield codes, sums

    def _split_large(
        self, blocks: DataFrame, trees: range, max_rows: int
    ) -> list[np.ndarray]:
        """Return the top levels of all trees, split until every node is a leaf or fits in a task."""
        rules = self.rules

        def compute_root_sums(batch: pa.RecordBatch) -> tuple[np.ndarray]:
            return (
                sum(np.sum(sums, axis=2).T for _, sums in self._drawn(batch, trees)),
            )

        def compute_block_histograms(
            codes: Codes, sums: list[np.ndarray]
        ) -> tuple[np.ndarray]:
            node_roots = levels[-1]["root"][is_large]
            parts = []
            for root in np.unique(node_roots):
                *_, (rows, node_idx) = _traverse_levels(levels, codes, sums[root], root)
                rows, node_idx = select_rows_at_nodes(is_large, rows, node_idx)
                rows, node_idx = select_rows_at_nodes(
                    node_roots == root, rows, node_idx
                )
                parts.append(
                    rules.histograms(
                        codes,
                        sums[root],
                        rows,
                        node_idx,
                        node_features[:, node_roots == root],
                    )
                )
            by_root = np.hstack(parts).reshape(2, len(node_roots), -1)
            return (
                by_root[:, np.argsort(np.argsort(node_roots, kind="stable"))].reshape(
                    2, -1
                ),
            )

        def compute_batch_histograms(batch: pa.RecordBatch) -> tuple[np.ndarray]:
            return reduce(
                add_parts,
                itertools.starmap(compute_block_histograms, self._drawn(batch, trees)),
            )

        levels = [self._roots(trees, *summarise(blocks, compute_root_sums))]
        while (
            is_large := rules.may_split(levels[-1]) & (levels[-1]["weight"] > max_rows)
        ).any():
            level, node_features = levels[-1], rules.features(
                levels[-1]["key"][is_large]
            )
            (histograms,) = summarise(
                blocks,
                compute_batch_histograms,
                values=2 * node_features.size * rules.bins,
            )
            right_sums = rules.best_splits(
                level, np.flatnonzero(is_large), node_features, histograms
            )
            levels.append(children(level, right_sums))
        return levels

    def _deal(
        self, top_nodes: np.ndarray, max_rows: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of unfinished nodes and their assigned tasks. Each task handles one tree."""
        subtree_roots = np.flatnonzero(
            self.rules.may_split(top_nodes) & (top_nodes["weight"] <= max_rows)
        )
        task_ids = np.zeros(len(subtree_roots), int)
        task = -1
        tree = None
        task_rows = 0
        for i in np.argsort(top_nodes["root"][subtree_roots], kind="stable"):
            node = top_nodes[subtree_roots[i]]
            if node["root"] != tree or task_rows + node["weight"] > max_rows:
                task, tree, task_rows = task + 1, node["root"], 0
            task_ids[i], task_rows = task, task_rows + node["weight"]
        return subtree_roots, task_ids

    def _subtrees(
        self,
        blocks: DataFrame,
        trees: range,
        levels: list[np.ndarray],
        subtree_roots: np.ndarray,
        task_ids: np.ndarray,
    ) -> DataFrame:
        """Build the subtrees of ``subtree_roots``. The ``root`` column indexes the concatenated levels."""
        top_nodes = np.concatenate(levels)
        level_offsets = np.cumsum([0, *map(len, levels)])
        task_by_node = np.full(len(top_nodes) + 1, -1)
        task_by_node[subtree_roots] = task_ids
        roots_by_task = [
            np.unique(top_nodes["root"][subtree_roots[task_ids == task]])
            for task in np.unique(task_ids)
        ]

        def route_to_tasks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, (codes, sums) in zip(
                    batch["number"], self._drawn(batch, trees)
                ):
                    assignments = np.full((len(trees), len(codes)), -1, np.int32)
                    sums = np.stack(sums)
                    for root, assigned_nodes in enumerate(assignments):
                        traversal = _traverse_levels(levels, codes, sums[root], root)
                        for offset, (rows, node_idx) in zip(level_offsets, traversal):
                            assigned_nodes[rows] = offset + node_idx
                    for task, roots in enumerate(roots_by_task):
                        rows = np.flatnonzero(
                            (task_by_node[assignments[roots]] == task).any(axis=0)
                        )
                        payload = (
                            codes[rows],
                            assignments[roots].take(rows, 1),
                            sums[roots].take(rows, 2),
                        )
                        columns = {
                            "task": [task],
                            "number": [block_id],
                            "piece": [_packed(*payload)],
                        }
                        yield pa.record_batch(columns)

        def build_subtrees(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            payloads = [
                _unpack_block(packed.as_py())
                for batch in batches
                for packed in batch["piece"]
            ]
            if not payloads:
                return
            codes, assignments, sums = zip(*payloads)
            codes = _stack_codes(codes)
            assignments = np.hstack(assignments)
            sums = np.concatenate(sums, axis=2)
            del payloads
            unique_idx, inverse_idx = _deduplicate_rows(codes)
            codes = codes[unique_idx]
            for assigned_nodes, tree_sums in zip(assignments, sums):
                merged_sums = np.stack(
                    [np.bincount(inverse_idx, stat) for stat in tree_sums]
                )
                node_by_row = np.full(len(codes), -1)
                np.maximum.at(node_by_row, inverse_idx, assigned_nodes)
                rows = np.flatnonzero(node_by_row >= 0)
                rows = rows[np.argsort(node_by_row[rows], kind="stable")]
                root_idx, node_idx = np.unique(node_by_row[rows], return_inverse=True)
                root_sums = [np.bincount(node_idx, stat[rows]) for stat in merged_sums]
                roots = leaves(
                    top_nodes["key"][root_idx],
                    root_sums,
                    root_idx,
                    top_nodes["depth"][root_idx],
                )
                yield from self._finish(
                    roots, codes, merged_sums, rows, node_idx
                ).to_batches()

        return (
            blocks.mapInArrow(
                route_to_tasks, "task bigint, number bigint, piece binary"
            )
            .repartitionById(max(len(roots_by_task), 1), F.col("task").cast("int"))
            .sortWithinPartitions("number")
            .mapInArrow(build_subtrees, _NODE_SCHEMA)
        )

    def _finish(
        self,
        roots: np.ndarray,
        codes: Codes,
        sums: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
    ) -> pa.Table:
        """Grow the full subtrees of ``roots`` from all their rows, which must be sorted by node."""
        rules, levels = self.rules, [roots]
        chunk_size = max(CACHED_VALUES // (rules.tried * rules.bins), 1)
        is_sampled = sums[0, rows] > 0
        rows = rows[is_sampled]
        node_idx = node_idx[is_sampled]
        while (is_splittable := rules.may_split(level := levels[-1])).any():
            nodes = np.flatnonzero(is_splittable)
            right_sums = []
            rows, node_idx = select_rows_at_nodes(is_splittable, rows, node_idx)
            for start in range(0, len(nodes), chunk_size):
                chunk = nodes[start:][:chunk_size]
                row_slice = slice(
                    *np.searchsorted(node_idx, [start, start + chunk_size])
                )
                node_features = rules.features(level["key"][chunk])
                histograms = rules.histograms(
                    codes,
                    sums,
                    rows[row_slice],
                    node_idx[row_slice] - start,
                    node_features,
                )
                right_sums.append(
                    rules.best_splits(level, chunk, node_features, histograms)
                )
            levels.append(children(level, np.hstack(right_sums)))
            rows, node_idx = route_to_children(level, codes, rows, nodes[node_idx])
        preorder_ids = number_in_preorder(
            levels, [np.ones(len(level), np.int64) for level in levels]
        )
        return self._table(np.concatenate(levels), preorder_ids)

    def _table(self, nodes: np.ndarray, preorder_ids: list[np.ndarray]) -> pa.Table:
        """Convert nodes to an Arrow table. A tree with no sampled rows predicts the mean label."""
        weight = nodes["weight"]
        feature = nodes["feature"]
        means = self.least_label + nodes["total"] / np.maximum(weight, 1)
        return pa.table(
            {
                "root": nodes["root"],
                "node_no": preorder_ids[0],
                "row_count": weight.astype(np.int64),
                "value": np.where(weight > 0, means, self.mean_label),
                "feature": feature,
                "threshold": pa.array(
                    self.edges[feature, nodes["cut"]], mask=feature < 0
                ),
                "left": preorder_ids[1],
                "right": preorder_ids[2],
                "gain": self.gain_factor * nodes["gain"],
            }
        )


def _write_and_reload_nodes(nodes: DataFrame, tree_no: Column, path: str) -> DataFrame:
    """Replace ``root`` with ``tree_no``, write the nodes to ``path`` and read them back."""
    output_df = nodes.withColumn("root", tree_no).withColumnRenamed("root", "tree_no")
    output_df.write.parquet(path)
    return nodes.sparkSession.read.schema(output_df.schema).parquet(path)


def _rows_per_task(row_bytes: int) -> int:
    return max(min(TASK_ROWS, TASK_CODES // row_bytes), 1)


def _traverse_levels(
    levels: list[np.ndarray], codes: Codes, sums: np.ndarray, root: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the rows reaching each level and their node indices. Unsampled rows stay at the root."""
    yield np.arange(len(codes)), np.full(len(codes), root)
    rows = np.flatnonzero(sums[0])
    node_idx = np.full(len(rows), root)
    for level in levels[:-1]:
        rows, node_idx = route_to_children(level, codes, rows, node_idx)
        yield rows, node_idx


def _rebatch(batches: Iterable[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Regroup batches of any size into tables of ``rows`` rows. The last table may be smaller."""
    buffer, remaining = [], rows
    for batch in batches:
        while len(batch):
            buffer.append(batch[:remaining])
            batch = batch[remaining:]
            remaining = remaining - len(buffer[-1])
            if not remaining:
                yield pa.Table.from_batches(buffer)
                buffer, remaining = [], rows
    if buffer:
        yield pa.Table.from_batches(buffer)


def _iter_feature_values(vectors: np.ndarray | SparseRows) -> Iterable[np.ndarray]:
    """Return one array of values per feature. Row order is not guaranteed."""
    if not isinstance(vectors, SparseRows):
        return vectors.T
    columns = vectors.transposed()
    stored_values = np.split(columns.values, np.cumsum(columns.lengths)[:-1])
    return (
        np.append(values, np.zeros(len(vectors) - len(values)))
        for values in stored_values
    )


def _compute_bin_edges(column: np.ndarray, bins: int) -> np.ndarray:
    """Return the midpoints between values nearest to the quantiles, padded with infinity if too few."""
    values, counts = np.unique(column, return_counts=True)
    midpoints = (values[:-1] + values[1:]) / 2
    edge_idx = np.arange(bins - 1)
    if len(midpoints) > len(edge_idx):
        target_ranks = (edge_idx + 1) * len(column) / bins
        nearest = np.searchsorted(
            (np.cumsum(counts) - counts / 2)[1:], target_ranks, side="right"
        )
        positions = np.maximum.accumulate(nearest - edge_idx) + edge_idx
        midpoints = midpoints[positions[positions < len(midpoints)]]
    return np.append(midpoints, np.full(len(edge_idx) - len(midpoints), np.inf))


def _bin_features(vectors: np.ndarray | SparseRows, edges: np.ndarray) -> Codes:
    """Map each value to its bin index, which is the number of its feature's edges below it."""
    dtype = np.min_scalar_type(edges.shape[1])
    is_sparse = isinstance(vectors, SparseRows)
    values, features = (
        (vectors.values, vectors.indices) if is_sparse else (vectors, slice(None))
    )
    if not np.isfinite(values).all():
        raise ValueError("a forest's features must be finite")
    bin_idx = np.zeros(values.shape, dtype)
    for edge in edges.T:
        bin_idx += edge[features] < values
    if not is_sparse:
        return bin_idx
    codes = np.tile((edges < 0).sum(axis=1).astype(dtype), (len(vectors), 1))
    codes[vectors.entry_rows(), features] = bin_idx
    # Stay dense if rows are short enough to deduplicate, or a negative edge puts zeros in a nonzero bin.
    return (
        codes
        if codes[0].nbytes <= _MAX_DEDUP_ROW_BYTES or (edges < 0).any()
        else SparseBins.of(codes)
    )


def _packed(codes: Codes, *others: np.ndarray) -> bytes:
    """Serialize as plain arrays, since this package may not be importable on executors."""
    raw_codes = (codes.marks, codes.bins) if isinstance(codes, SparseBins) else codes
    return pack((raw_codes, *others), _CODEC)


def _unpack_block(packed: bytes) -> tuple:
    codes, *others = unpack(packed, _CODEC)
    return SparseBins(*codes) if isinstance(codes, tuple) else codes, *others


def _stack_codes(parts: Sequence[Codes]) -> Codes:
    return (
        SparseBins.stacked(parts)
        if isinstance(parts[0], SparseBins)
        else np.vstack(parts)
    )


def _deduplicate_rows(codes: Codes) -> tuple[np.ndarray | slice, np.ndarray]:
    """Return unique row indices and the inverse mapping. Long rows rarely repeat, so all are kept."""
    padding = (
        -1
        if isinstance(codes, SparseBins)
        else _MAX_DEDUP_ROW_BYTES // codes.itemsize - codes.shape[1]
    )
    if padding < 0:
        return slice(None), np.arange(len(codes))
    row_keys = np.pad(codes, ((0, 0), (0, padding))).view(np.uint64).ravel()
    return np.unique(row_keys, return_index=True, return_inverse=True)[1:]
