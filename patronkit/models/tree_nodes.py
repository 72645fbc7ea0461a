"""Decision trees stored as a node table, and batch scoring against that table.

Every node stores the value it would predict as a leaf. A lower depth limit or a higher minimum
split size only ends a path earlier, so one traversal of a deep tree scores any such pruning.

Tree size grows with the training data, so tasks receive the table in pages of bounded size. A row
reaches one leaf per tree, and each leaf is on exactly one page, so votes can be summed across pages.
Each page is assembled in a task, and the driver only forwards it in compressed form.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from operator import add
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.operators.blocks import (
    to_arrow_compatible,
    map_batches,
    pack,
    read_matrix,
    rows_per_block,
    unpack,
)
from patronkit.runtime import RollingCheckpoint

# Maximum values per page (64 MB). A node takes three, plus one per distinct pair of pruning limits.
PAGE_VALUES = 8_000_000

# Traversal is fastest when the features, the trees and the working arrays all fit in the CPU cache.
_CACHED_FEATURES = 500_000
_PATHS_PER_WALK = 20_000
# Filtering out finished paths costs as much as a level, so they stay at their leaf between checks.
_LEVELS_PER_CHECK = 4
# With at most this many features, many rows fall on the same side of every threshold.
_FEW_FEATURES = 8

NODE_COLUMNS = """node_no int, row_count bigint, value double, feature int, threshold double,
                  left int, right int, gain double"""

_CODEC = "zstd"
_PAGE_NODE = np.dtype(
    [("row_count", "i8"), ("value", "f8"), ("threshold", "f8")]
    + [(name, "i4") for name in ("tree_no", "node_no", "feature", "left", "right")]
)


@dataclass(frozen=True)
class Pruning:
    """Limits a forest to its first ``tree_count`` trees, a maximum depth and a minimum split size."""

    tree_count: int
    max_depth: int
    min_split_rows: int


@dataclass(frozen=True)
class TreeNodes:
    """A node table for trees over ``width`` features, with the node count of each tree.

    Each node has a ``tree_no``, a preorder ``node_no``, a training ``row_count`` and a predicted
    ``value``. A split routes a row ``left`` if its ``feature`` is at most ``threshold`` and ``right``
    otherwise, and ``gain`` is its impurity decrease. Leaves have a negative ``feature``.
    """

    table: DataFrame
    tree_sizes: Sequence[int]
    width: int

    def gains(self, min_split_rows: int) -> np.ndarray:
        """Return the total impurity decrease, with one row per tree and one column per feature."""
        splits = self.table.filter(
            (F.col("feature") >= 0) & (F.col("row_count") >= min_split_rows)
        )
        sums = splits.groupBy("tree_no", "feature").sum("gain").toArrow()
        trees, features, total_gains = (column.to_numpy() for column in sums.columns)
        gains = np.zeros((len(self.tree_sizes), self.width))
        gains[trees, features] = total_gains
        return gains

    def with_votes(
        self, rows: DataFrame, prunings: Sequence[Pruning], name: str
    ) -> DataFrame:
        """Add an array column of summed tree predictions for ``features``, one entry per pruning.

        No shuffle is needed, and rows are only checkpointed between pages.
        """
        return self._with_sums(rows, prunings, name, lambda page: page.votes)

    def with_effects(self, rows: DataFrame, pruning: Pruning, name: str) -> DataFrame:
        """Add an array column that decomposes each row's summed votes into feature contributions.

        Each split on the decision path changes the prediction, and that change is attributed to the
        split's feature. The last entry is the bias term: the sum of the root predictions.
        """
        return self._with_sums(rows, [pruning], name, lambda page: page.effects)

    def _with_sums(
        self,
        rows: DataFrame,
        prunings: Sequence[Pruning],
        name: str,
        get_scorer: Callable[["_Page"], Callable[[pa.Array], np.ndarray]],
    ) -> DataFrame:
        checkpoint = RollingCheckpoint()
        for page_idx, page in enumerate(self._pages(prunings)):
            votes = map_batches(
                to_arrow_compatible(rows, "features"), get_scorer(page), "array<double>"
            )
            if page_idx:
                rows = checkpoint(rows)
                votes = F.zip_with(name, votes, add)
            rows = rows.withColumn(name, votes)
        return rows

    def _pages(self, prunings: Sequence[Pruning]) -> Iterator["_Page"]:
        """Yield pages of consecutive nodes across trees, each prefixed by its first node's ancestors."""
        pruning_limits = {
            (pruning.max_depth, pruning.min_split_rows) for pruning in prunings
        }
        nodes_per_page = max(PAGE_VALUES // (3 + len(pruning_limits)), 1)
        tree_offsets = np.cumsum([0, *self.tree_sizes])
        tree_offset = constant(tree_offsets.tolist(), "array<bigint>")[F.col("tree_no")]

        ancestors = np.zeros(0, _PAGE_NODE)
        for page_start in range(0, tree_offsets[-1], nodes_per_page):
            size = min(nodes_per_page, int(tree_offsets[-1]) - page_start)
            tree_bounds = (
                np.searchsorted(
                    tree_offsets, [page_start, page_start + size - 1], side="right"
                )
                - 1
            )
            renumbered_cols = {
                name: tree_offset + F.col(name) - page_start
                for name in ("node_no", "left", "right")
            }
            page_df = (
                self.table.filter(F.col("tree_no").between(*tree_bounds.tolist()))
                .withColumns(renumbered_cols)
                .filter(F.col("node_no").between(0, size - 1))
            )
            packed, ancestors = _assemble_page(
                page_df, size, ancestors, pruning_limits, self.width
            )
            yield _Page(packed, prunings, self.width)


def _assemble_page(
    own: DataFrame,
    size: int,
    ancestors: np.ndarray,
    pruning_limits: set[tuple[int, int]],
    width: int,
) -> tuple[bytes, np.ndarray]:
    """Return a page's serialized ``_PageArrays`` and the ancestors of the next page's first node.

    Node numbers are relative to the start of the page, so ancestors have negative numbers.
    """

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes = np.zeros(len(ancestors) + size, _PAGE_NODE)
        nodes[: len(ancestors)] = ancestors
        for batch in batches:
            positions = len(ancestors) + batch["node_no"].to_numpy()
            for name in _PAGE_NODE.names:
                nodes[name][positions] = batch[name].to_numpy(zero_copy_only=False)
        arrays = _PageArrays(nodes, pruning_limits, width)

        node_idx, path = arrays.roots[-1], []
        while arrays.feature[node_idx] >= 0:
            path.append(node_idx)
            node_idx = arrays.children[node_idx, int(nodes["right"][node_idx] <= size)]
        next_ancestors = nodes[path]
        for name in ("node_no", "left", "right"):
            next_ancestors[name] -= size
        yield pa.record_batch(
            {"arrays": [pack(vars(arrays), _CODEC)], "above": [pack(next_ancestors)]}
        )

    page_df = own.select(*_PAGE_NODE.names).coalesce(1)
    (page,) = page_df.mapInArrow(assemble, "arrays binary, above binary").collect()
    return page.arrays, unpack(page.above)


class _PageArrays:
    """A page's nodes as arrays. A trailing zero-valued sentinel leaf represents all other pages."""

    def __init__(
        self, nodes: np.ndarray, pruning_limits: Iterable[tuple[int, int]], width: int
    ) -> None:
        self.roots = np.flatnonzero(np.diff(nodes["tree_no"], prepend=-1))
        self.trees = nodes["tree_no"][self.roots]
        self.feature = np.append(nodes["feature"], np.int32(-1))
        self.threshold = np.append(nodes["threshold"], np.nan)
        self.children = np.full((len(nodes), 2), -1, np.int32)
        node_ids = nodes["node_no"].copy()
        splits = np.flatnonzero(self.feature >= 0)
        for side, child_ids in enumerate(
            [nodes["left"][splits], nodes["right"][splits]]
        ):
            positions = np.searchsorted(node_ids[:-1], child_ids)
            self.children[splits, side] = np.where(
                node_ids[positions] == child_ids, positions, -1
            )
        self.edges = [
            np.unique(self.threshold[self.feature == feature])
            for feature in range(width if width <= _FEW_FEATURES else 0)
        ]
        self.answers = {
            limits: np.append(nodes["value"], 0.0) for limits in pruning_limits
        }
        self._hand_down_answers(nodes["row_count"])

    def _hand_down_answers(self, row_counts: np.ndarray) -> None:
        """Propagate the prediction of each pruned split node to all its descendants."""
        level, depth = self.roots, 0
        while len(level):
            children = self.children[level].ravel()
            parents = np.repeat(level, 2)[children >= 0]
            level = children[children >= 0]
            for (max_depth, min_split_rows), predictions in self.answers.items():
                is_pruned = (depth >= max_depth) | (
                    row_counts[parents] < min_split_rows
                )
                predictions[level[is_pruned]] = predictions[parents[is_pruned]]
            depth += 1


class _Page:
    """Scores rows against one page of nodes, which is deserialized lazily in the scoring tasks."""

    def __init__(self, packed: bytes, prunings: Sequence[Pruning], width: int) -> None:
        self._packed = packed
        self._prunings = prunings
        self._width = width

    @cached_property
    def _nodes(self) -> SimpleNamespace:
        return SimpleNamespace(**unpack(self._packed, _CODEC))

    def votes(self, features: pa.Array) -> np.ndarray:
        """Return the sum of this page's leaf predictions for each row and pruning.

        Rows that fall on the same side of every threshold are deduplicated before traversal.
        """
        inverse_idx = slice(None)
        if edges := self._nodes.edges:
            bins = np.column_stack(
                list(map(np.searchsorted, edges, read_matrix(features).T))
            )
            if math.prod(self._grid) <= rows_per_block(len(self._prunings)):
                return self._remembered_votes(
                    features, np.ravel_multi_index(bins.T, self._grid)
                )
            _, unique_idx, inverse_idx = np.unique(
                bins, axis=0, return_index=True, return_inverse=True
            )
            features = features.take(unique_idx)
        return np.vstack(list(map(self._votes, self._walks(features))))[inverse_idx]

    @cached_property
    def _grid(self) -> list[int]:
        """The number of bins per feature, as defined by this page's thresholds."""
        return [len(feature_edges) + 1 for feature_edges in self._nodes.edges]

    @cached_property
    def _cell_votes(self) -> np.ndarray:
        return np.full((math.prod(self._grid), len(self._prunings)), np.nan)

    def _remembered_votes(self, features: pa.Array, cells: np.ndarray) -> np.ndarray:
        """Return votes cached by grid cell, so a task scores each cell only once across batches."""
        cache_misses = np.flatnonzero(np.isnan(self._cell_votes[cells, 0]))
        if len(cache_misses):
            unique_idx = cache_misses[
                np.unique(cells[cache_misses], return_index=True)[1]
            ]
            leaf_chunks = self._walks(features.take(unique_idx))
            self._cell_votes[cells[unique_idx]] = np.vstack(
                list(map(self._votes, leaf_chunks))
            )
        return self._cell_votes[cells]

    def effects(self, features: pa.Array) -> np.ndarray:
        """Compute feature contributions by tracing each leaf to its root. Requires exactly one pruning."""
        (pruning,), (predictions,) = self._prunings, self._nodes.answers.values()
        # The sentinel leaf acts as every root's parent, so root predictions go in the last column.
        parents = np.full(len(predictions), -1)
        children = self._nodes.children
        parents[children[children >= 0]] = np.nonzero(children >= 0)[0]

        def sum_contributions(leaves: np.ndarray) -> np.ndarray:
            totals = np.zeros((leaves.shape[1], self._width + 1))
            node_idx = leaves[self._nodes.trees < pruning.tree_count].ravel()
            rows = np.arange(len(node_idx)) % len(totals)
            while (is_node := node_idx >= 0).any():
                rows, child_idx = rows[is_node], node_idx[is_node]
                node_idx = parents[child_idx]
                np.add.at(
                    totals,
                    (rows, self._nodes.feature[node_idx]),
                    predictions[child_idx] - predictions[node_idx],
                )
            return totals

        return np.vstack(list(map(sum_contributions, self._walks(features))))

    def _walks(self, features: pa.Array) -> Iterator[np.ndarray]:
        max_rows = rows_per_block(2 * len(self._nodes.roots))
        chunk_size = min(math.ceil(_CACHED_FEATURES / self._width), max_rows)
        for start in range(0, len(features), chunk_size):
            yield self._leaves(read_matrix(features[start : start + chunk_size]))

    @cached_property
    def _next(self) -> np.ndarray:
        """The flattened (right, left) child indices of each node. Leaves point to themselves."""
        node_idx = np.arange(len(self._nodes.children), dtype=np.int32)[:, None]
        successors = np.where(
            self._nodes.feature[:-1, None] < 0, node_idx, self._nodes.children[:, ::-1]
        )
        return np.pad(successors.ravel(), (0, 2), constant_values=-1)

    def _leaves(self, matrix: np.ndarray) -> np.ndarray:
        """Return the leaf index for each tree and row, traversing a few trees at a time."""
        chunk_size = max(_PATHS_PER_WALK // len(matrix), 1)
        root_chunks = np.split(
            self._nodes.roots, range(chunk_size, len(self._nodes.roots), chunk_size)
        )
        return np.vstack([self._descend(roots, matrix) for roots in root_chunks])

    def _descend(self, roots: np.ndarray, matrix: np.ndarray) -> np.ndarray:
        feature = self._nodes.feature
        threshold = self._nodes.threshold
        values = matrix.ravel()
        leaves = np.repeat(roots, len(matrix))
        node_idx = leaves
        active_paths = np.arange(len(leaves))
        row_offsets = np.tile(np.arange(len(matrix)) * matrix.shape[1], len(roots))
        while len(active_paths):
            for _ in range(_LEVELS_PER_CHECK):
                goes_left = (
                    values[row_offsets + feature[node_idx]] <= threshold[node_idx]
                )
                node_idx = self._next[2 * node_idx + goes_left].astype(np.intp)
            leaves[active_paths], pending = node_idx, np.flatnonzero(
                feature[node_idx] >= 0
            )
            active_paths = active_paths[pending]
            node_idx = node_idx[pending]
            row_offsets = row_offsets[pending]
        return leaves.reshape(len(roots), len(matrix))

    def _votes(self, leaves: np.ndarray) -> np.ndarray:
        votes = np.zeros((leaves.shape[1], len(self._prunings)))
        tree_counts = np.searchsorted(
            self._nodes.trees, [pruning.tree_count for pruning in self._prunings]
        )
        for limits, predictions in self._nodes.answers.items():
            cumulative_votes = predictions[leaves]
            for previous, current in zip(cumulative_votes, cumulative_votes[1:]):
                current += previous
            for column, pruning, tree_count in zip(
                votes.T, self._prunings, tree_counts
            ):
                if tree_count and limits == (pruning.max_depth, pruning.min_split_rows):
                    column[:] = cumulative_votes[tree_count - 1]
        return votes
