"""Histogram-based split finding for one level of tree nodes, from a block of binned rows.

A level is an array of ``NODE`` records. The next level lists the left children of its splits,
followed by the right children. A node's candidate features are derived from its ``key``, a hash of
its path, so a tree is identical regardless of where its subtrees are grown.
"""

from dataclasses import dataclass

import numpy as np

from patronkit.models.sparse_bins import SparseBins

Codes = np.ndarray | SparseBins

# A split routes a row right if its bin for ``feature`` exceeds ``cut``. ``total`` is the label sum.
NODE = np.dtype(
    [("key", "u8"), ("weight", "f8"), ("total", "f8"), ("gain", "f8")]
    + [(name, "i4") for name in ("root", "depth", "feature", "cut", "left", "right")]
)
# Histograms are fastest to build in chunks that fit in the CPU cache.
CACHED_VALUES = 131_072

_SPARSE_BATCH_ROWS = 16_384
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))
# Differences in means below this fraction of the label range are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SplitRules:
    """Split criteria. Each node considers ``tried`` of ``width`` features, with up to ``bins`` bins each."""

    width: int
    tried: int
    bins: int
    max_depth: int
    min_leaf_rows: int
    label_range: float

    def may_split(self, nodes: np.ndarray) -> np.ndarray:
        """Flag impure nodes within the depth and size limits. Labels are relative to the minimum label."""
        is_impure = (nodes["total"] > 0) & (
            nodes["total"] < nodes["weight"] * self.label_range
        )
        has_enough_rows = nodes["weight"] >= 2 * self.min_leaf_rows
        return is_impure & has_enough_rows & (nodes["depth"] < self.max_depth)

    def features(self, keys: np.ndarray) -> np.ndarray:
        """Sample features without replacement, returning one column per node in ascending order."""
        if self.tried == self.width:
            return np.repeat(np.arange(self.width)[:, None], len(keys), axis=1)
        hashes = _splitmix64(
            _splitmix64(keys) + np.arange(self.tried, dtype=np.uint64)[:, None]
        )
        sampled = hashes % self.width
        pending = np.arange(len(keys))
        while len(pending):
            candidates = np.sort(sampled[:, pending], axis=0)
            is_duplicate = candidates[1:] == candidates[:-1]
            hashes = _splitmix64(hashes + 1)
            candidates[1:][is_duplicate] = hashes[1:][is_duplicate] % self.width
            sampled[:, pending], needs_recheck = candidates, is_duplicate.any(axis=0)
            pending = pending[needs_recheck]
            hashes = hashes[:, needs_recheck]
        return sampled.astype(np.intp)

    def histograms(
        self,
        codes: Codes,
        sums: np.ndarray,
        rows: np.ndarray,
        node_idx: np.ndarray,
        node_features: np.ndarray,
    ) -> np.ndarray:
        """Aggregate ``sums`` (weights and label sums) by node, candidate feature and bin.

        The first bin is left empty: it can be derived from the node's sums and holds most sparse data.
        """
        # Store the two sums as one complex number to accumulate both in a single operation.
        histograms = np.zeros(node_features.size * self.bins, complex)
        is_sparse = isinstance(codes, SparseBins)
        chunk_size = (
            _SPARSE_BATCH_ROWS if is_sparse else max(CACHED_VALUES // self.tried, 1)
        )
        for start in range(0, len(rows), chunk_size):
            chunk_rows = rows[start : start + chunk_size]
            chunk_nodes = node_idx[start : start + chunk_size]
            row_sums = np.empty(len(chunk_rows), complex)
            node_offsets = chunk_nodes * (self.tried * self.bins)
            row_sums.real, row_sums.imag = sums[0][chunk_rows], sums[1][chunk_rows]
            if is_sparse:
                for entry_rows, slots, bins in codes.among(
                    chunk_rows, chunk_nodes, node_features
                ):
                    np.add.at(
                        histograms, slots * self.bins + bins, row_sums[entry_rows]
                    )
                continue
            if self.tried == self.width:
                bin_idx = codes.take(chunk_rows, axis=0).T
            else:
                bin_idx = codes.take(
                    node_features.take(chunk_nodes, axis=1) + chunk_rows * self.width
                )
            for slot, bins in enumerate(bin_idx):
                np.add.at(histograms[slot * self.bins :], node_offsets + bins, row_sums)
        histograms[:: self.bins] = 0
        return _parts(histograms)

    def best_splits(
        self,
        level: np.ndarray,
        nodes: np.ndarray,
        node_features: np.ndarray,
        histograms: np.ndarray,
    ) -> np.ndarray:
        """Update ``level`` with the split that most reduces squared error for each of ``nodes``, if any.

        Ties go to the first candidate. Returns the weight and label sum of each new right child.
        For 0/1 labels, the squared error is half the Gini impurity.
        """
        nonempty_bins = np.flatnonzero(histograms[0] > 0)
        histogram_idx = nonempty_bins // self.bins
        is_first = np.ones(len(histogram_idx) + 1, bool)
        np.not_equal(histogram_idx[1:], histogram_idx[:-1], out=is_first[1:-1])
        bounds = np.flatnonzero(is_first)
        prefix_sums = np.zeros(len(histogram_idx) + 1, complex)
        np.cumsum(
            np.ravel(histograms.T).view(complex)[nonempty_bins], out=prefix_sums[1:]
        )
        right_sums = (
            np.repeat(prefix_sums[bounds[1:]], np.diff(bounds)) - prefix_sums[:-1]
        )

        node_idx = histogram_idx // self.tried
        weight = level["weight"][nodes][node_idx]
        valid_idx = np.flatnonzero(
            np.minimum(right_sums.real, weight - right_sums.real) >= self.min_leaf_rows
        )
        right_sums = _parts(right_sums[valid_idx])
        node_idx = node_idx[valid_idx]
        weight = weight[valid_idx]
        left_weight = weight - right_sums[0]
        mean_diffs = (
            right_sums[1] / right_sums[0]
            - (level["total"][nodes][node_idx] - right_sums[1]) / left_weight
        )
        gains = mean_diffs**2 * (right_sums[0] * left_weight / weight)
        gains[np.abs(mean_diffs) <= _ROUNDING_TOLERANCE * self.label_range] = -1

        max_gains = np.zeros(len(nodes))
        np.maximum.at(max_gains, node_idx, gains)
        best = np.flatnonzero(gains == max_gains[node_idx])
        best = best[np.diff(node_idx[best], prepend=-1) > 0]
        split_nodes = nodes[node_idx[best]]
        split_pos = valid_idx[best]
        level["feature"][split_nodes] = node_features[
            histogram_idx[split_pos] % self.tried, node_idx[best]
        ]
        level["cut"][split_nodes] = np.where(
            is_first[split_pos], 0, nonempty_bins[split_pos - 1] % self.bins
        )
        level["gain"][split_nodes] = gains[best]
        return right_sums[:, best]


def leaves(
    keys: np.ndarray, sums: np.ndarray, roots: np.ndarray, depths: object
) -> np.ndarray:
    """Create leaf nodes with the given weights and label sums."""
    nodes = np.zeros(len(keys), NODE)
    nodes["key"], nodes["root"], nodes["depth"] = keys, roots, depths
    nodes["weight"], nodes["total"] = sums
    nodes["feature"] = nodes["left"] = nodes["right"] = -1
    return nodes


def children(level: np.ndarray, right_sums: np.ndarray) -> np.ndarray:
    """Set the child indices of a level's split nodes in place and return the next level."""
    split_nodes = np.flatnonzero(level["feature"] >= 0)
    level["left"][split_nodes], level["right"][split_nodes] = np.arange(
        2 * len(split_nodes)
    ).reshape(2, -1)
    parents = level[split_nodes]
    left_sums = np.stack([parents["weight"], parents["total"]]) - right_sums
    keys = _splitmix64(np.concatenate([parents["key"] + 1, parents["key"] + 2]))
    sums = np.hstack([left_sums, right_sums])
    return leaves(
        keys, sums, np.tile(parents["root"], 2), np.tile(parents["depth"] + 1, 2)
    )


def select_rows_at_nodes(
    node_mask: np.ndarray, rows: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows at the selected nodes and their node indices within that selection."""
    row_mask = node_mask[node_idx]
    return rows[row_mask], (np.cumsum(node_mask) - 1)[node_idx[row_mask]]


def route_to_children(
    level: np.ndarray, codes: Codes, rows: np.ndarray, node_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the rows reaching the next level and their new node indices. Preserves sorting by node."""
    is_split = level["feature"] >= 0
    rows, node_idx = select_rows_at_nodes(is_split, rows, node_idx)
    features = level["feature"][is_split][node_idx]
    if isinstance(codes, SparseBins):
        bin_idx = codes.look_up(rows, features)
    else:
        bin_idx = codes.take(rows * codes.shape[1] + features)
    goes_right = bin_idx > level["cut"][is_split][node_idx]
    left = np.flatnonzero(~goes_right)
    right = np.flatnonzero(goes_right)
    child_idx = np.concatenate(
        [node_idx[left], node_idx[right] + np.count_nonzero(is_split)]
    )
    return np.concatenate([rows[left], rows[right]]), child_idx


def number_in_preorder(
    levels: list[np.ndarray], sizes: list[np.ndarray]
) -> list[np.ndarray]:
    """Return the root-relative preorder IDs of each node and its two children (-1 if absent).

    ``sizes`` gives the node count each leaf represents. Subtree sizes of splits are set in place.
    """
    for level, level_sizes, child_sizes in reversed(
        list(zip(levels, sizes, sizes[1:]))
    ):
        level_sizes[level["feature"] >= 0] = 1 + child_sizes.reshape(2, -1).sum(axis=0)
    node_ids = np.zeros(len(levels[0]), np.int64)
    ids_by_level = []
    for level, child_sizes in zip(levels, [*sizes[1:], node_ids[:0]]):
        left_ids = node_ids[level["feature"] >= 0] + 1
        child_ids = np.concatenate(
            [left_ids, left_ids + child_sizes[: len(left_ids)], [-1]]
        )
        ids_by_level.append(
            (node_ids, child_ids[level["left"]], child_ids[level["right"]])
        )
        node_ids = child_ids[:-1]
    return [np.concatenate(column).astype(np.int32) for column in zip(*ids_by_level)]


def _parts(values: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the real and imaginary parts as two rows."""
    return values.view(float).reshape(-1, 2).T


def _splitmix64(bits: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 hash to each element."""
    for shift, multiplier in _SPLITMIX64_STEPS:
        bits = (bits ^ bits >> shift) * multiplier
    return bits ^ bits >> 31
