"""Approximate k-nearest-neighbour search using an inverted file (IVF) index.

Vectors are partitioned into small cells around k-means centres, and each row probes its nearest
cells until it reaches a candidate budget. The required budget depends on the data, so it is
calibrated by running an exact search on a sample and then applied to all rows.

Cells are grouped into shards (the ``district`` column), and a vector is shuffled once to each shard
it probes. To limit shuffling, shards hold nearby cells and grow with the candidate budget.
"""

import logging
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronkit.functions.randomness import DEFAULT_SEED, random_below, uniform
from patronkit.operators.blocks import (
    SparseRows,
    add_parts,
    map_batches,
    read_matrix,
    read_vectors,
    row_slices,
    rows_per_block,
    squared_distances,
    stored_entries,
    summarise,
    to_arrow,
    vector_width,
)
from patronkit.operators.joins import salted_join
from patronkit.operators.sampling import sample_rows, sample_wide_rows
from patronkit.runtime import materialize, create_small_df, estimate_partition_count

log = logging.getLogger(__name__)

Vectors = np.ndarray | SparseRows

DEFAULT_RECALL = 0.96
# The target shard size is a small multiple of the candidate budget, within these bounds.
DISTRICT_ROWS = 2048
MAX_SHARD_ROWS = 16_384
BUDGETS_PER_SHARD = 8
MIN_SHARDS = 8
CALIBRATION_ROWS = 512
TRAINING_ROWS_PER_CELL = 64
KMEANS_ITERATIONS = 2
# Minimum number of candidates to scan per requested neighbour.
MIN_CANDIDATES = 5

# Cell ranking and pairwise distances hold many matrices in memory, so they use smaller blocks.
_CONCURRENT_MATRICES = 16
_PAIR_SCHEMA = "id bigint, neighbour_id bigint, euclidean_distance double"


def approximate_squared_distances(points: Vectors, candidates: Vectors) -> np.ndarray:
    """Compute point-to-candidate squared distances with enough precision for ranking."""
    if not isinstance(points, SparseRows):
        # Distances come from dot products, which are only accurate near the origin.
        origin = np.median(candidates[:16], axis=0)
        return squared_distances(points - origin, candidates - origin)
    if isinstance(candidates, SparseRows):
        dots = points.dots_with(candidates)
        sq_norms = candidates.squared_lengths()
    else:
        dots = points @ np.ascontiguousarray(candidates.T)
        sq_norms = (candidates**2).sum(axis=1)
    return points.squared_lengths()[:, None] + sq_norms - 2 * dots


def nearest_centre(vector: Column | str, centres: np.ndarray) -> Column:
    """Return the index of each vector's nearest centre, breaking ties by lowest index."""

    def assign_batch(vectors: pa.Array) -> np.ndarray:
        assignments = [
            approximate_squared_distances(block, centres).argmin(1)
            for block in _iter_vector_blocks(vectors, len(centres))
        ]
        return np.concatenate(assignments).astype(np.int32)

    return map_batches(vector, assign_batch, "int")


def sample_matrix(
    df: DataFrame, key: str, vector: str, rows: int, seed: int
) -> np.ndarray:
    """Collect up to ``rows`` random vectors from a non-empty DataFrame into a matrix."""
    return read_matrix(
        sample_wide_rows(df, key, rows, seed).select(vector).toArrow()[vector]
    )


def nearest_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    count: int,
    recall: float = DEFAULT_RECALL,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Find the approximate ``count`` nearest neighbours of each row, excluding the row itself.

    Returns ``key, rank_no, neighbour_id, euclidean_distance``. Distances are exact, and ``recall``
    is the approximate fraction of pairs that are true nearest neighbours. Vectors may be dense or
    sparse. At most ``count + 1`` duplicates of a vector are indexed; any further duplicates take
    their neighbours from those rows.
    """
    vectors_df = df.select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    duplicate_window = Window.partitionBy(F.xxhash64("vector"), "vector").orderBy("id")
    numbered = vectors_df.withColumn("copy_no", F.row_number().over(duplicate_window))
    points = materialize(numbered.filter(F.col("copy_no") <= count + 1))
    size, max_copies, width, avg_entries = points.agg(
        F.count("*"),
        F.max("copy_no"),
        F.max(vector_width(vectors_df, "vector")),
        F.ceil(F.avg(stored_entries(vectors_df, "vector"))),
    ).first()

    pairs = create_small_df(df.sparkSession, [], _PAIR_SCHEMA)
    if size:
        partitioned = points.drop("copy_no").repartition(
            estimate_partition_count(size, DISTRICT_ROWS), "id"
        )
        index = _Cells.fit(partitioned, size, width, avg_entries, count, recall, seed)
        routed = materialize(partitioned.withColumn("route", index.route("vector")))
        shard_rows = max(size * index.per_district // len(index.centres), DISTRICT_ROWS)
        pairs = _search_districts(
            routed, min(2 * shard_rows, rows_per_block(avg_entries)), count
        )

    distance_window = Window.partitionBy("id").orderBy(
        "euclidean_distance", "neighbour_id"
    )
    pairs = pairs.withColumn("rank_no", F.row_number().over(distance_window))
    pairs = pairs.filter(F.col("rank_no") <= count)
    if max_copies == count + 1:
        pairs = pairs.unionByName(
            _neighbours_of_excess_duplicates(vectors_df, points, count)
        )
    return pairs.select(
        F.col("id").alias(key), "rank_no", "neighbour_id", "euclidean_distance"
    )


def _neighbours_of_excess_duplicates(
    rows: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    indexed_duplicates = (
        points.groupBy("vector")
        .agg(F.sort_array(F.collect_list("id")).alias("ids"))
        .filter(F.size("ids") > count)
    )
    return (
        salted_join(rows, indexed_duplicates, ["vector"])
        .filter(~F.array_contains("ids", F.col("id")))
        .select(
            "id",
            F.posexplode(F.slice("ids", 1, count)).alias("rank_no", "neighbour_id"),
        )
        .withColumns(
            {"rank_no": F.col("rank_no") + 1, "euclidean_distance": F.lit(0.0)}
        )
    )


def _iter_vector_blocks(vectors: pa.Array, candidate_count: int) -> Iterator[Vectors]:
    slices = row_slices(len(vectors), candidate_count * _CONCURRENT_MATRICES)
    return (read_vectors(vectors[row_slice]) for row_slice in slices)


def _select_k_nearest(
    squares: np.ndarray, labels: np.ndarray, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the ``count`` smallest squared distances per row and their labels, unsorted."""
    top_indices = np.argpartition(squares, min(count, squares.shape[1]) - 1, axis=1)[
        :, :count
    ]
    labels = np.broadcast_to(labels, squares.shape)
    return np.take_along_axis(squares, top_indices, 1), np.take_along_axis(
        labels, top_indices, 1
    )


@dataclass(frozen=True)
class _Cells:
    """IVF index holding cell centres, cell sizes, cells per shard and the candidate budget."""

    centres: np.ndarray
    sizes: np.ndarray
    per_district: int
    budget: int

    @classmethod
    def fit(
        cls,
        points: DataFrame,
        size: int,
        width: int,
        avg_entries: int,
        count: int,
        recall: float,
        seed: int,
    ) -> "_Cells":
        # Beyond O(sqrt(n)) cells, selecting cells to probe would cost more than searching them.
        cell_count = min(2 * math.isqrt(size), size, rows_per_block(width))
        centres = _fit_cell_centres(points, size, cell_count, seed)
        sample_df = sample_rows(
            points, "id", min(CALIBRATION_ROWS, rows_per_block(avg_entries)), seed + 1
        )
        sample = read_vectors(sample_df.select("vector").toArrow()["vector"])
        sizes, neighbour_cells = _collect_calibration_stats(
            points, centres, sample, count
        )

        rows_before = _count_rows_in_nearer_cells(
            approximate_squared_distances(sample, centres), sizes
        )
        required_budgets = (
            np.append(np.take_along_axis(rows_before, neighbour_cells, 1), 0) + 1
        )
        budget = max(
            int(np.quantile(required_budgets, recall, method="higher")),
            MIN_CANDIDATES * count,
        )
        shard_rows = min(
            BUDGETS_PER_SHARD * budget, MAX_SHARD_ROWS, rows_per_block(2 * avg_entries)
        )
        target_cells = max(shard_rows, DISTRICT_ROWS) * cell_count // size
        cells_per_shard = max(min(target_cells, cell_count // MIN_SHARDS), 1)
        order = _side_by_side(centres, cells_per_shard)

        shard_offsets = np.arange(0, cell_count, cells_per_shard)
        avg_shards = (
            np.logical_or.reduceat(
                rows_before[:, order] < budget, shard_offsets, axis=1
            )
            .sum(axis=1)
            .mean()
        )
        avg_candidates = ((rows_before < budget) @ sizes).mean()
        summary = "%d rows in %d cells; %.1f districts and %.0f candidates per row"
        log.info(summary, size, cell_count, avg_shards, avg_candidates)
        return cls(centres[order], sizes[order], cells_per_shard, budget)

    def route(self, vector: str) -> Column:
        """Return each vector's assigned cell (``home``) and the cells to probe (``visits``).

        Each entry holds a shard id (``district``) and the relevant ``cells`` in that shard.
        """
        centres, sizes, cells_per_shard, budget = vars(self).values()

        def route_block(block: Vectors) -> pa.Array:
            sq_distances = approximate_squared_distances(block, centres)
            assigned_cells = sq_distances.argmin(axis=1)
            rows, cells = np.nonzero(
                _count_rows_in_nearer_cells(sq_distances, sizes) < budget
            )
            shards = cells // cells_per_shard
            probe_offsets = np.flatnonzero(
                np.diff(rows * len(centres) + shards, prepend=-1)
            )
            cell_lists = pa.ListArray.from_arrays(
                np.append(probe_offsets, len(cells)), cells.astype(np.int32)
            )
            probes = to_arrow({"district": shards[probe_offsets], "cells": cell_lists})
            row_offsets = np.searchsorted(
                rows[probe_offsets], np.arange(len(block) + 1)
            )
            return to_arrow(
                {
                    "home": {
                        "district": assigned_cells // cells_per_shard,
                        "cells": np.int32(assigned_cells[:, None]),
                    },
                    "visits": pa.ListArray.from_arrays(row_offsets, probes),
                }
            )

        shard_schema = "struct<district: bigint, cells: array<int>>"
        return map_batches(
            vector,
            lambda vectors: pa.concat_arrays(
                list(map(route_block, _iter_vector_blocks(vectors, len(centres))))
            ),
            f"struct<home: {shard_schema}, visits: array<{shard_schema}>>",
        )


def _side_by_side(centres: np.ndarray, group_size: int) -> np.ndarray:
    """Return indices that order nearby centres into consecutive groups of ``group_size``.

    Centres are split recursively along the axis with the highest variance.
    """
    if len(centres) <= group_size or group_size == 1:
        return np.arange(len(centres))
    axis_order = np.argsort(centres[:, centres.var(axis=0).argmax()], kind="stable")
    halves = np.split(
        axis_order, [math.ceil(len(centres) / group_size) // 2 * group_size]
    )
    return np.concatenate(
        [half[_side_by_side(centres[half], group_size)] for half in halves]
    )


def _count_rows_in_nearer_cells(squares: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each query and cell, count the rows in all cells that are closer to the query."""
    order = np.argsort(squares, axis=1, kind="stable")
    rows_before = np.empty_like(order)
    np.put_along_axis(
        rows_before, order, np.cumsum(sizes[order], axis=1) - sizes[order], axis=1
    )
    return rows_before


def _fit_cell_centres(
    points: DataFrame, size: int, cell_count: int, seed: int
) -> np.ndarray:
    """Initialise centres from random rows, then run k-means on a sample to balance cell sizes."""
    centres = sample_matrix(points, "id", "vector", cell_count, seed)
    training_fraction = TRAINING_ROWS_PER_CELL * cell_count / size
    training_df = points.filter(uniform(seed, "cells", "id") < training_fraction)

    def aggregate_block(block: Vectors) -> tuple[np.ndarray, np.ndarray]:
        cells = approximate_squared_distances(block, centres).argmin(axis=1)
        sums = np.zeros_like(centres)
        if isinstance(block, SparseRows):
            np.add.at(sums, (cells[block.entry_rows()], block.indices), block.values)
        else:
            np.add.at(sums, cells, block)
        return sums, np.bincount(cells, minlength=cell_count)

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        return reduce(
            add_parts,
            map(aggregate_block, _iter_vector_blocks(batch["vector"], cell_count)),
        )

    for _ in range(KMEANS_ITERATIONS):
        sums, counts = summarise(training_df, aggregate_batch)
        centres = (centres + sums) / (1 + counts[:, None])
    return centres


def _collect_calibration_stats(
    points: DataFrame, centres: np.ndarray, sample: Vectors, count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all cell sizes and the cells containing each sampled row's true nearest neighbours."""

    def aggregate_block(block: Vectors) -> tuple[np.ndarray, ...]:
        cells = approximate_squared_distances(block, centres).argmin(axis=1)
        nearest = _select_k_nearest(
            approximate_squared_distances(sample, block), cells, count + 1
        )
        return np.bincount(cells, minlength=len(centres)), *nearest

    def merge(left: tuple, right: tuple) -> tuple[np.ndarray, ...]:
        sq_distances, cells = map(np.hstack, zip(left[1:], right[1:]))
        return left[0] + right[0], *_select_k_nearest(sq_distances, cells, count + 1)

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        return reduce(
            merge,
            map(
                aggregate_block,
                _iter_vector_blocks(batch["vector"], len(centres) + len(sample)),
            ),
        )

    sizes, sq_distances, cells = summarise(
        points.sortWithinPartitions("id"), aggregate_batch, merge
    )
    # Drop the closest match, which is the sampled row itself.
    return sizes, np.take_along_axis(cells, np.argsort(sq_distances, axis=1)[:, 1:], 1)


def _search_districts(placed: DataFrame, block_rows: int, count: int) -> DataFrame:
    """Find each query's nearest neighbours within the cells it probes in each shard.

    Large shards are split into member blocks and query blocks, and each pair of blocks is searched
    separately. This bounds task size regardless of shard size without skipping any candidates.
    """
    members = placed.select(
        "id", "vector", "route.home.*", F.lit(True).alias("is_member")
    )
    queries = placed.select("id", "vector", F.inline("route.visits"), F.lit(False))
    assignments = members.union(queries)
    is_member = F.col("is_member")
    block_counts = assignments.groupBy("district").agg(
        F.ceil(F.count_if(is_member) / block_rows).alias("member_blocks"),
        F.ceil(F.count_if(~is_member) / block_rows).alias("visitor_blocks"),
    )

    def assign_blocks(count_col: str, is_salted_side: Column) -> Column:
        salt = F.array(random_below(F.col(count_col), 0, count_col, "id"))
        return F.explode(
            F.when(is_salted_side, salt).otherwise(
                F.sequence(F.lit(0), F.col(count_col) - 1)
            )
        )

    return (
        assignments.join(
            F.broadcast(block_counts.filter("member_blocks > 0")), "district"
        )
        .withColumn("member_block", assign_blocks("member_blocks", is_member))
        .withColumn("visitor_block", assign_blocks("visitor_blocks", ~is_member))
        .groupBy("district", "member_block", "visitor_block")
        .applyInArrow(lambda task: _search(task, count + 1), _PAIR_SCHEMA)
        .filter(F.col("id") != F.col("neighbour_id"))
    )


def _rows_by_cell(cell_lists: pa.ListArray) -> Iterator[np.ndarray]:
    """Yield the indices of the rows that reference each cell, in ascending cell order."""
    cells = cell_lists.flatten().to_numpy()
    end_offsets = np.cumsum(pc.list_value_length(cell_lists).to_numpy())
    for cell in np.unique(cells):
        yield np.searchsorted(end_offsets, np.flatnonzero(cells == cell), side="right")


def _search(task: pa.Table, count: int) -> pa.Table:
    task = task.sort_by([("id", "ascending"), ("is_member", "ascending")])
    ids = task["id"].to_numpy()
    vectors = read_vectors(task["vector"])
    is_member = task["is_member"].to_numpy()

    sq_distances = np.full((len(ids), count), np.inf)
    nearest = np.full((len(ids), count), -1)
    select_nearest = partial(_select_k_nearest, count=count)
    for cell_rows in _rows_by_cell(task["cells"].combine_chunks()):
        members = cell_rows[is_member[cell_rows]]
        queries = cell_rows[~is_member[cell_rows]]
        if not len(members):
            continue
        for row_slice in row_slices(len(queries), len(members) * _CONCURRENT_MATRICES):
            query_block = queries[row_slice]
            cell_nearest = select_nearest(
                approximate_squared_distances(vectors[query_block], vectors[members]),
                members,
            )
            candidates = map(
                np.hstack,
                zip((sq_distances[query_block], nearest[query_block]), cell_nearest),
            )
            sq_distances[query_block], nearest[query_block] = select_nearest(
                *candidates
            )

    query_idx = np.nonzero(nearest >= 0)[0]
    neighbour_idx = nearest[nearest >= 0]
    if isinstance(vectors, SparseRows):
        distances = vectors[query_idx].distances_to(vectors[neighbour_idx])
    else:
        distances = np.empty(len(query_idx))
        for row_slice in row_slices(
            len(query_idx), vectors.shape[1] * _CONCURRENT_MATRICES
        ):
            distances[row_slice] = np.linalg.norm(
                vectors[query_idx[row_slice]] - vectors[neighbour_idx[row_slice]],
                axis=1,
            )
    return pa.table(
        {
            "id": ids[query_idx],
            "neighbour_id": ids[neighbour_idx],
            "euclidean_distance": distances,
        }
    )
