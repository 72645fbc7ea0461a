"""Approximate nearest neighbours by cosine similarity of sparse term vectors, using an LSH forest.

Each tree of the forest (Bawa et al., 2005) ranks a row's terms by weighted MinHash, so a term ranks
first with probability equal to its share of the row's squared norm. Rows are sorted by their top
few terms and split into equal-sized leaves, and only rows in the same leaf are compared. The larger
the table, the more terms the rows of a leaf share, and frequent terms cannot skew the leaf sizes.

Each tree shuffles every vector, and more leaves per tree require more trees. The leaf size
therefore grows with large tables, up to a limit at which the cosines fit in one temporary matrix.

The number of trees needed depends on the data, so it is found empirically: an exact search on a
sample of rows provides the ground truth, and trees are added until it reaches the target recall.
"""

import logging
import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum
from patronkit.functions.randomness import DEFAULT_SEED, random_key
from patronkit.functions.vectors import unit_length
from patronkit.operators.blocks import (
    SparseRows,
    map_batches,
    read_vectors,
    row_slices,
    summarise,
)
from patronkit.operators.joins import salted_join
from patronkit.operators.ordering import with_position
from patronkit.operators.sampling import sample_rows
from patronkit.runtime import RollingCheckpoint, create_small_df, store

log = logging.getLogger(__name__)

# Cosines that are equal to this many decimal places are treated as ties.
COSINE_DECIMALS = 9
LEADING_TERMS = 5
BITS_PER_TERM = 12
# Maximum number of trees searched at once, which limits the copies of a vector in one shuffle.
MAX_TREES_PER_STEP = 32

_PAIR_SCHEMA = "id bigint, neighbour_id bigint, cosine double"
# The relative error of a float32 sum of positive products is well below this tolerance.
_APPROXIMATE_COSINE_TOLERANCE = 1e-3
_ARRAYS_PER_ENTRY = 8
# The two (shift, multiplier) mixing steps of the SplitMix64 hash.
_SPLITMIX64_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB))


@dataclass(frozen=True)
class SearchSettings:
    """LSH forest settings. Trees are added until a sample of ``audit_rows`` reaches ``recall``.

    The leaf size is ``leaf_rows``, growing up to ``most_leaf_rows`` to fit in ``wanted_leaves``.
    """

    recall: float = 0.95
    leaf_rows: int = 64
    first_trees: int = 16
    audit_rows: int = 256
    seed: int = DEFAULT_SEED
    wanted_leaves: int = 256
    most_leaf_rows: int = 2048

    def leaves(self, rows: int) -> int:
        """Return the number of leaves per tree for the given row count."""
        max_leaves = max(self.wanted_leaves, math.ceil(rows / self.most_leaf_rows))
        return min(math.ceil(rows / self.leaf_rows), max_leaves)


@dataclass(frozen=True)
class NeighbourSearchResult:
    """The neighbour ``pairs``, the estimated ``recall`` and the number of comparisons per row."""

    pairs: DataFrame
    recall: float
    candidates_per_row: int


def cosine_neighbours(
    df: DataFrame,
    key: str,
    vector: str,
    count: int,
    settings: SearchSettings = SearchSettings(),
) -> NeighbourSearchResult:
    """Find the nearest neighbours of sparse vectors with positive weights.

    The pairs have the columns ``key, rank_no, neighbour_id, cosine``. A row's candidates are the
    other rows that share a term with it. Its top ``count`` candidates are returned, or all if there
    are fewer, ranked by exact cosine and then by id. The result is deterministic for a given input
    and seed.
    """
    weights = F.col(vector)["values"]
    unit_vec = F.col(vector).withField("values", unit_length(weights))
    points = store(
        df.filter(F.size(weights) > 0).select(F.col(key), unit_vec).toDF("id", "vector")
    )
    size = points.count()
    checkpoint = RollingCheckpoint()
    leaves = settings.leaves(size)

    top_k = _top_k_pairs(create_small_df(df.sparkSession, [], _PAIR_SCHEMA), count)
    trees = range(0)
    recall = 1.0
    if leaves == 1:
        trees = range(1)
        top_k = checkpoint(
            _top_k_pairs(
                _search(points, size, leaves, trees, count, settings.seed), count
            )
        )
    elif leaves > 1:
        ground_truth = _ground_truth_cosines(points, count, settings)
        recall = -math.inf
        while recall < settings.recall:
            trees = range(
                trees.stop, trees.stop + _trees_to_add(trees.stop, recall, settings)
            )
            new_pairs = _search(points, size, leaves, trees, count, settings.seed)
            top_k = checkpoint(
                _top_k_pairs(top_k.drop("rank_no").union(new_pairs), count)
            )
            if (
                incomplete := _rows_missing_neighbours(points, top_k, count)
            ) is not None:
                fallback_pairs = _posting_list_candidates(incomplete, points, count)
                top_k = checkpoint(
                    _top_k_pairs(top_k.drop("rank_no").union(fallback_pairs), count)
                )
            recall = _estimate_recall(top_k, ground_truth)

    num_candidates = trees.stop * max(math.ceil(size / max(leaves, 1)) - 1, 0)
    log.info(
        "%d rows: %d candidates per row give a recall of %.3f",
        size,
        num_candidates,
        recall,
    )
    pairs = top_k.select(F.col("id").alias(key), "rank_no", "neighbour_id", "cosine")
    return NeighbourSearchResult(pairs, recall, num_candidates)


def _trees_to_add(trees: int, recall: float, settings: SearchSettings) -> int:
    """Estimate the extra trees needed, assuming a constant hit rate per tree, plus a 50% margin."""
    if recall <= 0:
        return settings.first_trees
    target_recall = min(settings.recall, 1 - 1 / settings.audit_rows)
    extra_trees = trees * (math.log1p(-target_recall) / math.log1p(-recall) - 1)
    return min(max(math.ceil(1.5 * extra_trees), trees // 4, 1), MAX_TREES_PER_STEP)


def _hash_terms(terms: np.ndarray, seed: int, tree: int) -> np.ndarray:
    bits = terms.astype(np.uint64) + np.random.SeedSequence(
        [seed, tree]
    ).generate_state(1, "u8")
    for shift, multiplier in _SPLITMIX64_STEPS:
        bits = (bits ^ bits >> shift) * multiplier
    return bits ^ bits >> 31


def _compute_sort_keys(rows: SparseRows, seed: int, tree: int) -> np.ndarray:
    """Pack short hashes of each row's top terms in one tree, with the first in the high bits."""
    hashes = _hash_terms(rows.indices, seed, tree)
    offsets = np.cumsum(rows.lengths) - rows.lengths
    exp_draws = -np.log(((hashes >> BITS_PER_TERM) + 0.5) / 2.0 ** (64 - BITS_PER_TERM))
    priorities = rows.values**2 / exp_draws
    sort_keys = np.zeros(len(rows), np.int64)
    for rank in range(LEADING_TERMS):
        row_max = np.repeat(np.maximum.reduceat(priorities, offsets), rows.lengths)
        max_idx = np.flatnonzero(priorities == row_max)
        top_idx = max_idx[np.searchsorted(max_idx, offsets)]
        short_hashes = (hashes[top_idx] % (1 << BITS_PER_TERM)).astype(np.int64)
        sort_keys = sort_keys << BITS_PER_TERM | np.where(
            rows.lengths > rank, short_hashes, 0
        )
        priorities[top_idx] = -np.inf
    return sort_keys


def _search(
    points: DataFrame, size: int, leaves: int, trees: range, count: int, seed: int
) -> DataFrame:
    """Find each row's top neighbours in its leaf of each tree. Only ids are sorted, not vectors."""

    def compute_batch_keys(vectors: pa.Array) -> np.ndarray:
        rows = read_vectors(vectors)
        return np.column_stack([_compute_sort_keys(rows, seed, tree) for tree in trees])

    keys = points.select(
        "id", F.posexplode(map_batches("vector", compute_batch_keys, "array<bigint>"))
    )
    tiebreaker = random_key(seed + trees.start, "leaf", "tree", "id")
    keys = store(keys.toDF("id", "tree", "code"))
    # Every tree contains all rows, so leaves never span trees and are numbered in tree order.
    leaf = F.expr(f"CAST(place AS decimal(19)) * {leaves} div {size}").alias("leaf")
    ranked = with_position(keys, ["tree", "code", tiebreaker], "place")
    leaf_assignments = ranked.groupBy("id").agg(F.collect_list(leaf).alias("leaves"))
    return (
        points.join(leaf_assignments, "id")
        .select("id", "vector", F.explode("leaves").alias("leaf"))
        .groupBy("leaf")
        .applyInArrow(
            lambda leaf_rows: _score_leaf_pairs(leaf_rows, count), _PAIR_SCHEMA
        )
    )


def _score_leaf_pairs(leaf: pa.Table, count: int) -> pa.Table:
    leaf = leaf.sort_by("id")
    ids = leaf["id"].to_numpy()
    vectors = read_vectors(leaf["vector"])
    left, right = _candidate_pairs(vectors, count)
    cosines = np.empty(len(left))
    for chunk in row_slices(len(left), _ARRAYS_PER_ENTRY * vectors.lengths.max()):
        cosines[chunk] = vectors[left[chunk]].paired_dots(vectors[right[chunk]])
    top_k = np.lexsort((-cosines, left))[_positions_in_runs(left) < count]
    pairs = {
        "id": ids[left[top_k]],
        "neighbour_id": ids[right[top_k]],
        "cosine": cosines[top_k],
    }
    return pa.table(pairs)


def _candidate_pairs(vectors: SparseRows, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted index pairs that may be in a row's top ``count``, by approximate cosine."""
    approx = _approximate_cosines(vectors)
    np.fill_diagonal(approx, 0)
    # Ties are broken by row order, so surplus duplicates of a vector never reach any row's top k.
    entry_hashes = _hash_terms(
        vectors.values.view(np.uint64) ^ _hash_terms(vectors.indices, 0, 0), 0, 0
    )
    row_hashes = np.add.reduceat(
        entry_hashes, np.cumsum(vectors.lengths) - vectors.lengths
    )
    hash_order = np.argsort(row_hashes, kind="stable")
    approx[:, hash_order[_positions_in_runs(row_hashes[hash_order]) > count]] = 0

    kth = max(len(approx) - count, 0)
    cutoff = np.partition(approx, kth, axis=1)[:, kth, None] * (
        1 - _APPROXIMATE_COSINE_TOLERANCE
    )
    return np.divmod(np.flatnonzero(approx > cutoff), len(approx))


def _approximate_cosines(vectors: SparseRows) -> np.ndarray:
    """Compute pairwise cosines in float32, using dense matrix products over the shared terms."""
    _, terms, doc_freq = np.unique(
        vectors.indices, return_inverse=True, return_counts=True
    )
    width = np.count_nonzero(doc_freq > 1)
    row_idx = vectors.entry_rows()
    col_idx = np.where(doc_freq > 1, np.cumsum(doc_freq > 1) - 1, -1)[terms]
    cosines = np.zeros((len(vectors), len(vectors)), np.float32)
    for chunk in row_slices(width, len(vectors)):
        block = np.zeros(
            (len(vectors), min(chunk.stop, width) - chunk.start), np.float32
        )
        in_chunk = (col_idx >= chunk.start) & (col_idx < chunk.stop)
        block[row_idx[in_chunk], col_idx[in_chunk] - chunk.start] = vectors.values[
            in_chunk
        ]
        cosines += block @ block.T
    return cosines


def _positions_in_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run of equal values."""
    return np.arange(len(sorted_values)) - np.searchsorted(sorted_values, sorted_values)


def _top_k_pairs(pairs: DataFrame, count: int) -> DataFrame:
    window = Window.partitionBy("id").orderBy(
        -F.round("cosine", COSINE_DECIMALS), "neighbour_id"
    )
    return (
        pairs.repartition("id")
        .groupBy("id", "neighbour_id")
        .agg(F.least(F.max("cosine"), F.lit(1.0)).alias("cosine"))
        .withColumn("rank_no", F.row_number().over(window))
        .filter(F.col("rank_no") <= count)
    )


def _rows_missing_neighbours(
    points: DataFrame, top_k: DataFrame, count: int
) -> DataFrame | None:
    """Return the rows with fewer than ``count`` neighbours, or None if there are none."""
    incomplete = points.join(top_k.filter(F.col("rank_no") == count), "id", "left_anti")
    return None if incomplete.isEmpty() else store(incomplete)


def _posting_list_candidates(
    queries: DataFrame, points: DataFrame, count: int
) -> DataFrame:
    """Pair each query row with the top entries of its terms' posting lists.

    Each list keeps ``count + 1`` entries, so a row lacks neighbours only if no candidates remain.
    """

    def to_postings(rows: DataFrame) -> DataFrame:
        entries = F.inline(F.arrays_zip("vector.indices", "vector.values"))
        return rows.select("id", entries.alias("term", "weight"))

    def to_weight_maps(rows: DataFrame) -> DataFrame:
        return rows.select("id", F.map_from_arrays("vector.indices", "vector.values"))

    window = Window.partitionBy("term").orderBy(F.desc("weight"), "id")
    ranked = to_postings(points).withColumn("place", F.row_number().over(window))
    top_postings = ranked.filter(F.col("place") <= count + 1).selectExpr(
        "term", "id AS neighbour_id"
    )
    matches = salted_join(to_postings(queries), store(top_postings), ["term"]).filter(
        "id <> neighbour_id"
    )
    pairs = store(matches.select("id", "neighbour_id").distinct())

    products = F.map_zip_with(
        "own", "other", lambda _, left, right: F.zeroifnull(left * right)
    )
    return (
        salted_join(
            pairs,
            to_weight_maps(points).toDF("neighbour_id", "other"),
            ["neighbour_id"],
        )
        .join(to_weight_maps(queries).toDF("id", "own"), "id")
        .select("id", "neighbour_id", array_sum(F.map_values(products)).alias("cosine"))
    )


def _ground_truth_cosines(
    points: DataFrame, count: int, settings: SearchSettings
) -> dict[int, np.ndarray]:
    """Compute the exact top cosines of sampled rows, in descending order, in one full scan."""
    sampled = sample_rows(points, "id", settings.audit_rows, settings.seed).toArrow()
    queries = read_vectors(sampled["vector"])

    def merge_top_k(*cosines: np.ndarray) -> np.ndarray:
        return -np.sort(-np.hstack(cosines), axis=1)[:, : count + 1]

    def score_batch(batch: pa.RecordBatch) -> np.ndarray:
        blocks = (
            batch["vector"][rows] for rows in row_slices(len(batch), len(queries))
        )
        return reduce(
            merge_top_k,
            (merge_top_k(queries.dots_with(read_vectors(block))) for block in blocks),
        )

    # Drop the highest cosine, which is the sampled row's self-similarity.
    top_k = summarise(points, score_batch, merge_top_k)[:, 1:]
    return {
        key: cosines[cosines > 0]
        for key, cosines in zip(sampled["id"].to_pylist(), top_k)
    }


def _estimate_recall(top_k: DataFrame, ground_truth: dict[int, np.ndarray]) -> float:
    """Estimate recall, counting a pair as a hit if it reaches its row's lowest true top-k score."""
    retrieved = top_k.filter(F.col("id").isin(list(ground_truth))).collect()
    hits = sum(
        (ground_truth[row.id] <= row.cosine + 10.0**-COSINE_DECIMALS).any()
        for row in retrieved
    )
    num_expected = sum(map(len, ground_truth.values()))
    return float(hits / num_expected) if num_expected else 1.0
