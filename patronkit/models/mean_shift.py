"""Flat-kernel mean shift clustering, which determines the number of clusters automatically.

The input is a materialised DataFrame of points with a unique ``key`` and a dense ``vector``.
"""

import logging
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.operators.blocks import (
    read_matrix,
    row_slices,
    rows_per_block,
    squared_distances,
    summarise,
)
from patronkit.operators.neighbours import nearest_centre, sample_matrix
from patronkit.runtime import cached, collect_bounded, estimate_partition_count

log = logging.getLogger(__name__)

BANDWIDTH_SAMPLE_ROWS = 2000
MAX_ITERATIONS = 300
# A seed has converged when it shifts by less than this fraction of the bandwidth.
CONVERGENCE_TOLERANCE = 1e-3
MIN_ROWS_PER_TASK = 10_000


def estimate_bandwidth(
    points: DataFrame, key: str, quantile: float = 0.2, seed: int = DEFAULT_SEED
) -> float:
    """Estimate the bandwidth from a sample as the mean of each point's distance ``quantile``."""
    sample = sample_matrix(points, key, "vector", BANDWIDTH_SAMPLE_ROWS, seed)
    kth = max(math.floor(quantile * len(sample)), 1) - 1
    kth_neighbours = np.argpartition(squared_distances(sample, sample), kth, axis=1)[
        :, kth
    ]
    return float(np.linalg.norm(sample - sample[kth_neighbours], axis=1).mean())


def find_modes(points: DataFrame, bandwidth: float) -> np.ndarray:
    """Return the cluster centres of a non-empty DataFrame, densest first.

    Seeds are the non-empty bins of a grid whose bin size is the bandwidth, so their number depends
    on the range of the data rather than the row count. Each iteration shifts all seeds in one scan.
    """
    num_rows, num_features = points.agg(F.count("*"), F.max(F.size("vector"))).first()
    num_partitions = estimate_partition_count(num_rows, MIN_ROWS_PER_TASK)
    with cached(points.select("vector").repartition(num_partitions)) as vectors:
        centres = _get_bin_seeds(vectors, num_features, bandwidth)
        if bandwidth == 0:
            return centres
        active = np.arange(len(centres))
        for _ in range(MAX_ITERATIONS):
            counts, sums = _aggregate_within_bandwidth(
                vectors, centres[active], bandwidth
            )
            active, means = (
                active[counts > 0],
                sums[counts > 0] / counts[counts > 0, None],
            )
            shifts = np.linalg.norm(means - centres[active], axis=1)
            centres[active] = means
            active = active[shifts >= CONVERGENCE_TOLERANCE * bandwidth]
            if not active.size:
                break
        counts, _ = _aggregate_within_bandwidth(vectors, centres, bandwidth)

    modes = [centres[counts.argmax()]]
    for centre in centres[
        np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    ]:
        if np.linalg.norm(np.array(modes) - centre, axis=1).min() > bandwidth:
            modes.append(centre)
    return np.array(modes)


def mean_shift_clusters(points: DataFrame, key: str) -> DataFrame:
    """Add the estimated ``bandwidth``, and the nearest mode's ``cluster_no`` and ``centre``."""
    bandwidth, centres = 0.0, np.zeros((1, 0))
    if not points.isEmpty():
        bandwidth = estimate_bandwidth(points, key)
        centres = find_modes(points, bandwidth)
        log.info("%d clusters at bandwidth %.4f", len(centres), bandwidth)
    centre = constant(centres.tolist(), "array<array<double>>")[F.col("cluster_no")]
    return (
        points.withColumn("bandwidth", F.lit(bandwidth))
        .withColumn("cluster_no", nearest_centre("vector", centres))
        .withColumn("centre", centre)
    )


def _get_bin_seeds(
    vectors: DataFrame, num_features: int, bandwidth: float
) -> np.ndarray:
    grid_point = F.col("vector")
    if bandwidth > 0:
        grid_point = F.transform(
            grid_point, lambda x: F.rint(x / bandwidth) * bandwidth
        )
    seeds = vectors.select(grid_point.alias("node")).distinct()
    rows = collect_bounded(
        seeds, rows_per_block(num_features), "the grid of seeds for this bandwidth"
    )
    return np.array(sorted(row.node for row in rows))


def _aggregate_within_bandwidth(
    vectors: DataFrame, centres: np.ndarray, bandwidth: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the count and sum of the points within the bandwidth of each centre."""

    def aggregate_batch(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        block = read_matrix(batch["vector"])
        counts = np.zeros(len(centres))
        sums = np.zeros_like(centres)
        for chunk in row_slices(len(centres), len(block)):
            in_range = squared_distances(centres[chunk], block) <= bandwidth**2
            counts[chunk], sums[chunk] = in_range.sum(axis=1), in_range @ block
        return counts, sums

    return summarise(vectors, aggregate_batch)
