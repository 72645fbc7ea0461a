"""Count each vector's links in a large near-duplicate cluster without materializing the pairs.

A cluster's *core* is close enough to its centroid that all core members are linked. For the rest:

1. Vectors are sorted along a space-filling curve and partitioned into *bundles*. Each bundle is
   recursively bisected into compact *balls*, as in a ball tree.
2. Balls are compared using only their centres and radii. By the triangle inequality, a pair of
   balls is fully linked, fully unlinked, or ambiguous.
3. Vectors are compared pairwise only for ambiguous pairs. A ball is shuffled once to each bundle
   that contains one of its ambiguous partners.

An elongated or multimodal cluster therefore costs far less than an all-pairs comparison. In a
unimodal cluster whose spread is close to the threshold angle, every pair of balls is ambiguous,
and only bundling reduces the work.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.llm.batches import map_groups
from patronkit.llm.graph import join_group_aggregate
from patronkit.operators.blocks import map_batches, rows_per_block
from patronkit.operators.ordering import with_position
from patronkit.runtime import create_small_df, store

COSINE_TOLERANCE = 1e-9
ANGLE_TOLERANCE = math.acos(1 - COSINE_TOLERANCE)
# Use smaller bundles for small inputs so the work is still distributed across tasks.
MIN_BUNDLES = 8
# Balls with a radius above the threshold angle prune poorly, so cap them at this size fraction.
WIDE_BALL_SHARE = 1 / 8

_CURVE_AXES, _CURVE_BITS = 3, 20
_KEY_COLUMNS = ["root", "home", "node"]
_LINK_COUNTS_SCHEMA = "root long, home long, node long, links long"
_BALL_COMPARISON_SCHEMA = (
    "root long, ball long, partner long, partner_bundle long, sure_rows long"
)


@dataclass(frozen=True)
class LinkCountSettings:
    """``threshold`` is the minimum cosine similarity for a link. Sizes affect only performance."""

    threshold: float
    ball_rows: int = 256
    bundle_rows: int = 8192
    balls_per_block: int = 1024
    seed: int = DEFAULT_SEED


def normalize_rows(vectors: pa.Array) -> np.ndarray:
    """L2-normalize non-zero, equal-length vectors into a matrix without overflow or underflow."""
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1).astype(np.float64)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt(np.einsum("ij,ij->i", matrix, matrix))[:, None]


def count_links(nodes: DataFrame, settings: LinkCountSettings) -> DataFrame:
    """Return ``(root, home, node, links)``, the exact count of linked rows from other nodes.

    ``nodes`` has one row per ``node`` and cluster ``root`` it is compared in, with ``vector``,
    ``copies`` and ``is_core``. A node is a member of its ``home`` cluster and a visitor elsewhere.
    Members count links to members and visitors; visitors count only links to members. Nodes
    without links are omitted.
    """
    num_rows, num_dims = nodes.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not num_rows:
        return create_small_df(nodes.sparkSession, [], _LINK_COUNTS_SCHEMA)

    target_rows = max(math.ceil(num_rows / MIN_BUNDLES), settings.ball_rows)
    bundle_rows = min(target_rows, settings.bundle_rows, rows_per_block(num_dims))
    members = store(_assign_balls(nodes, bundle_rows, settings))
    balls = members.filter(F.col("node") == F.col("ball")).drop("vector")
    verdicts = store(_compare_balls(balls, settings))

    ball_links = (
        verdicts.filter("sure_rows > 0").groupBy("root", "ball").sum("sure_rows")
    )
    guaranteed_links = members.join(ball_links, ["root", "ball"]).select(
        *_KEY_COLUMNS, "sum(sure_rows)"
    )
    core_sizes = (
        balls.filter("is_core").groupBy("root").agg(F.sum("ball_copies").alias("n"))
    )
    core_members = join_group_aggregate(
        members.filter("is_core").select(*_KEY_COLUMNS, "copies"), core_sizes, "root"
    )
    return (
        _count_links_in_tiles(_doubtful_tiles(members, verdicts), settings.threshold)
        .union(guaranteed_links)
        .union(core_members.select(*_KEY_COLUMNS, F.col("n") - F.col("copies")))
        .filter("links > 0")
        .groupBy(*_KEY_COLUMNS)
        .agg(F.sum("links").alias("links"))
    )


def _z_order_keys(vectors: pa.Array, seed: int) -> np.ndarray:
    """Compute a Z-order key for each normalized vector from a few random projections."""
    dims = vectors.value_lengths().to_numpy()
    keys = np.zeros(len(vectors), np.int64)
    for dim in np.unique(dims):
        axes = np.random.default_rng(seed).normal(size=(dim, _CURVE_AXES))
        projections = normalize_rows(vectors.filter(dims == dim)) @ (
            axes / np.linalg.norm(axes, axis=0)
        )
        quantized = np.rint((projections + 1) / 2 * (2**_CURVE_BITS - 1)).astype(
            np.int64
        )
        keys[dims == dim] = sum(
            (quantized >> bit & 1) @ (1 << _CURVE_AXES * bit + np.arange(_CURVE_AXES))
            for bit in range(_CURVE_BITS)
        )
    return keys


def _assign_balls(
    nodes: DataFrame, bundle_rows: int, settings: LinkCountSettings
) -> DataFrame:
    """Assign each row a ``bundle`` and ``ball``. Visitor, core and other rows get separate balls.

    A ball's ID is the ID of a representative node, and only that node's row stores the ``centre``.
    """
    z_order_key = map_batches(
        "vector", lambda vectors: _z_order_keys(vectors, settings.seed), "bigint"
    )
    sort_columns = ["root", "is_core", "curve_place", "node"]
    ordered = with_position(
        nodes.withColumn("curve_place", z_order_key), sort_columns, "position"
    )
    bundled = ordered.select(
        *nodes.columns, F.expr(f"position div {bundle_rows} AS bundle")
    )

    def split_bundle(bundle: pa.RecordBatch) -> list[np.ndarray]:
        columns = {
            name: bundle[name].to_numpy(zero_copy_only=False)
            for name in bundle.schema.names
        }
        unit_vectors = normalize_rows(bundle["vector"])
        num_rows = len(bundle)
        roles = 2 * (columns["home"] != columns["root"]) + columns["is_core"]
        ball_ids, ball_copies = np.zeros((2, num_rows), np.int64)
        centres = np.full(num_rows, None)
        radii = np.zeros(num_rows)
        for role in np.unique(roles):
            for rows, centre, radius in _bisect_into_balls(
                unit_vectors, np.flatnonzero(roles == role), settings
            ):
                ball_ids[rows], ball_copies[rows] = (
                    columns["node"][rows[0]],
                    columns["copies"][rows].sum(),
                )
                centres[rows[0]], radii[rows] = centre, radius
        return [*columns.values(), ball_ids, ball_copies, centres, radii]

    input_fields = ", ".join(f"{name} {dtype}" for name, dtype in bundled.dtypes)
    ball_fields = "ball long, ball_copies long, centre array<double>, radius double"
    return map_groups(
        bundled, ["root", "bundle"], split_bundle, f"{input_fields}, {ball_fields}"
    )


def _bisect_into_balls(
    unit_vectors: np.ndarray, rows: np.ndarray, settings: LinkCountSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """Yield each ball's row indices, centre and radius, splitting midway between distant pivots."""
    threshold_angle = math.acos(settings.threshold)
    stack = [rows]
    while stack:
        rows = stack.pop()
        points = unit_vectors[rows]
        vector_sum = points.sum(axis=0)
        # If the vectors nearly cancel out, any direction works as the centre.
        centre = (
            vector_sum / norm
            if (norm := np.linalg.norm(vector_sum)) > 0.5
            else points[0]
        )
        cosines = points @ centre
        radius = math.acos(cosines.min().clip(-1, 1)) + ANGLE_TOLERANCE
        if len(rows) <= max(
            settings.ball_rows * (WIDE_BALL_SHARE if radius > threshold_angle else 1), 1
        ):
            yield rows, centre, radius
            continue
        pivot = points[cosines.argmin()]
        is_near_pivot = points @ (pivot - points[(points @ pivot).argmin()]) > 0
        if is_near_pivot.all() or not is_near_pivot.any():
            is_near_pivot = np.arange(len(rows)) % 2 == 0
        stack += [rows[is_near_pivot], rows[~is_near_pivot]]


def _compare_balls(balls: DataFrame, settings: LinkCountSettings) -> DataFrame:
    """Return per-ball rows of guaranteed link counts (``sure_rows``) or ambiguous partners."""
    threshold_angle = math.acos(settings.threshold)

    def compare_tile(tile: pa.RecordBatch) -> list[np.ndarray]:
        columns = "root", "ball", "bundle", "ball_copies", "radius", "block"
        root, ball, bundle, copies, radius, block = (
            tile[name].to_numpy() for name in columns
        )
        centres = normalize_rows(tile["centre"])
        is_diagonal_tile = tile["low"][0] == tile["high"][0]
        angles = np.arccos((centres @ centres.T).clip(-1, 1))
        radius_sums = radius[:, None] + radius
        pair_mask = np.triu((block[:, None] != block) | is_diagonal_tile)
        is_guaranteed = np.triu(
            pair_mask & (angles + radius_sums <= threshold_angle), 1
        )
        is_ambiguous = (
            pair_mask & ~is_guaranteed & (angles - radius_sums <= threshold_angle)
        )

        guaranteed_counts = (is_guaranteed | is_guaranteed.T) @ copies
        linked_indices = np.flatnonzero(guaranteed_counts)
        left, right = (
            np.append(linked_indices, indices)
            for indices in np.nonzero(is_ambiguous | is_ambiguous.T)
        )
        counts = np.pad(
            guaranteed_counts[linked_indices], (0, len(left) - len(linked_indices))
        )
        return [root[left], ball[left], ball[right], bundle[right], counts]

    tiles = _block_pairs(balls, settings.balls_per_block)
    return map_groups(
        tiles, ["root", "low", "high"], compare_tile, _BALL_COMPARISON_SCHEMA
    )


def _block_pairs(balls: DataFrame, block_size: int) -> DataFrame:
    """Assign each ball a ``block`` and replicate it per ``(low, high)`` block pair to compare."""
    is_core = F.col("is_core")
    is_visitor = F.col("home") != F.col("root")
    num_visiting = F.col("visiting_blocks")
    num_outer = F.col("outer_blocks")
    num_core = F.col("core_blocks")
    block_counts = balls.groupBy("root").agg(
        F.ceil(F.count_if(is_visitor) / block_size).alias("visiting_blocks"),
        F.ceil(F.count_if(~is_core & ~is_visitor) / block_size).alias("outer_blocks"),
        F.ceil(F.count_if(is_core) / block_size).alias("core_blocks"),
    )

    # Block order is visiting, outer, core. Same-type blocks are compared only if they are outer.
    ball_hash = F.xxhash64("ball")
    block = (
        F.when(is_visitor, F.pmod(ball_hash, num_visiting))
        .when(is_core, num_visiting + num_outer + F.pmod(ball_hash, num_core))
        .otherwise(num_visiting + F.pmod(ball_hash, num_outer))
    )
    first_block = F.when(is_visitor, num_visiting).otherwise(0)
    last_block = num_visiting + num_outer + F.when(is_core, 0).otherwise(num_core) - 1
    return (
        join_group_aggregate(
            balls, block_counts.filter(num_visiting + num_outer > 0), "root"
        )
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(first_block, last_block)))
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
    )


def _doubtful_tiles(members: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Replicate each ball's members for every bundle pair where it has ambiguous ``partners``."""
    ambiguous_groups = verdicts.filter("sure_rows = 0").groupBy(
        "root", "ball", "partner_bundle"
    )
    partners_by_bundle = ambiguous_groups.agg(
        F.collect_list("partner").alias("partners")
    )
    return members.join(partners_by_bundle, ["root", "ball"]).select(
        *_KEY_COLUMNS,
        "copies",
        "vector",
        "ball",
        F.when(F.col("node") == F.col("ball"), F.col("partners")).alias("partners"),
        F.least("bundle", "partner_bundle").alias("low"),
        F.greatest("bundle", "partner_bundle").alias("high"),
    )


def _count_links_in_tiles(tiles: DataFrame, threshold: float) -> DataFrame:
    """Count links between ambiguous balls. Each pair is compared once and counts for both nodes."""

    def count_tile_links(tile: pa.RecordBatch) -> list[np.ndarray]:
        nodes, balls, copies = (
            tile[name].to_numpy() for name in ("node", "ball", "copies")
        )
        unit_vectors = normalize_rows(tile["vector"])
        links = np.zeros(len(tile), np.int64)
        for representative in np.flatnonzero(nodes == balls):
            partners = tile["partners"][representative].values.to_numpy()
            left = np.flatnonzero(balls == balls[representative])
            right = np.flatnonzero(
                np.isin(balls, partners[partners >= balls[representative]])
            )
            is_link = unit_vectors[left] @ unit_vectors[right].T >= threshold
            is_link &= (balls[right] != balls[representative]) | (left[:, None] < right)
            links[left] += np.einsum("ij,j->i", is_link, copies[right])
            links[right] += np.einsum("ij,i->j", is_link, copies[left])
        return [
            *(tile[name].to_numpy()[links > 0] for name in _KEY_COLUMNS),
            links[links > 0],
        ]

    return map_groups(
        tiles, ["root", "low", "high"], count_tile_links, _LINK_COUNTS_SCHEMA
    )
