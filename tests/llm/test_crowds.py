import numpy as np
import pytest

from patronkit.llm import crowds
from patronkit.llm.crowds import LinkCountSettings, count_links
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows

CANDIDATE_SCHEMA = "root long, home long, node long, copies long, vector array<double>, is_core boolean"
SMALL_SETTINGS = LinkCountSettings(
    0.98, ball_rows=16, bundle_rows=50, balls_per_block=20
)


def make_arc_vectors(angles, dim=8):
    return (
        np.cos(angles)[:, None] * np.eye(dim)[0]
        + np.sin(angles)[:, None] * np.eye(dim)[1]
    )


def make_dense_group(root, matrix, home_groups=None, copies=1, is_core=False):
    """Return the candidate rows for one dense group and their brute-force link counts."""
    nodes = np.arange(len(matrix))
    home_groups, copies, is_core, _ = np.broadcast_arrays(
        root if home_groups is None else home_groups, copies, is_core, nodes
    )
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_member = home_groups == root
    is_link = (unit_vectors @ unit_vectors.T >= 0.98) & (is_member[:, None] | is_member)
    link_counts = (is_link & (nodes[:, None] != nodes)) @ copies
    columns = [
        column.tolist() for column in (home_groups, nodes, copies, matrix, is_core)
    ]
    expected = [
        (root, int(home_groups[n]), n, int(link_counts[n]))
        for n in np.flatnonzero(link_counts).tolist()
    ]
    return [(root, *row) for row in zip(*columns)], expected


@pytest.fixture
def tiles(monkeypatch):
    captured_tiles = []
    original = crowds._doubtful_tiles

    def capture_tiles(*args):
        captured_tiles.append(original(*args))
        return captured_tiles[-1]

    monkeypatch.setattr(crowds, "_doubtful_tiles", capture_tiles)
    return captured_tiles


def test_link_counts_match_brute_force_for_cores_non_members_duplicates_and_edge_cases(
    spark,
):
    rng = np.random.default_rng(0)
    cluster = np.eye(16)[0] + rng.normal(size=(400, 16)) * rng.uniform(
        0, 0.06, (400, 1)
    )
    home_groups = np.where(rng.random(400) < 0.2, rng.integers(7, 9, 400), 1)
    is_core = (cluster[:, 0] / np.linalg.norm(cluster, axis=1) > np.cos(0.1)) & (
        home_groups == 1
    )
    collinear_vectors = np.arange(1, 61)[:, None] * np.tile(
        [[1.0, 2.0], [-1.0, -2.0]], (30, 1)
    )
    boundary_angles = np.arccos(0.98) + np.array([-1e-9, 1e-9])
    groups = [
        make_dense_group(1, cluster, home_groups, rng.integers(1, 5, 400), is_core),
        make_dense_group(2, collinear_vectors),
        make_dense_group(3, make_arc_vectors(np.repeat([0, *boundary_angles], 30))),
        make_dense_group(4, make_arc_vectors(np.zeros(1)), is_core=True),
    ]
    rows, expected = (sum(parts, []) for parts in zip(*groups))
    assert_same_rows(
        count_links(create_small_df(spark, rows, CANDIDATE_SCHEMA), SMALL_SETTINGS),
        expected,
    )


def test_center_and_radius_bounds_prune_comparisons_for_tight_clusters(spark, tiles):
    noise = np.random.default_rng(1).normal(0, 0.002, (2000, 8))
    rows, expected = make_dense_group(
        1, make_arc_vectors(np.arange(10).repeat(200) * 0.15) + noise
    )
    assert_same_rows(
        count_links(create_small_df(spark, rows, CANDIDATE_SCHEMA), SMALL_SETTINGS),
        expected,
    )
    # If the bounds resolved no balls, each vector would be shuffled to all 40 bundles.
    assert tiles[0].count() <= 4 * len(rows)


def test_empty_input_returns_no_link_counts(spark):
    assert (
        count_links(
            create_small_df(spark, [], CANDIDATE_SCHEMA), SMALL_SETTINGS
        ).collect()
        == []
    )
