import math
from dataclasses import replace

import numpy as np
import pytest

from patronkit.llm import queries
from patronkit.llm.nn_descent import DescentSettings, near_duplicate_vectors
from patronkit.llm.sql import NEAR_DUPLICATE_EMBEDDINGS
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    collect_by_id,
    find_connected_components,
    run_duckdb_query,
    with_conflicting_columns,
)

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>, label int"


def frame(spark, matrix, labels):
    return create_small_df(
        spark, zip(range(len(matrix)), matrix.tolist(), labels.tolist()), VECTOR_SCHEMA
    )


def brute_force_deduplicate(matrix, labels):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    is_link = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = find_connected_components(
        range(len(matrix)), np.argwhere(np.triu(is_link)).tolist()
    )
    return [
        (n, int(row.sum()) - 1, roots[n], roots[n] == n)
        for n, row in enumerate(is_link)
    ]


def test_near_duplicate_report_matches_brute_force_sql(spark, untidy_dir):
    expected = run_duckdb_query(NEAR_DUPLICATE_EMBEDDINGS, untidy_dir, "embeddings")
    assert_same_rows(queries.near_duplicate_embeddings(spark, untidy_dir), expected)


def test_link_counts_are_exact_for_groups_larger_than_neighbor_lists(spark):
    rng = np.random.default_rng(0)
    sizes = [600, 40, 20, 9, 5] + [2] * 100 + [1] * 600
    groups = [rng.normal(size=32) + rng.normal(0, 0.11, (size, 32)) for size in sizes]
    groups.append(rng.normal(size=32) + rng.normal(0, 0.01, (250, 32)))
    angles = np.arange(20)[:, None] * 0.15
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    matrix = rng.permutation(
        np.vstack([*groups, chain, groups[0][:1].repeat(300, axis=0)])
    )
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    settings = DescentSettings(leaf_size=128, block_size=200)
    actual_df = near_duplicate_vectors(frame(spark, matrix, labels), settings)
    assert_same_rows(
        actual_df.drop("audited_recall"), brute_force_deduplicate(matrix, labels)
    )


def test_merges_dense_groups_connected_by_single_pair(spark):
    def make_arc_vectors(angles):
        return (
            np.cos(angles)[:, None] * np.eye(32)[0]
            + np.sin(angles)[:, None] * np.eye(32)[1]
        )

    # Vectors link within 0.2003 radians: 0.01 and 0.21 connect two groups; 0.2295 and 0.4305 are just too far apart.
    rng = np.random.default_rng(3)
    dense_groups = make_arc_vectors(np.repeat([0, 0.22, 0.44], 500)) + rng.normal(
        0, 0.001, (1500, 32)
    )
    boundary_vectors = make_arc_vectors(np.array([0.01, 0.01, 0.21, 0.2295, 0.4305]))
    matrix = rng.permutation(np.vstack([dense_groups, boundary_vectors]))
    labels = np.zeros(len(matrix), int)
    settings = DescentSettings(leaf_size=40, block_size=128)
    actual_df = near_duplicate_vectors(frame(spark, matrix, labels), settings)
    assert_same_rows(
        actual_df, [(*row, 1.0) for row in brute_force_deduplicate(matrix, labels)]
    )


def test_pairs_within_sketch_error_of_threshold_are_compared_exactly(spark):
    rng = np.random.default_rng(2)
    planes = rng.normal(size=(400, 48, 2))
    # One dominant coordinate reduces the sketch's precision for the other coordinates.
    planes[:100, 0, 0] = 30
    bases = np.linalg.qr(planes).Q
    cosines = 0.98 + rng.choice([-1, 1], (400, 1)) * 10 ** rng.uniform(
        -11, -2, (400, 1)
    )
    paired_vectors = cosines * bases[..., 0] + np.sqrt(1 - cosines**2) * bases[..., 1]
    matrix = np.vstack([bases[..., 0], paired_vectors])
    labels = np.tile(np.arange(400) // 100, 2)
    actual_df = near_duplicate_vectors(frame(spark, matrix, labels))
    assert_same_rows(
        actual_df.drop("audited_recall"), brute_force_deduplicate(matrix, labels)
    )


def test_nn_descent_recovers_from_poor_initialization_and_audit_reports_recall(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(60, 16)).repeat(12, axis=0) + rng.normal(
        0, 0.08, (720, 16)
    )
    labels = np.zeros(720, int)
    true_link_counts = np.array(
        [link_count for _, link_count, *_ in brute_force_deduplicate(matrix, labels)]
    )
    poor_init_settings = DescentSettings(
        first_projections=3, projections_per_step=0, leaf_size=3
    )

    def measure_recall(**overrides):
        settings = replace(poor_init_settings, **overrides)
        actual = collect_by_id(
            near_duplicate_vectors(frame(spark, matrix, labels), settings), "vec_id"
        )
        recalls = [
            actual[n].n_links / true_link_counts[n]
            for n in np.flatnonzero(true_link_counts)
        ]
        assert max(recalls) <= 1 and actual[0].audited_recall == pytest.approx(
            np.mean(recalls)
        )
        return np.mean(recalls)

    assert (
        measure_recall(max_steps=0, recall=0) < 0.5
        and measure_recall(max_steps=4, recall=0.95) > 0.95
    )
    with pytest.raises(RuntimeError, match="recall is only"):
        measure_recall(max_steps=0)


def test_audit_expands_sample_to_find_rare_link_or_reports_null_recall(spark):
    matrix = np.random.default_rng(4).normal(size=(600, 512))
    matrix[1] = matrix[0] + 0.2 * matrix[1]
    labels = np.zeros(600, int)
    settings = DescentSettings(audit_size=200)
    actual_df = near_duplicate_vectors(frame(spark, matrix, labels), settings)
    assert_same_rows(
        actual_df, [(*row, 1.0) for row in brute_force_deduplicate(matrix, labels)]
    )

    zero_recall_settings = replace(settings, leaf_size=1, max_steps=0, threshold=0.97)
    with pytest.raises(RuntimeError, match="recall is only 0.000"):
        near_duplicate_vectors(frame(spark, matrix, labels), zero_recall_settings)
    unlinked_df = frame(spark, matrix[1:], labels)
    assert (
        near_duplicate_vectors(
            unlinked_df, replace(zero_recall_settings, max_audits=1)
        ).first()[-1]
        is None
    )


def test_handles_invalid_vectors_null_ids_and_duplicates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    unlinked_rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2)]
    unlinked_rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0], 2),
    ]
    unlinked_rows += [(23, [1.0, 0.0, 0.0], 1), (24, [1.0, 0.21], 1)]
    linked_rows = [(31, [1.0, 0.0], 1), (31, [1.0, 0.0], 1), (30, [1e300, -1e298], 1)]
    linked_rows += [(None, [1e-300, 0.0], 1)]
    vectors_df = with_conflicting_columns(
        create_small_df(spark, unlinked_rows + linked_rows, VECTOR_SCHEMA),
        "id node content kept",
    )
    expected = [(n, 0, n, True) for n, *_ in unlinked_rows] + [
        (n, 3, 30, n == 30) for n, *_ in linked_rows
    ]
    assert_same_rows(
        near_duplicate_vectors(vectors_df).drop("audited_recall"), expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        near_duplicate_vectors(create_small_df(spark, [], VECTOR_SCHEMA)).collect()
        == []
    )
