import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from patronkit.operators import neighbours
from patronkit.operators.blocks import read_vectors, to_arrow
from patronkit.operators.oversampling import oversample_minority, generate_smote_rows
from patronkit.operators.sampling import class_sizes
from tests.builders import distance_matrix, sparse_frame, vector_frame


def validate_and_compute_recall(
    df, matrix: np.ndarray, count: int = 5, **settings
) -> float:
    """Validate the k-NN output and return its recall against the exact nearest neighbours."""
    pairs = neighbours.nearest_neighbours(
        df, "id", "vector", count, **settings
    ).toPandas()
    pairs = pairs.sort_values(["id", "euclidean_distance", "neighbour_id"])
    count = min(count, len(matrix) - 1)
    distances = distance_matrix(matrix, matrix)
    np.fill_diagonal(distances, np.inf)
    assert pairs.rank_no.tolist() == list(range(1, count + 1)) * len(matrix)
    assert not pairs.duplicated(["id", "neighbour_id"]).any()
    assert np.allclose(
        pairs.euclidean_distance, distances[pairs.id, pairs.neighbour_id]
    )
    kth_distance = np.sort(distances, axis=1)[pairs.id, count - 1]
    return np.mean(pairs.euclidean_distance <= kth_distance * (1 + 1e-9))


@pytest.mark.parametrize(("dimensions", "most_candidates"), [(3, 200), (32, 1500)])
def test_meets_recall_target_without_exhaustive_search(
    spark, caplog, dimensions, most_candidates
):
    caplog.set_level("INFO", neighbours.__name__)
    matrix = np.random.default_rng(4).normal(size=(2500, dimensions))
    assert validate_and_compute_recall(vector_frame(spark, matrix), matrix) >= 0.93
    assert caplog.records[-1].args[-1] <= most_candidates


def test_colocating_adjacent_cells_reduces_partitions_probed(spark, monkeypatch):
    mean_probes = []
    original_search = neighbours._search_districts

    def search_spy(routed_df, *args):
        mean_probes.append(routed_df.agg(F.avg(F.size("route.visits"))).first()[0])
        return original_search(routed_df, *args)

    monkeypatch.setattr(neighbours, "_search_districts", search_spy)
    df = vector_frame(spark, np.random.default_rng(8).normal(size=(4000, 4)))
    expected = sorted(neighbours.nearest_neighbours(df, "id", "vector", 5).collect())
    monkeypatch.setattr(
        neighbours, "_side_by_side", lambda centroids, _: np.arange(len(centroids))
    )
    assert (
        sorted(neighbours.nearest_neighbours(df, "id", "vector", 5).collect())
        == expected
    )
    assert mean_probes[0] < 0.7 * mean_probes[1]


def test_meets_recall_target_with_many_duplicate_vectors(spark):
    rng = np.random.default_rng(5)
    matrix = rng.random((600, 12)) * (rng.random((600, 12)) < 0.4)
    matrix[::3] = matrix[0]
    assert (
        validate_and_compute_recall(sparse_frame(spark, matrix, "vector"), matrix)
        >= 0.93
    )


def test_oversized_partitions_are_split_without_losing_candidates(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "DISTRICT_ROWS", 1)
    matrix = np.random.default_rng(6).normal(size=(80, 4)) + 1e8
    assert (
        validate_and_compute_recall(vector_frame(spark, matrix), matrix, recall=1) == 1
    )


def test_sparse_products_match_dense_products(spark):
    rng = np.random.default_rng(9)
    matrix = rng.normal(size=(40, 15)) * (rng.random((40, 15)) < 0.15)
    rows = read_vectors(sparse_frame(spark, matrix).toArrow()["features"])
    assert np.allclose(rows[:25].dots_with(rows[25:]), matrix[:25] @ matrix[25:].T)
    assert np.allclose(rows.transposed() @ matrix, matrix.T @ matrix)
    assert np.allclose(
        rows.distances_to(rows[::-1]), np.linalg.norm(matrix - matrix[::-1], axis=1)
    )


def test_returns_all_other_rows_when_k_exceeds_row_count(spark):
    matrix = np.array([[0.0], [1.0], [1.0]])
    assert validate_and_compute_recall(vector_frame(spark, matrix), matrix) == 1
    single_row_df = vector_frame(spark, matrix[:1])
    assert neighbours.nearest_neighbours(single_row_df, "id", "vector", 5).isEmpty()


def make_labelled_vectors(spark, matrix: np.ndarray, rare_rows: int):
    label = (F.col("id") >= rare_rows).cast("int")
    return vector_frame(spark, matrix, "features").withColumn("label", label)


def test_smote_interpolates_between_minority_class_neighbours(spark):
    matrix = np.random.default_rng(7).normal(size=(1000, 3))
    df = make_labelled_vectors(spark, matrix, rare_rows=40)
    smote = generate_smote_rows(df, "id").orderBy("sample_no").toPandas()

    assert smote.sample_no.tolist() == list(range(1, 921)) and set(smote.label) == {0}
    nearest = np.argsort(distance_matrix(matrix[:40], matrix[:40]), axis=1)[:, 1:6]
    assert (
        (nearest[smote.base_id] == smote.neighbour_id.to_numpy()[:, None])
        .any(axis=1)
        .all()
    )
    start = matrix[smote.base_id]
    end = matrix[smote.neighbour_id]
    assert np.allclose(
        np.stack(smote.features), start + smote[["gap"]].to_numpy() * (end - start)
    )
    assert smote.base_id.nunique() == 40 and smote.gap.mean() == pytest.approx(
        0.5, abs=0.05
    )

    repartitioned = (
        generate_smote_rows(df.repartition(3), "id").orderBy("sample_no").toPandas()
    )
    assert repartitioned.drop(columns="features").equals(smote.drop(columns="features"))


@pytest.mark.parametrize(("rare_rows", "sizes"), [(1, {0: 1, 1: 9}), (2, {0: 8, 1: 8})])
def test_oversampling_requires_two_minority_rows(spark, rare_rows, sizes):
    df = make_labelled_vectors(spark, np.arange(10.0)[:, None], rare_rows)
    assert class_sizes(oversample_minority(df, "id")) == sizes


def test_search_task_does_not_copy_vectors_per_pair():
    row_count = 10_000
    task_input = pa.table(
        {
            "id": np.arange(row_count),
            "vector": to_arrow(np.random.default_rng(1).normal(size=(row_count, 64))),
            "cells": to_arrow(np.zeros((row_count, 1), np.int32)),
            "is_member": np.arange(row_count) < 20,
        }
    )
    tracemalloc.start()
    try:
        pairs = neighbours._search(task_input, 6)
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert len(pairs) == 6 * (row_count - 20) and peak < 6 * task_input["vector"].nbytes


def test_search_task_memory_does_not_scale_with_cell_size():
    vectors = to_arrow(np.random.default_rng(1).normal(size=(10_000, 64)))
    peaks = []
    for cell_size in (50, 400):
        task_input = pa.table(
            {
                "id": np.arange(10_000),
                "vector": vectors,
                "cells": to_arrow(np.zeros((10_000, 1), np.int32)),
                "is_member": np.arange(10_000) < cell_size,
            }
        )
        tracemalloc.start()
        try:
            assert len(neighbours._search(task_input, 6)) == 6 * (10_000 - cell_size)
            peaks.append(tracemalloc.get_traced_memory()[1])
        finally:
            tracemalloc.stop()
    assert peaks[1] < 1.5 * peaks[0]
