import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest

from patronkit.llm import queries
from patronkit.llm.centroids import CentroidSettings, Page, cluster_vectors
from patronkit.runtime import create_small_df
from tests.llm.corpus import read_sample_rows, with_conflicting_columns

SCHEMA = "vec_id bigint, embedding array<double>"


def reference_k_means(rows, settings):
    """Run Lloyd's algorithm on full quantized vectors and return the assignments and centroids."""
    quantized_rows = [
        (vec_id, [math.floor(settings.scale * x) for x in vector])
        for vec_id, vector in rows
        if len(vector or ()) == settings.dimensions
        and all(x is not None and math.isfinite(x) for x in vector)
    ]

    def get_sampling_key(row):
        hash_input = f"{settings.seed}:{'' if row[0] is None else row[0]}"
        return sha256(hash_input.encode()).hexdigest(), row[1]

    matrix = np.array([vector for _, vector in quantized_rows])
    centroids = np.array(
        [
            vector
            for _, vector in sorted(quantized_rows, key=get_sampling_key)[
                : settings.clusters
            ]
        ]
    )
    for _ in range(settings.rounds):
        labels = ((matrix[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
        for cluster in set(labels):
            centroids[cluster] = matrix[labels == cluster].sum(axis=0) // sum(
                labels == cluster
            )
    distances = ((matrix[:, None] - centroids) ** 2).sum(axis=2)
    assignments = [
        (vec_id, int(row.argmin()), int(row.min()))
        for (vec_id, _), row in zip(quantized_rows, distances)
    ]
    return assignments, centroids.tolist()


def test_page_deduplicates_subvectors_losslessly():
    settings = CentroidSettings(dimensions=5)
    matrix = np.random.default_rng(0).integers(-2, 2, (1000, 5))
    serialized = Page.of(pa.array(range(1000)), settings.blocks(matrix)).as_row()
    (page,) = Page.read(serialized, settings)
    assert [len(entries) for entries in page.dictionaries] == [16, 16, 4]
    decoded = [entries[codes] for entries, codes in zip(page.dictionaries, page.codes)]
    assert (np.hstack(decoded) == matrix).all() and page.ids.to_pylist() == list(
        range(1000)
    )


def test_sample_clusters_match_reference_k_means(spark, untidy_dir):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in read_sample_rows(untidy_dir, "embeddings")
    ]
    assignments, centroids = reference_k_means(rows, CentroidSettings())
    inertias = Counter()
    for _, cluster, distance in assignments:
        inertias[cluster] += distance
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids
    ]
    expected = [
        (*row, inertias[row[1]], inertias.total(), digests[row[1]])
        for row in assignments
    ]

    actual_df = queries.embedding_centroid_clusters(spark, untidy_dir)
    assert [dtype for _, dtype in actual_df.dtypes] == [
        "bigint",
        "int",
        *["bigint"] * 3,
        "string",
    ]
    assert Counter(actual_df.collect()) == Counter(expected)


@pytest.mark.parametrize("block_width, page_rows", [(1, 7), (3, 100), (9, 100_000)])
def test_edge_cases_match_reference_across_block_and_page_sizes(
    spark, block_width, page_rows
):
    # Coarse quantization and many duplicate vectors produce frequent ties and empty clusters.
    random_vectors = np.random.default_rng(1).normal(size=(300, 4)).tolist()
    invalid_vectors = [
        None,
        [],
        [1.0] * 5,
        *([1.0, 2.0, 3.0, x] for x in (None, math.nan, -math.inf)),
    ]
    rows = [
        *enumerate(
            [
                *random_vectors,
                *invalid_vectors,
                *[[0.0] * 4] * 400,
                [1e8, -1e8, 0.0, -0.0],
            ]
        )
    ]
    rows += [(None, [-0.5] * 4), rows[0], rows[0], (1, [2.0] * 4)]
    settings = CentroidSettings(8, 2, 4, 1.5, block_width, page_rows)

    df = with_conflicting_columns(
        create_small_df(spark, rows, SCHEMA), "id vector draw cluster"
    )
    actual = cluster_vectors(df.repartition(5), settings)
    assignments, centroids = reference_k_means(rows, settings)
    assert actual.centroids == centroids
    assert Counter(actual.assignments.collect()) == Counter(assignments)


def test_handles_fewer_vectors_than_clusters_and_empty_input(spark):
    settings = CentroidSettings(dimensions=2)
    df = create_small_df(spark, [(1, [0.5, -0.01])], SCHEMA)
    single_result = cluster_vectors(df, settings)
    empty_result = cluster_vectors(df.limit(0), settings)
    assert (single_result.centroids, single_result.assignments.collect()) == (
        [[32, -1]],
        [(1, 0, 0)],
    )
    assert (
        empty_result.centroids,
        empty_result.inertias,
        empty_result.assignments.collect(),
    ) == ([], [], [])


def test_raises_when_distance_could_overflow(spark):
    with pytest.raises(ValueError, match="smaller scale"):
        cluster_vectors(
            create_small_df(spark, [(1, [1e30])], SCHEMA),
            CentroidSettings(dimensions=1),
        )
