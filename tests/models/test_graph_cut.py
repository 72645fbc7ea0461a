from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from patronkit.models.graph_cut import bisect, neighbour_graph_clusters
from patronkit.plans.similarity import queries
from patronkit.runtime import create_small_df
from tests.builders import vector_frame


def get_cluster_members(assignments, id_col):
    return {
        frozenset(cluster[id_col]) for _, cluster in assignments.groupby("cluster_no")
    }


def run_bisection(spark, edges):
    return bisect(create_small_df(spark, edges, "a bigint, b bigint")).toPandas()


def test_connected_graph_is_cut_at_bridge_edge(spark):
    edges = [
        *combinations(range(6), 2),
        *combinations(range(6, 20), 2),
        (5, 6),
        (6, 5),
        (7, 7),
    ]
    result = run_bisection(spark, edges)
    assert get_cluster_members(result, "node") == {
        frozenset(range(6)),
        frozenset(range(6, 20)),
    }
    assert result.normalised_cut[0] == pytest.approx(1 / 31 + 1 / 183)


def test_handles_trivial_and_disconnected_graphs(spark):
    assert run_bisection(spark, []).empty
    single_edge = run_bisection(spark, [(1, 2)])
    assert sorted(single_edge.cluster_no) == [0, 1] and set(
        single_edge.normalised_cut
    ) == {2}
    disjoint = run_bisection(spark, [(1, 2), (3, 4), (3, 5), (6, 7)])
    assert get_cluster_members(disjoint, "node") == {
        frozenset([3, 4, 5]),
        frozenset([1, 2, 6, 7]),
    }
    single_node_df = neighbour_graph_clusters(
        vector_frame(spark, np.ones((1, 2))), "id", "vector"
    )
    assert single_node_df.collect() == [(0, [], 0, 0, None)]


def test_sample_normalised_cut_is_low_and_matches_reported_edges(spark, untidy_dir):
    rows = {
        r.vec_id: r
        for r in queries.embedding_graph_clusters(spark, untidy_dir).collect()
    }
    knn_edges = {(src, dst) for src, row in rows.items() for dst in row.neighbour_ids}
    edges = knn_edges | {(dst, src) for src, dst in knn_edges}
    assert len(knn_edges) == 5 * len(rows)
    assert Counter(src for src, _ in edges) == {
        src: row.link_count for src, row in rows.items()
    }

    cut_size = sum(rows[src].cluster_no < rows[dst].cluster_no for src, dst in edges)
    volumes = Counter(rows[src].cluster_no for src, _ in edges)
    (ncut,) = {row.normalised_cut for row in rows.values()}
    assert (
        ncut == pytest.approx(cut_size / volumes[0] + cut_size / volumes[1])
        and ncut < 0.56
    )
