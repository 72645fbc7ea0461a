import random
from itertools import pairwise

from patronkit.llm import graph
from patronkit.operators.graphs import connected_components
from patronkit.runtime import create_small_df
from tests.llm.corpus import find_connected_components


def test_components_match_union_find(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(-1000, 1000), 900)
    path_nodes = nodes[:40]
    star_nodes = nodes[40:400]
    other_nodes = nodes[400:]
    edges = [*pairwise(path_nodes), *((max(star_nodes), node) for node in star_nodes)]
    edges += [tuple(rng.choices(other_nodes, k=2)) for _ in range(250)]
    actual = connected_components(
        create_small_df(spark, edges * 2, "a bigint, b bigint")
    ).collect()
    roots = find_connected_components(nodes, edges)
    assert sorted(map(tuple, actual)) == sorted(
        item for item in roots.items() if item[0] != item[1]
    )


def test_is_broadcastable_accounts_for_row_size(spark, monkeypatch):
    monkeypatch.setattr(graph, "BROADCAST_BYTES", 1000)
    assert graph.is_broadcastable(spark.range(0)) and graph.is_broadcastable(
        spark.range(125)
    )
    assert not graph.is_broadcastable(spark.range(126))
    for value_expr in (
        "array(repeat('x', 200))",
        "struct(id, unhex(repeat('ff', 200)))",
    ):
        wide_df = spark.range(10).selectExpr(f"{value_expr} AS value")
        assert graph.is_broadcastable(wide_df.limit(1)) and not graph.is_broadcastable(
            wide_df
        )
