"""Sparse graph bisection that approximately minimises the normalised cut (Shi and Malik, 2000).

A disconnected graph is split along its connected components. In a connected graph, random node
values are repeatedly averaged over neighbours, as in power iteration clustering (Lin and Cohen,
2010), until they differ only across the bottleneck. A sweep cut then evaluates every threshold.

Each iteration joins the edges with one value per node, so the cost scales with the edge count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag
from patronkit.functions.randomness import DEFAULT_SEED, uniform
from patronkit.operators.graphs import symmetrise_edges, connected_components
from patronkit.operators.joins import salted_join
from patronkit.operators.neighbours import nearest_neighbours
from patronkit.operators.ordering import with_running_totals
from patronkit.runtime import RollingCheckpoint, store


@dataclass(frozen=True)
class CutSettings:
    """Iteration settings; ``least_progress`` is the relative improvement required to continue."""

    steps_per_round: int = 6
    max_rounds: int = 12
    least_progress: float = 0.15
    seed: int = DEFAULT_SEED


def neighbour_graph_clusters(
    df: DataFrame,
    key: str,
    vector_col: str,
    k: int = 5,
    settings: CutSettings = CutSettings(),
) -> DataFrame:
    """Cluster rows by bisecting their symmetrised k-nearest-neighbour graph.

    Returns the columns of ``bisect`` plus each row's ``neighbour_ids``, nearest first.
    """
    knn_pairs = store(nearest_neighbours(df, key, vector_col, k, seed=settings.seed))
    ranked_ids = F.sort_array(F.collect_list(F.struct("rank_no", "neighbour_id")))[
        "neighbour_id"
    ]
    neighbour_lists = knn_pairs.groupBy(key).agg(ranked_ids.alias("neighbour_ids"))
    clusters = bisect(
        knn_pairs.select(key, "neighbour_id"), settings
    ).withColumnRenamed("node", key)
    return (
        df.select(key)
        .join(neighbour_lists.join(clusters, key), key, "left")
        .withColumn("neighbour_ids", F.coalesce("neighbour_ids", F.array()))
        .fillna(0, ["link_count", "cluster_no"])
    )


def bisect(raw_edges: DataFrame, settings: CutSettings = CutSettings()) -> DataFrame:
    """Return ``node, link_count, cluster_no, normalised_cut`` for every node that has an edge.

    ``raw_edges`` has two bigint columns; direction and duplicates are ignored. Both clusters are
    non-empty. The normalised cut is ``cut / volume(A) + cut / volume(B)``, where ``cut`` counts the
    edges between the clusters and a cluster's volume is the sum of its node degrees.
    """
    edges = store(symmetrise_edges(raw_edges))
    degrees = edges.groupBy("node").agg(F.count("*").alias("link_count"))
    with_roots = degrees.join(connected_components(edges), "node", "left")
    nodes = store(with_roots.withColumn("root", F.coalesce("root", "node")))
    components = nodes.groupBy("root").agg(F.sum("link_count").alias("volume"))
    largest = components.orderBy(F.desc("volume"), "root").take(2)

    if len(largest) == 1:
        return _find_sweep_cut(
            edges,
            _approximate_fiedler_vector(edges, nodes, settings),
            largest[0].volume,
        )
    outside_largest = ~F.col("root").isin([component.root for component in largest[:1]])
    return nodes.select(
        "node",
        "link_count",
        flag(outside_largest).alias("cluster_no"),
        F.lit(0.0).alias("normalised_cut"),
    )


def _approximate_fiedler_vector(
    edges: DataFrame, nodes: DataFrame, settings: CutSettings
) -> DataFrame:
    """Approximate the second eigenvector of the random-walk matrix as one ``value`` per node.

    Plain power iteration needs a number of steps quadratic in the graph's diameter. Each round
    instead uses the Chebyshev recurrence, which damps the components that have a higher frequency
    than the round's starting vector.
    """
    checkpoint = RollingCheckpoint()
    value = F.col("value")
    neighbour_mean = F.col("around")
    initial = uniform(settings.seed, "graph cut", "node")
    state = checkpoint(
        _with_neighbour_mean(
            edges, nodes.withColumns({"value": initial, "before": initial})
        )
    )
    rayleigh_quotient = float("inf")
    for _ in range(settings.max_rounds):
        mean, stddev, correlation = _edge_moments(state)
        if not 0 < 1 - correlation < (1 - settings.least_progress) * rayleigh_quotient:
            break
        rayleigh_quotient = 1 - correlation
        bound = max(correlation, 0)
        state = state.withColumns(
            {c: (F.col(c) - mean) / stddev for c in ("value", "around")}
        )
        shifted = (2 * neighbour_mean + (1 - bound) * value) / (1 + bound)
        for step in range(settings.steps_per_round):
            updates = {
                "value": 2 * shifted - F.col("before") if step else shifted,
                "before": value,
            }
            state = checkpoint(_with_neighbour_mean(edges, state.withColumns(updates)))
    return state.select("node", "link_count", "value")


def _with_neighbour_mean(edges: DataFrame, state: DataFrame) -> DataFrame:
    """Add each node's mean neighbour value as ``around``. Salting handles skew from hub nodes."""
    messages = salted_join(
        edges, state.selectExpr("node AS other", "value AS around"), ["other"]
    )
    state_cols = "link_count", "value", "before"
    return (
        state.select("node", *state_cols)
        .unionByName(messages.drop("other"), allowMissingColumns=True)
        .groupBy("node")
        .agg(
            *(F.max(name).alias(name) for name in state_cols),
            F.avg("around").alias("around")
        )
    )


def _edge_moments(state: DataFrame) -> tuple[float, float, float]:
    """Return the degree-weighted mean, standard deviation and edge-endpoint correlation."""
    weight = F.col("link_count")
    value = F.col("value")
    terms = value, value * value, value * F.col("around")
    mean, mean_sq, mean_prod = state.agg(
        *(F.sum(weight * t) / F.sum(weight) for t in terms)
    ).first()
    variance = max(mean_sq - mean**2, 0)
    return mean, variance**0.5, (mean_prod - mean**2) / variance if variance else 1.0


def _find_sweep_cut(edges: DataFrame, nodes: DataFrame, volume: int) -> DataFrame:
    """Sort the nodes by value and split at the prefix with the minimum normalised cut.

    Adding a node to the prefix adds its edges to later nodes to the cut and removes its edges to
    earlier nodes, so a single running total gives every cut size.
    """
    sort_key = F.struct("value", "node")
    keyed = nodes.withColumn("place", sort_key)
    endpoints = salted_join(
        edges, keyed.selectExpr("node AS other", "place AS other_place"), ["other"]
    )
    cut_delta = F.sum(F.when(F.col("other_place") > F.col("place"), 1).otherwise(-1))
    by_node = salted_join(endpoints, keyed, ["node"], keys_like=edges).groupBy(
        *nodes.columns
    )
    sweep = with_running_totals(
        store(by_node.agg(cut_delta.alias("cut"))),
        ["value", "node"],
        ["cut", "link_count"],
    )

    cut = F.col("running_cut")
    prefix_vol = F.col("running_link_count")
    candidate = F.struct(
        (cut / prefix_vol + cut / (volume - prefix_vol)).alias("normalised"), prefix_vol
    )
    best_cut, boundary = (
        sweep.filter(prefix_vol < volume).agg(F.min(candidate)).first()[0]
    )
    output_cols = {
        "cluster_no": flag(prefix_vol > boundary),
        "normalised_cut": F.lit(best_cut),
    }
    return sweep.withColumns(output_cols).select("node", "link_count", *output_cols)
