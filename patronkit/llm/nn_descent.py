"""Near-duplicate detection for embeddings using an NN-descent k-NN graph (Dong et al., 2011).

1. Deduplicate identical vectors into a single node. Initialise the neighbour lists from nodes that
   are close together when sorted by their sign random projection hashes.
2. In each step, compare each node's forward and reverse neighbours with each other and add a few
   new projections. A candidate is proposed only if it beats the node's worst current neighbour.
3. A neighbour list filled with links may be truncated, so double its capacity, up to
   ``max_neighbours``.
4. Iterate until the links converge and a brute-force audit reaches the target recall.
5. If a list is still saturated, count the links in its component exactly, mostly by the triangle
   inequality (see ``crowds``). The pairs are never materialised, which avoids quadratic output for
   large clusters of near-duplicates.
6. Saturated lists can also miss cross-component links. Compare the component's members with every
   other node within its radius plus the threshold angle of its centroid, and merge linked components.

The search shuffles *sketches*: vectors quantised to one byte per coordinate. The angular error is
bounded, so only pairs within that error of the threshold are rechecked at full precision.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from patronkit.functions.arrays import bind
from patronkit.functions.randomness import DEFAULT_SEED, random_below, random_key
from patronkit.functions.vectors import cosine, unit_length
from patronkit.llm.batches import to_record_batches, map_groups, runs
from patronkit.llm.crowds import (
    ANGLE_TOLERANCE,
    COSINE_TOLERANCE,
    LinkCountSettings,
    count_links,
    normalize_rows,
)
from patronkit.llm.graph import (
    broadcast_if_small,
    min_per_component,
    with_root,
    join_group_aggregate,
)
from patronkit.operators.blocks import vector_mean
from patronkit.operators.graphs import connected_components
from patronkit.operators.joins import salted_join
from patronkit.runtime import RollingCheckpoint, store

SIGN_BITS = 48
SKETCH_MAX_VALUE = 127
CONVERGENCE_THRESHOLD = 0.001

# A finding is a neighbour candidate, a connectivity edge, or a marker for an ambiguous node.
# For an ambiguous node, ``other`` is the id of the group to recheck at full precision.
_NEIGHBOUR, _CONNECTION, _DOUBT = range(3)
_FINDINGS_SCHEMA = (
    "kind tinyint, node bigint, other bigint, other_copies bigint, cosine double"
)
_POINT_COLUMNS = ("node", "copies", "vector")


@dataclass(frozen=True)
class DescentSettings:
    """NN-descent settings. Vectors are linked if their cosine similarity is at least ``threshold``.

    Link recall is measured by comparing ``audit_size`` random nodes with all others. If duplicates
    are rare, up to ``max_audits`` samples are drawn, until ``audit_links`` sampled nodes have a
    link. The search raises an error if it has not reached ``recall`` after ``max_steps``.
    """

    threshold: float = 0.98
    neighbours: int = 4
    max_neighbours: int = 32
    first_projections: int = 6
    projections_per_step: int = 2
    leaf_size: int = 512
    block_size: int = 1024
    audit_size: int = 1000
    audit_links: int = 30
    max_audits: int = 32
    recall: float = 0.995
    max_steps: int = 30
    seed: int = DEFAULT_SEED


def near_duplicate_vectors(
    vectors: DataFrame,
    settings: DescentSettings = DescentSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id``, ``kept`` and ``audited_recall``.

    Only vectors with the same label and dimension are compared, in double precision. The component
    id is the smallest id in the connected component, and ``kept`` flags that id. A row has no links
    if its label is null, or if its vector is null, zero or contains a null or non-finite value.

    Duplicate rows are counted and link to each other. The component id is null only if all ids in
    the component are null. Ties in a neighbour list don't affect the links. Other columns are
    ignored, and empty input gives empty output. Higher-dimensional vectors need more full-precision
    rechecks, with no loss of accuracy.

    Recall is null (unknown) if the audit found no links and did not cover all nodes.
    """
    vector = F.col(vector_column)
    is_finite = F.forall(
        vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    )
    is_valid = (
        F.col(label_column).isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    content_hash = F.struct(
        *(F.xxhash64(F.lit(salt), label_column, vector).alias(salt) for salt in "ab")
    )
    rows = vectors.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, content_hash).alias("content"),
        F.xxhash64(label_column, F.size(vector)).alias("space"),
        vector.alias("vector"),
    )
    points = store(
        rows.where(F.col("content").isNotNull())
        .groupBy("space", "content")
        .agg(F.min("id"), F.count("*"), F.first("vector"))
        .toDF("space", "content", "id", "copies", "vector")
        .withColumns(
            {
                "node": F.monotonically_increasing_id(),
                "sketch": _sketch(F.col("vector")),
            }
        )
    )

    ground_truth, is_exhaustive = _sample_ground_truth(points, settings)
    graph, edges = _descend(
        points, {row.node: row.links for row in ground_truth}, settings
    )
    link_counts = store(
        _link_counts(points, graph, connected_components(edges), settings)
    )
    recall = None
    if ground_truth or is_exhaustive:
        recall = _final_recall(
            link_counts, {row.node: row.linked_rows for row in ground_truth}
        )
    component_id = F.coalesce("component_id", "id")
    return salted_join(
        store(rows.select("id", "content")), link_counts, ["content"], "left"
    ).select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("linked_rows") + F.col("copies") - 1, F.lit(0)).alias(
            "n_links"
        ),
        component_id.alias("component_id"),
        F.col("id").eqNullSafe(component_id).alias("kept"),
        F.lit(recall).cast("double").alias("audited_recall"),
    )


def _sketch(vector: Column) -> Column:
    """Quantise a vector to int8, scaling by its largest absolute value."""

    def quantise(max_abs: Column) -> Column:
        return F.transform(
            vector, lambda x: F.rint(x / max_abs * SKETCH_MAX_VALUE).cast("tinyint")
        )

    return bind(
        F.greatest(F.array_max(vector), -F.array_min(vector)).cast("double"), quantise
    )


def _descend(
    points: DataFrame, true_link_counts: dict[int, int], settings: DescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Run NN-descent and return the final neighbour lists and edges spanning all links found."""
    edges_by_step = []
    graph = None
    checkpoint_findings = RollingCheckpoint()
    checkpoint_graph = RollingCheckpoint()
    for step in range(settings.max_steps + 1):
        sketches = _with_cosine_cutoff(points.drop("id", "vector"), graph, settings)
        if graph is None:
            findings = _search_leaves(
                sketches, step, settings.first_projections, settings
            )
        else:
            leaf_findings = _search_leaves(
                sketches, step, settings.projections_per_step, settings
            )
            findings = _search_neighbourhoods(sketches, graph, step, settings).union(
                leaf_findings
            )
        findings = _resolve_ambiguous_groups(
            checkpoint_findings(findings), points, settings
        )
        edges_by_step.append(
            store(_filter_by_kind(findings, _CONNECTION).select("node", "other"))
        )
        proposals = _filter_by_kind(findings, _NEIGHBOUR).withColumn(
            "step", F.lit(step)
        )
        candidates = (
            proposals
            if graph is None
            else graph.select(*proposals.columns).union(proposals)
        )
        graph = checkpoint_graph(_best_neighbours(candidates, settings))
        recall, has_converged = _measure_convergence(
            graph, step, true_link_counts, settings
        )
        if has_converged and recall >= settings.recall:
            break
    if recall < settings.recall:
        raise RuntimeError(
            f"the recall is only {recall:.3f} after {settings.max_steps} steps"
        )
    return graph, reduce(DataFrame.union, edges_by_step)


def _with_cosine_cutoff(
    nodes: DataFrame, graph: DataFrame | None, settings: DescentSettings
) -> DataFrame:
    """Add ``bar``, the cutoff a candidate must exceed: the lowest cosine in a full neighbour list.

    A list doubles when links fill it, so the cutoff only excludes links at ``max_neighbours``.
    """
    if graph is None:
        return nodes.withColumn("bar", F.lit(-math.inf))
    worst_neighbours = graph.where(F.col("rank") == _capacity(F.col("links"), settings))
    with_cutoff = nodes.join(
        worst_neighbours.select("node", F.col("cosine").alias("bar")), "node", "left"
    )
    return with_cutoff.fillna(-math.inf, ["bar"])


def _filter_by_kind(findings: DataFrame, kind: int) -> DataFrame:
    return findings.where(F.col("kind") == kind).drop("kind")


def _search_leaves(
    sketches: DataFrame, step: int, num_projections: int, settings: DescentSettings
) -> DataFrame:
    """Compare nodes with similar random projection hashes. Sorting avoids skew from hot buckets."""
    schema = to_arrow_schema(StructType.fromDDL(_FINDINGS_SCHEMA))
    compare = partial(_compare_sketches, settings=settings)

    @F.arrow_udf("array<bigint>")
    def compute_sign_hashes(vectors: pa.Array) -> pa.Array:
        dims = vectors.value_lengths().to_numpy()
        hashes = np.zeros((len(vectors), num_projections), np.int64)
        for dim in np.unique(dims):
            unit_vectors = normalize_rows(vectors.filter(dims == dim))
            rng = np.random.default_rng([settings.seed, step])
            for projection, planes in enumerate(
                rng.normal(size=(num_projections, dim, SIGN_BITS))
            ):
                hashes[dims == dim, projection] = (unit_vectors @ planes > 0) @ (
                    1 << np.arange(SIGN_BITS)
                )
        return pa.array(list(hashes), pa.list_(pa.int64()))

    def iter_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs([batch], ["space", "projection"]):
                for start in range(0, len(run), settings.leaf_size):
                    yield run.slice(start, settings.leaf_size)

    sort_keys = ["space", "projection", "code", "content"]
    return (
        sketches.select(
            "*", F.posexplode(compute_sign_hashes("sketch")).alias("projection", "code")
        )
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("code", "content")
        .mapInArrow(
            lambda batches: to_record_batches(
                map(compare, iter_leaves(batches)), schema
            ),
            _FINDINGS_SCHEMA,
        )
    )


def _search_neighbourhoods(
    sketches: DataFrame, graph: DataFrame, step: int, settings: DescentSettings
) -> DataFrame:
    """Compare each pivot's forward and reverse neighbours with each other (the local join).

    Hub nodes have a very high in-degree, so each step takes a new random sample of incoming edges.
    """
    sample_key = random_key(settings.seed + step, "edges into a node", "node")
    edges = graph.withColumn(
        "turn", F.row_number().over(Window.partitionBy("other").orderBy(sample_key))
    )
    sampled_edges = edges.where(F.col("turn") <= settings.max_neighbours)
    members = sampled_edges.selectExpr(
        "stack(2, node, other, other, node) AS (pivot, node)"
    ).distinct()
    neighbourhoods = members.join(sketches.drop("space", "content"), "node")
    return map_groups(
        neighbourhoods,
        ["pivot"],
        partial(_compare_sketches, settings=settings),
        _FINDINGS_SCHEMA,
    )


def _resolve_ambiguous_groups(
    findings: DataFrame, points: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Replace ambiguous groups in the materialised ``findings`` with full-precision results."""

    def compare_vectors(group: pa.RecordBatch) -> list[np.ndarray]:
        unit_vectors = normalize_rows(group["vector"])
        return _concat_columns(
            _propose_neighbours(
                group,
                unit_vectors @ unit_vectors.T,
                np.full(len(group), -np.inf),
                settings,
            )
        )

    ambiguous = _filter_by_kind(findings, _DOUBT).select(
        "node", F.col("other").alias("group")
    )
    if ambiguous.isEmpty():
        return findings
    nodes_to_recheck = broadcast_if_small(store(ambiguous.distinct()))
    members = points.select("space", *_POINT_COLUMNS).join(nodes_to_recheck, "node")
    resolved = store(
        map_groups(members, ["space", "group"], compare_vectors, _FINDINGS_SCHEMA)
    )
    return findings.where(F.col("kind") != _DOUBT).union(resolved)


def _compare_sketches(
    group: pa.RecordBatch, settings: DescentSettings
) -> list[np.ndarray]:
    """Compare all sketch pairs in a bounded-size group and return the findings.

    Ambiguous pairs are flagged, so every reported cosine is on the correct side of the threshold.
    """
    unit_vectors, max_angle_error = _normalize_sketches(group["sketch"])
    cosines = unit_vectors @ unit_vectors.T

    low, high = _ambiguous_cosine_range(settings.threshold, max_angle_error)
    is_ambiguous = (cosines >= low) & (cosines <= high)
    np.fill_diagonal(is_ambiguous, False)
    cosines[is_ambiguous] = -np.inf
    parts = _propose_neighbours(group, cosines, group["bar"].to_numpy(), settings)
    if is_ambiguous.any():
        ambiguous_nodes = np.sort(group["node"].to_numpy()[is_ambiguous.any(axis=1)])
        group_id = xxh3_64_intdigest(ambiguous_nodes.tobytes()) >> 1
        parts.append(
            _marker_columns(
                _DOUBT, ambiguous_nodes, np.full(len(ambiguous_nodes), group_id)
            )
        )
    return _concat_columns(parts)


def _normalize_sketches(sketches: pa.Array) -> tuple[np.ndarray, float]:
    """Return the L2-normalised sketches and an upper bound on their angular quantisation error.

    Rounding changes each coordinate by at most 0.5, so the smallest norm determines the bound.
    """
    matrix = sketches.flatten().to_numpy().reshape(len(sketches), -1).astype(np.float64)
    norms = np.sqrt(np.einsum("ij,ij->i", matrix, matrix))
    max_angle_error = math.asin(min(math.sqrt(matrix.shape[1]) / 2 / norms.min(), 1))
    return matrix / norms[:, None], max_angle_error


def _ambiguous_cosine_range(
    threshold: float, max_angle_error: float
) -> tuple[float, float]:
    """Return the range of sketch cosines too close to the threshold to classify reliably."""
    angle = math.acos(threshold)
    max_angle = min(angle + 2 * max_angle_error, math.pi)
    min_angle = max(angle - 2 * max_angle_error, 0)
    return (
        math.cos(max_angle) - COSINE_TOLERANCE,
        math.cos(min_angle) + COSINE_TOLERANCE,
    )


def _propose_neighbours(
    group: pa.RecordBatch,
    cosines: np.ndarray,
    cutoffs: np.ndarray,
    settings: DescentSettings,
) -> list[Sequence[np.ndarray]]:
    """Return each node's top candidates above its cutoff, plus the group's connectivity edges."""
    nodes = group["node"].to_numpy()
    copies = group["copies"].to_numpy()
    np.fill_diagonal(cosines, -np.inf)
    is_link = cosines >= settings.threshold
    degrees = is_link.sum(axis=1)

    k_per_node = np.minimum(
        degrees.clip(settings.neighbours, settings.max_neighbours), len(nodes) - 1
    )
    max_k = k_per_node.max()
    top_k = np.argpartition(-cosines, np.unique(k_per_node), axis=1)[:, :max_k]
    exceeds_cutoff = np.take_along_axis(cosines, top_k, axis=1) > cutoffs[:, None]
    src, rank = np.nonzero(exceeds_cutoff & (np.arange(max_k) < k_per_node[:, None]))
    dst = top_k[src, rank]
    kinds = np.full(len(src), _NEIGHBOUR, np.int8)
    parts = [(kinds, nodes[src], nodes[dst], copies[dst], cosines[src, dst])]

    if len(linked := np.flatnonzero(degrees)):
        linked = linked[np.argsort(nodes[linked])]
        roots = linked[_component_labels(is_link[np.ix_(linked, linked)])]
        parts.append(_marker_columns(_CONNECTION, nodes[linked], nodes[roots]))
    return parts


def _marker_columns(
    kind: int, nodes: np.ndarray, others: np.ndarray
) -> Sequence[np.ndarray]:
    """Build findings columns with the unused ``other_copies`` and ``cosine`` set to zero."""
    num_rows = len(nodes)
    return (
        np.full(num_rows, kind, np.int8),
        nodes,
        others,
        np.zeros(num_rows, np.int64),
        np.zeros(num_rows),
    )


def _concat_columns(parts: Sequence[Sequence[np.ndarray]]) -> list[np.ndarray]:
    return [np.concatenate(column) for column in zip(*parts)]


def _component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the smallest index in its connected component."""
    labels = np.arange(len(adjacency))
    while (
        labels
        != (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
    ).any():
        labels = min_labels[min_labels]
    return labels


def _best_neighbours(candidates: DataFrame, settings: DescentSettings) -> DataFrame:
    """Return each node's top neighbours, its ``links`` count and the ``step`` that found each one."""
    by_node = Window.partitionBy("node")
    ranked = (
        candidates.repartition("node")
        .groupBy("node", "other", "other_copies")
        .agg(F.max("cosine").alias("cosine"), F.min("step").alias("step"))
        .withColumn(
            "rank", F.row_number().over(by_node.orderBy(F.desc("cosine"), "other"))
        )
        .where(F.col("rank") <= settings.max_neighbours)
        .withColumn(
            "links", F.count_if(F.col("cosine") >= settings.threshold).over(by_node)
        )
    )
    return ranked.where(F.col("rank") <= _capacity(F.col("links"), settings))


def _capacity(link_count: Column, settings: DescentSettings) -> Column:
    """Return the list capacity, doubled while links fill it and it is below ``max_neighbours``."""
    capacity = F.lit(settings.neighbours)
    length = settings.neighbours
    while length < settings.max_neighbours:
        capacity = F.when(link_count >= length, 2 * length).otherwise(capacity)
        length *= 2
    return capacity


def _sample_ground_truth(
    points: DataFrame, settings: DescentSettings
) -> tuple[list[Row], bool]:
    """Audit disjoint random samples; return their linked nodes and whether all nodes were sampled."""
    num_samples = math.ceil(points.count() / settings.audit_size)
    linked_nodes = []
    sample_id = random_below(max(num_samples, 1), settings.seed, "audit", "content")
    for index in range(num_samples):
        if len(linked_nodes) >= settings.audit_links or index == settings.max_audits:
            return linked_nodes, False
        linked_nodes += _compute_exact_links(
            points.where(sample_id == index), points, settings
        )
    return linked_nodes, True


def _compute_exact_links(
    sampled_points: DataFrame, points: DataFrame, settings: DescentSettings
) -> list[Row]:
    """Compute exact ``links`` and ``linked_rows`` for a bounded sample, omitting unlinked nodes."""
    sample = sampled_points.select("space", "node", "vector").toArrow().sort_by("space")
    queries_by_space = points.sparkSession.sparkContext.broadcast(
        {
            run["space"][0].as_py(): (
                run["node"].to_numpy(),
                normalize_rows(run["vector"]),
            )
            for run in runs(sample.to_batches(), ["space"])
        }
    )

    def count_partition_links(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in runs([batch.sort_by("space")], ["space"]):
                nodes, unit_vectors = queries_by_space.value.get(
                    run["space"][0].as_py(), ((), None)
                )
                for start in range(
                    0, len(run) if len(nodes) else 0, settings.block_size
                ):
                    block = run.slice(start, settings.block_size)
                    is_link = (
                        unit_vectors @ normalize_rows(block["vector"]).T
                        >= settings.threshold
                    )
                    is_link &= nodes[:, None] != block["node"].to_numpy()
                    links = is_link.sum(axis=1)
                    linked_rows = is_link @ block["copies"].to_numpy()
                    block_counts = pa.record_batch(
                        {"node": nodes, "links": links, "linked_rows": linked_rows}
                    )
                    yield block_counts.filter(links > 0)

    schema = "node long, links long, linked_rows long"
    counts = points.select("space", *_POINT_COLUMNS).mapInArrow(
        count_partition_links, schema
    )
    return (
        counts.groupBy("node")
        .sum("links", "linked_rows")
        .toDF(*counts.columns)
        .collect()
    )


def _final_recall(link_counts: DataFrame, true_row_counts: dict[int, int]) -> float:
    """Return the mean recall of linked rows across the audited nodes."""
    audited = link_counts.where(F.col("node").isin(list(true_row_counts))).select(
        "node", "linked_rows"
    )
    return float(
        np.mean(
            [count / true_row_counts[node] for node, count in audited.collect()] or [1]
        )
    )


def _measure_convergence(
    graph: DataFrame,
    step: int,
    true_link_counts: dict[int, int],
    settings: DescentSettings,
) -> tuple[float, bool]:
    """Return the audited nodes' mean recall and whether the unsaturated lists have converged.

    A saturated list needs no more steps, because all of its node's links are counted afterwards.
    """
    is_unsaturated = F.col("links") < settings.max_neighbours
    counts = (
        graph.where(F.col("cosine") >= settings.threshold)
        .groupBy(
            F.when(F.col("node").isin(list(true_link_counts)), F.col("node")).alias(
                "audited"
            )
        )
        .agg(
            F.count("*").alias("links"),
            F.count_if(is_unsaturated).alias("open"),
            F.count_if(is_unsaturated & (F.col("step") == step)).alias("new"),
        )
        .collect()
    )
    link_counts = {row.audited: row.links for row in counts}
    recalls = [
        (
            1
            if link_counts.get(node, 0) >= settings.max_neighbours
            else link_counts.get(node, 0) / true_count
        )
        for node, true_count in true_link_counts.items()
    ]
    has_converged = sum(row.new for row in counts) <= CONVERGENCE_THRESHOLD * sum(
        row.open for row in counts
    )
    return float(np.mean(recalls or [1])), has_converged


def _link_counts(
    points: DataFrame, graph: DataFrame, roots: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Return each node's ``component_id`` and ``linked_rows`` count, excluding its own copies."""
    graph_counts = (
        graph.where(F.col("cosine") >= settings.threshold)
        .groupBy("node")
        .agg(F.sum("other_copies").alias("listed"), F.max("links").alias("links"))
    )
    nodes_with_root = store(
        with_root(points.drop("vector", "sketch"), roots).join(
            graph_counts, "node", "left"
        )
    )
    components = store(
        nodes_with_root.groupBy("root").agg(
            F.min("id").alias("component_id"),
            (F.count_if(F.col("links") >= settings.max_neighbours) > 0).alias(
                "is_saturated"
            ),
        )
    )
    nodes = store(
        salted_join(nodes_with_root, components.drop("component_id"), ["root"])
    )
    saturated_nodes = broadcast_if_small(
        nodes.where("is_saturated").select("node", "root")
    )
    saturated_points = store(
        points.select("space", *_POINT_COLUMNS).join(saturated_nodes, "node")
    )
    members, balls = _build_component_balls(saturated_points, settings)
    candidates = members.unionByName(
        _cross_component_candidates(points, nodes, balls, settings)
    )
    counts = store(
        count_links(
            candidates, LinkCountSettings(settings.threshold, seed=settings.seed)
        )
    )

    merged_roots = connected_components(counts.select("root", "home"))
    component_ids = components.select(F.col("root").alias("node"), "component_id")
    merged_ids = min_per_component(
        component_ids, merged_roots, "component_id"
    ).withColumnRenamed("node", "root")
    exact_counts = counts.groupBy("node").agg(F.sum("links").alias("counted"))
    # Neighbour lists hold only intra-component links, already recounted for saturated components.
    unsaturated_count = F.when(~F.col("is_saturated"), F.col("listed"))
    linked_rows = (F.zeroifnull("counted") + F.zeroifnull(unsaturated_count)).alias(
        "linked_rows"
    )
    return (
        join_group_aggregate(nodes, merged_ids, "root")
        .join(exact_counts, "node", "left")
        .select("node", "content", "copies", linked_rows, "component_id")
    )


def _build_component_balls(
    members: DataFrame, settings: DescentSettings
) -> tuple[DataFrame, DataFrame]:
    """Return the members with ``is_core``, and a ball bounding each component's possible links.

    Core members lie within half the threshold angle of the centroid, so they all link to each other.
    A ball is defined by the centroid's ``sketch`` and the angular radius ``reach``.
    """
    unit_vector = unit_length(F.col("vector").cast("array<double>"))
    centroid = F.col("centre")
    means = members.groupBy("root").agg(vector_mean(unit_vector).alias("centre"))
    # If the mean is the zero vector, any direction works, so fall back to all ones.
    is_nonzero = F.exists(centroid, lambda x: x != 0)
    ones = F.transform(centroid, lambda x: x + 1)
    centroids = store(
        means.withColumn("centre", F.when(is_nonzero, centroid).otherwise(ones))
    )

    angle = (
        F.acos(F.coalesce(cosine(unit_vector, centroid), F.lit(-1.0))) + ANGLE_TOLERANCE
    )
    with_centroid = salted_join(members, centroids, ["root"])
    with_angle = store(with_centroid.select(*members.columns, angle.alias("angle")))
    threshold_angle = math.acos(settings.threshold)
    is_core = (F.col("angle") <= threshold_angle / 2).alias("is_core")
    radii = with_angle.groupBy("space", "root").agg(
        (F.max("angle") + threshold_angle).alias("reach")
    )
    return (
        with_angle.select(
            "root", F.col("root").alias("home"), *_POINT_COLUMNS, is_core
        ),
        store(
            radii.join(
                centroids.select("root", _sketch(centroid).alias("sketch")), "root"
            )
        ),
    )


def _cross_component_candidates(
    points: DataFrame, nodes: DataFrame, balls: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Return the points in each ``root``'s ball that belong to another component (``home``).

    A link between two saturated components lies in both balls, so only one direction is checked.
    """
    node_components = nodes.select("node", F.col("root").alias("home"), "is_saturated")
    is_candidate = ~F.col("is_saturated") | (F.col("home") > F.col("root"))
    matches = (
        _match_points_to_balls(points, balls, settings)
        .join(node_components, "node")
        .where(is_candidate)
    )
    candidates = broadcast_if_small(store(matches.drop("is_saturated")))
    return (
        points.select(*_POINT_COLUMNS)
        .join(candidates, "node")
        .withColumn("is_core", F.lit(False))
    )


def _match_points_to_balls(
    points: DataFrame, balls: DataFrame, settings: DescentSettings
) -> DataFrame:
    """Return ``(root, node)`` for nodes that may lie in a ball, via a blocked cross join per space."""

    def match_tile(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        unit_vectors, max_angle_error = _normalize_sketches(tile["sketch"])
        node_ids = tile["node"].to_numpy()
        radii = tile["reach"].to_numpy(zero_copy_only=False)
        is_ball = ~np.isnan(radii)
        min_cosines = (
            np.cos(np.minimum(radii[is_ball] + 2 * max_angle_error, math.pi))
            - COSINE_TOLERANCE
        )
        ball_idx, node_idx = np.nonzero(
            unit_vectors[is_ball] @ unit_vectors[~is_ball].T >= min_cosines[:, None]
        )
        return node_ids[is_ball][ball_idx], node_ids[~is_ball][node_idx]

    def count_blocks(df: DataFrame, block_column: str) -> DataFrame:
        return df.groupBy("space").agg(
            F.ceil(F.count("*") / settings.block_size).alias(block_column)
        )

    block_counts = store(
        count_blocks(balls, "ball_block").join(
            count_blocks(points, "node_block"), "space"
        )
    )

    def assign_tiles(
        df: DataFrame, hashed_column: str, exploded_column: str
    ) -> DataFrame:
        return (
            salted_join(df, block_counts, ["space"])
            .withColumn(hashed_column, F.pmod(F.xxhash64("node"), F.col(hashed_column)))
            .withColumn(
                exploded_column,
                F.explode(F.sequence(F.lit(0), F.col(exploded_column) - 1)),
            )
        )

    tiles = assign_tiles(
        balls.withColumnRenamed("root", "node"), "ball_block", "node_block"
    ).unionByName(
        assign_tiles(
            points.select("space", "node", "sketch"), "node_block", "ball_block"
        ),
        allowMissingColumns=True,
    )
    return map_groups(
        tiles, ["space", "ball_block", "node_block"], match_tile, "root long, node long"
    )
