import numpy as np
import pytest
from pyspark.sql import functions as F

from patronkit.operators import term_neighbours
from patronkit.operators.blocks import read_vectors
from patronkit.operators.oversampling import generate_smote_rows
from patronkit.operators.term_neighbours import SearchSettings, cosine_neighbours
from patronkit.plans.reviews import queries
from tests.builders import read_pandas_table, sparse_frame


def term_weights(rows: int) -> np.ndarray:
    """Generate weights in clusters of eight rows, each using a subset of its cluster's 12 terms."""
    rng = np.random.default_rng(rows)
    matrix = np.zeros((rows, 300))
    for cluster in np.split(matrix, rows // 8):
        cluster[:, rng.choice(300, 12, replace=False)] = rng.random((8, 12)) > 0.3
    return matrix * rng.uniform(1, 2, matrix.shape)


def off_diagonal_cosine_matrix(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    unit_vectors = matrix / np.where(norms > 0, norms, 1)
    return unit_vectors @ unit_vectors.T * (1 - np.eye(len(matrix)))


def validate_and_compute_recall(pairs, matrix: np.ndarray, count: int = 5) -> float:
    """Validate pairs and per-row neighbour counts against brute force, then return the recall."""
    cosines = off_diagonal_cosine_matrix(matrix)
    assert np.allclose(pairs.cosine, cosines[pairs.id, pairs.neighbour_id])
    assert (pairs.cosine > 0).all() and not pairs.duplicated(
        ["id", "neighbour_id"]
    ).any()
    expected_counts = np.minimum((cosines > 0).sum(axis=1), count)
    assert (
        np.bincount(pairs.id, minlength=len(matrix)).tolist()
        == expected_counts.tolist()
    )

    ordered = pairs.assign(far=-pairs.cosine.round(9)).sort_values(
        ["id", "far", "neighbour_id"]
    )
    assert (ordered.rank_no == ordered.groupby("id").cumcount() + 1).all()
    kth_cosine = -np.sort(-cosines, axis=1)[:, :count].max(axis=1)
    return (pairs.cosine >= kth_cosine[pairs.id] - 1e-9).mean()


def test_candidates_per_row_grow_sublinearly_with_table_size(spark):
    candidates = []
    for matrix in map(term_weights, (400, 3200)):
        settings = SearchSettings(leaf_rows=16, first_trees=12)
        result = cosine_neighbours(
            sparse_frame(spark, matrix), "id", "features", 5, settings
        )
        recall = validate_and_compute_recall(result.pairs.toPandas(), matrix)
        assert recall >= 0.9 and result.recall == pytest.approx(recall, abs=0.04)
        candidates.append(result.candidates_per_row)
    assert candidates[1] <= 3 * candidates[0]


def test_handles_duplicate_isolated_and_zero_vectors_regardless_of_partitioning(spark):
    matrix = np.zeros((240, 400))
    matrix[:80, 0] = 2
    matrix[np.arange(80, 230), np.arange(80, 230)] = 1
    # Three rows share only one term, weighted so low that it is rarely the leading term.
    matrix[[100, 150, 200], 399] = 1e-6
    vectors_df = sparse_frame(spark, matrix)
    settings = SearchSettings(leaf_rows=8, first_trees=2)
    first, second = (
        cosine_neighbours(df, "id", "features", 5, settings).pairs
        for df in (vectors_df, vectors_df.repartition(5))
    )
    assert validate_and_compute_recall(first.toPandas(), matrix) == 1
    assert sorted(first.collect()) == sorted(second.collect())


@pytest.mark.parametrize("rows", [0, 1, 3])
def test_small_table_returns_all_pairs(spark, rows):
    result = cosine_neighbours(
        sparse_frame(spark, np.ones((rows, 2))), "id", "features", 5
    )
    assert (result.pairs.count(), result.recall) == (rows * (rows - 1), 1)


def test_smote_uses_cosine_neighbours_for_sparse_vectors(spark):
    matrix = term_weights(400)
    matrix[0] = 0
    examples = sparse_frame(spark, matrix).withColumn("label", F.expr("int(id >= 40)"))
    synthetic = generate_smote_rows(examples, "id").toPandas()
    assert (
        sorted(synthetic.sample_no) == list(range(1, 321))
        and (synthetic.base_id == 0).any()
    )
    assert (synthetic.base_id != synthetic.neighbour_id).all()
    cosines = off_diagonal_cosine_matrix(matrix[:40])
    cutoff = np.sort(cosines, axis=1)[:, -5]
    assert (
        cosines[synthetic.base_id, synthetic.neighbour_id] >= cutoff[synthetic.base_id]
    ).all()


def test_similar_reviews_meet_recall_target_for_each_label(spark, untidy_dir):
    result = queries.similar_reviews(spark, untidy_dir).toPandas()
    assert list(result) == ["row_id", "rank_no", "label", "neighbour_id", "cosine"]
    tfidf = queries.review_tfidf(spark, untidy_dir).toPandas()
    weights = tfidf.pivot(index="row_id", columns="term", values="weight").fillna(0)
    labels = (
        read_pandas_table(untidy_dir, "reviews")
        .set_index("row_id")
        .recommended[weights.index]
    )
    for label in (0, 1):
        label_vectors = weights[labels == label]
        pairs = result[result.label == label]
        to_position = label_vectors.index.get_indexer
        pairs = pairs.assign(
            id=to_position(pairs.row_id), neighbour_id=to_position(pairs.neighbour_id)
        )
        assert validate_and_compute_recall(pairs, label_vectors.to_numpy()) >= 0.9


def test_leaf_scoring_prunes_candidates_and_returns_exact_top_k(spark):
    matrix = term_weights(200)
    matrix[100:] = matrix[7]
    leaf = sparse_frame(spark, matrix, "vector").toArrow()
    vectors = read_vectors(leaf["vector"])
    cosines = vectors.dots_with(vectors) * (1 - np.eye(200))
    top_k = np.argsort(-cosines, axis=1, kind="stable")[:, :5]
    result = term_neighbours._score_leaf_pairs(leaf, 5)
    assert result["neighbour_id"].to_pylist() == top_k.ravel().tolist()
    assert (
        result["cosine"].to_pylist()
        == np.take_along_axis(cosines, top_k, 1).ravel().tolist()
    )
    assert len(term_neighbours._candidate_pairs(vectors, 5)[0]) < 7 * 200


def test_shuffles_per_vector_stay_bounded_as_table_grows(spark, monkeypatch):
    search = term_neighbours._search
    tree_ranges = []
    tree_counts = []
    monkeypatch.setattr(
        term_neighbours, "_search", lambda *a: tree_ranges.append(a[3]) or search(*a)
    )
    settings = SearchSettings(leaf_rows=16, first_trees=12, wanted_leaves=25)
    for matrix in map(term_weights, (400, 3200)):
        result = cosine_neighbours(
            sparse_frame(spark, matrix), "id", "features", 5, settings
        )
        assert validate_and_compute_recall(result.pairs.toPandas(), matrix) >= 0.9
        tree_counts.append(tree_ranges[-1].stop)
    assert tree_counts[1] <= 1.25 * tree_counts[0]
    assert settings.leaves(1000 * settings.most_leaf_rows) == 1000
