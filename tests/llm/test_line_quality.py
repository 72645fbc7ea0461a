import zlib
from itertools import pairwise, product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest

from patronkit.llm import line_quality, queries
from patronkit.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed, num_words):
    """Generate synthetic, deliberately corrupted text."""
    return generate_text(seed, num_words).upper().replace(" ", "$$$ ")


def enumerate_label_sequences(emission_scores, transition_weight):
    """Return all binary label sequences of a linear-chain CRF and their probabilities."""
    states = np.array(list(product((0, 1), repeat=len(emission_scores))))
    same_label_counts = [sum(a == b for a, b in pairwise(state)) for state in states]
    weights = np.exp(
        states @ emission_scores + transition_weight * np.array(same_label_counts)
    )
    return states, weights / weights.sum()


@pytest.fixture(scope="module")
def model(spark):
    texts = [generate_text(n, 120) if n % 2 else junk(n, 120) for n in range(200)] + [
        None,
        "",
    ]
    labels = [(n, n % 2) for n in range(202)] + [
        (None, 1),
        (3, None),
        (5, 1),
        (7, 9),
        (999, 0),
    ]
    docs_df = with_conflicting_columns(documents(spark, texts), "id label runs quality")
    return line_quality.fit_line_model(
        docs_df, create_small_df(spark, labels, LABEL_SCHEMA)
    )


def test_predicts_quality_of_held_out_documents(spark, untidy_dir):
    predictions = collect_by_id(queries.document_quality_scores(spark, untidy_dir))
    texts = {
        row["doc_id"]: row["text"] for row in read_sample_rows(untidy_dir, "documents")
    }
    assert predictions.keys() == texts.keys()
    for row in predictions.values():
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.7)
    labels = read_sample_rows(untidy_dir, "labels")
    for label in (0, 1):
        ids = [row["doc_id"] for row in labels if row["quality"] == label]
        is_correct = [
            predictions[n].predicted == label
            for n in ids
            if predictions[n].held_out and texts[n]
        ]
        assert np.mean(is_correct) >= 0.9


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    held_out_labels = [
        (n, 0) for n in range(40) if zlib.crc32(str(n).encode()) % 4 == 2
    ]
    texts = [generate_text(n, 20) for n in range(40)]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    create_small_df(spark, held_out_labels, LABEL_SCHEMA).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    scores = queries.document_quality_scores(spark, str(tmp_path)).collect()
    assert {row.score for row in scores} == {0.5}


def test_forward_backward_matches_enumeration():
    emission_scores = np.random.default_rng(0).normal(0, 2, 11)
    chain_lengths = np.array([6, 0, 1, 4])
    distributions = [
        enumerate_label_sequences(chain_scores, 1.3)
        for chain_scores in (
            emission_scores[:6],
            emission_scores[6:7],
            emission_scores[7:],
        )
    ]
    expected = np.concatenate(
        [probabilities @ states for states, probabilities in distributions]
    )
    assert line_quality.compute_marginals(
        emission_scores, chain_lengths, 1.3
    ) == pytest.approx(expected)


def test_loss_matches_enumeration_and_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(7, 3))
    parameters = rng.normal(size=4)
    labels = np.array([1, 1, 0, 1, 0, 0, 1])

    def compute_reference_loss(weights):
        loss = 0
        for chain in (slice(0, 4), slice(4, 7)):
            states, probabilities = enumerate_label_sequences(
                features[chain] @ weights[:-1], weights[-1]
            )
            loss -= np.log(probabilities[(states == labels[chain]).all(axis=1)].item())
        return loss

    chain_lengths = np.array([4, 3])
    loss, gradient = line_quality.negative_log_likelihood(
        parameters, features, labels, chain_lengths
    )
    numerical_gradient = [
        (compute_reference_loss(parameters + step) - loss) / 1e-7
        for step in 1e-7 * np.eye(4)
    ]
    assert loss == pytest.approx(compute_reference_loss(parameters))
    assert gradient == pytest.approx(numerical_gradient, abs=1e-4)


def test_mixed_document_score_matches_fraction_of_good_text(spark, model):
    good_text = generate_text(500, 54_000)
    bad_text = junk(501, 27_000)
    quality = (
        model.score(documents(spark, [f"{good_text}\n\n{bad_text}"])).first().quality
    )
    assert model.agreement > 0
    assert np.round(quality.line_scores).tolist() == [1] * 2000 + [0] * 1000
    assert quality.score == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.01
    )


def test_scoring_handles_edge_cases_duplicates_and_empty_input(spark, model):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "quality")
    scores = [
        row.quality.score
        for row in model.score(docs_df.union(docs_df)).sort("doc_id").collect()
    ]
    assert scores[:6] == [0] * 6 and scores[::2] == pytest.approx(scores[1::2])
    assert all(0 <= score <= 1 for score in scores)
    assert model.score(documents(spark, [])).collect() == []


def test_score_is_expected_fraction_of_good_text_over_all_label_sequences(spark):
    lines = [
        generate_text(1, 20),
        junk(2, 5),
        generate_text(3, 9),
        "12 | 34",
        generate_text(4, 27),
    ]
    weights = np.random.default_rng(2).normal(0, 0.3, line_quality.CONTEXT_WIDTH)
    (serialized_features,) = line_quality._training_runs(pa.array(["\n".join(lines)]))
    features = np.frombuffer(b"".join(serialized_features), np.float32).reshape(
        len(lines), -1
    )
    states, probabilities = enumerate_label_sequences(features @ weights, 0.8)
    lengths = np.array(list(map(len, lines)))

    scored_df = line_quality.LineModel(weights, 0.8).score(
        documents(spark, ["\n".join(lines)])
    )
    expected = probabilities @ states @ lengths / lengths.sum()
    assert scored_df.first().quality.score == pytest.approx(expected, abs=1e-5)


def test_quality_threshold_is_inclusive(spark, tmp_path, monkeypatch):
    def parse_text_as_score(docs):
        return docs.selectExpr("doc_id", "struct(double(text) AS score) AS quality")

    stub_model = SimpleNamespace(score=parse_text_as_score)
    monkeypatch.setattr(queries, "fit_line_model", lambda docs, labels: stub_model)
    documents(spark, ["0.6999999999", "0.7"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    create_small_df(spark, [], LABEL_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    predictions = collect_by_id(queries.document_quality_scores(spark, str(tmp_path)))
    assert (predictions[0].predicted, predictions[1].predicted) == (0, 1)
