import math
from collections import Counter

import numpy as np
import pytest

from patronkit.llm import quality_rules, queries
from patronkit.llm.quality_rules import ABSTAIN, BAD, GOOD, Rule
from patronkit.llm.sql import TEXT_STATISTICS
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    run_duckdb_query,
    with_conflicting_columns,
)


def test_text_statistics_match_reference_sql(spark, untidy_dir, tmp_path):
    repetitive = [
        "a a a",
        "a a a a",
        "a b c x a b c",
        "a b\nc a b c",
        "x\n \nx\n \nx \nx\r\nx",
    ]
    texts = [row["text"] for row in read_sample_rows(untidy_dir, "documents")]
    texts += [
        *EDGE_CASE_TEXTS,
        *repetitive,
        generate_text(1, 49),
        generate_text(1, 50),
        generate_text(2, 900) * 9,
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    verdicts = queries.quality_rule_verdicts(spark, str(tmp_path))
    expected = run_duckdb_query(TEXT_STATISTICS, str(tmp_path), "documents")
    assert_same_rows(verdicts.drop("kept", "p_good"), expected)
    assert verdicts.filter("base_failed AND kept").isEmpty()


def test_verdicts_agree_with_held_out_labels(spark, data_dir):
    verdicts = collect_by_id(queries.quality_rule_verdicts(spark, data_dir))
    for label in (0, 1):
        ids = [
            row["doc_id"]
            for row in read_sample_rows(data_dir, "labels")
            if row["quality"] == label
        ]
        assert (
            np.mean(
                [verdicts[n].kept == label for n in ids if not verdicts[n].base_failed]
            )
            >= 0.98
        )


def test_label_model_recovers_rule_accuracies_without_labels():
    rng = np.random.default_rng(0)
    accuracies = [0.95, 0.9, 0.8, 0.7, 0.55]
    is_good = rng.random((50_000, 1)) < 0.7
    votes = np.where((rng.random((50_000, 5)) < accuracies) == is_good, GOOD, BAD)
    votes[rng.random(votes.shape) < 0.3] = ABSTAIN
    model = quality_rules.fit_label_model(Counter(map(tuple, votes.tolist())), rules=5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


def test_unreliable_rule_is_outvoted(spark):
    # The corrupted texts are synthetic test data.
    corrupted = [generate_text(n, 60 + n).replace(" ", "%%% ") for n in range(40)]
    texts = corrupted + [generate_text(n, 60 + n) for n in range(40, 200)]
    noisy_rule = Rule("even_length", "n_words % 2", good=(0, 0), tolerable=(0, 0))
    rules = [*quality_rules.DEFAULT_RULES, noisy_rule]
    rows = quality_rules.assess_quality(documents(spark, texts), rules=rules).collect()
    assert sorted(row["row"].doc_id for row in rows if row.kept) == list(range(40, 200))
    assert sum(row.kept and BAD in row.votes for row in rows) == 80


def test_filter_preserves_row_values_and_duplicates(spark):
    texts = [generate_text(1, 100_000), *EDGE_CASE_TEXTS, "again " * 100_000]
    docs = with_conflicting_columns(
        documents(spark, texts), "row votes kept n_words p_good"
    )
    filtered_docs = quality_rules.filter_by_quality(docs.union(docs))
    assert filtered_docs.columns == docs.columns
    assert filtered_docs.collect() == 2 * docs.filter("doc_id = 0").collect()


def test_min_probability_threshold_is_inclusive(spark):
    docs = documents(spark, [generate_text(1, 80)])
    p_good = quality_rules.assess_quality(docs).first().p_good
    assert quality_rules.assess_quality(docs, min_probability=p_good).first().kept
    assert (
        not quality_rules.assess_quality(
            docs, min_probability=math.nextafter(p_good, 2)
        )
        .first()
        .kept
    )


def test_empty_input_produces_empty_output(spark):
    assert quality_rules.filter_by_quality(documents(spark, [])).collect() == []


def test_query_plan_has_no_python_udfs(spark, monkeypatch, capsys):
    monkeypatch.setattr(quality_rules, "materialize", lambda df: df)
    quality_rules.assess_quality(documents(spark, ["some text"])).explain()
    plan = capsys.readouterr().out
    assert "regexp_extract_all" in plan and "Python" not in plan and "Arrow" not in plan
