import zlib

import numpy as np
import pytest

from patronkit.llm import language, queries
from patronkit.runtime import create_small_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
)

LABELLED_SCHEMA = "doc_id bigint, text string, lang string"
# Three synthetic languages.
SYLLABLES_BY_LANGUAGE = {
    "aa": "ka ki ku ma mi mu ra ri".split(),
    "bb": "sch tz en ung ei ber lich ver".split(),
    "cc": "да не ло ви ска ру мо те".split(),
}


@pytest.fixture(scope="module")
def model(spark):
    codes = ["aa"] * 300 + ["bb"] * 30 + ["cc"] * 5
    rows = [
        (n, generate_text(n, 40, SYLLABLES_BY_LANGUAGE[code]), code)
        for n, code in enumerate(codes)
    ]
    invalid_rows = [(None, None, "aa"), (1, "123", "dd"), (2, "some words", None)]
    docs_df = with_conflicting_columns(
        create_small_df(spark, rows + invalid_rows, LABELLED_SCHEMA), "label rank draw"
    )
    return language.fit_language_model(docs_df, max_training_rows=120, landmarks=24)


def test_predicts_language_of_held_out_documents(spark, untidy_dir):
    predictions = collect_by_id(queries.document_languages(spark, untidy_dir))
    rows = read_sample_rows(untidy_dir, "documents")
    assert len(predictions) == len(rows)
    is_correct = []
    for row in rows:
        result = predictions[row["doc_id"]]
        assert result.held_out == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= result.score <= 1
        assert (result.lang_pred == "und") == (
            not any(map(str.isalpha, row["text"] or ""))
        )
        if result.held_out and row["text"] and row["lang"]:
            is_correct.append(result.lang_pred == row["lang"])
    assert np.mean(is_correct) >= 0.97


def test_held_out_labels_are_excluded_from_training(spark, tmp_path):
    is_held_out = [zlib.crc32(str(n).encode()) % 4 == 2 for n in range(40)]
    codes = ["cc" if held_out else "aa" for held_out in is_held_out]
    rows = [
        (n, generate_text(n, 20, SYLLABLES_BY_LANGUAGE[code]), code)
        for n, code in enumerate(codes)
    ]
    create_small_df(spark, rows, LABELLED_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    predictions = queries.document_languages(spark, str(tmp_path)).collect()
    assert {row.lang_pred for row in predictions} == {"aa"}


def test_dot_product_of_presence_rows_counts_shared_ngrams():
    def extract_ngrams(data):
        return {
            data[start : start + n]
            for n in range(1, 5)
            for start in range(len(data) - n + 1)
        }

    left = b"the cat sat on the mat"
    right = b"a rat sat on that hat"
    rows = language.ngram_presence_matrix([left, right])
    assert rows[0] @ rows[1] == len(extract_ngrams(left) & extract_ngrams(right))


def test_learns_rare_languages_and_scores_full_text(spark, model):
    long_mixed_text = (
        generate_text(1, 3000, SYLLABLES_BY_LANGUAGE["aa"])
        + " "
        + generate_text(2, 30_000, SYLLABLES_BY_LANGUAGE["bb"])
    )
    texts = [
        generate_text(900, 12, syllables)
        for syllables in SYLLABLES_BY_LANGUAGE.values()
    ] + [long_mixed_text]
    predictions = collect_by_id(model.identify(documents(spark, texts)))
    assert model.languages == ("aa", "bb", "cc")
    assert [predictions[n].language.code for n in range(4)] == ["aa", "bb", "cc", "bb"]


def test_texts_without_letters_are_undetermined(spark, model):
    predictions = collect_by_id(
        model.identify(
            with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "language")
        )
    )
    for n, text in enumerate(EDGE_CASE_TEXTS):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            predictions[n].language == ("und", 0)
        ) != has_letter and 0 <= predictions[n].language.score <= 1


def test_filter_preserves_identified_rows_and_duplicates(spark, model):
    mixed_text = f"{generate_text(5, 30, SYLLABLES_BY_LANGUAGE['aa'])} {generate_text(5, 20, SYLLABLES_BY_LANGUAGE['bb'])}"
    unknown_language_text = generate_text(6, 50, "κα λο με ρι στο νυ".split())
    docs_df = with_conflicting_columns(
        documents(spark, [mixed_text, unknown_language_text, None, "42"]),
        "language row",
    )
    identified_df = model.keep_identified(docs_df.union(docs_df))
    assert identified_df.collect() == 2 * docs_df.where("doc_id = 0").collect()
    assert identified_df.columns == docs_df.columns


def test_handles_empty_training_and_inference_input(spark, model):
    empty_model = language.fit_language_model(
        create_small_df(spark, [], LABELLED_SCHEMA)
    )
    assert empty_model.identify(documents(spark, ["words"])).first().language == (
        "und",
        0,
    )
    assert model.identify(documents(spark, [])).collect() == []


def test_scores_match_dense_kernel_ridge_regression_on_unhashed_ngrams(spark):
    def extract_ngrams(text):
        data = f" {text} ".lower().replace(".", " ").encode()
        return {
            data[start : start + n]
            for n in range(1, 5)
            for start in range(len(data) - n + 1)
        }

    def cosine_kernel(left, right):
        pairs = ([(extract_ngrams(a), extract_ngrams(b)) for b in right] for a in left)
        return np.array(
            [[len(a & b) / (len(a) * len(b)) ** 0.5 for a, b in row] for row in pairs]
        )

    codes = [*SYLLABLES_BY_LANGUAGE] * 6
    train_texts = [
        generate_text(n, 12, SYLLABLES_BY_LANGUAGE[code])
        for n, code in enumerate(codes)
    ]
    test_texts = [
        generate_text(
            99,
            15,
            SYLLABLES_BY_LANGUAGE[primary] * 3 + SYLLABLES_BY_LANGUAGE[secondary],
        )
        for primary in SYLLABLES_BY_LANGUAGE
        for secondary in SYLLABLES_BY_LANGUAGE
    ]
    targets = np.array(codes)[:, None] == np.array([*SYLLABLES_BY_LANGUAGE])
    regularized_kernel = cosine_kernel(train_texts, train_texts) + 0.05 * np.eye(
        len(train_texts)
    )
    expected = cosine_kernel(test_texts, train_texts) @ np.linalg.solve(
        regularized_kernel, targets
    )

    model = language.fit_language_model(
        create_small_df(spark, zip(range(18), train_texts, codes), LABELLED_SCHEMA)
    )
    predictions = (
        model.identify(documents(spark, test_texts))
        .sort("doc_id")
        .select("language.*")
        .toPandas()
    )
    assert predictions.code.tolist() == [
        [*SYLLABLES_BY_LANGUAGE][best_index] for best_index in expected.argmax(axis=1)
    ]
    assert np.allclose(predictions.score, expected.max(axis=1).clip(0, 1), atol=0.02)


def test_breaks_ties_by_first_code_and_rejects_too_many_labels(spark):
    tied_model = language.LanguageModel(
        ("aa", "bb"), np.ones((1 << language.HASH_BITS, 2), "f4")
    )
    assert (
        tied_model.identify(documents(spark, ["words"])).first().language.code == "aa"
    )
    with pytest.raises(ValueError, match="at most 256"):
        language.fit_language_model(
            spark.range(257).selectExpr("'words' AS text", "id AS lang")
        )
