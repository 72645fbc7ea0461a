from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from patronkit.functions.arrays import count_terms
from patronkit.operators import terms
from patronkit.runtime import create_small_df
from tests.comparison import assert_same_rows


def documents(spark, *texts: str):
    rows = [(doc_id, text.split()) for doc_id, text in enumerate(texts)]
    words_df = create_small_df(spark, rows, "id bigint, words array<string>")
    return words_df.withColumn("bag", count_terms(F.col("words")))


def weights(docs, limits: terms.TermLimits):
    weighted = terms.with_tfidf(docs, "id", terms.fit_tfidf(docs, limits))
    return terms.explode_weights(weighted).select("id", "term", "weight")


def test_vocabulary_breaks_frequency_ties_by_first_occurrence(spark):
    vocabulary = terms.word_vocabulary(documents(spark, "", "b a a b d", "c"), "id")
    assert_same_rows(
        vocabulary.table.select("term", "term_id", "occurrences"),
        [("b", 0, 2), ("a", 1, 2), ("d", 2, 1), ("c", 3, 1)],
    )


def test_tfidf_weights_are_smoothed_and_l2_normalised(spark):
    rows = weights(documents(spark, "aa bb", "aa"), terms.TermLimits()).collect()
    expected = {(0, "aa"): 0.5797, (0, "bb"): 0.8148, (1, "aa"): 1.0}
    assert {row[:2]: row.weight for row in rows} == pytest.approx(expected, abs=1e-4)


def test_document_frequency_limits_are_inclusive_and_count_empty_documents(spark):
    docs = documents(spark, "once twice thrice", "twice thrice", "thrice", "")
    limits = terms.TermLimits(least_share=Fraction(1, 2), most_share=Fraction(1, 2))
    vocabulary = terms.fit_tfidf(docs, limits)
    assert [row.term for row in vocabulary.table.collect()] == ["twice"]
    assert tuple(terms.matrix_shape(docs, vocabulary).first()) == (4, 1, 2, 50.0)


def test_vocabulary_too_large_to_inline_gives_same_weights(spark, monkeypatch):
    docs = documents(spark, "a b c d d x", "a b c d", "a b e", "a e e", "a", "y", "")
    limits = terms.TermLimits(least_documents=2)
    expected = weights(docs, limits).collect()
    monkeypatch.setattr(terms, "INLINE_TERMS", 2)
    assert_same_rows(weights(docs, limits), expected)


@pytest.mark.parametrize("least_documents", [2, 99])
def test_arrow_batched_vectors_match_tfidf_weights_exactly(spark, least_documents):
    docs = documents(
        spark, "a b c d d x", "d c b a", "a b é", "a é é", "a", "y", "", "z"
    )
    docs = docs.withColumn("bag", F.when(F.col("id") < 7, F.col("bag")))
    vocabulary = terms.fit_tfidf(docs, terms.TermLimits(least_documents))
    weighted = terms.with_tfidf(docs, "id", vocabulary)
    expected = weighted.select(
        "id", F.lit(vocabulary.size), "weights.term_id", "weights.weight"
    )
    vectors = terms.tfidf_vectors(docs, "id", vocabulary).select("id", "features.*")
    assert sorted(map(tuple, vectors.collect())) == sorted(
        map(tuple, expected.collect())
    )
    assert "ArrowEvalPython" in vectors._jdf.queryExecution().executedPlan().toString()
