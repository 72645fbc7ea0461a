"""Tests for the text column functions. All input text is synthetic."""

from decimal import Decimal

import pytest

from patronkit.functions import text
from tests.builders import evaluate_column_function

POLARITIES = {
    "good": Decimal("0.700"),
    "fine": Decimal("0.100"),
    "nice": Decimal("0.200"),
    "poor": Decimal("-0.300"),
    "plain": Decimal("0.000"),
}


def test_word_count_splits_only_on_unicode_whitespace(spark):
    values = ["a\u00a0b\tc\n", "zero\u200bwidth", "", "  ", None]
    assert evaluate_column_function(spark, text.word_count, "string", values) == [
        3,
        1,
        0,
        0,
        None,
    ]


def test_clean_message_keeps_spaces_when_removing_short_words(spark):
    values = ["RT @bob: It is #Great https://t.co/x1", "42!", None]
    assert evaluate_column_function(spark, text.clean_message, "string", values) == [
        "  great",
        "",
        None,
    ]


def test_clean_message_removes_stop_words_and_their_spaces(spark):
    def remove_stop_words(message):
        return text.clean_message(message, {"the", "it"})

    assert evaluate_column_function(
        spark, remove_stop_words, "string", ["It is the END", None]
    ) == [" end", None]


def test_tokenizes_messages(spark):
    cases = {
        "RT @ab RT @abcd hello": ["hello"],
        "RT @josé_one: again": ["again"],
        "rt @lower stays": ["lower", "stays"],
        "see http://x.co/a-rest": ["see", "rest"],
        "\u212aelvin cafés": ["elvin", "caf"],
        None: [],
    }
    assert evaluate_column_function(
        spark, text.message_words, "string", list(cases)
    ) == list(cases.values())


def test_tokenizes_reviews(spark):
    cases = {
        "Don't buy the 2 cafés!": ["dont", "buy", "caf", "s"],
        "snake_case\ttab\nline": ["snake_case", "tab", "line"],
        "The 100%": [],
    }
    actual = evaluate_column_function(
        spark, lambda col: text.tokenize_review(col, {"the"}), "string", list(cases)
    )
    assert actual == list(cases.values())


def test_lemmatize_is_not_recursive(spark):
    def lemmatize_words(words):
        return text.lemmatize(words, {"dresses": "dress", "dress": "other"})

    assert evaluate_column_function(
        spark, lemmatize_words, "array<string>", [["dresses", "fit"]]
    ) == [["dress", "fit"]]


def test_bigrams_are_appended_after_unigrams(spark):
    actual = evaluate_column_function(
        spark, text.words_and_pairs, "array<string>", [["a", "a", "b"], ["a"], []]
    )
    assert actual == [["a", "a", "b", "a a", "a b"], ["a"], []]


def test_keywords_match_only_whole_alphanumeric_tokens(spark):
    values = ["#ACME!", "acme's", "acme2", "acmeville", "my_acme", None]
    actual = evaluate_column_function(
        spark, lambda col: text.contains_any_keyword(col, ["Acme"]), "string", values
    )
    assert actual == [True, True, False, False, True, None]


@pytest.mark.parametrize(
    ("words", "expected"),
    [
        (["good"], 0.7),
        (["not", "good"], -0.35),
        (["not", "very", "good"], 0.7),
        (["good", "plain"], 0.35),
        (["fine", "nice", "poor"], 0.0),
        ([], 0.0),
    ],
)
def test_mean_polarity_is_exact(spark, words, expected):
    def compute_polarity(column):
        return text.mean_polarity(column, POLARITIES, {"not"})

    assert evaluate_column_function(
        spark, compute_polarity, "array<string>", [words]
    ) == [expected]


def test_accepts_empty_word_lists(spark):
    def compute_polarity(column):
        return text.mean_polarity(text.remove_words(column, ()), {}, ())

    assert evaluate_column_function(
        spark, compute_polarity, "array<string>", [["good"]]
    ) == [0.0]
