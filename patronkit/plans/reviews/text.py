"""Load reviews and convert their text into weighted terms."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum, bind, count_terms
from patronkit.functions.numbers import all_of
from patronkit.functions.text import (
    lemmatize,
    tokenize_review,
    text_lengths,
    words_and_pairs,
)
from patronkit.operators.ordering import ranked_top
from patronkit.operators.terms import TermLimits
from patronkit.runtime import materialize, spread, store
from patronkit.sources.delimited import read_csv
from patronkit.sources.lexicon import Lexicon
from patronkit.sources.tables import SCHEMAS

REQUIRED_COLUMNS = ("review_text", "division", "department", "class_name")
# The minimum document frequency also caps the vocabulary at 200 times the mean terms per review.
NGRAM_LIMITS = TermLimits(least_share=Fraction(5, 1000), most_share=Fraction(9, 10))
# Weights that agree to this many decimals count as tied.
WEIGHT_DECIMALS = 12


def filter_complete_reviews(reviews: DataFrame) -> DataFrame:
    """Keep reviews whose text and three category columns are all non-null."""
    return reviews.filter(all_of(map(F.isnotnull, REQUIRED_COLUMNS)))


def with_lengths(reviews: DataFrame) -> DataFrame:
    """Add the ``word_count`` and ``character_count`` of the raw text."""
    return reviews.withColumns(text_lengths(F.col("review_text")))


def read_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read all rows of review CSV files using the reviews schema."""
    return read_csv(spark, path, SCHEMAS["reviews"])


def load_review_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read review CSV files, drop incomplete reviews and add text lengths."""
    return with_lengths(filter_complete_reviews(read_review_csv(spark, path)))


def lemmatize_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return the IDs, label, ``words`` and ``lemmas`` of each complete review."""
    complete_df = filter_complete_reviews(reviews).select(
        "row_id", "clothing_id", "recommended", "review_text"
    )
    return (
        spread(complete_df)
        .withColumn("words", tokenize_review(F.col("review_text"), lexicon.stopwords))
        .withColumn("lemmas", lemmatize(F.col("words"), lexicon.lemmas))
        .drop("review_text")
    )


def build_ngram_bags(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Build and store a ``bag`` of lemma unigram and bigram counts for each complete review."""
    bag = count_terms(words_and_pairs(F.col("lemmas")))
    return store(
        lemmatize_reviews(reviews, lexicon)
        .withColumn("bag", bag)
        .drop("words", "lemmas")
    )


def with_keyword(weighted_df: DataFrame) -> DataFrame:
    """Replace ``weights`` with the top-weighted ``keyword``, ``max_weight`` and ``weight_sum``."""
    weights = F.col("weights")
    top_entries = bind(
        F.array_max(weights["weight"]) - 10.0**-WEIGHT_DECIMALS,
        lambda threshold: F.filter(weights, lambda entry: entry["weight"] >= threshold),
    )
    return weighted_df.withColumns(
        {
            "keyword": F.array_min(top_entries["term"]),
            "max_weight": F.coalesce(F.array_max(weights["weight"]), F.lit(0.0)),
            "weight_sum": array_sum(weights["weight"]),
        }
    ).drop("weights")


def get_top_terms(doc_terms_df: DataFrame, num_documents: int, count: int) -> DataFrame:
    """Return the top ``count`` terms by frequency and by mean weight.

    The input has one row per document and term. ``mean_weight`` is averaged over all documents,
    including those that do not contain the term.
    """
    term_stats_df = materialize(
        doc_terms_df.groupBy("term").agg(
            F.sum("term_count").alias("occurrences"),
            (F.sum("weight") / num_documents).alias("mean_weight"),
        )
    )

    def rank_terms(metric_name: str, metric: Column) -> DataFrame:
        top_df = ranked_top(term_stats_df, [-metric, F.col("term")], count)
        return top_df.select(F.lit(metric_name).alias("ranked_by"), "*")

    top_by_weight_df = rank_terms("weight", F.round("mean_weight", WEIGHT_DECIMALS))
    return rank_terms("occurrences", F.col("occurrences")).unionByName(top_by_weight_df)
