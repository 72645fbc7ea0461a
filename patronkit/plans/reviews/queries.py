"""Query entry points for the review analyses."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag
from patronkit.models import metrics
from patronkit.models.mean_shift import mean_shift_clusters
from patronkit.operators import profiling, terms
from patronkit.operators.distributions import histograms
from patronkit.operators.ordering import with_position
from patronkit.plans.reviews import similar, text
from patronkit.runtime import materialize, scratch_path
from patronkit.sources.lexicon import Lexicon, read_lexicon
from patronkit.sources.tables import read_table

log = logging.getLogger(__name__)

CATEGORY_COLUMNS = ("division", "department", "class_name", "rating", "recommended")
ITEM_COLUMNS = ("rating", "recommended", "age")
AGE_BIN_EDGES = range(0, 91, 10)
TOP_TERMS = 25
MAP_AXES = ("map_x", "map_y", "map_z")
MIN_RECOMMEND_RATING = 4
# Reviews are nearly equidistant across hundreds of topic dimensions. Mean shift uses a fixed
# bandwidth, so restrict it to the top few topics.
MEAN_SHIFT_TOPICS = 5


def _read_complete_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return text.filter_complete_reviews(read_table(spark, data_dir, "reviews"))


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lexicon]:
    return read_table(spark, data_dir, "reviews"), read_lexicon(spark, data_dir)


def _outcome_conditions() -> dict[str, Column]:
    return {
        "recommended": F.col("recommended") == 1,
        "not_recommended": F.col("recommended") == 0,
    }


def review_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row, null and distinct counts for each column of the reviews table."""
    return profiling.column_profile(read_table(spark, data_dir, "reviews"))


def review_category_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank divisions, departments, classes, ratings and outcomes by review count."""
    counts = profiling.value_counts(
        _read_complete_reviews(spark, data_dir), CATEGORY_COLUMNS
    )
    return counts.withColumnsRenamed(
        {"value_count": "review_count", "value_share": "review_share"}
    )


def review_age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews by recommendation outcome and ten-year reviewer age band."""
    bands = profiling.binned_counts(
        _read_complete_reviews(spark, data_dir),
        "age",
        AGE_BIN_EDGES,
        _outcome_conditions(),
    )
    return bands.withColumnsRenamed({"above": "age_above", "through": "age_through"})


def review_length_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ten-bin histograms of word and character counts by recommendation outcome."""
    reviews = text.with_lengths(_read_complete_reviews(spark, data_dir))
    length_columns = ["word_count", "character_count"]
    review_lengths = materialize(reviews.select("recommended", *length_columns))
    return histograms(review_lengths, length_columns, classes=_outcome_conditions())


def review_item_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and mean of ratings, recommendations and reviewer ages per item."""
    aggregations = [
        agg_func(column).alias(f"{column}_{suffix}")
        for column in ITEM_COLUMNS
        for suffix, agg_func in [("count", F.count), ("mean", F.avg)]
    ]
    item_reviews = _read_complete_reviews(spark, data_dir).filter(
        F.isnotnull("clothing_id")
    )
    return item_reviews.groupBy("clothing_id").agg(*aggregations)


def review_item_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise trends of item popularity, mean rating, recommendation rate and mean age."""
    columns = ["rating_count", *(f"{column}_mean" for column in ITEM_COLUMNS)]
    return profiling.pairwise_trends(review_item_stats(spark, data_dir), columns)


def rating_classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return precision, recall and F1 for predicting a recommendation from ``rating >= 4``."""
    predictions = (
        read_table(spark, data_dir, "reviews")
        .filter(F.isnotnull("rating") & F.col("recommended").isin(0, 1))
        .select(
            F.col("recommended").alias("label"),
            flag(F.col("rating") >= MIN_RECOMMEND_RATING).alias("prediction"),
        )
    )
    return metrics.class_report(metrics.confusion_counts(predictions))


def review_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's text and lemmas, with punctuation and stop words removed."""
    return text.lemmatize_reviews(*_read_inputs(spark, data_dir)).select(
        "row_id", F.array_join("words", " ").alias("clean_text"), "lemmas"
    )


def review_ngram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return unigrams and bigrams within the document frequency limits, indexed alphabetically."""
    term_stats = terms.term_statistics(
        text.build_ngram_bags(*_read_inputs(spark, data_dir)), text.NGRAM_LIMITS
    )
    return with_position(term_stats, ["term"], "term_index").select(
        "term", F.col("term_index").cast("int"), "doc_count", "occurrences"
    )


def _build_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = text.build_ngram_bags(*_read_inputs(spark, data_dir))
    vocabulary = terms.fit_tfidf(docs, text.NGRAM_LIMITS)
    log.info(
        "review term matrix: %s", terms.matrix_shape(docs, vocabulary).first().asDict()
    )
    return terms.with_tfidf(docs, "row_id", vocabulary)


def review_tfidf(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and L2-normalized TF-IDF weight of each vocabulary term in each review."""
    term_weights = terms.explode_weights(_build_tfidf(spark, data_dir))
    return term_weights.select("row_id", "term", "term_count", "weight")


def review_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's top TF-IDF term, along with its item and recommendation outcome."""
    return text.with_keyword(_build_tfidf(spark, data_dir))


def review_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 25 terms by frequency and the top 25 by mean TF-IDF weight."""
    tfidf = _build_tfidf(spark, data_dir)
    return text.get_top_terms(terms.explode_weights(tfidf), tfidf.count(), TOP_TERMS)


def similar_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each review's five nearest neighbours with the same outcome, by TF-IDF similarity."""
    return similar.find_similar_reviews(*_read_inputs(spark, data_dir))
