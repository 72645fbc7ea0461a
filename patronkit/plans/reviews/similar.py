"""Nearest-neighbour search among reviews with the same recommendation label."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.operators.oversampling import NEIGHBOURS
from patronkit.operators.term_neighbours import SearchSettings, cosine_neighbours
from patronkit.operators.terms import fit_tfidf, tfidf_vectors
from patronkit.plans.reviews.text import NGRAM_LIMITS, build_ngram_bags
from patronkit.runtime import run_in_parallel, store
from patronkit.sources.lexicon import Lexicon


def find_similar_reviews(
    reviews: DataFrame,
    lexicon: Lexicon,
    count: int = NEIGHBOURS,
    settings: SearchSettings = SearchSettings(),
) -> DataFrame:
    """Return ``row_id, rank_no, label, neighbour_id, cosine`` using TF-IDF fitted on all reviews.

    Each class is searched and audited separately, so the minority class gets the same recall.
    Reviews with no label or no vocabulary terms are excluded as both queries and neighbours.
    """
    docs = build_ngram_bags(reviews, lexicon).drop("clothing_id")
    vectors = store(tfidf_vectors(docs, "row_id", fit_tfidf(docs, NGRAM_LIMITS)))

    def find_class_neighbours(label: int) -> DataFrame:
        class_vectors = vectors.filter(F.col("recommended") == label)
        pairs = cosine_neighbours(
            class_vectors, "row_id", "features", count, settings
        ).pairs
        return pairs.withColumn("label", F.lit(label))

    neighbours = reduce(
        DataFrame.union,
        run_in_parallel(reviews.sparkSession, find_class_neighbours, (0, 1)),
    )
    return neighbours.select("row_id", "rank_no", "label", "neighbour_id", "cosine")
