"""Spot checks of learned word vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.operators.similarity import cosine_similarities, most_similar
from patronkit.runtime import create_small_df


def find_similar_words(
    vectors: DataFrame, query_words: Sequence[str], count: int
) -> DataFrame:
    """Return the ``count`` nearest neighbours of each query word by cosine similarity.

    Neighbours are ranked from 1, and the other query words are also included at rank 0.
    ``vectors`` has one ``word_vector`` per ``word``. Out-of-vocabulary query words are omitted.
    """
    word = F.col("word")
    is_query = word.isin(*query_words)
    result_df = create_small_df(
        vectors.sparkSession,
        [],
        "query_word string, rank_no int, word string, cosine double",
    )
    for query in vectors.filter(is_query).take(len(query_words)):
        candidates_df = vectors.filter(word != query.word)
        similarities_df = cosine_similarities(
            candidates_df, "word", "word_vector", query.word_vector
        )
        matches_df = most_similar(similarities_df, "word", count).unionByName(
            similarities_df.filter(is_query).withColumn("rank_no", F.lit(0))
        )
        result_df = result_df.unionByName(
            matches_df.withColumn("query_word", F.lit(query.word))
        )
    return result_df
