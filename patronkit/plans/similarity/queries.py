"""Word vector and embedding similarity queries over a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.vectors import is_valid_nonzero_vector
from patronkit.models.graph_cut import neighbour_graph_clusters
from patronkit.models.word_vectors import WordVectors
from patronkit.operators.neighbours import nearest_neighbours
from patronkit.operators.similarity import cosine_similarities, most_similar
from patronkit.plans.messages.labelling import materialize_tokens
from patronkit.plans.similarity.probes import find_similar_words
from patronkit.runtime import materialize, scratch_path
from patronkit.sources.tables import read_table

MIN_COMMON_WORD_COUNT = 5
QUERY_WORDS = ("good", "bad")
SIMILAR_WORDS = 5
EMBEDDING_SIZE = 64
SEARCH_RESULTS = 10
COSINE_DECIMALS = 9
NEIGHBOURS = 5


def word_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a vector for each common word in the messages."""
    docs = materialize_tokens(read_table(spark, data_dir, "messages"))
    return WordVectors.learn(docs, "message_id", MIN_COMMON_WORD_COUNT).by_word()


def similar_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save word vectors and return the neighbours of "good" and "bad" and the pair's similarity."""
    path = scratch_path(spark, "word-vectors")
    vectors = word_vectors(spark, data_dir)
    vectors.write.parquet(path)
    return find_similar_words(
        spark.read.schema(vectors.schema).parquet(path), QUERY_WORDS, SIMILAR_WORDS
    )


def subword_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a vector for each rare word from the character n-grams it shares with common words."""
    docs = materialize_tokens(read_table(spark, data_dir, "messages"))
    word_counts_df = (
        docs.select(F.explode("words").alias("word")).groupBy("word").count()
    )
    rare_words_df = materialize(
        word_counts_df.filter(F.col("count") < MIN_COMMON_WORD_COUNT)
    )
    return WordVectors.learn(
        docs, "message_id", MIN_COMMON_WORD_COUNT
    ).of_unknown_words(rare_words_df)


def _read_valid_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    embeddings = read_table(spark, data_dir, "embeddings")
    valid_df = embeddings.filter(
        is_valid_nonzero_vector(F.col("embedding"), EMBEDDING_SIZE)
    )
    return valid_df.select("vec_id", F.col("embedding").cast("array<double>"))


def embedding_cosine_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten embeddings most similar to the valid embedding with the lowest ID."""
    vectors = _read_valid_embeddings(spark, data_dir)
    query_id, query_vector = vectors.orderBy("vec_id").first() or (0, [])
    similarities_df = cosine_similarities(
        vectors.filter(F.col("vec_id") != query_id), "vec_id", "embedding", query_vector
    )
    return most_similar(
        similarities_df, "vec_id", SEARCH_RESULTS, COSINE_DECIMALS
    ).select(
        "rank_no", F.lit(query_id).cast("bigint").alias("query_id"), "vec_id", "cosine"
    )


def embedding_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return five approximate nearest neighbours per embedding, with exact distances."""
    vectors = _read_valid_embeddings(spark, data_dir)
    return nearest_neighbours(vectors, "vec_id", "embedding", NEIGHBOURS)


def embedding_graph_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the embeddings into two clusters along a sparse cut of their k-NN graph."""
    vectors = _read_valid_embeddings(spark, data_dir)
    return neighbour_graph_clusters(vectors, "vec_id", "embedding", NEIGHBOURS)
