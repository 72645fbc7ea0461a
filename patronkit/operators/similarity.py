"""Exact cosine similarity search over dense vectors."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import constant
from patronkit.functions.vectors import cosine
from patronkit.operators.ordering import ranked_top


def cosine_similarities(
    df: DataFrame, key: str, vector: str, query: Sequence[float]
) -> DataFrame:
    """Return each row's ``key`` and its ``cosine`` similarity to the query vector."""
    query_vector = constant(list(query), "array<double>")
    return df.select(key, cosine(F.col(vector), query_vector).alias("cosine"))


def most_similar(
    similarities: DataFrame, key: str, count: int, decimals: int | None = None
) -> DataFrame:
    """Return the ``count`` rows with the highest ``cosine``, breaking ties by ``key``.

    If ``decimals`` is set, similarities are rounded to that precision for ranking.
    """
    score = F.col("cosine") if decimals is None else F.round("cosine", decimals)
    return ranked_top(similarities, [-score, F.col(key)], count)
