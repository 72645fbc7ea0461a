"""Word, out-of-vocabulary and document embeddings learned from co-occurrence counts.

Skip-gram training implicitly factorises the word-context pointwise mutual information (PMI) matrix
(Levy and Goldberg 2014). This module builds that matrix from a single count aggregation and
factorises it directly. Unlike gradient training, no process has to hold a vocabulary-sized model,
and the result doesn't depend on how the data are partitioned.

Documents must be a materialised DataFrame with a unique ``key`` and an array column ``words``.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind, count_terms
from patronkit.functions.vectors import sparse_vector
from patronkit.operators.blocks import vector_mean
from patronkit.operators.joins import salted_join
from patronkit.operators.latent import (
    VectorTable,
    head_columns,
    leading_axes,
    length_and_direction,
)
from patronkit.operators.terms import Vocabulary, word_vocabulary
from patronkit.runtime import materialize, spread, store

# Context column 0 is shared by every occurrence, so even a word with no neighbours gets a vector.
# The remaining columns map one-to-one to vocabulary words.
BACKGROUND_CONTEXT = 0
BACKGROUND_WEIGHT = 0.1
# Smoothing exponent for context counts; reduces PMI's bias towards rare contexts.
CONTEXT_SMOOTHING = 0.75
CHAR_NGRAM_LENGTHS = (3, 4, 5, 6)


@dataclass(frozen=True)
class WordVectors:
    """A vocabulary and a materialised DataFrame mapping each ``term_id`` to its ``vector``."""

    vocabulary: Vocabulary
    vectors: DataFrame
    dimensions: int

    @classmethod
    def learn(
        cls,
        docs: DataFrame,
        key: str,
        least_occurrences: int,
        window: int = 5,
        dimensions: int = 300,
    ) -> "WordVectors":
        """Fit unit vectors from a distance-weighted context of ``window`` words on each side."""
        vocabulary = word_vocabulary(docs, key, least_occurrences)
        encoded = vocabulary.look_up(docs, key, F.col("words"), ["term_id"])
        ppmi = _compute_ppmi(
            store(_context_counts(encoded.select("found.term_id"), window))
        )

        width = vocabulary.size + 1
        rank = min(dimensions, vocabulary.size)
        truncated = materialize(
            spread(store(_truncate_contexts(ppmi, head_columns(rank))))
        )
        axes = leading_axes(truncated, "term_id", width, rank, ppmi)
        projected = materialize(
            axes.vectors.project(truncated, "term_id", ppmi).drop("features")
        )
        padding = F.array_repeat(F.lit(0.0), dimensions - rank)
        vector = F.concat(
            length_and_direction("projection")["direction"], padding
        ).alias("vector")
        return cls(vocabulary, store(projected.select("term_id", vector)), dimensions)

    def by_word(self) -> DataFrame:
        """Return ``word, occurrences, word_vector`` for each vocabulary word."""
        return self.vectors.join(self.vocabulary.table, "term_id").select(
            F.col("term").alias("word"),
            "occurrences",
            F.col("vector").alias("word_vector"),
        )

    def of_documents(self, docs: DataFrame, key: str) -> DataFrame:
        """Replace ``words`` with the in-vocabulary count ``known_words`` and mean ``vector``."""
        term_frequencies = bind(
            count_terms(F.col("ids")),
            lambda counts: sparse_vector(
                self.vocabulary.size,
                counts["term"],
                F.transform(counts["term_count"], lambda count: count / F.size("ids")),
            ),
        )
        weighted = materialize(
            self.vocabulary.look_up(docs, key, F.col("words"), ["term_id"])
            .withColumn("ids", F.array_compact("found.term_id"))
            .withColumns({"known_words": F.size("ids"), "features": term_frequencies})
            .drop("words", "found", "ids")
        )
        indexed = self.vectors.withColumnRenamed("term_id", "index")
        table = VectorTable.of(indexed, self.vocabulary.size, self.dimensions)
        projected = table.project(weighted, key).drop("features")
        return projected.withColumnRenamed("projection", "vector")

    def of_unknown_words(self, words: DataFrame) -> DataFrame:
        """Embed each distinct ``word`` as the mean vector of its known character n-grams.

        An n-gram's vector is the mean over the vocabulary words that contain it. Returns ``word,
        piece_count, known_pieces, word_vector``; the vector is null if no n-gram is known.
        """
        ngrams = _pieces("word").alias("words")
        word_ngrams = materialize(spread(words).select("word", ngrams))
        embedded = self._of_pieces(word_ngrams).of_documents(
            word_ngrams.withColumn("piece_count", F.size("words")), "word"
        )
        return embedded.select(
            "word",
            "piece_count",
            F.col("known_words").alias("known_pieces"),
            F.when(F.col("known_words") > 0, F.col("vector")).alias("word_vector"),
        )

    def _of_pieces(self, word_ngrams: DataFrame) -> "WordVectors":
        """Build vectors for the n-grams in ``word_ngrams`` that also occur in a vocabulary word."""
        ngram_counts = (
            word_ngrams.select(F.explode("words").alias("term")).groupBy("term").count()
        )
        vocab_ngrams = spread(self.vocabulary.table).select(
            "term_id", F.explode(_pieces("term")).alias("term")
        )
        matched = materialize(salted_join(vocab_ngrams, ngram_counts, ["term"]))
        means = materialize(
            spread(matched)
            .join(self.vectors, "term_id")
            .groupBy("term", "count")
            .agg(vector_mean("vector").alias("vector"))
        )
        vocabulary = Vocabulary.numbered(means, [F.desc("count"), "term"])
        vectors = vocabulary.table.select("term_id", "vector")
        return WordVectors(vocabulary, vectors, self.dimensions)


def _context_counts(encoded: DataFrame, window: int) -> DataFrame:
    """Compute the distance-weighted co-occurrence count per ``term_id`` and context ``index``."""
    offset = F.col("offset")
    neighbour = F.get("ids", F.col("place") + offset)
    context = F.when(offset == 0, BACKGROUND_CONTEXT).otherwise(1 + neighbour)
    return (
        encoded.toDF("ids")
        .select("ids", F.posexplode_outer("ids").alias("place", "term_id"))
        .withColumn("offset", F.explode(F.sequence(F.lit(-window), F.lit(window))))
        .groupBy("term_id", context.alias("index"))
        .agg(F.sum(window + 1 - F.abs(offset)).alias("count"))
        .filter(F.isnotnull("term_id") & F.isnotnull("index"))
    )


def _compute_ppmi(counts: DataFrame) -> DataFrame:
    """Return positive PMI as ``term_id, index, value`` rows, L2-normalised per word."""
    words = counts.groupBy("term_id").agg(F.sum("count").alias("total"))
    frequency = F.pow(F.sum("count"), CONTEXT_SMOOTHING).alias("frequency")
    contexts = store(counts.groupBy("index").agg(frequency))
    context_prob = F.col("frequency") / (
        contexts.agg(F.sum("frequency")).first()[0] or 1.0
    )
    pmi = F.log(F.col("count") / F.col("total") / context_prob)
    weight = F.when(F.col("index") == BACKGROUND_CONTEXT, BACKGROUND_WEIGHT).otherwise(
        pmi
    )
    weights = store(
        salted_join(
            salted_join(counts, words, ["term_id"]),
            contexts,
            ["index"],
            keys_like=counts,
        )
        .select("term_id", "index", weight.alias("weight"))
        .filter(F.col("weight") > 0)
    )
    norms = weights.groupBy("term_id").agg(
        F.sqrt(F.sum(F.pow("weight", 2))).alias("length")
    )
    with_norms = salted_join(weights, norms, ["term_id"])
    return store(with_norms.selectExpr("term_id", "index", "weight / length AS value"))


def _truncate_contexts(ppmi: DataFrame, width: int) -> DataFrame:
    """Collect the first ``width`` contexts as ``features``; common words have too many per row."""
    entries = F.sort_array(F.collect_list(F.struct("index", "value")))
    features = sparse_vector(width, entries["index"], entries["value"])
    return (
        ppmi.filter(F.col("index") < width)
        .groupBy("term_id")
        .agg(features.alias("features"))
    )


def _pieces(word_col: str) -> Column:
    """Return the distinct character n-grams of a word padded with ``<`` and ``>`` markers."""

    def extract_ngrams(padded: Column, size: int) -> Column:
        starts = F.sequence(F.lit(1), F.length(padded) - size + 1)
        ngrams = F.transform(starts, lambda start: F.substr(padded, start, F.lit(size)))
        return F.when(F.length(padded) >= size, ngrams).otherwise(F.array())

    ngrams = bind(
        F.concat(F.lit("<"), word_col, F.lit(">")),
        lambda padded: F.concat(
            *(extract_ngrams(padded, size) for size in CHAR_NGRAM_LENGTHS)
        ),
    )
    return F.array_distinct(ngrams)
