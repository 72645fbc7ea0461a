"""A neural sentiment classifier for short messages.

Every unigram and bigram in the training set has a short polarity vector. A message's vectors are
combined by sum, max and min pooling. The network therefore has a fixed input size, while the
vocabulary is a table of any size and no term has to be dropped.
"""

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.ml.classification import (
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.numbers import flag
from patronkit.functions.randomness import (
    DEFAULT_SEED,
    random_below,
    random_key,
    uniform,
)
from patronkit.functions.text import message_words, bigrams, words_and_pairs
from patronkit.models.classifiers import with_prediction
from patronkit.models.training import TrainingSet
from patronkit.operators.blocks import with_ml_vectors
from patronkit.operators.joins import salted_join
from patronkit.runtime import RollingCheckpoint, materialize, create_small_df, store

# The chi-square value at which a term's log ratio is shrunk by half.
SHRINKAGE_PSEUDOCOUNT = 10
# Up to this size, joining the full vocabulary is cheaper than filtering it for each batch.
SMALL_VOCABULARY = 200_000
# Maximum number of distinct words to broadcast per batch, each as an 8-byte hash.
MAX_BROADCAST_WORDS = 1_000_000
# Vector components are rounded to multiples of this, so their sums are exact in any order.
_QUANTISATION_STEP = 2.0**-24


@dataclass(frozen=True)
class NetworkSettings:
    """Network hyperparameters. Training messages are truncated to the first ``max_words`` words."""

    max_words: int = 26
    hidden_units: int = 16
    max_iterations: int = 30
    seed: int = DEFAULT_SEED


@dataclass(frozen=True)
class SentimentModel:
    """A perceptron with one hidden layer, plus per-label message counts for each ``term``.

    Bigrams capture the most important word-order effects, such as "not good".
    """

    vocabulary: DataFrame
    network: MultilayerPerceptronClassificationModel

    @classmethod
    def train(
        cls,
        examples: DataFrame,
        key: str,
        text: str,
        settings: NetworkSettings = NetworkSettings(),
    ) -> "SentimentModel":
        """Fit on texts with a 0/1 ``label``; the classes should be roughly balanced."""
        return next(cls.train_in_rounds(examples, key, text, settings))

    @classmethod
    def train_in_rounds(
        cls, examples: DataFrame, key: str, text: str, settings: NetworkSettings
    ) -> Iterator["SentimentModel"]:
        """Yield a model after each round of ``max_iterations`` iterations, indefinitely.

        Each round warm-starts from the previous round's weights. All rounds share one vocabulary.
        """
        spark = examples.sparkSession
        words = F.slice(message_words(F.col(text)), 1, settings.max_words)
        # Add one empty example per label so that even an empty corpus yields a neutral model.
        placeholders = [(0, [], 0), (0, [], 1)]
        messages = materialize(
            examples.select(
                F.col(key).alias("id"), words.alias("words"), "label"
            ).unionByName(
                create_small_df(
                    spark, placeholders, "id bigint, words array<string>, label int"
                )
            )
        )
        terms = F.explode(F.array_distinct(words_and_pairs(F.col("words")))).alias(
            "term"
        )
        vocabulary = store(
            messages.select("label", terms)
            .groupBy("term")
            .agg(
                F.sum("label").alias("positive"),
                F.sum(1 - F.col("label")).alias("negative"),
            )
        )
        pooled = _build_pooled_features(
            messages.union(_sample_excerpts(messages, settings.seed)), vocabulary
        )
        train = TrainingSet.of(materialize(pooled), "id")
        estimator = MultilayerPerceptronClassifier(
            layers=[train.width, settings.hidden_units, 2],
            maxIter=settings.max_iterations,
            seed=settings.seed,
        )
        while True:
            network = estimator.fit(train.rows)
            yield cls(vocabulary, network)
            estimator.setInitialWeights(network.weights)

    @classmethod
    def load(cls, path: str) -> "SentimentModel":
        """Load a saved model."""
        vocabulary = SparkSession.active().read.parquet(f"{path}/vocabulary")
        return cls(
            vocabulary, MultilayerPerceptronClassificationModel.load(f"{path}/network")
        )

    def save(self, path: str) -> None:
        """Write the vocabulary and the network to a new directory."""
        self.vocabulary.write.parquet(f"{path}/vocabulary")
        self.network.save(f"{path}/network")

    def score(self, df: DataFrame, text: str) -> DataFrame:
        """Add ``score``, the probability that the full text is positive, and ``prediction``."""
        return self.score_encoded(self.encode(df, text))

    def encode(self, df: DataFrame, text: str) -> DataFrame:
        """Return each ``row`` and its ``features``, usable by any network with this vocabulary."""
        messages = materialize(
            df.select(
                F.monotonically_increasing_id().alias("id"),
                message_words(F.col(text)).alias("words"),
                F.lit(None).cast("int").alias("label"),
                F.struct("*").alias("row"),
            )
        )
        features = with_ml_vectors(
            _build_pooled_features(messages, self.vocabulary), "features"
        )
        return messages.join(features, "id").select("row", "features")

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        """Return the original rows from ``encode`` output, with ``score`` and ``prediction``."""
        score = vector_to_array("probability")[1].alias("score")
        return with_prediction(self.network.transform(encoded).select("row.*", score))


class BatchScorer:
    """Scores successive micro-batches without shuffling a large vocabulary for each one.

    A single scan filters the vocabulary to terms whose words occur in the batch before the join.
    Scores match those of the full model. Consume each result before scoring the next batch.
    """

    def __init__(self, model: SentimentModel) -> None:
        self._model = model
        self._words = RollingCheckpoint()
        self._terms = RollingCheckpoint()
        self._is_large = model.vocabulary.count() > SMALL_VOCABULARY

    def score(self, batch: DataFrame, text: str) -> DataFrame:
        """Score a batch as ``SentimentModel.score`` does. The batch may be read twice."""
        return SentimentModel(self.terms_for(batch, text), self._model.network).score(
            batch, text
        )

    def terms_for(self, batch: DataFrame, text: str) -> DataFrame:
        """Return a vocabulary subset covering every unigram and bigram the batch can form."""
        terms = self._model.vocabulary
        if not self._is_large:
            return terms
        words = batch.select(F.explode(message_words(F.col(text))).alias("word"))
        word_hashes = self._words(
            words.select(F.xxhash64("word").alias("word_hash")).distinct()
        )
        if word_hashes.count() > MAX_BROADCAST_WORDS:
            return terms
        for word_index in (1, -1):
            in_batch = F.xxhash64(F.substring_index("term", " ", word_index)) == F.col(
                "word_hash"
            )
            terms = terms.join(F.broadcast(word_hashes), in_batch, "left_semi")
        return self._terms(terms)


def _sample_excerpts(messages: DataFrame, seed: int) -> DataFrame:
    """Sample a random, usually short span of each message to augment training with short texts."""
    num_words = F.size("words")
    length = F.ceil(num_words * F.pow(uniform(seed, "excerpt length", "id"), 3)).cast(
        "int"
    )
    start = (
        random_below(num_words - length + 1, seed, "excerpt start", "id").cast("int")
        + 1
    )
    excerpt_id = random_key(seed, "excerpt", "id")
    return messages.select(excerpt_id, F.slice("words", start, length), "label")


def _build_pooled_features(messages: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Return ``id, label, features`` by pooling each message's unigram and bigram vectors.

    Out-of-vocabulary words are dropped before bigrams are formed, so they have no effect.
    """
    words = messages.select(
        "id", "label", F.posexplode_outer("words").alias("place", "term")
    )
    known_words = F.collect_list(
        F.when(F.isnotnull("positive"), F.struct("place", "term"))
    )
    message_bigrams = (
        salted_join(words, vocabulary, ["term"], "left")
        .groupBy("id", "label")
        .agg(
            _pool_term_vectors().alias("of_words"),
            F.sort_array(known_words)["term"].alias("words"),
        )
        .withColumn("term", F.explode_outer(bigrams(F.col("words"))))
        .drop("words")
    )
    raw_bigrams = messages.select(
        F.explode_outer(bigrams(F.col("words"))).alias("term")
    )
    return (
        salted_join(
            message_bigrams, vocabulary, ["term"], "left", keys_like=raw_bigrams
        )
        .groupBy("id", "label", "of_words")
        .agg(F.concat("of_words", _pool_term_vectors()).alias("features"))
        .drop("of_words")
    )


def _pool_term_vectors() -> Column:
    """Aggregate each term vector component into its sum, max (at least 0) and min (at most 0).

    Groups with no known terms get zeros.
    """
    zero, aggregates = F.lit(0.0), []
    for component in _term_vector():
        aggregates += [
            F.coalesce(F.sum(component), zero),
            F.greatest(F.max(component), zero),
            F.least(F.min(component), zero),
        ]
    return F.array(*aggregates)


def _term_vector() -> list[Column]:
    """Return a term's log ratio of positive to negative messages, before and after shrinkage.

    Training messages use leave-one-out counts to prevent label leakage through rare terms.
    """
    positive = F.col("positive") - flag(F.col("label") == 1)
    negative = F.col("negative") - flag(F.col("label") == 0)
    log_ratio = F.log((positive + 1) / (negative + 1))
    chi_square = F.pow(positive - negative, 2) / F.greatest(
        positive + negative, F.lit(1)
    )
    shrunk_ratio = log_ratio * chi_square / (chi_square + SHRINKAGE_PSEUDOCOUNT)
    return [
        F.rint(x / _QUANTISATION_STEP) * _QUANTISATION_STEP
        for x in (log_ratio, shrunk_ratio)
    ]
