"""Training, persistence and scoring for the recommendation model.

The forest identifies terms only by index, so preprocessing artifacts are saved alongside it::

    words.json       stop words and lemmas
    terms/           the vocabulary, with each term's index and weight
    forest/          the trained forest; the model is complete once this is fully written
    threshold.json   the minimum score that predicts a recommendation (optional)
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.arrays import count_terms
from patronkit.functions.numbers import flag
from patronkit.functions.text import lemmatize, tokenize_review, words_and_pairs
from patronkit.locations import Location
from patronkit.models.classifiers import with_prediction
from patronkit.models.forests import CLASSIFICATION, Forest, ForestSettings, fit_forest
from patronkit.models.training import TrainingSet
from patronkit.operators.blocks import with_optimiser_barrier
from patronkit.operators.terms import Vocabulary, fit_tfidf, tfidf_vectors
from patronkit.plans.reviews.text import NGRAM_LIMITS
from patronkit.runtime import materialize, store
from patronkit.sources.lexicon import Lexicon

WORDS, THRESHOLD = "words.json", "threshold.json"


@dataclass(frozen=True)
class RecommendationModel:
    """A persisted forest with the lexicon and vocabulary used to train it."""

    folder: str
    stopwords: frozenset[str]
    lemmas: Mapping[str, str]
    vocabulary: Vocabulary
    forest: Forest
    threshold: float | None

    @classmethod
    def fit(
        cls, docs: DataFrame, lexicon: Lexicon, model_dir: str, settings: ForestSettings
    ) -> "RecommendationModel":
        """Train on materialized rows of ``row_id``, ``label`` and a ``bag`` built with ``lexicon``.

        Resumes an interrupted fit in ``model_dir``. Raises an error if that fit was started with a
        different lexicon, reviews or settings.
        """
        word_lists = {
            "stopwords": sorted(lexicon.stopwords),
            "lemmas": dict(lexicon.lemmas),
        }
        if (
            Location(docs.sparkSession, model_dir).write_json_once(WORDS, word_lists)
            != word_lists
        ):
            raise ValueError(
                f"{model_dir} holds a model of other word lists; name a new folder"
            )
        vocabulary = fit_tfidf(docs, NGRAM_LIMITS)
        vocabulary.save_once(f"{model_dir}/terms")

        # Sampling is based on row IDs, so only the sampled rows need TF-IDF vectors.
        sampled_docs = settings.training_rows(docs, "row_id")
        examples = materialize(tfidf_vectors(sampled_docs, "row_id", vocabulary))
        train = TrainingSet.of(
            settings.training_rows(examples, "row_id", balance=True), "row_id"
        )
        fit_forest(CLASSIFICATION, train, settings, f"{model_dir}/forest")
        return cls.load(docs.sparkSession, model_dir)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "RecommendationModel":
        """Load a saved model, raising an error if it is incomplete."""
        location = Location(spark, model_dir)
        forest = Forest.load(spark, f"{model_dir}/forest")
        word_lists = location.read_json(WORDS)
        vocabulary = Vocabulary.load(spark, f"{model_dir}/terms")
        stopwords = frozenset(word_lists["stopwords"])
        threshold = location.read_json(THRESHOLD)
        return cls(
            model_dir, stopwords, word_lists["lemmas"], vocabulary, forest, threshold
        )

    def keep_threshold(self, threshold: float) -> "RecommendationModel":
        """Persist the inclusive decision threshold. It cannot be changed once saved."""
        location = Location(self.vocabulary.table.sparkSession, self.folder)
        if location.write_json_once(THRESHOLD, threshold) != threshold:
            raise ValueError(f"{self.folder} already has another threshold")
        return replace(self, threshold=threshold)

    def score_bags(self, docs: DataFrame) -> DataFrame:
        """Score each ``row_id``, replacing ``bag`` with a ``known_terms`` count and ``score``."""
        vectors = tfidf_vectors(docs, "row_id", self.vocabulary)
        examples = with_optimiser_barrier(vectors, "features")
        with_term_counts = examples.withColumn(
            "known_terms", F.size("features.indices")
        )
        return self.forest(with_term_counts).drop("features")

    def score(self, reviews: DataFrame, text_col: str = "review_text") -> DataFrame:
        """Add ``status``, ``known_terms``, ``score`` and ``prediction`` based on ``text_col``.

        Preserves every row and does no fitting. Rows with null or entirely out-of-vocabulary text
        get status ``unknown`` and a null score; all others are ``scored``. If no threshold is set,
        a score above 0.5 predicts a recommendation.
        """
        tokens = tokenize_review(F.coalesce(text_col, F.lit("")), self.stopwords)
        lemmatized = reviews.drop(
            "status", "known_terms", "score", "prediction"
        ).select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("row_id"),
            lemmatize(tokens, self.lemmas).alias("lemmas"),
        )
        docs = lemmatized.withColumn(
            "bag", count_terms(words_and_pairs(F.col("lemmas")))
        ).drop("lemmas")
        scored = self.score_bags(docs if self.vocabulary.is_inline else store(docs))
        if self.threshold is None:
            scored = with_prediction(scored)
        else:
            scored = scored.withColumn(
                "prediction", flag(F.col("score") >= self.threshold)
            )

        is_scored = F.col("known_terms") > 0
        status = F.when(is_scored, "scored").otherwise("unknown").alias("status")
        result_columns = [
            F.when(is_scored, F.col(name)).alias(name)
            for name in ("score", "prediction")
        ]
        return scored.select("row.*", status, "known_terms", *result_columns)
