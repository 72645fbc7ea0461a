"""Language identification using kernel ridge regression with a string kernel.

The kernel between two passages is the number of byte n-grams (lengths one to four) they share,
divided by the geometric mean of their n-gram counts. One-vs-rest regressions are fitted in the
span of a few landmark passages (the Nystroem method).

N-grams are feature-hashed, so a batch of passages is a binary presence matrix and its kernel with
the landmarks is a matrix product. A long text would contain nearly every n-gram, so it is split
into consecutive passages whose scores are averaged.
"""

import logging
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from patronkit.functions.arrays import lookup_table
from patronkit.functions.randomness import DEFAULT_SEED, random_below, uniform
from patronkit.llm.batches import map_texts, sanitize_text
from patronkit.runtime import collect_bounded, store

log = logging.getLogger(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256

MAX_NGRAM_LENGTH = 4
HASH_BITS = 16
PASSAGE_BYTES = 4096
PASSAGES_PER_BATCH = 32
TRAINING_ROWS_PER_TASK = 700

_GOLDEN_RATIO = np.uint32(0x9E3779B1)
_ASCII_NON_LETTERS = bytes(byte for byte in range(128) if not chr(byte).isalpha())
_TO_SPACES = bytes.maketrans(_ASCII_NON_LETTERS, b" " * len(_ASCII_NON_LETTERS))


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language classifier with one column of n-gram weights per language.

    Scores are ``(passages @ landmarks.T) @ coefficients``. The last two factors are constant, so
    ``weights`` stores their precomputed product.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def identify(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``language`` struct column with the predicted ``code`` and a ``score`` in [0, 1].

        The score is that language's regression output: about 1 for typical text, 0.5 for an even
        mix of two languages, and near 0 for an unknown language. Null texts and texts without
        letters get ``und`` with score 0, as do all texts if the model has no languages. Ties go to
        the first code in sort order. Rows are classified independently, and an existing
        ``language`` column is replaced. Long texts are scored in full, and empty input produces
        empty output.
        """
        languages = self.languages
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(self.weights)
        prediction = map_texts(
            text_col,
            lambda texts: _predict(
                texts.to_pylist(), languages, broadcast_weights.value
            ),
            "struct<code: string, score: double>",
        )
        return docs.withColumn("language", prediction)

    def keep_identified(
        self, docs: DataFrame, min_score: float = 0.3, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows in a known language scoring at least ``min_score``, adding no columns.

        A model with no languages has no basis for rejecting any, so it logs a warning and keeps
        every text that contains a letter.
        """
        if not self.languages:
            log.warning(
                "no language was learned, so only texts without a letter are rejected"
            )
            return docs.filter(F.col(text_col).rlike(r"\p{L}"))
        predictions = self.identify(
            docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))
        )
        is_known = F.col("language.code") != UNDETERMINED
        return predictions.filter(
            is_known & (F.col("language.score") >= min_score)
        ).select("row.*")


def fit_language_model(
    docs: DataFrame,
    text_col: str = "text",
    label_col: str = "lang",
    max_training_rows: int = 4000,
    landmarks: int = 256,
    reg_param: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> LanguageModel:
    """Fit a model on a class-balanced sample of at most ``max_training_rows`` rows.

    Rows with a null label or no letters are excluded. Each task computes partial sums of the normal
    equations, whose size depends only on the number of landmarks. More than ``MAX_LANGUAGES``
    distinct labels raise an error, since such a column is unlikely to contain language codes.
    """
    sample = store(_balanced_sample(docs, text_col, label_col, max_training_rows, seed))
    excerpts = sample.select("label", "rank", _random_excerpt(seed).alias("text"))
    candidates = (
        excerpts.orderBy("rank", "label").limit(max(landmarks, MAX_LANGUAGES)).collect()
    )
    languages = tuple(sorted({row.label for row in candidates}))
    if not languages:
        return LanguageModel((), np.zeros((1 << HASH_BITS, 0), np.float32))
    basis = [split_passages(row.text)[0] for row in candidates[:landmarks]]

    def sum_normal_equations(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        landmark_features = _normalize_rows(ngram_presence_matrix(basis))
        total = np.zeros((len(basis), len(basis) + len(languages)))
        for batch in batches:
            targets = np.array(batch["label"].to_pylist())[:, None] == np.array(
                languages
            )
            for text_indices, passage_weights, kernel in _project_passages(
                batch["text"].to_pylist(), landmark_features.T
            ):
                total += (kernel.T * passage_weights) @ np.hstack(
                    [kernel, targets[text_indices]]
                )
        yield pa.record_batch([[total.tobytes()]], names=["sums"])

    num_partitions = math.ceil(sample.count() / TRAINING_ROWS_PER_TASK)
    partial_sums = (
        sample.repartition(num_partitions)
        .mapInArrow(sum_normal_equations, "sums binary")
        .collect()
    )
    sums = sum(np.frombuffer(row.sums) for row in partial_sums).reshape(len(basis), -1)
    gram, moments = np.hsplit(sums, [len(basis)])

    landmark_features = _normalize_rows(ngram_presence_matrix(basis))
    penalty = landmark_features @ landmark_features.T + 1e-4 * np.eye(len(basis))
    coefficients = np.linalg.solve(gram + reg_param * penalty, moments)
    return LanguageModel(
        languages, landmark_features.T @ coefficients.astype(np.float32)
    )


def split_passages(text: str) -> list[bytes]:
    """Lowercase the text and split it into even passages that overlap so no n-gram is lost."""
    data = f" {text} ".lower().encode().translate(_TO_SPACES)
    step = math.ceil(len(data) / math.ceil(len(data) / PASSAGE_BYTES))
    return [
        data[start : start + step + MAX_NGRAM_LENGTH - 1]
        for start in range(0, len(data), step)
    ]


def ngram_presence_matrix(passages: Sequence[bytes]) -> np.ndarray:
    """Build a binary matrix of hashed n-gram features with one row per passage."""
    matrix = np.zeros((len(passages), 1 << HASH_BITS), np.float32)
    for row, passage in zip(matrix, passages):
        ngrams = [np.frombuffer(passage, np.uint8).astype(np.uint32)]
        for offset in range(1, MAX_NGRAM_LENGTH):
            ngrams.append(ngrams[-1][:-1] << 8 | ngrams[0][offset:])
        row[
            (np.concatenate(ngrams) * _GOLDEN_RATIO >> 32 - HASH_BITS).astype(np.intp)
        ] = 1
    return matrix


def _row_norms(matrix: np.ndarray) -> np.ndarray:
    return np.sqrt(matrix @ np.ones(matrix.shape[1], np.float32))[:, None]


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    matrix /= _row_norms(matrix)
    return matrix


def _project_passages(
    texts: Sequence[str], projection: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield text indices, passage weights and normalized features @ ``projection`` per batch."""
    passages_by_text = [split_passages(text) for text in texts]
    all_passages = [passage for passages in passages_by_text for passage in passages]
    counts = np.array([len(passages) for passages in passages_by_text], int)
    text_indices = np.repeat(np.arange(len(texts)), counts)
    for start in range(0, len(all_passages), PASSAGES_PER_BATCH):
        batch = slice(start, start + PASSAGES_PER_BATCH)
        matrix = ngram_presence_matrix(all_passages[batch])
        yield text_indices[batch], 1 / counts[
            text_indices[batch]
        ], matrix @ projection / _row_norms(matrix)


def _predict(
    texts: Sequence[str], languages: Sequence[str], weights: np.ndarray
) -> list[tuple[str, float]]:
    if not languages:
        return [(UNDETERMINED, 0.0)] * len(texts)
    outputs = np.zeros((len(texts), len(languages)))
    for text_indices, passage_weights, scores in _project_passages(texts, weights):
        np.add.at(outputs, text_indices, scores * passage_weights[:, None])
    confidence = outputs.max(axis=1).clip(0, 1)
    return [
        (
            (languages[best_index], score)
            if any(map(str.isalpha, text))
            else (UNDETERMINED, 0.0)
        )
        for text, best_index, score in zip(texts, outputs.argmax(axis=1), confidence)
    ]


def _random_excerpt(seed: int) -> Column:
    """Select a passage at a random offset in a sampled text, for use as a landmark."""
    num_offsets = F.greatest(F.length("text") - PASSAGE_BYTES + 1, F.lit(1))
    start = random_below(num_offsets, seed, "landmark", "label", "rank").cast("int") + 1
    return F.substring("text", start, PASSAGE_BYTES)


def _balanced_sample(
    docs: DataFrame, text_col: str, label_col: str, max_rows: int, seed: int
) -> DataFrame:
    """Return a stratified sample of ``(label, text, rank)``, up to an equal quota per label."""
    labelled = docs.filter(F.col(label_col).isNotNull()).select(
        F.col(label_col).cast("string").alias("label"),
        F.col(text_col).alias("text"),
        uniform(seed, "language sample", F.struct("*")).alias("draw"),
    )
    label_counts = collect_bounded(
        labelled.groupBy("label").count(), MAX_LANGUAGES, "the language list"
    )
    quota = max_rows // max(len(label_counts), 1)
    # Presample twice the quota during the scan to bound the number of texts shuffled.
    sampling_fraction = lookup_table(
        {label: 2 * quota / count for label, count in label_counts}, "double"
    )
    presampled = labelled.filter(F.col("draw") < sampling_fraction(F.col("label")))
    return (
        presampled.filter(F.col("text").rlike(r"\p{L}"))
        .withColumn(
            "rank", F.row_number().over(Window.partitionBy("label").orderBy("draw"))
        )
        .filter(F.col("rank") <= quota)
        .select("label", sanitize_text("text").alias("text"), "rank")
    )
