"""Document quality scoring with a linear-chain conditional random field (CRF) over lines.

Each line is labelled good or bad. A label sequence is scored as the weighted features of its good
lines, including those of the previous and next lines, plus an agreement bonus for each adjacent
pair with the same label. The forward-backward algorithm gives each line's marginal probability of
being good, and the document score is the mean of these marginals, weighted by line length.

Labels are only available per document, so training lines inherit their document's label. Runs of
lines from different documents are concatenated into chains so that the model can learn the cost of
a label transition.
"""

import math
import operator
import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.randomness import DEFAULT_SEED, random_key
from patronkit.llm.batches import map_texts

LINES_PER_RUN = 12
LINES_PER_CHAIN = 32
LINES_PER_BLOCK = 8192

CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "pause",
    "emphasis",
    "bar",
    "symbol",
)
WORD_MEASURES = (
    "words",
    "word_length",
    "distinct",
    "stutter",
    "capital",
    "closed",
    "repeated",
)
LINE_WIDTH = len(CHARACTER_CLASSES) + len(WORD_MEASURES) + 1
CONTEXT_WIDTH = 3 * LINE_WIDTH

QUALITY_TYPE = "struct<score: double, line_scores: array<float>>"


@dataclass(frozen=True)
class LineModel:
    """CRF feature weights for the previous, current and next line, plus the agreement bonus."""

    weights: np.ndarray
    agreement: float

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Add a ``quality`` struct: a ``score`` in [0, 1] and ``line_scores`` for non-blank lines.

        Null, empty or blank texts score 0, and long texts are not truncated. Rows are scored
        independently, so duplicates are preserved and empty input gives empty output. An existing
        ``quality`` column is overwritten. Line scores are marginals rather than decoded labels, so
        a tie scores 0.5.
        """
        weights, agreement = self.weights, self.agreement

        def score_texts(texts: pa.Array) -> list[tuple[float, np.ndarray]]:
            lines = _Lines(texts.to_pylist())
            marginals = compute_marginals(
                lines.evidence(weights), lines.counts, agreement
            )
            return [
                (
                    np.average(scores, weights=lengths) if len(scores) else 0.0,
                    scores.astype("f4"),
                )
                for scores, lengths in zip(
                    lines.by_text(marginals), lines.by_text(lines.lengths)
                )
            ]

        return docs.withColumn("quality", map_texts(text, score_texts, QUALITY_TYPE))


def fit_line_model(
    docs: DataFrame,
    labels: DataFrame,
    id_column: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_training_rows: int = 10_000,
    l2_penalty: float = 0.1,
    seed: int = DEFAULT_SEED,
) -> LineModel:
    """Fit the CRF, sampling at most ``max_training_rows`` documents and as many runs of lines.

    Labels other than 0 and 1, and labels with no matching document, are ignored. A document with
    both labels is used as an example of each class. With no training data, the model gives every
    line a probability of 0.5.
    """
    sampled_labels = (
        labels.select(
            F.col(id_column).alias("id"), F.col(label).cast("int").alias("label")
        )
        .filter(F.col("label").isin(0, 1))
        .distinct()
        .orderBy(random_key(seed, "labelled documents", "label", "id"))
        .limit(max_training_rows)
    )
    doc_texts = docs.select(F.col(id_column).alias("id"), F.col(text).alias("text"))
    runs = (
        doc_texts.join(F.broadcast(sampled_labels), "id")
        .select(
            "id",
            "label",
            map_texts("text", _training_runs, "array<binary>").alias("runs"),
        )
        .select("id", "label", F.posexplode("runs").alias("position", "features"))
        .orderBy(random_key(seed, "runs of lines", "label", "position", "id"))
        .limit(max_training_rows)
        .collect()
    )
    if not runs:
        return LineModel(np.zeros(CONTEXT_WIDTH), 0.0)

    blocks = [
        np.frombuffer(run.features, np.float32).reshape(-1, CONTEXT_WIDTH)
        for run in runs
    ]
    features = np.vstack(blocks, dtype=float)
    line_labels = np.repeat(
        [run.label for run in runs], [len(block) for block in blocks]
    )
    chain_lengths = np.bincount(np.arange(len(features)) // LINES_PER_CHAIN)

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        loss, gradient = negative_log_likelihood(
            params, features, line_labels, chain_lengths
        )
        return loss + l2_penalty / 2 * params @ params, gradient + l2_penalty * params

    # The logistic regression Hessian at zero is a good initial estimate of the objective's Hessian.
    hessian = np.diag(np.full(CONTEXT_WIDTH + 1, l2_penalty))
    hessian[:-1, :-1] += features.T @ features / 4
    hessian[-1, -1] += len(features) / 4
    fitted_params = _minimise(objective, np.linalg.inv(hessian))
    return LineModel(fitted_params[:-1], float(fitted_params[-1]))


def compute_marginals(
    logits: np.ndarray, lengths: np.ndarray, agreement: float
) -> np.ndarray:
    """Return each line's probability of being good, given the ``lengths`` of consecutive chains."""
    forward, backward = _forward_backward(logits, lengths, agreement)
    return _sigmoid(forward + backward - logits)


def negative_log_likelihood(
    params: np.ndarray, features: np.ndarray, labels: np.ndarray, lengths: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient for non-empty chains. ``params[-1]`` is the agreement bonus."""
    logits = features @ params[:-1]
    agreement = params[-1]
    forward, backward = _forward_backward(logits, lengths, agreement)
    has_next = np.ones(len(logits), bool)
    has_next[np.cumsum(lengths) - 1] = False
    pair_starts = np.flatnonzero(has_next)

    left = forward[pair_starts]
    right = backward[pair_starts + 1]
    expected = _sigmoid(
        agreement + np.logaddexp(0, left + right) - np.logaddexp(left, right)
    ).sum()
    observed = np.count_nonzero(labels[pair_starts] == labels[pair_starts + 1])
    log_partition = np.logaddexp(agreement * has_next, forward).sum()
    residuals = _sigmoid(forward + backward - logits) - labels
    loss = log_partition - logits @ labels - agreement * observed
    return loss, np.append(residuals @ features, expected - observed)


def _forward_backward(
    logits: np.ndarray, lengths: np.ndarray, agreement: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's forward and backward log-odds. Both include the line's own logit."""
    backward = _forward_pass(logits[::-1], lengths[::-1], agreement)[::-1]
    return _forward_pass(logits, lengths, agreement), backward


def _forward_pass(
    logits: np.ndarray, lengths: np.ndarray, agreement: float
) -> np.ndarray:
    """Run the forward recursion, vectorised across chains."""
    log_odds, ends = logits.copy(), np.cumsum(lengths)
    idx = ends - lengths + 1
    while (is_active := idx < ends).any():
        idx, ends = idx[is_active], ends[is_active]
        previous = log_odds[idx - 1]
        log_odds[idx] += np.logaddexp(0, previous + agreement) - np.logaddexp(
            agreement, previous
        )
        idx += 1
    return log_odds


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _minimise(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    inverse_hessian: np.ndarray,
    max_iterations: int = 300,
) -> np.ndarray:
    """Return the minimiser of a strictly convex function using BFGS, starting from zero."""
    params = np.zeros(len(inverse_hessian))
    loss, gradient = objective(params)
    for _ in range(max_iterations):
        step = -inverse_hessian @ gradient
        if -gradient @ step < 1e-6 * (1 + loss):
            break
        while (trial := objective(params + step))[0] > loss + 1e-4 * gradient @ step:
            step /= 2
        gradient_delta = trial[1] - gradient
        params, (loss, gradient) = params + step, trial
        projection = np.eye(len(params)) - np.outer(step, gradient_delta) / (
            step @ gradient_delta
        )
        correction = np.outer(step, step) / (step @ gradient_delta)
        inverse_hessian = projection @ inverse_hessian @ projection.T + correction
    return params


class _Lines:
    """Features for the non-blank lines of a batch of texts, flattened into one matrix."""

    def __init__(self, texts: Sequence[str]) -> None:
        docs = [list(filter(None, map(str.strip, text.split("\n")))) for text in texts]
        lines = [line for doc_lines in docs for line in doc_lines]
        repeated = [
            flag for doc_lines in docs for flag in _flag_repeated_lines(doc_lines)
        ]
        self.counts = np.array([len(doc_lines) for doc_lines in docs])
        self.lengths = np.array([len(line) for line in lines], int)
        # Zero padding rows separate the texts and act as neighbours of their first and last lines.
        self._rows = (
            np.arange(len(lines)) + np.repeat(np.arange(len(texts)), self.counts) + 1
        )
        self._features = np.zeros((len(lines) + len(texts) + 1, LINE_WIDTH), np.float32)
        for start in range(0, len(lines), LINES_PER_BLOCK):
            block = slice(start, start + LINES_PER_BLOCK)
            measures = [
                (*_word_measures(*pair), 1)
                for pair in zip(lines[block], repeated[block])
            ]
            class_ratios = _class_shares(lines[block], self.lengths[block])
            self._features[self._rows[block]] = np.hstack(
                [np.sqrt(class_ratios), measures]
            )

    def context(self) -> np.ndarray:
        """Concatenate the previous, current and next line's features for each line."""
        return np.hstack([self._features[self._rows + offset] for offset in (-1, 0, 1)])

    def evidence(self, weights: np.ndarray) -> np.ndarray:
        """Compute the logits ``context() @ weights`` without materialising the context matrix."""
        previous, current, following = weights.reshape(3, LINE_WIDTH) @ self._features.T
        return (
            previous[self._rows - 1] + current[self._rows] + following[self._rows + 1]
        )

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        return np.split(values, np.cumsum(self.counts)[:-1])


def _training_runs(texts: pa.Array) -> list[list[bytes]]:
    lines = _Lines(texts.to_pylist())
    return [
        [
            features[i : i + LINES_PER_RUN].tobytes()
            for i in range(0, len(features), LINES_PER_RUN)
        ]
        for features in lines.by_text(lines.context())
    ]


def _flag_repeated_lines(lines: Sequence[str]) -> list[bool]:
    first_seen: dict[str, int] = {}
    return [first_seen.setdefault(line, i) < i for i, line in enumerate(lines)]


def _word_measures(line: str, is_repeat: bool) -> tuple[float, ...]:
    words = line.split()
    return (
        math.log(len(words)) / 4,
        math.log(len(line) / len(words)),
        len(set(words)) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        line[0].isupper(),
        line[-1] in ".?。",
        is_repeat,
    )


def _class_shares(lines: Sequence[str], lengths: np.ndarray) -> np.ndarray:
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    distinct = np.flatnonzero(np.bincount(code_points))
    class_ids = np.zeros(distinct[-1] + 1, np.uint8)
    class_ids[distinct] = [
        CHARACTER_CLASSES.index(_character_class(chr(cp))) for cp in distinct
    ]
    width = len(CHARACTER_CLASSES)
    bins = np.repeat(np.arange(len(lines)) * width, lengths) + class_ids[code_points]
    return (
        np.bincount(bins, minlength=len(lines) * width).reshape(-1, width)
        / lengths[:, None]
    )


def _character_class(character: str) -> str:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return "upper" if character.isupper() else "lower"
    if category[0] == "N":
        return "digit"
    if character.isspace():
        return "space"
    if character in ".,;:'\"、。" or category in ("Pd", "Ps", "Pe", "Pi", "Pf"):
        return "pause"
    if character in "!?¡¿":
        return "emphasis"
    return "bar" if character in "|•·" else "symbol"
