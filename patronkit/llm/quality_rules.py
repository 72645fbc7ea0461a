"""Quality filtering by weak supervision, using only column expressions.

Each rule checks one text statistic and votes good or bad, or abstains. No labels are needed:
expectation-maximisation over the counts of vote patterns estimates how each rule votes on good and
on bad documents (Dawid and Skene, 1979). Documents are filtered on their posterior probability of
being good, so a single unreliable rule does not reject a document.
"""

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind
from patronkit.runtime import collect_bounded, materialize

BAD, ABSTAIN, GOOD = VOTES = range(3)
MAX_VOTE_PATTERNS = 3**11

MIN_WORDS = 50
WINDOW_WORDS = 3

# The priors assume a rule is right far more often than wrong. Each tuple holds the probabilities of
# a (bad, abstain, good) vote, weighted by a pseudo-count of PRIOR_DOCUMENTS documents.
PRIOR_IF_GOOD = (0.02, 0.18, 0.80)
PRIOR_IF_BAD = (0.40, 0.15, 0.45)
PRIOR_GOOD_SHARE = 0.8
PRIOR_DOCUMENTS = 20

_SPACE = r"\x20\x09-\x0D"
_POSITION_BITS = 31


@dataclass(frozen=True)
class Rule:
    """A labeling function that votes on a SQL expression over the text statistics.

    It votes good within the ``good`` range and bad outside the ``tolerable`` range, and abstains in
    between or when the value is null.
    """

    name: str
    value: str
    good: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        value = F.expr(self.value)
        is_bad = ~value.between(*self.tolerable)
        return (
            F.when(value.between(*self.good), GOOD).when(is_bad, BAD).otherwise(ABSTAIN)
        )


DEFAULT_RULES = (
    Rule("word_length", "try_divide(word_chars, n_words)", (3, 10), (2, 14)),
    Rule("symbols", "try_divide(n_symbols, n_words)", (0, 0.05), (0, 0.3)),
    Rule("letters", "try_divide(n_letters, word_chars)", (0.9, 1), (0.8, 1)),
    Rule(
        "lettered_words", "try_divide(n_letterless_words, n_words)", (0, 0.1), (0, 0.25)
    ),
    Rule("plain_words", "try_divide(n_marked_words, n_words)", (0, 0.05), (0, 0.3)),
    Rule("capitals", "try_divide(n_capitals, n_letters)", (0, 0.15), (0, 0.5)),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", (0, 0.2), (0, 0.5)),
    Rule(
        "repeated_phrases", "try_divide(n_repeat_words, n_words)", (0, 0.25), (0, 0.5)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The fraction of good documents, and each rule's class-conditional vote probabilities."""

    good_share: float
    if_good: Sequence[Sequence[float]]
    if_bad: Sequence[Sequence[float]]

    def accuracies(self) -> list[float]:
        """Return each rule's accuracy, excluding abstentions."""
        p_good = self.good_share
        p_bad = 1 - self.good_share
        return [
            (p_good * given_good[GOOD] + p_bad * given_bad[BAD])
            / (1 - p_good * given_good[ABSTAIN] - p_bad * given_bad[ABSTAIN])
            for given_good, given_bad in zip(self.if_good, self.if_bad)
        ]

    def log_odds(self) -> tuple[float, list[list[float]]]:
        """Return the prior log-odds of being good and a log-likelihood ratio per rule and vote."""
        weights = [
            [math.log(given_good[vote] / given_bad[vote]) for vote in VOTES]
            for given_good, given_bad in zip(self.if_good, self.if_bad)
        ]
        return math.log(self.good_share / (1 - self.good_share)), weights

    def probability_good(self, votes: Column) -> Column:
        prior, weights = self.log_odds()
        logit = sum(
            (F.lit(rule_weights)[votes[i]] for i, rule_weights in enumerate(weights)),
            F.lit(prior),
        )
        return 1 / (1 + F.exp(-logit))


def assess_quality(
    docs: DataFrame,
    keep: Sequence[str] = ("doc_id",),
    text: str = "text",
    rules: Sequence[Rule] = DEFAULT_RULES,
    min_probability: float = 0.5,
) -> DataFrame:
    """Return each document's text statistics, rule votes and quality verdict.

    ``base_failed`` is true if a text has under 50 words or over half of them are in repeated
    phrases; null and empty texts have no words. ``kept`` is true if the text passes that check and
    ``p_good`` is at least ``min_probability``. Every row, including duplicates, contributes to the
    model and gets a result. The ``keep`` columns are nested in the ``row`` struct, so they cannot
    collide with result columns. Long texts are not truncated, and empty input gives empty output.
    """
    stats_df = docs.select(
        F.struct(*keep).alias("row"),
        # A generator evaluates the struct once, however many of its fields are used downstream.
        F.inline(F.array(text_statistics(F.coalesce(text, F.lit(""))))),
    )
    votes_df = materialize(
        stats_df.withColumn("votes", F.array(*(rule.vote() for rule in rules)))
    )
    pattern_counts = collect_bounded(
        votes_df.groupBy("votes").count(), MAX_VOTE_PATTERNS, "the vote table"
    )
    model = fit_label_model(
        {tuple(votes): count for votes, count in sorted(pattern_counts)}, len(rules)
    )

    failed = (F.col("n_words") < MIN_WORDS) | (
        2 * F.col("n_repeat_words") > F.col("n_words")
    )
    p_good = model.probability_good(F.col("votes"))
    return votes_df.withColumns(
        {
            "base_failed": failed,
            "p_good": p_good,
            "kept": ~failed & (p_good >= min_probability),
        }
    )


def filter_by_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Return the rows that pass ``assess_quality``, unchanged."""
    return assess_quality(docs, ["*"], text).filter("kept").select("row.*")


def fit_label_model(
    pattern_counts: Mapping[tuple[int, ...], int], rules: int, max_steps: int = 200
) -> LabelModel:
    """Fit the label model by expectation-maximisation on document counts per vote pattern."""
    model = LabelModel(
        PRIOR_GOOD_SHARE, [PRIOR_IF_GOOD] * rules, [PRIOR_IF_BAD] * rules
    )
    total_docs = sum(pattern_counts.values()) + PRIOR_DOCUMENTS
    for _ in range(max_steps):
        prior, weights = model.log_odds()
        good_counts, bad_counts = {}, {}
        for votes, count in pattern_counts.items():
            log_odds = prior + sum(
                rule_weights[vote] for rule_weights, vote in zip(weights, votes)
            )
            good_counts[votes] = count * (1 + math.tanh(log_odds / 2)) / 2
            bad_counts[votes] = count - good_counts[votes]
        previous = model
        model = LabelModel(
            (sum(good_counts.values()) + PRIOR_DOCUMENTS * PRIOR_GOOD_SHARE)
            / total_docs,
            _vote_probabilities(good_counts, PRIOR_IF_GOOD, rules),
            _vote_probabilities(bad_counts, PRIOR_IF_BAD, rules),
        )
        if abs(model.good_share - previous.good_share) < 1e-9:
            break
    return model


def _vote_probabilities(
    expected_counts: Mapping[tuple[int, ...], float], prior: Sequence[float], rules: int
) -> list[list[float]]:
    counts = [
        [PRIOR_DOCUMENTS * probability for probability in prior] for _ in range(rules)
    ]
    for votes, doc_count in expected_counts.items():
        for rule_counts, vote in zip(counts, votes):
            rule_counts[vote] += doc_count
    return [
        [count / sum(rule_counts) for count in rule_counts] for rule_counts in counts
    ]


def text_statistics(text: Column) -> Column:
    """Return a struct of counts for a non-null text, splitting words on ASCII whitespace."""

    def count_matches(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    def build_stats(words: Column, lines: Column) -> Column:
        word_chars = F.length(F.array_join(words, ""))
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": count_matches(r"[#*$%&|<>]"),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_words_in_repeated_windows(words),
            "n_letters": word_chars - count_matches(rf"[^\p{{L}}\p{{M}}{_SPACE}]"),
            "n_capitals": count_matches(r"\p{Lu}"),
            "n_letterless_words": count_matches(
                rf"(?<![^{_SPACE}])[^\p{{L}}{_SPACE}]++(?!\p{{L}})"
            ),
            "n_marked_words": count_matches(rf"(?:[#*$%&|<>]|!!)[^{_SPACE}]*+"),
        }
        return F.struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items())
        )

    words = F.regexp_extract_all(text, F.lit(f"[^{_SPACE}]+"), 0)
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return bind(
        words,
        lambda words_col: bind(
            lines, lambda lines_col: build_stats(words_col, lines_col)
        ),
    )


def _count_words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once.

    Sorting numbers is much cheaper than sorting strings, so n-grams are first sorted by a hash with
    their position in its low bits. Only those with a duplicate hash are then compared as strings.
    """

    def get_ngram(pos: Column) -> list[Column]:
        return [F.get(words, pos + offset) for offset in range(WINDOW_WORDS)]

    def decode_key(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *get_ngram(pos)).alias("window"), pos.alias("at")
        )

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda pos, i: F.least(pos - F.get(starts, i - 1), F.lit(WINDOW_WORDS)),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    # The last two n-grams are shorter than all others, so they never have a duplicate.
    keys = F.transform(
        words,
        lambda _, pos: F.shiftleft(F.xxhash64(*get_ngram(pos)), _POSITION_BITS) + pos,
    )
    candidates = _entries_with_duplicate_keys(
        keys, lambda key: F.shiftright(key, _POSITION_BITS)
    )
    duplicates = _entries_with_duplicate_keys(
        F.transform(candidates, decode_key), lambda entry: entry["window"]
    )
    return bind(F.sort_array(duplicates["at"]), count_covered_words)


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. It must be their leading sort key."""

    def keep_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda entry, i: key(entry).isin(
                [key(F.get(ordered, i + d)) for d in (-1, 1)]
            ),
        )

    return bind(F.sort_array(entries), keep_duplicates)
