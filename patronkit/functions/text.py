"""Text length metrics, cleaning, tokenisation and polarity scoring."""

from collections.abc import Callable, Collection, Mapping
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from patronkit.functions.arrays import array_sum, bind, lookup_table

# Patterns stripped from messages before tokenisation: retweet markers first, then URLs.
RETWEET_PATTERN = r"RT @[\p{L}\p{N}_]*"
URL_PATTERN = r"https?://[A-Za-z0-9./]+"

MIN_MESSAGE_WORD_LENGTH = 3
# Polarity multiplier for a word that follows a negator.
NEGATION_FACTOR = -0.5


def word_count(text: Column) -> Column:
    """Count the tokens separated by Unicode whitespace; null if the input is null."""
    return F.array_size(F.regexp_extract_all(text, F.lit(r"\P{IsWhite_Space}+"), 0))


def text_lengths(text: Column) -> dict[str, Column]:
    """Return the ``word_count`` and ``character_count`` of raw text, for ``withColumns``."""
    return {"word_count": word_count(text), "character_count": F.length(text)}


def tokenize(text: Column, token_pattern: str) -> Column:
    """Extract all matches of the pattern in order. Null text yields an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(token_pattern), 0)


def _membership_predicate(vocabulary: Collection[str]) -> Callable[[Column], Column]:
    """Build a membership predicate, sending the vocabulary to the JVM as a single literal."""
    lookup = lookup_table(dict.fromkeys(sorted(vocabulary), True), "boolean")
    return lambda word: lookup(word).isNotNull()


def remove_words(words: Column, excluded_words: Collection[str]) -> Column:
    """Filter out ``excluded_words``, preserving order and duplicates."""
    is_excluded = _membership_predicate(excluded_words)
    return F.filter(words, lambda word: ~is_excluded(word))


def lemmatize(words: Column, lemmas: Mapping[str, str]) -> Column:
    """Replace each word with its lemma, if it has one, in a single pass."""
    lookup_lemma = lookup_table(lemmas, "string")
    return F.transform(words, lambda word: F.coalesce(lookup_lemma(word), word))


def bigrams(words: Column) -> Column:
    """Join each pair of adjacent words with a space. ``words`` is re-evaluated for each element."""
    return F.array_compact(
        F.transform(
            words, lambda word, i: F.concat(word, F.lit(" "), F.get(words, i + 1))
        )
    )


def words_and_pairs(words: Column) -> Column:
    """Return the unigrams followed by their ``bigrams``."""
    return bind(words, lambda tokens: F.concat(tokens, bigrams(tokens)))


def contains_any_keyword(text: Column, keywords: Collection[str]) -> Column:
    """Check whether any keyword matches a whole ASCII alphanumeric token, ignoring case."""
    tokens = F.split(F.lower(F.regexp_replace(text, "[^A-Za-z0-9]+", " ")), " ")
    return F.arrays_overlap(tokens, F.lit([keyword.lower() for keyword in keywords]))


def _clean_message(message: Column) -> Column:
    """Strip retweet markers and URLs, then normalise to lowercase ASCII letters and spaces."""
    body = F.regexp_replace(
        F.regexp_replace(message, RETWEET_PATTERN, ""), URL_PATTERN, ""
    )
    # Lowercase last, because lowercasing maps a few non-ASCII letters to ASCII.
    return F.lower(F.regexp_replace(body, "[^A-Za-z]+", " "))


def message_words(message: Column) -> Column:
    """Extract the tokens used by all message models: lowercase words of three or more letters."""
    return tokenize(_clean_message(message), f"[a-z]{{{MIN_MESSAGE_WORD_LENGTH},}}")


def clean_message(message: Column, stopwords: Collection[str] = ()) -> Column:
    """Return the cleaned message as a string. Spaces around removed short words are preserved."""
    cleaned_text = F.trim(_clean_message(message))
    if stopwords:
        cleaned_text = F.array_join(
            remove_words(F.split(cleaned_text, " "), stopwords), " "
        )
    return F.regexp_replace(
        cleaned_text, rf"\b[a-z]{{1,{MIN_MESSAGE_WORD_LENGTH - 1}}}\b", ""
    )


def tokenize_review(review: Column, stopwords: Collection[str]) -> Column:
    """Tokenise a review into lowercase words and remove stop words.

    Characters outside printable ASCII act as delimiters, while digits and punctuation other than
    underscores are stripped, so "don't" becomes "dont".
    """
    printable_text = F.regexp_replace(F.lower(review), "[^ -~]+", " ")
    cleaned_text = F.regexp_replace(printable_text, "[^a-z_ ]+", "")
    return remove_words(tokenize(cleaned_text, "[a-z_]+"), stopwords)


def mean_polarity(
    words: Column, polarities: Mapping[str, Decimal], negators: Collection[str]
) -> Column:
    """Return the mean polarity of the words found in ``polarities``, or 0 if there are none.

    Polarities are scaled to integers (or half-integers after negation), which doubles represent
    exactly, so values that cancel sum to exactly 0.
    """
    scale = 10 ** max(
        [0, *(-value.as_tuple().exponent for value in polarities.values())]
    )
    lookup_polarity = lookup_table(
        {word: int(value * scale) for word, value in polarities.items()}, "bigint"
    )
    is_negator = _membership_predicate(negators)

    def score_tokens(tokens: Column) -> Column:
        def score_token(token: Column, i: Column) -> Column:
            is_negated = is_negator(F.get(tokens, i - 1))
            return lookup_polarity(token) * F.when(
                is_negated, NEGATION_FACTOR
            ).otherwise(1.0)

        return F.array_compact(F.transform(tokens, score_token))

    return bind(
        bind(words, score_tokens),
        lambda scores: array_sum(scores)
        / (F.greatest(F.size(scores), F.lit(1)) * float(scale)),
    )


def polarity_label(polarity: Column) -> Column:
    """Return -1, 0 or 1 for negative, neutral or positive polarity."""
    return F.signum(polarity).cast("int")
