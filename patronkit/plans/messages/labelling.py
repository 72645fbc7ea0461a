"""Text cleaning and lexicon-based sentiment labelling for messages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.text import (
    clean_message,
    message_words,
    polarity_label,
    remove_words,
    text_lengths,
)
from patronkit.models.weak_labels import polarity
from patronkit.runtime import spread, store
from patronkit.sources.lexicon import Lexicon


def select_tweets(messages_df: DataFrame) -> DataFrame:
    """Select ``message_id`` and ``tweet``, partitioned across all cores."""
    return spread(messages_df.select("message_id", "tweet"))


def materialize_tokens(messages_df: DataFrame) -> DataFrame:
    """Tokenize messages and materialize ``message_id`` and ``words`` for reuse across passes."""
    tokens = message_words(F.col("tweet")).alias("words")
    return store(select_tweets(messages_df).select("message_id", tokens))


def with_clean_text(messages_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``tweet`` lengths, ``clean`` text, and ``filtered`` text with stop words removed."""
    tweet = F.col("tweet")
    return messages_df.withColumns(
        {
            **text_lengths(tweet),
            "clean": clean_message(tweet),
            "filtered": clean_message(tweet, lexicon.stopwords),
        }
    )


def with_sentiment(messages_df: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Add ``words``, ``polarity`` and ``label``, plus ``filtered_`` variants without stop words.

    Most negators are stop words, so the filtered label of "not good" is positive.
    """
    return (
        messages_df.withColumn("words", message_words(F.col("tweet")))
        .withColumn("filtered_words", remove_words(F.col("words"), lexicon.stopwords))
        .withColumn("polarity", polarity(F.col("words"), lexicon))
        .withColumn("label", polarity_label(F.col("polarity")))
        .withColumn("filtered_polarity", polarity(F.col("filtered_words"), lexicon))
        .withColumn("filtered_label", polarity_label(F.col("filtered_polarity")))
    )
