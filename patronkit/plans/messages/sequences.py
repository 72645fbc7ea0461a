"""Encoding of messages as fixed-length word id sequences for sequence models."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.arrays import bind, left_pad_ids
from patronkit.functions.text import message_words
from patronkit.operators.terms import word_vocabulary
from patronkit.plans.messages.labelling import materialize_tokens, select_tweets

log = logging.getLogger(__name__)

SEQUENCE_LENGTH = 26


def build_word_index(messages_df: DataFrame) -> DataFrame:
    """Return ``word, word_id, occurrences``. Ids start at 1 because 0 is reserved for padding."""
    tokens_df = select_tweets(messages_df).withColumn(
        "words", message_words(F.col("tweet"))
    )
    return word_vocabulary(tokens_df, "message_id").table.select(
        F.col("term").alias("word"),
        (F.col("term_id") + 1).alias("word_id"),
        "occurrences",
    )


def build_padded_sequences(
    messages_df: DataFrame, length: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Encode each message as padded ``word_ids``, validating sequence length and row count."""
    tokens_df = materialize_tokens(messages_df)
    vocabulary = word_vocabulary(tokens_df, "message_id")
    padded_ids = left_pad_ids(
        F.transform("found", lambda entry: entry["term_id"] + 1), length
    )
    length_error = F.raise_error(f"a sequence does not have {length} ids")
    word_ids = bind(
        padded_ids,
        lambda ids: F.when(F.size(ids) == length, ids).otherwise(length_error),
    )
    sequences_df = vocabulary.look_up(
        tokens_df, "message_id", F.col("words"), ["term_id"]
    ).select(
        "message_id", F.size("words").alias("word_total"), word_ids.alias("word_ids")
    )

    word_count = F.col("word_total")
    row_count, empty_count, min_length, max_length = sequences_df.agg(
        F.count("*"), F.count_if(word_count == 0), F.min(word_count), F.max(word_count)
    ).first()
    if row_count != messages_df.count():
        raise ValueError("not every message has exactly one sequence")
    log.info(
        "%d different words; %d empty messages; lengths from %s to %s",
        vocabulary.size,
        empty_count,
        min_length,
        max_length,
    )
    return sequences_df
