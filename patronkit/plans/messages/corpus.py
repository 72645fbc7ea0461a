"""The weakly labelled, balanced and shuffled training corpus for the sentiment models."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.randomness import DEFAULT_SEED
from patronkit.models.weak_labels import LABELS
from patronkit.operators.sampling import class_sizes, sample_per_class, shuffle_rows
from patronkit.plans.messages.labelling import (
    select_tweets,
    with_clean_text,
    with_sentiment,
)
from patronkit.runtime import spread, store
from patronkit.sources.delimited import read_csv, read_tsv, write_csv, write_tsv
from patronkit.sources.lexicon import Lexicon
from patronkit.sources.tables import SCHEMAS

log = logging.getLogger(__name__)

# Truncate the corpus to a multiple of this row count to avoid partial training batches.
CORPUS_MULTIPLE = 50
CORPUS_COLUMNS = {
    "shuffle_pos": "bigint",
    "message_id": "bigint",
    "word_count": "int",
    "character_count": "int",
    "clean": "string",
    "filtered": "string",
    "label": "int",
    "filtered_label": "int",
}


def export_messages(messages_df: DataFrame, output_dir: str) -> None:
    """Export stored messages as TSV files for the analysis stage."""
    write_tsv(spread(messages_df), output_dir)


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read exported messages."""
    return read_tsv(spark, path, SCHEMAS["messages"])


def build_corpus(
    messages_df: DataFrame, lexicon: Lexicon, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Build a cleaned, shuffled, class-balanced corpus of negative and positive messages."""
    labelled_df = with_sentiment(select_tweets(messages_df), lexicon)
    labelled_df = store(
        labelled_df.select("message_id", "tweet", "label", "filtered_label")
    )
    class_counts = class_sizes(labelled_df)
    log.info("messages by label before balancing: %s", class_counts)

    minority_count = min(
        class_counts.get(LABELS["negative"], 0), class_counts.get(LABELS["positive"], 0)
    )
    non_neutral_df = labelled_df.filter(F.col("label") != LABELS["neutral"])
    sampled_df = sample_per_class(
        non_neutral_df, "message_id", minority_count, seed=seed
    )
    shuffled_df = shuffle_rows(sampled_df, "message_id", CORPUS_MULTIPLE, seed)
    log.info("messages by label after balancing: %s", class_sizes(shuffled_df))
    return with_clean_text(spread(shuffled_df), lexicon).select(*CORPUS_COLUMNS)


def write_corpus(corpus_df: DataFrame, output_dir: str) -> None:
    """Write a corpus as CSV files with a header."""
    write_csv(corpus_df.select(*CORPUS_COLUMNS), output_dir)


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus written by ``write_corpus``."""
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in CORPUS_COLUMNS.items()
    )
    return read_csv(spark, path, schema)
