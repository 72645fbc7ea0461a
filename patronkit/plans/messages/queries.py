"""Message analysis queries and streaming jobs over the tables in a data directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from patronkit.functions.text import word_count
from patronkit.models.sentiment import SentimentModel
from patronkit.operators.ordering import ranked_top, with_position
from patronkit.operators.profiling import binned_counts, column_profile, crosstab
from patronkit.operators.sampling import three_way_split, with_batches
from patronkit.plans.messages import corpus, feed_report, labelling, sequences
from patronkit.plans.messages.rounds import run_training_rounds
from patronkit.runtime import materialize, scratch_path, spread
from patronkit.sources.lexicon import Lexicon, read_lexicon
from patronkit.sources.tables import read_table, table_path
from patronkit.streaming import jobs
from patronkit.streaming.feed import Tracking, read_feed

TRACKING = Tracking(keywords=("zorvane",))
LENGTH_BIN_EDGES = range(0, 36, 5)
BATCH_SIZE = 30
TOP_WORDS = 25


def _read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Lexicon]:
    return read_table(spark, data_dir, "messages"), read_lexicon(spark, data_dir)


def _load_labelled_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df, lexicon = _read_inputs(spark, data_dir)
    return labelling.with_sentiment(labelling.select_tweets(messages_df), lexicon)


def _read_raw_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_feed(spark, table_path(data_dir, "raw_messages"))


def _create_stream_target(spark: SparkSession) -> jobs.StreamTarget:
    return jobs.StreamTarget(scratch_path(spark, "stream"))


def message_stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available feed data and return the stored messages matching the keyword."""
    return jobs.store_messages(
        _read_raw_feed(spark, data_dir), TRACKING, _create_stream_target(spark)
    ).result()


def message_feed_daily_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed records per day by ingestion outcome, including days with no records."""
    return feed_report.build_daily_report(
        spread(read_table(spark, data_dir, "raw_messages")), TRACKING
    )


def stream_daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available feed data and return daily negative, neutral and positive counts."""
    feed_df = _read_raw_feed(spark, data_dir)
    lexicon = read_lexicon(spark, data_dir)
    return jobs.count_daily_sentiment(
        feed_df, TRACKING, lexicon, _create_stream_target(spark)
    ).result()


def message_tsv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the messages as TSV files and read them back as the analysis stage would."""
    output_dir = scratch_path(spark, "message-export")
    corpus.export_messages(read_table(spark, data_dir, "messages"), output_dir)
    return corpus.read_export(spark, output_dir)


def message_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows, nulls and distinct values for each column of the messages table."""
    return column_profile(read_table(spark, data_dir, "messages"))


def message_clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's lengths and cleaned text, with and without stop words."""
    messages_df, lexicon = _read_inputs(spark, data_dir)
    return labelling.with_clean_text(
        labelling.select_tweets(messages_df), lexicon
    ).drop("tweet")


def message_sentiment_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's polarity and weak label, with and without stop words."""
    return _load_labelled_messages(spark, data_dir).select(
        "message_id", "polarity", "label", "filtered_polarity", "filtered_label"
    )


def labelled_corpus_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the training corpus, write it as CSV and read it back."""
    output_dir = scratch_path(spark, "corpus")
    corpus.write_corpus(corpus.build_corpus(*_read_inputs(spark, data_dir)), output_dir)
    return corpus.read_corpus(spark, output_dir)


def message_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the message vocabulary, with 1-based word ids ordered by frequency."""
    return sequences.build_word_index(read_table(spark, data_dir, "messages"))


def message_padded_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each message as 26 word ids, left-padded with zeros."""
    return sequences.build_padded_sequences(read_table(spark, data_dir, "messages"))


def message_split_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the messages into training, validation and test batches in id order."""
    ids_df = read_table(spark, data_dir, "messages").select("message_id")
    splits_df = three_way_split(
        with_position(ids_df, ["message_id"], "position"), F.col("position")
    )
    return with_batches(splits_df, "split_pos", BATCH_SIZE).drop("position")


def sentiment_training_rounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train for four rounds, save the best classifier and return per-round scores and losses."""
    return run_training_rounds(
        *_read_inputs(spark, data_dir), scratch_path(spark, "sentiment-rounds")
    )
