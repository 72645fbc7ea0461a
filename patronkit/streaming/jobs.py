"""Streaming jobs that store, aggregate and score tracked messages.

Every job checkpoints its progress and writes idempotently, so restarting it with the same target
resumes processing without data loss or duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from patronkit.locations import Location
from patronkit.models.sentiment import BatchScorer, SentimentModel
from patronkit.models.weak_labels import sentiment_classes, weak_label
from patronkit.runtime import create_small_df
from patronkit.sources.lexicon import Lexicon
from patronkit.streaming.feed import Tracking, filter_tracked_messages

SCORED_SCHEMA = "arrival_id bigint, weak_label int, score double, prediction int"


@dataclass(frozen=True)
class StreamTarget:
    """The base directory for a job's ``table`` and ``checkpoint``, and its trigger interval.

    Without an ``interval`` such as "30 seconds", the job processes all available data and stops.
    """

    folder: str
    interval: str | None = None

    @property
    def table(self) -> str:
        """The path of the job's Parquet output table."""
        return f"{self.folder}/table"

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start a streaming query with this target's checkpoint location and trigger."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = writer.option("checkpointLocation", f"{self.folder}/checkpoint")
        return writer.trigger(**trigger).start()


@dataclass(frozen=True)
class RunningJob:
    """A handle to a started streaming query, with its output schema and target."""

    spark: SparkSession
    query: StreamingQuery
    schema: str
    target: StreamTarget

    def wait(self) -> None:
        """Block until the query terminates, raising its exception if it failed."""
        self.query.awaitTermination()

    def result(self) -> DataFrame:
        """Wait for the query to terminate and return its output table."""
        self.wait()
        empty_df = create_small_df(self.spark, [], self.schema)
        if not any(Location(self.spark, self.target.table).find("*")):
            return empty_df
        output_df = self.spark.read.schema(self.schema).parquet(self.target.table)
        return output_df.select(empty_df.columns)


def _overwrite_partitions(
    df: DataFrame, partition_col: str, target: StreamTarget
) -> None:
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(partition_col).parquet(target.table)


def store_messages(
    feed_df: DataFrame, tracking_filter: Tracking, target: StreamTarget
) -> RunningJob:
    """Append every tracked message to the target table."""
    messages_df = filter_tracked_messages(feed_df, tracking_filter).drop("message_day")
    query = target.start(
        messages_df.writeStream.format("parquet").option("path", target.table)
    )
    return RunningJob(feed_df.sparkSession, query, messages_df.schema.toDDL(), target)


def score_messages(
    feed_df: DataFrame,
    tracking_filter: Tracking,
    model: SentimentModel,
    lexicon: Lexicon,
    target: StreamTarget,
) -> RunningJob:
    """Append each tracked message's model score and lexicon-based weak label to the target table.

    Scoring joins the vocabulary and aggregates by message, so it runs per micro-batch. Each batch
    is written to its own partition, which is overwritten on replay.
    """
    messages_df = filter_tracked_messages(feed_df, tracking_filter)
    scorer = BatchScorer(model)
    label = weak_label(F.col("tweet"), lexicon).alias("weak_label")

    def write_scores(batch_df: DataFrame, batch_id: int) -> None:
        scored_df = (
            scorer.score(batch_df, "tweet")
            .drop("tweet")
            .withColumn("batch_id", F.lit(batch_id))
        )
        _overwrite_partitions(scored_df, "batch_id", target)

    writer = messages_df.select("arrival_id", label, "tweet").writeStream.foreachBatch(
        write_scores
    )
    return RunningJob(feed_df.sparkSession, target.start(writer), SCORED_SCHEMA, target)


def count_daily_sentiment(
    feed_df: DataFrame,
    tracking_filter: Tracking,
    lexicon: Lexicon,
    target: StreamTarget,
) -> RunningJob:
    """Maintain daily counts of negative, neutral and positive messages.

    The state holds one row per day, so no watermark is needed and late data is always counted.
    Each micro-batch overwrites the totals of the days it updated, so replays are idempotent.
    """
    daily_counts_df = (
        filter_tracked_messages(feed_df, tracking_filter)
        .select("message_day", weak_label(F.col("tweet"), lexicon).alias("label"))
        .groupBy("message_day")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in sentiment_classes().items()
            )
        )
    )

    def write_daily_counts(batch_df: DataFrame, _batch_id: int) -> None:
        _overwrite_partitions(batch_df, "message_day", target)

    query = target.start(
        daily_counts_df.writeStream.outputMode("update").foreachBatch(
            write_daily_counts
        )
    )
    return RunningJob(
        feed_df.sparkSession, query, daily_counts_df.schema.toDDL(), target
    )
