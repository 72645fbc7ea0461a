"""Daily ingestion report for the message feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from patronkit.functions.dates import explode_date_range, month_start, weekday_name
from patronkit.runtime import materialize
from patronkit.streaming.feed import OUTCOMES, Tracking, with_outcome


def build_daily_report(feed_df: DataFrame, tracking_filter: Tracking) -> DataFrame:
    """Count records by outcome and distinct authors of stored messages for each UTC day.

    Includes every day of the months from the first record to the last, so outages show as zeros.
    """
    outcome = F.col("outcome")
    daily_counts_df = materialize(
        with_outcome(feed_df, tracking_filter)
        .groupBy(F.col("received_at").cast("date").alias("feed_day"))
        .agg(
            F.count("*").alias("arrivals"),
            *(F.count_if(outcome == name).alias(name) for name in OUTCOMES),
            F.count_distinct(F.when(outcome == "stored", F.col("username"))).alias(
                "authors"
            ),
        )
    )
    bounds_df = daily_counts_df.agg(
        month_start(F.min("feed_day")), F.last_day(F.max("feed_day"))
    )
    dates_df = bounds_df.toDF("first", "last").select(
        explode_date_range("first", "last").alias("feed_day")
    )
    calendar_df = dates_df.withColumn("weekday_name", weekday_name(F.col("feed_day")))
    return calendar_df.join(daily_counts_df, "feed_day", "left").fillna(0)
